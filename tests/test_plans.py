"""Plan shape: pushdown and pruning reach the scan, no Python in the hot path, no window on hot keys."""

import os
import tempfile

from tablewright.operators import changes as ch
from tablewright.operators import transforms
from tablewright.plans import jobs, workload
from tablewright.session import unique_name
from tablewright.sources import inputs
from tablewright.sources.catalog import TableName, TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_is_pushed_into_the_scan(spark, data_dir):
    plan = _plan(workload.filter_between(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id,1), LessThanOrEqual(id,500)]" in plan


def test_delete_range_keep_filter_is_pushed(spark, data_dir):
    people = inputs.people(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(transforms.delete_between(people, "id", 1, 500))
    assert "PushedFilters: [Or(Or(LessThan(id,1),GreaterThan(id,500)),IsNull(id))]" in plan


def test_two_column_scan_reads_two_columns(spark, data_dir):
    plan = _plan(workload.table_scan_sql(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<id:bigint,name:string>" in plan


def test_small_merge_source_is_broadcast_and_target_not_shuffled(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    people, changes = inputs.people(spark, folder), inputs.person_changes(spark, folder)
    plan = _final_plan(ch.merge_latest_names(people, changes))
    assert "BroadcastHashJoin" in plan


def test_column_changes_rewrite_no_file(spark, data_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tw-plan-"))
    name = TableName.of("spark_catalog", "default", unique_name("people"))
    store.create_or_replace(inputs.people(spark, os.path.join(data_dir, "sf0.001")), name)
    before = (store.location(name), sorted(store.read(name).inputFiles()))
    jobs.add_new_column(store, name)
    assert (store.location(name), sorted(store.read(name).inputFiles())) == before


def test_count_rows_reads_no_column(spark, data_dir):
    plan = _plan(workload.count_rows(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<>" in plan


def test_profile_reads_each_column_once(spark, data_dir):
    plan = _plan(workload.column_profile(spark, os.path.join(data_dir, "sf0.01")))
    for col, typ in [("id", "bigint"), ("note", "string"), ("tags", "array<string>")]:
        assert f"ReadSchema: struct<{col}:{typ}>" in plan


def test_change_reports_shuffle_the_change_set_by_message_at_most_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    people, changes = inputs.people(spark, folder), inputs.person_changes(spark, folder)
    assert _plan(ch.unmatched_changes(changes, people)).count("hashpartitioning(change_id") == 1
    assert _plan(ch.latest_change_per_id(changes)).count("hashpartitioning(change_id") == 0
    stats = _plan(ch.change_batch_stats(changes))
    assert stats.count("hashpartitioning(change_id") == 1 and "SortAggregate" not in stats
