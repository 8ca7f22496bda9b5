"""Per-batch jobs: one committed state and log entry per batch, and resuming after a stop."""

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from tablewright.operators import changes as ch
from tablewright.plans import jobs, upkeep
from tablewright.plans.commit_log import CommitLog
from tablewright.session import unique_name
from tablewright.sources import batch_states
from tablewright.sources.catalog import TableName, TableStore

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
CHANGE_DDL = "change_id bigint, batch_id int, id bigint, op string, name string, age int, changed_at timestamp, source string"
REQ_DDL = "request_id bigint, batch_id int, id_lo bigint, id_hi bigint, requested_at timestamp, reason string"


@pytest.fixture()
def setup(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tw-batches-"))
    table = TableName.of("spark_catalog", "default", unique_name("people"))
    people = spark.createDataFrame(
        [(1, "a", 10, T0), (2, "b", 20, T0), (3, "c", 30, T0), (None, "n", 40, T0)],
        "id bigint, name string, age int, updated_at timestamp",
    )
    store.create_or_replace(people, table)
    # Batch 1 carries an older change time than batch 0 and still wins: batches apply in order.
    changes = spark.createDataFrame(
        [
            (1, 0, 1, "update", "a0", 11, T0 + dt.timedelta(days=1), "s"),
            (2, 1, 1, " UPDATE", "a1", None, T0, "s"),
            (3, 1, 2, "update", "b1", 21, T0 + dt.timedelta(days=1), "s"),
            (4, 2, 3, "update", "c2", 31, T0 + dt.timedelta(days=2), "s"),
            (5, 2, 9, "update", "zz", 99, T0 + dt.timedelta(days=2), "s"),
            (6, 2, 2, "insert", "ignored", 77, T0 + dt.timedelta(days=3), "s"),
        ],
        CHANGE_DDL,
    )
    requests = spark.createDataFrame(
        [(1, 1, 2, 2, T0, None), (2, 2, 5, 1, T0, "bad"), (3, 0, None, 3, T0, None)], REQ_DDL
    )
    log = CommitLog(store, TableName.of("spark_catalog", "default", unique_name("log")), "lake.crm.people")
    return store, table, changes, requests, log


def _rows(df):
    return sorted((tuple(r) for r in df.select("id", "name", "age").collect()), key=repr)


def test_merges_in_order_with_one_state_and_entry_per_batch(setup):
    store, table, changes, _, log = setup
    out = jobs.merge_batches_in_order(store, table, changes, log)
    assert _rows(out) == [(1, "a1", 11), (2, "b1", 21), (3, "c2", 31), (None, "n", 40)]
    entries = log.read().where("status = 'committed'").select("batch_id").collect()
    assert sorted(r.batch_id for r in entries) == [0, 1, 2]
    assert jobs.merge_batches_in_order(store, table, changes, log).count() == 4


def test_daily_maintenance_deletes_after_each_merge(setup):
    store, table, changes, requests, log = setup
    out = jobs.daily_maintenance(store, table, changes, requests, log)
    assert _rows(out) == [(1, "a1", 11), (3, "c2", 31), (None, "n", 40)]


def test_resume_after_a_gap_replays_the_tail_in_order(setup):
    store, table, changes, _, log = setup
    log.record([0, 2], "merge", "committed")
    jobs.merge_batches_in_order(store, table, changes, log)
    # Batch 1 is the first without an entry: batches 1 and 2 run again, in order; batch 0 does not.
    assert _rows(store.read(table)) == [(1, "a1", 10), (2, "b1", 21), (3, "c2", 31), (None, "n", 40)]


def test_resume_change_batches_skips_committed_batches_once(setup):
    store, table, changes, _, log = setup
    log.record([0], "merge", "committed")
    out = jobs.resume_change_batches(store, table, changes, log)
    # Only batches 1 and 2 apply; id 2's latest change is the insert, which updates the matching row.
    expected = [(1, "a1", 10), (2, "ignored", 77), (3, "c2", 31), (None, "n", 40)]
    assert _rows(out) == expected
    jobs.resume_change_batches(store, table, changes, log)
    assert _rows(store.read(table)) == expected
    committed = sorted(r.batch_id for r in log.read().where("status = 'committed'").collect())
    assert committed == [0, 1, 2]


def test_a_run_stopped_mid_way_resumes_to_the_same_table(spark, setup):
    store, table, changes, _, log = setup
    calls = []

    def failing_step(current, b):
        calls.append(b)
        if b == 1 and calls.count(1) == 1:
            raise RuntimeError("stopped")
        src = changes.where(F.col("batch_id") == b)
        return ch.merge_batch_updates(current, src)

    with pytest.raises(RuntimeError, match="stopped"):
        jobs.run_batches(store, table, [0, 1, 2], failing_step, log, "merge")
    assert sorted(r.batch_id for r in log.committed_batches("merge").collect()) == [0]
    assert _rows(store.read(table))[0] == (1, "a0", 11)
    jobs.run_batches(store, table, [0, 1, 2], failing_step, log, "merge")
    assert calls == [0, 1, 1, 2]
    assert _rows(store.read(table)) == [(1, "a1", 11), (2, "b1", 21), (3, "c2", 31), (None, "n", 40)]


def test_a_run_stopped_before_its_log_entry_is_not_applied_again(setup, monkeypatch):
    store, table, changes, _, log = setup
    early = changes.where("batch_id < 2")
    record = log.record

    def stop_at_commit(batch_ids, operation, status, **rest):
        if status == "committed":
            raise RuntimeError("stopped")
        return record(batch_ids, operation, status, **rest)

    monkeypatch.setattr(log, "record", stop_at_commit)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.resume_change_batches(store, table, early, log)
    monkeypatch.undo()
    # A late change to id 1: alone it wins over the table, among batch 0's changes it would lose.
    late = store.spark.createDataFrame([(7, 3, 1, "update", "late", 12, T0 - dt.timedelta(days=9), "s")], CHANGE_DDL)
    out = jobs.resume_change_batches(store, table, early.unionByName(late), log)
    assert _rows(out) == [(1, "late", 12), (2, "b1", 21), (3, "c", 30), (None, "n", 40)]
    assert sorted(r.batch_id for r in log.committed_batches("merge").collect()) == [0, 1, 3]


def test_many_batches_write_only_what_they_change_and_leave_a_state_each(spark, setup, monkeypatch):
    monkeypatch.setattr(batch_states, "SMALL_TABLE", 0)
    store, _, _, _, log = setup
    table = TableName.of("spark_catalog", "default", unique_name("people"))
    people = spark.range(1000).select("id", F.lit("a").alias("name"), F.lit(1).alias("age"), F.lit(T0).alias("updated_at"))
    store.create_or_replace(people, table)
    changes = spark.createDataFrame([(b, b, i, "update", f"b{b}", None, T0, "s") for b in range(7) for i in (b, 5, 2000)], CHANGE_DDL)
    requests = spark.createDataFrame([(1, 1, 100, 109, T0, None), (2, 4, 105, 119, T0, None), (3, 5, 5, 5, T0, None)], REQ_DDL)
    out = jobs.daily_maintenance(store, table, changes, requests, log)
    expected = {i: f"b{i}" if i < 7 else "a" for i in range(1000) if i != 5 and not 100 <= i < 120}
    assert {r.id: r.name for r in out.collect()} == expected
    files = glob.glob(f"{store.root}/default.{table.table}*/**/*.parquet", recursive=True)
    assert spark.read.parquet(*files).count() < 3100  # the table before, by batches, and after

    kept = store.state_of(store.versions(table)[-2])
    report = upkeep.expire_table_versions(store, table, keep=2).orderBy("version").collect()
    assert [r.total for r in report] == [1000, 1000, 990, 990, 990, 980, 979, 979]
    assert [r.kept for r in report] == [False] * 6 + [True] * 2
    rows = store.read(kept[0]).where(f"_since <= {kept[1]} and _until > {kept[1]}")
    assert {r.id: r.name for r in rows.collect()} == expected | {6: "a"}
    assert store.read(kept[0]).count() == 979 and store.expire_versions(table, keep=2) == []
    store.expire_versions(table, keep=1)
    assert not store.exists(kept[0]) and out.count() == 979
