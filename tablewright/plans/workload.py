"""Named reports and jobs over a folder holding the workload's input tables.

Every function takes ``(spark, folder)`` and returns a DataFrame.  Reports
are lazy.  Jobs on a stored table run when called: they first store their
input as a named, external, unpartitioned Parquet table in a fresh folder
under the cluster's shared folder (``spark.checkpoint.dir``), run, and return
the table read back by name, so the result outlives the call and reflects
what the job committed.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import changes as ch
from tablewright.operators import history, quality, ranges, sketches, transforms
from tablewright.plans import corrections, jobs, summaries, upkeep
from tablewright.plans.commit_log import CommitLog, commit_log_status as log_status
from tablewright.session import run_dir, unique_name
from tablewright.sources import inputs, landing
from tablewright.sources.catalog import TableName, TableStore

# The name under which the maintained person table is registered in the
# workload's catalog; requests and commit-log rows refer to it.
PEOPLE_TABLE_LABEL = "lake.crm.people"

# Bounds of the range jobs and the value the range update writes.
RANGE_LO, RANGE_HI = 1, 500
UPDATED_NAME = "Updated_Name"


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, run_dir(spark, purpose))


def _staging(spark: SparkSession, purpose: str) -> Callable[[DataFrame], DataFrame]:
    """Writes an intermediate result once and reads it back."""
    return lambda rows: _store(spark, purpose).stage(rows, purpose)


def _stored(spark: SparkSession, df: DataFrame, purpose: str) -> tuple[TableStore, TableName]:
    """Store ``df`` as a new named table and return the store and the name."""
    store = _store(spark, purpose)
    name = TableName.of("spark_catalog", "default", unique_name(purpose))
    store.create_or_replace(df, name)
    return store, name


def _new_name(purpose: str) -> TableName:
    return TableName.of("spark_catalog", "default", unique_name(purpose))


# -- tables, scans and transforms ---------------------------------------------


def table_create(spark: SparkSession, folder: str) -> DataFrame:
    """Store person_changes under a new name and read it back by name."""
    store, name = _stored(spark, inputs.person_changes(spark, folder), "person_changes")
    return store.read(name)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Store people and scan it by name."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    return store.read(name)


def table_scan_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Select id and name from the stored people table, its three-part name bound as an identifier."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    return store.sql("SELECT id, name FROM IDENTIFIER(:t)", name)


def replace_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Store people, then replace that table, rows and schema, with delete_requests."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    return jobs.replace_table(store, name, inputs.delete_requests(spark, folder))


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """delete_requests with its columns renamed by position."""
    return transforms.rename_columns(
        inputs.delete_requests(spark, folder), ["request", "batch", "low", "high", "at", "why"]
    )


def project_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Each change's id beside the constant name 'Updated_Name'."""
    return transforms.project_literal(inputs.person_changes(spark, folder), ["id"], {"name": UPDATED_NAME})


def filter_between(spark: SparkSession, folder: str) -> DataFrame:
    """people rows with 1 <= id <= 500."""
    return transforms.filter_between(inputs.people(spark, folder), "id", RANGE_LO, RANGE_HI)


def delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """people without rows whose age is impossible (< 0 or > 120); NULL ages stay."""
    people = inputs.people(spark, folder)
    return transforms.delete_where(people, (F.col("age") < 0) | (F.col("age") > 120))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of person_changes rows, repeats included."""
    return transforms.count_rows(inputs.person_changes(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 people rows with the smallest ids, NULL ids last."""
    return transforms.preview_rows(inputs.people(spark, folder), 20, ["id"])


def prefix_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each people id with the label 'Name_<id>'."""
    from tablewright.functions.columns import prefix_label as label

    return inputs.people(spark, folder).select("id", label("id", "Name_").alias("name"))


def add_column(spark: SparkSession, folder: str) -> DataFrame:
    """people with a nullable new_column STRING appended."""
    return transforms.add_column(inputs.people(spark, folder), "new_column", "STRING")


def count_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level column count of landing_rows, read from its schema."""
    return transforms.column_count_frame(inputs.read_input(spark, folder, "landing_rows"))


# -- change-set reports ---------------------------------------------------------


def latest_change_per_id(spark: SparkSession, folder: str) -> DataFrame:
    return ch.latest_change_per_id(inputs.person_changes(spark, folder))


def target_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL ids on two or more people rows, plus one row for NULL ids when any exist."""
    counts = inputs.people(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("id").isNull() | (F.col("rows") >= 2))


def batch_multi_match_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ch.batch_multi_match_ids(inputs.person_changes(spark, folder))


def unmatched_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ch.unmatched_changes(inputs.person_changes(spark, folder), inputs.people(spark, folder))


def change_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ch.change_batch_stats(inputs.person_changes(spark, folder))


def late_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ch.late_changes(inputs.person_changes(spark, folder))


def repeated_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ch.repeated_change_rows(inputs.person_changes(spark, folder))


def invalid_changes(spark: SparkSession, folder: str) -> DataFrame:
    return ch.invalid_changes(inputs.person_changes(spark, folder))


def top_changed_ids(spark: SparkSession, folder: str) -> DataFrame:
    return ch.top_changed_ids(inputs.person_changes(spark, folder), 10)


def change_history_per_id(spark: SparkSession, folder: str) -> DataFrame:
    return history.change_history_per_id(inputs.person_changes(spark, folder), _staging(spark, "change_history"))


def person_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store which name and age each person had from when to when."""
    store, name = _stored(spark, history.person_history(inputs.person_changes(spark, folder)), "person_history")
    return store.read(name)


def person_at_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """For every delivered message, the name and age its person had in the table just before."""
    people = jobs.newest_rows(inputs.people(spark, folder), ["id", "name", "age"])
    # Written first, so that the join can split an id that most deliveries are about.
    people = _store(spark, "person_at_delivery").stage(people, "people")
    return history.person_at_delivery(inputs.change_deliveries(spark, folder), inputs.person_changes(spark, folder), people)


def change_effect_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ch.change_effect_summary(inputs.people(spark, folder), inputs.person_changes(spark, folder))


def merge_latest_names(spark: SparkSession, folder: str) -> DataFrame:
    return ch.merge_latest_names(inputs.people(spark, folder), inputs.person_changes(spark, folder), _staging(spark, "merge_latest_names"))


def table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Multiset difference between people and people after applying all change batches."""
    store = _store(spark, "table_diff")
    winners = store.stage(ch.change_winners(inputs.person_changes(spark, folder)), "winners")
    return ch.changed_rows_diff(inputs.people(spark, folder), winners)


# -- approximate statistics --------------------------------------------------


def approx_distinct_ids_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    changes = inputs.person_changes(spark, folder)
    return sketches.approx_distinct_per_group(changes, "batch_id", "id", rsd=0.01)


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_quantiles(inputs.people(spark, folder), "age", [0.25, 0.5, 0.75, 0.99])


def approx_heavy_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with at least 1% of the distinct valid changes, with their counts."""
    rows = ch.distinct_changes(ch.valid_changes(inputs.person_changes(spark, folder)))
    return sketches.heavy_hitters(rows, "id", support=0.01)


# -- table and catalog reports -------------------------------------------------


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.column_profile(inputs.people(spark, folder))


def inspect_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the seven workload tables."""
    parts = []
    for table in inputs.WORKLOAD_TABLES:
        df = inputs.read_input(spark, folder, table)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("total")).select(
                F.lit(table).alias("table_name"),
                "total",
                F.lit(transforms.count_columns(df)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the seven workload tables with position, SQL type and nullability; no rows read."""
    rows = []
    for table in inputs.WORKLOAD_TABLES:
        rows.extend(transforms.schema_rows(table, inputs.read_input(spark, folder, table).schema))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )


def check_table_supported(spark: SparkSession, folder: str) -> DataFrame:
    """Registered tables the maintenance jobs may mutate: external, unpartitioned Parquet."""
    registry = inputs.read_input(spark, folder, "table_registry")
    return registry.select(
        "table_name",
        (
            (F.lower(F.col("format")) == "parquet") & ~F.col("is_partitioned") & ~F.col("is_managed")
        ).alias("supported"),
    )


def commit_log_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch 0..59: logged merge attempts, the last status and whether one committed."""
    log = inputs.read_input(spark, folder, "table_commits")
    batches = spark.range(0, 60).select(F.col("id").cast("int").alias("batch_id"))
    return log_status(log, batches, "merge")


def people_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many people rows fail each data-quality check."""
    return quality.people_quality_report(inputs.people(spark, folder))


def landing_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: delivered, distinct, repeated, valid and quarantined lines."""
    return quality.landing_file_summary(inputs.landing_rows(spark, folder))


def landing_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file, the lag between its valid records' last update and their arrival."""
    lines = inputs.landing_rows(spark, folder)
    times = landing.valid_parsed(lines, ["file_name", "received_at", "updated_at"])
    lag = F.unix_micros("received_at") - F.unix_micros("updated_at")
    lags = _store(spark, "landing_freshness").stage(times.select("file_name", lag.alias("lag")), "lags")
    return history.lag_summary(lines, lags)


def delete_request_check(spark: SparkSession, folder: str) -> DataFrame:
    return ranges.delete_request_check(inputs.people(spark, folder), inputs.delete_requests(spark, folder))


# -- jobs on the stored people table -----------------------------------------


def inspect_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store people, then report its row and column counts (a preview is printed)."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    report = jobs.inspect_table(store, name, preview=20)
    return transforms.count_rows(store.read(name)).select(
        "total", F.lit(report.column_count).cast("int").alias("column_count")
    )


def update_range(spark: SparkSession, folder: str) -> DataFrame:
    """Store people, set name 'Updated_Name' for ids 1..500 by self-merge, read back by name."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    jobs.update_range(store, name, RANGE_LO, RANGE_HI, UPDATED_NAME)
    return store.read(name)


def delete_range(spark: SparkSession, folder: str) -> DataFrame:
    """Store people, delete ids 1..500 and report the rows left, read back by name."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    jobs.delete_range(store, name, RANGE_LO, RANGE_HI)
    return transforms.count_rows(store.read(name))


def add_new_column(spark: SparkSession, folder: str) -> DataFrame:
    """Store people, add new_column STRING and report the column count read back by name."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    jobs.add_new_column(store, name)
    return transforms.column_count_frame(store.read(name))


def table_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Store people; update ids 1..500; delete ids 251..750; add new_column; read back."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    return jobs.table_lifecycle(store, name)


def apply_change_batches(spark: SparkSession, folder: str) -> DataFrame:
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    return jobs.apply_change_batches(
        store, name, inputs.person_changes(spark, folder), quarantine=_new_name("change_quarantine")
    )


def resume_change_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply only the batches without a committed merge in the stored commit log."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    log_name = _new_name("table_commits")
    store.create_or_replace(inputs.read_input(spark, folder, "table_commits"), log_name)
    log = CommitLog(store, log_name, PEOPLE_TABLE_LABEL)
    return jobs.resume_change_batches(store, name, inputs.person_changes(spark, folder), log)


def merge_batches_in_order(spark: SparkSession, folder: str) -> DataFrame:
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    log = CommitLog(store, _new_name("merge_log"), PEOPLE_TABLE_LABEL)
    return jobs.merge_batches_in_order(store, name, inputs.person_changes(spark, folder), log)


def daily_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    log = CommitLog(store, _new_name("maintenance_log"), PEOPLE_TABLE_LABEL)
    return jobs.daily_maintenance(
        store, name, inputs.person_changes(spark, folder), inputs.delete_requests(spark, folder), log
    )


def apply_delete_requests(spark: SparkSession, folder: str) -> DataFrame:
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    return jobs.apply_delete_requests(
        store, name, inputs.delete_requests(spark, folder), ignored=_new_name("ignored_requests")
    )


def repair_repeated_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Store people and leave one row per id, the newest."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    return jobs.repair_repeated_ids(store, name, removed=_new_name("removed_people"))


def erase_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Store people, changes and landing lines, then carry out the erasure requests in all three."""
    store, people = _stored(spark, inputs.people(spark, folder), "people")
    changes, lines = _new_name("person_changes"), _new_name("landing_rows")
    store.create_or_replace(inputs.person_changes(spark, folder), changes)
    store.create_or_replace(inputs.landing_rows(spark, folder), lines)
    return jobs.erase_persons(store, people, changes, lines, inputs.delete_requests(spark, folder), review=_new_name("landing_review"))


def expire_table_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily maintenance, which makes a version per batch, and keep the newest five and the first, which has another name."""
    changes, requests = inputs.person_changes(spark, folder), inputs.delete_requests(spark, folder)
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    spark.catalog.createTable(_new_name("people_before").quoted, path=store.location(name), source="parquet", schema=store.read(name).schema)
    jobs.daily_maintenance(store, name, changes, requests, CommitLog(store, _new_name("maintenance_log"), PEOPLE_TABLE_LABEL))
    batches = enumerate([None, *jobs.batch_ids_of(changes, requests)])
    versions = upkeep.expire_table_versions(store, name, keep=5)
    return spark.createDataFrame(list(batches), "version int, batch_id int").join(versions, "version").select("version", "batch_id", "total", "kept")


def evolve_people_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Store people, then add and fill a column for every text field that only landing lines have."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    return upkeep.add_landing_fields(store, name, inputs.landing_rows(spark, folder))


def maintenance_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily maintenance and report each batch's counts next to the merge logged for it before."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    log = CommitLog(store, _new_name("maintenance_log"), PEOPLE_TABLE_LABEL)
    changes, requests = inputs.person_changes(spark, folder), inputs.delete_requests(spark, folder)
    counts = upkeep.maintain_with_counts(store, name, changes, requests, log, _new_name("maintenance_counts"))
    return upkeep.with_logged_merge(counts, inputs.read_input(spark, folder, "table_commits"), PEOPLE_TABLE_LABEL)


def refresh_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily maintenance and return the summary of people per city as it was after every batch."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    log = CommitLog(store, _new_name("maintenance_log"), PEOPLE_TABLE_LABEL)
    changes, requests = inputs.person_changes(spark, folder), inputs.delete_requests(spark, folder)
    return summaries.maintain_city_summary(store, name, changes, requests, log, _new_name("city_summary"))


def undo_source(spark: SparkSession, folder: str, source: str = "import") -> DataFrame:
    """Apply all changes to the stored people, then take back those of one source; returns the rows put in for that."""
    people, changes = inputs.people(spark, folder), inputs.person_changes(spark, folder)
    store, name = _stored(spark, people, "people")
    jobs.apply_change_batches(store, name, changes)
    return corrections.undo_source(store, name, people, changes, source)


def rebuild_people(spark: SparkSession, folder: str) -> DataFrame:
    """Store people, then work it out anew from its rows, the landing lines and the changes in order of time."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    return corrections.rebuild_people(store, name, inputs.landing_rows(spark, folder), inputs.person_changes(spark, folder))


def concurrent_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Store people, then carry out delete requests and set the latest names in two runs at the same time."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    changes, requests = inputs.person_changes(spark, folder), inputs.delete_requests(spark, folder)
    stage = _staging(spark, "latest_names")
    return corrections.run_together(
        store, name, [lambda rows: ranges.delete_in_ranges(rows, requests), lambda rows: ch.merge_latest_names(rows, changes, stage)]
    )


def pseudonymize_people(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Copy people and changes under pseudonyms; without a ``secret`` a new random one is used and forgotten."""
    people, changes = inputs.people(spark, folder), inputs.person_changes(spark, folder)
    copies = _new_name("people_copy"), _new_name("changes_copy")
    return corrections.pseudonymize_people(_store(spark, "pseudonyms"), people, changes, *copies, secret or secrets.token_bytes(32))


def apply_column_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Store people, then accept or reject each column request against it."""
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    decisions = jobs.apply_column_requests(
        store,
        name,
        inputs.read_input(spark, folder, "column_requests"),
        PEOPLE_TABLE_LABEL,
        decisions_table=_new_name("column_decisions"),
    )
    return decisions.select("request_id", "accepted")


def load_landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "landing")
    return jobs.load_landing_rows(
        store, inputs.landing_rows(spark, folder), _new_name("landing_records"), _new_name("landing_quarantine")
    )


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return landing.quarantined_lines(inputs.landing_rows(spark, folder))


def upsert_landing(spark: SparkSession, folder: str) -> DataFrame:
    store, name = _stored(spark, inputs.people(spark, folder), "people")
    return jobs.upsert_landing(
        store, name, inputs.landing_rows(spark, folder), quarantine=_new_name("landing_quarantine")
    )
