"""Maintenance jobs on a stored table.

Each job takes the session, the table's name and its parameters, changes the
stored table through a staged write (see ``sources.catalog``) and returns what
it reports.  A later read by name sees the change.  Jobs that rewrite rows
refuse managed, partitioned, bucketed and non-Parquet tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import prefix_label, quoted
from tablewright.operators import changes as ch
from tablewright.operators import ranges
from tablewright.operators.merge import merge_update
from tablewright.operators.transforms import count_columns, delete_between, filter_between, project_literal
from tablewright.plans.commit_log import CommitLog
from tablewright.sources import landing
from tablewright.sources.batch_states import BatchStates
from tablewright.sources.catalog import TableName, TableStore


def generate_rows(spark: SparkSession, n: int, prefix: str = "Name_") -> DataFrame:
    """Rows (i, prefix + i, i) for i in 1..n as ``id INT, name STRING, age INT``.

    Rows are made on the executors from ``spark.range``; nothing is built on
    the driver.
    """
    ids = spark.range(1, n + 1).select(F.col("id").cast("int").alias("i"))
    return ids.select(F.col("i").alias("id"), prefix_label(F.col("i"), prefix).alias("name"), F.col("i").alias("age"))


def seed_table(store: TableStore, table: TableName, n: int = 5000) -> None:
    """Create or reset ``table`` with ``n`` generated rows; repeating it gives the same table."""
    store.create_or_replace(generate_rows(store.spark, n), table)


@dataclass
class Inspection:
    total: int
    column_count: int
    preview: list


def inspect_table(store: TableStore, table: TableName, preview: int = 20, show: bool = True) -> Inspection:
    """Row count, column count and a preview of up to ``preview`` rows in no set order.

    Reading changes nothing.  With ``show`` the preview is printed as
    ``DataFrame.show`` prints it (cells shortened to 20 characters).
    """
    df = store.read(table)
    total = df.count()
    rows = df.limit(preview).collect()
    if show:
        df.show(preview)
    return Inspection(total=total, column_count=count_columns(df), preview=rows)


def update_range(store: TableStore, table: TableName, lo: int, hi: int, value: str = "Updated_Name") -> None:
    """Self-merge: rows with lo <= id <= hi get ``name = value``.

    The source is the table's own rows in the range projected to
    (id, value), matched on id.  An id in the range that occurs on two rows
    matches two source rows: the write fails and the table is unchanged.
    """
    store.check_mutable(table)
    current = store.read(table)
    src = project_literal(filter_between(current, "id", lo, hi), ["id"], {"name": value})
    merged = merge_update(current, src, ["id"], {"name": "name"}, stage=lambda rows: store.stage(rows, "merge_source"))
    store.rewrite(merged, table)


def delete_range(store: TableStore, table: TableName, lo: int, hi: int) -> int:
    """Delete rows with lo <= id <= hi (NULL ids stay) and return the rows left, read back by name."""
    store.check_mutable(table)
    store.rewrite(delete_between(store.read(table), "id", lo, hi), table)
    return store.read(table).count()


def add_new_column(store: TableStore, table: TableName, column: str = "new_column", dtype: str = "STRING") -> int:
    """Add a nullable column without rewriting data; return the column count read back by name."""
    store.add_columns(table, [(column, dtype)])
    return count_columns(store.read(table))


def table_lifecycle(store: TableStore, table: TableName) -> DataFrame:
    """Update ids 1..500, delete ids 251..750, add ``new_column``; each step is committed before the next."""
    update_range(store, table, 1, 500)
    delete_range(store, table, 251, 750)
    add_new_column(store, table)
    return store.read(table)


def replace_table(store: TableStore, table: TableName, df: DataFrame) -> DataFrame:
    """Create or replace ``table`` with ``df``, rows and schema both; return it read back."""
    store.create_or_replace(df, table)
    return store.read(table)


# -- change sets --------------------------------------------------------------


def apply_change_batches(
    store: TableStore, table: TableName, changes: DataFrame, quarantine: TableName | None = None
) -> DataFrame:
    """Apply every change batch at once (latest valid change per id) and rewrite the table.

    Invalid change rows are written to ``quarantine`` when given.
    """
    store.check_mutable(table)
    if quarantine is not None:
        store.create_or_replace(ch.invalid_changes(changes), quarantine)
    _apply_staged(store, table, changes)
    return store.read(table)


def _apply_staged(store: TableStore, table: TableName, changes: DataFrame, run: int | None = None) -> None:
    """Rewrite ``table`` with ``changes`` applied, computing the per-id winners once.

    The winners feed both the update join and the insert check; staging them
    keeps the change set to one scan and one shuffle.
    """
    winners = store.stage(ch.change_winners(changes), "winners")
    store.rewrite(ch.apply_winners(store.read(table), winners), table, run=run)


def resume_change_batches(
    store: TableStore, table: TableName, changes: DataFrame, log: CommitLog
) -> DataFrame:
    """Apply the batches without a committed merge in ``log``, then log each as committed.

    The table's new folder carries the run's id, so pointing the table at it is
    what commits the run.  A run stopped before its 'committed' rows were appended
    is logged first; its batches are not applied again among newer ones.
    """
    store.check_mutable(table)
    stopped = store.current_run(table)
    if stopped is not None and (unlogged := log.unlogged_batches(stopped, "merge")):
        log.record(unlogged, "merge", "committed", rows_written=store.read(table).count())
    # At most one id per batch (one a day): small enough to filter with, and the
    # filter is pushed into the scan of the change set.
    done = sorted(r.batch_id for r in log.committed_batches("merge").collect())
    pending = changes.where(F.col("batch_id").isNull() | ~F.col("batch_id").isin(done)) if done else changes
    batch_ids = sorted(r.batch_id for r in pending.select("batch_id").distinct().collect() if r.batch_id is not None)
    if not batch_ids:
        return store.read(table)
    started = dt.datetime.now(dt.timezone.utc)
    run = log.record(batch_ids, "merge", "started", started_at=started)
    _apply_staged(store, table, pending, run)
    log.record(batch_ids, "merge", "committed", started_at=started, rows_written=store.read(table).count())
    return store.read(table)


def batch_ids_of(*frames: DataFrame) -> list[int]:
    ids = frames[0].select("batch_id")
    for f in frames[1:]:
        ids = ids.union(f.select("batch_id"))
    return sorted(r.batch_id for r in ids.where(F.col("batch_id").isNotNull()).distinct().collect())


def run_batches(
    store: TableStore,
    table: TableName,
    batch_ids: list[int],
    step: Callable[[DataFrame, int], DataFrame],
    log: CommitLog,
    operation: str,
    touches: DataFrame | None = None,
) -> DataFrame:
    """Run ``step`` per batch in ascending order, one committed table state and log entry each.

    A restarted run resumes at the first batch without a committed entry and
    runs every later batch again in order.  Skipping a later batch that was
    logged out of order would apply an earlier batch on top of it; running
    the tail again is safe because the steps (update-only merges, deletes)
    give the same table when a suffix of them is replayed in order.  For the
    same reason a batch's log entry may be written while the next batch is
    already running: at most one entry is in flight, and a run that stops
    before it lands only replays that batch.  Each step reads the table as
    the previous step left it, which also cuts the plan's lineage.

    With ``touches`` (see ``BatchStates``) a step gets only the rows that its batch may change.
    """
    store.check_mutable(table)
    done = {r.batch_id for r in log.committed_batches(operation).collect()}
    pending = [b for b in batch_ids if b not in done]
    if not pending:
        return store.read(table)
    batches = [b for b in batch_ids if b >= pending[0]]
    states = BatchStates(store, table, batches, touches)
    with ThreadPoolExecutor(max_workers=1, thread_name_prefix="commit-log") as logger:
        in_flight = None
        for b in batches:
            started = dt.datetime.now(dt.timezone.utc)
            states.write(states.filed(step(states.rows(b), b), b), b)
            if in_flight is not None:
                in_flight.result()
            in_flight = logger.submit(log.record, [b], operation, "committed", started)
        in_flight.result()
    return store.read(table)


def stage_batch_sources(store: TableStore, changes: DataFrame, label: str) -> DataFrame:
    """Write every batch's update-merge source once, partitioned by batch_id.

    One aggregation over all changes replaces one scan of the whole change
    set per batch; each step then reads only its own partition.
    """
    rows = ch.valid_changes(changes).where(F.col("op") == "update")
    agg = rows.groupBy("batch_id", "id").agg(
        F.max_by(F.struct("name", "age"), F.struct("changed_at", "change_id")).alias("s")
    )
    sources = agg.select("batch_id", "id", "s.name", "s.age")
    return store.stage(sources, label, partition_by=["batch_id"])


def merge_batches_in_order(store: TableStore, table: TableName, changes: DataFrame, log: CommitLog) -> DataFrame:
    """Update-only merges, one per batch in batch_id order; later batches overwrite earlier ones."""
    sources = stage_batch_sources(store, changes, f"{table.table}_sources")

    def step(current: DataFrame, b: int) -> DataFrame:
        src = batch_source(sources, b)
        return ch.merge_batch_source(current, src, unique_source=True)

    return run_batches(store, table, batch_ids_of(changes), step, log, "merge", sources.select("id", "batch_id"))


def maintenance_touches(people: DataFrame, sources: DataFrame, requests: DataFrame) -> DataFrame:
    """``id`` and ``batch_id`` wherever daily maintenance may update the rows of an id, or deletes them."""
    return sources.select("id", "batch_id").unionByName(ranges.first_covering_batch(people, requests))


def batch_source(sources: DataFrame, batch_id: int) -> DataFrame:
    return sources.where(F.col("batch_id") == batch_id).drop("batch_id")


def daily_maintenance(
    store: TableStore, table: TableName, changes: DataFrame, requests: DataFrame, log: CommitLog
) -> DataFrame:
    """Per batch in order: merge that batch's updates, then apply that batch's delete requests."""
    sources = stage_batch_sources(store, changes, f"{table.table}_sources")
    with_requests = set(batch_ids_of(ranges.applicable_ranges(requests)))

    def step(current: DataFrame, b: int) -> DataFrame:
        src = batch_source(sources, b)
        merged = ch.merge_batch_source(current, src, unique_source=True)
        if b not in with_requests:
            return merged
        return ranges.delete_in_ranges(merged, requests.where(F.col("batch_id") == b))

    touches = maintenance_touches(store.read(table), sources, requests)
    return run_batches(store, table, batch_ids_of(changes, requests), step, log, "maintenance", touches)


def apply_delete_requests(
    store: TableStore, table: TableName, requests: DataFrame, ignored: TableName | None = None
) -> DataFrame:
    """Delete rows whose id lies in any applicable request's closed range.

    Requests with a NULL bound or lo > hi are ignored and written to
    ``ignored`` when given.
    """
    store.check_mutable(table)
    if ignored is not None:
        store.create_or_replace(ranges.ignored_requests(requests), ignored)
    store.rewrite(ranges.delete_in_ranges(store.read(table), requests), table)
    return store.read(table)


# -- repairs and erasure --------------------------------------------------------

# Which of the rows that share an id is newest; on equal times the greatest row.
NEWEST_FIRST_BY = ("updated_at", "name", "age", "balance", "note", "tags", "address")


def newest_rows(people: DataFrame, columns: list[str]) -> DataFrame:
    """One row per id, its newest, with ``columns``; rows without an id are left out."""
    newest = F.max_by(F.struct(*map(quoted, columns)), F.struct(*NEWEST_FIRST_BY)).alias("row")
    return people.where("id is not null").groupBy("id").agg(newest).select("row.*")


def repair_repeated_ids(store: TableStore, table: TableName, removed: TableName | None = None) -> DataFrame:
    """Leave one row per id, the newest, and write the others to ``removed`` when given.

    Rows without an id all stay.  Only rows with a repeated id are compared and moved.
    """
    store.check_mutable(table)
    current = store.read(table)
    repeated = current.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    rows = store.stage(current.join(repeated, "id", "left_semi"), "repeated_ids")
    kept = store.stage(newest_rows(rows, current.columns), "newest_rows")
    if removed is not None:
        store.create_or_replace(rows.exceptAll(kept), removed)
    store.rewrite(current.join(kept.select("id"), "id", "left_anti").select(*map(quoted, current.columns)).unionByName(kept), table)
    return store.read(table)


def erase_persons(
    store: TableStore, people: TableName, changes: TableName, lines: TableName, requests: DataFrame, review: TableName | None = None
) -> DataFrame:
    """Remove the persons of all erasure requests from the table, its change set and its landing lines.

    Returns, per table, the rows removed and left.  Landing lines that are no JSON object may
    name a person all the same; they stay and are written to ``review`` when given.

    Superseded versions still hold the erased rows.  Those that ``store`` wrote are removed,
    unless another name points at them; older ones have to be removed by whoever keeps them.
    """
    for table in (people, changes, lines):
        store.check_mutable(table)
    requests = requests.where(F.col("reason") == "erasure_request")
    landed = store.stage(landing.with_person_id(store.read(lines)), "landing_ids")
    if review is not None:
        store.create_or_replace(landed.where("not is_object").drop("person_id", "is_object"), review)
    report = []
    for label, table, rows, id_col in (
        ("people", people, store.read(people), "id"),
        ("person_changes", changes, store.read(changes), "id"),
        ("landing_rows", lines, landed, "person_id"),
    ):
        before = rows.count()
        kept = ranges.delete_in_ranges(rows, requests, id_col=id_col)
        store.rewrite(kept.select(*map(quoted, store.read(table).columns)), table)
        left = store.read(table).count()
        report.append((label, before - left, left))
        store.expire_versions(table, keep=1)
    store.drop_staged("landing_ids")
    return store.spark.createDataFrame(report, "table_name string, removed_rows long, remaining_rows long")


# -- schema requests ----------------------------------------------------------


def accepted_type(text: str | None) -> str | None:
    """The DDL text of a column type that a stored table can hold, or None.

    The text must be a type by itself: ``BIG INT`` alone would pass as a field ``BIG``.
    """
    if text is None or not text.strip():
        return None
    try:
        ddl = T.DataType.fromDDL(f"array<{text}>").elementType.simpleString()
    except Exception:
        return None
    return None if re.search(r"\b(interval|void)\b", ddl) else ddl


def column_request_decisions(requests: DataFrame, existing: list[str], table_label: str) -> DataFrame:
    """Accept or reject column requests in request_id order.

    Accepted when the request names ``table_label`` (case ignored), the column
    name is not empty and has no white space, the type parses, and no column
    of that name exists, case ignored, counting earlier accepted requests.
    Output: request_id, column_name, column_type, accepted, reason.
    """
    spark = requests.sparkSession
    types = [r.column_type for r in requests.select("column_type").distinct().collect()]
    type_map = spark.createDataFrame(
        [(t, accepted_type(t)) for t in types if t is not None], "column_type string, ddl string"
    )
    existing_df = spark.createDataFrame([(c.lower(),) for c in existing], "lname string")
    base = (
        requests.join(type_map, "column_type", "left")
        .join(existing_df, F.lower(F.col("column_name")) == F.col("lname"), "left")
        .withColumn(
            "reason",
            F.when(F.lower(F.col("table_name")) != F.lit(table_label.lower()), F.lit("other table"))
            .when(F.col("column_name") == "", F.lit("empty name"))
            .when(F.col("column_name").rlike(r"(?U)\s"), F.lit("white space in name"))
            .when(F.col("ddl").isNull(), F.lit("unknown type"))
            .when(F.col("lname").isNotNull(), F.lit("column exists")),
        )
    )
    first = F.min(F.when(F.col("reason").isNull(), F.col("request_id"))).over(
        Window.partitionBy(F.lower(F.col("column_name")))
    )
    decided = base.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & (F.col("request_id") != first), F.lit("column exists")).otherwise(
            F.col("reason")
        ),
    )
    return decided.select(
        "request_id",
        "column_name",
        F.col("ddl").alias("column_type"),
        F.col("reason").isNull().alias("accepted"),
        "reason",
    )


def apply_column_requests(
    store: TableStore,
    table: TableName,
    requests: DataFrame,
    table_label: str,
    decisions_table: TableName | None = None,
) -> DataFrame:
    """Decide every request, add the accepted columns in request order, record the decisions."""
    decisions = column_request_decisions(requests, store.read(table).columns, table_label)
    if decisions_table is not None:
        store.create_or_replace(decisions, decisions_table)
        decisions = store.read(decisions_table)
    accepted = decisions.where("accepted").orderBy("request_id").select("column_name", "column_type").collect()
    if accepted:
        store.add_columns(table, [(r.column_name, r.column_type) for r in accepted])
    return decisions


# -- landing files -----------------------------------------------------------


def load_landing_rows(
    store: TableStore, lines: DataFrame, records: TableName, quarantine: TableName
) -> DataFrame:
    """Validate landing lines; store the typed records and the quarantined lines.

    Lines are de-duplicated and parsed once into a staged result that both
    tables are then written from.
    """
    parsed = store.stage(_parsed_for_staging(lines), "landing_parsed")
    store.create_or_replace(landing.rows_where(parsed, F.col("reason").isNull(), landing.RECORD_COLUMNS), records)
    store.create_or_replace(
        landing.rows_where(parsed, F.col("reason").isNotNull(), ("file_name", "line_no", "payload", "reason")),
        quarantine,
    )
    return store.read(records)


def _parsed_for_staging(lines: DataFrame) -> DataFrame:
    """Parsed, de-duplicated lines; the raw payload is kept only where the quarantine needs it."""
    parsed = landing.parse_landing(landing.distinct_lines(lines))
    return parsed.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))


def landing_winners(lines: DataFrame) -> DataFrame:
    """Per id, the valid landing record with the greatest (updated_at, received_at, file_name, line_no)."""
    return winners_of_parsed(landing.parse_landing(landing.distinct_lines(lines)))


def winners_of_parsed(parsed: DataFrame) -> DataFrame:
    """``landing_winners`` from lines already parsed by ``sources.landing.parse_landing``."""
    values = ["name", "age", "balance", "tags", "address", "updated_at"]
    valid = landing.rows_where(
        parsed, F.col("reason").isNull(), ["id", *values, "received_at", "file_name", "line_no"]
    )
    order = F.struct("updated_at", "received_at", "file_name", "line_no")
    agg = valid.groupBy("id").agg(F.max_by(F.struct(*values), order).alias("w"))
    return agg.select("id", *(F.col(f"w.{c}").alias(c) for c in values))


def upsert_records(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace every target row whose id has a winner (keeping ``note``); insert the other winners."""
    values = [c for c in winners.columns if c != "id"]
    w = winners.select(F.col("id").alias("_w_id"), F.struct(*values).alias("_w"))
    joined = target.join(w, target["id"] == w["_w_id"], "left")
    hit = F.col("_w_id").isNotNull()
    types = dict(target.dtypes)
    replaced = joined.select(
        *(
            (F.when(hit, F.col(f"_w.{c}")).otherwise(target[c]).cast(types[c]) if c in values else target[quoted(c)]).alias(c)
            for c in target.columns
        )
    )
    matched = target.select("id").join(winners.select("id"), "id", "left_semi")
    new = winners.join(matched, "id", "left_anti")
    inserts = new.select(*((F.col(c) if c in winners.columns else F.lit(None)).cast(types[c]).alias(c) for c in target.columns))
    return replaced.unionByName(inserts)


def upsert_landing(
    store: TableStore, table: TableName, lines: DataFrame, quarantine: TableName | None = None
) -> DataFrame:
    """Upsert the winning valid landing record per id into the table; rerunning changes nothing."""
    store.check_mutable(table)
    parsed = store.stage(_parsed_for_staging(lines), "landing_parsed")
    if quarantine is not None:
        store.create_or_replace(
            landing.rows_where(parsed, F.col("reason").isNotNull(), ("file_name", "line_no", "payload", "reason")),
            quarantine,
        )
    winners = store.stage(winners_of_parsed(parsed), "landing_winners")
    store.rewrite(upsert_records(store.read(table), winners), table)
    return store.read(table)
