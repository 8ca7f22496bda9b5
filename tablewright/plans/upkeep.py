"""Upkeep of stored tables beyond their rows: versions, file sizes, schema, run reports and copies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted
from tablewright.operators import changes as ch
from tablewright.operators import copies, ranges
from tablewright.operators.history import numbered
from tablewright.operators.merge import merge_update, source
from tablewright.plans.commit_log import CommitLog
from tablewright.plans.jobs import batch_ids_of, batch_source, maintenance_touches, stage_batch_sources
from tablewright.sources import landing
from tablewright.sources.batch_states import BatchStates
from tablewright.sources.catalog import SINCE, UNTIL, TableName, TableStore

# -- versions --------------------------------------------------------------------


def version_sizes(store: TableStore, folders: list[str]) -> DataFrame:
    """``version`` (place in ``folders``) and ``total``, its number of rows."""
    counts, states = store.spark.createDataFrame([], "version int, total long"), {}
    for version, folder in enumerate(folders):
        state = store.state_of(folder)
        if state:
            states.setdefault(state[0], []).append((version, state[1]))
            continue
        rows = store.spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("total"))
        counts = counts.unionByName(rows.select(F.lit(version).alias("version"), "total"))
    for table, versions in states.items():
        parts = store.read(table).groupBy(SINCE, UNTIL).agg(F.count(F.lit(1)).alias("n"))
        shown = store.spark.createDataFrame(versions, "version int, batch long")
        rows = shown.join(parts, (F.col(SINCE) <= F.col("batch")) & (F.col(UNTIL) > F.col("batch")), "left")
        counts = counts.unionByName(rows.groupBy("version").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total")))
    return counts


def expire_table_versions(store: TableStore, table: TableName, keep: int = 5, min_age: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Remove superseded versions; per version that was there: ``version``, ``total`` rows and whether it is ``kept``."""
    folders = store.versions(table)
    sizes = store.stage(version_sizes(store, folders), "version_sizes")
    gone = set(store.expire_versions(table, keep, min_age))
    kept = store.spark.createDataFrame([(i, f not in gone) for i, f in enumerate(folders)], "version int, kept boolean")
    return sizes.join(kept, "version")


# -- file sizes ------------------------------------------------------------------


def compact_table(store: TableStore, table: TableName, by: str, max_rows: int = 1_000_000) -> DataFrame:
    """Rewrite a table partitioned by ``by``, each partition in as few files as ``max_rows`` per file allows.

    Returns per value of ``by`` the ``total`` rows and the number of ``files``.  Rows are numbered
    within their partition by where they are stored, so that every file but the last is full and a
    partition of any size is written by many tasks.
    """
    current = store.read(table)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = current.select(*map(quoted, current.columns), place.alias("_place"))
    rows = rows.withColumns({
        "_key": F.coalesce(F.col(quoted(by)).cast("string"), F.lit("NULL")),
        "_part": F.struct("_place.file", F.floor(F.col("_place.row") / 100_000).alias("block")),
    })
    filled = numbered(rows, "_key", "_part", ["_place"], "_number").withColumn("_file", F.floor((F.col("_number") - 1) / max_rows))
    compacted = filled.repartition("_key", "_file").select(*map(quoted, current.columns))
    store.replace_partitioned(compacted, table, by, max_rows)
    files = store.read(table).select(F.col(quoted(by)).alias(by), F.col("_metadata.file_path").alias("file"))
    per_file = files.groupBy(quoted(by), "file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(quoted(by)).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("files"))


# -- fields that the table lacks ---------------------------------------------------


def text_fields(lines: DataFrame, known: list[str]) -> DataFrame:
    """Per id and text member of valid landing lines that is not in ``known``, its latest value.

    Names are compared without regard to case and returned in lower case.
    """
    parsed = landing.parse_landing(landing.distinct_lines(lines).withColumn("_text", F.col("payload")))
    valid = landing.rows_where(parsed, F.col("reason").isNull(), ["id", "updated_at", "received_at", "file_name", "line_no", "_text"])
    valid = valid.withColumn("_json", F.parse_json("_text")).drop("_text")
    members = lines.sparkSession.sql(
        "select l.* except (_json), lower(m.key) as column_name, m.value::string as value "
        "from {lines} l, lateral variant_explode(l._json) m where schema_of_variant(m.value) = 'STRING'",
        lines=valid,
    )
    new = members.where(~F.col("column_name").isin([c.lower() for c in known]))
    latest = F.max_by("value", F.struct("updated_at", "received_at", "file_name", "line_no", "value"))
    return new.groupBy("id", "column_name").agg(latest.alias("value"))


def add_landing_fields(store: TableStore, table: TableName, lines: DataFrame) -> DataFrame:
    """Add a text column for every text field of the landing lines that the table lacks, and fill it.

    Returns ``id``, ``column_name`` and ``value`` of the filled fields, as the table has them now.
    """
    store.check_mutable(table)
    found = store.stage(text_fields(lines, store.read(table).columns), "landing_fields")
    names = sorted(row.column_name for row in found.select("column_name").distinct().collect())
    if not names:
        return found.where("false")
    store.add_columns(table, [(name, "STRING") for name in names])
    # One row per id with all its fields; no more of them than the table has new columns.
    fields = found.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("_fields"))
    fields = store.stage(fields.withColumnRenamed("id", "_field_id"), "fields_per_id")
    current = store.read(table)
    joined = current.join(fields, current["id"] == fields["_field_id"], "left")
    store.rewrite(joined.select(*(F.try_element_at("_fields", F.lit(c)).alias(c) if c in names else current[quoted(c)] for c in current.columns)), table)
    pairs = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(quoted(name)).alias("value")) for name in names))
    return store.read(table).select("id", F.inline(pairs)).where("value is not null")


# -- maintenance runs with counts and summaries ---------------------------------------

RUN_COUNTS = "run long, batch_id int, updated_rows long, deleted_rows long, remaining_rows long"
MAINTENANCE = "maintenance"


def maintain_batches(
    store: TableStore, table: TableName, changes: DataFrame, requests: DataFrame, log: CommitLog,
    keep: Callable[[int, int, dict[str, int], DataFrame], None],
) -> None:
    """Daily maintenance, one batch after the other, each with a call of ``keep``.

    ``keep`` gets the run's id, the batch, the numbers of rows ``updated``, ``deleted`` and
    ``remaining``, which are counted while the rows are written, and at least all rows that the batch
    changes, with ``_updated``, ``_deleted`` and ``_old_age``.  It is called before the table's name points at
    the batch's result, whose place carries the run's id.  So a run that was stopped goes on after the last batch that the
    table shows, and nothing kept is lost.
    """
    store.check_mutable(table)
    shown = store.current_run(table)
    if shown is not None and (unlogged := log.batch_of_run(shown, MAINTENANCE)) is not None:
        log.record([unlogged], MAINTENANCE, "committed", rows_written=store.read(table).count())
    done = {row.batch_id for row in log.committed_batches(MAINTENANCE).collect()}
    sources = stage_batch_sources(store, changes, f"{table.table}_sources")
    with_requests = set(batch_ids_of(ranges.applicable_ranges(requests)))
    pending = [b for b in batch_ids_of(changes, requests) if b not in done]
    if not pending:
        return
    first_run = log.record(pending, MAINTENANCE, "started")
    remaining = store.read(table).count()
    states = BatchStates(store, table, pending, maintenance_touches(store.read(table), sources, requests))
    for run, batch_id in enumerate(pending, first_run):
        started = dt.datetime.now(dt.timezone.utc)
        current = states.rows(batch_id).withColumns({"_updated": F.lit(False), "_old_age": F.col("age")})
        values = {"name": "name", "age": F.coalesce(source("age"), F.col("age")), "_updated": F.lit(True)}
        merged = merge_update(current, batch_source(sources, batch_id), ["id"], values, unique_source=True)
        if batch_id in with_requests:
            marked = ranges.marked_in_ranges(merged, requests.where(F.col("batch_id") == batch_id), "_deleted")
        else:
            marked = merged.withColumn("_deleted", F.lit(False))
        seen = Observation()
        # After the last exchange, where a task that runs again is not counted twice.
        observed = states.filed(marked, batch_id).observe(seen, F.count_if("_updated").alias("updated"), F.count_if("_deleted").alias("deleted"))

        def before_pointing(
            path: str, run: int = run, batch_id: int = batch_id, seen: Observation = seen, marked: DataFrame = marked, before: int = remaining
        ) -> None:
            keep(run, batch_id, seen.get | {"remaining": before - seen.get["deleted"]}, marked)

        states.write(observed.where("not _deleted").drop("_updated", "_old_age", "_deleted"), batch_id, before_pointing, run)
        remaining -= seen.get["deleted"]
        log.record([batch_id], MAINTENANCE, "committed", started, remaining)


def maintain_with_counts(
    store: TableStore, table: TableName, changes: DataFrame, requests: DataFrame, log: CommitLog, counts: TableName
) -> DataFrame:
    """Daily maintenance that also tells, per batch, the rows updated, deleted and left."""

    def keep(run: int, batch_id: int, seen: dict[str, int], marked: DataFrame) -> None:
        row = (run, batch_id, seen["updated"], seen["deleted"], seen["remaining"])
        store.append(store.spark.createDataFrame([row], RUN_COUNTS), counts)

    maintain_batches(store, table, changes, requests, log, keep)
    return last_counts(store, counts)


def last_counts(store: TableStore, counts: TableName) -> DataFrame:
    """Per batch what its last run counted; an earlier one did not get as far as the table."""
    rows = store.read(counts) if store.exists(counts) else store.spark.createDataFrame([], RUN_COUNTS)
    last = rows.groupBy("batch_id").agg(F.max(F.struct("run", "updated_rows", "deleted_rows", "remaining_rows")).alias("last"))
    return last.select("batch_id", "last.updated_rows", "last.deleted_rows", "last.remaining_rows")


def with_logged_merge(counts: DataFrame, log: DataFrame, table_label: str) -> DataFrame:
    """Put the last logged merge of each batch next to its counts."""
    merges = log.where((F.col("operation") == "merge") & (F.lower("table_name") == table_label.lower()))
    last = merges.groupBy("batch_id").agg(F.max(F.struct("started_at", "commit_id", "status", "rows_written")).alias("last"))
    return counts.join(last, "batch_id", "left").select(
        *counts.columns, F.col("last.commit_id").alias("logged_commit_id"), F.col("last.status").alias("logged_status"),
        F.col("last.rows_written").alias("logged_rows"),
    )


# -- copies ---------------------------------------------------------------------------

PART = "_part"


def store_copy(store: TableStore, rows: DataFrame, copy: TableName, parts: int = 256) -> None:
    """Store rows under ``copy``, dealt by id into ``parts`` folders that can be mended one by one."""
    store.replace_partitioned(rows.withColumn(PART, copies.part_of("id", parts)), copy, PART)


def repair_copy(store: TableStore, original: DataFrame, copy: TableName, parts: int = 256) -> DataFrame:
    """Make a copy that ``store_copy`` stored equal to ``original`` again.

    Parts whose checksums agree are neither read row by row nor written.  Returns per id, NULL among them,
    how many rows were missing and how many too many.
    """
    stored = store.read(copy)
    ours, theirs = (copies.checksums(rows.withColumn(PART, copies.part_of("id", parts)), PART, original.columns) for rows in (original, stored))
    sums = ours.join(theirs.withColumnRenamed("checksum", "stored"), PART, "full_outer")
    wrong = sums.where(~F.col("checksum").eqNullSafe(F.col("stored"))).select(PART, F.col("checksum").isNotNull().alias("filled"), F.col("stored").isNotNull().alias("there"))
    wrong = wrong.collect()  # no more rows than there are parts
    here = original.withColumn(PART, copies.part_of("id", parts)).where(F.col(PART).isin([row[PART] for row in wrong]))
    there = stored.where(F.col(PART).isin([row[PART] for row in wrong]))
    report = store.stage(copies.differing_ids(here, there, original.columns), "copy_differences")
    if wrong:
        store.replace_parts(here, copy, PART, {row[PART]: (row.filled, row.there) for row in wrong})
    return report
