"""Structured Streaming jobs that keep the maintained table and its reports current.

Every job reads a stream (any source: files landing in a folder, a message
queue, a table's change feed), keeps its progress in a checkpoint folder and
writes exactly once:

* ``foreachBatch`` sinks write each micro-batch to a folder named after its
  epoch with ``overwrite``, so an epoch replayed after a restart replaces its
  own output instead of adding to it;
* table changes go through the staged writes of ``sources.catalog`` and are
  idempotent (a replayed epoch applies the same change again with the same
  result).

Repeated rows are removed with Spark's streaming de-duplication, whose state
lives in the checkpoint and, while a query runs, on the executors' disks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from tablewright.functions.columns import is_late_change, is_valid_change
from tablewright.operators import changes as ch
from tablewright.operators import ranges
from tablewright.operators.merge import merge_update
from tablewright.sources import inputs, landing
from tablewright.sources.catalog import TableName, TableStore

CHANGE_SCHEMA, REQUEST_SCHEMA, LANDING_SCHEMA = inputs.CHANGE_SCHEMA, inputs.REQUEST_SCHEMA, inputs.LANDING_SCHEMA

# What ``changes.invalid_changes`` and ``ranges.ignored_requests`` report.
INVALID_CHANGE_SCHEMA = T.StructType(
    [f for f in CHANGE_SCHEMA.fields if f.name in ("change_id", "batch_id", "id", "op")] + [T.StructField("reason", T.StringType())]
)
IGNORED_REQUEST_SCHEMA = T.StructType(REQUEST_SCHEMA.fields + [T.StructField("status", T.StringType())])


#: State on each executor's disk, with one bound on the memory of all its stores, however large the state.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # would look up every row once more
}


class _StateSettings:
    """Start a query with ``STATE_STORE`` and ``n`` state partitions, leaving the session's settings as they were.

    A streaming query copies the session's configuration when it starts and
    its checkpoint fixes the kind of store and the number of partitions from
    then on, so the settings only need to hold around ``start()``.
    """

    def __init__(self, spark: SparkSession, n: int | None):
        self.spark, self.old = spark, {}
        self.settings = STATE_STORE | ({"spark.sql.shuffle.partitions": str(n)} if n else {})

    def __enter__(self):
        self.old = {key: self.spark.conf.get(key, None) for key in self.settings}
        for key, value in self.settings.items():
            self.spark.conf.set(key, value)
        return self

    def __exit__(self, *exc):
        for key, value in self.old.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` (an explicit schema, no inference)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


class EpochSink:
    """Exactly-once folder sink for ``foreachBatch``: epoch n writes ``<path>/epoch=n``.

    Rewriting an epoch replaces its folder, so a replay after a restart never
    duplicates rows.  ``latest`` resolves keyed updates by taking each key's
    row from the greatest epoch.
    """

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, epoch_id: int) -> None:
        """Write one micro-batch; an empty one (such as a watermark-only batch) writes nothing.

        The micro-batch is computed once: it is kept on disk while it is
        checked and written, so stateful steps before the sink run once.
        """
        batch = df.persist(StorageLevel.DISK_ONLY)
        try:
            if not batch.isEmpty():
                self.replace(batch, epoch_id)
        finally:
            batch.unpersist()

    def replace(self, df: DataFrame, epoch_id: int) -> None:
        """Write an epoch's rows as they are computed, for rows that no stateful step of the stream makes."""
        df.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows written so far, with their ``epoch``."""
        schema = T.StructType(self.schema.fields + [T.StructField("epoch", T.LongType())])
        try:
            return spark.read.schema(schema).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return spark.createDataFrame([], schema)

    def rows(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).drop("epoch")

    def latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """Per key, the row written by the greatest epoch."""
        values = [c for c in self.schema.names if c not in keys]
        agg = self.read(spark).groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
        return agg.select(*keys, *(F.col(f"v.{c}").alias(c) for c in values))


# -- hourly change counts --------------------------------------------------------

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("changes", T.LongType()),
    ]
)


def hourly_change_counts(changes: DataFrame, lateness: str = "24 hours") -> DataFrame:
    """Changes per UTC hour of changed_at, each message once, rows later than the watermark dropped.

    The watermark trails the greatest changed_at seen by ``lateness``.  A row
    is late when its hour ends at or before the watermark Spark applies to
    its micro-batch: that of the previous micro-batch.  When data arrives
    with pauses, Spark runs a watermark-only micro-batch in between, so the
    watermark applied is the greatest changed_at of all earlier data minus
    ``lateness``.  De-duplication is keyed on the message and its hour, so
    both stateful steps judge lateness by the hour's end and evict their
    state together.
    """
    hours = changes.withWatermark("changed_at", lateness).withColumn("window", F.window("changed_at", "1 hour"))
    return (
        hours.dropDuplicates(["change_id", "window"])
        .groupBy("window")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "changes")
    )


def start_hourly_change_counts(
    changes: DataFrame, sink: EpochSink, checkpoint: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Run ``hourly_change_counts``; each micro-batch's updated hours go to ``sink``.

    ``state_partitions`` sets how many partitions hold the de-duplication and
    count state (fixed by the checkpoint at the first start).
    """
    writer = (
        hourly_change_counts(changes)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink.write)
    )
    with _StateSettings(changes.sparkSession, state_partitions):
        return writer.start()


def read_hourly_change_counts(spark: SparkSession, sink: EpochSink) -> DataFrame:
    """Current count of every hour: the latest update written for it."""
    return sink.latest(spark, ["window_start"]).select(*HOURLY_SCHEMA.names)


# -- batch statistics ----------------------------------------------------------------

MESSAGE_SCHEMA = T.StructType(
    [f for f in CHANGE_SCHEMA.fields if f.name in ("change_id", "batch_id", "id")]
    + [T.StructField("late", T.BooleanType()), T.StructField("invalid", T.BooleanType())]
)
BATCH_ROWS_SCHEMA = T.StructType([T.StructField("batch_id", T.IntegerType()), T.StructField("rows", T.LongType())])
BATCH_ID_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("distinct_rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("invalid_rows", T.LongType()),
    ]
)


class BatchStats:
    """``foreachBatch`` handler that keeps batch statistics current.

    An epoch adds its raw rows per batch, and per (batch, id) those messages that no earlier epoch
    read: a copy that arrives later counts in ``rows`` but not again in the distinct counts.  State
    is what each epoch wrote.  One that runs again reads only earlier ones and replaces its own.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.messages = EpochSink(f"{folder}/messages", MESSAGE_SCHEMA)
        self.rows = EpochSink(f"{folder}/rows", BATCH_ROWS_SCHEMA)
        self.ids = EpochSink(f"{folder}/ids", BATCH_ID_SCHEMA)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        flags = [is_late_change().alias("late"), (~is_valid_change()).alias("invalid")]
        self.messages.replace(batch.select("change_id", "batch_id", "id", *flags), epoch_id)
        read = self.messages.read(self.spark)
        now = read.where(F.col("epoch") == epoch_id).drop("epoch")
        earlier = read.where(F.col("epoch") < epoch_id).select(F.col("change_id").alias("known"))
        self.rows.replace(now.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")), epoch_id)
        new = now.dropDuplicates(["change_id"]).join(earlier, F.col("change_id").eqNullSafe(F.col("known")), "left_anti")
        per_id = new.groupBy("batch_id", "id").agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.col("late").cast("long")).alias("late_rows"),
            F.sum(F.col("invalid").cast("long")).alias("invalid_rows"),
        )
        self.ids.replace(per_id, epoch_id)

    def read(self) -> DataFrame:
        """The batch statistics as of the last completed micro-batch."""
        counts = [F.sum(c).alias(c) for c in ("distinct_rows", "late_rows", "invalid_rows")]
        per_batch = self.ids.rows(self.spark).groupBy("batch_id", "id").agg(*counts).groupBy("batch_id").agg(
            F.sum("distinct_rows").alias("distinct_rows"),
            F.count("id").alias("distinct_ids"),
            F.sum("late_rows").alias("late_rows"),
            F.sum("invalid_rows").alias("invalid_rows"),
            F.max(F.when(F.col("id").isNotNull(), F.col("distinct_rows"))).alias("max_per_id"),
        )
        rows = self.rows.rows(self.spark).groupBy("batch_id").agg(F.sum("rows").alias("rows"))
        return rows.join(per_batch, "batch_id").select(
            "batch_id",
            "rows",
            "distinct_rows",
            "distinct_ids",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            "late_rows",
            "invalid_rows",
            "max_per_id",
        )


def start_batch_stats(changes: DataFrame, stats: BatchStats, checkpoint: str) -> StreamingQuery:
    return changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(stats).start()


# -- applying changes to the table --------------------------------------------------


class ChangeApplier:
    """``foreachBatch`` handler that keeps a stored table equal to base + all changes so far.

    State is the mergeable winner state of every change seen (one row per
    id), stored as its own table.  Each micro-batch folds its changes into the
    state; only ids changed in the micro-batch can change in the table, so the
    new table is the current one without those ids plus the base snapshot's
    rows of those ids with their merged winners applied.  The result does not
    depend on arrival order or micro-batch boundaries, and a replayed
    micro-batch changes nothing.  Invalid change rows are quarantined.
    Changed ids, their winners and their rows are each written before the next step
    reads them, so no task has to sort for all joins of a micro-batch at once.

    Another job may add columns in between, which the base then gets, too.  If it rewrote the
    table, the table as it stands becomes the new base.  The changes applied so far are then
    *settled*: they are not applied again, so what that job did stays, but a message that is
    older than an id's settled change still comes too late.  The base table's properties
    name the version folders written here, each noted before the table points at it.
    """

    OWN_VERSIONS = "tablewright.stream.versions"

    def __init__(self, store: TableStore, table: TableName, base: TableName, state: TableName, quarantine: EpochSink):
        self.store = store
        self.table = table
        self.base = base
        self.state = state
        self.settled = TableName.of(state.catalog, state.database, state.table + "_settled")
        self.quarantine = quarantine

    @classmethod
    def create(cls, store: TableStore, table: TableName, quarantine: EpochSink) -> "ChangeApplier":
        """Snapshot the table's current folder as the base (no copy); reuse it on restart."""
        base = TableName.of(table.catalog, table.database, table.table + "_stream_base")
        state = TableName.of(table.catalog, table.database, table.table + "_stream_state")
        applier = cls(store, table, base, state, quarantine)
        if not store.exists(base):
            applier._take_base()
        return applier

    def _version(self) -> str:
        return self.store.location(self.table).rstrip("/").rsplit("/", 1)[-1]

    def _note_versions(self, *versions: str) -> None:
        self.store.spark.sql(f"ALTER TABLE {self.base.quoted} SET TBLPROPERTIES ('{self.OWN_VERSIONS}' = '{' '.join(versions)}')")

    def _take_base(self) -> None:
        """Make the table's current version the base and settle earlier changes."""
        known = [self.store.read(name) for name in (self.state, self.settled) if self.store.exists(name)]
        if known:
            self.store.create_or_replace(ch.merge_winner_states(*known), self.settled)
        for name in (self.state, self.base):
            self.store.spark.sql(f"DROP TABLE IF EXISTS {name.quoted}")
        self.store.spark.catalog.createTable(
            self.base.quoted, path=self.store.location(self.table), source="parquet", schema=self.store.read(self.table).schema
        )
        self._note_versions(self._version())

    def _follow_other_jobs(self) -> None:
        properties = {r.key: r.value for r in self.store.spark.sql(f"SHOW TBLPROPERTIES {self.base.quoted}").collect()}
        own = properties.get(self.OWN_VERSIONS, "").split()
        if self._version() not in own:
            self._take_base()
            return
        known = {c.lower() for c in self.store.read(self.base).columns}
        added = [(f.name, f.dataType.simpleString()) for f in self.store.read(self.table).schema.fields if f.name.lower() not in known]
        if added:
            self.store.add_columns(self.base, added)

    def _unsettled(self, state: DataFrame, base_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The winners newer than an id's settled change, and base rows with ages newer than the settled ones."""
        if not self.store.exists(self.settled):
            return ch.winners_from_state(state), base_rows
        settled = self.store.read(self.settled).select("id", F.col("w").alias("old_w"), F.col("a").alias("old_a"))

        def newer(now: str, before: str) -> Column:
            keys = [F.struct(f"{c}.changed_at", f"{c}.change_id") for c in (now, before)]
            return F.col(before).isNull() | (keys[0] > keys[1])

        both = state.join(settled, "id", "left").withColumn("newer", newer("w", "old_w"))
        both = both.withColumn("a", F.when(F.col("a").isNotNull() & newer("a", "old_a"), F.col("a")))
        ages = both.where("not newer and a is not null").select("id", F.col("a.age").alias("age"))
        return ch.winners_from_state(both.where("newer")), merge_update(base_rows, ages, ["id"], {"age": "age"}, unique_source=True)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.quarantine.write(ch.invalid_changes(batch), epoch_id)
        if ch.valid_changes(batch).isEmpty():
            return
        self._follow_other_jobs()
        fresh = ch.winner_state(batch)
        merged = ch.merge_winner_states(self.store.read(self.state), fresh) if self.store.exists(self.state) else fresh
        self.store.create_or_replace(merged, self.state)
        label = f"{self.table.table}_stream_changed"
        touched = self.store.stage(ch.valid_changes(batch).select("id").distinct(), label)
        state = self.store.read(self.state).join(touched, "id", "left_semi")
        base_rows = self.store.read(self.base).join(touched, "id", "left_semi")
        current = self.store.read(self.table)
        kept = current.join(touched, "id", "left_anti")
        winners, base_rows = self._unsettled(state, base_rows)
        changed = self.store.stage(ch.apply_winners(base_rows, self.store.stage(winners, label)), label)
        before = self._version()
        self.store.rewrite(
            kept.unionByName(changed), self.table, lambda path: self._note_versions(before, path.rsplit("/", 1)[-1])
        )
        self.store.drop_staged(label)


def start_apply_changes(changes: DataFrame, applier: ChangeApplier, checkpoint: str) -> StreamingQuery:
    return changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(applier).start()


# -- delete requests ------------------------------------------------------------------


class RequestDeleter:
    """``foreachBatch`` handler deleting each micro-batch's requested id ranges from a stored table.

    Deleting is idempotent, so a replayed micro-batch removes nothing more.
    Ignored requests (NULL bound or lo > hi) go to ``ignored``.
    """

    def __init__(self, store: TableStore, table: TableName, ignored: EpochSink):
        self.store = store
        self.table = table
        self.ignored = ignored

    def __call__(self, requests: DataFrame, epoch_id: int) -> None:
        self.ignored.write(ranges.ignored_requests(requests), epoch_id)
        if not ranges.applicable_ranges(requests).isEmpty():
            self.store.rewrite(ranges.delete_in_ranges(self.store.read(self.table), requests), self.table)


def start_delete_requests(requests: DataFrame, deleter: RequestDeleter, checkpoint: str) -> StreamingQuery:
    return requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(deleter).start()


# -- landing files ----------------------------------------------------------------------

PARSED_LANDING_SCHEMA = T.StructType(
    LANDING_SCHEMA.fields
    + [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("balance", T.DecimalType(12, 2)),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField(
            "address",
            T.StructType([T.StructField("city", T.StringType()), T.StructField("postcode", T.StringType())]),
        ),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)


def start_landing_ingest(
    lines: DataFrame, sink: EpochSink, checkpoint: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Validate landing lines as they arrive; each (file_name, line_no) is processed once.

    Records and quarantined lines are written together, in one action per
    micro-batch, so the de-duplication state advances exactly once.
    """
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    parsed = landing.parse_landing(distinct).select(*PARSED_LANDING_SCHEMA.names)
    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink.write)
    with _StateSettings(lines.sparkSession, state_partitions):
        return writer.start()


def ingested_records(spark: SparkSession, sink: EpochSink) -> DataFrame:
    """Valid records ingested so far, as ``sources.landing.valid_records`` gives them."""
    return sink.rows(spark).where(F.col("reason").isNull()).select(*landing.RECORD_COLUMNS)


def ingested_quarantine(spark: SparkSession, sink: EpochSink) -> DataFrame:
    """Quarantined lines so far, as ``sources.landing.quarantined_lines`` gives them."""
    return sink.rows(spark).where(F.col("reason").isNotNull()).select("file_name", "line_no", "payload", "reason")
