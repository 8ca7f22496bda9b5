"""The maintenance commit log: one row per attempt to change a table.

Columns match the workload's ``table_commits`` table.  Jobs append a
'started' row before they write and a 'committed' row after the table points
at its new contents, so a restarted job can tell finished batches from
unfinished ones.  Exact repeated log rows are harmless: readers de-duplicate
by commit_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sources.catalog import TableName, TableStore

LOG_SCHEMA = T.StructType(
    [
        T.StructField("commit_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("operation", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def commit_log_status(log: DataFrame, batches: DataFrame, operation: str = "merge") -> DataFrame:
    """Per batch in ``batches``: logged attempts of ``operation``, last status, and whether one committed.

    Exact repeated log rows count once.  The last attempt is the one with the
    greatest started_at, then the greatest commit_id.
    """
    rows = log.where(F.col("operation") == operation).dropDuplicates(["commit_id"])
    per_batch = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("started_at", "commit_id")).alias("last_status"),
        F.max((F.col("status") == "committed").cast("int")).alias("_done"),
    )
    return batches.join(per_batch, "batch_id", "left").select(
        F.col("batch_id").cast("int").alias("batch_id"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        "last_status",
        F.coalesce(F.col("_done") == 1, F.lit(False)).alias("done"),
    )


class CommitLog:
    """A stored log table recording maintenance commits for one logical table name."""

    def __init__(self, store: TableStore, log_table: TableName, table_label: str):
        self.store = store
        self.spark: SparkSession = store.spark
        self.log_table = log_table
        self.table_label = table_label

    def read(self) -> DataFrame:
        if not self.store.exists(self.log_table):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.store.read(self.log_table)

    def _entries(self, operation: str, status: str) -> DataFrame:
        """This table's log rows (name case ignored) of one operation and status."""
        return self.read().where(
            (F.lower(F.col("table_name")) == self.table_label.lower())
            & (F.col("operation") == operation)
            & (F.col("status") == status)
        )

    def committed_batches(self, operation: str = "merge") -> DataFrame:
        """Distinct batch_id with a committed ``operation`` for this table."""
        return self._entries(operation, "committed").select("batch_id").distinct()

    def unlogged_batches(self, run: int, operation: str = "merge") -> list[int]:
        """Batches started by the run whose first commit id is ``run`` and not logged as committed."""
        started = self._entries(operation, "started")
        start = started.where(F.col("commit_id") == run).select("started_at")
        rows = started.join(start, "started_at", "left_semi").join(self.committed_batches(operation), "batch_id", "left_anti")
        return sorted(r.batch_id for r in rows.select("batch_id").distinct().collect())

    def batch_of_run(self, run: int, operation: str) -> int | None:
        """The batch that run ``run`` started, unless it is logged as committed."""
        started = self._entries(operation, "started").where(F.col("commit_id") == run)
        row = started.join(self.committed_batches(operation), "batch_id", "left_anti").first()
        return row.batch_id if row else None

    def last_runs(self, operation: str) -> DataFrame:
        """Per batch the last ``run`` that started it."""
        return self._entries(operation, "started").groupBy("batch_id").agg(F.max("commit_id").alias("run"))

    def record(
        self,
        batch_ids: list[int],
        operation: str,
        status: str,
        started_at: dt.datetime | None = None,
        rows_written: int | None = None,
    ) -> int | None:
        """Append one log row per batch with the given status; return the first one's commit id, the others follow it.

        Commit ids come from the clock in microseconds, so appending never
        has to read the log first; they grow with time and stay clear of
        small hand-assigned ids.
        """
        if not batch_ids:
            return None
        now = dt.datetime.now(dt.timezone.utc)
        first = int(now.timestamp() * 1_000_000)
        finished = None if status == "started" else now
        rows = [
            (first + i, self.table_label, int(b), operation, status, started_at or now, finished, rows_written)
            for i, b in enumerate(batch_ids)
        ]
        self.store.append(self.spark.createDataFrame(rows, LOG_SCHEMA), self.log_table)
        return first
