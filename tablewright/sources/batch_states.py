"""A table that many batches change one after the other.

Writing the whole table after every batch costs as many copies of it as there are batches.  Here a row is
filed under the batch that brought it and the next batch that changes it.  So a batch reads and
writes only its own rows, and the table after any batch is a choice of folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted
from tablewright.sources.catalog import SINCE, UNTIL, TableName, TableStore

TOUCHED = "_touched"
NEVER = 2**31  # after every batch
# Tables with fewer rows are written sooner as a whole than in many small files.
SMALL_TABLE = 300_000


class BatchStates:
    """Gives a table one committed state per batch.

    ``touches`` holds ``id`` and ``batch_id`` wherever a batch may change or delete the rows of an id.
    Between the first batch and the last the table's name is a view of the rows of its state; the last
    batch writes the table as a whole.  Where it is small, there are one or two batches or no ``touches``
    are given, every batch does.
    """

    def __init__(self, store: TableStore, table: TableName, batches: list[int], touches: DataFrame | None = None):
        self.store, self.table, self.last = store, table, batches[-1]
        self.rows_of = None
        current = store.read(table)
        if touches is None or len(batches) < 3 or current.count() < SMALL_TABLE:
            return
        self.columns = current.columns
        per_id = touches.where(F.col("batch_id").isin(batches)).groupBy("id").agg(F.collect_set("batch_id").alias(TOUCHED))
        per_id = store.stage(per_id.withColumnRenamed("id", "_touched_id"), "touched_ids")
        rows = current.join(per_id, current["id"] == per_id["_touched_id"], "left").drop("_touched_id")
        self.rows_of = TableName.of(table.catalog, table.database, f"{table.table}_states_{uuid.uuid4().hex[:8]}")
        store.create_states(self._in_order(self._by_next_batch(rows, batches[0] - 1)), self.rows_of)

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.select(*map(quoted, self.columns), TOUCHED, SINCE, UNTIL)

    def rows(self, batch: int) -> DataFrame:
        """All rows that ``batch`` may change; they keep a column of their own for the batches still to come."""
        if self.rows_of is None:
            return self.store.read(self.table)
        return self.store.read(self.rows_of).where(F.col(UNTIL) == batch).drop(SINCE, UNTIL)

    def filed(self, rows: DataFrame, batch: int) -> DataFrame:
        """The rows that ``batch`` leaves, dealt out by the batch that changes them next."""
        return rows if self.rows_of is None or batch == self.last else self._by_next_batch(rows, batch)

    def _by_next_batch(self, rows: DataFrame, batch: int) -> DataFrame:
        following = F.array_min(F.filter(TOUCHED, lambda later: later > batch))
        filed = rows.withColumns({SINCE: F.lit(batch).cast("long"), UNTIL: F.coalesce(following, F.lit(NEVER)).cast("long")})
        return filed.hint("rebalance", F.col(UNTIL))

    def write(self, filed: DataFrame, batch: int, before_pointing: Callable[[str], None] | None = None, run: int | None = None) -> None:
        """Commit what ``filed`` returned as the table's state after ``batch``."""
        if self.rows_of is None:
            self.store.rewrite(filed, self.table, before_pointing, run)
        elif batch == self.last:
            others = self.store.read(self.rows_of).where(F.col(UNTIL) > batch)
            columns = [quoted(c) for c in self.columns]
            self.store.rewrite(others.select(*columns).unionByName(filed.select(*columns)), self.table, before_pointing, run)
        else:
            self.store.add_state(self._in_order(filed), self.rows_of, self.table, batch, before_pointing, run)
