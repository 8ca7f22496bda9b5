"""Jobs that put a stored person table right again, or copy it without real ids and names."""

from __future__ import annotations

import hmac
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier, BrokenBarrierError

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted
from tablewright.operators import changes as ch
from tablewright.operators.timeline import people_over_time
from tablewright.operators.transforms import multiset_diff
from tablewright.plans.jobs import newest_rows
from tablewright.sources import landing
from tablewright.sources.catalog import TableName, TableStore


def undo_source(store: TableStore, table: TableName, before: DataFrame, changes: DataFrame, source: str) -> DataFrame:
    """Take back what the changes of one source did to ``table``; all other changes stay.

    ``before`` is the table as it was before ``changes`` were applied.  Only persons whom the source
    changed are worked out anew; columns that ``before`` lacks are NULL for them.  Returns the rows that the table holds more often than it did, as
    often as that is; doing it again returns none.
    """
    store.check_mutable(table)
    of_source = F.col("source") == source
    touched = store.stage(ch.valid_changes(changes).where(of_source).select("id").distinct(), "touched_ids")
    remaining = changes.where(~of_source).join(touched, "id", "left_semi")
    winners = store.stage(ch.change_winners(remaining), "winners")
    current = store.read(table)
    before = before.join(touched, "id", "left_semi").select(*map(quoted, before.columns))
    renewed = store.stage(ch.apply_winners(before, winners), "renewed_rows")
    old = current.join(touched, "id", "left_semi").select(*map(quoted, renewed.columns))
    more = multiset_diff(old, renewed).where("side = 'right'")
    added = store.stage(more.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*map(quoted, renewed.columns)), "added_rows")
    kept = current.join(touched, "id", "left_anti").select(*map(quoted, current.columns))
    store.rewrite(kept.unionByName(renewed, allowMissingColumns=True), table)
    return added


def rebuild_people(store: TableStore, table: TableName, lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Work out the table from its own rows, landing lines and changes, all in order of time.

    Of rows that share an id the newest counts.  Rows without an id stay as they are.
    """
    store.check_mutable(table)
    current = store.read(table)
    columns = [*landing.RECORD_COLUMNS, "received_at"]
    rebuilt = people_over_time(
        newest_rows(current, current.columns), landing.valid_parsed(lines, columns), changes, lambda rows: store.stage(rows, "deletions")
    )
    store.rewrite(current.where("id is null").unionByName(rebuilt), table)
    return store.read(table)


# -- runs at the same time ---------------------------------------------------------


def run_together(store: TableStore, table: TableName, steps: list[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Run several changes of one table at the same time; all start from the same state.

    Whichever is done later notices the other's change and is worked out again from there.  A
    run that fails leaves nothing behind, and its error is raised when all have ended.
    """
    store.check_mutable(table)
    all_have_read = Barrier(len(steps))

    def run(step: Callable[[DataFrame], DataFrame]) -> None:
        first = True

        def after_all_have_read(current: DataFrame) -> DataFrame:
            nonlocal first
            if first:
                first = False
                try:
                    all_have_read.wait()
                except BrokenBarrierError:
                    pass  # Another run has failed; this one goes on.
            return step(current)

        try:
            store.change(table, after_all_have_read)
        except Exception:
            all_have_read.abort()
            raise

    with ThreadPoolExecutor(len(steps), thread_name_prefix="maintenance") as pool:
        runs = [pool.submit(run, step) for step in steps]
    for done in runs:
        done.result()
    return store.read(table)


# -- copies for developers ------------------------------------------------------------


def pseudonym(value: Column, secret: bytes, purpose: str) -> Column:
    """A keyed hash (HMAC-SHA-256) of a value's text, 64 hexadecimal digits; NULL stays NULL.

    Values with another ``purpose`` get other pseudonyms.  Built-in hash functions would show the
    secret in query plans and event logs; a function's own data does not appear there.
    """
    start = f"{purpose}:".encode()

    def digests(values: pd.Series) -> pd.Series:
        return values.map(lambda text: None if text is None else hmac.digest(secret, start + text.encode(), "sha256").hex())

    return F.pandas_udf(digests, "string")(value.cast("string"))


def pseudonymize_people(
    store: TableStore, people: DataFrame, changes: DataFrame, people_copy: TableName, changes_copy: TableName, secret: bytes
) -> DataFrame:
    """Store copies of both tables without real ids, names and notes that can still be joined by ``id``.

    Returns the copied people with ``changes``, the number of copied change rows of the same person.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs at least 16 bytes")
    hidden = {c: pseudonym(F.col(c), secret, c) for c in ("id", "name")}
    store.create_or_replace(people.withColumns({**hidden, "note": F.lit(None).cast("string")}), people_copy)
    store.create_or_replace(changes.withColumns(hidden), changes_copy)
    counts = store.read(changes_copy).where("id is not null").groupBy("id").agg(F.count(F.lit(1)).alias("changes"))
    # Written first, so that the join can split an id that many rows share.
    joined = store.read(people_copy).join(store.stage(counts, "changes_per_person"), "id", "left")
    return joined.select(
        F.col("id").alias("person"), "name", "age", "balance", "tags", "address", "updated_at", F.coalesce("changes", F.lit(0)).alias("changes")
    )
