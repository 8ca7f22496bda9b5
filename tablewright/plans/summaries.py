"""A summary of people per city that daily maintenance keeps current.

The summary holds counts and exact sums, to which a batch adds what it changed.  Averages are
worked out when the summary is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.plans.commit_log import CommitLog
from tablewright.plans.upkeep import MAINTENANCE, maintain_batches
from tablewright.sources.catalog import TableName, TableStore

SUMS = {"persons": "long", "balances": "long", "balance": "decimal(22,2)", "ages": "long", "age": "long"}


def _amounts(age: Column) -> Column:
    """What one row adds to each of ``SUMS``."""
    zero_if_null = F.coalesce("balance", F.lit(0)), F.coalesce(age, F.lit(0))
    values = F.lit(1), F.col("balance").isNotNull(), zero_if_null[0], age.isNotNull(), zero_if_null[1]
    return F.struct(*(value.cast(kind).alias(name) for value, (name, kind) in zip(values, SUMS.items())))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city").agg(*(F.sum(name).cast(kind).alias(name) for name, kind in SUMS.items()))


def city_sums(people: DataFrame) -> DataFrame:
    """Counts and sums per ``address.city``; rows without one form a group of their own."""
    return _summed(people.select(F.col("address.city").alias("city"), _amounts(F.col("age")).alias("new")).select("city", "new.*"))


def changed_sums(marked: DataFrame) -> DataFrame:
    """What a batch adds to the sums of each city, from the rows that it updated or deleted."""
    changed = marked.where("_updated or _deleted").select(
        F.col("address.city").alias("city"), "_deleted", _amounts(F.col("age")).alias("new"), _amounts(F.col("_old_age")).alias("old")
    )
    left = {name: F.when(F.col("_deleted"), F.lit(0)).otherwise(F.col(f"new.{name}")) for name in SUMS}
    return _summed(changed.select("city", *((left[name] - F.col(f"old.{name}")).alias(name) for name in SUMS)))


def maintain_city_summary(
    store: TableStore, table: TableName, changes: DataFrame, requests: DataFrame, log: CommitLog, summary: TableName
) -> DataFrame:
    """Daily maintenance that brings the stored ``summary`` up to date after every batch.

    Returns per batch and city that still has people: ``persons``, ``total_balance`` and ``mean_age``.
    The table is summed as a whole only where its present state does not come from a run with a
    summary, so before the first batch, or after another job has changed it.
    """

    def keep(run: int, batch_id: int, seen: dict[str, int], marked: DataFrame) -> None:
        shown = store.current_run(table)
        before = store.read(summary).where(F.col("run") == shown).select("city", *SUMS) if shown is not None and store.exists(summary) else None
        if before is None or before.isEmpty():
            before = city_sums(store.read(table))
        if seen["updated"] or seen["deleted"]:
            before = _summed(before.unionByName(changed_sums(marked))).where("persons > 0")
        store.append(before.select(F.lit(run).cast("long").alias("run"), F.lit(batch_id).alias("batch_id"), "city", *SUMS), summary)

    maintain_batches(store, table, changes, requests, log, keep)
    if not store.exists(summary):
        return city_averages(city_sums(store.read(table)).select(F.lit(None).cast("int").alias("batch_id"), "*").where("false"))
    return city_averages(store.read(summary).join(log.last_runs(MAINTENANCE), ["batch_id", "run"]))


def city_averages(sums: DataFrame) -> DataFrame:
    return sums.select(
        "batch_id", "city", "persons", F.when(F.col("balances") > 0, F.col("balance")).alias("total_balance"),
        F.when(F.col("ages") > 0, F.col("age") / F.col("ages")).alias("mean_age"),
    )
