"""Change sets: validating, de-duplicating, ranking and applying person changes.

A change row is *valid* when its id is not NULL and its operation, trimmed and
lower-cased, is update, upsert, insert or delete.  Rows sharing a change_id
are copies of one message, so exact repeats are removed by change_id.

Skew: one id may carry a large share of all changes.  Every per-id step here
is a hash aggregation (``max_by``, ``count``), so each task first reduces its
own rows to one per id before the shuffle; the hot id never lands as raw rows
in a single task.  Window functions partitioned by id are avoided for this
reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import days_late, is_late_change, is_valid_change, normalized_op, quoted
from tablewright.operators.merge import merge_update, source
from tablewright.operators.transforms import multiset_diff

CHANGE_COLUMNS = ("change_id", "batch_id", "id", "op", "name", "age", "changed_at", "source")

# Ordering of changes for one id: the latest change_at wins, then the greatest change_id.
_LATEST = ("changed_at", "change_id")


def _latest_key():
    return F.struct(*_LATEST)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change message (rows sharing a change_id are copies)."""
    return changes.dropDuplicates(["change_id"])


def valid_changes(changes: DataFrame) -> DataFrame:
    """Valid rows, with ``op`` trimmed and lower-cased.  Repeats are not removed."""
    return changes.where(is_valid_change()).withColumn("op", normalized_op())


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Distinct rows no merge can apply, with ``reason`` 'null_id' or 'bad_op'.

    Copies are identical, so filtering before de-duplicating gives the same
    rows and only the (few) invalid rows are shuffled.
    """
    rows = distinct_changes(changes.where(~is_valid_change()))
    return rows.select(
        "change_id",
        "batch_id",
        "id",
        "op",
        F.when(F.col("id").isNull(), F.lit("null_id")).otherwise(F.lit("bad_op")).alias("reason"),
    )


def repeated_change_rows(changes: DataFrame) -> DataFrame:
    """change_id of messages delivered more than once, with the number of copies."""
    return (
        changes.groupBy("change_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_changes(changes: DataFrame) -> DataFrame:
    """Distinct rows whose change happened before their batch's day, with whole days late."""
    rows = distinct_changes(changes.where(is_late_change()))
    return rows.select("change_id", "batch_id", "id", "changed_at", days_late().alias("days_late"))


def latest_change_per_id(changes: DataFrame) -> DataFrame:
    """Per id with a valid change: the winning row and the number of distinct valid rows.

    Copies cannot change the winner, so it is taken from the rows as they are
    (one aggregation carrying the row); the count of distinct messages comes
    from hash aggregations over (id, change_id) alone.  Both results are one
    row per id and are joined on it.
    """
    rows = valid_changes(changes)
    winners = rows.groupBy("id").agg(F.max_by(F.struct(*CHANGE_COLUMNS), _latest_key()).alias("w"))
    counts = rows.select("id", "change_id").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n_changes"))
    return winners.join(counts, "id").select(
        "id",
        *(F.col(f"w.{c}").alias(c) for c in CHANGE_COLUMNS if c != "id"),
        "n_changes",
    )


def batch_multi_match_ids(changes: DataFrame) -> DataFrame:
    """(batch_id, id) with two or more distinct valid rows, which would fail a direct merge."""
    rows = distinct_changes(valid_changes(changes))
    return (
        rows.groupBy("batch_id", "id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
    )


def distinct_valid_counts(changes: DataFrame) -> DataFrame:
    """(id, n_changes): distinct valid rows per id."""
    rows = distinct_changes(valid_changes(changes))
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("n_changes"))


def top_changed_ids(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most distinct valid rows, ties to the smaller id, ranked from 1.

    A distributed top-k: each task keeps its best ``k`` rows before the merge.
    """
    top = distinct_valid_counts(changes).orderBy(F.col("n_changes").desc(), F.col("id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_changes").desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", "n_changes")


def change_batch_stats(changes: DataFrame) -> DataFrame:
    """Per batch: rows, distinct rows, distinct ids, repeats, late, invalid and max rows per id.

    Three aggregations, each over the previous one's much smaller output:
    per change_id (copies), per (batch, id), per batch.  The late and invalid
    flags are computed before the first one, so every aggregation buffer is
    fixed-width and Spark hashes instead of sorting the whole change set.
    """
    flagged = changes.select(
        "change_id",
        "batch_id",
        "id",
        is_late_change().alias("late"),
        (~is_valid_change()).alias("invalid"),
    )
    per_change = flagged.groupBy("change_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("batch_id").alias("batch_id"),
        F.any_value("id").alias("id"),
        F.any_value("late").alias("late"),
        F.any_value("invalid").alias("invalid"),
    )
    return batch_stats_from_messages(per_change)


def batch_stats_from_messages(per_change: DataFrame) -> DataFrame:
    """Batch statistics from one row per message with its ``copies`` and ``late``/``invalid`` flags."""
    per_id = per_change.groupBy("batch_id", "id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("late").cast("long")).alias("late_rows"),
        F.sum(F.col("invalid").cast("long")).alias("invalid_rows"),
    )
    return per_id.groupBy("batch_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("distinct_rows").cast("long").alias("distinct_rows"),
        F.count("id").alias("distinct_ids"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("repeated_rows"),
        F.sum("late_rows").cast("long").alias("late_rows"),
        F.sum("invalid_rows").cast("long").alias("invalid_rows"),
        F.max(F.when(F.col("id").isNotNull(), F.col("distinct_rows"))).cast("long").alias("max_per_id"),
    )


def unmatched_changes(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Per batch: distinct valid rows, those whose id is in no target row, and their distinct ids.

    The change set is de-duplicated into counts per (batch, id); the distinct
    changed ids need no de-duplication by message and come from a hash
    aggregation of the ids alone.  The target's id column is streamed against
    them (the side adaptive execution can broadcast), and the matched-id set
    is joined back to the counts.
    """
    valid = valid_changes(changes)
    per_id = distinct_changes(valid).groupBy("batch_id", "id").agg(F.count(F.lit(1)).alias("n"))
    changed_ids = valid.select("id").distinct()
    matched = (
        target.select("id").join(changed_ids, "id", "left_semi").distinct().withColumn("matched", F.lit(True))
    )
    unmatched = F.col("matched").isNull()
    return per_id.join(matched, "id", "left").groupBy("batch_id").agg(
        F.sum("n").cast("long").alias("valid_rows"),
        F.coalesce(F.sum(F.when(unmatched, F.col("n"))), F.lit(0)).cast("long").alias("unmatched_rows"),
        F.count(F.when(unmatched, F.lit(1))).alias("unmatched_ids"),
    )


# -- applying change sets -----------------------------------------------------


def winner_state(changes: DataFrame) -> DataFrame:
    """Mergeable per-id state of a change set: the latest change and the latest usable age.

    Columns: id, w (struct changed_at, change_id, op, name) and a (struct
    changed_at, change_id, age; NULL when no valid non-delete change has an
    age).  Two states merge with ``merge_winner_states``, so a change set can
    be folded in piece by piece (for example one stream micro-batch at a time)
    and give the same winners in any order.  Exact repeats change nothing.
    """
    rows = valid_changes(changes)
    age_key = F.when((F.col("op") != "delete") & F.col("age").isNotNull(), _latest_key())
    return rows.groupBy("id").agg(
        F.max_by(F.struct("changed_at", "change_id", "op", "name"), _latest_key()).alias("w"),
        F.max_by(F.struct("changed_at", "change_id", "age"), age_key).alias("a"),
    )


def merge_winner_states(*states: DataFrame) -> DataFrame:
    """Combine winner states; the result equals the state of all their changes together."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("id").agg(
        F.max_by(F.col("w"), F.struct("w.changed_at", "w.change_id")).alias("w"),
        F.max_by(F.col("a"), F.when(F.col("a").isNotNull(), F.struct("a.changed_at", "a.change_id"))).alias("a"),
    )


def winners_from_state(state: DataFrame) -> DataFrame:
    """(id, op, name, changed_at, age) from a winner state."""
    return state.select("id", "w.op", "w.name", "w.changed_at", F.col("a.age").alias("age"))


def change_winners(changes: DataFrame) -> DataFrame:
    """Per id, the change a merge applies: (id, op, name, changed_at, age).

    ``op``, ``name`` and ``changed_at`` come from the latest valid change;
    ``age`` from the latest valid non-delete change whose age is not NULL
    (NULL when there is none).  Exact repeats do not change the result, so no
    de-duplication shuffle is needed.
    """
    return winners_from_state(winner_state(changes))


def _matched_ids(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Winner ids that occur in the target.

    The semi-join streams the target's id column against the winners, which
    adaptive execution broadcasts when small, so the target is not shuffled.
    """
    return target.select("id").join(winners.select("id"), "id", "left_semi")


def apply_winners(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply per-id winning changes to ``target``.

    * winning delete: every row with that id is removed;
    * otherwise every row with that id gets the winner's name (NULL included),
      its age when not NULL, and ``updated_at`` = the change time;
    * a winning insert or upsert with no matching row adds one row;
    * a winning update with no match is ignored; NULL ids are untouched.

    Other columns, including ones added to the table later, are kept.
    """
    w = winners.select(
        F.col("id").alias("_w_id"),
        F.col("op").alias("_w_op"),
        F.col("name").alias("_w_name"),
        F.col("changed_at").alias("_w_changed_at"),
        F.col("age").alias("_w_age"),
    )
    joined = target.join(w, target["id"] == w["_w_id"], "left")
    hit = F.col("_w_op").isNotNull()
    kept = joined.where(~hit | (F.col("_w_op") != "delete"))
    types = dict(target.dtypes)
    updates = {
        "name": F.when(hit, F.col("_w_name")).otherwise(target["name"]),
        "age": F.when(hit & F.col("_w_age").isNotNull(), F.col("_w_age")).otherwise(target["age"]),
        "updated_at": F.when(hit, F.col("_w_changed_at")).otherwise(target["updated_at"]),
    }
    updated = kept.select(
        *((updates[c].cast(types[c]) if c in updates else target[quoted(c)]).alias(c) for c in target.columns)
    )
    candidates = winners.where(F.col("op").isin("insert", "upsert"))
    new_rows = candidates.join(_matched_ids(target, candidates), "id", "left_anti")
    inserted_values = {"id": F.col("id"), "name": F.col("name"), "age": F.col("age"), "updated_at": F.col("changed_at")}
    inserts = new_rows.select(
        *(inserted_values.get(c, F.lit(None)).cast(types[c]).alias(c) for c in target.columns)
    )
    return updated.unionByName(inserts)


def apply_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a whole change set: the latest valid change per id wins; batch order does not matter."""
    return apply_winners(target, change_winners(changes))


def change_effect_summary(target: DataFrame, changes: DataFrame) -> DataFrame:
    """One row: rows that applying ``changes`` would insert, delete, update or leave alone.

    The target is reduced to a row count per id and the changes to one
    winning operation per id; a single full outer join of the two aggregates
    classifies everything (a hot id is one row on each side).
    """
    ops = change_winners(changes).select(F.col("id").alias("_w_id"), F.col("op").alias("_w_op"))
    counts = target.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    joined = counts.join(ops, F.col("id") == F.col("_w_id"), "full_outer")
    has_rows = F.col("_n").isNotNull()
    return joined.agg(
        F.count(F.when(~has_rows & F.col("_w_op").isin("insert", "upsert"), F.lit(1))).alias("inserted"),
        F.coalesce(F.sum(F.when(F.col("_w_op") == "delete", F.col("_n"))), F.lit(0)).cast("long").alias("deleted"),
        F.coalesce(F.sum(F.when(F.col("_w_op") != "delete", F.col("_n"))), F.lit(0)).cast("long").alias("updated"),
        F.coalesce(F.sum(F.when(F.col("_w_op").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("unchanged"),
    )


# -- update-only merges -------------------------------------------------------


def latest_per_id(rows: DataFrame, values: list[str]) -> DataFrame:
    """Per id, ``values`` of the row with the greatest (changed_at, change_id)."""
    agg = rows.groupBy("id").agg(F.max_by(F.struct(*values), _latest_key()).alias("s"))
    return agg.select("id", *(F.col(f"s.{c}").alias(c) for c in values))


def latest_name_source(changes: DataFrame) -> DataFrame:
    """Merge source for names: per id, the latest valid update or upsert."""
    rows = valid_changes(changes).where(F.col("op").isin("update", "upsert"))
    return latest_per_id(rows, ["name"])


def merge_latest_names(target: DataFrame, changes: DataFrame, stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Update-only merge of each row's name from the latest valid update or upsert for its id.

    The source is one row per id by construction, so it is not aggregated again.
    """
    return merge_update(target, latest_name_source(changes), ["id"], {"name": "name"}, unique_source=True, stage=stage)


def changed_rows_diff(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Multiset difference between ``target`` and ``target`` with ``winners`` applied.

    Only rows whose id has a winning change can differ (every other row is
    copied unchanged), so both sides are first cut down to those ids with a
    semi-join, and only they are shuffled for the comparison.  ``winners``
    is read three times; pass it staged (written once) for large inputs.
    """
    touched = target.join(winners.select("id"), "id", "left_semi").select(*target.columns)
    return multiset_diff(touched, apply_winners(touched, winners))


def batch_update_source(changes: DataFrame) -> DataFrame:
    """Merge source of one batch: per id, the latest valid update (name, age)."""
    rows = valid_changes(changes).where(F.col("op") == "update")
    return latest_per_id(rows, ["name", "age"])


def merge_batch_source(target: DataFrame, src: DataFrame, unique_source: bool = False) -> DataFrame:
    """One update-only merge step from a source (id, name, age): name always, age when not NULL."""
    return merge_update(
        target,
        src,
        ["id"],
        {"name": "name", "age": F.coalesce(source("age"), F.col("age"))},
        unique_source=unique_source,
    )


def merge_batch_updates(target: DataFrame, batch_changes: DataFrame) -> DataFrame:
    """One update-only merge step from one batch's raw change rows."""
    return merge_batch_source(target, batch_update_source(batch_changes))
