"""The state of each person from all sources together, in order of time.

A stored row, a landing line and a change message each set some columns of a person at a
time of their own, and a deletion removes the person.  Which entries count follows from two
points per person, the last deletion and the first entry after it that creates the person.
Both are aggregations, as are the values, so a person with most entries needs no task alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.changes import valid_changes
from tablewright.sources.inputs import PEOPLE_SCHEMA

# At equal times stored rows come first, then landing lines, then changes.
STORED, LANDED, CHANGED = range(3)
_TYPES = {field.name: field.dataType for field in PEOPLE_SCHEMA}


def _place(at: str, kind: int, **ties: str) -> Column:
    """Where an entry stands among all entries of its person."""
    types = {"received_at": "timestamp", "file_name": "string", "line_no": "long", "change_id": "long"}
    last = (F.col(ties[name]).cast(t) if name in ties else F.lit(None).cast(t) for name, t in types.items())
    return F.struct(F.col(at).alias("at"), F.lit(kind).alias("kind"), *(c.alias(name) for c, name in zip(last, types)))


def _entries(rows: DataFrame, place: Column, creates: Column, sets_age: Column) -> DataFrame:
    values = (F.col(c) if c in rows.columns else F.lit(None) for c in _TYPES)
    return rows.select(
        place.alias("place"), creates.alias("creates"), sets_age.alias("sets_age"), *(v.cast(_TYPES[c]).alias(c) for v, c in zip(values, _TYPES))
    )


def people_over_time(
    people: DataFrame, lines: DataFrame, changes: DataFrame, stage: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """One row per person that is left after all entries, with the columns of the person table.

    ``people`` has one row per id; ``lines`` are valid landing records with ``received_at``.  A
    stored row sets all columns, a line all but ``note``, and both set NULLs too.  Changes set the
    name, and the age if they have one; an update does so only if the person exists.
    ``stage`` writes the last deletion per id, so that a join can split a person with many entries.
    """
    changes = valid_changes(changes)
    changed_place = _place("changed_at", CHANGED, change_id="change_id")
    deleted = changes.where("op = 'delete'").groupBy("id").agg(F.max(changed_place).alias("deleted"))
    yes = F.lit(True)
    entries = (
        _entries(people, _place("updated_at", STORED), yes, yes)
        .unionByName(_entries(lines, _place("updated_at", LANDED, received_at="received_at", file_name="file_name", line_no="line_no"), yes, yes))
        .unionByName(_entries(changes.where("op <> 'delete'"), changed_place, F.col("op") != "update", F.col("age").isNotNull()))
    )
    entries = entries.join(stage(deleted), "id", "left").where("deleted is null or place > deleted")

    def latest(columns: list[str], counts: Column) -> Column:
        return F.max_by(F.struct("place", *columns), F.when(counts, F.col("place")))

    kind = F.col("place.kind")
    found = entries.groupBy("id").agg(
        F.min(F.when(F.col("creates"), F.col("place"))).alias("created"),
        latest(["name"], yes).alias("last"),
        latest(["age"], F.col("sets_age")).alias("aged"),
        latest(["balance", "tags", "address"], kind <= LANDED).alias("record"),
        latest(["note"], kind == STORED).alias("stored"),
    )
    # An age from before the person was created is that of an update that found nobody.
    return found.where("created is not null").select(
        "id", "last.name", F.when(F.col("aged.place") >= F.col("created"), F.col("aged.age")).alias("age"),
        "record.balance", "record.tags", "record.address", F.col("last.place.at").alias("updated_at"), "stored.note",
    )
