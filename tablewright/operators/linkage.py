"""Finding persons who are registered more than once.

Two records are linked if they share a key, so that no record is ever compared with all others
of a block.  There are two kinds of keys, each of which forgives one sort of slip:

* the words of the name in any order and letter case, the age, the city and the digits of
  the postcode in any order;
* the name without one of its characters, the age and the exact address.  Names that
  differ by a missing, added or wrong character share one.

A name has many of the second kind, so only records that may share a key get any.  Cut the letters
of the alphabet into three sets: a character taken from each of two names comes from two sets at
most, so names that become equal by it agree in all letters of some set.  These few hints per
record are compared first.  A key's members are linked through the smallest id among them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Stage = Callable[[DataFrame], DataFrame]


def _plain(name: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def _key(kind: int, *values: Column) -> Column:
    """Two hashes, so that different keys do not meet; NULL values count as equal."""
    text = F.to_json(F.array(*(F.coalesce(v.cast("string"), F.lit("\0")) for v in values)))
    return F.struct(F.lit(kind).alias("kind"), F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def _letters(name: Column, part: int) -> Column:
    """The characters of one of three sets, in their order."""
    return F.array_join(F.filter(F.split(name, ""), lambda c: F.pmod(F.ascii(c), F.lit(3)) == part), "")


def _with_shared_hints(known: DataFrame, stage: Stage) -> DataFrame:
    """The records that agree with another one in a hint, which all records that share a key do."""
    hints = [F.xxhash64(F.lit(part), "age", "city", "postcode", _letters(F.col("name"), part)) for part in range(3)]
    hinted = known.select("id", F.explode(F.array(F.xxhash64(F.lit(3), "age", "city", "digits", "words"), *hints)).alias("hint"))
    shared = stage(hinted.groupBy("hint").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b").select("hint"))
    alike = stage(hinted.join(shared, "hint", "left_semi").select("id").distinct())
    return stage(known.join(alike, "id", "left_semi"))


def shared_keys(people: DataFrame, stage: Stage) -> DataFrame:
    """``id`` and ``key`` of records that share a key with others, named by the smallest id that has it.

    Records without a name or a postcode say too little and have no keys.
    """
    known = people.select("id", _plain(F.col("name")).alias("name"), "age", F.col("address.city").alias("city"), F.col("address.postcode").alias("postcode"))
    known = known.where((F.length("name") > 1) & F.col("postcode").isNotNull())
    words, digits = (F.array_join(F.array_sort(F.split(text, by)), " ") for text, by in (("name", " "), ("postcode", "")))
    known = _with_shared_hints(known.withColumns({"words": words, "digits": digits}), stage)
    any_order = known.select("id", _key(1, F.col("words"), F.col("age"), F.col("city"), F.col("digits")).alias("key"))

    shorter = F.transform(F.sequence(F.lit(0), F.length("name")), lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    home = _key(2, F.col("age"), F.col("city"), F.col("postcode"))
    one_gone = known.select("id", home.alias("home"), F.explode(F.array_distinct(shorter)).alias("name"))
    one_gone = one_gone.select("id", _key(3, F.col("home.a"), F.col("home.b"), F.col("name")).alias("key"))

    filed = stage(any_order.unionByName(one_gone))
    several = stage(filed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b").select("key", "a"))
    return filed.join(several, "key").select("id", F.col("a").alias("key")).distinct()


def link_persons(people: DataFrame, stage: Stage) -> DataFrame:
    """``id`` and ``person_id``, the smallest id among all records judged to be the same person.

    ``people`` has one row per ``id``, with name, age and address.  ``stage`` writes an intermediate
    result and returns it read back.
    """
    keys = stage(shared_keys(people, stage))
    labels = stage(keys.select("id", F.col("id").alias("person_id")).distinct())
    while True:  # as often as a chain of links is long
        lowest = stage(keys.join(labels, "id").groupBy("key").agg(F.min("person_id").alias("low")))
        found = keys.join(lowest, "key").groupBy("id").agg(F.min("low").alias("low"))
        moved = stage(labels.join(found, "id"))
        labels = moved.select("id", F.col("low").alias("person_id"))
        if moved.where("low != person_id").isEmpty():
            break
    return people.select("id").join(labels, "id", "left").select("id", F.coalesce("person_id", "id").alias("person_id"))


def link_quality(linked: DataFrame, doubles: DataFrame) -> DataFrame:
    """Share of linked pairs that are true (``precision``) and of true ones that are linked (``recall``).

    ``doubles`` holds the true pairs as ``id`` and ``original``.
    """
    sizes = linked.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    ends = [linked.select(F.col("id").alias(name), F.col("person_id").alias(f"{name}_person")) for name in ("id", "original")]
    judged = doubles.join(ends[0], "id").join(ends[1], "original")
    counts = sizes.select((F.col("n") * (F.col("n") - 1) / 2).alias("linked"), F.lit(0).alias("true"), F.lit(0).alias("both")).unionByName(
        judged.select(F.lit(0.0).alias("linked"), F.lit(1).alias("true"), (F.col("id_person") == F.col("original_person")).cast("int").alias("both"))
    )
    return counts.agg(F.try_divide(F.sum("both"), F.sum("linked")).alias("precision"), F.try_divide(F.sum("both"), F.sum("true")).alias("recall"))
