"""Comparing two copies of a table: checksums of parts first, then single rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import quoted


def part_of(id_col: str, parts: int) -> Column:
    """The part that a row belongs to by its id; rows without an id are in part 0."""
    return F.coalesce(F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int") * F.when(F.col(id_col).isNotNull(), 1), F.lit(0))


def row_text(rows: DataFrame, columns: list[str]) -> Column:
    """A row's values as text that is equal exactly for equal rows.

    Hashing the columns themselves would pass over NULLs, so that a value could change its column.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    values = [F.unix_micros(quoted(c)).alias(c) if isinstance(types[c], T.TimestampType) else F.col(quoted(c)) for c in columns]
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})


def checksums(rows: DataFrame, part: str, columns: list[str]) -> DataFrame:
    """Per part a ``checksum`` that depends on its rows and their repeats, not on their order."""
    hashed = rows.select(part, F.xxhash64(row_text(rows, columns)).alias("hash"))
    total = F.sum(F.col("hash").cast("decimal(38,0)"))
    return hashed.groupBy(part).agg(F.struct(F.count(F.lit(1)).alias("rows"), total.alias("sum"), F.bit_xor("hash").alias("xor")).alias("checksum"))


def differing_ids(ours: DataFrame, theirs: DataFrame, columns: list[str]) -> DataFrame:
    """``id``, ``missing_rows`` that only ``ours`` has and ``surplus_rows`` that only ``theirs`` has, repeats counted."""
    both = [rows.select("id", row_text(rows, columns).alias("row"), F.lit(sign).alias("n")) for rows, sign in ((ours, 1), (theirs, -1))]
    rows = both[0].unionByName(both[1]).groupBy("id", "row").agg(F.sum("n").alias("n")).where("n != 0")
    return rows.groupBy("id").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("surplus_rows")
    )
