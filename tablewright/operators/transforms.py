"""Row and column transforms over any DataFrame.

They keep every column they do not touch, including struct, array, map,
decimal and timestamp columns, and follow SQL NULL rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import quoted, sql_type_text


def rename_columns(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """Name all columns by position; the number of names must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} column names, got {len(names)}")
    return df.toDF(*names)


def project_literal(df: DataFrame, keep: list[str], values: dict[str, object]) -> DataFrame:
    """Keep ``keep`` columns and add one constant column per ``values`` entry."""
    return df.select(*keep, *(F.lit(v).alias(k) for k, v in values.items()))


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= col <= hi``; NULL never qualifies and ``lo > hi`` keeps nothing.

    A plain ``BETWEEN`` so Parquet receives both bounds as pushed filters.
    """
    return df.where(F.col(col).between(lo, hi))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove the rows for which ``predicate`` is TRUE; FALSE and NULL rows stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def delete_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Remove rows with ``lo <= col <= hi``, keeping NULLs.

    Written as ``col < lo OR col > hi OR col IS NULL`` so that the keep-filter
    is pushed into the Parquet scan.
    """
    c = F.col(col)
    return df.where((c < F.lit(lo)) | (c > F.lit(hi)) | c.isNull())


def count_rows(df: DataFrame, alias: str = "total") -> DataFrame:
    """One row: the number of rows, NULL-bearing and repeated rows included."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def preview_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows; ordered by ``order_by`` ascending with NULLs last when given.

    An ordered preview runs as a distributed top-k (each task keeps its best
    ``n`` rows), never as a full sort.
    """
    if order_by:
        df = df.orderBy(*(F.col(c).asc_nulls_last() for c in order_by))
    return df.limit(n)


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Append a nullable column that reads NULL; an existing name in any case is an error."""
    if name.lower() in {c.lower() for c in df.columns}:
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(T.DataType.fromDDL(dtype)))


def count_columns(df: DataFrame) -> int:
    """Top-level columns of ``df``; nested fields do not count and no row is read."""
    return len(df.schema.fields)


def column_count_frame(df: DataFrame) -> DataFrame:
    """A one-row frame with ``df``'s top-level column count as ``column_count INT``.

    The count comes from the schema alone (Parquet footers), no row is read.
    """
    return df.sparkSession.range(1).select(F.lit(count_columns(df)).cast("int").alias("column_count"))


def schema_rows(table: str, schema: T.StructType) -> list[tuple]:
    """(table_name, position, column_name, data_type, nullable) per top-level column."""
    return [
        (table, pos, f.name, sql_type_text(f.dataType), bool(f.nullable))
        for pos, f in enumerate(schema.fields, start=1)
    ]


def column_profile(df: DataFrame) -> DataFrame:
    """Per top-level column: position, name, SQL type, NULL count and distinct non-NULL values.

    One aggregation per column, each reading only that column: the partial
    aggregation removes repeats inside each task before the shuffle, and the
    branches run as one job.  Text compares exactly; lists and structs by their
    whole value.
    """
    parts = []
    for pos, field in enumerate(df.schema.fields, start=1):
        c = F.col(quoted(field.name))
        per_value = df.select(c.alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_value.agg(
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
                F.count("v").alias("distinct_values"),
            ).select(
                F.lit(pos).cast("int").alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(sql_type_text(field.dataType)).alias("data_type"),
                "nulls",
                "distinct_values",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def multiset_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between two frames with the same columns.

    Output adds ``side`` ('left' when the left has more copies, else 'right')
    and ``copies`` (the difference).  NULLs compare equal, lists and structs by
    whole value.  One signed aggregation over both inputs; no join.
    """
    cols = [quoted(c) for c in left.columns]
    signed = left.select(*cols, F.lit(1).alias("_sign")).unionByName(
        right.select(*cols, F.lit(-1).alias("_sign"))
    )
    counted = signed.groupBy(*cols).agg(F.sum("_sign").alias("_delta")).where(F.col("_delta") != 0)
    return counted.select(
        *cols,
        F.when(F.col("_delta") > 0, F.lit("left")).otherwise(F.lit("right")).alias("side"),
        F.abs(F.col("_delta")).cast("long").alias("copies"),
    )
