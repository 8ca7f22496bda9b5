"""Distinct counts, quantiles and heavy hitters.

Distinct counts and quantiles are estimates by Spark's built-in HyperLogLog++ and
Greenwald-Khanna aggregates; heavy hitters are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, col: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of ``col`` per ``group`` (relative std. error ``rsd``)."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).alias("distinct_ids"))


def approx_quantiles(df: DataFrame, col: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """One row (p, value) per probability; rank error at most n / ``accuracy``."""
    values = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(col, [float(p) for p in probs], accuracy).alias("q")
    )
    return values.select(
        F.explode(F.arrays_zip(F.array(*(F.lit(float(p)) for p in probs)).alias("p"), F.col("q").alias("v"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.v").cast(df.schema[col].dataType).alias(col))


def heavy_hitters(df: DataFrame, key: str, support: float) -> DataFrame:
    """Keys that hold at least ``support`` of all rows, with their exact counts; NULL is no key.

    One counting aggregation; the total is the sum of its groups.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(support) * counts.agg(F.sum("est_rows")).scalar())
