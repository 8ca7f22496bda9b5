"""Data-quality reports on the maintained table and on landing deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources import landing

# White space that makes a name blank or padded: space, tab, line breaks, form feed.
_BLANK = r"^[ \t\n\r\f]*$"
_PADDED = r"^[ \t\n\r\f]|[ \t\n\r\f]$"

# The checks of ``people_quality_report``, in report order, with what each counts.
PEOPLE_CHECKS = (
    ("null_id", "id is NULL"),
    ("repeated_id", "id is shared with another row"),
    ("null_name", "name is NULL"),
    ("blank_name", "name is empty or white space only"),
    ("padded_name", "name starts or ends with white space"),
    ("null_age", "age is NULL"),
    ("age_out_of_range", "age below 0 or above 120"),
    ("empty_tags", "tags is an empty list"),
    ("repeated_tag", "tags holds the same non-NULL text twice"),
    ("null_address", "address is NULL"),
)


def people_quality_report(people: DataFrame) -> DataFrame:
    """Rows of the person table failing each check: (check, description, failing_rows).

    One scan computes every per-row check; repeated ids come from a per-id
    count (map-side partial aggregation, so a hot id is one row per task).
    """
    name = F.col("name")
    _texts = F.filter(F.col("tags"), lambda t: t.isNotNull())
    flags = {
        "null_id": F.col("id").isNull(),
        "null_name": name.isNull(),
        "blank_name": name.rlike(_BLANK),
        "padded_name": ~name.rlike(_BLANK) & name.rlike(_PADDED),
        "null_age": F.col("age").isNull(),
        "age_out_of_range": (F.col("age") < 0) | (F.col("age") > 120),
        "empty_tags": F.size(F.col("tags")) == 0,
        "repeated_tag": F.size(F.array_distinct(_texts)) < F.size(_texts),
        "null_address": F.col("address").isNull(),
    }
    per_row = people.agg(*(F.count(F.when(c, F.lit(1))).alias(k) for k, c in flags.items()))
    repeated = (
        people.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("repeated_id"))
    )
    counts = per_row.select(*flags, repeated.scalar().alias("repeated_id"))
    pairs = F.array(
        *(
            F.struct(F.lit(k).alias("check"), F.lit(d).alias("description"), F.col(k).cast("long").alias("failing_rows"))
            for k, d in PEOPLE_CHECKS
        )
    )
    return counts.select(F.inline(pairs))


def landing_file_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file: lines, distinct lines, repeats, valid and quarantined lines, receive window.

    Repeated deliveries are counted on the raw rows; validity on one copy of
    each (file_name, line_no), parsed once.
    """
    raw = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    parsed = landing.parse_landing(landing.distinct_lines(lines))
    checked = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("valid_lines"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("quarantined_lines"),
    )
    return raw.join(checked, "file_name").select(
        "file_name",
        "lines",
        "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"),
        "valid_lines",
        "quarantined_lines",
        "first_received_at",
        "last_received_at",
    )
