"""Readers for the maintenance workload's input tables.

Each input is one Parquet dataset ``<folder>/<name>.parquet``.  Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The seven tables of the maintenance workload, in the order reports list them.
WORKLOAD_TABLES = (
    "people",
    "person_changes",
    "delete_requests",
    "landing_rows",
    "table_registry",
    "column_requests",
    "table_commits",
)

# Schema of the maintained person table.
PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("balance", T.DecimalType(12, 2)),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField(
            "address",
            T.StructType([T.StructField("city", T.StringType()), T.StructField("postcode", T.StringType())]),
        ),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

PEOPLE_COLUMNS = tuple(PEOPLE_SCHEMA.names)

# Schema of a change message.
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

# Schema of the arrival log of change messages.
DELIVERY_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType()), T.StructField("change_id", T.LongType()), T.StructField("received_at", T.TimestampType())]
)

# Schema of a delete request.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("id_lo", T.LongType()),
        T.StructField("id_hi", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Schema of a delivered landing line.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def people(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "people")


def person_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "person_changes")


def change_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "change_deliveries")


def delete_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "delete_requests")


def landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landing lines, read with their declared schema rather than the files' own."""
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{folder.rstrip('/')}/landing_rows.parquet")
