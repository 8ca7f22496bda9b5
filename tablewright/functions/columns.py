"""Column expressions: labels, change-row rules and type text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The operations a change row may ask for, after trimming and lower-casing.
CHANGE_OPS = ("update", "upsert", "insert", "delete")

# Change batches are daily: batch k covers [BATCH_EPOCH + k days, + k+1 days).
BATCH_EPOCH = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)
_BATCH_EPOCH_MICROS = int(BATCH_EPOCH.timestamp()) * 1_000_000
MICROS_PER_DAY = 86_400 * 1_000_000


def quoted(name: str) -> str:
    """``name`` as one identifier, also where it holds a dot or a backtick."""
    return "`" + name.replace("`", "``") + "`"


def prefix_label(col: Column | str, prefix: str) -> Column:
    """``prefix`` followed by the integer's decimal digits, unpadded.

    Negative numbers keep their minus sign; a NULL input gives NULL.
    """
    return F.concat(F.lit(prefix), F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def normalized_op(col: str = "op") -> Column:
    """The change operation trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def is_valid_change(id_col: str = "id", op_col: str = "op") -> Column:
    """True when a change row has an id and a known operation.

    Never NULL: a NULL id or op gives False.
    """
    return F.col(id_col).isNotNull() & F.coalesce(normalized_op(op_col).isin(*CHANGE_OPS), F.lit(False))


def batch_start_micros(batch_col: str = "batch_id") -> Column:
    """Microseconds since the Unix epoch at which a batch's day starts (UTC)."""
    return F.lit(_BATCH_EPOCH_MICROS) + F.col(batch_col).cast("long") * F.lit(MICROS_PER_DAY)


def is_late_change(time_col: str = "changed_at", batch_col: str = "batch_id") -> Column:
    """True when a change happened before the day its batch covers.

    Computed on epoch microseconds, so the session time zone plays no part.
    """
    return F.unix_micros(F.col(time_col)) < batch_start_micros(batch_col)


def days_late(time_col: str = "changed_at", batch_col: str = "batch_id") -> Column:
    """Whole days between a change and its batch's start, rounded down."""
    gap = batch_start_micros(batch_col) - F.unix_micros(F.col(time_col))
    return F.floor(gap / F.lit(MICROS_PER_DAY)).cast("int")


def sql_type_text(dt: T.DataType) -> str:
    """The engine's SQL text for a type, e.g. ``ARRAY<STRING>`` or ``DECIMAL(12,2)``."""
    if isinstance(dt, T.ArrayType):
        return f"ARRAY<{sql_type_text(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"MAP<{sql_type_text(dt.keyType)}, {sql_type_text(dt.valueType)}>"
    if isinstance(dt, T.StructType):
        fields = ", ".join(f"{_quote_if_needed(f.name)}: {sql_type_text(f.dataType)}" for f in dt.fields)
        return f"STRUCT<{fields}>"
    if isinstance(dt, T.DecimalType):
        return f"DECIMAL({dt.precision},{dt.scale})"
    return _SIMPLE_TYPE_TEXT.get(type(dt), dt.simpleString().upper())


# SQL names of the scalar types whose simple string differs from their SQL text.
_SIMPLE_TYPE_TEXT = {
    T.LongType: "BIGINT",
    T.IntegerType: "INT",
    T.ShortType: "SMALLINT",
    T.ByteType: "TINYINT",
    T.TimestampType: "TIMESTAMP",
    T.TimestampNTZType: "TIMESTAMP_NTZ",
    T.NullType: "VOID",
}


def _quote_if_needed(name: str) -> str:
    if _PLAIN_NAME.fullmatch(name):
        return name
    return "`" + name.replace("`", "``") + "`"


_PLAIN_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
