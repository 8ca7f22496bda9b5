"""Column expressions shared by the operators and jobs."""

from tablewright.functions.columns import (
    CHANGE_OPS,
    batch_start_micros,
    is_late_change,
    is_valid_change,
    normalized_op,
    prefix_label,
    sql_type_text,
)

__all__ = [
    "CHANGE_OPS",
    "batch_start_micros",
    "is_late_change",
    "is_valid_change",
    "normalized_op",
    "prefix_label",
    "sql_type_text",
]
