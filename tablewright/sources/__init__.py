"""Inputs and sinks: workload tables, landing lines and the stored-table layer."""

from tablewright.sources.catalog import TableName, TableStore, UnsupportedTable
from tablewright.sources.inputs import PEOPLE_COLUMNS, PEOPLE_SCHEMA, WORKLOAD_TABLES, read_input

__all__ = [
    "PEOPLE_COLUMNS",
    "PEOPLE_SCHEMA",
    "TableName",
    "TableStore",
    "UnsupportedTable",
    "WORKLOAD_TABLES",
    "read_input",
]
