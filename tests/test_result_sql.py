"""Every query with a SQL statement of its result matches DuckDB on the same tables."""

import os

import pytest

from tablewright.plans import workload
from tablewright.plans.result_sql import result_sql, result_sql_names

from .compare import assert_same_rows
from .conftest import duck_for

# Jobs that commit one table state per batch run on the smallest tables.
PER_BATCH_JOBS = {"merge_batches_in_order", "daily_maintenance", "refresh_city_summary"}
# The range update fails by design when an id in 1..500 repeats, as it does in sf0.001 and odd.
NEEDS_UNIQUE_RANGE = {"update_range", "table_lifecycle"}

NAMES = [n for n in result_sql_names() if hasattr(workload, n)]


def _cases():
    for name in NAMES:
        if name in PER_BATCH_JOBS:
            yield name, "sf0.001"
        elif name in NEEDS_UNIQUE_RANGE:
            yield name, "sf0.01"
        else:
            yield name, "sf0.01"
            yield name, "odd"


@pytest.mark.parametrize("name,scale", list(_cases()))
def test_matches_result_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    df = getattr(workload, name)(spark, folder)
    assert_same_rows(df, duck_for(folder), result_sql(name))
