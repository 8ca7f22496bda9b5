"""The summary of people per city that daily maintenance keeps current."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tablewright.plans import jobs, summaries
from tablewright.plans.commit_log import CommitLog
from tablewright.session import unique_name
from tablewright.sources.catalog import TableName, TableStore

from .test_repairs import CHANGE_DDL, PEOPLE_DDL, T0

REQUEST_DDL = "request_id long, batch_id int, id_lo long, id_hi long, requested_at timestamp, reason string"
CITIES = ["Bonn", "bonn", "Bonn ", None]


def _name(prefix):
    return TableName.of("spark_catalog", "default", unique_name(prefix))


def _summary_of(people):
    """Worked out row by row from (id, age, balance, city)."""
    groups = {}
    for _, age, balance, city in people:
        groups.setdefault(city, []).append((age, balance))
    result = {}
    for city, rows in groups.items():
        ages, balances = ([row[i] for row in rows if row[i] is not None] for i in (0, 1))
        result[city] = (len(rows), sum(balances) if balances else None, sum(ages) / len(ages) if ages else None)
    return result


def _store(spark, people):
    store, table = TableStore(spark, tempfile.mkdtemp(prefix="tw-summaries-")), _name("people")
    rows = [(i, "n", age, balance, None, None if city is None and i else (city, "1"), T0, None) for i, age, balance, city in people]
    store.create_or_replace(spark.createDataFrame(rows, PEOPLE_DDL), table)
    return store, table


def test_summary_follows_updates_and_deletions_and_outlives_a_restart(spark, monkeypatch):
    people = [(i % 13, None if i % 4 == 1 else i, None if i % 3 == 0 else Decimal(f"{i}.10"), CITIES[i % 4]) for i in range(24)]
    people += [(None, 5, Decimal("-7.00"), "Bonn"), (99, None, None, "Rome"), (50, 1, None, "Oslo")]
    store, table = _store(spark, people)
    # Batch 2 changes nothing, batch 3 gives the first age in a city, batch 4 empties one.
    changes = [(0, i, 40 + i) for i in range(6)] + [(1, 3, None), (2, 1000, 1), (3, 99, 8), (3, 4, 70), (4, 4, 71)]
    changed = spark.createDataFrame([(n, b, i, "update", "x", age, T0 + dt.timedelta(days=b), "web") for n, (b, i, age) in enumerate(changes)], CHANGE_DDL)
    asked = [(1, 2, 4), (1, 3, 6), (4, 50, 50), (4, 4, 4), (4, 9, 8)]
    requests = spark.createDataFrame([(n, b, lo, hi, T0, None) for n, (b, lo, hi) in enumerate(asked)], REQUEST_DDL)
    expected = {}
    for batch in range(5):
        ages = {i: age for b, i, age in changes if b == batch and age is not None}
        people = [(i, ages.get(i, age), *rest) for i, age, *rest in people]
        people = [row for row in people if row[0] is None or not any(b == batch and lo <= row[0] <= hi for b, lo, hi in asked)]
        expected |= {(batch, city): values for city, values in _summary_of(people).items()}

    log, summary = CommitLog(store, _name("log"), "people"), _name("summary")
    point = store._point

    def stops(name, path, schema):
        if name == table and log.committed_batches("maintenance").count() == 3:
            raise RuntimeError("stopped")
        point(name, path, schema)

    monkeypatch.setattr(store, "_point", stops)
    with pytest.raises(RuntimeError):
        summaries.maintain_city_summary(store, table, changed, requests, log, summary)
    monkeypatch.setattr(store, "_point", point)
    result = summaries.maintain_city_summary(store, table, changed, requests, log, summary)
    rows = result.collect()
    assert len(rows) == len(expected)
    assert {(r.batch_id, r.city): (r.persons, r.total_balance, r.mean_age) for r in rows} == expected
    assert dict(result.dtypes)["total_balance"] == "decimal(22,2)"


def test_change_by_another_job_is_seen_by_the_next_batch(spark):
    store, table = _store(spark, [(1, 10, None, "Bonn"), (2, 20, None, "Bonn"), (3, 30, None, "Rome")])
    log, summary = CommitLog(store, _name("log"), "people"), _name("summary")
    changes = [(b, b, 1, "update", "x", 11 + b, T0, "web") for b in range(2)]
    requests = spark.createDataFrame([], REQUEST_DDL)
    summaries.maintain_city_summary(store, table, spark.createDataFrame(changes[:1], CHANGE_DDL), requests, log, summary)
    jobs.delete_range(store, table, 2, 2)
    result = summaries.maintain_city_summary(store, table, spark.createDataFrame(changes, CHANGE_DDL), requests, log, summary)
    assert {(r.batch_id, r.city): (r.persons, r.mean_age) for r in result.collect()} == {
        (0, "Bonn"): (2, 15.5), (0, "Rome"): (1, 30.0), (1, "Bonn"): (1, 12.0), (1, "Rome"): (1, 30.0),
    }


def test_no_batches_give_no_rows(spark):
    store, table = _store(spark, [(1, 10, None, "Bonn")])
    nothing = spark.createDataFrame([], CHANGE_DDL), spark.createDataFrame([], REQUEST_DDL)
    assert summaries.maintain_city_summary(store, table, *nothing, CommitLog(store, _name("log"), "people"), _name("summary")).count() == 0
