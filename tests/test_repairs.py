"""Repairing repeated ids, erasing persons, and orders that run across parts of a key."""

import datetime as dt
import tempfile

import pytest
from tablewright.plans import jobs
from tablewright.session import unique_name
from tablewright.sources.catalog import TableName, TableStore

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
PEOPLE_DDL = (
    "id bigint, name string, age int, balance decimal(12,2), tags array<string>, "
    "address struct<city:string,postcode:string>, updated_at timestamp, note string"
)
CHANGE_DDL = "change_id bigint, batch_id int, id bigint, op string, name string, age int, changed_at timestamp, source string"


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="tw-repairs-"))


def _name(prefix):
    return TableName.of("spark_catalog", "default", unique_name(prefix))


def _people(spark, rows):
    return spark.createDataFrame([(i, n, None, None, None, None, at, None) for i, n, at in rows], PEOPLE_DDL)


def test_repair_keeps_the_newest_row_and_lets_merges_run(spark, store):
    table, removed = _name("people"), _name("removed")
    day = T0 + dt.timedelta(days=1)
    rows = [(1, "old", T0), (1, "new", day), (2, None, T0), (2, "b", T0), (3, "c", T0), (3, "c", T0), (4, "d", T0), (None, "n", T0), (None, "n", T0)]
    store.create_or_replace(_people(spark, rows), table)
    for _ in range(2):
        out = jobs.repair_repeated_ids(store, table, removed if _ == 0 else None)
        assert sorted(((r.id, r.name) for r in out.collect()), key=repr) == [(1, "new"), (2, "b"), (3, "c"), (4, "d"), (None, "n"), (None, "n")]
    assert sorted(((r.id, r.name) for r in store.read(removed).collect()), key=repr) == [(1, "old"), (2, None), (3, "c")]
    jobs.update_range(store, table, 1, 500)
    assert store.read(table).where("name = 'Updated_Name'").count() == 4


def test_erased_persons_leave_every_table(spark, store):
    people, changes, lines, review = map(_name, ("people", "changes", "lines", "review"))
    store.create_or_replace(_people(spark, [(5, "a", T0), (5, "b", T0), (6, "c", T0), (None, "n", T0)]), people)
    store.create_or_replace(spark.createDataFrame([(1, 0, 5, "update", "x", 1, T0, "s"), (2, 0, None, "update", "x", 1, T0, "s")], CHANGE_DDL), changes)
    payloads = [
        '{"id": 5}', '{"id": "005", "age": "x"}', '{"id": 6}', '{"id": "5 "}', '{"id": 5.0}', '{"id": null, "other": {"id": 5}}',
        '{"id": 5', "", "[5]", '{"id": 5} {"id": 6}', '{"id": 99999999999999999999}',
    ]
    store.create_or_replace(spark.createDataFrame([("f", i, p, T0) for i, p in enumerate(payloads)], "file_name string, line_no long, payload string, received_at timestamp"), lines)
    requests = spark.createDataFrame(
        [(1, 5, 5, "erasure_request"), (2, 6, 6, "other"), (3, 9, 1, "erasure_request"), (4, None, 9, "erasure_request"), (5, 6, 6, None)],
        "request_id long, id_lo long, id_hi long, reason string",
    )
    report = {r.table_name: (r.removed_rows, r.remaining_rows) for r in jobs.erase_persons(store, people, changes, lines, requests, review).collect()}
    assert report == {"people": (2, 2), "person_changes": (1, 1), "landing_rows": (2, 9)}
    assert sorted(r.line_no for r in store.read(lines).collect()) == list(range(2, 11))
    assert sorted(r.line_no for r in store.read(review).collect()) == [6, 7, 8, 9]
    again = jobs.erase_persons(store, people, changes, lines, requests)
    assert {r.removed_rows for r in again.collect()} == {0}
