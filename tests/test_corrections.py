"""Undoing a source, rebuilding people in order of time, runs at the same time, and copies under pseudonyms."""

import datetime as dt
import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tablewright.plans import corrections, jobs
from tablewright.session import unique_name
from tablewright.sources import inputs
from tablewright.sources.catalog import TableName, TableStore

from .test_repairs import CHANGE_DDL, PEOPLE_DDL, T0

LINE_DDL = "file_name string, line_no bigint, payload string, received_at timestamp"


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="tw-corrections-"))


def _name(prefix):
    return TableName.of("spark_catalog", "default", unique_name(prefix))


def _newness(row):
    """Sorts rows of one id, the newest last; NULLs come first."""
    return tuple((row[c] is not None, row[c]) for c in jobs.NEWEST_FIRST_BY)


def _replayed(people, lines, changes):
    """Every entry carried out one after another, as plain Python."""
    newest, entries = {}, []
    for row in people:
        if row.id is not None:
            newest[row.id] = max(newest.get(row.id, row), row, key=_newness)
    entries += [(row.updated_at, 0, (), row) for row in newest.values()]
    entries += [(row.updated_at, 1, (row.received_at, row.file_name, row.line_no), row) for row in lines]
    for row in {c.change_id: c for c in changes}.values():
        if row.id is not None and row.op is not None and row.op.strip(" ").lower() in ("update", "upsert", "insert", "delete"):
            entries.append((row.changed_at, 2, (row.change_id,), row))
    table = {}
    for at, kind, _, row in sorted(entries, key=lambda e: e[:3]):
        op = row.op.strip(" ").lower() if kind == 2 else None
        if op == "delete":
            table.pop(row.id, None)
        elif op != "update" or row.id in table:
            person = table.setdefault(row.id, dict.fromkeys(inputs.PEOPLE_COLUMNS) | {"id": row.id})
            person |= {"name": row.name, "updated_at": at}
            if kind < 2 or row.age is not None:
                person["age"] = row.age
            if kind < 2:
                person |= {c: row[c] for c in ("balance", "tags", "address")}
            if kind == 0:
                person["note"] = row.note
    return sorted(repr(tuple(p.values())) for p in table.values()), [r for r in people if r.id is None]


def _check_rebuilt(result, people, lines, changes):
    expected, without_id = _replayed(people.collect(), lines.collect(), changes.collect())
    rows = result.collect()
    assert sorted(repr(tuple(r)) for r in rows if r.id is not None) == expected
    assert sorted(map(repr, (r for r in rows if r.id is None))) == sorted(map(repr, without_id))


def test_undoing_a_source_brings_back_what_it_changed(spark, store):
    table = _name("people")
    people = spark.createDataFrame([(i, "old", i, None, None, None, T0, None) for i in (1, 2, 2, 3)] + [(None, "n", 1, None, None, None, T0, None)], PEOPLE_DDL)
    rows = [(1, "delete", None, "bad"), (2, "update", "wrong", "bad"), (3, "update", "right", "good"), (3, "update", "wrong", "bad"), (4, "insert", "nobody", "bad"), (5, "insert", "new", "good")]
    changes = spark.createDataFrame([(n, 0, i, op, name, None, T0 + dt.timedelta(hours=n), source) for n, (i, op, name, source) in enumerate(rows)], CHANGE_DDL)
    store.create_or_replace(people, table)
    jobs.apply_change_batches(store, table, changes)
    added = corrections.undo_source(store, table, people, changes, "bad")
    assert sorted((r.id, r.name) for r in added.collect()) == [(1, "old"), (2, "old"), (2, "old"), (3, "right")]
    left = sorted((r.id or 0, r.name) for r in store.read(table).collect())
    assert left == [(0, "n"), (1, "old"), (2, "old"), (2, "old"), (3, "right"), (5, "new")]
    assert corrections.undo_source(store, table, people, changes, "bad").count() == 0
    assert sorted((r.id or 0, r.name) for r in store.read(table).collect()) == left


def test_runs_at_the_same_time_keep_each_others_changes(spark, store):
    table, calls = _name("numbers"), []
    store.create_or_replace(spark.range(10), table)

    def without(number):
        def step(rows):
            calls.append((number, rows.count()))
            return rows.where(F.col("id") != number)

        return step

    left = corrections.run_together(store, table, [without(1), without(2), without(3)])
    assert sorted(r.id for r in left.collect()) == [0, 4, 5, 6, 7, 8, 9]
    assert [n for _, n in sorted(calls, key=lambda c: -c[1])][:3] == [10, 10, 10] and len(calls) > 3
    with pytest.raises(Exception, match="stop"):
        corrections.run_together(store, table, [without(4), lambda rows: rows.select(F.raise_error(F.lit("stop")).cast("long").alias("id"))])
    assert sorted(r.id for r in store.read(table).collect()) == [0, 5, 6, 7, 8, 9]


def test_pseudonyms_hide_values_and_still_join(spark, store):
    rows = [(1, "Ann", 5), (1, "ann", 5), (2, "Ann", None), (None, None, 1), (None, "1", 1)]
    people = spark.createDataFrame([(i, n, a, None, None, None, T0, "private") for i, n, a in rows], PEOPLE_DDL)
    changes = spark.createDataFrame([(c, 0, i, "update", "Ann", None, T0, "web") for c, i in ((1, 1), (1, 1), (2, 3), (3, None))], CHANGE_DDL)

    def copy(secret):
        names = _name("people"), _name("changes")
        result = corrections.pseudonymize_people(store, people, changes, *names, secret)
        return result, names

    secret = b"made up for this test only"
    result, (people_copy, _) = copy(secret)
    found = result.collect()
    assert sorted((r.person is None, r.name is None, r.age or 0, r.changes) for r in found) == [
        (False, False, 0, 0), (False, False, 5, 2), (False, False, 5, 2), (True, False, 1, 0), (True, True, 1, 0)
    ]
    assert len({r.person for r in found}) == 3 and len({r.name for r in found}) == 4
    assert store.read(people_copy).where("note is not null").count() == 0
    again, other = copy(secret)[0].collect(), copy(b"another secret for this test")[0].collect()
    assert {r.person for r in again} == {r.person for r in found} and not {r.person for r in other} & {r.person for r in found} - {None}
    plan = people.select(corrections.pseudonym(F.col("id"), secret, "id"))._jdf.queryExecution().toString()
    assert "made up" not in plan and secret.hex() not in plan.lower()
    for path in glob.glob(f"{store.root}/**/*.parquet", recursive=True):
        with open(path, "rb") as file:
            assert secret not in file.read()
    with pytest.raises(ValueError):
        copy(b"short")
