"""Versions, file sizes, new fields, counted runs, copies and double records of stored tables."""

import datetime as dt
import glob
import itertools
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tablewright.operators import changes
from tablewright.operators.linkage import link_persons, link_quality
from tablewright.plans import jobs, upkeep
from tablewright.plans.commit_log import CommitLog
from tablewright.session import unique_name
from tablewright.sources.catalog import TableName, TableStore

from .test_repairs import CHANGE_DDL, PEOPLE_DDL, T0


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="tw-upkeep-"))


def _name(prefix):
    return TableName.of("spark_catalog", "default", unique_name(prefix))


def _people(spark, rows):
    """Rows of (id, name, age)."""
    return spark.createDataFrame([(i, n, a, None, None, None, T0, None) for i, n, a in rows], PEOPLE_DDL)


def test_versions_in_use_stay_and_expiring_twice_changes_nothing(spark, store):
    table, other = _name("versions"), _name("pinned")
    for n in range(6):
        store.create_or_replace(spark.range(n), table)
        if n == 1:
            spark.catalog.createTable(other.quoted, path=store.location(table), source="parquet")
    folders = store.versions(table)
    assert upkeep.expire_table_versions(store, table, keep=2, min_age=dt.timedelta(hours=1)).where("not kept").count() == 0
    report = upkeep.expire_table_versions(store, table, keep=2)
    assert sorted(map(tuple, report.collect())) == [(0, 0, False), (1, 1, True), (2, 2, False), (3, 3, False), (4, 4, True), (5, 5, True)]
    assert [bool(glob.glob(f"{folder}/*.parquet")) for folder in folders] == [False, True, False, False, True, True]
    assert (store.read(table).count(), store.read(other).count()) == (5, 1)
    assert store.expire_versions(table, keep=2) == []
    with pytest.raises(ValueError):
        store.expire_versions(table, keep=0)


def test_compacted_partitions_have_as_few_files_as_the_limit_allows(spark, store):
    table = _name("small_files")
    sizes = {1: 25, 2: 10, 3: 1, None: 11}
    rows = [(i, part) for part, n in sizes.items() for i in range(n)]
    for start in range(4):
        store.append(spark.createDataFrame(rows[start::4], "`a b` long, part int").repartition(3), table)
    for _ in range(2):
        report = upkeep.compact_table(store, table, "part", max_rows=10)
        assert {r.part: (r.total, r.files) for r in report.collect()} == {1: (25, 3), 2: (10, 1), 3: (1, 1), None: (11, 2)}
        assert sorted(map(tuple, store.read(table).select("a b", "part").collect()), key=str) == sorted(rows, key=str)
    broken = store.read(table).withColumn("part", F.raise_error(F.lit("stop")).cast("int"))
    with pytest.raises(Exception, match="stop"):
        store.replace_partitioned(broken, table, "part")
    assert store.read(table).count() == len(rows)


def _line(number, **members):
    return "f", number, json.dumps({"updated_at": "2026-01-01T00:00:00Z", **members}), T0


def test_new_text_fields_become_columns(spark, store):
    table = _name("people")
    store.create_or_replace(_people(spark, [(1, "a", 1), (1, "b", 2), (2, "c", 3), (3, None, None), (None, "n", 4)]), table)
    lines = [
        _line(1, id=1, Tier="old", NAME="taken"), _line(2, id=1, tier="new", score=5), _line(3, id=2, TIER=None, **{"a b": "x"}),
        _line(4, id="2", tier="bad line"), _line(5, id=9, tier="nobody", only_here="y"),
        _line(6, id=2, tier="later", updated_at="2026-02-01T00:00:00Z"), _line(7, id=2, tier="earlier"),
    ]
    landed = spark.createDataFrame(lines, "file_name string, line_no long, payload string, received_at timestamp")
    found = upkeep.add_landing_fields(store, table, landed)
    expected = [(1, "tier", "new"), (1, "tier", "new"), (2, "a b", "x"), (2, "tier", "later")]
    assert sorted(map(tuple, found.collect())) == expected
    assert store.read(table).columns[8:] == ["a b", "only_here", "tier"]
    assert store.read(table).where("tier is null and name is not distinct from null or id is null").count() == 2
    assert upkeep.add_landing_fields(store, table, landed).count() == 0


def test_counts_of_a_run_match_and_outlive_a_restart(spark, store, monkeypatch):
    table, counts = _name("people"), _name("counts")
    store.create_or_replace(_people(spark, [(i % 12, f"n{i}", i) for i in range(15)] + [(None, "x", 1)]), table)
    day = [T0 + dt.timedelta(days=d) for d in range(3)]
    rows = [(i, b, i % 14, "update", f"b{b}", None, day[b], "web") for b in range(3) for i in range(b * 20, b * 20 + 4 * (b + 1))]
    asked = spark.createDataFrame([(1, 1, 2, 4, T0, None), (2, 1, 3, 6, T0, None), (3, 2, 0, 5, T0, None)],
                                  "request_id long, batch_id int, id_lo long, id_hi long, requested_at timestamp, reason string")
    ids, expected = [i % 12 for i in range(15)], {}
    for b in range(3):
        changed = {r[2] for r in rows if r[1] == b}
        gone = {i for r in asked.collect() if r.batch_id == b for i in range(r.id_lo, r.id_hi + 1)}
        expected[b] = (sum(i in changed for i in ids), sum(i in gone for i in ids))
        ids = [i for i in ids if i not in gone]
        expected[b] += (len(ids) + 1,)
    log = CommitLog(store, _name("log"), "people")
    record = log.record

    def stops(batches, operation, status, *args, **kwargs):
        if status == "committed" and batches == [1]:
            raise RuntimeError("stopped")
        return record(batches, operation, status, *args, **kwargs)

    changed = spark.createDataFrame(rows, CHANGE_DDL)
    monkeypatch.setattr(log, "record", stops)
    with pytest.raises(RuntimeError):
        upkeep.maintain_with_counts(store, table, changed, asked, log, counts)
    monkeypatch.setattr(log, "record", record)
    report = upkeep.maintain_with_counts(store, table, changed, asked, log, counts)
    assert {r.batch_id: tuple(r)[1:] for r in report.collect()} == expected
    assert store.read(table).count() == len(ids) + 1
    assert sorted(r.batch_id for r in log.committed_batches("maintenance").collect()) == [0, 1, 2]


def test_copies_are_mended_where_they_differ(spark, store):
    copy = _name("copy")
    rows = [(i, "a", i) for i in range(40)] + [(None, "n", None), (None, "n", None), (7, "a", 7), (50, None, None)]
    original = _people(spark, rows)
    drift = [r for r in rows if r[0] not in (3, None)] + [(5, "a", 5), (60, "extra", 1), (None, "n", None)]
    drifted = _people(spark, drift).withColumn("note", F.when(F.col("id") == 9, "a")).withColumn("name", F.when(~F.col("id").eqNullSafe(9), F.col("name")))
    upkeep.store_copy(store, drifted, copy, parts=16)
    before = {r.file for r in store.read(copy).select(F.input_file_name().alias("file")).distinct().collect()}
    report = {r.id: (r.missing_rows, r.surplus_rows) for r in upkeep.repair_copy(store, original, copy, parts=16).collect()}
    assert report == {3: (1, 0), None: (1, 0), 5: (0, 1), 60: (0, 1), 9: (1, 1)}
    mended = store.read(copy)
    assert mended.select(*original.columns).exceptAll(original).count() == 0 == original.exceptAll(mended.select(*original.columns)).count()
    assert before & {r.file for r in mended.select(F.input_file_name().alias("file")).distinct().collect()}
    assert upkeep.repair_copy(store, original, copy, parts=16).count() == 0


def test_double_records_are_linked_and_strangers_are_not(spark, store):
    home, away = ("York", "12345"), ("York", "99999")
    rows = [
        (1, "Anna Maria Berg", 30, home), (2, "BERG  anna maria", 30, home), (3, "Ana Maria Berg", 30, home), (4, "Anna Maria Berg", 30, ("York", "12354")),
        (5, "Anna Maria Berg", 31, home), (6, "Anna Maria Berg", 30, away), (7, "Otto Wolf", 30, home), (8, None, 30, home), (9, None, 30, home),
        (10, "Li", None, away), (11, "li", None, away), (12, "Otto Wolf", 30, None), (13, "Otto Wolf", 30, None),
    ]
    people = spark.createDataFrame(rows, "id long, name string, age int, address struct<city:string,postcode:string>")
    linked = link_persons(people, lambda df: store.stage(df, "links"))
    assert {r.id: r.person_id for r in linked.collect()} == {i: {2: 1, 3: 1, 4: 1, 11: 10}.get(i, i) for i in range(1, 14)}
    pairs = spark.createDataFrame([(2, 1), (7, 6)], "id long, original long")
    assert tuple(link_quality(linked, pairs).first()) == (1 / 7, 1 / 2)


def test_names_that_lose_one_character_each_are_linked(spark, store):
    dealt = random.Random(5)
    names = sorted({"".join(dealt.choice("abcé玲") for _ in range(dealt.randint(5, 7))) for _ in range(150)})
    people = spark.createDataFrame([(i, n, 30, ("York", "12345")) for i, n in enumerate(names)], "id long, name string, age int, address struct<city:string,postcode:string>")
    shorter = [{n} | {n[:i] + n[i + 1 :] for i in range(len(n))} for n in names]
    person = list(range(len(names)))
    for i, j in itertools.combinations(range(len(names)), 2):
        if shorter[i] & shorter[j]:
            low, high = sorted((person[i], person[j]))
            person = [low if p == high else p for p in person]
    linked = link_persons(people, lambda df: store.stage(df, "links"))
    assert 10 < len(set(person)) < len(names) - 10
    assert {r.id: r.person_id for r in linked.collect()} == dict(enumerate(person))


def test_strangers_at_one_address_are_not_written_many_times(spark, store):
    names = F.substring(F.translate(F.sha2(F.col("id").cast("string"), 256), "0123456789", "ghijklmnop"), 1, 30)
    people = spark.range(300).select("id", names.alias("name"), F.lit(30).alias("age"), F.struct(F.lit("York").alias("city"), F.lit("12345").alias("postcode")).alias("address"))
    written = []

    def stage(df):
        rows = store.stage(df, "links")
        written.append(rows.count())
        return rows

    assert link_persons(people, stage).where("id != person_id").count() == 0
    assert sum(written) <= 300


def test_no_erased_row_is_left_in_any_file(spark, store):
    people, changed, lines = _name("people"), _name("changes"), _name("lines")
    store.create_or_replace(_people(spark, [(i, f"person {i}", i) for i in range(10)]), people)
    store.create_or_replace(spark.createDataFrame([(i, 0, i, "update", f"person {i}", i, T0, "web") for i in range(10)], CHANGE_DDL), changed)
    landed = [_line(i, id=i, name=f"person {i}") for i in range(10)]
    store.create_or_replace(spark.createDataFrame(landed, "file_name string, line_no long, payload string, received_at timestamp"), lines)
    request = spark.createDataFrame([(1, 0, 3, 5, T0, "erasure_request")], "request_id long, batch_id int, id_lo long, id_hi long, requested_at timestamp, reason string")
    jobs.erase_persons(store, people, changed, lines, request)
    for path in glob.glob(f"{store.root}/**/*.parquet", recursive=True):
        assert not any("person 4" in str(row) for row in spark.read.parquet(path).collect())
    assert store.read(people).count() == 7


LOW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
}
