"""Streaming jobs on small streams of made-up rows delivered file by file."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tablewright.plans import jobs
from tablewright.session import unique_name
from tablewright.sources.catalog import TableName, TableStore
from tablewright.streaming import jobs as sj

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _h(hours, minutes=0):
    return T0 + dt.timedelta(hours=hours, minutes=minutes)


def _changes(spark, rows):
    return spark.createDataFrame(
        [(cid, 0, i, op, name, age, at, "s") for cid, i, op, name, age, at in rows], sj.CHANGE_SCHEMA
    )


class Feed:
    """Writes chunks into a landing folder one at a time."""

    def __init__(self):
        self.root = tempfile.mkdtemp(prefix="tw-stream-")
        self.n = 0

    @property
    def pattern(self):
        return f"{self.root}/landing/*"

    def put(self, df):
        df.coalesce(1).write.parquet(f"{self.root}/landing/p{self.n:04d}")
        self.n += 1


def test_hourly_counts_drop_late_rows_and_repeats(spark):
    feed = Feed()
    sink = sj.EpochSink(f"{feed.root}/sink", sj.HOURLY_SCHEMA)
    feed.put(_changes(spark, [(1, 1, "update", "a", 1, _h(0, 10)), (2, 2, "update", "b", 1, _h(50))]))
    q = sj.start_hourly_change_counts(sj.parquet_stream(spark, feed.pattern, sj.CHANGE_SCHEMA), sink, f"{feed.root}/ck", 2)
    q.processAllAvailable()
    # Watermark is now hour 26: the hour-2 row is late, the repeat of message 1 counts once,
    # a row in hour 26 (ending at 27, after the watermark) still counts.
    feed.put(_changes(spark, [(3, 3, "update", "c", 1, _h(2)), (1, 1, "update", "a", 1, _h(0, 10)), (4, 4, "update", "d", 1, _h(26, 5))]))
    q.processAllAvailable()
    q.stop()
    got = {r.window_start.replace(tzinfo=dt.timezone.utc): r.changes for r in sj.read_hourly_change_counts(spark, sink).collect()}
    assert got == {_h(0): 1, _h(50): 1, _h(26): 1}


def test_hourly_counts_survive_a_restart(spark):
    feed = Feed()
    sink = sj.EpochSink(f"{feed.root}/sink", sj.HOURLY_SCHEMA)
    ck = f"{feed.root}/ck"
    feed.put(_changes(spark, [(1, 1, "update", "a", 1, _h(0, 10)), (2, 2, "update", "b", 1, _h(0, 20))]))
    q = sj.start_hourly_change_counts(sj.parquet_stream(spark, feed.pattern, sj.CHANGE_SCHEMA), sink, ck, 2)
    q.processAllAvailable()
    q.stop()
    feed.put(_changes(spark, [(2, 2, "update", "b", 1, _h(0, 20)), (3, 3, "update", "c", 1, _h(0, 30))]))
    q = sj.start_hourly_change_counts(sj.parquet_stream(spark, feed.pattern, sj.CHANGE_SCHEMA), sink, ck, 2)
    q.processAllAvailable()
    q.stop()
    got = [(r.window_start.replace(tzinfo=dt.timezone.utc), r.changes) for r in sj.read_hourly_change_counts(spark, sink).collect()]
    assert got == [(_h(0), 3)]


def test_state_is_kept_on_disk(spark):
    feed = Feed()
    before = {key: spark.conf.get(key, None) for key in sj.STATE_STORE}
    feed.put(_changes(spark, [(1, 1, "update", "a", 1, _h(0))]))
    q = sj.start_hourly_change_counts(
        sj.parquet_stream(spark, feed.pattern, sj.CHANGE_SCHEMA), sj.EpochSink(f"{feed.root}/sink", sj.HOURLY_SCHEMA), f"{feed.root}/ck", 2
    )
    q.processAllAvailable()
    metrics = [operator["customMetrics"] for progress in q.recentProgress for operator in progress["stateOperators"]]
    q.stop()
    assert metrics and all(any(name.startswith("rocksdb") for name in names) for names in metrics)
    assert {key: spark.conf.get(key, None) for key in sj.STATE_STORE} == before


def test_change_applier_is_order_free_and_replay_safe(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tw-apply-"))
    table = TableName.of("spark_catalog", "default", unique_name("people"))
    people = spark.createDataFrame(
        [(1, "a", 10, None, None, None, T0, "n1"), (2, "b", 20, None, None, None, T0, None)],
        "id bigint, name string, age int, balance decimal(12,2), tags array<string>, "
        "address struct<city:string,postcode:string>, updated_at timestamp, note string",
    )
    store.create_or_replace(people, table)
    newer = _changes(spark, [(11, 1, "update", "new", None, _h(5)), (12, 2, "delete", None, None, _h(5))])
    older = _changes(spark, [(10, 1, "update", "old", 15, _h(1)), (13, 3, "insert", "c", 33, _h(2)), (14, None, "update", "x", 1, _h(1))])
    quarantine = sj.EpochSink(f"{store.root}/q", sj.INVALID_CHANGE_SCHEMA)
    applier = sj.ChangeApplier.create(store, table, quarantine)
    applier(newer, 0)
    applier(older, 1)
    applier(older, 1)
    got = sorted((r.id, r.name, r.age, r.note) for r in store.read(table).collect())
    assert got == [(1, "new", 15, "n1"), (3, "c", 33, None)]
    assert [r.change_id for r in quarantine.rows(spark).collect()] == [14]


def test_request_deleter_is_replay_safe(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tw-del-"))
    table = TableName.of("spark_catalog", "default", unique_name("people"))
    store.create_or_replace(spark.range(10).selectExpr("id", "CAST(id AS STRING) AS name"), table)
    reqs = spark.createDataFrame([(1, 0, 2, 4, T0, None), (2, 0, 9, 3, T0, None)], sj.REQUEST_SCHEMA)
    deleter = sj.RequestDeleter(store, table, sj.EpochSink(f"{store.root}/ignored", sj.IGNORED_REQUEST_SCHEMA))
    deleter(reqs, 0)
    deleter(reqs, 0)
    assert sorted(r.id for r in store.read(table).collect()) == [0, 1, 5, 6, 7, 8, 9]
    assert [r.request_id for r in deleter.ignored.rows(spark).collect()] == [2]


def test_change_applier_respects_other_jobs(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tw-shared-"))
    table = TableName.of("spark_catalog", "default", unique_name("people"))
    people = spark.createDataFrame([(i, "n", i, T0) for i in range(4)], "id bigint, name string, age int, updated_at timestamp")
    store.create_or_replace(people, table)
    applier = sj.ChangeApplier.create(store, table, sj.EpochSink(f"{store.root}/q", sj.INVALID_CHANGE_SCHEMA))
    applier(_changes(spark, [(1, 1, "update", "first", None, _h(1))]), 0)
    jobs.delete_range(store, table, 2, 2)
    store.add_columns(table, [("geo.lat", "double")])
    store.rewrite(store.read(table).drop(F.col("`geo.lat`")).withColumn("geo.lat", F.lit(1.5)), table)
    applier(_changes(spark, [(2, 2, "update", "back", None, _h(2)), (3, 3, "update", "third", None, _h(2))]), 1)
    assert sorted(tuple(r)[:2] + (r["geo.lat"],) for r in store.read(table).collect()) == [(0, "n", 1.5), (1, "first", 1.5), (3, "third", 1.5)]


def test_a_table_is_written_with_one_join_per_micro_batch(spark, monkeypatch):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tw-applier-"))
    table = TableName.of("spark_catalog", "default", unique_name("people"))
    store.create_or_replace(spark.createDataFrame([(1, "a", 1, _h(0)), (2, "b", 2, _h(0))], "id long, name string, age int, updated_at timestamp"), table)
    applier = sj.ChangeApplier.create(store, table, sj.EpochSink(f"{store.root}/q", sj.INVALID_CHANGE_SCHEMA))
    joins, rewrite = [], store.rewrite

    def counted(df, *args):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        rewrite(df, *args)

    monkeypatch.setattr(store, "rewrite", counted)
    for epoch, change in enumerate([(1, 1, "update", "x", None, _h(1)), (2, 3, "insert", "c", 3, _h(2))]):
        applier(_changes(spark, [change]), epoch)
    assert joins == [1, 1]
    assert sorted((r.id, r.name, r.age) for r in store.read(table).collect()) == [(1, "x", 1), (2, "b", 2), (3, "c", 3)]


def test_change_applier_keeps_the_order_of_changes_beside_other_jobs(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="tw-order-"))
    table = TableName.of("spark_catalog", "default", unique_name("people"))
    people = spark.createDataFrame([(i, "n", i, T0) for i in range(5)], "id bigint, name string, age int, updated_at timestamp")
    store.create_or_replace(people, table)
    applier = sj.ChangeApplier.create(store, table, sj.EpochSink(f"{store.root}/q", sj.INVALID_CHANGE_SCHEMA))
    applier(_changes(spark, [(10, 1, "update", "newer", None, _h(9)), (11, 2, "delete", None, None, _h(9)), (12, 3, "upsert", "c", 30, _h(9))]), 0)
    store.add_columns(table, [("seen", "int")])
    applier(_changes(spark, [(1, 1, "update", "older", 7, _h(1)), (2, 2, "upsert", "older", None, _h(1))]), 1)
    jobs.delete_range(store, table, 3, 3)
    applier(_changes(spark, [(3, 1, "update", "older", 8, _h(2)), (4, 2, "insert", "older", 5, _h(2)), (5, 3, "upsert", "older", None, _h(2))]), 2)
    applier(_changes(spark, [(20, 4, "update", "latest", None, _h(10)), (6, 1, "update", "older", 6, _h(1))]), 3)
    assert sorted(tuple(r)[:3] for r in store.read(table).collect()) == [(0, "n", 0), (1, "newer", 8), (4, "latest", 4)]


def test_batch_stats_count_a_late_copy_once(spark):
    feed = Feed()
    stats = sj.BatchStats(spark, f"{feed.root}/state")
    feed.put(_changes(spark, [(1, 1, "update", "a", 1, _h(0)), (1, 1, "update", "a", 1, _h(0)), (2, None, "update", "b", 1, _h(0))]))
    q = sj.start_batch_stats(sj.parquet_stream(spark, feed.pattern, sj.CHANGE_SCHEMA), stats, f"{feed.root}/ck")
    q.processAllAvailable()
    q.stop()
    again = _changes(spark, [(1, 1, "update", "a", 1, _h(0)), (3, 1, "update", "c", 1, _h(1))])
    feed.put(again)
    q = sj.start_batch_stats(sj.parquet_stream(spark, feed.pattern, sj.CHANGE_SCHEMA), stats, f"{feed.root}/ck")
    q.processAllAvailable()
    stateful = q.lastProgress["stateOperators"]
    q.stop()
    stats(again, 1)  # an epoch that runs again replaces what it wrote
    row = stats.read().first()
    assert (row.rows, row.distinct_rows, row.distinct_ids, row.repeated_rows, row.invalid_rows, row.max_per_id) == (5, 3, 1, 2, 1, 2)
    assert not stateful  # no row-by-row state: epochs are joined and counted as tables
