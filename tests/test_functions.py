"""Column helpers: SQL type text and change-row rules."""

import datetime as dt

from tablewright.functions.columns import days_late, is_late_change, is_valid_change, normalized_op, sql_type_text


def test_type_text_matches_the_engine(spark):
    ddl = (
        "a bigint, b int, c smallint, d tinyint, e string, f decimal(12,2), g timestamp, h timestamp_ntz, "
        "i date, j boolean, k double, l float, m binary, n array<struct<x:int,`odd name`:string>>, "
        "o map<string,array<bigint>>, p struct<city:string,postcode:string>"
    )
    df = spark.createDataFrame([], ddl)
    engine = [f.dataType().sql() for f in df._jdf.schema().fields()]
    assert [sql_type_text(f.dataType) for f in df.schema.fields] == engine


def test_change_rules(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, " UPDATE", 0, t0 + dt.timedelta(hours=1)),
        (None, "update", 0, t0),
        (2, "bogus", 2, t0 + dt.timedelta(days=1, hours=23)),
        (3, None, 5, t0 + dt.timedelta(days=2)),
    ]
    df = spark.createDataFrame(rows, "id bigint, op string, batch_id int, changed_at timestamp")
    out = df.select(
        normalized_op().alias("op"), is_valid_change().alias("valid"), is_late_change().alias("late"),
        days_late().alias("days"),
    ).collect()
    assert [r.op for r in out] == ["update", "update", "bogus", None]
    assert [r.valid for r in out] == [True, False, False, False]
    assert [r.late for r in out] == [False, False, True, True]
    assert [r.days if r.late else None for r in out] == [None, None, 0, 3]
