"""Reports without a SQL statement: sketches, profiles, schema listing and column requests."""

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators import changes as ch
from tablewright.operators import sketches
from tablewright.plans import jobs, workload
from tablewright.sources import inputs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _distinct_valid(spark, folder):
    pdf = inputs.person_changes(spark, folder).toPandas().drop_duplicates("change_id")
    op = pdf["op"].str.strip(" ").str.lower()
    return pdf[pdf["id"].notna() & op.isin(["update", "upsert", "insert", "delete"])]


def test_heavy_ids_are_exact(spark, folder):
    valid = _distinct_valid(spark, folder)
    n = len(valid)
    exact = valid["id"].astype("int64").value_counts()
    got = {r.id: r.est_rows for r in workload.approx_heavy_ids(spark, folder).collect()}
    assert got == {i: c for i, c in exact.items() if c >= 0.01 * n}


def test_heavy_hitters_on_skewed_input(spark):
    df = spark.range(200_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(42)).when(F.col("id") % 50 == 1, F.lit(7)).otherwise(F.col("id")).alias("k")
    ).repartition(7)
    got = {r.k: r.est_rows for r in sketches.heavy_hitters(df, "k", 0.01).collect()}
    n42, n7 = 200_000 // 3 + 1, len([i for i in range(200_000) if i % 3 != 0 and (i % 50 == 1 or i == 7)])
    assert got == {42: n42, 7: n7}


def test_distinct_ids_per_batch_within_five_percent(spark, folder):
    pdf = inputs.person_changes(spark, folder).toPandas()
    exact = pdf.dropna(subset=["id"]).groupby("batch_id")["id"].nunique()
    got = {r.batch_id: r.distinct_ids for r in workload.approx_distinct_ids_per_batch(spark, folder).collect()}
    assert set(got) == set(pdf["batch_id"].unique())
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n


def test_age_quantiles_rank_within_one_percent(spark, folder):
    ages = sorted(inputs.people(spark, folder).where("age IS NOT NULL").toPandas()["age"].tolist())
    n = len(ages)
    got = {r.p: r.age for r in workload.approx_age_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.25, 0.5, 0.75, 0.99]
    for p, a in got.items():
        lo = sum(1 for x in ages if x < a)
        hi = sum(1 for x in ages if x <= a)
        assert a in ages and lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_column_profile_matches_pandas(spark, folder):
    people = inputs.people(spark, folder)
    rows = {r.column_name: r for r in workload.column_profile(spark, folder).collect()}
    assert [rows[c].position for c in people.columns] == list(range(1, 9))
    assert rows["balance"].data_type == "DECIMAL(12,2)"
    assert rows["address"].data_type == "STRUCT<city: STRING, postcode: STRING>"
    assert rows["tags"].data_type == "ARRAY<STRING>" and rows["id"].data_type == "BIGINT"
    local = people.collect()
    for c in people.columns:
        values = [r[c] for r in local]
        frozen = [repr(v) if isinstance(v, (list, dict)) or hasattr(v, "asDict") else v for v in values if v is not None]
        assert rows[c].nulls == sum(v is None for v in values), c
        assert rows[c].distinct_values == len(set(frozen)), c


def test_schema_listing_reads_no_rows(spark, folder):
    out = workload.schema_listing(spark, folder)
    got = {(r.table_name, r.position): (r.column_name, r.data_type) for r in out.collect()}
    assert got[("people", 6)] == ("address", "STRUCT<city: STRING, postcode: STRING>")
    assert got[("person_changes", 7)] == ("changed_at", "TIMESTAMP")
    assert got[("table_registry", 5)] == ("is_managed", "BOOLEAN")
    assert len([k for k in got if k[0] == "landing_rows"]) == 4


def _expected_decisions(requests: pd.DataFrame, existing: list[str], label: str) -> dict:
    from pyspark.sql import types as T

    seen = {c.lower() for c in existing}
    out = {}
    for r in requests.sort_values("request_id").itertuples():
        ok_type = True
        try:
            T.DataType.fromDDL(r.column_type) if r.column_type else None
        except Exception:
            ok_type = False
        name = r.column_name
        accepted = (
            r.table_name.lower() == label
            and name != ""
            and not any(ch.isspace() for ch in name)
            and r.column_type is not None
            and ok_type
            and name.lower() not in seen
        )
        if accepted:
            seen.add(name.lower())
        out[r.request_id] = accepted
    return out


def test_column_requests_follow_the_rules(spark, folder):
    got = {r.request_id: r.accepted for r in workload.apply_column_requests(spark, folder).collect()}
    reqs = inputs.read_input(spark, folder, "column_requests").toPandas()
    assert got == _expected_decisions(reqs, inputs.people(spark, folder).columns, "lake.crm.people")


def test_column_requests_add_columns_in_order(spark, data_dir, tmp_path):
    from tablewright.session import unique_name
    from tablewright.sources.catalog import TableName, TableStore

    folder = os.path.join(data_dir, "sf0.001")
    store = TableStore(spark, str(tmp_path))
    name = TableName.of("spark_catalog", "default", unique_name("people"))
    store.create_or_replace(inputs.people(spark, folder), name)
    decisions = jobs.apply_column_requests(
        store, name, inputs.read_input(spark, folder, "column_requests"), "lake.crm.people"
    )
    accepted = [r.column_name for r in decisions.where("accepted").orderBy("request_id").collect()]
    assert store.read(name).columns == inputs.people(spark, folder).columns + accepted
    assert store.read(name).count() == inputs.people(spark, folder).count()


def test_quarantine_reasons_name_the_first_fault(spark, folder):
    q = workload.landing_quarantine(spark, folder).toPandas()
    assert q["reason"].notna().all()
    assert Counter(q["reason"]).keys() <= {
        "not one JSON value", "not a JSON object", "id missing", "id not a JSON integer", "age not an integer",
        "balance not decimal text fitting DECIMAL(12,2)", "tags not an array of strings", "address not an object",
        "updated_at not YYYY-MM-DDTHH:MM:SSZ",
    }


def test_invalid_changes_are_distinct_rows(spark, folder):
    out = ch.invalid_changes(inputs.person_changes(spark, folder))
    assert out.count() == out.select("change_id").distinct().count()


def test_column_count_follows_the_stored_schema(spark, data_dir, tmp_path):
    lines = inputs.read_input(spark, os.path.join(data_dir, "sf0.001"), "landing_rows")
    lines.withColumn("partner", F.lit("x")).write.parquet(f"{tmp_path}/landing_rows.parquet")
    assert workload.count_columns(spark, str(tmp_path)).first().column_count == 5


def test_column_types_that_a_table_can_hold():
    given = ["BIGINT", "decimal(10,2)", "array<string>", "struct<a:int>", "BIG INT", "INTERVAL", "void", "nonsense", " ", None]
    assert [jobs.accepted_type(t) for t in given] == ["bigint", "decimal(10,2)", "array<string>", "struct<a:int>"] + [None] * 6


def test_names_with_odd_white_space_are_rejected(spark):
    requests = spark.createDataFrame(
        [(1, "t", "no\u00a0break", "INT"), (2, "t", "geo.lat", "DOUBLE")], "request_id long, table_name string, column_name string, column_type string"
    )
    decided = jobs.column_request_decisions(requests, ["id"], "t").collect()
    assert {r.request_id: r.accepted for r in decided} == {1: False, 2: True}
