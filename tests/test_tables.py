"""Stored tables: the seed-merge-delete-alter lifecycle, staged replace, and refusals."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tablewright.plans import jobs
from tablewright.session import unique_name
from tablewright.sources.catalog import TableName, TableStore, UnsupportedTable


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="tw-store-"))


@pytest.fixture()
def name():
    return TableName.of("spark_catalog", "default", unique_name("t"))


def _state(store, name):
    df = store.read(name)
    r = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("id").alias("min_id"),
        F.sum("id").alias("sum_id"),
        F.count(F.when(F.col("name") == "Updated_Name", 1)).alias("updated"),
    ).first()
    return (r.rows, len(df.columns), r.min_id, r.sum_id, r.updated)


def test_lifecycle_states(store, name):
    jobs.seed_table(store, name, 5000)
    assert _state(store, name) == (5000, 3, 1, 12502500, 0)
    assert store.read(name).where("id = 7").first().asDict() == {"id": 7, "name": "Name_7", "age": 7}
    jobs.update_range(store, name, 1, 500)
    assert _state(store, name) == (5000, 3, 1, 12502500, 500)
    assert jobs.delete_range(store, name, 1, 500) == 4500
    assert _state(store, name) == (4500, 3, 501, 12377250, 0)
    assert jobs.add_new_column(store, name) == 4
    assert _state(store, name) == (4500, 4, 501, 12377250, 0)
    assert store.read(name).where(F.col("new_column").isNotNull()).count() == 0
    jobs.seed_table(store, name, 5000)
    assert _state(store, name) == (5000, 3, 1, 12502500, 0)


def test_generate_zero_and_one_row(spark):
    assert jobs.generate_rows(spark, 0).count() == 0
    assert jobs.generate_rows(spark, 0).dtypes == [("id", "int"), ("name", "string"), ("age", "int")]
    assert [tuple(r) for r in jobs.generate_rows(spark, 1).collect()] == [(1, "Name_1", 1)]


def test_delete_twice_removes_nothing_more(store, name):
    jobs.seed_table(store, name, 1000)
    assert jobs.delete_range(store, name, 1, 500) == 500
    assert jobs.delete_range(store, name, 1, 500) == 500
    assert jobs.delete_range(store, name, 10, 1) == 500


def test_replace_changes_schema_and_failed_replace_keeps_table(spark, store, name):
    jobs.seed_table(store, name, 10)
    other = spark.range(3).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    jobs.replace_table(store, name, other)
    assert store.read(name).columns == ["k", "v"] and store.read(name).count() == 3
    failing = spark.range(5).select(
        F.when(F.col("id") == 3, F.raise_error(F.lit("write fails"))).otherwise(F.col("id")).alias("k")
    )
    with pytest.raises(Exception):
        jobs.replace_table(store, name, failing)
    assert store.read(name).columns == ["k", "v"] and store.read(name).count() == 3


def test_add_existing_column_in_other_case_fails_and_keeps_table(store, name):
    jobs.seed_table(store, name, 10)
    with pytest.raises(ValueError):
        jobs.add_new_column(store, name, "NAME", "STRING")
    assert store.read(name).columns == ["id", "name", "age"]
    jobs.add_new_column(store, name)
    with pytest.raises(ValueError):
        jobs.add_new_column(store, name)


def test_mutations_refuse_managed_and_partitioned_tables(spark, store):
    managed = TableName.of("spark_catalog", "default", unique_name("managed"))
    spark.range(3).write.saveAsTable(managed.quoted)
    with pytest.raises(UnsupportedTable):
        jobs.delete_range(store, managed, 0, 1)
    part = TableName.of("spark_catalog", "default", unique_name("part"))
    path = tempfile.mkdtemp(prefix="tw-part-") + "/t"
    spark.range(4).withColumn("p", F.col("id") % 2).write.partitionBy("p").parquet(path)
    spark.sql(f"CREATE TABLE {part.quoted} USING parquet LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {part.quoted}")
    with pytest.raises(UnsupportedTable):
        jobs.delete_range(store, part, 0, 1)


def test_table_name_parsing():
    assert TableName.parse("t") == TableName("spark_catalog", "default", "t")
    assert TableName.parse("db.t") == TableName("spark_catalog", "db", "t")
    assert TableName.parse("`c`.`my.db`.`t``x`") == TableName("c", "my.db", "t`x")
    assert TableName.parse("`c`.`my.db`.`t``x`").quoted == "`c`.`my.db`.`t``x`"
    with pytest.raises(ValueError):
        TableName.parse("a.b.c.d")


def test_names_are_bound_as_identifiers_not_spliced(spark, store, name):
    store.create_or_replace(spark.range(2), name)
    assert store.sql("SELECT count(*) AS n FROM IDENTIFIER(:t)", name).first().n == 2
    hostile = TableName.of("spark_catalog", "default", f"{name.table} WHERE 1=0 --")
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND|not a valid name"):
        store.sql("SELECT count(*) AS n FROM IDENTIFIER(:t)", hostile).first()
    assert store.read(name).count() == 2


def test_nested_types_survive_every_mutation(spark, store, name):
    import datetime as dt
    import decimal

    ddl = (
        "id bigint, name string, tags array<string>, props map<string,int>, "
        "address struct<city:string,postcode:string>, balance decimal(12,2), seen timestamp"
    )
    ts = dt.datetime(2026, 1, 2, 3, 4, 5)
    rows = [
        (i, f"n{i}", ["a", None, "a"], {"k": i}, ("c", None), decimal.Decimal("-1.25"), ts)
        for i in range(1, 8)
    ]
    store.create_or_replace(spark.createDataFrame(rows, ddl), name)
    jobs.update_range(store, name, 2, 3)
    jobs.delete_range(store, name, 5, 6)
    jobs.add_new_column(store, name)
    out = store.read(name)
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "bigint", "string", "array<string>", "map<string,int>", "struct<city:string,postcode:string>",
        "decimal(12,2)", "timestamp", "string",
    ]
    got = {r.id: r for r in out.collect()}
    assert sorted(got) == [1, 2, 3, 4, 7]
    assert got[2].name == "Updated_Name" and got[4].name == "n4"
    r = got[7]
    assert (r.tags, r.props, tuple(r.address), r.balance, r.seen) == (
        ["a", None, "a"], {"k": 7}, ("c", None), decimal.Decimal("-1.25"), ts
    )


def test_frames_built_before_a_rewrite_keep_their_rows(store, name):
    jobs.seed_table(store, name, 10)
    before = store.read(name)
    jobs.delete_range(store, name, 1, 5)
    assert before.count() == 10 and store.read(name).count() == 5


def test_mutations_refuse_non_parquet_tables(spark, store):
    text = TableName.of("spark_catalog", "default", unique_name("jsontable"))
    path = tempfile.mkdtemp(prefix="tw-json-") + "/t"
    spark.range(3).write.json(path)
    spark.sql(f"CREATE TABLE {text.quoted} (id BIGINT) USING json LOCATION '{path}'")
    with pytest.raises(UnsupportedTable, match="Parquet"):
        jobs.delete_range(store, text, 0, 1)
    assert spark.table(text.quoted).count() == 3
