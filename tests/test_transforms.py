"""Row and column transforms on a small target with NULLs and repeated keys."""

import pytest
from pyspark.sql import functions as F

from tablewright.functions.columns import prefix_label
from tablewright.operators import transforms

TARGET = [(0, "a", 10), (1, "b", 11), (2, None, 12), (500, "c", 13), (500, "d", 14), (501, "e", 15), (None, "f", 16)]


@pytest.fixture()
def target(spark):
    return spark.createDataFrame(TARGET, "id int, name string, age int")


def _ids(df):
    return sorted((r.id for r in df.collect()), key=repr)


def test_between_includes_both_ends_and_drops_nulls(target):
    assert _ids(transforms.filter_between(target, "id", 1, 500)) == [1, 2, 500, 500]
    assert transforms.filter_between(target, "id", 500, 1).count() == 0


def test_delete_keeps_rows_where_the_predicate_is_false_or_null(target):
    kept = transforms.delete_where(target, F.col("id").between(1, 500))
    assert _ids(kept) == [0, 501, None]
    assert _ids(transforms.delete_between(target, "id", 1, 500)) == [0, 501, None]
    nothing = transforms.delete_where(target, F.lit(True))
    assert nothing.count() == 0 and nothing.columns == ["id", "name", "age"]


def test_count_rows_counts_nulls_and_repeats(spark, target):
    assert transforms.count_rows(target).first().total == 7
    assert transforms.count_rows(spark.createDataFrame([], "id int")).first().total == 0


def test_preview_is_ordered_with_nulls_last(target):
    assert [r.id for r in transforms.preview_rows(target, 5, ["id"]).collect()] == [0, 1, 2, 500, 500]
    assert [r.id for r in transforms.preview_rows(target, 20, ["id"]).collect()][-1] is None
    assert transforms.preview_rows(target, 5).count() == 5


def test_rename_needs_one_name_per_column(target):
    assert transforms.rename_columns(target, ["k", "n", "a"]).columns == ["k", "n", "a"]
    for names in (["k", "n"], ["k", "n", "a", "x"]):
        with pytest.raises(ValueError):
            transforms.rename_columns(target, names)


def test_project_literal_keeps_nulls(target):
    out = transforms.project_literal(target, ["id"], {"name": "Updated_Name"})
    assert out.columns == ["id", "name"]
    assert {r.name for r in out.collect()} == {"Updated_Name"} and out.count() == 7


def test_prefix_label_is_unpadded_with_minus_and_null(spark):
    df = spark.createDataFrame([(7,), (-12,), (0,), (None,), (2**40,)], "id bigint")
    got = [r.label for r in df.select(prefix_label("id", "Name_").alias("label")).collect()]
    assert got == ["Name_7", "Name_-12", "Name_0", None, f"Name_{2**40}"]


def test_add_column_appends_nulls_and_refuses_existing_names(target):
    out = transforms.add_column(target, "new_column", "STRING")
    assert out.columns[-1] == "new_column" and out.where("new_column IS NOT NULL").count() == 0
    assert dict(out.dtypes)["new_column"] == "string"
    with pytest.raises(ValueError):
        transforms.add_column(target, "NAME", "STRING")


def test_count_columns_ignores_nested_fields(spark):
    df = spark.createDataFrame([(1, (2, 3), [4])], "a int, s struct<x:int,y:int>, l array<int>")
    assert transforms.count_columns(df) == 3
    assert transforms.column_count_frame(df).first().column_count == 3


def test_multiset_diff_counts_copies(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id int, v string")
    right = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "d")], "id int, v string")
    got = sorted((r.id, r.v, r.side, r.copies) for r in transforms.multiset_diff(left, right).collect())
    assert got == [(1, "a", "left", 1), (2, None, "right", 1), (3, "c", "left", 1), (4, "d", "right", 1)]
