"""The corpus pipeline, stage by stage, on documents with odd rows."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark):
    """Documents of two kinds, a few of them odd, and labels for some of them."""
    pick = random.Random(30)
    common = ["".join(pick.choices("abcdefghij", k=4)) for _ in range(400)]
    rows = []
    for i in range(400):
        words = pick.choices(common, k=80)
        rows.append((i, " ".join(words) if i % 4 else " ".join(w.upper() + "!!" for w in words), "en"))
    long = " ".join(pick.choices(common, k=60_000))
    # The password is made up.
    rows += [(1001, None, None), (1002, "", "en"), (1003, long, "en"), (1004, rows[1][1], "fr"), (1005, rows[2][1] + " password=hT7$kw92Lq", "en"), rows[3]]
    path = tempfile.mkdtemp(prefix="tw-corpus-")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.withColumn("start", F.lit("mine")).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 > 0), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.written(stage(spark, kept, folder), name.replace(" ", "-"))
        assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    sound = {i for i in range(400) if i % 4}
    # 1004 is a copy of 1; 1005 one of 2 or a document of its own.
    assert len(sound - set(texts)) <= 4 and 1004 not in texts and 1003 in texts
    assert not any(i % 4 == 0 for i in texts if i < 400) and not any("hT7$kw92Lq" in (text or "") for text in texts.values())
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(texts)


def test_no_documents_pass_every_stage(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, none, folder).count() == 0
