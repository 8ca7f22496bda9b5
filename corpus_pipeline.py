"""Turn a corpus of raw documents into packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of input
tables.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.near_duplicates import drop_near_duplicates
from tablewright.llm.packing import pack_documents
from tablewright.llm.quality import rate_documents
from tablewright.llm.repeated_lines import drop_repeated_lines
from tablewright.llm.secret_scan import forest_for, without_secrets
from tablewright.llm.tables import read_table, written


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where documents have it, as the text now is."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are more likely than not of the top grade."""
    rated = rate_documents(docs, queries.quality_model(spark, folder))
    return rated.where("top_grade_probability >= 0.5").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that stand in another document first."""
    return _with_length(drop_repeated_lines(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in texts."""
    return _with_length(docs.withColumn("text", without_secrets(F.col("text"), forest_for(docs))))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, queries.SEQUENCE_TOKENS, queries.END_TOKEN)


STAGES = [
    ("quality", select_quality),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
