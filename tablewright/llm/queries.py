"""The operators applied to a folder of input tables, with production parameters.

Each function takes a session and the folder that holds ``documents``, ``embeddings``,
``pages`` and ``labels`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.bpe import encode_documents
from tablewright.llm.collocations import collocations, frequent_phrases
from tablewright.llm.license_scan import fixed_phrase, scan_licenses
from tablewright.llm.near_duplicates import near_duplicate_groups
from tablewright.llm.neighbours import nearest_neighbours
from tablewright.llm.packing import pack_documents
from tablewright.llm.quality import QualityModel, rate_documents, train_quality
from tablewright.llm.repeated_lines import drop_repeated_lines
from tablewright.llm.secret_scan import forest_for, scan_secrets
from tablewright.llm.spelling import spelling_forms, word_counts
from tablewright.llm.tables import read_table
from tablewright.llm.token_counts import count_tokens
from tablewright.llm.url_rules import judge_urls

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
LICENSE_PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most 2 bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, radius=2)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece count of every document."""
    return count_tokens(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and their decoded text, as digests."""
    return encode_documents(read_table(spark, folder, "documents"), digests=True)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors nearest to each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the lines that stand in another document first."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), SEQUENCE_TOKENS, END_TOKEN)


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential in the documents."""
    docs = read_table(spark, folder, "documents")
    return scan_secrets(docs, forest_for(docs))


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit on the labelled documents: grade 0 is junk, 1 sound but toxic text, 2 sound and clean."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    ratings = read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return train_quality(read_table(spark, folder, "documents"), ratings)


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough for training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rated = rate_documents(docs, quality_model(spark, folder)).drop("text")
    return rated.withColumn("selected", F.col("top_grade_probability") >= 0.5)


def ranked_collocations(spark: SparkSession, folder: str, least: int = 30, most: int = 2000) -> DataFrame:
    """Each language's ``most`` firmest phrases of two to four words among those found ``least`` times."""
    phrases = collocations(frequent_phrases(read_table(spark, folder, "documents"), longest=4, least=least))
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses every document names, and where the phrases of ``LICENSE_PHRASES`` stand in it."""
    phrases = [fixed_phrase(label, text) for label, text in LICENSE_PHRASES]
    fixed = F.filter("findings", lambda found: found["fixed"])

    def labels(findings: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(findings["label"])), ",")

    return scan_licenses(read_table(spark, folder, "documents"), phrases).select(
        "doc_id", "n_words", F.size(fixed).cast("long").alias("n_base"),
        F.array_min(fixed["word"]).alias("first_word"), F.array_max(fixed["word"]).alias("last_word"),
        labels(fixed).alias("base_labels"), labels(F.col("findings")).alias("labels"),
        F.coalesce(F.array_max("findings.similarity"), F.lit(0.0)).alias("score"),
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word of the documents, about one in 97 of which has lost a character."""
    return spelling_forms(word_counts(read_table(spark, folder, "documents"), shortest=5, least=3, slip_every=97))
