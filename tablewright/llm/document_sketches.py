"""Document fingerprints: the smallest hashes of a text's word shingles.

The ``size`` smallest distinct hashes are a uniform sample of the distinct shingles, the same
for equal sets.  Sketches of parts merge into the sketch of the whole, and two of them
estimate resemblance, containment and the number of distinct shingles.  Texts of few or of very
long words, such as those written without spaces, also give shingles of characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import with_value

SIZE = 128
SHINGLE_WORDS = 5
SHINGLE_CHARS = 5
# Texts with fewer words than this, or longer ones on average, are also cut into characters.
FEW_WORDS, LONG_WORDS = 20, 20
# Hashes are signed 64-bit integers, so they start at -2^63.
HASH_RANGE = 2.0**64


def sketch(text: Column, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Sorted bottom-``size`` hashes; a shorter text is one shingle, a null one like an empty one."""
    def shingles(units: Column, length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(units) - length, F.lit(0)) + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(units, i, length)))

    def of_text(clean: Column) -> Column:
        def of_words(words: Column) -> Column:
            by_chars = (F.size(words) < FEW_WORDS) | (F.length(clean) > LONG_WORDS * F.size(words))
            chars = F.when(by_chars, with_value(F.split(F.array_join(words, " "), ""), lambda units: shingles(units, SHINGLE_CHARS)))
            return F.concat(shingles(words, shingle_words), F.coalesce(chars, F.array().cast("array<long>")))

        return with_value(F.split(clean, r"\s+"), of_words)

    return bottom(with_value(F.lower(F.trim(F.coalesce(text, F.lit("")))), of_text), size)


def bottom(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(left: Column, right: Column, size: int = SIZE) -> Column:
    """Sketch of two parts together."""
    return bottom(F.concat(left, right), size)


def resemblance(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among those of either text, from 0 to 1."""
    def common(union: Column) -> Column:
        return F.size(F.array_intersect(F.array_intersect(union, left), right)) / F.size(union)

    return with_value(merged(left, right, size), common)


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(sketch, -1).cast("double") + HASH_RANGE / 2) / HASH_RANGE
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def containment(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated share of the left text's shingles that the right one holds, from 0 to 1."""
    common = resemblance(left, right, size) * distinct_shingles(merged(left, right, size), size)
    return F.least(common / distinct_shingles(left, size), F.lit(1.0))


def printed(sketch: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits per hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id, ``n_chars``, ``sketch`` (array of hashes) and ``distinct_shingles``.

    Equal texts have equal sketches; null, empty and blank texts share one.  Null ids stay
    null, repeated rows are all returned, other columns are ignored.
    """
    sketched = docs.select(id_col, F.length(F.coalesce(text_col, F.lit(""))).cast("long").alias("n_chars"), sketch(F.col(text_col)).alias("sketch"))
    return sketched.withColumn("distinct_shingles", distinct_shingles(F.col("sketch")))
