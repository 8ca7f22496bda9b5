"""Collocations: phrases whose words stand together far more often than apart.

Phrases grow by one word at a time.  The occurrences of frequent phrases of one length are a
stored relation, kept in text order: runs of words in which every phrase of that length is
frequent, with a dot between runs.  Two neighbouring places of a run, joined, are an
occurrence of a phrase of the next length.  Those are counted, and what lies outside the
frequent ones leaves the relation before the next round, so each round reads less.

The semi-join with the frequent phrases uses a bit filter of fixed size.  A phrase it lets
through by chance costs work and is dropped when its count is known.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import written

BREAKS = b".,;:!?\n\x0b\x0c\r"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_PLAIN = bytes.maketrans(_UPPER + b"\t" + BREAKS, _UPPER.lower() + b" " + b"." * len(BREAKS))

#: Text that a task takes apart at once.
BLOCK_BYTES = 4 << 20
#: Runs per stored row.
ROW_RUNS = 512
#: Size of the filter that is sent to every task: 16 MB, whatever the number of phrases.
FILTER_BITS = 1 << 27

OCCURRENCES = "lang string, runs string"
COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


class Block:
    """Words of several texts of one language, as numbers; texts and runs end with a dot."""

    def __init__(self, texts: list[bytes]):
        words = pa.array((b".".join(texts) + b".").replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
        self.words = words.dictionary
        self.codes = words.indices.to_numpy()
        self.dot = pc.index(self.words, b".").as_py()

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places where ``length`` words stand in one run; per distinct phrase one place and the
        number of places; per place the number of its phrase."""
        is_word = self.codes != self.dot
        size = max(len(is_word) - length + 1, 0)
        fits = is_word[:size].copy()
        for i in range(1, length):
            fits &= is_word[i : i + size]
        places = np.flatnonzero(fits)
        key = self.codes[places].astype(np.int64)
        for i in range(1, length):
            if i > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * len(self.words) + self.codes[places + i]
        _, first, phrase, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        return places, places[first], counts, phrase

    def text(self, places: np.ndarray, length: int) -> pa.Array:
        """The phrases at some places, joined by spaces."""
        parts = [self.words.take(pa.array(self.codes[places + i])) for i in range(length)]
        return pc.binary_join_element_wise(*parts, b" ") if length > 1 else parts[0]

    def runs(self, starts: np.ndarray, length: int) -> pa.Array:
        """Runs in which a phrase of ``length`` words starts at every place but the last ``length - 1``.

        ``starts`` says for each word whether one does.  Only runs with two such places are
        of use for longer phrases.
        """
        joined = np.concatenate(([False], starts[:-1] & starts[1:], [False]))
        first, last = np.flatnonzero(joined[1:] & ~joined[:-1]), np.flatnonzero(joined[:-1] & ~joined[1:]) - 1
        sizes = last - first + length + 2
        ends = np.cumsum(sizes)
        if not len(ends):
            return pa.array([], pa.binary())
        codes = self.codes[np.arange(ends[-1]) - np.repeat(ends - sizes - first, sizes)]
        codes[ends - 1] = self.dot
        rows = np.append((ends - sizes)[::ROW_RUNS], ends[-1]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(rows), self.words.take(pa.array(codes))), b" ")


def _short(text: bytes) -> Iterator[bytes]:
    """A long text in several parts, cut between runs."""
    while len(text) > BLOCK_BYTES and (cut := text.find(b".", BLOCK_BYTES)) >= 0:
        yield text[:cut]
        text = text[cut:]
    yield text


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Block]]:
    """The texts of each language in blocks of about ``BLOCK_BYTES``."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch[0], batch[1]):
            for part in _short(text.as_py().encode().translate(_PLAIN)):
                waiting.setdefault(lang.as_py(), []).append(part)
                size += len(part)
                if size > BLOCK_BYTES:
                    yield from ((lang, Block(texts)) for lang, texts in waiting.items())
                    waiting, size = {}, 0
    yield from ((lang, Block(texts)) for lang, texts in waiting.items())


def _counting(length: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in blocks(batches):
            places, first, counts, _ = block.phrases(length)
            phrases = block.text(first, length).cast(pa.string())
            if length == 1:  # all words of the language, under no phrase
                phrases, counts = pa.concat_arrays([phrases, pa.nulls(1, pa.string())]), np.append(counts, len(places))
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases, pa.array(counts, pa.int64())], schema=COUNTS)

    return count


def phrase_filter(frequent: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Bits set at two places per (lang, phrase), as 64-bit integers.

    At most ``bits / 64`` numbers come to the driver, however many phrases there are.
    """
    places = F.array(*(F.shiftrightunsigned(F.xxhash64("lang", "phrase"), by).bitwiseAND(F.lit(bits - 1)) for by in (0, 32)))
    spots = frequent.select(F.explode(places).alias("place")).select(
        F.shiftright("place", 6).alias("slot"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bits")
    )
    slots = spots.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(bits // 64, np.int64)
    found[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return found.view(np.uint64)


def _passing(lang: str, phrases: pa.Array, found: np.ndarray) -> np.ndarray:
    digest, seed = xxhash.xxh64_intdigest, xxhash.xxh64_intdigest(lang.encode(), 42)
    hashes = np.fromiter((digest(p, seed) for p in phrases.to_pylist()), np.uint64, len(phrases))
    passing = np.ones(len(phrases), bool)
    for by in (0, 32):
        place = (hashes >> np.uint64(by)) & np.uint64(len(found) * 64 - 1)
        passing &= (found[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return passing


def _joining(length: int, found) -> Callable:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in blocks(batches):
            places, first, _, phrase = block.phrases(length)
            starts = np.zeros(len(block.codes), bool)
            starts[places] = _passing(lang, block.text(first, length), found.value)[phrase]
            rows = block.runs(starts, length).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(rows)), rows], names=["lang", "runs"])

    return join


def frequent_phrases(
    docs: DataFrame, longest: int = 4, least: int = 30, text_col: str = "text", lang_col: str = "lang", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """``lang``, ``phrase``, ``length`` and ``n`` of all phrases of up to ``longest`` words with ``n >= least``.

    Per language there is also a row without a phrase: the number of all its words.  A-Z are
    lower-cased, words end at spaces and tabs, and no phrase goes across one of ``BREAKS``.
    A null text is empty, a null language is ``und``; repeated rows count each time, other
    columns are ignored.
    """
    spark = docs.sparkSession
    runs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("runs"))
    found = None
    for length in range(1, longest + 1):
        counts = runs.mapInArrow(_counting(length), "lang string, phrase string, n long")
        counts = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull())
        counts = written(counts.select("lang", "phrase", F.lit(length).alias("length"), "n"), "phrases")
        found = counts if found is None else found.union(counts)
        if length < longest:
            passing = spark.sparkContext.broadcast(phrase_filter(counts.where("phrase is not null"), filter_bits))
            runs = written(runs.mapInArrow(_joining(length, passing), OCCURRENCES), "occurrences")
    return written(found, "frequent-phrases")


def collocations(phrases: DataFrame, covered: int = 80) -> DataFrame:
    """Phrases of two words or more that hold together wherever they are cut.

    Cut after its first words, a phrase found ``a`` times has parts found ``l`` and ``r`` times
    and scores 2,000,000 * a / (l + r), rounded down.  Its weakest cut counts, the first of
    equal ones.  A phrase goes if a longer one holds it and is found at least ``covered``
    percent as often.  ``phrases`` comes from ``frequent_phrases``.  Returns ``lang``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    """
    known = phrases.where("phrase is not null")
    longer = known.where("length > 1").withColumnRenamed("n", "a")
    first = F.expr("substring_index(phrase, ' ', cut)")
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "cut", F.posexplode(F.array(first, F.substring("phrase", F.length(first) + 2, F.length("phrase")))).alias("side", "part")
    )
    sizes = known.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("n").alias("size"))
    sized = cuts.join(sizes, (F.col("lang") == F.col("_lang")) & (F.col("part") == F.col("_part")))
    sides = [F.max(F.when(F.col("side") == i, F.col("size"))).alias(name) for i, name in enumerate("lr")]
    # Decimals, because the product may pass 64 bits.
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = sized.groupBy("lang", "phrase", "a", "cut").agg(*sides).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    words = F.split("phrase", " ")
    inner = longer.where("length > 2").select("lang", "a", words.alias("words"), "length", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    inner = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("phrase")).agg(F.max("a").alias("within"))
    exact = "cast({} as decimal(19,0)) * {}"
    held = F.expr(f"{exact.format('within', 100)} >= {exact.format('a', covered)}")
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.col("within").isNull() | ~held)
    totals = phrases.where("phrase is null").select("lang", "n")
    return kept.join(totals, "lang").select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
