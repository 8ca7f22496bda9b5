"""Spelling variants: words one inserted, deleted or replaced character apart.

Such words differ little in how often they hold the characters of any group: one group may
have one more, one group one fewer.  So words are arranged in a trie by their counts of successive
character groups.  A depth-first search walks it against itself and spends a budget of
one surplus and one deficit; words of the leaves where it arrives are compared.

One edit leaves one half of a word as it is, so that words are dealt out by their halves,
and each task builds the tries of its own.  A half that very many words share is dealt out
again together with half of the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import written

GROUPS = 16
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 200_000
#: Words that may share a half before they are dealt out more finely.
PART_WORDS = 20_000

RUNS = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def document_words(doc_id: int | None, text: str, slip_every: int | None, shortest: int) -> Counter:
    """Words of a text, A-Z lower-cased, with their number.

    With ``slip_every`` a checksum of document and word decides which words lose a character,
    about one in that many: misspellings to try the grouping on.
    """
    words = Counter(word for word in RUNS.findall(text.translate(_LOWER)) if len(word) >= shortest)
    if not slip_every:
        return words
    start = crc32(f"{doc_id}:".encode())
    slipped = Counter()  # apart from the words, so that none loses a second character
    for word, n in words.items():
        checksum = crc32(word.encode(), start)
        if checksum % slip_every == 0:
            gone = checksum % len(word)
            word = word[:gone] + word[gone + 1 :]
        slipped[word] += n
    return slipped


def word_counts(
    docs: DataFrame, shortest: int = 5, least: int = 3, slip_every: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``word`` and ``n`` of the words with at least ``shortest`` characters and ``least`` places in all texts.

    A null text has no words, repeated rows count each time, other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch[0], batch[1]):
                words.update(document_words(doc_id.as_py(), text.as_py() or "", slip_every, shortest))
                if len(words) > COUNTED_WORDS:
                    yield counted()
                    words.clear()
        yield counted()

    counts = docs.select(id_col, text_col).mapInArrow(count, "word string, n long").where(F.length("word") >= shortest)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def group_counts(word: str) -> tuple[int, ...]:
    counts = [0] * GROUPS
    for char in word:
        counts[ord(char) % GROUPS] += 1
    return tuple(counts)


def one_edit_apart(left: str, right: str) -> int | None:
    """Where the only edit between two words lies, the last such place; None if they differ otherwise."""
    if len(left) > len(right):
        left, right = right, left
    at = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), len(left))
    same_rest = left[at + 1 :] == right[at + 1 :] if len(left) == len(right) else left[at:] == right[at + 1 :]
    return at if same_rest and left != right and len(right) - len(left) <= 1 else None


def similar_pairs(words: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Pairs of words whose group counts differ by at most one surplus and one deficit."""
    trie: dict = {}
    for word in words:
        *path, last = group_counts(word)
        node = trie
        for count in path:
            node = node.setdefault(count, {})
        node.setdefault(last, []).append(word)
    waiting = [(trie, trie, 1, 1)]
    while waiting:
        left, right, surplus, deficit = waiting.pop()
        if isinstance(left, list):
            if left is right:
                yield from ((a, b) for i, a in enumerate(left) for b in left[i + 1 :])
            else:
                yield from ((a, b) for a in left for b in right)
            continue
        for count, child in left.items():
            for more in range(-deficit, surplus + 1):
                other = right.get(count + more)
                # A trie walked against itself meets every pair of branches twice.
                if other is not None and (left is not right or more >= 0):
                    waiting.append((child, other, surplus - max(more, 0), deficit - max(-more, 0)))


def _filed(words: DataFrame, windows: Column) -> DataFrame:
    """Each word under what surrounds each of its ``windows``, the only part that may differ.

    A window lies between two places of the shorter word of a pair, ``size`` characters long.
    """
    spread = words.select("word", "n", F.inline(windows))
    around = F.struct(
        "size", "low", "high", F.substring("word", F.lit(1), F.col("low")).alias("before"),
        F.substring("word", F.length("word") - F.col("size") + F.col("high") + 1, F.length("word")).alias("after"),
    )
    return spread.select("word", "n", around.alias("part"))


def _halves(size: Column, low: Column, high: Column) -> Column:
    middle = F.floor((low + high) / 2).cast("int")
    return F.array(*(F.struct(size.alias("size"), a.alias("low"), b.alias("high")) for a, b in ((low, middle), (middle, high))))


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words one edit apart, both ways round.

    ``words`` has distinct ``word`` and their ``n``.
    """
    whole, zero = F.length("word"), F.lit(0)
    filed = _filed(words, F.concat(_halves(whole, zero, whole), _halves(whole - 1, zero, whole - 1)))
    parts = None
    while True:
        sizes = filed.groupBy("part").agg(F.count("*").alias("members"))
        large = written(sizes.where((F.col("members") > part_words) & (F.col("part.high") - F.col("part.low") > 1)).select("part"), "large-parts")
        if large.isEmpty():
            parts = filed if parts is None else parts.union(filed)
            break
        small = filed.join(large, "part", "left_anti").select("word", "n", "part")
        parts = small if parts is None else parts.union(small)
        again = filed.join(large, "part", "left_semi")
        filed = written(_filed(again, _halves(F.col("part.size"), F.col("part.low"), F.col("part.high"))), "parts")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple[str, str, int]] = []
        for (size, low, high, *_), members in groupby(rows, lambda row: row[:5]):
            counts = {row[5]: row[6] for row in members}
            for a, b in similar_pairs(counts) if len(counts) > 1 else ():
                at = one_edit_apart(a, b)
                # The pair may share other parts, too; it counts where its edit lies.
                if at is not None and min(len(a), len(b)) == size and (low <= at < high or at == high == size):
                    found += (a, b, counts[b]), (b, a, counts[a])
            if len(found) > COUNTED_WORDS:
                yield _near_rows(found)
                found = []
        yield _near_rows(found)

    dealt = parts.select("part.*", "word", "n").repartition("size", "low", "high", "before", "after")
    dealt = dealt.sortWithinPartitions("size", "low", "high", "before", "after")
    return dealt.mapInArrow(search, "word string, near string, near_n long")


def _near_rows(found: list[tuple[str, str, int]]) -> pa.RecordBatch:
    columns = zip(*found) if found else ([], [], [])
    types = (pa.string(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "near", "near_n"])


def spelling_forms(words: DataFrame, outweighs: int = 2) -> DataFrame:
    """Per word its more usual ``form``, if any, and the ``root`` at which following forms ends.

    A word's form is the most frequent word one edit away, the first in order of characters
    among equals, if it is found at least ``outweighs`` times as often; otherwise null.
    A word without form is its own root.  Also returns ``n``, ``n_near`` (words one edit
    away) and ``form_n``.  ``words`` is what ``word_counts`` returns.
    """
    words = written(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    heavy = F.col("form_n") >= outweighs * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")
    )
    forms = forms.select("word", F.when(heavy, F.col("form")).alias("form"), "n", "n_near", F.when(heavy, F.col("form_n")).alias("form_n"))
    forms = written(forms, "forms")
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles how far a word has followed its forms
        roots = written(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = roots.join(further, "root", "left")
        if followed.where("further is not null").isEmpty():
            break
        roots = followed.select("word", F.coalesce("further", "root").alias("root"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
