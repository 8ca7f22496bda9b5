"""License notices in texts, found by the places of their rarest words.

An index holds, for each notice, the words of highest inverse document frequency with
their positions in it.  Where such words stand in a text, their relative positions say
where the notice would begin.  If several agree, the words around are compared with the notice
and its mandatory phrases are looked for.

Fixed phrases are notices that have to stand word for word.  Every place of one is found,
because all its words are there, the rarest included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.license_notices import NOTICES

_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_PLAIN = bytes(b if b in _LETTERS or b > 127 else b + 32 if b in _UPPER else 32 for b in range(256))

#: Indexed words per notice; half of them have to agree on its place.
RARE_WORDS = 4
#: Least share of a notice's words that has to stand at its place.
SIMILARITY = 0.8


@dataclass(frozen=True)
class Notice:
    label: str
    words: tuple[bytes, ...]
    #: Phrases that must stand in it; none for a fixed phrase, all of which must.
    mandatory: tuple[bytes, ...] = ()

    @property
    def drift(self) -> int:
        """How far words may lie from their places, because others were left out or added."""
        return len(self.words) // 8 + 1 if self.mandatory else 0


def plain_words(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return text.encode().translate(_PLAIN).split()


def fixed_phrase(label: str, text: str) -> Notice:
    return Notice(label, tuple(plain_words(text)))


def known_notices() -> list[Notice]:
    return [Notice(label, tuple(plain_words(text)), tuple(map(str.encode, phrases))) for label, text, phrases in NOTICES]


def word_documents(docs: DataFrame, words: Iterable[bytes], text_col: str = "text") -> dict[bytes, int]:
    """In how many documents each of ``words`` stands; one number per word comes to the driver."""
    words = frozenset(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch[0]:
                found.update(words.intersection(plain_words(text.as_py() or "")))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

    counts = docs.select(text_col).mapInArrow(count, "word binary, n long").groupBy("word").sum("n").collect()
    return {bytes(word): n for word, n in counts}


class NoticeIndex:
    """Places of the rarest words of each notice."""

    def __init__(self, notices: Iterable[Notice], documents: dict[bytes, int]):
        self.notices = list(notices)
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for number, notice in enumerate(self.notices):
            rarest = sorted(set(notice.words), key=lambda word: (documents.get(word, 0), word))
            rarest = set(rarest[: RARE_WORDS if notice.mandatory else 1])
            for place, word in enumerate(notice.words):
                if word in rarest:
                    self.postings.setdefault(word, []).append((number, place))
        self.rare = re.compile(b" (" + b"|".join(sorted(map(re.escape, self.postings), reverse=True)) + b")(?= )")

    def find(self, text: str) -> tuple[int, list[tuple[str, bool, int, float]]]:
        """Number of words; and per notice found its label, whether it is a fixed phrase, its first word and how much of it is there."""
        plain = b" " + text.encode().translate(_PLAIN) + b" "
        blank = np.frombuffer(plain, np.uint8) == 32
        starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
        agreeing: dict[int, list[tuple[int, bytes]]] = {}
        for found in self.rare.finditer(plain):
            at = int(np.searchsorted(starts, found.start(1)))
            for number, place in self.postings[found[1]]:
                agreeing.setdefault(number, []).append((at - place, found[1]))

        def words(first: int, last: int) -> list[bytes]:
            first, last = max(first, 0), min(last, len(starts))
            return plain[starts[first] : starts[last] if last < len(starts) else None].split() if first < last else []

        findings = []
        for number, places in agreeing.items():
            notice = self.notices[number]
            for group in _near(sorted(set(places)), notice.drift):
                first, last = group[0][0], group[-1][0]
                around = words(first - notice.drift, last + len(notice.words) + notice.drift)
                if not notice.mandatory:
                    if first >= 0 and tuple(around) == notice.words:
                        findings.append((notice.label, True, first, 1.0))
                elif 2 * len({word for _, word in group}) >= min(RARE_WORDS, len(set(notice.words))):
                    share = sum((Counter(around) & Counter(notice.words)).values()) / len(notice.words)
                    joined = b" " + b" ".join(around) + b" "
                    if share >= SIMILARITY and all(b" " + phrase + b" " in joined for phrase in notice.mandatory):
                        findings.append((notice.label, False, max(first, 0), share))
        return len(starts), sorted(findings, key=lambda f: (f[2], f[0]))


def _near(places: list[tuple[int, bytes]], drift: int) -> Iterator[list[tuple[int, bytes]]]:
    """Sorted places in groups whose neighbours lie at most ``drift`` apart."""
    group: list[tuple[int, bytes]] = []
    for place in places:
        if group and place[0] - group[-1][0] > drift:
            yield group
            group = []
        group.append(place)
    if group:
        yield group


FINDING = pa.struct([("label", pa.string()), ("fixed", pa.bool_()), ("word", pa.int64()), ("similarity", pa.float64())])


def scan_licenses(docs: DataFrame, phrases: list[Notice], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id, ``n_words`` and ``findings``: label, whether a fixed phrase, first word (from 0) and similarity.

    Looks for ``phrases`` and all known notices.  How rare a word is comes from all of ``docs``.
    A null text is empty; null ids and repeated rows are returned as they are; other
    columns are ignored.
    """
    notices = [*phrases, *known_notices()]
    index = NoticeIndex(notices, word_documents(docs, {word for notice in notices for word in notice.words}, text_col))
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scanned = [index.find(text.as_py() or "") for text in batch[1]]
            findings = [[dict(zip(FINDING.names, finding)) for finding in found] for _, found in scanned]
            columns = [batch[0], pa.array([n for n, _ in scanned], pa.int64()), pa.array(findings, pa.list_(FINDING))]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "n_words", "findings"])

    schema = f"`{id_col}` {id_type}, n_words long, findings array<struct<label string, fixed boolean, word long, similarity double>>"
    return docs.select(id_col, text_col).mapInArrow(scan, schema)
