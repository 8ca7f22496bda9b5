"""BPE encoding that reuses the chunks documents share, and decoding.

A rolling hash over the last characters cuts texts at places that depend on
nothing else, so equal passages fall into equal chunks wherever they stand.  A
task encodes a chunk once and takes later copies from its store.  A cut may
divide a word; there both chunks' encodings of the parts are given up and the text
between the nearest white space on either side, where both chunks agree with the
whole text's encoding, is encoded anew.  The result is exact, whatever the cuts.

The store is per task: sharing ids between tasks would shuffle every text.  A tokenizer that
joins text across white space encodes each text whole.
"""

from __future__ import annotations

import hashlib
import re
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.tables import tokenizer_file
from tablewright.llm.vocabulary import WordIds, broadcast_tokenizer, word_ids

FIRST_SPACE = re.compile(r"\s")


def cut_places(text: str, mean_chars: int = 2048) -> list[int]:
    """Ends of the content-defined chunks of ``text``; the last is its length.

    A cut follows a character if the hash of the 16 characters up to it is 0 in
    the low bits; ``mean_chars`` is a power of two.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if len(codes) <= 16:
        return [len(codes)]
    hashes, factor = codes * np.uint32(2654435761), 1000003
    for width in (1, 2, 4, 8):
        hashes = hashes[:-width] * np.uint32(factor) + hashes[width:]
        factor = factor * factor & 0xFFFFFFFF
    hashes ^= hashes >> np.uint32(15)
    cuts = np.flatnonzero(hashes & np.uint32(mean_chars - 1) == 0) + 16
    return [*cuts[cuts < len(codes)].tolist(), len(codes)]


class ChunkStore:
    """Encodes texts by chunks; keeps the ids of the latest chunks up to ``limit`` characters."""

    def __init__(self, ids: WordIds, limit: int = 8_000_000, mean_chars: int = 2048):
        self.ids, self.limit, self.mean_chars = ids, limit, mean_chars
        self.kept: OrderedDict[str, tuple[int, int, bytes]] = OrderedDict()
        self.size = 0
        self.reused = 0

    def chunk(self, text: str) -> tuple[int, int, bytes] | None:
        """First and last white space in the chunk and the ids between; None if it has none."""
        if (found := self.kept.get(text)) is not None:
            self.kept.move_to_end(text)
            self.reused += len(text)
            return found
        if (first := FIRST_SPACE.search(text)) is None:
            return None
        last = self.last_space(text)
        found = first.start(), last, self.ids.encode(text[first.start() : last])
        self.kept[text] = found
        self.size += len(text)
        while self.size > self.limit:
            self.size -= len(self.kept.popitem(last=False)[0])
        return found

    @staticmethod
    def last_space(text: str) -> int:
        """Start of the last white-space character."""
        return len(text) - 1 if text[-1].isspace() else len(text) - 1 - len(text.rsplit(None, 1)[-1])

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.ids.takes_whole(text):
            return self.ids.whole(text)
        parts, start, open_from = [], 0, 0
        for end in cut_places(text, self.mean_chars):
            if found := self.chunk(text[start:end]):
                first, last, ids = found
                parts += self.ids.encode(text[open_from : start + first]), ids
                open_from = start + last
            start = end
        parts.append(self.ids.encode(text[open_from:]))
        return b"".join(parts)


class Decoder:
    """Texts from ids, as the tokenizer's ``decode`` with special tokens kept."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.pieces = None if tokenizer.decoder else [tokenizer.id_to_token(i) or "" for i in range(size)]

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.pieces is None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        return " ".join(map(self.pieces.__getitem__, numbers))


def encode_documents(
    docs: DataFrame, tokenizer: str | None = None, digests: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode and decode every text.

    Returns, per row, the id, ``n_tokens``, ``ids`` (array of int) and ``decoded``;
    with ``digests`` the SHA-256 of the ids (little-endian unsigned 32-bit) and of
    the decoded UTF-8 text instead of both.  A null text counts as empty, a null id
    stays null, repeated rows are all returned, other columns are ignored.
    """
    source = broadcast_tokenizer(docs.sparkSession, tokenizer_file(tokenizer))
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_ids(source.value)
        store, decoder = ChunkStore(table), Decoder(table.tokenizer)
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                encoded = [store.encode(text.as_py() or "") for text in rows[1]]
                decoded = map(decoder.decode, encoded)
                columns = {id_col: rows[0], "n_tokens": pa.array([len(ids) // 4 for ids in encoded], pa.int64())}
                if digests:
                    columns["ids_sha256"] = [hashlib.sha256(ids).hexdigest() for ids in encoded]
                    columns["decoded_sha256"] = [hashlib.sha256(text.encode()).hexdigest() for text in decoded]
                else:
                    columns["ids"] = pa.array([np.frombuffer(ids, "<i4") for ids in encoded], pa.list_(pa.int32()))
                    columns["decoded"] = list(decoded)
                yield pa.RecordBatch.from_pydict(columns)

    results = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {id_type}, n_tokens bigint, {results}")
