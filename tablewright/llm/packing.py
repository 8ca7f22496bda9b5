"""Packing of tokenized documents into training sequences of a fixed length.

Groups of pieces are packed apart by best-fit decreasing.  A lower bound from
dual-feasible functions certifies a group whose number of sequences can't be beaten.
In the other groups full sequences stay; the pieces of sequences with gaps
are exchanged between the groups and packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.tables import tokenizer_file, written
from tablewright.llm.vocabulary import broadcast_tokenizer, word_ids

PIECE = "`{0}` {1}, piece int, start long, length long, ids_crc32 long"


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences of ``capacity`` that hold pieces of these lengths.

    For a threshold t up to half the capacity, pieces longer than ``capacity - t``
    count as full, those shorter than t as nothing, the rest by their length; such
    a function never makes the pieces of one sequence count as more than 1.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    between = total[capacity - t] - np.where(t > 0, total[t - 1], 0)
    return int((number[-1] - number[capacity - t] - (-between // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece: longest first, each into the tightest gap."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps = used = 0  # bit g is set while a sequence with gap g exists
    longest_first = np.argsort(-lengths, kind="stable")
    for i, length in zip(longest_first.tolist(), lengths[longest_first].tolist()):
        if fitting := open_gaps >> length:
            gap = length + (fitting & -fitting).bit_length() - 1
            number = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, number, used = capacity, used, used + 1
        sequence[i], offset[i] = number, capacity - gap
        if left := gap - length:
            gaps[left].append(number)
            open_gaps |= 1 << left
    return sequence, offset


def tokenized_pieces(
    docs: DataFrame, capacity: int, end_token: int, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents as token counts: id, ``piece``, ``start``, ``length`` and the CRC-32 of its ids.

    Documents over ``capacity`` tokens, the end token included, are cut.
    """
    source = broadcast_tokenizer(docs.sparkSession, tokenizer_file(tokenizer))
    end = end_token.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(source.value).encode
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch[1]):
                ids = memoryview(encode(text.as_py() or "") + end)
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    for column, value in ((row, i), (piece, n), (start, at // 4), (length, len(part) // 4), (crc, zlib.crc32(part))):
                        column.append(value)
            columns = [batch[0].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "piece", "start", "length", "ids_crc32"])

    return docs.select(id_col, text_col).mapInArrow(cut, PIECE.format(id_col, docs.schema[id_col].dataType.simpleString()))


def pack_pieces(pieces: DataFrame, capacity: int, group_size: int = 20_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` lies between 1 and ``capacity``.

    A certified group keeps all its sequences but one with a gap, which may be
    one too many over all groups.  Another group keeps its full sequences only.  The
    rest meets in new groups of about ``group_size`` pieces, until one group holds it or
    a round saves no sequence.
    """
    given = pieces.columns
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    schema = ", ".join([*columns, "sequence_id long", "offset long", "settled boolean"])

    def packer(number: int):
        def pack(key: tuple, group: pa.Table) -> pa.Table:
            lengths = group["length"].to_numpy()
            sequence, offset = best_fit_decreasing(lengths, capacity)
            filled = np.bincount(sequence, lengths)
            stays = filled == capacity
            if len(filled) == fewest_sequences(lengths, capacity):
                stays |= np.arange(len(filled)) != filled.argmin()
            sequence_ids = (number << 48) + (key[0].as_py() << 24) + sequence
            added = pa.array(sequence_ids), pa.array(offset), pa.array(stays[sequence])
            return pa.Table.from_arrays([*group.select(given).columns, *added], names=[*given, "sequence_id", "offset", "settled"])

        return pack

    def sequences(packed: DataFrame) -> int:
        return packed.where("offset = 0").count()

    done = []
    rest = None  # the pieces still to settle, as the round before placed them
    for number in count():
        groups = pieces.count() // group_size + 1
        keyed = pieces.withColumn("_group", F.pmod(F.xxhash64(*given, F.lit(number)), F.lit(groups)))
        packed = keyed.groupBy("_group").applyInArrow(packer(number), schema)
        if groups > 1:
            packed = written(packed, "packed-pieces")
        if groups == 1 or (rest is not None and sequences(packed) >= sequences(rest)):
            done.append(packed if groups == 1 else rest)
            return reduce(DataFrame.unionByName, done).drop("settled")
        done.append(packed.where("settled"))
        rest = packed.where("not settled")
        pieces = rest.select(*given)


def pack_documents(
    docs: DataFrame, capacity: int, end_token: int, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack whole tokenized texts, each followed by ``end_token``, into sequences.

    Returns a row per piece: id, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of little-endian unsigned 32-bit ids), ``sequence_id`` and
    ``offset``, without gaps from 0.  A null or empty text is a piece of one token, the
    end token.  Null ids stay null, repeated rows are packed one by one, other columns are
    ignored.
    """
    pieces = written(tokenized_pieces(docs, capacity, end_token, tokenizer, id_col, text_col), "pieces")
    return pack_pieces(pieces, capacity)
