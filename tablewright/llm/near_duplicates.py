"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint holds the majority bits of a text's hashed word shingles.  Documents
whose fingerprints differ in at most ``radius`` bits are linked, and linked
documents form groups.

Each bit position gets a non-zero vector of ``radius + 1`` bits, and each non-zero
vector v makes a table: its mask drops the positions whose vectors are orthogonal to
v.  Any ``radius`` positions leave some v orthogonal to all of them, so every
pair within the radius collides in some table.  Fingerprints that collide nowhere
have no partner.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.graph import connected_components
from tablewright.llm.tables import written

BITS = 64


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """For each table, the bits its mask drops."""
    size = 1 << (radius + 1)
    return [
        sum(1 << i for i in range(bits) if (i % (size - 1) + 1 & v).bit_count() % 2 == 0)
        for v in range(1, size)
    ]


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of a text: a bit is 1 if set in over half the shingles' hashes.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer words
    is one shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), 42) for s in shingles), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i : i + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """Per row the id and ``fingerprint`` as a signed 64-bit integer."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text.as_py(), shingle_words) for text in batch[1]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(prints.view(np.int64))], names=[id_col, "fingerprint"])

    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {id_type}, fingerprint bigint")


def _as_long(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints within ``radius`` bits of each other.

    A pair that differs in ``radius`` bits collides in a table that drops those
    bits, and there its members differ in dropped bits alone.  So within each bucket
    of a table that has several members, a fingerprint is filed under all values half the
    radius away from it by bits that this table drops: partners meet under one of
    them, and whatever meets there is within the radius.  The work grows with the
    number of fingerprints, not of pairs, and a meeting place holds few of them.
    """
    dropped = [F.lit(_as_long(mask)) for mask in covering_masks(radius)]
    tables = F.array(
        *(
            F.struct(F.lit(i).alias("number"), F.col("fingerprint").bitwiseAND(F.bitwise_not(mask)).alias("kept"), mask.alias("dropped"))
            for i, mask in enumerate(dropped)
        )
    )
    filed = prints.select("fingerprint", F.inline(tables))
    shared = filed.groupBy("number", "kept").agg(F.count("*").alias("members")).where("members > 1").drop("members")
    colliding = filed.join(shared, ["number", "kept"], "left_semi")
    near, far = radius // 2, radius - radius // 2
    places = colliding.select("number", "fingerprint", F.explode(_within(F.col("fingerprint"), F.col("dropped"), far)).alias("place"))
    if near == far:
        met = places.groupBy("number", "place").agg(F.collect_set("fingerprint").alias("members")).where("size(members) > 1")
        return met.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a != b").distinct()
    closer = colliding.select("number", F.col("fingerprint").alias("a"), F.explode(_within(F.col("fingerprint"), F.col("dropped"), near)).alias("place"))
    return closer.join(places, ["number", "place"]).select("a", F.col("fingerprint").alias("b")).where("a != b").distinct()


def _within(value: Column, allowed: Column, distance: int) -> Column:
    """``value`` with every choice of up to ``distance`` of the allowed bits turned over."""
    turns = [sum(1 << i for i in chosen) for n in range(distance + 1) for chosen in combinations(range(BITS), n)]
    places = F.array(*(F.lit(_as_long(t)) for t in turns))
    return F.transform(F.filter(places, lambda t: t.bitwiseAND(allowed) == t), lambda t: t.bitwiseXOR(value))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest id of the group, the document's own where it has
    no near copy.  Equal fingerprints always share a group, those of null, empty and
    blank texts included.  Null ids are passed over when the smallest is looked for;
    a group without any other has a null ``component_id``.  Repeated rows are all
    returned, other columns are ignored.
    """
    rows = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints, radius))
    member = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    member = member.select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = member.groupBy("root").agg(F.min("first").alias("component_id"))
    named = member.join(groups, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return rows.join(named, "fingerprint").select(id_col, digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one of smallest id.

    Rows of one id count as one document: all stay if one of them stands for its group.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius, id_col, text_col)
    stands = F.col(id_col).eqNullSafe(F.col("component_id"))
    gone = groups.groupBy(F.col(id_col).alias("_gone")).agg(F.max(stands).alias("stands")).where("not stands")
    return docs.join(gone, docs[id_col].eqNullSafe(gone["_gone"]), "left_anti")
