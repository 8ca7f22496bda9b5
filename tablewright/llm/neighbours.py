"""Nearest neighbours by cosine from randomly rotated one-bit codes.

A unit vector is turned by a random rotation and only the signs are kept, packed
into bits, with one correction scalar: its inner product with its own code.  The
product with a query is estimated from the code, and the scalar bounds the error, so
few vectors per query have to be compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.tables import written


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    matrix, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return (matrix * np.sign(np.diag(upper))).astype(np.float32)


def encode_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the turned vectors, and each vector's product with its code."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = units.astype(np.float32) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1], dtype=np.float32)


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Row by row, in double precision; equal rows give equal results wherever they stand."""
    product, left_square, right_square = ((a * b).sum(axis=1) for a, b in ((left, right), (left, left), (right, right)))
    return product / (np.sqrt(left_square) * np.sqrt(right_square))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search_block(query_ids, queries, ids, vectors, codes, corrections, k: int, spread: float):
    """The ``k`` nearest vectors of one block for each query: indexes of both, and cosines."""
    size = vectors.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.sqrt(size, dtype=np.float32)
    units = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    turned = units.astype(np.float32) @ rotation(size)
    bound = spread * np.sqrt(np.maximum(1 - corrections**2, 0) / max(size - 1, 1)) / corrections
    found = []
    for i in range(0, len(queries), 64):
        estimate = turned[i : i + 64] @ signs.T / corrections
        estimate[query_ids[i : i + 64, None] == ids[None, :]] = -np.inf
        low = estimate - bound
        # The k-th largest sure value: whatever can't reach it can't be among the k nearest.
        enough = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
        query, other = np.nonzero((estimate + bound >= enough[:, None]) & np.isfinite(estimate))
        query += i
        score = np.concatenate([cosines(queries[query[j : j + 65536]], vectors[other[j : j + 65536]]) for j in range(0, max(len(query), 1), 65536)])
        order = np.lexsort((ids[other], -score, query))
        query, other, score = query[order], other[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        found.append((query[place < k], other[place < k], score[place < k]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 5, spread: float = 3.0,
    id_col: str = "vec_id", vector_col: str = "embedding", block: int = 16384, query_block: int = 2048,
) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query, its own id left out.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``, the exact cosine; ties go
    to the smaller id.  ``spread`` is the width of the error bound in standard
    deviations.  Vectors that are null, zero, or hold null or non-finite components
    take no part, nor do rows without an id; vectors of another length than the
    query's are never its neighbours.  Of rows with one id and equal vectors each takes
    a rank.  Other columns are ignored.

    Every block of queries meets every block of vectors once, in a task of its own,
    so memory is bounded by the block sizes.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        zero = F.forall(vector, lambda x: x == 0)
        return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & ~bad & ~zero)

    def encode(batches):
        for batch in batches:
            # One length of vectors at a time.
            lengths = np.array([len(v) for v in batch[1]])
            for length in np.unique(lengths):
                part = pa.Table.from_batches([batch.filter(pa.array(lengths == length))])
                codes, corrections = encode_vectors(_matrix(part["vector"]))
                part = part.append_column("code", pa.array([c.tobytes() for c in codes], pa.binary()))
                yield from part.append_column("correction", pa.array(corrections.astype(np.float32))).to_batches()

    index = written(usable(vectors).mapInArrow(encode, "id long, vector array<double>, code binary, correction float"), "vector-codes")
    asked = usable(queries)
    blocks, query_blocks = index.count() // block + 1, asked.count() // query_block + 1

    def spread_out(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        df = df.withColumn("size", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("id", F.lit(own)), F.lit(own_count)))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)).cast("array<long>")))

    keys = ["size", "block", "query_block"]
    left = spread_out(asked, "query_block", query_blocks, "block", blocks).groupBy(*keys)
    right = spread_out(index, "block", blocks, "query_block", query_blocks).groupBy(*keys)

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        columns = [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        if asked.num_rows and block.num_rows:
            codes = np.frombuffer(b"".join(block["code"].to_pylist()), np.uint8).reshape(block.num_rows, -1)
            query_ids, ids = asked["id"].to_numpy(), block["id"].to_numpy()
            query, other, score = search_block(
                query_ids, _matrix(asked["vector"]), ids, _matrix(block["vector"]), codes, block["correction"].to_numpy(), k, spread
            )
            columns = [query_ids[query], ids[other], score]
        return pa.table(dict(zip(("query_id", id_col, "score"), columns)))

    near = left.cogroup(right).applyInArrow(search, f"query_id long, `{id_col}` long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
