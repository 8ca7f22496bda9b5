"""Document quality by ordinal regression on graded ratings.

All grades share one weight per hashed text feature; ordered thresholds cut the weighted sum
into grades.  That gives, for any text, the probability of each grade or better
and the expected grade.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class Buckets(dict):
    """Hashed features by word: the word, its beginning, and its marks with its letter case."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        core = word.strip(MARKS)
        case = "upper" if len(core) > 1 and core.isupper() else "digits" if core.isdigit() else "other"
        marks = word[len(word.rstrip(MARKS)) :] if core else word
        found = tuple(zlib.crc32(x.encode("utf-8", "surrogatepass")) % BUCKETS for x in (core.lower(), core[:4].lower() + "-", f"{case} {marks[:4]}"))
        if len(self) >= 500_000:
            self.clear()
        self[word] = found
        return found


def text_features(text: str | None, buckets: Buckets) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers and values: how often each word stands in the text, and how often words repeat.

    Counts are set against the root of the text's length, so that a few telling words still
    weigh in a long text.
    """
    words = Counter((text or "").split())
    total = sum(words.values())
    repeats = f"{min(int(np.log2(total + 1)), 12)} words, {int(8 * len(words) / max(total, 1))} eighths distinct"
    if not total:
        return np.array([zlib.crc32(repeats.encode()) % BUCKETS]), np.ones(1)
    numbers = np.array([buckets[word] for word in words]).ravel()
    counts = np.repeat(np.fromiter(words.values(), float, len(words)), 3)
    return np.append(numbers, zlib.crc32(repeats.encode()) % BUCKETS), np.append(np.sqrt(counts / np.sqrt(total)) / 2, 1.0)


@dataclass
class QualityModel:
    """Weights by bucket and the thresholds between grades 0, 1, ..., in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Per score the probabilities of at least grade 1, 2, ...; their sum is the expected grade."""
        return _logistic(np.asarray(scores)[:, None] - self.thresholds)

    def score(self, text: str | None, buckets: Buckets) -> float:
        numbers, values = text_features(text, buckets)
        return float(self.weights[numbers] @ values)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_thresholds_and_weights(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, steps: int = 300, sparsity: float = 3e-5, min_texts: int = 20
) -> QualityModel:
    """Maximum likelihood of the cumulative logit model by adaptive steps, with weights drawn to 0.

    ``rows``, ``columns`` and ``values`` hold the texts' features, ``grades`` one grade per text.
    Features of fewer than ``min_texts`` texts get no weight.
    """
    common = np.bincount(columns, minlength=BUCKETS) >= min_texts
    rows, columns, values = (x[common[columns]] for x in (rows, columns, values))
    top, size = int(grades.max(initial=1)), max(len(grades), 1)
    weights, weight_squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    thresholds, threshold_squares = np.arange(top) - 1.0, np.full(top, 1e-8)
    texts = np.arange(len(grades))
    for _ in range(steps):
        scores = np.bincount(rows, values * weights[columns], len(grades))
        below = np.zeros((len(grades), top + 2))  # probability of less than grade 0, 1, ..., top + 1
        below[:, 1:-1], below[:, -1] = 1 - _logistic(scores[:, None] - thresholds), 1
        low, high = below[texts, grades], below[texts, grades + 1]
        share = np.maximum(high - low, 1e-9)
        slope = np.bincount(columns, values * (1 - high - low)[rows], BUCKETS) / size
        moves = np.zeros((len(grades), top + 2))
        moves[texts, grades] += low * (1 - low) / share
        moves[texts, grades + 1] -= high * (1 - high) / share
        turn = moves[:, 1:-1].sum(axis=0) / size
        weight_squares += slope**2
        threshold_squares += turn**2
        step = 1 / np.sqrt(weight_squares)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        apart = np.arange(top) * 1e-3
        thresholds = np.maximum.accumulate(thresholds - turn / np.sqrt(threshold_squares) - apart) + apart
    return QualityModel(weights, thresholds)


def train_quality(docs: DataFrame, ratings: DataFrame, sample: int = 8000, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on up to ``sample`` rated documents, those whose ids have the smallest hashes.

    ``ratings`` holds the id and ``grade`` (0 or more).  Null grades and ids are left out; of
    several grades for one id the lowest holds.
    """
    rated = ratings.where(F.col("grade").isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min("grade").cast("int").alias("grade"))
    rated = rated.orderBy(F.xxhash64(id_col), id_col).limit(sample)
    texts = docs.select(id_col, text_col).join(rated, id_col).select("grade", text_col)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for batch in batches:
            pairs = [text_features(text.as_py(), buckets) for text in batch[1]]
            numbers, values = (pa.array([pair[i] for pair in pairs], pa.list_(kind)) for i, kind in enumerate((pa.int32(), pa.float32())))
            yield pa.RecordBatch.from_arrays([batch[0], numbers, values], names=["grade", "numbers", "values"])

    table = texts.mapInArrow(features, "grade int, numbers array<int>, values array<float>").toArrow()
    lengths = np.concatenate([np.empty(0, np.int32), *(c.value_lengths().to_numpy(zero_copy_only=False) for c in table["numbers"].chunks)])
    flat = [np.concatenate([np.empty(0, kind), *(c.flatten().to_numpy() for c in table[name].chunks)]) for name, kind in (("numbers", np.int32), ("values", np.float32))]
    return fit_thresholds_and_weights(np.repeat(np.arange(table.num_rows, dtype=np.int32), lengths), *flat, table["grade"].to_numpy())


def rate_documents(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_grade_probability``.

    Null and empty texts are rated alike, as texts without words.  Every row and column is
    kept; columns of the two new names are replaced.
    """
    @F.pandas_udf("expected_grade double, top_grade_probability double")
    def rate(texts: pd.Series) -> pd.DataFrame:
        buckets = Buckets()
        tails = model.tails(np.array([model.score(text, buckets) for text in texts]))
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "top_grade_probability": tails[:, -1]})

    rated = docs.drop("expected_grade", "top_grade_probability").withColumn("_rating", rate(F.col(text_col)))
    return rated.select("*", "_rating.*").drop("_rating")
