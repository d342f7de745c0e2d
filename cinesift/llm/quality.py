"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Every text is reduced to a few statistics, transformed so that each class is
roughly normal.  Each class gets its mean and a covariance shrunk towards the
pooled diagonal, so that it stays invertible with few rows.  A text's score is
the logistic of the difference of the two log densities, which are Mahalanobis
distances under the cached Cholesky factors.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.llm.samples import labelled_ids

#: Names of the statistics, in the order of the vector.
STATISTICS = (
    "words",
    "word_length",
    "upper_case",
    "digits",
    "common_punctuation",
    "other_symbols",
    "distinct_words",
    "commonest_word",
    "repeated_lines",
    "compressibility",
)
#: Weight of the pooled diagonal in each class covariance.
SHRINKAGE = 0.1
#: Log densities are divided by this before the logistic: the statistics are
#: correlated, so the plain difference is overconfident.
TEMPERATURE = 4.0

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_COMMON = np.isin(_BYTES, list(b".,;:'\"?!()-"))
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~(_COMMON | _DIGIT | _UPPER)
_SYMBOL &= ~((_BYTES >= ord("a")) & (_BYTES <= ord("z")))


def statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of one whole text; a null counts as empty.

    Shares are taken to the log-odds scale with half a count added to either
    side, so an empty text has defined values.
    """
    data = (text or "").encode()
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = Counter(data.split())
    n_words, size = sum(words.values()), len(data)
    lines = [line for line in data.split(b"\n") if line.strip()]

    def odds(part: float, whole: float) -> float:
        return np.log((part + 0.5) / (max(whole - part, 0) + 0.5))

    return np.array(
        [
            np.log1p(n_words),
            np.log((size + 1) / (n_words + 1)),
            odds(seen[_UPPER].sum(), size),
            odds(seen[_DIGIT].sum(), size),
            odds(seen[_COMMON].sum(), size),
            odds(seen[_SYMBOL].sum(), size),
            odds(len(words), n_words),
            odds(max(words.values(), default=0), n_words),
            odds(len(lines) - len(set(lines)), len(lines)),
            np.log((len(zlib.compress(data, 1)) + 1) / (size + 1)),
        ]
    )


def text_statistics(text: Column | str) -> Column:
    """The statistics vector of each whole text."""

    @F.arrow_udf("array<double>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((statistics(t.as_py()) for t in batch), pa.list_(pa.float64()))

    return measured(text)


@dataclass(frozen=True)
class QualityModel:
    """Two normal densities: means, inverse Cholesky factors and log constants with the prior."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Probability-like score from 0 (label 0) to 1 (label 1) of each row."""
        density = [
            constant - 0.5 * np.square((vectors - mean) @ whitener.T).sum(axis=1)
            for mean, whitener, constant in zip(self.means, self.whiteners, self.constants)
        ]
        margin = np.clip((density[1] - density[0]) / TEMPERATURE, -500, 500)
        return 1 / (1 + np.exp(-margin))


def moments(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For labels 0 and 1, sums of the products of any two statistics, with a 1 put before each vector.

    They hold the number of rows, the sums and the squares, and add up over parts of the rows.
    """
    vectors = np.column_stack([np.ones(len(vectors)), vectors])
    return np.array([vectors[labels == k].T @ vectors[labels == k] for k in (0, 1)])


def fit(sums: np.ndarray) -> QualityModel:
    """Fit both densities to ``moments``; a class without rows takes the other's, so all scores are 0.5."""
    groups = [own if own[0, 0] else other for own, other in zip(sums, sums[::-1])]
    if not groups[0][0, 0]:
        groups = list(moments(np.zeros((2, len(STATISTICS))), np.arange(2)))
    counts = np.array([group[0, 0] for group in groups])
    means = np.array([group[0, 1:] / group[0, 0] for group in groups])
    spreads = [group[1:, 1:] / group[0, 0] - np.outer(mean, mean) for group, mean in zip(groups, means)]
    diagonal = np.diag(np.average([np.diag(own) for own in spreads], axis=0, weights=counts) + 1e-3)
    whiteners, constants = [], []
    for count, own in zip(counts, spreads):
        factor = np.linalg.cholesky((1 - SHRINKAGE) * own + SHRINKAGE * diagonal)
        whiteners.append(np.linalg.inv(factor))
        constants.append(np.log(count) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(whiteners), np.array(constants))


def train(
    docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int | None = None
) -> QualityModel:
    """Fit the classifier to all documents (doc_id, text) that ``labels`` marks 0 or 1.

    Texts are reduced to their statistics before they meet the labels, so no text is sent.
    Each task adds up the moments of its rows, and only these reach the driver.
    With ``max_rows``, about so many labelled rows are used at most.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
        for batch in batches:
            vectors = np.asarray(batch["vector"].flatten()).reshape(-1, len(STATISTICS))
            total += moments(vectors, np.asarray(batch[label]))
        yield pa.record_batch({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})

    measured = docs.select("doc_id", text_statistics("text").alias("vector"))
    marked = measured.join(labelled_ids(labels, label, max_rows), "doc_id").select("vector", label)
    parts = marked.mapInArrow(summed, "sums array<double>").toArrow()["sums"].to_pylist()
    size = len(STATISTICS) + 1
    return fit(np.array(parts, float).reshape(-1, 2, size, size).sum(axis=0))


def score(text: Column | str, model: QualityModel) -> Column:
    """Quality score of each whole text, null and empty ones included."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            vectors = np.array([statistics(t.as_py()) for t in batch])
            yield pa.array(model.scores(vectors.reshape(-1, len(STATISTICS))))

    return scored(text)
