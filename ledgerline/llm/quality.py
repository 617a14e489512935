"""Quality classifier: regularised quadratic discriminant analysis on document statistics.

Each class gets a mean and a covariance of transformed statistics of its texts.
A covariance is shrunk towards the pooled one and towards a multiple of the
identity, so it can always be inverted; its Cholesky factor is computed once
and shipped to the tasks.  The score is the logistic function of the difference
of the two classes' log densities, that is of their Mahalanobis distances and
log determinants.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words
from ledgerline.llm.storage import free_name

#: The statistics of a text, all functions of its bytes alone: upper-case letters
#: among ASCII letters, then (per word) symbols, marks, words equal to the one
#: before, and distinct words.
STATISTICS = ["upper", "symbols", "marks", "repeats", "distinct"]

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LOWER = np.array([97 <= b <= 122 for b in range(256)])
_SYMBOLS = np.array([chr(b) in "#$%&*+/<=>@\\^_`{|}~[]" for b in range(256)])
_MARKS = np.array([chr(b) in "!?;:\"()" for b in range(256)])


def _log_odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Smoothed log odds, which keep short texts near the middle."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; null counts as empty."""
    data, at = words.text_bytes(texts)
    starts, ends, first = words.find_words(data, at, words.SPACED)
    hashes = words.hash_words(data, starts, ends)

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(table[data]), at))

    n_words, upper = np.diff(first), count(_UPPER)
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[first[:-1][n_words > 0]] = False  # the word before belongs to another text
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first, first[1:])], dtype=np.int64)
    return np.column_stack([
        _log_odds(upper, upper + count(_LOWER)),
        _log_odds(count(_SYMBOLS), n_words),
        _log_odds(count(_MARKS), n_words),
        _log_odds(np.diff(np.searchsorted(np.flatnonzero(same), first)), n_words),
        np.log((distinct + 1) / (n_words + 1)) / np.log(n_words + 3),
    ])


def _statistics(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        rows = [text_statistics(part.column(0)) for part in words.blocks(pa.record_batch([batch], ["text"]), "text")]
        values = np.vstack(rows) if rows else np.zeros((0, len(STATISTICS)))
        yield pa.ListArray.from_arrays(np.arange(0, values.size + 1, len(STATISTICS), dtype=np.int32),
                                       values.ravel())


def statistics(text: str | Column) -> Column:
    """The ``STATISTICS`` of a text column as an array; evaluated once per row even where used often."""
    return F.arrow_udf(_statistics, "array<double>").asNondeterministic()(text)


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log weights of the classes 0 and 1."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    weights: list[float]

    def score(self, statistics_column: str) -> Column:
        """Probability of class 1 for an array column of statistics."""
        densities = []
        for mean, factor, weight in zip(self.means, self.factors, self.weights):
            centred = [F.col(statistics_column)[i] - float(m) for i, m in enumerate(mean)]
            distance = F.lit(0.0)
            for row in range(len(mean)):
                part = sum((centred[j] * float(factor[row, j]) for j in range(row + 1)), F.lit(0.0))
                distance = distance + part * part
            densities.append(F.lit(float(weight)) - distance / 2)
        # Beyond 700 the exponential function would overflow; the score is 0 or 1 long before.
        gap = F.greatest(F.lit(-700.0), F.least(F.lit(700.0), densities[0] - densities[1]))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(gap))


def fit(labelled: DataFrame, to_pooled: float = 0.1, to_identity: float = 0.01) -> Discriminant:
    """Learn from rows (``statistics``, ``label`` 0 or 1); other labels and nulls are left out.

    Only sums and products per class reach the Spark driver.  ``to_pooled`` and
    ``to_identity`` say how far each covariance is shrunk.  A class without
    rows takes the statistics of the other one, so that scores then equal the
    smoothed share of class 1 (a half without any rows).
    """
    n = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(n)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i in range(n) for j in range(n)]
    rows = {r[0]: r[1:] for r in labelled.where(F.col("label").isin(0, 1)).groupBy(F.col("label").cast("int"))
            .agg(F.count(F.lit(1)), *sums).collect()}
    counts = [rows[k][0] if k in rows else 0 for k in (0, 1)]
    total = max(1, sum(counts))
    first = {k: np.array(r[1: n + 1], dtype=float) for k, r in rows.items()}
    second = {k: np.array(r[n + 1:], dtype=float).reshape(n, n) for k, r in rows.items()}
    centre = sum(first.values(), np.zeros(n)) / total
    pooled = sum(second.values(), np.zeros((n, n))) / total - np.outer(centre, centre)
    means, factors, weights = [], [], []
    for k in (0, 1):
        share = np.log((counts[k] + 1) / (sum(counts) + 2))
        if min(counts) == 0:
            mean, own = centre, pooled
        else:
            mean = first[k] / counts[k]
            own = second[k] / counts[k] - np.outer(mean, mean)
        spread = (1 - to_pooled) * own + to_pooled * pooled
        spread = (1 - to_identity) * spread + (to_identity * np.trace(spread) / n + 1e-6) * np.eye(n)
        factor = np.linalg.cholesky(spread)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        weights.append(share - float(np.log(np.diag(factor)).sum()))
    return Discriminant(means, factors, weights)


def learn_quality(measured: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the documents (``doc_id``, ``statistics``) that ``labels`` (``doc_id``, ``quality``) marks."""
    marked = labels.select("doc_id", F.col("quality").alias("label"))
    return fit(measured.select("doc_id", "statistics").join(marked, "doc_id"))


def keep_good(docs: DataFrame, model: Discriminant, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with their columns as they were.

    Null and empty texts are scored like any other; of repeated rows all stay or all go.
    """
    measured = free_name(docs, "_statistics")
    return docs.withColumn(measured, statistics("text")).where(model.score(measured) >= least).drop(measured)
