"""Quality scores from a regularised quadratic discriminant over document statistics.

Each class (good and poor documents) is one Gaussian over a dozen transformed
statistics of the whole text. Its covariance is shrunk towards a diagonal, its
Cholesky factor is inverted once, and a document's score is the posterior from
the difference of the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import labelled_sample, whole_text

STATISTICS = (
    "log_words", "log_word_bytes", "repeated_vocabulary", "repeated_neighbours", "capitals", "digits",
    "sentence_marks", "other_marks", "line_breaks", "byte_entropy", "longest_word", "marks_per_word",
)

_BYTES = np.arange(256)
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_LETTERS = _CAPITALS | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)
_SENTENCE = np.isin(_BYTES, [ord(c) for c in ".,;:?'\"()-"])
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_OTHER = ~(_LETTERS | _DIGITS | _SENTENCE | _SPACE)


def text_statistics(text: str) -> list[float]:
    """The transformed statistics of one whole text, in the order of ``STATISTICS``.

    Shares are taken as ``log(share + 0.01)``, which spreads out small values. Those
    that waver in short texts are drawn towards 0 by a constant in the denominator.
    An empty text has no words and every share 0.
    """
    raw = text.encode("utf-8", "replace")
    words = raw.lower().split()
    n, size = len(words), max(1, len(raw))
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = int(count[_LETTERS].sum())
    other, used = int(count[_OTHER].sum()), count[count > 0] / size
    shares = np.log(0.01 + np.array([
        (n - len(set(words))) / (n + 20),
        sum(map(eq, words, words[1:])) / (n + 20),
        count[_CAPITALS].sum() / (letters + 100),
        count[_DIGITS].sum() / size,
        count[_SENTENCE].sum() / size,
        other / size,
        count[10] / (n + 20),
    ]))
    return [
        float(np.log1p(n)), float(np.log(size / max(1, n))), *map(float, shares),
        float(-(used * np.log2(used)).sum()), float(np.log1p(max(map(len, words), default=0))),
        float(np.log(0.01 + other / max(1, n))),
    ]


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussians with their inverted Cholesky factors; ``offset`` holds log priors and determinants."""

    means: np.ndarray
    whiteners: np.ndarray
    offset: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior probability of the positive class for each row of ``x``."""
        poor, good = (
            (((x - mean) @ whitener.T) ** 2).sum(axis=1)
            for mean, whitener in zip(self.means, self.whiteners, strict=True)
        )
        return 1 / (1 + np.exp(-np.clip((poor - good) / 2 + self.offset, -50, 50)))


def fit_discriminant(sample: DataFrame, shrinkage: float = 0.05, prior: float | None = None) -> QuadraticDiscriminant:
    """Fit both classes from a sample of rows (text, label 0 or 1).

    Means and covariances are ordinary aggregates, so only one row per class
    reaches the driver. Each covariance is mixed with its own diagonal by
    ``shrinkage`` and gets a small floor on the diagonal. ``prior`` is the
    share of class 1 (default: its share of the sample). A class without rows
    takes the other's Gaussian.
    """

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    d = len(STATISTICS)
    x = [F.col("x")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    found = {
        r[0]: r[1:]
        for r in sample.select("label", statistics("text").alias("x")).groupBy("label").agg(
            F.count("*"), F.array(*[F.avg(v) for v in x]), F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs])
        ).collect()
    }
    counts = [found[c][0] if c in found else 0 for c in (0, 1)]
    share = (counts[1] + 1) / (sum(counts) + 2) if prior is None else prior
    means, whiteners, logs = [], [], [np.log(1 - share), np.log(share)]
    for label in (0, 1):
        _, mean, below = found.get(label) or found.get(1 - label) or (0, [0.0] * d, [float(i == j) for i, j in pairs])
        covariance = np.zeros((d, d))
        for (i, j), v in zip(pairs, below, strict=True):
            covariance[i, j] = covariance[j, i] = v
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + 0.01 * np.eye(d)
        factor = np.linalg.cholesky(covariance)
        means.append(np.array(mean))
        whiteners.append(np.linalg.inv(factor))
        logs[label] -= np.log(np.diag(factor)).sum()
    return QuadraticDiscriminant(np.array(means), np.array(whiteners), float(logs[1] - logs[0]))


def fit_quality(
    docs: DataFrame, labels: DataFrame, train: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", per_class: int = 10_000,
) -> QuadraticDiscriminant:
    """Learn quality from the labelled documents, or from those for which ``train`` (a condition on the id) holds.

    At most ``per_class`` documents of each class are read for the fit; the
    prior comes from all those labels.
    """
    train = F.lit(True) if train is None else train
    prior = labels.where(train & F.col(label_col).isin(0, 1)).agg(
        (F.sum(label_col) + 1) / (F.count("*") + 2)).first()[0]
    sample = labelled_sample(docs, labels, label_col, train, id_col, text_col, per_class)
    return fit_discriminant(sample, prior=prior)


def quality_score(model: QuadraticDiscriminant, text_col: str = "text") -> Column:
    """The score of a row's whole text, from 0 to 1; a missing text is scored as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([text_statistics(t) for t in texts], dtype=float).reshape(-1, len(STATISTICS))
        return pd.Series(model.score(x))

    return score(whole_text(text_col))


def drop_poor_documents(
    docs: DataFrame, model: QuadraticDiscriminant, threshold: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with their columns."""
    return docs.where(quality_score(model, text_col) >= threshold)
