"""Document quality from pairwise preferences.

A Bradley-Terry model gives every document a strength such that the probability of preferring one
document to another is the logistic function of the difference of their strengths.  Strengths are
linear in a few statistics of the whole text, so fitting them is logistic regression on feature
differences of preferred and rejected documents.  The cut between good and bad is a quantile of the
training documents' strengths.

Nulls and texts without words have all-zero statistics and get the score of such a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Statistics computed for each text, in this order.
STATISTICS = (
    "log_bytes", "upper", "digits", "commas_and_stops", "other_marks", "bars", "high_bytes",
    "word_bytes", "repeated_neighbours", "repeated_words", "repeated_lines", "common_word",
)
_MARKS = np.array([not (chr(i).isalnum() or chr(i).isspace()) and i < 127 for i in range(256)])


def text_statistics(data: bytes | None) -> list[float]:
    """The numbers a text is judged by; shares lie between 0 and 1."""
    words = data.split() if data else []
    if not words:
        return [0.0] * len(STATISTICS)
    n, total = len(words), len(data)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    plain = seen[ord(",")] + seen[ord(".")]
    lines = data.split(b"\n")
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    same = sum(map(bytes.__eq__, words, words[1:]))
    return [
        float(np.log1p(total)), seen[65:91].sum() / total, seen[48:58].sum() / total, plain / total,
        (seen[_MARKS].sum() - plain - seen[ord("|")]) / total, seen[ord("|")] / total,
        seen[128:].sum() / total, min(seen.sum() / n, 40.0) / 40, same / n,
        1 - len(counts) / n, 1 - len(set(lines)) / len(lines), max(counts.values()) / n,
    ]


def _expand(stats: np.ndarray) -> np.ndarray:
    """Statistics with their square roots, which set small shares apart from none."""
    return np.hstack([stats, np.sqrt(np.clip(stats[:, 1:], 0, None))])


@F.pandas_udf(ArrayType(DoubleType()))
def statistics(data: pd.Series) -> pd.Series:
    return data.map(text_statistics)


@dataclass(frozen=True)
class QualityModel:
    """Linear strengths with a cut: a score of 0.5 or more means good."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    quantile: float

    def strengths(self, stats: np.ndarray) -> np.ndarray:
        return ((_expand(stats) - self.centre) / self.spread) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.strengths(stats) - self.cut, -500, 500)))

    def score(self, text: Column) -> Column:
        """Score of a text column, computed where the rows are."""
        model = self

        @F.pandas_udf(DoubleType())
        def scored(data: pd.Series) -> pd.Series:
            stats = np.array([text_statistics(x) for x in data], dtype=float).reshape(-1, len(STATISTICS))
            return pd.Series(model.scores(stats))

        return scored(text.cast("binary"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Statistics and label of at most ``rows`` labelled documents, half of them from either class.

    The smallest hashes of the ids are taken, so reruns agree.  Conflicting labels of one document
    are left out.  The sample's bound makes it safe to broadcast.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("_id")).agg(F.min(label).alias("_label"), F.max(label).alias("_most"))
        .where("_label = _most").select("_id", "_label")
    )
    order = [F.xxhash64("_id"), F.col("_id")]
    sample = known.where("_label = 0").orderBy(*order).limit(rows // 2).unionByName(
        known.where("_label = 1").orderBy(*order).limit(rows // 2))
    return (
        documents.select(F.col("doc_id").alias("_id"), F.col("text").cast("binary").alias("_text"))
        .join(F.broadcast(sample), "_id")
        .select("_id", "_label", statistics("_text").alias("_stats"))
        .orderBy(*order, F.col("_label")).limit(rows)
    )


def fit(sample: DataFrame, pairs: int = 200_000, steps: int = 30, penalty: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit strengths on a bounded sample from :func:`labelled_sample`.

    ``pairs`` preference pairs are drawn (a good and a bad document each).  With only one class, or
    no rows, every document scores alike: 0.5 or more unless all labels are 0.
    """
    rows = sample.select("_label", "_stats").toPandas()
    stats = np.array(rows["_stats"].tolist(), dtype=float).reshape(-1, len(STATISTICS))
    good = rows["_label"].to_numpy(dtype=int) == 1
    width = _expand(stats[:0]).shape[1]
    if good.all() or not good.any():
        cut = 1.0 if len(good) and not good.any() else -1.0
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), cut, 0.0)
    x = _expand(stats)
    centre, spread = x.mean(0), x.std(0) + 1e-9
    x = (x - centre) / spread
    draw = np.random.default_rng(seed)
    d = x[draw.choice(np.flatnonzero(good), pairs)] - x[draw.choice(np.flatnonzero(~good), pairs)]
    w = np.zeros(width)
    for _ in range(steps):  # Newton's method on the penalised logistic loss
        p = 1 / (1 + np.exp(np.clip(d @ w, -500, 500)))
        slope = d.T @ p / pairs - penalty * w
        curve = (d * (p * (1 - p))[:, None]).T @ d / pairs + penalty * np.eye(width)
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 5 / (np.linalg.norm(step) + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    cut, quantile = _cut(x @ w, good)
    return QualityModel(centre, spread, w, cut, quantile)


def _cut(strengths: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """The strength quantile that tells the two labels apart with the fewest errors.

    Errors are weighed by class, so that the cut does not hang on how many bad documents the sample
    holds; the cut lies midway between its two neighbours.
    """
    order = np.argsort(strengths, kind="stable")
    s, g = strengths[order], good[order]
    below_good = np.concatenate(([0], np.cumsum(g))) / g.sum()
    above_bad = 1 - np.concatenate(([0], np.cumsum(~g))) / (~g).sum()
    gaps = np.concatenate(([True], s[1:] > s[:-1], [True]))
    errors = np.where(gaps, below_good + above_bad, np.inf)
    k = int(errors.argmin())
    edges = np.concatenate(([s[0] - 2], s, [s[-1] + 2]))
    return float((edges[k] + edges[k + 1]) / 2), k / len(s)


def train_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 20_000) -> QualityModel:
    """Learn from at most ``sample_rows`` labelled documents."""
    return fit(labelled_sample(documents, labels, label, sample_rows))
