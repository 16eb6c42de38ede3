"""Document quality by Bradley-Terry pairwise ranking.

Documents marked good are preferred to documents marked bad. A linear score of a few text measures is learned from all
such pairs, by logistic loss on the difference of the two documents' measures. Documents below a quantile of the scores
are predicted to be bad; the quantile is the share of bad documents among the labelled ones.

Pairs are never listed. How much a pair counts depends on its two scores alone, so it is enough to know, for narrow cells
of the score, how many documents of each label are there and the sums of their measures and of the products of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.llm.languages import held_out
from placepulse.sources.raw import read_table
from placepulse.sources.scratch import materialize

# Cells for each unit of the score while learning. Scores beyond the last cell are far from all ordinary ones.
CELLS = 16
LAST_CELL = 64 * CELLS
# Scores are shifted so that the quantile lies here.
GOOD_FROM = 0.3

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_COMMON_MARKS = b" \t\r\n\v\f.,;:'\"()-?"
MEASURES = 10


def text_measures(text: str | None) -> np.ndarray:
    """Measures of a whole text; all zero for a text that is NULL or has no words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    if not n:
        return np.zeros(MEASURES)
    size = len(data)
    upper = size - len(data.translate(None, _UPPER))
    lower = size - len(data.translate(None, _LOWER))
    digits = size - len(data.translate(None, _DIGITS))
    beyond_ascii = len(data) - len(data.decode("utf-8", "replace").encode("ascii", "ignore"))
    odd_marks = size - upper - lower - digits - beyond_ascii - (size - len(data.translate(None, _COMMON_MARKS)))
    pairs = set(zip(words, words[1:], strict=False))
    same = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return np.array([
        1.0,
        np.log1p(n) / 10,
        upper / size,
        np.sqrt(upper / size),
        max(0, odd_marks) / size,
        np.sqrt(max(0, odd_marks) / size),
        digits / size,
        same / n,
        1 - len(pairs) / max(1, n - 1) if n > 1 else 0.0,
        sum(map(len, words)) / n / 20,
    ])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardised measures, and the score below which documents count as bad."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher for better documents; the cut is at ``GOOD_FROM``."""
        raw = ((measures - self.mean) / self.scale) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + np.log(GOOD_FROM / (1 - GOOD_FROM)), -40, 40)))


def _raw_score(weights: np.ndarray) -> Column:
    return sum((F.col(f"x{i}") * F.lit(float(w)) for i, w in enumerate(weights)), F.lit(0.0))


def slopes(documents: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the mean log likelihood of all pairs of a good and a bad document.

    ``documents`` has ``good`` and the standardised measures ``x0``, ``x1`` and so on.
    """
    size = len(weights)
    products = [(i, j) for i in range(size) for j in range(i, size)]
    cell = F.greatest(F.lit(-LAST_CELL), F.least(F.lit(LAST_CELL), F.floor(_raw_score(weights) * CELLS)))
    rows = documents.groupBy("good", cell.alias("cell")).agg(
        F.count(F.lit(1)), *(F.sum(f"x{i}") for i in range(size)), *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in products)
    ).collect()

    def sums(good: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = np.array([r[2:] for r in rows if r["good"] == good], dtype=float)
        squares = np.zeros((len(found), size, size))
        for at, (i, j) in enumerate(products, 1 + size):
            squares[:, i, j] = squares[:, j, i] = found[:, at]
        return found[:, 0], found[:, 1 : 1 + size], squares

    (n_good, x_good, xx_good), (n_bad, x_bad, xx_bad) = sums(True), sums(False)
    at_good, at_bad = (x_good @ weights / n_good)[:, None], (x_bad @ weights / n_bad)[:, None]
    ahead = at_good - at_bad.T
    p = 1 / (1 + np.exp(-np.clip(ahead, -40, 40)))
    pairs = n_good.sum() * n_bad.sum()
    spread = p * (1 - p)
    gradient = ((1 - p) @ n_bad) @ x_good - (n_good @ (1 - p)) @ x_bad
    # Within a cell, scores still differ from their mean.
    gradient -= (spread @ n_bad) @ (xx_good @ weights - at_good * x_good)
    gradient -= (n_good @ spread) @ (xx_bad @ weights - at_bad * x_bad)
    mixed = x_good.T @ spread @ x_bad
    curvature = np.tensordot(spread @ n_bad, xx_good, 1) + np.tensordot(n_good @ spread, xx_bad, 1) - mixed - mixed.T
    return gradient / pairs, curvature / pairs


def halfway(values: DataFrame, below: int) -> float:
    """The middle between the ``below``-th smallest ``value`` and the next one; there must be more than ``below``."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        part = F.floor((F.col("value") - low) / (high - low) * 1000)
        inside = values.where(F.col("value").between(low, high)).groupBy(part.alias("part"))
        parts = sorted(inside.agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect())
        for here, following in zip(parts, [*parts[1:], None], strict=True):
            if below == here["n"]:
                return (here["high"] + following["low"]) / 2
            if below < here["n"]:
                low, high = here["low"], here["high"]
                break
            below -= here["n"]
    return low


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, measures)`` of every whole text."""

    @F.pandas_udf("array<double>")
    def measures(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_measures(t) for t in batch], dtype=object)

    return docs.select("doc_id", measures("text").alias("measures"))


def train(measures: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``labels`` (``doc_id``, ``quality`` 0 or 1; others are ignored).

    Without both labels every document scores alike.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", (F.col("quality") == 1).alias("good"))
    columns = [F.col("measures")[i].alias(f"x{i}") for i in range(MEASURES)]
    known = materialize(measures.join(labels, "doc_id").select("good", *columns))
    n, n_bad, *moments = known.agg(
        F.count(F.lit(1)), F.count_if(~F.col("good")), *(f(f"x{i}") for f in (F.avg, F.stddev_pop) for i in range(MEASURES))
    ).first()
    if not n:
        return QualityModel(np.zeros(MEASURES), np.ones(MEASURES), np.zeros(MEASURES), -1.0)
    mean, scale = np.array(moments[:MEASURES]), np.array(moments[MEASURES:]) + 1e-6
    weights = np.zeros(MEASURES)
    if n_bad in (0, n):
        return QualityModel(mean, scale, weights, -1.0)
    standard = known.select("good", *(((F.col(f"x{i}") - float(mean[i])) / float(scale[i])).alias(f"x{i}") for i in range(MEASURES)))
    ridge = 1e-3 * np.eye(MEASURES)
    for _ in range(25):  # Newton steps
        gradient, curvature = slopes(standard, weights)
        step = np.linalg.solve(curvature + ridge, gradient - ridge @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    return QualityModel(mean, scale, weights, halfway(standard.select(_raw_score(weights).alias("value")), n_bad))


def score(measures: DataFrame, model: QualityModel) -> DataFrame:
    """``measures`` with ``score`` and ``predicted`` (1: good) in place of the measures."""

    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows)) if len(rows) else [], dtype="float64")

    kept = [c for c in measures.columns if c != "measures"]
    return measures.select(*kept, scored("measures").alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, learned from labelled documents that aren't held out."""
    measures = materialize(measured(read_table(spark, source_dir, "documents")))
    model = train(measures, read_table(spark, source_dir, "labels").where(~held_out()))
    return score(measures.select("doc_id", held_out().alias("held_out"), "measures"), model)
