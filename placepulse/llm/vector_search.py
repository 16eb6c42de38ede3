"""Exact top-k search by vector-approximation files.

Every component of a vector is also kept as the number of a cell, a few bits that say in which part of its range it
lies. Scanning the cells bounds every inner product from below and above. Exact vectors are then read in the order
of their upper bounds, until no unread vector can still enter the best ``k``. The result is exact.

Scores are integer inner products of components on a fixed grid, so they don't depend on the order of additions.
Queries and vectors meet in blocks of bounded size, each pair of blocks in a task of its own, and only the best
``k`` of a block leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placepulse.sources.raw import read_table
from placepulse.sources.scratch import materialize

K = 20
GRID = 64
CELL_BITS = 6
VECTORS_IN_BLOCK = 65_536
QUERIES_IN_BLOCK = 8_192
_READ_AT_ONCE = 64


class ApproximationFile:
    """Cells of a block of integer vectors (one per row), and the vectors themselves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0).astype(float)
        self.width = np.maximum((vectors.max(axis=0) - self.low) / (1 << CELL_BITS), 1e-9)
        self.cells = np.minimum((vectors - self.low) / self.width, (1 << CELL_BITS) - 1).astype(np.uint8)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """``(query_id, vec_id, score)`` of the ``k`` best vectors for every query, other ids than its own."""
        middles = self.cells * self.width + (self.low + self.width / 2)
        estimates = queries @ middles.T
        # Half a cell in every component, and a little for rounding.
        errors = np.abs(queries) @ (self.width / 2) * (1 + 1e-9) + 1e-6 * (1 + np.abs(estimates).max(axis=1))
        found = []
        for query_id, query, estimate, error in zip(query_ids, queries, estimates, errors, strict=True):
            estimate[self.ids == query_id] = -np.inf
            best = self._refine(query, estimate, error, k)
            found.extend((int(query_id), int(i), int(s)) for i, s in best)
        return found

    def _refine(self, query: np.ndarray, estimate: np.ndarray, error: float, k: int) -> list[tuple[int, int]]:
        certain = np.partition(estimate, -k)[-k] - error if len(estimate) > k else -np.inf
        possible = np.nonzero((estimate + error >= certain) & np.isfinite(estimate))[0]
        possible = possible[np.argsort(-estimate[possible])]
        scores, ids = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for start in range(0, len(possible), _READ_AT_ONCE):
            if len(scores) == k and estimate[possible[start]] + error < scores[-1]:
                break
            rows = possible[start : start + _READ_AT_ONCE]
            scores = np.concatenate([scores, self.vectors[rows] @ query])
            ids = np.concatenate([ids, self.ids[rows]])
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
        return list(zip(ids, scores, strict=True))


def on_grid(embeddings: DataFrame, grid: int = GRID) -> DataFrame:
    """``(vec_id, size, vector)`` with every component ``x`` as ``floor(grid * x)``.

    Vectors that are NULL, empty or hold a component that is NULL, infinite or not a number are left out.
    """
    x = F.col("embedding")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(x) > 0)
    return embeddings.where(x.isNotNull()).where(usable).select(
        "vec_id", F.size(x).alias("size"),
        F.transform(x, lambda c: F.floor(c.cast("double") * grid).cast("long")).alias("vector"),
    )


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors with the largest inner products.

    Both tables have the columns of :func:`on_grid`. A vector with the query's own id, or of another length, isn't
    compared with it. Fewer than ``k`` are returned where there are fewer; ties go to the smaller id, and repeated
    rows are ranked one after the other. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    sizes = vectors.agg(F.count(F.lit(1))).first()[0], queries.agg(F.count(F.lit(1))).first()[0]
    blocks = max(2 * spark.sparkContext.defaultParallelism, -(-sizes[0] // VECTORS_IN_BLOCK))
    query_blocks = max(1, -(-sizes[1] // QUERIES_IN_BLOCK))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        placed = rows.withColumn(own, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(own_blocks)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    keys = ["size", "block", "query_block"]
    left = dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*keys)
    right = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys)

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(asked):
            file = ApproximationFile(own["vec_id"].to_numpy(), np.stack(own["vector"]))
            for start in range(0, len(asked), 256):
                part = asked.iloc[start : start + 256]
                found.extend(file.nearest(part["vec_id"].to_numpy(), np.stack(part["vector"]), k))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding among all embeddings."""
    vectors = materialize(on_grid(read_table(spark, source_dir, "embeddings")))
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))
