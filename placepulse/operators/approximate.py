"""Sketch-based estimates and sampling.

Distinct counts use HyperLogLog sketches and quantiles use Greenwald-Khanna summaries; both are mergeable, so Spark
builds a sketch per task and merges sketches after the shuffle, and a brand or publisher with a huge share
of rows costs one sketch per task. Sampling is a per-row Bernoulli draw, which samples every stratum
independently at the same rate without ever gathering a stratum in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.operators.marts import attach_brand

# Sketch size 2**14 registers: relative standard error about 0.8 %, well inside a 5 % error budget.
AUTHOR_LG_K = 14
# Quantile summaries with a rank error of at most 1/QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
SYNC_AGE_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_authors_by_brand(stg_reviews: DataFrame, dim: DataFrame, lg_k: int = AUTHOR_LG_K) -> DataFrame:
    """Per brand: exact review count and an estimate of distinct non-NULL author names.

    Each place gets a HyperLogLog sketch of its authors, built partially on every task; the sketches of a
    brand's places are then merged. Sketches merge exactly, so the estimate is that of one sketch over all
    the brand's reviews, and a place with a huge share of reviews is one sketch per task.
    """
    per_place = stg_reviews.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("author_name", lg_k).alias("sketch")
    )
    return (
        attach_brand(per_place, dim)
        .where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.sum("n").alias("review_count"), F.hll_union_agg("sketch").alias("sketch"))
        .select("brand", "review_count", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_authors"))
    )


def approx_sync_age_quantiles(stg_listings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per publisher: rows with a sync age, and approximate 50th, 90th and 99th percentile of it."""
    q = F.percentile_approx("hours_since_sync", list(SYNC_AGE_QUANTILES), accuracy)
    return (
        stg_listings.where(F.col("hours_since_sync").isNotNull())
        .groupBy("publisher")
        .agg(F.count(F.lit(1)).alias("listing_count"), q.alias("_q"))
        .select(
            "publisher", "listing_count",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


SAMPLE_FRACTION = 0.01


def stratified_review_sample(stg_reviews: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 42) -> DataFrame:
    """A ``fraction`` sample of staged reviews drawn within each platform, by a hash of the seed and the row.

    Every row is kept with probability ``fraction``, so each platform's sample size is binomial around
    ``fraction`` of its rows. The same seed over the same rows gives the same sample,
    however they are stored.
    """
    return stg_reviews.where(
        F.pmod(F.xxhash64(F.lit(seed), *(F.col(c) for c in stg_reviews.columns)), F.lit(1 << 30)) < fraction * (1 << 30)
    ).select(
        "review_id", "entity_id", "platform", "rating", "review_date"
    )
