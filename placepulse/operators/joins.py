"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def hot_keys(counts: DataFrame, key: str, count_col: str, partitions: int) -> DataFrame | None:
    """Keys whose row count exceeds an even share of ``partitions`` tasks, with the salt buckets each needs.

    ``counts`` holds exact per-key row counts (the location dimension keeps them). A key is hot when it has
    more rows than the total over ``partitions``; it is split into ``ceil(rows / share)`` buckets, at most
    ``partitions``. Fewer keys than ``partitions`` can exceed an even share, so the result is small whatever the
    data, and it is collected once and broadcast. Returns None when no key is hot.
    """
    per_key = counts.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot_key")).agg(
        F.max(count_col).alias("_rows")
    )
    total = per_key.agg(F.sum("_rows")).collect()[0][0] or 0
    share = max(1, -(-total // max(1, partitions)))
    hot = (
        per_key.where(F.col("_rows") > share)
        .select("_hot_key", F.least(F.ceil(F.col("_rows") / F.lit(share)), F.lit(partitions)).cast("int").alias("_buckets"))
        .collect()
    )
    if not hot:
        return None
    key_type = counts.schema[key].dataType.simpleString()
    return counts.sparkSession.createDataFrame(hot, f"_hot_key {key_type}, _buckets int")


def salted_left_join(
    big: DataFrame, small: DataFrame, big_key: str, small_key: str, hot: DataFrame | None,
    salt_cols: list[str] | None = None,
) -> DataFrame:
    """``big`` left-joined to ``small`` on ``big_key = small_key``, with hot keys split over salt buckets.

    Each ``big`` row of a hot key gets a bucket from a hash of ``salt_cols`` (all columns by default; the
    same on every retry); the
    ``small`` rows of that key are copied once per bucket. Other keys use bucket 0 and join as usual, so
    the result equals the plain left join while no task receives all rows of one key.
    """
    if hot is None:
        return big.join(small, F.col(big_key) == F.col(small_key), "left")
    hot_b = F.broadcast(hot)
    b = big.join(hot_b, F.col(big_key) == F.col("_hot_key"), "left")
    b = b.withColumn(
        "_salt",
        F.when(F.col("_buckets").isNotNull(),
               F.pmod(F.xxhash64(*[F.col(c) for c in (salt_cols or big.columns)]), F.col("_buckets")))
        .otherwise(F.lit(0)).cast("int"),
    ).drop("_hot_key", "_buckets")
    s = small.join(hot_b, F.col(small_key) == F.col("_hot_key"), "left")
    s = s.withColumn(
        "_salt_s", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1))
    ).drop("_hot_key", "_buckets")
    joined = b.join(s, (F.col(big_key) == F.col(small_key)) & (F.col("_salt") == F.col("_salt_s")), "left")
    return joined.drop("_salt", "_salt_s")
