"""Session settings this library is designed for.

The models rely on adaptive query execution: it measures shuffle outputs at run time, turns a join into a
broadcast only when the measured side is small, coalesces small partitions, and splits the partition of a
place id that holds a large share of all reviews or listings. Apply these when building the session; the
library's functions never change session settings themselves.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A partition is split when it is 5 times the median and above 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Joins broadcast a side only when its measured size is under this bound.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def configure(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Add the recommended settings (and optionally a shuffle partition count) to a session builder."""
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
