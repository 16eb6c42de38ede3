"""Intermediate tables on shared storage.

A long job cuts its lineage by writing an intermediate result and reading it back. The rows then survive lost
executors, later steps don't repeat the work behind them, and the planner knows the table's size, so it picks
broadcast or shuffled joins by itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The folder for intermediate tables: the session's shared checkpoint folder.

    ``spark.checkpoint.dir`` names it. Only a session on a single machine may leave it unset; it then uses a
    folder under its warehouse.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of its own under :func:`scratch_root` and return the rows as read back."""
    path = f"{scratch_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
