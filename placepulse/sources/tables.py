"""Stored tables: a folder of Parquet files per table under a warehouse location.

Marts are written in full and read back, so later steps read the stored rows instead of re-running the plan
that made them. Paths may be on any Hadoop-compatible file system shared by the cluster.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_FOLDER = "placepulse"


def default_warehouse(spark: SparkSession) -> str:
    """The session's warehouse location, which a cluster points at shared storage."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{WAREHOUSE_FOLDER}"


def table_location(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def source_warehouse(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> str:
    """A warehouse folder of its own for each source folder, so builds of different inputs never mix."""
    if warehouse:
        return warehouse
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    name = source_dir.rstrip("/").split("/")[-1].replace(".", "_")
    return f"{default_warehouse(spark)}/{name}-{tag}"


def write_whole(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to a new ``folder``, which Spark marks as complete once all of its files are in place."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, in order; none if there is no such path."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.listStatus(root) if files.exists(root) else []
    return sorted(status.getPath().getName() for status in found if status.isDirectory())


def _is_complete(spark: SparkSession, folder: str) -> bool:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that Spark has finished writing, in order. No data is read."""
    return [name for name in _folders(spark, path) if _is_complete(spark, f"{path}/{name}")]


def _new_build() -> str:
    return f"build={time.time_ns():020d}-{uuid.uuid4().hex}"


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the newest build of the table at ``path`` and return the stored rows as read back.

    Every build has a folder of its own, named by its time. Jobs that store the same table at once don't meet, a failed
    build is never read, and the result stays readable while later builds replace the table.
    """
    folder = f"{path}/{_new_build()}"
    write_whole(df, folder, partition_by)
    return df.sparkSession.read.parquet(folder)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest complete build of a table stored by :func:`store_table`."""
    builds = complete_folders(spark, path)
    if not builds:
        raise FileNotFoundError(f"no table has been stored at {path}")
    return spark.read.parquet(f"{path}/{builds[-1]}")


def store_partitions(df: DataFrame, path: str, column: str) -> None:
    """Store ``df`` in one folder for each value of ``column``; other values keep what they have."""
    write_whole(df, f"{path}/{_new_build()}", [column])


def read_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read a table stored by :func:`store_partitions`: for each value, the rows stored last."""
    newest = {
        partition: f"{path}/{build}/{partition}"
        for build in complete_folders(spark, path)
        for partition in _folders(spark, f"{path}/{build}")
    }
    if not newest:
        raise FileNotFoundError(f"no table has been stored at {path}")
    return spark.read.option("basePath", path).parquet(*newest.values()).drop("build")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints; lineage is cut by writing there.

    ``spark.checkpoint.dir`` is read from the session. Only a session on a single machine may leave it unset; its
    checkpoints go to a folder under the warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(configured or f"{default_warehouse(spark)}/_checkpoints")
    return sc.getCheckpointDir()
