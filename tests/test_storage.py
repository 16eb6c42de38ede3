"""Stored tables with several writers at once, repeated merges and repeated alerts."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from placepulse.operators import history
from placepulse.plans import jobs
from placepulse.sources.tables import read_partitions, read_stored, store_partitions, store_table
from placepulse.sources.versioned import VersionedTable
from placepulse.streaming import jobs as streaming
from placepulse.streaming.sinks import append_sink
from tests.conftest import data_dir

ODD = data_dir("odd")


def test_one_table_stored_by_four_writers_at_once(spark, scratch_dir):
    def store(i):
        stored = store_table(spark.range(i, i + 3), scratch_dir)
        return sorted(r.id for r in stored.collect()) == [i, i + 1, i + 2]

    with ThreadPoolExecutor(4) as pool:
        assert all(pool.map(store, range(20)))
    assert read_stored(spark, scratch_dir).count() == 3


def test_commits_of_four_writers_lose_no_row(spark, scratch_dir):
    table = VersionedTable(spark, scratch_dir)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: table.commit(spark.range(i, i + 1), kind="append"), range(20)))
    assert sorted(r.id for r in table.read().collect()) == list(range(20))


def test_a_build_that_spark_has_not_finished_is_not_read(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_stored(spark, f"{scratch_dir}/none")
    store_table(spark.range(2), scratch_dir)
    os.makedirs(f"{scratch_dir}/build=99999999999999999999-stopped")
    assert read_stored(spark, scratch_dir).count() == 2


def test_partitions_are_replaced_one_by_one(spark, scratch_dir):
    rows = "day date, v int"
    first = spark.createDataFrame([(datetime(2026, 1, 1), 1), (datetime(2026, 1, 2), 2)], rows)
    store_partitions(first, scratch_dir, "day")
    store_partitions(spark.createDataFrame([(datetime(2026, 1, 2), 3)], rows), scratch_dir, "day")
    assert sorted((str(r.day), r.v) for r in read_partitions(spark, scratch_dir).collect()) == [
        ("2026-01-01", 1), ("2026-01-02", 3)
    ]


def test_merging_a_batch_again_stores_no_row(spark, scratch_dir):
    batch = spark.read.parquet(f"{ODD}/listings.parquet")
    older = batch.withColumn("updated_at", F.col("updated_at") - F.expr("interval 9 years"))
    merged = jobs.upsert_listings_batches(spark, scratch_dir, [batch])
    stored = VersionedTable(spark, scratch_dir).read().count()
    assert stored == merged.count()
    again = jobs.upsert_listings_batches(spark, scratch_dir, [batch, older.where("updated_at is not null"), batch])
    assert VersionedTable(spark, scratch_dir).read().count() == stored
    assert again.exceptAll(history.current_listings(batch)).isEmpty()


def _listing_errors(spark, rows):
    return spark.createDataFrame(rows, "listing_id string, updated_at timestamp_ntz, sync_status string, loaded_at timestamp_ntz")


def test_a_version_delivered_again_gives_no_second_alert(spark, scratch_dir):
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 1, 2)
    table = VersionedTable(spark, scratch_dir)
    table.commit(streaming.new_sync_errors(table, _listing_errors(spark, [("a", t1, "ERROR", t1), ("b", None, "ERROR", t1)])), "append")
    again = _listing_errors(spark, [("a", t1, "ERROR", t2), ("b", None, "ERROR", t2), ("a", t2, "ERROR", t2), ("c", t2, "SYNCED", t2)])
    assert [tuple(r) for r in streaming.new_sync_errors(table, again).collect()] == [("a", t2, t2)]


def test_a_stream_table_is_compacted_and_still_knows_its_batches(spark, scratch_dir):
    table = VersionedTable(spark, scratch_dir)
    sink = append_sink(table, compact=lambda t: t.read().distinct(), compact_after=2)
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "q")
    try:
        for batch_id in (0, 1, 2, 2, 0):
            sink(spark.createDataFrame([(1,)], "v int"), batch_id)
    finally:
        spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    assert len(table.folders()) == 1 and table.read().count() == 1
