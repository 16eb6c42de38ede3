"""Streaming jobs end equal to the batch definitions, whatever the arrival order and however often stopped."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from placepulse.operators import history, metrics, staging
from placepulse.sources.versioned import VersionedTable
from placepulse.streaming import jobs as streaming
from placepulse.streaming.sinks import append_sink, newest_groups
from tests.conftest import assert_same_rows, data_dir, spark_rows

ODD = data_dir("odd")

# Load periods, landed out of order so that late rows arrive after newer ones.
SLICES = [("2025-06-01", "2026-01-01"), ("2019-01-01", "2024-01-01"), ("2026-01-01", "2027-01-01"),
          ("2024-01-01", "2025-06-01")]


def _land(spark, table, folder, slices):
    df = spark.read.parquet(f"{ODD}/{table}.parquet")
    for lo, hi in slices:
        df.where((F.col("loaded_at") >= lo) & (F.col("loaded_at") < hi)).coalesce(1).write.mode("append").parquet(folder)
    return df


def _stream(spark, table, folder):
    schema = spark.read.parquet(f"{ODD}/{table}.parquet").schema
    return streaming.read_stream(spark, folder, schema, files_per_trigger=1)


def test_review_metrics_stream_with_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    raw = _land(spark, "reviews", landing, SLICES[:2])
    streaming.start_review_metrics(_stream(spark, "reviews", landing), out, cp)
    _land(spark, "reviews", landing, SLICES[2:])
    streaming.start_review_metrics(_stream(spark, "reviews", landing), out, cp)
    streaming.start_review_metrics(_stream(spark, "reviews", landing), out, cp)
    want = metrics.int_review_metrics(staging.stg_reviews(raw))
    assert_same_rows(streaming.review_metrics_table(VersionedTable(spark, out)), spark_rows(want))


def test_weekly_counts_stream_counts_late_rows(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    raw = _land(spark, "reviews", landing, SLICES)
    streaming.start_weekly_review_counts(_stream(spark, "reviews", landing), out, cp)
    static = raw.select("entity_id", "review_date", "review_id", "rating")
    want = streaming.weekly_review_counts_stream(static)
    assert_same_rows(streaming.weekly_review_counts_table(VersionedTable(spark, out)), spark_rows(want))


def test_listing_upsert_stream_equals_batch_merge(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    raw = _land(spark, "listings", landing, SLICES[:3])
    streaming.start_listing_upsert(_stream(spark, "listings", landing), out, cp)
    _land(spark, "listings", landing, SLICES[3:])
    streaming.start_listing_upsert(_stream(spark, "listings", landing), out, cp)
    assert_same_rows(streaming.listings_table(VersionedTable(spark, out)), spark_rows(history.current_listings(raw)))


def test_sync_error_alerts_once_per_version(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    raw = _land(spark, "listings", landing, sorted(SLICES))
    streaming.start_sync_error_alerts(_stream(spark, "listings", landing), out, cp)
    streaming.start_sync_error_alerts(_stream(spark, "listings", landing), out, cp)
    got = streaming.sync_error_alerts_table(VersionedTable(spark, out))
    assert_same_rows(got, spark_rows(streaming.sync_error_versions(raw)))
    assert got.count() == got.select("listing_id", "updated_at").distinct().count()


def test_new_checkpoint_loses_nothing_and_batches_add_only_their_rows(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    raw = _land(spark, "listings", landing, SLICES[:1])
    streaming.start_listing_upsert(_stream(spark, "listings", landing), out, os.path.join(scratch_dir, "cp1"))
    other = os.path.join(scratch_dir, "other")
    _land(spark, "listings", other, SLICES[1:])
    streaming.start_listing_upsert(_stream(spark, "listings", other), out, os.path.join(scratch_dir, "cp2"))
    table = VersionedTable(spark, out)
    assert_same_rows(streaming.listings_table(table), spark_rows(history.current_listings(raw)))
    first, *_ = SLICES[1:]
    part = raw.where((F.col("loaded_at") >= first[0]) & (F.col("loaded_at") < first[1]))
    sizes = [spark.read.parquet(f).count() for f in table.folders()]
    assert len(sizes) == len(SLICES) and history.current_listings(part).count() in sizes


def test_repeated_batch_is_skipped_and_newest_groups_win(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "t"))
    sink = append_sink(table)
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "a")
    batch = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    sink(batch, 0)
    sink(batch, 0)
    sink(spark.createDataFrame([("a", 5)], "k string, v int"), 1)
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    assert table.read().count() == 3
    assert sorted(spark_rows(newest_groups(table, ["k"])), key=repr) == sorted([("a", 5), (None, 2)], key=repr)
