"""Streaming jobs over a folder of landing tables: catch up on everything that has landed, then stop.

Each call resumes from its checkpoint, so calling again after new files land processes only those files.
Results and checkpoints live under the warehouse of the source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placepulse.sources.raw import read_table, table_path
from placepulse.sources.tables import source_warehouse, table_location
from placepulse.sources.versioned import VersionedTable
from placepulse.streaming import jobs as streaming


def _locations(spark: SparkSession, source_dir: str, name: str, warehouse: str | None):
    wh = source_warehouse(spark, source_dir, warehouse)
    return table_location(wh, name), table_location(wh, f"_checkpoints/{name}")


def _stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    schema = read_table(spark, source_dir, table).schema
    return streaming.read_stream(spark, table_path(source_dir, table), schema)


def stream_review_metrics(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per-place review measures maintained from the review stream; returns the current table."""
    path, checkpoint = _locations(spark, source_dir, "stream_review_metrics", warehouse)
    streaming.start_review_metrics(_stream(spark, source_dir, "reviews"), path, checkpoint)
    return streaming.review_metrics_table(VersionedTable(spark, path))


def stream_weekly_review_counts(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Weekly review counts per place from the review stream, late rows included."""
    path, checkpoint = _locations(spark, source_dir, "stream_weekly_review_counts", warehouse)
    streaming.start_weekly_review_counts(_stream(spark, source_dir, "reviews"), path, checkpoint)
    return streaming.weekly_review_counts_table(VersionedTable(spark, path))


def stream_listing_upsert(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The current-listings table kept up to date from the listing stream."""
    path, checkpoint = _locations(spark, source_dir, "stream_listing_upsert", warehouse)
    streaming.start_listing_upsert(_stream(spark, source_dir, "listings"), path, checkpoint)
    return streaming.listings_table(VersionedTable(spark, path))


def stream_sync_error_alerts(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """One alert per listing version with a sync error, from the listing stream."""
    path, checkpoint = _locations(spark, source_dir, "stream_sync_error_alerts", warehouse)
    streaming.start_sync_error_alerts(_stream(spark, source_dir, "listings"), path, checkpoint)
    return streaming.sync_error_alerts_table(VersionedTable(spark, path))
