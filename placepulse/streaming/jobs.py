"""Streaming jobs over landing tables that grow by new files.

Every job keeps its progress in a checkpoint folder and its result in a versioned table, so it can be
stopped and restarted at any time: the restarted query resumes after the last committed micro-batch.
Run continuously with a processing-time trigger, or catch up and stop with ``available_now``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.functions.dates import week_start
from placepulse.functions.exact import rounded_mean
from placepulse.operators import history, metrics, staging
from placepulse.sources.versioned import VersionedTable
from placepulse.streaming.sinks import append_sink, newest_groups


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing table: a folder of files, or one file given by path."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if path.endswith(".parquet"):
        # A bracket glob of the file's own name lets the file source treat a single file as the whole table.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _run(stream_writer, available_now: bool, processing_time: str | None):
    writer = stream_writer.trigger(availableNow=True) if available_now else stream_writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def review_metrics_stream(reviews: DataFrame) -> DataFrame:
    """Per-place review measures maintained from a review stream (the batch definition, kept as state)."""
    return metrics.int_review_metrics(staging.stg_reviews(reviews))


def weekly_review_counts_stream(reviews: DataFrame) -> DataFrame:
    """Review count and exact average rating per place and review week.

    No watermark: a row counts in its week however late it arrives, so the state keeps every week.
    """
    return (
        reviews.where(F.col("review_id").isNotNull())
        .groupBy("entity_id", week_start(F.col("review_date")).alias("week_start_date"))
        .agg(F.count(F.lit(1)).alias("review_count"), rounded_mean(F.col("rating"), 2).alias("avg_rating"))
    )


def sync_error_versions(listings: DataFrame) -> DataFrame:
    """Listing versions reported with a sync error: first load time per (listing_id, updated_at)."""
    return (
        listings.where((F.col("sync_status") == "ERROR") & F.col("listing_id").isNotNull())
        .groupBy("listing_id", "updated_at")
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )


def review_metrics_table(table: VersionedTable) -> DataFrame | None:
    """Current review measures per place, from what :func:`start_review_metrics` has stored."""
    return newest_groups(table, ["entity_id"])


def weekly_review_counts_table(table: VersionedTable) -> DataFrame | None:
    """Current weekly counts, from what :func:`start_weekly_review_counts` has stored."""
    return newest_groups(table, ["entity_id", "week_start_date"])


def listings_table(table: VersionedTable) -> DataFrame | None:
    """The current version of each listing, from what :func:`start_listing_upsert` has stored."""
    stored = table.read()
    return None if stored is None else history.current_listings(stored)


def sync_error_alerts_table(table: VersionedTable) -> DataFrame | None:
    """One alert per listing version, from what :func:`start_sync_error_alerts` has stored."""
    stored = table.read()
    if stored is None:
        return None
    return stored.groupBy("listing_id", "updated_at").agg(F.min("first_loaded_at").alias("first_loaded_at"))


def new_sync_errors(table: VersionedTable, listings: DataFrame) -> DataFrame:
    """Listing versions of ``listings`` with a sync error that ``table`` holds no alert for."""
    found = sync_error_versions(listings)
    known = table.read()
    if known is None:
        return found
    same = F.col("n.listing_id").eqNullSafe(F.col("k.listing_id")) & F.col("n.updated_at").eqNullSafe(F.col("k.updated_at"))
    return found.alias("n").join(known.alias("k"), same, "left_anti")


def start_review_metrics(
    reviews: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, processing_time=None
):
    """Keep per-place review measures in the table at ``table_path`` as reviews stream in."""
    spark = reviews.sparkSession
    sink = append_sink(VersionedTable(spark, table_path), compact=review_metrics_table)
    writer = (
        review_metrics_stream(reviews).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint).foreachBatch(sink)
    )
    return _run(writer, available_now, processing_time)


def start_weekly_review_counts(
    reviews: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, processing_time=None
):
    """Keep weekly review counts per place in the table at ``table_path``, late rows included."""
    spark = reviews.sparkSession
    sink = append_sink(VersionedTable(spark, table_path), compact=weekly_review_counts_table)
    writer = (
        weekly_review_counts_stream(reviews).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint).foreachBatch(sink)
    )
    return _run(writer, available_now, processing_time)


def start_listing_upsert(
    listings: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, processing_time=None
):
    """Add the listings of every micro-batch that are newer than the table at ``table_path`` to it."""
    table = VersionedTable(listings.sparkSession, table_path)
    sink = append_sink(table, lambda batch: history.newer_listings(table.read(), batch), listings_table)
    writer = listings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _run(writer, available_now, processing_time)


def start_sync_error_alerts(
    listings: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, processing_time=None
):
    """Write one alert per listing version with a sync error as listings stream in.

    A version that was alerted before is not written again, whether it is delivered again or the stream restarts.
    """
    table = VersionedTable(listings.sparkSession, table_path)
    sink = append_sink(table, lambda batch: new_sync_errors(table, batch), sync_error_alerts_table)
    writer = listings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _run(writer, available_now, processing_time)
