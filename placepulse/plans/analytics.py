"""Estimates, samples, clustering and the sentiment model over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placepulse.functions.clock import DEFAULT_AS_OF
from placepulse.operators import approximate, clusters, sentiment
from placepulse.plans.models import LocationModels
from placepulse.sources.tables import source_warehouse


def _m(spark, source_dir, as_of=DEFAULT_AS_OF) -> LocationModels:
    return LocationModels(spark, source_dir, as_of, source_warehouse(spark, source_dir))


def approx_distinct_authors_by_brand(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct review authors per brand."""
    m = _m(spark, source_dir, as_of)
    return approximate.approx_distinct_authors_by_brand(m.stg_reviews, m.dim_locations_plan())


def approx_sync_age_quantiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate sync-age percentiles per publisher."""
    return approximate.approx_sync_age_quantiles(_m(spark, source_dir, as_of).stg_listings)


def stratified_review_sample(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """A one-percent sample of staged reviews within each platform."""
    return approximate.stratified_review_sample(_m(spark, source_dir).stg_reviews, seed=seed)


def place_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places connected through shared phone numbers."""
    return clusters.place_duplicate_clusters(_m(spark, source_dir).raw("places"))


def review_sentiment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted sentiment for unlabelled reviews; the held-out accuracy is stored beside the predictions."""
    m = _m(spark, source_dir)
    model = sentiment.train_sentiment(m.stg_reviews)
    accuracy = [(model.held_out_rows, model.held_out_accuracy)]
    m.store("review_sentiment_accuracy", spark.createDataFrame(accuracy, "held_out_rows bigint, held_out_accuracy double"))
    return m.store("review_sentiment_predictions", sentiment.predict_unlabelled(m.stg_reviews, model))


def review_sentiment_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out rows and accuracy of the sentiment model trained on this folder's labelled reviews."""
    m = _m(spark, source_dir)
    model = sentiment.train_sentiment(m.stg_reviews)
    return spark.createDataFrame(
        [(model.held_out_rows, model.held_out_accuracy)], "held_out_rows bigint, held_out_accuracy double"
    )
