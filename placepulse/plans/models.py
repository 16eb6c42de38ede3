"""The location models, built from a folder of raw tables.

:class:`LocationModels` wires the staging views, the per-place metrics, the stored dimension and the marts
that read it, for one clock value. The module-level functions take ``(spark, source_dir)`` and return one
model each, which is how a scheduler or a notebook runs a single step.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from placepulse.functions.clock import DEFAULT_AS_OF
from placepulse.operators import marts, metrics, staging
from placepulse.sources.raw import read_source, read_table
from placepulse.sources.tables import read_stored, source_warehouse, store_table, table_location

MART_NAMES = ("dim_locations", "fct_reviews", "fct_listing_health", "agg_brand_performance", "agg_state_summary")
VIEW_NAMES = ("stg_places", "stg_listings", "stg_reviews", "stg_profiles", "int_review_metrics",
              "int_listing_health")


class LocationModels:
    """The eleven models for one source folder, clock value and warehouse.

    Staging and metric models are lazy views. The dimension is built from them and, once stored, the four
    other marts read the stored copy, so the per-place aggregation and joins run once per build.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.warehouse = source_warehouse(spark, source_dir, warehouse)

    # raw tables
    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    def lookup(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    # views
    @cached_property
    def stg_places(self) -> DataFrame:
        return staging.stg_places(self.raw("places"))

    @cached_property
    def stg_listings(self) -> DataFrame:
        return staging.stg_listings(self.raw("listings"), self.as_of)

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw("reviews"), self.as_of)

    @cached_property
    def stg_profiles(self) -> DataFrame:
        return staging.stg_profiles(self.raw("business_profiles"), self.as_of)

    @cached_property
    def int_review_metrics(self) -> DataFrame:
        return metrics.int_review_metrics(self.stg_reviews)

    @cached_property
    def int_listing_health(self) -> DataFrame:
        return metrics.int_listing_health(self.stg_listings)

    def publish_views(self) -> dict[str, DataFrame]:
        """Expose the six staging and metric models to SQL as temporary views."""
        views = {name: getattr(self, name) for name in VIEW_NAMES}
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views

    # marts, as plans
    def dim_locations_plan(self) -> DataFrame:
        return marts.dim_locations(self.stg_places, self.int_review_metrics, self.int_listing_health)

    def fct_reviews_plan(self, dim: DataFrame, split_hot: bool = False) -> DataFrame:
        """Review facts; with ``split_hot`` (for a stored dimension) hot places are salted over tasks."""
        hot = marts.hot_places(dim, "total_reviews", self.partitions()) if split_hot else None
        return marts.fct_reviews(self.stg_reviews, dim, hot)

    def fct_listing_health_plan(self, dim: DataFrame, split_hot: bool = False) -> DataFrame:
        """Listing facts; with ``split_hot`` (for a stored dimension) hot places are salted over tasks."""
        hot = marts.hot_places(dim, "total_listings", self.partitions()) if split_hot else None
        return marts.fct_listing_health(self.stg_listings, dim, hot)

    def partitions(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    # stored marts
    def location(self, name: str) -> str:
        return table_location(self.warehouse, name)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        return store_table(df, self.location(name))

    def stored(self, name: str) -> DataFrame:
        return read_stored(self.spark, self.location(name))

    def store_dim(self) -> DataFrame:
        return self.store("dim_locations", self.dim_locations_plan())

    def mart_plans(self, dim: DataFrame) -> dict[str, DataFrame]:
        """The four marts that read the (stored) dimension, not stored, so a reader scans only the columns it uses."""
        return {
            "fct_reviews": self.fct_reviews_plan(dim),
            "fct_listing_health": self.fct_listing_health_plan(dim),
            "agg_brand_performance": marts.agg_brand_performance(dim),
            "agg_state_summary": marts.agg_state_summary(dim),
        }

    def store_marts(self, dim: DataFrame) -> dict[str, DataFrame]:
        """Store the four marts that read the (stored) dimension; returns them as read back."""
        return {
            "fct_reviews": self.store("fct_reviews", self.fct_reviews_plan(dim, split_hot=True)),
            "fct_listing_health": self.store("fct_listing_health", self.fct_listing_health_plan(dim, split_hot=True)),
            "agg_brand_performance": self.store("agg_brand_performance", marts.agg_brand_performance(dim)),
            "agg_state_summary": self.store("agg_state_summary", marts.agg_state_summary(dim)),
        }


def _models(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> LocationModels:
    return LocationModels(spark, source_dir, as_of)


def stg_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged places."""
    return _models(spark, source_dir).stg_places


def stg_listings(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged listings with sync age and health class."""
    return _models(spark, source_dir, as_of).stg_listings


def stg_reviews(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged reviews with response flag, response lag and age."""
    return _models(spark, source_dir, as_of).stg_reviews


def stg_profiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged business profiles with days since their last update."""
    return _models(spark, source_dir, as_of).stg_profiles


def int_review_metrics(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fifteen review measures per place id."""
    return _models(spark, source_dir, as_of).int_review_metrics


def int_listing_health(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Twelve listing-health measures per place id."""
    return _models(spark, source_dir, as_of).int_listing_health


def dim_locations(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and store the location dimension; returns the stored table."""
    return _models(spark, source_dir, as_of).store_dim()


def _with_stored_dim(spark: SparkSession, source_dir: str, as_of) -> tuple[LocationModels, DataFrame]:
    m = _models(spark, source_dir, as_of)
    return m, m.store_dim()


def fct_reviews(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and store the review fact table from the stored dimension."""
    m, dim = _with_stored_dim(spark, source_dir, as_of)
    return m.store("fct_reviews", m.fct_reviews_plan(dim, split_hot=True))


def fct_listing_health(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and store the listing fact table from the stored dimension."""
    m, dim = _with_stored_dim(spark, source_dir, as_of)
    return m.store("fct_listing_health", m.fct_listing_health_plan(dim, split_hot=True))


def agg_brand_performance(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and store the brand summary from the stored dimension."""
    m, dim = _with_stored_dim(spark, source_dir, as_of)
    return m.store("agg_brand_performance", marts.agg_brand_performance(dim))


def agg_state_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and store the state summary from the stored dimension."""
    m, dim = _with_stored_dim(spark, source_dir, as_of)
    return m.store("agg_state_summary", marts.agg_state_summary(dim))


def top_brands(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The ten healthiest brands, built end to end from the raw tables."""
    m = _models(spark, source_dir, as_of)
    return marts.top_brands(marts.agg_brand_performance(m.dim_locations_plan()), n)


def agg_review_trends(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build and store weekly brand review trends over the last twelve months."""
    m, dim = _with_stored_dim(spark, source_dir, as_of)
    trends = marts.agg_review_trends(m.stg_reviews, dim, as_of)
    return m.store("agg_review_trends", trends)
