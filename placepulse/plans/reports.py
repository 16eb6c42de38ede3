"""Report jobs over a folder of raw tables: each returns one report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placepulse.functions.clock import DEFAULT_AS_OF
from placepulse.operators import marts, reports
from placepulse.plans.models import LocationModels
from placepulse.sources.raw import RAW_TABLES, preview, read_table, row_counts


def _m(spark, source_dir, as_of=DEFAULT_AS_OF) -> LocationModels:
    return LocationModels(spark, source_dir, as_of)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four raw tables."""
    return row_counts({name: read_table(spark, source_dir, name) for name in RAW_TABLES})


def preview_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """A handful of raw place rows."""
    return preview(read_table(spark, source_dir, "places"), n)


def reviews_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review count and average rating per platform on the raw reviews."""
    return reports.reviews_by_platform(_m(spark, source_dir).raw("reviews"))


def listing_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per listing status and sync status pair on the raw listings."""
    return reports.listing_status_counts(_m(spark, source_dir).raw("listings"))


def sync_errors(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Up to twenty listings whose last sync failed."""
    m = _m(spark, source_dir, as_of)
    return reports.sync_errors(m.fct_listing_health_plan(m.dim_locations_plan()))


def place_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per place category label, with position and id."""
    return reports.place_categories(_m(spark, source_dir).raw("places"))


def category_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each place's category labels as one display string."""
    return reports.category_labels(_m(spark, source_dir).raw("places"))


def listing_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per day entry of each listing's opening hours."""
    return reports.listing_hours(_m(spark, source_dir).stg_listings)


def listing_hours_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening hours per listing and weekday with parsed opening and closing times."""
    return reports.listing_hours_normalized(_m(spark, source_dir).stg_listings)


def listing_age(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged listings with days since creation."""
    return reports.listing_age(_m(spark, source_dir, as_of).stg_listings, as_of)


def invalid_listing_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings whose opening-hours text is missing or not a usable JSON object."""
    return reports.invalid_listing_hours(_m(spark, source_dir).raw("listings"))


def place_date_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place date texts that are present but unreadable."""
    return reports.place_date_parse_failures(_m(spark, source_dir).raw("places"))


def brand_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands written in several ways that differ only in case or white space."""
    return reports.brand_name_variants(_m(spark, source_dir).raw("places"))


def publisher_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Major publishers on which each active place has no listing."""
    m = _m(spark, source_dir)
    return reports.publisher_coverage_gaps(m.stg_places, m.raw("listings"))


def closed_places_live_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings still live although their place is closed."""
    m = _m(spark, source_dir)
    return reports.closed_places_live_listings(m.stg_places, m.raw("listings"))


def unanswered_negative_reviews(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Negative reviews without an owner response."""
    m = _m(spark, source_dir, as_of)
    return reports.unanswered_negative_reviews(m.fct_reviews_plan(m.dim_locations_plan()))


def brand_state_matrix(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Location count and health per brand and state."""
    return reports.brand_state_matrix(_m(spark, source_dir, as_of).dim_locations_plan())


def platform_rating_by_brand(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Review volume and rating per brand and platform."""
    m = _m(spark, source_dir, as_of)
    return reports.platform_rating_by_brand(m.stg_reviews, m.dim_locations_plan())


def publisher_health_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listing health and alert counts per publisher."""
    m = _m(spark, source_dir, as_of)
    return reports.publisher_health_summary(m.stg_listings, m.dim_locations_plan())


def monthly_review_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, rating and response rate per month and platform."""
    return reports.monthly_review_volume(_m(spark, source_dir).stg_reviews)


def health_score_distribution(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Health scores in ten-point buckets."""
    return reports.health_score_distribution(_m(spark, source_dir, as_of).dim_locations_plan())


def state_health_top10(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ten healthiest locations in each state."""
    return reports.state_health_top10(_m(spark, source_dir, as_of).dim_locations_plan())


def category_vertical_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places per business vertical through the category lookup."""
    m = _m(spark, source_dir)
    return reports.category_vertical_summary(m.raw("places"), m.lookup("category_mappings"))


def publisher_type_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing health per publisher type through the publisher lookup."""
    m = _m(spark, source_dir)
    return reports.publisher_type_health(m.stg_listings, m.lookup("publisher_list"))


def profile_summary_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business-profile coverage, verification and ratings per state."""
    return reports.profile_summary_by_state(_m(spark, source_dir).stg_profiles)


def rating_drop_alerts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Brand weeks whose average rating fell by a star or more."""
    m = _m(spark, source_dir, as_of)
    trends = marts.agg_review_trends(m.stg_reviews, m.dim_locations_plan(), as_of)
    return reports.rating_drop_alerts(trends)


def response_time_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how fast owners respond, per platform."""
    return reports.response_time_by_platform(_m(spark, source_dir).stg_reviews)


def stale_listing_worklist(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live listings not synced for more than a week."""
    m = _m(spark, source_dir, as_of)
    return reports.stale_listing_worklist(m.fct_listing_health_plan(m.dim_locations_plan()))


def flagged_reviews_by_brand(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of reviews flagged per brand."""
    m = _m(spark, source_dir, as_of)
    return reports.flagged_reviews_by_brand(m.stg_reviews, m.dim_locations_plan())


def brand_review_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly reviews per location of each brand."""
    m = _m(spark, source_dir)
    return reports.brand_review_velocity(m.stg_reviews, m.dim_locations_plan())


def reviews_after_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews dated after their place closed."""
    m = _m(spark, source_dir)
    return reports.reviews_after_closure(m.stg_reviews, m.stg_places)


def most_reviewed_places(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The twenty places with the most reviews."""
    return reports.most_reviewed_places(_m(spark, source_dir, as_of).dim_locations_plan())
