"""Per-place review and listing measures.

Each model is one ``groupBy(entity_id).agg(...)``. Spark aggregates partially on every map task before the
shuffle, so a place holding a large share of all reviews reaches the reducer as one partial row per task,
not as all its reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.functions.exact import rounded_mean, rounded_percent
from placepulse.operators.sql_text import count_if_sql, mean_sql, ratio_sql
from placepulse.operators.staging import STG_LISTINGS_SQL, STG_REVIEWS_SQL


def count_where(pred: Column) -> Column:
    """Rows where ``pred`` is true; 0, never NULL, when there are none."""
    return F.count_if(F.coalesce(pred, F.lit(False))).cast("bigint")


def int_review_metrics(stg_reviews: DataFrame) -> DataFrame:
    """Fifteen review measures per ``entity_id``; NULL ids form one group, repeats all count."""
    rating = F.col("rating")
    return stg_reviews.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        rounded_mean(rating, 2).alias("avg_rating"),
        count_where(rating >= 4).alias("positive_reviews"),
        count_where(rating <= 2).alias("negative_reviews"),
        count_where(F.col("has_response")).alias("responded_reviews"),
        rounded_percent(count_where(F.col("has_response")), F.count(F.lit(1)), 1).alias("response_rate_pct"),
        rounded_mean(F.col("response_time_days"), 1).alias("avg_response_time_days"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
        count_where(F.col("flagged")).alias("flagged_reviews"),
        count_where(F.col("platform") == "Google").alias("google_reviews"),
        count_where(F.col("platform") == "Yelp").alias("yelp_reviews"),
        count_where(F.col("platform") == "Facebook").alias("facebook_reviews"),
        count_where(F.col("sentiment") == "POSITIVE").alias("positive_sentiment"),
        count_where(F.col("sentiment") == "NEGATIVE").alias("negative_sentiment"),
    )


def int_listing_health(stg_listings: DataFrame) -> DataFrame:
    """Twelve listing-health measures per ``entity_id``; every delivered row counts in the total."""
    health = F.col("listing_health")
    publisher = F.col("publisher")
    return stg_listings.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("total_listings"),
        count_where(health == "healthy").alias("healthy_listings"),
        count_where(health == "stale").alias("stale_listings"),
        count_where(health == "error").alias("error_listings"),
        count_where(health == "suppressed").alias("suppressed_listings"),
        count_where(publisher == "Google").alias("google_listings"),
        count_where(publisher == "Yelp").alias("yelp_listings"),
        count_where(publisher == "Facebook").alias("facebook_listings"),
        count_where(publisher == "Apple Maps").alias("apple_listings"),
        rounded_mean(F.col("photo_count"), 1).alias("avg_photos"),
        F.min("hours_since_sync").alias("min_hours_since_sync"),
        F.max("hours_since_sync").alias("max_hours_since_sync"),
    )


INT_REVIEW_METRICS_SQL = f"""
with stg_reviews as ({STG_REVIEWS_SQL})
select entity_id,
    cast(count(*) as bigint) as total_reviews,
    {mean_sql('rating', 2)} as avg_rating,
    {count_if_sql('rating >= 4')} as positive_reviews,
    {count_if_sql('rating <= 2')} as negative_reviews,
    {count_if_sql('has_response')} as responded_reviews,
    {ratio_sql("100 * count(*) filter (where has_response)", "count(*)", 1)} as response_rate_pct,
    {mean_sql('response_time_days', 1)} as avg_response_time_days,
    min(review_date) as first_review_date,
    max(review_date) as last_review_date,
    {count_if_sql('flagged')} as flagged_reviews,
    {count_if_sql("platform = 'Google'")} as google_reviews,
    {count_if_sql("platform = 'Yelp'")} as yelp_reviews,
    {count_if_sql("platform = 'Facebook'")} as facebook_reviews,
    {count_if_sql("sentiment = 'POSITIVE'")} as positive_sentiment,
    {count_if_sql("sentiment = 'NEGATIVE'")} as negative_sentiment
from stg_reviews
group by entity_id
"""

INT_LISTING_HEALTH_SQL = f"""
with stg_listings as ({STG_LISTINGS_SQL})
select entity_id,
    cast(count(*) as bigint) as total_listings,
    {count_if_sql("listing_health = 'healthy'")} as healthy_listings,
    {count_if_sql("listing_health = 'stale'")} as stale_listings,
    {count_if_sql("listing_health = 'error'")} as error_listings,
    {count_if_sql("listing_health = 'suppressed'")} as suppressed_listings,
    {count_if_sql("publisher = 'Google'")} as google_listings,
    {count_if_sql("publisher = 'Yelp'")} as yelp_listings,
    {count_if_sql("publisher = 'Facebook'")} as facebook_listings,
    {count_if_sql("publisher = 'Apple Maps'")} as apple_listings,
    {mean_sql('photo_count', 1)} as avg_photos,
    min(hours_since_sync) as min_hours_since_sync,
    max(hours_since_sync) as max_hours_since_sync
from stg_listings
group by entity_id
"""
