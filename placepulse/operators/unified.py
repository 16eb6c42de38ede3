"""One record per real location, joined from places, reviews, listings and business profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.operators.marts import dim_locations
from placepulse.operators.matching import EVIDENCE
from placepulse.operators.metrics import int_listing_health, int_review_metrics
from placepulse.operators.staging import stg_listings, stg_places, stg_reviews

MEASURES = (
    "total_reviews", "avg_rating", "response_rate_pct", "total_listings", "healthy_listings", "error_listings",
    "contact_completeness_score", "overall_health_score",
)


def has_valid_rating() -> Column:
    return F.coalesce(F.col("rating").between(1, 5), F.lit(False))


def place_profiles(matches: DataFrame, profiles: DataFrame) -> DataFrame:
    """The profile that stands for each place: the best matched, then the nearest, then the smallest id."""
    strength = F.array_position(F.array(*map(F.lit, EVIDENCE)), F.col("evidence"))
    best = matches.groupBy("fsq_place_id").agg(F.min(F.struct(strength.alias("s"), "distance_m", "gbp_id"))["gbp_id"].alias("gbp_id"))
    return best.join(profiles, "gbp_id").select(
        F.col("fsq_place_id").alias("profiled"), "gbp_id", F.col("average_rating").alias("profile_rating"),
        F.col("total_reviews").alias("profile_reviews"), "is_verified",
    )


def unified_locations(
    current_places: DataFrame, master: DataFrame, reviews: DataFrame, listings: DataFrame, profiles: DataFrame
) -> DataFrame:
    """One row per place of ``master`` with its measures, health score and business profile.

    ``reviews`` and ``listings`` hold one row each, listings with the place they belong to; reviews without a valid
    rating don't count. ``profiles`` comes from :func:`place_profiles`. Every source is brought to one row per place
    before it is joined, so nothing is counted twice.
    """
    measured = dim_locations(
        stg_places(current_places), int_review_metrics(stg_reviews(reviews.where(has_valid_rating()))),
        int_listing_health(stg_listings(listings)),
    ).select("location_id", *MEASURES)
    named = master.select("fsq_place_id", "brand", "state", "place_status")
    return (
        measured.join(named, F.col("location_id") == F.col("fsq_place_id"))
        .join(profiles, F.col("location_id") == F.col("profiled"), "left")
        .select(
            "location_id", "brand", "state", "place_status", *MEASURES, "gbp_id", "profile_rating", "profile_reviews",
            "is_verified",
        )
    )
