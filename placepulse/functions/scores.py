"""Location scores and listing classifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placepulse.functions.exact import rounded_ratio, to_units

# The five contact columns counted by contact completeness; facebook_id is deliberately not one of them.
CONTACT_COLUMNS = ("phone_number", "website", "email", "instagram_handle", "twitter_handle")

# Health score weights, in points out of 100.
LISTING_WEIGHT = 40
RATING_WEIGHT = 30
RESPONSE_WEIGHT = 15
CONTACT_WEIGHT = 15


def listing_health(listing_status: Column, sync_status: Column) -> Column:
    """Classify a listing from its status pair; text compares exactly and NULLs fall through to pending."""
    live = listing_status == "LIVE"
    return (
        F.when(live & (sync_status == "SYNCED"), "healthy")
        .when(live & (sync_status == "OUT_OF_SYNC"), "stale")
        .when(live & (sync_status == "ERROR"), "error")
        .when(listing_status == "SUPPRESSED", "suppressed")
        .when(listing_status == "OPTED_OUT", "opted_out")
        .otherwise("pending")
    )


def contact_completeness(*cols: Column) -> Column:
    """How many of the given contact columns are present; an empty string counts as present."""
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + c.isNotNull().cast("bigint")
    return total


def health_score(
    healthy_listings: Column,
    total_listings: Column,
    avg_rating: Column,
    response_rate_pct: Column,
    contact_score: Column,
) -> Column:
    """The 0-100 location health score, rounded half away from zero to one decimal.

    score = 40 h/t + min(30 r/5, 30) + min(15 p/100, 15) + min(15 c/5, 15), where h/t is the share of healthy
    listings (0 without listings), r the average rating rounded to 2 places, p the response rate rounded to 1
    place (0 when NULL) and c the contact score. In thousandths of a point over t the sum is the integer
    40000h + t(min(60R, 30000) + min(15P, 15000) + min(3000c, 15000)) with R = 100r and P = 10p, which is
    rounded exactly. There is no lower bound: negative ratings give negative scores.
    """
    t = F.when(total_listings > 0, total_listings).otherwise(F.lit(1)).cast("bigint")
    h = F.when(total_listings > 0, healthy_listings).otherwise(F.lit(0)).cast("bigint")
    r_units = F.coalesce(to_units(avg_rating, 2), F.lit(0).cast("bigint"))
    p_units = F.coalesce(to_units(response_rate_pct, 1), F.lit(0).cast("bigint"))
    per_listing = (
        F.least(r_units * 60, F.lit(RATING_WEIGHT * 1000))
        + F.least(p_units * 15, F.lit(RESPONSE_WEIGHT * 1000))
        + F.least(contact_score.cast("bigint") * 3000, F.lit(CONTACT_WEIGHT * 1000))
    )
    numerator = h * (LISTING_WEIGHT * 1000) + t * per_listing
    return rounded_ratio(numerator, t * 1000, 1)
