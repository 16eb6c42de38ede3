"""Staging models: row-wise cleaning of the four raw tables.

Each function is a projection with derived columns and no shuffle: Catalyst inlines it into whatever reads it,
so columns a later step never uses are pruned down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.functions.clock import DEFAULT_AS_OF, as_of_date, as_of_ts
from placepulse.functions.dates import days_between, hours_between, parse_place_date
from placepulse.functions.scores import listing_health
from placepulse.operators.sql_text import AS_OF_SQL


def _c(name: str) -> Column:
    return F.col(name)


def stg_places(places: DataFrame) -> DataFrame:
    """Rename place columns, parse the three text dates, count unresolved flags and mark active or closed.

    Every raw row is kept, repeated and NULL ids included. ``place_status`` follows the raw ``date_closed``
    text, so an unparseable closing date still marks the place closed while ``closed_at`` is NULL.
    """
    return places.select(
        _c("fsq_place_id"),
        _c("name").alias("place_name"),
        _c("latitude"),
        _c("longitude"),
        _c("address"),
        _c("locality").alias("city"),
        _c("region").alias("state"),
        _c("postcode").alias("zip_code"),
        _c("admin_region"),
        _c("country"),
        parse_place_date(_c("date_created")).alias("created_at"),
        parse_place_date(_c("date_refreshed")).alias("refreshed_at"),
        parse_place_date(_c("date_closed")).alias("closed_at"),
        _c("tel").alias("phone_number"),
        _c("website"),
        _c("email"),
        _c("facebook_id"),
        _c("instagram").alias("instagram_handle"),
        _c("twitter").alias("twitter_handle"),
        _c("fsq_category_ids"),
        _c("fsq_category_labels"),
        _c("placemaker_url"),
        _c("unresolved_flags"),
        F.array_size("unresolved_flags").cast("bigint").alias("flag_count"),
        _c("bbox"),
        _c("geom"),
        F.when(_c("date_closed").isNotNull(), "closed").otherwise("active").alias("place_status"),
    )


def stg_listings(listings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Count photos, compute hours since the last sync at ``as_of`` and classify each listing's health."""
    now = as_of_ts(as_of)
    return listings.select(
        _c("listing_id"),
        _c("entity_id"),
        _c("name").alias("listing_name"),
        _c("address"),
        _c("city"),
        _c("state"),
        _c("zip"),
        _c("country"),
        _c("phone"),
        _c("website"),
        _c("hours").alias("hours_json"),
        _c("photos"),
        F.array_size("photos").cast("bigint").alias("photo_count"),
        _c("publisher"),
        _c("publisher_url"),
        _c("listing_status"),
        _c("sync_status"),
        _c("last_synced_at").cast("timestamp_ntz").alias("last_synced_at"),
        _c("created_at").cast("timestamp_ntz").alias("created_at"),
        _c("updated_at").cast("timestamp_ntz").alias("updated_at"),
        hours_between(_c("last_synced_at").cast("timestamp_ntz"), now).alias("hours_since_sync"),
        listing_health(_c("listing_status"), _c("sync_status")).alias("listing_health"),
    )


def stg_reviews(reviews: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Drop reviews without an id; add the response flag, response lag and review age at ``as_of``.

    ``has_response`` follows the response text (an empty string counts) while ``response_time_days`` follows
    the response date, so the two can disagree. Invalid ratings are kept.
    """
    return reviews.where(_c("review_id").isNotNull()).select(
        _c("review_id"),
        _c("entity_id"),
        _c("platform"),
        _c("rating"),
        _c("review_text"),
        _c("author_name"),
        _c("review_date"),
        _c("response_text"),
        _c("response_date"),
        _c("sentiment"),
        _c("flagged"),
        _c("response_text").isNotNull().alias("has_response"),
        days_between(_c("review_date"), _c("response_date")).alias("response_time_days"),
        days_between(_c("review_date"), as_of_date(as_of)).alias("days_since_review"),
    )


def stg_profiles(profiles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rename the profile name column and add days since the last update at ``as_of``."""
    return profiles.select(
        _c("gbp_id"),
        _c("name").alias("gbp_name"),
        _c("address"),
        _c("city"),
        _c("state"),
        _c("zip"),
        _c("latitude"),
        _c("longitude"),
        _c("phone"),
        _c("website"),
        _c("primary_category"),
        _c("additional_categories"),
        _c("average_rating"),
        _c("total_reviews"),
        _c("is_verified"),
        _c("last_updated").cast("timestamp_ntz").alias("last_updated"),
        days_between(_c("last_updated"), as_of_date(as_of)).alias("days_since_update"),
    )


def place_date_sql(col: str) -> str:
    return f"""case
        when regexp_matches({col}, '^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})([ T]\\d(?s:.*))?$')
            then cast(try_strptime(regexp_extract({col}, '^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})', 1), '%Y-%m-%d') as date)
        when regexp_matches({col}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$')
            then cast(try_strptime({col}, '%m/%d/%Y') as date)
        when regexp_matches({col}, '^\\d{{1,2}}-[A-Za-z]{{3}}-\\d{{4}}$')
            then cast(try_strptime({col}, '%d-%b-%Y') as date)
    end"""


STG_PLACES_SQL = f"""
select fsq_place_id, name as place_name, latitude, longitude, address, locality as city, region as state,
    postcode as zip_code, admin_region, country,
    {place_date_sql('date_created')} as created_at,
    {place_date_sql('date_refreshed')} as refreshed_at,
    {place_date_sql('date_closed')} as closed_at,
    tel as phone_number, website, email, facebook_id, instagram as instagram_handle, twitter as twitter_handle,
    fsq_category_ids, fsq_category_labels, placemaker_url, unresolved_flags,
    cast(len(unresolved_flags) as bigint) as flag_count, bbox, geom,
    case when date_closed is not null then 'closed' else 'active' end as place_status
from places
"""

STG_LISTINGS_SQL = f"""
select listing_id, entity_id, name as listing_name, address, city, state, zip, country, phone, website,
    hours as hours_json, photos, cast(len(photos) as bigint) as photo_count, publisher, publisher_url,
    listing_status, sync_status, last_synced_at, created_at, updated_at,
    cast(date_diff('day', cast(last_synced_at as date), cast({AS_OF_SQL} as date)) * 24
        + hour({AS_OF_SQL}) - hour(last_synced_at) as bigint) as hours_since_sync,
    case
        when listing_status = 'LIVE' and sync_status = 'SYNCED' then 'healthy'
        when listing_status = 'LIVE' and sync_status = 'OUT_OF_SYNC' then 'stale'
        when listing_status = 'LIVE' and sync_status = 'ERROR' then 'error'
        when listing_status = 'SUPPRESSED' then 'suppressed'
        when listing_status = 'OPTED_OUT' then 'opted_out'
        else 'pending'
    end as listing_health
from listings
"""

STG_REVIEWS_SQL = f"""
select review_id, entity_id, platform, rating, review_text, author_name, review_date, response_text,
    response_date, sentiment, flagged,
    response_text is not null as has_response,
    cast(date_diff('day', review_date, response_date) as bigint) as response_time_days,
    cast(date_diff('day', review_date, cast({AS_OF_SQL} as date)) as bigint) as days_since_review
from reviews
where review_id is not null
"""

STG_PROFILES_SQL = f"""
select gbp_id, name as gbp_name, address, city, state, zip, latitude, longitude, phone, website,
    primary_category, additional_categories, average_rating, total_reviews, is_verified, last_updated,
    cast(date_diff('day', cast(last_updated as date), cast({AS_OF_SQL} as date)) as bigint) as days_since_update
from business_profiles
"""
