"""Reports and work lists over the raw tables, staging views and marts.

All are plain projections, filters, aggregations and top-k selections. Aggregations combine partially before
the shuffle; per-group top-k lets Spark keep only the leading rows of every task before the shuffle, so a
state or brand holding a large share of all places never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placepulse.functions.clock import DEFAULT_AS_OF, as_of_date
from placepulse.functions.dates import days_between, month_start, parse_place_date, week_start
from placepulse.functions.exact import rounded_mean, rounded_percent, rounded_ratio, unit_sum
from placepulse.functions.text import fold_name, hours_entries, json_shape
from placepulse.operators.joins import salted_left_join
from placepulse.operators.marts import (
    AGG_REVIEW_TRENDS_SQL,
    DIM_LOCATIONS_SQL,
    FCT_LISTING_HEALTH_SQL,
    FCT_REVIEWS_SQL,
    STALE_HOURS,
    attach_brand,
    joined_labels,
)
from placepulse.operators.metrics import count_where
from placepulse.operators.sql_text import AS_OF_SQL, count_if_sql, mean_sql, ratio_sql
from placepulse.operators.staging import (
    STG_LISTINGS_SQL,
    STG_PLACES_SQL,
    STG_PROFILES_SQL,
    STG_REVIEWS_SQL,
    place_date_sql,
)


def reviews_by_platform(reviews: DataFrame) -> DataFrame:
    """Review count and exact average rating per platform text, on the raw reviews."""
    return reviews.groupBy("platform").agg(
        F.count(F.lit(1)).alias("review_count"), rounded_mean(F.col("rating"), 2).alias("avg_rating")
    )


def listing_status_counts(listings: DataFrame) -> DataFrame:
    """Rows per (listing_status, sync_status) pair on the raw listings, largest first."""
    return (
        listings.groupBy("listing_status", "sync_status")
        .agg(F.count(F.lit(1)).alias("listing_count"))
        .orderBy(F.desc("listing_count"), F.asc_nulls_last("listing_status"), F.asc_nulls_last("sync_status"))
    )


def sync_errors(fct_listing_health: DataFrame, n: int = 20) -> DataFrame:
    """A short list of listings whose last sync failed, with their place and sync age."""
    return (
        fct_listing_health.where(F.col("has_sync_error"))
        .orderBy(F.asc_nulls_last("listing_id"), F.desc("hours_since_sync"))
        .limit(n)
        .select("place_name", "city", "state", "listing_health", "hours_since_sync")
    )


def place_categories(places: DataFrame) -> DataFrame:
    """One row per category label of each place, with its 0-based position and the id at that position."""
    exploded = places.select(
        "fsq_place_id", "fsq_category_ids", F.posexplode("fsq_category_labels").alias("position", "category_label")
    )
    return exploded.select(
        "fsq_place_id",
        F.col("position").cast("bigint").alias("position"),
        "category_label",
        F.try_element_at("fsq_category_ids", (F.col("position") + 1).cast("int")).alias("category_id"),
    )


def category_labels(places: DataFrame) -> DataFrame:
    """Each place's category labels joined into one display string, in list order."""
    return places.select("fsq_place_id", joined_labels(F.col("fsq_category_labels")).alias("categories"))


def listing_hours(stg_listings: DataFrame) -> DataFrame:
    """One row per day entry of each listing's opening-hours JSON object; other texts give no rows."""
    return stg_listings.select(
        "listing_id", F.explode(hours_entries(F.col("hours_json"))).alias("day", "hours")
    )


# Day names accepted in opening-hours objects, short and long, mapped to ISO weekday numbers (Monday = 1).
WEEKDAYS = {
    "mon": 1, "monday": 1, "tue": 2, "tues": 2, "tuesday": 2, "wed": 3, "wednesday": 3, "thu": 4, "thur": 4,
    "thurs": 4, "thursday": 4, "fri": 5, "friday": 5, "sat": 6, "saturday": 6, "sun": 7, "sunday": 7,
}
WEEKDAY_NAMES = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
OPEN_CLOSE = r"^\s*(\d{1,2}):(\d{2})\s*-\s*(\d{1,2}):(\d{2})\s*$"


def listing_hours_normalized(stg_listings: DataFrame) -> DataFrame:
    """Opening hours per listing and weekday: one weekday for short and long day names, parsed times.

    ``is_closed`` marks entries written as 'closed'; ``opens_at`` and ``closes_at`` are ``HH:MM`` for entries
    written as a time range with valid hours and minutes; other texts keep only ``raw_hours``. Day names that
    are not weekdays give a NULL weekday.
    """
    entries = listing_hours(stg_listings)
    day_map = F.create_map(*[x for k, v in WEEKDAYS.items() for x in (F.lit(k), F.lit(v))])
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    weekday = day_map[F.lower(F.trim(F.col("day")))]

    def hhmm(h: int, m: int) -> Column:
        hh = F.regexp_extract("hours", OPEN_CLOSE, h).cast("int")
        mm = F.regexp_extract("hours", OPEN_CLOSE, m).cast("int")
        ok = F.col("hours").rlike(OPEN_CLOSE) & (hh <= 24) & (mm <= 59)
        return F.when(ok, F.format_string("%02d:%02d", hh, mm))

    return entries.select(
        "listing_id",
        weekday.alias("weekday"),
        F.when(weekday.isNotNull(), F.element_at(names, weekday)).alias("weekday_name"),
        F.coalesce(F.lower(F.trim(F.col("hours"))) == "closed", F.lit(False)).alias("is_closed"),
        hhmm(1, 2).alias("opens_at"),
        hhmm(3, 4).alias("closes_at"),
        F.col("hours").alias("raw_hours"),
    )


def listing_age(stg_listings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged listings with the calendar days since each was created."""
    return stg_listings.withColumn("days_since_creation", days_between(F.col("created_at"), as_of_date(as_of)))


def invalid_listing_hours(listings: DataFrame) -> DataFrame:
    """Listings whose hours text is missing, malformed, not a JSON object, or an empty object."""
    shape = json_shape(F.col("hours"))
    reason = (
        F.when(F.col("hours").isNull(), "missing")
        .when(shape == "malformed", "malformed")
        .when(shape == "other", "not_object")
        .when(shape == "empty_object", "empty")
    )
    return listings.select("listing_id", "entity_id", "hours", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


PLACE_DATE_COLUMNS = ("date_created", "date_refreshed", "date_closed")


def place_date_parse_failures(places: DataFrame) -> DataFrame:
    """Place date texts that are present but cannot be read as dates, one row per row and column."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in PLACE_DATE_COLUMNS
    ])
    cells = places.select("fsq_place_id", F.inline(pairs))
    return cells.where(F.col("raw_value").isNotNull() & parse_place_date(F.col("raw_value")).isNull())


def brand_name_variants(places: DataFrame) -> DataFrame:
    """Folded brand names written in at least two ways that differ only in case or white space."""
    return (
        places.where(F.col("name").isNotNull())
        .groupBy(fold_name(F.col("name")).alias("brand_key"))
        .agg(F.count_distinct("name").alias("variants"), F.count(F.lit(1)).alias("place_rows"))
        .where(F.col("variants") >= 2)
    )


# The publishers on which every active place is expected to be listed.
MAJOR_PUBLISHERS = ("Google", "Yelp", "Facebook", "Apple Maps")


def publisher_coverage_gaps(stg_places: DataFrame, listings: DataFrame) -> DataFrame:
    """Per active place, the major publishers on which it has no listing of any status or version."""
    active = (
        stg_places.where((F.col("place_status") == "active") & F.col("fsq_place_id").isNotNull())
        .select(F.col("fsq_place_id").alias("location_id"))
        .distinct()
    )
    wanted = active.select(
        "location_id", F.explode(F.array(*[F.lit(p) for p in MAJOR_PUBLISHERS])).alias("missing_publisher")
    )
    covered = (
        listings.where(F.col("publisher").isin(list(MAJOR_PUBLISHERS)) & F.col("entity_id").isNotNull())
        .select(F.col("entity_id").alias("location_id"), F.col("publisher").alias("missing_publisher"))
        .distinct()
    )
    return wanted.join(covered, ["location_id", "missing_publisher"], "left_anti")


def closed_places_live_listings(stg_places: DataFrame, listings: DataFrame) -> DataFrame:
    """Listings still live on a publisher although their place is marked closed."""
    closed = stg_places.where((F.col("place_status") == "closed") & F.col("fsq_place_id").isNotNull()).select(
        F.col("fsq_place_id").alias("location_id")
    )
    live = (
        listings.where((F.col("listing_status") == "LIVE") & F.col("listing_id").isNotNull())
        .select(F.col("entity_id").alias("location_id"), "listing_id")
        .distinct()
    )
    return live.join(closed, "location_id", "left_semi")


def unanswered_negative_reviews(fct_reviews: DataFrame) -> DataFrame:
    """Reviews rated 1 or 2 without an owner response, with place context and age."""
    return fct_reviews.where(F.col("rating").isin(1, 2) & ~F.col("has_response")).select(
        "review_id", "location_id", "place_name", "platform", "rating", "review_date", "days_since_review"
    )


def brand_state_matrix(dim: DataFrame) -> DataFrame:
    """Location count, active count and average health per brand and state."""
    return dim.groupBy(F.col("place_name").alias("brand"), "state").agg(
        F.count(F.lit(1)).alias("location_count"),
        count_where(F.col("place_status") == "active").alias("active_locations"),
        rounded_mean(F.col("overall_health_score"), 1, scale=1).alias("avg_health_score"),
    )


def platform_rating_by_brand(stg_reviews: DataFrame, dim: DataFrame) -> DataFrame:
    """Review count and exact average rating per brand and platform, as over the review fact table.

    Reviews are summed per place and platform before they meet the dimension.
    """
    per_place = stg_reviews.groupBy("entity_id", "platform").agg(
        F.count(F.lit(1)).alias("n"), unit_sum(F.col("rating")).alias("s"), F.count("rating").alias("c")
    )
    return attach_brand(per_place, dim).groupBy("brand", "platform").agg(
        F.sum("n").alias("review_count"), rounded_ratio(F.sum("s"), F.sum("c"), 2).alias("avg_rating")
    )


def publisher_health_summary(stg_listings: DataFrame, dim: DataFrame) -> DataFrame:
    """Listing health and alert counts per publisher, as over the listing fact table.

    The fact table repeats a listing once per dimension row of its place id (once if none matches), and this
    summary uses no place column, so listings are counted per place and publisher first and each count is
    weighted by how many dimension rows hold that place id: only per-place rows meet the dimension.
    """
    false = F.lit(False)
    per_place = stg_listings.groupBy("entity_id", "publisher").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("listing_health") == "healthy").alias("healthy"),
        count_where(F.coalesce(F.col("hours_since_sync") > STALE_HOURS, false)).alias("stale"),
        count_where(F.coalesce(F.col("sync_status") == "ERROR", false)).alias("errors"),
        count_where(F.coalesce(F.col("photo_count") == 0, false)).alias("no_photos"),
    )
    rows_per_id = dim.where(F.col("location_id").isNotNull()).groupBy(F.col("location_id").alias("_loc_id")).agg(
        F.count(F.lit(1)).alias("_k")
    )
    weighted = per_place.join(rows_per_id, F.col("entity_id") == F.col("_loc_id"), "left").withColumn(
        "_k", F.coalesce(F.col("_k"), F.lit(1))
    )
    return weighted.groupBy("publisher").agg(
        F.sum(F.col("n") * F.col("_k")).alias("listing_count"),
        F.sum(F.col("healthy") * F.col("_k")).alias("healthy_listings"),
        F.sum(F.col("stale") * F.col("_k")).alias("stale_listings"),
        F.sum(F.col("errors") * F.col("_k")).alias("sync_error_listings"),
        F.sum(F.col("no_photos") * F.col("_k")).alias("missing_photo_listings"),
    )


def monthly_review_volume(stg_reviews: DataFrame) -> DataFrame:
    """Reviews, exact average rating and response rate per calendar month and platform."""
    return stg_reviews.groupBy(month_start(F.col("review_date")).alias("month"), "platform").agg(
        F.count(F.lit(1)).alias("review_count"),
        rounded_mean(F.col("rating"), 2).alias("avg_rating"),
        rounded_percent(count_where(F.col("has_response")), F.count(F.lit(1)), 1).alias("response_rate_pct"),
    )


def health_score_distribution(dim: DataFrame) -> DataFrame:
    """Histogram of health scores in ten-point buckets; 100 has its own bucket, negatives fall below 0."""
    units = F.col("overall_health_score").cast("decimal(20,1)")
    bucket = (F.floor(units / 10) * 10).cast("bigint")
    return dim.where(F.col("overall_health_score").isNotNull()).groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("location_count"),
        count_where(F.col("place_status") == "active").alias("active_locations"),
    )


def state_health_top10(dim: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` healthiest locations of each state; ties by location id, NULL ids last.

    ``row_number() <= n`` lets Spark keep the first ``n`` rows of each state on every task before the shuffle.
    """
    w = Window.partitionBy("state").orderBy(F.desc("overall_health_score"), F.asc_nulls_last("location_id"))
    return (
        dim.select("state", "location_id", "place_name", "overall_health_score", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= n)
        .select("state", F.col("rank").cast("int"), "location_id", "place_name", "overall_health_score")
    )


def category_vertical_summary(places: DataFrame, category_mappings: DataFrame) -> DataFrame:
    """Distinct places per business vertical, mapping category ids through the lookup ('unmapped' if none).

    The lookup is small and fixed; it is joined by broadcast only after its row count is checked.
    """
    elements = (
        places.where(F.col("fsq_place_id").isNotNull())
        .select("fsq_place_id", F.explode("fsq_category_ids").alias("category_id"))
        .where(F.col("category_id").isNotNull())
        .distinct()
    )
    lookup = category_mappings.select(
        F.col("category_id").cast("string").alias("_lookup_id"), "vertical"
    ).distinct()
    mapped = elements.join(lookup, F.col("category_id") == F.col("_lookup_id"), "left")
    return (
        mapped.select("fsq_place_id", F.coalesce("vertical", F.lit("unmapped")).alias("vertical"))
        .distinct()
        .groupBy("vertical")
        .agg(F.count(F.lit(1)).alias("place_count"))
    )


def publisher_type_health(stg_listings: DataFrame, publisher_list: DataFrame) -> DataFrame:
    """Listing health per publisher type, mapping listing publishers through the publisher lookup."""
    lookup = publisher_list.select(F.col("publisher_name").alias("_pub"), "publisher_type").distinct()
    joined = stg_listings.join(lookup, F.col("publisher") == F.col("_pub"), "left")
    return joined.groupBy("publisher_type").agg(
        F.count(F.lit(1)).alias("listing_count"),
        count_where(F.col("listing_health") == "healthy").alias("healthy_listings"),
        count_where(F.col("listing_health") == "error").alias("error_listings"),
    )


def profile_summary_by_state(stg_profiles: DataFrame) -> DataFrame:
    """Business-profile coverage, verification and ratings per state."""
    return stg_profiles.groupBy("state").agg(
        F.count(F.lit(1)).alias("profile_count"),
        count_where(F.col("is_verified")).alias("verified_profiles"),
        rounded_mean(F.col("average_rating"), 2, scale=9).alias("avg_rating"),
        F.coalesce(F.sum("total_reviews"), F.lit(0)).cast("bigint").alias("total_reviews"),
    )


def rating_drop_alerts(trends: DataFrame, drop: float = -1.0) -> DataFrame:
    """Brand weeks whose average rating fell by at least one star against the week before."""
    return trends.where(F.col("wow_rating_change") <= drop).select(
        "brand", "week_start_date", "review_count", "avg_rating", "wow_rating_change"
    )


def response_time_by_platform(stg_reviews: DataFrame) -> DataFrame:
    """How often and how fast owners respond, per platform; negative lags count as they are."""
    return stg_reviews.groupBy("platform").agg(
        F.count(F.lit(1)).alias("review_count"),
        count_where(F.col("has_response")).alias("responded_reviews"),
        rounded_mean(F.col("response_time_days"), 1).alias("avg_response_time_days"),
        F.max("response_time_days").alias("max_response_time_days"),
    )


def stale_listing_worklist(fct_listing_health: DataFrame) -> DataFrame:
    """Live listings not synced for more than a week, in no particular order."""
    return fct_listing_health.where((F.col("listing_status") == "LIVE") & F.col("is_stale")).select(
        "listing_id", "location_id", "place_name", "publisher", "hours_since_sync"
    )


def flagged_reviews_by_brand(stg_reviews: DataFrame, dim: DataFrame) -> DataFrame:
    """Share of reviews flagged per brand, as over the review fact table; reviews are summed per place first."""
    per_place = stg_reviews.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("flagged")).alias("f")
    )
    by_brand = attach_brand(per_place, dim).where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.sum("n").alias("review_count"), F.sum("f").alias("flagged_reviews")
    )
    return by_brand.select(
        "brand", "review_count", "flagged_reviews",
        rounded_percent(F.col("flagged_reviews"), F.col("review_count"), 1).alias("flagged_pct"),
    )


def brand_review_velocity(stg_reviews: DataFrame, dim: DataFrame) -> DataFrame:
    """Weekly reviews per location of each brand, so that brands of different size can be compared.

    A brand's locations are all its rows of the dimension, closed places and places without reviews included. Reviews
    are summed per place and week before they meet their brand.
    """
    per_place = stg_reviews.groupBy("entity_id", week_start(F.col("review_date")).alias("week_start_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    weekly = attach_brand(per_place, dim).where(F.col("brand").isNotNull()).groupBy("week_start_date", "brand").agg(
        F.sum("n").alias("review_count")
    )
    locations = dim.groupBy(F.col("place_name").alias("brand")).agg(F.count(F.lit(1)).alias("location_count"))
    return weekly.join(locations, "brand").select(
        "week_start_date", "brand", "review_count", "location_count",
        (F.col("review_count") / F.col("location_count")).alias("reviews_per_location"),
    )


def reviews_after_closure(stg_reviews: DataFrame, stg_places: DataFrame) -> DataFrame:
    """Reviews dated after their place's recorded closing date."""
    closed = stg_places.where(F.col("closed_at").isNotNull() & F.col("fsq_place_id").isNotNull()).select(
        F.col("fsq_place_id").alias("_place_id"), "closed_at"
    )
    j = stg_reviews.join(closed, F.col("entity_id") == F.col("_place_id"), "inner").where(
        F.col("review_date") > F.col("closed_at")
    )
    return j.select(
        "review_id", F.col("entity_id").alias("location_id"), "closed_at", "review_date",
        days_between(F.col("closed_at"), F.col("review_date")).alias("days_after_closure"),
    )


def most_reviewed_places(dim: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` places with the most reviews; ties by location id, NULL ids last."""
    order = [F.desc("total_reviews"), F.asc_nulls_last("location_id")]
    top = dim.select("location_id", "place_name", "total_reviews", "avg_rating").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One current row per review id: the latest ``loaded_at``, then the greatest row; NULL ids dropped.

    A ``max`` over a struct whose first field is the load time is an ordinary aggregate, so it combines
    partially on every task and a re-delivered id never gathers all its copies in one place.
    """
    cols = reviews.columns
    latest = F.max(F.struct(F.col("loaded_at").alias("_k"), *[F.col(c) for c in cols])).alias("_row")
    return reviews.where(F.col("review_id").isNotNull()).groupBy("review_id").agg(latest).select(
        *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def quarantine_reasons(reviews: DataFrame, places: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Raw reviews with ``reasons``: every rule the row fails (empty for a clean row).

    ``hot`` names place ids whose reviews are split over several tasks.
    """
    ids = places.select(F.col("fsq_place_id").alias("_place_id")).where(F.col("_place_id").isNotNull()).distinct()
    flagged = salted_left_join(reviews, ids, "entity_id", "_place_id", hot, ["review_id", "author_name", "loaded_at"])
    rating = F.col("rating")
    reasons = F.array_compact(F.array(
        F.when(F.col("review_id").isNull(), F.lit("missing_id")),
        F.when(rating.isNull(), F.lit("missing_rating")),
        F.when((rating < 1) | (rating > 5), F.lit("rating_out_of_range")),
        F.when(F.col("_place_id").isNull(), F.lit("orphan")),
    ))
    return flagged.select(*[F.col(c) for c in reviews.columns], reasons.alias("reasons"))


def quarantined_rows(tagged: DataFrame) -> DataFrame:
    """One row per quarantined review and reason."""
    return tagged.select("review_id", "entity_id", "rating", "loaded_at", F.explode("reasons").alias("reason"))


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Reviews that fail no rule, with their raw columns unchanged."""
    return tagged.where(F.size("reasons") == 0).drop("reasons", "_place_id")


# DuckDB statements of the same reports, over views named like the raw tables.

REVIEWS_BY_PLATFORM_SQL = f"""
select platform, cast(count(*) as bigint) as review_count, {mean_sql('rating', 2)} as avg_rating
from reviews group by platform
"""

LISTING_STATUS_COUNTS_SQL = """
select listing_status, sync_status, cast(count(*) as bigint) as listing_count
from listings group by listing_status, sync_status
"""

PLACE_CATEGORIES_SQL = """
select fsq_place_id, cast(i - 1 as bigint) as position, fsq_category_labels[i] as category_label,
    fsq_category_ids[i] as category_id
from places, range(1, coalesce(len(fsq_category_labels), 0) + 1) t(i)
"""

CATEGORY_LABELS_SQL = """
select fsq_place_id, case when len(fsq_category_labels) > 0
    then coalesce(array_to_string(list_filter(fsq_category_labels, lambda x: x is not null), ', '), '') end
    as categories
from places
"""

LISTING_AGE_SQL = f"""
with stg_listings as ({STG_LISTINGS_SQL})
select *, cast(date_diff('day', cast(created_at as date), cast({AS_OF_SQL} as date)) as bigint)
    as days_since_creation
from stg_listings
"""

PLACE_DATE_PARSE_FAILURES_SQL = " union all ".join(
    f"""select fsq_place_id, '{c}' as column_name, {c} as raw_value from places
        where {c} is not null and ({place_date_sql(c)}) is null"""
    for c in PLACE_DATE_COLUMNS
)

BRAND_NAME_VARIANTS_SQL = """
select regexp_replace(trim(lower(name), chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || ' '),
        '\\s+', ' ', 'g') as brand_key,
    cast(count(distinct name) as bigint) as variants, cast(count(*) as bigint) as place_rows
from places where name is not null group by 1 having count(distinct name) >= 2
"""

PUBLISHER_COVERAGE_GAPS_SQL = f"""
with stg_places as ({STG_PLACES_SQL}),
active as (select distinct fsq_place_id as location_id from stg_places
           where place_status = 'active' and fsq_place_id is not null),
wanted as (select location_id, p as missing_publisher from active,
           (values ('Google'), ('Yelp'), ('Facebook'), ('Apple Maps')) v(p))
select location_id, missing_publisher from wanted w
where not exists (select 1 from listings l where l.entity_id = w.location_id and l.publisher = w.missing_publisher)
"""

CLOSED_PLACES_LIVE_LISTINGS_SQL = f"""
with stg_places as ({STG_PLACES_SQL})
select distinct l.entity_id as location_id, l.listing_id
from listings l
where l.listing_status = 'LIVE' and l.listing_id is not null
  and l.entity_id in (select fsq_place_id from stg_places where place_status = 'closed')
"""

UNANSWERED_NEGATIVE_REVIEWS_SQL = f"""
with f as ({FCT_REVIEWS_SQL})
select review_id, location_id, place_name, platform, rating, review_date, days_since_review
from f where rating in (1, 2) and not has_response
"""

BRAND_STATE_MATRIX_SQL = f"""
with dim as ({DIM_LOCATIONS_SQL})
select place_name as brand, state, cast(count(*) as bigint) as location_count,
    {count_if_sql("place_status = 'active'")} as active_locations,
    {mean_sql('overall_health_score', 1, 1)} as avg_health_score
from dim group by place_name, state
"""

PLATFORM_RATING_BY_BRAND_SQL = f"""
with f as ({FCT_REVIEWS_SQL})
select place_name as brand, platform, cast(count(*) as bigint) as review_count, {mean_sql('rating', 2)} as avg_rating
from f group by place_name, platform
"""

PUBLISHER_HEALTH_SUMMARY_SQL = f"""
with f as ({FCT_LISTING_HEALTH_SQL})
select publisher, cast(count(*) as bigint) as listing_count,
    {count_if_sql("listing_health = 'healthy'")} as healthy_listings,
    {count_if_sql('is_stale')} as stale_listings,
    {count_if_sql('has_sync_error')} as sync_error_listings,
    {count_if_sql('missing_photos')} as missing_photo_listings
from f group by publisher
"""

MONTHLY_REVIEW_VOLUME_SQL = f"""
with r as ({STG_REVIEWS_SQL})
select cast(date_trunc('month', review_date) as date) as month, platform, cast(count(*) as bigint) as review_count,
    {mean_sql('rating', 2)} as avg_rating,
    {ratio_sql("100 * count(*) filter (where has_response)", "count(*)", 1)} as response_rate_pct
from r group by 1, 2
"""

HEALTH_SCORE_DISTRIBUTION_SQL = f"""
with dim as ({DIM_LOCATIONS_SQL})
select cast(10 * floor(cast(overall_health_score as decimal(20,1)) / 10) as bigint) as bucket,
    cast(count(*) as bigint) as location_count, {count_if_sql("place_status = 'active'")} as active_locations
from dim where overall_health_score is not null group by 1
"""

STATE_HEALTH_TOP10_SQL = f"""
with dim as ({DIM_LOCATIONS_SQL}),
ranked as (select state, location_id, place_name, overall_health_score,
    row_number() over (partition by state order by overall_health_score desc, location_id asc nulls last) as rank
    from dim)
select state, cast(rank as int) as rank, location_id, place_name, overall_health_score from ranked where rank <= 10
"""

CATEGORY_VERTICAL_SUMMARY_SQL = """
with e as (select distinct fsq_place_id, unnest(fsq_category_ids) as category_id
           from places where fsq_place_id is not null),
m as (select distinct e.fsq_place_id, coalesce(c.vertical, 'unmapped') as vertical
      from e left join category_mappings c on e.category_id = cast(c.category_id as varchar)
      where e.category_id is not null)
select vertical, cast(count(*) as bigint) as place_count from m group by vertical
"""

PUBLISHER_TYPE_HEALTH_SQL = f"""
with s as ({STG_LISTINGS_SQL}),
p as (select distinct publisher_name, publisher_type from publisher_list)
select p.publisher_type, cast(count(*) as bigint) as listing_count,
    {count_if_sql("listing_health = 'healthy'")} as healthy_listings,
    {count_if_sql("listing_health = 'error'")} as error_listings
from s left join p on s.publisher = p.publisher_name
group by p.publisher_type
"""

PROFILE_SUMMARY_BY_STATE_SQL = f"""
with s as ({STG_PROFILES_SQL})
select state, cast(count(*) as bigint) as profile_count, {count_if_sql('is_verified')} as verified_profiles,
    {mean_sql('average_rating', 2, 9)} as avg_rating, cast(coalesce(sum(total_reviews), 0) as bigint) as total_reviews
from s group by state
"""

RATING_DROP_ALERTS_SQL = f"""
with t as ({AGG_REVIEW_TRENDS_SQL})
select brand, week_start_date, review_count, avg_rating, wow_rating_change from t where wow_rating_change <= -1.0
"""

RESPONSE_TIME_BY_PLATFORM_SQL = f"""
with r as ({STG_REVIEWS_SQL})
select platform, cast(count(*) as bigint) as review_count, {count_if_sql('has_response')} as responded_reviews,
    {mean_sql('response_time_days', 1)} as avg_response_time_days,
    max(response_time_days) as max_response_time_days
from r group by platform
"""

STALE_LISTING_WORKLIST_SQL = f"""
with f as ({FCT_LISTING_HEALTH_SQL})
select listing_id, location_id, place_name, publisher, hours_since_sync from f
where listing_status = 'LIVE' and is_stale
"""

FLAGGED_REVIEWS_BY_BRAND_SQL = f"""
with f as ({FCT_REVIEWS_SQL})
select place_name as brand, cast(count(*) as bigint) as review_count, {count_if_sql('flagged')} as flagged_reviews,
    {ratio_sql("100 * count(*) filter (where flagged)", "count(*)", 1)} as flagged_pct
from f where place_name is not null group by place_name
"""

BRAND_REVIEW_VELOCITY_SQL = f"""
with f as ({FCT_REVIEWS_SQL}), d as ({DIM_LOCATIONS_SQL}),
n as (select place_name, count(*) as location_count from d group by place_name),
w as (select cast(date_trunc('week', review_date) as date) as week_start_date, place_name, count(*) as review_count
      from f where place_name is not null group by all)
select week_start_date, place_name as brand, review_count, location_count,
    review_count / location_count as reviews_per_location
from w join n using (place_name)
"""

REVIEWS_AFTER_CLOSURE_SQL = f"""
with r as ({STG_REVIEWS_SQL}), p as ({STG_PLACES_SQL})
select r.review_id, r.entity_id as location_id, p.closed_at, r.review_date,
    cast(date_diff('day', p.closed_at, r.review_date) as bigint) as days_after_closure
from r join p on p.fsq_place_id = r.entity_id
where p.closed_at is not null and r.review_date > p.closed_at
"""

MOST_REVIEWED_PLACES_SQL = f"""
with dim as ({DIM_LOCATIONS_SQL})
select cast(row_number() over (order by total_reviews desc, location_id asc nulls last) as int) as rank,
    location_id, place_name, total_reviews, avg_rating
from dim order by total_reviews desc, location_id asc nulls last limit 20
"""

DEDUPE_REVIEWS_SQL = """
select review_id, entity_id, platform, rating, review_text, author_name, review_date, response_text,
    response_date, sentiment, flagged, loaded_at
from (select *, row_number() over (partition by review_id order by loaded_at desc nulls last,
        entity_id desc nulls last, platform desc nulls last, rating desc nulls last, review_text desc nulls last,
        author_name desc nulls last, review_date desc nulls last, response_text desc nulls last,
        response_date desc nulls last, sentiment desc nulls last, flagged desc nulls last) as rn
      from reviews where review_id is not null)
where rn = 1
"""

QUARANTINED_REVIEWS_SQL = """
with f as (
    select r.*, list_filter([
        case when r.review_id is null then 'missing_id' end,
        case when r.rating is null then 'missing_rating' end,
        case when r.rating < 1 or r.rating > 5 then 'rating_out_of_range' end,
        case when r.entity_id is null
              or r.entity_id not in (select fsq_place_id from places where fsq_place_id is not null)
             then 'orphan' end], lambda x: x is not null) as reasons
    from reviews r)
select review_id, entity_id, rating, loaded_at, unnest(reasons) as reason from f
"""
