"""Marts: the location dimension, the review and listing facts, and the brand and state summaries.

Joins are left equi-joins on the place id with no broadcast hint, because the dimension grows with the data;
adaptive execution turns a join into a broadcast only after measuring the smaller side, and splits the
partition of a place that holds a large share of all reviews or listings. Measures are aggregated per place
before they are joined, so reviews never multiply listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placepulse.functions.clock import DEFAULT_AS_OF, as_of_date
from placepulse.functions.dates import week_start
from placepulse.functions.exact import rounded_mean, rounded_ratio, unit_sum
from placepulse.functions.scores import CONTACT_COLUMNS, contact_completeness, health_score
from placepulse.operators.joins import hot_keys, salted_left_join
from placepulse.operators.metrics import INT_LISTING_HEALTH_SQL, INT_REVIEW_METRICS_SQL, count_where
from placepulse.operators.sql_text import AS_OF_SQL, count_if_sql, mean_sql, ratio_sql
from placepulse.operators.staging import STG_LISTINGS_SQL, STG_PLACES_SQL, STG_REVIEWS_SQL

DIM_COLUMNS = (
    "location_id", "place_name", "categories", "address", "city", "state", "zip_code", "country", "latitude",
    "longitude", "geom", "place_status", "phone_number", "website", "email", "instagram_handle",
    "twitter_handle", "created_at", "refreshed_at", "closed_at", "contact_completeness_score", "total_reviews",
    "avg_rating", "response_rate_pct", "avg_response_time_days", "total_listings", "healthy_listings",
    "error_listings", "overall_health_score",
)

# Smallest number of locations for a name to be reported as a brand.
MIN_BRAND_LOCATIONS = 3


def joined_labels(labels: Column) -> Column:
    """Non-NULL labels joined with ', ' in list order; NULL for a NULL or empty list, '' for only NULLs."""
    return F.when(F.array_size(labels) > 0, F.array_join(labels, ", "))


def dim_locations(stg_places: DataFrame, review_metrics: DataFrame, listing_health: DataFrame) -> DataFrame:
    """One record per staged place row, with categories, contact completeness, measures and health score.

    Repeated and NULL place ids are kept. Places without reviews or listings get zero counts and NULL
    averages. Both measure tables are keyed by place id, so each join is one-to-one per place row.
    """
    p = stg_places.alias("p")
    r = review_metrics.select(
        F.col("entity_id").alias("r_id"), "total_reviews", "avg_rating", "response_rate_pct",
        "avg_response_time_days",
    )
    l = listing_health.select(
        F.col("entity_id").alias("l_id"), "total_listings", "healthy_listings", "error_listings",
    )
    joined = p.join(r, F.col("p.fsq_place_id") == F.col("r_id"), "left").join(
        l, F.col("p.fsq_place_id") == F.col("l_id"), "left"
    )
    contacts = contact_completeness(*[F.col(c) for c in CONTACT_COLUMNS])
    zero = F.lit(0).cast("bigint")
    total_listings = F.coalesce(F.col("total_listings"), zero)
    healthy = F.coalesce(F.col("healthy_listings"), zero)
    return joined.select(
        F.col("fsq_place_id").alias("location_id"),
        "place_name",
        joined_labels(F.col("fsq_category_labels")).alias("categories"),
        "address", "city", "state", "zip_code", "country", "latitude", "longitude", "geom", "place_status",
        *CONTACT_COLUMNS,
        "created_at", "refreshed_at", "closed_at",
        contacts.alias("contact_completeness_score"),
        F.coalesce(F.col("total_reviews"), zero).alias("total_reviews"),
        "avg_rating", "response_rate_pct", "avg_response_time_days",
        total_listings.alias("total_listings"),
        healthy.alias("healthy_listings"),
        F.coalesce(F.col("error_listings"), zero).alias("error_listings"),
        health_score(healthy, total_listings, F.col("avg_rating"), F.col("response_rate_pct"), contacts).alias(
            "overall_health_score"
        ),
    )


def hot_places(dim: DataFrame, count_col: str, partitions: int) -> DataFrame | None:
    """Place ids holding more than an even share of ``partitions`` tasks of reviews or listings.

    The dimension keeps exact per-place counts (``total_reviews``, ``total_listings``), so a stored dimension
    answers this with a small scan instead of another pass over the fact rows.
    """
    return hot_keys(dim.select("location_id", count_col), "location_id", count_col, partitions)


def _place_context(dim: DataFrame, *cols: str) -> DataFrame:
    return dim.select(F.col("location_id").alias("_loc_id"), *cols)


def fct_reviews(stg_reviews: DataFrame, dim: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Staged reviews with their place's name, city, state and categories.

    A review whose place is unknown keeps its row with NULL context; a place id held by k dimension rows
    gives k rows, as in any left join. ``hot`` (from :func:`hot_places`) names place ids whose reviews are
    split over several tasks.
    """
    ctx = _place_context(dim, "place_name", "city", "state", "categories")
    j = salted_left_join(stg_reviews, ctx, "entity_id", "_loc_id", hot, ["review_id", "author_name", "review_date"])
    return j.select(
        "review_id", F.col("entity_id").alias("location_id"), "place_name", "city", "state", "categories",
        "platform", "rating", "review_text", "author_name", "review_date", "has_response", "response_text",
        "response_time_days", "sentiment", "flagged", "days_since_review",
    )


FCT_REVIEWS_SCHEMA = (
    "review_id string, location_id string, place_name string, city string, state string, categories string, "
    "platform string, rating int, review_text string, author_name string, review_date date, "
    "has_response boolean, response_text string, response_time_days bigint, sentiment string, "
    "flagged boolean, days_since_review bigint"
)


# A listing counts as stale when it has not synced for more than a week.
STALE_HOURS = 168


def fct_listing_health(stg_listings: DataFrame, dim: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Staged listings with their place's name, city and state and three alert flags.

    City and state come from the place, never from the listing. ``has_sync_error`` ignores the listing
    status; every flag is false when its input is NULL.
    """
    ctx = _place_context(dim, "place_name", "city", "state")
    lst = stg_listings.drop("city", "state")
    j = salted_left_join(lst, ctx, "entity_id", "_loc_id", hot, ["listing_id", "updated_at", "last_synced_at"])
    false = F.lit(False)
    return j.select(
        "listing_id", F.col("entity_id").alias("location_id"), "place_name", "city", "state", "publisher",
        "listing_status", "sync_status", "listing_health", "hours_since_sync", "photo_count", "publisher_url",
        "created_at", "updated_at",
        F.coalesce(F.col("hours_since_sync") > STALE_HOURS, false).alias("is_stale"),
        F.coalesce(F.col("sync_status") == "ERROR", false).alias("has_sync_error"),
        F.coalesce(F.col("photo_count") == 0, false).alias("missing_photos"),
    )


def agg_brand_performance(dim: DataFrame, min_locations: int = MIN_BRAND_LOCATIONS) -> DataFrame:
    """Nine measures per brand (exact place name, NULL one brand) with at least ``min_locations`` rows.

    Ratings are unweighted means of the rounded location means. Closed places count.
    """
    agg = dim.groupBy(F.col("place_name").alias("brand")).agg(
        F.count(F.lit(1)).alias("location_count"),
        count_where(F.col("place_status") == "active").alias("active_locations"),
        rounded_mean(F.col("overall_health_score"), 1, scale=1).alias("avg_health_score"),
        rounded_mean(F.col("avg_rating"), 2, scale=2).alias("avg_rating"),
        F.sum("total_reviews").cast("bigint").alias("total_reviews"),
        rounded_mean(F.col("response_rate_pct"), 1, scale=1).alias("avg_response_rate"),
        rounded_mean(F.col("total_listings"), 1).alias("avg_listings_per_location"),
        rounded_mean(F.col("contact_completeness_score"), 2).alias("avg_contact_completeness"),
        F.count_distinct("state").alias("states_present"),
    )
    return agg.where(F.col("location_count") >= min_locations)


def agg_state_summary(dim: DataFrame) -> DataFrame:
    """Eleven location, review and listing measures per exact state text; NULL states form one row."""
    return dim.groupBy("state").agg(
        F.count(F.lit(1)).alias("total_locations"),
        count_where(F.col("place_status") == "active").alias("active_locations"),
        count_where(F.col("place_status") == "closed").alias("closed_locations"),
        rounded_mean(F.col("overall_health_score"), 1, scale=1).alias("avg_health_score"),
        rounded_mean(F.col("avg_rating"), 2, scale=2).alias("avg_rating"),
        F.sum("total_reviews").cast("bigint").alias("total_reviews"),
        rounded_mean(F.col("response_rate_pct"), 1, scale=1).alias("avg_response_rate"),
        rounded_mean(F.col("contact_completeness_score"), 2).alias("avg_contact_score"),
        F.sum("total_listings").cast("bigint").alias("total_listings"),
        F.sum("healthy_listings").cast("bigint").alias("healthy_listings"),
        F.sum("error_listings").cast("bigint").alias("error_listings"),
    )


def top_brands(brands: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` healthiest brands; ties go to the smaller brand in code-point order, NULL last."""
    return brands.orderBy(F.desc("avg_health_score"), F.asc_nulls_last("brand")).limit(n).select(
        "brand", "location_count", "avg_health_score", "avg_rating"
    )


# Reviews older than this many months before the clock are outside the trend window.
TREND_MONTHS = 12


def attach_brand(per_place: DataFrame, dim: DataFrame) -> DataFrame:
    """Attach each dimension row's place name, as ``brand``, to per-place partial results.

    A place id held by k dimension rows gets k rows, and ids matching no place (NULL included) keep one
    row with a NULL brand, exactly as in the review fact table. Joining per-place partials instead of
    review rows means a place holding a large share of all reviews crosses the join as a handful of rows.
    """
    ctx = dim.select(F.col("location_id").alias("_loc_id"), F.col("place_name").alias("brand"))
    return per_place.join(ctx, F.col("entity_id") == F.col("_loc_id"), "left").drop("_loc_id")


def agg_review_trends(stg_reviews: DataFrame, dim: DataFrame, as_of=DEFAULT_AS_OF,
                      months: int = TREND_MONTHS) -> DataFrame:
    """Weekly review count and average rating per brand, with the change against the week before.

    Weeks start on Monday. Reviews in the window are first summed per place and week (partially, before any
    shuffle), then attached to their brand and summed again; the result equals grouping the review fact
    table. The window of a brand holds one row per week, so ordering it is cheap.
    """
    today = as_of_date(as_of)
    per_place = (
        stg_reviews.where((F.col("review_date") >= F.add_months(today, -months)) & (F.col("review_date") <= today))
        .groupBy("entity_id", week_start(F.col("review_date")).alias("week_start_date"))
        .agg(F.count(F.lit(1)).alias("n"), unit_sum(F.col("rating")).alias("rating_sum"),
             F.count("rating").alias("rating_n"))
    )
    weekly = (
        attach_brand(per_place, dim)
        .where(F.col("brand").isNotNull())
        .groupBy("week_start_date", "brand")
        .agg(F.sum("n").alias("review_count"), F.sum("rating_sum").alias("s"), F.sum("rating_n").alias("c"))
        .select("week_start_date", "brand", "review_count", rounded_ratio(F.col("s"), F.col("c"), 2).alias("avg_rating"))
    )
    w = Window.partitionBy("brand").orderBy("week_start_date")
    prev_week = F.lag("week_start_date").over(w)
    prev_rating = F.lag("avg_rating").over(w)
    change = (F.col("avg_rating").cast("decimal(12,2)") - prev_rating.cast("decimal(12,2)")).cast("double")
    return weekly.select(
        "week_start_date", "brand", "review_count", "avg_rating",
        F.when(F.date_diff("week_start_date", prev_week) == 7, change).alias("wow_rating_change"),
    )


_CATEGORIES_SQL = """case when len(fsq_category_labels) > 0
    then coalesce(array_to_string(list_filter(fsq_category_labels, lambda x: x is not null), ', '), '') end"""

DIM_LOCATIONS_SQL = f"""
with stg_places as ({STG_PLACES_SQL}),
r as ({INT_REVIEW_METRICS_SQL}),
l as ({INT_LISTING_HEALTH_SQL}),
j as (
    select p.*, {_CATEGORIES_SQL} as categories,
        cast((phone_number is not null)::int + (website is not null)::int + (email is not null)::int
            + (instagram_handle is not null)::int + (twitter_handle is not null)::int as bigint) as contacts,
        r.total_reviews as r_total, r.avg_rating, r.response_rate_pct, r.avg_response_time_days,
        coalesce(l.total_listings, 0) as t_listings, coalesce(l.healthy_listings, 0) as h_listings,
        l.error_listings as e_listings
    from stg_places p
    left join r on p.fsq_place_id = r.entity_id
    left join l on p.fsq_place_id = l.entity_id
)
select fsq_place_id as location_id, place_name, categories, address, city, state, zip_code, country,
    latitude, longitude, geom, place_status, phone_number, website, email, instagram_handle, twitter_handle,
    created_at, refreshed_at, closed_at, contacts as contact_completeness_score,
    cast(coalesce(r_total, 0) as bigint) as total_reviews, avg_rating, response_rate_pct, avg_response_time_days,
    cast(t_listings as bigint) as total_listings, cast(h_listings as bigint) as healthy_listings,
    cast(coalesce(e_listings, 0) as bigint) as error_listings,
    {ratio_sql(
        "40000 * (case when t_listings > 0 then h_listings else 0 end)"
        " + greatest(t_listings, 1) * (least(60 * coalesce(cast(round(avg_rating * 100) as hugeint), 0), 30000)"
        " + least(15 * coalesce(cast(round(response_rate_pct * 10) as hugeint), 0), 15000)"
        " + least(3000 * contacts, 15000))",
        "1000 * greatest(t_listings, 1)", 1)} as overall_health_score
from j
"""

FCT_REVIEWS_SQL = f"""
with dim as ({DIM_LOCATIONS_SQL}), stg_reviews as ({STG_REVIEWS_SQL})
select r.review_id, r.entity_id as location_id, d.place_name, d.city, d.state, d.categories, r.platform,
    r.rating, r.review_text, r.author_name, r.review_date, r.has_response, r.response_text,
    r.response_time_days, r.sentiment, r.flagged, r.days_since_review
from stg_reviews r left join dim d on r.entity_id = d.location_id
"""

FCT_LISTING_HEALTH_SQL = f"""
with dim as ({DIM_LOCATIONS_SQL}), stg_listings as ({STG_LISTINGS_SQL})
select s.listing_id, s.entity_id as location_id, d.place_name, d.city, d.state, s.publisher,
    s.listing_status, s.sync_status, s.listing_health, s.hours_since_sync, s.photo_count, s.publisher_url,
    s.created_at, s.updated_at,
    coalesce(s.hours_since_sync > {STALE_HOURS}, false) as is_stale,
    coalesce(s.sync_status = 'ERROR', false) as has_sync_error,
    coalesce(s.photo_count = 0, false) as missing_photos
from stg_listings s left join dim d on s.entity_id = d.location_id
"""

_BRAND_MEASURES_SQL = f"""
    cast(count(*) as bigint) as location_count,
    {count_if_sql("place_status = 'active'")} as active_locations,
    {mean_sql('overall_health_score', 1, 1)} as avg_health_score,
    {mean_sql('avg_rating', 2, 2)} as avg_rating,
    cast(sum(total_reviews) as bigint) as total_reviews,
    {mean_sql('response_rate_pct', 1, 1)} as avg_response_rate,
    {mean_sql('total_listings', 1)} as avg_listings_per_location,
    {mean_sql('contact_completeness_score', 2)} as avg_contact_completeness,
    cast(count(distinct state) as bigint) as states_present"""

AGG_BRAND_PERFORMANCE_SQL = f"""
with dim as ({DIM_LOCATIONS_SQL})
select place_name as brand, {_BRAND_MEASURES_SQL}
from dim group by place_name having count(*) >= {MIN_BRAND_LOCATIONS}
"""

AGG_STATE_SUMMARY_SQL = f"""
with dim as ({DIM_LOCATIONS_SQL})
select state,
    cast(count(*) as bigint) as total_locations,
    {count_if_sql("place_status = 'active'")} as active_locations,
    {count_if_sql("place_status = 'closed'")} as closed_locations,
    {mean_sql('overall_health_score', 1, 1)} as avg_health_score,
    {mean_sql('avg_rating', 2, 2)} as avg_rating,
    cast(sum(total_reviews) as bigint) as total_reviews,
    {mean_sql('response_rate_pct', 1, 1)} as avg_response_rate,
    {mean_sql('contact_completeness_score', 2)} as avg_contact_score,
    cast(sum(total_listings) as bigint) as total_listings,
    cast(sum(healthy_listings) as bigint) as healthy_listings,
    cast(sum(error_listings) as bigint) as error_listings
from dim group by state
"""

TOP_BRANDS_SQL = f"""
with b as ({AGG_BRAND_PERFORMANCE_SQL})
select brand, location_count, avg_health_score, avg_rating from b
order by avg_health_score desc, brand asc nulls last limit 10
"""

AGG_REVIEW_TRENDS_SQL = f"""
with f as ({FCT_REVIEWS_SQL}),
w as (
    select cast(date_trunc('week', review_date) as date) as week_start_date, place_name as brand,
        cast(count(*) as bigint) as review_count, {mean_sql('rating', 2)} as avg_rating
    from f
    where place_name is not null
      and review_date between cast({AS_OF_SQL} as date) - interval 12 month and cast({AS_OF_SQL} as date)
    group by 1, 2
)
select a.week_start_date, a.brand, a.review_count, a.avg_rating,
    cast(cast(a.avg_rating as decimal(12,2)) - cast(b.avg_rating as decimal(12,2)) as double) as wow_rating_change
from w a left join w b on a.brand = b.brand and b.week_start_date = a.week_start_date - interval 7 day
"""
