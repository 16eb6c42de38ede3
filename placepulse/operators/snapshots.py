"""Month-end health snapshots computed in one pass.

A snapshot at month end M scores every place from the reviews and listings loaded by the end of M. Every
input of the score is a count or a sum, so rows are first summed per place and load day (partially, before
any shuffle), then each day's sums are added to the snapshots that include that day. This reads each table
once for all snapshot dates instead of once per date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.functions.exact import rounded_percent, rounded_ratio
from placepulse.functions.scores import CONTACT_COLUMNS, contact_completeness, health_score, listing_health
from placepulse.operators.metrics import count_where
from placepulse.operators.staging import stg_places


def _dates(snapshot_dates: list[date]) -> Column:
    return F.array(*[F.lit(d.isoformat()).cast("date") for d in sorted(snapshot_dates)])


def _spread(daily: DataFrame, snapshot_dates: list[date], sums: list[str]) -> DataFrame:
    """Add each load day's sums to every snapshot whose month end is on or after that day."""
    with_snaps = daily.select(
        "entity_id", *sums,
        F.explode(F.filter(_dates(snapshot_dates), lambda d: d >= F.col("load_date"))).alias("snapshot_date"),
    )
    return with_snaps.groupBy("entity_id", "snapshot_date").agg(*[F.sum(c).alias(c) for c in sums])


def health_snapshots(
    places: DataFrame, reviews: DataFrame, listings: DataFrame, snapshot_dates: list[date]
) -> DataFrame:
    """``(snapshot_date, location_id, overall_health_score)`` for every place row and snapshot date."""
    review_days = (
        reviews.where(F.col("review_id").isNotNull())
        .groupBy("entity_id", F.to_date("loaded_at").alias("load_date"))
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.sum("rating").cast("bigint").alias("rating_sum"),
            F.count("rating").alias("rating_n"),
            count_where(F.col("response_text").isNotNull()).alias("responded"),
        )
    )
    listing_days = listings.groupBy("entity_id", F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_listings"),
        count_where(listing_health(F.col("listing_status"), F.col("sync_status")) == "healthy").alias("healthy"),
    )
    r = _spread(review_days, snapshot_dates, ["n_reviews", "rating_sum", "rating_n", "responded"])
    lst = _spread(listing_days, snapshot_dates, ["n_listings", "healthy"])
    p = stg_places(places).select(
        "fsq_place_id",
        contact_completeness(*[F.col(c) for c in CONTACT_COLUMNS]).alias("contacts"),
        F.explode(_dates(snapshot_dates)).alias("snapshot_date"),
    )
    j = p.join(
        r.withColumnRenamed("entity_id", "_r_id"),
        (F.col("fsq_place_id") == F.col("_r_id")) & (p.snapshot_date == r.snapshot_date),
        "left",
    ).drop(r.snapshot_date)
    j = j.join(
        lst.withColumnRenamed("entity_id", "_l_id"),
        (F.col("fsq_place_id") == F.col("_l_id")) & (j.snapshot_date == lst.snapshot_date),
        "left",
    ).drop(lst.snapshot_date)
    avg_rating = rounded_ratio(F.col("rating_sum"), F.col("rating_n"), 2)
    rate = rounded_percent(F.col("responded"), F.col("n_reviews"), 1)
    total = F.coalesce(F.col("n_listings"), F.lit(0))
    healthy = F.coalesce(F.col("healthy"), F.lit(0))
    return j.select(
        "snapshot_date",
        F.col("fsq_place_id").alias("location_id"),
        health_score(healthy, total, avg_rating, rate, F.col("contacts")).alias("overall_health_score"),
    )


def score_change(snapshots: DataFrame, before: date, after: date) -> DataFrame:
    """Places whose highest score per snapshot differs between ``before`` and ``after``."""
    best = (
        snapshots.where(F.col("location_id").isNotNull() & F.col("snapshot_date").isin(before, after))
        .groupBy("location_id")
        .agg(
            F.max(F.when(F.col("snapshot_date") == F.lit(before), F.col("overall_health_score"))).alias("score_before"),
            F.max(F.when(F.col("snapshot_date") == F.lit(after), F.col("overall_health_score"))).alias("score_after"),
            F.count_if(F.col("snapshot_date") == F.lit(before)).alias("_nb"),
            F.count_if(F.col("snapshot_date") == F.lit(after)).alias("_na"),
        )
    )
    diff = (F.col("score_after").cast("decimal(20,1)") - F.col("score_before").cast("decimal(20,1)")).cast("double")
    return best.where(
        (F.col("_nb") > 0) & (F.col("_na") > 0) & ~F.col("score_before").eqNullSafe(F.col("score_after"))
    ).select("location_id", "score_before", "score_after", diff.alias("change"))
