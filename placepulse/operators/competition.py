"""Competitors in the neighbourhood of each place.

Places compete when they are near each other, share a category and belong to different brands. They meet by cell and
category, and each pair is counted where it arises, so pairs never travel. A cell and category with very many places,
as in the centre of a large city, is split over several tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.functions.exact import rounded_ratio, to_units
from placepulse.functions.geo import EARTH_RADIUS_M, cell, cells_around, haversine_m, in_space
from placepulse.sources.scratch import materialize

RADIUS_M = 10_000.0
# Places of one cell and category that one task compares with their neighbours.
GROUP_LIMIT = 2048


def nearby_competitors(
    master: DataFrame, ratings: DataFrame, radius_m: float = RADIUS_M, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """One row per active place with known coordinates: its rating, how many competitors lie within ``radius_m``, the
    distance to the nearest, their mean rating and how many are rated better.

    ``ratings`` has ``entity_id`` and ``avg_rating``. A competitor that shares several categories counts once.
    """
    x, y, z = in_space(F.col("latitude"), F.col("longitude"))
    mean = ratings.where(F.col("entity_id").isNotNull()).select("entity_id", "avg_rating")
    active = master.where((F.col("place_status") == "active") & F.col("latitude").isNotNull())
    places = materialize(
        active.join(mean, F.col("fsq_place_id") == F.col("entity_id"), "left").select(
            F.col("fsq_place_id").alias("id"), "brand", F.array_distinct(F.array_compact("fsq_category_ids")).alias("categories"),
            F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), x.alias("x"), y.alias("y"), z.alias("z"),
            F.col("avg_rating").alias("rating"),
        )
    )
    columns = ("id", "brand", "categories", "lat", "lon", "x", "y", "z", "rating")
    by_category = places.withColumn("category", F.explode("categories"))
    ours = by_category.withColumn("cell", cell(F.col("lat"), F.col("lon"), radius_m))
    theirs = by_category.select(*(F.col(c).alias(f"other_{c}") for c in columns), "category").withColumn(
        "cell", F.explode(cells_around(F.col("other_lat"), F.col("other_lon"), radius_m))
    )
    dense = materialize(
        ours.groupBy("cell", "category").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_limit)
        .select("cell", "category", F.ceil(F.col("n") / F.lit(group_limit)).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    ours = ours.join(dense, ["cell", "category"], "left").withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
    theirs = theirs.join(dense, ["cell", "category"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))

    # The straight line through the earth is cheap to compare; only near pairs need their distance on the surface.
    line = F.lit((2 * EARTH_RADIUS_M * _half_sine(radius_m)) ** 2 * 1.000001)
    apart = sum(((F.col(a) - F.col(f"other_{a}")) * (F.col(a) - F.col(f"other_{a}")) for a in "xyz"), F.lit(0.0))
    distance = haversine_m(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    pairs = (
        ours.drop("parts").join(theirs.drop("parts"), ["cell", "category", "part"])
        .where((apart <= line) & (F.col("id") != F.col("other_id")))
        .where(F.coalesce(F.col("brand") != F.col("other_brand"), F.lit(True)))
        .where(F.col("category") == F.array_min(F.array_intersect("categories", "other_categories")))
        .withColumn("distance", distance).where(F.col("distance") <= radius_m)
    )
    found = pairs.groupBy("id").agg(
        F.count(F.lit(1)).alias("competitor_count"), F.min("distance").alias("nearest_m"),
        rounded_ratio(F.sum(to_units(F.col("other_rating"), 2)), F.count("other_rating") * 100, 2).alias("competitor_avg_rating"),
        F.count_if(F.col("other_rating") > F.col("rating")).alias("better"),
    )
    return places.select("id", "rating").join(found, "id", "left").select(
        F.col("id").alias("location_id"), F.coalesce("competitor_count", F.lit(0).cast("bigint")).alias("competitor_count"),
        "nearest_m", F.col("rating").alias("avg_rating"), "competitor_avg_rating",
        F.when(F.col("rating").isNotNull(), F.coalesce("better", F.lit(0).cast("bigint"))).alias("better_rated"),
    )


def _half_sine(radius_m: float) -> float:
    """Half the straight line between two points ``radius_m`` apart on a globe of radius 1."""
    return math.sin(min(radius_m / (2 * EARTH_RADIUS_M), math.pi / 2))
