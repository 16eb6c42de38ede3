"""Matching business profiles to the places they describe.

Profiles carry no place key. A profile describes a place when the two lie close together and agree on the name or on
the phone number. Places are looked up by cell and name, and by cell and phone number, so a dense city block never
compares all its profiles with all its places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.functions.geo import cell, cells_around, haversine_m
from placepulse.functions.text import compared_name, phone_key
from placepulse.operators.history import latest_per_key
from placepulse.operators.master import on_earth

MAX_DISTANCE_M = 250.0
# What a match rests on, the strongest first.
EVIDENCE = ("both", "name", "phone")


def current_profiles(profiles: DataFrame) -> DataFrame:
    """The raw row that counts for each profile id: updated last, then greatest in the order of the columns."""
    return latest_per_key(profiles, "gbp_id", ["last_updated"])


def _keys(name: Column, phone: Column) -> Column:
    """What a business can be found by: its name and its phone number, each if known."""
    found = F.array(F.concat(F.lit("n"), F.when(name != "", name)), F.concat(F.lit("p"), phone))
    return F.array_compact(found)


def profile_place_match(master: DataFrame, profiles: DataFrame) -> DataFrame:
    """The place of each profile: ``gbp_id, fsq_place_id, evidence, distance_m``.

    ``master`` holds one row per place, ``profiles`` one per profile. ``evidence`` says whether the name, the phone
    number or both agree. Of several places the one with the best evidence is taken, then the nearest, then the
    smallest id. Profiles without a place have no row. A place may have several profiles.
    """
    g_name, g_phone = compared_name(F.col("name")), phone_key(F.col("phone"))
    wanted = profiles.where(on_earth(F.col("latitude"), F.col("longitude"))).select(
        "gbp_id", g_name.alias("g_name"), g_phone.alias("g_phone"), F.col("latitude").alias("g_lat"),
        F.col("longitude").alias("g_lon"), F.explode(_keys(g_name, g_phone)).alias("key"),
    ).withColumn("cell", F.explode(cells_around(F.col("g_lat"), F.col("g_lon"), MAX_DISTANCE_M)))
    p_name = compared_name(F.col("place_name"))
    known = master.where(F.col("latitude").isNotNull()).select(
        "fsq_place_id", p_name.alias("p_name"), F.col("phone").alias("p_phone"), F.col("latitude").alias("p_lat"),
        F.col("longitude").alias("p_lon"), cell(F.col("latitude"), F.col("longitude"), MAX_DISTANCE_M).alias("cell"),
        F.explode(_keys(p_name, F.col("phone"))).alias("key"),
    )
    same_name, same_phone = F.col("g_name") == F.col("p_name"), F.col("g_phone") == F.col("p_phone")
    strength = F.when(same_name & same_phone, 0).when(same_name, 1).otherwise(2)
    near = wanted.join(known, ["cell", "key"]).select(
        "gbp_id", "fsq_place_id", strength.alias("strength"),
        haversine_m(F.col("g_lat"), F.col("g_lon"), F.col("p_lat"), F.col("p_lon")).alias("distance_m"),
    ).where(F.col("distance_m") <= MAX_DISTANCE_M)
    best = near.groupBy("gbp_id").agg(F.min(F.struct("strength", "distance_m", "fsq_place_id")).alias("b"))
    evidence = F.element_at(F.array(*map(F.lit, EVIDENCE)), F.col("b.strength") + 1)
    return best.select("gbp_id", "b.fsq_place_id", evidence.alias("evidence"), "b.distance_m")
