"""Listings and the places they belong to: contradictions between the two, and places for stray listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.functions.text import compared_name, fold_name, phone_key
from placepulse.operators.master import zip5


def listing_place_mismatch(listings: DataFrame, master: DataFrame) -> DataFrame:
    """One row per current listing and field (phone, postcode, city) that contradicts the listing's place.

    Values are compared in one uniform form, so a phone number's punctuation or a postcode's extension is no
    contradiction, and neither is a value that one side lacks.
    """
    place = master.select(
        F.col("fsq_place_id").alias("location_id"), F.col("phone").alias("p_phone"), F.col("zip5").alias("p_zip"),
        F.col("city").alias("p_city"),
    )
    fields = {
        "phone": (phone_key(F.col("phone")), F.col("p_phone")),
        "postcode": (zip5(F.col("zip")), F.col("p_zip")),
        "city": (fold_name(F.col("city")), fold_name(F.col("p_city"))),
    }
    compared = F.array(*(
        F.struct(F.lit(field).alias("field"), ours.alias("listing_value"), theirs.alias("place_value"))
        for field, (ours, theirs) in fields.items()
    ))
    differing = F.filter(
        compared,
        lambda f: (f["listing_value"] != "") & (f["place_value"] != "") & (f["listing_value"] != f["place_value"]),
    )
    found = listings.join(place, F.col("entity_id") == F.col("location_id"))
    return found.select("listing_id", "location_id", "publisher", F.inline(differing))


def _address_keys(postcode: Column, phone: Column, address: Column) -> Column:
    """Postcode with phone number, and postcode with house number, each if known."""
    house = F.regexp_extract(address, "^[0-9]+", 0)
    keys = F.array(F.concat(postcode, F.lit("p"), phone), F.concat(postcode, F.lit("h"), F.when(house != "", house)))
    return F.array_compact(keys)


def relink_orphan_listings(listings: DataFrame, master: DataFrame) -> DataFrame:
    """A place for each current listing whose place id is missing or unknown: ``listing_id, entity_id,
    candidate_count, proposed_place_id``.

    A candidate has the listing's postcode, a name that the listing's name begins with, and the same phone or house
    number. A place is proposed only if it is the single candidate.
    """
    orphans = listings.join(master.select("fsq_place_id"), F.col("entity_id") == F.col("fsq_place_id"), "left_anti")
    keys = _address_keys(zip5(F.col("zip")), phone_key(F.col("phone")), F.col("address"))
    # A listing without a key looks for one of its own, so that such listings don't all meet in one task.
    own = F.array(F.concat(F.lit("-"), F.col("listing_id")))
    wanted = orphans.select(
        "listing_id", "entity_id", compared_name(F.col("name")).alias("listing_name"),
        F.explode(F.when(F.size(keys) > 0, keys).otherwise(own)).alias("key"),
    )
    name = compared_name(F.col("place_name"))
    places = master.where(name != "").select(
        "fsq_place_id", name.alias("begins"),
        F.explode(_address_keys(F.col("zip5"), F.col("phone"), F.col("address"))).alias("key"),
    )
    candidate = F.when(F.startswith("listing_name", "begins"), F.col("fsq_place_id"))
    found = wanted.join(places, "key", "left").select("listing_id", "entity_id", candidate.alias("candidate"))
    counted = found.groupBy("listing_id", "entity_id").agg(
        F.count_distinct("candidate").alias("candidate_count"), F.min("candidate").alias("candidate")
    )
    return counted.select(
        "listing_id", "entity_id", "candidate_count",
        F.when(F.col("candidate_count") == 1, F.col("candidate")).alias("proposed_place_id"),
    )


def relinked(listings: DataFrame, links: DataFrame) -> DataFrame:
    """``listings`` with the proposed place, or none, in place of every missing or unknown place id."""
    proposed = links.select("listing_id", "proposed_place_id", F.lit(True).alias("_stray"))
    place = F.when(F.col("_stray"), F.col("proposed_place_id")).otherwise(F.col("entity_id"))
    return listings.join(proposed, "listing_id", "left").withColumn("entity_id", place).select(*listings.columns)
