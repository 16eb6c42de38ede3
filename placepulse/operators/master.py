"""The place master: one current, uniform record per place.

Places are delivered again and again, with names, states, postcodes and phone numbers written in many ways. The master
keeps the newest delivery of each place and brings those fields into one form, so that other sources can be compared
with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.functions.dates import parse_place_date
from placepulse.functions.text import fold_name, phone_key, tidy
from placepulse.operators.history import latest_per_key
from placepulse.operators.staging import stg_places

# Two-letter codes of the US states and the District of Columbia.
STATES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California", "CO": "Colorado",
    "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia", "FL": "Florida", "GA": "Georgia",
    "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas", "KY": "Kentucky",
    "LA": "Louisiana", "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota",
    "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada", "NH": "New Hampshire",
    "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York", "NC": "North Carolina", "ND": "North Dakota",
    "OH": "Ohio", "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island",
    "SC": "South Carolina", "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont",
    "VA": "Virginia", "WA": "Washington", "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}


def state_code(state: Column) -> Column:
    """The two-letter code of a US state given by code or name in any case; other texts are only trimmed."""
    trimmed = F.trim(state, F.lit(" \t\n\r\f\u000b"))
    codes = F.create_map(*(F.lit(x) for code, name in STATES.items() for x in (name.upper(), code)))
    upper = F.upper(trimmed)
    return F.when(upper.isin(*STATES), upper).otherwise(F.coalesce(F.try_element_at(codes, upper), trimmed))


def zip5(postcode: Column) -> Column:
    """The five-digit form of a US postcode, with lost leading zeros restored; NULL if it isn't one."""
    trimmed = F.trim(postcode, F.lit(" \t\n\r\f\u000b"))
    return F.when(trimmed.rlike(r"^[0-9]{5}(-[0-9]{4})?\z"), F.substring(trimmed, 1, 5)).when(
        trimmed.rlike(r"^[0-9]{3,4}\z"), F.lpad(trimmed, 5, "0")
    )


def on_earth(latitude: Column, longitude: Column) -> Column:
    """Whether both coordinates are known, in range and not the 0/0 that stands for unknown; never NULL."""
    # NaN is greater than any other number, so it is out of range.
    inside = latitude.between(-90, 90) & longitude.between(-180, 180) & ~((latitude == 0) & (longitude == 0))
    return F.coalesce(inside, F.lit(False))


def current_places(places: DataFrame) -> DataFrame:
    """The raw row that counts for each place id: refreshed last, then greatest in the order of the columns."""
    dated = places.withColumn("_refreshed", parse_place_date(F.col("date_refreshed")))
    return latest_per_key(dated, "fsq_place_id", ["_refreshed"]).drop("_refreshed")


def usual_spellings(names: DataFrame) -> DataFrame:
    """``(brand_key, usual)`` for every folded name that ``names.place_name`` spells in several ways.

    The most frequent spelling wins, the smaller one on a tie. Spellings are counted before they are compared, so a
    chain with very many places is a few rows by then.
    """
    counted = names.groupBy(fold_name(F.col("place_name")).alias("brand_key"), tidy(F.col("place_name")).alias("spelling")).agg(
        F.count(F.lit(1)).alias("n")
    )
    best = F.min(F.struct(-F.col("n"), "spelling"))["spelling"]
    return (
        counted.where("brand_key is not null").groupBy("brand_key")
        .agg(best.alias("usual"), F.count(F.lit(1)).alias("spellings"))
        .where("spellings > 1").drop("spellings")
    )


def place_master(current: DataFrame) -> DataFrame:
    """One record per place, from the rows of :func:`current_places`.

    Only names with several spellings are looked up, a small part of all names; every other name is its own brand.
    """
    staged = stg_places(current)
    known = on_earth(F.col("latitude"), F.col("longitude"))
    keyed = staged.withColumn("_key", fold_name(F.col("place_name")))
    return keyed.join(usual_spellings(staged), F.col("_key") == F.col("brand_key"), "left").select(
        "fsq_place_id", "place_name",
        F.coalesce("usual", tidy(F.col("place_name"))).alias("brand"),
        "address", "city",
        state_code(F.col("state")).alias("state"),
        zip5(F.col("zip_code")).alias("zip5"),
        phone_key(F.col("phone_number")).alias("phone"),
        F.when(known, F.col("latitude")).alias("latitude"),
        F.when(known, F.col("longitude")).alias("longitude"),
        "fsq_category_ids", "place_status",
    )
