"""Declared schemas of the raw landing tables and the two lookups.

Staging selects these columns by name, so extra source columns are ignored and missing ones are errors.
``bbox`` and ``geom`` are only passed through and may have any type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
STRINGS = T.ArrayType(T.StringType())

# Columns whose declared type is "any": geometry is carried, never computed on.
ANY_TYPE_COLUMNS = {"places": {"bbox", "geom"}}

# Timestamp columns accept either timestamp flavour.
TIMESTAMP = "timestamp"

PLACES = [
    ("fsq_place_id", S), ("name", S), ("latitude", D), ("longitude", D), ("address", S), ("locality", S),
    ("region", S), ("postcode", S), ("admin_region", S), ("country", S), ("date_created", S),
    ("date_refreshed", S), ("date_closed", S), ("tel", S), ("website", S), ("email", S), ("facebook_id", S),
    ("instagram", S), ("twitter", S), ("fsq_category_ids", STRINGS), ("fsq_category_labels", STRINGS),
    ("placemaker_url", S), ("unresolved_flags", STRINGS), ("bbox", None), ("geom", None),
]

LISTINGS = [
    ("listing_id", S), ("entity_id", S), ("name", S), ("address", S), ("city", S), ("state", S), ("zip", S),
    ("country", S), ("phone", S), ("website", S), ("hours", S), ("photos", STRINGS), ("publisher", S),
    ("publisher_url", S), ("listing_status", S), ("sync_status", S), ("last_synced_at", TIMESTAMP),
    ("created_at", TIMESTAMP), ("updated_at", TIMESTAMP),
]

REVIEWS = [
    ("review_id", S), ("entity_id", S), ("platform", S), ("rating", T.IntegerType()), ("review_text", S),
    ("author_name", S), ("review_date", T.DateType()), ("response_text", S), ("response_date", T.DateType()),
    ("sentiment", S), ("flagged", T.BooleanType()),
]

PROFILES = [
    ("gbp_id", S), ("name", S), ("address", S), ("city", S), ("state", S), ("zip", S), ("latitude", D),
    ("longitude", D), ("phone", S), ("website", S), ("primary_category", S), ("additional_categories", STRINGS),
    ("average_rating", D), ("total_reviews", T.LongType()), ("is_verified", T.BooleanType()),
    ("last_updated", TIMESTAMP),
]

# Raw table name -> declared (column, type) list, in staging order.
SOURCES = {
    "places": PLACES,
    "listings": LISTINGS,
    "reviews": REVIEWS,
    "business_profiles": PROFILES,
}

CATEGORY_MAPPINGS = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category_label", T.StringType()),
    T.StructField("vertical", T.StringType()),
])

PUBLISHER_LIST = T.StructType([
    T.StructField("publisher_id", T.LongType()),
    T.StructField("publisher_name", T.StringType()),
    T.StructField("publisher_type", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

LOOKUPS = {"category_mappings": CATEGORY_MAPPINGS, "publisher_list": PUBLISHER_LIST}


def type_matches(declared, actual: T.DataType) -> bool:
    """Whether an actual column type satisfies a declared one (``None`` accepts anything)."""
    if declared is None:
        return True
    if declared == TIMESTAMP:
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return actual == declared or (
        isinstance(declared, T.ArrayType)
        and isinstance(actual, T.ArrayType)
        and actual.elementType == declared.elementType
    )
