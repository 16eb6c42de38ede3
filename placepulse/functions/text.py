"""Text keys and JSON shape tests on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_SCHEMA = "map<string,string>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def tidy(text: Column) -> Column:
    """Trim white space (space, tab, line breaks) and collapse its inner runs to one space."""
    return F.regexp_replace(F.trim(text, F.lit("\t\n\r\f\u000b ")), r"\s+", " ")


def fold_name(name: Column) -> Column:
    """The lower-case form of a name without surplus white space, equal for spellings that differ only in those."""
    return tidy(F.lower(name))


def compared_name(name: Column) -> Column:
    """A business name as sources are compared by: folded, without a branch number and punctuation."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(name), r"#\s*[0-9]+\s*$", ""), r"[^\p{L}\p{M}\p{N}]+", " ")
    return F.trim(plain)


def phone_key(phone: Column) -> Column:
    """The ten-digit form of a phone number, or NULL.

    Keeps the digits; an eleven-digit number starting with 1 loses the country code; any other length
    gives NULL, so formatting does not matter.
    """
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    ten = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)
    return F.when(F.length(ten) == 10, ten)


def json_shape(text: Column) -> Column:
    """Shape of a JSON text: NULL (missing), 'malformed', 'object', 'empty_object' or 'other'.

    Strict JSON only: double-quoted names and strings, no NaN, no trailing text after the value. Spark's parser stops
    after the first value, so the text is parsed inside two kinds of brackets; only a single whole value fits both.
    """
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), HOURS_SCHEMA, STRICT_JSON)
    valid = F.coalesce((F.size(in_array) == 1) & (F.size(in_object) == 1), F.lit(False))
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(~valid, "malformed")
        .when(~text.rlike(r"^\s*\{"), "other")
        .when(text.rlike(r"^\s*\{\s*\}"), "empty_object")
        .otherwise("object")
    )


def hours_entries(text: Column) -> Column:
    """The entries of a strict JSON object as ``map<string,string>``, repeated names included; else NULL."""
    return F.when(json_shape(text) == "object", F.from_json(text, HOURS_SCHEMA, STRICT_JSON))
