"""Date parsing and calendar arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted place date texts, tried in this order; anything else is NULL and nothing is trimmed.
#   year-month-day, month and day of one or two digits, alone or followed by a space or 'T', a digit, anything
#   month/day/year
#   day-Mon-year, with an English three-letter month
ISO_DATE_PREFIX = r"^(\d{4}-\d{1,2}-\d{1,2})(?:[ T]\d.*)?\z"
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}\z"
DAY_MONTH_NAME_DATE = r"^\d{1,2}-[A-Za-z]{3}-\d{4}\z"


def parse_place_date(text: Column) -> Column:
    """Read a free-text place date; NULL when it has none of the accepted forms or names no real day."""
    iso = F.regexp_extract(text, "(?s)" + ISO_DATE_PREFIX, 1)
    return (
        F.when(iso != "", F.try_to_date(iso, "yyyy-M-d"))
        .when(text.rlike(US_DATE), F.try_to_date(text, "M/d/yyyy"))
        .when(text.rlike(DAY_MONTH_NAME_DATE), F.try_to_date(text, "d-MMM-yyyy"))
    )


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from ``start`` to ``end`` (dates or timestamps), negative when ``end`` is earlier."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``: 24 x calendar days plus the difference of hours.

    From 10:59 to 11:00 one week later this is 169, not the 168 whole hours that elapsed, matching how
    warehouse ``datediff('hour', ...)`` counts. Works on ``timestamp_ntz`` without any time-zone shift.
    """
    return (
        F.datediff(F.to_date(end), F.to_date(start)).cast("bigint") * 24
        + F.hour(end).cast("bigint")
        - F.hour(start).cast("bigint")
    )


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.next_day(F.date_sub(day, 7), "Mon")


def month_start(day: Column) -> Column:
    """The first day of ``day``'s month."""
    return F.trunc(day, "month")
