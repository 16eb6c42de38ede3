"""The single clock value behind every age column.

Ages (days since a review, hours since a sync) depend on "now". A run fixes one ``as_of`` value so that
every output of the run agrees, and so that a rerun gives the same rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The data ends on 2026-06-30 23:59:59; ages are measured from the next midnight.
DEFAULT_AS_OF = "2026-07-01 00:00:00"


def as_of_text(as_of: str | _dt.datetime | _dt.date | None) -> str:
    """Normalise an ``as_of`` argument to ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.isoformat(sep=" ")
    if isinstance(as_of, _dt.date):
        return f"{as_of.isoformat()} 00:00:00"
    return str(as_of)


def as_of_ts(as_of: str | _dt.datetime | _dt.date | None) -> Column:
    """``as_of`` as a ``timestamp_ntz`` literal; a string cast keeps the session time zone out of it."""
    return F.lit(as_of_text(as_of)).cast("timestamp_ntz")


def as_of_date(as_of: str | _dt.datetime | _dt.date | None) -> Column:
    """The calendar date of ``as_of``."""
    return F.to_date(as_of_ts(as_of))
