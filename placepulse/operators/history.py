"""Current-state and history tables built from repeated deliveries of the same records.

Picking the newest version of each key is a ``max`` over a struct that starts with the ordering columns, an
ordinary aggregate: Spark combines it on every task before the shuffle, so a key delivered many times never
gathers all its copies in one task, and merging batches in any order or twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LISTING_COLUMNS = (
    "listing_id", "entity_id", "name", "address", "city", "state", "zip", "country", "phone", "website", "hours",
    "photos", "publisher", "publisher_url", "listing_status", "sync_status", "last_synced_at", "created_at",
    "updated_at", "loaded_at",
)


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Per non-NULL ``key``, the row greatest by ``order`` then by all columns in table order (NULL lowest)."""
    cols = df.columns
    row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in cols])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(row).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def current_listings(deliveries: DataFrame) -> DataFrame:
    """Per listing id, the version with the latest ``updated_at``, then ``loaded_at``, then the greatest row."""
    return latest_per_key(deliveries.select(*LISTING_COLUMNS), "listing_id", ["updated_at", "loaded_at"])


def newer_listings(stored: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """The current versions among ``deliveries`` that beat what ``stored`` holds of the same listings.

    Only the stored rows of delivered listings are compared, so a small batch never shuffles a large table.
    """
    newest = current_listings(deliveries)
    if stored is None:
        return newest
    known = stored.join(newest.select("listing_id"), "listing_id", "left_semi").select(*LISTING_COLUMNS)
    both = known.withColumn("_known", F.lit(True)).unionByName(newest.withColumn("_known", F.lit(False)))
    # Of equal rows the stored one is the greater, by the last column.
    return latest_per_key(both, "listing_id", ["updated_at", "loaded_at"]).where("not _known").drop("_known")


def listing_status_history(listings: DataFrame) -> DataFrame:
    """Validity periods of each listing's (listing_status, sync_status) pair, one per change.

    Versions with an ``updated_at`` are ordered by it and then by ``loaded_at``; consecutive versions with
    equal pairs (NULL equal to NULL) form one period, which lasts until the next period starts. The window
    holds one listing's versions, so its size is the number of deliveries of that listing.
    """
    versions = (
        listings.where(F.col("listing_id").isNotNull() & F.col("updated_at").isNotNull())
        .select("listing_id", "listing_status", "sync_status", "updated_at", "loaded_at")
        .distinct()
    )
    order = Window.partitionBy("listing_id").orderBy(
        "updated_at", "loaded_at", F.asc_nulls_first("listing_status"), F.asc_nulls_first("sync_status")
    )
    prev_status = F.lag("listing_status").over(order)
    prev_sync = F.lag("sync_status").over(order)
    first = F.row_number().over(order) == 1
    changed = first | ~(F.col("listing_status").eqNullSafe(prev_status) & F.col("sync_status").eqNullSafe(prev_sync))
    starts = versions.withColumn("_starts", changed).where("_starts")
    periods = Window.partitionBy("listing_id").orderBy("updated_at", "loaded_at")
    return starts.select(
        "listing_id", "listing_status", "sync_status",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(periods).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


UPSERT_LISTINGS_SQL = f"""
select {", ".join(LISTING_COLUMNS)}
from (select *, row_number() over (partition by listing_id order by updated_at desc nulls last,
        loaded_at desc nulls last, {", ".join(f"{c} desc nulls last" for c in LISTING_COLUMNS if c != "listing_id")})
        as rn
      from listings where listing_id is not null)
where rn = 1
"""

LISTING_STATUS_HISTORY_SQL = """
with v as (select distinct listing_id, listing_status, sync_status, updated_at, loaded_at from listings
           where listing_id is not null and updated_at is not null),
o as (select *, row_number() over w as rn,
        lag(listing_status) over w as ps, lag(sync_status) over w as pss
      from v window w as (partition by listing_id order by updated_at, loaded_at,
                          listing_status asc nulls first, sync_status asc nulls first)),
s as (select * from o where rn = 1 or listing_status is distinct from ps or sync_status is distinct from pss)
select listing_id, listing_status, sync_status, updated_at as valid_from,
    lead(updated_at) over (partition by listing_id order by updated_at, loaded_at) as valid_to,
    lead(updated_at) over (partition by listing_id order by updated_at, loaded_at) is null as is_current
from s
"""
