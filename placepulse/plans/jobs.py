"""Build and maintenance jobs that store tables: the full model build, lookups, exports, merges, history,
incremental facts and month-end snapshots."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.functions.clock import DEFAULT_AS_OF, as_of_date
from placepulse.functions.dates import days_between, month_start
from placepulse.operators import history, marts, reports, snapshots, staging
from placepulse.operators.joins import hot_keys
from placepulse.plans.models import MART_NAMES, VIEW_NAMES, LocationModels
from placepulse.sources.schemas import LOOKUPS
from placepulse.sources.scratch import materialize
from placepulse.sources.tables import read_partitions, source_warehouse, store_partitions, store_table, table_location
from placepulse.sources.versioned import VersionedTable


def _models(spark, source_dir, as_of, warehouse) -> LocationModels:
    return LocationModels(spark, source_dir, as_of, source_warehouse(spark, source_dir, warehouse))


def _count(df: DataFrame, **labels) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count"
    )


def run_location_models(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Build all eleven models: publish the six views, store the dimension, then the four marts from it.

    Every stored table is replaced in full, so a rerun (also after a stop part way) leaves identical tables.
    Returns ``(model, kind, row_count)``.
    """
    m = _models(spark, source_dir, as_of, warehouse)
    views = m.publish_views()
    dim = m.store_dim()
    stored = {"dim_locations": dim, **m.store_marts(dim)}
    parts = [_count(views[name], model=name, kind="view") for name in VIEW_NAMES]
    parts += [_count(stored[name], model=name, kind="table") for name in MART_NAMES]
    return reduce(DataFrame.unionByName, parts)


def mart_row_counts(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None):
    """Row counts of the five stored marts after a build, counted from the stored tables."""
    m = _models(spark, source_dir, as_of, warehouse)
    dim = m.store_dim()
    m.store_marts(dim)
    return reduce(DataFrame.unionByName, [_count(m.stored(n), table_name=n) for n in MART_NAMES])


def mart_roundtrip(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None):
    """Store the location dimension and return it as read back from storage."""
    return _models(spark, source_dir, as_of, warehouse).store_dim()


def load_lookups(spark: SparkSession, csv_paths: dict[str, str], warehouse: str) -> DataFrame:
    """Load headed UTF-8 CSV lookups with declared column types and store them as tables.

    Every file is parsed in full first (a malformed field or a row with the wrong number of fields fails
    the job), and only then are the tables replaced, so a bad file stores nothing.
    """
    frames = {}
    for name, path in csv_paths.items():
        frames[name] = (
            spark.read.schema(LOOKUPS[name])
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .option("encoding", "UTF-8")
            .option("multiLine", True)
            .option("escape", '"')
            .csv(path)
        )
    for df in frames.values():
        df.write.format("noop").mode("overwrite").save()
    stored = {name: store_table(df, table_location(warehouse, name)) for name, df in frames.items()}
    return reduce(DataFrame.unionByName, [_count(df, table_name=name) for name, df in stored.items()])


def partitioned_fact_export(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, export_path: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Export the review fact table as one folder per review month, in a new export beside the previous ones.

    Rows are range-partitioned by month and review id into as many writer tasks as the session's shuffle
    partitions: a busy month spreads over several tasks and files, quiet months share one, so file sizes
    follow the data and no month is one task's work. Returns ``(review_month, row_count)`` counted from the
    written export.
    """
    m = _models(spark, source_dir, as_of, warehouse)
    path = export_path or m.location("fct_reviews_by_month")
    fct = m.fct_reviews_plan(m.store_dim()).withColumn("review_month", month_start(F.col("review_date")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    exported = store_table(fct.repartitionByRange(tasks, "review_month", "review_id"), path, ["review_month"])
    return exported.groupBy(F.col("review_month").cast("date").alias("review_month")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def dedupe_reviews(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store one current row per review id; returns the stored table."""
    m = _models(spark, source_dir, DEFAULT_AS_OF, warehouse)
    return m.store("reviews_current", reports.dedupe_reviews(m.raw("reviews")))


def quarantine_reviews(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Split raw reviews into a clean table and a quarantine table tagged with every failed rule.

    Rows are tagged once, with the reviews of hot places split over several tasks, and every raw row lands in exactly
    one of the tables. Returns the quarantined rows, one per row and reason.
    """
    m = _models(spark, source_dir, DEFAULT_AS_OF, warehouse)
    reviews = m.raw("reviews")
    per_place = reviews.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
    hot = hot_keys(per_place, "entity_id", "n", m.partitions())
    tagged = materialize(reports.quarantine_reasons(reviews, m.raw("places"), hot))
    m.store("reviews_clean", reports.clean_rows(tagged))
    return reports.quarantined_rows(m.store("reviews_quarantined", tagged.where(F.size("reasons") > 0)))


def upsert_listings_batches(spark: SparkSession, table_path: str, batches: list[DataFrame]) -> DataFrame:
    """Merge delivery batches one after another into the stored listings; returns the current listings.

    A batch adds only listings that are newer than what is stored. Older versions never replace newer ones, and a
    batch that is merged twice adds no row.
    """
    table = VersionedTable(spark, table_path)
    for batch in batches:
        table.commit(history.newer_listings(table.read(), batch), kind="append")
    return history.current_listings(table.read())


def compact_listings(spark: SparkSession, table_path: str) -> None:
    """Rewrite the stored listings to one row per listing, so that later reads don't meet old versions."""
    table = VersionedTable(spark, table_path)
    table.commit(history.current_listings(table.read()), kind="replace")


def upsert_listings(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge the listing deliveries of ``source_dir`` into the stored listings; returns the current listings."""
    m = _models(spark, source_dir, DEFAULT_AS_OF, warehouse)
    return upsert_listings_batches(spark, m.location("listings_current"), [m.raw("listings")])


def listing_status_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the validity periods of each listing's status pair; returns the stored table."""
    m = _models(spark, source_dir, DEFAULT_AS_OF, warehouse)
    return m.store("listing_status_history", history.listing_status_history(m.raw("listings")))


def _micros(timestamp: Column) -> Column:
    """A wall-clock timestamp as microseconds since 1970, free of any time-zone conversion."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, timestamp.cast("timestamp_ntz"))


def _from_micros(micros: int) -> Column:
    """The ``timestamp_ntz`` literal of :func:`_micros`, to which filters on a column can be pushed down."""
    return F.lit((datetime(1970, 1, 1) + timedelta(microseconds=micros)).isoformat(sep=" ")).cast("timestamp_ntz")


class IncrementalReviewFacts:
    """The review fact table grown run by run from newly loaded reviews.

    Each run takes raw reviews loaded after the high-water mark of the committed batches, builds their fact rows and
    appends them as a new batch that carries the new mark. A run stopped before its batch is complete left no visible
    rows. Places holding more than an even share of a batch's reviews are
    salted in the join to their place context. A review's age depends on the day it is read, so it isn't stored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def run(self, reviews: DataFrame, stg_places: DataFrame) -> int:
        """Append the facts of reviews loaded after the mark; returns how many raw rows were taken."""
        mark = self.table.mark()
        new = reviews if mark is None else reviews.where(F.col("loaded_at") > _from_micros(mark))
        stats = new.agg(F.count(F.lit(1)).alias("n"), _micros(F.max("loaded_at")).alias("mark")).collect()[0]
        if stats.n == 0:
            return 0
        new = new.where(F.col("loaded_at") <= _from_micros(stats.mark))
        context = stg_places.select(
            F.col("fsq_place_id").alias("location_id"), "place_name", "city", "state",
            marts.joined_labels(F.col("fsq_category_labels")).alias("categories"),
        )
        partitions = int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        per_place = new.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
        hot = hot_keys(per_place, "entity_id", "n", partitions)
        facts = marts.fct_reviews(staging.stg_reviews(new), context, hot).drop("days_since_review")
        self.table.commit(facts, kind="append", mark=stats.mark)
        return stats.n

    def read(self, as_of=DEFAULT_AS_OF) -> DataFrame:
        """The stored facts with each review's age on ``as_of``."""
        stored = self.table.read()
        if stored is None:
            return self.table.spark.createDataFrame([], marts.FCT_REVIEWS_SCHEMA)
        return stored.withColumn("days_since_review", days_between(F.col("review_date"), as_of_date(as_of)))


def incremental_fct_reviews(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Append newly loaded reviews to the stored review facts; returns the stored table."""
    m = _models(spark, source_dir, as_of, warehouse)
    facts = IncrementalReviewFacts(spark, m.location("fct_reviews_incremental"))
    facts.run(m.raw("reviews"), m.stg_places)
    return facts.read(as_of)


def month_ends(first: date, last: date) -> list[date]:
    """Last days of the months from ``first``'s month to ``last``'s month."""
    out, y, mo = [], first.year, first.month
    while (y, mo) <= (last.year, last.month):
        nxt = date(y + (mo == 12), mo % 12 + 1, 1)
        out.append(nxt - timedelta(days=1))
        y, mo = nxt.year, nxt.month
    return out


SNAPSHOT_DATES = month_ends(date(2025, 7, 1), date(2026, 6, 1))


def monthly_health_snapshots(
    spark: SparkSession, source_dir: str, snapshot_dates=None, warehouse: str | None = None
) -> DataFrame:
    """Store each place's health score as of every month end, one partition per snapshot date.

    Recomputing some dates writes only their partitions. Returns the stored table.
    """
    dates = list(snapshot_dates or SNAPSHOT_DATES)
    m = _models(spark, source_dir, DEFAULT_AS_OF, warehouse)
    snaps = snapshots.health_snapshots(m.raw("places"), m.raw("reviews"), m.raw("listings"), dates)
    path = m.location("monthly_health_snapshots")
    store_partitions(snaps, path, "snapshot_date")
    stored = read_partitions(spark, path)
    return stored.select(F.col("snapshot_date").cast("date"), "location_id", "overall_health_score")


def health_score_change(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Places whose health score changed between the last two month-end snapshots."""
    before, after = SNAPSHOT_DATES[-2], SNAPSHOT_DATES[-1]
    stored = monthly_health_snapshots(spark, source_dir, [before, after], warehouse)
    return snapshots.score_change(stored, before, after)

