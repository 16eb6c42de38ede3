"""Data-quality rules on raw tables and built models.

Each check returns its violations as a DataFrame (empty means the rule passes), so it runs on the executors
like any other query and only counts reach the driver. Orphan checks count reviews or listings per place id
before joining, so a place with a huge share of rows is one partial row per task, not all its rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.operators.staging import STG_PLACES_SQL, STG_REVIEWS_SQL

# Publisher values the listings source accepts; compared exactly.
ACCEPTED_PUBLISHERS = ("Google", "Yelp", "Facebook", "Apple Maps")

RATING_RANGE = (1, 5)
HEALTH_SCORE_RANGE = (0, 100)


def check_unique(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row: table, column, value as text, occurrences."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(c.alias("_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("_value").cast("string").alias("value"),
            "occurrences",
        )
    )


def null_rows(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """One row per column: table, column and how many rows hold NULL there (0 included).

    All columns of one table are counted in a single pass over it.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
        for i, c in enumerate(columns)
    ])
    return counts.select(F.inline(rows))


def check_not_null(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """The NULL count of ``column`` as one row, or no row when there are none."""
    return null_rows(df, [column], table_name).where(F.col("null_rows") > 0)


def _by_table(rules) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {}
    for r in rules:
        out.setdefault(r.table_name, []).append(r.column_name)
    return out


def check_accepted_values(df: DataFrame, column: str = "publisher", accepted=ACCEPTED_PUBLISHERS) -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` with the rows holding each; NULL passes."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(accepted)))
        .groupBy(c)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_valid_ratings(stg_reviews: DataFrame) -> DataFrame:
    """Staged reviews rated outside one to five; NULL ratings pass, repeated rows repeat."""
    lo, hi = RATING_RANGE
    return stg_reviews.where((F.col("rating") < lo) | (F.col("rating") > hi)).select("review_id", "rating")


def check_health_score_range(dim: DataFrame) -> DataFrame:
    """Locations whose health score lies outside 0 to 100 (negative average ratings are the usual cause)."""
    lo, hi = HEALTH_SCORE_RANGE
    s = F.col("overall_health_score")
    return dim.where((s < lo) | (s > hi)).select("location_id", "overall_health_score")


def orphans(rows: DataFrame, places: DataFrame, count_name: str) -> DataFrame:
    """Per ``entity_id`` matching no ``fsq_place_id`` (NULL is one orphan id), the rows holding it.

    Rows are counted per id first; only one row per id then meets the place ids in an anti join.
    """
    per_id = rows.groupBy("entity_id").agg(F.count(F.lit(1)).alias(count_name))
    ids = places.select(F.col("fsq_place_id").alias("_place_id")).where(F.col("_place_id").isNotNull())
    return per_id.join(ids, F.col("entity_id") == F.col("_place_id"), "left_anti")


def check_orphan_reviews(stg_reviews: DataFrame, stg_places: DataFrame) -> DataFrame:
    """Staged reviews whose place id is NULL or matches no place, counted per id."""
    return orphans(stg_reviews, stg_places, "orphan_review_count")


def check_orphan_listings(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Listings whose place id is NULL or matches no place, counted per id; every version counts."""
    return orphans(listings, places, "orphan_listing_count")


@dataclass(frozen=True)
class Rule:
    """One declared data rule and the table and column it guards."""

    rule: str
    table_name: str
    column_name: str
    stage: int


def _key_rules(table: str, column: str, stage: int) -> list[Rule]:
    return [Rule("unique", table, column, stage), Rule("not_null", table, column, stage)]


# The 24 declared rules in stage order: raw tables, then the dimension and review checks, then the other marts.
RULES: tuple[Rule, ...] = tuple(
    _key_rules("places", "fsq_place_id", 1)
    + _key_rules("listings", "listing_id", 1)
    + _key_rules("reviews", "review_id", 1)
    + _key_rules("business_profiles", "gbp_id", 1)
    + [Rule("not_null", "reviews", "rating", 1), Rule("accepted_values", "listings", "publisher", 1)]
    + _key_rules("dim_locations", "location_id", 2)
    + [
        Rule("valid_ratings", "stg_reviews", "rating", 2),
        Rule("orphan_reviews", "stg_reviews", "entity_id", 2),
        Rule("health_score_range", "dim_locations", "overall_health_score", 2),
    ]
    + _key_rules("fct_reviews", "review_id", 3)
    + [Rule("not_null", "fct_reviews", "rating", 3)]
    + _key_rules("fct_listing_health", "listing_id", 3)
    + _key_rules("agg_brand_performance", "brand", 3)
    + _key_rules("agg_state_summary", "state", 3)
)


def rule_failures(rule: Rule, tables: dict[str, DataFrame]) -> DataFrame:
    """One row ``(rule, table_name, column_name, failures)`` for a rule over the named tables.

    ``failures`` counts distinct repeated values for unique, NULL rows for not_null, distinct values outside
    the list for accepted_values, rows out of range for the range rules and distinct orphan ids for orphans.
    """
    if rule.rule == "unique":
        bad = check_unique(tables[rule.table_name], rule.column_name, rule.table_name)
    elif rule.rule == "not_null":
        bad = tables[rule.table_name].where(F.col(rule.column_name).isNull())
    elif rule.rule == "accepted_values":
        bad = check_accepted_values(tables[rule.table_name], rule.column_name)
    elif rule.rule == "valid_ratings":
        bad = check_valid_ratings(tables["stg_reviews"])
    elif rule.rule == "health_score_range":
        bad = check_health_score_range(tables["dim_locations"])
    elif rule.rule == "orphan_reviews":
        bad = check_orphan_reviews(tables["stg_reviews"], tables["stg_places"])
    else:
        raise ValueError(f"unknown rule {rule.rule!r}")
    return bad.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(rule.rule).alias("rule"),
        F.lit(rule.table_name).alias("table_name"),
        F.lit(rule.column_name).alias("column_name"),
        "failures",
    )


def run_rules(rules, tables: dict[str, DataFrame]) -> DataFrame:
    """The failures of several rules as one DataFrame, one row per rule.

    Not-null rules on the same table share one pass over it; every other rule is its own aggregation.
    """
    not_null = [r for r in rules if r.rule == "not_null"]
    parts = [rule_failures(r, tables) for r in rules if r.rule != "not_null"]
    for table, columns in _by_table(not_null).items():
        parts.append(null_rows(tables[table], columns, table).select(
            F.lit("not_null").alias("rule"), "table_name", "column_name", F.col("null_rows").alias("failures")
        ))
    return reduce(DataFrame.unionByName, parts)


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All 24 rules: ``(rule, table_name, column_name, failures, passed)``."""
    return run_rules(RULES, tables).withColumn("passed", F.col("failures") == 0)


def check_unique_all(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of every column declared unique, on raw tables and marts."""
    rules = [r for r in RULES if r.rule == "unique"]
    return reduce(DataFrame.unionByName, [check_unique(tables[r.table_name], r.column_name, r.table_name)
                                          for r in rules])


def check_not_null_all(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every column declared not null that holds NULLs."""
    rules = [r for r in RULES if r.rule == "not_null"]
    parts = [null_rows(tables[t], cols, t) for t, cols in _by_table(rules).items()]
    return reduce(DataFrame.unionByName, parts).where(F.col("null_rows") > 0)


CHECK_ACCEPTED_VALUES_SQL = f"""
select publisher, cast(count(*) as bigint) as occurrences from listings
where publisher is not null and publisher not in ({", ".join(repr(p) for p in ACCEPTED_PUBLISHERS)})
group by publisher
"""

CHECK_VALID_RATINGS_SQL = f"""
with stg_reviews as ({STG_REVIEWS_SQL})
select review_id, rating from stg_reviews where rating < 1 or rating > 5
"""

CHECK_ORPHAN_REVIEWS_SQL = f"""
with stg_reviews as ({STG_REVIEWS_SQL}), stg_places as ({STG_PLACES_SQL})
select r.entity_id, cast(count(*) as bigint) as orphan_review_count
from stg_reviews r left join stg_places p on r.entity_id = p.fsq_place_id
where p.fsq_place_id is null
group by r.entity_id
"""

CHECK_ORPHAN_LISTINGS_SQL = """
select l.entity_id, cast(count(*) as bigint) as orphan_listing_count
from listings l
where l.entity_id is null or l.entity_id not in (select fsq_place_id from places where fsq_place_id is not null)
group by l.entity_id
"""
