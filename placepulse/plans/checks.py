"""Data-quality jobs: single checks, the full rule report, and a build that stops on a failed rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placepulse.functions.clock import DEFAULT_AS_OF
from placepulse.operators import quality
from placepulse.plans.models import LocationModels
from placepulse.sources.raw import RAW_TABLES, read_table
from placepulse.sources.raw import validate_source_schemas as validate_schemas


def _raw_tables(m: LocationModels) -> dict[str, DataFrame]:
    return {name: m.raw(name) for name in RAW_TABLES}


def built_tables(m: LocationModels) -> dict[str, DataFrame]:
    """Raw tables, the staging views the rules read, the dimension as stored, and the other marts as plans.

    The rules count ids, ratings and NULLs, so the fact tables are never written and review texts never read.
    """
    tables = _raw_tables(m)
    dim = m.store_dim()
    tables.update(stg_reviews=m.stg_reviews, stg_places=m.stg_places, dim_locations=dim)
    tables.update(m.mart_plans(dim))
    return tables


def check_unique(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Repeated values of every column declared unique, on the raw tables and freshly built marts."""
    return quality.check_unique_all(built_tables(LocationModels(spark, source_dir, as_of)))


def check_not_null(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """NULL counts of every column declared not null, on the raw tables and freshly built marts."""
    return quality.check_not_null_all(built_tables(LocationModels(spark, source_dir, as_of)))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing publisher values outside the accepted four."""
    return quality.check_accepted_values(LocationModels(spark, source_dir).raw("listings"))


def check_valid_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged reviews rated outside one to five."""
    return quality.check_valid_ratings(LocationModels(spark, source_dir).stg_reviews)


def check_health_score_range(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Locations whose health score lies outside 0 to 100."""
    return quality.check_health_score_range(LocationModels(spark, source_dir, as_of).dim_locations_plan())


def check_orphan_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged reviews whose place id matches no place, per id."""
    m = LocationModels(spark, source_dir)
    return quality.check_orphan_reviews(m.stg_reviews, m.stg_places)


def check_orphan_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings whose place id matches no place, per id."""
    m = LocationModels(spark, source_dir)
    return quality.check_orphan_listings(m.raw("listings"), m.raw("places"))


def quality_report(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All 24 declared rules on the raw tables and the built models, with failures per rule."""
    return quality.quality_report(built_tables(LocationModels(spark, source_dir, as_of)))


STATUS_SCHEMA = "rule string, table_name string, column_name string, status string, failures bigint"


def build_with_checks(
    spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None
) -> DataFrame:
    """Build the models stage by stage, running each stage's rules and stopping at the first failing stage.

    Stage 1 checks the raw tables before any model is built; stage 2 stores the dimension and checks it and
    the staged reviews; stage 3 stores the other four marts and checks them. Tables of a skipped stage are
    neither written nor replaced. Each stage's rule counts (one row per rule) come back to the driver to
    decide whether to go on.
    """
    m = LocationModels(spark, source_dir, as_of, warehouse)
    tables = _raw_tables(m)
    results: list[tuple] = []
    failed = False
    for stage in (1, 2, 3):
        rules = [r for r in quality.RULES if r.stage == stage]
        if failed:
            results.extend((r.rule, r.table_name, r.column_name, "skipped", None) for r in rules)
            continue
        if stage == 2:
            tables.update(stg_reviews=m.stg_reviews, stg_places=m.stg_places, dim_locations=m.store_dim())
        elif stage == 3:
            tables.update(m.store_marts(tables["dim_locations"]))
        counts = {
            (row.rule, row.table_name, row.column_name): row.failures
            for row in quality.run_rules(rules, tables).collect()
        }
        for r in rules:
            n = counts[(r.rule, r.table_name, r.column_name)]
            results.append((r.rule, r.table_name, r.column_name, "pass" if n == 0 else "fail", n))
        failed = any(row[3] == "fail" for row in results)
    return spark.createDataFrame(results, STATUS_SCHEMA)


def validate_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns and types of each raw table against the declared source schemas."""
    return validate_schemas(spark, {name: read_table(spark, source_dir, name) for name in RAW_TABLES})

