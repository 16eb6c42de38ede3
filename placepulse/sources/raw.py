"""Raw landing tables: reading, schema validation, row counts and previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.sources.schemas import SOURCES, type_matches

RAW_TABLES = ("places", "listings", "reviews", "business_profiles")
LOOKUP_TABLES = ("category_mappings", "publisher_list")


def table_path(source_dir: str, name: str) -> str:
    """Location of one table in a folder holding one Parquet file (or folder) per table."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landing table from ``source_dir``; Parquet keeps pushdown and pruning to the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table and check that its declared columns are present with usable types."""
    df = read_table(spark, source_dir, name)
    problems = schema_problems(name, df)
    blocking = [p for p in problems if p[2] != "extra"]
    if blocking:
        raise ValueError(f"source {name!r} does not match its declared schema: {blocking}")
    return df


def schema_problems(name: str, df: DataFrame) -> list[tuple[str, str, str]]:
    """``(table_name, column_name, problem)`` for one table, ``problem`` in missing / wrong_type / extra."""
    declared = SOURCES[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for col, typ in declared:
        if col not in actual:
            out.append((name, col, "missing"))
        elif not type_matches(typ, actual[col]):
            out.append((name, col, "wrong_type"))
    names = {c for c, _ in declared}
    out.extend((name, col, "extra") for col in actual if col not in names)
    return out


def validate_source_schemas(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per schema problem across the given raw tables, before any model runs.

    Only schemas are inspected (no data is scanned), so the result is small and built on the driver.
    """
    rows = [p for name, df in tables.items() for p in schema_problems(name, df)]
    return spark.createDataFrame(rows, "table_name string, column_name string, problem string")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table: one count per table, unioned into one result."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """A few rows of a table to get to know it; which rows is not specified."""
    return df.limit(n)
