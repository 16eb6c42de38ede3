"""Small builders for the DuckDB statements that state, independently of Spark, what a model returns.

The statements are used by the tests to check the Spark operators; they run over views named like the raw
tables. Means and ratios use integer arithmetic so that they are exact and round half away from zero.
"""

from __future__ import annotations

AS_OF_SQL = "timestamp '2026-07-01 00:00:00'"


def ratio_sql(num: str, den: str, places: int) -> str:
    """``num / den`` of integer expressions rounded half away from zero, as a double; NULL when den is 0."""
    p = 10**places
    n = f"cast({num} as hugeint)"
    d = f"cast(nullif({den}, 0) as hugeint)"
    return f"(cast(sign({n}) * ((2 * {p} * abs({n}) + {d}) // (2 * {d})) as double) / {p})"


def mean_sql(expr: str, places: int, scale: int = 0) -> str:
    """Exact mean of non-NULL ``expr`` rounded to ``places``; ``scale`` is the decimals its values carry."""
    units = f"cast(round({expr} * {10**scale}) as hugeint)" if scale else f"cast({expr} as hugeint)"
    return ratio_sql(f"sum({units})", f"(count({expr}) * {10**scale})", places)


def count_if_sql(pred: str) -> str:
    """Rows where ``pred`` is true, as a bigint that is never NULL."""
    return f"cast(count(*) filter (where {pred}) as bigint)"
