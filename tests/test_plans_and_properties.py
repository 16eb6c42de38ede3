"""Plan shape and whole-table properties of the models."""

from __future__ import annotations

from pyspark.sql import functions as F

from placepulse.operators import marts, reports
from placepulse.plans.models import LocationModels
from tests.conftest import data_dir, spark_rows

SF = data_dir("sf0.01")
ODD = data_dir("odd")

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_plans_stay_in_the_jvm_without_cartesian_joins(spark, scratch_dir):
    m = LocationModels(spark, SF, warehouse=scratch_dir)
    dim = m.dim_locations_plan()
    plans = [dim, m.fct_reviews_plan(dim), m.fct_listing_health_plan(dim), marts.agg_brand_performance(dim),
             marts.agg_state_summary(dim), marts.agg_review_trends(m.stg_reviews, dim),
             reports.state_health_top10(dim), reports.publisher_coverage_gaps(m.stg_places, m.raw("listings"))]
    for df in plans:
        text = _plan(df)
        assert not any(f in text for f in FORBIDDEN), text[:500]


def test_review_measures_never_read_review_text(spark):
    m = LocationModels(spark, SF)
    text = _plan(m.int_review_metrics)
    assert "review_text" not in text
    assert "PushedFilters: [IsNotNull(review_id)]" in text


def test_dimension_and_fact_row_counts(spark):
    m = LocationModels(spark, ODD)
    dim = m.dim_locations_plan()
    assert dim.count() == m.raw("places").count()
    # A place id held by k place rows gives k fact rows per review.
    per_id = m.stg_places.where(F.col("fsq_place_id").isNotNull()).groupBy(
        F.col("fsq_place_id").alias("entity_id")).count()
    expected = m.stg_reviews.join(per_id, "entity_id", "left").select(
        F.sum(F.coalesce(F.col("count"), F.lit(1)))).collect()[0][0]
    assert m.fct_reviews_plan(dim).count() == expected


def test_state_totals_add_up_to_the_dimension(spark):
    dim = LocationModels(spark, ODD).dim_locations_plan()
    states = marts.agg_state_summary(dim)
    got = states.agg(F.sum("total_locations"), F.sum("total_reviews"), F.sum("total_listings")).collect()[0]
    want = dim.agg(F.count(F.lit(1)), F.sum("total_reviews"), F.sum("total_listings")).collect()[0]
    assert tuple(got) == tuple(want)


def test_results_do_not_depend_on_partitioning(spark):
    m = LocationModels(spark, ODD)
    dim = m.dim_locations_plan()
    shuffled = marts.dim_locations(m.stg_places.repartition(7), m.int_review_metrics.repartition(3),
                                   m.int_listing_health.coalesce(1))
    assert sorted(spark_rows(dim), key=repr) == sorted(spark_rows(shuffled), key=repr)
    a = marts.agg_brand_performance(dim)
    b = marts.agg_brand_performance(dim.repartition(11, "state"))
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)
