"""Each model equals its DuckDB statement on the shared tables and on the odd-row copy."""

from __future__ import annotations

import pytest

from placepulse.operators import marts, metrics, staging
from placepulse.plans.models import LocationModels
from tests.conftest import assert_same_rows, data_dir, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def models(request, spark, tmp_path_factory):
    folder = data_dir(request.param)
    return folder, LocationModels(spark, folder, warehouse=str(tmp_path_factory.mktemp("wh")))


def test_stg_places(models):
    folder, m = models
    assert_same_rows(m.stg_places.drop("bbox"), [r[:24] + r[25:] for r in duck(folder, staging.STG_PLACES_SQL)])


def test_stg_listings(models):
    folder, m = models
    assert_same_rows(m.stg_listings, duck(folder, staging.STG_LISTINGS_SQL))


def test_stg_reviews(models):
    folder, m = models
    assert_same_rows(m.stg_reviews, duck(folder, staging.STG_REVIEWS_SQL))


def test_stg_profiles(models):
    folder, m = models
    assert_same_rows(m.stg_profiles, duck(folder, staging.STG_PROFILES_SQL))


def test_int_review_metrics(models):
    folder, m = models
    assert_same_rows(m.int_review_metrics, duck(folder, metrics.INT_REVIEW_METRICS_SQL))


def test_int_listing_health(models):
    folder, m = models
    assert_same_rows(m.int_listing_health, duck(folder, metrics.INT_LISTING_HEALTH_SQL))


def test_dim_locations(models):
    folder, m = models
    dim = m.store_dim()
    assert dim.columns == list(marts.DIM_COLUMNS)
    assert_same_rows(dim, duck(folder, marts.DIM_LOCATIONS_SQL))


def test_facts_and_summaries(models):
    folder, m = models
    dim = m.store_dim()
    stored = m.store_marts(dim)
    assert_same_rows(stored["fct_reviews"], duck(folder, marts.FCT_REVIEWS_SQL))
    assert_same_rows(stored["fct_listing_health"], duck(folder, marts.FCT_LISTING_HEALTH_SQL))
    assert_same_rows(stored["agg_brand_performance"], duck(folder, marts.AGG_BRAND_PERFORMANCE_SQL))
    assert_same_rows(stored["agg_state_summary"], duck(folder, marts.AGG_STATE_SUMMARY_SQL))


def test_top_brands_in_order(models):
    folder, m = models
    got = [tuple(r) for r in marts.top_brands(marts.agg_brand_performance(m.dim_locations_plan())).collect()]
    assert got == duck(folder, marts.TOP_BRANDS_SQL)


def test_review_trends(models):
    folder, m = models
    trends = marts.agg_review_trends(m.stg_reviews, m.store_dim())
    assert_same_rows(trends, duck(folder, marts.AGG_REVIEW_TRENDS_SQL))
