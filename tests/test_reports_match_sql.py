"""Reports and checks equal their DuckDB statements on the shared tables and on the odd-row copy."""

from __future__ import annotations

import pytest

from placepulse.operators import marts, quality, reports
from placepulse.plans.models import LocationModels
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ctx(request, spark, tmp_path_factory):
    folder = data_dir(request.param)
    m = LocationModels(spark, folder, warehouse=str(tmp_path_factory.mktemp("wh")))
    dim = m.store_dim()
    return folder, m, dim


def _fct_reviews(m, dim):
    return m.fct_reviews_plan(dim)


def _fct_listings(m, dim):
    return m.fct_listing_health_plan(dim)


CASES = {
    "reviews_by_platform": (lambda m, d: reports.reviews_by_platform(m.raw("reviews")), reports.REVIEWS_BY_PLATFORM_SQL),
    "listing_status_counts": (lambda m, d: reports.listing_status_counts(m.raw("listings")),
                              reports.LISTING_STATUS_COUNTS_SQL),
    "place_categories": (lambda m, d: reports.place_categories(m.raw("places")), reports.PLACE_CATEGORIES_SQL),
    "category_labels": (lambda m, d: reports.category_labels(m.raw("places")), reports.CATEGORY_LABELS_SQL),
    "listing_age": (lambda m, d: reports.listing_age(m.stg_listings), reports.LISTING_AGE_SQL),
    "place_date_parse_failures": (lambda m, d: reports.place_date_parse_failures(m.raw("places")),
                                  reports.PLACE_DATE_PARSE_FAILURES_SQL),
    "brand_name_variants": (lambda m, d: reports.brand_name_variants(m.raw("places")),
                            reports.BRAND_NAME_VARIANTS_SQL),
    "publisher_coverage_gaps": (lambda m, d: reports.publisher_coverage_gaps(m.stg_places, m.raw("listings")),
                                reports.PUBLISHER_COVERAGE_GAPS_SQL),
    "closed_places_live_listings": (lambda m, d: reports.closed_places_live_listings(m.stg_places, m.raw("listings")),
                                    reports.CLOSED_PLACES_LIVE_LISTINGS_SQL),
    "unanswered_negative_reviews": (lambda m, d: reports.unanswered_negative_reviews(_fct_reviews(m, d)),
                                    reports.UNANSWERED_NEGATIVE_REVIEWS_SQL),
    "brand_state_matrix": (lambda m, d: reports.brand_state_matrix(d), reports.BRAND_STATE_MATRIX_SQL),
    "platform_rating_by_brand": (lambda m, d: reports.platform_rating_by_brand(m.stg_reviews, d),
                                 reports.PLATFORM_RATING_BY_BRAND_SQL),
    "publisher_health_summary": (lambda m, d: reports.publisher_health_summary(m.stg_listings, d),
                                 reports.PUBLISHER_HEALTH_SUMMARY_SQL),
    "monthly_review_volume": (lambda m, d: reports.monthly_review_volume(m.stg_reviews),
                              reports.MONTHLY_REVIEW_VOLUME_SQL),
    "health_score_distribution": (lambda m, d: reports.health_score_distribution(d),
                                  reports.HEALTH_SCORE_DISTRIBUTION_SQL),
    "category_vertical_summary": (lambda m, d: reports.category_vertical_summary(m.raw("places"),
                                                                                 m.lookup("category_mappings")),
                                  reports.CATEGORY_VERTICAL_SUMMARY_SQL),
    "publisher_type_health": (lambda m, d: reports.publisher_type_health(m.stg_listings, m.lookup("publisher_list")),
                              reports.PUBLISHER_TYPE_HEALTH_SQL),
    "profile_summary_by_state": (lambda m, d: reports.profile_summary_by_state(m.stg_profiles),
                                 reports.PROFILE_SUMMARY_BY_STATE_SQL),
    "rating_drop_alerts": (lambda m, d: reports.rating_drop_alerts(marts.agg_review_trends(m.stg_reviews, d)),
                           reports.RATING_DROP_ALERTS_SQL),
    "response_time_by_platform": (lambda m, d: reports.response_time_by_platform(m.stg_reviews),
                                  reports.RESPONSE_TIME_BY_PLATFORM_SQL),
    "stale_listing_worklist": (lambda m, d: reports.stale_listing_worklist(_fct_listings(m, d)),
                               reports.STALE_LISTING_WORKLIST_SQL),
    "flagged_reviews_by_brand": (lambda m, d: reports.flagged_reviews_by_brand(m.stg_reviews, d),
                                 reports.FLAGGED_REVIEWS_BY_BRAND_SQL),
    "brand_review_velocity": (lambda m, d: reports.brand_review_velocity(m.stg_reviews, d),
                              reports.BRAND_REVIEW_VELOCITY_SQL),
    "reviews_after_closure": (lambda m, d: reports.reviews_after_closure(m.stg_reviews, m.stg_places),
                              reports.REVIEWS_AFTER_CLOSURE_SQL),
    "dedupe_reviews": (lambda m, d: reports.dedupe_reviews(m.raw("reviews")), reports.DEDUPE_REVIEWS_SQL),
    "quarantined_reviews": (lambda m, d: reports.quarantined_rows(
        reports.quarantine_reasons(m.raw("reviews"), m.raw("places"))), reports.QUARANTINED_REVIEWS_SQL),
    "check_accepted_values": (lambda m, d: quality.check_accepted_values(m.raw("listings")),
                              quality.CHECK_ACCEPTED_VALUES_SQL),
    "check_valid_ratings": (lambda m, d: quality.check_valid_ratings(m.stg_reviews), quality.CHECK_VALID_RATINGS_SQL),
    "check_orphan_reviews": (lambda m, d: quality.check_orphan_reviews(m.stg_reviews, m.stg_places),
                             quality.CHECK_ORPHAN_REVIEWS_SQL),
    "check_orphan_listings": (lambda m, d: quality.check_orphan_listings(m.raw("listings"), m.raw("places")),
                              quality.CHECK_ORPHAN_LISTINGS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(ctx, name):
    folder, m, dim = ctx
    build, sql = CASES[name]
    assert_same_rows(build(m, dim), duck(folder, sql))


def test_state_top10_scores(ctx):
    folder, m, dim = ctx
    got = reports.state_health_top10(dim).select("state", "rank", "overall_health_score")
    want = [(r[0], r[1], r[4]) for r in duck(folder, reports.STATE_HEALTH_TOP10_SQL)]
    assert_same_rows(got, want)


def test_most_reviewed_in_order(ctx):
    folder, m, dim = ctx
    got = [tuple(r) for r in reports.most_reviewed_places(dim).orderBy("rank").collect()]
    assert [(r[0], r[3]) for r in got] == [(r[0], r[3]) for r in duck(folder, reports.MOST_REVIEWED_PLACES_SQL)]
