"""Storage jobs: merges, history, incremental facts, snapshots, exports, lookups and staged builds."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from placepulse.operators import history, marts, metrics, quality, snapshots, staging
from placepulse.plans import checks, jobs
from placepulse.plans.models import LocationModels
from placepulse.sources.tables import read_stored
from tests.conftest import assert_same_rows, data_dir, duck, spark_rows

SF = data_dir("sf0.01")
ODD = data_dir("odd")


def test_upsert_any_batching_gives_same_table(spark, scratch_dir):
    listings = spark.read.parquet(f"{ODD}/listings.parquet")
    want = duck(ODD, history.UPSERT_LISTINGS_SQL)
    # Newest deliveries first, then the oldest, then one batch merged twice.
    late = listings.where(F.col("loaded_at") >= "2025-01-01")
    early = listings.where(~(F.col("loaded_at") >= "2025-01-01") | F.col("loaded_at").isNull())
    table = jobs.upsert_listings_batches(spark, os.path.join(scratch_dir, "cur"), [late, early, late])
    assert_same_rows(table, want)
    one_go = history.current_listings(listings)
    assert_same_rows(one_go, want)


def test_listing_status_history(spark):
    for folder in (SF, ODD):
        got = history.listing_status_history(spark.read.parquet(f"{folder}/listings.parquet"))
        assert_same_rows(got, duck(folder, history.LISTING_STATUS_HISTORY_SQL))


def test_incremental_facts_equal_full_build(spark, scratch_dir):
    m = LocationModels(spark, ODD, warehouse=scratch_dir)
    reviews = m.raw("reviews")
    facts = jobs.IncrementalReviewFacts(spark, os.path.join(scratch_dir, "inc"))
    cutoffs = ["2023-01-01", "2025-06-01", "2026-03-01"]
    for c in cutoffs:
        facts.run(reviews.where(F.col("loaded_at") < c), m.stg_places)
    facts.run(reviews, m.stg_places)
    assert facts.run(reviews, m.stg_places) == 0
    assert_same_rows(facts.read(), duck(ODD, marts.FCT_REVIEWS_SQL))
    later = LocationModels(spark, ODD, "2026-12-31 00:00:00", scratch_dir)
    want = spark_rows(later.fct_reviews_plan(later.dim_locations_plan()))
    assert_same_rows(facts.read("2026-12-31 00:00:00"), want)


def test_snapshots_equal_dimension_at_each_month_end(spark):
    m = LocationModels(spark, ODD)
    dates = [date(2025, 7, 31), date(2026, 2, 28), date(2026, 6, 30)]
    snaps = snapshots.health_snapshots(m.raw("places"), m.raw("reviews"), m.raw("listings"), dates)
    for d in dates:
        cut = F.col("loaded_at") < F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
        stg_r = staging.stg_reviews(m.raw("reviews").where(cut))
        stg_l = staging.stg_listings(m.raw("listings").where(cut))
        dim = marts.dim_locations(m.stg_places, metrics.int_review_metrics(stg_r), metrics.int_listing_health(stg_l))
        want = dim.select("location_id", "overall_health_score")
        got = snaps.where(F.col("snapshot_date") == F.lit(d)).select("location_id", "overall_health_score")
        assert_same_rows(got, spark_rows(want))


def test_score_change_reports_only_differences(spark):
    rows = [
        (date(2026, 5, 31), "a", 10.0), (date(2026, 6, 30), "a", 12.5),
        (date(2026, 5, 31), "b", 20.0), (date(2026, 6, 30), "b", 20.0),
        (date(2026, 5, 31), "c", 1.0), (date(2026, 5, 31), "c", 3.0), (date(2026, 6, 30), "c", 2.0),
        (date(2026, 6, 30), "d", 5.0), (date(2026, 5, 31), None, 1.0), (date(2026, 6, 30), None, 2.0),
    ]
    df = spark.createDataFrame(rows, "snapshot_date date, location_id string, overall_health_score double")
    got = snapshots.score_change(df, date(2026, 5, 31), date(2026, 6, 30))
    assert_same_rows(got, [("a", 10.0, 12.5, 2.5), ("c", 3.0, 2.0, -1.0)])


def test_run_location_models_counts_and_rerun(spark, scratch_dir):
    first = {r.model: (r.kind, r.row_count) for r in jobs.run_location_models(spark, SF, warehouse=scratch_dir).collect()}
    again = {r.model: (r.kind, r.row_count) for r in jobs.run_location_models(spark, SF, warehouse=scratch_dir).collect()}
    assert first == again and len(first) == 11
    assert first["dim_locations"][1] == duck(SF, "select count(*) from places")[0][0]
    assert first["fct_reviews"][1] == len(duck(SF, marts.FCT_REVIEWS_SQL))
    counts = {r.table_name: r.row_count for r in jobs.mart_row_counts(spark, SF, warehouse=scratch_dir).collect()}
    assert counts == {k: v[1] for k, v in first.items() if v[0] == "table"}


def test_build_with_checks_stops_after_failed_stage(spark, scratch_dir):
    got = checks.build_with_checks(spark, ODD, warehouse=scratch_dir).collect()
    assert len(got) == 24
    status = {(r.rule, r.table_name, r.column_name): r.status for r in got}
    assert sum(s == "skipped" for s in status.values()) == 14
    assert status[("unique", "places", "fsq_place_id")] == "fail"
    assert not os.path.exists(os.path.join(scratch_dir, "dim_locations"))


def test_build_with_checks_runs_all_stages_on_clean_input(spark, scratch_dir, tmp_path):
    src = str(tmp_path / "clean")
    m = LocationModels(spark, SF)
    places = m.raw("places").where(F.col("fsq_place_id").isNotNull()).dropDuplicates(["fsq_place_id"])
    places.write.parquet(f"{src}/places.parquet")
    ids = places.select(F.col("fsq_place_id").alias("entity_id"))
    (m.raw("listings").where(F.col("listing_id").isNotNull() & F.col("publisher").isin("Google", "Yelp"))
     .dropDuplicates(["listing_id"]).write.parquet(f"{src}/listings.parquet"))
    (m.raw("reviews").where(F.col("review_id").isNotNull() & F.col("rating").between(1, 5))
     .join(ids, "entity_id", "left_semi").dropDuplicates(["review_id"]).write.parquet(f"{src}/reviews.parquet"))
    (m.raw("business_profiles").where(F.col("gbp_id").isNotNull()).dropDuplicates(["gbp_id"])
     .write.parquet(f"{src}/business_profiles.parquet"))
    got = checks.build_with_checks(spark, src, warehouse=scratch_dir).collect()
    stage3 = {(r.rule, r.table_name): r.status for r in got if r.table_name in ("fct_reviews", "agg_state_summary")}
    assert all(r.status in ("pass", "fail") for r in got)
    assert stage3[("unique", "fct_reviews")] == "pass"
    assert os.path.exists(os.path.join(scratch_dir, "agg_state_summary"))


def test_quality_report_agrees_with_single_checks(spark, scratch_dir):
    m = LocationModels(spark, ODD, warehouse=scratch_dir)
    tables = checks.built_tables(m)
    report = {(r.rule, r.table_name, r.column_name): (r.failures, r.passed)
              for r in quality.quality_report(tables).collect()}
    assert len(report) == 24
    assert report[("unique", "places", "fsq_place_id")][0] == len(duck(
        ODD, "select fsq_place_id from places where fsq_place_id is not null group by 1 having count(*) > 1"))
    assert report[("orphan_reviews", "stg_reviews", "entity_id")][0] == len(duck(ODD, quality.CHECK_ORPHAN_REVIEWS_SQL))
    assert report[("accepted_values", "listings", "publisher")][0] == len(duck(ODD, quality.CHECK_ACCEPTED_VALUES_SQL))
    assert report[("not_null", "reviews", "rating")][0] == duck(ODD, "select count(*) from reviews where rating is null")[0][0]
    assert all(passed == (n == 0) for n, passed in report.values())


def test_load_lookups_round_trip_and_failure(spark, tmp_path):
    cats = tmp_path / "cats.csv"
    pubs = tmp_path / "pubs.csv"
    cats.write_text("category_id,category_label,vertical\n1,Cafe,Dining\n1,Bistro,Dining\n2,\"Bar, Pub\",Night\n")
    pubs.write_text("publisher_id,publisher_name,publisher_type,priority\n1,Google,search,1\n")
    wh = str(tmp_path / "wh")
    got = jobs.load_lookups(spark, {"category_mappings": str(cats), "publisher_list": str(pubs)}, wh)
    assert sorted(spark_rows(got)) == [("category_mappings", 3), ("publisher_list", 1)]
    stored = read_stored(spark, f"{wh}/category_mappings")
    assert sorted(spark_rows(stored)) == [(1, "Bistro", "Dining"), (1, "Cafe", "Dining"), (2, "Bar, Pub", "Night")]
    bad = tmp_path / "bad.csv"
    bad.write_text("publisher_id,publisher_name,publisher_type,priority\nx,Google,search,1\n")
    wh2 = str(tmp_path / "wh2")
    with pytest.raises(Exception):
        jobs.load_lookups(spark, {"category_mappings": str(cats), "publisher_list": str(bad)}, wh2)
    assert not os.path.exists(f"{wh2}/category_mappings")
    short = tmp_path / "short.csv"
    short.write_text("publisher_id,publisher_name,publisher_type,priority\n1,Google,search\n")
    with pytest.raises(Exception):
        jobs.load_lookups(spark, {"publisher_list": str(short)}, wh2)


def test_partitioned_export(spark, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    got = jobs.partitioned_fact_export(spark, ODD, export_path=out, warehouse=scratch_dir)
    want = duck(ODD, f"select cast(date_trunc('month', review_date) as date), count(*) from ({marts.FCT_REVIEWS_SQL}) "
                     "group by 1")
    assert_same_rows(got, want)
    month = spark.read.parquet(out).where(F.col("review_month") == F.lit(date(2026, 6, 1)))
    assert month.count() == dict((r[0], r[1]) for r in want)[date(2026, 6, 1)]


def test_dedupe_and_quarantine_are_stored(spark, scratch_dir):
    n = jobs.dedupe_reviews(spark, ODD, warehouse=scratch_dir).count()
    assert n == duck(ODD, "select count(distinct review_id) from reviews")[0][0]
    jobs.quarantine_reviews(spark, ODD, warehouse=scratch_dir)
    clean = read_stored(spark, os.path.join(scratch_dir, "reviews_clean")).count()
    held = read_stored(spark, os.path.join(scratch_dir, "reviews_quarantined")).count()
    assert clean + held == duck(ODD, "select count(*) from reviews")[0][0]


def test_not_null_counts_per_table_in_one_pass(spark):
    # Made-up rows with NULLs in two columns of one table.
    df = spark.createDataFrame([("a", None), (None, 3), (None, None), ("", 1)], "review_id string, rating int")
    got = spark_rows(quality.null_rows(df, ["review_id", "rating"], "reviews"))
    assert sorted(got) == [("reviews", "rating", 2), ("reviews", "review_id", 2)]
    assert spark_rows(quality.check_not_null(df.where("review_id is not null"), "review_id", "reviews")) == []


def test_rules_read_no_review_texts_and_store_no_facts(spark, scratch_dir):
    tables = checks.built_tables(LocationModels(spark, ODD, warehouse=scratch_dir))
    for result in (quality.check_unique_all(tables), quality.check_not_null_all(tables)):
        assert "review_text" not in result._jdf.queryExecution().executedPlan().toString()
    assert sorted(os.listdir(scratch_dir)) == ["dim_locations"]


def test_snapshot_partition_rewrite_keeps_other_dates(spark, scratch_dir):
    first = jobs.monthly_health_snapshots(spark, ODD, [date(2026, 4, 30), date(2026, 5, 31)], warehouse=scratch_dir)
    n_april = first.where(F.col("snapshot_date") == F.lit(date(2026, 4, 30))).count()
    again = jobs.monthly_health_snapshots(spark, ODD, [date(2026, 5, 31)], warehouse=scratch_dir)
    assert again.where(F.col("snapshot_date") == F.lit(date(2026, 4, 30))).count() == n_april
    assert again.select("snapshot_date").distinct().count() == 2


def test_every_check_finds_the_odd_rows(spark, scratch_dir):
    m = LocationModels(spark, ODD, warehouse=scratch_dir)
    tables = checks.built_tables(m)
    assert quality.check_unique_all(tables).count() > 0
    assert quality.check_not_null_all(tables).count() > 0
    assert quality.check_accepted_values(tables["listings"]).count() > 0
    assert quality.check_valid_ratings(tables["stg_reviews"]).count() > 0
    assert quality.check_orphan_reviews(tables["stg_reviews"], tables["stg_places"]).count() > 0
    assert quality.check_orphan_listings(tables["listings"], tables["places"]).count() > 0


def test_health_score_range_check(spark):
    # Made-up scores on both sides of the range and on its edges.
    dim = spark.createDataFrame([("a", -3.0), ("b", 0.0), ("c", 100.0), ("d", 100.1), ("e", None)],
                                "location_id string, overall_health_score double")
    assert sorted(spark_rows(quality.check_health_score_range(dim))) == [("a", -3.0), ("d", 100.1)]


def test_salted_join_equals_plain_join_and_spreads_hot_keys(spark):
    from placepulse.operators.joins import hot_keys, salted_left_join

    # Made-up rows: key "h" holds most rows, "d" is held by two small rows, "x" and NULL match nothing.
    big = spark.createDataFrame([("h", i) for i in range(900)] + [("a", 1), ("d", 2), ("x", 3), (None, 4)],
                                "k string, v int")
    small = spark.createDataFrame([("h", "H"), ("a", "A"), ("d", "D1"), ("d", "D2")], "sk string, name string")
    counts = big.groupBy("k").count()
    assert hot_keys(counts.where(F.col("k") != "h"), "k", "count", partitions=2) is None
    hot = hot_keys(counts, "k", "count", partitions=8)
    assert [tuple(r) for r in hot.collect()] == [("h", 8)]
    plain = big.join(small, F.col("k") == F.col("sk"), "left")
    salted = salted_left_join(big, small, "k", "sk", hot)
    assert sorted(spark_rows(salted), key=repr) == sorted(spark_rows(plain), key=repr)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")
    old = [spark.conf.get(k) for k in keys]
    spark.conf.set(keys[0], "-1")
    spark.conf.set(keys[1], "false")
    try:
        shuffled = salted_left_join(big, small, "k", "sk", hot)
        tasks = shuffled.where(F.col("k") == "h").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        for k, v in zip(keys, old):
            spark.conf.set(k, v)
    assert tasks > 1


def test_results_stay_readable_while_other_builds_replace_the_tables(spark, scratch_dir):
    first = LocationModels(spark, SF, warehouse=scratch_dir).store_dim()
    expected = first.count()
    LocationModels(spark, ODD, warehouse=scratch_dir).store_dim()
    LocationModels(spark, SF, warehouse=scratch_dir).store_dim()
    assert first.count() == expected
    assert LocationModels(spark, SF).warehouse != LocationModels(spark, ODD).warehouse
