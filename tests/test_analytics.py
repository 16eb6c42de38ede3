"""Estimates, samples, clusters, the sentiment model and profile matching, checked against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from placepulse.functions.text import phone_key
from placepulse.operators import approximate, clusters, matching, sentiment
from placepulse.plans import locations
from placepulse.plans.models import LocationModels
from tests.conftest import data_dir, spark_rows

ODD = data_dir("odd")
SF = data_dir("sf0.01")


def test_distinct_authors_within_error(spark):
    m = LocationModels(spark, SF)
    fct = m.fct_reviews_plan(m.dim_locations_plan())
    est = approximate.approx_distinct_authors_by_brand(m.stg_reviews, m.dim_locations_plan())
    got = {r.brand: (r.review_count, r.approx_authors) for r in est.collect()}
    exact = {r.brand: (r.n, r.a) for r in fct.where(F.col("place_name").isNotNull()).groupBy(
        F.col("place_name").alias("brand")).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("author_name").alias("a")).collect()}
    assert got.keys() == exact.keys()
    close = 0
    for b, (n, a) in exact.items():
        assert got[b][0] == n
        est = got[b][1]
        assert abs(est - a) <= max(0.10 * a, 2)
        close += abs(est - a) <= 0.05 * a
    assert close >= 0.95 * len(exact)


def test_sync_age_quantiles_rank_bounds(spark):
    stg = LocationModels(spark, ODD).stg_listings
    got = approximate.approx_sync_age_quantiles(stg).collect()
    values = defaultdict(list)
    for r in stg.where(F.col("hours_since_sync").isNotNull()).select("publisher", "hours_since_sync").collect():
        values[r.publisher].append(r.hours_since_sync)
    assert {r.publisher for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.publisher])
        n = len(vs)
        assert r.listing_count == n
        for q, v in zip(approximate.SYNC_AGE_QUANTILES, (r.p50, r.p90, r.p99)):
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_stratified_sample_sizes_and_repeatability(spark):
    stg = LocationModels(spark, data_dir("sf0.1")).stg_reviews
    a = approximate.stratified_review_sample(stg, seed=7)
    b = approximate.stratified_review_sample(stg, seed=7)
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)
    sizes = {r.platform: r.n for r in stg.groupBy("platform").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.platform: r.k for r in a.groupBy("platform").agg(F.count(F.lit(1)).alias("k")).collect()}
    for p, n in sizes.items():
        assert abs(got.get(p, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert a.exceptAll(stg.select("review_id", "entity_id", "platform", "rating", "review_date")).count() == 0


def _brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = defaultdict(set)
    for pid, key in rows:
        parent.setdefault(pid, pid)
        by_phone[key].add(pid)
    for ids in by_phone.values():
        ids = sorted(ids)
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for pid in parent:
        comps[find(pid)].append(pid)
    return {(p, min(c), len(c)) for c in comps.values() if len(c) >= 2 for p in c}


def test_phone_clusters_equal_union_find(spark):
    places = spark.read.parquet(f"{ODD}/places.parquet")
    rows = [(r.p, r.k) for r in places.select(F.col("fsq_place_id").alias("p"), phone_key(F.col("tel")).alias("k"))
            .where(F.col("p").isNotNull() & F.col("k").isNotNull()).collect()]
    got = {tuple(r) for r in clusters.place_duplicate_clusters(places).collect()}
    assert got == _brute_force_clusters(rows)


def test_phone_clusters_on_chains(spark):
    # Made-up places: a chain of four sharing numbers pairwise, a pair, and a place alone.
    rows = [("a", "(800) 555-1000"), ("b", "+1 800 555 1000"), ("b", "800.555.2000"), ("c", "800-555-2000"),
            ("c", "1-800-555-3000"), ("d", "8005553000"), ("e", "555-1234"), ("f", "212 555 0000"),
            ("g", "212-555-0000"), ("h", None), (None, "212-555-0000")]
    places = spark.createDataFrame(rows, "fsq_place_id string, tel string")
    got = {tuple(r) for r in clusters.place_duplicate_clusters(places).collect()}
    assert got == {("a", "a", 4), ("b", "a", 4), ("c", "a", 4), ("d", "a", 4), ("f", "f", 2), ("g", "f", 2)}


def test_sentiment_model_accuracy_and_case_invariance(spark):
    stg = LocationModels(spark, data_dir("sf0.1")).stg_reviews
    model = sentiment.train_sentiment(stg)
    assert model.held_out_rows > 0 and model.held_out_accuracy >= 0.85
    unl = stg.where(F.col("sentiment").isNull())
    base = {r.review_id: r.predicted_sentiment for r in model.predict(unl).collect()}
    noisy = unl.withColumn("review_text", F.concat(F.lit("  \n"), F.upper("review_text"), F.lit("  ")))
    assert {r.review_id: r.predicted_sentiment for r in model.predict(noisy).collect()} == base
    assert set(base.values()) <= set(sentiment.LABELS)
    assert len(base) == unl.select("review_id").distinct().count()


def test_profile_match_finds_the_described_place(spark):
    # Made-up places and profiles: two near twins of places and one profile far from everything.
    places = spark.createDataFrame([
        ("p1", "Corner Kettle Bakery", 32.147186, -119.531093, "685-555-6894"),
        ("p2", "Quorra Coffee", 32.147400, -119.531300, "(733) 555-7676"),
        ("p3", "Nimbrook Savings", 0.0, 0.0, None),
    ], "fsq_place_id string, name string, latitude double, longitude double, tel string")
    profiles = spark.createDataFrame([
        ("g1", "Corner Kettle Bakery", 32.147500, -119.530800, "(685) 555-6894", None),
        ("g2", "QUORRA  coffee", 32.147350, -119.531250, "+1 733 555 7676", None),
        ("g3", "Elsewhere Diner", 40.0, -70.0, "111-555-0000", None),
        ("g4", "Nimbrook Savings", 0.0, 0.0, None, None),
    ], "gbp_id string, name string, latitude double, longitude double, phone string, last_updated timestamp_ntz")
    master = places.withColumnRenamed("name", "place_name").withColumn("phone", phone_key(F.col("tel"))).where("latitude != 0")
    got = {r.gbp_id: r.fsq_place_id for r in matching.profile_place_match(master, profiles).collect()}
    assert got == {"g1": "p1", "g2": "p2"}


def test_profile_match_on_tables_is_mostly_consistent(spark):
    m = LocationModels(spark, SF)
    got = locations.profile_place_match(spark, SF)
    n = got.count()
    profiles = m.raw("business_profiles").where(F.col("gbp_id").isNotNull()).select("gbp_id").distinct().count()
    assert 0.7 * profiles <= n <= profiles
    assert got.groupBy("gbp_id").count().where("count > 1").count() == 0


def test_phone_clusters_with_a_hot_head_office_number(spark):
    # Made-up chain: 300 places share one head-office number, two of them also share a second number
    # with a place outside the chain, and two unrelated places share a third number.
    rows = [(f"c{i:03d}", "(800) 555-1000") for i in range(300)]
    rows += [("c007", "212-555-0001"), ("z1", "212 555 0001"), ("y1", "313-555-0002"), ("y2", "3135550002")]
    places = spark.createDataFrame(rows, "fsq_place_id string, tel string")
    got = {tuple(r) for r in clusters.place_duplicate_clusters(places).collect()}
    chain = {(f"c{i:03d}", "c000", 301) for i in range(300)} | {("z1", "c000", 301)}
    assert got == chain | {("y1", "y1", 2), ("y2", "y1", 2)}
