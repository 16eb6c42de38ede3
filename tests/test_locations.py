"""The place master and the jobs built on it, on hand-worked rows and against brute force."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest

from placepulse.functions import geo
from placepulse.operators import competition, complaints, listing_links, master, matching
from placepulse.operators.history import LISTING_COLUMNS
from placepulse.operators.reports import DEDUPE_REVIEWS_SQL
from placepulse.plans import locations
from placepulse.sources.schemas import PLACES
from tests.conftest import data_dir, duck, spark_rows

ODD = data_dir("odd")


def _places(spark, rows):
    """Raw place rows from dictionaries; columns that a row leaves out are NULL."""
    types = ", ".join(f"{name} {'string' if kind is None else kind.simpleString()}" for name, kind in PLACES)
    return spark.createDataFrame([tuple(row.get(name) for name, _ in PLACES) for row in rows], types)


def test_the_newest_delivery_of_a_place_counts(spark):
    raw = _places(spark, [
        {"fsq_place_id": "a", "name": "Old", "date_refreshed": "2025-03-01"},
        {"fsq_place_id": "a", "name": "New", "date_refreshed": "12/31/2025"},
        {"fsq_place_id": "a", "name": "Undated", "date_refreshed": "unknown"},
        {"fsq_place_id": "b", "name": "Ax", "tel": None}, {"fsq_place_id": "b", "name": "Ax", "tel": "1"},
        {"fsq_place_id": "b", "name": None, "tel": "9"}, {"fsq_place_id": None, "name": "Nobody"},
    ])
    assert sorted((r.fsq_place_id, r.name, r.tel) for r in master.current_places(raw).collect()) == [
        ("a", "New", None), ("b", "Ax", "1")
    ]


def test_brands_take_their_most_frequent_spelling(spark):
    names = ["Blue Fox", "blue  fox", " Blue Fox\n", "BLUE FOX", "Tie", "TIE", None, "Único"]
    raw = _places(spark, [{"fsq_place_id": str(i), "name": n} for i, n in enumerate(names)])
    got = {r.fsq_place_id: r.brand for r in master.place_master(raw).collect()}
    assert got == {"0": "Blue Fox", "1": "Blue Fox", "2": "Blue Fox", "3": "Blue Fox", "4": "TIE", "5": "TIE", "6": None, "7": "Único"}


def test_states_postcodes_phones_and_coordinates_are_uniform(spark):
    cases = [
        # region, postcode, tel, latitude, longitude -> state, zip5, phone, latitude, longitude
        (" ca ", "94110-1234", "(415) 555-0100", 37.7, -122.4, "CA", "94110", "4155550100", 37.7, -122.4),
        ("new york", "501", "+1 415 555 0100", 0.0, 0.0, "NY", "00501", "4155550100", None, None),
        ("District of Columbia", " 2139\t", "555-0100", 91.0, 5.0, "DC", "02139", None, None, None),
        ("Ontario ", "94110-12", None, math.nan, 5.0, "Ontario", None, None, None, None),
        (None, "941101234", "", 5.0, None, None, None, None, None, None),
        ("", "94110\n", "24155550100", 0.0, 5.0, "", "94110", None, 0.0, 5.0),
    ]
    raw = _places(spark, [
        {"fsq_place_id": str(i), "region": c[0], "postcode": c[1], "tel": c[2], "latitude": c[3], "longitude": c[4]}
        for i, c in enumerate(cases)
    ])
    got = {r.fsq_place_id: (r.state, r.zip5, r.phone, r.latitude, r.longitude) for r in master.place_master(raw).collect()}
    assert got == {str(i): c[5:] for i, c in enumerate(cases)}


def test_the_master_has_every_place_once_and_ignores_repeats(spark, scratch_dir):
    stored = locations.place_master(spark, ODD, warehouse=scratch_dir)
    wanted = duck(ODD, "select distinct fsq_place_id from places where fsq_place_id is not null")
    assert sorted(r.fsq_place_id for r in stored.collect()) == sorted(r[0] for r in wanted)
    raw = spark.read.parquet(f"{ODD}/places.parquet")
    twice = master.place_master(master.current_places(raw.union(raw)))
    assert twice.exceptAll(stored).isEmpty()


def test_profiles_match_by_name_or_phone_and_prefer_both(spark):
    places = _places(spark, [
        {"fsq_place_id": "a", "name": "Oak & Rye", "tel": "415-555-0101", "latitude": 40.0, "longitude": -100.0},
        {"fsq_place_id": "b", "name": "Oak & Rye", "tel": "415-555-0102", "latitude": 40.0001, "longitude": -100.0},
        {"fsq_place_id": "c", "name": "Elm", "tel": None, "latitude": 40.0, "longitude": 179.9999},
        {"fsq_place_id": "d", "name": None, "tel": "415-555-0104", "latitude": 41.0, "longitude": -100.0},
    ])
    profiles = spark.createDataFrame(
        [("both", "OAK & RYE #12", "(415) 555-0101", 40.0002, -100.0), ("name", "Oak and Rye", None, 40.0, -100.0),
         ("near", "oak & rye", None, 40.0002, -100.0), ("dateline", "Elm", None, 40.0, -179.9999),
         ("phone", "Other", "4155550104", 41.0, -100.0001), ("far", "Elm", None, 40.0, 179.9), ("nowhere", "Elm", None, 0.0, 0.0)],
        "gbp_id string, name string, phone string, latitude double, longitude double",
    )
    got = {r.gbp_id: (r.fsq_place_id, r.evidence) for r in matching.profile_place_match(master.place_master(places), profiles).collect()}
    assert got == {"both": ("a", "both"), "near": ("b", "name"), "dateline": ("c", "name"), "phone": ("d", "phone")}


def _listings(spark, rows):
    kinds = {"photos": "array<string>", **dict.fromkeys(("last_synced_at", "created_at", "updated_at", "loaded_at"), "timestamp_ntz")}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in LISTING_COLUMNS)
    return spark.createDataFrame([tuple(row.get(c) for c in LISTING_COLUMNS) for row in rows], schema)


def test_mismatches_are_real_contradictions(spark):
    place = {"fsq_place_id": "p", "tel": "415-555-0101", "postcode": "02139", "locality": "San  José"}
    places = master.place_master(_places(spark, [place, {"fsq_place_id": "bare"}]))
    listings = _listings(spark, [
        {"listing_id": "same", "entity_id": "p", "phone": "+1 (415) 555 0101", "zip": "2139-0001", "city": " SAN JOSÉ"},
        {"listing_id": "all", "entity_id": "p", "phone": "4155550199", "zip": "94110", "city": "San Jose", "publisher": "Yelp"},
        {"listing_id": "blank", "entity_id": "p", "phone": "n/a", "zip": None, "city": " "},
        {"listing_id": "bare", "entity_id": "bare", "phone": "4155550199", "city": "Rome"},
        {"listing_id": "stray", "entity_id": "x", "city": "Rome"}, {"listing_id": "none", "entity_id": None, "city": "Rome"},
    ])
    assert sorted(spark_rows(listing_links.listing_place_mismatch(listings, places))) == [
        ("all", "p", "Yelp", "city", "san jose", "san josé"), ("all", "p", "Yelp", "phone", "4155550199", "4155550101"),
        ("all", "p", "Yelp", "postcode", "94110", "02139"),
    ]


def test_stray_listings_find_their_single_candidate(spark):
    places = master.place_master(_places(spark, [
        {"fsq_place_id": "a", "name": "Oak Café", "tel": "415-555-0101", "postcode": "02139", "address": "12 Elm St"},
        {"fsq_place_id": "b", "name": "Oak", "tel": "415-555-0101", "postcode": "02139", "address": "12B Elm St"},
        {"fsq_place_id": "c", "name": "#!", "tel": "415-555-0101", "postcode": "02139", "address": "12 Elm St"},
        {"fsq_place_id": "d", "name": "Fir", "postcode": "02139", "address": "7 Elm St"},
    ]))
    near = {"zip": "2139", "phone": "4155550101"}
    listings = _listings(spark, [
        {"listing_id": "two", "name": "Oak Café - Boston", "entity_id": "gone", **near},
        {"listing_id": "one", "name": "OAK Bar", "entity_id": None, **near},
        {"listing_id": "house", "name": "Fir Boston", "zip": "02139-1111", "address": "7 Elm Street"},
        {"listing_id": "other house", "name": "Fir Boston", "zip": "02139", "address": "77 Elm Street"},
        {"listing_id": "bare"}, {"listing_id": "known", "name": "Oak", "entity_id": "a", **near},
    ])
    links = listing_links.relink_orphan_listings(listings, places)
    assert sorted(spark_rows(links), key=repr) == sorted([
        ("two", "gone", 2, None), ("one", None, 1, "b"), ("house", None, 1, "d"), ("other house", None, 0, None), ("bare", None, 0, None),
    ], key=repr)
    placed = {r.listing_id: r.entity_id for r in listing_links.relinked(listings, links).collect()}
    assert placed == {"two": None, "one": "b", "house": "d", "other house": None, "bare": None, "known": "a"}


def _distance(a, b):
    p, q, dl = math.radians(a[0]), math.radians(b[0]), math.radians(b[1] - a[1])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(dl / 2) ** 2
    return 2 * geo.EARTH_RADIUS_M * math.asin(math.sqrt(h))


@pytest.mark.parametrize("centre", [(40.0, -100.0), (69.9, 179.99), (-0.01, 0.01)])
def test_competitors_equal_brute_force_in_a_dense_city(spark, centre):
    # Made-up places around one centre, some of them across the date line or the equator.
    pick = random.Random(7)
    rows = []
    for i in range(150):
        lat, lon = centre[0] + pick.uniform(-0.2, 0.2), centre[1] + pick.uniform(-0.3, 0.3)
        lon = lon - 360 if lon > 180 else lon
        categories = pick.choice([["x"], ["x", "y"], ["y", None, "z", "z"], [None], [], None])
        rating = pick.choice([None, 3.5, 4.25, 4.26])
        rows.append((f"p{i:03}", pick.choice(["A", "B", None]), "active" if i % 10 else "closed", lat, lon, categories, rating))
    places = spark.createDataFrame(rows, "fsq_place_id string, brand string, place_status string, latitude double, longitude double, "
                                         "fsq_category_ids array<string>, rating double")
    ratings = places.selectExpr("fsq_place_id as entity_id", "rating as avg_rating")
    wanted = {}
    for a in (r for r in rows if r[2] == "active"):
        near = [
            (_distance(a[3:5], b[3:5]), b[6]) for b in rows
            if b[2] == "active" and a[0] != b[0] and (a[1] is None or b[1] is None or a[1] != b[1])
            and set(a[5] or ()) & set(b[5] or ()) - {None}
        ]
        near = [(d, r) for d, r in near if d <= 10_000]
        rated = [Fraction(str(r)) for _, r in near if r is not None]
        mean = math.floor(sum(rated) / len(rated) * 100 + Fraction(1, 2)) / 100 if rated else None
        better = None if a[6] is None else sum(r > Fraction(str(a[6])) for r in rated)
        wanted[a[0]] = (len(near), min((d for d, _ in near), default=None), a[6], mean, better)
    assert sum(w[0] for w in wanted.values()) > 200
    got = competition.nearby_competitors(places, ratings, group_limit=5).collect()
    assert len(got) == len(wanted)
    for row in got:
        count, nearest, *rest = wanted[row.location_id]
        assert (row.competitor_count, row.avg_rating, row.competitor_avg_rating, row.better_rated) == (count, *rest)
        assert row.nearest_m == pytest.approx(nearest, abs=1e-3)


def test_complaint_words_are_ranked_by_exact_shares(spark):
    # Made-up reviews of a brand with three places and of one with two.
    places = spark.createDataFrame([("a", "Oak"), ("b", "Oak"), ("c", "Oak"), ("d", "Fir"), ("e", "Fir")], "fsq_place_id string, brand string")
    reviews = spark.createDataFrame(
        [("a", 1, "Cold, COLD soup! été"), ("b", 2, "cold tea"), ("c", 1, "123"), ("a", 5, "Good soup"), ("b", 4, "Good tea"),
         ("a", 3, "awful"), ("a", None, "awful"), ("a", 1, None), (None, 1, "awful"), ("d", 1, "awful")],
        "entity_id string, rating int, review_text string",
    )
    got = sorted(spark_rows(complaints.brand_complaint_words(reviews, places)))
    assert [r[:5] for r in got] == [("Oak", 1, "cold", 2, 0), ("Oak", 2, "été", 1, 0)]
    assert [r[5] for r in got] == [pytest.approx(2 / 3), pytest.approx(1 / 3)]
    best = spark_rows(complaints.brand_complaint_words(reviews.where("rating < 3"), places, 2))
    assert [r[2] for r in sorted(best)] == ["cold", "soup"]


def test_unified_locations_count_everything_once(spark, scratch_dir):
    found = {r.location_id: r for r in locations.unified_locations(spark, ODD, warehouse=scratch_dir).collect()}
    reviews = dict(duck(ODD, f"""
        select entity_id, count(*) from ({DEDUPE_REVIEWS_SQL})
        where rating between 1 and 5 and entity_id in (select fsq_place_id from places) group by 1"""))
    assert {k: r.total_reviews for k, r in found.items() if r.total_reviews} == reviews
    assert sum(r.total_listings for r in found.values()) > 0
    taken = [r.gbp_id for r in found.values() if r.gbp_id]
    assert len(taken) == len(set(taken)) > 0
    assert all(r.healthy_listings + r.error_listings <= r.total_listings for r in found.values())
