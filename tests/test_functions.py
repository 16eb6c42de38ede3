"""Hand-worked values for the column helpers: dates, hour boundaries, exact rounding, scores and JSON shapes."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from placepulse.functions.dates import hours_between, parse_place_date, week_start
from placepulse.functions.exact import rounded_mean, rounded_ratio
from placepulse.functions.scores import health_score, listing_health
from placepulse.functions.text import fold_name, phone_key
from placepulse.operators import reports
from tests.conftest import spark_rows


def test_place_dates(spark):
    cases = [
        ("2024-01-15", date(2024, 1, 15)), ("2024-1-5", date(2024, 1, 5)),
        ("2016-09-17T10:57:00", date(2016, 9, 17)), ("2016-09-17 1", date(2016, 9, 17)),
        ("2016-09-17 x", None), ("2016-09-17T", None), ("03/15/1994", date(1994, 3, 15)), ("3/5/1994", date(1994, 3, 5)),
        ("15-Mar-1994", date(1994, 3, 15)), ("4-Jun-2018", date(2018, 6, 4)), ("2024-02-30", None),
        ("02/30/2024", None), ("31-Apr-2020", None), (" 2024-01-15", None), ("2024-01-15 ", None), ("", None),
        ("n/a", None), ("unknown", None), ("2024", None), ("20240115", None), ("1/2/20245", None), (None, None),
        ("2024-02-29", date(2024, 2, 29)), ("2023-02-29", None),
    ]
    df = spark.createDataFrame(cases, "t string, want date")
    got = df.select("t", "want", parse_place_date(F.col("t")).alias("got")).collect()
    assert [(r.t, r.got) for r in got] == [(r.t, r.want) for r in got]


def test_hour_boundaries(spark):
    df = spark.createDataFrame([
        (datetime(2026, 6, 24, 10, 59), datetime(2026, 7, 1, 11, 0), 169),
        (datetime(2026, 6, 24, 11, 0), datetime(2026, 7, 1, 11, 0), 168),
        (datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 3, 30), 2),
        (datetime(2026, 7, 1, 5, 0), datetime(2026, 7, 1, 0, 0), -5),
    ], "a timestamp_ntz, b timestamp_ntz, want bigint")
    assert [r[0] == r[1] for r in df.select(hours_between(F.col("a"), F.col("b")), "want").collect()] == [True] * 4


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame([(date(2026, 6, 29),), (date(2026, 7, 5),), (date(2026, 7, 6),)], "d date")
    assert [r[0] for r in df.select(week_start(F.col("d"))).collect()] == [date(2026, 6, 29)] * 2 + [date(2026, 7, 6)]


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(41, 40), (23 * 100, 80), (-41, 40), (1, 3), (5, 0), (None, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.03, 28.75, -1.03, 0.33, None, None]
    got1 = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"), 1)).collect()]
    assert got1[1] == 28.8


def test_rounded_mean_of_rounded_values(spark):
    df = spark.createDataFrame([("a", 4.35), ("a", 4.36), ("b", None), ("c", 0.005)], "k string, x double")
    got = dict(spark_rows(df.groupBy("k").agg(rounded_mean(F.col("x"), 2, scale=2))))
    assert got == {"a": 4.36, "b": None, "c": 0.01}


def test_health_score_examples(spark):
    rows = [
        # healthy, total, rating, rate, contacts, score: 40h/t + min(6r, 30) + min(0.15p, 15) + 3c
        (2, 3, 4.5, 50.0, 3, 70.2),  # 26.667 + 27 + 7.5 + 9
        (0, 0, None, None, 0, 0.0),
        (1, 1, 5.0, 100.0, 5, 100.0),
        (0, 2, -1.0, 0.0, 1, -3.0),
        (1, 8, 4.99, 28.8, 2, 45.3),  # 5 + 29.94 + 4.32 + 6
        (0, 0, 1.0, 1.0, 0, 6.2),  # 6 + 0.15 = 6.15 exactly, a tie that rounds away from zero
    ]
    df = spark.createDataFrame(rows, "h bigint, t bigint, r double, p double, c bigint, want double")
    got = df.select(health_score(F.col("h"), F.col("t"), F.col("r"), F.col("p"), F.col("c")), "want").collect()
    assert [g[0] for g in got] == [g[1] for g in got]


def test_listing_health_classes(spark):
    pairs = [("LIVE", "SYNCED", "healthy"), ("LIVE", "OUT_OF_SYNC", "stale"), ("LIVE", "ERROR", "error"),
             ("LIVE", None, "pending"), ("live", "SYNCED", "pending"), ("SUPPRESSED", None, "suppressed"),
             ("OPTED_OUT", "ERROR", "opted_out"), (None, None, "pending"), ("PENDING", "SYNCED", "pending")]
    df = spark.createDataFrame(pairs, "s string, y string, want string")
    assert all(r[0] == r[1] for r in df.select(listing_health(F.col("s"), F.col("y")), "want").collect())


def test_phone_keys_and_name_folding(spark):
    df = spark.createDataFrame([("+1 800 555 1000",), ("(800) 555-1000",), ("555-1000",), ("2 800 555 1000",), (None,)],
                               "p string")
    assert [r[0] for r in df.select(phone_key(F.col("p"))).collect()] == ["8005551000", "8005551000", None, None, None]
    names = spark.createDataFrame([("  Café\tROYAL \n",), ("café royal",), ("ÉCOLE",)], "n string")
    assert [r[0] for r in names.select(fold_name(F.col("n"))).collect()] == ["café royal", "café royal", "école"]


def test_listing_hours_and_reasons(spark):
    rows = [
        ("L1", "P1", '{"mon":"09:00-17:00","Sat":null,"wed":5,"thu":{"a":1}}'),
        ("L2", "P1", "{}"), ("L3", "P2", "[]"), ("L4", "P2", '"closed"'), ("L5", None, "{bad"),
        ("L6", None, "{'mon': '9-5'}"), ("L7", None, ""), ("L8", None, None), ("L9", None, '{"mon":"x"} junk'),
        ("L10", None, '  {"monday": "10:00-22:00", "tuesday": "closed"}  '),
        ("L11", None, '{"mon":"x"} {"a":1}'), ("L12", None, '{"mon":"x"}}'), ("L13", None, "5"),
        ("L14", None, '{"sun":"a","sun":"b"}'), ("L15", None, '1,"b":2'), ("L16", None, "1,2"), ("L17", None, " { } "),
    ]
    listings = spark.createDataFrame(rows, "listing_id string, entity_id string, hours string")
    reasons = {r.listing_id: r.reason for r in reports.invalid_listing_hours(listings).collect()}
    assert reasons == {"L2": "empty", "L3": "not_object", "L4": "not_object", "L5": "malformed", "L6": "malformed",
                       "L7": "malformed", "L8": "missing", "L9": "malformed", "L11": "malformed", "L12": "malformed",
                       "L13": "not_object", "L15": "malformed", "L16": "malformed", "L17": "empty"}
    entries = sorted(spark_rows(reports.listing_hours(listings.withColumnRenamed("hours", "hours_json"))), key=repr)
    assert entries == sorted([("L1", "mon", "09:00-17:00"), ("L1", "Sat", None), ("L1", "wed", "5"),
                              ("L1", "thu", '{"a":1}'), ("L10", "monday", "10:00-22:00"),
                              ("L10", "tuesday", "closed"), ("L14", "sun", "a"), ("L14", "sun", "b")], key=repr)


def test_listing_hours_normalized(spark):
    rows = [("L1", '{"mon":"9:00-17:30","Tuesday":"closed","sun":"10:00 - 14:00","xmas":"9-5","wed":"25:00-26:00"}'),
            ("L2", "{bad"), ("L3", None)]
    df = spark.createDataFrame(rows, "listing_id string, hours_json string")
    got = sorted(spark_rows(reports.listing_hours_normalized(df)), key=repr)
    assert got == sorted([
        ("L1", 1, "monday", False, "09:00", "17:30", "9:00-17:30"),
        ("L1", 2, "tuesday", True, None, None, "closed"),
        ("L1", 7, "sunday", False, "10:00", "14:00", "10:00 - 14:00"),
        ("L1", None, None, False, None, None, "9-5"),
        ("L1", 3, "wednesday", False, None, None, "25:00-26:00"),
    ], key=repr)
