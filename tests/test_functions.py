"""Column functions on small rows built in the tests, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions import (
    age_years, day_of_week, epoch_seconds_utc, haversine_km, iso_date_prefix, order_day,
    strict_int, strip_ws, tokens_jvm, tokens_sql, week_of_month, with_feature_message,
)

# (time, lat, long, merch_lat, merch_long, day_of_week, week_of_month, distance km)
FEATURE_ROWS = [
    ("2019-06-17 23:22:30", 30.459, -90.9027, 30.524001, -90.398352, 1, 4, 48.876478206769406),
    ("2019-12-11 23:22:39", 31.3826, -81.4312, 32.030518, -82.329973, 3, 2, 111.47316521882695),
    ("2019-08-02 12:09:07", 33.5623, -112.0559, 33.316304, -112.254863, 5, 1, 33.009955560792996),
    ("2019-08-07 23:43:44", 38.2674, -76.4954, 38.447952, -75.99209, 3, 2, 48.273248442946404),
    ("2019-10-12 07:42:58", 42.2619, -94.5566, 41.82682, -93.97377, 6, 2, 68.25966084141116),
]


def test_feature_formulas_match_known_rows(spark):
    df = spark.createDataFrame(
        [(dt.datetime.fromisoformat(r[0]), *r[1:5]) for r in FEATURE_ROWS],
        "ts TIMESTAMP_NTZ, lat DOUBLE, long DOUBLE, merch_lat DOUBLE, merch_long DOUBLE")
    got = df.select(day_of_week("ts"), week_of_month("ts"),
                    haversine_km("lat", "long", "merch_lat", "merch_long")).collect()
    for row, expected in zip(got, FEATURE_ROWS):
        assert row[0] == expected[5]
        assert row[1] == expected[6]
        assert math.isclose(row[2], expected[7], rel_tol=1e-9)


def test_week_of_month_edges(spark):
    days = ["2019-06-30", "2019-06-01", "2019-06-02", "2020-02-29", "2021-05-31", "2019-12-31"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d DATE")
    got = [r[0] for r in df.select(week_of_month("d")).collect()]
    # brute force: count Sunday-started weeks from the 1st
    expected = []
    for d in days:
        day = dt.date.fromisoformat(d)
        first = day.replace(day=1)
        w = (first.isoweekday() % 7) + 1  # Sunday 1 .. Saturday 7
        expected.append((day.day + w - 2) // 7 + 1)
    assert got == expected
    assert got[0] == 6


def test_distance_edges(spark):
    rows = [(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0), (10.0, 179.9, 10.0, -179.9),
            (None, 1.0, 2.0, 3.0), (89.9, 0.0, -89.9, 180.0)]
    df = spark.createDataFrame(rows, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert math.isclose(got[1], math.pi * 6372.8, rel_tol=1e-12)
    assert got[2] < 25
    assert got[3] is None
    swapped = df.select(haversine_km("c", "d", "a", "b")).collect()
    for x, y in zip(got, (r[0] for r in swapped)):
        assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12)


@pytest.mark.parametrize("line,jvm,sql", [
    ("a  b ", ["a", "", "b"], ["a", "", "b", ""]),
    (" a", ["", "a"], ["", "a"]),
    ("", [""], [""]),
    ("  ", [], ["", "", ""]),
    ("a\t ", ["a\t"], ["a\t", ""]),
])
def test_tokenizers(spark, line, jvm, sql):
    row = spark.createDataFrame([(line,)], "v STRING").select(tokens_jvm("v"), tokens_sql("v")).first()
    assert row[0] == jvm
    assert row[1] == sql


def test_date_readers(spark):
    texts = ["2013-07-25 00:00:00.0", "2013-07-25", "2013/07/26", "26-07-2013", "", None,
             "2014-02-30", "2013-07-25T00:00", "2013-07-2"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = df.select(iso_date_prefix("t"), order_day("t"), epoch_seconds_utc(iso_date_prefix("t"))).collect()
    d = dt.date
    assert [r[0] for r in got] == [d(2013, 7, 25), d(2013, 7, 25), None, None, None, None, None, None, None]
    assert [r[1] for r in got] == [d(2013, 7, 25), d(2013, 7, 25), d(2013, 7, 26), None, None, None,
                                   None, None, None]
    assert got[0][2] == 1374710400


def test_epoch_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2013, 7, 25),), (dt.date(2013, 7, 27),)], "d DATE")
    assert [r[0] for r in df.select(epoch_seconds_utc("d")).collect()] == [1374710400, 1374883200]


def test_age_years_with_leap_birthday(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 2, 29), dt.date(2001, 3, 1)),
            (dt.date(2000, 2, 29), dt.date(2004, 2, 29)), (dt.date(1990, 6, 15), dt.date(2015, 6, 14)),
            (dt.date(1990, 6, 15), dt.date(2015, 6, 15))]
    df = spark.createDataFrame(rows, "b DATE, d DATE")
    assert [r[0] for r in df.select(age_years("b", "d")).collect()] == [0, 1, 4, 24, 25]


def test_strict_int(spark):
    texts = ["0850", " 12", "-3", "n/a", "1,024", "", None, "12a", " -0 "]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    assert [r[0] for r in df.select(strict_int("t")).collect()] == [850, 12, -3, None, None, None, None, None, 0]


def test_strip_ws(spark):
    df = spark.createDataFrame([("  Ab c\t",), ("x",), (None,)], "t STRING")
    assert [r[0] for r in df.select(strip_ws("t")).collect()] == ["Ab c", "x", None]


def test_feature_message_reasons(spark):
    # messages made up for the test
    msgs = [
        ('{"features": [1.0, 2, 3.5, 4]}', [1.0, 2.0, 3.5, 4.0], None),
        ('{"source": "pos-1", "features": [7.0, 6.0, 33.4, 80.1]}', [7.0, 6.0, 33.4, 80.1], None),
        (None, None, "null_value"),
        ('{"features": [1.0, 2', None, "bad_json"),
        ("[1, 2, 3, 4]", None, "bad_json"),
        ('{"feature_list": [1, 2, 3, 4]}', None, "no_features"),
        ('{"features": 5}', None, "no_features"),
        ('{"features": [1, 2, 3]}', None, "wrong_length"),
        ('{"features": [1, 2, 3, 4, 5]}', None, "wrong_length"),
        ('{"features": [1, null, 3, 4]}', None, "null_element"),
        ('{"features": [1, "x", 3, 4]}', None, "null_element"),
        ('{"features": [1, "NaN", 3, 4]}', None, "null_element"),
        ('{"features": [1, 2, 3, 4]} tail', None, "bad_json"),
        ('{"features": [1, 2, 3, 4]}]', None, "bad_json"),
        ('{"features": [1, 2, 3, 4]}] x', None, "bad_json"),
        ('{"features": [1, 2, 3, 4]}}', None, "bad_json"),
        ('{"features": [1, 2, 3, 4]},', None, "bad_json"),
        ('{"features": [1, 2, 3, 1e999]}', None, "null_element"),
        ('{"features": [1, 2, 3, 4]}{"features": [1, 2, 3, 4]}', None, "bad_json"),
        ('{"features": [1, 2, 3, 4]}, {"features": [1, 2, 3, 4]}', None, "bad_json"),
        ("{'features': [1, 2, 3, 4]}", None, "bad_json"),
    ]
    df = spark.createDataFrame([(m[0],) for m in msgs], "value STRING").coalesce(1)
    got = with_feature_message(df).collect()
    for (text, feats, reason), row in zip(msgs, got):
        assert row["reason"] == reason, text
        assert row["features"] == feats, text


def test_user_distance_function_plugs_into_features(spark, odd_dir):
    from quarry.plans.cards import fraud_features
    from quarry.tables import read_table

    @F.pandas_udf("double")
    def numpy_haversine(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
        p1, p2 = np.radians(lat1), np.radians(lat2)
        a = (np.sin((p2 - p1) / 2) ** 2
             + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2)
        return pd.Series(2 * 6372.8 * np.arcsin(np.sqrt(np.minimum(a, 1.0))))

    txns = read_table(spark, odd_dir, "card_txns")
    native = fraud_features(txns, keys=("row_id",)).select("row_id", "distance")
    custom = fraud_features(txns, keys=("row_id",), distance_fn=numpy_haversine).select(
        "row_id", F.col("distance").alias("d2"))
    rows = native.join(custom, "row_id").distinct().collect()
    assert rows
    for r in rows:
        if r.distance is None:
            assert r.d2 is None or math.isnan(r.d2)
        else:
            assert math.isclose(r.distance, r.d2, rel_tol=1e-9, abs_tol=1e-9)


def test_tokenizers_match_split_rules_on_random_lines(spark):
    import random

    def jvm_rule(s):
        if s == "":
            return [""]
        parts = s.split(" ")
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    rng = random.Random(11)
    alphabet = [" ", " ", "a", "B", "\t", "é", "\U0001f642", ","]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(500)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i INT, v STRING")
    got = {r.i: (r.j, r.s) for r in df.select("i", tokens_jvm("v").alias("j"), tokens_sql("v").alias("s")).collect()}
    for i, s in enumerate(lines):
        assert got[i][0] == jvm_rule(s), repr(s)
        assert got[i][1] == s.split(" "), repr(s)


def test_date_readers_match_rule_on_random_texts(spark):
    import random
    import re

    def rule(s, slashes):
        pattern = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}" + (r"|[0-9]{4}/[0-9]{2}/[0-9]{2}" if slashes else "") + r")( .*)?$"
        if s is None or not re.match(pattern, s, re.S):
            return None
        try:
            return dt.date.fromisoformat(s[:10].replace("/", "-"))
        except ValueError:
            return None

    rng = random.Random(5)
    texts = []
    for _ in range(400):
        y, m, d = rng.randint(1999, 2030), rng.randint(0, 13), rng.randint(0, 32)
        sep = rng.choice(["-", "-", "/", "."])
        tail = rng.choice(["", "", " 00:00:00.0", "T10:00", " x", "0", "  "])
        texts.append(f"{y:04d}{sep}{m:02d}{sep}{d:02d}{tail}")
    texts += ["", None, "2020-02-29", "2021-02-29", "2013/07/26 ", "13-07-2013"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = {r.i: (r.a, r.b) for r in df.select("i", iso_date_prefix("t").alias("a"), order_day("t").alias("b")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (rule(t, False), rule(t, True)), repr(t)


def test_calendar_features_for_every_day_1990_to_2030(spark):
    start = dt.date(1990, 1, 1)
    n = (dt.date(2030, 12, 31) - start).days + 1
    days = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    got = days.select("d", day_of_week("d").alias("w"), week_of_month("d").alias("m")).collect()
    assert len(got) == n
    for r in got:
        first = r.d.replace(day=1)
        sunday_first_weekday = first.isoweekday() % 7 + 1  # Sunday 1 .. Saturday 7
        assert r.w == r.d.isoweekday()
        assert r.m == (r.d.day + sunday_first_weekday - 2) // 7 + 1
