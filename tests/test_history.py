"""Jobs on a card's history, places, thresholds and drift against plain versions.  All rows are made up for
these tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import nearest
from quarry.operators.history import with_history, with_previous
from quarry.plans.drift import largest_gap
from quarry.plans.model import alerts_by_threshold, fold_of


def test_history_of_a_hot_key_over_many_spans(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.choice(["hot", "hot", "hot", "cold", None]), rnd.randint(-50, 300), rnd.choice([None, 1, 2, 3])) for i in range(400)]
    df = spark.createDataFrame(rows, "id INT, key STRING, at LONG, v INT")
    found = with_history(df, ["key"], "at", {"n": ("sum", F.lit(1)), "total": ("sum", F.col("v")), "most": ("max", F.col("v")), "first": ("min", F.col("at"))}, span=20)
    for r in found.collect():
        before = [x for x in rows if x[1] == r.key and x[2] < r["at"]] if r.key else []
        values = [x[3] for x in before if x[3] is not None]
        assert (r.n, r.total, r.most, r.first) == (len(before) or None, sum(values) if values else None, max(values, default=None), min((x[2] for x in before), default=None))


def test_previous_row_however_long_ago(spark):
    rows = [(1, "a", 0, None), (2, "a", 0, 5), (3, "a", 9, 6), (4, "a", 5000, 7), (5, "b", 3, 8)]
    found = with_previous(spark.createDataFrame(rows, "id INT, key STRING, at LONG, v INT"), "key", ["at", "id"], ["id", "v"], span=10)
    assert {r.id: r.previous and tuple(r.previous) for r in found.collect()} == {1: None, 2: (1, None), 3: (2, 5), 4: (3, 6), 5: None}


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6372.8 * math.asin(math.sqrt(min(h, 1)))


@pytest.mark.parametrize("at_once", [200_000, 50])
def test_nearest_place_is_that_of_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(nearest, "PLACES_AT_ONCE", at_once)
    rnd = random.Random(2)
    town = [(40 + rnd.random() / 50, -75 + rnd.random() / 50) for _ in range(150)]
    places = [(i, f"p{i}", *at) for i, at in enumerate([*town, town[0], (89.9, 10.0), (-33.0, 179.99), (1.0, 1.0)])] + [(900, "x", None, 1.0), (901, "y", float("nan"), 1.0)]
    points = [*[(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(100)], *[(40 + rnd.random() / 50, -75 + rnd.random() / 50) for _ in range(100)],
              (-33.0, -179.99), (-90.0, 0.0), town[0], (None, 1.0), (float("nan"), 2.0)]
    df = spark.createDataFrame([(i, *p, "kept") for i, p in enumerate(points)], "id INT, lat DOUBLE, long DOUBLE, city STRING").withColumnRenamed("city", "note")
    known = spark.createDataFrame(places, "number INT, city STRING, plat DOUBLE, plong DOUBLE")
    got = {r.id: r for r in nearest.with_nearest_place(df, known, ("lat", "long"), ("plat", "plong"), "number", ("city",)).collect()}
    assert len(got) == len(points)
    for i, (lat, long) in enumerate(points):
        if lat is None or lat != lat:
            assert got[i].number is got[i].city is got[i].distance_km is None
            continue
        best = min(km(lat, long, *p[2:]) for p in places[:-2])
        assert got[i].distance_km == pytest.approx(best, abs=1e-6) and km(lat, long, *places[got[i].number][2:]) == pytest.approx(best, abs=1e-6)
    assert got[202].number == 0  # the smaller number of two at the same spot
    none = nearest.with_nearest_place(df, known.limit(0), ("lat", "long"), ("plat", "plong"), "number", ("city",))
    assert none.where("number is null and distance_km is null").count() == len(points)


def test_largest_gap_between_distributions(spark):
    rnd = random.Random(3)
    sides = {f: ([rnd.choice([1.0, 2.5, 3.0, rnd.random()]) for _ in range(n)], [rnd.choice([1.0, 3.0, 3.0, rnd.random()]) for _ in range(m)]) for f, n, m in (("a", 70, 33), ("b", 5, 0), ("c", 0, 4))}
    sides["d"] = ([1.0, 2.0], [1.0, 1.0, 2.0, 2.0])
    rows = [(f, v, live) for f, both in sides.items() for live, side in zip((False, True), both) for v in side]
    got = {r.feature: r for r in largest_gap(spark.createDataFrame(rows, "feature STRING, value DOUBLE, live BOOLEAN")).collect()}
    for f, (old, new) in sides.items():
        share = lambda side, x: sum(v <= x for v in side) / len(side)
        shift = max(abs(share(old, x) - share(new, x)) for x in old + new) if old and new else None
        assert (got[f].train_rows, got[f].live_rows) == (len(old), len(new))
        assert got[f].shift == (shift if shift is None else pytest.approx(shift, abs=1e-12))
        assert got[f].train_mean == (pytest.approx(sum(old) / len(old)) if old else None)


def test_thresholds_count_what_exceeds_them(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice([n / 1000, rnd.random(), 0.0, 1.0]), rnd.randint(0, 1), rnd.choice([None, 2.5])) for n in range(1000)]
    got = alerts_by_threshold(spark.createDataFrame(rows, "probability DOUBLE, is_fraud INT, amt DOUBLE")).collect()
    assert sorted(r.permille for r in got) == list(range(1000))
    frauds = sum(y for _, y, _ in rows)
    for r in got:
        above = [x for x in rows if x[0] > r.permille / 1000]
        caught = [x for x in above if x[1]]
        assert (r.alerts, r.frauds_caught, r.false_alarms) == (len(above), len(caught), len(above) - len(caught))
        assert r.fraud_amt_caught == sum(x[2] or 0 for x in caught) and r.recall == len(caught) / frauds
        assert r.precision == (len(caught) / len(above) if above else None)


def test_folds_are_even_and_lasting(spark):
    folds = {r.fold: r["count"] for r in spark.range(30000).select(fold_of(F.col("id").cast("string")).alias("fold")).groupBy("fold").count().collect()}
    assert folds.keys() == {0, 1, 2} and all(abs(n - 10000) < 400 for n in folds.values())
