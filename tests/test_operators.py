"""Operators against brute-force answers on small rows built in the tests."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from quarry.operators import dedupe_by_key, join_lookup, roc_auc, top_k_ranked
from quarry.operators.joins import fits_broadcast


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1 and s is not None]
    neg = [s for s, y in rows if y == 0 and s is not None]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pair_count(spark):
    rng = random.Random(7)
    rows = [(float(rng.randint(0, 40)), rng.choice([0, 0, 0, 1])) for _ in range(600)]
    rows += [(None, 1), (5.0, None), (5.0, 2)]
    df = spark.createDataFrame(rows, "s DOUBLE, y INT")
    got = roc_auc(df, "s", "y", buckets=16).first()
    assert abs(got["auc"] - brute_auc(rows)) < 1e-12
    assert got["positives"] == sum(1 for s, y in rows if y == 1 and s is not None)


def test_roc_auc_single_class_and_empty(spark):
    one = spark.createDataFrame([(1.0, 1), (2.0, 1)], "s DOUBLE, y INT")
    assert roc_auc(one, "s", "y").first()["auc"] is None
    empty = spark.createDataFrame([], "s DOUBLE, y INT")
    row = roc_auc(empty, "s", "y").first()
    assert (row["positives"], row["negatives"], row["auc"]) == (0, 0, None)


def test_dedupe_by_key_with_fixed_survivor(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 3, "a"), (2, 9, "c"), (None, 1, "n"), (None, 0, "m")],
                               "k INT, o INT, v STRING")
    got = sorted(dedupe_by_key(df, ["k"], order_by="o").collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [tuple(r) for r in got] == [(1, 3, "a"), (2, 9, "c"), (None, 0, "m")]
    assert dedupe_by_key(df, ["k"]).count() == 3


def test_join_lookup_inner_and_left(spark):
    fact = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (None, "n"), (9, "u")], "k INT, v STRING")
    lookup = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux"), (None, "null")], "k INT, name STRING")
    inner = join_lookup(fact, lookup, "k")
    assert sorted((r.v, r.name) for r in inner.collect()) == [
        ("x", "one"), ("y", "one"), ("z", "deux"), ("z", "two")]
    left = join_lookup(fact, lookup, "k", how="left", max_rows=1)  # beyond the bound: shuffle join
    assert left.count() == 6
    empty = spark.createDataFrame([], "k INT, name STRING")
    assert join_lookup(fact, empty, "k").count() == 0
    assert fits_broadcast(lookup, 4) and not fits_broadcast(lookup, 3)
    # 4 rows: keys 8 bytes each, names 3+3+4+4 bytes -> 46 bytes
    assert fits_broadcast(lookup, 4, max_bytes=46) and not fits_broadcast(lookup, 4, max_bytes=45)


def test_broadcast_only_within_bound(spark):
    fact = spark.range(100).withColumnRenamed("id", "k")
    lookup = spark.range(10).withColumnRenamed("id", "k")
    plan = join_lookup(fact, lookup, "k")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_top_k_ranked_breaks_ties(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "w STRING, n INT")
    got = [tuple(r) for r in top_k_ranked(df, [F.desc("n"), F.asc("w")], 3).collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]


def test_running_before_matches_brute_force(spark):
    from quarry.operators.prefix import running_before
    rng = random.Random(3)
    rows = [(i / 7.0, float(rng.randint(-50, 50))) for i in rng.sample(range(400), 200)]
    rows += [(1000.25, None), (1000.5, 7.0)]  # a NULL value; keys closer than 1 apart
    df = spark.createDataFrame(rows, "k DOUBLE, v DOUBLE")
    for fn in ("sum", "max"):
        got = {(r.k, r.v): r.before for r in running_before(df, "k", "v", fn, buckets=8).collect()}
        for k, v in rows:
            prior = [x for kk, x in rows if kk < k and x is not None]
            expected = (sum(prior) if fn == "sum" else max(prior)) if prior else None
            assert got[(k, v)] == expected, (fn, k)


def test_dedupe_keeps_keys_without_any_order_value(spark):
    from quarry.operators.dedupe import dedupe_by_key

    df = spark.createDataFrame([("a", 2), ("a", 1), ("b", None), ("b", None)], "k STRING, v INT")
    assert sorted(dedupe_by_key(df, ["k"], order_by="v").collect()) == [("a", 1), ("b", None)]


def test_roc_auc_takes_nan_as_the_highest_score(spark):
    from quarry.operators import roc_auc

    df = spark.createDataFrame([(1, float("nan")), (0, 0.5), (0, 0.1)], "y INT, s DOUBLE")
    assert roc_auc(df, "s", "y").first()["auc"] == 1.0
