"""Jobs whose results are approximate or partly open, checked against their laws."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from quarry.functions import iso_date_prefix, lowercase, nonempty_tokens, tokens_jvm
from quarry.plans import cards, flights, orders, text
from quarry.tables import read_table


def test_amount_quantiles_have_valid_ranks(spark, odd_dir):
    got = {r.category: r for r in cards.amount_quantiles_by_category_approx(spark, odd_dir).collect()}
    txns = read_table(spark, odd_dir, "card_txns").where("amt IS NOT NULL").select("category", "amt")
    groups: dict = {}
    for r in txns.collect():
        groups.setdefault(r.category, []).append(r.amt)
    assert set(got) == set(groups)
    for cat, amts in groups.items():
        amts.sort()
        n = len(amts)
        assert got[cat].n == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            lo, hi = bisect.bisect_left(amts, v) + 1, bisect.bisect_right(amts, v)
            assert lo <= hi, (cat, q, v)  # the value occurs in the group
            best = min(abs(r - q * n) for r in (lo, hi, min(max(round(q * n), lo), hi)))
            assert best <= 0.01 * n + 1, (cat, q, v)


def test_distinct_merchants_within_error(spark, odd_dir):
    got = {r.state: r for r in cards.distinct_merchants_per_state_approx(spark, odd_dir).collect()}
    exact = (read_table(spark, odd_dir, "card_txns").groupBy("state")
             .agg(F.count(F.lit(1)).alias("txns"), F.count_distinct("merchant").alias("m")).collect())
    for r in exact:
        g = got[r.state]
        assert g.txns == r.txns
        allowed = 2 if r.m < 40 else 0.05 * r.m
        assert abs(g.merchants - r.m) <= allowed


def test_approx_distinct_words_within_five_percent(spark, sf_dir):
    got = text.approx_distinct_words(spark, sf_dir).first()
    words = read_table(spark, sf_dir, "text_lines").select(
        F.explode(nonempty_tokens(tokens_jvm("value"))).alias("w")).select(lowercase("w").alias("w"))
    assert got.tokens == words.count()
    exact = words.distinct().count()
    assert abs(got.distinct_words - exact) <= 0.05 * exact


def test_order_cleanup_keeps_one_row_per_date(spark, odd_dir):
    result = orders.order_cleanup(spark, odd_dir)
    rows = result.collect()
    source = read_table(spark, odd_dir, "retail_orders")
    assert len(rows) == source.select("order_date").distinct().count()
    assert len({r.newid for r in rows}) == len(rows)
    keys = [r.orderdate for r in rows]
    non_null = [k for k in keys if k is not None]
    assert non_null == sorted(non_null)
    # each surviving row is an input row
    pairs = {(r.order_date, r.order_customer_id, r.order_status) for r in source.collect()}
    assert all((r.orderdate, r.cid, r.status) in pairs for r in rows)
    expected_epoch = {r.d: r.e for r in source.select(
        F.col("order_date").alias("d"), (F.unix_date(iso_date_prefix("order_date")) * 86400).alias("e")).collect()}
    assert all(r.date1 == expected_epoch[r.orderdate] for r in rows)


def test_row_ids_unique_and_preview_bounded(spark, odd_dir):
    ids = orders.order_row_ids(spark, odd_dir)
    n = read_table(spark, odd_dir, "retail_orders").count()
    assert ids.count() == n == ids.select("row_uid").distinct().count()
    assert ids.where("row_uid IS NULL").count() == 0
    preview = orders.orders_preview(spark, odd_dir).collect()
    assert len(preview) == min(20, n)
    all_rows = [tuple(r) for r in read_table(spark, odd_dir, "retail_orders").collect()]
    for r in preview:
        assert tuple(r) in all_rows


def test_sorted_outputs_are_ordered(spark, sf_dir):
    rows = orders.orders_sorted_by_date(spark, sf_dir).collect()
    keys = [(r.order_day is None, r.order_day, r.order_id) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2]) if k[1] is None else (k[0], k[1].toordinal(), k[2]))
    counts = [(r["count"], r.word) for r in text.words_by_frequency(spark, sf_dir).collect()]
    assert counts == sorted(counts)
    haul = [r.distance for r in flights.long_haul(read_table(spark, sf_dir, "flight_delays")).collect()]
    assert haul == sorted(haul, reverse=True) and min(haul) > 1000


def test_published_table_reads_back(spark, sf_dir):
    selected = flights.flight_long_haul_publish(spark, sf_dir)
    back = flights.flight_published_table_read(spark, sf_dir)
    assert "flightdb" in [d.name for d in spark.catalog.listDatabases()]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, selected.collect()))


def test_velocity_matches_brute_force_on_a_hot_card(spark):
    import datetime as dt

    from quarry.plans.velocity import trailing_activity

    base = dt.datetime(2020, 3, 8, 0, 30)
    # one hot card with bursts across bucket edges, ties and a NULL amount; one quiet card
    times = [0, 10, 10, 1800, 3599, 3600, 3601, 3700, 7200, 7201, 20000, 20000.5]
    rows = [(i, 7, base + dt.timedelta(seconds=s), None if i == 3 else float(i)) for i, s in enumerate(times)]
    rows += [(100, 8, base, 5.0), (101, 8, base + dt.timedelta(seconds=3600), 6.0)]
    df = spark.createDataFrame(rows, "row_id INT, cc_num INT, trans_date_trans_time TIMESTAMP_NTZ, amt DOUBLE")
    got = {r.row_id: (r.txns_in_span, r.amt_in_span) for r in trailing_activity(df).collect()}
    for rid, card, t, _ in rows:
        mates = [r for r in rows if r[1] == card and t - dt.timedelta(seconds=3600) <= r[2] <= t]
        amts = [r[3] for r in mates if r[3] is not None]
        assert got[rid][0] == len(mates), rid
        assert got[rid][1] == (sum(amts) if amts else None), rid


def test_zip_reference_record_is_the_smallest_active_primary(spark):
    from quarry.plans.cards import zip_reference_records
    rows = [(1, 100, "A", "XA", "PRIMARY", False, None), (2, 100, "B", "XB", "PRIMARY", False, 50),
            (0, 100, "Z", "XZ", "PRIMARY", True, 70), (3, 200, "C", "XC", "ACCEPTABLE", False, 10),
            (4, 300, "D", "XD", "PRIMARY", None, 5)]
    zips = spark.createDataFrame(rows, "record_number BIGINT, zipcode BIGINT, city STRING, state STRING, "
                                       "location_type STRING, decommisioned BOOLEAN, estimated_population BIGINT")
    got = [tuple(r) for r in zip_reference_records(zips).collect()]
    assert got == [(100, "A", "XA", None)]
