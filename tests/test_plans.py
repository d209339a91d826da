"""Physical plans: filters and column pruning reach the scan, lookups are broadcast, top-k
reports avoid a full sort, and dedupes stay hash-based."""

from __future__ import annotations

from quarry.plans import cards, orders, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_pushed_to_scan(spark, sf_dir):
    p = plan(orders.closed_orders(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,CLOSED)]" in p
    p = plan(cards.fraud_top_merchants_by_amount(spark, sf_dir))
    assert "EqualTo(is_fraud,1)" in p


def test_only_needed_columns_are_read(spark, sf_dir):
    p = plan(cards.fraud_rate_by_category(spark, sf_dir))
    assert "ReadSchema: struct<category:string,amt:double,trans_num:string,is_fraud:int>" in p


def test_lookups_are_broadcast(spark, sf_dir):
    for df in (orders.shopper_city_broadcast_join(spark, sf_dir), orders.order_customer_join(spark, sf_dir),
               cards.card_txn_zip_enrich(spark, sf_dir)):
        p = plan(df)
        assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_top_k_without_full_sort(spark, sf_dir):
    for df in (text.top_words(spark, sf_dir), cards.fraud_top_merchants_by_amount(spark, sf_dir),
               orders.top_customers_by_orders(spark, sf_dir)):
        assert "TakeOrderedAndProject" in plan(df)


def test_dedupe_is_hash_based(spark, sf_dir):
    for df in (cards.card_txn_dedupe(spark, sf_dir), cards.fraud_rate_by_state(spark, sf_dir)):
        p = plan(df)
        assert "SortAggregate" not in p and "HashAggregate" in p


def test_aggregates_are_partial_before_shuffle(spark, sf_dir):
    p = plan(text.file_word_count(spark, sf_dir))
    assert "partial_count" in p
