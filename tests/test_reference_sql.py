"""Each batch job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from quarry.plans import arrival, cards, flights, history, messages, model, order_history, orders, profile, text, velocity, zips
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (cards.fraud_exploration_report, cards.FRAUD_EXPLORATION_REPORT_SQL),
    (cards.fraud_feature_vectors, cards.FRAUD_FEATURE_VECTORS_SQL),
    (cards.fraud_label_index, cards.FRAUD_LABEL_INDEX_SQL),
    (cards.fraud_roc_auc_by_amount, cards.FRAUD_ROC_AUC_BY_AMOUNT_SQL),
    (cards.card_txn_dedupe, cards.CARD_TXN_DEDUPE_SQL),
    (cards.card_txn_validation, cards.CARD_TXN_VALIDATION_SQL),
    (cards.card_txn_pii_strip, cards.CARD_TXN_PII_STRIP_SQL),
    (cards.fraud_rate_by_category, cards.FRAUD_RATE_BY_CATEGORY_SQL),
    (cards.fraud_rate_by_merchant, cards.FRAUD_RATE_BY_MERCHANT_SQL),
    (cards.fraud_rate_by_merchant_category, cards.FRAUD_RATE_BY_MERCHANT_CATEGORY_SQL),
    (orders.order_status_latest, orders.ORDER_STATUS_LATEST_SQL),
    (cards.fraud_rate_by_state, cards.FRAUD_RATE_BY_STATE_SQL),
    (cards.fraud_rate_by_hour, cards.FRAUD_RATE_BY_HOUR_SQL),
    (cards.fraud_rate_by_distance_band, cards.FRAUD_RATE_BY_DISTANCE_BAND_SQL),
    (cards.fraud_rate_by_age_band, cards.FRAUD_RATE_BY_AGE_BAND_SQL),
    (cards.fraud_rate_by_weekday_week, cards.FRAUD_RATE_BY_WEEKDAY_WEEK_SQL),
    (cards.card_spend_profile, cards.CARD_SPEND_PROFILE_SQL),
    (cards.card_daily_spend, cards.CARD_DAILY_SPEND_SQL),
    (cards.category_monthly_spend, cards.CATEGORY_MONTHLY_SPEND_SQL),
    (cards.card_txn_zip_enrich, cards.CARD_TXN_ZIP_ENRICH_SQL),
    (cards.fraud_top_merchants_by_amount, cards.FRAUD_TOP_MERCHANTS_BY_AMOUNT_SQL),
    (cards.haversine_distance, cards.HAVERSINE_DISTANCE_SQL),
    (cards.distance_sql_function, cards.HAVERSINE_DISTANCE_SQL),
    (cards.day_of_week_number, cards.DAY_OF_WEEK_NUMBER_SQL),
    (cards.week_of_month_number, cards.WEEK_OF_MONTH_NUMBER_SQL),
    (model.fraud_train_test_split, model.FRAUD_TRAIN_TEST_SPLIT_SQL),
    (orders.orders_per_status, orders.ORDERS_PER_STATUS_SQL),
    (orders.orders_per_customer, orders.ORDERS_PER_CUSTOMER_SQL),
    (orders.closed_orders, orders.CLOSED_ORDERS_SQL),
    (orders.order_customer_join, orders.ORDER_CUSTOMER_JOIN_SQL),
    (orders.shopper_city_broadcast_join, orders.SHOPPER_CITY_BROADCAST_JOIN_SQL),
    (orders.shopper_orders_by_country, orders.SHOPPER_ORDERS_BY_COUNTRY_SQL),
    (orders.customer_order_totals, orders.CUSTOMER_ORDER_TOTALS_SQL),
    (orders.order_status_conflicts, orders.ORDER_STATUS_CONFLICTS_SQL),
    (orders.top_customers_by_orders, orders.TOP_CUSTOMERS_BY_ORDERS_SQL),
    (orders.orders_daily_counts, orders.ORDERS_DAILY_COUNTS_SQL),
    (orders.orders_sorted_by_date, orders.ORDERS_SORTED_BY_DATE_SQL),
    (orders.epoch_seconds_of_date, orders.EPOCH_SECONDS_OF_DATE_SQL),
    (orders.order_date_parse_add_days, orders.ORDER_DATE_PARSE_ADD_DAYS_SQL),
    (orders.date_filter_after_min, orders.DATE_FILTER_AFTER_MIN_SQL),
    (flights.flight_long_haul_publish, flights.FLIGHT_LONG_HAUL_SQL),
    (flights.flight_top_long_haul, flights.FLIGHT_TOP_LONG_HAUL_SQL),
    (flights.flight_route_delay_stats, flights.FLIGHT_ROUTE_DELAY_STATS_SQL),
    (flights.flight_delay_by_hour, flights.FLIGHT_DELAY_BY_HOUR_SQL),
    (zips.zip_population_by_state, zips.ZIP_POPULATION_BY_STATE_SQL),
    (zips.zip_sql_view_query, zips.ZIP_SQL_VIEW_QUERY_SQL),
    (text.file_word_count, text.FILE_WORD_COUNT_SQL),
    (text.words_by_frequency, text.WORDS_BY_FREQUENCY_SQL),
    (text.tokenize_lines_jvm, text.TOKENIZE_LINES_JVM_SQL),
    (text.tokenize_lines_sql, text.TOKENIZE_LINES_SQL_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.word_count_per_file, text.WORD_COUNT_PER_FILE_SQL),
    (messages.score_message_parse, messages.SCORE_MESSAGE_PARSE_SQL),
    (messages.score_message_reject_counts, messages.SCORE_MESSAGE_REJECT_COUNTS_SQL),
    (velocity.card_txn_velocity, velocity.CARD_TXN_VELOCITY_SQL),
    (arrival.card_txn_lateness_profile, arrival.CARD_TXN_LATENESS_PROFILE_SQL),
    (history.card_velocity_alerts, history.CARD_VELOCITY_ALERTS_SQL),
    (history.fraud_common_purchase_points, history.FRAUD_COMMON_PURCHASE_POINTS_SQL),
    (text.file_keywords, text.FILE_KEYWORDS_SQL),
    (orders.shopper_order_cohorts, orders.SHOPPER_ORDER_COHORTS_SQL),
    (profile.table_column_profile, profile.TABLE_COLUMN_PROFILE_SQL),
    (order_history.order_status_history, order_history.ORDER_STATUS_HISTORY_SQL),
    (zips.merchant_nearest_town, zips.MERCHANT_NEAREST_TOWN_SQL),
]


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, tables, job, sql):
    tables_dir = request.getfixturevalue(tables)
    actual = job(spark, tables_dir)
    expected = rows_of_duck(duck(tables_dir), sql)
    assert_same_rows(rows_of_spark(actual), expected)


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_card_history_matches_reference_sql(spark, request, tables):
    """On its own, since averages that end in a half of the last digit compared must not be rounded."""
    tables_dir = request.getfixturevalue(tables)
    actual = {r[0]: tuple(r[1:]) for r in history.fraud_history_features(spark, tables_dir).collect()}
    expected = {r[0]: r[1:] for r in duck(tables_dir).execute(history.FRAUD_HISTORY_FEATURES_SQL).fetchall()}
    assert actual.keys() == expected.keys()
    for row_id, values in expected.items():
        assert actual[row_id] == tuple(v if v is None else pytest.approx(v, rel=1e-9) for v in values), row_id
