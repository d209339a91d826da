"""The project's tables: names, declared schemas and a loader.

Tables are Parquet, one dataset per name below a folder given by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the source tables, used wherever text formats must be read without inference.
CARD_TXNS_SCHEMA = (
    "row_id BIGINT, trans_date_trans_time TIMESTAMP_NTZ, cc_num BIGINT, merchant STRING, "
    "category STRING, amt DOUBLE, first STRING, last STRING, gender STRING, street STRING, "
    "city STRING, state STRING, zip INT, lat DOUBLE, long DOUBLE, city_pop INT, job STRING, "
    "dob DATE, trans_num STRING, unix_time BIGINT, merch_lat DOUBLE, merch_long DOUBLE, is_fraud INT"
)
RETAIL_ORDERS_SCHEMA = (
    "order_id BIGINT, order_date STRING, order_customer_id BIGINT, order_status STRING"
)
ORDER_ARRIVALS_SCHEMA = (
    "arrival_id BIGINT, arrived_at TIMESTAMP_NTZ, status_at TIMESTAMP_NTZ, order_id BIGINT, "
    "order_date STRING, order_customer_id BIGINT, order_status STRING"
)
SHOPPERS_SCHEMA = "customer_id BIGINT, customer_name STRING, city STRING, signup_date DATE"
CITIES_SCHEMA = "city STRING, country STRING"
FLIGHT_DELAYS_SCHEMA = (
    "date STRING, delay STRING, distance STRING, origin STRING, destination STRING"
)
ZIP_CODES_SCHEMA = (
    "record_number BIGINT, zipcode BIGINT, zip_code_type STRING, city STRING, state STRING, "
    "location_type STRING, lat DOUBLE, long DOUBLE, xaxis DOUBLE, yaxis DOUBLE, zaxis DOUBLE, "
    "world_region STRING, country STRING, location_text STRING, location STRING, "
    "decommisioned BOOLEAN, tax_returns_filed BIGINT, estimated_population BIGINT, "
    "total_wages BIGINT, notes STRING"
)
TEXT_LINES_SCHEMA = "line_id BIGINT, file_name STRING, arrival_ts TIMESTAMP_NTZ, value STRING"
SCORE_MESSAGES_SCHEMA = (
    "msg_id BIGINT, msg_partition INT, msg_key STRING, value STRING, msg_ts TIMESTAMP_NTZ"
)

SCHEMAS = {
    "card_txns": CARD_TXNS_SCHEMA,
    "retail_orders": RETAIL_ORDERS_SCHEMA,
    "order_arrivals": ORDER_ARRIVALS_SCHEMA,
    "shoppers": SHOPPERS_SCHEMA,
    "cities": CITIES_SCHEMA,
    "flight_delays": FLIGHT_DELAYS_SCHEMA,
    "zip_codes": ZIP_CODES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "score_messages": SCORE_MESSAGES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``tables_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
