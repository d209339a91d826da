"""Retail orders and shoppers: counts, joins, cleanup and date handling.

``retail_orders`` is an export with repeats, status updates and several date spellings; one
customer holds about a tenth of all rows, so joins to ``shoppers`` use a checked broadcast (the
order side is never shuffled) and per-customer reports pre-aggregate before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import epoch_seconds_utc, iso_date_prefix, order_day, strip_ws
from quarry.operators import dedupe_by_key, join_lookup, top_k_ranked
from quarry.session import checkpointed
from quarry.sources.catalog import sql_over
from quarry.tables import read_table

# The order record, bound by column name.
ORDER_RECORD = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
])

# DuckDB form of order_day (yyyy-MM-dd or yyyy/MM/dd prefix, else NULL).
ORDER_DAY_DUCKDB = """CASE WHEN regexp_matches(order_date, '(?s)^(\\d{4}-\\d{2}-\\d{2}|\\d{4}/\\d{2}/\\d{2})( .*)?$')
     THEN CAST(try_strptime(replace(substr(order_date, 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END"""
ISO_DAY_DUCKDB = """CASE WHEN regexp_matches({c}, '(?s)^\\d{{4}}-\\d{{2}}-\\d{{2}}( .*)?$')
     THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """View rows as a record type by column name; a missing column is an error."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks record fields: {missing}")
    return df.to(schema)


def orders_per_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per status text exactly as stored, queried through a named SQL view."""
    orders = read_table(spark, tables_dir, "retail_orders")
    return sql_over(spark, "SELECT order_status, count(*) AS totOrders FROM quarry_orders GROUP BY order_status",
                    quarry_orders=orders)


ORDERS_PER_STATUS_SQL = "SELECT order_status, count(*) AS totOrders FROM retail_orders GROUP BY order_status"


def count_orders_per_customer(orders: DataFrame, above: int = 10000) -> DataFrame:
    """Rows per custid for custid strictly above ``above`` (input under the CSV schema names)."""
    return (orders.where(F.col("custid") > above).select("custid")
                  .groupBy("custid").agg(F.count(F.lit(1)).alias("count")))


def orders_per_customer(spark: SparkSession, tables_dir: str, above: int = 10000) -> DataFrame:
    """Rows per customer id above ``above`` (default 10000), named as in the declared orders CSV
    schema."""
    orders = read_table(spark, tables_dir, "retail_orders").toDF("orderid", "orderdate", "custid", "orderstatus")
    return count_orders_per_customer(orders, above)


ORDERS_PER_CUSTOMER_SQL = """
SELECT order_customer_id AS custid, count(*) AS count FROM retail_orders
WHERE order_customer_id > 10000 GROUP BY 1
"""


def closed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose status is exactly CLOSED, read as order records."""
    orders = conform(read_table(spark, tables_dir, "retail_orders"), ORDER_RECORD)
    return orders.where(F.col("order_status") == "CLOSED")


CLOSED_ORDERS_SQL = "SELECT * FROM retail_orders WHERE order_status = 'CLOSED'"


def order_customer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order row with its customer's name and the order date (inner join)."""
    orders = read_table(spark, tables_dir, "retail_orders")
    shoppers = read_table(spark, tables_dir, "shoppers").select("customer_id", "customer_name")
    joined = join_lookup(orders, shoppers, "order_customer_id", "customer_id")
    return joined.select("order_id", "customer_name", "order_date")


ORDER_CUSTOMER_JOIN_SQL = """
SELECT o.order_id, s.customer_name, o.order_date
FROM retail_orders o JOIN shoppers s ON o.order_customer_id = s.customer_id
"""


def shopper_city_broadcast_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper with the country of its town; the city lookup is shipped to every task."""
    shoppers = read_table(spark, tables_dir, "shoppers")
    cities = read_table(spark, tables_dir, "cities")
    joined = join_lookup(shoppers, cities, "city")
    return joined.select("customer_id", "customer_name", "city", "country")


SHOPPER_CITY_BROADCAST_JOIN_SQL = """
SELECT s.customer_id, s.customer_name, s.city, c.country FROM shoppers s JOIN cities c ON s.city = c.city
"""


def shopper_orders_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and joined rows per normalised country."""
    orders = read_table(spark, tables_dir, "retail_orders").select("order_id", "order_customer_id")
    shoppers = read_table(spark, tables_dir, "shoppers").select("customer_id", "city")
    cities = read_table(spark, tables_dir, "cities")
    placed = checkpointed(join_lookup(shoppers, cities, "city").select(  # measured and joined, computed once
        "customer_id", F.upper(strip_ws("country")).alias("country")))
    joined = join_lookup(orders, placed, "order_customer_id", "customer_id")
    return joined.groupBy("country").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("rows"))


SHOPPER_ORDERS_BY_COUNTRY_SQL = """
SELECT upper(regexp_replace(c.country, '^\\s+|\\s+$', '', 'g')) AS country,
       count(DISTINCT o.order_id) AS orders, count(DISTINCT s.customer_id) AS customers, count(*) AS rows
FROM retail_orders o JOIN shoppers s ON o.order_customer_id = s.customer_id
JOIN cities c ON s.city = c.city GROUP BY 1
"""


def customer_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper with orders: name, distinct orders, first and last order day.

    Orders are aggregated per customer before the join, so the join sees one row per customer
    and the hot customer costs one row.
    """
    orders = read_table(spark, tables_dir, "retail_orders")
    per_customer = (orders.where(F.col("order_customer_id").isNotNull())
                    .select(F.col("order_customer_id").alias("customer_id"), "order_id",
                            order_day("order_date").alias("day"))
                    .groupBy("customer_id")
                    .agg(F.count_distinct("order_id").alias("orders"),
                         F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    shoppers = read_table(spark, tables_dir, "shoppers").select("customer_id", "customer_name")
    return (join_lookup(per_customer, shoppers, "customer_id")
            .select("customer_id", "customer_name", "orders", "first_day", "last_day"))


CUSTOMER_ORDER_TOTALS_SQL = f"""
SELECT s.customer_id, s.customer_name, count(DISTINCT o.order_id) AS orders,
       min({ORDER_DAY_DUCKDB}) AS first_day, max({ORDER_DAY_DUCKDB}) AS last_day
FROM retail_orders o JOIN shoppers s ON o.order_customer_id = s.customer_id
GROUP BY s.customer_id, s.customer_name
"""


def order_status_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders seen with two or more statuses after trimming and upper-casing."""
    orders = read_table(spark, tables_dir, "retail_orders")
    per_order = (orders.select("order_id", F.upper(strip_ws("order_status")).alias("s"))
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("s")).alias("statuses")))
    return per_order.where(F.size("statuses") >= 2)


ORDER_STATUS_CONFLICTS_SQL = """
SELECT order_id, count(*) AS n_rows,
       list_sort(list_distinct(list(upper(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g'))))) AS statuses
FROM retail_orders GROUP BY order_id
HAVING count(DISTINCT upper(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g'))) >= 2
"""


def top_customers_by_orders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customer ids with the most distinct orders, ties to the smaller id, ranked 1..k."""
    orders = read_table(spark, tables_dir, "retail_orders").where(F.col("order_customer_id").isNotNull())
    counts = (orders.groupBy(F.col("order_customer_id").alias("customer_id"))
              .agg(F.count_distinct("order_id").alias("orders")))
    return top_k_ranked(counts, [F.desc("orders"), F.asc("customer_id")], k)


TOP_CUSTOMERS_BY_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_id) AS INTEGER) AS rank, customer_id, orders
FROM (SELECT order_customer_id AS customer_id, count(DISTINCT order_id) AS orders FROM retail_orders
      WHERE order_customer_id IS NOT NULL GROUP BY 1)
ORDER BY orders DESC, customer_id LIMIT 10
"""


def orders_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day (yyyy-MM-dd or yyyy/MM/dd prefix, else NULL): rows, distinct orders, distinct
    customers."""
    orders = read_table(spark, tables_dir, "retail_orders")
    return (orders.withColumn("order_day", order_day("order_date")).groupBy("order_day")
                  .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
                       F.count_distinct("order_customer_id").alias("customers")))


ORDERS_DAILY_COUNTS_SQL = f"""
SELECT {ORDER_DAY_DUCKDB} AS order_day, count(*) AS rows, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_customer_id) AS customers
FROM retail_orders GROUP BY 1
"""


def order_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row with a unique 64-bit id (partition id in the high bits; no shuffle)."""
    return read_table(spark, tables_dir, "retail_orders").withColumn("row_uid", F.monotonically_increasing_id())


def orders_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` order rows; the scan stops as soon as it has them."""
    return read_table(spark, tables_dir, "retail_orders").limit(n)


def orders_sorted_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows by order day (NULL last), then order id; a range-partitioned global sort."""
    orders = read_table(spark, tables_dir, "retail_orders").withColumn("order_day", order_day("order_date"))
    return orders.orderBy(F.asc_nulls_last("order_day"), F.asc("order_id"))


ORDERS_SORTED_BY_DATE_SQL = f"""
SELECT *, {ORDER_DAY_DUCKDB} AS order_day FROM retail_orders ORDER BY order_day NULLS LAST, order_id
"""


def epoch_seconds_of_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct (order_id, order_date): seconds from the epoch to midnight UTC of the date."""
    orders = read_table(spark, tables_dir, "retail_orders").select("order_id", "order_date").distinct()
    return orders.withColumn("epoch_seconds", epoch_seconds_utc(iso_date_prefix("order_date")))


EPOCH_SECONDS_OF_DATE_SQL = f"""
SELECT DISTINCT order_id, order_date, CAST(epoch({ISO_DAY_DUCKDB.format(c='order_date')}) AS BIGINT) AS epoch_seconds
FROM retail_orders
"""


def order_date_parse_add_days(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per distinct (order_id, order_date): the parsed order day and the day ``days`` later."""
    orders = read_table(spark, tables_dir, "retail_orders").select("order_id", "order_date").distinct()
    day = order_day("order_date")
    return orders.select("order_id", "order_date", day.alias("order_day"),
                         F.date_add(day, days).alias("due_day"))


ORDER_DATE_PARSE_ADD_DAYS_SQL = f"""
SELECT order_id, order_date, d AS order_day, CAST(d + INTERVAL 7 DAY AS DATE) AS due_day
FROM (SELECT DISTINCT order_id, order_date, {ORDER_DAY_DUCKDB} AS d FROM retail_orders)
"""


def filter_after_min_date(orders: DataFrame, days: int = 7) -> DataFrame:
    """Rows dated strictly later than the earliest date plus ``days``; slashes read as dashes.

    The minimum is a scalar subquery: Spark computes it with one aggregate and filters against
    it - nothing but the one value reaches the driver.
    """
    dated = orders.withColumn("_d", iso_date_prefix(F.translate("order_date", "/", "-")))
    earliest = dated.select(F.min("_d")).scalar()
    return dated.where(F.col("_d") > F.date_add(earliest, days)).select(*orders.columns)


def date_filter_after_min(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Orders dated (slashes read as dashes) more than ``days`` days after the earliest order date."""
    return filter_after_min_date(read_table(spark, tables_dir, "retail_orders"), days)


DATE_FILTER_AFTER_MIN_SQL = f"""
WITH d AS (SELECT *, {ISO_DAY_DUCKDB.format(c="replace(order_date, '/', '-')")} AS day FROM retail_orders)
SELECT order_id, order_date, order_customer_id, order_status FROM d
WHERE day > (SELECT min(day) FROM d) + INTERVAL 7 DAY
"""


def clean_orders(orders: DataFrame) -> DataFrame:
    """Rename by position, keep one row per order date (NULL is one value), add a unique id and
    the UTC epoch date, drop the old id and sort by date.

    The survivor of a date is a row with the date's smallest old id (:func:`dedupe_by_key`: a
    hash aggregate and a broadcast join, no sort of the input); the new ids are then given to
    the survivors.
    """
    renamed = orders.toDF("o_id", "orderdate", "cid", "status")
    survivors = dedupe_by_key(renamed, ["orderdate"], order_by="o_id")
    return (survivors.withColumn("newid", F.monotonically_increasing_id())
                     .withColumn("date1", epoch_seconds_utc(iso_date_prefix("orderdate")))
                     .select("orderdate", "cid", "status", "newid", "date1")
                     .orderBy(F.asc_nulls_first("orderdate")))


def order_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order date with a new unique id and the UTC epoch date, sorted by date (see
    :func:`clean_orders`)."""
    return clean_orders(read_table(spark, tables_dir, "retail_orders"))


def order_status_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrival of each order that brought its latest status; of equal times the later arrival."""
    arrivals = read_table(spark, tables_dir, "order_arrivals")
    columns = ["order_id", "order_status", "status_at", "arrival_id", "arrived_at", "order_date", "order_customer_id"]
    latest = F.max_by(F.struct(*columns), F.struct("status_at", "arrival_id")).alias("latest")
    return arrivals.groupBy("order_id").agg(latest).select("latest.*")


ORDER_STATUS_LATEST_SQL = """
SELECT order_id, order_status, status_at, arrival_id, arrived_at, order_date, order_customer_id FROM order_arrivals
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_at DESC NULLS LAST, arrival_id DESC) = 1
"""


def shopper_order_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the customers who first ordered in a month ordered again in that month and those after it.

    Orders are brought down to the months of each customer in one shuffle, so a customer with very many orders
    costs no more than the calendar has months.
    """
    orders = read_table(spark, tables_dir, "retail_orders").select("order_customer_id", F.trunc(order_day("order_date"), "month").alias("month"))
    months = orders.dropna().groupBy("order_customer_id").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    counts = active.groupBy("cohort_month", later).agg(F.count("*").alias("customers"))
    all_customers = F.max("customers").over(Window.partitionBy("cohort_month"))  # everyone ordered in the first month
    return counts.withColumn("retention", F.col("customers") / all_customers)


SHOPPER_ORDER_COHORTS_SQL = f"""
WITH o AS (SELECT order_customer_id AS c, date_trunc('month', {ORDER_DAY_DUCKDB}) AS m FROM retail_orders),
     f AS (SELECT c, m, min(m) OVER (PARTITION BY c) AS first FROM o WHERE c IS NOT NULL AND m IS NOT NULL),
     n AS (SELECT first, count(DISTINCT c) AS size FROM f GROUP BY 1)
SELECT CAST(first AS DATE) AS cohort_month, CAST(date_diff('month', first, m) AS INTEGER) AS months_later, count(DISTINCT c) AS customers,
       count(DISTINCT c) / any_value(size) AS retention
FROM f JOIN n USING (first) GROUP BY first, m
"""
