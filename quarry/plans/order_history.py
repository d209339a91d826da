"""Every status an order has had and how long it held, kept in a store that loads bring up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import strip_ws
from quarry.plans.store import read_store, update_store
from quarry.session import work_dir
from quarry.tables import read_table

ORDERS_PER_PART = 1_000_000
CHANGE = ["order_range", "order_id", "status_at", "arrival_id", "order_status"]


def _with_periods(changes: DataFrame) -> DataFrame:
    """One row for each order and time at which a status was set: whether it begins a period (the status before
    it was another), and when the next period begins."""
    last = F.max_by(F.struct("arrival_id", "order_status"), "arrival_id").alias("last")
    settled = changes.groupBy("order_range", "order_id", "status_at").agg(last).select("order_range", "order_id", "status_at", "last.*")
    order = Window.partitionBy("order_range", "order_id")
    forward, back = order.orderBy("status_at"), order.orderBy(F.desc("status_at")).rowsBetween(Window.unboundedPreceding, -1)
    begins = (F.row_number().over(forward) == 1) | ~F.lag("order_status").over(forward).eqNullSafe(F.col("order_status"))
    return settled.withColumn("begins", begins).withColumn("valid_to", F.min(F.when(F.col("begins"), F.col("status_at"))).over(back))


def load_arrivals(store: str, arrivals: DataFrame) -> None:
    """Bring the history in ``store`` up to date with a load of order arrivals.

    The store keeps every change of status, also those that begin no period, so an old status that arrives late
    can still split one.  Only the ranges of order ids that the load touches are written again, and readers see
    the new history once it is complete.  Cutting the arrivals into other loads, in another order or with
    repeats, gives the same history.
    """
    changes = arrivals.select(F.floor(F.col("order_id") / ORDERS_PER_PART).alias("order_range"), "order_id", "status_at", "arrival_id",
                              F.upper(strip_ws("order_status")).alias("order_status"))
    update_store(store, changes.select(*CHANGE), "order_range", "order_id", _with_periods)


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """The periods in ``store``: each order's statuses, from when to when they held (NULL: they still do)."""
    changes = read_store(spark, store)
    if changes is None:
        raise FileNotFoundError(f"no history in {store}")
    return changes.where("begins").select("order_id", "order_status", F.col("status_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def order_status_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The history in ``store`` (a new one, if none is named) after loading the table of order arrivals."""
    store = store or work_dir(spark, "order-history")
    load_arrivals(store, read_table(spark, tables_dir, "order_arrivals"))
    return read_history(spark, store)


ORDER_STATUS_HISTORY_SQL = r"""
WITH s AS (SELECT order_id, status_at, upper(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS order_status FROM order_arrivals
           QUALIFY row_number() OVER (PARTITION BY order_id, status_at ORDER BY arrival_id DESC) = 1),
     p AS (SELECT * FROM s QUALIFY lag(order_status) OVER (PARTITION BY order_id ORDER BY status_at) IS DISTINCT FROM order_status)
SELECT order_id, order_status, status_at AS valid_from, lead(status_at) OVER (PARTITION BY order_id ORDER BY status_at) AS valid_to, valid_to IS NULL AS is_current
FROM p
"""
