"""Reminders for orders that still wait for payment some time after they began to."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.functions import strip_ws, utc_instant, wall_clock_seconds
from quarry.streaming.sources import apply_trigger

WAITING = "PENDING_PAYMENT"
DAY = 86_400_000_000  # microseconds
REMINDER = "order_id BIGINT, order_customer_id BIGINT, waiting_since BIGINT, remind_at BIGINT"
TICK = 1  # ms that the watermark stays behind, so that arrivals at the time of the last batch's end still count


def _micros(ts: str):
    return F.round(wall_clock_seconds(ts) * 1_000_000).cast("long")


def _wall_clock(micros: str):
    return F.timestamp_add("MICROSECOND", F.col(micros), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def payment_reminders(arrivals: DataFrame, days: float = 7) -> DataFrame:
    """One row for each wait for payment that lasted ``days``: no later status of the order had arrived by then.

    ``arrivals`` come in the order of ``arrived_at``.  An order's waits and its latest status are kept as state,
    also once reminded of, so that a repeated row brings no second reminder.  A timer on the time of arrival
    sends a reminder as soon as any order's rows show that it is due.
    """
    after = round(days * DAY)

    def remind(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # known: status time of each wait -> [when to remind, customer], or None once that is settled
        latest, known = json.loads(state.get[0]) if state.exists else (None, {})
        due = []

        def send_before(now: int) -> None:
            for since, wait in known.items():
                if wait and wait[0] < now:
                    due.append((key[0], wait[1], int(since), wait[0]))
                    known[since] = None

        if not state.hasTimedOut:
            rows = [r for b in batches for r in zip(b["arrived"].tolist(), b["arrival_id"].tolist(), b["status"].tolist(), b["waits"].tolist(), b["customer"].tolist())]
            for arrived, _, since, waits, customer in sorted(rows, key=lambda r: r[:2]):
                send_before(arrived)
                latest = since if latest is None else max(latest, since)
                if waits and str(since) not in known:
                    known[str(since)] = [max(since + after, arrived), None if customer is None else int(customer)]
                for wait in known:
                    if int(wait) < latest:
                        known[wait] = None
        watermark = state.getCurrentWatermarkMs()
        send_before((watermark + TICK) * 1000)
        state.update((json.dumps([latest, known]),))
        open_until = [wait[0] for wait in known.values() if wait]
        if open_until:  # a timer goes off once the watermark is later than it
            state.setTimeoutTimestamp(max(min(open_until) // 1000 - TICK - 1, watermark + 1))
        if due:
            yield pd.DataFrame(due, columns=["order_id", "order_customer_id", "waiting_since", "remind_at"]).astype({"order_customer_id": "Int64"})

    rows = arrivals.select(
        "order_id", "arrival_id", _micros("arrived_at").alias("arrived"), _micros("status_at").alias("status"),
        F.coalesce(F.upper(strip_ws("order_status")) == WAITING, F.lit(False)).alias("waits"), F.col("order_customer_id").cast("string").alias("customer"),
        utc_instant("arrived_at").alias("at")).withWatermark("at", f"{TICK} milliseconds")
    found = rows.groupBy("order_id").applyInPandasWithState(remind, REMINDER, "known STRING", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("order_id", "order_customer_id", _wall_clock("waiting_since").alias("waiting_since"), _wall_clock("remind_at").alias("remind_at"))


def start_payment_reminders(arrivals: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, days: float = 7):
    """Append reminders to a Parquet table as they fall due; a restart on the same checkpoint neither repeats
    nor loses one."""
    writer = (payment_reminders(arrivals, days).writeStream.outputMode("append").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return apply_trigger(writer, trigger).start()


ORDER_PAYMENT_REMINDERS_SQL = r"""
WITH w AS (SELECT order_id, order_customer_id, status_at AS waiting_since, greatest(status_at + INTERVAL 7 DAY, arrived_at) AS remind_at
           FROM order_arrivals WHERE upper(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) = 'PENDING_PAYMENT'
           QUALIFY row_number() OVER (PARTITION BY order_id, status_at ORDER BY arrived_at, arrival_id) = 1)
SELECT * FROM w WHERE remind_at < (SELECT max(arrived_at) FROM order_arrivals) AND NOT EXISTS (
  SELECT 1 FROM order_arrivals a WHERE a.order_id = w.order_id AND a.status_at > w.waiting_since AND a.arrived_at <= w.remind_at)
"""
