"""Payment reminders from the stream of order arrivals, stopped and started again on the way."""

from __future__ import annotations

import pytest

from quarry.streaming.reminders import ORDER_PAYMENT_REMINDERS_SQL, start_payment_reminders
from quarry.streaming.sources import file_stream
from quarry.tables import ORDER_ARRIVALS_SCHEMA
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.test_streaming import NOW, feed, run


@pytest.mark.parametrize("tables,parts", [("sf_dir", 5), ("odd_dir", 3), ("odd_dir", 1)])
def test_reminders_match_reference_sql(spark, request, tmp_path, tables, parts):
    tables_dir = request.getfixturevalue(tables)
    for part in range(parts):
        feed(f"{tables_dir}/order_arrivals.parquet", f"{tmp_path}/in", "arrival_id", parts, [part])
        run(start_payment_reminders(file_stream(spark, f"{tmp_path}/in", ORDER_ARRIVALS_SCHEMA), f"{tmp_path}/out", f"{tmp_path}/log", NOW))
    expected = rows_of_duck(duck(tables_dir), ORDER_PAYMENT_REMINDERS_SQL)
    assert expected
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{tmp_path}/out")), expected)


def test_reminder_comes_without_a_further_row_of_the_order(spark, tmp_path):
    """Made up for the test: two unpaid orders, of which one is paid in the minute its reminder would be due."""
    def arrive(*rows):
        spark.createDataFrame(rows, "arrival_id INT, day INT, order_id INT, order_status STRING").selectExpr(
            "CAST(arrival_id AS BIGINT)", "timestamp_ntz '2014-01-01 00:00:00' + make_dt_interval(day) AS arrived_at", "arrived_at AS status_at",
            "CAST(order_id AS BIGINT)", "'2014-01-01' AS order_date", "CAST(NULL AS BIGINT) AS order_customer_id", "order_status").write.mode("append").parquet(f"{tmp_path}/in")
        run(start_payment_reminders(file_stream(spark, f"{tmp_path}/in", ORDER_ARRIVALS_SCHEMA), f"{tmp_path}/out", f"{tmp_path}/log", NOW))
        return sorted(r.order_id for r in spark.read.schema("order_id BIGINT").parquet(f"{tmp_path}/out").collect())

    assert arrive((1, 0, 1, " pending_payment"), (2, 0, 2, "PENDING_PAYMENT")) == []
    assert arrive((3, 7, 3, "CLOSED")) == []  # due now, but rows of this minute may still come
    assert arrive((4, 7, 2, "COMPLETE")) == []
    assert arrive((5, 8, 3, "CLOSED")) == [1]
    assert arrive((6, 9, 1, "COMPLETE")) == [1]
