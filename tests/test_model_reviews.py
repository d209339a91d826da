"""Backtest of the fraud model over time, and its comparison with a challenger."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quarry.plans import backtest, challenger, model
from quarry.tables import read_table


def test_backtest_judges_each_quarter_on_what_came_before(spark, odd_dir):
    txns = read_table(spark, odd_dir, "card_txns")
    got = sorted(backtest.fraud_model_backtest(spark, odd_dir).collect())
    usable = {r.row_id for r in model.model_input(txns).select("row_id").collect()}
    sizes, frauds = {}, {}
    for r in txns.select("row_id", "trans_date_trans_time", "is_fraud").distinct().collect():
        if r.row_id in usable:
            at = r.trans_date_trans_time.date()
            quarter = at.replace(month=(at.month - 1) // 3 * 3 + 1, day=1)
            sizes[quarter] = sizes.get(quarter, 0) + 1
            frauds[quarter] = frauds.get(quarter, 0) + r.is_fraud
    quarters = sorted(sizes)
    assert [(r.test_quarter, r.test_rows, r.test_frauds) for r in got] == [(q, sizes[q], frauds[q]) for q in quarters[1:]]
    assert [r.train_rows for r in got] == [sum(sizes[q] for q in quarters[:n]) for n in range(1, len(quarters))]
    areas = [r.auc for r in got if r.auc is not None]
    assert sum(areas) / len(areas) >= 0.9

    sooner = sorted(backtest.quarterly_backtest(txns.where(F.col("trans_date_trans_time") < F.lit(quarters[3]))).collect())
    assert [r[:4] for r in sooner] == [r[:4] for r in got[:2]]
    assert [r.auc for r in sooner] == pytest.approx([r.auc for r in got[:2]], abs=1e-6)


def test_backtest_without_two_quarters_or_without_frauds(spark, odd_dir):
    txns = read_table(spark, odd_dir, "card_txns")
    assert backtest.quarterly_backtest(txns.limit(0)).count() == 0
    assert backtest.quarterly_backtest(txns.where("trans_date_trans_time < '2019-03-01'")).count() == 0
    legitimate = backtest.quarterly_backtest(txns.where("is_fraud = 0 AND trans_date_trans_time < '2019-07-01'")).collect()
    assert [(r.test_frauds, r.auc) for r in legitimate] == [(0, None)]


def test_card_histories_read_the_transactions_once(spark, odd_dir):
    txns = read_table(spark, odd_dir, "card_txns")
    assert txns.inputFiles() and not challenger.rows_with_history(txns).inputFiles()  # the rest works on stored rows
