"""The fraud model: keyed split, training quality, scoring laws and save/load."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F
from quarry.plans import model
from quarry.tables import read_table


def test_split_is_keyed_and_near_seventy_percent(spark, sf_dir):
    split = model.fraud_train_test_split(spark, sf_dir)
    rows = {r.trans_num: r.split for r in split.collect()}
    assert len(rows) >= 10_000
    share = sum(1 for s in rows.values() if s == "train") / len(rows)
    assert 0.68 <= share <= 0.72
    # the side depends on the key alone: a subset of the rows gets the same sides
    subset = (read_table(spark, sf_dir, "card_txns").where(F.col("row_id") % 7 == 3)
              .select("trans_num", model.split_side("trans_num").alias("split")).distinct().collect())
    assert all(rows[r.trans_num] == r.split for r in subset)


def test_model_roundtrip_scores_identically(spark, sf_dir):
    result = model.fraud_model_roundtrip(spark, sf_dir, tempfile.mkdtemp(prefix="quarry-model-"))
    assert result.where(~F.col("same")).count() == 0
    assert result.count() == model.held_out_rows(spark, sf_dir).count()


def test_scoring_needs_a_saved_model(spark, sf_dir):
    with pytest.raises(Exception):
        model.fraud_batch_scoring(spark, sf_dir, f"{tempfile.mkdtemp(prefix='quarry-model-')}/none")


def test_hard_prediction_auc_equals_pair_count(spark):
    from quarry.operators import roc_auc
    rows = [(1, 1.0), (1, 0.0), (1, 1.0), (0, 0.0), (0, 1.0), (0, 0.0), (0, 0.0)]
    df = spark.createDataFrame(rows, "is_fraud INT, prediction DOUBLE")
    closed = model.hard_prediction_auc(df)
    assert math.isclose(closed, roc_auc(df, "prediction", "is_fraud").first()["auc"], rel_tol=1e-12)


def test_aggregation_depth_grows_with_partitions():
    assert [model.aggregation_depth(n) for n in (1, 8, 4096, 4097, 262144, 262145)] == [2, 2, 2, 3, 3, 4]
