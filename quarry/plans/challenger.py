"""A fraud model that also knows each card's history, adopted only if it beats the current one."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import roc_auc
from quarry.plans.cards import FEATURE_COLUMNS, distinct_txns, fraud_features
from quarry.plans.history import card_history
from quarry.plans.model import SPLIT_SEED, load_model, score, usable_rows
from quarry.session import checkpointed, work_dir
from quarry.tables import read_table

HISTORY_COLUMNS = ("prior_txns", "prior_avg_amt", "seconds_since_previous", "prior_at_merchant")

CHALLENGER_SCHEMA = "model STRING, test_rows BIGINT, auc_test DOUBLE, chosen BOOLEAN"


def rows_with_history(txns: DataFrame) -> DataFrame:
    """The model input (see :func:`quarry.plans.model.model_rows`) with the four values of each card's history.

    Every transaction is part of its card's history, whichever side of the split it is on and whether or not
    it can be scored itself.
    """
    once = distinct_txns(txns, "trans_num", "cc_num", "merchant", "trans_date_trans_time", "amt", "lat", "long", "merch_lat", "merch_long",
                         "is_fraud", key="row_id")
    features = fraud_features(once, keys=("row_id", "trans_num", "cc_num", "merchant", "trans_date_trans_time"))
    return usable_rows(card_history(features), *HISTORY_COLUMNS)


def challenger_pipeline() -> Pipeline:
    """Boosted trees over features and history.  A missing history value becomes -1, which no real one is, so
    trees can tell a card's first use."""
    known = ", ".join(f"coalesce(nanvl({c}, NULL), -1D) AS known_{c}" for c in HISTORY_COLUMNS)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {known} FROM __THIS__"),
        VectorAssembler(inputCols=[*FEATURE_COLUMNS, *[f"known_{c}" for c in HISTORY_COLUMNS]], outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, seed=SPLIT_SEED)])


def challenge(current_path: str, rows: DataFrame, chosen_path: str) -> DataFrame:
    """Fit a challenger on the train side of ``rows`` (see :func:`rows_with_history`) and compare it with the
    model saved at ``current_path`` on the test side.

    The challenger is chosen if its area under the ROC curve is larger; if the areas are equal or cannot be
    told, the current model stays.  The chosen one is saved to ``chosen_path``, which must not exist yet.
    Rows with the history columns can be scored by either.
    """
    spark, rows = rows.sparkSession, checkpointed(rows)
    test = rows.where(F.col("split") == "test")
    models = {"current": load_model(spark, current_path), "challenger": challenger_pipeline().fit(rows.where(F.col("split") == "train"))}
    area = {name: roc_auc(score(m, test), "probability", "is_fraud").first()["auc"] for name, m in models.items()}
    better = area["challenger"] is not None and area["challenger"] > area["current"]
    chosen, n = "challenger" if better else "current", test.count()
    models[chosen].save(chosen_path)
    return spark.createDataFrame([(name, n, area[name], name == chosen) for name in models], CHALLENGER_SCHEMA)


def fraud_model_challenger(spark: SparkSession, tables_dir: str, current_path: str, chosen_path: str | None = None) -> DataFrame:
    """The saved fraud model and one that also knows each card's history, compared on the same transactions; the
    better one is saved to ``chosen_path`` (by default a new folder in the shared location)."""
    rows = rows_with_history(read_table(spark, tables_dir, "card_txns"))
    return challenge(current_path, rows, chosen_path or work_dir(spark, "chosen-fraud-model"))
