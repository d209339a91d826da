"""How the fraud model would have done if it had been retrained every quarter on all that came before."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import roc_auc
from quarry.plans.cards import fraud_features
from quarry.plans.model import fraud_pipeline, model_rows, score
from quarry.session import work_dir
from quarry.tables import read_table

BACKTEST_SCHEMA = "test_quarter DATE, train_rows BIGINT, test_rows BIGINT, test_frauds BIGINT, auc DOUBLE"


def quarterly_backtest(txns: DataFrame, parallelism: int = 3) -> DataFrame:
    """One row per calendar quarter but the earliest: a model fitted on all earlier quarters, judged on this one.

    ``auc`` is NULL where a quarter has only frauds or none.  Transactions without a time, a feature or a
    0/1 label are left out.  The model input is stored with a folder for each quarter, so a fit reads
    nothing later than its own data; ``parallelism`` quarters are fitted at the same time.
    """
    spark = txns.sparkSession
    timed = fraud_features(txns, keys=("row_id", "trans_num", "trans_date_trans_time"))
    rows = model_rows(timed, F.trunc("trans_date_trans_time", "quarter").alias("quarter"))
    folder = work_dir(spark, "backtest-input")
    rows.write.partitionBy("quarter").parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    quarters = rows.groupBy("quarter").agg(
        F.count("*").alias("n"), F.count_if(F.col("is_fraud") == 1).alias("frauds")).orderBy("quarter").collect()

    def judged(n: int) -> tuple:
        now, train_rows = quarters[n], sum(q.n for q in quarters[:n])
        if now.frauds in (0, now.n):
            return now.quarter, train_rows, now.n, now.frauds, None
        earlier = rows.where(F.col("quarter") < F.lit(now.quarter))
        model = fraud_pipeline(earlier.rdd.getNumPartitions()).fit(earlier)
        scored = score(model, rows.where(F.col("quarter") == F.lit(now.quarter)))
        return now.quarter, train_rows, now.n, now.frauds, roc_auc(scored, "probability", "is_fraud").first()["auc"]

    with ThreadPool(parallelism) as pool:
        found = pool.map(inheritable_thread_target(spark)(judged), range(1, len(quarters)), chunksize=1)
    return spark.createDataFrame(found, BACKTEST_SCHEMA)


def fraud_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter, how well the fraud model ranks its transactions after training on all earlier ones."""
    return quarterly_backtest(read_table(spark, tables_dir, "card_txns"))
