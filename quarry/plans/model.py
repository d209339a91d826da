"""The fraud model: keyed train/test split, logistic regression, evaluation, scoring and
save/load.

The model is a two-stage ``PipelineModel`` (``VectorAssembler`` over the four features, then
``LogisticRegressionModel``), so any job that has the four feature columns - a batch of
transactions or a stream of scoring messages - scores with exactly the same code.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import roc_auc
from quarry.plans.cards import FEATURE_COLUMNS, fraud_features
from quarry.session import checkpointed, work_dir
from quarry.tables import read_table

SPLIT_SEED = 5043
TRAIN_SHARE = 0.7

# Model settings of the fraud classifier.
LR_PARAMS = dict(maxIter=100, regParam=0.02, elasticNetParam=0.8, tol=1e-6,
                 fitIntercept=True, standardization=True)

TRAINING_SCHEMA = ("train_rows BIGINT, test_rows BIGINT, auc_test DOUBLE, auc_hard DOUBLE, "
                   "intercept DOUBLE, coefficients ARRAY<DOUBLE>")


def split_side(key, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE):
    """'train' or 'test' from the key and the seed alone.

    The first 32 bits of md5("seed:key") are compared with ``train_share`` · 2³², so a row's
    side never depends on other rows, partitioning or order, and copies share their side.
    """
    k = F.col(key) if isinstance(key, str) else key
    bound = format(int(train_share * 2 ** 32), "08x")
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), k)), 1, 8)
    return F.when(digest < F.lit(bound), "train").otherwise("test")


def fraud_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The side - 'train' (about 70%) or 'test' - of every distinct transaction number under seed
    5043."""
    txns = read_table(spark, tables_dir, "card_txns").select("trans_num").distinct()
    return txns.select("trans_num", split_side("trans_num").alias("split"))


SPLIT_DUCKDB = "CASE WHEN substr(md5('5043:' || trans_num), 1, 8) < 'b3333333' THEN 'train' ELSE 'test' END"
FRAUD_TRAIN_TEST_SPLIT_SQL = f"SELECT DISTINCT trans_num, {SPLIT_DUCKDB} AS split FROM card_txns"


# A model input that keeps the transaction keys, so that repeats count once and the split is
# keyed: the feature job's five columns preceded by row_id and trans_num.
KEYED_MODEL_INPUT_SCHEMA = ("row_id BIGINT, trans_num STRING, day_of_week INT, week_of_month INT, "
                            "amt DOUBLE, distance DOUBLE, is_fraud INT")


def model_rows(keyed: DataFrame, *extra) -> DataFrame:
    """From keyed feature rows: one row per row_id with every feature and a 0/1 label, plus the
    0.0/1.0 ``label``, the split side and ``extra`` expressions over the keys."""
    return usable_rows(keyed.distinct(), *extra)  # repeats are exact copies


def usable_rows(once: DataFrame, *extra) -> DataFrame:
    """:func:`model_rows` of feature rows that are each there once."""
    complete = once.dropna(subset=[*FEATURE_COLUMNS, "is_fraud"]).where(F.col("is_fraud").isin(0, 1))
    return complete.select("row_id", *FEATURE_COLUMNS, "is_fraud",
                           F.col("is_fraud").cast("double").alias("label"),
                           split_side("trans_num").alias("split"), *extra)


def model_input(txns: DataFrame, *extra) -> DataFrame:
    """Transactions counted once per row_id, with the four features, a 0.0/1.0 label, the split
    side and ``extra`` expressions over the keys; rows missing a feature or the label are left out."""
    once = txns.select("row_id", "trans_num", "trans_date_trans_time", "amt", "lat", "long",
                       "merch_lat", "merch_long", "is_fraud").distinct()
    return model_rows(fraud_features(once, keys=("row_id", "trans_num")), *extra)


def aggregation_depth(partitions: int) -> int:
    """Depth of the tree that sums gradients across partitions: 2 up to 4,096 partitions, one
    more level per 64-fold growth beyond, so no single reducer merges thousands of vectors."""
    depth = 2
    while partitions > 64 ** depth:
        depth += 1
    return depth


def fraud_pipeline(partitions: int = 1) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label",
                            aggregationDepth=aggregation_depth(partitions), **LR_PARAMS)
    return Pipeline(stages=[assembler, lr])


def fraud_probability(scored: DataFrame) -> DataFrame:
    """Replace the model's vector outputs by the fraud probability (class 1) as a double."""
    return (scored.withColumn("probability", vector_to_array("probability")[1])
                  .drop("features", "rawPrediction"))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds probability (of fraud) and prediction (1.0 when probability > 0.5)."""
    return fraud_probability(model.transform(rows))


def train_fraud_model(spark: SparkSession, txns: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame, dict]:
    """Fit on the train side of the transactions, evaluate on the test side, save to
    ``model_path``."""
    return train_on_model_input(spark, model_input(txns), model_path)


def train_on_model_input(spark: SparkSession, rows: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame, dict]:
    """Fit on the train side of ``rows`` (as made by :func:`model_rows`; keyed input is
    converted), evaluate on the test side, save to ``model_path``.

    The model input is checkpointed, so the fit's passes (and a lost executor) never re-run the
    dedupe shuffle; the fit itself caches its own blocks.
    Returns the model, the test rows and the summary figures.
    """
    if "split" not in rows.columns:
        rows = model_rows(rows)
    rows = checkpointed(rows)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = fraud_pipeline(rows.rdd.getNumPartitions()).fit(train)
    model.write().overwrite().save(model_path)
    counts = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    scored = score(model, test)
    auc_soft = roc_auc(scored, "probability", "is_fraud").first()["auc"]
    auc_hard = hard_prediction_auc(scored)
    lr = model.stages[-1]
    summary = dict(train_rows=counts.get("train", 0), test_rows=counts.get("test", 0),
                   auc_test=auc_soft, auc_hard=auc_hard, intercept=float(lr.intercept),
                   coefficients=[float(c) for c in lr.coefficients])
    return model, test, summary


def hard_prediction_auc(scored: DataFrame) -> float | None:
    """AUC of the 0/1 prediction as a score, from the confusion counts in one aggregate.

    For a two-valued score the pair count has a closed form: (TP·TN + ½·TP·FP + ½·FN·TN) / (P·N),
    i.e. the mean of the true-positive and true-negative rates.
    """
    c = scored.agg(
        F.count(F.when(F.col("is_fraud") == 1, 1)).alias("p"),
        F.count(F.when(F.col("is_fraud") == 0, 1)).alias("n"),
        F.count(F.when((F.col("is_fraud") == 1) & (F.col("prediction") == 1.0), 1)).alias("tp"),
        F.count(F.when((F.col("is_fraud") == 0) & (F.col("prediction") == 0.0), 1)).alias("tn"),
    ).first()
    if not c["p"] or not c["n"]:
        return None
    return 0.5 * (c["tp"] / c["p"] + c["tn"] / c["n"])


def fraud_model_training(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """One row: train/test sizes, held-out AUC (soft and hard), intercept and coefficients.

    The fitted model is saved to ``model_path`` (by default a new folder in the shared location);
    give that path to the scoring jobs."""
    model_path = model_path or work_dir(spark, "fraud-model")
    _, _, summary = train_fraud_model(spark, read_table(spark, tables_dir, "card_txns"), model_path)
    return spark.createDataFrame([summary], TRAINING_SCHEMA)


def load_model(spark: SparkSession, model_path: str) -> PipelineModel:
    """The model saved at ``model_path``; an error if there is none or it cannot be read."""
    return PipelineModel.read().session(spark).load(model_path)


def held_out_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The held-out side of the keyed split (the same rows every run)."""
    rows = model_input(read_table(spark, tables_dir, "card_txns"))
    return rows.where(F.col("split") == "test")


def fraud_batch_scoring(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Every distinct transaction with complete features scored by the saved model."""
    model = load_model(spark, model_path)
    txns = read_table(spark, tables_dir, "card_txns")
    once = txns.select("row_id", "trans_date_trans_time", "amt", "lat", "long", "merch_lat",
                       "merch_long", "is_fraud").distinct()
    rows = fraud_features(once, keys=("row_id",)).dropna(subset=list(FEATURE_COLUMNS))
    return score(model, rows).select("row_id", "probability", "prediction", "is_fraud")


def split_by_prediction(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(predicted fraud, predicted legitimate)."""
    return scored.where(F.col("prediction") == 1.0), scored.where(F.col("prediction") == 0.0)


def write_predicted_classes(model: PipelineModel, rows: DataFrame, out_dir: str) -> tuple[str, str]:
    """Score ``rows`` and write the predicted-fraud and predicted-legitimate rows as two Parquet
    outputs (``out_dir/predicted_fraud`` and ``out_dir/predicted_legit``)."""
    fraud, legit = split_by_prediction(score(model, rows))
    fraud.write.mode("overwrite").parquet(f"{out_dir}/predicted_fraud")
    legit.write.mode("overwrite").parquet(f"{out_dir}/predicted_legit")
    return f"{out_dir}/predicted_fraud", f"{out_dir}/predicted_legit"


def fraud_confusion_counts(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Held-out rows counted per (prediction, true label), from the two prediction outputs."""
    model = load_model(spark, model_path)
    fraud, legit = split_by_prediction(score(model, held_out_rows(spark, tables_dir)))
    return fraud.unionByName(legit).groupBy("prediction", "is_fraud").agg(F.count(F.lit(1)).alias("n"))


def fraud_model_roundtrip(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Scores of the test rows from a newly fitted model, and from its saved copy loaded in a
    separate session.  Both run in one projection chain over the same rows, so no join is needed."""
    model_path = model_path or work_dir(spark, "fraud-model-copy")
    model, _, _ = train_fraud_model(spark, read_table(spark, tables_dir, "card_txns"), model_path)
    loaded = load_model(spark.newSession(), model_path)
    first = (score(model, held_out_rows(spark, tables_dir))
             .withColumnRenamed("probability", "probability_saved")
             .withColumnRenamed("prediction", "prediction_saved"))
    second = score(loaded, first)
    return second.select(
        "row_id", "probability_saved", F.col("probability").alias("probability_loaded"),
        ((F.col("probability") == F.col("probability_saved"))
         & (F.col("prediction") == F.col("prediction_saved"))).alias("same"))


# ---- tuning ------------------------------------------------------------------------------------

FOLDS = 3
REG_PARAMS = (0.002, 0.02, 0.2)
ELASTIC_NET_PARAMS = (0.0, 0.8)


def fold_of(key, folds: int = FOLDS, seed: int = SPLIT_SEED):
    """The fold (from 0) of a row, from its key and the seed alone, and independent of its split side."""
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:fold:"), F.col(key) if isinstance(key, str) else key)), 1, 8)
    return (F.conv(digest, 16, 10).cast("long") % folds).cast("int")


def fraud_model_tuning(spark: SparkSession, tables_dir: str, model_path: str | None = None, reg_params=REG_PARAMS,
                       elastic_net_params=ELASTIC_NET_PARAMS, parallelism: int = 3) -> DataFrame:
    """One row per penalty setting: its mean area under the ROC curve over the folds of the training side,
    and whether it was chosen (the largest; of equal ones the smaller penalty).

    The model with the chosen setting is fitted on the whole training side and saved to ``model_path`` (by
    default a new folder in the shared location).  The test side plays no part.
    """
    txns = read_table(spark, tables_dir, "card_txns").where(split_side("trans_num") == "train")
    rows = checkpointed(model_input(txns, fold_of("trans_num").alias("fold")))
    pipeline = fraud_pipeline(rows.rdd.getNumPartitions())
    assembler, classifier = pipeline.getStages()
    grid = (ParamGridBuilder().addGrid(classifier.regParam, sorted(reg_params))
            .addGrid(classifier.elasticNetParam, sorted(elastic_net_params)).build())
    grid.sort(key=lambda p: (p[classifier.regParam], p[classifier.elasticNetParam]))  # the first of equal ones is chosen
    by_curve = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC", numBins=0)  # every score counts
    search = CrossValidator(estimator=classifier, estimatorParamMaps=grid, evaluator=by_curve, numFolds=FOLDS, foldCol="fold", parallelism=parallelism)
    found = search.fit(assembler.transform(rows))
    PipelineModel([assembler, found.bestModel]).write().overwrite().save(model_path or work_dir(spark, "tuned-fraud-model"))
    best = max(found.avgMetrics)
    chosen = found.avgMetrics.index(best)
    return spark.createDataFrame(
        [(p[classifier.regParam], p[classifier.elasticNetParam], float(m), n == chosen) for n, (p, m) in enumerate(zip(grid, found.avgMetrics))],
        "reg_param DOUBLE, elastic_net_param DOUBLE, mean_auc DOUBLE, chosen BOOLEAN")


# ---- alert thresholds --------------------------------------------------------------------------

STEPS = 1000


def alerts_by_threshold(scored: DataFrame, steps: int = STEPS) -> DataFrame:
    """One row per ``permille`` from 0 to 999 (``steps``): what an alert on every probability above
    permille / 1000 would catch.  ``scored``: probability, is_fraud, amt.

    Each row counts in the highest class that alerts it, in one pass; sums from the top then run over these
    few classes only.
    """
    near = F.floor(F.col("probability") * steps)
    above = lambda n: F.col("probability") > n / F.lit(float(steps))  # the product may have been rounded across a step
    highest = F.when(above(near + 1), near + 1).when(above(near), near).otherwise(near - 1)
    fraud = F.col("is_fraud") == 1
    classes = scored.groupBy(F.least(highest, F.lit(steps - 1)).alias("permille")).agg(
        F.count("*").alias("alerts"), F.count_if(fraud).alias("frauds_caught"), F.sum(F.when(fraud, F.col("amt"))).alias("amt"))
    every = scored.sparkSession.range(-1, steps).select(F.col("id").alias("permille"))
    from_top = Window.orderBy(F.desc("permille"))  # over steps + 1 rows
    none = F.lit(0).cast("long")
    total = every.join(classes, "permille", "left").select(
        "permille", F.sum(F.coalesce("alerts", none)).over(from_top).alias("alerts"), F.sum(F.coalesce("frauds_caught", none)).over(from_top).alias("frauds_caught"),
        F.sum(F.coalesce("amt", F.lit(0.0))).over(from_top).alias("fraud_amt_caught"),
        F.sum(F.coalesce("frauds_caught", none)).over(Window.partitionBy()).alias("frauds"))
    return total.where("permille >= 0").select(
        F.col("permille").cast("int").alias("permille"), "alerts", "frauds_caught", (F.col("alerts") - F.col("frauds_caught")).alias("false_alarms"),
        F.when(F.col("alerts") > 0, F.col("frauds_caught") / F.col("alerts")).alias("precision"),
        F.when(F.col("frauds") > 0, F.col("frauds_caught") / F.col("frauds")).alias("recall"), "fraud_amt_caught")


def fraud_alert_thresholds(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """What the saved model would catch of the held-out transactions at each alert threshold."""
    return alerts_by_threshold(score(load_model(spark, model_path), held_out_rows(spark, tables_dir)))
