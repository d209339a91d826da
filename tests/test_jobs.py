"""The stand-alone jobs, run through their command line on small copies of the tables."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from quarry.jobs.__main__ import main
from quarry.plans import text
from quarry.sources.files import TIMESTAMP_TEXT_FORMAT, write_csv
from quarry.tables import read_table


def test_feature_prep_then_training(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="quarry-jobs-")
    (read_table(spark, odd_dir, "card_txns").write.option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT)
     .json(f"{base}/raw"))
    main(["fraud-feature-prep", "--input", f"{base}/raw", "--output", f"{base}/five"])
    five = spark.read.option("header", True).csv(f"{base}/five")
    assert five.columns == ["day_of_week", "week_of_month", "amt", "distance", "is_fraud"]
    assert five.count() == read_table(spark, odd_dir, "card_txns").count()
    main(["fraud-feature-prep", "--input", f"{base}/raw", "--output", f"{base}/keyed", "--keyed"])
    main(["fraud-model-training", "--input", f"{base}/keyed", "--output", f"{base}/model"])
    assert glob.glob(f"{base}/model/stages/*")


def test_flight_publish_job(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="quarry-jobs-")
    write_csv(read_table(spark, sf_dir, "flight_delays"), f"{base}/flights")
    main(["flight-long-haul-publish", "--input", f"{base}/flights", "--output", f"{base}/flightdb"])
    published = spark.table("flightdb.flight_table1")
    assert published.count() > 0 and published.agg(F.min("distance")).first()[0] > 1000


def test_confusion_job_writes_two_outputs(spark, odd_dir):
    from quarry.plans import model
    base = tempfile.mkdtemp(prefix="quarry-jobs-")
    model.fraud_model_training(spark, odd_dir, f"{base}/model")
    main(["fraud-confusion-counts", "--input", odd_dir, "--model", f"{base}/model", "--output", f"{base}/pred"])
    fraud = spark.read.parquet(f"{base}/pred/predicted_fraud")
    legit = spark.read.parquet(f"{base}/pred/predicted_legit")
    assert fraud.where("prediction <> 1.0").count() == 0 and legit.where("prediction <> 0.0").count() == 0
    assert fraud.count() + legit.count() == model.held_out_rows(spark, odd_dir).count()
    assert fraud.where("probability <= 0.5").count() == 0
