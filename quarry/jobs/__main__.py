"""Command-line entry point for the stand-alone jobs.

Every job takes its input and output locations as parameters and runs on the session the
launcher provides (``spark-submit`` settings apply).  Examples::

    python -m quarry.jobs fraud-feature-prep --input txns.jsonl/ --output model_input/
    python -m quarry.jobs fraud-model-training --input model_input/ --output models/fraud
    python -m quarry.jobs fraud-stream-scoring --model models/fraud --input topic_dump/ \\
        --output scored/ --checkpoint ckpt/
    python -m quarry.jobs file-word-count --input books/ --output counts/
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from quarry.session import build_session


def _write(df: DataFrame, output: str, fmt: str) -> None:
    df.write.mode("errorifexists").format(fmt).save(output)


def fraud_exploration_report(spark: SparkSession, a) -> None:
    from quarry.plans.cards import read_transactions_text, txns_exploration_report
    _write(txns_exploration_report(read_transactions_text(spark, a.input)), a.output, a.format)


def card_txn_validation(spark: SparkSession, a) -> None:
    from quarry.plans.cards import write_validated
    clean, quarantine = write_validated(spark.read.parquet(a.input), a.output)
    print("clean:", clean, "quarantine:", quarantine)


def card_txn_dedupe(spark: SparkSession, a) -> None:
    from quarry.plans.cards import write_deduped
    write_deduped(spark, a.input, a.output)


def card_txn_velocity(spark: SparkSession, a) -> None:
    """--input: folder of Parquet tables; writes each transaction's trailing-hour count and spend,
    or with --min-txns only the transactions whose count reaches it."""
    from quarry.plans.velocity import card_txn_velocity as velocity
    from quarry.plans.velocity import velocity_alerts
    result = velocity(spark, a.input)
    if a.min_txns:
        result = velocity_alerts(result, a.min_txns)
    _write(result, a.output, a.format)


def card_txn_lateness_profile(spark: SparkSession, a) -> None:
    """--input: folder of Parquet tables; prints and writes transactions per lateness band."""
    from quarry.plans.arrival import card_txn_lateness_profile as profile
    result = profile(spark, a.input)
    result.show()
    _write(result, a.output, a.format)


def fraud_feature_prep(spark: SparkSession, a) -> None:
    from quarry.plans.cards import prepare_model_input
    prepare_model_input(spark, a.input, a.output, keys=("row_id", "trans_num") if a.keyed else ())


def fraud_model_training(spark: SparkSession, a) -> None:
    """Train from a keyed model input CSV (row_id, trans_num and the five model columns)."""
    from quarry.plans import model
    from quarry.sources.files import read_csv
    rows = read_csv(spark, a.input, schema=model.KEYED_MODEL_INPUT_SCHEMA)
    _, _, summary = model.train_on_model_input(spark, rows, a.output)
    print(summary)


def fraud_confusion_counts(spark: SparkSession, a) -> None:
    """--input: folder of Parquet tables; --model: saved model; --output: two prediction folders."""
    from pyspark.sql import functions as F

    from quarry.plans.model import held_out_rows, load_model, write_predicted_classes
    fraud, legit = write_predicted_classes(load_model(spark, a.model), held_out_rows(spark, a.input), a.output)
    both = spark.read.parquet(fraud).unionByName(spark.read.parquet(legit))
    both.groupBy("prediction", "is_fraud").agg(F.count(F.lit(1)).alias("n")).show()


def fraud_stream_scoring(spark: SparkSession, a) -> None:
    from quarry.plans.model import load_model
    from quarry.streaming.scoring import start_fraud_scoring
    query = start_fraud_scoring(load_model(spark, a.model), _score_messages(spark, a), a.output, a.checkpoint,
                                _trigger(a, "10 seconds"))
    query.awaitTermination()


def _score_messages(spark: SparkSession, a) -> DataFrame:
    """The scoring topic --input, or a folder of topic records if no servers are named."""
    from quarry.streaming.sources import file_stream, topic_messages, topic_records
    from quarry.tables import SCORE_MESSAGES_SCHEMA
    if a.bootstrap_servers:
        options = dict(option.split("=", 1) for option in a.option)
        return topic_records(topic_messages(spark, a.bootstrap_servers, a.input, a.offsets, options))
    return file_stream(spark, a.input, SCORE_MESSAGES_SCHEMA)


def _trigger(a, interval: str) -> dict:
    return {"availableNow": True} if a.once else {"processingTime": interval}


def score_topic_archive(spark: SparkSession, a) -> None:
    """Append every message of the topic --input to the table --output, by day."""
    from quarry.streaming.archive import start_topic_archive
    start_topic_archive(_score_messages(spark, a), a.output, a.checkpoint, _trigger(a, "1 minute")).awaitTermination()


def score_request_publish(spark: SparkSession, a) -> None:
    """Send a scoring request for each transaction of the folder --input: to the topic --output if servers are
    named, else as files below it.  Transactions that cannot be scored are listed in --unusable."""
    from quarry.streaming.requests import start_request_publishing, start_unusable_list
    from quarry.streaming.sources import file_stream
    from quarry.tables import CARD_TXNS_SCHEMA
    txns = file_stream(spark, a.input, CARD_TXNS_SCHEMA)
    if a.bootstrap_servers:
        further = dict(option.split("=", 1) for option in a.option)
        fmt, options = "kafka", {"kafka.bootstrap.servers": a.bootstrap_servers, "topic": a.output} | further
    else:
        fmt, options = "parquet", {"path": f"{a.output}/requests"}
    running = [start_request_publishing(txns, fmt, options, f"{a.checkpoint}/requests", _trigger(a, "10 seconds")),
               start_unusable_list(txns, a.unusable or f"{a.output}/unusable", f"{a.checkpoint}/unusable", _trigger(a, "10 seconds"))]
    _await_all(running)


def _await_all(running: list) -> None:
    """Wait until all streams have stopped; if one fails, stop the others and raise its error."""
    try:
        while any([query.awaitTermination(1) is False for query in running]):
            pass
    finally:
        for query in running:
            query.stop()


def order_payment_reminders(spark: SparkSession, a) -> None:
    """Append a reminder to --output for each order of the folder --input that waits for payment too long."""
    from quarry.streaming.reminders import start_payment_reminders
    from quarry.streaming.sources import file_stream
    from quarry.tables import ORDER_ARRIVALS_SCHEMA
    arrivals = file_stream(spark, a.input, ORDER_ARRIVALS_SCHEMA)
    start_payment_reminders(arrivals, a.output, a.checkpoint, _trigger(a, "1 minute"), a.days).awaitTermination()


def card_txn_daily_store(spark: SparkSession, a) -> None:
    """Add a load of transactions (Parquet) to the store --output."""
    from quarry.plans.store import load_transactions
    load_transactions(a.output, spark.read.parquet(a.input))


def order_status_history(spark: SparkSession, a) -> None:
    """Bring the history in the store --output up to date with a load of order arrivals (Parquet)."""
    from quarry.plans.order_history import load_arrivals
    load_arrivals(a.output, spark.read.parquet(a.input))


def table_column_profile(spark: SparkSession, a) -> None:
    """Profile the Parquet table --input."""
    from quarry.plans.profile import column_profile
    _write(column_profile(spark.read.parquet(a.input)), a.output, a.format)


def small_file_compaction(spark: SparkSession, a) -> None:
    """Put the small files of the dataset --input together, in place."""
    from quarry.sources.compaction import MEGABYTE, compact
    compact(spark, a.input, a.file_mb * MEGABYTE).show()


def fraud_model_tuning(spark: SparkSession, a) -> None:
    """--input: folder of Parquet tables; --model: where the best model goes; --output: the settings tried."""
    from quarry.plans.model import fraud_model_tuning as tune
    _write(tune(spark, a.input, a.model), a.output, a.format)


def fraud_alert_thresholds(spark: SparkSession, a) -> None:
    """--input: folder of Parquet tables; --model: saved model; --output: what each threshold catches."""
    from quarry.plans.model import fraud_alert_thresholds as thresholds
    _write(thresholds(spark, a.input, a.model), a.output, a.format)


def fraud_model_challenger(spark: SparkSession, a) -> None:
    """--input: folder of Parquet tables; --model: the current model; --chosen-model: where the better one goes;
    --output: the comparison."""
    from quarry.plans.challenger import fraud_model_challenger as challenge
    _write(challenge(spark, a.input, a.model, a.chosen_model), a.output, a.format)


def fraud_model_backtest(spark: SparkSession, a) -> None:
    """Backtest the fraud model over the transactions --input (Parquet), quarter by quarter."""
    from quarry.plans.backtest import quarterly_backtest
    _write(quarterly_backtest(spark.read.parquet(a.input)), a.output, a.format)


def codec_conversion_benchmark(spark: SparkSession, a) -> None:
    from pyspark.sql import functions as F

    from quarry.plans.storage import convert_codecs
    source = spark.read.parquet(a.input).where(F.col("category").isNotNull())
    convert_codecs(spark, source, a.output).show(truncate=False)


def json_lines_read(spark: SparkSession, a) -> None:
    from quarry.plans.ingest import read_zip_json
    _write(read_zip_json(spark, a.input), a.output, a.format)


def json_multiline_read(spark: SparkSession, a) -> None:
    from quarry.plans.ingest import read_zip_json
    _write(read_zip_json(spark, a.input, multiline=True), a.output, a.format)


def orders_per_customer(spark: SparkSession, a) -> None:
    from quarry.plans.ingest import ORDERS_CSV_RAW
    from quarry.plans.orders import count_orders_per_customer
    from quarry.sources.files import read_csv
    _write(count_orders_per_customer(read_csv(spark, a.input, schema=ORDERS_CSV_RAW), a.above), a.output, a.format)


def orders_per_status(spark: SparkSession, a) -> None:
    from quarry.sources.catalog import sql_over
    orders = spark.read.parquet(a.input)
    _write(sql_over(spark, "SELECT order_status, count(*) AS totOrders FROM quarry_orders GROUP BY order_status",
                    quarry_orders=orders), a.output, a.format)


def closed_orders(spark: SparkSession, a) -> None:
    from pyspark.sql import functions as F

    from quarry.plans.orders import ORDER_RECORD, conform
    _write(conform(spark.read.parquet(a.input), ORDER_RECORD).where(F.col("order_status") == "CLOSED"),
           a.output, a.format)


def order_customer_join(spark: SparkSession, a) -> None:
    from quarry.plans.orders import order_customer_join as job
    _write(job(spark, a.input), a.output, a.format)


def shopper_city_broadcast_join(spark: SparkSession, a) -> None:
    from quarry.plans.orders import shopper_city_broadcast_join as job
    _write(job(spark, a.input), a.output, a.format)


def order_cleanup(spark: SparkSession, a) -> None:
    from quarry.plans.orders import clean_orders
    _write(clean_orders(spark.read.parquet(a.input)), a.output, a.format)


def date_filter_after_min(spark: SparkSession, a) -> None:
    from quarry.plans.orders import filter_after_min_date
    _write(filter_after_min_date(spark.read.parquet(a.input)), a.output, a.format)


def order_stream_completed_filter(spark: SparkSession, a) -> None:
    from quarry.streaming.orders import start_completed_orders
    from quarry.streaming.sources import file_stream
    from quarry.tables import RETAIL_ORDERS_SCHEMA
    stream = file_stream(spark, a.input, RETAIL_ORDERS_SCHEMA, fmt="json")
    query = start_completed_orders(stream, a.output, a.checkpoint, {"processingTime": "30 seconds"})
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()


def flight_long_haul_publish(spark: SparkSession, a) -> None:
    from quarry.plans.flights import LONG_HAUL_DATABASE, LONG_HAUL_TABLE, long_haul
    from quarry.sources.catalog import publish_table, read_published
    from quarry.sources.files import read_csv
    databases = publish_table(long_haul(read_csv(spark, a.input)), LONG_HAUL_DATABASE, LONG_HAUL_TABLE,
                              a.output)
    print("databases:", databases)
    read_published(spark, LONG_HAUL_DATABASE, LONG_HAUL_TABLE).show(5)


def zip_sql_view_query(spark: SparkSession, a) -> None:
    from quarry.plans.zips import query_zip_view
    _write(query_zip_view(spark, spark.read.parquet(a.input)), a.output, a.format)


def file_word_count(spark: SparkSession, a) -> None:
    from quarry.plans.text import word_counts
    from quarry.sources.files import read_text, write_pair_lines
    write_pair_lines(word_counts(read_text(spark, a.input)), a.output, "word", "count")


def file_keywords(spark: SparkSession, a) -> None:
    """The words that best set each text file below --input apart from the others."""
    from pyspark.sql import functions as F

    from quarry.plans.text import keywords
    from quarry.sources.files import read_text
    _write(keywords(read_text(spark, a.input).select(F.col("_metadata.file_path").alias("file_name"), "value")), a.output, a.format)


def words_by_frequency(spark: SparkSession, a) -> None:
    from quarry.plans.text import word_counts
    from quarry.sources.files import read_text
    counts = word_counts(read_text(spark, a.input)).select("count", "word").orderBy("count", "word")
    _write(counts, a.output, a.format)


def socket_word_count_running(spark: SparkSession, a) -> None:
    from quarry.streaming.sources import socket_lines
    from quarry.streaming.word_counts import start_running_word_counts
    start_running_word_counts(socket_lines(spark, a.host, a.port), a.output, a.checkpoint).awaitTermination()


def socket_word_count_per_batch(spark: SparkSession, a) -> None:
    from quarry.streaming.sources import socket_lines
    from quarry.streaming.word_counts import start_batch_word_counts
    start_batch_word_counts(socket_lines(spark, a.host, a.port), a.output, a.checkpoint,
                            {"processingTime": "2 seconds"}).awaitTermination()


def _batch_reports() -> dict:
    """Every batch job of the library: functions of (spark, tables_dir) in ``quarry.plans``."""
    import importlib
    import inspect
    import pkgutil

    import quarry.plans
    found = {}
    for info in pkgutil.iter_modules(quarry.plans.__path__):
        module = importlib.import_module(f"quarry.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def report(spark: SparkSession, a) -> None:
    """Run the batch job named by --name over the tables in --input and write its result."""
    reports = _batch_reports()
    if a.name not in reports:
        raise SystemExit(f"unknown report {a.name!r}; one of: {', '.join(sorted(reports))}")
    _write(reports[a.name](spark, a.input), a.output, a.format)


JOBS = {name.replace("_", "-"): fn for name, fn in list(globals().items())
        if callable(fn) and getattr(fn, "__module__", None) == __name__ and not name.startswith("_")
        and name not in ("main",)}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry.jobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", help="input location (folder, file or topic)")
    parser.add_argument("--output", help="output location")
    parser.add_argument("--checkpoint", help="checkpoint folder of a streaming job")
    parser.add_argument("--model", help="saved model folder")
    parser.add_argument("--chosen-model", help="challenger: new folder for the better model")
    parser.add_argument("--unusable", help="scoring requests: folder for the list of transactions that cannot be scored")
    parser.add_argument("--format", default="parquet", help="output format of table results")
    parser.add_argument("--above", type=int, default=10000, help="customer id threshold")
    parser.add_argument("--host", default="localhost")
    parser.add_argument("--port", type=int, default=9999)
    parser.add_argument("--bootstrap-servers", default=None, help="read the topic from Kafka")
    parser.add_argument("--offsets", default="latest", help="topic: latest, earliest or JSON of offsets")
    parser.add_argument("--option", action="append", default=[], help="topic: a further setting, name=value (repeatable)")
    parser.add_argument("--once", action="store_true", help="streams: take what is there and stop")
    parser.add_argument("--days", type=float, default=7, help="reminders: how long an order may wait for payment")
    parser.add_argument("--file-mb", type=int, default=128, help="compaction: size of the new files")
    parser.add_argument("--keyed", action="store_true", help="feature prep: keep row_id and trans_num")
    parser.add_argument("--min-txns", type=int, default=0, help="velocity: keep transactions reaching this count")
    parser.add_argument("--name", help="report: the batch job to run, e.g. fraud_rate_by_state")
    args = parser.parse_args(argv)
    spark = build_session(f"quarry-{args.job}")
    JOBS[args.job](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
