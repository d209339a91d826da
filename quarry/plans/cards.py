"""Card-transaction analytics: profiling, fraud rates, spend profiles and enrichment.

The feed is delivered with repeats (exact copies sharing ``row_id`` and ``trans_num``).  Reports
that count transactions first take the distinct rows of ``trans_num`` plus the columns the
report needs: a hash aggregate whose shuffle is keyed on a near-unique value, so it stays
balanced even though one card holds a tenth of all rows; the report's own aggregate then runs
partial-then-final on the deduplicated rows.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import (
    age_years, day_of_week, haversine_km, register_distance_function, strip_ws, week_of_month,
)
from quarry.operators import fraud_rate_columns, join_lookup, roc_auc, top_k_ranked
from quarry.sources.files import read_csv, read_json, write_csv
from quarry.tables import CARD_TXNS_SCHEMA, read_table

IDENTIFYING_COLUMNS = ("cc_num", "first", "last", "street", "lat", "long", "dob", "job",
                       "trans_num", "unix_time")
FEATURE_COLUMNS = ("day_of_week", "week_of_month", "amt", "distance")

# The five-column model input as written by the feature job.
MODEL_INPUT_SCHEMA = "day_of_week INT, week_of_month INT, amt DOUBLE, distance DOUBLE, is_fraud INT"


# ---- transforms ------------------------------------------------------------------------------

def distinct_txns(txns: DataFrame, *cols: str, key: str = "trans_num") -> DataFrame:
    """One row per ``key`` carrying ``cols``.

    Repeated deliveries are exact copies, so the distinct rows of (key, cols) are exactly the
    distinct transactions.  ``distinct`` plans as a hash aggregate keyed on those columns, with
    a map-side partial step that drops local copies before the shuffle - no sort, unlike a
    keyed ``dropDuplicates`` whose string buffers force a sort-based aggregate.
    """
    keep = list(dict.fromkeys([key, *cols]))
    return txns.select(*keep).distinct()


def fraud_features(txns: DataFrame, keys: tuple[str, ...] = (), distance_fn=haversine_km) -> DataFrame:
    """The model input: day_of_week, week_of_month, amt, distance, is_fraud (plus ``keys``).

    One projection, no shuffle; NULLs pass through.  ``distance_fn(lat, long, merch_lat,
    merch_long)`` may be replaced by the caller's own function - any Column expression, or a
    vectorised ``pandas_udf`` (Arrow batches; it must return NULL for NULL inputs).
    """
    ts = F.col("trans_date_trans_time")
    coords = [F.col(c) for c in ("lat", "long", "merch_lat", "merch_long")]
    return txns.select(
        *keys,
        day_of_week(ts).alias("day_of_week"),
        week_of_month(ts).alias("week_of_month"),
        F.col("amt"),
        distance_fn(*coords).alias("distance"),
        F.col("is_fraud"),
    )


def prepare_model_input(spark: SparkSession, json_path: str, out_path: str,
                        keys: tuple[str, ...] = ()) -> None:
    """Read raw transactions as JSON Lines and write the five model columns, in order, as CSV
    with a header (preceded by ``keys`` when given, e.g. row_id and trans_num for a keyed
    training input); an existing output folder is an error rather than overwritten."""
    txns = read_json(spark, json_path, schema=CARD_TXNS_SCHEMA)
    write_csv(fraud_features(txns, keys=keys), out_path, header=True, mode="errorifexists")


def read_model_input(spark: SparkSession, path: str) -> DataFrame:
    """The feature job's CSV output under its declared schema."""
    return read_csv(spark, path, schema=MODEL_INPUT_SCHEMA)


def read_transactions_text(spark: SparkSession, path: str) -> DataFrame:
    """A transaction CSV export under the declared feed schema, '#' comment lines skipped."""
    return read_csv(spark, path, schema=CARD_TXNS_SCHEMA, comment="#")


def strip_identifying(txns: DataFrame, columns=IDENTIFYING_COLUMNS) -> DataFrame:
    """Drop identifying cardholder columns; names absent from the input are ignored."""
    return txns.drop(*columns)


def validation_reason(df: DataFrame) -> DataFrame:
    """Adds ``reason`` (first failed rule, else NULL) and ``valid``."""
    reason = (F.when(F.col("amt").isNull(), "amt_missing")
               .when(F.col("lat").isNull() | F.col("long").isNull()
                     | F.col("merch_lat").isNull() | F.col("merch_long").isNull(), "location_missing")
               .when(F.col("is_fraud").isNull(), "label_missing")
               .when(~F.col("is_fraud").isin(0, 1), "label_invalid"))
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def write_validated(txns: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write every row with its ``reason`` in one pass, split by validity: the clean table at
    ``out_dir/valid=true`` and the quarantine table (reason set) at ``out_dir/valid=false``.
    Returns the two folders."""
    validation_reason(txns).write.mode("overwrite").partitionBy("valid").parquet(out_dir)
    return f"{out_dir}/valid=true", f"{out_dir}/valid=false"


def rate_report(txns: DataFrame, group: list, amounts: bool = False) -> DataFrame:
    """txns, frauds, fraud_rate (and total_amt) per group over transactions counted once."""
    aggs = fraud_rate_columns()
    if amounts:
        aggs.append(F.sum("amt").alias("total_amt"))
    return txns.groupBy(*group).agg(*aggs)


# ---- jobs ------------------------------------------------------------------------------------

def fraud_exploration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows, rows per fraud class and rows per (gender, fraud class).

    The feed is aggregated once per (is_fraud, gender) - a partial/final hash aggregate whose
    result has one row per pair - and ``rollup`` then derives the three report levels from that
    small table, so the input rows are never expanded threefold.  Class rows count non-NULL
    labels, so the NULL class shows 0.
    """
    txns = read_table(spark, tables_dir, "card_txns")
    return txns_exploration_report(txns)


def txns_exploration_report(txns: DataFrame) -> DataFrame:
    pairs = txns.groupBy("is_fraud", "gender").agg(
        F.count(F.lit(1)).alias("rows"), F.count("is_fraud").alias("labelled"))
    rolled = pairs.rollup("is_fraud", "gender").agg(
        F.sum("rows").alias("rows"), F.sum("labelled").alias("labelled"), F.grouping_id().alias("gid"))
    report = (F.when(F.col("gid") == 3, "total").when(F.col("gid") == 1, "by_class")
               .otherwise("by_gender_class"))
    return (rolled.select(
                report.alias("report"),
                F.when(F.col("gid") == 0, F.col("gender")).alias("gender"),
                F.when(F.col("gid") != 3, F.col("is_fraud")).alias("is_fraud"),
                F.when(F.col("gid") == 3, F.col("rows")).otherwise(F.col("labelled")).cast("bigint")
                 .alias("case_count"))
            .orderBy("report", F.desc("case_count")))


FRAUD_EXPLORATION_REPORT_SQL = """
SELECT 'total' AS report, CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS INTEGER) AS is_fraud,
       count(*) AS case_count FROM card_txns
UNION ALL
SELECT 'by_class', NULL, is_fraud, count(is_fraud) FROM card_txns GROUP BY is_fraud
UNION ALL
SELECT 'by_gender_class', gender, is_fraud, count(is_fraud) FROM card_txns GROUP BY gender, is_fraud
"""


def fraud_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four model features of each complete row packed, in order, into one vector."""
    feats = fraud_features(read_table(spark, tables_dir, "card_txns"), keys=("row_id",))
    complete = feats.dropna(subset=list(FEATURE_COLUMNS))
    packed = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="vec").transform(complete)
    return packed.select("row_id", vector_to_array("vec").alias("features"), "is_fraud")


FRAUD_FEATURE_VECTORS_SQL = """
SELECT row_id, [CAST(isodow(trans_date_trans_time) AS DOUBLE),
                CAST((day(trans_date_trans_time) + dayofweek(date_trunc('month', trans_date_trans_time)) - 1) // 7 + 1 AS DOUBLE),
                amt, {distance}] AS features, is_fraud
FROM card_txns
WHERE amt IS NOT NULL AND lat IS NOT NULL AND long IS NOT NULL
  AND merch_lat IS NOT NULL AND merch_long IS NOT NULL
"""

# DuckDB form of the distance, shared by the DuckDB statements below that state each result.
_HAV_A_DUCKDB = """(pow(sin((radians(merch_lat) - radians(lat)) / 2), 2)
    + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin((radians(merch_long) - radians(long)) / 2), 2))"""
DISTANCE_DUCKDB = f"(2 * 6372.8 * asin(sqrt(CASE WHEN {_HAV_A_DUCKDB} > 1 THEN 1.0 ELSE {_HAV_A_DUCKDB} END)))"
FRAUD_FEATURE_VECTORS_SQL = FRAUD_FEATURE_VECTORS_SQL.format(distance=DISTANCE_DUCKDB)


def fraud_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label values mapped to 0.0, 1.0, ... by descending frequency, ties by text form.

    Counting is a partial aggregate; the ranking window then runs over one row per distinct
    label value only.
    """
    txns = read_table(spark, tables_dir, "card_txns").where(F.col("is_fraud").isNotNull())
    counts = txns.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.desc("n"), F.col("is_fraud").cast("string"))
    return counts.select("is_fraud", "n", (F.row_number().over(order) - 1).cast("double").alias("label_index"))


FRAUD_LABEL_INDEX_SQL = """
SELECT is_fraud, n, CAST(row_number() OVER (ORDER BY n DESC, CAST(is_fraud AS VARCHAR)) - 1 AS DOUBLE) AS label_index
FROM (SELECT is_fraud, count(*) AS n FROM card_txns WHERE is_fraud IS NOT NULL GROUP BY is_fraud)
"""


def fraud_roc_auc_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the amount as a fraud score over every row with an amount and a 0/1 label."""
    return roc_auc(read_table(spark, tables_dir, "card_txns"), "amt", "is_fraud")


FRAUD_ROC_AUC_BY_AMOUNT_SQL = """
WITH r AS (SELECT amt, is_fraud FROM card_txns WHERE amt IS NOT NULL AND is_fraud IN (0, 1)),
s AS (SELECT amt, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud = 0) AS neg
      FROM r GROUP BY amt),
c AS (SELECT amt, pos, neg,
             coalesce(sum(neg) OVER (ORDER BY amt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM s)
SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM c
"""


def card_txn_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole row per transaction number (repeats are exact copies, so distinct rows)."""
    return read_table(spark, tables_dir, "card_txns").distinct()


def write_deduped(spark: SparkSession, tables_dir: str, out_path: str,
                  cluster_by: tuple[str, ...] = ("cc_num", "trans_date_trans_time")) -> None:
    """Write the deduplicated feed as Parquet, each file sorted by ``cluster_by``.

    Sorting within partitions (no global order, no extra shuffle) keeps each card's rows
    together, so row-group min/max statistics let later card or time filters skip data.
    """
    deduped = card_txn_dedupe(spark, tables_dir)
    if cluster_by:
        deduped = deduped.sortWithinPartitions(*cluster_by)
    deduped.write.mode("overwrite").parquet(out_path)


CARD_TXN_DEDUPE_SQL = "SELECT DISTINCT * FROM card_txns"


def card_txn_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its first failed rule; valid rows have none."""
    checked = validation_reason(read_table(spark, tables_dir, "card_txns"))
    return checked.select("row_id", "trans_num", "valid", "reason")


CARD_TXN_VALIDATION_SQL = """
SELECT row_id, trans_num, reason IS NULL AS valid, reason FROM (
  SELECT row_id, trans_num,
         CASE WHEN amt IS NULL THEN 'amt_missing'
              WHEN lat IS NULL OR long IS NULL OR merch_lat IS NULL OR merch_long IS NULL THEN 'location_missing'
              WHEN is_fraud IS NULL THEN 'label_missing'
              WHEN is_fraud NOT IN (0, 1) THEN 'label_invalid' END AS reason
  FROM card_txns)
"""


def card_txn_pii_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row without the identifying cardholder columns."""
    return strip_identifying(read_table(spark, tables_dir, "card_txns"))


CARD_TXN_PII_STRIP_SQL = """
SELECT row_id, trans_date_trans_time, merchant, category, amt, gender, city, state, zip, city_pop,
       merch_lat, merch_long, is_fraud FROM card_txns
"""


def fraud_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant category (NULL its own group), transactions counted once: txns, frauds, fraud
    rate, total amount (refunds subtract) and fraud amount (0 without fraud)."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "category", "is_fraud", "amt")
    return txns.groupBy("category").agg(
        *fraud_rate_columns(),
        F.sum("amt").alias("total_amt"),
        F.coalesce(F.sum(F.when(F.col("is_fraud") == 1, F.col("amt"))), F.lit(0.0)).alias("fraud_amt"))


# Shared DuckDB fragments for the rate reports.
_RATES = """count(*) AS txns, count(*) FILTER (WHERE is_fraud = 1) AS frauds,
       CASE WHEN count(is_fraud) > 0 THEN count(*) FILTER (WHERE is_fraud = 1) / count(is_fraud) END AS fraud_rate"""
_DISTINCT_TXNS = "(SELECT DISTINCT * FROM card_txns)"

FRAUD_RATE_BY_CATEGORY_SQL = f"""
SELECT category, {_RATES}, sum(amt) AS total_amt,
       coalesce(sum(amt) FILTER (WHERE is_fraud = 1), 0.0) AS fraud_amt
FROM {_DISTINCT_TXNS} GROUP BY category
"""


def fraud_rate_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant, names matched regardless of case and surrounding white space."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "merchant", "is_fraud", "amt")
    keyed = txns.withColumn("merchant_key", F.lower(strip_ws("merchant")))
    return rate_report(keyed, ["merchant_key"], amounts=True)


FRAUD_RATE_BY_MERCHANT_SQL = f"""
SELECT lower(regexp_replace(merchant, '^\\s+|\\s+$', '', 'g')) AS merchant_key, {_RATES}, sum(amt) AS total_amt
FROM {_DISTINCT_TXNS} GROUP BY 1
"""


def fraud_rate_by_merchant_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per merchant and category, with the category's share of the merchant's frauds."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "merchant", "category", "is_fraud")
    keyed = txns.withColumn("merchant_key", F.lower(strip_ws("merchant")))
    rates = keyed.groupBy("merchant_key", "category").agg(*fraud_rate_columns())
    all_frauds = F.sum("frauds").over(Window.partitionBy("merchant_key"))  # a merchant has few categories
    return rates.withColumn("fraud_share", F.when(all_frauds > 0, F.col("frauds") / all_frauds))


FRAUD_RATE_BY_MERCHANT_CATEGORY_SQL = f"""
SELECT *, CASE WHEN sum(frauds) OVER (PARTITION BY merchant_key) > 0
               THEN frauds / sum(frauds) OVER (PARTITION BY merchant_key) END AS fraud_share
FROM (SELECT lower(regexp_replace(merchant, '^\\s+|\\s+$', '', 'g')) AS merchant_key, category, {_RATES}
      FROM {_DISTINCT_TXNS} GROUP BY 1, 2)
"""


def fraud_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, frauds, fraud rate and total amount per cardholder state as stored."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "state", "is_fraud", "amt")
    return rate_report(txns, ["state"], amounts=True)


FRAUD_RATE_BY_STATE_SQL = f"""
SELECT state, {_RATES}, sum(amt) AS total_amt FROM {_DISTINCT_TXNS} GROUP BY state
"""


def fraud_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate by hour of day (0-23) of the wall-clock transaction time, transactions counted
    once."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "trans_date_trans_time", "is_fraud")
    return rate_report(txns.withColumn("hour", F.hour("trans_date_trans_time").cast("int")), ["hour"])


FRAUD_RATE_BY_HOUR_SQL = f"""
SELECT CAST(hour(trans_date_trans_time) AS INTEGER) AS hour, {_RATES} FROM {_DISTINCT_TXNS} GROUP BY 1
"""


def distance_band(distance) -> "F.Column":
    d = F.col(distance) if isinstance(distance, str) else distance
    return (F.when(d < 25, "0-25").when(d < 50, "25-50").when(d < 100, "50-100")
             .when(d < 200, "100-200").when(d.isNotNull(), "200+"))


def fraud_rate_by_distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate by cardholder-to-merchant distance band (0-25, 25-50, 50-100, 100-200, 200+ km;
    NULL without coordinates)."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"),
                         "lat", "long", "merch_lat", "merch_long", "is_fraud")
    banded = txns.withColumn("band", distance_band(haversine_km("lat", "long", "merch_lat", "merch_long")))
    return rate_report(banded, ["band"])


FRAUD_RATE_BY_DISTANCE_BAND_SQL = f"""
SELECT CASE WHEN d < 25 THEN '0-25' WHEN d < 50 THEN '25-50' WHEN d < 100 THEN '50-100'
            WHEN d < 200 THEN '100-200' WHEN d IS NOT NULL THEN '200+' END AS band, {_RATES}
FROM (SELECT *, {DISTANCE_DUCKDB} AS d FROM {_DISTINCT_TXNS}) GROUP BY 1
"""


def age_band(age, valid) -> "F.Column":
    return (F.when(~valid, None).when(age < 25, "under_25").when(age < 40, "25_39")
             .when(age < 60, "40_59").otherwise("60_plus"))


def fraud_rate_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate by cardholder age band (whole years at the transaction date)."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "dob", "trans_date_trans_time", "is_fraud")
    day = F.to_date("trans_date_trans_time")
    valid = F.col("dob").isNotNull() & (F.col("dob") <= day)
    banded = txns.withColumn("band", age_band(age_years("dob", day), valid))
    return rate_report(banded, ["band"])


FRAUD_RATE_BY_AGE_BAND_SQL = f"""
WITH t AS (SELECT *, CAST(trans_date_trans_time AS DATE) AS d FROM {_DISTINCT_TXNS}),
a AS (SELECT *, year(d) - year(dob) - CASE WHEN month(d) < month(dob)
                  OR (month(d) = month(dob) AND day(d) < day(dob)) THEN 1 ELSE 0 END AS age FROM t)
SELECT CASE WHEN dob IS NULL OR dob > d THEN NULL WHEN age < 25 THEN 'under_25' WHEN age < 40 THEN '25_39'
            WHEN age < 60 THEN '40_59' ELSE '60_plus' END AS band, {_RATES}
FROM a GROUP BY 1
"""


def fraud_rate_by_weekday_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud rate per (day of week, week of month), the two calendar features of the model."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "trans_date_trans_time", "is_fraud")
    ts = F.col("trans_date_trans_time")
    keyed = txns.select(day_of_week(ts).alias("day_of_week"), week_of_month(ts).alias("week_of_month"), "is_fraud")
    return rate_report(keyed, ["day_of_week", "week_of_month"])


_DOW_DUCKDB = "CAST(isodow(trans_date_trans_time) AS INTEGER)"
_WOM_DUCKDB = ("CAST((day(trans_date_trans_time) + dayofweek(date_trunc('month', trans_date_trans_time)) - 1)"
               " // 7 + 1 AS INTEGER)")

FRAUD_RATE_BY_WEEKDAY_WEEK_SQL = f"""
SELECT {_DOW_DUCKDB} AS day_of_week, {_WOM_DUCKDB} AS week_of_month, {_RATES}
FROM {_DISTINCT_TXNS} GROUP BY 1, 2
"""


def card_spend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card: count, total and mean amount, distinct merchants, first/last use, frauds.

    The distinct-merchant count is planned as an aggregate on (card, merchant) first, so a hot
    card is spread over many tasks before its single final row is formed.
    """
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"),
                         "cc_num", "amt", "merchant", "trans_date_trans_time", "is_fraud")
    return txns.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amt").alias("total_amt"),
        F.avg("amt").alias("avg_amt"),
        F.count_distinct("merchant").alias("merchants"),
        F.min("trans_date_trans_time").alias("first_ts"),
        F.max("trans_date_trans_time").alias("last_ts"),
        F.count(F.when(F.col("is_fraud") == 1, 1)).alias("frauds"))


CARD_SPEND_PROFILE_SQL = f"""
SELECT cc_num, count(*) AS txns, sum(amt) AS total_amt, avg(amt) AS avg_amt,
       count(DISTINCT merchant) AS merchants, min(trans_date_trans_time) AS first_ts,
       max(trans_date_trans_time) AS last_ts, count(*) FILTER (WHERE is_fraud = 1) AS frauds
FROM {_DISTINCT_TXNS} GROUP BY cc_num
"""


def card_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card and calendar day: transactions (counted once), total and largest amount."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "cc_num", "trans_date_trans_time", "amt")
    return (txns.withColumn("day", F.to_date("trans_date_trans_time"))
                .groupBy("cc_num", "day")
                .agg(F.count(F.lit(1)).alias("txns"), F.sum("amt").alias("total_amt"),
                     F.max("amt").alias("max_amt")))


CARD_DAILY_SPEND_SQL = f"""
SELECT cc_num, CAST(trans_date_trans_time AS DATE) AS day, count(*) AS txns, sum(amt) AS total_amt,
       max(amt) AS max_amt
FROM {_DISTINCT_TXNS} GROUP BY 1, 2
"""


def category_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month and category: transactions, spend (refunds subtract) and distinct cards."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"),
                         "trans_date_trans_time", "category", "amt", "cc_num")
    return (txns.withColumn("month", F.trunc(F.to_date("trans_date_trans_time"), "month"))
                .groupBy("month", "category")
                .agg(F.count(F.lit(1)).alias("txns"), F.sum("amt").alias("total_amt"),
                     F.count_distinct("cc_num").alias("cards")))


CATEGORY_MONTHLY_SPEND_SQL = f"""
SELECT CAST(date_trunc('month', trans_date_trans_time) AS DATE) AS month, category, count(*) AS txns,
       sum(amt) AS total_amt, count(DISTINCT cc_num) AS cards
FROM {_DISTINCT_TXNS} GROUP BY 1, 2
"""


def zip_reference_records(zip_codes: DataFrame) -> DataFrame:
    """Per zipcode, its active PRIMARY record with the smallest record_number.

    Postal records are a small dimension (hundreds of times smaller than the transaction feed),
    so one partial/final ``min_by`` aggregate is the cheapest plan here.
    """
    primary = zip_codes.where((F.col("location_type") == "PRIMARY") & (~F.col("decommisioned")))
    best = primary.groupBy("zipcode").agg(F.min_by(
        F.struct(F.col("city").alias("zip_city"), F.col("state").alias("zip_state"),
                 "estimated_population"), F.col("record_number")).alias("r"))
    return best.select("zipcode", "r.*")


def card_txn_zip_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its zip's reference postal record (left join, checked broadcast)."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "zip", "state", key="row_id")
    ref = zip_reference_records(read_table(spark, tables_dir, "zip_codes"))
    joined = join_lookup(txns, ref, "zip", "zipcode", how="left")
    return joined.select(
        "row_id", "zip", "zip_city", "zip_state", "estimated_population",
        (F.col("zip_state") == F.col("state")).alias("state_matches"))


CARD_TXN_ZIP_ENRICH_SQL = """
WITH ref AS (
  SELECT zipcode, city AS zip_city, state AS zip_state, estimated_population FROM (
    SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY record_number) AS rn
    FROM zip_codes WHERE location_type = 'PRIMARY' AND NOT decommisioned) WHERE rn = 1),
t AS (SELECT DISTINCT row_id, zip, state FROM card_txns)
SELECT row_id, zip, zip_city, zip_state, estimated_population, zip_state = state AS state_matches
FROM t LEFT JOIN ref ON t.zip = ref.zipcode
"""


def fraud_top_merchants_by_amount(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` merchants (exact text) with the largest fraudulent amount."""
    txns = read_table(spark, tables_dir, "card_txns").where(
        (F.col("is_fraud") == 1) & F.col("amt").isNotNull())
    sums = (distinct_txns(txns, "merchant", "amt").groupBy("merchant")
            .agg(F.sum("amt").alias("fraud_amt"), F.count(F.lit(1)).alias("frauds")))
    return top_k_ranked(sums, [F.desc("fraud_amt"), F.asc("merchant")], k)


FRAUD_TOP_MERCHANTS_BY_AMOUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fraud_amt DESC, merchant) AS INTEGER) AS rank, merchant, fraud_amt, frauds
FROM (SELECT merchant, sum(amt) AS fraud_amt, count(*) AS frauds
      FROM (SELECT DISTINCT * FROM card_txns WHERE is_fraud = 1 AND amt IS NOT NULL) GROUP BY merchant)
ORDER BY fraud_amt DESC, merchant LIMIT 10
"""


def amount_quantiles_by_category_approx(spark: SparkSession, tables_dir: str,
                                        accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of amount per category (values that occur in the group).

    ``percentile_approx`` keeps a mergeable sketch per group: partial sketches are built
    map-side and merged after the shuffle, so a hot category never gathers its rows.
    """
    txns = read_table(spark, tables_dir, "card_txns").where(F.col("amt").isNotNull())
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    return (txns.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                .select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                        F.col("q")[2].alias("p99")))


def distinct_merchants_per_state_approx(spark: SparkSession, tables_dir: str,
                                        rsd: float = 0.01) -> DataFrame:
    """Estimated distinct merchants per cardholder state (HyperLogLog++, mergeable partials)."""
    txns = read_table(spark, tables_dir, "card_txns")
    return txns.groupBy("state").agg(F.count(F.lit(1)).alias("txns"),
                                     F.approx_count_distinct("merchant", rsd).alias("merchants"))


def haversine_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance in km from cardholder to merchant, one row per distinct row_id."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"),
                         "lat", "long", "merch_lat", "merch_long", key="row_id")
    return txns.select("row_id", haversine_km("lat", "long", "merch_lat", "merch_long").alias("distance_km"))


HAVERSINE_DISTANCE_SQL = f"""
SELECT row_id, {DISTANCE_DUCKDB} AS distance_km
FROM (SELECT DISTINCT row_id, lat, long, merch_lat, merch_long FROM card_txns)
"""


def distance_sql_function(spark: SparkSession, tables_dir: str, function_name: str = "haversine_km") -> DataFrame:
    """The distance computed by a SQL statement calling the registered SQL function."""
    name = register_distance_function(spark, function_name)
    read_table(spark, tables_dir, "card_txns").createOrReplaceTempView("quarry_card_txns")
    return spark.sql(f"""
        SELECT row_id, {name}(lat, long, merch_lat, merch_long) AS distance_km
        FROM (SELECT DISTINCT row_id, lat, long, merch_lat, merch_long FROM quarry_card_txns)""")


def day_of_week_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday of each distinct transaction's date, Monday 1 to Sunday 7."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "trans_date_trans_time", key="row_id")
    return txns.select("row_id", day_of_week("trans_date_trans_time").alias("day_of_week"))


DAY_OF_WEEK_NUMBER_SQL = f"SELECT DISTINCT row_id, {_DOW_DUCKDB} AS day_of_week FROM card_txns"


def week_of_month_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sunday-start week of the month (1-6) of each distinct transaction's date."""
    txns = distinct_txns(read_table(spark, tables_dir, "card_txns"), "trans_date_trans_time", key="row_id")
    return txns.select("row_id", week_of_month("trans_date_trans_time").alias("week_of_month"))


WEEK_OF_MONTH_NUMBER_SQL = f"SELECT DISTINCT row_id, {_WOM_DUCKDB} AS week_of_month FROM card_txns"
