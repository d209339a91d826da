"""Postal records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.nearest import with_nearest_place
from quarry.plans.cards import DISTANCE_DUCKDB
from quarry.sources.catalog import sql_over
from quarry.tables import read_table


def zip_population_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: records, distinct zips, active records, summed population estimates and wages."""
    zips = read_table(spark, tables_dir, "zip_codes")
    return zips.groupBy("state").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("zipcode").alias("zips"),
        F.count(F.when(~F.col("decommisioned"), 1)).alias("active_records"),
        F.sum("estimated_population").alias("population"), F.sum("total_wages").alias("wages"))


ZIP_POPULATION_BY_STATE_SQL = """
SELECT state, count(*) AS records, count(DISTINCT zipcode) AS zips,
       count(*) FILTER (WHERE NOT decommisioned) AS active_records,
       CAST(sum(estimated_population) AS BIGINT) AS population, CAST(sum(total_wages) AS BIGINT) AS wages
FROM zip_codes GROUP BY state
"""


def query_zip_view(spark: SparkSession, zips: DataFrame, view: str = "quarry_zipcodes") -> DataFrame:
    """Register the records as a SQL view and select every column from it."""
    return sql_over(spark, f"SELECT * FROM {view}", **{view: zips})


def zip_sql_view_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zip-code record with all columns, selected through a named SQL view."""
    return query_zip_view(spark, read_table(spark, tables_dir, "zip_codes"))


ZIP_SQL_VIEW_QUERY_SQL = "SELECT * FROM zip_codes"


def merchant_nearest_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct transaction with a place, the postal record nearest to it and how far that is."""
    txns = read_table(spark, tables_dir, "card_txns").select("row_id", "merch_lat", "merch_long").dropna().distinct()
    zips = read_table(spark, tables_dir, "zip_codes").select("record_number", "city", "state", "lat", "long")
    return with_nearest_place(txns, zips, ("merch_lat", "merch_long"), ("lat", "long"), "record_number", ("city", "state")).select(
        "row_id", "record_number", "city", "state", "distance_km")


MERCHANT_NEAREST_TOWN_SQL = f"""
WITH p AS (SELECT DISTINCT row_id, merch_lat, merch_long FROM card_txns WHERE merch_lat IS NOT NULL AND merch_long IS NOT NULL),
     z AS (SELECT * FROM zip_codes WHERE lat IS NOT NULL AND long IS NOT NULL)
SELECT row_id, r.record_number, r.city, r.state, km AS distance_km
FROM (SELECT row_id, min(km) AS km, arg_min(z, (km, record_number)) AS r
      FROM (SELECT row_id, record_number, z, {DISTANCE_DUCKDB} AS km FROM p LEFT JOIN z ON true) GROUP BY 1)
"""
