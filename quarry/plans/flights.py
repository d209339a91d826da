"""Flight-delay extract: every column arrives as text, numbers are read strictly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import strict_int
from quarry.operators import top_k_ranked
from quarry.operators.pagerank import page_rank
from quarry.sources.catalog import publish_table, read_published
from quarry.session import checkpointed, work_dir
from quarry.tables import read_table

LONG_HAUL_DATABASE = "flightdb"
LONG_HAUL_TABLE = "flight_table1"

# DuckDB form of strict_int.
STRICT_INT_DUCKDB = "CASE WHEN regexp_matches(trim({c}, ' '), '^-?[0-9]+$') THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END"


def long_haul(flights: DataFrame, above: int = 1000) -> DataFrame:
    """Flights whose distance, read as an integer, exceeds ``above``; longest first."""
    typed = flights.select("date", strict_int("distance").alias("distance"), "origin", "destination")
    return typed.where(F.col("distance") > above).orderBy(F.desc("distance"))


def flight_long_haul_publish(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Publish the long-haul flights as flightdb.flight_table1 and return the selected rows.

    A database created here gets ``location`` (by default a fresh folder below the shared
    checkpoint folder, never a machine-local default); an existing database keeps its own.
    """
    selected = long_haul(read_table(spark, tables_dir, "flight_delays"))
    publish_table(selected, LONG_HAUL_DATABASE, LONG_HAUL_TABLE,
                  location or work_dir(spark, f"catalog-{LONG_HAUL_DATABASE}"))
    return selected


FLIGHT_LONG_HAUL_SQL = f"""
SELECT date, d AS distance, origin, destination FROM (
  SELECT *, {STRICT_INT_DUCKDB.format(c='distance')} AS d FROM flight_delays) WHERE d > 1000
ORDER BY d DESC
"""


def flight_published_table_read(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Publish the long-haul flights of ``tables_dir``, then read the table back from the
    catalog by name (so the rows always come from the given tables)."""
    flight_long_haul_publish(spark, tables_dir, location)
    return read_published(spark, LONG_HAUL_DATABASE, LONG_HAUL_TABLE)


def flight_top_long_haul(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` longest flights by integer distance, ties by date, origin and destination, ranked
    1..k."""
    flights = read_table(spark, tables_dir, "flight_delays")
    typed = (flights.select("date", strict_int("distance").alias("distance"), "origin", "destination")
                    .where(F.col("distance").isNotNull()))
    return top_k_ranked(typed, [F.desc("distance"), F.asc("date"), F.asc("origin"), F.asc("destination")], k)


FLIGHT_TOP_LONG_HAUL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY d DESC, date, origin, destination) AS INTEGER) AS rank,
       date, d AS distance, origin, destination
FROM (SELECT *, {STRICT_INT_DUCKDB.format(c='distance')} AS d FROM flight_delays) WHERE d IS NOT NULL
ORDER BY d DESC, date, origin, destination LIMIT 5
"""


def flight_route_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (origin, destination): flights, mean and largest delay, flights over 15 minutes late,
    longest distance."""
    flights = read_table(spark, tables_dir, "flight_delays")
    typed = flights.select("origin", "destination", strict_int("delay").alias("delay"),
                           strict_int("distance").alias("distance"))
    return typed.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("avg_delay"),
        F.max("delay").alias("max_delay"), F.count(F.when(F.col("delay") > 15, 1)).alias("late_flights"),
        F.max("distance").alias("max_distance"))


FLIGHT_ROUTE_DELAY_STATS_SQL = f"""
SELECT origin, destination, count(*) AS flights, avg(dl) AS avg_delay, max(dl) AS max_delay,
       count(*) FILTER (WHERE dl > 15) AS late_flights, max(ds) AS max_distance
FROM (SELECT *, {STRICT_INT_DUCKDB.format(c='delay')} AS dl, {STRICT_INT_DUCKDB.format(c='distance')} AS ds
      FROM flight_delays) GROUP BY origin, destination
"""


def departure_hour(date) -> "F.Column":
    """Hour from MMddHHmm text (characters 5-6); NULL unless the text is eight digits."""
    d = F.col(date) if isinstance(date, str) else date
    return F.when(d.rlike(r"^[0-9]{8}\z"), F.substring(d, 5, 2).cast("int"))


def flight_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and mean delay per scheduled departure hour, taken from the MMddHHmm date text."""
    flights = read_table(spark, tables_dir, "flight_delays")
    return (flights.select(departure_hour("date").alias("hour"), strict_int("delay").alias("delay"))
                   .groupBy("hour").agg(F.count(F.lit(1)).alias("flights"), F.avg("delay").alias("avg_delay")))


FLIGHT_DELAY_BY_HOUR_SQL = f"""
SELECT CASE WHEN regexp_matches(date, '^[0-9]{{8}}$') THEN CAST(substr(date, 5, 2) AS INTEGER) END AS hour,
       count(*) AS flights, avg({STRICT_INT_DUCKDB.format(c='delay')}) AS avg_delay
FROM flight_delays GROUP BY 1
"""


def flight_hub_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights from and to each airport, and how much of the network's traffic runs through it."""
    routes = checkpointed(read_table(spark, tables_dir, "flight_delays").groupBy("origin", "destination").agg(F.count("*").alias("flights")))
    none = F.lit(0).cast("long")
    ends = routes.select(F.col("origin").alias("node"), F.col("flights").alias("departures"), none.alias("arrivals")).unionByName(
        routes.select(F.col("destination").alias("node"), none.alias("departures"), F.col("flights").alias("arrivals")))
    airports = checkpointed(ends.groupBy("node").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")))
    scores = page_rank(airports.select("node"), routes.toDF("source", "target", "weight"))
    return airports.join(scores, "node").select(F.col("node").alias("airport"), "departures", "arrivals", F.col("score").alias("hub_score"))
