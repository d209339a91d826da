"""Publishing DataFrames as catalog tables and reading them back by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_table(df: DataFrame, database: str, table: str, location: str | None = None,
                  fmt: str = "parquet") -> list[str]:
    """Create ``database`` if missing (at ``location`` when given), then overwrite the managed
    table ``database.table`` with ``df``.  Returns the databases the catalog lists afterwards."""
    spark = df.sparkSession
    ddl = f"CREATE DATABASE IF NOT EXISTS `{database}`"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)
    databases = [d.name for d in spark.catalog.listDatabases()]
    df.write.mode("overwrite").format(fmt).saveAsTable(f"`{database}`.`{table}`")
    return databases


def read_published(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a published table by name; row order is not kept."""
    return spark.table(f"`{database}`.`{table}`")


def sql_over(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Name each DataFrame as a temporary view, then run ``query`` over them."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)
