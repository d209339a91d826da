"""Great-circle distance, as a column expression and as a SQL function."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Earth radius in km used by the fraud features.
EARTH_RADIUS_KM = 6372.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """2R·asin(sqrt(a)) with a = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2), from degrees.

    ``a`` is capped at 1 (rounding can push it above near antipodes) with ``when`` so that a NULL
    coordinate still gives NULL.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


# The same formula as a SQL function body; it runs as a native expression, with no Python worker.
DISTANCE_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
RETURNS DOUBLE
RETURN 2 * {radius} * asin(sqrt(
  CASE WHEN pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
            + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2) > 1
       THEN 1.0
       ELSE pow(sin((radians(lat2) - radians(lat1)) / 2), 2)
            + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2)
  END))
"""


def register_distance_function(spark: SparkSession, name: str = "haversine_km",
                               radius: float = EARTH_RADIUS_KM) -> str:
    """Make the distance callable from SQL as ``name(lat1, lon1, lat2, lon2)``; returns the name."""
    spark.sql(DISTANCE_FUNCTION_SQL.format(name=name, radius=repr(float(radius))))
    return name
