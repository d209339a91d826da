"""Exact nearest places on Earth, without joining every point to every place.

Places are put into a grid of cubes around the globe.  A point looks into its own cube and those around it;
if the nearest place there is no farther than a cube is wide, nothing outside can be nearer.  Points that are
not done look again in cubes twice as wide, until the cubes span the globe, so points far from every place
are answered too.  The points are never moved: the grid travels to them, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import haversine_km
from quarry.session import checkpointed

PLACES_AT_ONCE = 200_000
PAIRS_AT_ONCE = 1 << 21
_AROUND = np.array([(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])


def _on_globe(lat: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Points of a sphere of radius 1; nearer there means nearer along the ground."""
    lat, long = np.radians(lat), np.radians(long)
    return np.stack([np.cos(lat) * np.cos(long), np.cos(lat) * np.sin(long), np.sin(lat)], axis=1)


def _cube(spots: np.ndarray) -> np.ndarray:
    """One number for each cube, given its three coordinates."""
    x, y, z = (spots + (1 << 20)).astype(np.int64).T
    return x << 42 | y << 21 | z


class Grid:
    """Places by cube, for cubes of every width."""

    def __init__(self, lat: np.ndarray, long: np.ndarray):
        self.places = _on_globe(lat, long)
        self.levels: dict[float, tuple[np.ndarray, np.ndarray]] = {}
        self.width = max(2.0 ** -18, 2.0 ** np.floor(np.log2(5 / np.sqrt(len(lat) + 1))))  # a few places each

    def _level(self, width: float) -> tuple[np.ndarray, np.ndarray]:
        if width not in self.levels:
            cubes = _cube(np.floor(self.places / width))
            order = np.argsort(cubes, kind="stable")
            self.levels[width] = cubes[order], order
        return self.levels[width]

    def nearest(self, lat: np.ndarray, long: np.ndarray) -> np.ndarray:
        """For each point the number of the nearest place; of equally near ones any."""
        points, found, width = _on_globe(lat, long), np.zeros(len(lat), dtype=np.int64), self.width
        left = np.arange(len(points))
        while len(left):
            cubes, order = self._level(width)
            around = _cube((np.floor(points[left] / width)[:, None] + _AROUND).reshape(-1, 3))
            first = np.searchsorted(cubes, around)
            counts = np.searchsorted(cubes, around, side="right") - first
            ends = np.cumsum(counts.reshape(-1, 27).sum(axis=1))
            done = np.zeros(len(left), dtype=bool)
            start = 0
            while start < len(left):  # so many points at once that their pairs fit
                stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS_AT_ONCE, side="right")))
                f, n = first[27 * start:27 * stop], counts[27 * start:27 * stop]
                place = order[np.arange(n.sum()) + np.repeat(f - np.cumsum(n) + n, n)]
                point = np.repeat(np.repeat(np.arange(start, stop), 27), n)
                far = ((points[left[point]] - self.places[place]) ** 2).sum(axis=1)
                opens = np.flatnonzero(np.diff(point, prepend=-1))
                if len(opens):
                    least = np.minimum.reduceat(far, opens)
                    best = np.flatnonzero(far == np.repeat(least, np.diff(np.append(opens, len(far)))))
                    found[left[point[best]]] = place[best]
                    done[point[opens]] = (least <= width ** 2) | (width >= 2)
                start = stop
            left, width = left[~done], width * 2
        return found


def with_nearest_place(points: DataFrame, places: DataFrame, at: Sequence[str], place_at: Sequence[str], number: str,
                       columns: Sequence[str], distance: str = "distance_km") -> DataFrame:
    """``points`` with ``number`` and ``columns`` of the nearest of ``places`` and the ``distance`` to it in km.

    ``at`` and ``place_at`` name the latitude and longitude on either side, in degrees.  Of places at the same
    coordinates the one with the smallest ``number`` counts.  Places without coordinates do not count, and
    points without them, or without any place, get NULL.
    """
    spark, (lat, long) = points.sparkSession, place_at
    finite = lambda c: F.col(c).isNotNull() & (F.abs(c) < float("inf"))
    once = checkpointed(places.where(finite(lat) & finite(long)).groupBy(lat, long).agg(F.min_by(F.struct(number, *columns), number).alias("place"))
                        .select(F.col(lat).cast("double").alias("lat"), F.col(long).cast("double").alias("long"), "place.*"))
    blocks = max(1, -(-once.count() // PLACES_AT_ONCE))
    fields = [f for f in once.schema if f.name not in ("lat", "long")]
    schema = ", ".join(["lat double", "long double", *[f"`{f.name}` {f.dataType.simpleString()}" for f in fields]])

    def nearest_in(block: pd.DataFrame):
        shared = spark.sparkContext.broadcast((block, Grid(block["lat"].to_numpy(), block["long"].to_numpy())))

        @F.pandas_udf(schema)
        def nearest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            rows, grid = shared.value
            for lats, longs in batches:
                there = np.isfinite(lats.to_numpy(dtype=float)) & np.isfinite(longs.to_numpy(dtype=float))
                place = np.zeros(len(lats), dtype=np.int64)
                place[there] = grid.nearest(lats[there].to_numpy(), longs[there].to_numpy())
                yield pd.DataFrame({c: np.where(there, rows[c].to_numpy(dtype=object)[place], None) for c in rows})

        return nearest(*[F.col(c).cast("double") for c in at])

    kept = points.columns
    asked, options = points, []
    for n in range(blocks):
        block = once.where(F.pmod(F.xxhash64("lat", "long"), F.lit(blocks)) == n).toPandas()
        if len(block):
            asked = asked.withColumn(f"_near{n}", nearest_in(block))
            near = F.col(f"_near{n}")
            options.append(F.when(near["lat"].isNotNull(), F.struct(haversine_km(*at, near["lat"], near["long"]).alias("km"), near.alias("place"))))
    if not options:
        return points.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields], F.lit(None).cast("double").alias(distance))
    best = reduce(lambda a, b: F.when(a.isNull() | (b["km"] < a["km"]), b).otherwise(a), options)
    found = asked.withColumn("_best", best)
    return found.select(*kept, *[F.col("_best")["place"][f.name].alias(f.name) for f in fields], F.col("_best")["km"].alias(distance))
