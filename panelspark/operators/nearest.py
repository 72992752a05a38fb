"""The nearest place on Earth within a distance.

Points are put into cubes of space, as wide as the distance looked for.  Two
points that near lie in the same cube or in neighbouring ones, so an equality
join finds all candidates.  In space there is no date line and no pole where
cells would narrow.  Small cubes come first: points whose nearest place lies
within their width are done, so that crowded areas are never compared in large ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialise

EARTH_RADIUS_KM = 6371.0


def on_earth(lat: Column, lon: Column) -> Column:
    """Whether a pair of coordinates is a place on Earth; false for null and not-a-number."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance; exactly 0 for equal coordinates, and for the two names of the date line."""
    wide = lambda lon: F.when(lon == -180, F.lit(180.0)).otherwise(lon)
    half = lambda degrees: F.pow(F.sin(F.radians(degrees) / 2), F.lit(2))
    part = half(lat_b - lat_a) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(wide(lon_b) - wide(lon_a))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def cube(lat: Column, lon: Column, width: float) -> list[Column]:
    """Numbers of the cube of ``width`` km that a place lies in."""
    up, along = F.radians(lat), F.radians(lon)
    place = (F.cos(up) * F.cos(along), F.cos(up) * F.sin(along), F.sin(up))
    return [F.floor(EARTH_RADIUS_KM * c / width).cast("int") for c in place]


def nearest(points: DataFrame, places: DataFrame, columns: Sequence[str], max_km: float,
            order: str = "uid", widths: Sequence[float] = (1 / 64, 1 / 8, 1)) -> DataFrame:
    """Each point with ``columns`` of its nearest place and ``distance_km``; null if none is within ``max_km``.

    ``points`` has distinct ``latitude`` and ``longitude``, ``places`` has
    ``lat``, ``long_`` and ``columns``; all are on Earth.  Of equally near
    places the one with the smallest ``order`` is taken.  ``widths`` are the
    cubes to search, as parts of ``max_km``, the last one being 1.
    """
    key, axes, result = ["latitude", "longitude"], ["_x", "_y", "_z"], None
    open_ = points
    for part in widths:
        width = max_km * part
        # Slightly wider than the distance, so that rounding never hides a neighbour.
        sides = lambda lat, lon: dict(zip(axes, cube(F.col(lat), F.col(lon), width * 1.000001)))
        around = open_.select(*key).withColumns(sides(*key))
        for axis in axes:
            around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
        apart = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("long_"))
        best = (around.join(places.select("lat", "long_", *columns).withColumns(sides("lat", "long_")), axes)
                .withColumn("distance_km", apart).where(F.col("distance_km") <= width)
                .groupBy(*key).agg(F.min_by(F.struct(*columns, "distance_km"), F.struct("distance_km", order)).alias("_best")))
        found = materialise(open_.join(best, key, "left"), "nearest-places")
        last = part == widths[-1]
        done = found if last else found.where(F.col("_best").isNotNull())
        result = done if result is None else result.unionByName(done)
        open_ = found.where(F.col("_best").isNull()).drop("_best")
    return result.select(*points.columns, *[F.col(f"_best.{c}").alias(c) for c in (*columns, "distance_km")])
