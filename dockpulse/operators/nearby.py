"""The nearest stations that still have bikes.

Stations are placed on the unit sphere and filed in cubic cells of halving
size, so nothing special happens at the poles or the date line. A station looks
only around the smallest cell of its own that holds enough alternatives: the
nearest ones then lie within two cells in each direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.metrics import availability_pct, is_finite

EARTH_RADIUS_M = 6_371_000
#: Halvings of the cell size; the smallest cells are about 400 m wide.
_LEVELS = 16
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def on_sphere(stations: DataFrame) -> DataFrame:
    """The stations with a valid position, with lat and lon in radians, and x, y, z from 0 to 2."""
    degrees = lambda c: F.when(F.col(c).rlike(_NUMBER), F.col(c).try_cast("double"))
    rows = stations.withColumns({"lat": degrees("latitude"), "lon": degrees("longitude")})
    rows = rows.where("lat between -90 and 90 and lon between -180 and 180")
    rows = rows.withColumns({"lat": F.radians("lat"), "lon": F.radians("lon")})
    return rows.withColumns({"x": 1 + F.cos("lat") * F.cos("lon"), "y": 1 + F.cos("lat") * F.sin("lon"), "z": 1 + F.sin("lat")})


def great_circle_m(lat: str, lon: str, lat2: str, lon2: str) -> Column:
    """Distance in metres between two positions in radians."""
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    a = half(lat, lat2) + F.cos(lat) * F.cos(lat2) * half(lon, lon2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cells(rows: DataFrame) -> DataFrame:
    """Each row once per level, with its cell; level 0 is one cell for all."""
    rows = rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))))
    cell = lambda c: F.floor(F.col(c) * F.pow(F.lit(2.0), F.col("level") - 2)).cast("int").alias(f"c{c}")
    return rows.select("*", *[cell(c) for c in "xyz"])


def low_station_alternatives(view: DataFrame, threshold: float = 10.0, nearest: int = 3) -> DataFrame:
    """For every station of a current-station view below the availability
    threshold, the nearest stations at or above it, by great-circle distance
    and then key. Stations without a valid position take no part."""
    placed = on_sphere(view.select("key", "dock_bikes", availability_pct().alias("pct"), "latitude", "longitude"))
    low = placed.where((F.col("pct") < threshold) & ~F.isnan("pct"))
    others = placed.where(is_finite("pct") & (F.col("pct") >= threshold))
    # Of stations at one place, only the first few keys can be among the nearest.
    same_place = Window.partitionBy("lat", "lon").orderBy("key")
    others = others.withColumn("_n", F.row_number().over(same_place)).where(F.col("_n") <= nearest)
    others = _cells(others.select(F.col("key").alias("alternative_key"), "dock_bikes", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "x", "y", "z")).drop("x", "y", "z")

    cell = ["level", "cx", "cy", "cz"]
    enough = others.groupBy(*cell).count().where(F.col("count") >= nearest).drop("count")
    own = _cells(low.select("key", "lat", "lon", "x", "y", "z")).drop("x", "y", "z")
    found = own.join(enough, cell, "left_semi").groupBy("key").agg(F.max("level").alias("_level"))
    start = own.join(found, "key", "left").where(F.col("level") == F.coalesce("_level", F.lit(0))).drop("_level")
    for c in ("cx", "cy", "cz"):
        start = start.withColumn(c, F.explode(F.sequence(F.col(c) - 2, F.col(c) + 2)))

    pairs = start.join(others, cell).withColumn("distance_m", great_circle_m("lat", "lon", "lat2", "lon2"))
    by_distance = Window.partitionBy("key").orderBy("distance_m", "alternative_key")
    return pairs.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= nearest).select(
        "key", "rank", "alternative_key", "distance_m", "dock_bikes")
