"""When an area had no bike at all: no station within walking distance offered one.

Only the moments at which a station starts or stops offering bikes matter.
Stations at one place are first joined into one, so the work per area depends on
the places around it and on their changes, not on the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.operators.nearby import EARTH_RADIUS_M, great_circle_m, on_sphere
from dockpulse.operators.sequence import DEFAULT_ROWS_PER_CHUNK, chunk_width, with_previous, with_running


def places_within(places: DataFrame, metres: float) -> DataFrame:
    """(place, member) for all places at most this far apart, each with itself too.

    Places are filed in cubes as wide as the distance, so a place only meets
    those of its own and the adjoining cubes.
    """
    cube = lambda c: F.floor(F.col(c) * EARTH_RADIUS_M / max(metres, 1.0)).alias(f"c{c}")
    filed = places.select("place", "lat", "lon", *[cube(c) for c in "xyz"])
    around = filed.select(F.col("place").alias("member"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "cx", "cy", "cz")
    for c in ("cx", "cy", "cz"):
        around = around.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    near = (F.col("place") == F.col("member")) | (great_circle_m("lat", "lon", "lat2", "lon2") <= metres)
    return filed.join(around, ["cx", "cy", "cz"]).where(near).select("place", "member")


def _changes(events: DataFrame, place: str) -> DataFrame:
    """Changes of one place at one moment added up; marks (changes of 0 that must stay) are kept."""
    return events.groupBy(F.col(place).alias("place"), "t").agg(
        F.sum("change").alias("change"), F.max("mark").alias("mark")).where("change != 0 or mark")


def areas_without_bikes(snap: DataFrame, metres: float = 500.0, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per station key, the periods in which neither it nor any station within
    `metres` offered a bike, and the number of stations in that area.

    A reading holds until the key's next one in event time; a station offers
    bikes while it has both bikes and docks. Readings without a key or with a
    negative level are left out, and so are stations without a valid position.
    """
    usable = snap.where("key is not null and dock_bikes >= 0").withColumn("t", F.unix_micros("event_time"))
    width = chunk_width(usable, "t", rows_per_chunk)
    stations = usable.groupBy("key").agg(
        F.max_by(F.struct("latitude", "longitude"), "seq").alias("at"), F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    stations = on_sphere(stations.select("key", "first_t", "last_t", "at.*"))
    stations = stations.withColumn("place", F.min("key").over(Window.partitionBy("lat", "lon"))).drop("latitude", "longitude").checkpoint()
    places = stations.groupBy("place").agg(
        *[F.first(c).alias(c) for c in ("lat", "lon", "x", "y", "z")], F.count("key").alias("stations"),
        F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"))
    area = places_within(places, metres).checkpoint()

    levels = usable.groupBy("key", "t").agg(F.max_by(F.expr("dock_bikes > 0 and total_bases > 0"), "seq").alias("offers"))
    held = with_previous(levels, ["key"], "t", ["t", "offers"], width=width, dedup=False).where("not is_first and prev_offers")
    edge = lambda t, change: F.struct(F.col(t).alias("t"), F.lit(change).alias("change"), F.lit(False).alias("mark"))
    edges = held.select("key", F.explode(F.array(edge("prev_t", 1), edge("t", -1))).alias("e")).select("key", "e.*")
    # The stations of a place offer bikes from the first that starts to the last that stops.
    at_place = _changes(edges.join(stations.select("key", "place"), "key"), "place")
    at_place = with_running(at_place, ["place"], "t", {"offering": ("sum", F.col("change"))}, width=width)
    turns = at_place.where("offering = 0 or offering = change").select(
        F.col("place").alias("member"), "t", F.when(F.col("offering") == 0, -1).otherwise(1).alias("change"), F.lit(False).alias("mark"))

    marks = places.select("place", F.explode(F.array("first_t", "last_t")).alias("t"), F.lit(0).alias("change"), F.lit(True).alias("mark"))
    in_area = _changes(turns.join(area, "member").select("place", "t", "change", "mark").unionByName(marks), "place")
    in_area = with_running(in_area, ["place"], "t", {"offering": ("sum", F.col("change"))}, width=width)
    periods = with_previous(in_area, ["place"], "t", ["t", "offering"], width=width, dedup=False).where("not is_first and prev_offering = 0")
    sizes = area.join(places.select(F.col("place").alias("member"), "stations"), "member").groupBy("place").agg(F.sum("stations").alias("stations"))
    found = periods.select("place", "prev_t", "t").join(stations.select("place", "key", "first_t", "last_t"), "place").join(sizes, "place")
    found = found.withColumns({"a": F.greatest("prev_t", "first_t"), "b": F.least("t", "last_t")}).where("a < b")
    return found.select("key", F.timestamp_micros("a").alias("from_time"), F.timestamp_micros("b").alias("until_time"), "stations")
