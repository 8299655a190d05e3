"""Groups of stations whose availability rises and falls alike over the day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.functions.metrics import availability_pct, hour_of_day, is_finite
from dockpulse.operators.readings import readings


def daily_profiles(snap: DataFrame) -> DataFrame:
    """Per key: mean_pct, its mean finite availability, and profile, the mean of
    every UTC hour of day from 0 (mean_pct for an hour without readings)."""
    taken = readings(snap, ["seq", "key", "event_time", "dock_bikes", "total_bases"], keyed=True)
    rows = taken.select("key", hour_of_day().alias("hour"), availability_pct().alias("pct")).where(is_finite("pct"))
    hours = rows.groupBy("key", "hour").agg(F.sum("pct").alias("total"), F.count("pct").alias("n"))
    keys = hours.groupBy("key").agg(
        (F.sum("total") / F.sum("n")).alias("mean_pct"),
        F.map_from_entries(F.collect_list(F.struct("hour", F.col("total") / F.col("n")))).alias("by_hour"))
    hour = lambda h: F.coalesce(F.try_element_at("by_hour", F.lit(h)), F.col("mean_pct"))
    return keys.select("key", "mean_pct", F.array(*[hour(h) for h in range(24)]).alias("profile"))


def _nearest(centres: list[list[float]]) -> Column:
    """(squared distance, number) of the centre nearest to a shape."""
    def squared(centre):
        terms = [(F.col("shape")[i] - F.lit(x)) * (F.col("shape")[i] - F.lit(x)) for i, x in enumerate(centre)]
        return sum(terms[1:], terms[0])
    return F.array_min(F.array(*[F.struct(squared(c).alias("d"), F.lit(i).alias("group_no")) for i, c in enumerate(centres)]))


def station_usage_groups(snap: DataFrame, k: int = 4) -> DataFrame:
    """Stations in k groups by the shape of their day: the profile less its mean,
    so that full and empty stations with the same rhythm belong together.

    K-means gives the first centres. They then move to the means of their groups
    until that brings no shape nearer; a group left empty starts again at the
    shape farthest from its centre. So there are k groups, or one per shape if
    there are fewer shapes (equal to nine decimals). Only the centres pass through the driver.
    """
    rows = daily_profiles(snap).withColumn("shape", F.transform("profile", lambda p: F.round(p - F.col("mean_pct"), 9))).checkpoint()
    if rows.isEmpty():
        return rows.select("key", F.lit(0).alias("group_no"), "mean_pct", "profile")
    model = KMeans(k=k, seed=1, featuresCol="point", solver="row").fit(rows.select(array_to_vector("shape").alias("point"))) if k > 1 else None
    centres = [[float(x) for x in c] for c in model.clusterCenters()] if model else [[0.0] * 24]
    best = float("inf")
    while True:
        near = rows.select("shape", _nearest(centres).alias("near")).select("shape", "near.*")
        groups = near.groupBy("group_no").agg(
            F.sum("d").alias("cost"), F.max(F.struct("d", "shape")).alias("farthest"),
            F.array(*[F.avg(F.col("shape")[i]) for i in range(24)]).alias("centre")).orderBy("group_no").collect()
        cost, farthest = sum(g.cost for g in groups), max(g.farthest for g in groups)
        grow = len(groups) < k and farthest.d > 1e-18
        if not grow and len(groups) == len(centres) and cost >= best:
            break
        centres, best = [g.centre for g in groups] + ([farthest.shape] if grow else []), cost
    return rows.withColumn("group_no", _nearest(centres)["group_no"]).select("key", "group_no", "mean_pct", "profile")
