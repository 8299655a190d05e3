"""Low-stock forecast: will a station raise a low-capacity alert next hour?

Features are built per station key and UTC hour from the readings with
partially-aggregated group-bys (readings, mean/min/last availability,
alerts, movement, hour of day, day of week), plus the previous hour's
alerts per key (a bounded per-key window over hourly rows). The label is
whether the key alerts in the following hour. A logistic regression
(Spark ML, trained on the executors) is fitted on the earlier part of the
history and scored on every station-hour; rows after the training cut are
held out for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.functions.metrics import HOUR_MICROS, availability_pct, is_finite, window_start
from dockpulse.operators.readings import readings
from dockpulse.sources.tables import read_snapshots

FEATURES = ["readings", "avg_pct", "min_pct", "last_pct", "alerts", "movement", "prev_alerts"]


def hourly_features(snap: DataFrame, threshold: float = 10.0) -> DataFrame:
    r = readings(snap, ["seq", "key", "event_time", "dock_bikes", "total_bases"], keyed=True)
    r = r.withColumn("pct", availability_pct()).withColumn("window_start", window_start())
    fin = F.when(is_finite("pct"), F.col("pct"))
    h = r.groupBy("key", "window_start").agg(
        F.count(F.lit(1)).cast("double").alias("readings"),
        F.coalesce(F.avg(fin), F.lit(0.0)).alias("avg_pct"),
        F.coalesce(F.min(fin), F.lit(0.0)).alias("min_pct"),
        F.coalesce(F.max_by(fin, "seq"), F.lit(0.0)).alias("last_pct"),
        F.count(F.when(F.col("pct") < F.lit(threshold), 1)).cast("double").alias("alerts"),
        (F.max("dock_bikes") - F.min("dock_bikes")).cast("double").alias("movement"),
    )
    us = F.unix_micros("window_start")
    h = h.withColumn("_h", (us / F.lit(HOUR_MICROS)).cast("bigint"))
    w = Window.partitionBy("key").orderBy("_h")
    nxt = F.lead(F.struct("_h", "alerts")).over(w)
    prv = F.lag(F.struct("_h", "alerts")).over(w)
    h = h.withColumn("label", F.when((nxt["_h"] == F.col("_h") + 1) & (nxt["alerts"] > 0), 1.0)
                     .otherwise(0.0))
    h = h.withColumn("prev_alerts", F.when(prv["_h"] == F.col("_h") - 1, prv["alerts"])
                     .otherwise(F.lit(0.0)))
    h = h.withColumn("hour", F.pmod(F.col("_h"), F.lit(24)).cast("double"))
    h = h.withColumn("dow", F.pmod(F.floor(F.col("_h") / 24) + 3, F.lit(7)).cast("double"))
    return h


def low_stock_forecast(spark: SparkSession, data_dir: str, train_share: float = 0.7) -> DataFrame:
    """Per key and hour: probability of an alert in the next hour, the
    prediction, the actual outcome (NULL in the newest hour, whose next hour is
    unknown) and whether the row was held out. Readings of less than two hours
    teach nothing: their rows have no probability."""
    h = hourly_features(read_snapshots(spark, data_dir)).checkpoint()
    bounds = h.agg(F.min("_h").alias("lo"), F.max("_h").alias("hi")).first()
    if bounds["lo"] == bounds["hi"]:
        unknown = [F.lit(None).cast(t).alias(n) for n, t in (("probability", "double"), ("predicted", "int"), ("actual", "int"))]
        return h.select("key", "window_start", *unknown, F.lit(False).alias("held_out"))
    cut = bounds["lo"] + int((bounds["hi"] - bounds["lo"]) * train_share)
    h = h.withColumn("held_out", F.col("_h") > F.lit(cut))
    # What follows the newest hour is not known yet.
    h = h.withColumn("label", F.when(F.col("_h") < F.lit(bounds["hi"]), F.col("label")))
    enc = OneHotEncoder(inputCols=["hour", "dow"], outputCols=["hour_vec", "dow_vec"],
                        handleInvalid="keep")
    assemble = VectorAssembler(inputCols=FEATURES + ["hour_vec", "dow_vec"], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[enc, assemble, scale, lr]).fit(h.where(~F.col("held_out") & F.col("label").isNotNull()))
    scored = model.transform(h)
    return scored.select(
        "key", "window_start",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted"),
        F.col("label").cast("int").alias("actual"), "held_out")
