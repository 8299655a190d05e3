"""The low-stock forecast beats the no-skill baseline on held-out hours."""

from pyspark.sql import functions as F

from dockpulse.plans.forecast import low_stock_forecast


def test_forecast_beats_baseline_on_held_out_hours(spark, data_root):
    df = low_stock_forecast(spark, f"{data_root}/sf0.01")
    held = df.where("held_out").agg(
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("acc"),
        F.avg("actual").alias("rate"),
        F.avg(-(F.col("actual") * F.log(F.col("probability"))
                + (1 - F.col("actual")) * F.log(1 - F.col("probability")))).alias("logloss"),
        F.count(F.lit(1)).alias("n")).first()
    assert held["n"] > 0
    base = max(held["rate"], 1 - held["rate"])
    assert held["acc"] >= base
    r = held["rate"]
    import math
    base_loss = -(r * math.log(r) + (1 - r) * math.log(1 - r))
    assert held["logloss"] < base_loss
