"""Examples for the power forecaster, and appliance power learned from homes that meter it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.catalogue import CHANNELS, FLAGGED, ap
from wattline.operators import examples
from wattline.operators.forecast import damped, fit_without_each, undamped
from wattline.plans.common import widened, work_dir
from wattline.plans.feature_jobs import WEATHER_NUMERIC, hourly_power_with_weather_all_houses
from wattline.sources.tables import read_table

POWERS = [ap(suffix) for _, suffix in CHANNELS]
WEATHER_TEXTS = ["condition_cat", "wind_direction_cat"]


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def forecaster_training_set(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Examples with ``label`` (total power) and ``features`` from newly built and saved hours of all homes.

    Writes the encoding to ``<out>/encoding`` (a fresh folder of the checkpoint storage by default), from
    which :func:`wattline.operators.examples.encoded` encodes later hours alike.
    """
    out = out or work_dir(spark, "forecaster")
    columns = ["house", "datetime", *POWERS, *WEATHER_NUMERIC, *WEATHER_TEXTS]
    hours = examples.newest_of(hourly_power_with_weather_all_houses(spark, data_dir), read_table(spark, data_dir, "hourly_features"), columns)
    rows = _stored(examples.labelled_hours(hours, "ap_total", POWERS), f"{out}/hours")
    numbers = POWERS + WEATHER_NUMERIC
    encoding = _stored(examples.fit_encoding(rows, numbers, WEATHER_TEXTS), f"{out}/encoding").first()
    return rows.select("house", "datetime", "split", "label", examples.encoded(encoding, numbers, WEATHER_TEXTS).alias("features"))


#: Where an appliance's power and a home's total start to count by their logarithm (W), and how finely they are rounded for exact sums.
APPLIANCE_W, TOTAL_W, STEPS = 10.0, 100.0, 100


def appliance_estimates(hours: DataFrame) -> DataFrame:
    """Estimate each appliance's power from ``house``, ``datetime`` and the hourly means of ``hours``, which is a stored table.

    The models of a home come from all other homes: one per appliance and hour of day, over the home's total, how far
    that is above the home's average and above the hours beside it, and weekends. An estimate is never above the total.
    """
    level = F.round(damped("ap_total", TOTAL_W) * STEPS).cast("long")
    house = Window.partitionBy("house")
    beside = house.orderBy("datetime").rowsBetween(-1, 1)
    rows = hours.where("ap_total is not null").withColumn("level", level).select(
        "*", F.hour("datetime").alias("hour"), (F.weekday("datetime") >= 5).cast("long").alias("weekend"),
        (F.col("level") - F.round(F.avg("level").over(house)).cast("long")).alias("above"),
        (F.col("level") - F.round(F.avg("level").over(beside)).cast("long")).alias("jump"))
    rows = _stored(rows, work_dir(hours.sparkSession, "appliance-hours"))
    features = ["level", "above", "jump", "weekend"]
    fits = []
    for name in FLAGGED:
        label = F.round(damped(ap(name), APPLIANCE_W) * STEPS).cast("long")
        fits.append(fit_without_each(rows.withColumn("label", label), features, "label", "house", "hour").withColumn("appliance", F.lit(name)))
    fits = reduce(DataFrame.unionByName, fits)
    pairs = ", ".join(f"'{name}', {ap(name)}" for name in FLAGGED)
    long = rows.select("house", "datetime", "hour", "ap_total", *features, F.expr(f"stack({len(FLAGGED)}, {pairs}) as (appliance, actual_w)"))
    fits = fits.withColumnsRenamed({"fit_unit": "house", "fit_slot": "hour"})
    estimate = F.col("coef")[0]
    for i, f in enumerate(features, start=1):
        estimate = estimate + F.col("coef")[i] * F.col(f)
    watts = F.least(undamped(estimate / STEPS, APPLIANCE_W), F.greatest("ap_total", F.lit(0.0)))
    return long.join(fits, ["house", "hour", "appliance"], "left").select(
        "house", "datetime", "appliance", "actual_w", F.when(F.col("coef").isNotNull(), watts).alias("predicted_w"))


def appliance_power_from_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly power of each appliance, estimated for every home as if only its total were metered."""
    return appliance_estimates(widened(spark, data_dir).select("house", "datetime", *POWERS))
