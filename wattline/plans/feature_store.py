"""A stored feature table that follows its input run by run, redoing only the homes that new input affects.

The store keeps what it has received: names of meter files, hourly sums of their samples, exported station-days and
page fetches. A run adds its new input, rebuilds the homes that it concerns and makes both valid in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.catalogue import DEFAULT_TZ
from wattline.functions.timefn import local_micros
from wattline.operators.resample import hourly_sums, widen_sums
from wattline.operators.weather import clean_weather
from wattline.plans.common import merge_raw_weather
from wattline.plans.feature_jobs import features_of
from wattline.sources.meter import nan_to_null, new_files, valid_path, valid_path_labels
from wattline.sources.runs import RunStore
from wattline.sources.tables import HOURLY_FEATURES, WEATHER_PAGES, WEATHER_RAW

HOURS = T.StructType([
    T.StructField("house", T.StringType()), T.StructField("appliance", T.StringType()), T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("ap_sum", T.DoubleType()), T.StructField("ap_n", T.LongType()), T.StructField("rp_sum", T.DoubleType()), T.StructField("rp_n", T.LongType()),
])
HOMES = T.StructType([T.StructField("house", T.StringType())])


def file_hours(readings: DataFrame, files: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Hourly sums of the samples of ``files``, labelled with house and appliance; those of malformed paths have no house.

    Samples are added up for each file first. Files are then chosen and labelled by hour instead of by sample, and samples are never
    shuffled. Rows without a house are kept, since Spark would move a filter on paths back to the samples.
    """
    samples = readings.select("file_path", local_micros("timestamp", tz).alias("micros"),
                              *[nan_to_null(c).alias(c) for c in ("active_power", "reactive_power")])
    hours = hourly_sums(samples, ("file_path",)).join(files, "file_path", "left_semi")
    labelled = hours.select(*valid_path_labels("file_path"), *hours.columns)
    return labelled.withColumn("house", F.when(valid_path("file_path"), F.col("house"))).select(*HOURS.fieldNames())


def update_features(store: str, households: DataFrame, readings: DataFrame, weather_raw: DataFrame, weather_pages: DataFrame, tz: str = DEFAULT_TZ) -> None:
    """Add new input to the store and rebuild the homes that it concerns.

    ``readings`` brings whole meter files and ``weather_raw`` whole station-days; what the store has already received is
    skipped, whatever it holds. ``households`` is complete. A home is rebuilt when one of its files or weather of its station is new.
    A run that stops anywhere leaves the store as it was. Earlier versions of a home's rows stay on disk.
    """
    runs = RunStore(readings.sparkSession, store)
    files = new_files(readings, runs)
    added = runs.write("hours", file_hours(readings, files, tz)).where("house IS NOT NULL")
    days = runs.read("weather", WEATHER_RAW).select("station", "date").distinct()
    raw = runs.write("weather", weather_raw.join(days, ["station", "date"], "left_anti").select(*WEATHER_RAW.fieldNames()))
    fetch = ["station", "date", "fetched_at", F.md5("html").alias("digest")]
    fetches = runs.read("pages", WEATHER_PAGES).select(*fetch)
    pages = weather_pages.withColumn("digest", fetch[-1]).join(fetches, fetches.columns, "left_anti")
    pages = runs.write("pages", pages.select(*WEATHER_PAGES.fieldNames()))
    if files.isEmpty() and raw.isEmpty() and pages.isEmpty():
        return

    stations = raw.select("station").union(pages.select("station")).distinct()
    hours = runs.read("hours", HOURS, with_own=True)
    near = households.join(stations, "station", "left_semi").select("house").join(hours, "house", "left_semi")
    homes = runs.write("homes", added.select("house").union(near).distinct())
    theirs = households.join(homes, "house", "left_semi").select("station").distinct()
    weather = merge_raw_weather(*[runs.read(name, schema, with_own=True).drop("run").join(theirs, "station", "left_semi").select(*schema.fieldNames())
                                  for name, schema in (("weather", WEATHER_RAW), ("pages", WEATHER_PAGES))])
    wide = widen_sums(hours.join(homes, "house", "left_semi"))
    runs.write("features", features_of(wide, households, clean_weather(weather, keep_row_no=True)))
    runs.finish()


def read_features(spark: SparkSession, store: str) -> DataFrame:
    """The stored feature table: each home's rows from the last finished run that rebuilt it."""
    runs = RunStore(spark, store)
    current = runs.read("homes", HOMES).groupBy("house").agg(F.max("run").alias("run"))
    return runs.read("features", HOURLY_FEATURES).join(current, ["house", "run"], "left_semi").select(*HOURLY_FEATURES.fieldNames())
