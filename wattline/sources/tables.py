"""Readers for the input tables, each with an explicit schema.

Tables are Parquet datasets named ``<name>.parquet`` inside a data folder.
Explicit schemas keep house codes such as ``"00000"`` as strings and make
the column types independent of what a footer or inference would say.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

METER_READINGS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("active_power", T.DoubleType()),
    T.StructField("reactive_power", T.DoubleType()),
])

WEATHER_RAW = T.StructType(
    [T.StructField("station", T.StringType()), T.StructField("date", T.StringType()),
     T.StructField("row_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (
        "obs_time", "temperature", "dew_point", "humidity", "wind", "wind_speed",
        "wind_gust", "pressure", "precip", "sky_condition")]
)

WEATHER_PAGES = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

HOUSEHOLDS = T.StructType([
    T.StructField("house", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("building_type", T.StringType()),
    T.StructField("residents", T.IntegerType()),
    T.StructField("registered_on", T.DateType()),
])


def _feature_fields() -> list[T.StructField]:
    from wattline.catalogue import FLAGGED, flag, power_columns

    fields = [T.StructField("house", T.StringType()), T.StructField("datetime", T.TimestampNTZType())]
    fields += [T.StructField(c, T.DoubleType()) for c in power_columns()]
    fields += [
        T.StructField("hour", T.IntegerType()),
        T.StructField("temp_int", T.LongType()),
        T.StructField("dew_point_int", T.LongType()),
        T.StructField("humidity_int", T.LongType()),
        T.StructField("condition_cat", T.StringType()),
        T.StructField("wind_direction_cat", T.StringType()),
        T.StructField("wind_speed_int", T.LongType()),
        T.StructField("wind_gust_int", T.LongType()),
        T.StructField("pressure_float", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
    fields += [T.StructField(flag(s), T.IntegerType()) for s in FLAGGED]
    return fields


# The saved hourly feature table: one row per house and hour.
HOURLY_FEATURES = T.StructType(_feature_fields())

SCHEMAS = {
    "meter_readings": METER_READINGS,
    "weather_raw": WEATHER_RAW,
    "weather_pages": WEATHER_PAGES,
    "households": HOUSEHOLDS,
    "hourly_features": HOURLY_FEATURES,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than cores.

    A table stored as a few large files is read as a few tasks, leaving most
    cores idle during CPU-heavy per-row work. Large inputs already have many
    more splits than cores and pass through untouched (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
