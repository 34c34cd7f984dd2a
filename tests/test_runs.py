"""Stores that grow by runs: wherever a run stops, the next one ends with the same rows. All samples and weather are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_frames_equal
from wattline.operators.resample import widen_channels
from wattline.operators.weather import clean_weather
from wattline.plans.feature_store import file_hours
from wattline.sources import meter
from wattline.sources.tables import METER_READINGS

DAY = 1635692400000  # midnight of 2021-11-01 in Seoul
HOUR = 3_600_000


def file(house, day, name, watts=100.0):
    return [(f"{house}/2021110{day}/{name}.parquet.gzip", DAY + (day - 1) * 24 * HOUR + h * HOUR + 5, watts + h, None if h % 5 else 1.0) for h in range(0, 24, 1 + day)]


# Two files of one channel share a label, and one path is malformed.
FILES = [file("1", 1, "00_total"), file("1", 1, "03_fridge"), file("1", 1, "03_freezer"), file("2", 1, "00_total"), file("1", 2, "00_total", 7.0), file("1", 1, "01_TV") * 2, [("bad", DAY, 1.0, 1.0)]]


def weather(station, date, temperature):
    return [(station, date, h, f"{h or 12}:00 AM", f"{temperature + h} °F", None, "50 %", "N", "3 mph", "0 mph", "29.5 in", "0.0 in", "Fair ") for h in range(12)]


def test_samples_are_added_up_before_they_are_labelled(spark):
    before_1970 = [("1/19691231/00_total.parquet", -HOUR - 1, 5.0, float("nan")), ("1/19691231/00_total.parquet", -HOUR, 7.0, 1.0)]
    readings = spark.createDataFrame(sum(FILES, before_1970), METER_READINGS)
    files = readings.select("file_path").distinct().localCheckpoint()
    got = file_hours(readings, files, "America/New_York")
    samples = meter.label_samples(readings, "America/New_York").groupBy("house", "appliance", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"))
    want = samples.agg(*[f(c).alias(f"{c[0]}p_{n}") for c in ("active_power", "reactive_power") for n, f in (("sum", F.sum), ("n", F.count))])
    series = ["house", "appliance", "hour_start"]  # two files share a label
    assert_frames_equal(got.where("house IS NOT NULL").groupBy(*series).agg(*[F.sum(c).alias(c) for c in want.columns if c not in series]), want)
    labels, sums = got._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 1)
    assert "RLIKE" in labels and "RLIKE" not in sums


def test_a_file_name_needs_no_suffix(spark):
    row = meter.with_path_parts(spark.createDataFrame([("1/20211101/01_TV",)], "file_path string")).first()
    assert row["valid"] and row["appliance"] == "TV"
