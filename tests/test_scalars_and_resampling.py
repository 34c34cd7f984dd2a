"""Scalar parsers, labels, flags and resampling edges on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wattline.functions.timefn import epoch_ms_to_local, floor_hour, ntz_seconds, parse_clock
from wattline.functions.units import digits_to_int, first_unsigned_decimal, signed_decimal
from wattline.operators.resample import dense_hourly_grid, hourly_channel_mean, widen_channels
from wattline.sources.meter import label_samples, with_path_parts


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], f"x {schema}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_epoch_to_local_is_session_zone_independent(spark):
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = one(spark, epoch_ms_to_local, 1477958400123, "long")
        assert got == dt.datetime(2016, 11, 1, 9, 0, 0, 123000)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_wall_clock_arithmetic_in_a_dst_gap(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    df = spark.createDataFrame([("2021-03-14 02:30:00",), ("2021-03-14 03:10:00",)], "s string").select(
        F.col("s").cast("timestamp_ntz").alias("t"))
    rows = df.select(floor_hour("t").alias("f"), ntz_seconds("t").alias("s")).collect()
    assert [r["f"].hour for r in rows] == [2, 3]
    assert rows[1]["s"] - rows[0]["s"] == 40 * 60


def test_parse_clock(spark):
    df = spark.createDataFrame([("20211001", "12:00 AM"), ("20211001", "12:30 PM"), ("20211001", "05:00 PM"),
                                ("20211001", "5:07 PM")], "d string, t string")
    got = [r[0] for r in df.select(parse_clock("d", "t")).collect()]
    assert [(g.hour, g.minute) for g in got] == [(0, 0), (12, 30), (17, 0), (17, 7)]


def test_bad_clock_text_is_an_error(spark):
    df = spark.createDataFrame([("20211001", "25:00 XM")], "d string, t string")
    try:
        df.select(parse_clock("d", "t")).collect()
    except Exception as exc:
        assert "parse" in str(exc).lower()
    else:
        raise AssertionError("bad clock text must raise")


def test_unit_parsers(spark):
    assert one(spark, digits_to_int, "41 °F", "string") == 41
    assert one(spark, digits_to_int, "-4 °F", "string") == 4
    assert one(spark, digits_to_int, "29.92 in", "string") == 2992
    assert one(spark, digits_to_int, "calm", "string") is None
    assert one(spark, first_unsigned_decimal, "29.92 in", "string") == 29.92
    assert one(spark, first_unsigned_decimal, ".5", "string") == 0.5
    assert one(spark, first_unsigned_decimal, "-1.5e3", "string") == 1.5
    assert one(spark, first_unsigned_decimal, "1,013.2 hPa", "string") == 1.0
    assert one(spark, signed_decimal, "-4 °F", "string") == -4.0
    assert one(spark, signed_decimal, "3.5 mph", "string") == 3.5
    assert one(spark, signed_decimal, "N/A", "string") is None


def test_path_labels(spark):
    df = spark.createDataFrame([("00/20170113/00_total.parquet.gzip",), ("00/20170113/03_fridge.parquet.gzip",),
                                ("00/20170113/05_TV.parquet.gzip",), ("00/2017011/01_TV.parquet.gzip",),
                                ("00/20171313/01_TV.parquet.gzip",), ("00/20170113/1_TV.parquet.gzip",),
                                ("0020170113_TV.parquet",)], "file_path string")
    got = {r["file_path"]: (r["appliance"], r["valid"]) for r in with_path_parts(df).collect()}
    assert got["00/20170113/00_total.parquet.gzip"] == ("total", True)
    assert got["00/20170113/03_fridge.parquet.gzip"] == ("fridge_1", True)
    assert got["00/20170113/05_TV.parquet.gzip"] == ("fridge_2", True)
    assert not any(v for p, (_, v) in got.items() if "20170113/0" not in p)


def _samples(spark, rows):
    # made-up meter readings: (file name, local time, active power)
    base = dt.datetime(2021, 10, 1)
    data = []
    for name, offset, w in rows:
        ms = int(((base + offset) - dt.timedelta(hours=9) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        data.append((f"00001/20211001/{name}.parquet.gzip", ms, w, 1.0))
    raw = spark.createDataFrame(data, "file_path string, timestamp long, active_power double, reactive_power double")
    return label_samples(raw)


def test_hourly_bins_and_grid(spark):
    s = _samples(spark, [("00_total", dt.timedelta(0), 10.0),
                         ("00_total", dt.timedelta(minutes=59, seconds=59, milliseconds=999), 20.0),
                         ("00_total", dt.timedelta(hours=2), 40.0),
                         ("01_TV", dt.timedelta(hours=3, minutes=10), 30.0)])
    h = {r["hour_start"].hour: r["ap_mean"] for r in hourly_channel_mean(s).where("appliance = 'total'").collect()}
    assert h == {0: 15.0, 2: 40.0}
    grid = {r["hour_start"].hour: r["ap_mean"] for r in
            dense_hourly_grid(hourly_channel_mean(s)).where("appliance = 'total'").collect()}
    assert grid == {0: 15.0, 1: None, 2: 40.0}
    wide = widen_channels(s).collect()
    assert sorted(r["datetime"].hour for r in wide) == [0, 1, 2]


def test_filters_on_path_parts_stay_short(spark):
    path = F.concat(F.col("id").cast("string"), F.lit("/20211101/01_TV"))
    df = spark.range(1).select(path.alias("file_path"), F.lit(0).alias("timestamp"), F.lit(1.0).alias("active_power"), F.lit(0.0).alias("reactive_power"))
    late = label_samples(df).where(F.to_date("ts") != F.col("date"))
    assert len(late._jdf.queryExecution().optimizedPlan().toString()) < 4000
    assert late.count() == 1
