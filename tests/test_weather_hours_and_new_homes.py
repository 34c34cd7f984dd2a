"""Complete weather hours against brute force, and forecasts of homes and weeks without readings."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wattline.operators import forecast as fc
from wattline.operators.weather import JOINED_COLUMNS
from wattline.plans import forecast_jobs, meter_jobs, weather_jobs
from wattline.plans.common import merged_clean_weather
from wattline.sources.tables import read_table

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def observed(spark, odd):
    return merged_clean_weather(spark, odd, keep_row_no=True).collect()


def test_each_gap_takes_the_nearest_observation(spark, odd, observed):
    home_hours = meter_jobs.widen_channels(spark, odd).join(read_table(spark, odd, "households"), "house").groupBy("station").agg(F.min("datetime").alias("a"), F.max("datetime").alias("b")).collect()
    by_station = collections.defaultdict(list)
    for r in observed:
        by_station[r["station"]].append(r)
    got = {(r["station"], r["Datetime"]): r for r in weather_jobs.weather_hour_fill(spark, odd).collect()}
    count = 0
    for station, rows in by_station.items():
        hours = [r["Datetime"].replace(minute=0) for r in rows] + [t for r in home_hours if r["station"] == station for t in (r["a"], r["b"])]
        known = {c: [(r["Datetime"], r["row_no"], r[c]) for r in rows if r[c] is not None and not (c.endswith("_cat") and r[c] == "N/A")] for c in JOINED_COLUMNS if c != "hour"}
        at = min(hours)
        while at <= max(hours):
            count += 1
            for c, values in known.items():
                near = min(((abs(v[0] - at), *v) for v in values), default=(None,))[-1]
                assert got[station, at][c] == near, (station, at, c)
            at += HOUR
    assert count == len(got)


def test_pages_to_fetch_again(spark, odd, observed):
    held = {(r["station"], f"{r['Datetime']:%Y%m%d}", r["Datetime"].hour) for r in observed}
    want = {(r["station"], r["date"], r["url"]): sum((r["station"], r["date"], h) not in held for h in range(24)) for r in weather_jobs.page_manifest(spark, odd).collect()}
    got = {(r["station"], r["date"], r["url"]): r["missing_hours"] for r in weather_jobs.weather_refetch_list(spark, odd).collect()}
    assert got == {k: n for k, n in want.items() if n}


def test_new_homes_are_forecast_better_than_flat(spark, odd):
    found = forecast_jobs.forecast_new_homes(spark, odd).toPandas()
    homes = found.groupby("house")["actual_w"].agg(["sum", "count"])
    flat = (homes["sum"].sum() - homes["sum"]) / (homes["count"].sum() - homes["count"])
    assert (found.predicted_w - found.actual_w).abs().mean() < (found.house.map(flat) - found.actual_w).abs().mean()
    assert (found.predicted_w >= 0).all()


def test_a_unit_leaves_no_trace_in_its_own_model(spark):
    rows = lambda factor: spark.createDataFrame([(u, i % 2, i, (i * 7 + 3) * (factor if u == "a" else 1)) for u in "abc" for i in range(40)], "unit string, slot int, x long, y long")
    fits = lambda df: {(r["fit_unit"], r["fit_slot"]): r["coef"] for r in fc.fit_without_each(df, ["x"], "y", "unit", "slot").collect()}
    before, after = fits(rows(1)), fits(rows(10**9))
    assert len(before) == 6 and all(before["a", s] == after["a", s] and before["b", s] != after["b", s] for s in (0, 1))
    alone = fits(rows(1).where("unit = 'a'"))
    assert alone == {("a", 0): None, ("a", 1): None}


def test_the_coming_week_beats_last_weeks_values(spark):
    """Forecast each home's last week from the hours before it."""
    data = os.path.join(data_root(), "sf0.01")
    hours = meter_jobs.widen_channels(spark, data).select("house", "datetime", "ap_total").toPandas()
    last = hours.groupby("house")["datetime"].transform("max")
    cut = hours[hours.datetime <= last - 168 * HOUR]
    cut = spark.createDataFrame(cut[["house", "datetime", "ap_total"]].astype({"datetime": str})).withColumns({"datetime": F.col("datetime").cast("timestamp_ntz"), "ap_total": F.nanvl("ap_total", F.lit(None).cast("double"))})
    trial = forecast_jobs.week_after(cut).toPandas()
    assert (trial.groupby("house").size() == 168).all() and (trial.predicted_w >= 0).all()
    earlier = hours.assign(datetime=hours.datetime + 168 * HOUR).rename(columns={"ap_total": "before"})
    both = trial.merge(hours, on=["house", "datetime"]).merge(earlier, on=["house", "datetime"]).dropna()
    assert len(both) and (both.predicted_w - both.ap_total).abs().mean() < (both.before - both.ap_total).abs().mean()
