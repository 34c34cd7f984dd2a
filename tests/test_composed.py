"""Checks of jobs whose inputs include extracted pages or approximations.

Where a job builds on page extraction (checked against a real HTML parser in
``test_sources``), DuckDB restates the rest of the job over the Spark-built
clean weather; approximate jobs are checked against their rank guarantees;
forecasts against their quality bars.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import TABLES, assert_same, rows_of
from tests.conftest import data_root
from wattline.plans import energy_jobs as ej
from wattline.plans import feature_jobs as fj
from wattline.plans import forecast_jobs as fo
from wattline.plans import meter_jobs as mj
from wattline.plans import weather_jobs as wj
from wattline.plans.common import WIDE_CTE, merged_clean_weather
from wattline.plans.feature_jobs import IMPUTE_ADJACENT_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def _duck(spark, data_dir, extra: dict):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    for name, df in extra.items():
        con.register(name, df.toPandas())
    return con


def _compare(spark_df, con, sql):
    expected = con.execute(sql).df()
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    from tests.compare import _close, _key

    e = sorted(rows_of(expected, cols), key=_key)
    g = sorted(rows_of(got, cols), key=_key)
    assert len(e) == len(g)
    bad = [(a, b) for a, b in zip(g, e) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, bad[0]


WEATHER_COLS = ["hour", "temp_int", "dew_point_int", "humidity_int", "condition_cat", "wind_direction_cat",
                "wind_speed_int", "wind_gust_int", "pressure_float"]


def test_weather_join(spark, data_dir):
    wx = merged_clean_weather(spark, data_dir, keep_row_no=True)
    con = _duck(spark, data_dir, {"wx": wx})
    order = ", ".join(f"{c} ASC NULLS LAST" for c in WEATHER_COLS if c != "temp_int")
    sql = "WITH " + WIDE_CTE + f""",
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station, "Datetime"
          ORDER BY row_no, temp_int ASC NULLS LAST, {order}) AS rk FROM wx) WHERE rk = 1)
SELECT w.*, {", ".join("o." + c for c in WEATHER_COLS)}
FROM wide w LEFT JOIN households h ON h.house = w.house
LEFT JOIN one o ON o.station = h.station AND o."Datetime" = w.datetime"""
    _compare(fj.weather_join(spark, data_dir), con, sql)


def test_daily_weather_summary(spark, data_dir):
    con = _duck(spark, data_dir, {"wx": merged_clean_weather(spark, data_dir)})
    sql = """
WITH c AS (SELECT *, "Datetime"::DATE AS date FROM wx),
top AS (SELECT station, date, arg_min(condition_cat, (-n, condition_cat)) AS top_condition FROM
        (SELECT station, date, condition_cat, count(*) AS n FROM c WHERE condition_cat IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)
SELECT station, date, count(*) AS n_obs, min(temp_int) AS min_temp, max(temp_int) AS max_temp,
       avg(temp_int) AS mean_temp, max(wind_speed_int) AS max_wind, any_value(top_condition) AS top_condition
FROM c LEFT JOIN top USING (station, date) GROUP BY station, date"""
    _compare(wj.daily_weather_summary(spark, data_dir), con, sql)


@pytest.mark.parametrize("column", ["rp_tv", "temp_int", "pressure_float", "i_microwave"])
def test_impute_all_numeric_per_column(spark, data_dir, column):
    got = fj.impute_all_numeric(spark, data_dir).select("house", "datetime", F.col(column).alias("ap_total_filled"))
    sql = IMPUTE_ADJACENT_SQL.replace("ap_total_filled", "FILLED").replace("ap_total", column).replace(
        "FILLED", "ap_total_filled")
    sql = f"SELECT house, datetime, ap_total_filled FROM ({sql})"
    assert_same(got, sql, data_dir)


def test_one_hot_weather(spark, data_dir):
    rows = wj.one_hot_weather(spark, data_dir).collect()
    cats = sorted({r["condition_categories"] and tuple(r["condition_categories"]) for r in rows} - {None})
    assert len(cats) <= 1
    clean = wj.clean_weather(spark, data_dir).collect()
    expected = sorted({r["condition_cat"] for r in clean if r["condition_cat"] is not None})
    assert list(rows[0]["condition_categories"]) == expected
    assert len(rows) == len(clean)
    for r in rows:
        assert sum(r["condition_onehot"]) in (0, 1) and sum(r["wind_onehot"]) in (0, 1)


def _ranks_ok(values, reported, p, n):
    vs = sorted(values)
    assert reported in vs
    target = math.ceil(p * n)
    lo, hi = vs.index(reported) + 1, len(vs) - vs[::-1].index(reported)
    tol = max(1, 0.01 * n)
    assert lo - tol <= target <= hi + tol


def test_approx_power_quantiles(spark, data_dir):
    from wattline.plans.common import samples

    vals = {}
    for r in samples(spark, data_dir).where(F.col("active_power").isNotNull()).select("appliance", "active_power").collect():
        vals.setdefault(r[0], []).append(r[1])
    for r in mj.approx_power_quantiles(spark, data_dir).collect():
        v = vals[r["appliance"]]
        assert r["n"] == len(v)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            _ranks_ok(v, r[name], p, len(v))


def test_approx_hourly_median_and_active_houses(spark, data_dir):
    from wattline.plans.common import samples, widened

    vals = {}
    for r in widened(spark, data_dir).where(F.col("ap_total").isNotNull()).select("house", "ap_total").collect():
        vals.setdefault(r[0], []).append(r[1])
    for r in mj.approx_hourly_median_per_house(spark, data_dir).collect():
        assert r["n"] == len(vals[r["house"]])
        _ranks_ok(vals[r["house"]], r["median_w"], 0.5, r["n"])
    exact = {}
    for r in samples(spark, data_dir).where((F.col("appliance") == "total") & F.col("active_power").isNotNull()) \
            .select(F.to_date("ts").alias("d"), "house").distinct().collect():
        exact[r[0]] = exact.get(r[0], 0) + 1
    got = {r["date"]: r["n_houses"] for r in mj.approx_active_houses_per_day(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (1 if n < 20 else 0.05 * n)


def test_temperature_sensitivity_matches_numpy(spark, data_dir):
    days = ej.daily_energy(spark, data_dir).where(F.col("hours_with_data") == 24)
    temps = fj.weather_join(spark, data_dir).groupBy("house", F.to_date("datetime").alias("date")).agg(
        F.avg("temp_int").alias("t"))
    pts = {}
    for r in days.join(temps, ["house", "date"]).where(F.col("t").isNotNull()).collect():
        pts.setdefault(r["house"], []).append((r["t"], r["energy_kwh"]))
    got = {r["house"]: r for r in fj.temperature_sensitivity(spark, data_dir).collect()}
    assert set(got) == {h for h, p in pts.items() if len(p) >= 3}
    for h, r in got.items():
        x, y = np.array(pts[h]).T
        assert r["n_days"] == len(x)
        if np.ptp(x) == 0:
            assert r["slope"] is None
        else:
            slope, intercept = np.polyfit(x, y, 1)
            assert math.isclose(r["slope"], slope, rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(r["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-9)


@pytest.fixture(scope="module")
def made_up_hours():
    """Invented hours of three homes that end on different days; one has only two days."""
    rng = np.random.default_rng(1)
    rows = []
    for house, first, n in (("a", 0, 24 * 40), ("b", 24 * 9 + 5, 24 * 50), ("c", 24 * 20, 48)):
        for i in range(first, first + n):
            power = None if rng.random() < 0.05 else float(300 + 20 * (i % 24) + rng.normal(0, 20))
            rows.append((house, dt.datetime(2022, 3, 1) + dt.timedelta(hours=i), power, None if i % 7 == 0 else 40 + i % 24))
    return rows


HOURS = "house string, datetime timestamp_ntz, ap_total double, temp_int long"


def test_later_power_never_changes_a_forecast(spark, made_up_hours):
    def last_week(rows):
        found = fo.weekly_forecasts(spark.createDataFrame(rows, HOURS)).where("week = 1").collect()
        return {(r["house"], r["datetime"]): (r["week_start"], r["predicted_w"]) for r in found}

    before = last_week(made_up_hours)
    assert len(before) == 168 + 168 + 48 and all(p >= 0 for _, p in before.values())
    for house in "abc":
        start = next(s for (h, _), (s, _) in before.items() if h == house)
        changed = last_week([(h, t, None if t.hour == 3 else 9e4, w) if t >= start else (h, t, p, w) for h, t, p, w in made_up_hours])
        assert {k: v for k, v in changed.items() if k[0] == house} == {k: v for k, v in before.items() if k[0] == house}


def test_daily_forecasts_use_earlier_days_only(spark, made_up_hours):
    def of(rows):
        return {(r["house"], r["date"]): r["predicted_kwh"] for r in fo.daily_forecasts(spark.createDataFrame(rows, HOURS)).collect()}

    whole = [(h, t, p or 400.0, w) for h, t, p, w in made_up_hours]
    day = dt.date(2022, 3, 20)
    before, changed = of(whole), of([(h, t, 9e4 if t.date() >= day else p, w) for h, t, p, w in whole])
    assert {k: v for k, v in changed.items() if k[1] <= day} == {k: v for k, v in before.items() if k[1] <= day}
    assert before[("a", dt.date(2022, 3, 1))] == 0.0  # no energy is known before this day


def test_forecasts_without_any_power(spark):
    none = spark.createDataFrame([("a", dt.datetime(2022, 3, 1, h), None, None) for h in range(24)], HOURS)
    assert {r["predicted_w"] for r in fo.weekly_forecasts(none).collect()} == {0.0}
    assert fo.weekly_forecasts(none.limit(0)).count() == 0
    assert fo.daily_forecasts(none).count() == 0


def test_forecasts_beat_their_baselines(spark):
    d = os.path.join(data_root(), "sf0.01")
    f = fo.forecast_hourly_total(spark, d)
    filled = fj.fill_features(fj.hourly_power_with_weather_all_houses(spark, d))
    lags = filled.select("house", (F.col("datetime") + F.expr("interval 7 days")).alias("datetime"), F.col("ap_total").alias("lag_w1"))
    j = f.join(lags, ["house", "datetime"]).where(F.col("lag_w1").isNotNull())
    model, naive = j.agg(F.avg(F.abs(F.col("predicted_w") - F.col("actual_w"))),
                         F.avg(F.abs(F.col("lag_w1") - F.col("actual_w")))).first()
    assert f.where("predicted_w IS NULL OR predicted_w < 0").count() == 0
    assert model < naive
    b = fo.forecast_backtest(spark, d)
    m, n = b.agg(F.sum(F.col("mae") * F.col("n_hours")) / F.sum("n_hours"),
                 F.sum(F.col("naive_mae") * F.col("n_hours")) / F.sum(
                     F.when(F.col("naive_mae").isNotNull(), F.col("n_hours")))).first()
    assert m < n
    e = fo.forecast_next_day_energy(spark, d)
    days = ej.daily_energy(spark, d).where(F.col("hours_with_data") == 24)
    from pyspark.sql import Window

    prev = days.select("house", "date", F.lag("energy_kwh").over(Window.partitionBy("house").orderBy("date")).alias("p"))
    jj = e.join(prev, ["house", "date"]).where(F.col("p").isNotNull())
    m2, n2 = jj.agg(F.avg(F.abs(F.col("predicted_kwh") - F.col("actual_kwh"))),
                    F.avg(F.abs(F.col("p") - F.col("actual_kwh")))).first()
    assert e.where("predicted_kwh < 0").count() == 0
    assert m2 < n2
