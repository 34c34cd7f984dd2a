"""Forecasts of household power and energy, and their rolling-origin backtest.

Models are pooled over all homes. A forecast uses only power measured before its
cutoff (the start of the forecast week, or the forecast day), by any home, plus the
calendar and weather of the forecast time. Gaps are not filled, since filling
could carry later power back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.functions.timefn import epoch_ntz, ntz_seconds
from wattline.operators import forecast as fc
from wattline.plans.common import widened, work_dir
from wattline.plans.feature_jobs import weather_join
from wattline.sources.tables import read_table

WEEK_HOURS = 168
HOUR_FEATURES = ["weekend", "warmth", "usual"]
DAY_FEATURES = ["weekend", "warmth"]
#: Where power (W) and daily energy (kWh) start to count by their logarithm.
WATTS, KWH = 100.0, 1.0
#: A missing temperature (in degrees Fahrenheit) and a home without power in earlier weeks count as these.
MILD, TYPICAL_W = 50.0, 400.0


def home_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total power and temperature of every home and hour, unfilled; stored, since forecasts read them more than once."""
    folder = work_dir(spark, "home-hours")
    hours = weather_join(spark, data_dir).select("house", "datetime", "ap_total", "temp_int")
    hours.write.parquet(folder)
    return spark.read.schema(hours.schema).parquet(folder)


def _weekend(day: str) -> Column:
    return (F.weekday(day) >= 5).cast("double")


def _warmth(temperature: str) -> Column:
    return F.coalesce((F.col(temperature) - MILD) / 20, F.lit(0.0))


def weekly_forecasts(hours: DataFrame) -> DataFrame:
    """Forecast every hour from the power before its week.

    ``hours`` has ``house``, ``datetime``, ``ap_total`` and ``temp_int``. A home's weeks are
    blocks of 168 hours counted back from its last hour. Adds ``predicted_w``, ``week`` (1 is the
    last), ``week_start``, ``first_hour`` of the home, and ``lag_w1``, the power one week earlier.
    """
    house = Window.partitionBy("house")
    at = ntz_seconds("datetime")
    rows = fc.weekly_lags(hours.select("house", "datetime", "ap_total", "temp_int"), "ap_total")
    rows = rows.withColumn("week", F.floor((F.max(at).over(house) - at) / fc.WEEK_SECONDS) + 1)
    start = F.max(at).over(house) - F.col("week") * fc.WEEK_SECONDS + 3600
    rows = rows.select(
        "*", F.timestamp_add("SECOND", start, epoch_ntz()).alias("week_start"), F.min("datetime").over(house).alias("first_hour"),
        F.to_date("datetime").alias("day"), F.hour("datetime").alias("hour"), fc.damped("ap_total", WATTS).alias("label"),
        _weekend("datetime").alias("weekend"), _warmth("temp_int").alias("warmth"),
        (fc.damped(F.coalesce("lag_median", F.lit(TYPICAL_W)), WATTS) - fc.damped(F.lit(TYPICAL_W), WATTS)).alias("usual"),
    ).withColumn("cutoff", F.to_date("week_start"))
    found = fc.forecast_from_earlier_days(rows, HOUR_FEATURES, "label", "day", "hour", "cutoff", "forecast")
    return found.select(*hours.columns, fc.undamped(F.col("forecast"), WATTS).alias("predicted_w"),
                        "week", "week_start", "first_hour", "lag_w1")


def forecast_hourly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly total power of each home's final week."""
    found = weekly_forecasts(home_hours(spark, data_dir)).where("week = 1 and ap_total is not null")
    return found.select("house", "datetime", F.col("ap_total").alias("actual_w"), "predicted_w")


def forecast_backtest(spark: SparkSession, data_dir: str, warmup_weeks: int = 4) -> DataFrame:
    """Mean absolute error of the hourly forecasts and of last week's values, per home and week.

    Weeks that start less than ``warmup_weeks`` after a home's first hour are left out.
    """
    warm = F.timestamp_add("HOUR", F.lit(warmup_weeks * WEEK_HOURS), F.col("first_hour"))
    found = weekly_forecasts(home_hours(spark, data_dir)).where((F.col("week_start") >= warm) & F.col("ap_total").isNotNull())
    return found.groupBy("house", F.col("week_start").alias("fold_start")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.avg(F.abs(F.col("predicted_w") - F.col("ap_total"))).alias("mae"),
        F.avg(F.abs(F.col("lag_w1") - F.col("ap_total"))).alias("naive_mae"))


def daily_forecasts(hours: DataFrame) -> DataFrame:
    """Forecast the energy of every full day (24 hours with power) from the days before it.

    The forecast is the median of the home's last seven full days, corrected for weekend and
    temperature as all homes' earlier days teach. A home's first full day takes the level of all homes.
    Returns ``house``, ``date``, ``energy_kwh``, ``predicted_kwh`` and ``days_left`` (1 is the home's last full day).
    """
    days = hours.groupBy("house", F.to_date("datetime").alias("date")).agg(
        F.count("ap_total").alias("n"), (F.sum("ap_total") / 1000).alias("energy_kwh"), F.avg("temp_int").alias("temp"))
    by_day = Window.partitionBy("house").orderBy("date")
    energy = fc.damped("energy_kwh", KWH)
    days = days.where("n = 24").select(
        "house", "date", "energy_kwh", energy.alias("level"), F.lit(0).alias("slot"),
        _weekend("date").alias("weekend"), _warmth("temp").alias("warmth"),
        fc.median_of(F.collect_list(energy).over(by_day.rowsBetween(-7, -1))).alias("usual"),
        F.row_number().over(Window.partitionBy("house").orderBy(F.desc("date"))).alias("days_left"))
    days = days.withColumn("change", F.col("level") - F.col("usual"))
    days = fc.forecast_from_earlier_days(days, [], "level", "date", "slot", "date", "common")
    days = fc.forecast_from_earlier_days(days, DAY_FEATURES, "change", "date", "slot", "date", "expected", ridge=10.0)
    forecast = fc.undamped(F.coalesce("usual", "common") + F.col("expected"), KWH)
    return days.select("house", "date", "energy_kwh", forecast.alias("predicted_kwh"), "days_left")


def forecast_next_day_energy(spark: SparkSession, data_dir: str, test_days: int = 14) -> DataFrame:
    """Next-day energy of each home's last ``test_days`` full days."""
    found = daily_forecasts(home_hours(spark, data_dir)).where(F.col("days_left") <= test_days)
    return found.select("house", "date", F.col("energy_kwh").alias("actual_kwh"), "predicted_kwh")


def week_after(hours: DataFrame, recent_days: int = 28) -> DataFrame:
    """Forecast the 168 hours after each home's last one from ``house``, ``datetime`` and ``ap_total``.

    Each hour takes the median of the same clock hour over the home's ``recent_days``; clock hours without power there take the median of the
    home's recent hours, and homes without any power the median of all homes (0 if no home has any).
    """
    house = Window.partitionBy("house")
    recent = hours.withColumn("last", F.max("datetime").over(house)).where(
        F.col("datetime") > F.timestamp_add("DAY", F.lit(-recent_days), F.col("last")))
    clock = recent.groupBy("house", "last", F.hour("datetime").alias("hour")).agg(F.median("ap_total").alias("usual"))
    homes = recent.groupBy("house", "last").agg(F.median("ap_total").alias("level"))
    common = homes.agg(F.coalesce(F.percentile_approx("level", 0.5), F.lit(0.0)).alias("common")).first()["common"]
    ahead = F.explode(F.sequence(F.lit(1), F.lit(WEEK_HOURS)))
    coming = homes.select("house", "last", "level", ahead.alias("ahead")).withColumn("datetime", F.timestamp_add("HOUR", F.col("ahead"), F.col("last")))
    found = coming.withColumn("hour", F.hour("datetime")).join(clock.select("house", "hour", "usual"), ["house", "hour"], "left")
    return found.select("house", "datetime", F.greatest(F.coalesce("usual", "level", F.lit(common)), F.lit(0.0)).alias("predicted_w"))


def forecast_coming_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly total power of the week after each home's last hour."""
    folder = work_dir(spark, "home-hours")
    hours = widened(spark, data_dir).select("house", "datetime", "ap_total")
    hours.write.parquet(folder)
    return week_after(spark.read.schema(hours.schema).parquet(folder))


#: Household facts of homes that do not say, and how finely power is rounded for exact sums.
RESIDENTS, STEPS = 2, 1000


def forecast_new_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly total power of each home as if it had no meter: from other homes, household facts, calendar and weather."""
    facts = read_table(spark, data_dir, "households").dropDuplicates(["house"]).select("house", "residents", (F.lower(F.trim("building_type")) == "apartment").cast("int").alias("flat"))
    rows = home_hours(spark, data_dir).where("ap_total is not null").join(facts, "house", "left").select(
        "house", "datetime", "ap_total", F.hour("datetime").alias("hour"), F.round(fc.damped("ap_total", WATTS) * STEPS).cast("long").alias("label"),
        _weekend("datetime").cast("int").alias("weekend"), F.coalesce(F.col("temp_int") - int(MILD), F.lit(0)).alias("warmth"),
        F.coalesce("residents", F.lit(RESIDENTS)).alias("residents"), F.coalesce("flat", F.lit(0)).alias("flat"))
    features = ["weekend", "warmth", "residents", "flat"]
    fits = fc.fit_without_each(rows, features, "label", "house", "hour")
    forecast = F.col("coef")[0]
    for i, f in enumerate(features, start=1):
        forecast = forecast + F.col("coef")[i] * F.col(f)
    found = rows.join(fits, (F.col("house") == F.col("fit_unit")) & (F.col("hour") == F.col("fit_slot")), "left")
    watts = F.when(F.col("coef").isNotNull(), fc.undamped(forecast / STEPS, WATTS))
    return found.select("house", "datetime", F.col("ap_total").alias("actual_w"), watts.alias("predicted_w"))
