"""Energy and load-shape analytics over the hourly power tables.

Energy in kWh comes from hourly mean power: each hour with a mean counts as
one hour at that power, and hours without data add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.catalogue import FLAGGED, ap, flag
from wattline.functions.timefn import ntz_seconds
from wattline.operators.features import add_on_off
from wattline.operators.periods import steady_periods
from wattline.plans.common import HOURLY_CTE, WIDE_CTE, hourly, widened
from wattline.sources.tables import read_table


def _daily_energy(h: DataFrame, keys: list[str]) -> DataFrame:
    h = h.where(F.col("ap_mean").isNotNull())
    return h.groupBy(*keys, F.to_date("hour_start").alias("date")).agg(
        (F.sum("ap_mean") / 1000.0).alias("energy_kwh"), F.count(F.lit(1)).alias("hours_with_data"))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per house and local date from hourly mean total power."""
    return _daily_energy(hourly(spark, data_dir).where(F.col("appliance") == "total"), ["house"])


def appliance_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per house, appliance (any label) and local date."""
    return _daily_energy(hourly(spark, data_dir), ["house", "appliance"]).select(
        "house", "appliance", "date", "energy_kwh", "hours_with_data")


def _long_appliances(w: DataFrame, value_fmt=ap) -> DataFrame:
    pairs = ", ".join(f"'{s}', {value_fmt(s)}" for s in FLAGGED)
    return w.select("*", F.expr(f"stack({len(FLAGGED)}, {pairs}) as (appliance, _v)"))


def appliance_energy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue appliance's share of its home's monthly energy, over hours where both are known."""
    w = _long_appliances(widened(spark, data_dir).select("house", "datetime", "ap_total", *[ap(s) for s in FLAGGED]))
    both = w.where(F.col("ap_total").isNotNull() & F.col("_v").isNotNull())
    agg = both.groupBy("house", F.trunc(F.to_date("datetime"), "month").alias("month"), "appliance").agg(
        F.sum("_v").alias("appliance_wh"), F.sum("ap_total").alias("total_wh"))
    share = F.when(F.col("total_wh") != 0, F.col("appliance_wh") / F.col("total_wh"))
    return agg.select("house", "month", "appliance", "appliance_wh", "total_wh", share.alias("share"))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of hourly means per house, appliance and hour of day (each hour weighted equally)."""
    h = hourly(spark, data_dir).where(F.col("ap_mean").isNotNull())
    return h.groupBy("house", "appliance", F.hour("hour_start").alias("hour_of_day")).agg(
        F.avg("ap_mean").alias("mean_w"), F.count(F.lit(1)).alias("n_hours"))


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total power per house, weekday/weekend and hour of day."""
    w = widened(spark, data_dir).where(F.col("ap_total").isNotNull())
    dow = F.dayofweek("datetime")  # 1 = Sunday, 7 = Saturday
    day_type = F.when(dow.isin(1, 7), "weekend").otherwise("weekday")
    return w.groupBy("house", day_type.alias("day_type"), F.hour("datetime").alias("hour_of_day")).agg(
        F.avg("ap_total").alias("mean_w"), F.count(F.lit(1)).alias("n_hours"))


def peak_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of highest mean total power per house and day; the earliest wins a tie."""
    w = widened(spark, data_dir).where(F.col("ap_total").isNotNull())
    neg_time = -ntz_seconds("datetime")
    best = F.max_by(F.struct("datetime", "ap_total"), F.struct(F.col("ap_total"), neg_time))
    return w.groupBy("house", F.to_date("datetime").alias("date")).agg(best.alias("_b")).select(
        "house", "date", F.col("_b.datetime").alias("peak_hour"), F.col("_b.ap_total").alias("peak_w"))


def appliance_daily_on_hours(spark: SparkSession, data_dir: str, threshold: float = 15.0) -> DataFrame:
    """Hours per day each appliance was on (unfilled flags), with the day's grid hours."""
    f = add_on_off(widened(spark, data_dir), threshold)
    pairs = ", ".join(f"'{s}', {flag(s)}" for s in FLAGGED)
    long = f.select("house", F.to_date("datetime").alias("date"),
                    F.expr(f"stack({len(FLAGGED)}, {pairs}) as (appliance, _on)"))
    return long.groupBy("house", "date", "appliance").agg(
        F.sum("_on").cast("bigint").alias("on_hours"), F.count(F.lit(1)).alias("grid_hours"))


def hourly_anomalies(spark: SparkSession, data_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Hours whose total power is over ``z_limit`` population deviations from the home's mean for that hour."""
    w = widened(spark, data_dir).where(F.col("ap_total").isNotNull())
    grp = Window.partitionBy("house", F.hour("datetime"))
    stats = w.select("house", "datetime", "ap_total",
                     F.avg("ap_total").over(grp).alias("mu"), F.stddev_pop("ap_total").over(grp).alias("sigma"))
    far = (F.col("sigma") > 0) & (F.abs(F.col("ap_total") - F.col("mu")) > z_limit * F.col("sigma"))
    return stats.where(far).select("house", "datetime", "ap_total", "mu", "sigma",
                                   ((F.col("ap_total") - F.col("mu")) / F.col("sigma")).alias("z"))


def monthly_energy_by_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily energy per building type and month over home-days with all 24 hours."""
    days = daily_energy(spark, data_dir).where(F.col("hours_with_data") == 24)
    homes = read_table(spark, data_dir, "households").select(
        "house", F.lower(F.regexp_replace("building_type", r"^\s+|\s+$", "")).alias("building_type"))
    joined = days.join(homes, "house")
    return joined.groupBy("building_type", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_house_days"), F.count_distinct("house").alias("n_houses"),
        F.avg("energy_kwh").alias("mean_daily_kwh"))


def area_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the homes around each weather station together draw most power each day, and how far their own peaks coincide.

    Only home-days with all 24 hours count, so that every hour of a day sums the same homes.
    """
    hours = widened(spark, data_dir).where(F.col("ap_total").isNotNull()).groupBy("house", F.to_date("datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.max("ap_total").alias("own"), F.collect_list(F.struct("datetime", "ap_total")).alias("hours"))
    homes = read_table(spark, data_dir, "households").where(F.col("station").isNotNull()).select("house", "station")
    demand = hours.where("n = 24").join(homes, "house").select("station", "date", "own", F.inline("hours")).groupBy("station", "date", "datetime").agg(
        F.count(F.lit(1)).alias("n_houses"), F.sum("ap_total").alias("peak_w"), F.sum("own").alias("own_peaks_w"))
    top = F.max_by(F.struct("n_houses", F.col("datetime").alias("peak_hour"), "peak_w", "own_peaks_w"), F.struct(F.col("peak_w"), -ntz_seconds("datetime")))
    coincidence = F.when(F.col("own_peaks_w") > 0, F.col("peak_w") / F.col("own_peaks_w"))
    return demand.groupBy("station", "date").agg(top.alias("top")).select("station", "date", "top.*").withColumn("coincidence", coincidence)


def consumption_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady daily energy per home, from its days with all 24 hours."""
    return steady_periods(daily_energy(spark, data_dir).where(F.col("hours_with_data") == 24))


DAILY_ENERGY_SQL = "WITH " + HOURLY_CTE + """
SELECT house, hour_start::DATE AS date, sum(ap_mean) / 1000.0 AS energy_kwh, count(*) AS hours_with_data
FROM hourly WHERE appliance = 'total' AND ap_mean IS NOT NULL GROUP BY ALL"""

APPLIANCE_DAILY_ENERGY_SQL = "WITH " + HOURLY_CTE + """
SELECT house, appliance, hour_start::DATE AS date, sum(ap_mean) / 1000.0 AS energy_kwh, count(*) AS hours_with_data
FROM hourly WHERE ap_mean IS NOT NULL GROUP BY ALL"""

HOURLY_LOAD_PROFILE_SQL = "WITH " + HOURLY_CTE + """
SELECT house, appliance, hour(hour_start)::INT AS hour_of_day, avg(ap_mean) AS mean_w, count(*) AS n_hours
FROM hourly WHERE ap_mean IS NOT NULL GROUP BY ALL"""

WEEKDAY_WEEKEND_PROFILE_SQL = "WITH " + WIDE_CTE + """
SELECT house, CASE WHEN dayofweek(datetime) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       hour(datetime)::INT AS hour_of_day, avg(ap_total) AS mean_w, count(*) AS n_hours
FROM wide WHERE ap_total IS NOT NULL GROUP BY ALL"""

PEAK_HOUR_PER_DAY_SQL = "WITH " + WIDE_CTE + """
SELECT house, datetime::DATE AS date, arg_max(datetime, (ap_total, -epoch(datetime))) AS peak_hour,
       max(ap_total) AS peak_w
FROM wide WHERE ap_total IS NOT NULL GROUP BY ALL"""

APPLIANCE_ENERGY_SHARE_SQL = "WITH " + WIDE_CTE + """,
long AS (
  SELECT house, datetime, ap_total, unnest(['tv', 'washing_machine', 'rice_cooker', 'water_purifier',
         'microwave', 'kimchi_fridge']) AS appliance,
         unnest([ap_tv, ap_washing_machine, ap_rice_cooker, ap_water_purifier, ap_microwave,
         ap_kimchi_fridge]) AS v
  FROM wide)
SELECT house, date_trunc('month', datetime)::DATE AS month, appliance, sum(v) AS appliance_wh,
       sum(ap_total) AS total_wh, CASE WHEN sum(ap_total) <> 0 THEN sum(v) / sum(ap_total) END AS share
FROM long WHERE ap_total IS NOT NULL AND v IS NOT NULL GROUP BY ALL"""

APPLIANCE_DAILY_ON_HOURS_SQL = "WITH " + WIDE_CTE + """,
long AS (
  SELECT house, datetime, unnest(['tv', 'washing_machine', 'rice_cooker', 'water_purifier',
         'microwave', 'kimchi_fridge']) AS appliance,
         unnest([ap_tv, ap_washing_machine, ap_rice_cooker, ap_water_purifier, ap_microwave,
         ap_kimchi_fridge]) AS v
  FROM wide)
SELECT house, datetime::DATE AS date, appliance, sum(CASE WHEN v > 15 THEN 1 ELSE 0 END)::BIGINT AS on_hours,
       count(*) AS grid_hours
FROM long GROUP BY ALL"""

HOURLY_ANOMALIES_SQL = "WITH " + WIDE_CTE + """,
s AS (
  SELECT house, datetime, ap_total,
         avg(ap_total) OVER (PARTITION BY house, hour(datetime)) AS mu,
         stddev_pop(ap_total) OVER (PARTITION BY house, hour(datetime)) AS sigma
  FROM wide WHERE ap_total IS NOT NULL)
SELECT house, datetime, ap_total, mu, sigma, (ap_total - mu) / sigma AS z
FROM s WHERE sigma > 0 AND abs(ap_total - mu) > 3 * sigma"""

MONTHLY_ENERGY_BY_BUILDING_TYPE_SQL = "WITH " + HOURLY_CTE + """,
days AS (
  SELECT house, hour_start::DATE AS date, sum(ap_mean) / 1000.0 AS energy_kwh, count(*) AS n
  FROM hourly WHERE appliance = 'total' AND ap_mean IS NOT NULL GROUP BY ALL)
SELECT lower(trim(h.building_type)) AS building_type, date_trunc('month', d.date)::DATE AS month,
       count(*) AS n_house_days, count(DISTINCT d.house) AS n_houses, avg(d.energy_kwh) AS mean_daily_kwh
FROM days d JOIN households h ON h.house = d.house WHERE d.n = 24 GROUP BY ALL"""

AREA_PEAK_DEMAND_SQL = "WITH " + WIDE_CTE + """,
days AS (
  SELECT house, datetime::DATE AS date, max(ap_total) AS own FROM wide GROUP BY ALL HAVING count(ap_total) = 24),
demand AS (
  SELECT h.station, d.date, w.datetime, count(*) AS n_houses, sum(w.ap_total) AS peak_w, sum(d.own) AS own_peaks_w
  FROM days d JOIN households h ON h.house = d.house JOIN wide w ON w.house = d.house AND w.datetime::DATE = d.date
  WHERE h.station IS NOT NULL GROUP BY ALL)
SELECT station, date, n_houses, datetime AS peak_hour, peak_w, own_peaks_w,
       CASE WHEN own_peaks_w > 0 THEN peak_w / own_peaks_w END AS coincidence
FROM demand QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY peak_w DESC, datetime) = 1"""
