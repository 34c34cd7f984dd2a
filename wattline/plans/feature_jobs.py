"""The hourly feature table: weather join, gap filling, flags, and its checks.

``build_feature_table`` is the end-to-end job: meter tree -> staged store ->
hourly wide table -> weather join -> calendar -> day-aware filling -> on/off
flags -> CSV. The other jobs expose its stages and the analyses built on
the saved feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.catalogue import FLAGGED, ON_THRESHOLD_W, ap, flag, power_columns
from wattline.functions.timefn import ntz_seconds
from wattline.operators import impute as imp
from wattline.operators.drift import distribution_distances
from wattline.operators.features import add_calendar, add_on_off, on_flag
from wattline.operators.resample import widen_channels
from wattline.operators.weather import clean_weather
from wattline.operators.weather import weather_join as _weather_join
from wattline.plans.common import merged_clean_weather, widened, work_dir
from wattline.sources import meter
from wattline.sources.storage import read_csv, write_csv
from wattline.sources.weather_export import read_weather_export
from wattline.sources.tables import HOURLY_FEATURES, read_table

WEATHER_NUMERIC = ["temp_int", "dew_point_int", "humidity_int", "wind_speed_int", "wind_gust_int", "pressure_float"]


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_features")


def joined_hours(hours: DataFrame, households: DataFrame, clean_weather_with_row_no: DataFrame) -> DataFrame:
    return _weather_join(hours, households, clean_weather_with_row_no)


def weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each house-hour of the wide power table with its station's weather on the exact hour."""
    return joined_hours(widened(spark, data_dir), read_table(spark, data_dir, "households"),
                        merged_clean_weather(spark, data_dir, keep_row_no=True))


def hourly_power_with_weather_all_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every home's hourly power, weather and calendar fields in one table, unfilled."""
    j = add_calendar(weather_join(spark, data_dir))
    return j.select(*[c for c in HOURLY_FEATURES.fieldNames() if not c.startswith("i_")])


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where newly built features are distributed unlike the saved ones, column by column."""
    return distribution_distances(
        _features(spark, data_dir), hourly_power_with_weather_all_houses(spark, data_dir),
        power_columns() + WEATHER_NUMERIC, ["condition_cat", "wind_direction_cat"], work_dir(spark, "feature-drift"))


def fill_features(df: DataFrame, strategy: str = "adjacent") -> DataFrame:
    """Fill every numeric non-key column of a feature table, each on its own, per house."""
    return imp.impute(df, imp.numeric_columns(df), keys=["house"], strategy=strategy)


def features_of(hours: DataFrame, households: DataFrame, weather: DataFrame) -> DataFrame:
    """Weather join, calendar, gap filling and flags for wide house-hours; ``weather`` is clean weather with ``row_no``."""
    table = add_calendar(joined_hours(hours, households, weather))
    filled = fill_features(table.select(*[c for c in HOURLY_FEATURES.fieldNames() if not c.startswith("i_")]))
    return add_on_off(filled, ON_THRESHOLD_W).select(*HOURLY_FEATURES.fieldNames())


def build_feature_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """End to end: stage meters, clean weather, join, fill gaps, flag appliances, write CSV.

    Writes the staged meter store, the clean weather table and the feature
    CSV under ``out`` (a fresh folder of the checkpoint storage by default)
    and returns the feature table read back from the CSV.
    """
    weather = merged_clean_weather(spark, data_dir, keep_row_no=True)
    return _build(read_table(spark, data_dir, "meter_readings"), read_table(spark, data_dir, "households"), weather, out or work_dir(spark, "features"))


def build_features_from_files(meter_root: str, weather_csv: str, households: DataFrame, out: str | None = None) -> DataFrame:
    """The feature table straight from a meter file tree and a raw weather CSV export, written as in :func:`build_feature_table`."""
    spark = households.sparkSession
    weather = clean_weather(read_weather_export(spark, weather_csv), keep_row_no=True)
    return _build(meter.read_meter_tree(spark, meter_root), households, weather, out or work_dir(spark, "features"))


def _build(readings: DataFrame, households: DataFrame, weather: DataFrame, out: str) -> DataFrame:
    spark = readings.sparkSession
    meter.ingest(readings, f"{out}/staged", f"{out}/malformed", partition_cols=("house",))
    staged = meter.read_staged(spark, f"{out}/staged")
    weather.write.mode("overwrite").parquet(f"{out}/weather")
    weather = spark.read.schema(weather.schema).parquet(f"{out}/weather")
    # rows are already partitioned by house for filling, so ordering each file by
    # (house, datetime) is a local sort, not a global one
    ordered = features_of(widen_channels(staged), households, weather).sortWithinPartitions("house", "datetime")
    write_csv(ordered, f"{out}/features_csv")
    return read_csv(spark, f"{out}/features_csv", HOURLY_FEATURES)


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refill the saved feature table's numeric gaps and recompute its on/off flags."""
    df = _features(spark, data_dir)
    filled = add_on_off(fill_features(df), ON_THRESHOLD_W)
    return filled.select(*df.columns)


def impute_all_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill every numeric column of the saved feature table independently (adjacent rules)."""
    df = _features(spark, data_dir)
    return fill_features(df).select(*df.columns)


def impute_adjacent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly total power filled by the coded day-aware rules."""
    df = _features(spark, data_dir).select("house", "datetime", "ap_total")
    return imp.impute(df, ["ap_total"], strategy="adjacent", suffix="_filled")


def impute_nearest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly total power with empty days filled from the same hour of the nearest observed day."""
    df = _features(spark, data_dir).select("house", "datetime", "ap_total")
    return imp.impute(df, ["ap_total"], strategy="nearest_day", suffix="_filled")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per house, date and profiled column, with the day's class."""
    df = _features(spark, data_dir)
    cols = [c for c in df.columns if c.startswith(("ap_", "rp_"))] + WEATHER_NUMERIC
    return imp.missing_profile(df, cols)


def forward_fill_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total power filled from the latest earlier value of the same house and day."""
    df = _features(spark, data_dir).select("house", "datetime", "ap_total")
    return imp.forward_fill_day(df, "ap_total")


def backward_fill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total power filled from the next later value of the same house, across days."""
    df = _features(spark, data_dir).select("house", "datetime", "ap_total")
    return imp.backward_fill_series(df, "ap_total")


def day_offset_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total power of the same house exactly one day earlier and later."""
    df = _features(spark, data_dir).select("house", "datetime", "ap_total")
    return imp.value_at_offset(df, "ap_total", {"prev_day": -86_400, "next_day": 86_400})


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-hour total power one day and one week earlier."""
    df = _features(spark, data_dir).select("house", "datetime", "ap_total")
    return imp.value_at_offset(df, "ap_total", {"lag_24h": -86_400, "lag_168h": -604_800})


def rolling_24h_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour mean of total power by time (absent hours simply add nothing)."""
    df = _features(spark, data_dir).select("house", "datetime", "ap_total")
    w = Window.partitionBy("house").orderBy(ntz_seconds("datetime")).rangeBetween(-23 * 3600, 0)
    return df.select("house", "datetime", F.avg("ap_total").over(w).alias("mean_24h"),
                     F.count("ap_total").over(w).alias("n_24h"))


def saved_flag_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per house and appliance whose saved on/off flag contradicts the saved power."""
    df = _features(spark, data_dir)
    pairs = ", ".join(f"'{s}', {flag(s)}, {ap(s)}" for s in FLAGGED)
    long = df.select("house", F.expr(f"stack({len(FLAGGED)}, {pairs}) as (appliance, saved, power)"))
    differs = F.col("saved") != on_flag("power", ON_THRESHOLD_W)
    return long.groupBy("house", "appliance").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.coalesce(differs, F.lit(True))).alias("n_disagree"))


def feature_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved feature table as CSV with a header and read it back unchanged."""
    df = _features(spark, data_dir)
    path = f"{work_dir(spark, 'features-csv')}/csv"
    write_csv(df, path)
    return read_csv(spark, path, HOURLY_FEATURES)


def power_by_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total power per house under each exactly-compared weather condition."""
    j = weather_join(spark, data_dir).where(F.col("ap_total").isNotNull() & F.col("condition_cat").isNotNull())
    return j.groupBy("house", "condition_cat").agg(F.avg("ap_total").alias("mean_w"),
                                                   F.count(F.lit(1)).alias("n_hours"))


def temperature_sensitivity(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Least-squares line of daily energy on daily mean temperature, per house."""
    from wattline.plans.energy_jobs import daily_energy

    days = daily_energy(spark, data_dir).where(F.col("hours_with_data") == 24)
    temps = weather_join(spark, data_dir).groupBy("house", F.to_date("datetime").alias("date")).agg(
        F.avg("temp_int").alias("mean_temp"))
    d = days.join(temps, ["house", "date"]).where(F.col("mean_temp").isNotNull())
    agg = d.groupBy("house").agg(
        F.count(F.lit(1)).alias("n_days"), F.var_pop("mean_temp").alias("_vx"),
        F.covar_pop("mean_temp", "energy_kwh").alias("_cxy"), F.var_pop("energy_kwh").alias("_vy"),
        F.avg("mean_temp").alias("_mx"), F.avg("energy_kwh").alias("_my"))
    ok = F.col("_vx") > 0
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(ok & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return agg.where(F.col("n_days") >= min_days).select(
        "house", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"), r2.alias("r2"),
        "n_days")


MISSING_PROFILE_SQL = """
WITH long AS (
  SELECT house, datetime::DATE AS date,
         unnest(['ap_total', 'rp_total', 'ap_tv', 'rp_tv', 'ap_washing_machine', 'rp_washing_machine',
                 'ap_rice_cooker', 'rp_rice_cooker', 'ap_water_purifier', 'rp_water_purifier', 'ap_microwave',
                 'rp_microwave', 'ap_kimchi_fridge', 'rp_kimchi_fridge', 'temp_int', 'dew_point_int',
                 'humidity_int', 'wind_speed_int', 'wind_gust_int', 'pressure_float']) AS column_name,
         unnest([ap_total IS NULL, rp_total IS NULL, ap_tv IS NULL, rp_tv IS NULL, ap_washing_machine IS NULL,
                 rp_washing_machine IS NULL, ap_rice_cooker IS NULL, rp_rice_cooker IS NULL,
                 ap_water_purifier IS NULL, rp_water_purifier IS NULL, ap_microwave IS NULL, rp_microwave IS NULL,
                 ap_kimchi_fridge IS NULL, rp_kimchi_fridge IS NULL, temp_int IS NULL, dew_point_int IS NULL,
                 humidity_int IS NULL, wind_speed_int IS NULL, wind_gust_int IS NULL,
                 pressure_float IS NULL]) AS is_null
  FROM hourly_features)
SELECT house, date, column_name, count(*) AS n_rows, count(*) FILTER (WHERE is_null) AS n_null,
       CASE WHEN count(*) FILTER (WHERE is_null) = 0 THEN 'complete'
            WHEN count(*) FILTER (WHERE is_null) = 24 THEN 'empty' ELSE 'partial' END AS day_class
FROM long GROUP BY ALL"""

FORWARD_FILL_DAY_SQL = """
SELECT house, datetime, ap_total,
       last_value(ap_total IGNORE NULLS) OVER (PARTITION BY house, datetime::DATE ORDER BY datetime
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ap_total_ffill
FROM hourly_features"""

BACKWARD_FILL_SERIES_SQL = """
SELECT house, datetime, ap_total,
       first_value(ap_total IGNORE NULLS) OVER (PARTITION BY house ORDER BY datetime
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ap_total_bfill
FROM hourly_features"""

DAY_OFFSET_VALUES_SQL = """
SELECT f.house, f.datetime, f.ap_total, p.ap_total AS prev_day, n.ap_total AS next_day
FROM hourly_features f
LEFT JOIN hourly_features p ON p.house = f.house AND p.datetime = f.datetime - INTERVAL 1 DAY
LEFT JOIN hourly_features n ON n.house = f.house AND n.datetime = f.datetime + INTERVAL 1 DAY"""

LAG_FEATURES_SQL = """
SELECT f.house, f.datetime, f.ap_total, d.ap_total AS lag_24h, w.ap_total AS lag_168h
FROM hourly_features f
LEFT JOIN hourly_features d ON d.house = f.house AND d.datetime = f.datetime - INTERVAL 24 HOUR
LEFT JOIN hourly_features w ON w.house = f.house AND w.datetime = f.datetime - INTERVAL 168 HOUR"""

ROLLING_24H_MEAN_SQL = """
SELECT f.house, f.datetime, avg(g.ap_total) AS mean_24h, count(g.ap_total) AS n_24h
FROM hourly_features f
LEFT JOIN hourly_features g ON g.house = f.house AND g.datetime BETWEEN f.datetime - INTERVAL 23 HOUR AND f.datetime
GROUP BY f.house, f.datetime"""

SAVED_FLAG_DISAGREEMENT_SQL = """
WITH long AS (
  SELECT house, unnest(['tv', 'washing_machine', 'rice_cooker', 'water_purifier', 'microwave',
                        'kimchi_fridge']) AS appliance,
         unnest([i_tv, i_washing_machine, i_rice_cooker, i_water_purifier, i_microwave, i_kimchi_fridge]) AS saved,
         unnest([ap_tv, ap_washing_machine, ap_rice_cooker, ap_water_purifier, ap_microwave,
                 ap_kimchi_fridge]) AS power
  FROM hourly_features)
SELECT house, appliance, count(*) AS n_rows,
       count(*) FILTER (WHERE saved IS DISTINCT FROM (coalesce(power > 15, false))::INT) AS n_disagree
FROM long GROUP BY ALL"""

FEATURE_CSV_ROUND_TRIP_SQL = "SELECT * FROM hourly_features"

IMPUTE_ADJACENT_SQL = """
WITH base AS (
  SELECT f.house, f.datetime, f.datetime::DATE AS day, f.ap_total AS v, p.ap_total AS prev, n.ap_total AS nxt
  FROM hourly_features f
  LEFT JOIN hourly_features p ON p.house = f.house AND p.datetime = f.datetime - INTERVAL 1 DAY
  LEFT JOIN hourly_features n ON n.house = f.house AND n.datetime = f.datetime + INTERVAL 1 DAY),
s1 AS (
  SELECT *, count(*) FILTER (WHERE v IS NULL) OVER (PARTITION BY house, day) AS miss,
         last_value(v IGNORE NULLS) OVER (PARTITION BY house, day ORDER BY datetime
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
         min(CASE WHEN prev IS NULL THEN datetime END) OVER (PARTITION BY house, day) AS gap
  FROM base),
s2 AS (
  SELECT *, first_value(CASE WHEN miss BETWEEN 1 AND 23 THEN a END IGNORE NULLS) OVER (PARTITION BY house
           ORDER BY datetime ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS a2
  FROM s1),
s3 AS (
  SELECT *, coalesce(v, CASE WHEN miss = 24 THEN (CASE WHEN prev IS NULL THEN nxt WHEN datetime < gap THEN prev END)
                            ELSE a2 END) AS w
  FROM s2),
s4 AS (
  SELECT *, last_value(w IGNORE NULLS) OVER (PARTITION BY house, day ORDER BY datetime
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wf
  FROM s3)
SELECT house, datetime, v AS ap_total,
       first_value(wf IGNORE NULLS) OVER (PARTITION BY house ORDER BY datetime
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ap_total_filled
FROM s4"""

IMPUTE_NEAREST_DAY_SQL = """
WITH base AS (
  SELECT house, datetime, datetime::DATE AS day, hour(datetime) AS h, ap_total AS v,
         count(ap_total) OVER (PARTITION BY house, datetime::DATE) AS nday
  FROM hourly_features),
obs AS (SELECT DISTINCT house, day, h, v FROM base WHERE v IS NOT NULL),
donor AS (
  SELECT b.house, b.datetime, arg_min(o.v, (abs(o.day - b.day), o.day)) AS dv
  FROM base b JOIN obs o ON o.house = b.house AND o.h = b.h
  WHERE b.nday = 0 GROUP BY b.house, b.datetime),
w AS (SELECT b.*, coalesce(b.v, d.dv) AS w FROM base b LEFT JOIN donor d USING (house, datetime)),
wf AS (SELECT *, last_value(w IGNORE NULLS) OVER (PARTITION BY house, day ORDER BY datetime
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wf FROM w)
SELECT house, datetime, v AS ap_total,
       first_value(wf IGNORE NULLS) OVER (PARTITION BY house ORDER BY datetime
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ap_total_filled
FROM wf"""
