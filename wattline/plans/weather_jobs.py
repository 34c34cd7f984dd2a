"""Weather jobs: text parsing, coverage audits, page extraction and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.catalogue import TOTAL
from wattline.functions.timefn import floor_hour, parse_clock
from wattline.functions.units import digits_to_int, first_unsigned_decimal, signed_decimal
from wattline.operators import weather as wx
from wattline.operators.features import one_hot
from wattline.plans.common import WEATHER_PARSED_CTE, merged_clean_weather, merged_raw_weather, samples, work_dir
from wattline.sources import pages as pg
from wattline.sources.meter import valid_path, with_path_parts
from wattline.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_raw")


def parse_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (date, clock text) as a local timestamp with its hour and minute."""
    d = _raw(spark, data_dir).select("date", "obs_time").distinct()
    dt = parse_clock("date", "obs_time")
    return d.select("date", "obs_time", dt.alias("Datetime")).select(
        "date", "obs_time", "Datetime", F.hour("Datetime").alias("hour"), F.minute("Datetime").alias("minute"))


def _distinct_texts(raw: DataFrame, columns: list[str]) -> DataFrame:
    texts = raw.select(F.explode(F.array(*columns)).alias("text"))
    return texts.where(F.col("text").isNotNull()).distinct()


def parse_unit_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer readings of unit texts as coded: every digit joined, signs and points ignored."""
    t = _distinct_texts(_raw(spark, data_dir), ["temperature", "dew_point", "humidity", "wind_speed", "wind_gust"])
    return t.select("text", digits_to_int("text").alias("value"))


def parse_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure texts read as their first unsigned decimal number."""
    t = _distinct_texts(_raw(spark, data_dir), ["pressure"])
    return t.select("text", first_unsigned_decimal("text").alias("value"))


def signed_weather_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected reading of unit texts as signed decimal numbers."""
    cols = ["temperature", "dew_point", "humidity", "wind_speed", "wind_gust", "pressure", "precip"]
    t = _distinct_texts(_raw(spark, data_dir), cols)
    return t.select("text", signed_decimal("text").alias("value"))


def day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct times and class (under/exact/over 24 rows) per station-day."""
    return wx.day_coverage(_raw(spark, data_dir))


def rows_of_day_class(spark: SparkSession, data_dir: str, day_class: str = "under") -> DataFrame:
    """Raw rows of the station-days in one coverage class."""
    return wx.rows_of_day_class(_raw(spark, data_dir), day_class)


def readings_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per clock hour of over-full station-days."""
    return wx.readings_per_hour(_raw(spark, data_dir))


def expected_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 slots from the earliest observation of every short or over-full station-day."""
    return wx.expected_slots(_raw(spark, data_dir))


def reconcile_short_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected vs observed times on short days, tagged left_only / right_only / both."""
    return wx.reconcile_short_days(_raw(spark, data_dir))


def first_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row in page order of each clock hour on over-full days."""
    return wx.first_per_hour(_raw(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with no blank or missing-marker cell."""
    return wx.drop_incomplete_rows(_raw(spark, data_dir))


def weather_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing hourly slots of short and over-full station-days, by the coded audit rules."""
    return wx.weather_gap_report(_raw(spark, data_dir))


def midnight_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock hours from midnight with no observation, for every observed station-day."""
    return wx.midnight_gap_audit(_raw(spark, data_dir))


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observations from exported rows; writes the clean table and the gap report.

    Both outputs come from the same parsed input. The clean table is returned
    read back from storage.
    """
    raw = _raw(spark, data_dir)
    out = work_dir(spark, "clean-weather")
    clean = wx.clean_weather(raw)
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    wx.weather_gap_report(raw).write.mode("overwrite").parquet(f"{out}/gaps")
    return spark.read.schema(clean.schema).parquet(f"{out}/clean")


def extract_weather_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows of every saved page; writes them as raw weather and lists error pages."""
    pages = read_table(spark, data_dir, "weather_pages")
    out = work_dir(spark, "pages")
    rows = pg.extract_observation_rows(pages)
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    pg.pages_without_table(pages).write.mode("overwrite").parquet(f"{out}/no_table")
    return spark.read.schema(rows.schema).parquet(f"{out}/rows")


def latest_weather_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the saved pages into a table keyed by (station, date) that keeps the latest fetch.

    The merge runs twice with the same batch to show that a rerun changes
    nothing; the table is returned read back.
    """
    from wattline.sources.page_store import merge_pages

    pages = read_table(spark, data_dir, "weather_pages")
    table = f"{work_dir(spark, 'page-table')}/pages"
    merge_pages(spark, pages, table)
    merge_pages(spark, pages, table)
    return spark.read.schema(pages.schema).parquet(table).select("station", "date", "url", "fetched_at", "html")


def merge_weather_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean weather from exported rows and the latest pages (pages win per station-day); written and read back."""
    clean = merged_clean_weather(spark, data_dir)
    out = work_dir(spark, "merged-weather")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.schema(clean.schema).parquet(f"{out}/clean")


def signed_clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean weather of both sources with signed decimal values."""
    return wx.signed_clean_weather(merged_raw_weather(spark, data_dir))


def one_hot_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean exported weather rows with one-hot condition and wind direction."""
    clean = wx.clean_weather(_raw(spark, data_dir)).select("station", "Datetime", "condition_cat",
                                                            "wind_direction_cat")
    enc = one_hot(clean, {"condition_cat": "condition", "wind_direction_cat": "wind"})
    return enc.select("station", "Datetime", "condition_onehot", "wind_onehot", "condition_categories",
                      "wind_categories")


def page_manifest(spark: SparkSession, data_dir: str, base: str = pg.DEFAULT_BASE_URL) -> DataFrame:
    """Page address per station and meter day of a nearby home."""
    paths = read_table(spark, data_dir, "meter_readings").select("file_path").distinct()
    days = with_path_parts(paths.where(valid_path("file_path"))).select(
        "house", F.date_format("date", "yyyyMMdd").alias("date"))
    return pg.page_manifest(days, read_table(spark, data_dir, "households"), base)


def weather_refetch_list(spark: SparkSession, data_dir: str, base: str = pg.DEFAULT_BASE_URL) -> DataFrame:
    """Pages to fetch or fetch again: station-days of metered homes whose weather still lacks hours."""
    return wx.missing_hours(page_manifest(spark, data_dir, base), merged_clean_weather(spark, data_dir))


def weather_hour_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete hourly weather per station, over its own hours and those of its homes' total power."""
    total = samples(spark, data_dir).where(F.col("appliance") == TOTAL).groupBy("house").agg(
        floor_hour(F.min("ts")).alias("first"), floor_hour(F.max("ts")).alias("last"))
    spans = total.join(read_table(spark, data_dir, "households").where("station is not null"), "house").select("station", "first", "last")
    return wx.fill_hours(merged_clean_weather(spark, data_dir, keep_row_no=True), spans)


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: export days, page days, error pages among latest fetches, refetched days."""
    raw = _raw(spark, data_dir)
    pages = read_table(spark, data_dir, "weather_pages")
    exp = raw.groupBy("station").agg(F.count_distinct("date").alias("export_days"))
    per_day = pages.groupBy("station", "date").agg(F.count(F.lit(1)).alias("_fetches"))
    latest = pg.latest_pages(pages).select("station", "date", pg.has_table(F.col("html")).alias("_ok"))
    days = per_day.join(latest, ["station", "date"]).groupBy("station").agg(
        F.count(F.lit(1)).alias("page_days"),
        F.count_if(~F.col("_ok")).alias("error_pages"),
        F.count_if(F.col("_fetches") >= 2).alias("refetched_days"))
    out = exp.join(days, "station", "full")
    return out.select("station", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in ("export_days", "page_days", "error_pages", "refetched_days")])


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: rows, temperature range and mean, top wind, most frequent condition."""
    c = merged_clean_weather(spark, data_dir).withColumn("date", F.to_date("Datetime"))
    base = c.groupBy("station", "date").agg(
        F.count(F.lit(1)).alias("n_obs"), F.min("temp_int").alias("min_temp"), F.max("temp_int").alias("max_temp"),
        F.avg("temp_int").alias("mean_temp"), F.max("wind_speed_int").alias("max_wind"))
    cond = c.where(F.col("condition_cat").isNotNull()).groupBy("station", "date", "condition_cat").agg(
        F.count(F.lit(1)).alias("_n"))
    neg = F.col("_n")
    top = cond.groupBy("station", "date").agg(
        F.min_by("condition_cat", F.struct((-neg).alias("k"), F.col("condition_cat"))).alias("top_condition"))
    return base.join(top, ["station", "date"], "left").select(
        "station", "date", "n_obs", "min_temp", "max_temp", "mean_temp", "max_wind", "top_condition")


def reference_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes without a household row, homes without a station, stations without any weather."""
    homes = read_table(spark, data_dir, "households")
    paths = read_table(spark, data_dir, "meter_readings").select("file_path").distinct()
    meter_houses = with_path_parts(paths).where(F.col("house").isNotNull()).select("house").distinct()
    no_household = meter_houses.join(homes.select("house"), "house", "left_anti").select(
        F.lit("no_household").alias("issue"), F.col("house").alias("subject"))
    no_station = homes.where(F.col("station").isNull()).select(
        F.lit("no_station").alias("issue"), F.col("house").alias("subject"))
    seen = _raw(spark, data_dir).select("station").unionByName(
        read_table(spark, data_dir, "weather_pages").select("station")).distinct()
    no_weather = homes.where(F.col("station").isNotNull()).select("station").distinct().join(
        seen, "station", "left_anti").select(F.lit("no_weather").alias("issue"), F.col("station").alias("subject"))
    return no_household.unionByName(no_station).unionByName(no_weather).distinct()


PARSE_CLOCK_SQL = """
SELECT DISTINCT date, obs_time, strptime(date || ' ' || obs_time, '%Y%m%d %I:%M %p') AS "Datetime",
       hour(strptime(date || ' ' || obs_time, '%Y%m%d %I:%M %p'))::INT AS hour,
       minute(strptime(date || ' ' || obs_time, '%Y%m%d %I:%M %p'))::INT AS minute
FROM weather_raw"""

PARSE_UNIT_INTEGERS_SQL = """
WITH t AS (SELECT unnest([temperature, dew_point, humidity, wind_speed, wind_gust]) AS text FROM weather_raw)
SELECT DISTINCT text, try_cast(regexp_replace(text, '[^0-9]', '', 'g') AS BIGINT) AS value
FROM t WHERE text IS NOT NULL"""

PARSE_PRESSURE_SQL = r"""
SELECT DISTINCT pressure AS text,
       try_cast(regexp_extract(pressure, '(\d+\.\d*|\.\d+|\d+)', 1) AS DOUBLE) AS value
FROM weather_raw WHERE pressure IS NOT NULL"""

SIGNED_WEATHER_VALUES_SQL = r"""
WITH t AS (SELECT unnest([temperature, dew_point, humidity, wind_speed, wind_gust, pressure, precip]) AS text
           FROM weather_raw)
SELECT DISTINCT text, try_cast(regexp_extract(text, '(-?\d+(\.\d+)?)', 1) AS DOUBLE) AS value
FROM t WHERE text IS NOT NULL"""

DAY_COVERAGE_SQL = """
SELECT station, date, count(*) AS n_rows, count(DISTINCT obs_time) AS n_times,
       CASE WHEN count(*) < 24 THEN 'under' WHEN count(*) = 24 THEN 'exact' ELSE 'over' END AS day_class
FROM weather_raw GROUP BY ALL"""

ROWS_OF_DAY_CLASS_SQL = """
SELECT w.* FROM weather_raw w
JOIN (SELECT station, date FROM weather_raw GROUP BY ALL HAVING count(*) < 24) d USING (station, date)"""

READINGS_PER_HOUR_SQL = "WITH " + WEATHER_PARSED_CTE + """
SELECT station, date, hour("Datetime")::INT AS hour, count(*) AS n_obs FROM parsed WHERE n_day > 24 GROUP BY ALL"""

EXPECTED_SLOTS_SQL = "WITH " + WEATHER_PARSED_CTE + """,
t0 AS (SELECT station, date, min("Datetime") AS t0 FROM parsed WHERE n_day <> 24 GROUP BY ALL)
SELECT station, date, unnest(generate_series(t0, t0 + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS slot FROM t0"""

RECONCILE_SHORT_DAYS_SQL = "WITH " + WEATHER_PARSED_CTE + """,
t0 AS (SELECT station, date, min("Datetime") AS t0 FROM parsed WHERE n_day < 24 GROUP BY ALL),
e AS (SELECT DISTINCT station, unnest(generate_series(t0, t0 + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS "Datetime"
      FROM t0),
o AS (SELECT DISTINCT station, "Datetime" FROM parsed WHERE n_day < 24)
SELECT coalesce(e.station, o.station) AS station, coalesce(e."Datetime", o."Datetime") AS "Datetime",
       CASE WHEN e.station IS NOT NULL AND o.station IS NOT NULL THEN 'both'
            WHEN e.station IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side
FROM e FULL JOIN o ON e.station = o.station AND e."Datetime" = o."Datetime\""""

FIRST_PER_HOUR_SQL = "WITH " + WEATHER_PARSED_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY station, date, hour("Datetime")
        ORDER BY row_no, obs_time, temperature NULLS FIRST, dew_point NULLS FIRST, humidity NULLS FIRST,
                 wind NULLS FIRST, wind_speed NULLS FIRST, wind_gust NULLS FIRST, pressure NULLS FIRST,
                 precip NULLS FIRST, sky_condition NULLS FIRST) AS rk
      FROM parsed WHERE n_day > 24)
SELECT station, date, hour("Datetime")::INT AS hour, row_no, obs_time, temperature, dew_point, humidity, wind,
       wind_speed, wind_gust, pressure, precip, sky_condition
FROM r WHERE rk = 1"""

DROP_INCOMPLETE_ROWS_SQL = r"""
SELECT * FROM weather_raw
WHERE """ + " AND ".join(
    f"""({c}::VARCHAR IS NOT NULL AND trim({c}::VARCHAR, ' \t\n\r') <> '' AND trim({c}::VARCHAR, ' \t\n\r') NOT IN
       ('N/A', 'n/a', 'NA', '#N/A', '#NA', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
        '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'))"""
    for c in ["station", "date", "row_no", "obs_time", "temperature", "dew_point", "humidity", "wind",
              "wind_speed", "wind_gust", "pressure", "precip", "sky_condition"])

WEATHER_GAP_REPORT_SQL = "WITH " + WEATHER_PARSED_CTE + """,
t0 AS (SELECT station, date, n_day, min("Datetime") AS t0 FROM parsed WHERE n_day <> 24 GROUP BY ALL),
slots AS (SELECT station, n_day, unnest(generate_series(t0, t0 + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS s FROM t0)
SELECT DISTINCT station, s AS "Datetime" FROM slots x
WHERE (n_day < 24 AND NOT EXISTS (SELECT 1 FROM parsed p WHERE p.n_day < 24 AND p.station = x.station
                                  AND p."Datetime" = x.s))
   OR (n_day > 24 AND NOT EXISTS (SELECT 1 FROM parsed p WHERE p.n_day > 24 AND p.station = x.station
                                  AND date_trunc('hour', p."Datetime") = date_trunc('hour', x.s)))"""

MIDNIGHT_GAP_AUDIT_SQL = "WITH " + WEATHER_PARSED_CTE + """,
days AS (SELECT DISTINCT station, "Datetime"::DATE AS d FROM parsed),
slots AS (SELECT station, unnest(generate_series(d::TIMESTAMP, d::TIMESTAMP + INTERVAL 23 HOUR, INTERVAL 1 HOUR))
          AS slot FROM days)
SELECT station, slot FROM slots s
WHERE NOT EXISTS (SELECT 1 FROM parsed p WHERE p.station = s.station AND p."Datetime" >= s.slot
                  AND p."Datetime" < s.slot + INTERVAL 1 HOUR)"""

CLEAN_WEATHER_SQL = "WITH " + WEATHER_PARSED_CTE + r""",
r AS (SELECT *, row_number() OVER (PARTITION BY station, date, hour("Datetime")
        ORDER BY row_no, obs_time, temperature NULLS FIRST, dew_point NULLS FIRST, humidity NULLS FIRST,
                 wind NULLS FIRST, wind_speed NULLS FIRST, wind_gust NULLS FIRST, pressure NULLS FIRST,
                 precip NULLS FIRST, sky_condition NULLS FIRST) AS rk
      FROM parsed)
SELECT station, "Datetime", hour("Datetime")::INT AS hour,
       try_cast(regexp_replace(temperature, '[^0-9]', '', 'g') AS BIGINT) AS temp_int,
       try_cast(regexp_replace(dew_point, '[^0-9]', '', 'g') AS BIGINT) AS dew_point_int,
       try_cast(regexp_replace(humidity, '[^0-9]', '', 'g') AS BIGINT) AS humidity_int,
       sky_condition AS condition_cat, wind AS wind_direction_cat,
       try_cast(regexp_replace(wind_speed, '[^0-9]', '', 'g') AS BIGINT) AS wind_speed_int,
       try_cast(regexp_replace(wind_gust, '[^0-9]', '', 'g') AS BIGINT) AS wind_gust_int,
       try_cast(regexp_extract(pressure, '(\d+\.\d*|\.\d+|\d+)', 1) AS DOUBLE) AS pressure_float
FROM r WHERE n_day <= 24 OR rk = 1"""

PAGE_MANIFEST_SQL = """
SELECT DISTINCT h.station, split_part(m.file_path, '/', 2) AS date,
       'https://weather-history.example.invalid/history/daily/' || h.station || '/date/' ||
       strftime(strptime(split_part(m.file_path, '/', 2), '%Y%m%d'), '%Y-%m-%d') AS url
FROM meter_readings m JOIN households h ON h.house = split_part(m.file_path, '/', 1)
WHERE h.station IS NOT NULL"""

LATEST_WEATHER_PAGES_SQL = """
SELECT station, date, arg_max(url, (fetched_at, html)) AS url, max(fetched_at) AS fetched_at,
       arg_max(html, (fetched_at, html)) AS html
FROM weather_pages GROUP BY ALL"""

STATION_COVERAGE_SQL = """
WITH latest AS (SELECT station, date, count(*) AS fetches, arg_max(html, (fetched_at, html)) AS html
                FROM weather_pages GROUP BY ALL),
p AS (SELECT station, count(*) AS page_days,
             count(*) FILTER (WHERE NOT regexp_matches(html,
               '<table[^>]*class="mat-table cdk-table mat-sort ng-star-inserted"')) AS error_pages,
             count(*) FILTER (WHERE fetches >= 2) AS refetched_days
      FROM latest GROUP BY ALL),
e AS (SELECT station, count(DISTINCT date) AS export_days FROM weather_raw GROUP BY ALL)
SELECT coalesce(e.station, p.station) AS station, coalesce(export_days, 0) AS export_days,
       coalesce(page_days, 0) AS page_days, coalesce(error_pages, 0) AS error_pages,
       coalesce(refetched_days, 0) AS refetched_days
FROM e FULL JOIN p ON e.station = p.station"""

REFERENCE_INTEGRITY_REPORT_SQL = """
SELECT DISTINCT 'no_household' AS issue, split_part(file_path, '/', 1) AS subject FROM meter_readings
WHERE split_part(file_path, '/', 1) NOT IN (SELECT house FROM households)
UNION
SELECT 'no_station', house FROM households WHERE station IS NULL
UNION
SELECT DISTINCT 'no_weather', station FROM households WHERE station IS NOT NULL
  AND station NOT IN (SELECT station FROM weather_raw UNION SELECT station FROM weather_pages)"""
