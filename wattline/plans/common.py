"""Shared building blocks of the jobs: table loaders and output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.catalogue import DEFAULT_TZ
from wattline.operators.resample import hourly_channel_mean, widen_channels
from wattline.operators.weather import clean_weather
from wattline.sources.meter import label_samples
from wattline.sources.pages import extract_observation_rows, latest_pages
from wattline.sources.tables import read_table, spread


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name``'s outputs under the session's checkpoint folder.

    The checkpoint folder is the cluster's shared storage. When a session has
    none and runs in local mode, a local one is created and set; a cluster
    session without one is an error, since a machine-local folder would not
    survive the loss of that machine.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        base = tempfile.mkdtemp(prefix="wattline-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def samples(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, keep_source: bool = False) -> DataFrame:
    """Labelled meter samples of ``meter_readings``."""
    return label_samples(spread(read_table(spark, data_dir, "meter_readings")), tz, keep_source)


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_channel_mean(samples(spark, data_dir))


def widened(spark: SparkSession, data_dir: str) -> DataFrame:
    return widen_channels(samples(spark, data_dir))


def merge_raw_weather(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Exported rows plus rows of the latest saved pages; pages win per station-day.

    Each row keeps the ``row_no`` of its own source. Pages are read once; the window needs
    the same partitioning by station-day as the cleaning that follows.
    """
    page_rows = extract_observation_rows(latest_pages(pages)).select(*raw.columns)
    both = raw.withColumn("_page", F.lit(False)).unionByName(page_rows.withColumn("_page", F.lit(True)))
    has_page = F.bool_or("_page").over(Window.partitionBy("station", "date"))
    return both.withColumn("_has_page", has_page).where(F.col("_page") == F.col("_has_page")).select(*raw.columns)


def merged_raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_raw_weather(read_table(spark, data_dir, "weather_raw"), read_table(spark, data_dir, "weather_pages"))


def merged_clean_weather(spark: SparkSession, data_dir: str, keep_row_no: bool = False) -> DataFrame:
    return clean_weather(merged_raw_weather(spark, data_dir), keep_row_no=keep_row_no)


# --- DuckDB statements of what the jobs return, over the input tables as views ---
# They restate the rules in plain SQL for tests; meter time is Asia/Seoul (UTC+9).

SAMPLES_CTE = r"""
samples AS (
  SELECT split_part(file_path, '/', 1) AS house,
         strptime(split_part(file_path, '/', 2), '%Y%m%d')::DATE AS date,
         regexp_extract(split_part(file_path, '/', 3), '^([^_]*)_', 1) AS channel_no,
         CASE regexp_extract(split_part(file_path, '/', 3), '^([^_]*)_', 1)
              WHEN '03' THEN 'fridge_1' WHEN '05' THEN 'fridge_2'
              ELSE regexp_extract(split_part(file_path, '/', 3), '^[^_]*_([^.]*)\.', 1) END AS appliance,
         epoch_ms(timestamp) + INTERVAL 9 HOUR AS ts,
         CASE WHEN isnan(active_power) THEN NULL ELSE active_power END AS active_power,
         CASE WHEN isnan(reactive_power) THEN NULL ELSE reactive_power END AS reactive_power,
         file_path, timestamp
  FROM meter_readings)"""

HOURLY_CTE = SAMPLES_CTE + r""",
hourly AS (
  SELECT house, appliance, date_trunc('hour', ts) AS hour_start,
         avg(active_power) AS ap_mean, avg(reactive_power) AS rp_mean, count(*) AS n_samples
  FROM samples GROUP BY ALL)"""


def _wide_cte() -> str:
    from wattline.catalogue import CHANNELS

    cols = ",\n    ".join(
        f"max(CASE WHEN h.appliance = '{label}' THEN h.ap_mean END) AS ap_{suffix},\n"
        f"    max(CASE WHEN h.appliance = '{label}' THEN h.rp_mean END) AS rp_{suffix}"
        for label, suffix in CHANNELS)
    return HOURLY_CTE + f""",
span AS (SELECT house, min(hour_start) AS lo, max(hour_start) AS hi FROM hourly
         WHERE appliance = 'total' GROUP BY house),
grid AS (SELECT house, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS datetime FROM span),
wide AS (
  SELECT g.house, g.datetime,
    {cols}
  FROM grid g LEFT JOIN hourly h ON h.house = g.house AND h.hour_start = g.datetime
  GROUP BY g.house, g.datetime)"""


WIDE_CTE = _wide_cte()

# Raw weather rows with their parsed time and station-day row count.
WEATHER_PARSED_CTE = r"""
parsed AS (
  SELECT *, strptime(date || ' ' || obs_time, '%Y%m%d %I:%M %p') AS "Datetime",
         count(*) OVER (PARTITION BY station, date) AS n_day
  FROM weather_raw)"""
