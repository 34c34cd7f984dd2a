"""Meter ingest, labelling and data-quality jobs over ``meter_readings``.

Every job takes a Spark session and the folder holding the input tables and
returns a DataFrame; jobs that persist data write it under a fresh folder of
the session's checkpoint storage and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.catalogue import CHANNELS, DEFAULT_TZ
from wattline.functions.timefn import epoch_ms_to_local, floor_hour, ntz_micros, seconds_between
from wattline.operators.features import add_calendar, add_on_off
from wattline.operators.ranks import values_at_ranks
from wattline.operators.resample import dense_hourly_grid as _dense
from wattline.operators.sequence import with_previous
from wattline.plans.common import HOURLY_CTE, SAMPLES_CTE, WIDE_CTE, hourly, samples, widened, work_dir
from wattline.sources import meter
from wattline.sources.tables import read_table, spread


def epoch_to_local(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each distinct meter timestamp as wall-clock time in ``tz``, independent of the session zone."""
    ts = read_table(spark, data_dir, "meter_readings").select("timestamp").distinct()
    return ts.select("timestamp", epoch_ms_to_local("timestamp", tz).alias("ts"))


def meter_path_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """House, directory date, channel number, name and label of each distinct file path."""
    paths = read_table(spark, data_dir, "meter_readings").select("file_path").distinct()
    return meter.with_path_parts(paths).select("file_path", "house", "date", "channel_no", "name", "appliance")


def ingest_meter_tree(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Label every sample, write the staged store by house and day, return it read back.

    Malformed paths are written to a quarantine folder beside the store.
    """
    out = work_dir(spark, "ingest")
    meter.ingest(read_table(spark, data_dir, "meter_readings"), f"{out}/staged", f"{out}/malformed", tz)
    return meter.read_staged(spark, f"{out}/staged")


def incremental_meter_ingest(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Ingest every not-yet-recorded file into a staged store; a second run adds nothing."""
    store = f"{work_dir(spark, 'incremental')}/staged"
    readings = read_table(spark, data_dir, "meter_readings")
    meter.ingest_new_files(readings, store, tz)
    meter.ingest_new_files(readings, store, tz)
    return meter.read_staged(spark, store)


def load_staged_house(spark: SparkSession, data_dir: str, houses: list[str] | None = None) -> DataFrame:
    """Stage the meter table, then read back all days of ``houses`` (default ``['00000']``)."""
    houses = ["00000"] if houses is None else houses
    store = f"{work_dir(spark, 'staged')}/staged"
    meter.ingest(read_table(spark, data_dir, "meter_readings"), store, partition_cols=("house",))
    return meter.load_staged_houses(spark, store, houses)


def hourly_channel_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean active and reactive power per house, appliance and local clock hour."""
    return hourly(spark, data_dir)


def dense_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means of each house and appliance on a gap-free grid."""
    return _dense(hourly(spark, data_dir))


def widen_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hourly row per house on its total grid with the seven channels side by side."""
    return widened(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, month, day and hour of each house-hour of the power grid."""
    return add_calendar(widened(spark, data_dir).select("house", "datetime")).select(
        "house", "datetime", "date", "month", "day", "hour")


def on_off_indicator(spark: SparkSession, data_dir: str, threshold: float = 15.0) -> DataFrame:
    """Hourly on/off flag per appliance from its unfilled mean active power."""
    flagged = add_on_off(widened(spark, data_dir), threshold)
    return flagged.select("house", "datetime", *[c for c in flagged.columns if c.startswith("i_")])


# Active power the meter writes when it faults.
FAULT_VALUE_W = 99999.99


def bad_reason() -> Column:
    """Why a sample's active power is unusable, or NULL when it is usable."""
    ap = F.col("active_power")
    return (F.when(ap.isNull() | F.isnan(ap), "missing").when(ap < 0, "negative")
            .when(ap == FAULT_VALUE_W, "fault"))


def quarantine_bad_readings(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ, out: str | None = None) -> DataFrame:
    """Split samples by usable active power: good ones to a staged store by house, bad ones to quarantine.

    Bad means missing/NaN, negative, or the meter's fault value 99999.99. Writes ``staged``, ``bad`` and the
    ``counts`` per reason under ``out`` (a fresh folder of the checkpoint storage by default). Good
    samples whose path names no house, day and channel have no place in the store and go to ``malformed``.
    """
    readings = read_table(spark, data_dir, "meter_readings").withColumn("reason", bad_reason())
    out = out or work_dir(spark, "quarantine")
    meter.ingest(readings.where(F.col("reason").isNull()).drop("reason"), f"{out}/staged", f"{out}/malformed", tz, ("house",))
    bad = readings.where(F.col("reason").isNotNull())
    bad.write.mode("overwrite").parquet(f"{out}/bad")
    spark.read.parquet(f"{out}/bad").groupBy("reason").count().write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.schema(bad.schema).parquet(f"{out}/bad")


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file, timestamp) pairs stored more than once, with the number of distinct versions."""
    r = read_table(spark, data_dir, "meter_readings")
    return (
        r.groupBy("file_path", "timestamp")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count_distinct(F.struct("active_power", "reactive_power")).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def late_readings(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Samples filed under a date directory other than their own local date."""
    s = samples(spark, data_dir, tz, keep_source=True)
    micros = ntz_micros("ts") - ntz_micros(F.col("date").cast("timestamp_ntz"))
    minutes = F.when(micros >= 0, F.floor(micros / 60_000_000)).otherwise(-F.floor(-micros / 60_000_000))
    return s.where(F.to_date("ts") != F.col("date")).select(
        "file_path", "timestamp", "ts", F.col("date").alias("dir_date"), F.to_date("ts").alias("sample_date"),
        minutes.cast("bigint").alias("minutes_off"))


def unknown_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels per house whose label is outside the catalogue, so never reach the feature table."""
    r = read_table(spark, data_dir, "meter_readings").select("file_path")
    labelled = meter.with_path_parts(r).select("house", "channel_no", "appliance", "date")
    known = [label for label, _ in CHANNELS]
    return (
        labelled.where(F.col("appliance").isNotNull() & ~F.col("appliance").isin(known))
        .groupBy("house", "channel_no", "appliance")
        .agg(F.count_distinct("date").alias("n_days"), F.count(F.lit(1)).alias("n_rows"))
    )


def meter_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per house and appliance: date span, days with files, days missing, rows."""
    r = read_table(spark, data_dir, "meter_readings").select("file_path")
    labelled = meter.with_path_parts(r).select("house", "appliance", "date")
    agg = labelled.groupBy("house", "appliance").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days_with_files"), F.count(F.lit(1)).alias("n_rows"))
    missing = F.datediff("last_date", "first_date") + 1 - F.col("days_with_files")
    return agg.select("house", "appliance", "first_date", "last_date", "days_with_files",
                      missing.cast("bigint").alias("days_missing"), "n_rows")


def _kept(df: DataFrame) -> DataFrame:
    """Keep a narrow intermediate that several branches of a plan read (memory, spilling to disk)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def reading_gaps(spark: SparkSession, data_dir: str, limit_minutes: float = 60.0) -> DataFrame:
    """Intervals longer than ``limit_minutes`` with no sample, per house and appliance."""
    s = _kept(samples(spark, data_dir).select("house", "appliance", "ts"))
    with_prev = with_previous(s, ["house", "appliance"], ["ts"], ["ts"])
    minutes = seconds_between(F.col("prev_ts"), F.col("ts")) / 60.0
    return with_prev.where(minutes > limit_minutes).select(
        "house", "appliance", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
        minutes.alias("gap_minutes"))


def sampling_interval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical (lower median) and largest spacing of distinct sample times per house, appliance and day."""
    s = _kept(samples(spark, data_dir).select("house", "appliance", "date", "ts"))
    keys = ["house", "appliance", "date"]
    with_prev = with_previous(s, keys, ["ts"], ["ts"])
    steps = with_prev.where(F.col("prev_ts").isNotNull() & (F.col("ts") != F.col("prev_ts"))).select(
        *keys, seconds_between(F.col("prev_ts"), F.col("ts")).alias("step"))
    med = values_at_ranks(steps, keys, "step", {"median_step_s": "0.5"}, count_col="n_steps", max_col="max_step_s")
    return med.select(
        *keys, (F.col("n_steps") + 1).cast("bigint").alias("n_samples"), "median_step_s", "max_step_s")


def _deduped_valid(spark: SparkSession, data_dir: str, tz: str) -> DataFrame:
    r = spread(read_table(spark, data_dir, "meter_readings")).dropDuplicates()
    s = meter.label_samples(r, tz)
    return s.where((F.col("appliance") != "total") & F.col("active_power").isNotNull())


def appliance_usage_sessions(spark: SparkSession, data_dir: str, threshold: float = 15.0,
                             max_step_minutes: float = 10.0, tz: str = DEFAULT_TZ) -> DataFrame:
    """Runs of consecutive 'on' samples (power > threshold) with steps of at most ``max_step_minutes``.

    Samples are shuffled once, by appliance and clock hour. There repeated rows are dropped and
    each hour is cut into runs. Only an hour's first and last run can be part of a longer session, so these alone are
    ordered per appliance and joined up; neither a busy meter nor a device that is always on overloads one task.
    """
    keys, raw = ["house", "appliance"], ["file_path", "timestamp", "active_power", "reactive_power"]
    s = samples(spark, data_dir, tz, keep_source=True).where((F.col("appliance") != "total") & F.col("active_power").isNotNull())
    s = (s.select(*keys, "ts", *raw, floor_hour("ts").alias("_hour")).repartition(*keys, "_hour")
         .dropDuplicates([*keys, "_hour", "ts", *raw]).withColumn("on", F.col("active_power") > threshold))
    hour = Window.partitionBy(*keys, "_hour")
    in_order = hour.orderBy("ts", "active_power")
    far = lambda before, after: seconds_between(before, after) > max_step_minutes * 60
    s = s.select("*", F.row_number().over(in_order).alias("_rn"), F.count(F.lit(1)).over(hour).alias("_rows"),
                 F.lag("on").over(in_order).alias("_prev_on"), F.lag("ts").over(in_order).alias("_prev_ts"))
    starts = F.col("on") & (F.col("_prev_on").isNull() | ~F.col("_prev_on") | far(F.col("_prev_ts"), F.col("ts")))
    s = s.withColumn("_run", F.sum(starts.cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    when_on = lambda c: F.when(F.col("on"), F.col(c))
    runs = _kept(s.groupBy(*keys, "_hour", "_run").agg(
        F.min(when_on("ts")).alias("start_ts"), F.max(when_on("ts")).alias("end_ts"), F.count(when_on("ts")).alias("n_samples"),
        F.sum(when_on("active_power")).alias("_sum"), F.max_by("on", "_rn").alias("_ends_on"),
        (F.min("_rn") == 1).alias("_first"), (F.max("_rn") == F.max("_rows")).alias("_last")))
    series = Window.partitionBy(*keys).orderBy("_hour", "_run")
    edges = runs.where(F.col("_first") | F.col("_last")).select(
        "*", F.lag("_ends_on").over(series).alias("_prev_on"), F.lag("end_ts").over(series).alias("_prev_end"))
    goes_on = F.col("_first") & F.coalesce(F.col("_prev_on") & ~far(F.col("_prev_end"), F.col("start_ts")), F.lit(False))
    edges = edges.where("n_samples > 0").withColumn("_start", F.last(F.when(~goes_on, F.col("start_ts")), ignorenulls=True).over(
        series.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edges.groupBy(*keys, F.col("_start").alias("start_ts")).agg(
        F.max("end_ts").alias("end_ts"), F.sum("n_samples").alias("n_samples"), F.sum("_sum").alias("_sum"))
    inner = runs.where(~F.col("_first") & ~F.col("_last") & (F.col("n_samples") > 0)).select(*joined.columns)
    return joined.unionByName(inner).select(*keys, "start_ts", "end_ts", "n_samples", (F.col("_sum") / F.col("n_samples")).alias("mean_w"))


def switch_events(spark: SparkSession, data_dir: str, threshold: float = 15.0, tz: str = DEFAULT_TZ) -> DataFrame:
    """Samples whose on/off state differs from the previous sample of the same appliance."""
    keys = ["house", "appliance"]
    s = _kept(_deduped_valid(spark, data_dir, tz).select(*keys, "ts", "active_power")
              .withColumn("on", F.col("active_power") > threshold))
    with_prev = with_previous(s, keys, ["ts", "active_power"], ["on"])
    return with_prev.where(F.col("prev_on").isNotNull() & (F.col("on") != F.col("prev_on"))).select(
        *keys, "ts", F.when(F.col("on"), "on").otherwise("off").alias("new_state"), "active_power")


def standby_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 5th percentile and median of valid, non-negative active power per house and appliance."""
    s = samples(spark, data_dir).where(F.col("active_power") >= 0)
    return values_at_ranks(s, ["house", "appliance"], "active_power",
                           {"p05_w": "0.05", "median_w": "0.5"}).select(
        "house", "appliance", "p05_w", "median_w", "n")


def appliance_standby_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily energy that each appliance uses while at or below its standby power, and the part of all its energy below that level.

    Standby power is the 5th percentile of :func:`standby_power`. It and both energies come from one count of equal
    readings per hour, so samples are scanned once.
    """
    key = ["house", "appliance"]
    valid = samples(spark, data_dir).where(F.col("active_power") >= 0)
    counts = valid.groupBy(*key, floor_hour("ts").alias("hour"), "active_power").agg(F.count(F.lit(1)).alias("readings"))
    standby = values_at_ranks(counts, key, "active_power", {"standby_w": "0.05"}, weight="readings").select(*key, "standby_w")
    power, level = F.col("active_power"), F.col("standby_w")
    mean = lambda watts: F.sum(watts * F.col("readings")) / F.sum("readings")
    hours = counts.join(standby, key).groupBy(*key, "standby_w", "hour").agg(
        mean(F.when(power <= level, power).otherwise(0.0)).alias("at_standby"), mean(F.least(power, level)).alias("base"))
    return hours.groupBy(*key, F.to_date("hour").alias("date"), "standby_w").agg(
        (F.sum("at_standby") / 1000).alias("at_standby_kwh"), (F.sum("base") / 1000).alias("base_kwh"))


def approx_power_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartile and tail percentiles of valid active power per appliance.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    results combine across tasks; rank error is at most ``n / accuracy``.
    """
    s = samples(spark, data_dir).where(F.col("active_power").isNotNull())
    q = F.percentile_approx("active_power", [0.25, 0.5, 0.9, 0.99], accuracy)
    return s.groupBy("appliance").agg(q.alias("_q"), F.count(F.lit(1)).alias("n")).select(
        "appliance", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q90", "q99"])], "n")


def approx_active_houses_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct homes with valid total power per local day (HyperLogLog++)."""
    s = samples(spark, data_dir).where((F.col("appliance") == "total") & F.col("active_power").isNotNull())
    return s.groupBy(F.to_date("ts").alias("date")).agg(F.approx_count_distinct("house", 0.01).alias("n_houses"))


def approx_hourly_median_per_house(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each home's hourly mean total power."""
    w = widened(spark, data_dir).where(F.col("ap_total").isNotNull())
    return w.groupBy("house").agg(F.percentile_approx("ap_total", 0.5, accuracy).alias("median_w"),
                                  F.count(F.lit(1)).alias("n"))


EPOCH_TO_LOCAL_SQL = """
SELECT DISTINCT timestamp, epoch_ms(timestamp) + INTERVAL 9 HOUR AS ts FROM meter_readings"""

HOURLY_CHANNEL_MEAN_SQL = "WITH " + HOURLY_CTE + """
SELECT house, appliance, hour_start, ap_mean, rp_mean, n_samples FROM hourly"""

DENSE_HOURLY_GRID_SQL = "WITH " + HOURLY_CTE + """,
span AS (SELECT house, appliance, min(hour_start) AS lo, max(hour_start) AS hi FROM hourly GROUP BY ALL),
grid AS (SELECT house, appliance, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM span)
SELECT g.house, g.appliance, g.hour_start, h.ap_mean, h.rp_mean
FROM grid g LEFT JOIN hourly h USING (house, appliance, hour_start)"""

WIDEN_CHANNELS_SQL = "WITH " + WIDE_CTE + """
SELECT * FROM wide"""

CALENDAR_FEATURES_SQL = "WITH " + WIDE_CTE + """
SELECT house, datetime, datetime::DATE AS date, month(datetime)::INT AS month, day(datetime)::INT AS day,
       hour(datetime)::INT AS hour
FROM wide"""

ON_OFF_INDICATOR_SQL = "WITH " + WIDE_CTE + """
SELECT house, datetime,
  (coalesce(ap_tv > 15, false))::INT AS i_tv,
  (coalesce(ap_washing_machine > 15, false))::INT AS i_washing_machine,
  (coalesce(ap_rice_cooker > 15, false))::INT AS i_rice_cooker,
  (coalesce(ap_water_purifier > 15, false))::INT AS i_water_purifier,
  (coalesce(ap_microwave > 15, false))::INT AS i_microwave,
  (coalesce(ap_kimchi_fridge > 15, false))::INT AS i_kimchi_fridge
FROM wide"""

INGEST_METER_TREE_SQL = "WITH " + SAMPLES_CTE + """
SELECT house, date, channel_no, appliance, ts, active_power, reactive_power FROM samples"""

LOAD_STAGED_HOUSE_SQL = "WITH " + SAMPLES_CTE + """
SELECT house, date, channel_no, appliance, ts, active_power, reactive_power FROM samples WHERE house = '00000'"""

METER_PATH_COLUMNS_SQL = """
SELECT DISTINCT file_path, split_part(file_path, '/', 1) AS house,
       strptime(split_part(file_path, '/', 2), '%Y%m%d')::DATE AS date,
       regexp_extract(split_part(file_path, '/', 3), '^([^_]*)_', 1) AS channel_no,
       regexp_extract(split_part(file_path, '/', 3), '^[^_]*_([^.]*)\\.', 1) AS name,
       CASE regexp_extract(split_part(file_path, '/', 3), '^([^_]*)_', 1)
            WHEN '03' THEN 'fridge_1' WHEN '05' THEN 'fridge_2'
            ELSE regexp_extract(split_part(file_path, '/', 3), '^[^_]*_([^.]*)\\.', 1) END AS appliance
FROM meter_readings"""

QUARANTINE_BAD_READINGS_SQL = """
SELECT file_path, timestamp, active_power, reactive_power,
       CASE WHEN active_power IS NULL OR isnan(active_power) THEN 'missing'
            WHEN active_power < 0 THEN 'negative' WHEN active_power = 99999.99 THEN 'fault' END AS reason
FROM meter_readings
WHERE active_power IS NULL OR isnan(active_power) OR active_power < 0 OR active_power = 99999.99"""

DUPLICATE_READINGS_SQL = """
SELECT file_path, timestamp, count(*) AS n_rows,
       count(DISTINCT (coalesce(active_power::VARCHAR, 'null'), coalesce(reactive_power::VARCHAR, 'null'))) AS n_versions
FROM meter_readings GROUP BY ALL HAVING count(*) >= 2"""

LATE_READINGS_SQL = "WITH " + SAMPLES_CTE + """
SELECT file_path, timestamp, ts, date AS dir_date, ts::DATE AS sample_date,
       trunc(epoch_ms(ts - date::TIMESTAMP) / 60000.0)::BIGINT AS minutes_off
FROM samples WHERE ts::DATE <> date"""

UNKNOWN_CHANNELS_SQL = "WITH " + SAMPLES_CTE + """
SELECT house, channel_no, appliance, count(DISTINCT date) AS n_days, count(*) AS n_rows
FROM samples
WHERE appliance NOT IN ('total', 'TV', 'washing-machine', 'rice-cooker', 'water-purifier', 'microwave', 'kimchi-fridge')
GROUP BY ALL"""

METER_COVERAGE_REPORT_SQL = "WITH " + SAMPLES_CTE + """
SELECT house, appliance, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days_with_files,
       (max(date) - min(date) + 1 - count(DISTINCT date))::BIGINT AS days_missing, count(*) AS n_rows
FROM samples GROUP BY ALL"""

READING_GAPS_SQL = "WITH " + SAMPLES_CTE + """,
d AS (SELECT DISTINCT house, appliance, ts FROM samples),
p AS (SELECT *, lag(ts) OVER (PARTITION BY house, appliance ORDER BY ts) AS prev FROM d)
SELECT house, appliance, prev AS gap_start, ts AS gap_end, epoch_ms(ts - prev) / 60000.0 AS gap_minutes
FROM p WHERE prev IS NOT NULL AND epoch_ms(ts - prev) / 60000.0 > 60"""

SAMPLING_INTERVAL_REPORT_SQL = "WITH " + SAMPLES_CTE + """,
d AS (SELECT DISTINCT house, appliance, date, ts FROM samples),
p AS (SELECT *, epoch_ms(ts - lag(ts) OVER (PARTITION BY house, appliance, date ORDER BY ts)) / 1000.0 AS step FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY house, appliance, date ORDER BY step) AS rk,
             count(step) OVER (PARTITION BY house, appliance, date) AS n FROM p WHERE step IS NOT NULL)
SELECT house, appliance, date, (max(n) + 1)::BIGINT AS n_samples,
       max(CASE WHEN rk = (n + 1) // 2 THEN step END) AS median_step_s, max(step) AS max_step_s
FROM r GROUP BY ALL"""

STANDBY_POWER_SQL = "WITH " + SAMPLES_CTE + """,
r AS (SELECT house, appliance, active_power,
             row_number() OVER (PARTITION BY house, appliance ORDER BY active_power) AS rk,
             count(*) OVER (PARTITION BY house, appliance) AS n
      FROM samples WHERE active_power IS NOT NULL AND active_power >= 0)
SELECT house, appliance, max(CASE WHEN rk = greatest(1, ceil(n * 5 / 100.0)) THEN active_power END) AS p05_w,
       max(CASE WHEN rk = (n + 1) // 2 THEN active_power END) AS median_w, max(n) AS n
FROM r GROUP BY ALL"""

APPLIANCE_STANDBY_ENERGY_SQL = STANDBY_POWER_SQL.replace("SELECT house, appliance, max(CASE", ", standby AS (SELECT house, appliance, max(CASE", 1) + """),
hours AS (SELECT house, appliance, date_trunc('hour', ts) AS hour, p05_w AS standby_w,
                 avg(CASE WHEN active_power <= p05_w THEN active_power ELSE 0 END) AS at_standby, avg(least(active_power, p05_w)) AS base
          FROM samples JOIN standby USING (house, appliance) WHERE active_power >= 0 GROUP BY ALL)
SELECT house, appliance, hour::DATE AS date, standby_w, sum(at_standby) / 1000 AS at_standby_kwh, sum(base) / 1000 AS base_kwh
FROM hours GROUP BY ALL"""

APPLIANCE_USAGE_SESSIONS_SQL = "WITH " + SAMPLES_CTE + """,
d AS (SELECT DISTINCT file_path, timestamp, active_power, reactive_power FROM meter_readings),
s AS (SELECT split_part(file_path, '/', 1) AS house,
             CASE regexp_extract(split_part(file_path, '/', 3), '^([^_]*)_', 1)
               WHEN '03' THEN 'fridge_1' WHEN '05' THEN 'fridge_2'
               ELSE regexp_extract(split_part(file_path, '/', 3), '^[^_]*_([^.]*)\\.', 1) END AS appliance,
             epoch_ms(timestamp) + INTERVAL 9 HOUR AS ts, active_power
      FROM d WHERE active_power IS NOT NULL AND NOT isnan(active_power)),
o AS (SELECT *, active_power > 15 AS on_,
             lag(active_power > 15) OVER w AS prev_on, lag(ts) OVER w AS prev_ts
      FROM s WHERE appliance <> 'total'
      WINDOW w AS (PARTITION BY house, appliance ORDER BY ts, active_power)),
m AS (SELECT *, CASE WHEN on_ AND (prev_ts IS NULL OR NOT prev_on OR ts - prev_ts > INTERVAL 10 MINUTE)
                     THEN 1 ELSE 0 END AS start FROM o),
g AS (SELECT *, sum(start) OVER (PARTITION BY house, appliance ORDER BY ts, active_power
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m)
SELECT house, appliance, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_samples, avg(active_power) AS mean_w
FROM g WHERE on_ GROUP BY house, appliance, sid"""
