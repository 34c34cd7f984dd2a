"""Weather observations: typing, de-duplication, coverage audits and the join.

Exported weather arrives as text rows, one per row of a station's daily page.
Most days have 24 rows on the hour; over-full days add off-hour special
observations, and short days miss hours. Every function keys on
``(station, date)``, so work partitions by station-day and no station or day
ever has to fit in one task beyond its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.catalogue import CSV_MISSING_MARKERS, WEATHER_RAW_COLUMNS
from wattline.functions.timefn import floor_hour, ntz_seconds, parse_clock
from wattline.functions.units import digits_to_int, first_unsigned_decimal, is_missing_text, signed_decimal

def one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")

# Typed clean-weather columns, in output order (after ``station``).
CLEAN_COLUMNS = [
    "Datetime", "hour", "temp_int", "dew_point_int", "humidity_int", "condition_cat",
    "wind_direction_cat", "wind_speed_int", "wind_gust_int", "pressure_float",
]
# Weather columns a house-hour receives from the join, in feature-table order.
JOINED_COLUMNS = CLEAN_COLUMNS[1:]

DAY = ["station", "date"]


def parse_observations(raw: DataFrame) -> DataFrame:
    """Add ``Datetime`` (page date + 12-hour clock), ``hour`` and ``minute``."""
    dt = parse_clock("date", "obs_time")
    return raw.withColumn("Datetime", dt).withColumn("hour", F.hour("Datetime")).withColumn(
        "minute", F.minute("Datetime"))


def classify(n_rows: Column) -> Column:
    """Day class from a row count: under / exact / over 24."""
    return F.when(n_rows < 24, "under").when(n_rows == 24, "exact").otherwise("over")


def with_day_class(raw: DataFrame) -> DataFrame:
    """Attach each row's station-day row count ``n_day`` and ``day_class``."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*DAY))
    return raw.withColumn("n_day", n).withColumn("day_class", classify(F.col("n_day")))


def day_coverage(raw: DataFrame) -> DataFrame:
    """Rows, distinct clock texts and class per station-day."""
    return raw.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("obs_time").alias("n_times"),
    ).withColumn("day_class", classify(F.col("n_rows")))


def rows_of_day_class(raw: DataFrame, day_class: str) -> DataFrame:
    """Every raw row, unchanged, of the station-days in ``day_class``."""
    if day_class not in ("under", "exact", "over"):
        raise ValueError(f"unknown day class {day_class!r}")
    return with_day_class(raw).where(F.col("day_class") == day_class).select(*raw.columns)


def readings_per_hour(raw: DataFrame) -> DataFrame:
    """Observations per clock hour on over-full station-days."""
    over = parse_observations(with_day_class(raw).where(F.col("day_class") == "over"))
    return over.groupBy(*DAY, "hour").agg(F.count(F.lit(1)).alias("n_obs"))


def _first_in_hour_order(columns: list[str]) -> list[Column]:
    order = [F.col("row_no").asc(), F.col("obs_time").asc()]
    order += [F.col(c).asc_nulls_first() for c in columns if c not in ("row_no", "obs_time")]
    return order


def first_per_hour(raw: DataFrame) -> DataFrame:
    """The first row (smallest ``row_no``) in each clock hour of over-full days."""
    over = parse_observations(with_day_class(raw).where(F.col("day_class") == "over"))
    w = Window.partitionBy(*DAY, "hour").orderBy(*_first_in_hour_order(WEATHER_RAW_COLUMNS))
    return (
        over.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("station", "date", "hour", *[c for c in WEATHER_RAW_COLUMNS if c not in ("station", "date")])
    )


def typed_columns(df: DataFrame, dew_point_source: str = "dew_point") -> list[Column]:
    """Typed clean-weather columns from parsed raw text columns."""
    return [
        F.col("Datetime"),
        F.hour("Datetime").alias("hour"),
        digits_to_int("temperature").alias("temp_int"),
        digits_to_int(dew_point_source).alias("dew_point_int"),
        digits_to_int("humidity").alias("humidity_int"),
        F.col("sky_condition").alias("condition_cat"),
        F.col("wind").alias("wind_direction_cat"),
        digits_to_int("wind_speed").alias("wind_speed_int"),
        digits_to_int("wind_gust").alias("wind_gust_int"),
        first_unsigned_decimal("pressure").alias("pressure_float"),
    ]


def clean_rows(raw: DataFrame) -> DataFrame:
    """Parsed raw rows kept by the cleaning rule, with their ``row_no``.

    Over-full station-days keep the first row of each clock hour; other days
    keep every row, repeats included. One shuffle by station-day serves the
    day count and the per-hour ranking.
    """
    parsed = parse_observations(with_day_class(raw))
    w = Window.partitionBy(*DAY, "hour").orderBy(*_first_in_hour_order(WEATHER_RAW_COLUMNS))
    rank = F.when(F.col("day_class") == "over", F.row_number().over(w)).otherwise(F.lit(1))
    return parsed.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def clean_weather(raw: DataFrame, dew_point_source: str = "dew_point", keep_row_no: bool = False,
                  keep_date: bool = False) -> DataFrame:
    """Typed hourly observations per station (see :func:`clean_rows`).

    ``keep_row_no`` and ``keep_date`` keep the source row number and page
    date, which joins and incremental rebuilds key on.
    """
    kept = clean_rows(raw)
    extra = [F.col("row_no")] if keep_row_no else []
    extra += [F.col("date")] if keep_date else []
    return kept.select(F.col("station"), *typed_columns(kept, dew_point_source), *extra)


def signed_clean_weather(raw: DataFrame) -> DataFrame:
    """The rows of :func:`clean_weather` with signed decimal values, so that degrees below zero stay below zero."""
    kept, measures = clean_rows(raw), ["temperature", "dew_point", "humidity", "wind_speed", "wind_gust", "pressure"]
    value = {c: signed_decimal(c).alias(c) for c in measures}
    return kept.select(
        "station", "Datetime", "hour", value["temperature"], value["dew_point"], value["humidity"],
        F.col("sky_condition").alias("condition_cat"), F.col("wind").alias("wind_direction_cat"),
        value["wind_speed"], value["wind_gust"], value["pressure"])


def drop_incomplete_rows(raw: DataFrame, markers: list[str] | None = None) -> DataFrame:
    """Rows with every cell present; blanks and missing markers count as missing."""
    markers = CSV_MISSING_MARKERS if markers is None else markers
    ok = None
    for c in raw.columns:
        cell = F.col(c).cast("string")
        present = ~is_missing_text(cell, markers)
        ok = present if ok is None else ok & present
    return raw.where(ok)


# --- coverage audit -------------------------------------------------------------

def expected_slots(raw: DataFrame, classes: tuple[str, ...] = ("under", "over")) -> DataFrame:
    """24 hourly slots from the earliest observation of each audited station-day."""
    parsed = parse_observations(with_day_class(raw).where(F.col("day_class").isin(list(classes))))
    t0 = parsed.groupBy(*DAY).agg(F.min("Datetime").alias("t0"))
    return t0.select(
        *DAY, F.explode(F.sequence(F.col("t0"), F.col("t0") + F.expr("INTERVAL 23 HOURS"), one_hour())).alias("slot"))


def reconcile_short_days(raw: DataFrame) -> DataFrame:
    """Expected slots vs observed times on short days, tagged by side."""
    expected = expected_slots(raw, ("under",)).select("station", F.col("slot").alias("Datetime")).distinct()
    observed = (
        parse_observations(with_day_class(raw).where(F.col("day_class") == "under"))
        .select("station", "Datetime").distinct()
    )
    joined = expected.withColumn("_l", F.lit(True)).join(
        observed.withColumn("_r", F.lit(True)), ["station", "Datetime"], "full")
    side = F.when(F.col("_l") & F.col("_r"), "both").when(F.col("_l"), "left_only").otherwise("right_only")
    return joined.select("station", "Datetime", F.coalesce(side, F.lit("right_only")).alias("side"))


def weather_gap_report(raw: DataFrame) -> DataFrame:
    """Missing hourly slots of short and over-full station-days, by the coded rules.

    Short-day slots must be matched by an exact observation time on a short
    day of the same station; over-full-day slots by any observation in the
    same calendar date and hour on an over-full day of the same station.
    Slots start at each day's earliest observation, so they may spill into
    the next day.
    """
    parsed = parse_observations(with_day_class(raw).where(F.col("day_class") != "exact"))
    t0 = parsed.groupBy(*DAY, "day_class").agg(F.min("Datetime").alias("t0"))
    slots = t0.select(
        "station", "day_class",
        F.explode(F.sequence(F.col("t0"), F.col("t0") + F.expr("INTERVAL 23 HOURS"), one_hour())).alias("Datetime"),
    )
    short_seen = parsed.where(F.col("day_class") == "under").select("station", "Datetime").distinct()
    over_seen = (
        parsed.where(F.col("day_class") == "over")
        .select("station", floor_hour("Datetime").alias("_hour")).distinct()
    )
    short_gaps = slots.where(F.col("day_class") == "under").join(short_seen, ["station", "Datetime"], "left_anti")
    over_gaps = (
        slots.where(F.col("day_class") == "over")
        .withColumn("_hour", floor_hour("Datetime"))
        .join(over_seen, ["station", "_hour"], "left_anti")
    )
    return short_gaps.select("station", "Datetime").unionByName(over_gaps.select("station", "Datetime")).distinct()


def midnight_gap_audit(raw: DataFrame) -> DataFrame:
    """Corrected audit: each observed day's 24 clock hours from midnight, by hour."""
    parsed = parse_observations(raw)
    days = parsed.select("station", F.to_date("Datetime").alias("_d")).distinct()
    slots = days.select(
        "station",
        F.explode(F.sequence(
            F.col("_d").cast("timestamp_ntz"),
            F.col("_d").cast("timestamp_ntz") + F.expr("INTERVAL 23 HOURS"), one_hour())).alias("slot"),
    )
    seen = parsed.select("station", floor_hour("Datetime").alias("slot")).distinct()
    return slots.join(seen, ["station", "slot"], "left_anti")


# --- join onto house-hours ---------------------------------------------------------

def one_per_hour(weather: DataFrame) -> DataFrame:
    """One weather row per (station, Datetime): smallest ``row_no``, then smallest temperature.

    ``weather`` is clean weather with ``row_no`` kept. Identical rows count
    once; remaining ties are broken on the other columns so the choice is
    deterministic.
    """
    order = [F.col("row_no").asc(), F.col("temp_int").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in JOINED_COLUMNS if c != "temp_int"]
    w = Window.partitionBy("station", "Datetime").orderBy(*order)
    return weather.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank", "row_no")


def weather_join(hours: DataFrame, households: DataFrame, weather: DataFrame) -> DataFrame:
    """Attach each house's station weather observed on the exact hour.

    ``hours`` has ``house`` and ``datetime``; ``weather`` is clean weather
    with ``row_no``. The household dimension and the per-station hourly
    weather are joined by key; Spark's adaptive execution turns either join
    into a broadcast only when the runtime size of that side is below the
    broadcast threshold, so nothing unbounded is ever broadcast.
    Off-hour observations never match. Houses without a known station keep
    NULL weather.
    """
    stations = households.select("house", "station").where(F.col("station").isNotNull()).dropDuplicates(["house"])
    wx = one_per_hour(weather).select(
        "station", F.col("Datetime").alias("datetime"), *[F.col(c) for c in JOINED_COLUMNS])
    with_station = hours.join(stations, "house", "left")
    out = with_station.join(wx, ["station", "datetime"], "left")
    return out.select(*hours.columns, *JOINED_COLUMNS)


# --- complete hourly weather -------------------------------------------------------

def fill_hours(observed: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per station and clock hour, each column filled from the observation nearest in time that has it.

    ``observed`` is clean weather with ``row_no``; ``spans`` holds ``station``, ``first`` and ``last`` hours to cover besides those of the
    observations. At equal distance the earlier observation counts; at one time the smallest ``row_no``, then the smallest
    value. ``N/A`` texts are missing. Stations without any observation give no row. Each station's hours and
    observations are scanned once in each direction; their number grows with its time span only.
    """
    columns = [c for c in JOINED_COLUMNS if c != "hour"]
    known = {c: F.when(F.col(c) != "N/A", F.col(c)) if c.endswith("_cat") else F.col(c) for c in columns}
    values = observed.select("station", "Datetime", *[F.when(v.isNotNull(), F.struct("row_no", v.alias("value"))).alias(c) for c, v in known.items()])
    own = observed.select("station", floor_hour("Datetime").alias("first"), F.lit(True).alias("seen")).withColumn("last", F.col("first"))
    covered = own.unionByName(spans.select("station", "first", "last", F.lit(False).alias("seen"))).groupBy("station").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.bool_or("seen").alias("seen"))
    slots = covered.where("seen").select("station", F.explode(F.sequence("first", "last", one_hour())).alias("Datetime"))
    times = values.withColumn("_slot", F.lit(False)).unionByName(slots.withColumn("_slot", F.lit(True)), allowMissingColumns=True)
    times = times.groupBy("station", "Datetime").agg(F.bool_or("_slot").alias("_slot"), *[F.min(c).alias(c) for c in columns])
    times = times.withColumn("_t", ntz_seconds("Datetime")).select(
        "station", "Datetime", "_slot", "_t", *[F.when(F.col(c).isNotNull(), F.struct("_t", f"{c}.value")).alias(c) for c in columns])
    up_to_now = lambda order: Window.partitionBy("station").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    near = times.select("station", "Datetime", "_slot", "_t",
                        *[F.last(c, ignorenulls=True).over(up_to_now(F.col("_t"))).alias(f"_before_{c}") for c in columns],
                        *[F.last(c, ignorenulls=True).over(up_to_now(F.col("_t").desc())).alias(f"_after_{c}") for c in columns])

    def nearest(c: str) -> Column:
        before, after = F.col(f"_before_{c}"), F.col(f"_after_{c}")
        later = before.isNull() | (after["_t"] - F.col("_t") < F.col("_t") - before["_t"])
        return F.when(later, after["value"]).otherwise(before["value"]).alias(c)

    return near.where("_slot").select("station", "Datetime", F.hour("Datetime").alias("hour"), *[nearest(c) for c in columns])


def missing_hours(days: DataFrame, observed: DataFrame) -> DataFrame:
    """``days`` (with ``station`` and ``date`` as ``yyyyMMdd``) that lack weather in some clock hours, with their number as ``missing_hours``.

    The hours of a day are the bits of one number, so that days are never expanded into hours.
    """
    hours = observed.groupBy("station", F.date_format("Datetime", "yyyyMMdd").alias("date")).agg(
        F.bit_or(F.expr("shiftleft(1, hour(Datetime))")).alias("_hours"))
    found = days.join(hours, ["station", "date"], "left").withColumn("missing_hours", F.lit(24) - F.bit_count(F.coalesce("_hours", F.lit(0))))
    return found.where("missing_hours > 0").drop("_hours")
