"""Hourly resampling of meter samples: means, dense grids and the wide table.

Raw samples are aggregated to hours first, with Spark's partial (map-side)
aggregation, so a high-rate meter shrinks to one row per hour before any
shuffle by house. All per-series work after that runs on hourly rows, whose
count per series is bounded by its time span rather than its sample rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.catalogue import CHANNELS, TOTAL, ap, rp
from wattline.functions.timefn import floor_hour, micros_to_ntz

def one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def hourly_channel_mean(samples: DataFrame, keys: tuple[str, ...] = ("house", "appliance")) -> DataFrame:
    """Mean active/reactive power per series and clock hour ``[h, h+1)``.

    ``samples`` are labelled samples (``ts`` local, NaN already NULL). Bins are
    chosen by ``ts``; NULL powers are skipped by the means but every sample
    counts in ``n_samples``. Only hours holding a sample appear.
    """
    return (
        samples.groupBy(*keys, floor_hour("ts").alias("hour_start"))
        .agg(
            F.avg("active_power").alias("ap_mean"),
            F.avg("reactive_power").alias("rp_mean"),
            F.count(F.lit(1)).alias("n_samples"),
        )
    )


def densify(hourly: DataFrame, keys: list[str], time_col: str, value_cols: list[str]) -> DataFrame:
    """Put each series on a gap-free hourly grid from its first to its last hour.

    Every present hour emits itself plus the missing hours up to the next
    present hour of its series (found with ``lead``), so the grid is built in
    one window pass without a join. Missing hours carry NULL values.
    ``hourly`` must hold at most one row per series and hour.
    """
    w = Window.partitionBy(*keys).orderBy(time_col)
    nxt = F.lead(time_col).over(w)
    last_slot = F.coalesce(nxt - one_hour(), F.col(time_col))
    with_next = hourly.select(*keys, time_col, *value_cols, last_slot.alias("_last"))
    exploded = with_next.select(
        *keys, *value_cols, time_col,
        F.explode(F.sequence(F.col(time_col), F.col("_last"), one_hour())).alias("_slot"),
    )
    present = F.col("_slot") == F.col(time_col)
    return exploded.select(
        *keys,
        F.col("_slot").alias(time_col),
        *[F.when(present, F.col(c)).alias(c) for c in value_cols],
    )


def dense_hourly_grid(hourly: DataFrame) -> DataFrame:
    """Hourly means of every (house, appliance) on its gap-free hourly grid."""
    return densify(hourly, ["house", "appliance"], "hour_start", ["ap_mean", "rp_mean"])


def _avg_where(cond: Column, value: str) -> Column:
    return F.avg(F.when(cond, F.col(value)))


def widen_channels(samples: DataFrame, channels: list[tuple[str, str]] | None = None) -> DataFrame:
    """One hourly row per house on its total channel's dense grid, channels side by side.

    A single conditional aggregate over raw samples computes all channel means
    per (house, hour), so the samples are scanned and shuffled once. The grid
    spans each house's first to last total hour; appliance hours outside it
    are dropped, and hours inside it with no sample become NULL rows.
    """
    channels = CHANNELS if channels is None else channels
    labels = [label for label, _ in channels]
    app = F.col("appliance")
    aggs = [F.max(F.when(app == TOTAL, F.lit(1))).alias("_has_total")]
    for label, suffix in channels:
        aggs += [
            _avg_where(app == label, "active_power").alias(ap(suffix)),
            _avg_where(app == label, "reactive_power").alias(rp(suffix)),
        ]
    per_hour = (
        samples.where(app.isin(labels))
        .groupBy("house", floor_hour("ts").alias("datetime"))
        .agg(*aggs)
    )
    return _on_total_grid(per_hour, channels)


def _on_total_grid(per_hour: DataFrame, channels: list[tuple[str, str]]) -> DataFrame:
    """Put wide hours, of which ``_has_total`` marks those with a total, on each house's dense grid of total hours."""
    span = Window.partitionBy("house")
    total_hour = F.when(F.col("_has_total") == 1, F.col("datetime"))
    bounded = per_hour.select(
        "*",
        F.min(total_hour).over(span).alias("_lo"),
        F.max(total_hour).over(span).alias("_hi"),
    ).where(F.col("datetime").between(F.col("_lo"), F.col("_hi")))
    value_cols = [c for _, s in channels for c in (ap(s), rp(s))]
    return densify(bounded.select("house", "datetime", *value_cols), ["house"], "datetime", value_cols)


def hourly_sums(samples: DataFrame, keys: tuple[str, ...] = ("house", "appliance")) -> DataFrame:
    """Sums and counts of both powers per series and clock hour; ``micros`` is the local time of a sample as a number.

    Unlike means, they can be added up when more samples of an hour arrive later.
    """
    hour = F.col("micros") - F.pmod("micros", F.lit(3_600_000_000))
    sums = samples.groupBy(*keys, hour.alias("micros")).agg(
        F.sum("active_power").alias("ap_sum"), F.count("active_power").alias("ap_n"),
        F.sum("reactive_power").alias("rp_sum"), F.count("reactive_power").alias("rp_n"))
    return sums.withColumn("hour_start", micros_to_ntz("micros")).drop("micros")


def widen_sums(sums: DataFrame, channels: list[tuple[str, str]] | None = None) -> DataFrame:
    """The table that :func:`widen_channels` makes of samples, from :func:`hourly_sums` of any number of their parts."""
    channels = CHANNELS if channels is None else channels
    app = F.col("appliance")
    aggs = [F.max(F.when(app == TOTAL, F.lit(1))).alias("_has_total")]
    for label, suffix in channels:
        part = lambda value: F.sum(F.when(app == label, F.col(value)))
        aggs += [F.try_divide(part("ap_sum"), part("ap_n")).alias(ap(suffix)), F.try_divide(part("rp_sum"), part("rp_n")).alias(rp(suffix))]
    known = sums.where(app.isin([label for label, _ in channels]))
    return _on_total_grid(known.groupBy("house", F.col("hour_start").alias("datetime")).agg(*aggs), channels)
