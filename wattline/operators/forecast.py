"""Ridge regression on earlier days only, for hourly and daily energy series.

Every forecast has a cutoff day and comes from models fitted on all rows before that
day. Fitting sums the normal equations (``X'X`` and ``X'y``) per day on the
executors; running totals over the days then give the models of every cutoff, so no
training row is copied per cutoff.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.impute import value_at_offset

WEEK_SECONDS = 7 * 86_400


def damped(value: Column | str, unit: float) -> Column:
    """``value`` on a scale that is linear below ``unit`` and logarithmic above.

    Meter faults put huge spikes into a few hourly means. On this scale they count for
    little, so that models can be fitted on every row.
    """
    return F.asinh(F.col(value) / unit if isinstance(value, str) else value / unit)


def undamped(value: Column, unit: float) -> Column:
    """The power or energy that :func:`damped` took to ``value``, 0 where that is negative."""
    return F.greatest(F.sinh(value) * unit, F.lit(0.0))


def median_of(values: Column) -> Column:
    """The median of an array's non-null values; NULL when there are none."""
    known = F.array_sort(F.array_compact(values))
    n = F.size(known)
    return F.when(n > 0, (F.get(known, ((n - 1) / 2).cast("int")) + F.get(known, (n / 2).cast("int"))) / 2)


def weekly_lags(df: DataFrame, value: str, weeks: int = 4, keys: list[str] | None = None,
                time_col: str = "datetime") -> DataFrame:
    """Add ``lag_w1``, ``value`` one week earlier, and ``lag_median``, its median 1 to ``weeks`` weeks earlier."""
    offsets = {f"lag_w{k}": -k * WEEK_SECONDS for k in range(1, weeks + 1)}
    out = value_at_offset(df, value, offsets, keys, time_col)
    return out.withColumn("lag_median", median_of(F.array(*offsets))).drop(*list(offsets)[1:])


def fit_before_each_day(rows: DataFrame, features: list[str], label: str, day: str, slot: str,
                        ridge: float = 1.0) -> DataFrame:
    """``(fit_day, fit_slot, coef)``: models of ``label ~ 1 + features`` from the rows of earlier days.

    Each ``slot`` (an integer column, such as the hour) has its own model, drawn towards
    the model of all slots, which is drawn towards 0; ``ridge`` is how many rows
    that pull weighs. So one rule serves histories of any length. The days run from the first one in
    ``rows`` to the day after the last. Rows without a label teach nothing; features must not be NULL.

    The sums that reach the driver are one small row per day and slot: their number
    grows with the calendar, not with the homes.
    """
    x = [F.lit(1.0), *[F.col(f).cast("double") for f in features]]
    p = len(x)
    upper = np.triu_indices(p)
    products = [x[i] * x[j] for i, j in zip(*upper)] + [a * F.col(label) for a in x]
    known = [F.coalesce(F.sum(F.when(F.col(label).isNotNull(), c)), F.lit(0.0)) for c in products]
    sums = rows.groupBy(F.unix_date(day).alias("day"), F.col(slot).alias("slot")).agg(F.array(*known).alias("sums")).collect()
    schema = "fit_day date, fit_slot int, coef array<double>"
    if not sums:
        return rows.sparkSession.createDataFrame([], schema)
    days, slots = np.array([r["day"] for r in sums]), np.array([r["slot"] for r in sums])
    first, names = days.min(), np.unique(slots)
    total = np.zeros((days.max() - first + 2, len(names), len(products)))
    total[days - first + 1, np.searchsorted(names, slots)] = [r["sums"] for r in sums]
    total = total.cumsum(axis=0)

    coef = _ridge(total, _ridge(total.sum(axis=1, keepdims=True), 0.0, p, ridge), p, ridge)
    dates = np.datetime64(0, "D") + first + np.arange(len(total))
    table = [(d, int(s), c.tolist()) for d, of_day in zip(dates.tolist(), coef) for s, c in zip(names, of_day)]
    return rows.sparkSession.createDataFrame(table, schema)


def forecast_from_earlier_days(rows: DataFrame, features: list[str], label: str, day: str, slot: str, cutoff: str,
                               out: str, ridge: float = 1.0) -> DataFrame:
    """Add ``out``: the forecast of ``label`` by a model of all rows whose ``day`` is before the row's own ``cutoff``.

    A cutoff lies at most one day after the last day. Without any earlier row the forecast is 0. See :func:`fit_before_each_day` for ``slot`` and ``ridge``.
    """
    fits = fit_before_each_day(rows, features, label, day, slot, ridge)
    on = (F.col(cutoff) == F.col("fit_day")) & (F.col(slot) == F.col("fit_slot"))
    forecast = F.col("coef")[0]
    for i, f in enumerate(features, start=1):
        forecast = forecast + F.col("coef")[i] * F.col(f)
    return rows.join(fits, on, "left").select(*rows.columns, F.coalesce(forecast, F.lit(0.0)).alias(out))


def fit_without_each(rows: DataFrame, features: list[str], label: str, unit: str, slot: str, ridge: float = 1.0) -> DataFrame:
    """``(fit_unit, fit_slot, coef)``: for each ``unit``, models of ``label ~ 1 + features`` from the rows of all others.

    Features and label are whole numbers. So sums are exact, and taking a unit's own sums from those of all leaves
    no trace of it. For ``slot`` and ``ridge`` see :func:`fit_before_each_day`. ``coef`` is NULL where no
    other unit has a label. Each unit is solved on the executors; only the sums per slot reach the driver.
    """
    x = [F.lit(1), *[F.col(f) for f in features]]
    p = len(x)
    upper = np.triu_indices(p)
    products = [x[i] * x[j] for i, j in zip(*upper)] + [a * F.col(label) for a in x]
    parts = rows.groupBy(F.col(unit).alias("fit_unit"), F.col(slot).alias("fit_slot")).agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col(label).isNotNull(), c).cast("long")), F.lit(0).cast("long")) for c in products]).alias("sums"))
    slots = sorted(r[0] for r in rows.select(slot).distinct().collect())
    own = parts.groupBy("fit_unit").agg(F.map_from_entries(F.collect_list(F.struct("fit_slot", "sums"))).alias("sums"))
    total = np.zeros((len(slots), len(products)), np.int64)
    for r in parts.groupBy("fit_slot").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(len(products))]).alias("sums")).collect():
        total[slots.index(r["fit_slot"])] = r["sums"]

    def solve(batches):
        for batch in batches:
            coefs = []
            for sums in batch["sums"]:
                rest = total.copy()
                for s, values in sums.items():
                    rest[slots.index(s)] -= values
                prior = _ridge(rest.sum(axis=0, keepdims=True), 0.0, p, ridge)
                coefs.append(list(_ridge(rest, prior, p, ridge)) if rest[:, 0].any() else [None] * len(slots))
            yield batch[["fit_unit"]].assign(fits=[[{"fit_slot": s, "coef": c} for s, c in zip(slots, of_unit)] for of_unit in coefs])

    kind = rows.schema[unit].dataType.simpleString()
    return own.mapInPandas(solve, f"fit_unit {kind}, fits array<struct<fit_slot: int, coef: array<double>>>").select("fit_unit", F.inline("fits"))


def _ridge(sums: np.ndarray, prior: np.ndarray | float, p: int, ridge: float) -> np.ndarray:
    """Solve normal equations given as rows of sums (``X'X`` above its diagonal, then ``X'y``), drawn towards ``prior``."""
    upper = np.triu_indices(p)
    xx = np.zeros((*sums.shape[:-1], p, p))
    xx[..., upper[0], upper[1]] = xx[..., upper[1], upper[0]] = sums[..., : len(upper[0])]
    return np.linalg.solve(xx + ridge * np.eye(p), (sums[..., len(upper[0]) :] + ridge * prior)[..., None])[..., 0]
