"""Periods of steady daily energy: where the level of a home's consumption lastingly changes.

A series is cut so that the squared deviations from each period's mean, plus a price for each period, are as
small as possible. The price follows from how much neighbouring days differ, so restless homes need a larger change.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

LEAST_DAYS = 7


def period_starts(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where the periods of the cheapest division start.

    On equal cost, fewer periods win, then the earlier first cut. Costs count as equal when they differ by less than rounding may.
    """
    n = len(values)
    if n < 2 * least:
        return [0] if n else []
    x = values - np.median(values)
    price = np.mean(np.diff(values) ** 2) * np.log(n)
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x**2))
    equal = 1e-11 * squares[-1]
    # The best division of all days from i on: its cost, its number of periods and the end of its first period.
    cost, periods, end = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for i in range(n - least, -1, -1):
        stops = np.append(np.arange(i + least, n - least + 1), n)
        within = squares[stops] - squares[i] - (sums[stops] - sums[i]) ** 2 / (stops - i)
        total = np.maximum(within, 0) + price + cost[stops]
        ties = stops[total <= total.min() + equal]
        best = ties[np.argmin(periods[ties])]
        cost[i], periods[i], end[i] = total[stops == best][0], periods[best] + 1, best
    starts = [0]
    while end[starts[-1]] < n:
        starts.append(int(end[starts[-1]]))
    return starts


def steady_periods(days: DataFrame, least: int = LEAST_DAYS) -> DataFrame:
    """The periods of each house from its days (house, date, energy_kwh): first and last day, days, mean and change.

    A group holds one row per day of a home, so its size is bounded by the years on record.
    """

    def divide(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("date")
        starts = period_starts(group["energy_kwh"].to_numpy(), least)
        stops = [*starts[1:], len(group)]
        means = pd.Series([group["energy_kwh"].iloc[a:b].mean() for a, b in zip(starts, stops, strict=True)])
        return pd.DataFrame({
            "house": group["house"].iloc[0],
            "start_date": group["date"].iloc[starts].to_numpy(),
            "end_date": group["date"].iloc[[b - 1 for b in stops]].to_numpy(),
            "n_days": [b - a for a, b in zip(starts, stops, strict=True)],
            "mean_kwh": means,
            "change_kwh": means.diff().astype(object).where(means.diff().notna(), None),
        })

    return days.select("house", "date", "energy_kwh").groupBy("house").applyInPandas(
        divide, "house string, start_date date, end_date date, n_days bigint, mean_kwh double, change_kwh double")
