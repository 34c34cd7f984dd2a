"""Steady periods, drift of features and signed weather values against brute force."""

from __future__ import annotations

import collections
import math
import os
import re

import numpy as np
import pytest

from tests.conftest import data_root
from wattline.operators.drift import distribution_distances
from wattline.operators.periods import period_starts
from wattline.plans import energy_jobs, feature_jobs, weather_jobs
from wattline.plans.common import merged_clean_weather, merged_raw_weather, work_dir


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def divisions(start, n, least):
    """All ways to cut the days from `start` on, as lists of starts."""
    yield [start]
    for cut in range(start + least, n - least + 1):
        for rest in divisions(cut, n, least):
            yield [start, *rest]


def test_periods_are_the_cheapest_division():
    rng = np.random.default_rng(6)
    series = [np.array([1.0] * 10 + [5.0] * 12), np.full(30, 5.1), np.zeros(0), np.ones(13), np.array([0.0] * 7 + [9.0] * 7)]
    series += [rng.normal(size=n) + np.repeat(rng.integers(0, 6, 5), 7)[:n] for n in (7, 14, 21, 30, 33, 35) for _ in range(5)]
    for x in series:
        n = len(x)
        price = np.mean(np.diff(x) ** 2) * math.log(n) if n > 1 else 0
        cost = lambda starts: sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + price for a, b in zip(starts, [*starts[1:], n], strict=True))
        want = min(divisions(0, n, 7), key=lambda s: (round(cost(s), 9), len(s), s)) if n else []
        assert period_starts(x) == want


def test_periods_hold_every_full_day_once(spark, odd):
    days = collections.defaultdict(dict)
    for r in energy_jobs.daily_energy(spark, odd).where("hours_with_data = 24").collect():
        days[r["house"]][r["date"]] = r["energy_kwh"]
    periods = collections.defaultdict(list)
    for r in energy_jobs.consumption_periods(spark, odd).orderBy("start_date").collect():
        periods[r["house"]].append(r)
    assert periods and set(periods) == set(days)
    for house, found in periods.items():
        inside = [[e for d, e in days[house].items() if r["start_date"] <= d <= r["end_date"]] for r in found]
        assert [len(x) for x in inside] == [r["n_days"] for r in found] and sum(map(len, inside)) == len(days[house])
        assert [r["mean_kwh"] for r in found] == pytest.approx([np.mean(x) for x in inside])
        assert found[0]["change_kwh"] is None
        assert [r["change_kwh"] for r in found[1:]] == pytest.approx(np.diff([r["mean_kwh"] for r in found]).tolist())


def check_distances(report, saved, new, names):
    got = {r["column_name"]: r for r in report.collect()}
    assert set(got) == set(names)
    for name, row in got.items():
        sides = [[r[name] for r in side] for side in (saved, new)]
        known = [[x for x in side if x is not None and x == x] for side in sides]
        assert [row["n_saved"], row["n_new"]] == [len(x) for x in known]
        for side, values, share in zip(sides, known, (row["null_share_saved"], row["null_share_new"]), strict=True):
            assert share == (pytest.approx(1 - len(values) / len(side)) if side else None)
        if not all(known):
            assert row["distance"] is None
        elif isinstance(known[0][0], str):
            shares = [collections.Counter(x) for x in known]
            assert row["distance"] == pytest.approx(sum(abs(shares[0][t] / len(known[0]) - shares[1][t] / len(known[1])) for t in {*known[0], *known[1]}) / 2)
        else:
            a, b = map(np.sort, known)
            at = np.concatenate([a, b])
            assert row["distance"] == pytest.approx(np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max())


def test_feature_drift(spark, odd):
    saved, new = feature_jobs._features(spark, odd).collect(), feature_jobs.hourly_power_with_weather_all_houses(spark, odd).collect()
    names = [c for c in new[0].asDict() if c.startswith(("ap_", "rp_")) or c.endswith(("_int", "_float", "_cat"))]
    assert len(names) == 22
    check_distances(feature_jobs.feature_drift_report(spark, odd), saved, new, names)


def test_drift_of_empty_and_odd_columns(spark):
    table = lambda rows: spark.createDataFrame(rows, "a double, b int, c string")
    saved = [(1.0, None, "x"), (float("nan"), None, ""), (-0.0, None, None), (float("inf"), None, "x")]
    for new in ([(0.0, 3, "y"), (2.0, 4, "x")], []):
        report = distribution_distances(table(saved), table(new), ["a", "b"], ["c"], work_dir(spark, "drift-test"))
        check_distances(report, table(saved).collect(), table(new).collect(), ["a", "b", "c"])


def test_signed_weather_keeps_the_rows_of_clean_weather(spark, odd):
    signed = weather_jobs.signed_clean_weather(spark, odd)
    assert signed.columns == ["station", "Datetime", "hour", "temperature", "dew_point", "humidity", "condition_cat", "wind_direction_cat", "wind_speed", "wind_gust", "pressure"]
    digits = lambda v: None if v is None else int(re.sub(r"\D", "", f"{v:g}"))
    shown = lambda r: (r["station"], r["Datetime"], r["condition_cat"] or "", r["wind_direction_cat"] or "")
    got = collections.Counter((*shown(r), digits(r["temperature"]), digits(r["humidity"]), r["pressure"]) for r in signed.collect())
    want = collections.Counter((*shown(r), r["temp_int"], r["humidity_int"], r["pressure_float"]) for r in merged_clean_weather(spark, odd).collect())
    assert got == want
    below = merged_raw_weather(spark, odd).where("temperature like '-%'").count()
    assert below == 0 or signed.where("temperature < 0").count() > 0
