"""Examples of the power forecaster against a plain pandas version, and appliance estimates of homes left out."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from tests.conftest import data_root
from wattline.catalogue import FLAGGED, ap
from wattline.plans import learning_jobs as jobs
from wattline.plans.feature_jobs import hourly_power_with_weather_all_houses
from wattline.sources.tables import read_table


def plain_examples(built: pd.DataFrame, saved: pd.DataFrame) -> dict:
    hours = pd.concat([built, saved]).drop_duplicates(["house", "datetime"], keep="first")
    week = pd.Timedelta(days=7)
    known = {(r["house"], r["datetime"]): r for r in hours.to_dict("records")}
    last = hours.groupby("house")["datetime"].max()
    rows = []
    for (house, at), r in known.items():
        if not pd.isna(r["ap_total"]):
            before = known.get((house, at - week), {})
            numbers = [before.get(c, np.nan) for c in jobs.POWERS] + [r[c] for c in jobs.WEATHER_NUMERIC]
            split = "test" if at > last[house] - week else "train"
            rows.append((house, at, split, r["ap_total"], [math.nan if pd.isna(x) else float(x) for x in numbers], [r[c] for c in jobs.WEATHER_TEXTS]))
    train = [r for r in rows if r[2] == "train"]
    means = []
    for i in range(len(jobs.POWERS + jobs.WEATHER_NUMERIC)):
        values = [r[4][i] for r in train if not math.isnan(r[4][i])]
        means.append(math.fsum(values) / len(values) if values else 0.0)
    texts = [sorted({r[5][i] for r in train if isinstance(r[5][i], str)}) for i in range(2)]
    out = {}
    for house, at, split, label, numbers, words in rows:
        features = [m if math.isnan(x) else x for x, m in zip(numbers, means)]
        features += [float(at.hour == h) for h in range(24)] + [float(at.dayofweek == d) for d in range(7)]
        features += [float(word == k) for word, known_words in zip(words, texts) for k in known_words]
        out[house, at] = (split, label, features)
    return out


def test_examples_equal_a_plain_version(spark):
    data_dir = os.path.join(data_root(), "odd")
    columns = ["house", "datetime", *jobs.POWERS, *jobs.WEATHER_NUMERIC, *jobs.WEATHER_TEXTS]
    want = plain_examples(hourly_power_with_weather_all_houses(spark, data_dir).select(*columns).toPandas(),
                          read_table(spark, data_dir, "hourly_features").select(*columns).toPandas())
    rows = jobs.forecaster_training_set(spark, data_dir).toPandas()
    assert len(rows) == len(want) > 0 and set(rows["split"]) == {"train", "test"}
    for r in rows.itertuples():
        split, label, features = want[r.house, r.datetime]
        assert r.split == split and r.label == pytest.approx(label) and list(r.features) == pytest.approx(features)


def metered_homes(spark, own_tv: float):
    """Six made-up homes whose TV takes a fifth of the total above 100 W; only the first has a microwave."""
    rng, start, rows = np.random.default_rng(3), dt.datetime(2023, 5, 1), []
    for home in range(6):
        for hour in range(240):
            total = 100.0 + float(rng.integers(0, 900))
            power = dict.fromkeys(FLAGGED) | {"tv": (total - 100) / 5 * (own_tv if home == 0 else 1), "microwave": 7.0 if home == 0 else None}
            rows.append((f"home{home}", start + dt.timedelta(hours=hour), None if hour == 5 else total, *[power[name] for name in FLAGGED]))
    return spark.createDataFrame(rows, "house string, datetime timestamp_ntz, ap_total double, " + ", ".join(f"{ap(n)} double" for n in FLAGGED))


def test_own_appliances_change_no_estimate_of_a_home(spark):
    plain, changed = [
        {(r["house"], r["datetime"], r["appliance"]): r for r in jobs.appliance_estimates(metered_homes(spark, own)).collect()} for own in (1.0, 50.0)]
    assert len(plain) == 6 * 239 * len(FLAGGED)
    assert all(changed[key]["predicted_w"] == r["predicted_w"] for key, r in plain.items() if key[0] == "home0")
    assert any(changed[key]["predicted_w"] != r["predicted_w"] for key, r in plain.items() if key[0] != "home0")
    for (home, _, appliance), r in plain.items():
        learned = appliance == "tv" or (appliance == "microwave" and home != "home0")
        assert (r["predicted_w"] is not None) == learned and (not learned or r["predicted_w"] >= 0)


def test_estimates_beat_the_usual_share(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    rows = jobs.appliance_power_from_total(spark, data_dir)
    totals = jobs.widened(spark, data_dir).select("house", "datetime", "ap_total")
    both = rows.join(totals, ["house", "datetime"]).where("actual_w is not null").toPandas()
    sums = both.groupby("appliance")[["actual_w", "ap_total"]].transform("sum") - both.groupby(["appliance", "house"])[["actual_w", "ap_total"]].transform("sum")
    share = both["ap_total"] * sums["actual_w"] / sums["ap_total"]
    known = both["predicted_w"].notna() & share.notna()
    assert (both["predicted_w"] - both["actual_w"])[known].abs().mean() < (share - both["actual_w"])[known].abs().mean()
