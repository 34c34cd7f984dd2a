"""Usage sessions: long ones across hours, and how often samples are shuffled."""

from __future__ import annotations

import re

from wattline.plans.meter_jobs import appliance_usage_sessions
from wattline.sources.tables import METER_READINGS

HOUR = 1635724800000  # 2021-11-01 09:00 in Seoul


def test_sessions_cross_hours_with_one_shuffle_of_samples(spark, scratch, capsys):
    minutes = [(0, 5.0), *[(m, 20.0) for m in range(50, 190, 10)], (201, 30.0), (230, 40.0), (231, 1.0), (239, 50.0)]
    rows = [("h/20211101/01_TV.parquet", HOUR + m * 60_000, watts, None) for m, watts in minutes]
    spark.createDataFrame(rows + rows[3:5], METER_READINGS).write.parquet(f"{scratch}/meter_readings.parquet")
    sessions = appliance_usage_sessions(spark, scratch)
    got = [(r["start_ts"].strftime("%H:%M"), r["end_ts"].strftime("%H:%M"), r["n_samples"], r["mean_w"]) for r in sessions.orderBy("start_ts").collect()]
    assert got == [("09:50", "12:00", 14, 20.0), ("12:21", "12:21", 1, 30.0), ("12:50", "12:50", 1, 40.0), ("12:59", "12:59", 1, 50.0)]
    capsys.readouterr()
    sessions.explain()
    keys = {re.sub(r"#\d+", "", k) for k in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)}
    assert keys == {"house, appliance, _hour", "house, appliance"}
