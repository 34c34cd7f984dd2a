"""Every meter sample ends up in the store, in quarantine or among the malformed ones."""

from __future__ import annotations

import math

from wattline.plans.meter_jobs import quarantine_bad_readings
from wattline.sources.meter import read_staged
from wattline.sources.tables import METER_READINGS


def test_no_sample_is_lost(spark, scratch):
    good, odd = "h1/20230501/01_total.parquet.gzip", "nowhere.txt"
    rows = [(good, 1682900000000, 5.0, None), (good, 1682900001000, 99999.99, 1.0), (good, 1682900002000, math.nan, 1.0),
            (odd, 1682900000000, 7.0, 1.0), (odd, 1682900001000, -1.0, 1.0), (odd, 1682900001000, -1.0, 1.0)]
    spark.createDataFrame(rows, METER_READINGS).write.parquet(f"{scratch}/in/meter_readings.parquet")
    bad = quarantine_bad_readings(spark, f"{scratch}/in", out=f"{scratch}/out").collect()
    assert sorted((r["file_path"], r["reason"]) for r in bad) == [(good, "fault"), (good, "missing"), (odd, "negative"), (odd, "negative")]
    assert [r["active_power"] for r in read_staged(spark, f"{scratch}/out/staged").collect()] == [5.0]
    assert [(r["file_path"], r["active_power"]) for r in spark.read.parquet(f"{scratch}/out/malformed").collect()] == [(odd, 7.0)]
    assert {r["reason"]: r["count"] for r in spark.read.parquet(f"{scratch}/out/counts").collect()} == {"fault": 1, "missing": 1, "negative": 2}
