"""Jobs that read whole homes back stage few files for each home, however many days it has."""

from __future__ import annotations

import os

import pytest

from wattline.plans.feature_jobs import build_feature_table
from wattline.plans.meter_jobs import load_staged_house, quarantine_bad_readings
from wattline.sources.meter import read_staged
from wattline.sources.tables import SCHEMAS

DAY = 1635724800000  # 2021-11-01 in Seoul, from 09:00


@pytest.fixture
def three_days(spark, scratch):
    """Tables with one home that has a sample on each of three days, and no weather."""
    rows = [(f"00000/2021110{d + 1}/00_total.parquet.gzip", DAY + d * 86_400_000, 5.0 + d, None) for d in range(3)]
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows if name == "meter_readings" else [], schema).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def _files(spark, store):
    return len(spark.read.parquet(store).inputFiles())


def test_feature_table(spark, three_days):
    table = build_feature_table(spark, three_days, f"{three_days}/out")
    assert table.count() == 49 and _files(spark, f"{three_days}/out/staged") == 1


def test_staged_house(spark, three_days):
    days = load_staged_house(spark, three_days)
    assert days.count() == 3 and len(days.inputFiles()) == 1


def test_good_readings(spark, three_days):
    quarantine_bad_readings(spark, three_days, out=f"{three_days}/out")
    assert read_staged(spark, f"{three_days}/out/staged").count() == 3 and _files(spark, f"{three_days}/out/staged") == 1
