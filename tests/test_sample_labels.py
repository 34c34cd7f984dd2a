"""Labels of meter samples: what they hold, and that they stay cheap, since they are made for every sample."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from wattline.sources import meter
from wattline.sources.tables import METER_READINGS


def test_labels_of_paths_with_real_days_only(spark):
    days = ["20200229", "20000229", "20211231", "20210229", "19000229", "20210431", "20211301", "00000101", "20210100"]
    rows = [(f"é/{day}/05_a_b.c", 1633014771009, 1.0, None) for day in days]
    got = sorted(meter.label_samples(spark.createDataFrame(rows, METER_READINGS)).select("house", "date", "channel_no", "appliance", "ts").collect())
    ts = datetime(2021, 10, 1, 0, 12, 51, 9000)
    assert got == [("é", day, "05", "fridge_2", ts) for day in (date(2000, 2, 29), date(2020, 2, 29), date(2021, 12, 31))]


def test_one_pattern_and_no_zone_lookup_for_each_sample(spark, capsys):
    meter.label_samples(spark.createDataFrame([], METER_READINGS)).explain()
    plan = capsys.readouterr().out.lower()
    assert plan.count("rlike") == 1 and "convert_timezone" not in plan


@pytest.mark.parametrize("ingest", [meter.ingest, meter.ingest_new_files])
def test_one_file_in_each_folder_of_a_home_and_day(spark, tmp_path, ingest):
    rows = [(f"1/2021110{day}/00_total", 1635724800000, 1.0, None) for day in (1, 2)]
    ingest(spark.createDataFrame(rows, METER_READINGS), str(tmp_path))
    folders = list(tmp_path.rglob("date=*"))
    assert len(folders) == 2 and all(len(list(folder.iterdir())) == 1 for folder in folders)
