"""Every column of the built and of the refreshed feature table, against plain SQL for one column at a time."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import _close, _norm
from tests.conftest import data_root
from wattline.catalogue import FLAGGED
from wattline.plans import feature_jobs as fj
from wattline.sources.tables import HOURLY_FEATURES, read_table

JOBS = {"build": (fj.build_feature_table, fj.hourly_power_with_weather_all_houses), "refresh": (fj.refresh_features, lambda spark, d: read_table(spark, d, "hourly_features"))}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_each_column(spark, job):
    data_dir = os.path.join(data_root(), "odd")
    build, before = JOBS[job]
    rows = lambda df: df.withColumn("datetime", F.col("datetime").cast("string")).dropDuplicates(["house", "datetime"]).toPandas().sort_values(["house", "datetime"], ignore_index=True)
    source, got = before(spark, data_dir).dropDuplicates(["house", "datetime"]), rows(build(spark, data_dir))
    con = duckdb.connect()
    con.register("unfilled", source.toPandas())
    filled = {"house", "datetime", "date", "month", "day", "hour", "condition_cat", "wind_direction_cat"}
    for column in [f for f in HOURLY_FEATURES.fieldNames() if f not in filled and not f.startswith("i_")]:
        con.execute(f"CREATE OR REPLACE VIEW hourly_features AS SELECT house, datetime, {column}::DOUBLE AS ap_total FROM unfilled")
        want = con.execute(f"SELECT ap_total_filled AS v FROM ({fj.IMPUTE_ADJACENT_SQL}) ORDER BY house, datetime").df()["v"]
        assert len(want) == len(got)
        assert all(_close(_norm(a), _norm(b)) for a, b in zip(got[column], want)), column
    for c in FLAGGED:
        assert (got[f"i_{c}"] == (got[f"ap_{c}"] > 15).astype(int)).all()
    plain = rows(source)
    for c in ("condition_cat", "wind_direction_cat", "date", "month", "day", "hour"):
        assert [_norm(v) for v in got[c]] == [_norm(v) for v in plain[c]], c
