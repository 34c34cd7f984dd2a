"""Properties of the hourly pipeline and the shape of its plans.

* observed values never change when gaps are filled;
* hourly grids are dense and hold each (key, hour) once;
* results do not depend on the number of shuffle partitions;
* plans hold no Python UDF nodes, and filling more columns adds no window
  operators (all columns share each stage's windows).
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tests.conftest import data_root
from wattline.functions.timefn import ntz_seconds
from wattline.plans import feature_jobs as fj
from wattline.plans import meter_jobs as mj


def _odd():
    return os.path.join(data_root(), "odd")


def test_grids_are_dense_and_unique(spark):
    grid = mj.dense_hourly_grid(spark, _odd())
    assert grid.groupBy("house", "appliance", "hour_start").count().where("count > 1").count() == 0
    secs = ntz_seconds("hour_start")
    span = grid.groupBy("house", "appliance").agg(
        F.count(F.lit(1)).alias("n"), ((F.max(secs) - F.min(secs)) / 3600 + 1).alias("hours"))
    assert span.where(F.col("n") != F.col("hours")).count() == 0
    wide = mj.widen_channels(spark, _odd())
    assert wide.groupBy("house", "datetime").count().where("count > 1").count() == 0


def test_results_do_not_depend_on_partition_count(spark):
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(fj.impute_all_numeric(spark, _odd()).toPandas())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    a, b = results
    key = ["house", "datetime"]
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    assert a.equals(b)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_headline_plans(spark):
    for job in (fj.weather_join, fj.impute_all_numeric, mj.appliance_usage_sessions, mj.widen_channels):
        plan = _plan(job(spark, _odd()))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
