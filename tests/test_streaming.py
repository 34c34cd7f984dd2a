"""Streaming jobs end equal to their batch counterparts, across restarts.

Input files are landed in a folder in several rounds, out of time order, and
the stream is restarted from its checkpoint after each round.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_frames_equal
from tests.conftest import data_root
from wattline.sources.storage import overwrite_partitions


def _same(a, b):
    assert_frames_equal(a, b)


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files into ``folder`` in reverse time order, one round per file."""
    rounds = []
    split = df.withColumn("_part", F.abs(F.hash("file_path" if "file_path" in df.columns else "station"))
                          % parts)
    for i in reversed(range(parts)):
        rounds.append(split.where(F.col("_part") == i).drop("_part"))
    return rounds


@pytest.fixture(scope="module")
def odd(spark):
    return os.path.join(data_root(), "odd")


def test_a_batch_that_stopped_while_replacing_is_restored(spark, scratch):
    table = os.path.join(scratch, "table")
    rows = spark.createDataFrame([(1, "kept", "d1"), (2, "new", "d1"), (3, "x", "d2")], "id int, v string, day string")
    overwrite_partitions(rows, table, ["day"], batch_id=4)
    # As after a stop between dropping the old partition and moving in the new one: the table lacks d1.
    os.rename(os.path.join(table, "day=d1"), os.path.join(scratch, "lost"))
    left = spark.read.schema(rows.schema).parquet(table)
    assert left.count() == 1
    overwrite_partitions(left.where("id = 2"), table, ["day"], batch_id=4)
    _same(spark.read.schema(rows.schema).parquet(table), rows)
