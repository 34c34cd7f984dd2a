"""The chunked sequence helpers and histogram ranks equal their plain forms.

The rows are random made-up samples with many ties and one very busy series.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from pyspark.sql import functions as F
from wattline.operators.ranks import values_at_ranks


def _rows(spark, n=4000, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2021, 10, 1)
    rows = []
    for _ in range(n):
        key = "busy" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        t = base + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400, 37))
        rows.append((key, t, float(rnd.choice([1, 5, 16, 20, 100]))))
    return spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double").dropDuplicates(["k", "ts"])


def test_values_at_ranks_equal_sorted_lists(spark):
    df = _rows(spark)
    got = {r["k"]: (r["p05"], r["med"], r["n"]) for r in
           values_at_ranks(df, ["k"], "v", {"p05": "0.05", "med": "0.5"}).collect()}
    for k, vals in df.groupBy("k").agg(F.collect_list("v").alias("vs")).collect():
        vs = sorted(vals)
        n = len(vs)
        assert got[k] == (vs[max(1, math.ceil(0.05 * n)) - 1], vs[math.ceil(0.5 * n) - 1], n)
