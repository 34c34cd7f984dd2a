"""Search in a forest of projection trees against all inner products, on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wattline.llm import forest


def nearest(rows, query, k):
    score = {i: float(np.dot(v, rows[query])) for i, v in rows.items() if i != query}
    return sorted(score, key=lambda i: (-round(score[i], 9), i))[:k]


def test_recall_and_order(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 12)) * 3
    vectors = {i: centres[i % 40] + rng.normal(size=12) for i in range(6000)} | {i: np.ones(12) for i in range(6000, 8000)}
    odd = [(-1, None), (None, [1.0] * 12), (-2, [0.0] * 12), (-3, [1.0, None]), (-4, [float("nan")] * 12), (-5, []), (100, vectors[100].tolist())]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + odd
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, vector array<double>, leaf int, ids string").repartition(6)
    got = {}
    for r in forest.nearest_found(df, F.col("vec_id") % 100 == 0, 10, leaf_rows=250).orderBy("query_id", "rank").collect():
        assert abs(r["score"] - float(np.dot(vectors[r["query_id"]], vectors[r["vec_id"]]))) < 1e-9
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(got) == set(range(0, 8000, 100)) and all(len(ids) == len(set(ids)) == 10 and q not in ids for q, ids in got.items())
    true = {q: nearest(vectors, q, 10) for q in got}
    assert np.mean([len(set(true[q]) & set(got[q])) / 10 for q in got]) >= 0.9


def test_few_rows_are_all_found(spark):
    df = spark.createDataFrame([(3, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (0, [2.0])], "vec_id long, vector array<double>")
    got = forest.nearest_found(df, F.col("vec_id") == 2, 5).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(0, 2.0), (1, 1.0), (3, 1.0)]
    assert forest.nearest_found(df.limit(0), F.col("vec_id") == 2, 5).collect() == []
