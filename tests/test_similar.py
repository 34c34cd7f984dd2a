"""The most similar vectors equal those of a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from wattline.operators import similar


@pytest.mark.parametrize("count,block", [(0, 1000), (1, 1000), (4, 1000), (600, 20)])
def test_neighbours_equal_a_comparison_of_all_pairs(spark, scratch, monkeypatch, count, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    vectors = centres[rng.integers(0, 12, count)] + 0.2 * rng.normal(size=(count, 6))
    vectors[: count // 3] = vectors[:1]  # a third of all rows are equal
    names = [f"h{i}" for i in rng.permutation(count)]
    table = spark.createDataFrame([(n, v.tolist()) for n, v in zip(names, vectors)], "id string, vector array<double>")
    got = {(r["id"], r["rank"]): (r["neighbour"], r["similarity"]) for r in similar.most_similar(table, 5, f"{scratch}/similar").collect()}

    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cosine = np.round(unit @ unit.T, 12)
    want = {}
    for i, name in enumerate(names):
        others = sorted((-cosine[i, j], names[j]) for j in range(count) if j != i)[:5]
        want |= {(name, rank): (other, -c) for rank, (c, other) in enumerate(others, 1)}
    assert got.keys() == want.keys()
    for key, (other, c) in want.items():
        assert got[key][0] == other and got[key][1] == pytest.approx(c, abs=1e-9), key
