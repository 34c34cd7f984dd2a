"""Clusters of load shapes: homes belong to the centre nearest to them."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tests.conftest import data_root
from wattline.plans.profile_jobs import cluster_load_profiles, daily_shapes


def test_homes_are_nearest_to_their_own_centre(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    rows = cluster_load_profiles(spark, data_dir, k=3).collect()
    shapes, cluster = np.array([r["shape"] for r in rows]), np.array([r["cluster"] for r in rows])
    assert {r["house"] for r in rows} == {r["house"] for r in daily_shapes(spark, data_dir).collect()}
    centres = np.array([shapes[cluster == c].mean(axis=0) for c in range(3)])
    distance = np.linalg.norm(shapes[:, None] - centres, axis=2)
    assert (distance.argmin(axis=1) == cluster).all()
    assert [r["distance"] for r in rows] == pytest.approx(distance.min(axis=1))
