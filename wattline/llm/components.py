"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.storage import shared_folder, written

MOST_ROUNDS = 99


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Each round points larger neighbours at the smallest one known, then the smaller
    ones, until nothing changes; the rounds grow with the logarithm of a component's width.
    Every round is written to the shared folder. Links with a null or from a node to itself are ignored.
    Components that are not finished after MOST_ROUNDS rounds are an error.
    """
    folder = shared_folder(links.sparkSession, "components")
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    before = None
    for turn in range(1, MOST_ROUNDS + 1):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select(F.col("a"), F.col("least").alias("b")).union(small.select("b", "least"))
        edges = written(small.where("a <> b").distinct(), f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components still change after {MOST_ROUNDS} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
