"""The most similar vectors of every vector, exactly, without comparing all pairs.

Vectors fall into cells around pivots. Each one is first compared with a bounded part of its own cell, which gives a
similarity that its last neighbour is sure to reach. The angle to a cell's pivot and the cell's widest angle then tell
which other cells can hold anything closer; only those are searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a cell that are compared in one step of a task.
BLOCK = 1000
MOST_PIVOTS = 1000
#: Allowance for rounding when angles are compared.
SLACK = 1e-6


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def most_similar(vectors: DataFrame, k: int, folder: str) -> DataFrame:
    """(id, rank, neighbour, similarity): the ``k`` other rows with the highest cosine, ties to the smaller id.

    ``vectors`` has a unique string ``id`` and ``vector``, arrays of one length that are not all zeros. Intermediate
    tables are written under ``folder``. Rows with equal vectors are searched for once, and only the k + 1 smallest
    ids among them can be anyone's neighbour, so a large group of equal rows costs no more than a small one.
    """
    spark = vectors.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    vectors = written(vectors.select("id", "vector"), "vectors")
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = vectors.withColumn("place", place).where(F.col("place") <= k + 1)
    shapes = written(first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "shapes")
    n_pivots = min(MOST_PIVOTS, math.isqrt(shapes.count()) + 1)
    pivots = shapes.orderBy(F.xxhash64("vector"), "vector").limit(n_pivots).select("vector").toArrow()["vector"].combine_chunks()
    centres = _unit_rows(pivots) if len(pivots) else np.zeros((0, 1))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angle = _angles(_unit_rows(batch["vector"]), centres)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(angle.argmin(axis=1), pa.int32()), pa.array(angle.min(axis=1))],
                names=[*batch.schema.names, "cell", "angle"])

    placed = written(shapes.mapInArrow(assign, "vector array<double>, ids array<string>, cell int, angle double"), "cells")
    sizes = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("angle").alias("widest"))
    widest = np.full(len(centres), -np.inf)  # an empty cell is out of reach
    for row in sizes.collect():  # one row per pivot
        widest[row["cell"]] = row["widest"]
    part = F.pmod(F.xxhash64("vector"), F.floor(F.col("n") / BLOCK) + 1)
    blocks = written(
        placed.join(sizes, "cell").groupBy("cell", part.alias("part")).agg(F.collect_list(F.struct("ids", "vector")).alias("b"))
        .select("cell", F.col("b.ids").alias("ids"), F.col("b.vector").alias("vectors")), "blocks")

    def searches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each cell that can improve on a block's own neighbours, the vectors to search for in it."""
        for batch in batches:
            for ids, block in zip(batch["ids"], batch["vectors"]):
                rows, counts = _unit_rows(block.values), np.diff(ids.values.offsets.to_numpy())
                angle = _angles(rows, rows)
                order = np.argsort(angle, axis=1)
                enough = np.cumsum(counts[order], axis=1) > k  # one of them is the row itself
                last = np.take_along_axis(angle, order, axis=1)[np.arange(len(rows)), enough.argmax(axis=1)]
                sure = np.where(enough[:, -1], last, np.inf)
                reach = (_angles(rows, centres) - widest[None, :] <= sure[:, None] + SLACK) & np.isfinite(widest)[None, :]
                for cell in np.flatnonzero(reach.any(axis=0)):
                    wanted = block.values.take(pa.array(np.flatnonzero(reach[:, cell])))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([cell], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(wanted)], pa.int32()), wanted)],
                        names=["cell", "wanted"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for wanted, ids, block in zip(batch["wanted"], batch["ids"], batch["vectors"]):
                names, counts = ids.values.flatten(), np.diff(ids.values.offsets.to_numpy())
                owner = np.repeat(np.arange(len(counts)), counts)
                by_name = np.argsort(np.array(names.to_pylist(), dtype=object), kind="stable")
                cosine = np.clip(_unit_rows(wanted.values) @ _unit_rows(block.values).T, -1, 1)[:, owner[by_name]]
                best = np.argsort(-cosine, axis=1, kind="stable")[:, : k + 1]
                row = np.repeat(np.arange(len(cosine)), best.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [wanted.values.take(pa.array(row)), names.take(pa.array(by_name[best.ravel()])), pa.array(cosine[row, best.ravel()])],
                    names=["vector", "neighbour", "similarity"])

    pairs = blocks.select("ids", "vectors").mapInArrow(searches, "cell int, wanted array<array<double>>").join(blocks, "cell")
    found = pairs.select("wanted", "ids", "vectors").mapInArrow(search, "vector array<double>, neighbour string, similarity double")
    nearest = F.row_number().over(Window.partitionBy("vector").orderBy(F.desc("similarity"), "neighbour"))
    found = found.withColumn("place", nearest).where(F.col("place") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("id").orderBy("place"))
    return (
        vectors.join(found, "vector").where(F.col("id") != F.col("neighbour"))
        .withColumn("rank", rank).where(F.col("rank") <= k).select("id", "rank", "neighbour", "similarity")
    )
