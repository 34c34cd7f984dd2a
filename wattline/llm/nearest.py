"""Exact search for the vectors with the highest inner products, as a join of Voronoi cells.

Vectors belong to the cell of their nearest pivot. The size and radius of each cell bound what any
query can score there: from these bounds follow a score that the k-th best is sure to
reach, and the cells that can reach it. Queries go to those cells only and are solved
there, block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.storage import read_corpus, shared_folder, written

PIVOTS = 16
BLOCK = 1000


def whole_numbers(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component, or null where a component is null or not finite."""
    good = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width)[None, :] < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest whole-number scores of each row; the column further left wins a tie."""
    count = scores.shape[1]
    keys = scores.astype(np.int64) * count + np.arange(count)[::-1]
    if count <= k:
        return np.argsort(-keys, axis=1)
    return np.argpartition(-keys, k - 1, axis=1)[:, :k]


def top_products(vectors: DataFrame, is_query: Column, k: int, pivots: int = PIVOTS) -> DataFrame:
    """query_id, rank, vec_id and score of the k best of all rows for each query row.

    vectors has vec_id and `vector`, an array of doubles that are whole numbers, so that inner products are
    exact. Ties go to the smaller vec_id. Rows without vec_id or vector take no part. Of rows that share
    a vec_id, the one with the smallest vector counts; a shorter vector counts as filled up with zeros.
    """
    spark = vectors.sparkSession
    query = F.max(F.coalesce(is_query, F.lit(False))).alias("is_query")
    known = vectors.where("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"), query)
    known = written(known, shared_folder(spark, "vectors"))
    chosen = known.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(pivots).collect()
    width = known.agg(F.max(F.size("vector"))).first()[0] or 0
    centers = np.zeros((max(len(chosen), 1), width))
    for i, row in enumerate(chosen):
        centers[i, : len(row["vector"])] = row["vector"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"], width)
            squares = (rows**2).sum(axis=1)[:, None] - 2 * rows @ centers.T + (centers**2).sum(axis=1)[None, :]
            cell = squares.argmin(axis=1)
            far = np.sqrt(((rows - centers[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(far)], names=[*batch.schema.names, "cell", "far"])

    placed = written(known.mapInArrow(assign, f"vec_id {known.schema['vec_id'].dataType.simpleString()}, vector array<double>, is_query boolean, cell int, far double"), shared_folder(spark, "cells"))
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("far").alias("far")).collect()}
    count = np.array([cells[i]["rows"] if i in cells else 0 for i in range(len(centers))])
    radius = np.array([cells[i]["far"] if i in cells else 0.0 for i in range(len(centers))])

    def in_blocks(rows: DataFrame) -> DataFrame:
        parts = F.element_at(F.array(*[F.lit(int(n) // BLOCK + 1) for n in count]), F.col("cell") + 1)
        return rows.groupBy("cell", F.pmod(F.xxhash64("vec_id"), parts).alias("part")).agg(F.array_sort(F.collect_list(F.struct("vec_id", "vector"))).alias("rows")).select("cell", F.col("rows.vec_id").alias("ids"), F.col("rows.vector").alias("vectors"))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows = matrix(batch["vectors"][i].values, width)
                middle, spread = rows @ centers.T, np.linalg.norm(rows, axis=1)[:, None] * radius[None, :] * (1 + 1e-9) + 1e-6
                low = np.where(count > 0, middle - spread, -np.inf)
                order = np.argsort(-low, axis=1)
                enough = np.cumsum(count[order], axis=1) > k  # one of them may be the query itself
                at = np.where(enough.any(axis=1), enough.argmax(axis=1), len(count) - 1)
                sure = np.where(enough.any(axis=1), np.take_along_axis(low, order[np.arange(len(rows)), at][:, None], axis=1)[:, 0], -np.inf)
                reach = np.flatnonzero(((middle + spread >= sure[:, None]) & (count > 0)).any(axis=0))
                yield pa.RecordBatch.from_arrays([batch["ids"].slice(i, 1), batch["vectors"].slice(i, 1), pa.array([reach], pa.list_(pa.int32()))], names=["query_ids", "query_vectors", "reach"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, own = batch["ids"][i].values.to_numpy(), batch["query_ids"][i].values.to_numpy()
                scores = matrix(batch["query_vectors"][i].values, width) @ matrix(batch["vectors"][i].values, width).T
                best = highest(np.where(own[:, None] == ids[None, :], -(2.0**40), scores), k)
                rows = np.repeat(np.arange(len(own)), best.shape[1])
                other = ids[best.ravel()] != own[rows]
                yield pa.RecordBatch.from_pydict({"query_id": own[rows][other], "vec_id": ids[best.ravel()][other], "score": scores[rows, best.ravel()][other].astype(np.int64)})

    kind = known.schema["vec_id"].dataType.simpleString()
    queries = in_blocks(placed.where("is_query")).mapInArrow(needed, f"query_ids array<{kind}>, query_vectors array<array<double>>, reach array<int>")
    pairs = queries.withColumn("cell", F.explode("reach")).drop("reach").join(in_blocks(placed), "cell")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.select("query_ids", "query_vectors", "ids", "vectors")
        .mapInArrow(solve, f"query_id {kind}, vec_id {kind}, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_matches(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """The k most similar vectors for each one whose id is divisible by `every`."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", whole_numbers("embedding", scale).alias("vector"))
    return top_products(vectors, F.col("vec_id") % every == 0, k)
