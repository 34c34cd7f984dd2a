"""Approximate search for the vectors with the highest inner products, by a forest of random projection trees.

A tree halves the space again and again by hyperplanes; its leaves hold all vectors. A query walks all trees at
once: one priority queue orders the open branches by how far the query lies on the wrong side of the hyperplanes
above them. The leaves that it takes first are scored exactly. How many leaves that needs is
measured on some queries, whose true neighbours are found by a scan of all vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.byte_pairs import ranges
from wattline.llm.nearest import matrix
from wattline.llm.storage import read_corpus, shared_folder, written

TREES = 3
LEAF_ROWS = 1000
BLOCK = 1000
#: The trees are fitted to at most so many vectors, at least SHARE of them for each leaf.
SAMPLE, SHARE = 16_384, 16
#: The share of true neighbours to find, and the queries that measure it.
RECALL, TRIALS = 0.95, 100


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite, and one that is not 0."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class Forest:
    """Hyperplanes of complete binary trees; node i has the children 2i + 1 and 2i + 2.

    Vectors get one more component, which gives all of them the norm `longest`. Then the highest inner product belongs to
    the nearest vector, and hyperplanes suit vectors of any length.
    """

    planes: np.ndarray  # tree, node, component
    cuts: np.ndarray
    depth: int
    longest: float

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int, trees: int, longest: float) -> Forest:
        """Halve the sample at the median along the line between two of its vectors."""
        rng = np.random.default_rng(0)
        forest = cls(np.zeros((trees, 2**depth - 1, sample.shape[1] + 1)), np.zeros((trees, 2**depth - 1)), depth, longest)
        rows = forest.lifted(sample)
        for tree in range(trees):
            held = {0: np.arange(len(rows))}
            for node in range(2**depth - 1):
                own = held.pop(node)
                if len(own) > 1:
                    a, b = rng.choice(own, 2, replace=False)
                    plane = rows[a] - rows[b]
                else:
                    plane = rng.normal(size=rows.shape[1])
                plane /= np.linalg.norm(plane) or 1.0
                places = rows[own] @ plane
                forest.planes[tree, node], forest.cuts[tree, node] = plane, np.median(places) if len(own) else 0.0
                right = places > forest.cuts[tree, node]
                held[2 * node + 1], held[2 * node + 2] = own[~right], own[right]
        return forest

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows, np.sqrt(np.maximum(self.longest**2 - (rows**2).sum(axis=1), 0))])

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each vector in every tree; leaves are numbered through all trees."""
        rows, each = self.lifted(rows), np.arange(len(self.planes))[None, :]
        node = np.zeros((len(rows), len(self.planes)), int)
        for _ in range(self.depth):
            right = np.einsum("rtc,rc->rt", self.planes[each, node], rows) > self.cuts[each, node]
            node = 2 * node + 1 + right
        return node - (2**self.depth - 1) + each * 2**self.depth

    def order(self, queries: np.ndarray, count: int) -> np.ndarray:
        """The first `count` leaves that each query takes."""
        inner = 2**self.depth - 1
        sides = np.einsum("tnc,qc->qtn", self.planes[:, :, :-1], queries) - self.cuts
        out = np.zeros((len(queries), count), int)
        for found, side in zip(out, sides.tolist(), strict=True):
            open_, taken = [(0.0, tree, 0) for tree in range(len(self.planes))], 0
            while taken < count:
                miss, tree, node = heapq.heappop(open_)
                if node >= inner:
                    found[taken] = tree * (inner + 1) + node - inner
                    taken += 1
                    continue
                away = side[tree][node]
                near, far = (2 * node + 2, 2 * node + 1) if away > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(open_, (miss, tree, near))
                heapq.heappush(open_, (miss + away * away, tree, far))
        return out


def best(scores: np.ndarray, first_ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row, those of smaller ids first among equals."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        few = int((scores >= least[:, None]).sum(axis=1).max())
        at = np.argpartition(-scores, few - 1, axis=1)[:, :few]
    else:
        at = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    kept = np.take_along_axis(scores, at, axis=1)
    return np.take_along_axis(at, np.lexsort((first_ids[at], -kept), axis=1), axis=1)[:, :k]


def nearest_found(vectors: DataFrame, is_query: Column, k: int, trees: int = TREES, leaf_rows: int = LEAF_ROWS, recall: float = RECALL) -> DataFrame:
    """query_id, rank, vec_id and score of the k rows with the highest inner products found for each query row.

    vectors has vec_id and `vector`, an array of numbers. Rows without vec_id or with a vector that is not :func:`usable` take
    no part. Ties go to the smaller vec_id; a query is never its own neighbour; repeated rows count once; of
    several vectors with one vec_id the least counts. A shorter vector counts as filled up with zeros. Fewer than k other
    rows are all returned. Other columns are not read.
    """
    spark = vectors.sparkSession
    known = vectors.where(F.col("vec_id").isNotNull() & usable("vector")).select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    known = known.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.bool_or("is_query").alias("is_query"))
    kind, item = (known.schema[c].dataType.simpleString() for c in ("vec_id", "vector"))
    # A vector that many rows share is kept once, with the k + 1 smallest ids: no neighbours need more.
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = known.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = written(distinct, shared_folder(spark, "distinct-vectors"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    total, width, longest = distinct.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    total, width, longest = total or 0, width or 0, longest or 0.0

    def as_rows(found: list, column: str = "vector") -> np.ndarray:
        return matrix(pa.array([r[column] for r in found], pa.list_(pa.float64())), width)

    sample = as_rows(distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).collect())
    depth = max(0, min(int(np.ceil(np.log2(max(total, 1) / leaf_rows))), int(np.log2(SAMPLE // SHARE))))
    forest = Forest.grow(sample, depth, trees if depth else 1, longest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(matrix(batch["vector"], width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(leaves), pa.list_(pa.int32()))], names=[*batch.schema.names, "leaves"])

    placed = written(distinct.mapInArrow(place, f"vector {item}, ids array<{kind}>, leaves array<int>"), shared_folder(spark, "leaves"))
    trials = as_rows(known.where("is_query").select("vector").orderBy(F.xxhash64("vector", "vec_id"), "vec_id").limit(TRIALS).collect())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, leaves = np.zeros((len(trials), 0)), np.zeros((len(trials), 0, len(forest.planes)), np.int32)
        for batch in batches:
            here = np.stack(batch["leaves"].to_numpy(zero_copy_only=False)) if len(batch) else np.zeros((0, len(forest.planes)), np.int32)
            scores = np.concatenate([scores, trials @ matrix(batch["vector"], width).T], axis=1)
            leaves = np.concatenate([leaves, np.broadcast_to(here, (len(trials), *here.shape))], axis=1)
            top = np.argsort(-scores, axis=1)[:, : k + 1]
            scores, leaves = np.take_along_axis(scores, top, axis=1), np.take_along_axis(leaves, top[:, :, None], axis=1)
        for i in range(len(trials)):
            yield pa.RecordBatch.from_pydict({"trial": pa.array([i] * scores.shape[1], pa.int32()), "score": scores[i], "leaves": pa.array(list(leaves[i]), pa.list_(pa.int32()))})

    all_leaves = len(forest.planes) * 2**depth
    place_of = np.argsort(forest.order(trials, all_leaves), axis=1)
    by_score = Window.partitionBy("trial").orderBy(F.desc("score"), "leaves")
    true = placed.mapInArrow(scan, "trial int, score double, leaves array<int>").withColumn("nth", F.row_number().over(by_score)).where(F.col("nth").between(2, k + 1)).collect()
    needed = [min(place_of[r["trial"], r["leaves"]]) + 1 for r in true]
    count = int(np.quantile(needed, recall, method="higher")) if needed else all_leaves

    sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect()
    parts = np.ones(all_leaves, int)
    for r in sizes:
        parts[r["leaf"]] = r["count"] // BLOCK + 1
    part = F.pmod(F.xxhash64("ids"), F.element_at(F.array(*[F.lit(int(n)) for n in parts]), F.col("leaf") + 1))
    blocks = placed.select("vector", "ids", F.explode("leaves").alias("leaf")).groupBy("leaf", part.alias("part")).agg(F.collect_list(F.struct("vector", "ids")).alias("rows")).select("leaf", F.col("rows.vector").alias("vectors"), F.col("rows.ids").alias("ids"))
    queries = known.where("is_query")
    query_parts = queries.count() // BLOCK + 1
    queries = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)).alias("part")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows")).select(F.col("rows.vec_id").alias("query_ids"), F.col("rows.vector").alias("query_vectors"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, rows = batch["query_ids"][i].values, batch["query_vectors"][i].values
                taken = forest.order(matrix(rows, width), count)
                for leaf in np.unique(taken):
                    at = pa.array(np.flatnonzero((taken == leaf).any(axis=1)))
                    yield pa.RecordBatch.from_arrays([pa.array([leaf], pa.int32()), one(ids.take(at)), one(rows.take(at))], names=["leaf", "query_ids", "query_vectors"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                queries, rows = matrix(batch["query_vectors"][i].values, width), matrix(batch["vectors"][i].values, width)
                own, shared = batch["query_ids"][i].values, batch["ids"][i].values
                ids, starts, sizes = shared.flatten().to_numpy(), shared.offsets.to_numpy()[:-1] - shared.offsets[0].as_py(), shared.value_lengths().to_numpy()
                top = best(queries @ rows.T, ids[starts], k + 1)
                scores, top = (queries[:, None, :] * rows[top]).sum(axis=2), top.ravel()
                of_query = np.repeat(np.repeat(np.arange(len(own)), len(top) // len(own)), sizes[top])
                near, down = ids[ranges(starts[top], sizes[top])], np.repeat(-scores.ravel(), sizes[top])
                other = near != own.to_numpy()[of_query]
                bounds = np.concatenate([[0], np.cumsum(np.bincount(of_query[other], minlength=len(own)))])
                found = pa.StructArray.from_arrays([pa.array(down[other]), pa.array(near[other])], ["down", "vec_id"])
                yield pa.RecordBatch.from_arrays([own, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)], names=["query_id", "found"])

    pairs = queries.mapInArrow(search, f"leaf int, query_ids array<{kind}>, query_vectors array<{item}>").join(blocks, "leaf")
    found = pairs.select("query_ids", "query_vectors", "vectors", "ids").mapInArrow(solve, f"query_id {kind}, found array<struct<down: double, vec_id: {kind}>>")
    listed = found.groupBy("query_id").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    once = F.filter("found", lambda x, i: (i == 0) | (x["vec_id"] != F.get("found", i - 1)["vec_id"]))  # several trees find the same row
    return listed.select("query_id", F.posexplode(F.slice(once, 1, k))).select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.down")).alias("score"))


def one(values: pa.Array) -> pa.ListArray:
    """A list column with one row, which holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The k nearest vectors found for each one whose id is divisible by `every`."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_found(vectors, F.col("vec_id") % every == 0, k)
