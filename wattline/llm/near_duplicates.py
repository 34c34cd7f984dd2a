"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document's sketch holds the smallest hashes of its shingles, all from one hash
function. Inverted lists of the retained values show which documents overlap; the sketch of
a pair's union estimates their similarity; and pairs that pass are confirmed on full sets.

Copies with equal sets are one class from the start. Within a list, members are first
compared with the list's leader, which joins most groups of copies. Lists that still hold
documents of different components are compared in blocks, whose tasks return
only links that join components, so that no step emits the pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.components import connected_components
from wattline.llm.storage import read_corpus, shared_folder, written
from wattline.llm.text import LOWER_VALUES, NOT_SPACE, Piece, mix, pieces, span_hashes, window_hashes, words

SHINGLE_WORDS = 5
LEAST_PERCENT = 85
SKETCH = 64
#: Estimates lie at most so many standard deviations below the true similarity but for a few pairs in 100,000.
DEVIATIONS = 4.5
#: So many of the retained values make inverted lists. Documents similar enough to link share at least
#: SHARED of them, with the same certainty.
LISTED = 16
SHARED = 5
#: Members of a list that are compared with each other, or with another such block, in one task.
BLOCK = 600


def shingles(piece: Piece, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, and where those of each text start and the last end.

    A text with fewer words than a shingle has one of all its words; a text without words has none.
    """
    found = words(piece, NOT_SPACE)
    hashes = span_hashes(piece.data, found.starts, found.ends, LOWER_VALUES)
    windows, at = window_hashes(hashes, found.first, size)
    owner = found.owner[at]
    counts = found.counts
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        rolled = np.zeros(len(short), np.uint64)
        for j in range(length):
            rolled = mix(rolled + hashes[found.first[short] + j])
        windows, owner = np.concatenate([windows, rolled]), np.concatenate([owner, short])
    windows >>= np.uint64(1)  # a signed 64-bit integer holds the rest
    order = np.lexsort((windows, owner))
    windows, owner = windows[order], owner[order]
    new = np.append(True, (windows[1:] != windows[:-1]) | (owner[1:] != owner[:-1]))[: len(windows)]
    return windows[new], np.searchsorted(owner[new], np.arange(len(piece) + 1))


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_hash (equal for equal sets) and sketch of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                values, first = shingles(piece)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
                counts = np.diff(first)
                place = np.arange(len(values)) - np.repeat(first[:-1], counts)
                bounds = np.concatenate([[0], np.cumsum(np.minimum(counts, SKETCH))])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(piece.first_row, len(piece)),
                    "n_shingles": counts,
                    "set_hash": np.diff(sums[first]).view(np.int64),
                    "sketch": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values[place < SKETCH].view(np.int64))),
                })

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_hash long, sketch array<long>")


def inverted_lists(classes: DataFrame) -> DataFrame:
    """(value, doc_id, n_shingles, common) of the retained values by which documents have to be compared.

    Documents that share SHARED of LISTED values share one of the rarest LISTED - SHARED + 1 too, so
    common values, such as those of widespread passages, make no list unless a document has few others.
    common tells how widespread a document's values are.
    """
    values = classes.select("doc_id", "n_shingles", F.explode(F.slice("sketch", 1, LISTED)).alias("value"))
    often = values.groupBy("value").agg(F.count("*").alias("times")).where("times > 1")
    size = F.least("n_shingles", F.lit(LISTED))
    alone = size - F.size("shared")
    rarest = F.greatest(size - F.ceil(size * SHARED / LISTED) + 1 - alone, F.lit(0)).cast("int")
    return (
        values.join(often, "value")
        .groupBy("doc_id", "n_shingles")
        .agg(F.array_sort(F.collect_list(F.struct("times", "value"))).alias("shared"))
        .where(rarest > 0)
        .select("doc_id", "n_shingles", F.aggregate("shared", F.lit(0).cast("long"), lambda t, x: t + x["times"]).alias("common"), F.explode(F.slice("shared", F.lit(1), rarest)).alias("x"))
        .select("x.value", "doc_id", "n_shingles", "common")
    )


def similar(left: list[np.ndarray], right: list[np.ndarray], least_percent: int) -> np.ndarray:
    """A matrix of which sets in `left` are similar enough to which in `right`."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    values = np.concatenate([*left, *right])
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    columns = int(number[-1]) + 1 if len(number) else 0
    row, keep = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes)), times[column] > 1
    row, column = row[keep], number[column[keep]]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, columns, 8192):
        part = (column >= start) & (column < start + 8192)
        held = np.zeros((len(left) + len(right), 8192), np.float32)
        held[row[part], column[part] - start] = 1
        common += held[: len(left)] @ held[len(left) :].T
    return 100 * common >= least_percent * (sizes[0][:, None] + sizes[1][None, :] - common)


def links_between(table: pa.Table, least_percent: int) -> pa.Table:
    """Links that join the components in one block of a list, or in two blocks; at most one fewer than components."""
    ids, group, side = table["doc_id"].to_pylist(), table["component"].to_pylist(), table["side"].to_numpy()
    sets: list[np.ndarray] = []
    for piece in pieces(table["text"].combine_chunks()):
        values, first = shingles(piece)
        sets += np.split(values, first[1:-1])
    both = bool(side.any())
    rows = np.flatnonzero(side == 0), np.flatnonzero(side == 1) if both else np.arange(len(ids))
    linked = np.argwhere(similar([sets[i] for i in rows[0]], [sets[i] for i in rows[1]], least_percent)) if len(rows[0]) else []
    root = {x: x for x in group}

    def find(x):
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    out = []
    for i, j in linked:
        a, b = rows[0][i], rows[1][j]
        if find(group[a]) != find(group[b]):
            root[find(group[a])] = find(group[b])
            out.append((ids[a], ids[b]))
    kind = table.schema.field("doc_id").type
    return pa.table({"a": pa.array([x[0] for x in out], kind), "b": pa.array([x[1] for x in out], kind)})


def linked_in_blocks(lists: DataFrame, texts: DataFrame, least_percent: int) -> DataFrame:
    """Links between the components within lists (value, doc_id, component): every member meets every other in some task."""
    blocks = lists.groupBy("value").agg((F.floor(F.count("*") / BLOCK) + 1).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (
        lists.join(blocks, "value")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side"), "doc_id", "component")
    )
    kind = lists.schema["doc_id"].dataType.simpleString()
    return dealt.join(texts, "doc_id").groupBy("value", "i", "j").applyInArrow(lambda table: links_between(table, least_percent), f"a {kind}, b {kind}")


def least_estimate(least_percent: int) -> float:
    """The least estimate from a sketch at which a pair may still have a similarity of least_percent."""
    least = least_percent / 100
    return least - DEVIATIONS * math.sqrt(least * (1 - least) / SKETCH)


def confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    sketch = lambda side: classes.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    text = lambda side: texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    estimate = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b"))) / F.size(union)
    likely = pairs.join(sketch("a"), "a").join(sketch("b"), "b").where(estimate >= least_estimate(least_percent)).select("a", "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = []
                for side in ("text_a", "text_b"):
                    keys = []
                    for piece in pieces(part[side]):
                        values, first = shingles(piece)
                        keys.append(mix(values + mix(np.repeat(np.arange(len(piece)) + piece.first_row, np.diff(first)).astype(np.uint64))))
                        sizes = np.diff(first) if piece.first_row == 0 else np.concatenate([sizes, np.diff(first)])
                    sets.append((np.concatenate(keys), sizes))
                (left, left_sizes), (right, right_sizes) = sets
                common = np.isin(left, right)
                both = np.bincount(np.repeat(np.arange(len(part)), left_sizes)[common], minlength=len(part))
                yield part.select(["a", "b"]).filter(pa.array(100 * both >= least_percent * (left_sizes + right_sizes - both)))

    kind = likely.schema["a"].dataType.simpleString()
    return likely.join(text("a"), "a").join(text("b"), "b").mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of docs.

    Documents are linked when their sets of distinct shingles have an intersection of least_percent of
    their union or more; component_id is the smallest doc_id that links reach, and kept marks that document.
    Documents without words and rows without doc_id are linked with nothing. Only doc_id
    and text are read; doc_id should be unique, and rows that share one share their component.
    """
    folder = shared_folder(docs.sparkSession, "near-duplicates")
    every = written(sketches(docs), f"{folder}/sketches")
    filled = every.where("n_shingles > 0 and doc_id is not null")
    classes = written(filled.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")), f"{folder}/classes")
    lists = written(inverted_lists(classes), f"{folder}/lists")
    texts = written(docs.select("doc_id", "text").join(lists.select("doc_id").distinct().hint("merge"), "doc_id"), f"{folder}/texts")

    leaders = lists.groupBy("value").agg(F.max_by(F.struct("doc_id", "n_shingles"), F.struct("common", "doc_id")).alias("top"))
    leaders = leaders.select("value", F.col("top.doc_id").alias("leader"), F.col("top.n_shingles").alias("size"))
    in_reach = F.least("n_shingles", "size") * 100 >= F.greatest("n_shingles", "size") * least_percent
    pairs = lists.join(leaders, "value").where(in_reach & (F.col("doc_id") != F.col("leader")))
    pairs = pairs.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
    links = written(confirmed(pairs, classes, texts, least_percent), f"{folder}/links-to-leaders")

    found = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = lists.join(found, "doc_id", "left").select("value", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    # Of two members, one is the leader, so they have been compared.
    apart = placed.groupBy("value").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high")).where("members > 2 and low <> high")
    open_lists = written(placed.join(apart.select("value"), "value"), f"{folder}/open-lists")
    links = links.union(written(linked_in_blocks(open_lists, texts, least_percent), f"{folder}/links-in-blocks"))

    component = connected_components(links)
    of_class = classes.join(component, classes["doc_id"] == component["node"], "left").select("set_hash", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    reached = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        every.drop("sketch").join(of_class, ["set_hash", "n_shingles"], "left")
        .select("doc_id", "n_shingles", reached.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The rows of docs but for near-duplicates, of which one row of each group stays, with all columns.

    Each row is judged by its own text, also where rows share a doc_id or have none. Of rows that share both
    doc_id and text, one stays. Rows without words all stay.
    """
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), least_percent).where("n_shingles > 0")
    fates = found.groupBy(F.col("doc_id").alias("key")).agg(F.first("kept").alias("kept"), F.count("*").alias("times")).where("not kept or times > 1")
    fates = written(fates, shared_folder(docs.sparkSession, "fates"))
    repeated = rows.join(fates.where("kept").select("key"), "key").dropDuplicates(["key"])
    stay = rows.join(fates.select("key"), "key", "left_anti").unionByName(repeated)
    return stay.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(read_corpus(spark, data_dir))
