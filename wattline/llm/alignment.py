"""Alignment of two tokenizers over a corpus: which of their tokens cover the same bytes, and how often.

Tokens of both kinds are spans of the same bytes. Every token points to the overlapping token that
reaches farthest to the right; doubling these pointers leads each token to the last one of its
component, which names the group. How many documents link a pair of ids is counted for blocks of texts
first, so that Spark shuffles each pair once for each block and not for each document.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wattline.llm.byte_pairs import Merges, encode_block, ranges
from wattline.llm.storage import read_corpus, shared_folder, written
from wattline.llm.text import Piece, pieces

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@dataclass
class Strings:
    """Byte strings by number: all of them one after the other, where each starts, and their sizes."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes]) -> Strings:
        sizes = np.array([len(s) for s in strings])
        return cls(np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.starts[numbers], self.sizes[numbers])]


@dataclass
class Tokens:
    """The ids of several texts one after the other, the text of each, and its size in bytes."""

    ids: np.ndarray
    text: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]], strings: Strings) -> Tokens:
        ids = np.fromiter(chain.from_iterable(lists), np.int64)
        return cls(ids, np.repeat(np.arange(len(lists)), [len(ids) for ids in lists]), strings.sizes[ids])

    def only(self, good: np.ndarray) -> Tokens:
        kept = good[self.text]
        return Tokens(self.ids[kept], self.text[kept], self.sizes[kept])


@cache
def byte_level(content: bytes) -> tuple[Merges, Strings]:
    """The merges and the bytes of the ids of a byte-level BPE, without its special tokens.

    Its entries write printable bytes of Latin-1 as themselves and the others as the characters from U+0100 on. Ids must follow the order of the merges.
    """
    model = json.loads(content)["model"]
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if made != sorted(made):
        raise ValueError("the ids do not follow the order of the merges")
    known = set(made)
    tokens = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if i in known or len(token) == 1}
    merges = Merges.of(tokens)
    return merges, Strings(merges.data, merges.starts, merges.sizes)


@cache
def piecewise(content: bytes) -> tuple[SentencePieceProcessor, Strings]:
    """The tokenizer and the bytes of its ids; U+2581 stands for a space, and <0xHH> for one byte."""
    model = SentencePieceProcessor(model_proto=content)
    text = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, Strings.of([bytes([int(t[3:5], 16)]) if model.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(text)])


@cache
def decimals(count: int) -> Strings:
    return Strings.of([b"%d" % i for i in range(count)])


def groups_of(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both kinds, from 0; both kinds cover the same bytes."""
    count = len(ends_a)
    over_b = np.searchsorted(ends_b, ends_a - 1, "right")
    over_a = np.searchsorted(ends_a, ends_b - 1, "right")
    # A token of the second kind that no overlapping token surpasses is the last of its component.
    last = ends_a[over_a] == ends_b
    to = np.concatenate([count + over_b, np.where(last, count + np.arange(len(ends_b)), over_a)])
    while (to[to] != to).any():
        to = to[to]
    number = np.cumsum(last) - 1
    return number[to[:count] - count], number[to[count:] - count]


def written_groups(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, texts: int) -> list[str]:
    """For each text the SHA-256 of its groups as `a1,a2|b1;a3|b2,b3`; '' for a text without tokens."""
    place = np.concatenate([np.arange(len(group_a)) + np.searchsorted(group_b, group_a), np.arange(len(group_b)) + np.searchsorted(group_a, group_b, "right")])
    ids, marks, text = np.empty(len(place), np.int64), np.full(len(place), ord(","), np.uint8), np.empty(len(place), np.int64)
    ids[place], text[place] = np.concatenate([a.ids, b.ids]), np.concatenate([a.text, b.text])
    for groups, places, mark in ((group_a, place[: len(group_a)], "|"), (group_b, place[len(group_a) :], ";")):
        marks[places[np.append(groups[1:] != groups[:-1], True)[: len(groups)]]] = ord(mark)
    numbers = decimals(1 << 18)
    sizes = numbers.sizes[ids]
    ends = np.cumsum(sizes + 1)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    out[ranges(ends - 1 - sizes, sizes)] = numbers.joined(ids)
    out[ends - 1] = marks
    bounds = np.concatenate([[0], ends])[np.searchsorted(text, np.arange(texts + 1))].tolist()
    return [hashlib.sha256(out[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(bounds[:-1], bounds[1:], strict=True)]


def align(piece: Piece, texts: list[str], first: bytes, second: bytes) -> dict:
    """One row about a block of texts: `docs` with counts and links of each, and the distinct `pairs` of linked ids."""
    (merges, strings_a), (model, strings_b) = byte_level(first), piecewise(second)
    spaced = np.insert(piece.data, piece.bounds[:-1], ord(" "))
    sizes = np.diff(piece.bounds) + 1
    ids, bounds = next(encode_block(merges, [Piece(0, spaced, piece.bounds + np.arange(len(piece.bounds)))]))
    a = Tokens(ids, np.repeat(np.arange(len(texts)), np.diff(bounds)), strings_a.sizes[ids])
    b = Tokens.of(model.encode(texts, num_threads=1), strings_b)
    good = sizes > 1
    for tokens in (a, b):
        good &= np.bincount(tokens.text, tokens.sizes, len(texts)).astype(np.int64) == sizes
    for tokens, strings in ((a, strings_a), (b, strings_b)):
        wrong = np.repeat(np.arange(len(texts)), sizes * good)[strings.joined(tokens.only(good).ids) != spaced[np.repeat(good, sizes)]]
        good &= np.bincount(wrong, minlength=len(texts)) == 0
    a, b = a.only(good), b.only(good)
    ends_a, ends_b = np.cumsum(a.sizes), np.cumsum(b.sizes)
    group_a, group_b = groups_of(ends_a, ends_b) if len(ends_a) else (ends_a, ends_b)
    low, high = np.searchsorted(ends_b, ends_a - a.sizes, "right"), np.searchsorted(ends_b, ends_a - 1, "right")
    pair = np.repeat(a.ids, high - low + 1) << 32 | b.ids[ranges(low, high - low + 1)]
    pairs, which = np.unique(pair, return_inverse=True)
    of_text, times = np.unique(np.repeat(a.text, high - low + 1) * max(len(pairs), 1) + which, return_counts=True)
    owner, which = np.divmod(of_text, max(len(pairs), 1))
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    links = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(which, pa.int32()), pa.array(times, pa.int32())], ["at", "times"]))
    count = lambda text: np.bincount(text, minlength=len(texts))
    columns = {"n_a": count(a.text), "n_b": count(b.text), "n_groups": count(b.text[np.append(group_b[1:] != group_b[:-1], True)[: len(group_b)]]), "n_links": np.bincount(owner, times, len(texts)).astype(np.int64), "groups_sha256": written_groups(a, b, group_a, group_b, len(texts)), "links": links}
    return {"columns": columns, "pairs": pairs, "docs": np.bincount(which, minlength=len(pairs))}


def align_texts(spark: SparkSession, docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """Align the tokens of a byte-level BPE (A, over a space and the text) with those of a SentencePiece model (B).

    Returns for each row of docs, repeated ones too, doc_id, n_a, n_b, n_groups, n_links (overlapping pairs of
    tokens), n_best (links with a pair of ids that more documents hold than any other of its A id, ties included),
    count_sum (over links, how many documents hold that pair) and groups_sha256. A text that is null or empty, or that
    either tokenizer changes, has no tokens: its counts are 0 and the hash is ''. Other columns are not read.
    """
    contents = []
    for path in (byte_level_file, pieces_file):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = spark.sparkContext.broadcast(contents)
    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch["text"].fill_null("")
            for piece in pieces(texts):
                found = align(piece, texts.slice(piece.first_row, len(piece)).to_pylist(), *files.value)
                columns = [batch["doc_id"].slice(piece.first_row, len(piece)), *[pa.array(c) if not isinstance(c, pa.Array) else c for c in found["columns"].values()]]
                rows = pa.StructArray.from_arrays(columns, ["doc_id", *found["columns"]])
                pairs = pa.StructArray.from_arrays([pa.array(found["pairs"]), pa.array(found["docs"])], ["pair", "docs"])
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.RecordBatch.from_arrays([pa.array([number]), one(rows), one(pairs)], names=["block", "texts", "pairs"])
                number += 1

    row = f"doc_id: {kind}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string, links: array<struct<at: int, times: int>>"
    made = written(source.mapInArrow(blocks, f"block long, texts array<struct<{row}>>, pairs array<struct<pair: bigint, docs: bigint>>"), shared_folder(spark, "aligned-blocks"))
    held = made.select("block", F.posexplode("pairs").alias("at", "held")).select("block", "at", "held.pair", "held.docs")
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    counts = held.groupBy("pair").agg(F.sum("docs").alias("n")).select("pair", "n", (F.col("n") == F.max("n").over(of_first)).alias("best"))
    counts = held.select("block", "at", "pair").join(counts, "pair").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("at", "n", "best"))).alias("counts"))
    counts = counts.select("block", F.col("counts.n").alias("n"), F.col("counts.best").alias("best"))
    sums = F.expr("""transform(texts, t -> struct(t.doc_id, t.n_a, t.n_b, t.n_groups, t.n_links,
        aggregate(t.links, 0L, (sum, x) -> sum + if(best[x.at], x.times, 0)) as n_best,
        aggregate(t.links, 0L, (sum, x) -> sum + n[x.at] * x.times) as count_sum, t.groups_sha256))""")
    return made.select("block", "texts").join(counts, "block", "left").select(F.inline(sums))


def alignment_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Counts and digests of the alignment of every document, by two tokenizers in `folder` (default: TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return align_texts(spark, read_corpus(spark, data_dir), os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))
