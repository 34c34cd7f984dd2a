"""Byte-level BPE encoding and decoding of whole texts by replaying merges over a block of the corpus.

Each task splits its texts into the matches of the split pattern, keeps every
distinct match once, and replays the merges over all of them together: an index
from rank to the positions where a pair of that rank stands is emptied in rank
order, and each merge looks up only the pairs that its neighbours now form.
The cost grows with distinct matches, not with their occurrences.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from wattline.llm.storage import read_corpus
from wattline.llm.text import Piece, pieces, span_hashes

VOCABULARY = "byte_bpe_50k.tiktoken"
LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 0
NONE = np.int64(1 << 40)
#: Endings that stay a match of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_classes() -> np.ndarray:
    """The class of each code point, as the split pattern tells them apart."""
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    classes = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            classes[found.start() : found.end()] = kind
    return classes


def match_starts(piece: Piece) -> np.ndarray:
    """Where each match of the split pattern starts, in bytes.

    A match is a run of letters, of numbers or of other signs, with one blank
    before it if there is one; an apostrophe with one of ENDINGS; or white space,
    whose last character is left out where something follows it.
    """
    if not len(piece.data):
        return np.zeros(0, np.int64)
    chars = np.frombuffer(piece.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((piece.data & 0xC0) != 0x80)
    kinds = character_classes()[chars]
    bounds = np.searchsorted(at, piece.bounds)
    opens = np.zeros(len(chars) + 1, bool)
    opens[bounds] = True
    first = opens.copy()  # the first character of a text
    opens[1:-1] |= kinds[1:] != kinds[:-1]
    after = np.flatnonzero(opens[1:-1] & ~first[1:-1] & (kinds[1:] != SPACE) & (kinds[:-1] == SPACE)) + 1
    opens[after - 1] = True
    opens[after[chars[after - 1] == 0x20]] = False
    marks = np.flatnonzero(opens[:-1] & (chars == ord("'")))
    text_end = bounds[np.searchsorted(bounds, marks, "right")] if len(marks) else marks
    padded = np.concatenate([chars, np.zeros(3, np.uint32)])
    for ending in ENDINGS:
        fits = marks + len(ending) < text_end
        for j, letter in enumerate(ending, 1):
            fits &= padded[marks + j] == ord(letter)
        opens[marks[fits] + 1] = False
        opens[marks[fits] + len(ending) + 1] = True
    return at[np.flatnonzero(opens[:-1])]


@dataclass
class Merges:
    """A vocabulary: the bytes of each id, the rank of each pair of ids, and ids by the hash of their bytes."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    single: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    hashes: np.ndarray
    by_hash: np.ndarray

    @classmethod
    def of(cls, tokens: dict[bytes, int]) -> Merges:
        known = sorted(((tokens[a] << 32 | tokens[b], rank) for token, rank in tokens.items() for i in range(1, len(token)) if (a := token[:i]) in tokens and (b := token[i:]) in tokens))
        pairs = np.array(known, np.int64).reshape(-1, 2)
        by_id = [b""] * (max(tokens.values()) + 1)
        for token, rank in tokens.items():
            by_id[rank] = token
        data, sizes = np.frombuffer(b"".join(by_id), np.uint8), np.array([len(x) for x in by_id])
        starts = np.cumsum(sizes) - sizes
        hashes = span_hashes(data, starts, starts + sizes)
        order = np.argsort(hashes)
        return cls(data, starts, sizes, np.array([tokens[bytes([b])] for b in range(256)]), pairs[:, 0].copy(), pairs[:, 1].copy(), hashes[order], order)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NONE."""
        if not len(self.pairs):
            return np.full(len(left), NONE)
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NONE)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.starts[ids], self.sizes[ids])]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers from starts[i] on, sizes[i] of them, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def replay(merges: Merges, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words (their bytes one after the other in `data`), and how many each word has."""
    wall = np.int64(1 << 30)  # stands before, between and after words and forms no pair
    inner = np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes) + 1
    ids = np.full(len(data) + len(sizes) + 1, wall)
    ids[inner] = merges.single[data]
    after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
    after[-1], before[0] = len(ids) - 1, 0
    stands = np.full(len(ids), NONE)  # the rank of the pair that starts at a position
    index: dict[int, list[np.ndarray]] = {}
    heap: list[int] = []

    def look_up(at: np.ndarray) -> None:
        stands[at] = found = merges.rank(ids[at], ids[after[at]])
        at, found = at[found != NONE], found[found != NONE]
        if not len(at):
            return
        order = np.argsort(found, kind="stable")
        at, found = at[order], found[order]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        for rank, low, high in zip(found[np.r_[0, cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(at)], strict=True):
            if rank not in index:
                index[rank] = []
                heapq.heappush(heap, rank)
            index[rank].append(at[low:high])

    look_up(inner)
    while heap:
        rank = heapq.heappop(heap)
        at = index.pop(rank)
        at = np.sort(np.concatenate(at))
        at = at[stands[at] == rank]
        at = at[np.append(True, at[1:] != at[:-1])[: len(at)]]
        if not len(at):
            continue
        chained = np.flatnonzero(at[1:] == after[at[:-1]]) + 1
        if len(chained):  # as in aaaa: every other pair of such a run, from its left
            heads = np.ones(len(at), bool)
            heads[chained] = False
            places = np.arange(len(at))
            at = at[(places - np.maximum.accumulate(np.where(heads, places, 0))) % 2 == 0]
        gone = after[at]
        ids[at], ids[gone], stands[gone] = rank, -1, NONE
        after[at] = after[gone]
        before[after[at]] = at
        look_up(np.concatenate([at, before[at]]))
    counts = np.add.reduceat(ids[inner] >= 0, np.cumsum(sizes) - sizes) if len(sizes) else sizes
    return ids[inner][ids[inner] >= 0], counts


def encode_block(merges: Merges, block: list[Piece]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each piece, the ids of its texts, and where those of each text start and the last end."""
    found, hashes, words, sizes = [], [], [], []
    for piece in block:
        starts = match_starts(piece)
        ends = np.append(starts[1:], len(piece.data)) if len(starts) else starts
        own, sample, which = np.unique(span_hashes(piece.data, starts, ends), return_index=True, return_inverse=True)
        found.append((np.searchsorted(starts, piece.bounds), which.astype(np.int32)))
        hashes.append(own)
        sizes.append(ends[sample] - starts[sample])
        words.append(piece.data[ranges(starts[sample], sizes[-1])])
    distinct, sample, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    data, sizes = np.concatenate(words), np.concatenate(sizes)
    data, sizes = data[ranges((np.cumsum(sizes) - sizes)[sample], sizes[sample])], sizes[sample]
    ids, counts = replay(merges, data, sizes)
    offsets = np.cumsum(counts) - counts
    # A match that is itself in the vocabulary is that id, however its merges go.
    at = np.minimum(np.searchsorted(merges.hashes, distinct), len(merges.hashes) - 1)
    whole = (merges.hashes[at] == distinct) & (counts > 1)
    ids[offsets[whole]] = merges.by_hash[at[whole]]
    counts[whole] = 1
    used = 0
    for (first, own), known in zip(found, hashes, strict=True):
        word = which[used : used + len(known)][own]
        used += len(known)
        totals = np.concatenate([[0], np.cumsum(counts[word])])
        yield ids[ranges(offsets[word], counts[word])], totals[first]


@cache
def _merges(content: bytes) -> Merges:
    return Merges.of({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token})


def encode_texts(spark: SparkSession, docs: DataFrame, vocabulary: str, ids: bool = False, more: Sequence[str] = ()) -> DataFrame:
    """Encode the column `text` by the rank file `vocabulary`, then decode the ids.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded bytes), and with `ids`
    also the ids themselves. One row for each row of docs, repeated ones too; a null
    text counts as empty and has no tokens. Columns of docs that `more` names follow doc_id;
    others than these, doc_id and text are not read.
    """
    with open(vocabulary, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())
    kept = ["doc_id", *more]
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _merges(content.value)
        for batch in batches:
            block = list(pieces(batch["text"]))
            for piece, (tokens, bounds) in zip(block, encode_block(merges, block) if block else (), strict=True):
                decoded = merges.decode(tokens)
                ends = np.concatenate([[0], np.cumsum(merges.sizes[tokens])])[bounds]
                packed = tokens.astype("<u4")
                digest = lambda data, cuts: [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
                columns = [*[batch[c].slice(piece.first_row, len(piece)) for c in kept], pa.array(np.diff(bounds)), pa.array(digest(packed, bounds)), pa.array(digest(decoded, ends))]
                if ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens, pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * ids])

    source = docs.select(*kept, "text")
    kinds = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in kept)
    return source.mapInArrow(encode, f"{kinds}, {schema}")


def token_digests(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Token counts and digests of every document, by the rank file in `folder` (default: TOKENIZER_DIR)."""
    return encode_texts(spark, read_corpus(spark, data_dir), os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
