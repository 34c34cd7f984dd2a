"""Vectorised reading of a text column in Arrow batches: bytes, words, and hashes of spans.

Tasks that look at every word of every text work on arrays of whole pieces of
a batch instead of on Python strings. A piece holds complete texts only; a text
longer than the piece size is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: Bytes that are not white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of ASCII letters and digits, and of all other characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*b"0123456789", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so equal only for equal values)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte; in LOWER_VALUES A-Z have those of a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]


@dataclass
class Piece:
    """Consecutive texts of a batch: their bytes, and where each starts and the last ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Spans:
    """Starts and ends of words or lines; those of text i have the indexes first[i] to first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text of each span."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Split the texts of a batch into pieces of about `size` bytes; a null counts as an empty text."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, values = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1 + texts.offset)[texts.offset :]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield Piece(row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


def words(piece: Piece, of_word: np.ndarray) -> Spans:
    """The longest runs of bytes for which `of_word` holds, never across texts."""
    inside = np.zeros(len(piece.data) + 2, bool)
    inside[1:-1] = of_word[piece.data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = piece.bounds[(piece.bounds > 0) & (piece.bounds < len(piece.data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, piece.bounds))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << bits
    inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
    up, down = np.full(size, MULTIPLIER), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """64-bit hashes of data[starts[i]:ends[i]]."""
    up, down = _powers(max(12, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hashes that span_hashes gives of every `size` consecutive bytes."""
    up, down = _powers(max(12, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])


def window_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all `size` consecutive words of a text, and the index of each one's first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(count, np.uint64)
    for j in range(size):
        rolled = rolled * MULTIPLIER + hashes[j : j + count]
    whole = np.ones(count, bool)
    for j in range(1, size):
        last = first[1:] - j
        last = last[(last >= first[:-1]) & (last < count)]
        whole[last] = False
    at = np.flatnonzero(whole)
    return mix(rolled[at]), at


def repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in the same text, and which of those are not the first there."""
    keys = mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    later, some = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][equal]] = True
    some[order[1:][equal]] = True
    some[order[:-1][equal]] = True
    return some, later
