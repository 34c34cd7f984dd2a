"""Quality rules on documents, run as a cascade that stops at the first rule to reject.

Every rule is timed and tried on a sample of the documents. The rules then run
in the order of rejections per second, each only on the documents that all
rules before it let pass. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattline.llm.storage import read_corpus
from wattline.llm.text import ALPHANUMERIC, NOT_SPACE, Piece, Spans, pieces, repeated, span_hashes, window_hashes, words

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 500

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

Rule = Callable[[Piece], np.ndarray]


def per_text(piece: Piece, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(sums[piece.bounds])


def repeated_words(piece: Piece, found: Spans) -> np.ndarray:
    """Words of each text in windows of REPEAT_WINDOW words that it holds twice or more."""
    hashes = span_hashes(piece.data, found.starts, found.ends)
    windows, at = window_hashes(hashes, found.first, REPEAT_WINDOW)
    owner = found.owner
    again, _ = repeated(windows, owner[at])
    change = np.zeros(len(hashes) + 1, np.int64)
    change[at[again]] += 1
    change[at[again] + REPEAT_WINDOW] -= 1
    return np.bincount(owner[np.cumsum(change)[:-1] > 0], minlength=len(piece))


def repeated_lines(piece: Piece, found: Spans) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    lines = split_lines(piece)
    filled = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    owner = lines.owner[filled]
    _, later = repeated(span_hashes(piece.data, lines.starts[filled], lines.ends[filled]), owner)
    return np.bincount(owner[later], minlength=len(piece))


def split_lines(piece: Piece) -> Spans:
    breaks = np.flatnonzero(piece.data == 0x0A)
    starts = np.sort(np.concatenate([piece.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([piece.bounds[1:], breaks]))
    # The break that ends a text opens a last, empty line in it, not in the next text.
    first = np.arange(len(piece) + 1) + np.searchsorted(breaks, piece.bounds)
    return Spans(starts, ends, first)


def measure(piece: Piece) -> dict[str, np.ndarray]:
    """The counts that are reported for every document."""
    found = words(piece, NOT_SPACE)
    leads = (piece.data & 0xC0) != 0x80
    return {
        "n_words": found.counts,
        "word_chars": per_text(piece, leads & NOT_SPACE[piece.data]),
        "n_symbols": per_text(piece, SYMBOLS[piece.data]),
        "n_dup_lines": repeated_lines(piece, found),
        "n_repeat_words": repeated_words(piece, found),
    }


def many_symbols(piece: Piece) -> np.ndarray:
    """Over two symbols for every five words."""
    return 5 * per_text(piece, SYMBOLS[piece.data]) > 2 * words(piece, NOT_SPACE).counts


def few_letters(piece: Piece) -> np.ndarray:
    """Under 60 % of the bytes outside white space belong to letters or digits."""
    return 100 * per_text(piece, ALPHANUMERIC[piece.data]) < 60 * per_text(piece, NOT_SPACE[piece.data])


def odd_word_length(piece: Piece) -> np.ndarray:
    """Words of under 2 or over 20 characters on average, as in lists of signs or encoded data."""
    chars, count = per_text(piece, ((piece.data & 0xC0) != 0x80) & NOT_SPACE[piece.data]), words(piece, NOT_SPACE).counts
    return (chars < 2 * count) | (chars > 20 * count)


def repeated_line_share(piece: Piece) -> np.ndarray:
    """Over half of the lines with words repeat an earlier line."""
    found, lines = words(piece, NOT_SPACE), split_lines(piece)
    filled = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    return 2 * repeated_lines(piece, found) > np.bincount(lines.owner[filled], minlength=len(piece))


def stutter(piece: Piece) -> np.ndarray:
    """Over 30 % of the words equal the word before them."""
    found = words(piece, NOT_SPACE)
    hashes, owner = span_hashes(piece.data, found.starts, found.ends), found.owner
    same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    return 100 * np.bincount(owner[1:][same], minlength=len(piece)) > 30 * found.counts


RULES: dict[str, Rule] = {rule.__name__: rule for rule in (many_symbols, few_letters, odd_word_length, repeated_line_share, stutter)}


def taken(piece: Piece, keep: np.ndarray) -> Piece:
    """The texts of a piece at the given places."""
    sizes = np.diff(piece.bounds)
    return Piece(piece.first_row, piece.data[np.repeat(np.isin(np.arange(len(piece)), keep), sizes)], np.concatenate([[0], np.cumsum(sizes[keep])]))


def rule_order(docs: DataFrame, rules: dict[str, Rule], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejections per second on up to `sample_rows` documents, the most first."""

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                for name, rule in rules.items():
                    began = time.perf_counter()
                    rejected = int(rule(piece).sum())
                    yield pa.RecordBatch.from_pydict({"rule": [name], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    tried = docs.select("text").limit(sample_rows).mapInArrow(trial, "rule string, rejected long, seconds double")
    rate = {r["rule"]: r["rejected"] / max(r["seconds"], 1e-9) for r in tried.groupBy("rule").sum("rejected", "seconds").toDF("rule", "rejected", "seconds").collect()}
    return sorted(rules, key=lambda name: -rate.get(name, 0.0))


def judge(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The counts of `measure` for each row of docs, and whether it is kept.

    base_failed: fewer than MIN_WORDS words, or over MAX_REPEATED_PERCENT of the words in
    repeated windows. These follow from counts that every document gets anyway, so
    they go first; `rules` then run as the cascade on the others. A null or
    empty text has only zeros and fails. Columns other than doc_id and text aren't read.
    """
    order = [rules[name] for name in rule_order(docs, rules, sample_rows)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                found = measure(piece)
                failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
                left = np.flatnonzero(~failed)
                rest = taken(piece, left)
                for rule in order:
                    if not len(left):
                        break
                    passed = np.flatnonzero(~rule(rest))
                    if len(passed) < len(left):
                        left, rest = left[passed], taken(rest, passed)
                kept = np.zeros(len(piece), bool)
                kept[left] = True
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(piece.first_row, len(piece)), **found, "base_failed": failed, "kept": kept})

    source = docs.select("doc_id", "text")
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {counts}, base_failed boolean, kept boolean")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(read_corpus(spark, data_dir))
