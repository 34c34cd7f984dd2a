"""Language identification by n-gram filters that answer for all languages at once.

One Bloom filter per language would need a look-up in each; here they are laid
across each other, so that a slot holds one bit for every language and a few
look-ups return all languages that contain an n-gram. A text goes to the language that
holds most of its n-grams, after taking off the share that filters of
this fill report by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.storage import read_corpus
from wattline.llm.text import ALPHANUMERIC, mix, pieces

GRAM = 4  # bytes
SLOT_BITS = 20
LOOK_UPS = 3
WORD = 64  # languages in one integer of a slot
SAMPLE_PER_LANGUAGE = 3000
#: Rarer n-grams of a language are left out, so that it has 1 / LEAST_RATE of them at most.
LEAST_RATE = 1e-5
#: An n-gram belongs to the languages that use it at least this often against its most frequent user.
LEAST_SHARE = 0.4
UNKNOWN = "und"

PLAIN = np.where(ALPHANUMERIC, np.arange(256), 0x20).astype(np.uint8)
PLAIN[list(b"0123456789")] = 0x20


def grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row of a piece, its n-grams, and where those of each text start and the last end.

    Texts are taken in lower case, with a blank for whatever is neither an ASCII letter
    nor beyond ASCII, and blanks around them, so that a single letter has n-grams too.
    N-grams with two blanks next to each other are left out.
    """
    framed = pc.binary_join_element_wise(" ", pc.utf8_lower(texts.fill_null("")), " ", "", "")
    for piece in pieces(framed):
        data = PLAIN[piece.data].astype(np.uint32)
        count = max(len(data) - GRAM + 1, 0)
        keys = np.zeros(count, np.uint32)
        for j in range(GRAM):
            keys |= data[j : count + j] << np.uint32(8 * j)
        blank = data == 0x20
        use = ~(blank[:-1] & blank[1:])
        whole = use[:count] & use[1 : count + 1] if count else np.zeros(0, bool)
        for j in range(1, GRAM):
            ends = piece.bounds[1:] - j
            whole[ends[(ends >= 0) & (ends < count)]] = False
        at = np.flatnonzero(whole)
        yield piece.first_row, keys[at], np.searchsorted(at, piece.bounds)


def slots(keys: np.ndarray, bits: int, look_ups: int) -> list[np.ndarray]:
    """The places of each n-gram in the filter."""
    mixed = mix(keys.astype(np.uint64) + np.uint64(1))
    return [((mixed >> np.uint64(i * (64 // look_ups))) & np.uint64((1 << bits) - 1)).astype(np.int64) for i in range(look_ups)]


@dataclass
class LanguageFilter:
    """masks[slot, i] has a bit for each of WORD languages."""

    languages: list[str]
    masks: np.ndarray
    look_ups: int = LOOK_UPS

    @property
    def mistaken(self) -> np.ndarray:
        """For each language, the share of foreign n-grams that its filter reports."""
        fill = [((self.masks[:, i // WORD] >> np.uint64(i % WORD)) & np.uint64(1)).mean() for i in range(len(self.languages))]
        return np.array(fill) ** self.look_ups

    def shares(self, keys: np.ndarray, bounds: np.ndarray, mistaken: np.ndarray) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language holds."""
        found = None
        for at in slots(keys, int(len(self.masks)).bit_length() - 1, self.look_ups):
            found = self.masks[at] if found is None else found & self.masks[at]
        total = np.diff(bounds)
        out = np.zeros((len(total), len(self.languages)))
        for i in range(len(self.languages)):
            sums = np.concatenate([[0], np.cumsum((found[:, i // WORD] >> np.uint64(i % WORD)) & np.uint64(1), dtype=np.int64)])
            hits = np.diff(sums[bounds]) / np.maximum(total, 1)
            out[:, i] = np.clip((hits - mistaken[i]) / max(1 - mistaken[i], 1e-9), 0, 1)
        return out


def learn(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, least_rate: float = LEAST_RATE, bits: int = SLOT_BITS) -> LanguageFilter:
    """Build the filter from the columns text and lang; rows where either is null teach nothing.

    About `sample` documents of each language, chosen by a hash of the text, are
    read, and n-grams that make up `least_rate` of a language's or more are kept. The driver receives the
    list of languages and the filled slots, at most 2 ** bits for every WORD languages.
    """
    spark = docs.sparkSession
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    if not languages:
        return LanguageFilter([], np.zeros((1 << bits, 1), np.uint64))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample / sizes[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).dropDuplicates(["text", "lang"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {lang: i for i, lang in enumerate(languages)}
        for batch in batches:
            lang = np.array([number[x] for x in batch["lang"].to_pylist()], np.uint64)
            for row, keys, bounds in grams(batch["text"]):
                owner = np.repeat(lang[row : row + len(bounds) - 1], np.diff(bounds))
                pairs, times = np.unique(owner << np.uint64(32) | keys, return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang_no": (pairs >> np.uint64(32)).astype(np.int32), "gram": (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), "times": times})

    counted = chosen.mapInArrow(count, "lang_no int, gram long, times long").groupBy("lang_no", "gram").agg(F.sum("times").alias("times"))
    totals = counted.groupBy("lang_no").agg(F.sum("times").alias("total"))
    rates = counted.join(F.broadcast(totals), "lang_no").withColumn("rate", F.col("times") / F.col("total"))
    common = rates.where(F.col("rate") >= least_rate).withColumn("top", F.max("rate").over(Window.partitionBy("gram")))
    owned = common.where(F.col("rate") >= LEAST_SHARE * F.col("top"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = batch["lang_no"].to_numpy()
            for at in slots(batch["gram"].to_numpy(), bits, LOOK_UPS):
                yield pa.RecordBatch.from_pydict({"slot": at, "word": lang // WORD, "bit": np.left_shift(np.uint64(1), (lang % WORD).astype(np.uint64)).view(np.int64)})

    filled = owned.select("lang_no", "gram").mapInArrow(place, "slot long, word int, bit long").groupBy("slot", "word").agg(F.bit_or("bit").alias("mask")).toArrow()
    masks = np.zeros((1 << bits, -(-len(languages) // WORD)), np.uint64)
    masks[filled["slot"].to_numpy(), filled["word"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    return LanguageFilter(languages, masks)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score of each row of docs, from its text alone.

    lang_pred is UNKNOWN, with score 0, for a null text, one without letters, or a model without
    languages. Ties go to the language with more documents when it was learned.
    score is the share of the text's n-grams that the language holds.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, model.mistaken))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, mistaken = shared.value
        for batch in batches:
            lettered = pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            for row, keys, bounds in grams(batch["text"]):
                size = len(bounds) - 1
                known = lettered[row : row + size] & bool(model.languages)
                shares = model.shares(keys, bounds, mistaken) if model.languages else np.zeros((size, 1))
                best = shares.argmax(axis=1)
                names = np.array([*model.languages, UNKNOWN], object)[np.where(known, best, -1)]
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(row, size), "lang_pred": pa.array(names, pa.string()), "score": np.where(known, shares[np.arange(size), best], 0.0)})

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageFilter, least_score: float = 0.1) -> DataFrame:
    """The rows of docs whose text is in a known language: those with letters and a score of least_score or more.

    All columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, model.mistaken))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, mistaken = shared.value
        for batch in batches:
            keep = pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False).copy()
            for row, keys, bounds in grams(batch["text"]):
                best = model.shares(keys, bounds, mistaken).max(axis=1, initial=0)
                keep[row : row + len(best)] &= best >= least_score
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """One document in five, by its id, is kept from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read_corpus(spark, data_dir)
    model = learn(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
