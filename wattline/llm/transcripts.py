"""Chat transcripts: recover who speaks from plain text, and render the turns in one form.

A hidden Markov model has two states for each role, for the first and the later lines of a turn, and sees each
line's speaker marker, length and closing question mark. The best path (Viterbi) gives
every line its role, also where a marker is missing or unknown. Long
transcripts are cut into chunks: the best scores between all states at a chunk's
ends are computed first, the path through these decides the ends, each chunk is then solved on its own, and turns
that cross chunks are put together again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.llm.storage import shared_folder, written

ROLES = ("system", "user", "assistant")
#: Names that transcripts give to the speakers, by role.
MARKERS = (
    ("system", "system|instructions?|context"),
    ("user", "user|human|customer|question|me|q"),
    ("assistant", "assistant|ai|bot|agent|answer|model|a"),
)
MARKER = r"^\s*[#*\[<|]*\s*({names})\s*[\]>|*]*\s*[:>]\s*"
STATES = 2 * len(ROLES)
SYMBOLS = (len(ROLES) + 1) * 2 * 3
CHUNK_PARTS = 64


def marker(names: str = "|".join(names for _, names in MARKERS)) -> str:
    return "(?i)" + MARKER.format(names=names)


def symbol(line: Column) -> Column:
    """What the model sees of a line, as a number under SYMBOLS."""
    speaker = F.lit(0)
    for i, (_, names) in enumerate(MARKERS, 1):
        speaker = F.when(line.rlike(marker(names)), i).otherwise(speaker)
    length = F.when(F.length(line) > 200, 2).when(F.length(line) > 60, 1).otherwise(0)
    return ((speaker * 2 + line.rlike(r"\?\s*$").cast("int")) * 3 + length).cast("int")


def lines_of(parts: DataFrame, *more: str) -> DataFrame:
    """The lines of each part of a transcript, from 0; a null text is one empty line."""
    return parts.select("conv_id", "turn", *more, F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("line_no", "line"))


def learn(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of the next state (the last row: of the first) and of the symbols, from parts with a known role."""
    roles = F.array(*[F.lit(role) for role in ROLES])
    known = labelled.where(F.col("role").isin(*ROLES)).withColumn("number", F.array_position(roles, F.col("role")) - 1)
    seen = lines_of(known, "number").select((2 * F.col("number") + F.least("line_no", F.lit(1))).cast("int").alias("state"), symbol(F.col("line")).alias("symbol"))
    emitted = np.full((STATES, SYMBOLS), 0.5)
    for row in seen.groupBy("state", "symbol").count().collect():
        emitted[row["state"], row["symbol"]] += row["count"]
    moved = np.full((STATES + 1, STATES), 0.01)
    moved[:, 1::2] = 0  # a later line follows a line of the same role only
    for first in range(0, STATES, 2):
        moved[[first, first + 1], first + 1] = 0.01
    before = F.lag("number").over(Window.partitionBy("conv_id").orderBy("turn"))
    turns = known.select("number", before.alias("before"), F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("lines"))
    for row in turns.groupBy("before", "number").agg(F.count("*").alias("turns"), F.sum("lines").alias("lines")).collect():
        first, later = 2 * int(row["number"]), row["lines"] - row["turns"]
        moved[[STATES] if row["before"] is None else [2 * int(row["before"]), 2 * int(row["before"]) + 1], first] += row["turns"]
        moved[[first, first + 1], first + 1] += later
    with np.errstate(divide="ignore"):
        return np.log(moved / moved.sum(axis=1, keepdims=True)), np.log(emitted / emitted.sum(axis=1, keepdims=True))


def between_ends(seen: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> np.ndarray:
    """The best score from each state before a chunk to each state of its last line."""
    score = moves + emits[:, seen[0]]
    for x in seen[1:]:
        score = (score[:, :, None] + moves[None, :STATES]).max(axis=1) + emits[:, x]
    return score


def best_path(seen: np.ndarray, moves: np.ndarray, emits: np.ndarray, start: int, end: int) -> list[int]:
    """The best states of a chunk's lines between given ends."""
    score, back = moves[start] + emits[:, seen[0]], []
    for x in seen[1:]:
        step = score[:, None] + moves[:STATES]
        back.append(step.argmax(axis=0))
        score = step.max(axis=0) + emits[:, x]
    path = [end]
    for best in reversed(back):
        path.append(int(best[path[-1]]))
    return path[::-1]


def in_chunks(parts: DataFrame) -> DataFrame:
    """key, conv_id, chunk and lines: the lines of about CHUNK_PARTS parts of a transcript, in order.

    A part's place follows from the number of parts at earlier turns and, among those of its own turn, from its
    text's hash, so that chunks stay small where many parts share a turn or have none.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    keyed = parts.select(key.alias("key"), "conv_id", "turn", F.xxhash64("text").alias("hash"), F.coalesce("text", F.lit("")).alias("text"))
    earlier = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    turns = keyed.groupBy(F.col("key").alias("of"), F.col("turn").alias("at")).agg(F.count("*").alias("parts"))
    turns = turns.withColumn("before", F.coalesce(F.sum("parts").over(earlier), F.lit(0)))
    place = F.col("before") + (F.col("hash") / F.lit(2.0**64) + 0.5) * F.col("parts")
    said = lambda line, i: F.struct(line.alias("line"), symbol(line).alias("symbol"), (F.length(line) - F.length(F.regexp_replace(line, marker(), ""))).alias("marker"), (i == 0).alias("opens"))
    return (
        keyed.join(turns, (F.col("key") == F.col("of")) & F.col("turn").eqNullSafe(F.col("at")))
        .select("key", "conv_id", F.floor(place / CHUNK_PARTS).cast("long").alias("chunk"), F.struct("turn", "hash", F.transform(F.split("text", "\n", -1), said).alias("lines")).alias("part"))
        .groupBy("key", "conv_id", "chunk")
        .agg(F.array_sort(F.collect_list("part")).alias("parts"))
        .select("key", "conv_id", "chunk", F.flatten("parts.lines").alias("lines"))
    )


def turns_of(lines: list[dict], states: list[int]) -> list[dict]:
    """The turns of a chunk, numbered from 0; lines before the first new turn get -1.

    The first line of a turn or part loses its speaker marker, and is left out where it held nothing else.
    """
    turns, number = [], -1
    for line, state in zip(lines, states, strict=True):
        number += state % 2 == 0
        if not turns or turns[-1]["number"] != number:
            turns.append({"number": number, "role": state // 2, "said": []})
        cut = line["marker"] if state % 2 == 0 or line["opens"] else 0
        if not cut or line["line"][cut:]:
            turns[-1]["said"].append(line["line"][cut:])
    return turns


def parse_transcripts(parts: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The turns of each transcript: conv_id, turn_no (from 0), role, text, rendered.

    parts holds the text of transcripts in pieces, ordered by `turn` (ties by a hash of the text). Speaker markers are
    taken out of the text. Parts without conv_id belong to one transcript; a null turn comes first; a null text is one
    empty line; repeated rows are said repeatedly. Other columns are not read.
    """
    moves, emits = model
    spark, kind = parts.sparkSession, parts.schema["conv_id"].dataType.simpleString()
    folder = shared_folder(spark, "transcripts")
    chunks = written(in_chunks(parts), f"{folder}/chunks")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [between_ends(np.array(x), moves, emits).ravel() for x in batch["seen"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["chunk"], pa.array(found, pa.list_(pa.float64()))], names=["key", "chunk", "scores"])

    def choose_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for rows in batch["chunks"].to_pylist():
                score, back = np.full(STATES + 1, -np.inf), []
                score[STATES] = 0
                for row in rows:
                    step = score[:, None] + np.array(row["scores"]).reshape(STATES + 1, STATES)
                    back.append(step.argmax(axis=0))
                    score = np.append(step.max(axis=0), -np.inf)
                end, ends = int(score.argmax()), []
                for best, row in zip(reversed(back), reversed(rows), strict=True):
                    ends.append({"chunk": row["chunk"], "start": int(best[end]), "end": end})
                    end = int(best[end])
                out.append(ends)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(out, pa.list_(pa.struct([("chunk", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])))], names=["key", "ends"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lines, start, end in zip(batch["lines"].to_pylist(), batch["start"].to_pylist(), batch["end"].to_pylist(), strict=True):
                found.append(turns_of(lines, best_path(np.array([x["symbol"] for x in lines]), moves, emits, start, end)))
            opened = [turns[-1]["number"] + 1 for turns in found]
            turn = pa.struct([("number", pa.int32()), ("role", pa.int32()), ("said", pa.list_(pa.string()))])
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in ("key", "conv_id", "chunk")], pa.array(opened, pa.int32()), pa.array(found, pa.list_(turn))], names=["key", "conv_id", "chunk", "opened", "turns"])

    seen = F.col("lines.symbol").alias("seen")
    scored = chunks.select("key", "chunk", seen).mapInArrow(score, "key string, chunk long, scores array<double>")
    by_transcript = scored.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("chunk", "scores"))).alias("chunks"))
    ends = by_transcript.mapInArrow(choose_ends, "key string, ends array<struct<chunk:long,start:int,end:int>>").select("key", F.inline("ends"))
    solved = chunks.join(ends, ["key", "chunk"]).mapInArrow(solve, f"key string, conv_id {kind}, chunk long, opened int, turns array<struct<number:int,role:int,said:array<string>>>")
    solved = written(solved, f"{folder}/solved")

    earlier = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = solved.select("key", "chunk", F.coalesce(F.sum("opened").over(earlier), F.lit(0)).alias("before"))
    turns = (
        solved.select("key", "conv_id", "chunk", F.inline("turns"))
        .join(before, ["key", "chunk"])
        .groupBy("key", "conv_id", (F.col("before") + F.col("number")).alias("turn_no"))
        .agg(F.array_sort(F.collect_list(F.struct("chunk", "role", "said"))).alias("found"))
    )
    role = F.element_at(F.array(*[F.lit(role) for role in ROLES]), F.col("found")[0]["role"] + 1)
    text = F.array_join(F.flatten("found.said"), "\n")
    return turns.select("conv_id", "turn_no", role.alias("role"), text.alias("text")).withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>")))
