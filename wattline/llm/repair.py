"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

After the repair, turns follow each other as `(system? (user assistant)+)?`. Each row of a conversation is kept, given another
role or deleted, and empty turns may be inserted; the cheapest edits win, and among those the ones whose
initials (D, I, K, R) come first in the alphabet. One whole number says both: its high digits are the cost, its low
digits the initials from the left, filled up with zeros at the end. So the least number on the way through states and rows
decides everything.

Long conversations are cut into chunks, which are solved on their own for every state before and after them. All strings of
initials of a chunk end with that of its last row, so none is the start of another, and their ranks are enough
to join the chunks. Where the cuts lie does not show in the result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.storage import shared_folder, written

CHUNK_ROWS, CHUNK_CHARS = 64, 16_000
LETTERS = "DIKR"
#: States: nothing yet, or the role of the last turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: What must be inserted at the end of a conversation in each state.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
INSERT, REROLE, DELETE, CUT_OFF = 2, 2, 3, 1
LAST_SIGN = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
ALLOWED = ("su", "ua", "au")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def answer(state: int) -> int:
    """The turn that an inserted row, or one with a new role, makes in a state."""
    return ASSISTANT if state == USER else USER


def kept(state: int, initial: str) -> int | None:
    """The state after a row that keeps its role, or None where it may not stand."""
    if initial == "s" and state == START:
        return SYSTEM
    return answer(state) if initial == ("a" if state == USER else "u") else None


def fault(text: str, seen: bool) -> str:
    """b, d or t for a blank, repeated or cut-off row, else a space."""
    sign = LAST_SIGN.search(text)
    return "b" if not sign else "d" if seen else " " if sign[1] in ".!?" else "t"


def solve(initials: list[str], faults: str) -> tuple[list[int | None], list[str]]:
    """Cost and initials of the best edits from each state before a chunk to each state after it (at 4 * before + after)."""
    places = 3 * len(initials)
    bits = 3 * places
    low = (1 << bits) - 1

    def put(letter: str, cost: int, rest: int | None) -> int | None:
        """Put an edit before the others, which moves their initials one place to the right."""
        return None if rest is None else ((rest >> bits) + cost << bits) + (LETTERS.index(letter) + 1 << bits - 3) + ((rest & low) >> 3)

    costs, audits = [None] * 16, [""] * 16
    for end in STATES:
        best = [0 if s == end else None for s in STATES]
        for initial, kind in zip(reversed(initials), reversed(faults), strict=True):
            edited = []
            for s in STATES:
                ways = [put("D", DELETE, best[s])]
                if kind in " t":
                    more = CUT_OFF if kind == "t" else 0
                    ways.append(put("R", REROLE + more, best[answer(s)]))
                    if (after := kept(s, initial)) is not None:
                        ways.append(put("K", more, best[after]))
                edited.append(min((w for w in ways if w is not None), default=None))
            # Three inserted rows or more lead to no state that one or two do not reach.
            once = [put("I", INSERT, edited[answer(s)]) for s in STATES]
            twice = [put("I", INSERT, once[answer(s)]) for s in STATES]
            best = [min((w for w in ways if w is not None), default=None) for ways in zip(edited, once, twice, strict=True)]
        for s, way in enumerate(best):
            if way is not None:
                costs[4 * s + end] = way >> bits
                audits[4 * s + end] = f"{way & low:0{places}o}".rstrip("0").translate(str.maketrans("1234", LETTERS))
    return costs, audits


def edited(roles: list[str], texts: list[str], state: int, audit: str) -> list[dict]:
    """The turns of a chunk after the edits of `audit`."""
    turns, row = [], 0
    for letter in audit:
        if letter in "IR":
            state = answer(state)
            turns.append({"role": "assistant" if state == ASSISTANT else "user", "text": texts[row] if letter == "R" else ""})
        elif letter == "K":
            state = kept(state, roles[row][:1])
            turns.append({"role": roles[row], "text": texts[row]})
        row += letter != "I"
    return turns


def join_chunks(chunks: list[dict]) -> tuple[int, list[tuple[int, int]]]:
    """The least cost of a conversation, and the states before and after each of its chunks."""
    best = {s: (INSERT * len(closing), len(closing)) for s, closing in CLOSING.items()}  # cost, and rank of the initials
    choices = []
    for chunk in reversed(chunks):
        ways = {}
        for s in STATES:
            open_ = [(chunk["costs"][4 * s + e] + best[e][0], chunk["ranks"][4 * s + e], best[e][1], e) for e in STATES if chunk["costs"][4 * s + e] is not None]
            ways[s] = min(open_)
        order = sorted({w[1:3] for w in ways.values()})
        best = {s: (w[0], order.index(w[1:3])) for s, w in ways.items()}
        choices.append({s: w[3] for s, w in ways.items()})
    state, path = START, []
    for choice in reversed(choices):
        path.append((state, choice[state]))
        state = choice[state]
    return best[START][0], path


def repaired_chunks(rows: DataFrame) -> DataFrame:
    """Repair conversations; one row per chunk, in the order of `part` and `chunk`.

    rows has conv_id, turn, role and text. A conversation's rows stand by turn (null first), then by role and text. A null role or text counts as
    one space. A row is blank without any sign but white space, a duplicate if its role and text stand earlier in the conversation, and
    truncated if its last sign is not one of .!?; the first of these that fits counts. Keeping a row costs 0, another role 2, deleting 3 (blank and repeated
    rows must go), inserting a row 2, and a truncated row that stays 1. Other columns are not read.

    Returns conv_id, part, chunk, the counts of the whole conversation (COUNTS; `gaps` are turn numbers missing between the least and the
    greatest, `illegal` neighbouring rows whose roles may not follow each other), and for the chunk `audit`, the initials of its edits, and its `turns`.
    """
    source = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.md5("text"))
    kind, turn = (source.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    key = ["conv_id", "role", "digest"]
    first = source.groupBy(*key).agg(F.min(F.struct("turn")).alias("first")).select(*[F.col(c).alias(f"of_{c}") for c in key], "first")
    same = F.lit(True)
    for c in key:
        same &= F.col(c).eqNullSafe(F.col(f"of_{c}"))
    marked = source.join(first, same).select("conv_id", "turn", "role", "digest", "text", (F.struct("turn") > F.col("first")).alias("seen"))
    order = ["conv_id", "turn", "role", "digest"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made, before, held, size = TaskContext.get().partitionId(), 0, None, [], 0

        def chunk() -> pa.RecordBatch:
            initials, faults = [r["role"][:1] for r in held], "".join(r["fault"] for r in held)
            turns = [r["turn"] for r in held if r["turn"] is not None]
            costs, audits = solve(initials, faults)
            ranks = {a: i for i, a in enumerate(sorted(set(audits)))}
            row = {"conv_id": held[0]["conv_id"], "part": part, "chunk": made, "faults": faults, "roles": [r["role"] for r in held], "texts": [r["text"] for r in held],
                   "first": initials[0], "last": initials[-1], "illegal": sum(a + b not in ALLOWED for a, b in zip(initials[:-1], initials[1:], strict=True)),
                   "least": min(turns, default=None), "most": max(turns, default=None), "numbers": len(set(turns)), "costs": costs, "audits": audits, "ranks": [ranks[a] for a in audits]}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("part", pa.int32()), ("chunk", pa.int64()), ("faults", pa.string()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())), ("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64()),
                                *[(c, batch.schema.field("turn").type) for c in ("least", "most")], ("numbers", pa.int64()), ("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string())), ("ranks", pa.list_(pa.int32()))])
            for row in batch.to_pylist():
                if held and (held[0]["conv_id"] != row["conv_id"] or len(held) == CHUNK_ROWS or size + len(row["text"]) > CHUNK_CHARS):
                    yield chunk()
                    held, size, made = [], 0, made + 1
                own = tuple(row[c] for c in order)
                row["fault"] = fault(row["text"], row["seen"] or own == before)
                before, size = own, size + len(row["text"])
                held.append(row)
        if held:
            yield chunk()

    ordered = marked.repartitionByRange(*order).sortWithinPartitions(*order)
    chunks = written(ordered.mapInArrow(cut, f"conv_id {kind}, part int, chunk long, faults string, roles array<string>, texts array<string>, first string, last string, illegal long, least {turn}, most {turn}, numbers long, costs array<long>, audits array<string>, ranks array<int>"), shared_folder(rows.sparkSession, "conversation-chunks"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, parts in enumerate(batch["chunks"]):
                parts = parts.as_py()
                cost, path = join_chunks(parts)
                faults = "".join(p["faults"] for p in parts)
                borders = list(zip(parts[:-1], parts[1:], strict=True))
                known = [p for p in parts if p["numbers"]]
                numbers = sum(p["numbers"] for p in known) - sum(a["most"] == b["least"] for a, b in zip(known[:-1], known[1:], strict=True))
                counts = [known[-1]["most"] - known[0]["least"] + 1 - numbers if known else 0, *[faults.count(x) for x in "bdt"], sum(p["illegal"] for p in parts) + sum(a["last"] + b["first"] not in ALLOWED for a, b in borders), cost]
                ways = [{"part": p["part"], "chunk": p["chunk"], "state": s, "after": e, "closing": CLOSING[e] if p is parts[-1] else ""} for p, (s, e) in zip(parts, path, strict=True)]
                yield pa.RecordBatch.from_pylist([dict(zip(COUNTS, counts, strict=True), ways=ways)], joined)

    way = [("part", pa.int32()), ("chunk", pa.int64()), ("state", pa.int32()), ("after", pa.int32()), ("closing", pa.string())]
    joined = pa.schema([*[(c, pa.int64()) for c in COUNTS], ("ways", pa.list_(pa.struct(way)))])
    summaries = chunks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "chunk", "faults", "first", "last", "illegal", "least", "most", "numbers", "costs", "ranks"))).alias("chunks"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    ways = summaries.select("chunks").mapInArrow(join, f"{counts}, ways array<struct<part: int, chunk: long, state: int, after: int, closing: string>>").select(*COUNTS, F.inline("ways"))
    chosen = chunks.select("conv_id", "part", "chunk", "roles", "texts", "audits").join(ways, ["part", "chunk"])
    chosen = chosen.select("conv_id", "part", "chunk", *COUNTS, "roles", "texts", "state", F.concat(F.get("audits", 4 * F.col("state") + F.col("after")), "closing").alias("audit"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[batch[c].to_pylist() for c in ("roles", "texts", "state", "audit")], strict=True)
            turns = pa.array([edited(*row) for row in rows], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))
            names = ["conv_id", "part", "chunk", *COUNTS, "audit"]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], turns], names=[*names, "turns"])

    return chosen.mapInArrow(edit, f"conv_id {kind}, part int, chunk long, {counts}, audit string, turns array<struct<role: string, text: string>>")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each conv_id of `conversations`, the counts, cost and edits of its repair, and the SHA-256 of the repaired turns.

    The turns are hashed as `role:text`, joined by line ends. Conversations without any row have zeros and no turns. See :func:`repaired_chunks`.
    """
    chunks = repaired_chunks(rows)
    kind = chunks.schema["conv_id"].dataType.simpleString()
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    ordered = chunks.select("conv_id", "part", "chunk", *COUNTS, "audit", F.when(F.size("turns") > 0, F.array_join(lines, "\n")).alias("repaired")).repartition("conv_id").sortWithinPartitions("conv_id", "part", "chunk")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads chunk after chunk, so that no conversation has to fit in memory."""
        own, audit, hashed, started = None, [], hashlib.sha256(), False
        for batch in batches:
            schema = pa.schema([*[batch.schema.field(c) for c in ("conv_id", *COUNTS)], ("audit", pa.string()), ("repaired_sha256", pa.string())])
            finish = lambda: pa.RecordBatch.from_pylist([own | {"audit": "".join(audit), "repaired_sha256": hashed.hexdigest()}], schema)
            for row in batch.to_pylist():
                if own is None or own["conv_id"] != row["conv_id"]:
                    if own is not None:
                        yield finish()
                    own, audit, hashed, started = {c: row[c] for c in ("conv_id", *COUNTS)}, [], hashlib.sha256(), False
                audit.append(row["audit"])
                if row["repaired"] is not None:
                    hashed.update(("\n" * started + row["repaired"]).encode())
                    started = True
        if own is not None:
            yield finish()

    counts = ", ".join(f"{c} long" for c in COUNTS)
    found = ordered.mapInArrow(digest, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string").withColumnRenamed("conv_id", "own")
    every = conversations.select("conv_id").distinct()
    return every.join(found, F.col("conv_id").eqNullSafe(F.col("own")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
