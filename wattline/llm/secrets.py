"""Secret scans over a ledger of text blobs.

Texts are addressed by their SHA-256, so that the many places and versions that hold the same
text share one entry. A scan reads only blobs that the ledger lacks for the current version of a rule,
and findings are joined back to every document with the blob.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.storage import read_corpus, shared_folder, written
from wattline.sources.storage import read_if_exists


class Rule(NamedTuple):
    """A kind of secret. Matches whose `group` has under `least` characters are dropped."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
)
#: A line break, also one written as an escape, as in JSON.
BREAK = r"(?:\s|\\[nr])"
#: From the first line of a key to its last. Where that is missing, to the end of the headers and lines (or long words) of base64.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{BREAK}*+(?:Proc-Type|DEK-Info):[^\n\\]*+)*+(?:{BREAK}*+(?:[A-Za-z0-9+/]{{16,}}+=*+|(?<=(?:[\n\r]|\\[nr])[ \t]{{0,99}})[A-Za-z0-9+/]++=*+(?=[ \t]*(?:[\n\r]|\\[nr]|[\x22\x27,]|$))))*+)"
)
MORE_RULES = (
    Rule("private_key", 2, PRIVATE_KEY),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", 1, r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", 1, r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES
MASK = "[secret]"


def blob(text: str = "text") -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def spans_of(text: Column, rule: Rule, number: int) -> Column:
    """Array of (start, rule number, end) of a rule's matches, in characters, the end exclusive.

    The text between matches and the matches themselves take turns, so that starts follow from their lengths.
    """
    pattern = F.lit(rule.pattern)
    sizes = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    empty = F.from_json(F.lit("[]"), "array<struct<start:int,rule:int,end:int,value:int>>")
    walked = F.aggregate(
        F.filter(sizes, lambda x: x["size"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda state, x: F.struct(
            (state["at"] + x["gap"] + x["size"]).alias("at"),
            F.concat(state["found"], F.array(F.struct((state["at"] + x["gap"]).alias("start"), F.lit(number).alias("rule"), (state["at"] + x["gap"] + x["size"]).alias("end"), x["value"].alias("value")))).alias("found"),
        ),
    )
    long_enough = F.filter(walked["found"], lambda x: x["value"] >= rule.least)
    return F.when(text.rlike(rule.pattern), long_enough).otherwise(empty)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Ledger entries for all blobs of docs that `ledger` lacks, or has without some current rule version.

    An entry has the blob, the keys of the rules that were run, and their findings: (start, kind, end, rule), the last a key too.
    A null text is the empty blob.
    """
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    blobs = docs.select(blob().alias("blob"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["blob"])
    if ledger is None:
        unseen = blobs.withColumn("todo", keys)
    else:
        done = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        todo = F.array_except(keys, F.coalesce("done", F.array().cast("array<string>")))
        unseen = blobs.join(done, "blob", "left").select("blob", "text", todo.alias("todo")).where(F.size("todo") > 0)
    none = F.from_json(F.lit("[]"), "array<struct<start:int,rule:int,end:int,value:int>>")
    found = F.concat(*[F.when(F.array_contains("todo", rule.key), spans_of(F.col("text"), rule, i)).otherwise(none) for i, rule in enumerate(rules)])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    named = F.transform(F.array_sort(found), lambda x: F.struct(x["start"].alias("start"), F.element_at(kinds, x["rule"] + 1).alias("kind"), x["end"].alias("end"), F.element_at(keys, x["rule"] + 1).alias("rule")))
    return unseen.select("blob", F.col("todo").alias("rules"), named.alias("found"))


def extended_ledger(docs: DataFrame, folder: str | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The ledger in `folder` with entries for all blobs of docs; what it lacks is scanned and added to the folder.

    A folder that does not exist yet is made. Without one, a new ledger is written among the intermediates.
    """
    every = scan_unseen(docs, rules=rules)
    if folder is None:
        return written(every, shared_folder(docs.sparkSession, "secret-ledger"))
    known = read_if_exists(docs.sparkSession, folder, every.schema)
    scan_unseen(docs, known, rules).write.mode("append").parquet(folder)
    return docs.sparkSession.read.schema(every.schema).parquet(folder)


def rows_with_findings(docs: DataFrame, ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each row of docs as the struct `row`, so that no column can clash, and `found` as in join_findings."""
    order = F.array(*[F.lit(rule.kind) for rule in rules])
    keys = [rule.key for rule in rules]
    entries = ledger.where(F.arrays_overlap("rules", F.array(*map(F.lit, keys)))).withColumn("found", F.filter("found", lambda x: x["rule"].isin(keys)))
    # Scans at the same time may have entered a text twice.
    by_blob = entries.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
    place = lambda x: F.struct(x["start"], F.array_position(order, x["kind"]))
    by_start = F.array_sort("found", lambda a, b: F.when(place(a) < place(b), -1).when(place(a) > place(b), 1).otherwise(0))
    rows = docs.select(F.struct(*docs.columns).alias("row"), blob().alias("blob"))
    return rows.join(by_blob.select("blob", by_start.alias("found")), "blob", "left").select("row", "found")


def join_findings(docs: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Each row of docs with `found`: the findings of its blob by the current rules, by start and then in the order of `rules`.

    A column named found in docs is replaced. Every blob of docs must have entries in the ledger.
    """
    return rows_with_findings(docs, ledger, rules).select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "found"], "found")


def mask_secrets(docs: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """docs with MASK in place of every secret in `text`; secrets that overlap get one mask. n_chars, if there, follows.

    All other columns stay as they are, whatever their names.
    """
    text = F.col("row")["text"]
    step = lambda state, x: F.when(
        x["start"] >= state["at"],
        F.struct(F.concat(state["out"], F.substring(text, state["at"] + 1, x["start"] - state["at"]), F.lit(MASK)).alias("out"), x["end"].alias("at")),
    ).otherwise(F.struct(state["out"].alias("out"), F.greatest(state["at"], x["end"]).alias("at")))
    masked = F.aggregate("found", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    changed = F.size("found") > 0
    rows = rows_with_findings(docs, ledger, rules).select("row", changed.alias("changed"), F.when(changed, masked).otherwise(text).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("changed"), F.length("text")).otherwise(F.col("row")["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def secret_report(spark: SparkSession, data_dir: str, ledger_folder: str | None = None) -> DataFrame:
    """Counts and places of secrets in every document. Texts that the ledger in ledger_folder knows are not scanned again."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    ledger = extended_ledger(docs, ledger_folder)
    base = F.filter("found", lambda x: x["kind"].isin(*[rule.kind for rule in BASE_RULES]))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return join_findings(docs, ledger).select("doc_id", *[count(rule.kind) for rule in BASE_RULES], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
