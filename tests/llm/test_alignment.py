"""Alignment of two tokenizers against a plain count over all pairs of tokens."""

from __future__ import annotations

import collections
import hashlib
import os

from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from wattline.llm import alignment

TEXTS = [None, "", " ", "a", "Hello <|endoftext|> </s> world", "tokenization of tokens", "tokenization of tokens", "naïve 漢字 😀 über", "two  blanks", "ends with blank ", "\ttab\nline", "a▁b", "ﬁne", "1234567 x=y;", "word " * 3000]


def expected(folder):
    with open(os.path.join(folder, alignment.BYTE_LEVEL), "rb") as first, open(os.path.join(folder, alignment.PIECES), "rb") as second:
        (_, a_bytes), (model, b_bytes) = alignment.byte_level(first.read()), alignment.piecewise(second.read())
    tokenizer = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL))
    tokenizer.encode_special_tokens = True
    string = lambda strings, i: bytes(strings.data[strings.starts[i] : strings.starts[i] + strings.sizes[i]])
    assert ByteLevel().decode([tokenizer.id_to_token(i) for i in (1000, 2000)]) == (string(a_bytes, 1000) + string(a_bytes, 2000)).decode()
    found, held = [], collections.Counter()
    for text in TEXTS:
        spans = []
        for ids, strings in ((tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, a_bytes), (model.encode(text or ""), b_bytes)):
            end, own = 0, []
            for i in ids:
                own.append((i, end, end := end + int(strings.sizes[i])))
            spans.append(own if b"".join(string(strings, i) for i in ids) == (" " + (text or "")).encode() and text else None)
        if None in spans:
            found.append(None)
            continue
        a, b = spans
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] if len(a) < 100 else [(x[0], y[0]) for x, y in zip(a, b)]
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        inside = lambda tokens, low, high: ",".join(str(i) for i, _, end in tokens if low < end <= high)
        groups = ";".join(f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *cuts], cuts))
        found.append((len(a), len(b), len(cuts), links, groups))
        held.update(set(links))
    best = collections.defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else (*f[:3], len(f[3]), sum(held[x] == best[x[0]] for x in f[3]), sum(held[x] for x in f[3]), hashlib.sha256(f[4].encode()).hexdigest()) for f in found]


def test_alignment_equals_all_pairs(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, block string, pairs int").repartition(4)
    files = [os.path.join(folder, f) for f in (alignment.BYTE_LEVEL, alignment.PIECES)]
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_texts(spark, docs, *files).collect()}
    assert [got[i] for i in range(len(TEXTS))] == [(*w[:6], w[6]) for w in expected(folder)]
    assert alignment.align_texts(spark, docs.limit(0), *files).collect() == []
