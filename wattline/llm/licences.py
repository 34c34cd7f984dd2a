"""License scans: find license names and license texts in documents by diagonal voting.

Every window of words of every document is joined to the windows of the known
templates. Windows of one copy lie on one diagonal (position in the document less
position in the template), so votes are counted by diagonal; diagonals next to each other, as
an inserted or missing word leaves them, are merged; and a span stands when it holds
enough of its template's windows in their order, each counted once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.storage import read_corpus
from wattline.llm.text import ALPHANUMERIC, LOWER_VALUES, Piece, Spans, pieces, span_hashes, window_hashes, words


class Template(NamedTuple):
    """A phrase (exact, in windows of 2 words) or a text (similar, in windows of 4)."""

    label: str
    text: str
    exact: bool


#: Names of licenses, found word for word.
NAMES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
)
#: Notices that projects put into their files, found with small changes too.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software", False),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", False),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", False),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", False),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", False),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", False),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", False),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", False),
)
PHRASE_WINDOW, TEXT_WINDOW = 2, 4
#: Diagonals of a text that lie this close belong to one copy.
DRIFT = 4
#: The share of its template's windows that a text's span must hold.
LEAST_COVERAGE = 0.6
#: Stands for a document itself, so that those without any license stay in the result.
DOCUMENT = 0


def _windows(piece: Piece, found: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, at = window_hashes(span_hashes(piece.data, found.starts, found.ends, LOWER_VALUES), found.first, size)
    return hashes ^ np.uint64(size), np.searchsorted(at, found.first)


def template_windows(templates: Sequence[Template]) -> list[tuple[int, int, int]]:
    """(window, template number from 1, position in it) of all windows of the templates."""
    out = []
    for number, template in enumerate(templates, 1):
        for piece in pieces(pa.array([template.text])):
            hashes, _ = _windows(piece, words(piece, ALPHANUMERIC), PHRASE_WINDOW if template.exact else TEXT_WINDOW)
            out += [(window, number, place) for place, window in enumerate(hashes.view(np.int64).tolist())]
    return out


def document_windows(docs: DataFrame) -> DataFrame:
    """For each row: doc_id, n_words, a hash of the text, and its windows of both sizes in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch["text"]):
                found = words(piece, ALPHANUMERIC)
                columns = {"doc_id": batch["doc_id"].slice(piece.first_row, len(piece)), "n_words": found.counts, "text_hash": span_hashes(piece.data, piece.bounds[:-1], piece.bounds[1:]).view(np.int64)}
                for name, size in (("phrases", PHRASE_WINDOW), ("texts", TEXT_WINDOW)):
                    hashes, first = _windows(piece, found, size)
                    columns[name] = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_pydict(columns)

    source = docs.select("doc_id", "text")
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words long, text_hash long, phrases array<long>, texts array<long>")


def template_index(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """One row for each window of a template, and one for the window that stands for a document."""
    known = template_windows(templates)
    sizes = Counter(number for _, number, _ in known)
    rows = [(window, number, place, 0 if templates[number - 1].exact else DRIFT, sizes[number], 1.0 if templates[number - 1].exact else LEAST_COVERAGE) for window, number, place in known]
    return spark.createDataFrame([*rows, (DOCUMENT, DOCUMENT, 0, 0, 1, 0.0)], "window long, template int, place int, drift int, windows int, least double")


def places_in_order(hits: str, windows: str) -> Column:
    """The most hits (word, back: the place in the template, negated) that follow each other in the document and in the template."""
    best = lambda state, x: F.array_max(F.slice(state, F.lit(1), 1 - x["back"])) + 1  # over the places before this one
    step = lambda state, x: F.transform(state, lambda n, i: F.when(i == 1 - x["back"], F.greatest(n, best(state, x))).otherwise(n))
    return F.aggregate(F.array_sort(hits), F.array_repeat(F.lit(0), F.col(windows) + 1), step, F.array_max)


def find_licences(docs: DataFrame, templates: Sequence[Template] = NAMES + NOTICES) -> DataFrame:
    """For each row of docs: doc_id, n_words, and `found`, an array of (template, first_word, coverage).

    template counts from 1 in the order of `templates`; several places of a template are
    several entries. Upper and lower case of ASCII letters are alike. A null or empty text has no words
    and finds nothing. Repeated rows are found alike. Only doc_id and text are read.
    """
    every = F.concat("phrases", "texts", F.array(F.lit(DOCUMENT).cast("long")))
    windows = document_windows(docs).select("doc_id", "n_words", "text_hash", F.size("phrases").alias("n_phrases"), F.posexplode(every).alias("at", "window"))
    word = F.when(F.col("at") < F.col("n_phrases"), F.col("at")).otherwise(F.col("at") - F.col("n_phrases"))
    diagonal = F.when(F.col("template") == DOCUMENT, 0).otherwise(word - F.col("place"))
    # The index has as many rows as the templates have words: a few hundred.
    hits = windows.join(F.broadcast(template_index(docs.sparkSession, templates)), "window")

    document, kind = ["doc_id", "n_words", "text_hash"], ["template", "drift", "windows", "least"]
    # A window that repeats in the document votes on several diagonals, but for one place of the template.
    votes = hits.groupBy(*document, *kind, diagonal.alias("diagonal")).agg(F.count("*").alias("votes"), F.collect_set("place").alias("places"))
    along = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(along) > F.col("drift")).cast("int"), F.lit(0))
    hit = F.transform("places", lambda place: F.struct((F.col("diagonal") + place).alias("word"), (-place).alias("back")))
    spans = (
        votes.withColumn("apart", apart)
        .withColumn("span", F.sum("apart").over(along))
        .groupBy(*document, *kind, "span")
        .agg(F.sum("votes").alias("votes"), F.greatest(F.min("diagonal"), F.lit(0)).cast("long").alias("first_word"), F.flatten(F.collect_list(hit)).alias("hits"))
        .withColumn("coverage", F.size(F.array_distinct("hits.back")) / F.col("windows"))
        .withColumn("coverage", F.when((F.col("drift") > 0) & (F.col("coverage") >= F.col("least")), places_in_order("hits", "windows") / F.col("windows")).otherwise(F.col("coverage")))
    )
    # Repeated rows are found together and told apart again at the end.
    rows = F.max(F.when(F.col("template") == DOCUMENT, F.col("votes")))
    good = (F.col("template") != DOCUMENT) & (F.col("coverage") >= F.col("least"))
    found = F.array_sort(F.collect_list(F.when(good, F.struct("template", "first_word", "coverage"))))
    return (
        spans.groupBy(*document)
        .agg(rows.alias("rows"), found.alias("found"))
        .select("doc_id", "n_words", "found", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row"))
        .drop("row")
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of license names, and the licenses that names and notices point to, for every document."""
    labels = F.array(*[F.lit(t.label) for t in NAMES + NOTICES])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: F.element_at(labels, x["template"])))), ",")
    named = F.filter("found", lambda x: x["template"] <= len(NAMES))
    starts = F.transform(named, lambda x: x["first_word"])
    return find_licences(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["coverage"])), F.lit(0.0)).alias("score"),
    )
