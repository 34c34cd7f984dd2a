"""From raw documents to token ids: the corpus operators as stages, each written before the next reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wattline.llm import byte_pairs, language, mixing, near_duplicates, secrets
from wattline.llm.storage import read_corpus, shared_folder, written


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled documents teach."""
    return language.keep_identified(docs, language.learn(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, linked from a similarity of 0.8 on."""
    return near_duplicates.without_near_duplicates(docs, least_percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_folder: str | None = None) -> DataFrame:
    """Mask secrets in the texts. Texts that the ledger in ledger_folder knows are not scanned again."""
    return secrets.mask_secrets(docs, secrets.extended_ledger(docs, ledger_folder))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the documents a mix_position, by which sources take turns by their smoothed sizes."""
    return mixing.in_mixed_order(docs, "mix_position")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; each keeps its place in the mix as `position`."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    return byte_pairs.encode_texts(spark, docs, vocabulary, ids=True, more=["mix_position"]).withColumnRenamed("mix_position", "position")


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents in sf_dir."""
    docs, folder = read_corpus(spark, sf_dir), shared_folder(spark, "corpus-pipeline")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
