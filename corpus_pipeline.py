"""From raw documents to token ids: the corpus pipeline.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and gives
the documents that go on, with the columns that they came with; the last one
gives token ids in place of the texts. ``run`` writes every stage's documents to
the shared work folder and reads them back, so a lost executor costs no more
than one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.llm import bpe, line_dedup, mixing, quality, shingle_join
from tonearm.llm.queries import RANK_FILE, SOURCE_WEIGHTS
from tonearm.llm.tables import read_table
from tonearm.operators.joins import lookup_join
from tonearm.sinks.tables import settled


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.good_documents(docs)


def line_cleaning(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that stand in ten of them or more."""
    kept = line_dedup.without_frequent_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with five-word shingles at least 80% alike.

    The smallest id stays. Rows that share an id are one document and stay or go
    together; documents without an id or without words stay.
    """
    groups = shingle_join.near_duplicate_groups(docs, width=5, percent=80)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    return lookup_join(docs, copies, "doc_id", "left_anti").select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each source's documents, repeated or left out to meet its target weight."""
    mix = mixing.mix_sources(docs, quality.n_words(F.col("text")),
                             lambda sources: mixing.cycled_weights(sources, SOURCE_WEIGHTS))
    return mixing.repeated(mix).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the texts; the rank file is in ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        ranks = file.read()
    return bpe.encoded(docs, ranks, keep=[c for c in docs.columns if c != "text"])


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_cleaning),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
