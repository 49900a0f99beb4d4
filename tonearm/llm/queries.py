"""The corpus operators applied to the tables of a corpus folder.

Each function takes (spark, folder) and returns one row per input row with the
operator's result in short form: ids, counts and digests instead of texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.llm import (bpe, embeddings, language, lexical_search, licenses, line_dedup, mixing,
                         packing, quality, sharding, shingle_join, url_filter, whitening)
from tonearm.llm.tables import read_table
from tonearm.sinks.tables import settled

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]
SOURCE_WEIGHTS = [5, 2, 1]
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_FILE = "word_bpe_49k.json"


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's url judged by ``URL_RULES``: host, path, deciding rule and verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85% alike."""
    return shingle_join.near_duplicate_groups(read_table(spark, folder, "documents"),
                                              width=4, percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", quality.n_words(F.col("text")).alias("words"))
    mix = mixing.mix_sources(settled(docs, "document-words"), F.col("words"),
                             lambda s: mixing.cycled_weights(s, SOURCE_WEIGHTS))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.measure_documents(docs).drop("text")


def document_shards(spark: SparkSession, folder: str, n_shards: int = 8) -> DataFrame:
    """Each document's shard and slot; the shards' row counts are nearly equal."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
    return sharding.assign_shards(docs, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses with the lines found in ten documents or more."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_frequent_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's number of BPE tokens, and digests of them and of their bytes.

    ``tokenizer_dir`` (default: ``TOKENIZER_DIR``) holds the rank file.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as file:
        ranks = file.read()

    def digests(encoder, ids):
        return (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                hashlib.sha256(encoder.decode(ids)).hexdigest())

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.map_tokens(docs, "text", ranks, digests,
                          "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                          keep=["doc_id"])


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and notices in each document."""
    return licenses.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(4)) == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang",
                                                         held_out.alias("held_out"))
    return language.identify_languages(docs, ~F.col("held_out"), keep=["doc_id", "held_out"])


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.93 or more."""
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"), 0.93)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's place on the four axes of most variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to look for leaked items."""
    return lexical_search.ranked_documents(read_table(spark, folder, "documents"),
                                           read_table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's place in training sequences of 2048 tokens.

    ``tokenizer_dir`` (default: ``TOKENIZER_DIR``) holds the vocabulary file.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_FILE)
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary)
