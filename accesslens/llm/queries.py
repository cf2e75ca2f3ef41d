"""The corpus operations applied to the tables of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from accesslens.llm import (byte_bpe, exact_dedup, infilling, neighbours, packing, resampling, secret_scan, simhash, substrings,
                            toxicity, url_filters)
from accesslens.llm.common import read_documents

# Verdict and prefix of the site rules.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages to allow: by the site rules, else by trust over the host graph."""
    return url_filters.judge_urls(read_documents(spark, base, "pages"), URL_RULES)


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every text's byte-level ids, and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(read_documents(spark, base), vocabulary("byte_bpe_multi_50k.tiktoken"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents' ids dealt over training sequences of 2048, with a checksum of each piece's ids."""
    packed = packing.pack(read_documents(spark, base), vocabulary("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of equal texts that each document is in."""
    return exact_dedup.duplicate_groups(read_documents(spark, base))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicate texts that each document is in."""
    return simhash.near_duplicate_groups(read_documents(spark, base))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How toxic each document is, as learned from the labelled ones."""
    return toxicity.score_documents(read_documents(spark, base), read_documents(spark, base, "labels"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return secret_scan.span_digests(read_documents(spark, base))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Digests of the texts without passages of 35 words or more that occur again."""
    left = substrings.drop_repeated_passages(read_documents(spark, base))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much each document's words resemble the benchmark's, and which quarter of all documents is drawn by that."""
    return resampling.rank_documents(read_documents(spark, base), read_documents(spark, base, "benchmark"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    index = neighbours.build_index(read_documents(spark, base, "embeddings"))
    return neighbours.search(index, index.where(F.col("vec_id") % 100 == 0))


def infilled_texts(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every text with its middle moved to the end, and of the text rebuilt from that."""
    texts = infilling.from_infilling(infilling.to_infilling(read_documents(spark, base)))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
