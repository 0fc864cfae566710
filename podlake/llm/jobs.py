"""The operators applied to the tables of a folder, with production parameters.

Each job takes a Spark session and the folder that holds ``documents.parquet``
and ``embeddings.parquet``. Tokenizer files come from ``tokenizers``, by default
the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlake.llm import (cross_entropy, filter_audit, line_frequency, line_runs, mixture, near_duplicates, packed_ids,
                         passages, pieces, repeated_bytes, simhash, topk)
from podlake.session import fresh_run_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str, folder: str | None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by quantised inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return topk.top_matches(vectors, F.col("vec_id") % 50 == 0, k=5)


def piece_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.piece_digests(_documents(spark, folder), _tokenizer("piece_bpe_32k.model", tokenizers))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return line_frequency.judge_documents(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_words")


def quality_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document resembles those labelled as good than the corpus at large."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = labels.where("quality = 1 and toxic = 0")
    return cross_entropy.score_documents(_documents(spark, folder), good)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, named by its smallest document."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of other documents."""
    return passages.shared_passages(_documents(spark, folder))


def packed_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack every document's token ids into files, and index the documents from those files."""
    path = fresh_run_folder(spark, "packed-ids")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed_ids.write_packed(_documents(spark, folder), _tokenizer("byte_bpe_50k.json", tokenizers).decode(), 2, path, shards)
    return packed_ids.read_documents(spark, path)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that the corpus already has."""
    return line_runs.remove_repeated_runs(_documents(spark, folder)).select("doc_id", "n_lines", "n_removed", "text")


def distinct_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once all strings of 400 bytes that repeat in the corpus are gone."""
    return repeated_bytes.remove_repeated_bytes(_documents(spark, folder)).drop("kept")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with weighted sources."""
    return mixture.mix_sources(_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from every source, for all orders of the filters."""
    return filter_audit.audit_filters(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of documents within two bits of each other."""
    found = simhash.similar_documents(_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
