"""From raw documents to token ids: quality rules, line and near-duplicate removal, mixing, encoding.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result
is written as Parquet and read again as the next stage's ``docs``. All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlake.llm import line_frequency, line_runs, mixture, near_duplicates, pieces
from podlake.session import fresh_run_folder, release_finished


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their source's boilerplate lines."""
    return line_frequency.apply_quality_rules(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without runs of lines that an earlier document has."""
    return line_runs.remove_repeated_runs(docs, counts=False)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    release_finished(spark)  # this stage shuffles most
    return near_duplicates.keep_representatives(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixture.apply_mixture(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the source byte at which each id ends."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return pieces.encode_pieces(docs, model).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "stops")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mixture", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = fresh_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
