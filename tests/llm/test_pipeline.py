"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
    rejected, same, fewer, mixed, encoded = (b - a for a, b in zip(counts, counts[1:]))
    assert rejected < 0 and same == 0 and fewer < 0 and encoded == 0
    assert docs.where("n_tokens = size(ids)").count() == counts[-1] > 0
