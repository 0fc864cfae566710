"""Suffix arrays and byte removal against brute force."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np

from podlake.llm import jobs, repeated_bytes
from podlake.llm.repeated_bytes import remove_repeated_bytes
from podlake.llm.suffixes import suffix_array


def expected(rows, length):
    seen = Counter(data[k:k + length] for _, data in rows for k in range(len(data) - length + 1))
    for doc_id, data in rows:
        gone = np.zeros(len(data) + 1, int)
        for k in range(len(data) - length + 1):
            if seen[data[k:k + length]] > 1:
                gone[k] += 1
                gone[k + length] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        yield doc_id, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()), hashlib.sha256(kept).hexdigest()


def result(frame):
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in frame.collect())


def test_suffix_arrays():
    draw = np.random.default_rng(3)
    for k in range(120):
        text = draw.integers(0, draw.integers(1, 5) + 1, draw.integers(0, 150)).astype(np.uint8)
        text = np.tile(text[:9], 12) if k % 6 == 0 else text
        data = text.tobytes()
        assert suffix_array(text, len(text)).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_made_up_repeats(spark):
    draw = random.Random(4)
    noise = lambda n: "".join(draw.choices("abc déf", k=n))
    passage, other = noise(700), noise(500)
    rows = [(0, noise(300) + passage + noise(50)), (1, passage[100:600] + noise(20) + other), (2, noise(900)),
            (3, "ab" * 700), (4, None), (5, ""), (6, noise(10) + other[:390]), (7, other[60:] + other[:460]),
            (8, noise(1000)), (9, passage[:450] + "x" + passage[451:])]
    rows += [(10, rows[8][1])] + [(20 + k, noise(k) + passage[k:450 + k]) for k in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert result(remove_repeated_bytes(docs)) == sorted(expected([(i, (t or "").encode()) for i, t in rows], 400))


def test_common_phrases_do_not_fill_one_suffix_array(spark, monkeypatch):
    limit, sort = 20_000, repeated_bytes.repeated_starts

    def bounded(data, begins, length):
        assert len(data) <= 2 * limit + 1000
        return sort(data, begins, length)

    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", limit)
    monkeypatch.setattr(repeated_bytes, "repeated_starts", bounded)
    draw = random.Random(9)
    noise = lambda n: "".join(draw.choices("abc déf", k=n))
    phrases = [noise(170), noise(330)]  # made-up phrases, too short to go by themselves
    rows = [(k, noise(300) + phrases[k % 2] + noise(300)) for k in range(240)]
    rows += [(300 + k, noise(9) + rows[k][1][k:650] + noise(9)) for k in range(6)] + [(400, "a" * 900), (401, "a" * 1300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert result(remove_repeated_bytes(docs)) == sorted(expected([(i, t.encode()) for i, t in rows], 400))


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert result(jobs.distinct_bytes(spark, folder)) == sorted(expected(rows, 400))
