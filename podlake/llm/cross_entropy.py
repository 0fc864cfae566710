"""Scoring documents by the cross-entropy difference of two n-gram models.

A target model learns from chosen documents, a background model from all. Both
are bigram models over the corpus's own vocabulary, backed by unigrams, with
the same smoothing, so a per-token loss difference tells how much more a
document resembles the target than the corpus at large. A document's own counts
are taken out of the models that score it.

The models grow with the corpus and are never held in one place. Documents are
dealt into chunks. A chunk sends each of its distinct words and pairs once, to
the shard that adds up their counts, and gets back the sums it asked for. So a
frequent pair costs a shard one number a chunk, however many documents have it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podlake.llm.near_duplicates import mixed, text_id, word_hashes
from podlake.session import stored

#: Counts that the unigram model contributes to every history.
BACKING = 20.0
#: Characters of text in a chunk, and those whose words and pairs share a shard.
CHUNK_CHARACTERS, SHARD_CHARACTERS = 6 << 20, 24 << 20
#: Bits of the keys that stand for words and pairs; shorter ones take less of the network.
KEY_BITS = 56
#: The key of a document's start. Keys of words are odd, all others even.
START = np.uint64(0)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers, byte by byte from the lowest; bytes that are zero in all of them are left out, and others compress well."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    used = int(np.flatnonzero(planes.any(1)).max(initial=0)) + 1
    return bytes([used]) + planes[:used].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :data[0]] = planes.T
    return values.view("<u8").ravel()


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _marked(rows: pa.Table) -> pa.Table:
    """A chunk's documents, with ``chosen`` for those whose id also stands in a row that only marks it."""
    marks = rows["mark"]
    docs = rows.filter(pc.invert(marks))
    return docs.append_column("chosen", pc.is_in(docs["doc_id"], rows["doc_id"].filter(marks).combine_chunks()))


def _keys(words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of every document; and of every word its own key, its history's and their pair's."""
    words = words.combine_chunks()
    flat = words.flatten().to_numpy().view(np.uint64)
    sizes = np.diff(words.offsets.to_numpy())
    first = np.diff(np.repeat(np.arange(len(sizes)), sizes), prepend=-1) > 0
    short = np.uint64(64 - KEY_BITS)
    word = (mixed(flat) >> short) | np.uint64(1)
    before = np.where(first, START, np.roll(word, 1))
    return sizes, word, before, (mixed(word ^ mixed(before, 7)) >> short) & ~np.uint64(1)


def _shard_edges(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of sorted keys begins, and their end."""
    inner = [(k << KEY_BITS) // shards for k in range(1, shards)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(inner, np.uint64)), [len(keys)]]).astype(np.int64)


def _count_chunk(rows: pa.Table, shards: int) -> pa.Table:
    """How often a chunk has each word, pair and start: in chosen documents and in all, one row for every shard."""
    docs = _marked(rows)
    sizes, word, before, pair = _keys(docs["words"])
    chosen = np.repeat(docs["chosen"].to_numpy(), sizes)
    start = before == START
    keys, place = np.unique(np.concatenate([word, pair, before[start]]), return_inverse=True)
    counts = [np.bincount(place, weights, len(keys))
              for weights in (np.concatenate([chosen, chosen, chosen[start]]), None)]
    edges = _shard_edges(keys, shards)
    held = np.flatnonzero(np.diff(edges))
    packed = lambda values: pa.array([_pack(values[edges[k]:edges[k + 1]]) for k in held], pa.binary())
    steps = pa.array([_pack(np.diff(keys[edges[k]:edges[k + 1]], prepend=START)) for k in held], pa.binary())
    return pa.table({"shard": pa.array(held, pa.int32()), "chunk": pa.array(np.full(len(held), rows["chunk"][0].as_py()), pa.int64()),
                     "keys": steps, "target": packed(counts[0]), "background": packed(counts[1])})


def _add_up(parts: pa.Table) -> pa.Table:
    """A shard's sums for every chunk that has its keys; the first row also tells the shard's words and their counts."""
    read = lambda column: [_unpack(own) for own in parts[column].to_pylist()]
    sent = [np.cumsum(steps, dtype=np.uint64) for steps in read("keys")]
    keys, place = np.unique(_joined(sent), return_inverse=True)
    sums = [np.bincount(place, _joined(read(column)), len(keys)) for column in ("target", "background")]
    ends = np.cumsum([len(own) for own in sent])
    answers = [pa.array([_pack(own) for own in np.split(total[place], ends[:-1])], pa.binary()) for total in sums]
    word = (keys & np.uint64(1)) > 0
    once = lambda n: pa.array([int(n)] + [0] * (len(ends) - 1), pa.int64())
    return pa.table({"shard": parts["shard"], "chunk": parts["chunk"], "target": answers[0], "background": answers[1],
                     "vocabulary": once(word.sum()), "target_words": once(sums[0][word].sum()),
                     "background_words": once(sums[1][word].sum())})


def _score_chunk(rows: pa.Table, sums: pa.Table, vocabulary: int, totals: tuple[int, int]) -> pa.Table:
    """Losses of a chunk's documents."""
    docs = _marked(rows)
    sizes, word, before, pair = _keys(docs["words"])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    keys = np.unique(np.concatenate([word, pair, before[before == START]]))
    places = [np.searchsorted(keys, found) for found in (word, pair, before)]

    def times(place: np.ndarray) -> np.ndarray:
        _, inverse, count = np.unique(owner * len(keys) + place, return_inverse=True, return_counts=True)
        return count[inverse]

    own = [times(place) for place in places]
    sums = sums.sort_by("shard")
    chosen = docs["chosen"].to_numpy()

    def loss(model: str, total: int, inside: np.ndarray) -> pa.Array:
        counts = _joined([_unpack(own) for own in sums[model].to_pylist()]).astype(np.int64)
        without = inside[owner]
        w, p, h = (counts[place] - without * n for place, n in zip(places, own))
        single = (w + 1) / (total - without * sizes[owner] + vocabulary)
        # a word at a text's end counts as a history too, so h is never below p
        chance = (p + BACKING * single) / (h + BACKING)
        return pa.array(np.bincount(owner, -np.log(chance), len(sizes)) / np.maximum(sizes, 1), mask=sizes == 0)

    return pa.table({"doc_id": docs["doc_id"], "n_tokens": pa.array(sizes, pa.int64()),
                     "target_loss": loss("target", totals[0], chosen),
                     "background_loss": loss("background", totals[1], np.ones(len(sizes), bool))})


def score_documents(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Per-token losses of every document under both models.

    ``target_ids`` has the ``doc_id`` of the documents to learn the target from.
    Returns one row per input row: ``doc_id``, ``n_tokens``, ``target_loss``,
    ``background_loss`` (nats a token) and ``score``, the background's loss
    minus the target's: the higher, the more like the target. Documents without
    words, null texts included, have null losses. Without any target document
    the target model knows only its uniform prior.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = size // CHUNK_CHARACTERS + 1
    shards = max(size // SHARD_CHARACTERS + 1, min(chunks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    chosen = target_ids.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("mark")).where(
        "doc_id is not null").distinct()
    rows = docs.select("doc_id", "text", F.lit(False).alias("mark")).unionByName(chosen)
    dealt = rows.withColumn("chunk", F.pmod(
        F.when(F.col("doc_id").isNull(), text_id(F.col("text"))).otherwise(F.xxhash64("doc_id")), F.lit(chunks)))
    # texts travel, and become hashes where they arrive
    dealt = dealt.repartition("chunk").select("chunk", "doc_id", "mark", word_hashes(F.col("text")).alias("words"))

    counts = dealt.groupBy("chunk").applyInArrow(
        lambda table: _count_chunk(table, shards), "shard int, chunk long, keys binary, target binary, background binary")
    sums = stored(counts.groupBy("shard").applyInArrow(
        _add_up, "shard int, chunk long, target binary, background binary, vocabulary long, target_words long, background_words long"),
        "word-counts")
    vocabulary, *totals = (n or 0 for n in sums.agg(*[F.sum(c) for c in ("vocabulary", "target_words", "background_words")]).first())
    scored = dealt.groupBy("chunk").cogroup(sums.select("chunk", "shard", "target", "background").groupBy("chunk")).applyInArrow(
        lambda table, own: _score_chunk(table, own, vocabulary, totals),
        "doc_id long, n_tokens long, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("background_loss") - F.col("target_loss"))
