"""Removal of every byte that lies in a long string found anywhere else in the corpus.

Equal strings have equal content, so they meet by it: a window of ``length``
bytes is dealt out by the smallest hash among its short grams. Windows in a row
with one key form a snippet; equal snippets are counted, and only different
snippets that share a key go on, as text, to a suffix array of their shard.
A common phrase gives many different snippets one key. Those that would overfill
a shard are dealt out again by longer grams, in the end by whole windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlake.llm.near_duplicates import mixed
from podlake.llm.suffixes import repeated_starts
from podlake.llm.wordcodes import text_slices
from podlake.session import materialise, stored

#: Strings of so many bytes are removed where they repeat.
LENGTH = 400
#: Bytes in a gram. Shorter repeats never bring windows together.
GRAM = 128
#: Text bytes hashed at once (their hashes fit a core's cache), and bytes of snippets in one suffix array.
SLICE_BYTES = 256 << 10
SHARD_BYTES = 3 << 20


def window_hashes(data: np.ndarray, length: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """For each start of a window: its key (smallest gram hash), and the hash of the window itself."""
    def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b * np.uint64(0x9E3779B97F4A7C15)

    grown, size = mixed(data.astype(np.uint64)), 1
    while size < gram:
        step = min(size, gram - size)
        grown, size = join(grown[:-step], grown[step:]), size + step
    low, wide = mixed(grown), 1
    span = length - gram + 1
    while wide < span:
        step = min(wide, span - wide)
        low, wide = np.minimum(low[:-step], low[step:]), wide + step
    while size < length:
        step = min(size, length - size)
        grown, size = join(grown[:-step], grown[step:]), size + step
    return low, mixed(grown)


def _snippets(batch: pa.RecordBatch, length: int, gram: int) -> pa.RecordBatch:
    """Runs of window starts with one key: ``key``, ``snippet`` (hash of all their bytes), ``doc``, ``start``, ``n``, ``loops`` (a window repeats inside)."""
    text = pc.fill_null(batch["data"].cast(pa.large_binary()), b"")
    data = np.frombuffer(b"".join(text.to_pylist()), np.uint8)
    ends = np.cumsum(pc.binary_length(text).to_numpy())
    if len(data) < length:
        starts = counts = owner = np.zeros(0, np.int64)
        keys = snippet = np.zeros(0, np.uint64)
        loops = np.zeros(0, bool)
    else:
        keys, hashes = window_hashes(data, length, gram)
        place = np.arange(len(keys))
        owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(keys)]
        whole = place + length <= ends[owner]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        run = np.flatnonzero(new)
        since = place - np.repeat(run, np.diff(run, append=len(keys)))
        new |= since % length == 0  # so that the first and the last window hold all bytes of a run
        starts = np.flatnonzero(new & whole)
        inside = np.concatenate([[0], np.cumsum(whole)])
        following = np.append(np.flatnonzero(new), len(keys))
        stops = following[np.searchsorted(following, starts, side="right")]
        counts = inside[stops] - inside[starts]
        snippet = mixed(hashes[starts] ^ mixed(hashes[starts + counts - 1] + counts.astype(np.uint64)))
        named = hashes + np.cumsum(new).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        ranked = np.sort(named[whole])
        twins = ranked[1:][ranked[1:] == ranked[:-1]]
        loops = np.zeros(len(keys) + 1, bool)
        if len(twins):
            loops[starts[np.searchsorted(starts, np.flatnonzero(np.isin(named, twins) & whole), side="right") - 1]] = True
        loops = loops[starts]
        keys, owner = keys[starts], owner[starts]
        starts = starts - np.concatenate([[0], ends])[owner]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(snippet.view(np.int64)), batch["doc"].take(pa.array(owner)),
         pa.array(starts.astype(np.int32)), pa.array(counts.astype(np.int32)), pa.array(loops)],
        ["key", "snippet", "doc", "start", "n", "loops"])


def _row_id(doc_id: Column, text: Column) -> Column:
    return F.xxhash64(doc_id, F.coalesce(text, F.lit("")))


def repeated_snippets(rows: DataFrame, length: int, gram: int = GRAM) -> DataFrame:
    """Byte ranges ``begin`` to ``end`` of the repeated strings in each row's ``data``, overlapping; ``doc`` names the row."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "data", SLICE_BYTES):
                yield _snippets(part, length, gram)

    runs = stored(rows.mapInArrow(cut, "key long, snippet long, doc long, start int, n int, loops boolean"), "snippets")
    met = runs.groupBy("key").agg(F.count(F.lit(1)).alias("places"), F.max("loops").alias("any")).where("places > 1 or any")
    runs = stored(runs.join(met.select("key"), "key"), "meeting-snippets")
    kinds = runs.groupBy("key", "snippet").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "start", "n")).alias("first"), F.max("loops").alias("loops"))
    mixed_keys = runs.groupBy("key").agg(F.min("snippet").alias("low"), F.max("snippet").alias("high")).where("low < high")
    kinds = materialise(kinds.join(mixed_keys, "key", "left").select(
        "key", "snippet", "times", "first.*", (F.col("loops") | F.col("low").isNotNull()).alias("open")))

    # whole windows as keys never overfill a shard: a key then has at most ``length`` different snippets
    heavy = materialise(kinds.where("open").groupBy("key").agg(F.sum(F.col("n") + length).alias("bytes")).where(
        F.col("bytes") > SHARD_BYTES).select("key")) if gram < length else None
    if heavy is not None and heavy.isEmpty():
        heavy = None

    # snippets that share a key or loop: fetch their bytes, and sort each shard's suffixes
    wanted = kinds.where("open").groupBy("doc").agg(F.collect_list(F.struct("key", "snippet", "start", "n")).alias("parts"))
    bytes_of = rows.join(wanted, "doc").select(F.col("data").cast("binary").alias("data"), F.explode("parts").alias("p")).select(
        "p.key", "p.snippet", "p.n", F.substring(F.col("data"), F.col("p.start") + 1, F.col("p.n") + length - 1).alias("data"))

    def sort_shard(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        data = np.frombuffer(b"".join(table["data"].to_pylist()), np.uint8)
        counts = table["n"].to_numpy().astype(np.int64)
        begins = np.cumsum(counts + length - 1) - (counts + length - 1)
        row = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        hit = repeated_starts(data, begins[row] + offset, length)
        edge = np.diff(hit.astype(np.int8), prepend=0, append=0)
        first_row = np.flatnonzero(np.diff(row, prepend=-1))
        begin = np.union1d(np.flatnonzero(edge > 0), first_row[hit[first_row]])
        stops = np.union1d(np.flatnonzero(edge < 0), first_row[1:][hit[first_row[1:] - 1]])
        at = pa.array(row[begin])
        return pa.RecordBatch.from_arrays(
            [table["key"].combine_chunks().take(at), table["snippet"].combine_chunks().take(at),
             pa.array(offset[begin].astype(np.int32)), pa.array((offset[begin] + stops - begin).astype(np.int32))],
            ["key", "snippet", "low", "high"])

    def sort_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            keys = batch["key"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            sizes = np.concatenate([[0], np.cumsum(batch["n"].to_numpy().astype(np.int64) + length)])
            for a, b in zip(edges, edges[1:]):
                if b == a:
                    continue
                if size >= SHARD_BYTES and held[-1]["key"][-1].as_py() != keys[a]:
                    yield sort_shard(held)
                    held, size = [], 0
                held.append(batch.slice(a, b - a))
                size += int(sizes[b] - sizes[a])
        if held:
            yield sort_shard(held)

    dealt_again = None
    if heavy is not None:
        name = F.xxhash64("key", "snippet")
        crowded = stored(bytes_of.join(F.broadcast(heavy), "key").select("key", "snippet", name.alias("doc"), "data"), "crowded-snippets")
        dealt_again = repeated_snippets(crowded.select("doc", "data"), length, min(2 * gram, length)).join(
            crowded.select("key", "snippet", "doc"), "doc").select(
            "key", "snippet", F.col("begin").alias("low"), (F.col("end") - length + 1).alias("high"))
        bytes_of = bytes_of.join(F.broadcast(heavy), "key", "left_anti")
    sorted_hits = bytes_of.repartition("key").sortWithinPartitions("key").mapInArrow(
        sort_all, "key long, snippet long, low int, high int")
    equal = kinds.where("times > 1").select("key", "snippet", F.lit(0).alias("low"), F.col("n").alias("high"))
    hits = equal.unionByName(sorted_hits)
    hits = materialise(hits if dealt_again is None else hits.unionByName(dealt_again))
    return runs.join(hits, ["key", "snippet"]).select(
        "doc", (F.col("start") + F.col("low")).alias("begin"), (F.col("start") + F.col("high") - 1 + length).alias("end"))


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes that a string of ``length`` bytes found elsewhere covers.

    Texts count as UTF-8 bytes (null: empty), strings never cross documents, and
    a string may repeat within its own document, overlaps included. Rows stay
    separate, so both copies of a repeated row lose all their long strings.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept`` (the remaining bytes) and ``kept_sha256``.
    """
    texts = docs.select(_row_id(F.col("doc_id"), F.col("text")).alias("doc"), F.col("text").alias("data"))
    spans = repeated_snippets(texts, length).groupBy("doc").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    rows = docs.select("doc_id", "text", _row_id(F.col("doc_id"), F.col("text")).alias("doc")).join(spans, "doc", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, found in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
                data = (text or "").encode()
                kept, at, removed, count = [], 0, 0, 0
                for begin, end in sorted((s["begin"], s["end"]) for s in found or ()):
                    if begin > at or not count:
                        kept.append(data[at:begin])
                        count += 1
                        at = begin
                    removed += max(0, end - at)
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                out.append((doc_id, len(data), removed, count, kept, hashlib.sha256(kept).hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
            types = [pa.int64()] * 4 + [pa.binary(), pa.string()]
            columns = list(zip(*out)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return rows.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
