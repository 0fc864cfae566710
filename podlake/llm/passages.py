"""Passages that several documents share, by the shingles of content-defined paragraphs.

Copied passages start and end anywhere, so line breaks do not separate them from
their surroundings. Paragraphs are cut where a five-word shingle has the
smallest hash among its neighbours: inside a copied passage the cuts fall at the
same words in every copy. Similar paragraphs always share one of their few
smallest shingle hashes; those that do are compared by exact Jaccard similarity,
and connected ones form a cluster. Paragraphs that
follow one another at both places form a run, which grows word by word along the
first copy until the texts differ: that is where the copied passage ends. Every
place but the first one can go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podlake.llm.near_duplicates import MIN_SIMILARITY, SHINGLE_WORDS, bucket_links, mixed, text_id, word_hashes
from podlake.operators.graph import bipartite_components
from podlake.session import materialise, release_finished, stored

#: A cut has the smallest shingle hash of so many on either side; paragraphs have twice as many words on average.
REACH = 6
#: Shorter paragraphs at a document's start or end are left alone: one common line could fill them.
MIN_EDGE_WORDS = 25
#: Shorter passages are common phrases and stay.
MIN_PASSAGE_WORDS = 25
#: Words around a cut that decide on it. A passage that went on so far past the next cut would hold one more paragraph.
RIM = REACH + SHINGLE_WORDS
#: Up to so many different paragraphs under one key are paired with each other at once.
FEW = 8


def paragraphs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of a document's paragraphs (and its end), and all its shingles' hashes."""
    count = len(words) - SHINGLE_WORDS + 1
    if count < 1:
        return np.array([0, len(words)]), np.zeros(0, np.uint64)
    own = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        own = mixed(own ^ words[k:count + k].view(np.uint64))
    rim = np.full(REACH, np.iinfo(np.uint64).max)
    around = np.lib.stride_tricks.sliding_window_view(np.concatenate([rim, own, rim]), REACH)
    cuts = np.flatnonzero((own < around[:count].min(1)) & (own <= around[REACH + 1:REACH + 1 + count].min(1)))
    return np.unique(np.concatenate([[0], cuts, [len(words)]])), own


def smallest_hashes(hashes: np.ndarray, owner: np.ndarray, owners: int, min_similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Per set, as many of its smallest hashes as it takes to share one with every set that is similar enough; and how many.

    Two such sets share at least ``min_similarity`` of the larger one's members, so
    in either set fewer than the rest come before the smallest shared member.
    """
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(hashes)]
    hashes, owner = hashes[new], owner[new]
    members = np.bincount(owner, minlength=owners)
    wanted = np.minimum(members, members - np.ceil(members * min_similarity - 1e-9).astype(np.int64) + 1)
    rank = np.arange(len(hashes)) - np.repeat(np.cumsum(members) - members, members)
    return hashes[rank < wanted[owner]], wanted


def _cut(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Every paragraph's place (``doc``, ``doc_id``, ``start``, ``n`` words), ``content`` hash and ``keys``, one of which similar ones share.

    A passage that holds the paragraph goes on for less than ``before`` and
    ``after`` words unless it holds the next one as well.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, sizes, rooms, contents, keys, counts = [], [], [], [], [], [], []
            for row, words in enumerate(batch["words"]):
                edges, own = paragraphs(words.values.to_numpy())
                least = np.full(len(edges) - 1, SHINGLE_WORDS)
                least[[0, -1]] = MIN_EDGE_WORDS
                long = np.flatnonzero(np.diff(edges) >= least)
                if not len(long):
                    continue
                begin, end = edges[long], edges[long + 1] - SHINGLE_WORDS + 1
                spans = np.stack([begin, end], 1).ravel()
                padded = np.append(own, np.uint64(0))
                place = mixed(np.arange(len(padded), dtype=np.uint64))
                less = np.repeat(begin, end - begin)
                inside = np.concatenate([np.arange(a, b) for a, b in zip(begin, end)])
                shifted = np.zeros(len(padded), np.uint64)
                shifted[inside] = mixed(own[inside] ^ place[inside - less])
                rows.append(np.full(len(long), row))
                starts.append(begin)
                around = np.concatenate([[0], np.diff(edges), [0]]) + RIM
                sizes.append(np.diff(edges)[long])
                rooms.append(np.stack([around[long], around[long + 2]]))
                contents.append(np.add.reduceat(shifted, spans)[::2])
                smallest, wanted = smallest_hashes(mixed(own[inside], 11), np.repeat(np.arange(len(long)), end - begin), len(long), min_similarity)
                keys.append(smallest)
                counts.append(wanted)
            join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
            at = pa.array(join(rows, np.int64))
            before, after = np.concatenate([np.zeros((2, 0), np.int64), *rooms], axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"].take(at), batch["doc_id"].take(at), pa.array(join(starts, np.int64).astype(np.int32)),
                 pa.array(join(sizes, np.int64).astype(np.int32)), pa.array(before), pa.array(after),
                 pa.array(join(contents, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(np.append(0, np.cumsum(join(counts, np.int64))).astype(np.int32),
                                          pa.array(join(keys, np.uint64).view(np.int64)))],
                ["doc", "doc_id", "start", "n", "before", "after", "content", "keys"])

    return docs.select("doc", "doc_id", word_hashes(F.col("text")).alias("words")).mapInArrow(
        run, "doc long, doc_id long, start int, n int, before int, after int, content long, keys array<long>")


def _linked(docs: DataFrame, parts: DataFrame, min_similarity: float) -> DataFrame:
    """``content`` and ``cluster`` of different paragraphs that are near copies.

    Under a key with many paragraphs each first meets one of them only. Where that
    leaves several clusters, all of them are compared, block by block.
    """
    keys = parts.select("content", "n", F.explode("keys").alias("key"))
    met = keys.groupBy("key").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a < b").select("key")
    shared = materialise(keys.join(met, "key").distinct())
    release_finished(docs.sparkSession)
    shared = shared.join(shared.groupBy("key").agg(F.min("content").alias("leader"), F.count(F.lit(1)).alias("many")), "key")
    few, crowded = shared.where(F.col("many") <= FEW), shared.where(F.col("many") > FEW)
    pairs = few.selectExpr("key", "content a").join(few.selectExpr("key", "content b"), "key").where("a < b").select("a", "b").unionByName(
        crowded.where("content != leader").selectExpr("leader a", "content b"))
    pairs = materialise(pairs.distinct())
    release_finished(docs.sparkSession)  # again, since Spark's listeners may hold a plan for some seconds after its end
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    places = parts.groupBy("content").agg(F.min(F.struct("doc", "start", "n")).alias("p")).join(wanted, "content").groupBy(
        "p.doc").agg(F.collect_list(F.struct("content", "p.start", "p.n")).alias("places"))
    words = docs.select("doc", "text").dropDuplicates(["doc"]).join(places, "doc").select(
        word_hashes(F.col("text")).alias("words"), "places").select("words", F.explode("places").alias("p")).select(
        "p.content", F.slice("words", F.col("p.start") + 1, F.col("p.n")).alias("words"))
    words = materialise(words)
    release_finished(docs.sparkSession)
    both = pairs.join(words.selectExpr("content a", "words wa"), "a").join(words.selectExpr("content b", "words wb"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lambda x: set(zip(*(x[k:] for k in range(SHINGLE_WORDS))))
        for batch in batches:
            sets = [(shingles(x), shingles(y)) for x, y in zip(batch["wa"].to_pylist(), batch["wb"].to_pylist())]
            keep = [len(x & y) >= min_similarity * len(x | y) for x, y in sets]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    links = materialise(both.select("a", "b", "wa", "wb").mapInArrow(run, "a long, b long"))
    release_finished(docs.sparkSession)
    clusters = _clusters(links)
    rows = crowded.join(clusters, "content", "left").select(
        F.lit(0).alias("band"), "key", F.col("content").alias("id"), F.col("n").alias("size"), F.coalesce("cluster", "content").alias("class"))
    more = bucket_links(rows, lambda ids: words.selectExpr("content id", "words text").join(ids.distinct(), "id"), min_similarity,
                        hashes=lambda text: text, weighted=False)
    return clusters if more.isEmpty() else _clusters(links.unionByName(more))


def _clusters(links: DataFrame) -> DataFrame:
    ends = links.select(F.explode(F.array("a", "b")).alias("content"), F.xxhash64("a", "b").alias("link"))
    return bipartite_components(ends, "content", "link").withColumnRenamed("component", "cluster")


def _runs(later: DataFrame) -> DataFrame:
    """Later copies joined where they follow one another at both places.

    ``start`` and ``end`` are words of ``doc``, ``from`` and ``to`` those of ``first_doc``.
    """
    order = Window.partitionBy("doc").orderBy("start")
    later = later.select("doc", "start", (F.col("start") + F.col("n")).alias("end"), "before", "after",
                         F.col("first.doc_id").alias("first_doc_id"), F.col("first.doc").alias("first_doc"),
                         F.col("first.start").alias("from"), F.expr("first.start + first.n").alias("to"))
    once = later.withColumn("same", F.lag("start").over(order).eqNullSafe(F.col("start"))).where("not same")  # repeated rows
    last = lambda name: F.lag(name).over(order)
    follows = (last("end") == F.col("start")) & (last("first_doc") == F.col("first_doc")) & (last("to") == F.col("from"))
    runs = once.withColumn("run", F.sum(F.when(follows, 0).otherwise(1)).over(order)).groupBy("doc", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id"),
        F.min("first_doc").alias("first_doc"), F.min("from").alias("from"), F.max("to").alias("to"),
        F.min_by("before", "start").alias("before"), F.max_by("after", "start").alias("after"))
    # a copy within its own document must not grow over the first one
    gap = F.when(F.col("doc") == F.col("first_doc"), F.greatest(F.col("start") - F.col("to"), F.lit(0)))
    return runs.withColumn("before", F.least("before", gap))


def _grown(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs with both ends moved outwards for as long as the words there equal those around the first copy."""
    ends = runs.selectExpr("doc", "run", "first_doc", "true left", "start at", "`from` first_at", "before room").unionByName(
        runs.selectExpr("doc", "run", "first_doc", "false left", "end at", "`to` first_at", "after room"))
    places = ends.select("doc", "left", "at", "room").unionByName(
        ends.selectExpr("first_doc doc", "left", "first_at at", "room")).groupBy("doc", "left", "at").agg(F.max("room").alias("room"))
    places = places.groupBy("doc").agg(F.collect_list(F.struct("left", "at", "room")).alias("places"))
    behind = F.least("p.at", "p.room")
    words = docs.select("doc", "text").dropDuplicates(["doc"]).join(places, "doc").select(
        "doc", word_hashes(F.col("text")).alias("words"), "places").select("doc", "words", F.explode("places").alias("p")).select(
        "doc", "p.left", "p.at", F.when(F.col("p.left"), F.reverse(F.slice("words", F.col("p.at") - behind + 1, behind))).otherwise(
            F.slice("words", F.col("p.at") + 1, F.col("p.room"))).alias("words"))
    words = materialise(words)
    release_finished(docs.sparkSession)
    both = ends.join(words.withColumnRenamed("words", "own"), ["doc", "left", "at"]).join(
        words.selectExpr("doc first_doc", "left", "at first_at", "words first"), ["first_doc", "left", "first_at"])
    # both lists get an end that equals nothing
    differs = F.array_position(F.zip_with(F.concat("own", F.array(F.lit(None).cast("long"))), "first",
                                          lambda a, b: F.coalesce(a == b, F.lit(False))), False)
    more = F.least((differs - 1).cast("int"), "room")
    grown = both.groupBy("doc", "run").agg(F.max(F.when(F.col("left"), more)).alias("l"), F.max(F.when(~F.col("left"), more)).alias("r"))
    return runs.join(grown, ["doc", "run"]).select(
        "doc", "first_doc", "first_doc_id", (F.col("start") - F.col("l")).alias("start"), (F.col("end") + F.col("r")).alias("end"),
        (F.col("from") - F.col("l")).alias("from"), (F.col("to") + F.col("r")).alias("to"))


def _covered(spans: DataFrame) -> DataFrame:
    """The words of ``spans`` (``doc``, ``start``, ``end``) as stretches without overlap: ``start`` and ``n``, by ``doc``."""
    order = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    longest = spans.groupBy("doc", "start").agg(F.max("end").alias("end"))
    rest = longest.withColumn("start", F.greatest("start", F.max("end").over(order))).where("start < end")
    return rest.groupBy("doc").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_words"),
        F.sort_array(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("n")))).alias("places"))


def shared_passages(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """How much of every document also stands elsewhere, and which copies can go.

    Returns one row per input row: ``doc_id``, ``shared_words`` (words in
    passages that have a near copy anywhere), ``removed_words`` (those of all
    copies but the first, by ``doc_id`` and place), ``removed`` (their first
    words and lengths) and ``first_doc_ids`` (documents that hold the first
    copies). Null texts count as empty. Rows with equal id and text count as one
    document. Passages under ``MIN_PASSAGE_WORDS`` words are left alone.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", text_id(F.col("text"))).alias("doc"))
    parts = stored(_cut(docs, min_similarity), "paragraphs")
    clusters = _linked(docs, parts, min_similarity)
    release_finished(docs.sparkSession)
    place = F.struct("doc_id", "doc", "start", "n")
    seen = parts.groupBy("content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places"))
    seen = materialise(seen.join(clusters, "content", "left").where("places > 1 or cluster is not null").select(
        "content", "first", F.coalesce("cluster", "content").alias("cluster")))
    release_finished(docs.sparkSession)
    first = seen.select("content", "cluster").join(seen.groupBy("cluster").agg(F.min("first").alias("first")), "cluster")
    runs = materialise(_runs(parts.drop("keys").join(first.drop("cluster"), "content").where(place != F.col("first"))))
    release_finished(docs.sparkSession)
    grown = materialise(_grown(docs, runs).where(F.col("end") - F.col("start") >= MIN_PASSAGE_WORDS))
    release_finished(docs.sparkSession)

    later = grown.select("doc", "start", "end")
    removed = _covered(later).select("doc", F.col("n_words").alias("removed_words"), F.col("places").alias("removed"))
    shared = _covered(later.unionByName(grown.selectExpr("first_doc doc", "`from` start", "`to` end"))).select(
        "doc", F.col("n_words").alias("shared_words"))
    sources = grown.groupBy("doc").agg(F.collect_set("first_doc_id").alias("first_doc_ids"))
    found = shared.join(removed.join(sources, "doc"), "doc", "left")
    return docs.select("doc_id", "doc").join(found, "doc", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("shared_words", "removed_words")],
        F.coalesce("removed", F.array().cast("array<struct<start:int,n:int>>")).alias("removed"),
        F.coalesce("first_doc_ids", F.array().cast("array<long>")).alias("first_doc_ids"))
