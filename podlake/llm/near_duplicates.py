"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Each distinct shingle of a document is a Poisson process whose rate is the
shingle's count. An arrival falls on a random register, and the earliest one
there names the register. Two documents agree on a register with the
probability Jaccard similarity of their weighted shingles. Once every register
is taken, later arrivals cannot matter and the processes stop early.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlake.llm.wordcodes import word_slices
from podlake.operators.graph import bipartite_components
from podlake.session import materialise

#: Words in a shingle; shorter texts are one shingle.
SHINGLE_WORDS = 5
#: Documents at least this similar are near duplicates.
MIN_SIMILARITY = 0.8
#: Bands and their registers: pairs at the limit share a band with probability 0.9999.
BANDS, BAND_ROWS = 24, 5
#: Pairs whose signatures agree on fewer registers are over five deviations below the limit.
MIN_AGREEING = 72
#: Words in a block of a bucket; every text counts as ``TEXT_COST`` words more, so that a block holds at most 1,000.
BLOCK_WORDS, TEXT_COST = 200_000, 200
#: Words whose documents get their signatures together; one document at least.
SLICE_WORDS = 1 << 19
#: Shingles whose columns are multiplied at once.
TILE_COLUMNS = 2048

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15))


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = x + _MIX[2] * np.uint64(seed + 1)
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words in order, without case."""
    return F.transform(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), ""),
                       lambda w: F.xxhash64(w))


def shingles(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a document's word hashes, and how often each occurs."""
    size = min(SHINGLE_WORDS, max(1, len(hashes)))
    words = hashes.view(np.uint64)
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        total = mixed(total ^ words[k:len(words) - size + 1 + k])
    return np.unique(total, return_counts=True)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], registers: int = BANDS * BAND_ROWS) -> np.ndarray:
    """ProbMinHash signatures of weighted sets, one row each: for each register, the shingle that arrives first.

    All sets draw their next arrivals together; a shingle leaves once it is too late for every register of its set.
    """
    earliest, holder = np.full((len(sets), registers), np.inf), np.zeros((len(sets), registers), np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(keys) for keys, _ in sets])
    keys = np.concatenate([np.zeros(0, np.uint64), *(keys for keys, _ in sets)])
    weights = np.concatenate([np.zeros(0), *(times for _, times in sets)])
    times, arrival = np.zeros(len(keys)), 0
    while len(keys):
        draw = mixed(keys, 2 * arrival)
        times = times - np.log((draw >> np.uint64(11)).astype(float) / 2.0 ** 53 + 2.0 ** -54) / weights
        place = owner * registers + (mixed(keys, 2 * arrival + 1) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest.ravel(), place, times)
        first = times == earliest.ravel()[place]
        holder.ravel()[place[first]] = keys[first]
        new = np.diff(owner, prepend=-1) > 0
        active = times < earliest[owner[new]].max(1)[np.cumsum(new) - 1]
        owner, keys, weights, times, arrival = owner[active], keys[active], weights[active], times[active], arrival + 1
    return holder


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets."""
    keys = np.union1d(a[0], b[0])
    x, y = np.zeros(len(keys)), np.zeros(len(keys))
    x[np.searchsorted(keys, a[0])], y[np.searchsorted(keys, b[0])] = a[1], b[1]
    both = (x > 0) & (y > 0)
    if not both.any():
        return float(not len(keys))
    only_x, only_y = x[y == 0].sum(), y[x == 0].sum()
    ratio, times = np.unique(np.stack([x[both], y[both]]), axis=1, return_counts=True)
    # for a shared element i: 1 / sum over j of max(x_j / x_i, y_j / y_i)
    rest = np.maximum(ratio[0] / ratio[0][:, None], ratio[1] / ratio[1][:, None]) @ times
    return float((times / (rest + only_x / ratio[0] + only_y / ratio[1])).sum())


def _signatures(docs: DataFrame) -> DataFrame:
    """Distinct texts: ``id`` (hash of the text), ``doc_id`` of the first, ``size`` in words, ``signature`` (two bytes a register), ``bands``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in word_slices(batch, SLICE_WORDS)):
            found = signatures([shingles(own.values.to_numpy()) for own in part["words"]])
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
            for row in range(BAND_ROWS):
                bands = mixed(bands ^ found[:, row::BAND_ROWS])
            offsets = np.arange(len(bands) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["id"], pc.list_value_length(part["words"]).cast(pa.int64()),
                 pa.array([row.tobytes() for row in found.astype("<u2")], pa.binary()),
                 pa.ListArray.from_arrays(offsets, bands.ravel().view(np.int64))],
                ["doc_id", "id", "size", "signature", "bands"])

    marked = docs.select("doc_id", text_id(F.col("text")).alias("id"), word_hashes(F.col("text")).alias("words")).mapInArrow(
        run, "doc_id long, id long, size long, signature binary, bands array<long>")
    return marked.groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"),
                                    F.first("signature").alias("signature"), F.first("bands").alias("bands"))


def text_id(text: Column) -> Column:
    """The id that exact copies share; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _agreeing(signatures: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs whose signatures leave it possible that they are near duplicates."""
    both = pairs.join(signatures.selectExpr("id a", "signature sa"), "a").join(signatures.selectExpr("id b", "signature sb"), "b")

    @F.pandas_udf("boolean")
    def close(x: pd.Series, y: pd.Series) -> pd.Series:
        read = lambda s: np.frombuffer(b"".join(s), "<u2").reshape(len(s), BANDS * BAND_ROWS)
        return pd.Series((read(x) == read(y)).sum(1) >= MIN_AGREEING)

    return both.where(close("sa", "sb")).select("a", "b")


def _texts(docs: DataFrame, signatures: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``text`` of the wanted texts, each from the first document that has it."""
    needed = ids.distinct().join(signatures.select("id", "doc_id"), "id").alias("n")
    return docs.select("doc_id", "text", text_id(F.col("text")).alias("id")).alias("d").join(
        needed, F.col("d.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("d.id") == F.col("n.id"))).select("d.id", "text")


def _verified(docs: DataFrame, signatures: DataFrame, pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs whose whole texts are at least so similar."""
    pairs = materialise(_agreeing(signatures, pairs))
    texts = materialise(_texts(docs, signatures, pairs.select(F.explode(F.array("a", "b")).alias("id"))))
    both = pairs.join(texts.selectExpr("id a", "text ta"), "a").join(texts.selectExpr("id b", "text tb"), "b").select(
        "a", "b", word_hashes(F.col("ta")).alias("wa"), word_hashes(F.col("tb")).alias("wb"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similarity(shingles(x.values.to_numpy()), shingles(y.values.to_numpy())) >= min_similarity
                    for x, y in zip(batch["wa"], batch["wb"])]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return materialise(both.mapInArrow(run, "a long, b long"))


def shared_weight(keys: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """For each two sets, the weight in the first one of the keys that both hold."""
    row = np.repeat(np.arange(len(keys)), [len(own) for own in keys])
    column, weight = np.unique(np.concatenate(keys), return_inverse=True)[1], np.concatenate(weights)
    common = np.bincount(column)[column] > 1
    row, weight, column = row[common], weight[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, weight, column = row[order], weight[order], column[order]
    shared = np.zeros((len(keys), len(keys)), np.float32)
    for left in range(0, int(column[-1]) + 1 if len(column) else 0, TILE_COLUMNS):
        a, b = np.searchsorted(column, [left, left + TILE_COLUMNS])
        tile = np.zeros((len(keys), int(column[b - 1]) + 1 - left), np.float32)
        tile[row[a:b], column[a:b] - left] = weight[a:b]
        shared += tile @ (tile > 0).astype(np.float32).T
    return shared


def joining_pairs(sets: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, min_similarity: float) -> list[tuple[int, int]]:
    """Pairs of near duplicates that connect different classes: as many as it takes to join all that are linked.

    With x and y the weights of two sets, the sum of max(x, y) over their shared
    keys, divided by that over all keys, is never below the exact similarity.
    Matrix products give it for all pairs; the exact one is computed only for
    pairs that may still join two classes.
    """
    held = shared_weight([keys for keys, _ in sets], [times for _, times in sets])
    total = np.array([times.sum() for _, times in sets], np.float32)
    copies = []  # every occurrence as a key of its own, so that shared ones add up to min(x, y)
    for keys, times in sets:
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        copies.append(np.repeat(keys, times) + nth.astype(np.uint64) * _MIX[2])
    least = shared_weight(copies, [np.ones(len(own)) for own in copies])
    bound = (held + held.T - least) / np.maximum(total[:, None] + total - least, 1)
    a, b = np.nonzero(np.triu((bound >= min_similarity - 1e-5) & (classes[:, None] != classes), 1))
    order = np.argsort(-bound[a, b], kind="stable")

    group = np.unique(classes, return_inverse=True)[1]
    found = []
    while len(order):
        i, j = a[order[0]], b[order[0]]
        if similarity(sets[i], sets[j]) >= min_similarity:
            found.append((int(i), int(j)))
            group[group == group[j]] = group[i]
            order = order[group[a[order]] != group[b[order]]]
        else:
            order = order[1:]
    return found


def bucket_links(rows: DataFrame, texts_of: Callable[[DataFrame], DataFrame], min_similarity: float,
                 hashes: Callable[[Column], Column] = word_hashes, weighted: bool = True) -> DataFrame:
    """Links between texts of one bucket that lie in different classes, enough to join all linked ones.

    ``rows`` holds ``band``, ``key``, ``id``, ``size`` and ``class``. ``texts_of``
    gives ``id`` and ``text`` of the wanted ids, and ``hashes`` makes word hashes
    of a text. Without ``weighted`` a shingle counts once, however often it occurs.
    Buckets with the same texts count once. Large ones are cut into blocks, and each two
    blocks meet in a task of their own, so neither pairs nor whole buckets move.
    """
    buckets = rows.groupBy("band", "key").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.sum(F.col("size") + TEXT_COST).alias("words"),
        F.bit_xor(F.xxhash64("id")).alias("texts")).where("low < high")
    buckets = buckets.groupBy("texts").agg(F.min(F.struct("band", "key", "words")).alias("b")).select(
        "b.band", "b.key", F.floor(F.col("b.words") / BLOCK_WORDS).alias("last"))
    own = F.pmod(F.xxhash64("id", "band"), F.col("last") + 1)
    blocks = materialise(rows.join(buckets, ["band", "key"]).select(
        "band", "key", "id", "class", own.alias("own"), F.explode(F.sequence(F.lit(0), "last")).alias("other")).select(
        "band", "key", "id", "class", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))
    texts = texts_of(blocks.select("id"))

    def links_of(tile: list[tuple[int, int, np.ndarray]]) -> list[tuple[int, int]]:
        ids, classes, words = zip(*tile)
        if len(set(classes)) == 1:
            return []
        sets = [shingles(w) for w in words]
        if not weighted:
            sets = [(keys, np.ones_like(times)) for keys, times in sets]
        return [(ids[i], ids[j]) for i, j in joining_pairs(sets, np.array(classes), min_similarity)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda links: pa.RecordBatch.from_arrays(
            [pa.array([link[end] for link in links], pa.int64()) for end in (0, 1)], ["a", "b"])
        current, held = None, []
        for batch in batches:
            links = []
            for tile, text, own, words in zip(*(batch[c].to_pylist() for c in ("tile", "id", "class")), batch["words"]):
                if held and tile != current:
                    links += links_of(held)
                    held = []
                current = tile
                held.append((text, own, words.values.to_numpy()))
            yield named(links)
        if held:
            yield named(links_of(held))

    tiles = blocks.select(F.xxhash64("band", "key", "one", "two").alias("tile"), "id", "class").join(texts, "id")
    # near copies travel as text, which compresses well; hashes would not
    tiles = tiles.select("tile", "id", "class", "text").repartition("tile").sortWithinPartitions("tile")
    return materialise(tiles.select("tile", "id", "class", hashes(F.col("text")).alias("words")).mapInArrow(
        compare, "a long, b long"))


def _classes(links: DataFrame) -> DataFrame:
    """``id`` and ``class`` of every text that has a link."""
    ends = links.select(F.explode(F.array("a", "b")).alias("id"), F.xxhash64("a", "b").alias("link"))
    return bipartite_components(ends, "id", "link").withColumnRenamed("component", "class")


def _grouped_texts(docs: DataFrame, min_similarity: float) -> DataFrame:
    """Distinct texts: ``id``, smallest ``doc_id`` and ``class``, which near duplicates share and no other text has."""
    signatures = materialise(_signatures(docs))
    buckets = signatures.select("id", "size", F.posexplode("bands").alias("band", "key"))
    own = F.struct(F.xxhash64("id", "band").alias("order"), "id")
    leaders = buckets.groupBy("band", "key").agg(F.min(own)["id"].alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialise(buckets.join(leaders, ["band", "key"]).select("band", "key", "leader", "id", "size"))
    stars = shared.where("id != leader").select(
        F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b")).distinct()
    links = _verified(docs, signatures, stars, min_similarity)
    classes = _classes(links)

    named = shared.join(classes, "id", "left").select("band", "key", "id", "size", F.coalesce("class", "id").alias("class"))
    links = links.unionByName(bucket_links(named, lambda ids: _texts(docs, signatures, ids), min_similarity))
    classes = _classes(links)
    return signatures.select("id", "doc_id").join(classes, "id", "left").select(
        "id", "doc_id", F.coalesce("class", "id").alias("class"))


def near_duplicate_groups(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The group of near duplicates of every document.

    Exact copies share one text. Texts that share a band meet in a bucket. First
    each is compared with one leader of its bucket, another one for every band;
    that joins nearly every group without forming its pairs. Then the texts of
    buckets that still hold several groups are compared block by block, so no
    link between two texts that share a band is lost. Pairs count if the probability Jaccard
    similarity of their whole texts' five-word shingles reaches
    ``min_similarity``. Groups are connected components.

    Returns one row per input row: ``doc_id``, ``text_id`` and ``group_id``, the
    smallest ``doc_id`` of the group. Null texts count as empty, and empty texts
    are copies of each other. In a group without any id, ``group_id`` is null.
    """
    texts = _grouped_texts(docs, min_similarity)
    groups = texts.groupBy("class").agg(F.min("doc_id").alias("group_id"))
    texts = texts.join(groups, "class").select(F.col("id").alias("text_id"), "group_id")
    return docs.select("doc_id", text_id(F.col("text")).alias("text_id")).join(texts, "text_id").select(
        "doc_id", "text_id", "group_id")


def keep_representatives(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``; all columns stay.

    Ids only choose among near duplicates: different texts stay apart even where
    their ids are missing or repeated. A document without an id stays only if
    its whole group has none.
    """
    row = lambda doc_id, text: F.md5(F.concat_ws(" ", F.coalesce(doc_id.cast("string"), F.lit("-")), text.cast("string")))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id")
    first = _grouped_texts(docs, min_similarity).groupBy("class").agg(F.min(order).alias("first")).select(
        row(F.col("first.doc_id"), F.col("first.id")).alias("_row"))
    return docs.withColumn("_row", row(F.col("doc_id"), text_id(F.col("text")))).join(first, "_row").dropDuplicates(
        ["_row"]).select(docs.columns)
