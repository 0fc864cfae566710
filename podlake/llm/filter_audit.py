"""What each quality filter removes, in every order in which the filters can run.

Four filters look at one text alone; the fifth drops repeats of a text. Repeats
are found in two steps. A counting Bloom filter over the texts' hashes, counted
per task and merged, clears texts that nobody else has. Only the others are
shuffled, whole, to find the smallest id of each text. A document's failed
filters form a five-bit mask, and the report of all orders follows from how many
documents have each mask, so no document is looked at once per order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podlake.llm.near_duplicates import mixed
from podlake.llm.texts import words
from podlake.session import stored

#: Filters in the order of their mask bits; E is the one for repeats.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")

#: Counters of the Bloom filter per document (up to twice as many after rounding), and the most there are. The
#: merged filter is one bit a counter, so at most 128 MB reach the workers. Beyond about 500 million documents it
#: fills up and clears fewer texts; the exact step then compares more of them, and the result stays the same.
CELLS_PER_DOCUMENT, MAX_CELLS = 8, 1 << 30
#: Counters that a text's hash touches.
HASHES = 3
#: Counters merged in one go, and hashes that a task counts before it passes them on.
SLICE_CELLS, HELD_KEYS = 1 << 17, 1 << 20


def text_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source), ``key`` (hash of the text) and ``mask`` of the failed filters A to D.

    A: under 200 words; B: fewer than half of the words differ; C: over 2% of the
    characters are ``A-Z``; D: any of ``#$%&*|``. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), words(text).alias("words"))
    failed = {"A": F.size("words") < 200,
              "B": 100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
              "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"),
              "D": F.col("text").rlike("[#$%&*|]")}
    mask = sum((F.when(failed[name], 1 << FILTERS.index(name)).otherwise(0) for name in failed), F.lit(0))
    return split.select("doc_id", "part", F.xxhash64("text").alias("key"), mask.alias("mask"))


def touched_cells(keys: np.ndarray, cells: int) -> np.ndarray:
    """The counters of each hash, one row per hash function."""
    keys = keys.view(np.uint64)
    return np.stack([mixed(keys, seed) % np.uint64(cells) for seed in range(HASHES)]).astype(np.int64)


def shared_cells(keys: DataFrame, cells: int) -> np.ndarray:
    """One bit for every counter of the merged Bloom filter: whether it counted two or more.

    ``keys`` has the one column ``key``. Tasks pass on each counter at most twice,
    however often they count it, so a text that fills the corpus stays small.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(held: list[np.ndarray]) -> pa.RecordBatch:
            cell, times = np.unique(touched_cells(np.concatenate(held), cells), return_counts=True)
            cell = np.repeat(cell, np.minimum(times, 2))
            part, start = np.unique(cell // SLICE_CELLS, return_index=True)
            inner = np.split((cell % SLICE_CELLS).astype("<u4"), start[1:])
            return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array([own.tobytes() for own in inner], pa.binary())],
                                              ["slice", "cells"])

        held = []
        for batch in batches:
            held.append(batch["key"].to_numpy())
            if sum(map(len, held)) >= HELD_KEYS:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bits() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([np.packbits(total > 1).tobytes()], pa.binary())],
                                              ["slice", "bits"])

        current, total = None, None
        for batch in batches:
            for part, own in zip(batch["slice"].to_pylist(), batch["cells"].to_pylist()):
                if part != current:
                    if current is not None:
                        yield bits()
                    current, total = part, np.zeros(SLICE_CELLS, np.int64)
                total = np.minimum(total + np.bincount(np.frombuffer(own, "<u4"), minlength=SLICE_CELLS), 2)
        if current is not None:
            yield bits()

    counted = keys.mapInArrow(count, "slice long, cells binary").repartition("slice").sortWithinPartitions("slice")
    merged = np.zeros((cells // SLICE_CELLS, SLICE_CELLS // 8), np.uint8)
    for row in counted.mapInArrow(merge, "slice long, bits binary").toLocalIterator():
        merged[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return merged.ravel()


def repeats(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of ``marked`` whose whole text a document with a smaller ``doc_id`` has too.

    Documents without an id neither are repeats nor make others one.
    """
    spark = docs.sparkSession
    wanted = CELLS_PER_DOCUMENT * marked.count()
    cells = min(MAX_CELLS, max(SLICE_CELLS, 1 << wanted.bit_length()))
    shared = spark.sparkContext.broadcast(shared_cells(marked.select("key"), cells))

    @F.pandas_udf("boolean")
    def maybe_shared(keys: pd.Series) -> pd.Series:
        cell = touched_cells(keys.to_numpy(), cells)
        return pd.Series((shared.value[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).all(0))

    named = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    first = named.withColumn("key", F.xxhash64("text")).where(maybe_shared("key")).groupBy("text").agg(
        F.min("doc_id").alias("doc_id")).select("doc_id", F.xxhash64("text").alias("key"))
    return marked.where("doc_id is not null").where(maybe_shared("key")).join(first, ["doc_id", "key"], "left_anti")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part``, ``mask`` of failed filters, ``good`` and ``toxic`` label: ``n``.

    Everybody is counted without filter E first; repeats then move to the mask with it.
    """
    named = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    label = [F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
    marked = stored(text_filters(docs).join(named, "doc_id", "left").select("doc_id", "part", "key", "mask", *label), "filter-marks")
    cell = ["part", "mask", "good", "toxic"]
    counted = marked.groupBy(cell).agg(F.count(F.lit(1)).alias("n"))
    moved = repeats(docs, marked).groupBy(cell).agg(F.count(F.lit(1)).alias("n"))
    return counted.unionByName(moved.withColumn("n", -F.col("n"))).unionByName(
        moved.withColumn("mask", F.col("mask") + REPEATED)).groupBy(cell).agg(F.sum("n").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How the five filters interact, per source and for each of their 120 orders.

    One row per ``part`` (source; null counts as the empty string),
    ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed``
    by it, ``redundant`` (they fail its filter but were gone), ``unique_fails``
    (they fail no other filter), ``good_lost`` and ``toxic_lost`` (removed ones
    with that label), and ``shapley``, what the filter removes over all orders.
    A document with several labels counts as good or toxic if any of them says
    so. No documents give no rows.
    """
    def passing(weight: Column) -> Column:
        """Per set of filters (a mask), how many documents fail none of them."""
        return F.array(*[F.sum(F.when(F.col("mask").bitwiseAND(F.lit(chosen)) == 0, weight).otherwise(0)) for chosen in range(1 << len(FILTERS))])

    parts = mask_counts(docs, labels).groupBy("part").agg(
        passing(F.col("n")).alias("all"), passing(F.col("n") * F.col("good")).alias("good"),
        passing(F.col("n") * F.col("toxic")).alias("toxic"))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    bits = lambda names: sum((F.when(names.contains(name), 1 << i).otherwise(0) for i, name in enumerate(FILTERS)), F.lit(0))
    own = F.expr("substr(filter_order, step, 1)")
    steps = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))).select(
        "*", own.alias("filter"), bits(own).alias("bit"), bits(F.expr("left(filter_order, step - 1)")).alias("before"))
    every = (1 << len(FILTERS)) - 1
    lost = lambda counts: F.get(counts, F.col("before")) - F.get(counts, F.col("before") + F.col("bit"))
    report = steps.select(
        "part", "filter_order", "step", "filter", F.get("all", F.col("before") + F.col("bit")).alias("kept"), lost(F.col("all")).alias("removed"),
        (F.get("all", F.lit(0)) - F.get("all", F.col("bit"))).alias("failing"),
        (F.get("all", every - F.col("bit")) - F.get("all", F.lit(every))).alias("unique_fails"),
        lost(F.col("good")).alias("good_lost"), lost(F.col("toxic")).alias("toxic_lost"))
    return report.select(
        "part", "filter_order", "step", "kept", "removed", (F.col("failing") - F.col("removed")).alias("redundant"),
        "unique_fails", "good_lost", "toxic_lost", F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))
