"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source gets the same fractional number of copies. Rounding
pairs two fractional documents and moves mass between them at random until one
is whole; the other goes on to the next pair. Documents are paired with others
of about their size, so that a source's words stay near its target. What is
left over in each group meets in a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podlake.llm.texts import count_words, number_repeats
from podlake.session import materialise

#: Words that the mix takes, as a multiple of all words.
TOTAL_SHARE = 1.5
#: No source and no document gives more than this many times its words.
MAX_COPIES = 2
#: Sources' weights in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Documents rounded one after another in a task, about.
GROUP_DOCUMENTS = 20_000
#: Groups whose left-over documents meet at each step of the tree.
FAN_IN = 64
SIZE_CLASSES = 128


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """Per source its size and the words that the mix should take from it.

    Weights go to the sources by code point of their names, null last, and
    repeat. A target stops at ``max_copies`` times the source's size; the excess
    is shared anew by weight until no target is above. Only one number per
    round comes to the driver.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1)
    sources = materialise(sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "place", F.row_number().over(order) - 1).withColumn("weight", weight))
    cap = max_copies * F.col("source_size")
    level = 0.0
    while True:
        full = cap <= level * F.col("weight")
        row = sources.agg(F.sum("source_size"), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not row[2]:  # every source gives all it can
            break
        rest = total_share * (row[0] or 0) - (row[1] or 0)
        if rest / row[2] <= level:
            break
        level = rest / row[2]
    return sources.select("source", "source_size", F.least(cap.cast("double"), level * F.col("weight")).alias("target"))


def _round_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the fractions of one group in turn; at most one document stays fractional."""
    rows = rows.sort_values(["size", "doc_id", "repeat"], kind="stable", ignore_index=True)
    part, draws = rows["part"].to_numpy().copy(), rows["draw"].to_numpy()
    open_at = -1
    for k in range(len(part)):
        if not 0 < part[k] < 1:
            continue
        if open_at < 0:
            open_at = k
            continue
        a, b = part[open_at], part[k]
        both = a + b
        if both < 1:  # one of the two gives all its mass away
            keeps = draws[k] * both < a
            part[open_at], part[k] = (both, 0.0) if keeps else (0.0, both)
        else:  # one of the two becomes a whole copy
            fills = draws[k] * (2 - both) < 1 - b
            part[open_at], part[k] = (1.0, both - 1) if fills else (both - 1, 1.0)
        left = [i for i in (open_at, k) if 1e-9 < part[i] < 1 - 1e-9]
        for i in {open_at, k} - set(left):
            part[i] = round(part[i])
        open_at = left[0] if left else -1
    rows["part"] = part
    return rows


def mix_sources(docs: DataFrame, source: str = "source", weights: Sequence[float] = WEIGHTS,
                total_share: float = TOTAL_SHARE, seed: int = 1) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns one row per input row: ``doc_id``, ``repeat`` (tells rows with the
    same id apart), ``size`` in words, ``source_size``, ``target``, ``copies``
    and ``taken`` (words). Draws depend on ids and ``seed`` alone, so reruns
    agree. A null text has no words; null sources form one source.
    """
    sizes = docs.select("doc_id", F.col(source).alias("source"), count_words(F.col("text")).alias("size"))
    sizes = materialise(number_repeats(sizes, "source", "size"))
    groups = max(1, -(-sizes.count() // GROUP_DOCUMENTS))
    targets = source_targets(sizes, weights, total_share).alias("t")
    share = F.coalesce(F.col("t.target") / F.nullif(F.col("t.source_size"), F.lit(0)), F.lit(0.0))
    draw = (F.xxhash64("doc_id", "repeat", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52)))
    size_class = F.least(F.floor(F.log2(F.col("s.size") + 1.0) * 4), F.lit(SIZE_CLASSES - 1)).cast("long")
    rows = sizes.alias("s").join(targets, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.*", "t.source_size", "t.target", F.floor(share).alias("whole"), (share - F.floor(share)).alias("part"),
        draw.alias("draw"),
        (size_class * groups + F.pmod(F.xxhash64(F.lit(seed), "s.doc_id", "s.repeat"), F.lit(groups))).alias("node"))
    schema = rows.schema
    done, span = None, SIZE_CLASSES * groups
    while True:
        rounded = materialise(rows.groupBy("source", "node").applyInPandas(_round_pairs, schema))
        settled = F.col("part").isin(0.0, 1.0)
        if span == 1:  # one document of each source may still be fractional: its draw decides
            rounded = rounded.withColumn("part", F.when(settled, F.col("part")).otherwise(
                (F.col("draw") < F.col("part")).cast("double")))
            settled = F.lit(True)
        done = rounded.where(settled) if done is None else done.unionByName(rounded.where(settled))
        if span == 1:
            break
        rows = rounded.where(~settled).withColumn("node", F.floor(F.col("node") / FAN_IN))
        span = -(-span // FAN_IN)
    copies = (F.col("whole") + F.col("part")).cast("long")
    return done.select("doc_id", "repeat", "size", "source_size", "target", copies.alias("copies"),
                       (copies * F.col("size")).alias("taken"))


def apply_mixture(docs: DataFrame, source: str = "source", **options) -> DataFrame:
    """The mixed corpus: every document as often as :func:`mix_sources` takes it; all columns stay."""
    numbered = docs.withColumns({"_mix_source": F.col(source), "_mix_size": count_words(F.col("text"))})
    numbered = number_repeats(numbered, "_mix_source", "_mix_size").alias("d")
    taken = mix_sources(docs, source, **options).where("copies > 0").select("doc_id", "repeat", "copies").alias("m")
    return numbered.join(taken, F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("d.repeat") == F.col("m.repeat"))
                         ).select(*[F.col(f"d.`{c}`") for c in docs.columns],
                                  F.explode(F.array_repeat(F.lit(1), F.col("m.copies").cast("int"))).alias("_mix_copy")
                                  ).drop("_mix_copy")
