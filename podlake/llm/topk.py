"""Exact top-k search by inner product: tiled matrix products and a merging tree."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard of candidates and in a block of queries; bound a tile's memory.
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
#: Queries multiplied with a shard at once.
STRIP_QUERIES = 256
#: Shards whose top lists meet at each step of the merging tree.
FAN_IN = 32
#: Whole numbers up to here are exact as doubles.
EXACT = 2.0 ** 53
LONG = 2 ** 63


def quantise(vector: Column, levels: int = 256) -> Column:
    """Each component x as floor(levels * x); null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(levels)) * x.cast("double"))))


def _best(queries: np.ndarray, shard: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of each query's ``count`` best rows; the first of equal rows wins.

    One more component puts the row's place into the product's low digits, so
    that a partial selection already breaks ties. Numbers too large for exact
    doubles are multiplied as whole numbers and limited to the range of long.
    """
    rows = len(shard)
    count = min(count, rows)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * max(1, shard.shape[1])
    if (largest + 1) * rows < EXACT:
        keyed = np.hstack([shard * float(rows), np.arange(rows, 0, -1.0)[:, None] - 1])
        products = np.hstack([queries.astype(float), np.ones((len(queries), 1))]) @ keyed.T
        top = np.argpartition(products, rows - count, axis=1)[:, rows - count:]
        return top, np.floor(np.take_along_axis(products, top, 1) / rows).astype(np.int64)
    products = queries.astype(object) @ shard.astype(object).T
    top = np.argsort(-products, axis=1, kind="stable")[:, :count]
    return top, np.clip(np.take_along_axis(products, top, 1), -LONG, LONG - 1).astype(np.int64)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest integer inner products with all other vectors.

    Queries and candidates are the rows of ``vectors``; components are quantised
    first. Blocks of queries meet shards of candidates in tiles, each tile keeps
    its best ``k``, and the lists merge over a tree of shards. Ties go to the
    smaller id. Rows without an id, and vectors that are null or hold a null or
    non-finite component, take no part; only vectors of equal length are
    compared; rows that repeat an id count once, with the smallest vector.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    usable = vectors.select(F.col(id_column).cast("long").alias("vec_id"), quantise(F.col(vector_column)).alias("v"),
                            is_query.alias("is_query")).where("vec_id is not null and v is not null")
    usable = usable.groupBy("vec_id").agg(F.min("v").alias("v"), F.first("is_query").alias("is_query"))
    total, asked = usable.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-total // SHARD_VECTORS)), max(1, -(-asked // BLOCK_QUERIES))
    place = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    queries = usable.where("is_query").select("vec_id", "v", place(blocks, 1).alias("block")).withColumn("shard", every(shards))
    candidates = usable.select(F.col("vec_id").alias("row_id"), F.col("v").alias("row"), place(shards, 2).alias("row_shard")
                               ).withColumn("row_block", every(blocks))

    def tile(key: tuple, asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "part": [], "vec_id": [], "score": []}, dtype="int64")]
        if asked.empty or shard.empty:
            return found[0]
        shard = shard.sort_values("row_id")
        for length, own in asked.groupby(asked["v"].map(len)):
            rows = shard[shard["row"].map(len) == length]
            if rows.empty:
                continue
            matrix, ids = np.vstack(rows["row"].to_list()), rows["row_id"].to_numpy()
            for start in range(0, len(own), STRIP_QUERIES):
                strip = own.iloc[start:start + STRIP_QUERIES]
                top, scores = _best(np.vstack(strip["v"].to_list()), matrix, k + 1)  # one more: the query itself
                found.append(pd.DataFrame({"query_id": np.repeat(strip["vec_id"].to_numpy(), top.shape[1]),
                                           "part": key[1], "vec_id": ids[top].ravel(), "score": scores.ravel()}))
        found = pd.concat(found)
        return found[found["query_id"] != found["vec_id"]]

    best = queries.groupBy("block", "shard").cogroup(candidates.groupBy("row_block", "row_shard")).applyInPandas(
        tile, "query_id long, part long, vec_id long, score long")
    while True:
        shards = -(-shards // FAN_IN)
        order = Window.partitionBy("query_id", "part").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("part", F.floor(F.col("part") / FAN_IN)).withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return best.select("query_id", "rank", "vec_id", "score")
