"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Node keys are first replaced by ``long`` ids that preserve their sort order, so
every round joins and aggregates fixed-width values (hash aggregation, no
sorting). Each round ends with one small aggregate that tests convergence, and
lineage is cut with ``checkpoint()`` into the session's checkpoint folder after
every round, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podlake.session import materialise


def _cut(df: DataFrame) -> DataFrame:
    """Materialise one round into the checkpoint folder, dropping its lineage.

    The round is cached while it is checkpointed, so writing the checkpoint
    reads the cached rows instead of computing the round a second time; the
    checkpointed result no longer depends on the cache, which is released.
    Rounds are not kept cached: unpersisting a cached round would make Spark
    re-plan the rounds cached on top of it.
    """
    return materialise(df)


def index_nodes(keys: DataFrame, key: str) -> DataFrame:
    """(key, nid): distinct keys with ``long`` ids increasing in key order.

    After a global sort, ``monotonically_increasing_id`` grows with partition
    and row position, hence with the key. The mapping is checkpointed so that
    every later use sees the same ids.
    """
    return (keys.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key)
            .withColumn("nid", F.monotonically_increasing_id())
            .transform(materialise))


def bipartite_components(membership: DataFrame, node: str, group: str) -> DataFrame:
    """Connected components of nodes linked by shared groups.

    ``membership`` has (node, group) rows; two nodes are linked when they share
    a group. Labels start as the node itself and repeatedly take the minimum
    over the node's groups (each group's label is the minimum over its
    members), followed by a pointer-jumping step that adopts the label's own
    label. No pair of members is ever materialised, so one group with a huge
    membership is just one aggregation key. Groups with the same smallest member
    count as one, named after it: that links the same nodes, and the rounds move
    fewer and shorter rows. Returns (node, component) with component = the
    smallest node key of the component.
    """
    membership = membership.select(node, group).persist()
    ids = index_nodes(membership, node)
    numbered = membership.join(ids, node).select(F.col("nid").alias("n"), F.col(group).alias("of"))
    firsts = numbered.groupBy("of").agg(F.min("n").alias("g"), F.max("n").alias("last")).where("g < last")
    edges = numbered.join(firsts, "of").select("n", "g").distinct().persist()
    labels = _cut(ids.select(F.col("nid").alias("n"), F.col("nid").alias("label")))
    while True:
        group_label = edges.join(labels, "n").groupBy("g").agg(F.min("label").alias("glabel"))
        via_groups = edges.join(group_label, "g").groupBy("n").agg(F.min("glabel").alias("cand"))
        step = (labels.join(via_groups, "n", "left")
                .select("n", F.col("label").alias("old"),
                        F.least("label", F.coalesce("cand", "label")).alias("label")))
        jumped = (step.join(step.select(F.col("n").alias("label"), F.col("label").alias("l2")),
                            "label", "left")
                  .select("n", "old", F.least("label", F.coalesce("l2", "label")).alias("label")))
        jumped = _cut(jumped)
        changed = jumped.agg(F.count_if(F.col("label") != F.col("old"))).collect()[0][0]
        labels = jumped.drop("old")
        if changed == 0:
            break
    edges.unpersist()
    membership.unpersist()
    names = ids.select(F.col("nid").alias("label"), F.col(node).alias("component"))
    return (labels.join(ids.withColumnRenamed("nid", "n"), "n").join(names, "label")
            .select(node, "component"))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread uniformly.

    Solves r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v) / W(u) + D/N), where D is the
    rank held by nodes without outgoing edges. Iterates until the largest
    relative change of any rank is below ``tolerance``; the error left is at
    most about damping / (1 - damping) times the last change, so the default
    keeps every rank within 1e-5 (relative) of the exact solution. Returns
    (node, rank).
    """
    edges = edges.select(src, dst, weight).persist()
    endpoints = edges.select(F.col(src).alias("key")).union(edges.select(F.col(dst).alias("key")))
    ids = index_nodes(endpoints, "key")
    src_ids = ids.select(F.col("key").alias(src), F.col("nid").alias("u"))
    dst_ids = ids.select(F.col("key").alias(dst), F.col("nid").alias("v"))
    e = edges.join(src_ids, src).join(dst_ids, dst).select("u", "v", F.col(weight).alias("w"))
    out_weight = e.groupBy("u").agg(F.sum("w").alias("out_total"))
    share = (e.join(out_weight, "u").select("u", "v", (F.col("w") / F.col("out_total")).alias("p"))
             .persist())
    has_out = out_weight.select(F.col("u").alias("node"), F.lit(True).alias("has_out"))
    nodes = (ids.select(F.col("nid").alias("node")).join(has_out, "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    n = ids.count()
    if n == 0:
        edges.unpersist()
        return ids.select(F.col("key").alias("node"), F.lit(None).cast("double").alias("rank"))
    current = _cut(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    teleport = (1.0 - damping) / n
    dangling = current.where(~F.col("has_out")).agg(F.sum("rank")).collect()[0][0] or 0.0
    while True:
        inflow = (share.join(current.select(F.col("node").alias("u"), "rank"), "u")
                  .groupBy(F.col("v").alias("node"))
                  .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        spread = teleport + damping * dangling / n
        new = (current.select("node", "has_out", F.col("rank").alias("old"))
               .join(inflow, "node", "left")
               .select("node", "has_out", "old",
                       (F.lit(spread) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                       .alias("rank")))
        new = _cut(new)
        # One action per round: the convergence test and the next round's dangling mass.
        delta, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))).collect()[0]
        current = new.drop("old")
        if delta is not None and delta < tolerance:
            break
    share.unpersist()
    edges.unpersist()
    return (current.join(ids.select(F.col("nid").alias("node"), "key"), "node")
            .select(F.col("key").alias("node"), "rank"))
