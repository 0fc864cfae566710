"""A manifest that proves which documents a dataset holds: hash trees, and each document's path to the root.

The documents of a branch (a language) are the leaves of one tree, in the order
of their ids, and the branches' tops are the leaves of another. Eight nodes in a
row have one parent. Conditional aggregates put a parent's children into eight
columns: all of them together give its hash, and all but one are that one's
siblings. A document is proven by its own hash and the siblings on its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podlake.session import stored

#: Children of a node.
FANOUT = 8
#: What a leaf is made of, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of strings in a row."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(**replaced: Column) -> Column:
    """The hash of a document. Each value is written as its UTF-8 length, a colon and itself; null as a dash."""
    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*[part(replaced.get(c, F.col(c))) for c in LEAF_COLUMNS])


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add ``position`` (from 0) within each ``tree`` by ``order``, and ``size``, the tree's number of rows.

    Rows are sorted into ranges; a tree that spans several ranges goes on where
    the range before ended. Only ranges are counted, one small row for each.
    """
    ranged = stored(rows.repartitionByRange(tree, *order).withColumn("range", F.spark_partition_id()), "merkle-ranges")
    ranges = ranged.groupBy(tree, "range").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(tree)
    starts = ranges.select(tree, "range", (F.sum("n").over(whole.orderBy("range")) - F.col("n")).alias("start"),
                           F.sum("n").over(whole).alias("size"))
    inside = F.row_number().over(Window.partitionBy(tree, "range").orderBy(*order)) - 1
    return ranged.withColumn("inside", inside).join(starts, [tree, "range"]).withColumn(
        "position", F.col("start") + F.col("inside")).drop("range", "inside", "start")


class HashTree:
    """Trees over numbered leaves, all levels kept.

    ``leaves`` has ``tree``, ``position``, ``size`` and ``node``, a struct whose
    field ``digest`` is the leaf's hash. ``families[i]`` holds the parents above
    level i, with their children's structs in the columns ``c0`` to ``c7``.
    """

    def __init__(self, leaves: DataFrame):
        largest = leaves.agg(F.max("size")).first()[0] or 0
        self.levels, self.families = [leaves], []
        while largest > 1:
            families = stored(self._parents(self.levels[-1].where("size > 1")), "merkle-level")
            self.families.append(families)
            self.levels.append(families.select("tree", "position", "size", F.struct("digest").alias("node")))
            largest = -(-largest // FANOUT)

    @staticmethod
    def _parents(nodes: DataFrame) -> DataFrame:
        slot = F.col("position") % FANOUT
        children = nodes.groupBy("tree", F.floor(F.col("position") / FANOUT).alias("position")).agg(
            F.ceil(F.first("size") / FANOUT).alias("size"),
            *[F.max(F.when(slot == i, F.col("node"))).alias(f"c{i}") for i in range(FANOUT)])
        return children.withColumn("digest", F.sha2(F.concat_ws("", *[f"c{i}.digest" for i in range(FANOUT)]), 256))

    def tops(self) -> DataFrame:
        """``tree`` and ``digest`` of every tree's last node."""
        top = [level.where("size = 1").select("tree", "node.digest") for level in self.levels]
        found = top[0]
        for level in top[1:]:
            found = found.unionByName(level)
        return found

    def paths(self, above: DataFrame) -> DataFrame:
        """The siblings on the way from every leaf to its tree's top, and on from there.

        ``above`` has ``tree``, ``path`` and any further columns for each tree.
        Returns them for each leaf with its ``node`` and ``position``; ``path``
        then starts with the leaf's own siblings: ``left`` and ``right`` of it,
        as concatenated digests.
        """
        extra = [c for c in above.columns if c not in ("tree", "path")]
        below = None
        for level in reversed(range(len(self.levels))):
            here = self.levels[level].where("size = 1").join(above, "tree").select("tree", "position", "node", "path", *extra)
            if below is not None:
                here = here.unionByName(self._children(self.families[level], below.drop("node"), extra))
            below = here
        return below

    @staticmethod
    def _children(families: DataFrame, parents: DataFrame, extra: list[str]) -> DataFrame:
        digests = [f"c{i}.digest" for i in range(FANOUT)]
        child = [F.when(F.col(f"c{i}").isNotNull(), F.struct(
            (F.col("position") * FANOUT + i).alias("position"), F.col(f"c{i}").alias("node"),
            F.struct(F.concat_ws("", *digests[:i]).alias("left"), F.concat_ws("", *digests[i + 1:]).alias("right")).alias("beside")))
            for i in range(FANOUT)]
        return families.drop("digest", "size").join(parents, ["tree", "position"]).select(
            "tree", "path", *extra, F.explode(F.array_compact(F.array(*child))).alias("child")).select(
            "tree", "child.position", "child.node", F.concat(F.array("child.beside"), "path").alias("path"), *extra)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash leads to with the siblings on its path."""
    return F.aggregate(path, leaf, lambda below, beside: digest(beside["left"], below, beside["right"]))


def prove_documents(docs: DataFrame, altered: Column) -> DataFrame:
    """Every document's place in the manifest, its proof, and whether its text still is the one in the manifest.

    ``altered`` is the text found now; the manifest is built from ``docs``.
    Branches are the languages, null first, in the byte order of their names.
    Rows with equal ids are ordered by their hash, those without one come first.

    Returns one row per document: ``doc_id``, ``leaf``, ``subroot`` (its
    language's), ``root``, ``path`` (siblings from the leaf up), ``proof_sha256``
    (hash of all of them in a row), ``folded_root`` (from the text found now) and
    ``verified``. No documents give no rows.
    """
    branch = F.coalesce(F.concat(F.lit("+"), F.col("lang")), F.lit(""))  # null sorts before every name
    own = docs.select(branch.alias("tree"), "doc_id", leaf_digest().alias("digest"),
                      F.when(~altered.eqNullSafe(F.col("text")), leaf_digest(text=altered)).alias("found"))
    leaves = numbered(own, "tree", "doc_id", "digest")
    trees = HashTree(leaves.select("tree", "position", "size", F.struct("digest", "doc_id", "found").alias("node")))

    branches = numbered(trees.tops().select(F.lit("").alias("tree"), F.col("tree").alias("branch"), "digest"), "tree", "branch")
    roof = HashTree(branches.select("tree", "position", "size", F.struct("digest", "branch").alias("node")))
    none = F.array().cast("array<struct<left:string,right:string>>")
    above = stored(roof.paths(roof.tops().select("tree", none.alias("path"), F.col("digest").alias("root"))).select(
        F.col("node.branch").alias("tree"), "path", "root", F.col("node.digest").alias("subroot")), "merkle-branches")
    return trees.paths(above).select(
        "node.doc_id", F.col("node.digest").alias("leaf"), "subroot", "root", "path",
        F.sha2(F.array_join(F.transform("path", lambda beside: F.concat(beside["left"], beside["right"])), ""), 256).alias("proof_sha256"),
        fold(F.coalesce("node.found", "node.digest"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
