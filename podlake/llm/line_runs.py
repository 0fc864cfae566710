"""Removal of runs of lines that an earlier document, or an earlier part of the same one, already has.

Runs are compared by prefix doubling over line ids: the name of a run of lines
is made of the names of its two halves. Places that share a name form one
interval of the suffix array, whose common prefix is at least as long as the
run. The shortest runs that count are looked up this way; those that overlap or
touch join into the maximal repeated run, so longer names are not needed. They
are made inside each row, and only names and places are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlake.llm.texts import lines
from podlake.session import stored

#: A repeated run counts if it has this many lines ...
MIN_LINES = 3
#: ... or this many characters, about 50 words, even on one line.
MIN_CHARACTERS = 250


def run_names(line_ids: Column, length: int) -> Column:
    """The name of the run of ``length`` lines that starts at each place where one fits."""
    names, size = line_ids, 1

    def joined(halves: Column, apart: int) -> Column:
        fitting = F.slice(halves, F.lit(1), F.greatest(F.size(halves) - apart, F.lit(0)))
        return F.transform(fitting, lambda name, i: F.xxhash64(name, F.get(halves, i + apart)))

    while size < length:
        step = min(size, length - size)  # the last round lets the halves overlap
        names = F.get(F.transform(F.array(names), lambda own: joined(own, step)), F.lit(0))
        size += step
    return names


def _places(docs: DataFrame, min_lines: int, min_characters: int) -> DataFrame:
    """Runs of ``min_lines`` lines, and shorter ones with enough characters; longer runs consist of these.

    Columns: ``doc_id``, ``text_hash``, ``line`` (from 0), ``size`` in lines and ``name``.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), lines(F.col("text")).alias("lines"))
    own = own.select("doc_id", "text_hash", F.transform("lines", lambda line: F.xxhash64(line)).alias("ids"),
                     F.transform("lines", lambda line: F.length(line)).alias("lengths"))

    def runs(size: int) -> Column:
        named = F.transform(run_names(F.col("ids"), size), lambda name, i: F.struct(
            i.alias("line"), F.lit(size).alias("size"), F.xxhash64(F.lit(size), name).alias("name")))
        if size == min_lines:
            return named
        length = lambda run: sum((F.get("lengths", run["line"] + k) for k in range(1, size)), F.get("lengths", run["line"]))
        return F.filter(named, lambda run: length(run) >= min_characters)

    short = F.exists("lengths", lambda length: length >= -(-min_characters // max(min_lines - 1, 1)))  # else no shorter run counts
    found = F.when(short, F.concat(*[runs(size) for size in range(1, min_lines + 1)])).otherwise(runs(min_lines))
    return own.select("doc_id", "text_hash", F.explode(found).alias("run")).select("doc_id", "text_hash", "run.*")


def repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """Lines of later copies of repeated runs.

    The first copy of a run is the one with the smallest ``doc_id``, then
    ``text_hash``, then line; copies that overlap it do not count. A run goes
    only where its first copy stays whole: if that one overlaps a copy of
    something earlier, all copies stay. Lines left twice then lie in stretches
    too short to count. Rows with equal ``doc_id`` and text count as one document.

    Returns ``doc_id``, ``text_hash`` and ``gone``, the sorted line numbers from 0, for documents that have any.
    """
    key = ["doc_id", "text_hash"]
    places = stored(_places(docs, min_lines, min_characters), "line-runs")
    here = F.struct(*key, "line")
    first = places.groupBy("name").agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first < last").drop("last")
    apart = (~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("text_hash") != F.col("first.text_hash"))
             | (F.col("line") >= F.col("first.line") + F.col("size")))
    copies = stored(places.join(first, "name").where((here != F.col("first")) & apart), "line-copies")

    each = lambda start: F.explode(F.sequence(start, start + F.col("size") - 1)).alias("line")
    lost = copies.select(*key, each(F.col("line"))).distinct()
    kept = copies.select("name", "size", "first").distinct().select("name", "first.doc_id", "first.text_hash", each(F.col("first.line")))
    damaged = kept.alias("k").join(lost.alias("l"), F.col("k.doc_id").eqNullSafe(F.col("l.doc_id")) & (
        F.col("k.text_hash") == F.col("l.text_hash")) & (F.col("k.line") == F.col("l.line"))).select("name").distinct()
    return copies.join(damaged, "name", "left_anti").select(*key, each(F.col("line"))).groupBy(*key).agg(
        F.sort_array(F.collect_set("line")).alias("gone"))


def remove_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, min_characters: int = MIN_CHARACTERS, counts: bool = True) -> DataFrame:
    """All documents with later copies of line runs deleted from ``text``; other columns stay as they are.

    With ``counts``, adds ``n_lines`` and ``n_removed``, which replace columns of
    that name. Every deleted run still stands whole in some document. A text all
    of whose lines go becomes empty; a null text stays null.
    """
    joined = docs.alias("d").join(
        repeated_lines(docs, min_lines, min_characters).alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
        & (F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("r.text_hash")), "left")
    gone, all_lines = F.col("r.gone"), lines(F.col("d.text"))

    def between(parts: Column) -> Column:
        """What lies before each deleted line, and after the last."""
        begin = lambda i: F.when(i == 0, 0).otherwise(F.get(gone, i - 1) + 1)
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), lambda i: F.slice(
            parts, begin(i) + 1, F.coalesce(F.get(gone, i), F.size(parts)) - begin(i))))

    left = F.when(gone.isNotNull(), F.array_join(between(all_lines), "\n")).otherwise(F.col("d.text"))
    columns = [left.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns if not counts or c not in ("n_lines", "n_removed")]
    if counts:
        columns += [F.size(all_lines).cast("long").alias("n_lines"), F.when(gone.isNull(), 0).otherwise(F.size(gone)).cast("long").alias("n_removed")]
    return joined.select(*columns)
