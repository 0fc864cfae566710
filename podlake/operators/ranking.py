"""Whole-table ranking and top-k per group without a single-partition window.

``rank() over (order by m desc)`` with no partition runs on one task. Here the
rank of a value is ``1 + (rows with a larger value)``, computed over the
distinct values only: values are range-partitioned, a running count is taken
inside each range, and each range is offset by the sizes of the ranges above
it (one row per range, a bounded table). The ranks are joined back on the
value; adaptive execution broadcasts that side when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_count(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def rank_lookup(df: DataFrame, metric: str, rank_col: str, rank_type: str = "int") -> DataFrame:
    """(metric value, rank): rank = 1 + number of rows whose metric is strictly larger.

    Works on the distinct values only. Values are range-partitioned in
    descending order, a running count is taken inside each range, and each
    range is offset by the rows of the ranges above it (one row per range, so
    that table is bounded by the partition count and broadcast).
    """
    counts = df.where(F.col(metric).isNotNull()).groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    ranged = (counts.repartitionByRange(_range_count(df), F.col(metric).desc())
              .withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy("_range").orderBy(F.col(metric).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_above_in_range", F.sum("_n").over(within) - F.col("_n"))
    sizes = local.groupBy("_range").agg(F.sum("_n").alias("_range_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_range_rows").over(before), F.lit(0))
                           .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_range")
            .select(metric, (F.col("_offset") + F.col("_above_in_range") + 1)
                    .cast(rank_type).alias(rank_col)))


def running_counts(counts: DataFrame, group: str, value: str, n_col: str = "n",
                   out_col: str = "cum") -> DataFrame:
    """Add ``out_col`` = sum of ``n_col`` over rows of the same group with a value <= this one.

    ``counts`` has one row per (group, value). Rows are range-partitioned by
    (group, value), summed inside each range, and offset by the group's rows in
    earlier ranges (one row per range and group), so a group holding most of
    the rows is still spread over many tasks.
    """
    ranged = (counts.repartitionByRange(_range_count(counts), F.col(group), F.col(value))
              .withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy("_range", group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_in_range", F.sum(n_col).over(within))
    sizes = local.groupBy("_range", group).agg(F.sum(n_col).alias("_range_rows"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", group,
                           F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_range", group])
            .withColumn(out_col, F.col("_offset") + F.col("_in_range"))
            .drop("_range", "_in_range", "_offset"))


def competition_rank(df: DataFrame, metric: str, rank_col: str,
                     rank_type: str = "int") -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows whose ``metric`` is strictly larger.

    Ties share a rank and leave gaps, like ``rank()`` ordered descending. Rows
    with a NULL metric get a NULL rank.
    """
    return df.join(rank_lookup(df, metric, rank_col, rank_type), on=metric, how="left")


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    n: int, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1.

    Spark plans the row-number filter as a group limit on both sides of the
    shuffle, so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(position_col, F.row_number().over(w))
            .where(F.col(position_col) <= n))
