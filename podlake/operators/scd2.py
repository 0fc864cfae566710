"""Slowly changing history (type 2): validity intervals per key.

Versions are replayed in load order. At each load, a key's candidate is its
best row landed so far; it opens a new version only when its update time is
later than the open version's, so late-landing older versions and ties open
nothing. Because the best row's update time is the running maximum, a load
opens a version exactly when its own best row beats every earlier load's
update time, which needs one aggregation per (key, load) and one window over
those per-load summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def history_versions(df: DataFrame, key: str, updated_at: Column, load_time: str = "_loaded_at",
                     tiebreak: Sequence[str] = ("_filename",)) -> DataFrame:
    """The versions that open, one row each, with ``valid_from``/``valid_to``/``is_current``.

    ``df`` holds every landed row; rows with a NULL key or update time are ignored.
    """
    rest = [c for c in df.columns if c not in (key, load_time, *tiebreak)]
    rows = (df.withColumn("_updated", updated_at)
            .where(F.col(key).isNotNull() & F.col("_updated").isNotNull()))
    best = (rows.groupBy(key, load_time)
            .agg(F.max(F.struct(F.col("_updated"), *[F.col(c) for c in tiebreak],
                                *[F.col(c) for c in rest])).alias("_b"))
            .select(key, load_time, "_b.*"))
    earlier = Window.partitionBy(key).orderBy(load_time).rowsBetween(Window.unboundedPreceding, -1)
    opened = (best.withColumn("_seen", F.max("_updated").over(earlier))
              .where(F.col("_seen").isNull() | (F.col("_updated") > F.col("_seen")))
              .drop("_seen"))
    order = Window.partitionBy(key).orderBy("_updated")
    return (opened.withColumn("valid_from", F.col("_updated"))
            .withColumn("valid_to", F.lead("_updated").over(order))
            .withColumn("is_current", F.col("valid_to").isNull())
            .drop("_updated"))
