"""Top-one-per-key selection of landed versions.

The winner of each key is the greatest version under a total order: business
time descending with NULLs last, then load time, then file name, then the
remaining columns as text left to right (NULL lowest). Because Spark orders
structs field by field with NULL lowest, that order is exactly ``max`` over a
struct of the ordering fields followed by the payload. It runs as one
aggregation with a map-side partial step, so repeated deliveries of an id
collapse before the shuffle and a heavily versioned id never needs more than
one row of state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUSINESS_TIME = "_business_time"


def latest_per_key(df: DataFrame, key: str, business_time: Column | None = None,
                   with_count: bool = False, with_business_time: bool = False,
                   ordering: Sequence[str] = ("_loaded_at", "_filename"), newest: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL ``key``: the winning version, all columns kept.

    ``business_time`` ranks first when given (NULLs last). ``ordering`` names
    the columns compared next, all descending. Remaining columns break any
    further tie, so the choice never depends on partitioning. ``newest`` columns
    take no part: they get the greatest value among all versions of the key.
    """
    order_fields: list[Column] = []
    if business_time is not None:
        order_fields.append(business_time.alias(BUSINESS_TIME))
    order_fields.extend(F.col(c) for c in ordering)
    rest = [c for c in df.columns if c != key and c not in ordering and c not in newest]
    winner = F.max(F.struct(*order_fields, *(F.col(c) for c in rest))).alias("_winner")
    aggs = [winner, *(F.max(c).alias(c) for c in newest)]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("version_count"))
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    cols = [F.col(c) if c == key or c in newest else F.col(f"_winner.{c}").alias(c) for c in df.columns]
    if with_business_time and business_time is not None:
        cols.append(F.col(f"_winner.{BUSINESS_TIME}").alias(BUSINESS_TIME))
    if with_count:
        cols.append(F.col("version_count"))
    return grouped.select(*cols).select(*df.columns, *(
        [BUSINESS_TIME] if with_business_time and business_time is not None else []),
        *(["version_count"] if with_count else []))
