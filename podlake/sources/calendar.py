"""The calendar dimension, generated by Spark or loaded from a seed file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlake.sources.tables import TableStore

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START,
               end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with calendar attributes.

    ISO week numbers, Monday = 1, weekend = Saturday and Sunday, full English
    month names and ``yyyy-MM`` month keys. 2020-2030 gives 4018 rows.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days, numPartitions=1)
            .select(d.alias("date_value"))
            .select(
                F.date_format("date_value", "yyyyMMdd").cast("int").alias("date_key"),
                "date_value",
                F.year("date_value").alias("year"),
                F.quarter("date_value").alias("quarter_num"),
                F.month("date_value").alias("month_num"),
                F.weekofyear("date_value").alias("week_num"),
                (F.weekday("date_value") + 1).alias("day_of_week"),
                (F.weekday("date_value") >= 5).alias("is_weekend"),
                F.date_format("date_value", "MMMM").alias("month_name"),
                F.date_format("date_value", "yyyy-MM").alias("year_month"),
            ))


#: Column types of the calendar's seed file.
CALENDAR_TYPES = {"date_key": "int", "date_value": "date", "year": "int", "quarter_num": "int", "month_num": "int",
                  "week_num": "int", "day_of_week": "int", "is_weekend": "boolean"}


def load_seed(spark: SparkSession, path: str, column_types: dict[str, str]) -> DataFrame:
    """Load a seed CSV with a header and fixed column types (no inference)."""
    df = spark.read.option("header", True).csv(path)
    return df.select([F.col(c).try_cast(column_types[c]).alias(c) if c in column_types
                      else F.col(c) for c in df.columns])


def load_calendar(store: TableStore, path: str) -> DataFrame:
    """Replace the stored calendar with the one in a seed file."""
    return store.write("dim_date", load_seed(store.spark, path, CALENDAR_TYPES))
