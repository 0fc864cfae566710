"""How far each month's session report has moved since it was first issued."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podlake.functions import parse_timestamp
from podlake.plans.models import Models
from podlake.plans.revenue import history_bounds, month_end_spine
from podlake.plans.silver import business_time, completed_typed
from podlake.sources.raw import LOAD_COLUMNS

_MONTH = "yyyy-MM"


def monthly_winners(raw_recordings: DataFrame) -> DataFrame:
    """The winning version of every recording at the end of each month in which a version of it landed.

    ``from_month`` is that month, and ``until_month`` the next one with a version
    (null for the last), so a row tells what was known from the one to the other.
    The best version of each month is found before the window, which then sees
    no more rows per recording than there are months.
    """
    stamps = LOAD_COLUMNS
    rest = [c for c in raw_recordings.columns if c not in ("raw_id", *stamps)]
    version = F.struct(business_time("raw_recordings").alias("_business_time"), *stamps, *rest)
    best = raw_recordings.where("raw_id is not null").groupBy(
        "raw_id", F.date_format("_loaded_at", _MONTH).alias("from_month")).agg(F.max(version).alias("v"))
    by_month = Window.partitionBy("raw_id").orderBy("from_month")
    return best.select("raw_id", "from_month", F.lead("from_month").over(by_month).alias("until_month"),
                       F.max("v").over(by_month).alias("v")).select("raw_id", "from_month", "until_month", "v.*")


def monthly_activity_restatements(raw_recordings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sessions and minutes of every month as first reported at its close and as known now, and what changed between.

    The first report of a month knows only rows that landed before the month
    closed. A session that moved to another month is removed from the one and
    added to the other.
    """
    winners = monthly_winners(raw_recordings)
    started = F.date_format(parse_timestamp("started_at"), _MONTH)
    at_close = (F.col("from_month") <= started) & (F.col("until_month").isNull() | (started < F.col("until_month")))
    now = F.col("until_month").isNull()
    report = lambda rows, name: completed_typed(rows, as_of).select(
        "recording_sk", F.date_format("started_at", _MONTH).alias("year_month"), F.lit(name).alias("report"), "duration_minutes")
    both = report(winners.where(at_close), "first").unionByName(report(winners.where(now), "current"))
    inside = lambda name: F.col("report") == name
    sessions = both.groupBy("year_month", "recording_sk").agg(
        *[F.count_if(inside(name)).alias(name) for name in ("first", "current")],
        *[F.sum(F.when(inside(name), F.col("duration_minutes"))).alias(f"{name}_minutes") for name in ("first", "current")])
    months = sessions.groupBy("year_month").agg(
        F.sum("first").alias("first_sessions"), F.sum("current").alias("current_sessions"),
        F.count_if(F.col("first") < F.col("current")).alias("added_sessions"),
        F.count_if(F.col("first") > F.col("current")).alias("removed_sessions"),
        F.sum("first_minutes").alias("first_minutes"), F.sum("current_minutes").alias("current_minutes"))
    spine = month_end_spine(raw_recordings.sparkSession, *history_bounds(as_of)).select(F.date_format("month_end", _MONTH).alias("year_month"))
    filled = lambda column, kind: F.coalesce(column, F.lit(0)).cast(kind).alias(column)
    return spine.join(months, "year_month", "left").select(
        "year_month", *[filled(f"{c}_sessions", "long") for c in ("first", "current", "added", "removed")],
        *[filled(f"{c}_minutes", "decimal(30,2)") for c in ("first", "current")])


def monthly_activity_restatements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and current session report of every month."""
    models = Models.from_source(spark, source_dir)
    return monthly_activity_restatements(models.landing.recordings, models.as_of)
