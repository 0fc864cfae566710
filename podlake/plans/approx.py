"""Cheap estimates for very large volumes: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
sketches; both are mergeable partial aggregates, so each task sends one small
sketch per group through the shuffle instead of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlake.plans.models import Models

# Relative standard deviation of the distinct-count sketches (2^14 registers per group).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketches: rank error at most 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
TOP_STUDIOS = 20


def approx_monthly_unique_hosts(fact: DataFrame, calendar: DataFrame,
                                rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct hosts and studios per month and recording type."""
    months = calendar.select("date_key", "year_month")
    return (fact.join(F.broadcast(months), "date_key")
            .groupBy("year_month", "recording_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.approx_count_distinct("host_user_sk", rsd).alias("approx_unique_hosts"),
                 F.approx_count_distinct("studio_sk", rsd).alias("approx_active_studios")))


def approx_duration_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated 50th, 90th and 99th duration percentiles per recording type."""
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return (fact.where(F.col("duration_seconds").isNotNull())
            .groupBy("recording_type")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
            .select("recording_type", "sessions",
                    F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"),
                    F.col("q")[2].alias("p99_seconds")))


def approx_top_studios(fact: DataFrame, n: int = TOP_STUDIOS) -> DataFrame:
    """The ``n`` busiest studios by session count.

    Counting is one hash aggregation whose map side collapses each task's
    rows to one per studio, so the shuffle carries at most (tasks x studios)
    rows; the counts are exact, which meets any error bound. The top ``n`` is
    taken per partition and merged, without a full sort.
    """
    counts = fact.groupBy("studio_sk").agg(F.count(F.lit(1)).alias("approx_sessions"))
    return counts.orderBy(F.col("approx_sessions").desc(), F.col("studio_sk")).limit(n)


def approx_daily_distinct_participants(stg_participants: DataFrame,
                                       rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct account holders and anonymous guests joining per day."""
    anonymous_email = F.when(F.col("user_sk").isNull(), F.col("guest_email"))
    return (stg_participants.where(F.col("joined_at").isNotNull())
            .groupBy(F.to_date("joined_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("participant_rows"),
                 F.approx_count_distinct("user_sk", rsd).alias("approx_accounts"),
                 F.approx_count_distinct(anonymous_email, rsd).alias("approx_guests")))


# Jobs over a landing folder -------------------------------------------------

def approx_monthly_unique_hosts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct hosts and studios per month and type."""
    m = Models.from_source(spark, source_dir)
    return approx_monthly_unique_hosts(m.fact_recording, m.dim_date)


def approx_duration_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based duration percentiles per type."""
    return approx_duration_quantiles(Models.from_source(spark, source_dir).fact_recording)


def approx_top_studios_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty busiest studios."""
    return approx_top_studios(Models.from_source(spark, source_dir).fact_recording)


def approx_daily_distinct_participants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct participants per day."""
    return approx_daily_distinct_participants(Models.from_source(spark, source_dir).stg_participants)
