"""The five KPI views over the star schema.

Each KPI aggregates the fact before joining it to a dimension, so the join
sees one row per account or studio rather than one per session. Money and
minutes stay decimal end to end: averages are decimal sums divided by counts
and every rounding is half up.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlake.operators.ranking import rank_lookup
from podlake.plans.silver import today

CHURN_WINDOW_DAYS = 90


def decimal_mean(values: Column, scale: int, out_type: str) -> Column:
    """Exact mean of the non-NULL values, rounded half up to ``scale`` decimals."""
    cents = (F.sum(values.cast("decimal(30,2)")) * 100).cast("bigint")
    unit = F.count(values) * 10 ** (2 - scale)  # cents per step of the result, times the count
    steps = F.call_function("div", 2 * F.abs(cents) + unit, F.nullif(2 * unit, F.lit(0))) * F.sign(cents).cast("bigint")
    return (steps.cast("decimal(24,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(out_type)


def exact_median(values: Column, scale: int, out_type: str) -> Column:
    """Exact median (midpoint of the two middle values), rounded half up."""
    return F.round(F.median(values).cast("decimal(24,3)"), scale).cast(out_type)


def monthly_recording_activity(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sessions, hosts, studios, participants, duration and storage per month and type.

    Facts with a NULL date key or a date outside the calendar drop out. The
    calendar is a fixed 4018-row table, so it is broadcast.
    """
    months = calendar.select("date_key", "year", "month_num", "month_name", "year_month")
    storage = F.sum("storage_mb").cast("decimal(20,2)")
    return (fact.join(F.broadcast(months), "date_key")
            .groupBy("year", "month_num", "month_name", "year_month", "recording_type")
            .agg(F.count("recording_sk").alias("total_sessions"),
                 F.countDistinct("host_user_sk").alias("unique_hosts"),
                 F.countDistinct("studio_sk").alias("active_studios"),
                 F.sum("participant_count").cast("bigint").alias("total_participants"),
                 decimal_mean(F.col("duration_minutes"), 1, "decimal(24,1)")
                 .alias("avg_duration_minutes"),
                 exact_median(F.col("duration_minutes"), 1, "decimal(24,1)")
                 .alias("median_duration_minutes"),
                 storage.alias("total_storage_mb"))
            .withColumn("total_storage_gb", gigabytes(F.col("total_storage_mb"))))


def gigabytes(mb: Column) -> Column:
    return F.round(mb / F.lit(1024).cast("decimal(4,0)"), 2).cast("decimal(20,2)")


def host_totals(fact: DataFrame) -> DataFrame:
    """Lifetime hosting totals per account key (the fact key is unique, so counts are distinct)."""
    return (fact.groupBy(F.col("host_user_sk").alias("user_sk"))
            .agg(F.count("recording_sk").alias("lifetime_sessions"),
                 F.round(F.sum("duration_minutes"), 1).cast("decimal(30,1)")
                 .alias("total_minutes_recorded"),
                 decimal_mean(F.col("participant_count"), 1, "decimal(24,1)")
                 .alias("avg_participants_per_session"),
                 F.max("started_at").alias("last_session_at")))


def user_engagement(dim_user_df: DataFrame, fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Lifetime hosting activity and recency for every account, hosts or not."""
    totals = host_totals(fact)
    return (dim_user_df.select("user_sk", "user_nk", "email", "display_name", "plan_tier",
                               "plan_type", "country_code", "current_mrr_usd")
            .join(totals, "user_sk", "left")
            .select("user_sk", "user_nk", "email", "display_name", "plan_tier", "plan_type",
                    "country_code", "current_mrr_usd",
                    F.coalesce("lifetime_sessions", F.lit(0)).cast("bigint").alias("lifetime_sessions"),
                    F.coalesce("total_minutes_recorded", F.lit(0)).cast("decimal(30,1)")
                    .alias("total_minutes_recorded"),
                    "avg_participants_per_session", "last_session_at",
                    F.datediff(today(as_of), F.col("last_session_at").cast("date"))
                    .cast("int").alias("days_since_last_session")))


def mrr_summary(dim_user_df: DataFrame) -> DataFrame:
    """Paying accounts, MRR, ARPU and ARR by plan, billing cycle, tier and country.

    Paying means an active account whose newest active subscription has
    positive monthly revenue; the account's own plan is the grouping plan.
    """
    paying = dim_user_df.where((F.col("plan_status") == "active") & (F.col("current_mrr_usd") > 0))
    return (paying.groupBy("plan_type", F.col("active_billing_cycle").alias("billing_cycle"),
                           "plan_tier", "country_code")
            .agg(F.count("user_sk").alias("paying_users"),
                 F.sum("current_mrr_usd").cast("decimal(20,2)").alias("total_mrr_usd"),
                 decimal_mean(F.col("current_mrr_usd"), 2, "decimal(20,2)").alias("arpu_usd"))
            .select("plan_type", "billing_cycle", "plan_tier", "country_code", "paying_users",
                    "total_mrr_usd", "arpu_usd",
                    (F.col("total_mrr_usd") * F.lit(12).cast("decimal(2,0)"))
                    .cast("decimal(22,2)").alias("arr_usd_estimate")))


def churned_users(stg_subscriptions: DataFrame, dim_user_df: DataFrame, fact: DataFrame,
                  as_of: dt.datetime, days: int = CHURN_WINDOW_DAYS) -> DataFrame:
    """Subscriptions cancelled in the last ``days`` days, with lost revenue and past usage.

    One row per subscription; an account may appear several times and
    resubscribed accounts are kept.
    """
    recent = stg_subscriptions.where(
        ~F.col("is_active")
        & (F.col("end_date") >= F.date_sub(today(as_of), days))
        & F.col("cancellation_reason").isNotNull())
    users = dim_user_df.select("user_sk", "email", "display_name", "plan_tier", "country_code")
    totals = host_totals(fact).select("user_sk", "lifetime_sessions", "total_minutes_recorded")
    return (recent.join(users, "user_sk").join(totals, "user_sk", "left")
            .select("user_sk", "email", "display_name", "plan_tier", "country_code",
                    F.col("plan_type").alias("churned_plan"),
                    F.col("mrr_usd_normalised").alias("lost_mrr_usd"),
                    F.col("end_date").alias("churn_date"), "cancellation_reason",
                    F.datediff(today(as_of), F.col("end_date")).cast("int").alias("days_since_churn"),
                    F.coalesce("lifetime_sessions", F.lit(0)).cast("bigint").alias("lifetime_sessions"),
                    F.coalesce("total_minutes_recorded", F.lit(0)).cast("decimal(30,1)")
                    .alias("total_minutes_recorded")))


def studio_leaderboard(dim_studio_df: DataFrame, fact: DataFrame) -> DataFrame:
    """Every studio with totals, averages, last activity and two whole-table ranks."""
    totals = (fact.groupBy("studio_sk")
              .agg(F.count("recording_sk").alias("total_sessions"),
                   F.sum("duration_minutes").alias("total_minutes"),
                   decimal_mean(F.col("duration_minutes"), 1, "decimal(24,1)")
                   .alias("avg_session_minutes"),
                   F.sum("storage_mb").alias("total_storage_mb"),
                   F.max("started_at").alias("last_session_at")))
    board = (dim_studio_df.select("studio_sk", "studio_nk", "studio_name", "owner_email",
                                  "owner_name", "owner_plan_tier", "country_code")
             .join(totals, "studio_sk", "left")
             .select("studio_sk", "studio_nk", "studio_name", "owner_email", "owner_name",
                     "owner_plan_tier", "country_code",
                     F.coalesce("total_sessions", F.lit(0)).cast("bigint").alias("total_sessions"),
                     F.coalesce("total_minutes", F.lit(0)).cast("decimal(30,2)").alias("total_minutes"),
                     "avg_session_minutes",
                     F.coalesce("total_storage_mb", F.lit(0)).cast("decimal(20,2)")
                     .alias("total_storage_mb"),
                     "last_session_at")
             .withColumn("total_storage_gb", gigabytes(F.col("total_storage_mb"))))
    # Both rank lookups are computed from the board and joined back once each.
    board = (board.join(rank_lookup(board, "total_sessions", "rank_by_sessions"), "total_sessions", "left")
             .join(rank_lookup(board, "total_storage_mb", "rank_by_storage"), "total_storage_mb", "left"))
    return board.select("studio_sk", "studio_nk", "studio_name", "owner_email", "owner_name",
                        "owner_plan_tier", "country_code", "total_sessions", "total_minutes",
                        "avg_session_minutes", "total_storage_mb", "total_storage_gb",
                        "last_session_at", "rank_by_sessions", "rank_by_storage")
