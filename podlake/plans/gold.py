"""Star schema, silver to gold: the account and studio dimensions and the session fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlake.functions import nullable_key, seconds_between
from podlake.plans.silver import clock

# Plan names and the tier each maps to; any other plan value is "Free".
PLAN_TIERS = {"enterprise": "Tier 1", "business": "Tier 2", "pro": "Tier 3", "standard": "Tier 4"}
FREE_TIER = "Free"

# Duration buckets: at least 3600 s is long, at least 600 s medium, else short.
LONG_SECONDS = 3600
MEDIUM_SECONDS = 600


def plan_tier(plan_type: Column) -> Column:
    """Tier from the exact plan text; anything unlisted (``' pro'``, ``unknown``) is Free."""
    expr = None
    for plan, tier in PLAN_TIERS.items():
        expr = (F.when(plan_type == plan, F.lit(tier)) if expr is None
                else expr.when(plan_type == plan, F.lit(tier)))
    return expr.otherwise(F.lit(FREE_TIER))


def duration_bucket(seconds: Column) -> Column:
    """short / medium / long; NULL and negative durations are short."""
    return (F.when(seconds >= LONG_SECONDS, F.lit("long"))
            .when(seconds >= MEDIUM_SECONDS, F.lit("medium"))
            .otherwise(F.lit("short")))


def newest_active_subscription(stg_subscriptions: DataFrame) -> DataFrame:
    """Per account, the active subscription with the latest start date.

    A NULL start date ranks first and ties go to the greater subscription id.
    Written as a struct maximum, so it is one partially aggregated shuffle.
    """
    order = F.struct(
        F.col("start_date").isNull().alias("_no_start"),
        F.col("start_date"),
        F.col("subscription_nk"),
        F.col("plan_type"),
        F.col("mrr_usd_normalised"),
        F.col("billing_cycle"),
    )
    return (stg_subscriptions.where(F.col("is_active"))
            .groupBy("user_sk").agg(F.max(order).alias("_s"))
            .select("user_sk",
                    F.col("_s.plan_type").alias("active_plan_type"),
                    F.col("_s.mrr_usd_normalised").alias("current_mrr_usd"),
                    F.col("_s.billing_cycle").alias("active_billing_cycle")))


def dim_user(stg_users: DataFrame, stg_subscriptions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Accounts with plan tier and their newest active subscription (SCD type 1)."""
    subs = newest_active_subscription(stg_subscriptions)
    return (stg_users.join(subs, "user_sk", "left")
            .select("user_sk", "user_nk", "email", "display_name", "plan_type", "plan_status",
                    "country_code", plan_tier(F.col("plan_type")).alias("plan_tier"),
                    "created_at", "updated_at", "active_plan_type",
                    F.col("current_mrr_usd").cast("decimal(10,2)").alias("current_mrr_usd"),
                    "active_billing_cycle", clock(as_of).alias("dwh_updated_at")))


def dim_studio(stg_studios: DataFrame, dim_user_df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Studios with the owner's contact, tier and country copied in; owners may be missing."""
    owners = dim_user_df.select(
        "user_sk", F.col("email").alias("owner_email"), F.col("display_name").alias("owner_name"),
        F.col("plan_tier").alias("owner_plan_tier"), "country_code")
    return (stg_studios.join(owners, "user_sk", "left")
            .select("studio_sk", "studio_nk", "studio_name", "plan_type", "owner_email",
                    "owner_name", "owner_plan_tier", "country_code", "created_at", "updated_at",
                    clock(as_of).alias("dwh_updated_at")))


FACT_COLUMNS = ("recording_sk", "studio_sk", "host_user_sk", "date_key", "recording_nk",
                "session_title", "recording_type", "status", "duration_seconds",
                "duration_minutes", "participant_count", "storage_mb", "duration_bucket",
                "started_at", "ended_at", "silver_loaded_at", "gold_loaded_at")


def fact_recording(stg_recordings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per completed session with a duration bucket for reporting."""
    return stg_recordings.select(
        "recording_sk", "studio_sk", "host_user_sk", "date_key", "recording_nk",
        "session_title", "recording_type", "status", "duration_seconds", "duration_minutes",
        "participant_count", "storage_mb",
        duration_bucket(F.col("duration_seconds")).alias("duration_bucket"),
        "started_at", "ended_at", "silver_loaded_at", clock(as_of).alias("gold_loaded_at"))


def fact_participation(stg_participants: DataFrame, fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per participant of a session, with the session's keys and the seconds spent inside the session.

    ``person_sk`` is the account, or the address of a guest without one, so a
    guest keeps one key across sessions. Participants of sessions that the fact
    lacks stay, without the session's columns. The fact has one row per session,
    so a webinar with a large audience is split over many tasks by the join.
    """
    sessions = fact.select("recording_sk", "studio_sk", "host_user_sk", "date_key", "recording_type", "started_at", "ended_at")
    times = ("joined_at", "left_at", "started_at", "ended_at")
    stay = F.greatest(seconds_between(F.greatest("joined_at", "started_at"), F.least("left_at", "ended_at")), F.lit(0))
    complete = F.lit(True)
    for c in times:
        complete = complete & F.col(c).isNotNull()
    return (stg_participants.join(sessions, "recording_sk", "left")
            .select("participant_sk", "recording_sk", "studio_sk", "host_user_sk", "date_key", "user_sk",
                    F.coalesce("user_sk", nullable_key("guest_email")).alias("person_sk"), "participant_role",
                    "recording_type", "joined_at", "left_at", F.when(complete, stay).cast("long").alias("attended_seconds"),
                    clock(as_of).alias("gold_loaded_at")))
