"""Cleansing jobs, bronze to silver: one typed row per natural key.

Each job keeps the winning version of every id (see :mod:`podlake.operators.dedup`),
then types and normalises it. Nothing is repaired beyond the stated rules, so
the quality checks can still see dirty values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlake.functions import (
    blank_to_null, enum_text, half_up_minutes, nullable_key, parse_date, parse_money,
    parse_timestamp, parse_whole_number, seconds_between, surrogate_key, title_case,
)
from podlake.operators.dedup import latest_per_key


#: In stored winning versions: the run clock of the last run that took in a row of the id.
TAKEN_AT = "_taken_at"


def clock(as_of: dt.datetime) -> Column:
    """The run clock as a ``timestamp_ntz`` literal."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def today(as_of: dt.datetime) -> Column:
    return F.lit(as_of.date())


def business_time(table: str) -> Column | None:
    """The business time that orders the versions of an id, per landing table."""
    if table in ("raw_users", "raw_studios"):
        return parse_timestamp("updated_at")
    if table == "raw_recordings":
        return parse_timestamp("ended_at")
    if table == "raw_subscriptions":
        return parse_date("end_date").cast("timestamp_ntz")
    if table == "raw_participants":
        return None
    raise ValueError(f"unknown landing table {table!r}")


def winning_versions(raw: DataFrame, table: str, with_count: bool = False,
                     with_business_time: bool = False) -> DataFrame:
    """The winning version of every non-NULL raw id of one landing table."""
    return latest_per_key(raw, "raw_id", business_time(table), with_count=with_count,
                          with_business_time=with_business_time, newest=[c for c in raw.columns if c == TAKEN_AT])


def _stamps(winners: DataFrame, as_of: dt.datetime) -> list[Column]:
    taken = F.coalesce(TAKEN_AT, clock(as_of)) if TAKEN_AT in winners.columns else clock(as_of)
    return [F.col("_loaded_at").alias("bronze_loaded_at"), taken.alias("silver_loaded_at")]


def users_typed(winners: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type and normalise winning account versions."""
    return winners.select(
        surrogate_key("raw_id").alias("user_sk"),
        F.col("raw_id").alias("user_nk"),
        F.lower(F.trim("email")).alias("email"),
        title_case("display_name").alias("display_name"),
        enum_text("plan_type").alias("plan_type"),
        enum_text("plan_status").alias("plan_status"),
        F.upper(blank_to_null("country_code")).alias("country_code"),
        parse_timestamp("created_at").alias("created_at"),
        parse_timestamp("updated_at").alias("updated_at"),
        *_stamps(winners, as_of),
    )


def stg_users(raw_users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Clean accounts: normalised email, title-cased name, plan, country."""
    return users_typed(winning_versions(raw_users, "raw_users"), as_of)


def studios_typed(winners: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type winning studio versions."""
    return winners.select(
        surrogate_key("raw_id").alias("studio_sk"),
        F.col("raw_id").alias("studio_nk"),
        surrogate_key("user_id").alias("user_sk"),
        blank_to_null("studio_name").alias("studio_name"),
        enum_text("plan_type").alias("plan_type"),
        parse_timestamp("created_at").alias("created_at"),
        parse_timestamp("updated_at").alias("updated_at"),
        *_stamps(winners, as_of),
    )


def stg_studios(raw_studios: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Clean studios keyed to their owning account (a missing owner still gets a key)."""
    return studios_typed(winning_versions(raw_studios, "raw_studios"), as_of)


def recordings_typed(winners: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type winning recording versions (no status filter)."""
    started = parse_timestamp("started_at")
    ended = parse_timestamp("ended_at")
    seconds = F.coalesce(parse_whole_number("duration_seconds"), seconds_between(started, ended))
    return (winners
            .select("*", seconds.alias("_seconds"), started.alias("_started"))
            .select(
                surrogate_key("raw_id").alias("recording_sk"),
                F.col("raw_id").alias("recording_nk"),
                surrogate_key("studio_id").alias("studio_sk"),
                surrogate_key("host_user_id").alias("host_user_sk"),
                blank_to_null("session_title").alias("session_title"),
                F.col("_started").alias("started_at"),
                ended.alias("ended_at"),
                F.col("_seconds").alias("duration_seconds"),
                half_up_minutes("_seconds").alias("duration_minutes"),
                parse_whole_number("participant_count").alias("participant_count"),
                enum_text("recording_type").alias("recording_type"),
                enum_text("status").alias("status"),
                parse_money("storage_mb").alias("storage_mb"),
                F.date_format(F.col("_started").cast("date"), "yyyyMMdd").cast("int").alias("date_key"),
                *_stamps(winners, as_of),
            ))


def is_completed() -> Column:
    """The raw status of a winning version is exactly ``completed``."""
    return F.col("status") == F.lit("completed")


def completed_typed(winners: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type the winning recording versions that are completed."""
    return recordings_typed(winners.where(is_completed()), as_of)


def stg_recordings(raw_recordings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Completed sessions with resolved duration, storage and calendar key.

    The status is tested on the winning version's raw text, so ``Completed``
    drops and an older completed version never substitutes for a newer one.
    """
    return completed_typed(winning_versions(raw_recordings, "raw_recordings"), as_of)


def participants_typed(winners: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type winning participant versions."""
    joined = parse_timestamp("joined_at")
    left = parse_timestamp("left_at")
    return winners.select(
        surrogate_key("raw_id").alias("participant_sk"),
        F.col("raw_id").alias("participant_nk"),
        surrogate_key("recording_id").alias("recording_sk"),
        nullable_key("user_id").alias("user_sk"),
        F.lower(blank_to_null("guest_email")).alias("guest_email"),
        enum_text("role", "guest").alias("participant_role"),
        joined.alias("joined_at"),
        left.alias("left_at"),
        seconds_between(joined, left).alias("session_duration_seconds"),
        *_stamps(winners, as_of),
    )


def stg_participants(raw_participants: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Who took part in each session; anonymous guests keep a NULL account key."""
    return participants_typed(winning_versions(raw_participants, "raw_participants"), as_of)


def subscription_is_active(raw_end: Column, end_date: Column, as_of: dt.datetime) -> Column:
    """Open-ended (raw end NULL) or not yet ended; blank or junk ends are inactive."""
    return F.when(raw_end.isNull(), F.lit(True)).otherwise(
        F.coalesce(end_date >= today(as_of), F.lit(False)))


def subscriptions_typed(winners: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type winning subscription versions."""
    mrr = parse_money("mrr_usd")
    annual = F.lower(F.col("billing_cycle")) == F.lit("annual")
    monthly = F.when(annual, F.round(mrr / F.lit(12).cast("decimal(2,0)"), 2)).otherwise(mrr)
    end_date = parse_date("end_date")
    return winners.select(
        surrogate_key("raw_id").alias("subscription_sk"),
        F.col("raw_id").alias("subscription_nk"),
        surrogate_key("user_id").alias("user_sk"),
        enum_text("plan_type").alias("plan_type"),
        enum_text("billing_cycle").alias("billing_cycle"),
        mrr.alias("mrr_usd"),
        monthly.cast("decimal(10,2)").alias("mrr_usd_normalised"),
        parse_date("start_date").alias("start_date"),
        end_date.alias("end_date"),
        blank_to_null("cancellation_reason").alias("cancellation_reason"),
        subscription_is_active(F.col("end_date"), end_date, as_of).alias("is_active"),
        *_stamps(winners, as_of),
    )


def stg_subscriptions(raw_subscriptions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Subscriptions with monthly-equivalent revenue and an active flag at ``as_of``."""
    return subscriptions_typed(winning_versions(raw_subscriptions, "raw_subscriptions"), as_of)


def refresh_is_active(stg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Re-evaluate ``is_active`` of stored subscriptions for a new run date.

    A stored row keeps no raw end text, but a NULL ``end_date`` with
    ``is_active`` false marks a blank or junk end, which stays inactive.
    """
    open_ended = F.col("end_date").isNull() & F.col("is_active")
    active = F.when(open_ended, F.lit(True)).otherwise(
        F.coalesce(F.col("end_date") >= today(as_of), F.lit(False)))
    return stg.withColumn("is_active", active)
