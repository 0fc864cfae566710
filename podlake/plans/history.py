"""Account history: every state an account was in, as validity intervals.

The stored history keeps the landed row of each version. New rows and the known
versions of their accounts are replayed together. A row that opened no version
never will, so forgetting it changes nothing: the history is the same whatever
the order and the portions in which rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlake.functions import blank_to_null, enum_text, parse_timestamp, surrogate_key, title_case
from podlake.operators.merge import newer_than
from podlake.operators.scd2 import history_versions
from podlake.plans.models import Models
from podlake.plans.silver import business_time
from podlake.sources.raw import RAW_COLUMNS, lasting_folder, raw_path, read_raw
from podlake.sources.tables import TableStore

TABLE = "users_history"
#: A host without a known account at the time of a session.
NO_PLAN = "unknown"


def user_history_columns(versions: DataFrame, *more: str) -> DataFrame:
    """History rows of account versions, cleaned like the account table."""
    return versions.select(
        surrogate_key("raw_id").alias("user_sk"),
        F.col("raw_id").alias("user_nk"),
        F.lower(F.trim("email")).alias("email"),
        title_case("display_name").alias("display_name"),
        enum_text("plan_type").alias("plan_type"),
        enum_text("plan_status").alias("plan_status"),
        F.upper(blank_to_null("country_code")).alias("country_code"),
        parse_timestamp("updated_at").alias("updated_at"),
        "valid_from", "valid_to", "is_current", *more)


def snapshot_users_scd2(raw_users: DataFrame) -> DataFrame:
    """Account history as validity intervals, from all landed rows."""
    return user_history_columns(history_versions(raw_users, "raw_id", business_time("raw_users")))


def take_versions(store: TableStore, landed: DataFrame) -> None:
    """Open and close versions in the stored history for newly landed account rows.

    Only the parts of the table that hold one of the accounts are read and
    written. Taking rows again changes nothing.
    """
    updated = business_time("raw_users")
    rows = landed.where(F.col("raw_id").isNotNull() & updated.isNotNull())
    touched = rows.groupBy(store.part_of("raw_id").alias("part")).agg(F.max("_loaded_at").alias("newest")).collect()
    if not touched and store.exists(TABLE):
        return
    parts = [r.part for r in touched] if store.exists(TABLE) else None
    if parts:
        rows = store.read(TABLE, parts).select("landed.*").unionByName(rows)
    versions = history_versions(rows, "raw_id", updated)
    source = F.struct(*RAW_COLUMNS["raw_users"], "_loaded_at", "_filename").alias("landed")
    newest = [r.newest for r in touched] + [t for t in [store.loaded_until(TABLE)] if t]
    store.write(TABLE, user_history_columns(versions.withColumn("landed", source), "landed"), key="user_nk", parts=parts,
                loaded_until=max(newest, default=None))


def stored_history(store: TableStore) -> DataFrame:
    """The stored account history, without the landed rows behind it."""
    return store.read(TABLE).drop("landed")


def monthly_activity_by_plan(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Sessions, hosts and minutes per month and the plan that the host had when the session started.

    A session meets only its own host's versions, of which one at most covers
    it, so every session counts once. Sessions without a start are left out.
    """
    sessions = fact.where(F.col("started_at").isNotNull()).select("host_user_sk", "started_at", "duration_minutes").alias("s")
    versions = history.select("user_sk", "plan_type", "valid_from", "valid_to").alias("v")
    valid = (F.col("s.host_user_sk") == F.col("v.user_sk")) & (F.col("valid_from") <= F.col("started_at")) & (
        F.col("valid_to").isNull() | (F.col("started_at") < F.col("valid_to")))
    return (sessions.join(versions, valid, "left")
            .groupBy(F.date_format("started_at", "yyyy-MM").alias("year_month"), F.coalesce("plan_type", F.lit(NO_PLAN)).alias("plan_type"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.countDistinct("host_user_sk").alias("hosts"),
                 F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("decimal(30,2)").alias("minutes")))


# Jobs over a landing folder -------------------------------------------------

def snapshot_users_scd2_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the stored account history up to date with the rows landed since the last run."""
    store = TableStore(spark, lasting_folder(spark, "tables", source_dir))
    users = read_raw(spark, raw_path(source_dir, "raw_users"), "raw_users")
    take_versions(store, newer_than(users, store.loaded_until(TABLE)))
    return stored_history(store)


def monthly_activity_by_plan_at_session_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sessions by the plan of the host at the time."""
    models = Models.from_source(spark, source_dir)
    return monthly_activity_by_plan(models.fact_recording, snapshot_users_scd2(models.landing.users))
