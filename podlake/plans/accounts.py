"""How far accounts get and how they stay: engagement tiers, sign-up funnel and revenue retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podlake.functions import EMPTY_KEY
from podlake.plans.models import Models
from podlake.plans.revenue import MONTH, history_bounds
from podlake.plans.silver import clock
from podlake.session import materialise

ENGAGEMENT_DAYS = 30
#: Tiers of accounts that hosted lately, lowest first; the others are dormant.
HOSTING_TIERS = ("Casual", "Active", "Power User")
DORMANT = "Dormant"


def user_engagement_tiers(users: DataFrame, fact: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every account's sessions and minutes of the last 30 days, and the tier that follows from the sessions.

    The session counts that occur are cut into three equal runs, one for each
    hosting tier. So the limits move with the service's usage, one very busy
    account shifts them by one step at most, and equal counts share a tier.
    """
    recent = fact.where((F.col("started_at") >= clock(as_of - dt.timedelta(days=ENGAGEMENT_DAYS))) & (F.col("started_at") < clock(as_of)))
    hosted = recent.groupBy(F.col("host_user_sk").alias("user_sk")).agg(
        F.count(F.lit(1)).alias("sessions_30d"), F.sum("duration_minutes").alias("minutes_30d"))
    counted = materialise(users.select("user_sk").join(hosted, "user_sk", "left").select(
        "user_sk", F.coalesce("sessions_30d", F.lit(0)).cast("long").alias("sessions_30d"),
        F.coalesce("minutes_30d", F.lit(0)).cast("decimal(30,2)").alias("minutes_30d")))
    # one row per different count, so a single task orders them
    third = F.ntile(len(HOSTING_TIERS)).over(Window.orderBy("sessions_30d"))
    tiers = counted.where("sessions_30d > 0").select("sessions_30d").distinct().select(
        "sessions_30d", F.element_at(F.array(*map(F.lit, HOSTING_TIERS)), third).alias("tier"))
    return counted.join(tiers, "sessions_30d", "left").select(
        "user_sk", "sessions_30d", "minutes_30d", F.coalesce("tier", F.lit(DORMANT)).alias("engagement_tier"))


def signup_funnel_monthly(users: DataFrame, studios: DataFrame, fact: DataFrame, participants: DataFrame,
                          subscriptions: DataFrame) -> DataFrame:
    """Accounts per sign-up month that own a studio, then also hosted, had a guest, and pay or paid.

    Each table shrinks to one row per account before it meets the accounts, so
    neither a busy studio nor a large webinar weighs on the joins.
    """
    marked = lambda rows, key, flag: rows.select(F.col(key)).distinct().withColumn(flag, F.lit(True))
    visited = marked(participants.where("participant_role = 'guest'"), "recording_sk", "visited")
    hosts = fact.select(F.col("host_user_sk").alias("user_sk"), "recording_sk").join(visited, "recording_sk", "left").groupBy(
        "user_sk").agg(F.lit(True).alias("hosted"), F.max("visited").alias("had_guest"))
    steps = {"with_studio": "owner", "with_session": "hosted", "with_guest": "had_guest", "paying": "payer"}
    found = (users.where("created_at is not null")
             .select("user_sk", F.date_format("created_at", "yyyy-MM").alias("signup_month"))
             .join(marked(studios, "user_sk", "owner"), "user_sk", "left")
             .join(hosts, "user_sk", "left")
             .join(marked(subscriptions.where("mrr_usd_normalised > 0"), "user_sk", "payer"), "user_sk", "left"))
    reached, counts = F.lit(True), []
    for step, flag in steps.items():
        reached = reached & F.coalesce(flag, F.lit(False))
        counts.append(F.count_if(reached).alias(step))
    return found.groupBy("signup_month").agg(F.count(F.lit(1)).alias("accounts"), *counts)


def revenue_retention_cohorts(subscriptions: DataFrame, last_end: dt.date) -> DataFrame:
    """Live accounts and monthly revenue of each starting month's accounts, at every month end up to ``last_end``.

    A subscription adds a change where it starts and takes it back after its last
    month end. Changes are summed per account and month, which bounds an
    account's rows by the months of the history, and then run up per cohort.
    """
    owned = subscriptions.where(F.col("start_date").isNotNull() & (F.col("user_sk") != EMPTY_KEY))
    start = F.trunc("start_date", "month")
    end = F.coalesce("end_date", F.when(F.col("is_active"), F.lit(last_end)))
    stop = F.trunc(F.date_add(F.least(end, F.lit(last_end)), 1), "month")
    change = lambda month, sign: F.struct(
        month.alias("month"), F.lit(sign).alias("live"), (F.coalesce("mrr_usd_normalised", F.lit(0)) * sign).cast("decimal(20,2)").alias("mrr"))
    changes = owned.select("user_sk", F.explode(
        F.when(end.isNotNull() & (start < stop), F.array(change(start, 1), change(stop, -1)))
        .otherwise(F.array(F.struct(start.alias("month"), F.lit(0).alias("live"), F.lit(0).cast("decimal(20,2)").alias("mrr"))))).alias("c"))
    monthly = changes.groupBy("user_sk", F.col("c.month").alias("month")).agg(F.sum("c.live").alias("live"), F.sum("c.mrr").alias("mrr"))

    account = Window.partitionBy("user_sk").orderBy("month")
    running = F.sum("live").over(account)
    turned = (running > 0).cast("int") - (running - F.col("live") > 0).cast("int")
    moves = monthly.select(F.first("month").over(account).alias("cohort"), "month", turned.alias("turned"), "mrr").groupBy(
        "cohort", "month").agg(F.sum("turned").alias("turned"), F.sum("mrr").alias("mrr"), F.count(F.lit(1)).alias("rows"))

    last_month = F.lit(last_end.replace(day=1))
    spine = moves.where((F.col("month") == F.col("cohort")) & (F.col("cohort") <= last_month)).select(
        "cohort", F.col("rows").alias("cohort_accounts"), F.explode(F.sequence("cohort", last_month, F.expr(MONTH))).alias("month"))
    so_far = Window.partitionBy("cohort").orderBy("month")
    up_to = lambda column: F.coalesce(F.sum(column).over(so_far), F.lit(0))
    report = spine.join(moves.drop("rows"), ["cohort", "month"], "left").select(
        "cohort", "month", "cohort_accounts", up_to("turned").cast("long").alias("live_accounts"),
        up_to("mrr").cast("decimal(20,2)").alias("mrr_usd"))
    at_start = F.first("mrr_usd").over(so_far)
    return report.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since_start"), "cohort_accounts", "live_accounts", "mrr_usd",
        F.when(at_start > 0, F.col("mrr_usd").cast("double") / at_start.cast("double")).alias("revenue_retention"))


# Jobs over a landing folder -------------------------------------------------

def user_engagement_tiers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Engagement tier of every account."""
    m = Models.from_source(spark, source_dir)
    return user_engagement_tiers(m.stg_users, m.fact_recording, m.as_of)


def signup_funnel_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the accounts of each sign-up month get."""
    m = Models.from_source(spark, source_dir)
    return signup_funnel_monthly(m.stg_users, m.stg_studios, m.fact_recording, m.stg_participants, m.stg_subscriptions)


def revenue_retention_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue retention of each starting month's accounts."""
    m = Models.from_source(spark, source_dir)
    return revenue_retention_cohorts(m.stg_subscriptions, history_bounds(m.as_of)[1])
