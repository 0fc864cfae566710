"""Revenue and account analytics over subscriptions and account history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podlake.plans.history import snapshot_users_scd2
from podlake.plans.kpi import host_totals
from podlake.plans.models import Models
from podlake.sources.calendar import CALENDAR_START

# Plans in ascending order of price; moves between them are upgrades or downgrades.
PLAN_ORDER = ("free", "standard", "pro", "business", "enterprise")

OPEN_END = dt.date(9999, 12, 31)
MONTH = "INTERVAL 1 MONTH"


def history_bounds(as_of: dt.datetime, first: dt.date = CALENDAR_START) -> tuple[dt.date, dt.date]:
    """First and last month end of the business history before the run date."""
    first_end = (dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
                 - dt.timedelta(days=1))
    last_end = dt.date(as_of.year, as_of.month, 1) - dt.timedelta(days=1)
    return first_end, last_end


def month_end_spine(spark: SparkSession, first_end: dt.date, last_end: dt.date) -> DataFrame:
    """One row per month end between the two month ends inclusive."""
    return (spark.range(1)
            .select(F.explode(F.sequence(F.trunc(F.lit(first_end), "month"),
                                         F.trunc(F.lit(last_end), "month"),
                                         F.expr(MONTH))).alias("m"))
            .select(F.last_day("m").alias("month_end")))


def _last_month_end_on_or_before(d: Column) -> Column:
    return F.when(F.last_day(d) == d, d).otherwise(F.date_sub(F.trunc(d, "month"), 1))


def mrr_month_end_series(stg_subscriptions: DataFrame, first_end: dt.date,
                         last_end: dt.date) -> DataFrame:
    """MRR, live subscriptions and paying accounts at every month end.

    A subscription counts as one change in its first month and one after its
    last, however long it runs. Changes are summed per account and month before
    they are run up, first to see when an account starts or stops paying, then
    over the months of the spine, so months with nothing live appear with zeros.
    """
    live = stg_subscriptions.where(F.col("start_date").isNotNull()
                                   & (F.col("end_date").isNotNull() | F.col("is_active")))
    lo = F.greatest(F.last_day("start_date"), F.lit(first_end))
    hi = F.least(F.coalesce(_last_month_end_on_or_before(F.col("end_date")), F.lit(last_end)),
                 F.lit(last_end))
    change = lambda month_end, sign: F.struct(
        month_end.alias("month_end"), F.lit(sign).alias("live"),
        F.when(F.col("mrr_usd_normalised") > 0, F.lit(sign)).otherwise(0).alias("paid"),
        (F.coalesce("mrr_usd_normalised", F.lit(0)) * sign).alias("mrr"))
    changes = live.where(lo <= hi).select("user_sk", F.explode(F.array(
        change(lo, 1), change(F.last_day(F.date_add(hi, 1)), -1))).alias("c")).select("user_sk", "c.*")
    monthly = changes.groupBy("user_sk", "month_end").agg(*[F.sum(c).alias(c) for c in ("live", "paid", "mrr")])
    running = F.sum("paid").over(Window.partitionBy("user_sk").orderBy("month_end"))
    turned = (running > 0).cast("int") - (running - F.col("paid") > 0).cast("int")
    per_end = monthly.withColumn("turned", turned).groupBy("month_end").agg(
        *[F.sum(c).alias(c) for c in ("live", "turned", "mrr")])
    so_far = Window.orderBy("month_end")  # one row a month
    up_to = lambda column, kind: F.coalesce(F.sum(column).over(so_far), F.lit(0)).cast(kind)
    return (month_end_spine(stg_subscriptions.sparkSession, first_end, last_end).join(per_end, "month_end", "left")
            .select("month_end", up_to("live", "bigint").alias("active_subscriptions"),
                    up_to("turned", "bigint").alias("paying_users"),
                    up_to("mrr", "decimal(20,2)").alias("mrr_usd")))


def mrr_movements_monthly(stg_subscriptions: DataFrame, first_end: dt.date,
                          last_end: dt.date) -> DataFrame:
    """Per month: revenue of new subscriptions, revenue lost to cancellations, and the net."""
    spark = stg_subscriptions.sparkSession
    months = month_end_spine(spark, first_end, last_end).select(
        F.date_format("month_end", "yyyy-MM").alias("year_month"))
    new = (stg_subscriptions.where(F.col("start_date").isNotNull())
           .groupBy(F.date_format("start_date", "yyyy-MM").alias("year_month"))
           .agg(F.count(F.lit(1)).alias("new_subscriptions"),
                F.sum("mrr_usd_normalised").alias("new_mrr_usd")))
    churned = (stg_subscriptions.where(~F.col("is_active") & F.col("end_date").isNotNull())
               .groupBy(F.date_format("end_date", "yyyy-MM").alias("year_month"))
               .agg(F.count(F.lit(1)).alias("churned_subscriptions"),
                    F.sum("mrr_usd_normalised").alias("churned_mrr_usd")))
    out = months.join(new, "year_month", "left").join(churned, "year_month", "left").select(
        "year_month",
        F.coalesce("new_subscriptions", F.lit(0)).cast("bigint").alias("new_subscriptions"),
        F.coalesce("new_mrr_usd", F.lit(0)).cast("decimal(20,2)").alias("new_mrr_usd"),
        F.coalesce("churned_subscriptions", F.lit(0)).cast("bigint").alias("churned_subscriptions"),
        F.coalesce("churned_mrr_usd", F.lit(0)).cast("decimal(20,2)").alias("churned_mrr_usd"))
    return out.withColumn("net_mrr_usd",
                          (F.col("new_mrr_usd") - F.col("churned_mrr_usd")).cast("decimal(21,2)"))


def reason_key(reason: Column) -> Column:
    """Cancellation reason compared loosely: lower case, white space runs collapsed, trimmed."""
    return F.coalesce(F.trim(F.regexp_replace(F.lower(reason), r"\s+", " ")), F.lit("unspecified"))


def churn_monthly_summary(stg_subscriptions: DataFrame) -> DataFrame:
    """Cancellations per month and reason with the revenue lost."""
    return (stg_subscriptions.where(~F.col("is_active") & F.col("end_date").isNotNull())
            .groupBy(F.date_format("end_date", "yyyy-MM").alias("year_month"),
                     reason_key(F.col("cancellation_reason")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("cancelled_subscriptions"),
                 F.countDistinct("user_sk").alias("cancelling_users"),
                 F.coalesce(F.sum("mrr_usd_normalised"), F.lit(0)).cast("decimal(20,2)")
                 .alias("lost_mrr_usd")))


def subscription_overlaps(stg_subscriptions: DataFrame) -> DataFrame:
    """Pairs of one account's subscriptions that cover a common day.

    A pair is found in the month where its overlap starts, which is the later
    subscription's start month: every subscription is matched only against
    the subscriptions of the same account covering that month, never against
    all of the account's subscriptions. Neither side is broadcast: a small file
    can hold many subscriptions, and each has a row for every month it covers.
    """
    # An inactive subscription without an end date ended on an unknown day and covers none.
    dated = F.col("start_date").isNotNull() & (F.col("end_date").isNotNull() | F.col("is_active"))
    subs = (stg_subscriptions.where(dated)
            .select("user_sk", "subscription_sk", "start_date",
                    F.coalesce("end_date", F.lit(OPEN_END)).alias("end_or_open"),
                    F.col("end_date").isNull().alias("open"))
            .where(F.col("end_or_open") >= F.col("start_date")))
    newest_start = subs.agg(F.max(F.trunc("start_date", "month"))).scalar()
    cover_to = F.least(F.trunc("end_or_open", "month"), newest_start)
    covering = subs.select(
        "user_sk", F.col("subscription_sk").alias("a_sk"), F.col("start_date").alias("a_start"),
        F.col("end_or_open").alias("a_end"), F.col("open").alias("a_open"),
        F.explode(F.sequence(F.trunc("start_date", "month"), cover_to, F.expr(MONTH))).alias("month"))
    starting = subs.select(
        "user_sk", F.col("subscription_sk").alias("b_sk"), F.col("start_date").alias("b_start"),
        F.col("end_or_open").alias("b_end"), F.col("open").alias("b_open"),
        F.trunc("start_date", "month").alias("month"))
    later = (F.col("b_start") > F.col("a_start")) | (
        (F.col("b_start") == F.col("a_start")) & (F.col("b_sk") > F.col("a_sk")))
    pairs = (covering.hint("merge").join(starting, ["user_sk", "month"])
             .where(later & (F.col("b_start") <= F.col("a_end"))))
    both_open = F.col("a_open") & F.col("b_open")
    overlap_end = F.when(~both_open, F.least("a_end", "b_end"))
    return pairs.select(
        "user_sk",
        F.least("a_sk", "b_sk").alias("subscription_a"),
        F.greatest("a_sk", "b_sk").alias("subscription_b"),
        F.col("b_start").alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        (F.datediff(overlap_end, F.col("b_start")) + 1).cast("int").alias("overlap_days"))


def plan_direction(old: Column, new: Column) -> Column:
    """upgrade / downgrade between listed plans, ``other`` for anything unlisted."""
    rank = F.create_map(*[x for i, p in enumerate(PLAN_ORDER) for x in (F.lit(p), F.lit(i))])
    old_rank, new_rank = rank[old], rank[new]
    return (F.when(old_rank.isNull() | new_rank.isNull(), F.lit("other"))
            .when(new_rank > old_rank, F.lit("upgrade"))
            .otherwise(F.lit("downgrade")))


def user_plan_changes(history: DataFrame) -> DataFrame:
    """Every change of plan between consecutive versions of an account."""
    order = Window.partitionBy("user_sk").orderBy("valid_from")
    return (history.withColumn("old_plan", F.lag("plan_type").over(order))
            .where(F.col("old_plan").isNotNull() & (F.col("old_plan") != F.col("plan_type")))
            .select("user_sk", F.col("valid_from").alias("changed_at"), "old_plan",
                    F.col("plan_type").alias("new_plan"),
                    plan_direction(F.col("old_plan"), F.col("plan_type")).alias("direction")))


INACTIVE_DAYS = 90


def inactive_paying_users(engagement: DataFrame, dim_user_df: DataFrame,
                          days: int = INACTIVE_DAYS) -> DataFrame:
    """Active paying accounts with no hosted session in the last ``days`` days."""
    status = dim_user_df.select("user_sk", "plan_status")
    return (engagement.join(status, "user_sk")
            .where((F.col("plan_status") == "active") & (F.col("current_mrr_usd") > 0)
                   & (F.col("last_session_at").isNull() | (F.col("days_since_last_session") > days)))
            .select("user_sk", "email", "plan_tier", "current_mrr_usd", "lifetime_sessions",
                    "last_session_at", "days_since_last_session"))


def duplicate_user_emails(users: DataFrame) -> DataFrame:
    """Email addresses held by two or more accounts, with the accounts' ids."""
    has_text = F.regexp_replace(F.col("email"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "") != ""
    return (users.where(F.col("email").isNotNull() & has_text)
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sort_array(F.collect_list("user_nk")).alias("user_nks"))
            .where(F.col("accounts") >= 2))


def guest_conversion(stg_participants: DataFrame, users: DataFrame) -> DataFrame:
    """Anonymous guests whose email also holds an account, and whether the account came later."""
    guests = (stg_participants.where(F.col("user_sk").isNull() & F.col("guest_email").isNotNull())
              .groupBy("guest_email")
              .agg(F.min("joined_at").alias("first_guest_at"),
                   F.countDistinct("recording_sk").alias("guest_sessions")))
    accounts = users.where(F.col("email").isNotNull()).select(
        F.col("email").alias("guest_email"), "user_sk", F.col("created_at").alias("account_created_at"))
    return (guests.join(accounts, "guest_email")
            .select("guest_email", "user_sk", "first_guest_at", "guest_sessions",
                    "account_created_at",
                    (F.col("account_created_at") > F.col("first_guest_at"))
                    .alias("converted_after_guest")))


def user_360(dim_user_df: DataFrame, stg_studios: DataFrame, fact: DataFrame,
             stg_participants: DataFrame, stg_subscriptions: DataFrame) -> DataFrame:
    """One wide profile per account built from per-account aggregates."""
    studios = stg_studios.groupBy("user_sk").agg(F.count(F.lit(1)).alias("studios_owned"))
    hosted = host_totals(fact).select("user_sk", F.col("lifetime_sessions").alias("hosted_sessions"))
    guest = (stg_participants.where(F.col("user_sk").isNotNull() & (F.col("participant_role") != "host"))
             .groupBy("user_sk").agg(F.countDistinct("recording_sk").alias("guest_sessions")))
    subs = (stg_subscriptions.groupBy("user_sk")
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.count_if(F.col("is_active")).alias("active_subscriptions")))
    out = dim_user_df.select("user_sk", "plan_tier", "current_mrr_usd")
    for part in (studios, hosted, guest, subs):
        out = out.join(part, "user_sk", "left")
    return out.select("user_sk", "plan_tier", "current_mrr_usd",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("studios_owned", "hosted_sessions", "guest_sessions",
                                  "subscriptions", "active_subscriptions")])


# Jobs over a landing folder -------------------------------------------------

def _bounds(models: Models) -> tuple[dt.date, dt.date]:
    return history_bounds(models.as_of)


def mrr_month_end_series_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR, live subscriptions and paying accounts at each month end."""
    m = Models.from_source(spark, source_dir)
    return mrr_month_end_series(m.stg_subscriptions, *_bounds(m))


def mrr_movements_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue waterfall of new and cancelled subscriptions."""
    m = Models.from_source(spark, source_dir)
    return mrr_movements_monthly(m.stg_subscriptions, *_bounds(m))


def churn_monthly_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellations per month and reason."""
    return churn_monthly_summary(Models.from_source(spark, source_dir).stg_subscriptions)


def subscription_overlaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts billed twice for the same days."""
    return subscription_overlaps(Models.from_source(spark, source_dir).stg_subscriptions)


def user_plan_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upgrades, downgrades and other plan moves in account history."""
    return user_plan_changes(snapshot_users_scd2(Models.from_source(spark, source_dir).landing.users))


def inactive_paying_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paying accounts without a hosted session in 90 days."""
    m = Models.from_source(spark, source_dir)
    return inactive_paying_users(m.kpi_user_engagement, m.dim_user)


def duplicate_user_emails_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails shared by several accounts."""
    return duplicate_user_emails(Models.from_source(spark, source_dir).stg_users)


def guest_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anonymous guests who also hold an account."""
    m = Models.from_source(spark, source_dir)
    return guest_conversion(m.stg_participants, m.stg_users)


def user_360_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide profile per account."""
    m = Models.from_source(spark, source_dir)
    return user_360(m.dim_user, m.stg_studios, m.fact_recording, m.stg_participants,
                    m.stg_subscriptions)
