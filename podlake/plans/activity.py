"""Usage analytics over the session fact and the participant table.

Every job aggregates before it joins or windows, so windows run over small
per-key summaries (one row per host and day, per studio and month, per
distinct value) instead of raw sessions, and a busy studio, host or webinar
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podlake.functions.parsing import elapsed_seconds, hour_start
from podlake.operators.ranking import competition_rank, running_counts, top_n_per_group
from podlake.plans.models import Models

EPOCH = "1970-01-01 00:00:00"


def _month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def signup_cohort_activity(dim_user_df: DataFrame, fact: DataFrame) -> DataFrame:
    """Accounts of each sign-up month still hosting sessions N months later."""
    users = (dim_user_df.where(F.col("created_at").isNotNull())
             .select("user_sk", F.date_format("created_at", "yyyy-MM").alias("cohort_month"),
                     _month_index(F.col("created_at")).alias("cohort_index")))
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    host_months = (fact.where(F.col("started_at").isNotNull())
                   .groupBy(F.col("host_user_sk").alias("user_sk"),
                            _month_index(F.col("started_at")).alias("session_index"))
                   .agg(F.count("recording_sk").alias("sessions")))
    active = (host_months.join(users, "user_sk")
              .withColumn("months_since_signup", (F.col("session_index") - F.col("cohort_index")).cast("int"))
              .where(F.col("months_since_signup") >= 0)
              .groupBy("cohort_month", "months_since_signup")
              .agg(F.count("user_sk").alias("active_users"), F.sum("sessions").alias("sessions")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_since_signup", "cohort_size", "active_users",
                    F.col("sessions").cast("bigint").alias("sessions"),
                    (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention")))


def studio_retention_cohorts(stg_studios: DataFrame, fact: DataFrame) -> DataFrame:
    """Studios of each creation month still hosting sessions N months later."""
    studios = stg_studios.where(F.col("created_at").isNotNull()).select(
        "studio_sk", F.date_format("created_at", "yyyy-MM").alias("cohort_month"), _month_index(F.col("created_at")).alias("cohort_index"))
    sizes = studios.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    studio_months = fact.where(F.col("started_at").isNotNull()).groupBy(
        "studio_sk", _month_index(F.col("started_at")).alias("session_index")).agg(F.count("recording_sk").alias("sessions"))
    return (studio_months.join(studios, "studio_sk")
            .withColumn("months_since_creation", (F.col("session_index") - F.col("cohort_index")).cast("int"))
            .where(F.col("months_since_creation") >= 0)
            .groupBy("cohort_month", "months_since_creation")
            .agg(F.count("studio_sk").alias("active_studios"), F.sum("sessions").alias("sessions"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since_creation", "cohort_size", "active_studios", "sessions",
                    (F.col("active_studios") / F.col("cohort_size")).cast("double").alias("retention")))


def participant_time_by_role_monthly(stg_participants: DataFrame) -> DataFrame:
    """Participations, sessions and time spent per month of joining and role; negative times are left out."""
    seconds = F.when(F.col("session_duration_seconds") >= 0, F.col("session_duration_seconds"))
    return (stg_participants.where(F.col("joined_at").isNotNull())
            .groupBy(F.date_format("joined_at", "yyyy-MM").alias("year_month"), "participant_role")
            .agg(F.count(F.lit(1)).alias("participations"), F.countDistinct("recording_sk").alias("sessions"),
                 F.coalesce(F.sum(seconds), F.lit(0)).cast("bigint").alias("total_seconds"),
                 F.avg(seconds).alias("avg_seconds")))


def _newly_covered(host_days: DataFrame, span: int) -> DataFrame:
    """Day deltas for the distinct-hosts count over trailing ``span``-day windows.

    A host active on day ``a`` whose previous active day is ``p`` newly counts
    in the windows ending on days ``max(a, p + span)`` .. ``a + span - 1``, so
    each (host, day) adds +1 at the first and -1 after the last such day. A
    running sum of the deltas over days gives the distinct count.
    """
    first = F.when(F.col("prev_day").isNull(), F.col("day")).otherwise(
        F.greatest(F.col("day"), F.date_add("prev_day", span)))
    starts = host_days.select(first.alias("day"), F.lit(1).alias("delta"))
    ends = host_days.select(F.date_add("day", span).alias("day"), F.lit(-1).alias("delta"))
    return (starts.unionByName(ends).groupBy("day")
            .agg(F.sum("delta").alias(f"delta_{span}")))


def daily_active_hosts(fact: DataFrame) -> DataFrame:
    """Distinct hosting accounts per day and over trailing 7- and 28-day windows."""
    sessions = fact.where(F.col("started_at").isNotNull()).select(
        "host_user_sk", F.to_date("started_at").alias("day"))
    per_day = sessions.groupBy("day").agg(F.count(F.lit(1)).alias("sessions_1d"))
    host_days = sessions.distinct()
    by_host = Window.partitionBy("host_user_sk").orderBy("day")
    host_days = host_days.withColumn("prev_day", F.lag("day").over(by_host))
    hosts_1d = host_days.groupBy("day").agg(F.count(F.lit(1)).alias("active_hosts_1d"))
    spine = (per_day.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
             .select(F.explode("days").alias("day")))
    daily = (spine.join(per_day, "day", "left").join(hosts_1d, "day", "left")
             .join(_newly_covered(host_days, 7), "day", "left")
             .join(_newly_covered(host_days, 28), "day", "left"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        F.coalesce("sessions_1d", F.lit(0)).cast("bigint").alias("sessions_1d"),
        F.coalesce("active_hosts_1d", F.lit(0)).cast("bigint").alias("active_hosts_1d"),
        F.sum(F.coalesce("delta_7", F.lit(0))).over(running).cast("bigint").alias("active_hosts_7d"),
        F.sum(F.coalesce("delta_28", F.lit(0))).over(running).cast("bigint").alias("active_hosts_28d"))


def concurrent_recordings_peak(fact: DataFrame) -> DataFrame:
    """Per clock hour: sessions overlapping it and the peak number running at once.

    Each session ``[start, end)`` is split into the hours it overlaps. The
    level at an hour's start is the number of sessions already running; start
    (+1) and end (-1) events inside the hour then move the level, and events at
    the same instant are applied together, so a session ending exactly when
    another starts does not overlap it.
    """
    s = (fact.where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
                    & (F.col("ended_at") > F.col("started_at")))
         .select("started_at", "ended_at"))
    last_hour = hour_start(F.col("ended_at") - F.expr("INTERVAL 1 MICROSECOND"))
    hours = s.select("started_at", "ended_at", F.explode(F.sequence(
        hour_start("started_at"), last_hour, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    per_hour = hours.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("sessions_overlapping"),
        F.count_if(F.col("started_at") < F.col("hour_start")).alias("level_at_start"))
    next_hour = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    starts = hours.where(F.col("started_at") >= F.col("hour_start")).select(
        "hour_start", F.col("started_at").alias("t"), F.lit(1).alias("delta"))
    ends = hours.where(F.col("ended_at") < next_hour).select(
        "hour_start", F.col("ended_at").alias("t"), F.lit(-1).alias("delta"))
    moves = (starts.unionByName(ends).groupBy("hour_start", "t").agg(F.sum("delta").alias("delta")))
    w = Window.partitionBy("hour_start").orderBy("t").rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)
    peaks = (moves.withColumn("level", F.sum("delta").over(w))
             .groupBy("hour_start").agg(F.max("level").alias("peak_move")))
    return (per_hour.join(peaks, "hour_start", "left")
            .select("hour_start", "sessions_overlapping",
                    F.greatest(F.col("level_at_start"),
                               F.col("level_at_start") + F.coalesce("peak_move", F.lit(0)))
                    .cast("bigint").alias("peak_concurrent")))


def participant_count_reconciliation(fact: DataFrame, stg_participants: DataFrame) -> DataFrame:
    """Completed sessions whose reported head count differs from the recorded participants."""
    counted = (stg_participants.groupBy("recording_sk")
               .agg(F.count("participant_sk").alias("counted_participants")))
    joined = (fact.select("recording_sk", F.col("participant_count").alias("reported_participants"))
              .join(counted, "recording_sk", "left")
              .withColumn("counted_participants",
                          F.coalesce("counted_participants", F.lit(0)).cast("bigint")))
    return (joined.where(F.col("reported_participants").isNull()
                         | (F.col("reported_participants") != F.col("counted_participants")))
            .select("recording_sk", "reported_participants", "counted_participants",
                    (F.col("counted_participants") - F.col("reported_participants"))
                    .alias("difference")))


def recording_attendance_summary(stg_participants: DataFrame) -> DataFrame:
    """Who attended each recording: roles, anonymous guests, accounts and time spent."""
    secs = F.col("session_duration_seconds")
    counted = F.when(secs >= 0, secs)
    role = F.col("participant_role")
    return (stg_participants.groupBy("recording_sk")
            .agg(F.count(F.lit(1)).alias("participants"),
                 F.count_if(role == "host").alias("hosts"),
                 F.count_if(role == "guest").alias("guests"),
                 F.count_if(role == "producer").alias("producers"),
                 F.count_if(F.col("user_sk").isNull()).alias("anonymous_guests"),
                 F.countDistinct("user_sk").alias("distinct_accounts"),
                 F.sum(counted).alias("_total"), F.count(counted).alias("_timed"))
            .select("recording_sk", "participants", "hosts", "guests", "producers",
                    "anonymous_guests", "distinct_accounts",
                    F.coalesce("_total", F.lit(0)).cast("bigint").alias("total_seconds"),
                    F.when(F.col("_timed") > 0, F.col("_total") / F.col("_timed"))
                    .cast("double").alias("avg_seconds")))


def studio_monthly_activity(fact: DataFrame) -> DataFrame:
    """Sessions, minutes and storage per studio and month with a running storage total."""
    monthly = (fact.where(F.col("started_at").isNotNull())
               .groupBy("studio_sk", F.date_format("started_at", "yyyy-MM").alias("year_month"))
               .agg(F.count("recording_sk").alias("sessions"),
                    F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("decimal(30,2)").alias("minutes"),
                    F.coalesce(F.sum("storage_mb"), F.lit(0)).cast("decimal(20,2)").alias("storage_mb")))
    running = Window.partitionBy("studio_sk").orderBy("year_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_storage_mb",
                              F.sum("storage_mb").over(running).cast("decimal(20,2)"))


def top_hosts_per_country(engagement: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most active hosting accounts per country (NULL country is a group)."""
    hosts = engagement.where(F.col("lifetime_sessions") > 0)
    ranked = top_n_per_group(hosts, ["country_code"],
                             [F.col("lifetime_sessions").desc(),
                              F.col("total_minutes_recorded").desc(), F.col("user_sk").asc()], n)
    return ranked.select("country_code", F.col("position").cast("int").alias("position"), "user_sk",
                         "lifetime_sessions", "total_minutes_recorded")


PERCENTILES = (50, 90, 99)


def duration_percentiles_by_type(fact: DataFrame) -> DataFrame:
    """Exact nearest-rank duration percentiles per recording type.

    Works on (type, duration) counts; the cumulative count per type is taken
    over those distinct values with range partitioning, so a type holding most
    sessions is not ranked in a single task.
    """
    values = (fact.where(F.col("duration_seconds").isNotNull())
              .groupBy("recording_type", "duration_seconds").agg(F.count(F.lit(1)).alias("n")))
    totals = values.groupBy("recording_type").agg(F.sum("n").alias("sessions"))
    cum = running_counts(values, "recording_type", "duration_seconds").join(totals, "recording_type")
    aggs = [F.first("sessions").alias("sessions"), F.min("duration_seconds").alias("min_seconds")]
    for q in PERCENTILES:
        reached = F.col("cum") * 100 >= F.col("sessions") * q
        aggs.append(F.min(F.when(reached, F.col("duration_seconds"))).alias(f"p{q}_seconds"))
    aggs.append(F.max("duration_seconds").alias("max_seconds"))
    return (cum.groupBy("recording_type").agg(*aggs)
            .select("recording_type", F.col("sessions").cast("bigint").alias("sessions"),
                    "min_seconds", "p50_seconds", "p90_seconds", "p99_seconds", "max_seconds"))


def host_session_gaps(fact: DataFrame) -> DataFrame:
    """Time between consecutive sessions of each host.

    Sessions are windowed per host and month, so a busy host is spread over
    many tasks; each month's first session takes its predecessor from the
    host's previous active month, found over one summary row per host-month.
    """
    s = (fact.where(F.col("started_at").isNotNull())
         .select("host_user_sk", "recording_sk", "started_at",
                 F.date_format("started_at", "yyyy-MM").alias("month")))
    in_month = Window.partitionBy("host_user_sk", "month").orderBy("started_at", "recording_sk")
    ordered = (s.withColumn("prev_sk", F.lag("recording_sk").over(in_month))
               .withColumn("prev_at", F.lag("started_at").over(in_month)))
    month_ends = (s.groupBy("host_user_sk", "month")
                  .agg(F.max(F.struct("started_at", "recording_sk")).alias("last")))
    month_order = Window.partitionBy("host_user_sk").orderBy("month")
    carry = month_ends.select("host_user_sk", "month", F.lag("last").over(month_order).alias("carry"))
    gaps = (ordered.join(carry, ["host_user_sk", "month"], "left")
            .select("host_user_sk", "recording_sk", "started_at",
                    F.coalesce("prev_sk", F.col("carry.recording_sk")).alias("previous_recording_sk"),
                    F.coalesce("prev_at", F.col("carry.started_at")).alias("previous_started_at")))
    return (gaps.where(F.col("previous_recording_sk").isNotNull())
            .withColumn("gap_seconds", elapsed_seconds("previous_started_at", "started_at")))


def recording_storage_rank(fact: DataFrame) -> DataFrame:
    """Every session with storage, ranked across the whole table, with its share of the total."""
    stored = fact.where(F.col("storage_mb").isNotNull()).select("recording_sk", "studio_sk", "storage_mb")
    total = stored.agg(F.sum("storage_mb").cast("double")).scalar()
    ranked = competition_rank(stored, "storage_mb", "storage_rank", rank_type="bigint")
    return ranked.select("recording_sk", "studio_sk", "storage_mb", "storage_rank",
                         (F.col("storage_mb").cast("double") / total).alias("storage_share"))


# Jobs over a landing folder -------------------------------------------------

def signup_cohort_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosting retention by sign-up month."""
    m = Models.from_source(spark, source_dir)
    return signup_cohort_activity(m.dim_user, m.fact_recording)


def daily_active_hosts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, weekly and four-weekly distinct hosts."""
    return daily_active_hosts(Models.from_source(spark, source_dir).fact_recording)


def concurrent_recordings_peak_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak concurrent recordings per hour."""
    return concurrent_recordings_peak(Models.from_source(spark, source_dir).fact_recording)


def participant_count_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions whose reported head count disagrees with recorded participants."""
    m = Models.from_source(spark, source_dir)
    return participant_count_reconciliation(m.fact_recording, m.stg_participants)


def recording_attendance_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance summary per recording."""
    return recording_attendance_summary(Models.from_source(spark, source_dir).stg_participants)


def studio_monthly_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly studio activity with running storage."""
    return studio_monthly_activity(Models.from_source(spark, source_dir).fact_recording)


def top_hosts_per_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most active hosts per country."""
    return top_hosts_per_country(Models.from_source(spark, source_dir).kpi_user_engagement)


def duration_percentiles_by_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duration percentiles per recording type."""
    return duration_percentiles_by_type(Models.from_source(spark, source_dir).fact_recording)


def host_session_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps between consecutive sessions of each host."""
    return host_session_gaps(Models.from_source(spark, source_dir).fact_recording)


def recording_storage_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-table storage rank and share of every session."""
    return recording_storage_rank(Models.from_source(spark, source_dir).fact_recording)


def studio_retention_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Studios still active N months after they were created."""
    m = Models.from_source(spark, source_dir)
    return studio_retention_cohorts(m.stg_studios, m.fact_recording)


def participant_time_by_role_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly time in sessions per participant role."""
    return participant_time_by_role_monthly(Models.from_source(spark, source_dir).stg_participants)
