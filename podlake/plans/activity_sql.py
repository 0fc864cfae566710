"""Reference SQL (DuckDB) for the usage analytics, written as brute force."""

from __future__ import annotations

from podlake.plans.gold_sql import with_star
from podlake.plans.kpi_sql import with_kpis

SIGNUP_COHORT_ACTIVITY_SQL = with_star("""
with u as (
  select user_sk, strftime(created_at, '%Y-%m') as cohort_month,
    year(created_at) * 12 + month(created_at) as ci
  from dim_user where created_at is not null),
sz as (select cohort_month, count(*) as cohort_size from u group by 1),
s as (
  select u.cohort_month, year(f.started_at) * 12 + month(f.started_at) - u.ci as m,
    f.host_user_sk, f.recording_sk
  from fact_recording f join u on u.user_sk = f.host_user_sk where f.started_at is not null)
select s.cohort_month, cast(s.m as integer) as months_since_signup, sz.cohort_size,
  count(distinct s.host_user_sk) as active_users, count(distinct s.recording_sk) as sessions,
  count(distinct s.host_user_sk) / sz.cohort_size as retention
from s join sz on sz.cohort_month = s.cohort_month where s.m >= 0
group by s.cohort_month, s.m, sz.cohort_size""", "dim_user", "fact_recording")

DAILY_ACTIVE_HOSTS_SQL = with_star("""
with s as (select host_user_sk as h, cast(started_at as date) as d
           from fact_recording where started_at is not null),
days as (select cast(unnest(generate_series(min(d), max(d), interval 1 day)) as date) as day from s)
select day, count(*) filter (where d = day) as sessions_1d,
  count(distinct h) filter (where d = day) as active_hosts_1d,
  count(distinct h) filter (where d >= day - 6) as active_hosts_7d,
  count(distinct h) as active_hosts_28d
from days left join s on s.d between day - 27 and day
group by day""", "fact_recording")

CONCURRENT_RECORDINGS_PEAK_SQL = with_star("""
with s as (select started_at as st, ended_at as en from fact_recording
           where started_at is not null and ended_at is not null and ended_at > started_at),
sh as (select st, en, unnest(generate_series(date_trunc('hour', st),
         date_trunc('hour', en - interval 1 microsecond), interval 1 hour)) as h from s),
cand as (select distinct h, h as t from sh union select distinct h, st as t from sh where st >= h),
lvl as (select c.h, c.t, count(*) as n from cand c
        join sh on sh.h = c.h and sh.st <= c.t and c.t < sh.en group by c.h, c.t)
select o.h as hour_start, o.cnt as sessions_overlapping,
  cast(coalesce(p.peak, 0) as bigint) as peak_concurrent
from (select h, count(*) as cnt from sh group by h) o
left join (select h, max(n) as peak from lvl group by h) p on p.h = o.h""", "fact_recording")

PARTICIPANT_COUNT_RECONCILIATION_SQL = with_star("""
select f.recording_sk, f.participant_count as reported_participants,
  coalesce(c.n, 0) as counted_participants,
  coalesce(c.n, 0) - f.participant_count as difference
from fact_recording f
left join (select recording_sk, count(distinct participant_sk) as n from stg_participants
           group by 1) c on c.recording_sk = f.recording_sk
where f.participant_count is null or f.participant_count <> coalesce(c.n, 0)""",
    "fact_recording", "stg_participants")

RECORDING_ATTENDANCE_SUMMARY_SQL = with_star("""
select recording_sk, count(*) as participants,
  count_if(participant_role = 'host') as hosts, count_if(participant_role = 'guest') as guests,
  count_if(participant_role = 'producer') as producers,
  count_if(user_sk is null) as anonymous_guests, count(distinct user_sk) as distinct_accounts,
  cast(coalesce(sum(session_duration_seconds) filter (where session_duration_seconds >= 0), 0)
       as bigint) as total_seconds,
  avg(session_duration_seconds) filter (where session_duration_seconds >= 0) as avg_seconds
from stg_participants group by recording_sk""", "stg_participants")

STUDIO_MONTHLY_ACTIVITY_SQL = with_star("""
select *, cast(sum(storage_mb) over (partition by studio_sk order by year_month
    rows between unbounded preceding and current row) as decimal(20,2)) as cumulative_storage_mb
from (
  select studio_sk, strftime(started_at, '%Y-%m') as year_month,
    count(distinct recording_sk) as sessions,
    cast(coalesce(sum(duration_minutes), 0) as decimal(30,2)) as minutes,
    cast(coalesce(sum(storage_mb), 0) as decimal(20,2)) as storage_mb
  from fact_recording where started_at is not null group by 1, 2)""", "fact_recording")

TOP_HOSTS_PER_COUNTRY_SQL = with_kpis("""
select country_code, cast(position as integer) as position, user_sk, lifetime_sessions,
  total_minutes_recorded
from (select *, row_number() over (partition by country_code order by lifetime_sessions desc,
        total_minutes_recorded desc, user_sk asc) as position
      from kpi_user_engagement where lifetime_sessions > 0)
where position <= 10""", ("dim_user", "fact_recording"), ("kpi_user_engagement",))

DURATION_PERCENTILES_BY_TYPE_SQL = with_star("""
with v as (select recording_type, duration_seconds as d from fact_recording
           where duration_seconds is not null),
c as (select recording_type, d,
        count(*) over (partition by recording_type order by d
                       range between unbounded preceding and current row) as cum,
        count(*) over (partition by recording_type) as n from v)
select recording_type, max(n) as sessions, min(d) as min_seconds,
  min(d) filter (where cum * 100 >= n * 50) as p50_seconds,
  min(d) filter (where cum * 100 >= n * 90) as p90_seconds,
  min(d) filter (where cum * 100 >= n * 99) as p99_seconds,
  max(d) as max_seconds
from c group by recording_type""", "fact_recording")

HOST_SESSION_GAPS_SQL = with_star("""
select host_user_sk, recording_sk, started_at, previous_recording_sk, previous_started_at,
  (epoch_us(started_at) - epoch_us(previous_started_at)) // 1000000 as gap_seconds
from (select host_user_sk, recording_sk, started_at,
        lag(recording_sk) over w as previous_recording_sk,
        lag(started_at) over w as previous_started_at
      from fact_recording where started_at is not null
      window w as (partition by host_user_sk order by started_at, recording_sk))
where previous_recording_sk is not null""", "fact_recording")

RECORDING_STORAGE_RANK_SQL = with_star("""
select recording_sk, studio_sk, storage_mb,
  rank() over (order by storage_mb desc) as storage_rank,
  cast(storage_mb as double) / sum(cast(storage_mb as double)) over () as storage_share
from fact_recording where storage_mb is not null""", "fact_recording")

STUDIO_RETENTION_COHORTS_SQL = with_star("""
with sizes as (select strftime(created_at, '%Y-%m') as m, count(*) as n from stg_studios where created_at is not null group by 1),
hosted as (select strftime(s.created_at, '%Y-%m') as m, f.studio_sk, f.recording_sk,
    date_diff('month', date_trunc('month', s.created_at), date_trunc('month', f.started_at)) as later
  from fact_recording f join stg_studios s using (studio_sk) where s.created_at is not null and f.started_at is not null)
select hosted.m as cohort_month, cast(later as integer) as months_since_creation, any_value(n) as cohort_size,
  count(distinct studio_sk) as active_studios, count(distinct recording_sk) as sessions,
  count(distinct studio_sk) / any_value(n) as retention
from hosted join sizes on sizes.m = hosted.m where later >= 0 group by 1, 2""", "stg_studios", "fact_recording")

PARTICIPANT_TIME_BY_ROLE_MONTHLY_SQL = with_star("""
select strftime(joined_at, '%Y-%m') as year_month, participant_role, count(*) as participations,
  count(distinct recording_sk) as sessions,
  cast(coalesce(sum(session_duration_seconds) filter (session_duration_seconds >= 0), 0) as bigint) as total_seconds,
  avg(session_duration_seconds) filter (session_duration_seconds >= 0) as avg_seconds
from stg_participants where joined_at is not null group by 1, 2""", "stg_participants")
