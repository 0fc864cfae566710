"""Reference SQL (DuckDB) for the account, restatement, participation and identity jobs, written as brute force."""

from __future__ import annotations

from podlake.plans.gold_sql import with_star
from podlake.plans.silver_sql import AS_OF, stg_recordings_sql, winners_sql
from podlake.plans.sqlref import secs

USER_ENGAGEMENT_TIERS_SQL = with_star(f"""
with counted as (
  select user_sk, count(recording_sk) as sessions_30d, cast(coalesce(sum(duration_minutes), 0) as decimal(30,2)) as minutes_30d
  from stg_users left join fact_recording
    on host_user_sk = user_sk and started_at >= {AS_OF} - interval 30 day and started_at < {AS_OF}
  group by user_sk),
thirds as (select s, ntile(3) over (order by s) as third
           from (select distinct sessions_30d as s from counted where sessions_30d > 0))
select user_sk, sessions_30d, minutes_30d,
  case third when 3 then 'Power User' when 2 then 'Active' when 1 then 'Casual' else 'Dormant' end as engagement_tier
from counted left join thirds on s = sessions_30d""", "stg_users", "fact_recording")

SIGNUP_FUNNEL_MONTHLY_SQL = with_star("""
with a as (
  select strftime(created_at, '%Y-%m') as signup_month,
    user_sk in (select user_sk from stg_studios) as s1,
    user_sk in (select host_user_sk from fact_recording) as s2,
    user_sk in (select host_user_sk from fact_recording where recording_sk in
      (select recording_sk from stg_participants where participant_role = 'guest')) as s3,
    user_sk in (select user_sk from stg_subscriptions where mrr_usd_normalised > 0) as s4
  from stg_users where created_at is not null)
select signup_month, count(*) as accounts, count_if(s1) as with_studio, count_if(s1 and s2) as with_session,
  count_if(s1 and s2 and s3) as with_guest, count_if(s1 and s2 and s3 and s4) as paying
from a group by signup_month""", "stg_users", "stg_studios", "fact_recording", "stg_participants", "stg_subscriptions")

REVENUE_RETENTION_COHORTS_SQL = with_star("""
with s as (select *, min(date_trunc('month', start_date)) over (partition by user_sk) as cohort
           from stg_subscriptions where start_date is not null and user_sk <> md5('')),
sizes as (select cohort, count(distinct user_sk) as n,
            unnest(generate_series(cohort, timestamp '2026-07-01', interval 1 month)) as m from s group by cohort),
live as (select sizes.cohort, m, any_value(n) as n, count(distinct user_sk) as live_accounts,
           cast(coalesce(sum(mrr_usd_normalised), 0) as decimal(20,2)) as mrr_usd
         from sizes left join s on s.cohort = sizes.cohort and start_date <= last_day(m)
           and (end_date >= last_day(m) or (end_date is null and is_active))
         group by sizes.cohort, m)
select strftime(l.cohort, '%Y-%m') as cohort_month, cast(date_diff('month', l.cohort, l.m) as integer) as months_since_start,
  l.n as cohort_accounts, l.live_accounts, l.mrr_usd,
  case when f.mrr_usd > 0 then cast(l.mrr_usd as double) / cast(f.mrr_usd as double) end as revenue_retention
from live l join live f on f.cohort = l.cohort and f.m = f.cohort""", "stg_subscriptions")

MONTHLY_ACTIVITY_RESTATEMENTS_SQL = f"""
with months as (select strftime(m, '%Y-%m') as ym, m + interval 1 month as close
                from range(timestamp '2020-01-01', timestamp '2026-08-01', interval 1 month) as r(m)),
landed as (select r.* replace (ym || ' ' || raw_id as raw_id) from months join raw_recordings r on r._loaded_at < close),
known as ({stg_recordings_sql(rows="landed")}),
a as (select substr(recording_nk, 9) as id, strftime(started_at, '%Y-%m') as ym, duration_minutes as minutes
      from known where left(recording_nk, 7) = strftime(started_at, '%Y-%m')),
latest as ({stg_recordings_sql()}),
b as (select recording_nk as id, strftime(started_at, '%Y-%m') as ym, duration_minutes as minutes from latest)
select ym as year_month, count(a.id) as first_sessions, count(b.id) as current_sessions,
  count_if(a.id is null and b.id is not null) as added_sessions, count_if(b.id is null and a.id is not null) as removed_sessions,
  cast(coalesce(sum(a.minutes), 0) as decimal(30,2)) as first_minutes,
  cast(coalesce(sum(b.minutes), 0) as decimal(30,2)) as current_minutes
from months left join (a full join b using (id, ym)) using (ym) group by ym"""

FACT_PARTICIPATION_SQL = with_star(f"""
select participant_sk, p.recording_sk, studio_sk, host_user_sk, date_key, user_sk,
  case when user_sk is not null then user_sk when guest_email is not null then md5(guest_email) end as person_sk,
  participant_role, recording_type, joined_at, left_at,
  case when joined_at is not null and left_at is not null and started_at is not null and ended_at is not null then
    greatest(0, {secs("greatest(joined_at, started_at)", "least(left_at, ended_at)")}) end as attended_seconds,
  {AS_OF} as gold_loaded_at
from stg_participants p left join fact_recording f on f.recording_sk = p.recording_sk""", "stg_participants", "fact_recording")

_ADDRESS = "nullif(lower(trim({}, ' ' || chr(9) || chr(10) || chr(13))), '')"

PERSON_IDENTITIES_SQL = f"""
with recursive held as (select distinct raw_id as a, {_ADDRESS.format('email')} as x from raw_users where raw_id is not null),
reach as (select distinct a, a as b from held
          union select reach.a, h2.a from reach join held h1 on h1.a = reach.b join held h2 on h2.x = h1.x),
person as (select a, min(b) as p from reach group by a),
seen as (select distinct x from (select {_ADDRESS.format('email')} as x from raw_users
         union all select {_ADDRESS.format('guest_email')} from raw_participants) where x is not null),
found as (
  select 'account' as kind, a as identity, p from person
  union all
  select 'address', seen.x, min(p) from seen left join held on held.x = seen.x left join person on person.a = held.a group by seen.x)
select kind, identity, coalesce(p, identity) as person_id,
  case when p is null then 0 else count(*) filter (kind = 'account') over (partition by p) end as accounts,
  case when p is null then 1 else count(*) filter (kind = 'address') over (partition by p) end as addresses
from found"""

_GONE = "(select raw_id from gone)"
ERASE_ACCOUNT_DATA_SQL = f"""
with gone as (select raw_id from ({winners_sql('raw_users')}) where lower(trim(plan_status)) = 'churned'),
known as (select {_ADDRESS.format('email')} as x from raw_users where raw_id in {_GONE} and {_ADDRESS.format('email')} is not null)
select 'raw_users' as table_name, 'email' as column_name, count(*) as rows_total,
  count(email) filter (raw_id in {_GONE}) as values_erased from raw_users
union all select 'raw_users', 'display_name', count(*), count(display_name) filter (raw_id in {_GONE}) from raw_users
union all select 'raw_studios', 'studio_name', count(*), count(studio_name) filter (user_id in {_GONE}) from raw_studios
union all select 'raw_recordings', 'session_title', count(*), count(session_title) filter (host_user_id in {_GONE}) from raw_recordings
union all select 'raw_participants', 'guest_email', count(*), count(guest_email) filter (
  coalesce(user_id in {_GONE}, false) or {_ADDRESS.format('guest_email')} in (select x from known)) from raw_participants"""
