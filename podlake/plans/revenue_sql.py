"""Reference SQL (DuckDB) for the revenue and account analytics, written as brute force."""

from __future__ import annotations

from podlake.plans.gold_sql import with_star
from podlake.plans.kpi_sql import with_kpis
from podlake.plans.silver_sql import BUSINESS_TIME
from podlake.plans.sqlref import blank, enum, sk, title, ts

_MONTH_ENDS = """(select last_day(cast(unnest(generate_series(date '2020-01-01', date '2026-07-01',
  interval 1 month)) as date)) as month_end)"""

MRR_MONTH_END_SERIES_SQL = with_star(f"""
select me.month_end, count(s.subscription_sk) as active_subscriptions,
  count(distinct case when s.mrr_usd_normalised > 0 then s.user_sk end) as paying_users,
  cast(coalesce(sum(s.mrr_usd_normalised), 0) as decimal(20,2)) as mrr_usd
from {_MONTH_ENDS} me left join stg_subscriptions s
  on s.start_date <= me.month_end
  and ((s.end_date is null and s.is_active) or s.end_date >= me.month_end)
group by me.month_end""", "stg_subscriptions")

MRR_MOVEMENTS_MONTHLY_SQL = with_star(f"""
select *, cast(new_mrr_usd - churned_mrr_usd as decimal(21,2)) as net_mrr_usd from (
select strftime(me.month_end, '%Y-%m') as year_month,
  (select count(*) from stg_subscriptions s
     where strftime(s.start_date, '%Y-%m') = strftime(me.month_end, '%Y-%m')) as new_subscriptions,
  cast(coalesce((select sum(mrr_usd_normalised) from stg_subscriptions s
     where strftime(s.start_date, '%Y-%m') = strftime(me.month_end, '%Y-%m')), 0)
     as decimal(20,2)) as new_mrr_usd,
  (select count(*) from stg_subscriptions s where not s.is_active
     and strftime(s.end_date, '%Y-%m') = strftime(me.month_end, '%Y-%m')) as churned_subscriptions,
  cast(coalesce((select sum(mrr_usd_normalised) from stg_subscriptions s where not s.is_active
     and strftime(s.end_date, '%Y-%m') = strftime(me.month_end, '%Y-%m')), 0)
     as decimal(20,2)) as churned_mrr_usd
from {_MONTH_ENDS} me)""", "stg_subscriptions")

CHURN_MONTHLY_SUMMARY_SQL = with_star("""
select strftime(end_date, '%Y-%m') as year_month,
  coalesce(trim(regexp_replace(lower(cancellation_reason), '\\s+', ' ', 'g')), 'unspecified')
    as reason,
  count(*) as cancelled_subscriptions, count(distinct user_sk) as cancelling_users,
  cast(coalesce(sum(mrr_usd_normalised), 0) as decimal(20,2)) as lost_mrr_usd
from stg_subscriptions where not is_active and end_date is not null
group by 1, 2""", "stg_subscriptions")

SUBSCRIPTION_OVERLAPS_SQL = with_star("""
with s as (select user_sk, subscription_sk, start_date,
             coalesce(end_date, date '9999-12-31') as e, end_date is null as open
           from stg_subscriptions where start_date is not null
             and (end_date is not null or is_active)
             and coalesce(end_date, date '9999-12-31') >= start_date)
select a.user_sk, a.subscription_sk as subscription_a, b.subscription_sk as subscription_b,
  greatest(a.start_date, b.start_date) as overlap_start,
  case when not (a.open and b.open) then least(a.e, b.e) end as overlap_end,
  cast(case when not (a.open and b.open)
       then date_diff('day', greatest(a.start_date, b.start_date), least(a.e, b.e)) + 1 end
       as integer) as overlap_days
from s a join s b on a.user_sk = b.user_sk and a.subscription_sk < b.subscription_sk
where greatest(a.start_date, b.start_date) <= least(a.e, b.e)""", "stg_subscriptions")

_REST = ["email", "display_name", "plan_type", "plan_status", "country_code", "created_at",
         "updated_at"]

SNAPSHOT_USERS_SCD2_BODY = f"""
with r as (select *, {BUSINESS_TIME['raw_users']} as u from raw_users
           where raw_id is not null and {BUSINESS_TIME['raw_users']} is not null),
snaps as (select distinct raw_id, _loaded_at as s from r),
cand as (select snaps.s, r.*, row_number() over (partition by snaps.raw_id, snaps.s
           order by r.u desc, r._loaded_at desc, r._filename desc,
           {", ".join(f"r.{c} desc nulls last" for c in _REST)}) as pos
         from snaps join r on r.raw_id = snaps.raw_id and r._loaded_at <= snaps.s),
c1 as (select * exclude (pos), max(u) over (partition by raw_id order by s
         rows between unbounded preceding and 1 preceding) as prev from cand where pos = 1),
v as (select * from c1 where prev is null or u > prev)
select {sk('raw_id')} as user_sk, raw_id as user_nk, lower(trim(email)) as email,
  {title('display_name')} as display_name, {enum('plan_type')} as plan_type,
  {enum('plan_status')} as plan_status, upper({blank('country_code')}) as country_code,
  {ts('updated_at')} as updated_at, u as valid_from,
  lead(u) over (partition by raw_id order by u) as valid_to,
  lead(u) over (partition by raw_id order by u) is null as is_current
from v"""

SNAPSHOT_USERS_SCD2_SQL = SNAPSHOT_USERS_SCD2_BODY

USER_PLAN_CHANGES_SQL = f"""
with h as ({SNAPSHOT_USERS_SCD2_BODY})
select user_sk, changed_at, old_plan, new_plan,
  case when list_position(['free', 'standard', 'pro', 'business', 'enterprise'], old_plan) is null
         or list_position(['free', 'standard', 'pro', 'business', 'enterprise'], new_plan) is null
       then 'other'
       when list_position(['free', 'standard', 'pro', 'business', 'enterprise'], new_plan)
          > list_position(['free', 'standard', 'pro', 'business', 'enterprise'], old_plan)
       then 'upgrade' else 'downgrade' end as direction
from (select user_sk, valid_from as changed_at,
        lag(plan_type) over (partition by user_sk order by valid_from) as old_plan,
        plan_type as new_plan from h)
where old_plan is not null and old_plan <> new_plan"""

INACTIVE_PAYING_USERS_SQL = with_kpis("""
select e.user_sk, e.email, e.plan_tier, e.current_mrr_usd, e.lifetime_sessions,
  e.last_session_at, e.days_since_last_session
from kpi_user_engagement e join dim_user d on d.user_sk = e.user_sk
where d.plan_status = 'active' and e.current_mrr_usd > 0
  and (e.last_session_at is null or e.days_since_last_session > 90)""",
    ("dim_user", "fact_recording"), ("kpi_user_engagement",))

DUPLICATE_USER_EMAILS_SQL = with_star("""
select email, count(*) as accounts, list_sort(list(user_nk)) as user_nks
from stg_users
where email is not null and regexp_replace(email, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') <> ''
group by email having count(*) >= 2""", "stg_users")

GUEST_CONVERSION_SQL = with_star("""
select g.guest_email, u.user_sk, g.first_guest_at, g.guest_sessions,
  u.created_at as account_created_at, u.created_at > g.first_guest_at as converted_after_guest
from (select guest_email, min(joined_at) as first_guest_at,
        count(distinct recording_sk) as guest_sessions
      from stg_participants where user_sk is null and guest_email is not null
      group by guest_email) g
join stg_users u on u.email = g.guest_email""", "stg_participants", "stg_users")

USER_360_SQL = with_kpis("""
select d.user_sk, d.plan_tier, d.current_mrr_usd,
  (select count(*) from stg_studios s where s.user_sk = d.user_sk) as studios_owned,
  e.lifetime_sessions as hosted_sessions,
  (select count(distinct p.recording_sk) from stg_participants p
     where p.user_sk = d.user_sk and p.participant_role <> 'host') as guest_sessions,
  (select count(*) from stg_subscriptions s where s.user_sk = d.user_sk) as subscriptions,
  (select count(*) from stg_subscriptions s where s.user_sk = d.user_sk and s.is_active)
    as active_subscriptions
from dim_user d join kpi_user_engagement e on e.user_sk = d.user_sk""",
    ("dim_user", "fact_recording", "stg_studios", "stg_participants", "stg_subscriptions"),
    ("kpi_user_engagement",))
