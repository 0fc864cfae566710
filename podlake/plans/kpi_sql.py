"""Reference SQL (DuckDB) for the five KPI views."""

from __future__ import annotations

from podlake.plans.gold_sql import with_star
from podlake.plans.silver_sql import TODAY
from podlake.plans.sqlref import cents, half_up_div, scaled

MONTHLY_RECORDING_ACTIVITY_BODY = f"""
select d.year, d.month_num, d.month_name, d.year_month, f.recording_type,
  count(distinct f.recording_sk) as total_sessions,
  count(distinct f.host_user_sk) as unique_hosts,
  count(distinct f.studio_sk) as active_studios,
  cast(sum(f.participant_count) as bigint) as total_participants,
  case when count(f.duration_minutes) > 0 then {scaled(half_up_div(
      'sum(' + cents('f.duration_minutes') + ')', '10 * count(f.duration_minutes)'),
      1, 'decimal(24,1)')} end as avg_duration_minutes,
  {scaled(half_up_div(
      'cast(2 * quantile_cont(cast(' + cents('f.duration_minutes') + ' as bigint), 0.5) as hugeint)',
      '20'), 1, 'decimal(24,1)')} as median_duration_minutes,
  cast(sum(f.storage_mb) as decimal(20,2)) as total_storage_mb,
  {scaled(half_up_div('sum(' + cents('f.storage_mb') + ')', '1024'), 2, 'decimal(20,2)')}
    as total_storage_gb
from fact_recording f join dim_date d on d.date_key = f.date_key
group by all"""

MONTHLY_RECORDING_ACTIVITY_SQL = with_star(MONTHLY_RECORDING_ACTIVITY_BODY, "fact_recording", "dim_date")

_HOST_TOTALS = f"""
select host_user_sk as user_sk, count(distinct recording_sk) as sessions,
  sum({cents('duration_minutes')}) as minute_cents, sum(participant_count) as heads,
  count(participant_count) as head_rows, max(started_at) as last_session_at
from fact_recording group by 1"""

USER_ENGAGEMENT_BODY = f"""
select u.user_sk, u.user_nk, u.email, u.display_name, u.plan_tier, u.plan_type, u.country_code,
  u.current_mrr_usd, cast(coalesce(t.sessions, 0) as bigint) as lifetime_sessions,
  coalesce({scaled(half_up_div('t.minute_cents', '10'), 1, 'decimal(30,1)')},
    cast(0 as decimal(30,1))) as total_minutes_recorded,
  case when t.head_rows > 0 then {scaled(half_up_div('10 * t.heads', 't.head_rows'), 1,
      'decimal(24,1)')} end as avg_participants_per_session,
  t.last_session_at,
  cast(date_diff('day', cast(t.last_session_at as date), {TODAY}) as integer)
    as days_since_last_session
from dim_user u left join ({_HOST_TOTALS}) t on t.user_sk = u.user_sk"""

USER_ENGAGEMENT_SQL = with_star(USER_ENGAGEMENT_BODY, "dim_user", "fact_recording")

MRR_SUMMARY_BODY = f"""
select plan_type, active_billing_cycle as billing_cycle, plan_tier, country_code,
  count(distinct user_sk) as paying_users,
  cast(sum(current_mrr_usd) as decimal(20,2)) as total_mrr_usd,
  {scaled(half_up_div('sum(' + cents('current_mrr_usd') + ')', 'count(current_mrr_usd)'), 2,
          'decimal(20,2)')} as arpu_usd,
  cast(sum(current_mrr_usd) * 12 as decimal(22,2)) as arr_usd_estimate
from dim_user where plan_status = 'active' and current_mrr_usd > 0
group by all"""

MRR_SUMMARY_SQL = with_star(MRR_SUMMARY_BODY, "dim_user")

CHURNED_USERS_SQL = with_star(f"""
select u.user_sk, u.email, u.display_name, u.plan_tier, u.country_code,
  s.plan_type as churned_plan, s.mrr_usd_normalised as lost_mrr_usd, s.end_date as churn_date,
  s.cancellation_reason, cast(date_diff('day', s.end_date, {TODAY}) as integer) as days_since_churn,
  cast(coalesce(e.lifetime_sessions, 0) as bigint) as lifetime_sessions,
  coalesce(e.total_minutes_recorded, cast(0 as decimal(30,1))) as total_minutes_recorded
from stg_subscriptions s
join dim_user u on u.user_sk = s.user_sk
left join ({USER_ENGAGEMENT_BODY}) e on e.user_sk = s.user_sk
where not s.is_active and s.end_date >= {TODAY} - interval 90 day
  and s.cancellation_reason is not null""", "stg_subscriptions", "dim_user", "fact_recording")

STUDIO_LEADERBOARD_BODY = f"""
select * from (
select d.studio_sk, d.studio_nk, d.studio_name, d.owner_email, d.owner_name, d.owner_plan_tier,
  d.country_code, cast(coalesce(t.sessions, 0) as bigint) as total_sessions,
  cast(coalesce(t.minutes, 0) as decimal(30,2)) as total_minutes,
  case when t.minute_rows > 0 then {scaled(half_up_div('t.minute_cents', '10 * t.minute_rows'),
      1, 'decimal(24,1)')} end as avg_session_minutes,
  cast(coalesce(t.storage, 0) as decimal(20,2)) as total_storage_mb,
  {scaled(half_up_div('coalesce(' + cents('t.storage') + ', 0)', '1024'), 2, 'decimal(20,2)')}
    as total_storage_gb,
  t.last_session_at,
  cast(rank() over (order by coalesce(t.sessions, 0) desc) as integer) as rank_by_sessions,
  cast(rank() over (order by coalesce(t.storage, 0) desc) as integer) as rank_by_storage
from dim_studio d left join (
  select studio_sk, count(distinct recording_sk) as sessions, sum(duration_minutes) as minutes,
    sum({cents('duration_minutes')}) as minute_cents, count(duration_minutes) as minute_rows,
    sum(storage_mb) as storage, max(started_at) as last_session_at
  from fact_recording group by 1) t on t.studio_sk = d.studio_sk)"""

STUDIO_LEADERBOARD_SQL = with_star(STUDIO_LEADERBOARD_BODY, "dim_studio", "fact_recording")

KPI_CTES = [
    ("kpi_monthly_recording_activity", MONTHLY_RECORDING_ACTIVITY_BODY,
     ("fact_recording", "dim_date")),
    ("kpi_user_engagement", USER_ENGAGEMENT_BODY, ("dim_user", "fact_recording")),
    ("kpi_mrr_summary", MRR_SUMMARY_BODY, ("dim_user",)),
    ("kpi_studio_leaderboard", STUDIO_LEADERBOARD_BODY, ("dim_studio", "fact_recording")),
]


def with_kpis(body: str, star: tuple[str, ...], kpis: tuple[str, ...]) -> str:
    """A query over star tables and KPI views, all defined inline."""
    needed = set(star)
    for name, _sql, deps in KPI_CTES:
        if name in kpis:
            needed.update(deps)
    inner = [(n, s) for n, s, _d in KPI_CTES if n in kpis]
    kpi_part = ",\n".join(f"{n} as (\n{s}\n)" for n, s in inner)
    return with_star(("with " + kpi_part + "\n" + body) if inner else body, *sorted(needed))
