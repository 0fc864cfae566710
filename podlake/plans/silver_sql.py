"""Reference SQL (DuckDB) for the silver tables, used by the tests as an oracle."""

from __future__ import annotations

from podlake.plans.sqlref import blank, compose, date, dec, enum, num, secs, sk, title, ts

AS_OF = "timestamp '2026-08-02 00:00:00'"
TODAY = "date '2026-08-02'"

_REST = {
    "raw_users": ["email", "display_name", "plan_type", "plan_status", "country_code",
                  "created_at", "updated_at"],
    "raw_studios": ["user_id", "studio_name", "plan_type", "created_at", "updated_at"],
    "raw_recordings": ["studio_id", "host_user_id", "session_title", "started_at", "ended_at",
                       "duration_seconds", "participant_count", "recording_type", "status",
                       "storage_mb"],
    "raw_participants": ["recording_id", "user_id", "guest_email", "role", "joined_at",
                         "left_at"],
    "raw_subscriptions": ["user_id", "plan_type", "billing_cycle", "mrr_usd", "start_date",
                          "end_date", "cancellation_reason"],
}

BUSINESS_TIME = {
    "raw_users": ts("updated_at"),
    "raw_studios": ts("updated_at"),
    "raw_recordings": ts("ended_at"),
    "raw_subscriptions": f"cast({date('end_date')} as timestamp)",
    "raw_participants": "cast(null as timestamp)",
}


def winners_sql(table: str, where: str = "true", rows: str | None = None) -> str:
    """Winning version per raw_id of a landing table (or of ``rows`` of its form), with version count and business time."""
    rest = ", ".join(f"{c} desc nulls last" for c in _REST[table])
    return f"""
select * exclude (_pos) from (
  select *, {BUSINESS_TIME[table]} as _bt,
    count(*) over (partition by raw_id) as _versions,
    row_number() over (partition by raw_id order by {BUSINESS_TIME[table]} desc nulls last,
      _loaded_at desc, _filename desc, {rest}) as _pos
  from {rows or table} where raw_id is not null and ({where})
) where _pos = 1"""


def stg_users_sql(as_of: str = AS_OF, where: str = "true") -> str:
    return f"""
select {sk('raw_id')} as user_sk, raw_id as user_nk, lower(trim(email)) as email,
  {title('display_name')} as display_name, {enum('plan_type')} as plan_type,
  {enum('plan_status')} as plan_status, upper({blank('country_code')}) as country_code,
  {ts('created_at')} as created_at, {ts('updated_at')} as updated_at,
  _loaded_at as bronze_loaded_at, {as_of} as silver_loaded_at
from ({winners_sql('raw_users', where)})"""


def stg_studios_sql(as_of: str = AS_OF) -> str:
    return f"""
select {sk('raw_id')} as studio_sk, raw_id as studio_nk, {sk('user_id')} as user_sk,
  {blank('studio_name')} as studio_name, {enum('plan_type')} as plan_type,
  {ts('created_at')} as created_at, {ts('updated_at')} as updated_at,
  _loaded_at as bronze_loaded_at, {as_of} as silver_loaded_at
from ({winners_sql('raw_studios')})"""


def stg_recordings_sql(as_of: str = AS_OF, rows: str | None = None) -> str:
    seconds = f"coalesce({num('duration_seconds')}, {secs(ts('started_at'), ts('ended_at'))})"
    return f"""
select {sk('raw_id')} as recording_sk, raw_id as recording_nk, {sk('studio_id')} as studio_sk,
  {sk('host_user_id')} as host_user_sk, {blank('session_title')} as session_title,
  {ts('started_at')} as started_at, {ts('ended_at')} as ended_at,
  cast({seconds} as bigint) as duration_seconds,
  cast(cast((2 * {seconds} * 100 + sign({seconds}) * 60) // 120 as decimal(38,0))
       * cast(0.01 as decimal(3,2)) as decimal(20,2)) as duration_minutes,
  {num('participant_count')} as participant_count,
  {enum('recording_type')} as recording_type, {enum('status')} as status,
  {dec('storage_mb')} as storage_mb,
  cast(strftime(cast({ts('started_at')} as date), '%Y%m%d') as integer) as date_key,
  _loaded_at as bronze_loaded_at, {as_of} as silver_loaded_at
from ({winners_sql('raw_recordings', rows=rows)}) where status = 'completed'"""


def stg_participants_sql(as_of: str = AS_OF) -> str:
    return f"""
select {sk('raw_id')} as participant_sk, raw_id as participant_nk,
  {sk('recording_id')} as recording_sk,
  case when user_id is not null then md5(user_id) end as user_sk,
  lower({blank('guest_email')}) as guest_email, {enum('role', 'guest')} as participant_role,
  {ts('joined_at')} as joined_at, {ts('left_at')} as left_at,
  cast({secs(ts('joined_at'), ts('left_at'))} as bigint) as session_duration_seconds,
  _loaded_at as bronze_loaded_at, {as_of} as silver_loaded_at
from ({winners_sql('raw_participants')})"""


def stg_subscriptions_sql(as_of: str = AS_OF, today: str = TODAY) -> str:
    mrr = dec("mrr_usd")
    monthly_cents = f"((2 * cast(round({mrr} * 100) as hugeint) + sign({mrr}) * 12) // 24)"
    return f"""
select {sk('raw_id')} as subscription_sk, raw_id as subscription_nk, {sk('user_id')} as user_sk,
  {enum('plan_type')} as plan_type, {enum('billing_cycle')} as billing_cycle,
  {mrr} as mrr_usd,
  case when lower(billing_cycle) = 'annual'
       then cast(cast({monthly_cents} as decimal(38,0)) * cast(0.01 as decimal(3,2)) as decimal(10,2))
       else {mrr} end as mrr_usd_normalised,
  {date('start_date')} as start_date, {date('end_date')} as end_date,
  {blank('cancellation_reason')} as cancellation_reason,
  case when end_date is null then true
       else coalesce({date('end_date')} >= {today}, false) end as is_active,
  _loaded_at as bronze_loaded_at, {as_of} as silver_loaded_at
from ({winners_sql('raw_subscriptions')})"""


STG_USERS_SQL = stg_users_sql()
STG_STUDIOS_SQL = stg_studios_sql()
STG_RECORDINGS_SQL = stg_recordings_sql()
STG_PARTICIPANTS_SQL = stg_participants_sql()
STG_SUBSCRIPTIONS_SQL = stg_subscriptions_sql()

SILVER_CTES = [
    ("stg_users", STG_USERS_SQL),
    ("stg_studios", STG_STUDIOS_SQL),
    ("stg_recordings", STG_RECORDINGS_SQL),
    ("stg_participants", STG_PARTICIPANTS_SQL),
    ("stg_subscriptions", STG_SUBSCRIPTIONS_SQL),
]


def with_silver(body: str, *names: str) -> str:
    """A query over the named silver tables, defined inline."""
    return compose([c for c in SILVER_CTES if c[0] in names], body)
