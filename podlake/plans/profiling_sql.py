"""Reference SQL (DuckDB) for the landing-table profiles."""

from __future__ import annotations

from podlake.plans.profiling import FRESHNESS_HOURS, ID_COLUMNS, PARSED_COLUMNS
from podlake.plans.silver_sql import AS_OF, BUSINESS_TIME, winners_sql
from podlake.plans.sqlref import date, dec, num, title, ts

_TABLES = ("raw_users", "raw_studios", "raw_recordings", "raw_participants", "raw_subscriptions")
_LATE_TABLES = ("raw_users", "raw_studios", "raw_recordings", "raw_subscriptions")
_PARSE = {"timestamp": ts, "date": date, "whole": num, "money": dec}

LATEST_RAW_VERSIONS_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, raw_id, _versions as version_count, "
    f"_loaded_at as winner_loaded_at, _filename as winner_filename, "
    f"_bt as winner_business_time from ({winners_sql(t)})" for t in _TABLES)

SURROGATE_KEY_MAP_SQL = (
    "select distinct entity, natural_key, md5(natural_key) as surrogate_key from (\n"
    + "\nunion all\n".join(f"select '{e}' as entity, {c} as natural_key from {t} "
                           f"where {c} is not null" for t, c, e in ID_COLUMNS)
    + ")")

RAW_PARSE_PROFILE_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, count(*) as rows_total, "
    f"count_if({c} is null) as null_count, count_if(trim({c}) = '') as blank_count, "
    f"count(*) - count_if({c} is null) - count_if(trim({c}) = '') "
    f"- count_if({_PARSE[r](c)} is not null) as invalid_count, "
    f"count_if({_PARSE[r](c)} is not null) as parsed_count from {t}"
    for t, c, r in PARSED_COLUMNS)

NORMALIZE_DISPLAY_NAMES_SQL = f"""
select display_name, {title('display_name')} as name_title
from (select distinct display_name from raw_users)"""


def _late(t: str) -> str:
    return f"""
select '{t}' as table_name, a.raw_id, a._loaded_at as loaded_at, a.bt as business_time,
  max(b.bt) as newest_seen
from (select row_number() over () as rid, raw_id, _loaded_at, {BUSINESS_TIME[t]} as bt
      from {t} where raw_id is not null and {BUSINESS_TIME[t]} is not null) a
join (select raw_id, _loaded_at, {BUSINESS_TIME[t]} as bt
      from {t} where raw_id is not null and {BUSINESS_TIME[t]} is not null) b
  on a.raw_id = b.raw_id and b._loaded_at < a._loaded_at
group by a.rid, a.raw_id, a._loaded_at, a.bt
having max(b.bt) > a.bt"""


LATE_VERSION_ROWS_SQL = "\nunion all\n".join(_late(t) for t in _LATE_TABLES)


def _history(t: str) -> str:
    late = f"(select count(*) from ({_late(t)}))" if t in _LATE_TABLES else "0"
    return f"""
select '{t}' as table_name, count(*) as rows_total, count_if(raw_id is null) as null_id_rows,
  count(distinct raw_id) as distinct_ids,
  (select coalesce(max(n), 0) from (select count(*) as n from {t} where raw_id is not null
     group by raw_id)) as max_versions,
  count(*) - (select count(*) from (select distinct * from {t})) as duplicate_rows,
  cast({late} as bigint) as late_rows
from {t}"""


VERSION_HISTORY_PROFILE_SQL = "\nunion all\n".join(_history(t) for t in _TABLES)

LOAD_GAPS_SQL = "\nunion all\n".join(f"""
select '{t}' as table_name, prev as gap_start, t as gap_end,
  ((epoch_us(t) - epoch_us(prev)) // 1000000) as gap_seconds
from (select t, lag(t) over (order by t) as prev from (select distinct _loaded_at as t from {t}))
where prev is not null and ((epoch_us(t) - epoch_us(prev)) // 1000000) > {w * 3600}"""
    for t, (w, _e) in FRESHNESS_HOURS.items())

SOURCE_FRESHNESS_SQL = "\nunion all\n".join(f"""
select '{t}' as table_name, max(_loaded_at) as max_loaded_at,
  ((epoch_us({AS_OF}) - epoch_us(max(_loaded_at))) // 1000000) as age_seconds,
  {w} as warn_after_hours, {e} as error_after_hours,
  case when ((epoch_us({AS_OF}) - epoch_us(max(_loaded_at))) // 1000000) > {e * 3600} then 'error'
       when ((epoch_us({AS_OF}) - epoch_us(max(_loaded_at))) // 1000000) > {w * 3600} then 'warn'
       else 'pass' end as status
from {t}""" for t, (w, e) in FRESHNESS_HOURS.items())
