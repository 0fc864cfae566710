"""Reference SQL (DuckDB) for the named data checks."""

from __future__ import annotations

from podlake.plans.gold_sql import with_star
from podlake.plans.kpi_sql import with_kpis
from podlake.plans.quality import ACCEPTED_VALUES, NOT_NULL_FACT_COLUMNS, RANGES, RELATIONSHIPS, UNIQUE_KEYS

_STAR = ("stg_users", "stg_studios", "stg_recordings", "stg_participants", "stg_subscriptions",
         "dim_date", "dim_user", "dim_studio", "fact_recording")
_KPIS = ("kpi_monthly_recording_activity", "kpi_user_engagement", "kpi_mrr_summary",
         "kpi_studio_leaderboard")


def _quote(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


CHECK_NOT_NULL_FACT_RECORDING_SQL = with_star("\nunion all\n".join(
    f"select '{c}' as column_name, count_if({c} is null) as failing_rows, "
    f"count_if({c} is null) = 0 as passed from fact_recording" for c in NOT_NULL_FACT_COLUMNS),
    "fact_recording")

CHECK_UNIQUE_KEYS_SQL = with_kpis("\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, cast({c} as varchar) as value, "
    f"count(*) as occurrences from {t} where {c} is not null group by {c} having count(*) > 1"
    for t, c in UNIQUE_KEYS), _STAR, _KPIS)

CHECK_ACCEPTED_VALUES_SQL = with_star("\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, {c} as value, count(*) as occurrences "
    f"from {t} where {c} is not null and {c} not in ({_quote(v)}) group by {c}"
    for t, c, v in ACCEPTED_VALUES), *_STAR)

CHECK_RELATIONSHIPS_SQL = with_star("\nunion all\n".join(
    f"select '{t}' as child_table, '{c}' as child_column, cast({c} as varchar) as value, "
    f"count(*) as occurrences from {t} where {c} is not null "
    f"and {c} not in (select {pc} from {pt} where {pc} is not null) group by {c}"
    for t, c, pt, pc in RELATIONSHIPS), *_STAR)

CHECK_RANGES_SQL = with_kpis("\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, "
    f"count_if({c} is not null and not ({c} between {lo} and {hi})) as failing_rows, "
    f"count_if({c} is not null and not ({c} between {lo} and {hi})) = 0 as passed from {t}"
    for t, c, lo, hi in RANGES), _STAR, _KPIS)

CHECK_NEGATIVE_DURATIONS_SQL = with_star(
    "select recording_sk, recording_nk, duration_seconds from fact_recording "
    "where duration_seconds < 0", "fact_recording")

CHECK_ORPHANED_RECORDINGS_SQL = with_star(
    "select f.recording_sk, f.studio_sk from fact_recording f "
    "where f.studio_sk is null or not exists "
    "(select 1 from dim_studio d where d.studio_sk = f.studio_sk)", "fact_recording", "dim_studio")

CHECK_ZERO_PAID_MRR_SQL = with_star(
    "select subscription_sk, user_sk, plan_type, mrr_usd_normalised from stg_subscriptions "
    "where is_active and plan_type <> 'free' and mrr_usd_normalised <= 0", "stg_subscriptions")
