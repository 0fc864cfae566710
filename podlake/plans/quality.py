"""The warehouse's data tests: the declared rule set and the named checks.

The rule set covers keys, required columns, enumerations, ranges and foreign
keys of the silver, gold and KPI tables, plus three table-level assertions
(negative durations, orphaned sessions, paid subscriptions without revenue).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlake.operators.checks import Rule, duplicate_values, orphan_values, run_rules
from podlake.plans.models import CheckpointedModels, Models

# Documented enumeration values.
PLANS = ("free", "standard", "pro", "business", "enterprise", "unknown")
STATES = ("active", "churned", "trial", "unknown")
KINDS = ("audio", "video", "screen", "unknown")
ROLES = ("host", "guest", "producer")
CYCLES = ("monthly", "annual", "unknown")
TIERS = ("Tier 1", "Tier 2", "Tier 3", "Tier 4", "Free")
BUCKETS = ("short", "medium", "long")

DAY_SECONDS = 86400


def _key(table: str, column: str) -> list[Rule]:
    return [Rule(table, column, "not_null"), Rule(table, column, "unique")]


def _nn(table: str, *columns: str) -> list[Rule]:
    return [Rule(table, c, "not_null") for c in columns]


def _in(table: str, column: str, values) -> Rule:
    return Rule(table, column, "accepted_values", values=tuple(values))


def _range(table: str, column: str, low, high) -> Rule:
    return Rule(table, column, "between", low=low, high=high)


RULES: list[Rule] = [
    *_key("stg_users", "user_sk"), *_key("stg_users", "user_nk"),
    *_nn("stg_users", "email", "plan_type", "plan_status", "created_at"),
    _in("stg_users", "plan_type", PLANS), _in("stg_users", "plan_status", STATES),

    *_key("stg_studios", "studio_sk"), *_key("stg_studios", "studio_nk"),
    *_nn("stg_studios", "user_sk"), _in("stg_studios", "plan_type", PLANS),
    Rule("stg_studios", "user_sk", "relationships", parent=("stg_users", "user_sk")),

    *_key("stg_recordings", "recording_sk"), *_key("stg_recordings", "recording_nk"),
    *_nn("stg_recordings", "studio_sk", "host_user_sk", "recording_type", "status",
         "duration_seconds", "date_key"),
    _in("stg_recordings", "recording_type", KINDS), _in("stg_recordings", "status", ("completed",)),
    _range("stg_recordings", "duration_seconds", 0, DAY_SECONDS),
    _range("stg_recordings", "participant_count", 1, 500),

    *_key("stg_participants", "participant_sk"),
    *_nn("stg_participants", "recording_sk", "participant_role"),
    _in("stg_participants", "participant_role", ROLES),
    _range("stg_participants", "session_duration_seconds", 0, DAY_SECONDS),

    *_key("stg_subscriptions", "subscription_sk"),
    *_nn("stg_subscriptions", "user_sk", "is_active"),
    _in("stg_subscriptions", "plan_type", PLANS), _in("stg_subscriptions", "billing_cycle", CYCLES),
    _range("stg_subscriptions", "mrr_usd_normalised", 0, 100000),

    *_key("dim_user", "user_sk"), *_key("dim_user", "user_nk"),
    *_nn("dim_user", "email", "plan_type", "plan_tier", "plan_status"),
    _in("dim_user", "plan_type", PLANS), _in("dim_user", "plan_tier", TIERS),
    _in("dim_user", "plan_status", STATES), _range("dim_user", "current_mrr_usd", 0, 100000),

    *_key("dim_studio", "studio_sk"), *_key("dim_studio", "studio_nk"),

    *_key("fact_recording", "recording_sk"),
    *_nn("fact_recording", "studio_sk", "host_user_sk", "date_key", "duration_seconds",
         "participant_count", "duration_bucket", "recording_type"),
    _in("fact_recording", "duration_bucket", BUCKETS), _in("fact_recording", "recording_type", KINDS),
    _range("fact_recording", "duration_seconds", 0, DAY_SECONDS),
    _range("fact_recording", "participant_count", 1, 500),
    _range("fact_recording", "storage_mb", 0, 1000000),
    Rule("fact_recording", "studio_sk", "relationships", parent=("dim_studio", "studio_sk")),
    Rule("fact_recording", "host_user_sk", "relationships", parent=("dim_user", "user_sk")),
    Rule("fact_recording", "date_key", "relationships", parent=("dim_date", "date_key")),

    *_nn("kpi_monthly_recording_activity", "year", "year_month", "recording_type"),
    _range("kpi_monthly_recording_activity", "total_sessions", 0, 10_000_000),
    *_key("kpi_user_engagement", "user_sk"),
    _range("kpi_mrr_summary", "paying_users", 0, 10_000_000),
    _range("kpi_mrr_summary", "total_mrr_usd", 0, 100_000_000),
    *_key("kpi_studio_leaderboard", "studio_sk"),
    *_nn("kpi_studio_leaderboard", "rank_by_sessions"),
]

NOT_NULL_FACT_COLUMNS = ("recording_sk", "studio_sk", "host_user_sk", "date_key",
                         "duration_seconds", "participant_count", "duration_bucket",
                         "recording_type")

UNIQUE_KEYS = (
    ("stg_users", "user_sk"), ("stg_users", "user_nk"), ("stg_studios", "studio_sk"),
    ("stg_studios", "studio_nk"), ("stg_recordings", "recording_sk"),
    ("stg_recordings", "recording_nk"), ("stg_participants", "participant_sk"),
    ("stg_subscriptions", "subscription_sk"), ("dim_user", "user_sk"), ("dim_user", "user_nk"),
    ("dim_studio", "studio_sk"), ("dim_studio", "studio_nk"), ("fact_recording", "recording_sk"),
    ("kpi_user_engagement", "user_sk"), ("kpi_studio_leaderboard", "studio_sk"),
)

ACCEPTED_VALUES = (
    ("stg_users", "plan_type", PLANS), ("stg_users", "plan_status", STATES),
    ("stg_studios", "plan_type", PLANS), ("stg_recordings", "recording_type", KINDS),
    ("stg_recordings", "status", ("completed",)), ("stg_participants", "participant_role", ROLES),
    ("stg_subscriptions", "plan_type", PLANS), ("stg_subscriptions", "billing_cycle", CYCLES),
    ("dim_user", "plan_type", PLANS), ("dim_user", "plan_tier", TIERS),
    ("dim_user", "plan_status", STATES), ("fact_recording", "duration_bucket", BUCKETS),
    ("fact_recording", "recording_type", KINDS),
)

RELATIONSHIPS = (
    ("stg_studios", "user_sk", "stg_users", "user_sk"),
    ("fact_recording", "studio_sk", "dim_studio", "studio_sk"),
    ("fact_recording", "host_user_sk", "dim_user", "user_sk"),
    ("fact_recording", "date_key", "dim_date", "date_key"),
)

RANGES = (
    ("stg_recordings", "duration_seconds", 0, DAY_SECONDS),
    ("stg_recordings", "participant_count", 1, 500),
    ("stg_participants", "session_duration_seconds", 0, DAY_SECONDS),
    ("stg_subscriptions", "mrr_usd_normalised", 0, 100000),
    ("dim_user", "current_mrr_usd", 0, 100000),
    ("fact_recording", "duration_seconds", 0, DAY_SECONDS),
    ("fact_recording", "participant_count", 1, 500),
    ("fact_recording", "storage_mb", 0, 1000000),
    ("kpi_monthly_recording_activity", "total_sessions", 0, 10_000_000),
    ("kpi_mrr_summary", "paying_users", 0, 10_000_000),
    ("kpi_mrr_summary", "total_mrr_usd", 0, 100_000_000),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def tables_of(models: Models) -> dict[str, DataFrame]:
    names = ("stg_users", "stg_studios", "stg_recordings", "stg_participants", "stg_subscriptions",
             "dim_date", "dim_user", "dim_studio", "fact_recording",
             "kpi_monthly_recording_activity", "kpi_user_engagement", "kpi_mrr_summary",
             "kpi_churned_users", "kpi_studio_leaderboard")
    return {n: getattr(models, n) for n in names}


def not_null_counts(fact: DataFrame) -> DataFrame:
    """Missing values per required fact column, one row per column."""
    counts = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL_FACT_COLUMNS])
    stack = ", ".join(f"'{c}', `{c}`" for c in NOT_NULL_FACT_COLUMNS)
    return (counts.selectExpr(f"stack({len(NOT_NULL_FACT_COLUMNS)}, {stack}) as (column_name, failing_rows)")
            .select("column_name", F.col("failing_rows").cast("bigint").alias("failing_rows"),
                    (F.col("failing_rows") == 0).alias("passed")))


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring more than once, per checked table column."""
    return _union([duplicate_values(tables[t], c).select(
        F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
        F.col(c).cast("string").alias("value"), "occurrences") for t, c in UNIQUE_KEYS])


def accepted_value_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Enumeration values outside their documented sets, with counts."""
    return _union([
        tables[t].where(F.col(c).isNotNull() & ~F.col(c).isin(list(v))).groupBy(c)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(c).alias("value"), "occurrences") for t, c, v in ACCEPTED_VALUES])


def relationship_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key values with no parent row, with the number of child rows."""
    return _union([orphan_values(tables[t], c, tables[pt], pc).select(
        F.lit(t).alias("child_table"), F.lit(c).alias("child_column"),
        F.col(c).cast("string").alias("value"), "occurrences") for t, c, pt, pc in RELATIONSHIPS])


def range_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows outside each allowed numeric range; one row per rule."""
    frames = []
    for t in dict.fromkeys(r[0] for r in RANGES):
        rules = [r for r in RANGES if r[0] == t]
        counts = tables[t].agg(*[F.count_if(F.col(c).isNotNull() & ~F.col(c).between(lo, hi)).alias(f"r{i}")
                                 for i, (_t, c, lo, hi) in enumerate(rules)])
        stack = ", ".join(f"'{t}', '{c}', r{i}" for i, (_t, c, _lo, _hi) in enumerate(rules))
        frames.append(counts.selectExpr(
            f"stack({len(rules)}, {stack}) as (table_name, column_name, failing_rows)"))
    return (_union(frames).select("table_name", "column_name",
                                  F.col("failing_rows").cast("bigint").alias("failing_rows"),
                                  (F.col("failing_rows") == 0).alias("passed")))


def negative_durations(fact: DataFrame) -> DataFrame:
    """Sessions with a negative duration (end before start in the source)."""
    return fact.where(F.col("duration_seconds") < 0).select(
        "recording_sk", "recording_nk", "duration_seconds")


def orphaned_recordings(fact: DataFrame, dim_studio_df: DataFrame) -> DataFrame:
    """Sessions whose studio is NULL or missing from the studio dimension."""
    return (fact.select("recording_sk", "studio_sk")
            .join(dim_studio_df.select("studio_sk"), "studio_sk", "left_anti")
            .select("recording_sk", "studio_sk"))


def zero_paid_mrr(stg_subscriptions: DataFrame) -> DataFrame:
    """Active subscriptions on a plan other than free with revenue at or below zero."""
    return (stg_subscriptions
            .where(F.col("is_active") & (F.col("plan_type") != "free")
                   & (F.col("mrr_usd_normalised") <= 0))
            .select("subscription_sk", "user_sk", "plan_type", "mrr_usd_normalised"))


def quality_report(tables: dict[str, DataFrame], counted: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """The full data-test suite: one pass/fail line per rule and assertion.

    ``counted`` holds failing rows that were already counted while tables were written.
    """
    rules = run_rules(tables, RULES, counted)
    assertions = [
        ("negative_durations", "fact_recording", "duration_seconds",
         negative_durations(tables["fact_recording"])),
        ("orphaned_recordings", "fact_recording", "studio_sk",
         orphaned_recordings(tables["fact_recording"], tables["dim_studio"])),
        ("zero_paid_mrr", "stg_subscriptions", "mrr_usd_normalised",
         zero_paid_mrr(tables["stg_subscriptions"])),
    ]
    extra = [df.agg(F.count(F.lit(1)).alias("failing_rows")).select(
        F.lit(f"assert:{name}").alias("rule_id"), F.lit(t).alias("table_name"),
        F.lit(c).alias("column_name"), F.lit("assertion").alias("check_kind"),
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        F.when(F.col("failing_rows") == 0, "pass").otherwise("fail").alias("status"))
        for name, t, c, df in assertions]
    return _union([rules, *extra])


# Jobs over a landing folder -------------------------------------------------

def check_not_null_fact_recording(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values in the fact's required columns."""
    return not_null_counts(Models.from_source(spark, source_dir).fact_recording)


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate key values across keyed tables and views."""
    return unique_key_violations(tables_of(CheckpointedModels.from_source(spark, source_dir)))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undocumented enumeration values with counts."""
    return accepted_value_violations(tables_of(CheckpointedModels.from_source(spark, source_dir)))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign keys with no parent."""
    return relationship_violations(tables_of(CheckpointedModels.from_source(spark, source_dir)))


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside allowed numeric ranges."""
    return range_violations(tables_of(CheckpointedModels.from_source(spark, source_dir)))


def check_negative_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions with negative durations."""
    return negative_durations(Models.from_source(spark, source_dir).fact_recording)


def check_orphaned_recordings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of studios missing from the studio dimension."""
    m = Models.from_source(spark, source_dir)
    return orphaned_recordings(m.fact_recording, m.dim_studio)


def check_zero_paid_mrr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active paid subscriptions without positive revenue."""
    return zero_paid_mrr(Models.from_source(spark, source_dir).stg_subscriptions)


def warehouse_quality_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole data-test suite over a build, one pass/fail line per rule."""
    return quality_report(tables_of(CheckpointedModels.from_source(spark, source_dir)))
