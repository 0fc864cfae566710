"""Silver, gold and KPI rules on small hand-made landing rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from podlake.plans import gold, kpi, silver
from podlake.plans.quality import zero_paid_mrr

from rawrows import at, raw

AS_OF = dt.datetime(2026, 8, 2)


def test_newer_business_time_wins_over_later_load(spark):
    df = raw(spark, "raw_users", [
        {"raw_id": "u1", "email": "new@x.io", "updated_at": "2024-05-01T00:00:00", "_loaded_at": at(0)},
        {"raw_id": "u1", "email": "old@x.io", "updated_at": "2024-04-01T00:00:00", "_loaded_at": at(5)},
        {"raw_id": "u2", "email": "valid@x.io", "updated_at": "2024-04-01T00:00:00", "_loaded_at": at(0)},
        {"raw_id": "u2", "email": "junk@x.io", "updated_at": "TBD", "_loaded_at": at(5)},
        {"raw_id": "u3", "email": "first@x.io", "updated_at": "2024-04-01T00:00:00", "_loaded_at": at(0)},
        {"raw_id": "u3", "email": "second@x.io", "updated_at": "2024-04-01T00:00:00", "_loaded_at": at(1)},
        {"raw_id": None, "email": "nobody@x.io"},
    ])
    got = {r.user_nk: r.email for r in silver.stg_users(df, AS_OF).collect()}
    assert got == {"u1": "new@x.io", "u2": "valid@x.io", "u3": "second@x.io"}


def test_user_text_rules(spark):
    df = raw(spark, "raw_users", [
        {"raw_id": "u1", "email": " A@X.IO ", "display_name": "mary-jane o'NEIL j.r.",
         "plan_type": None, "plan_status": "Active", "country_code": " de "},
        {"raw_id": "u2", "email": " ", "display_name": " ", "plan_type": " Pro", "country_code": " "},
    ])
    rows = {r.user_nk: r for r in silver.stg_users(df, AS_OF).collect()}
    assert rows["u1"].user_sk == "e4774cdda0793f86414e8b9140bb6db4"
    assert (rows["u1"].email, rows["u1"].display_name) == ("a@x.io", "Mary-Jane O'neil J.R.")
    assert (rows["u1"].plan_type, rows["u1"].plan_status, rows["u1"].country_code) == ("unknown", "active", "DE")
    assert (rows["u2"].email, rows["u2"].display_name, rows["u2"].plan_type, rows["u2"].country_code) == \
        ("", None, " pro", None)


def test_recordings_keep_only_exactly_completed_winners(spark):
    df = raw(spark, "raw_recordings", [
        {"raw_id": "r1", "status": "completed", "ended_at": "2024-01-01T01:00:00", "_loaded_at": at(0)},
        {"raw_id": "r1", "status": "failed", "ended_at": "2024-01-01T02:00:00", "_loaded_at": at(1)},
        {"raw_id": "r2", "status": "Completed", "ended_at": "2024-01-01T01:00:00"},
        {"raw_id": "r3", "status": "completed", "started_at": "2024-01-01T23:30:00-05:00",
         "ended_at": "2024-01-01T23:31:00-05:00", "duration_seconds": "12.5", "storage_mb": "1.005"},
        {"raw_id": "r4", "status": "completed", "started_at": "2024-01-01T00:01:00",
         "ended_at": "2024-01-01T00:00:00", "duration_seconds": "n/a", "storage_mb": "1,000"},
    ])
    rows = {r.recording_nk: r for r in silver.stg_recordings(df, AS_OF).collect()}
    assert set(rows) == {"r3", "r4"}
    assert (rows["r3"].duration_seconds, rows["r3"].duration_minutes) == (13, Decimal("0.22"))
    assert (rows["r3"].storage_mb, rows["r3"].date_key) == (Decimal("1.01"), 20240101)
    assert rows["r3"].started_at == dt.datetime(2024, 1, 1, 23, 30)
    assert (rows["r4"].duration_seconds, rows["r4"].storage_mb) == (-60, None)


def test_participants_keep_anonymous_guests(spark):
    df = raw(spark, "raw_participants", [
        {"raw_id": "p1", "recording_id": "r1", "role": None, "joined_at": "2024-01-01T00:00:00"},
        {"raw_id": "p2", "recording_id": None, "user_id": "u1", "role": "HOST",
         "joined_at": "2024-01-01T00:00:00", "left_at": "2024-01-01T00:10:00"},
    ])
    rows = {r.participant_nk: r for r in silver.stg_participants(df, AS_OF).collect()}
    assert (rows["p1"].user_sk, rows["p1"].participant_role, rows["p1"].session_duration_seconds) == \
        (None, "guest", None)
    assert rows["p2"].recording_sk == "d41d8cd98f00b204e9800998ecf8427e"
    assert (rows["p2"].participant_role, rows["p2"].session_duration_seconds) == ("host", 600)


def test_subscription_revenue_and_active_flag(spark):
    df = raw(spark, "raw_subscriptions", [
        {"raw_id": "b1", "billing_cycle": "ANNUAL", "mrr_usd": "100.02", "end_date": None},
        {"raw_id": "b2", "mrr_usd": "10", "end_date": "2026-08-02"},
        {"raw_id": "b3", "mrr_usd": "10", "end_date": "2026-08-01"},
        {"raw_id": "b4", "mrr_usd": "10", "end_date": ""},
        {"raw_id": "b5", "end_date": "2025-01-01", "_loaded_at": at(0)},
        {"raw_id": "b5", "end_date": None, "_loaded_at": at(9)},
    ])
    rows = {r.subscription_nk: r for r in silver.stg_subscriptions(df, AS_OF).collect()}
    assert rows["b1"].mrr_usd_normalised == Decimal("8.34") and rows["b1"].is_active
    assert [rows[k].is_active for k in ("b2", "b3", "b4")] == [True, False, False]
    assert rows["b5"].end_date == dt.date(2025, 1, 1) and not rows["b5"].is_active


def test_dim_user_prefers_null_start_and_maps_tiers(spark):
    users = silver.stg_users(raw(spark, "raw_users", [
        {"raw_id": "u1", "plan_type": "business"}, {"raw_id": "u2", "plan_type": " pro"}]), AS_OF)
    subs = silver.stg_subscriptions(raw(spark, "raw_subscriptions", [
        {"raw_id": "b1", "user_id": "u1", "plan_type": "pro", "mrr_usd": "5", "start_date": "2024-01-01"},
        {"raw_id": "b2", "user_id": "u1", "plan_type": "business", "mrr_usd": "9", "start_date": None},
    ]), AS_OF)
    rows = {r.user_nk: r for r in gold.dim_user(users, subs, AS_OF).collect()}
    assert (rows["u1"].plan_tier, rows["u1"].active_plan_type, rows["u1"].current_mrr_usd) == \
        ("Tier 2", "business", Decimal("9.00"))
    assert (rows["u2"].plan_tier, rows["u2"].active_plan_type) == ("Free", None)


def test_duration_buckets(spark):
    df = spark.createDataFrame([(599,), (600,), (3599,), (3600,), (None,), (-5,)], "s bigint")
    got = [r[0] for r in df.select(gold.duration_bucket(F.col("s"))).collect()]
    assert got == ["short", "medium", "medium", "long", "short", "short"]


def test_monthly_mean_and_median_round_half_up(spark):
    rec = raw(spark, "raw_recordings", [
        {"raw_id": "r1", "status": "completed", "started_at": "2024-03-01T00:00:00",
         "duration_seconds": "62.4", "recording_type": "video"},
        {"raw_id": "r2", "status": "completed", "started_at": "2024-03-02T00:00:00",
         "duration_seconds": "75.6", "recording_type": "video"},
        {"raw_id": "r3", "status": "completed", "started_at": "2019-03-02T00:00:00",
         "duration_seconds": "60", "recording_type": "video"},
    ])
    from podlake.sources.calendar import date_spine

    fact = gold.fact_recording(silver.stg_recordings(rec, AS_OF), AS_OF)
    rows = kpi.monthly_recording_activity(fact, date_spine(spark)).collect()
    assert len(rows) == 1
    # 62 s and 76 s are 1.03 and 1.27 minutes: mean 1.15 -> 1.2, median 1.15 -> 1.2
    assert (rows[0].avg_duration_minutes, rows[0].median_duration_minutes) == (Decimal("1.2"), Decimal("1.2"))


def test_leaderboard_ranks_share_and_leave_gaps(spark):
    studios = spark.createDataFrame(
        [(f"s{i}", f"s{i}") for i in range(4)], "studio_sk string, studio_nk string")
    for c in ("studio_name", "owner_email", "owner_name", "owner_plan_tier", "country_code"):
        studios = studios.withColumn(c, F.lit(None).cast("string"))
    sessions = [("s0", 5), ("s1", 5), ("s2", 2)]
    fact = spark.createDataFrame(
        [(f"{s}-{i}", s, Decimal("1.00"), Decimal("1.00"), None) for s, n in sessions for i in range(n)],
        "recording_sk string, studio_sk string, duration_minutes decimal(20,2), storage_mb decimal(10,2), "
        "started_at timestamp_ntz")
    rows = {r.studio_sk: r for r in kpi.studio_leaderboard(studios, fact).collect()}
    assert [rows[f"s{i}"].rank_by_sessions for i in range(4)] == [1, 1, 3, 4]
    assert rows["s3"].total_sessions == 0 and rows["s3"].avg_session_minutes is None


def test_churn_window_is_inclusive_and_needs_a_reason(spark):
    users = silver.stg_users(raw(spark, "raw_users", [{"raw_id": "u1"}]), AS_OF)
    subs = silver.stg_subscriptions(raw(spark, "raw_subscriptions", [
        {"raw_id": "b1", "user_id": "u1", "end_date": "2026-05-04", "cancellation_reason": "price"},
        {"raw_id": "b2", "user_id": "u1", "end_date": "2026-05-03", "cancellation_reason": "price"},
        {"raw_id": "b3", "user_id": "u1", "end_date": "2026-06-01", "cancellation_reason": " "},
    ]), AS_OF)
    dim = gold.dim_user(users, subs, AS_OF)
    fact = gold.fact_recording(silver.stg_recordings(raw(spark, "raw_recordings", []), AS_OF), AS_OF)
    rows = kpi.churned_users(subs, dim, fact, AS_OF).collect()
    assert [(r.churn_date, r.days_since_churn, r.lifetime_sessions) for r in rows] == \
        [(dt.date(2026, 5, 4), 90, 0)]


def test_zero_paid_mrr_check(spark):
    subs = silver.stg_subscriptions(raw(spark, "raw_subscriptions", [
        {"raw_id": "b1", "plan_type": "pro", "mrr_usd": "0"},
        {"raw_id": "b2", "plan_type": "pro", "mrr_usd": None},
        {"raw_id": "b3", "plan_type": "free", "mrr_usd": "0"},
    ]), AS_OF)
    failing = zero_paid_mrr(subs).collect()
    assert [(r.plan_type, r.mrr_usd_normalised) for r in failing] == [("pro", Decimal("0.00"))]
