"""Held-out accuracy of the churn scores and the shape of the session forecast."""

from __future__ import annotations

from pyspark.sql import functions as F

from podlake.plans.churn import churn_risk_scores, holdout_auc
from podlake.plans.forecast import HORIZON_DAYS, session_volume_forecast
from podlake.plans.models import Models

from conftest import data_dir


def test_churn_scores_rank_holdout_accounts(spark):
    m = Models.from_source(spark, data_dir("sf0.1"))
    scores = churn_risk_scores(m.dim_user, m.kpi_user_engagement, m.stg_subscriptions, m.as_of)
    subscribed = m.stg_subscriptions.select("user_sk").distinct().join(m.dim_user, "user_sk", "left_semi")
    assert scores.count() == subscribed.count()
    assert scores.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    assert scores.where(F.col("is_holdout")).count() >= 1000
    assert holdout_auc(scores) >= 0.60


def test_forecast_covers_the_coming_weeks(spark):
    m = Models.from_source(spark, data_dir("sf0.01"))
    rows = session_volume_forecast(m.fact_recording, m.as_of).orderBy("day").collect()
    assert len(rows) == HORIZON_DAYS
    assert rows[0].day == m.as_of.date()
    assert all(0 <= r.lower_80 <= r.forecast_sessions <= r.upper_80 for r in rows)
