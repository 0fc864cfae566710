"""Runnable jobs for the silver tables, the star schema and the KPI views.

Each job takes a session and the folder holding the landing tables. Table jobs
replace their table in the stored warehouse and return it; KPI jobs publish a
temporary view computed on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podlake.plans.incremental import KEYS
from podlake.plans.models import Models
from podlake.sources.raw import lasting_folder
from podlake.sources.tables import TableStore


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as ``name`` without storing it; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def warehouse_store(spark: SparkSession, source_dir: str) -> TableStore:
    """The stored warehouse of one landing folder, the same in every session with the same shared folder."""
    return TableStore(spark, lasting_folder(spark, "tables", source_dir))


def _write_model(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return warehouse_store(spark, source_dir).write(name, getattr(Models.from_source(spark, source_dir), name), key=KEYS.get(name))


def build_stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean account table from its latest landed versions."""
    return _write_model(spark, source_dir, "stg_users")


def build_stg_studios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean studio table keyed to owning accounts."""
    return _write_model(spark, source_dir, "stg_studios")


def build_stg_recordings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the table of completed recording sessions."""
    return _write_model(spark, source_dir, "stg_recordings")


def build_stg_participants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the participant table, anonymous guests included."""
    return _write_model(spark, source_dir, "stg_participants")


def build_stg_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the subscription table with monthly revenue and the active flag."""
    return _write_model(spark, source_dir, "stg_subscriptions")


def build_dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the account dimension in full."""
    return _write_model(spark, source_dir, "dim_user")


def build_dim_studio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the studio dimension in full."""
    return _write_model(spark, source_dir, "dim_studio")


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the 2020-2030 calendar dimension."""
    return _write_model(spark, source_dir, "dim_date")


def build_fact_recording(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the session fact table."""
    return _write_model(spark, source_dir, "fact_recording")


def build_fact_participation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact table of who took part in which session."""
    return _write_model(spark, source_dir, "fact_participation")


def _view(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return publish_view(getattr(Models.from_source(spark, source_dir), name), name)


def kpi_monthly_recording_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, hosts, studios, participants, duration and storage per month and type."""
    return _view(spark, source_dir, "kpi_monthly_recording_activity")


def kpi_user_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime hosting activity and recency for every account."""
    return _view(spark, source_dir, "kpi_user_engagement")


def kpi_mrr_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paying accounts, MRR, ARPU and ARR by segment."""
    return _view(spark, source_dir, "kpi_mrr_summary")


def kpi_churned_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions cancelled in the last 90 days with lost revenue and usage."""
    return _view(spark, source_dir, "kpi_churned_users")


def kpi_studio_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every studio ranked by sessions and by storage."""
    return _view(spark, source_dir, "kpi_studio_leaderboard")
