"""The warehouse's tables as one lazily defined model graph.

``Models`` wires landing tables through silver, the star schema and the KPIs.
Nothing runs until a DataFrame is used, so a single KPI is one Catalyst plan
from the raw scans, with columns pruned all the way down.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from podlake.plans import gold, kpi, silver
from podlake.session import run_clock, stored
from podlake.sources.calendar import date_spine
from podlake.sources.raw import Landing, read_landing


class Models:
    """Silver, gold and KPI tables derived from one set of landing tables."""

    def __init__(self, spark: SparkSession, landing: Landing, as_of: dt.datetime):
        self.spark = spark
        self.landing = landing
        self.as_of = as_of

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str,
                    as_of: dt.datetime | None = None) -> "Models":
        landing = read_landing(spark, source_dir)
        clock = as_of or run_clock(spark, *landing.by_name().values())
        return cls(spark, landing, clock)

    @cached_property
    def stg_users(self) -> DataFrame:
        return silver.stg_users(self.landing.users, self.as_of)

    @cached_property
    def stg_studios(self) -> DataFrame:
        return silver.stg_studios(self.landing.studios, self.as_of)

    @cached_property
    def stg_recordings(self) -> DataFrame:
        return silver.stg_recordings(self.landing.recordings, self.as_of)

    @cached_property
    def stg_participants(self) -> DataFrame:
        return silver.stg_participants(self.landing.participants, self.as_of)

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return silver.stg_subscriptions(self.landing.subscriptions, self.as_of)

    @cached_property
    def dim_date(self) -> DataFrame:
        return date_spine(self.spark)

    @cached_property
    def dim_user(self) -> DataFrame:
        return gold.dim_user(self.stg_users, self.stg_subscriptions, self.as_of)

    @cached_property
    def dim_studio(self) -> DataFrame:
        return gold.dim_studio(self.stg_studios, self.dim_user, self.as_of)

    @cached_property
    def fact_recording(self) -> DataFrame:
        return gold.fact_recording(self.stg_recordings, self.as_of)

    @cached_property
    def fact_participation(self) -> DataFrame:
        return gold.fact_participation(self.stg_participants, self.fact_recording, self.as_of)

    @cached_property
    def kpi_monthly_recording_activity(self) -> DataFrame:
        return kpi.monthly_recording_activity(self.fact_recording, self.dim_date)

    @cached_property
    def kpi_user_engagement(self) -> DataFrame:
        return kpi.user_engagement(self.dim_user, self.fact_recording, self.as_of)

    @cached_property
    def kpi_mrr_summary(self) -> DataFrame:
        return kpi.mrr_summary(self.dim_user)

    @cached_property
    def kpi_churned_users(self) -> DataFrame:
        return kpi.churned_users(self.stg_subscriptions, self.dim_user, self.fact_recording,
                                 self.as_of)

    @cached_property
    def kpi_studio_leaderboard(self) -> DataFrame:
        return kpi.studio_leaderboard(self.dim_studio, self.fact_recording)


SILVER_TABLES = ("stg_users", "stg_studios", "stg_recordings", "stg_participants",
                 "stg_subscriptions")
KPI_VIEWS = ("kpi_monthly_recording_activity", "kpi_user_engagement", "kpi_mrr_summary",
             "kpi_churned_users", "kpi_studio_leaderboard")


class CheckpointedModels(Models):
    """Models whose tables are each materialised once, on first use.

    For jobs whose plans read most tables several times (the full data-test
    suite): each silver, dimension and fact table is computed
    once and written to the shared folder as Parquet, like a stored warehouse
    table, instead of being recomputed from the landing tables inside every
    branch, which then reads only its own columns. KPI views stay lazy over
    those tables.
    """


MODEL_TABLES = ("stg_users", "stg_studios", "stg_recordings", "stg_participants",
                "stg_subscriptions", "dim_date", "dim_user", "dim_studio", "fact_recording")


def _checkpointed(name: str) -> cached_property:
    def table(self) -> DataFrame:
        return stored(getattr(Models, name).func(self), name)

    table.__name__ = name
    prop = cached_property(table)
    prop.__set_name__(CheckpointedModels, name)
    return prop


for _name in MODEL_TABLES:
    setattr(CheckpointedModels, _name, _checkpointed(_name))


class StoredModels(Models):
    """Models whose silver, dimension and fact tables are read from a table store."""

    def __init__(self, spark: SparkSession, landing: Landing, as_of: dt.datetime, store):
        super().__init__(spark, landing, as_of)
        self.store = store

    def _stored(self, name: str, fallback) -> DataFrame:
        table = self.store.read(name)
        return table if table is not None else fallback()

    @cached_property
    def stg_users(self) -> DataFrame:
        return self._stored("stg_users", lambda: Models.stg_users.func(self))

    @cached_property
    def stg_studios(self) -> DataFrame:
        return self._stored("stg_studios", lambda: Models.stg_studios.func(self))

    @cached_property
    def stg_recordings(self) -> DataFrame:
        return self._stored("stg_recordings", lambda: Models.stg_recordings.func(self))

    @cached_property
    def stg_participants(self) -> DataFrame:
        return self._stored("stg_participants", lambda: Models.stg_participants.func(self))

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return self._stored("stg_subscriptions", lambda: Models.stg_subscriptions.func(self))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._stored("dim_date", lambda: Models.dim_date.func(self))

    @cached_property
    def dim_user(self) -> DataFrame:
        return self._stored("dim_user", lambda: Models.dim_user.func(self))

    @cached_property
    def dim_studio(self) -> DataFrame:
        return self._stored("dim_studio", lambda: Models.dim_studio.func(self))

    @cached_property
    def fact_recording(self) -> DataFrame:
        return self._stored("fact_recording", lambda: Models.fact_recording.func(self))
