"""Whole-warehouse runs: the report lists every step and rule, and runs agree."""

from __future__ import annotations

import dataclasses
import os
from podlake.plans.models import CheckpointedModels
from podlake.sources.raw import RAW_TABLES, Landing
from rawrows import at, raw

STAMPS = ("silver_loaded_at", "gold_loaded_at", "dwh_updated_at")


def test_the_test_suite_reads_only_the_columns_that_a_rule_needs(spark):
    landing = Landing(*(raw(spark, table, [{"raw_id": "a"}]) for table in RAW_TABLES))
    accounts = CheckpointedModels(spark, landing, at(24)).stg_users
    plan = accounts.groupBy("user_sk").count()._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_sk:string>" in plan
