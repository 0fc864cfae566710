"""Publishing the session fact with rule-breaking sessions held back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlake.plans.builds import warehouse_store
from podlake.plans.incremental import KEYS
from podlake.plans.models import Models
from podlake.session import materialise
from podlake.sources.tables import TableStore

PUBLISHED, HELD_BACK = "fact_recording_published", "fact_recording_held_back"
RECORDING_TYPES = ("audio", "video", "screen", "unknown")


def with_broken_rules(fact: DataFrame, studios: DataFrame, users: DataFrame) -> DataFrame:
    """The fact with ``broken_rules``: the names of the rules that a session breaks, joined by commas.

    A session needs a known studio and host, a date in the calendar, and a
    plausible duration, head count, storage size (which may be missing) and type.
    """
    known = lambda rows, key, column, flag: rows.select(F.col(key).alias(column)).distinct().withColumn(flag, F.lit(True))
    within = lambda column, low, high: F.coalesce(F.col(column).between(low, high), F.lit(False))
    keeps = {
        "studio": F.isnotnull("_studio"), "host": F.isnotnull("_host"), "date": within("date_key", 20200101, 20301231),
        "duration": within("duration_seconds", 0, 86_400), "participants": within("participant_count", 1, 500),
        "storage": F.isnull("storage_mb") | within("storage_mb", 0, 1_000_000),
        "type": F.coalesce(F.col("recording_type").isin(*RECORDING_TYPES), F.lit(False))}
    broken = F.concat_ws(",", *[F.when(~kept, F.lit(rule)) for rule, kept in keeps.items()])
    return (fact.join(known(studios, "studio_sk", "studio_sk", "_studio"), "studio_sk", "left")
            .join(known(users, "user_sk", "host_user_sk", "_host"), "host_user_sk", "left")
            .select(*[fact[c] for c in fact.columns], broken.alias("broken_rules")))


def publish_fact(store: TableStore, fact: DataFrame, studios: DataFrame, users: DataFrame) -> DataFrame:
    """Write sessions that break nothing as the published fact and the others as a quarantine; returns the latter."""
    checked, key = materialise(with_broken_rules(fact, studios, users)), KEYS["fact_recording"]
    held_back = store.write(HELD_BACK, checked.where("broken_rules <> ''"), key=key)
    store.write(PUBLISHED, checked.where("broken_rules = ''").drop("broken_rules"), key=key)
    return held_back


def publish_fact_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the checked sessions and list those held back."""
    models = Models.from_source(spark, source_dir)
    held_back = publish_fact(warehouse_store(spark, source_dir), models.fact_recording, models.stg_studios, models.stg_users)
    return held_back.select("recording_sk", "recording_nk", "broken_rules")
