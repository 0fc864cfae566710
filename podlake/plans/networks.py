"""Account networks: collaboration components and guest-to-host influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlake.operators.graph import bipartite_components, pagerank
from podlake.plans.models import Models

DAMPING = 0.85


def collaboration_components(stg_participants: DataFrame) -> DataFrame:
    """Accounts grouped into networks linked, directly or not, by shared recordings.

    Accounts and recordings form a bipartite graph, so a webinar with a huge
    audience is one group key rather than a quadratic set of account pairs.
    """
    members = stg_participants.where(F.col("user_sk").isNotNull()).select("user_sk", "recording_sk")
    labels = bipartite_components(members, "user_sk", "recording_sk")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select("user_sk", F.col("component").alias("component_id"), "component_size"))


def guest_host_edges(stg_participants: DataFrame, fact: DataFrame) -> DataFrame:
    """Weighted edges from each non-host participant account to the session's host."""
    hosts = fact.select("recording_sk", F.col("host_user_sk").alias("dst"))
    return (stg_participants
            .where(F.col("user_sk").isNotNull() & (F.col("participant_role") != "host"))
            .select("recording_sk", F.col("user_sk").alias("src"))
            .join(hosts, "recording_sk")
            .where(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def user_pagerank(stg_participants: DataFrame, fact: DataFrame) -> DataFrame:
    """PageRank of accounts in the guest-to-host graph."""
    ranks = pagerank(guest_host_edges(stg_participants, fact), damping=DAMPING)
    return ranks.select(F.col("node").alias("user_sk"), F.col("rank").cast("double").alias("rank"))


# Jobs over a landing folder -------------------------------------------------

def collaboration_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collaboration networks of accounts."""
    return collaboration_components(Models.from_source(spark, source_dir).stg_participants)


def user_pagerank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Influence score of accounts in the guest-to-host graph."""
    m = Models.from_source(spark, source_dir)
    return user_pagerank(m.stg_participants, m.fact_recording)
