"""Churn risk: learn from usage which subscribed accounts end with no active subscription.

A Spark ML pipeline (one-hot plan and country features, numeric engagement
features with missing-value indicators, gradient-boosted trees) is trained on
accounts outside the holdout and scores every subscribed account. Only usage
and profile columns are features; nothing derived from subscriptions is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlake.plans.models import Models
from podlake.plans.silver import today
from podlake.session import materialise

HOLDOUT_SUFFIXES = ("c", "d", "e", "f")
CATEGORICAL = ("plan_type", "plan_tier", "plan_status", "country_code")
NUMERIC = ("lifetime_sessions", "total_minutes_recorded", "avg_participants_per_session",
           "days_since_last_session", "account_age_days")


def churn_population(dim_user_df: DataFrame, engagement: DataFrame,
                     stg_subscriptions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Subscribed accounts with their label, holdout flag and features."""
    labels = (stg_subscriptions.groupBy("user_sk")
              .agg(F.max(F.col("is_active").cast("int")).alias("_any_active")))
    usage = engagement.select("user_sk", "lifetime_sessions",
                              F.col("total_minutes_recorded").cast("double").alias("total_minutes_recorded"),
                              F.col("avg_participants_per_session").cast("double")
                              .alias("avg_participants_per_session"),
                              F.col("days_since_last_session").cast("double")
                              .alias("days_since_last_session"))
    profile = dim_user_df.select(
        "user_sk", *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
        F.datediff(today(as_of), F.col("created_at").cast("date")).cast("double").alias("account_age_days"))
    return (profile.join(labels, "user_sk").join(usage, "user_sk", "left")
            .withColumn("label", (1 - F.col("_any_active")).cast("int"))
            .withColumn("is_holdout", F.substring("user_sk", -1, 1).isin(list(HOLDOUT_SUFFIXES)))
            .drop("_any_active"))


def _features(df: DataFrame) -> DataFrame:
    out = df
    for c in NUMERIC:
        out = (out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double"))
               .withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(-1.0))))
    return out


def churn_pipeline(max_iter: int = 15, max_depth: int = 4, seed: int = 7) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[*NUMERIC, *[f"{c}_missing" for c in NUMERIC], *[f"{c}_vec" for c in CATEGORICAL]],
        outputCol="features")
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter,
                          maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def churn_risk_scores(dim_user_df: DataFrame, engagement: DataFrame, stg_subscriptions: DataFrame,
                      as_of: dt.datetime) -> DataFrame:
    """Churn score in [0, 1] for every subscribed account, trained outside the holdout."""
    population = _features(churn_population(dim_user_df, engagement, stg_subscriptions, as_of))
    population = materialise(population)
    model = churn_pipeline().fit(population.where(~F.col("is_holdout")))
    scored = model.transform(population)
    return scored.select("user_sk", "label", "is_holdout",
                         vector_to_array("probability")[1].cast("double").alias("churn_score"))


def holdout_auc(scores: DataFrame) -> float | None:
    """Area under the ROC curve of the holdout accounts' scores."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    holdout = scores.where(F.col("is_holdout")).select(
        F.col("churn_score").alias("rawPrediction"), F.col("label").cast("double").alias("label"))
    if holdout.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(holdout)


def churn_risk_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn scores of subscribed accounts."""
    m = Models.from_source(spark, source_dir)
    return churn_risk_scores(m.dim_user, m.kpi_user_engagement, m.stg_subscriptions, m.as_of)
