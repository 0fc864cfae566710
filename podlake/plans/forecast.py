"""Forecast of daily completed sessions for capacity and staffing plans.

Daily session counts come from the fact by aggregation. A linear model with a
trend, a yearly wave and day-of-week effects is fitted by Spark ML on the whole
history and projected over the coming weeks, with an 80% band from the residual spread.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlake.plans.models import Models

HORIZON_DAYS = 28
Z_80 = 1.2816


def daily_sessions(fact: DataFrame) -> DataFrame:
    """Completed sessions per start day, days without sessions included."""
    per_day = (fact.where(F.col("started_at").isNotNull())
               .groupBy(F.to_date("started_at").alias("day")).agg(F.count(F.lit(1)).alias("sessions")))
    spine = (per_day.agg(F.sequence(F.min("day"), F.max("day")).alias("d"))
             .select(F.explode("d").alias("day")))
    return (spine.join(per_day, "day", "left")
            .select("day", F.coalesce("sessions", F.lit(0)).cast("double").alias("sessions")))


def _design(df: DataFrame, origin: dt.date) -> DataFrame:
    return (df.withColumn("t", F.datediff("day", F.lit(origin)).cast("double"))
            .withColumn("year_sin", F.sin(F.col("t") * 2 * math.pi / 365.25))
            .withColumn("year_cos", F.cos(F.col("t") * 2 * math.pi / 365.25))
            .withColumn("dow", (F.dayofweek("day") - 1).cast("double")))


def session_volume_forecast(fact: DataFrame, as_of: dt.datetime, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast of completed sessions for each of the ``horizon`` days after the run date."""
    history = daily_sessions(fact).where(F.col("day") < F.lit(as_of.date()))
    start = as_of.date()
    train = _design(history, start)
    encoder = OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True)
    assembler = VectorAssembler(inputCols=["t", "year_sin", "year_cos", "dow_vec"], outputCol="features")
    enc_model = encoder.fit(train)
    train_x = assembler.transform(enc_model.transform(train)).checkpoint(eager=True)
    model = LinearRegression(featuresCol="features", labelCol="sessions", regParam=0.0).fit(train_x)
    spread = model.summary.rootMeanSquaredError
    future = (train.sparkSession.range(horizon)
              .select(F.date_add(F.lit(as_of.date()), F.col("id").cast("int")).alias("day")))
    future_x = assembler.transform(enc_model.transform(_design(future, start)))
    predicted = model.transform(future_x)
    point = F.greatest(F.col("prediction"), F.lit(0.0))
    return predicted.select(
        "day",
        F.date_format("day", "EEEE").alias("day_name"),
        point.alias("forecast_sessions"),
        F.greatest(F.col("prediction") - F.lit(Z_80 * spread), F.lit(0.0)).alias("lower_80"),
        (F.col("prediction") + F.lit(Z_80 * spread)).alias("upper_80"),
        F.lit(train_x.count()).cast("bigint").alias("training_days"))


def session_volume_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily completed-session forecast for the next four weeks."""
    m = Models.from_source(spark, source_dir)
    return session_volume_forecast(m.fact_recording, m.as_of)
