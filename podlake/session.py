"""Session settings and the run clock shared by every job."""

from __future__ import annotations

import datetime as dt
import gc
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Session key that fixes the run clock (``yyyy-MM-dd HH:mm:ss``) for all jobs.
RUN_CLOCK_CONF = "podlake.as_of"

#: Settings every job relies on: UTC wall clock, ANSI casts, adaptive execution.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "podlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def parse_clock(value: str | dt.datetime) -> dt.datetime:
    """Turn a run clock given as text or datetime into a naive datetime."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime.fromisoformat(value.strip().replace("T", " "))


# Run clocks already derived in this process, keyed by plan and landed files.
_CLOCKS: dict[tuple, dt.datetime] = {}


def run_clock(spark: SparkSession, *landing: DataFrame) -> dt.datetime:
    """The run clock of a nightly build.

    ``podlake.as_of`` in the session wins. Otherwise the build runs as of the
    midnight that closes the newest landed day across the given landing tables,
    so a rerun over the same files always gives the same answer. The derived
    clock is remembered per set of landed files, so jobs over the same files
    scan the load times once; a newly landed file gives a new key.
    """
    configured = spark.conf.get(RUN_CLOCK_CONF, None)
    if configured:
        return parse_clock(configured)
    if not landing:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    key = tuple((df.semanticHash(), tuple(sorted(df.inputFiles()))) for df in landing)
    if key not in _CLOCKS:
        _CLOCKS[key] = _newest_load_midnight(landing)
    return _CLOCKS[key]


def _newest_load_midnight(landing) -> dt.datetime:
    loads = None
    for df in landing:
        part = df.select(F.col("_loaded_at").alias("t"))
        loads = part if loads is None else loads.unionByName(part)
    newest = loads.agg(F.max("t")).collect()[0][0]
    if newest is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return dt.datetime.combine(newest.date(), dt.time()) + dt.timedelta(days=1)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for written intermediate tables.

    This is the folder named by ``spark.checkpoint.dir``, the same one in every
    session; jobs never fall back to a machine-local temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that write tables")
    return folder


def fresh_run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark).rstrip('/')}/podlake/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the checkpoint folder, cutting its lineage.

    The rows are cached while the checkpoint is written, so they are computed
    once; the checkpointed result does not depend on the cache, which is then
    released.
    """
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once as Parquet to the cluster's shared folder, and read from there by every later use."""
    path = fresh_run_folder(rows.sparkSession, label)
    schema = rows.schema
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(schema).parquet(path)


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished work now.

    It does so once the driver's JVM has collected the plans that made them,
    which may take long where the driver has memory to spare and disks do not.
    """
    gc.collect()
    spark._jvm.System.gc()
