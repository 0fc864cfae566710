"""Streaming jobs over landing folders.

Each micro-batch is merged like a scheduled run's newly landed rows: they compete
with the stored winners of their ids (see :mod:`podlake.plans.incremental`). The
winner is a maximum, so the result does not depend on how rows are split into
micro-batches, on their order, or on a batch that is repeated after a failure,
and no state but the tables themselves is kept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from podlake.functions.parsing import hour_start
from podlake.plans import gold, history, incremental, kpi, silver
from podlake.session import run_clock
from podlake.sources.calendar import date_spine
from podlake.sources.raw import RAW_COLUMNS, RAW_TABLES, lasting_folder, raw_schema, read_landing
from podlake.sources.tables import TableStore


def landing_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of Parquet files read as a stream with the table's declared schema.

    ``file_glob`` picks what belongs to the table by name: files, or folders with the table's files in them.
    """
    reader: DataStreamReader = spark.readStream.schema(raw_schema(table))
    if file_glob:
        folder = f"{folder.rstrip('/')}/{{{file_glob}}}"  # in braces even a plain name is a pattern, which may match a file
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def land_files(stream: DataFrame, bronze_path: str, checkpoint: str) -> None:
    """Append every landed row, unchanged, to the bronze table; exactly once per row."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", bronze_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run_to_end(query)


def merge_stream(stream: DataFrame, checkpoint: str, merge: Callable[[DataFrame], None]) -> None:
    """Hand every micro-batch to ``merge``, which must not mind a repeated one."""
    def take(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        merge(batch)
        batch.unpersist()

    query = (stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run_to_end(query)


def stream_upsert(stream: DataFrame, table: str, store: TableStore, checkpoint: str,
                  as_of: dt.datetime, retract: bool = False, then: Callable[[], None] | None = None) -> None:
    """Keep a silver table current from a landing stream, merging each micro-batch.

    ``then`` is called after every merge, for tables that follow this one.
    """
    def merge(batch: DataFrame) -> None:
        incremental.take_rows(store, incremental.SILVER[table][0], batch, as_of)
        incremental.follow_winners(store, table, as_of, retract)
        if then is not None:
            then()

    merge_stream(stream, checkpoint, merge)


def follow_sessions(store: TableStore, as_of: dt.datetime) -> DataFrame:
    """Recompute the stored monthly KPI for the months of all sessions that changed since it last looked.

    The sessions' log tells in which month a changed one was before, so months
    that only lose sessions are corrected too, also after a stop in between.
    """
    name, source = "kpi_monthly_recording_activity", "stg_recordings"
    sessions, calendar = store.read(source), date_spine(store.spark)
    done = {source: store.version(source)}
    changed = store.changed_since(source, store.position(name, source))
    if changed is None:
        return store.write(name, kpi.monthly_recording_activity(gold.fact_recording(sessions, as_of), calendar), positions=done)
    if done[source] == store.position(name, source):
        return store.read(name)
    now = sessions.join(changed.select(F.col("id").alias("recording_nk")), "recording_nk", "left_semi").select("date_key")
    days = now.unionByName(changed.select("date_key")).distinct()
    months = F.broadcast(calendar.join(days, "date_key", "left_semi").select("year_month").distinct())
    recomputed = kpi.monthly_recording_activity(gold.fact_recording(sessions, as_of), calendar.join(months, "year_month", "left_semi"))
    kept = store.read(name).join(months, "year_month", "left_anti")
    return store.write(name, kept.unionByName(recomputed.select(*kept.columns)), positions=done)


def stream_history(stream: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Keep the stored account history current from the landing stream."""
    merge_stream(stream, checkpoint, lambda batch: history.take_versions(store, batch))


def text_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Comma-separated export files, one folder ``export_month=<month>`` per month, as a stream of text columns.

    Quoted values keep their commas, line breaks and padding, and an empty quoted
    one is not NULL. A record with too few or too many values becomes
    ``bad_record``, its text, with all columns NULL.
    """
    names = RAW_COLUMNS[table]
    schema = ", ".join(f"{c} string" for c in (*names, "bad_record", "export_month"))
    lines = (spark.readStream.schema(schema).option("header", True).option("multiLine", True).option("lineSep", "\n")
             .option("escape", '"').option("nullValue", "\u0000").option("columnNameOfCorruptRecord", "bad_record").csv(folder))
    good = F.col("bad_record").isNull()
    return lines.select(*[F.when(good, F.col(c)).alias(c) for c in names], "bad_record", "export_month",
                        F.current_timestamp().cast("timestamp_ntz").alias("_loaded_at"), F.col("_metadata.file_path").alias("_filename"))


def land_text(stream: DataFrame, bronze_path: str, checkpoint: str) -> None:
    """Append every record once to a table with good and damaged records in folders of their own."""
    query = (stream.withColumn("damaged", F.col("bad_record").isNotNull()).writeStream.format("parquet").partitionBy("damaged")
             .option("path", bronze_path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run_to_end(query)


def load_volume_partials(stream: DataFrame, table: str) -> DataFrame:
    return stream.select(F.lit(table).alias("table_name"),
                         hour_start("_loaded_at").alias("load_hour"),
                         "raw_id", "_filename")


def record_volume_batches(stream: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Store each micro-batch's per-hour counts and distinct files and ids as a part of its own.

    A batch that is repeated after a failure replaces its part, so nothing is counted twice.
    """
    hour = ["table_name", "load_hour"]

    def take(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.groupBy(hour).agg(F.count(F.lit(1)).alias("rows_landed"), F.count_if(F.col("raw_id").isNull()).alias("null_id_rows"))
        for name, part in (("landed_files", batch.select(*hour, "_filename").distinct()),
                           ("landed_ids", batch.where("raw_id is not null").select(*hour, "raw_id").distinct()), ("landed_rows", rows)):
            store.write(name, part.withColumn("_part", F.lit(epoch_id).cast("int")), parts=[epoch_id])

    query = (stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run_to_end(query)


def load_volume_result(store: TableStore) -> DataFrame:
    """Hourly landing volume from all micro-batches so far."""
    hour = ["table_name", "load_hour"]
    if not store.exists("landed_rows"):
        return store.spark.createDataFrame([], "table_name string, load_hour timestamp_ntz, rows_landed bigint, "
                                               "files bigint, null_id_rows bigint, distinct_ids bigint")
    rows = store.read("landed_rows").groupBy(hour).agg(
        F.sum("rows_landed").alias("rows_landed"), F.sum("null_id_rows").alias("null_id_rows"))
    counted = lambda name, label: store.read(name).distinct().groupBy(hour).agg(F.count(F.lit(1)).alias(label))
    return (rows.join(counted("landed_files", "files"), hour, "left").join(counted("landed_ids", "distinct_ids"), hour, "left")
            .select(*hour, "rows_landed", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"), "null_id_rows",
                    F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids")))


# Jobs over a landing folder -------------------------------------------------
#
# Tables and checkpoints lie at a fixed place for each landing folder, so every
# call goes on where the last one stopped, in whichever session that was.

def _clock(spark: SparkSession, source_dir: str) -> dt.datetime:
    return run_clock(spark, *read_landing(spark, source_dir).by_name().values())


def land_raw_recordings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the recording export files into a bronze table as untyped text."""
    root = lasting_folder(spark, "land-recordings", source_dir)
    stream = landing_stream(spark, source_dir, "raw_recordings", file_glob="raw_recordings.parquet")
    land_files(stream, f"{root}/bronze/raw_recordings", f"{root}/_checkpoints/land")
    return spark.read.schema(raw_schema("raw_recordings")).parquet(f"{root}/bronze/raw_recordings")


def _stream_silver(spark: SparkSession, source_dir: str, table: str, retract: bool) -> DataFrame:
    root = lasting_folder(spark, f"stream-{table}", source_dir)
    store = TableStore(spark, f"{root}/tables")
    raw_table = incremental.SILVER[table][0]
    stream = landing_stream(spark, source_dir, raw_table, file_glob=f"{raw_table}.parquet")
    stream_upsert(stream, table, store, f"{root}/_checkpoints/{table}", _clock(spark, source_dir), retract=retract)
    return store.read(table)


def stream_upsert_stg_recordings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed sessions kept current from the landing stream, with retraction."""
    return _stream_silver(spark, source_dir, "stg_recordings", retract=True)


def stream_upsert_stg_participants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Participants kept current from the landing stream."""
    return _stream_silver(spark, source_dir, "stg_participants", retract=False)


def stream_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly recording activity kept current from the landing stream."""
    root = lasting_folder(spark, "stream-monthly", source_dir)
    store = TableStore(spark, f"{root}/tables")
    as_of = _clock(spark, source_dir)
    stream = landing_stream(spark, source_dir, "raw_recordings", file_glob="raw_recordings.parquet")
    stream_upsert(stream, "stg_recordings", store, f"{root}/_checkpoints/monthly", as_of,
                  retract=True, then=lambda: follow_sessions(store, as_of))
    if store.exists("kpi_monthly_recording_activity"):
        return store.read("kpi_monthly_recording_activity")
    none = silver.stg_recordings(spark.createDataFrame([], raw_schema("raw_recordings")), as_of)
    return kpi.monthly_recording_activity(gold.fact_recording(none, as_of), date_spine(spark))


def stream_snapshot_users_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account history kept current from the landing stream."""
    root = lasting_folder(spark, "stream-history", source_dir)
    store = TableStore(spark, f"{root}/tables")
    stream_history(landing_stream(spark, source_dir, "raw_users", file_glob="raw_users.parquet"), store, f"{root}/_checkpoints/history")
    return history.stored_history(store)


def stream_load_volume_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing volume per table and hour from the five landing streams."""
    root = lasting_folder(spark, "stream-volume", source_dir)
    store = TableStore(spark, f"{root}/tables")
    streams = [load_volume_partials(landing_stream(spark, source_dir, t, file_glob=f"{t}.parquet"), t)
               for t in RAW_TABLES]
    record_volume_batches(reduce(lambda a, b: a.unionByName(b), streams), store, f"{root}/_checkpoints/volume")
    return load_volume_result(store)
