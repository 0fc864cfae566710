"""Merges, schema sync, history and the streaming jobs' batch-independence."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from podlake.plans import history, incremental
from podlake.plans.models import Models
from podlake.sources.raw import raw_schema, read_landing
from podlake.sources.tables import TableStore
from podlake.streaming import jobs
from podlake.testing import collect_rows

from conftest import data_dir
from rawrows import at, raw


def _user_version(user, plan, updated, loaded):
    at = lambda day: dt.datetime(2024, 1, day)
    return (user, None, None, plan, "active", None, None, at(updated).isoformat() if updated else None, at(loaded), "file")


def test_history_closes_and_opens_versions(spark, scratch):
    store = TableStore(spark, scratch)

    def take(*versions):
        history.take_versions(store, spark.createDataFrame([_user_version(*v) for v in versions], raw_schema("raw_users")))
        rows = history.stored_history(store).orderBy("user_nk", "valid_from").collect()
        return [(r.user_nk, r.plan_type, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in rows]

    assert take(("u1", "free", 1, 1), (None, "free", 1, 1), ("u3", "free", None, 1)) == [("u1", "free", 1, None, True)]
    later = take(("u1", "pro", 5, 6), ("u2", "free", 1, 6))
    assert later == [("u1", "free", 1, 5, False), ("u1", "pro", 5, None, True), ("u2", "free", 1, None, True)]
    # A repeated row, a late older version and a tie open nothing.
    assert take(("u1", "pro", 5, 6), ("u1", "team", 3, 7), ("u2", "team", 1, 8)) == later
    # The other half of a load arrives: both halves are one snapshot.
    assert take(("u2", "team", 3, 9))[-1] == ("u2", "team", 3, None, True)
    assert take(("u2", "pro", 4, 9))[-2:] == [("u2", "free", 1, 4, False), ("u2", "pro", 4, None, True)]


@pytest.mark.parametrize("portions", [2, 5])
def test_history_from_portions_in_any_order_equals_a_replay(spark, scratch, portions):
    users = read_landing(spark, data_dir("odd")).users
    store = TableStore(spark, scratch, parts=4)
    part = F.pmod(F.xxhash64("raw_id", "_filename", "updated_at"), F.lit(portions))
    for i in range(portions):  # rows of one account and of one load time lie in different portions
        history.take_versions(store, users.where(part == i))
    assert collect_rows(history.stored_history(store))[1] == collect_rows(history.snapshot_users_scd2(users))[1]


def test_a_run_that_dies_between_silver_and_fact_loses_nothing(spark, scratch):
    raw = read_landing(spark, data_dir("odd")).recordings
    until = lambda day: raw.where(F.col("_loaded_at") < day)
    day = dt.datetime(2026, 8, 1)
    store = TableStore(spark, scratch)
    for limit in ("2025-01-01", "2025-07-01"):
        incremental.upsert_silver(store, "stg_recordings", until(limit), day, retract=True)
        incremental.upsert_fact(store, day, retract=True)
    before = store.read("fact_recording").count()
    incremental.upsert_silver(store, "stg_recordings", until("2026-04-01"), day, retract=True)  # and no fact after it
    store = TableStore(spark, scratch)
    assert store.read("fact_recording").count() == before
    incremental.upsert_silver(store, "stg_recordings", until("2026-07-01"), day + dt.timedelta(days=1), retract=True)
    fact = incremental.upsert_fact(store, day + dt.timedelta(days=1), retract=True)
    rebuilt = Models(spark, read_landing(spark, data_dir("odd")).where(F.col("_loaded_at") < "2026-07-01"), day).fact_recording
    stamps = ("silver_loaded_at", "gold_loaded_at")
    assert collect_rows(fact.drop(*stamps))[1] == collect_rows(rebuilt.drop(*stamps))[1]


def test_a_retracting_merge_moves_no_stored_rows(spark, scratch):
    plans = {}

    class Watched(TableStore):
        def write(self, name, rows, *args, **how):
            plans[name] = rows._jdf.queryExecution().executedPlan().toString()
            return super().write(name, rows, *args, **how)

    store = Watched(spark, scratch)
    landed = [("kept", "completed", 0), ("gone", "completed", 0.5), ("gone", "failed", 2), ("new", "completed", 2)]
    sessions = raw(spark, "raw_recordings", [{"raw_id": key, "status": status, "_loaded_at": at(hour)} for key, status, hour in landed])
    for limit in (at(1), at(3)):
        incremental.upsert_silver(store, "stg_recordings", sessions.where(F.col("_loaded_at") < F.lit(limit)), limit, retract=True)
        incremental.upsert_fact(store, limit, retract=True)
    for name in ("stg_recordings", "fact_recording"):
        assert "Exchange" not in plans[name], name
        assert sorted((r.recording_nk, r.silver_loaded_at) for r in store.read(name).collect()) == [("kept", at(1)), ("new", at(3))]


def test_stored_parts_replace_only_themselves(spark, scratch):
    store = TableStore(spark, scratch, parts=8)
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(100)], "k string, v int")
    store.write("t", rows, key="k")
    touched = store.touched_parts(rows.where("v = 7"), "k")
    assert len(touched) == 1
    store.write("t", store.read("t", touched).withColumn("v", -F.col("v")), key="k", parts=touched,
                changed=rows.where("v = 7").select(F.col("k").alias("id")))
    again = TableStore(spark, scratch, parts=8)
    assert sorted(abs(r.v) for r in again.read("t").collect()) == list(range(100))
    assert again.read("t").where("v < 0").count() == again.read("t", touched).count() > 0
    assert again.read("t", version=1).where("v < 0").count() == 0
    assert [r.id for r in again.changed_since("t", 1).collect()] == ["k7"]
    assert all(".zstd." in file for file in again.read("t").inputFiles())
    assert again.changed_since("t", 0) is None and again.changed_since("t", 2).count() == 0


def _split_landing(spark, source, table, folder, months):
    """Write the landing table as one file per load month under ``folder``."""
    df = spark.read.schema(raw_schema(table)).parquet(f"{source}/{table}.parquet")
    by_month = df.withColumn("_month", F.date_format("_loaded_at", "yyyy-MM"))
    (by_month.where(F.col("_month").isin(list(months))).repartition("_month")
     .write.partitionBy("_month").parquet(folder))


def test_streamed_silver_equals_rebuild_across_batches_and_restarts(spark, scratch):
    source = data_dir("odd")
    models = Models.from_source(spark, source)
    days = sorted(r[0] for r in models.landing.recordings
                  .select(F.date_format("_loaded_at", "yyyy-MM")).distinct().collect())
    landing = os.path.join(scratch, "landing")
    half = len(days) // 2
    # The landing files of the first half of the months arrive before the first run.
    _split_landing(spark, source, "raw_recordings", os.path.join(landing, "early"), days[:half])
    store = TableStore(spark, os.path.join(scratch, "warehouse"))
    checkpoint = os.path.join(scratch, "checkpoint")

    def run():
        stream = spark.readStream.schema(raw_schema("raw_recordings")).option(
            "maxFilesPerTrigger", 10).option("recursiveFileLookup", "true").parquet(landing)
        jobs.stream_upsert(stream, "stg_recordings", store, checkpoint, models.as_of, retract=True)

    run()
    first = TableStore(spark, store.root).read("stg_recordings").count()
    # The rest land later; the restarted stream picks up only the new files.
    _split_landing(spark, source, "raw_recordings", os.path.join(landing, "late"), days[half:])
    run()
    run()
    got = TableStore(spark, store.root).read("stg_recordings").drop("silver_loaded_at")
    want = models.stg_recordings.drop("silver_loaded_at")
    assert first > 0
    assert collect_rows(got)[1] == collect_rows(want)[1]


def test_landing_stream_lands_every_row_once(spark, scratch):
    source = data_dir("odd")
    bronze = os.path.join(scratch, "bronze")
    checkpoint = os.path.join(scratch, "checkpoint")
    for _ in range(2):
        stream = jobs.landing_stream(spark, source, "raw_recordings", file_glob="raw_recordings.parquet")
        jobs.land_files(stream, bronze, checkpoint)
    got = spark.read.schema(raw_schema("raw_recordings")).parquet(bronze)
    want = spark.read.schema(raw_schema("raw_recordings")).parquet(f"{source}/raw_recordings.parquet")
    assert collect_rows(got)[1] == collect_rows(want)[1]


def test_replaced_folders_go_once_no_part_of_them_is_current(spark, scratch):
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(100)], "k string, v int")
    folders = lambda: len(os.listdir(os.path.join(scratch, "t")))
    TableStore(spark, scratch, parts=4).write("t", rows, key="k")
    store = TableStore(spark, scratch, parts=4)
    for parts in ([0, 1], [0], [0, 1, 2], [3]):
        store.write("t", rows.where(store.part_of("k").isin(parts)), key="k", parts=parts)
    store = store.reopened()
    store.drop_replaced()
    assert folders() == 3  # the first one was made by an earlier run and stays
    assert sorted(r.v for r in store.read("t").collect()) == list(range(100))
    store.write("t", rows, key="k")
    store.write("t", rows, key="k", parts=[0, 1, 2, 3])
    store.drop_replaced()
    assert folders() == 2
    assert sorted(r.v for r in TableStore(spark, scratch, parts=4).read("t").collect()) == list(range(100))


def _as_folders(spark, folder):
    """Landing tables that are folders of several files each."""
    for table, rows in read_landing(spark, data_dir("sf0.001")).by_name().items():
        rows.repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return Models.from_source(spark, folder)


def test_history_streams_from_a_table_that_is_a_folder(spark, scratch):
    models = _as_folders(spark, scratch)
    assert collect_rows(jobs.stream_snapshot_users_scd2(spark, scratch))[1] == collect_rows(
        history.snapshot_users_scd2(models.landing.users))[1]


def test_participants_stream_from_a_table_that_is_a_folder(spark, scratch):
    models = _as_folders(spark, scratch)
    assert collect_rows(jobs.stream_upsert_stg_participants(spark, scratch))[1] == collect_rows(models.stg_participants)[1]


def test_sessions_stream_from_a_table_that_is_a_folder(spark, scratch):
    models = _as_folders(spark, scratch)
    assert collect_rows(jobs.stream_upsert_stg_recordings(spark, scratch))[1] == collect_rows(models.stg_recordings)[1]
    assert collect_rows(jobs.land_raw_recordings(spark, scratch))[1] == collect_rows(models.landing.recordings)[1]
    assert jobs.stream_load_volume_hourly(spark, scratch).agg(F.sum("rows_landed")).first()[0] == sum(
        rows.count() for rows in models.landing.by_name().values())


def test_text_exports_land_once_with_damaged_records_apart(spark, scratch):
    """The export files are made up: quoted commas, quotes, line breaks and blanks, and two damaged records."""
    header = "raw_id,user_id,plan_type,billing_cycle,mrr_usd,start_date,end_date,cancellation_reason\n"

    def export(month, name, text):
        folder = os.path.join(scratch, "exports", f"export_month={month}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(header + text)

    def land():
        jobs.land_text(jobs.text_stream(spark, os.path.join(scratch, "exports"), "raw_subscriptions"),
                       os.path.join(scratch, "bronze"), os.path.join(scratch, "checkpoint"))
        rows = spark.read.parquet(os.path.join(scratch, "bronze")).collect()
        assert all(r._loaded_at and r._filename for r in rows)
        return sorted(((r.raw_id, r.plan_type, r.end_date, r.cancellation_reason, r.bad_record, r.export_month) for r in rows), key=str)

    export("2025-01", "a.csv", 's1,u1," pro ",annual,"1,200.00",2024-01-01,"","said ""no""\nand left"\ndamaged\n')
    first = land()
    assert first == sorted([("s1", " pro ", "", 'said "no"\nand left', None, "2025-01"), (None, None, None, None, "damaged", "2025-01")], key=str)
    assert land() == first
    export("2025-02", "b.csv", "s2,u2,free,monthly,0,2024-01-01,,\ns2,u2,free,monthly,0,2024-01-01,,\na,b\n")
    assert land() == sorted(first + [("s2", "free", None, None, None, "2025-02")] * 2 + [(None, None, None, None, "a,b", "2025-02")], key=str)


def test_sessions_count_under_the_plan_of_their_time(spark):
    models = Models.from_source(spark, data_dir("odd"))
    versions = history.snapshot_users_scd2(models.landing.users)
    got = {(r.year_month, r.plan_type): (r.sessions, r.hosts, r.minutes)
           for r in history.monthly_activity_by_plan(models.fact_recording, versions).collect()}
    known = {}
    for v in versions.collect():
        known.setdefault(v.user_sk, []).append(v)
    want = {}
    for s in models.fact_recording.where("started_at is not null").collect():
        plan = [v.plan_type for v in known.get(s.host_user_sk, [])
                if v.valid_from <= s.started_at and (v.valid_to is None or s.started_at < v.valid_to)]
        want.setdefault((s.started_at.strftime("%Y-%m"), plan[0] if plan else "unknown"), []).append(s)
    assert got == {k: (len(v), len({s.host_user_sk for s in v}), sum(s.duration_minutes or 0 for s in v)) for k, v in want.items()}
