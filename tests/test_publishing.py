"""The published session fact and its quarantine against plain Python."""

from __future__ import annotations

from podlake.plans import publishing
from podlake.plans.models import Models
from podlake.sources.tables import TableStore

from conftest import data_dir


def test_published_and_held_back_sessions(spark, scratch):
    models = Models.from_source(spark, data_dir("odd"))
    store = TableStore(spark, scratch)
    fact = {r.recording_sk: r for r in models.fact_recording.collect()}
    studios = {r.studio_sk for r in models.stg_studios.collect()}
    users = {r.user_sk for r in models.stg_users.collect()}
    held_back = publishing.publish_fact(store, models.fact_recording, models.stg_studios, models.stg_users).collect()

    def broken(r):
        inside = lambda value, low, high: value is not None and low <= value <= high
        fine = {"studio": r.studio_sk in studios, "host": r.host_user_sk in users, "date": inside(r.date_key, 20200101, 20301231),
                "duration": inside(r.duration_seconds, 0, 86400), "participants": inside(r.participant_count, 1, 500),
                "storage": r.storage_mb is None or 0 <= r.storage_mb <= 1_000_000,
                "type": r.recording_type in ("audio", "video", "screen", "unknown")}
        return ",".join(rule for rule, ok in fine.items() if not ok)

    assert {r.recording_sk: r.broken_rules for r in held_back} == {k: broken(r) for k, r in fact.items() if broken(r)}
    published = store.read(publishing.PUBLISHED).collect()
    assert {r.recording_sk: r for r in published} == {k: r for k, r in fact.items() if not broken(r)}
