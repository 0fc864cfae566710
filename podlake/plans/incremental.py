"""Incremental upkeep of the silver tables and the fact.

For each landing table the store keeps the winning version of every id. A run
reads only rows landed at or after the newest load time taken in so far and lets
them compete with the stored winners of their ids, so it never reads the landing
history again. Silver tables follow the winners' change log and the fact follows
that of the completed sessions, each from where it stopped reading. A run that
dies on the way leaves changes in the log, and the next one takes them up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podlake.operators.merge import newer_than
from podlake.plans import gold, silver
from podlake.sources.tables import TableStore

#: Silver table: (landing table, natural key, typing of the winning versions).
SILVER = {
    "stg_users": ("raw_users", "user_nk", silver.users_typed),
    "stg_studios": ("raw_studios", "studio_nk", silver.studios_typed),
    "stg_recordings": ("raw_recordings", "recording_nk", silver.completed_typed),
    "stg_participants": ("raw_participants", "participant_nk", silver.participants_typed),
    "stg_subscriptions": ("raw_subscriptions", "subscription_nk", silver.subscriptions_typed),
}

#: Natural keys of the stored tables that have one.
KEYS = {**{table: key for table, (_, key, _) in SILVER.items()},
        "fact_recording": "recording_nk", "fact_participation": "participant_sk",
        "dim_user": "user_nk", "dim_studio": "studio_nk"}


def winners_table(raw_table: str) -> str:
    """Name of the stored table of a landing table's winning versions."""
    return f"latest_{raw_table}"


def take_rows(store: TableStore, raw_table: str, rows: DataFrame, as_of: dt.datetime, whole: bool = False) -> None:
    """Let landed rows compete with the stored winners of their ids.

    Taking rows again changes nothing. ``whole`` says that ``rows`` are all there are, so the winners start afresh.
    """
    name = winners_table(raw_table)
    rows = rows.where(F.col("raw_id").isNotNull()).withColumn(silver.TAKEN_AT, silver.clock(as_of))
    touched = rows.groupBy(store.part_of("raw_id").alias("part")).agg(F.max("_loaded_at").alias("newest")).collect()
    newest = max([r.newest for r in touched] + [t for t in [store.loaded_until(name)] if t], default=None)
    if whole or not store.exists(name):
        store.write(name, silver.winning_versions(rows, raw_table), key="raw_id", loaded_until=newest)
    elif touched:
        parts = [r.part for r in touched]
        store.write(name, silver.winning_versions(rows.unionByName(store.read(name, parts), allowMissingColumns=True), raw_table), key="raw_id", parts=parts,
                    changed=rows.select(F.col("raw_id").alias("id")).distinct(), loaded_until=newest)


def catch_up(store: TableStore, target: str, source: str, source_key: str, derive: Callable[[DataFrame], DataFrame],
             retract: bool, refresh: Callable[[DataFrame], DataFrame] | None = None, log: tuple[str, ...] = ()) -> DataFrame:
    """Bring ``target`` up to date with the keys of ``source`` that changed since it last read them.

    Changed keys are derived anew. One that no longer gives a row leaves the
    target only with ``retract``. ``refresh`` is applied to all other rows. The
    target's own log also gets the former values of the ``log`` columns.

    With ``retract`` the target holds just what its source gives, so parts with a
    changed key are derived whole: no row is moved to find out which ones stay.
    Silver rows keep the stamp of the run that took them in; the fact's rows get that of the run that wrote their part.
    """
    key, position = KEYS[target], store.position(target, source)
    done = {source: store.version(source)}
    changed = store.changed_since(source, position)
    if changed is None:
        return store.write(target, derive(store.read(source)), key=key, positions=done)
    parts = list(range(store.parts)) if refresh else store.touched_parts(changed, "id")
    if not parts:
        return store.read(target)
    changed = changed.select("id").distinct()
    old = store.read(target, parts)
    if retract:
        rows = derive(store.read(source, parts))
    else:
        fresh = derive(store.read(source, parts).join(changed.select(F.col("id").alias(source_key)), source_key, "left_semi"))
        kept = old.join(fresh.select(key), key, "left_anti")
        rows = (refresh(kept) if refresh else kept).select(*fresh.columns).unionByName(fresh)
    former = old.select(F.col(key).alias("id"), *log)
    return store.write(target, rows, key=key, parts=parts, changed=changed.join(former, "id", "left") if log else changed, positions=done)


def upsert_silver(store: TableStore, table: str, raw: DataFrame, as_of: dt.datetime,
                  retract: bool = False, rebuild: bool = False) -> DataFrame:
    """Merge newly landed rows into a stored silver table; ``rebuild`` starts from all landed rows instead.

    The subscriptions' active flag depends on the run date and is refreshed on every row.
    """
    raw_table = SILVER[table][0]
    take_rows(store, raw_table, raw if rebuild else newer_than(raw, store.loaded_until(winners_table(raw_table))), as_of, whole=rebuild)
    return follow_winners(store, table, as_of, retract)


def follow_winners(store: TableStore, table: str, as_of: dt.datetime, retract: bool = False) -> DataFrame:
    """Bring a silver table up to date with the stored winners."""
    raw_table, _, typed = SILVER[table]
    refresh = (lambda rows: silver.refresh_is_active(rows, as_of)) if table == "stg_subscriptions" else None
    return catch_up(store, table, winners_table(raw_table), "raw_id", lambda winners: typed(winners, as_of), retract, refresh,
                    log=("date_key",) if table == "stg_recordings" else ())


def upsert_fact(store: TableStore, as_of: dt.datetime, retract: bool = False) -> DataFrame:
    """Merge into the stored fact every session that changed since the fact last read them, in whichever run.

    With ``retract``, sessions that are no longer completed leave the fact; otherwise nothing is deleted.
    """
    return catch_up(store, "fact_recording", "stg_recordings", "recording_nk", lambda rows: gold.fact_recording(rows, as_of), retract)
