"""Persons behind accounts and addresses, and erasure, on small made-up landing tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from podlake.plans import identities
from podlake.sources.raw import Landing, read_landing

from rawrows import raw

# invented accounts and guests
USERS = [{"raw_id": "a", "email": "x@e.org"}, {"raw_id": "a", "email": " Y@e.org\t"}, {"raw_id": "b", "email": "y@E.org"},
         {"raw_id": "b", "email": "z@e.org", "display_name": "Bea"}, {"raw_id": "c", "email": None, "display_name": "Cy"},
         {"raw_id": None, "email": "lost@e.org"}, {"raw_id": "d", "email": " \n"}]
GUESTS = [{"raw_id": "p1", "guest_email": "Z@e.org "}, {"raw_id": "p2", "guest_email": "new@e.org"}, {"raw_id": "p3"},
          {"raw_id": "p4", "user_id": "c", "guest_email": "cy@e.org"}]


def test_accounts_linked_through_old_addresses_are_one_person(spark):
    rows = identities.person_identities(raw(spark, "raw_users", USERS * 2), raw(spark, "raw_participants", GUESTS)).collect()
    found = {(r.kind, r.identity): (r.person_id, r.accounts, r.addresses) for r in rows}
    assert len(found) == len(rows)
    one = {("account", k): ("a", 2, 3) for k in "ab"} | {("address", f"{k}@e.org"): ("a", 2, 3) for k in "xyz"}
    alone = {("address", k): (k, 0, 1) for k in ("lost@e.org", "new@e.org", "cy@e.org")}
    assert found == one | alone | {("account", k): (k, 1, 0) for k in "cd"}


def test_erasure_reaches_every_version_and_nothing_is_left_to_erase(spark, scratch):
    landing = Landing(raw(spark, "raw_users", USERS), raw(spark, "raw_studios", [{"raw_id": "s", "user_id": "b", "studio_name": "Bea's"}]),
                      raw(spark, "raw_recordings", [{"raw_id": "r", "host_user_id": "a", "session_title": "Hi"}]),
                      raw(spark, "raw_participants", GUESTS), raw(spark, "raw_subscriptions", []))
    accounts = spark.createDataFrame([("b",), ("c",), ("b",)], "raw_id string")
    erased = {(r.table_name, r.column_name): (r.rows_total, r.values_erased)
              for r in identities.erase_accounts(landing, accounts, f"{scratch}/first").collect()}
    assert erased == {("raw_users", "email"): (7, 2), ("raw_users", "display_name"): (7, 2), ("raw_studios", "studio_name"): (1, 1),
                      ("raw_recordings", "session_title"): (1, 0), ("raw_participants", "guest_email"): (4, 2)}
    landing.subscriptions.write.parquet(f"{scratch}/first/raw_subscriptions.parquet")
    copy = read_landing(spark, f"{scratch}/first")
    assert sorted(r.email or "" for r in copy.users.collect()) == ["", "", "", " \n", " Y@e.org\t", "lost@e.org", "x@e.org"]
    again = identities.erase_accounts(copy, accounts, f"{scratch}/second").collect()
    assert all(r.values_erased == 0 for r in again)


def test_rows_without_an_account_are_spread_over_the_tasks(spark):
    rows = spark.range(400).selectExpr("cast(id as string) raw_id", "'f' _filename", "if(id = 7, 'u1', null) user_id")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = identities._flagged(rows, "user_id", spark.createDataFrame([("u1",)], "raw_id string"), "erase").withColumn(
            "task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [r.raw_id for r in found if r.erase] == ["7"] and len(found) == 400
    assert len({r.task for r in found}) == 8
