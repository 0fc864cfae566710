"""Plans of the revenue queries."""

from __future__ import annotations

import datetime as dt

from podlake.plans.revenue import subscription_overlaps


def test_overlapping_subscriptions_are_not_broadcast(spark):
    day = lambda month: dt.date(2024, month, 1)
    subs = spark.createDataFrame([("u", "a", day(1), None, True), ("u", "b", day(3), day(4), False), ("v", "c", day(1), None, True)],
                                 "user_sk string, subscription_sk string, start_date date, end_date date, is_active boolean")
    # a file so small that Spark would broadcast it, however many rows it holds
    found = subscription_overlaps(subs.limit(3))
    assert [(r.subscription_a, r.subscription_b, r.overlap_days) for r in found.collect()] == [("a", "b", 32)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
