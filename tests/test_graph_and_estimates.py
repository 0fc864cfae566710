"""Graph jobs against brute force, and estimates within their stated bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from podlake.operators.graph import bipartite_components, pagerank
from podlake.plans import approx
from podlake.plans.activity import duration_percentiles_by_type
from podlake.plans.models import Models
from podlake.plans.networks import collaboration_components, guest_host_edges, user_pagerank

from conftest import data_dir


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for node, group in pairs:
        find(node)
        groups.setdefault(group, []).append(node)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in comps.values() for n in ms}


def _counted(df, seen):
    """The rows of ``df``, each counted in ``seen`` whenever it is computed."""
    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)


def test_components_compute_their_input_once(spark):
    seen = spark.sparkContext.accumulator(0)
    rows = spark.createDataFrame([("a", "g1"), ("b", "g1"), ("b", "g2"), ("c", "g2"), ("d", "g3"), ("e", None), ("f", None)],
                                 "node string, group string")
    got = {r.node: r.component for r in bipartite_components(_counted(rows, seen), "node", "group").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "f"}
    assert seen.value == 7


def test_components_on_a_chain(spark):
    # A chain a-b-c-d through groups, plus a loner; made up for the test.
    pairs = [("d", "g1"), ("c", "g1"), ("c", "g2"), ("b", "g2"), ("b", "g3"), ("a", "g3"), ("z", "g9")]
    df = spark.createDataFrame(pairs, "node string, grp string")
    got = {r.node: r.component for r in bipartite_components(df, "node", "grp").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "z": "z"}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_collaboration_components_match_union_find(spark, scale):
    m = Models.from_source(spark, data_dir(scale))
    parts = m.stg_participants.where(F.col("user_sk").isNotNull()).select("user_sk", "recording_sk").collect()
    want = _union_find([(r.user_sk, r.recording_sk) for r in parts])
    got = {r.user_sk: (r.component_id, r.component_size)
           for r in collaboration_components(m.stg_participants).collect()}
    assert got == want


def _dense_pagerank(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
        out[idx[u]] += w
    with np.errstate(invalid="ignore", divide="ignore"):
        m = np.where(out > 0, m / out, 0.0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        new = (1 - damping) / n + damping * (m @ r + dangling / n)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    return {node: r[i] for node, i in idx.items()}


def test_pagerank_computes_its_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1)], "src string, dst string, weight long")
    assert pagerank(_counted(edges, seen)).count() == 3
    assert seen.value == 3


def test_pagerank_on_a_small_graph(spark):
    edges = [("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("a", "c", 3), ("d", "c", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    want = _dense_pagerank(edges)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-4 * want[k]
    assert abs(sum(got.values()) - 1.0) < 1e-9


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_user_pagerank_matches_dense_solution(spark, scale):
    m = Models.from_source(spark, data_dir(scale))
    edges = [(r.src, r.dst, r.weight) for r in guest_host_edges(m.stg_participants, m.fact_recording).collect()]
    want = _dense_pagerank(edges)
    got = {r.user_sk: r.rank for r in user_pagerank(m.stg_participants, m.fact_recording).collect()}
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-4 * want[k]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_estimates_within_bounds(spark, scale):
    m = Models.from_source(spark, data_dir(scale))
    est = approx.approx_monthly_unique_hosts(m.fact_recording, m.dim_date)
    exact = (m.fact_recording.join(m.dim_date.select("date_key", "year_month"), "date_key")
             .groupBy("year_month", "recording_type")
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("host_user_sk").alias("h"),
                  F.countDistinct("studio_sk").alias("s")))
    rows = est.join(exact, ["year_month", "recording_type"], "full").collect()
    assert rows and all(r.sessions == r.n for r in rows)
    for r in rows:
        assert abs(r.approx_unique_hosts - r.h) <= max(2, 0.05 * r.h)
        assert abs(r.approx_active_studios - r.s) <= max(2, 0.05 * r.s)
    daily = approx.approx_daily_distinct_participants(m.stg_participants)
    p = m.stg_participants.where(F.col("joined_at").isNotNull())
    exact_daily = p.groupBy(F.to_date("joined_at").alias("day")).agg(
        F.countDistinct("user_sk").alias("a"),
        F.countDistinct(F.when(F.col("user_sk").isNull(), F.col("guest_email"))).alias("g"))
    for r in daily.join(exact_daily, "day").collect():
        assert abs(r.approx_accounts - r.a) <= max(2, 0.05 * r.a)
        assert abs(r.approx_guests - r.g) <= max(2, 0.05 * r.g)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quantile_estimates_within_rank_error(spark, scale):
    fact = Models.from_source(spark, data_dir(scale)).fact_recording
    est = {r.recording_type: r for r in approx.approx_duration_quantiles(fact).collect()}
    values = {}
    for r in fact.where(F.col("duration_seconds").isNotNull()).select("recording_type", "duration_seconds").collect():
        values.setdefault(r.recording_type, []).append(r.duration_seconds)
    exact = {r.recording_type: r for r in duration_percentiles_by_type(fact).collect()}
    assert set(est) == set(values)
    for t, vs in values.items():
        arr = np.array(vs)
        n = len(arr)
        assert est[t].sessions == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            v = getattr(est[t], col)
            assert v in set(vs)
            assert (arr < v).sum() <= q * n + 0.01 * n
            assert (arr <= v).sum() >= q * n - 0.01 * n
            exact_v = getattr(exact[t], col)
            assert (arr <= exact_v).sum() >= q * n


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_top_studios_within_bounds(spark, scale):
    fact = Models.from_source(spark, data_dir(scale)).fact_recording
    counts = sorted((r[1] for r in fact.groupBy("studio_sk").count().collect()), reverse=True)
    n = sum(counts)
    c20 = counts[min(20, len(counts)) - 1]
    got = approx.approx_top_studios(fact).collect()
    assert len(got) == min(20, len(counts))
    exact = {r.studio_sk: r["count"] for r in fact.groupBy("studio_sk").count().collect()}
    for r in got:
        assert abs(r.approx_sessions - exact[r.studio_sk]) <= 0.001 * n
        assert exact[r.studio_sk] >= c20 - 0.002 * n
    returned = {r.studio_sk for r in got}
    assert all(s in returned for s, c in exact.items() if c > c20 + 0.002 * n)
    assert got[0].approx_sessions == max(exact.values())
