"""Graph operators against direct computations on small graphs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tripmart.operators.graph import connected_components, random_walk_rank
from tripmart.plans import graphs as G


def _power_iteration(edges: list[tuple[int, int, float]], damping: float = 0.85):
    ids = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[ix[a], ix[b]] += w
    out = m.sum(1)
    s = np.full(n, 1.0 / n)
    for _ in range(5000):
        passed = (s[out > 0, None] * m[out > 0] / out[out > 0, None]).sum(0)
        s = (1 - damping) / n + damping * (passed + s[out == 0].sum() / n)
    return dict(zip(ids, s))


def test_rank_of_a_small_graph_with_a_sink_and_a_self_loop(spark):
    # Node 4 has no out-edges; node 2 loops on itself; 1 -> 2 appears twice.
    edges = [(1, 2, 1.0), (1, 2, 2.0), (2, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (3, 4, 5.0)]
    df = spark.createDataFrame(edges, "src int, dst int, weight double")
    got = {r.node: r.score for r in random_walk_rank(df).collect()}
    want = _power_iteration(edges)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_zone_flow_rank_matches_power_iteration(spark, sf_small):
    raw = pd.read_parquet(f"{sf_small}/taxi_trips.parquet",
                          columns=["PULocationID", "DOLocationID"]).dropna()
    edges = [(int(a), int(b), 1.0) for a, b in raw.itertuples(index=False)]
    want = _power_iteration(edges)
    got = {r.location_id: r.score for r in G.run_zone_flow_rank(spark, sf_small).collect()}
    assert got.keys() == want.keys()
    worst = max(abs(got[k] - want[k]) / want[k] for k in want)
    assert worst < 1e-6


def _union_find_components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_of_a_small_graph(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "node int")
    links = spark.createDataFrame([(1, 5), (5, 7), (2, 3), (7, 8)], "a int, b int")
    got = {r.node: r.component for r in connected_components(nodes, links).collect()}
    assert got == {1: 1, 5: 1, 7: 1, 8: 1, 2: 2, 3: 2, 4: 4, 6: 6}


@pytest.mark.parametrize("min_trips", [2, 5, 100])
def test_zone_route_components_match_union_find(spark, sf_small, min_trips):
    from tripmart.sources.trips import raw_trips

    raw = pd.read_parquet(f"{sf_small}/taxi_trips.parquet",
                          columns=["PULocationID", "DOLocationID"]).dropna().astype(int)
    nodes = set(raw.PULocationID) | set(raw.DOLocationID)
    pairs = raw[raw.PULocationID != raw.DOLocationID]
    key = pairs.apply(lambda r: (min(r.PULocationID, r.DOLocationID),
                                 max(r.PULocationID, r.DOLocationID)), axis=1)
    counts = key.value_counts()
    links = [k for k, c in counts.items() if c >= min_trips]
    want = _union_find_components(nodes, links)
    got = {r.location_id: r.component_id
           for r in G.zone_route_components(raw_trips(spark, sf_small), min_trips).collect()}
    assert got == want


def test_unfinished_iterations_raise(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(6)], "a bigint, b bigint")
    nodes = spark.range(7).withColumnRenamed("id", "node")
    with pytest.raises(RuntimeError, match="not complete after 2"):
        connected_components(nodes, links, max_iterations=2)
