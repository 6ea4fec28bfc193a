"""Route-network queries against straightforward in-memory versions."""

import heapq
from collections import defaultdict, deque

import duckdb
import numpy as np
import pytest

from contrail.plans import network
from contrail.sources.tables import DataFolder
from tests.helpers import flights_df


def _edges(path):
    return duckdb.sql(
        f"SELECT origin_airport, destination_airport, count(*), min(distance) "
        f"FROM '{path}/flights.parquet' WHERE origin_airport IS NOT NULL "
        f"AND destination_airport IS NOT NULL GROUP BY 1, 2"
    ).fetchall()


def _nodes(path):
    rows = duckdb.sql(
        f"SELECT origin_airport FROM '{path}/flights.parquet' WHERE origin_airport IS NOT NULL "
        f"UNION SELECT destination_airport FROM '{path}/flights.parquet' "
        f"WHERE destination_airport IS NOT NULL"
    ).fetchall()
    return sorted(r[0] for r in rows)


def _hub(path):
    return duckdb.sql(
        f"SELECT origin_airport FROM '{path}/flights.parquet' WHERE origin_airport IS NOT NULL "
        f"GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    ).fetchall()[0][0]


def test_pagerank_matches_power_iteration(spark, sf001):
    nodes = _nodes(sf001)
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for o, d, w, _ in _edges(sf001):
        m[idx[o], idx[d]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ m[out > 0]
        new = 0.15 / n + 0.85 * (contrib + dangling / n)
        if np.max(np.abs(new - r) / new) < 1e-15:
            r = new
            break
        r = new
    got = {row["code"]: row["rank"] for row in network.airport_pagerank(DataFolder(spark, sf001).flights()).collect()}
    assert set(got) == set(nodes)
    for c in nodes:
        assert abs(got[c] - r[idx[c]]) <= 1e-7 * r[idx[c]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, scale):
    sf001 = f"{data_root}/{scale}"
    nodes = _nodes(sf001)
    parent = {c: c for c in nodes}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for o, d, _, _ in _edges(sf001):
        a, b = find(o), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for c in nodes:
        members[find(c)].append(c)
    want = {c: (min(ms), len(ms)) for ms in members.values() for c in ms}
    got = network.route_network_components(DataFolder(spark, sf001).flights()).collect()
    assert {r["code"]: (r["component"], r["component_size"]) for r in got} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hops_and_shortest_distance_match_bfs_and_dijkstra(spark, data_root, scale):
    sf001 = f"{data_root}/{scale}"
    adj = defaultdict(list)
    for o, d, _, dist in _edges(sf001):
        adj[o].append((d, dist))
    src = _hub(sf001)
    hops = {src: 0}
    queue = deque([src])
    while queue:
        u = queue.popleft()
        for v, _ in adj[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    best = {src: (0, 0)}
    heap = [(0, 0, src)]
    while heap:
        dist, legs, u = heapq.heappop(heap)
        if best.get(u) != (dist, legs):
            continue
        for v, w in adj[u]:
            if w is None:
                continue
            cand = (dist + w, legs + 1)
            if v not in best or cand < best[v]:
                best[v] = cand
                heapq.heappush(heap, (*cand, v))
    flights = DataFolder(spark, sf001).flights()
    got_hops = {r["code"]: r["hops"] for r in network.hops_from_hub(flights).collect()}
    assert got_hops == hops
    got = {r["code"]: (r["miles"], r["legs"]) for r in network.shortest_distance_from_hub(flights).collect()}
    assert got == best


def test_graph_edge_cases(spark):
    rows = [
        {"origin_airport": "A", "destination_airport": "B", "distance": 10},
        {"origin_airport": "B", "destination_airport": "C", "distance": 10},
        {"origin_airport": "A", "destination_airport": "C", "distance": 25},
        {"origin_airport": "A", "destination_airport": "C", "distance": 20},
        {"origin_airport": "D", "destination_airport": None, "distance": 5},
        {"origin_airport": None, "destination_airport": "E", "distance": 5},
    ]
    flights = flights_df(spark, rows)
    comps = {r["code"]: (r["component"], r["component_size"]) for r in network.route_network_components(flights).collect()}
    assert comps == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1)}
    dist = {r["code"]: (r["miles"], r["legs"]) for r in network.shortest_distance_from_hub(flights).collect()}
    assert dist == {"A": (0, 0), "B": (10, 1), "C": (20, 1)}
    hops = {r["code"]: r["hops"] for r in network.hops_from_hub(flights, "B").collect()}
    assert hops == {"B": 0, "C": 1}
    ranks = network.airport_pagerank(flights).collect()
    assert abs(sum(r["rank"] for r in ranks) - 1.0) < 1e-9 and len(ranks) == 5
