"""Airport communities, against all groupings of small networks and known groups."""

import os
import random
from collections import Counter

import pytest

from contrail.plans.network import airport_communities
from contrail.sources.tables import read_flights
from tests.helpers import flights_df


def _modularity(links, group):
    inside, size = Counter(), Counter()
    for a, b in links:
        size[group[a]] += 1
        size[group[b]] += 1
        inside[group[a]] += group[a] == group[b]
    return sum(inside[g] / len(links) - (size[g] / (2 * len(links))) ** 2 for g in size)


def _groupings(codes):
    if not codes:
        yield {}
        return
    for rest in _groupings(codes[1:]):
        for group in [codes[0], *sorted(set(rest.values()))]:
            yield {codes[0]: group, **rest}


def _found(spark, links):
    rows = [{"origin_airport": a, "destination_airport": b} for a, b in links]
    found = {r["code"]: r for r in airport_communities(flights_df(spark, rows)).collect()}
    groups = {code: r["community"] for code, r in found.items()}
    sizes = Counter(groups.values())
    for code, r in found.items():
        assert r["community_size"] == sizes[r["community"]]
        assert r["community"] == min(c for c in groups if groups[c] == r["community"])
    return groups


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_near_the_best_grouping(spark, seed):
    r = random.Random(seed)
    codes = "ABCDEFG"
    links = [tuple(r.sample(codes, 2)) for _ in range(12)]
    codes = sorted({c for link in links for c in link})
    best = max(_modularity(links, g) for g in _groupings(codes))
    assert _modularity(links, _found(spark, links)) >= 0.9 * best - 1e-12


def test_known_groups_in_any_order(spark):
    r = random.Random(4)
    links = [(f"{g}{a}", f"{g}{b}") for g in "XYZ" for a in range(8) for b in range(a)]
    links += [("X0", "Y0"), ("Y1", "Z1"), ("solo", "solo"), ("half", None), (None, None)]
    want = {c: "half" if c == "half" else "solo" if c == "solo" else f"{c[0]}0" for link in links for c in link if c}
    assert _found(spark, links) == want
    r.shuffle(links)
    assert _found(spark, [link[::-1] for link in links]) == want


def test_no_links(spark):
    assert _found(spark, []) == {}
    assert _found(spark, [("A", "A"), (None, "B")]) == {"A": "A", "B": "B"}


def test_recorded_network_beats_its_connected_parts(spark, data_root):
    flights = read_flights(spark, os.path.join(data_root, "sf0.01", "flights.parquet"))
    rows = flights.select("origin_airport", "destination_airport").dropna().collect()
    links = [tuple(r) for r in rows if r[0] != r[1]]
    got = {r["code"]: r["community"] for r in airport_communities(flights).collect()}
    again = airport_communities(flights.repartition(5)).collect()
    assert got == {r["code"]: r["community"] for r in again}
    assert _modularity(links, got) > 0.13
