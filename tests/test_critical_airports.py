"""Critical airports, against closing each airport in turn."""

import random

import pytest

from contrail.plans.network import critical_airports
from contrail.sources.tables import read_flights
from tests.helpers import flights_df


def _closed_in_turn(links):
    nodes = {c for pair in links for c in pair if c is not None}
    near = {c: set() for c in nodes}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)

    def part(start, closed):
        seen, stack = {start}, [start]
        while stack:
            new = near[stack.pop()] - seen - {closed}
            seen |= new
            stack += new
        return seen

    for closed in nodes:
        left = part(closed, None) - {closed}
        total, sizes = len(left), []
        while left:
            sizes.append(len(found := part(min(left), closed)))
            left -= found
        yield closed, total, len(sizes), total - max(sizes, default=0)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_recorded_network(spark, data_root, size):
    flights = read_flights(spark, f"{data_root}/{size}/flights.parquet")
    links = [tuple(r) for r in flights.select("origin_airport", "destination_airport").distinct().collect()]
    assert sorted(map(tuple, critical_airports(flights).collect())) == sorted(_closed_in_turn(links))


def test_made_up_networks(spark):
    r = random.Random(2)
    links = [(f"A{i}", f"A{i + 1}") for i in range(6)] + [("A3", "B"), ("solo", "solo"), ("half", None), (None, None)]
    links += [(f"C{r.randrange(14)}", f"C{r.randrange(14)}") for _ in range(16)]
    rows = [{"origin_airport": a, "destination_airport": b} for a, b in links + links[:3]]
    assert sorted(map(tuple, critical_airports(flights_df(spark, rows)).collect())) == sorted(_closed_in_turn(links))
    assert critical_airports(flights_df(spark, [])).count() == 0
