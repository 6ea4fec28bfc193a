"""Recurring itineraries against SQL, and periods of steady delay against all divisions."""

import math
import random
from datetime import date, timedelta
from itertools import combinations
from statistics import median

import pytest

from contrail.plans import patterns
from contrail.sources.tables import DataFolder
from tests.conftest import duck, same_rows
from tests.helpers import flights_df


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_itineraries_match_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = patterns.recurring_itineraries(DataFolder(spark, folder).flights())
    want = duck(folder, patterns.RECURRING_ITINERARIES_SQL)
    same_rows([(tuple(r[0]), *r[1:]) for r in got.collect()], [(tuple(r[0]), *r[1:]) for r in want])


def _day(tail, day, codes):
    legs = zip(codes, codes[1:])
    return [
        dict(tail_number=tail, year=2025, month=1, day=day, flight_number=i, scheduled_departure=600 + i,
             origin_airport=a, destination_airport=b, cancelled=0)
        for i, (a, b) in enumerate(legs)
    ]


def test_itineraries_of_a_small_fleet(spark):
    rows = _day("N1", 1, "ABAB") + _day("N1", 1, "ABAB") + _day("N1", 2, "XABA") + _day("N2", 1, "ABA")
    rows += _day("N3", 1, "CD") + _day("N3", 2, "CD")
    found = patterns.recurring_itineraries(flights_df(spark, rows)).collect()
    assert {("".join(r.itinerary), r.days, r.aircraft) for r in found} == {("ABA", 3, 2)}
    every = patterns.recurring_itineraries(flights_df(spark, rows), min_days=1).collect()
    assert {"".join(r.itinerary) for r in every} == {"ABA", "BAB", "ABAB", "XAB", "XABA"}
    assert patterns.recurring_itineraries(flights_df(spark, [])).count() == 0


def _cost(values, starts):
    def apart(part):
        return sum(abs(v - median(part)) for v in part)

    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
    return sum(map(apart, parts)) + (len(parts) - 1) * 2 * math.log(len(values)) * apart(values) / len(values)


def test_periods_have_the_lowest_cost():
    r = random.Random(5)
    for _ in range(150):
        n, least = r.randrange(1, 13), r.randrange(1, 4)
        values = [float(r.randrange(3) + 20 * (i > n // 2) * r.randrange(2)) for i in range(n)]
        divisions = [
            [0, *cuts]
            for k in range(n)
            for cuts in combinations(range(1, n), k)
            if not cuts or min(b - a for a, b in zip([0, *cuts], [*cuts, n])) >= least
        ]
        lowest = min(_cost(values, d) for d in divisions)
        fewest = min(len(d) for d in divisions if _cost(values, d) <= lowest + 1e-9)
        found = patterns.steady_periods(values, least)
        assert found in divisions and len(found) == fewest
        assert math.isclose(_cost(values, found), lowest, abs_tol=1e-9)


def test_shifts_of_a_route(spark):
    def flight(i, delay, to="B"):
        d = date(2025, 1, 1) + timedelta(days=i)
        return dict(year=d.year, month=d.month, day=d.day, origin_airport="A", destination_airport=to, arrival_delay=delay)

    rows = [flight(i, 5.0 + i % 3 + (30 if i >= 40 else 0) + step) for i in range(100) for step in (-1, 1)]
    rows += [flight(i, 7.0, "C") for i in range(90)] + [flight(0, None, "D"), flight(3, 1.0, "E")]
    rows += [dict(flight(0, 900.0), month=2, day=30)]
    found = patterns.route_delay_levels(flights_df(spark, rows)).collect()
    first = date(2025, 1, 1)
    assert {tuple(r)[1:] for r in found} == {
        ("B", first, first + timedelta(days=39), 40, 6.0),
        ("B", first + timedelta(days=40), first + timedelta(days=99), 60, 36.0),
        ("C", first, first + timedelta(days=89), 90, 7.0),
        ("E", first + timedelta(days=3), first + timedelta(days=3), 1, 1.0),
    }
