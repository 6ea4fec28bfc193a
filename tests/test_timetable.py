"""Earliest arrivals and aircraft on the ground, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from contrail.plans.network import busiest_origin, route_counts
from contrail.plans.timetable import aircraft_on_ground, earliest_arrivals_from_hub
from contrail.sources.tables import read_flights
from tests.helpers import flights_df


def _date(r):
    try:
        return dt.date(r.year, r.month, r.day)
    except (TypeError, ValueError):
        return None


def _clock(hhmm):
    return hhmm // 100 * 60 + hhmm % 100


def _lands(r):
    return _clock(r.scheduled_arrival) + 1440 * (r.scheduled_arrival < r.scheduled_departure)


def _scan(flights, source, transfer):
    """Connection scan: all flights of a date by departure, with the best landing per number of flights."""
    days = defaultdict(list)
    for r in flights:
        if _date(r) and r.destination_airport != source:
            days[_date(r)].append((_clock(r.scheduled_departure), _lands(r), r.origin_airport, r.destination_airport))
    for date, legs in days.items():
        found = defaultdict(dict)  # airport -> flights -> landing
        for leaves, lands, a, b in sorted(legs):
            taken = [1] if a == source else [n + 1 for n, t in found[a].items() if t + transfer <= leaves]
            for n in taken:
                found[b][n] = min(lands, found[b].get(n, lands))
        for code, best in found.items():
            if best:
                lands, n = min((t, n) for n, t in best.items())
                yield date, code, date + dt.timedelta(lands // 1440), lands % 1440 // 60 * 100 + lands % 60, n


@pytest.mark.parametrize("size, transfer", [("sf0.001", 30), ("sf0.01", 30), ("odd", 75)])
def test_earliest_arrivals_equal_a_connection_scan(spark, data_root, size, transfer):
    flights = read_flights(spark, f"{data_root}/{size}/flights.parquet")
    want = sorted(_scan(flights.collect(), busiest_origin(route_counts(flights)), transfer))
    got = earliest_arrivals_from_hub(flights, transfer=transfer).collect()
    assert sorted(map(tuple, got)) == want
    assert max(r.flights for r in got) > 1 or size == "sf0.001"


def _standing(flights):
    moves = defaultdict(list)
    for r in set(map(tuple, flights)):
        r = type("Flight", (), dict(zip(flights[0].__fields__, r)))
        tail = (r.tail_number or "").strip(" ").upper()
        if not tail or not _date(r) or r.cancelled == 1:
            continue
        midnight = (_date(r) - dt.date(1970, 1, 1)).days * 1440
        if r.departure_delay is not None:
            moves[tail].append((int((midnight + _clock(r.scheduled_departure) + r.departure_delay) // 1), 1, r.origin_airport))
        if r.arrival_delay is not None and r.diverted != 1:
            moves[tail].append((int((midnight + _lands(r) + r.arrival_delay) // 1), 0, r.destination_airport))
    changes = defaultdict(Counter)
    for own in moves.values():
        own.sort()
        for (t, departs, code), (u, leaves, origin) in zip(own, own[1:]):
            if not departs and leaves and code == origin:
                changes[code][t] += 1
                changes[code][u] -= 1
    for code, found in changes.items():
        total = 0
        for minute in sorted(m for m, c in found.items() if c):
            total += found[minute]
            date = dt.date(1970, 1, 1) + dt.timedelta(minute // 1440)
            yield code, date, minute % 1440 // 60 * 100 + minute % 60, total


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_aircraft_on_ground_equal_a_plain_count(spark, data_root, size):
    flights = read_flights(spark, f"{data_root}/{size}/flights.parquet")
    got = sorted(map(tuple, aircraft_on_ground(flights).collect()))
    assert got == sorted(_standing(flights.collect())) and got
    assert all(r[3] >= 0 for r in got)
    last = {r[0]: r[3] for r in got}
    assert set(last.values()) == {0}


def test_no_flights(spark):
    none = flights_df(spark, [])
    assert earliest_arrivals_from_hub(none).count() == aircraft_on_ground(none).count() == 0
