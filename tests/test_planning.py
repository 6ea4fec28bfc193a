"""Planning views on flights made up for the tests, checked by hand."""

from datetime import date

import pytest

from contrail.plans import planning
from tests.helpers import flights_df


def _flight(origin, destination, leaves, lands, **more):
    fields = {"year": 2025, "month": 1, "day": 31, "airline": "AA", "cancelled": 0, "diverted": 0}
    return fields | {
        "origin_airport": origin,
        "destination_airport": destination,
        "scheduled_departure": leaves,
        "scheduled_arrival": lands,
    } | more


def test_peak_hour_runs_past_midnight_and_counts_copies_once(spark):
    flights = flights_df(
        spark,
        [
            _flight("AAA", "BBB", 2330, 10),  # lands on the next day
            _flight("AAA", "BBB", 2330, 10),
            _flight("AAA", "CCC", 2400, 100, cancelled=1),  # midnight of the next day
            _flight("AAA", "CCC", 30, 130, month=2, day=1),  # an hour after the first
            _flight("AAA", "CCC", 2330, 2345, day=32),  # no real date
        ],
    )
    got = {r["code"]: tuple(r)[1:] for r in planning.airport_peak_hour(flights).collect()}
    assert got == {
        "AAA": (2, date(2025, 1, 31), 2330),
        "BBB": (1, date(2025, 2, 1), 10),
        "CCC": (2, date(2025, 2, 1), 100),
    }


def test_connections_break_through_delay_cancellation_and_diversion(spark):
    flights = flights_df(
        spark,
        [
            _flight("AAA", "HUB", 900, 1000, arrival_delay=20.0),
            _flight("BBB", "HUB", 900, 1000, diverted=1),
            _flight("HUB", "CCC", 1030, 1200, departure_delay=5.0),  # both inbound flights miss it
            _flight("HUB", "DDD", 1300, 1400),  # 180 minutes: the diverted flight misses it
            _flight("HUB", "AAA", 1100, 1200, cancelled=1),  # only from BBB
            _flight("HUB", "EEE", 1029, 1200),  # too early
            _flight("HUB", "EEE", 1301, 1400),  # too late
            _flight("HUB", "EEE", 1100, 1200, airline="BB"),
        ],
    )
    got = [tuple(r) for r in planning.missed_connections(flights).collect()]
    assert got == [("HUB", 5, 4, 0.8)]
    with pytest.raises(ValueError):
        planning.missed_connections(flights, transfer=60, wait=30)


def test_checks_fall_due_when_hours_are_reached(spark):
    days = [(" n1", 1, 540.0), ("N1 ", 2, 60.0), ("N1", 3, 1500.0), ("N1", 4, None), ("", 1, 9e5)]
    flights = flights_df(
        spark, [_flight("A", "B", 1, 2, tail_number=t, day=d, air_time=m) for t, d, m in days]
    )
    got = sorted(map(tuple, planning.maintenance_checks_due(flights, interval=10).collect()))
    assert got == [
        ("N1", 1, date(2025, 1, 2), 10.0),
        ("N1", 2, date(2025, 1, 3), 35.0),
        ("N1", 3, date(2025, 1, 3), 35.0),
    ]
    assert planning.maintenance_checks_due(flights_df(spark, [])).count() == 0
