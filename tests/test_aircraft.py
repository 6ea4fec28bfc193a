"""Daily rotations against a plain Python rebuild, including odd rows."""

from collections import defaultdict

from contrail.plans import aircraft
from contrail.schemas import FLIGHT_COLUMNS
from contrail.sources.tables import DataFolder
from tests.helpers import flights_df


def _legs(rows):
    seen = set()
    out = defaultdict(list)
    for r in rows:
        full = tuple(r.get(c) for c in FLIGHT_COLUMNS)
        if full in seen:
            continue
        seen.add(full)
        if any(r.get(c) is None for c in ("tail_number", "year", "month", "day", "origin_airport", "destination_airport", "scheduled_departure")):
            continue
        if r.get("cancelled") == 1:
            continue
        key = (r["tail_number"], r["year"], r["month"], r["day"])
        out[key].append((r["scheduled_departure"], r["flight_number"], r["origin_airport"], r["destination_airport"]))
    return {k: sorted(v) for k, v in out.items()}


def _expected(rows):
    chains, breaks = {}, []
    for key, legs in _legs(rows).items():
        n_breaks = 0
        for a, b in zip(legs, legs[1:]):
            if a != b and a[3] != b[2]:
                n_breaks += 1
        uniq = [leg for i, leg in enumerate(legs) if i == 0 or legs[i - 1] != leg]
        for a, b in zip(uniq, uniq[1:]):
            if a[3] != b[2]:
                breaks.append((*key, a[1], a[3], a[0], b[1], b[2], b[0]))
        chains[key] = (len(legs), [legs[0][2]] + [leg[3] for leg in legs], n_breaks)
    return chains, breaks


def _day(tail, sched, fn, o, d, **extra):
    return {"tail_number": tail, "year": 2025, "month": 3, "day": 4, "scheduled_departure": sched,
            "flight_number": fn, "origin_airport": o, "destination_airport": d, **extra}


# Made-up legs for the test: copies, same-key variants, a cancelled leg,
# differently spelled and empty tails, and a leg without destination.
ROWS = [
    _day("N1", 600, 10, "AAA", "BBB"),
    _day("N1", 600, 10, "AAA", "BBB"),  # exact copy: one leg
    _day("N1", 900, 11, "BBB", "CCC"),
    _day("N1", 900, 11, "BBB", "CCC", departure_delay=4.0),  # same keys, other values
    _day("N1", 1200, 12, "DDD", "AAA"),  # departs away from where it landed
    _day("N1", 1500, 13, "AAA", "EEE", cancelled=1),  # cancelled: not a leg
    _day(" n1", 700, 20, "CCC", "AAA"),  # different spelling: another aircraft
    _day("", 800, 30, "AAA", "BBB"),
    _day("", 800, 31, "CCC", "DDD"),
    _day("N2", 1000, 40, "AAA", None),  # no destination: not a leg
    _day("N2", 1100, 41, "BBB", "AAA", cancelled=None),
]


def test_chains_and_breaks_small(spark):
    flights = flights_df(spark, ROWS)
    chains, breaks = _expected(ROWS)
    got = {
        (r["tail_number"], r["year"], r["month"], r["day"]): (r["legs"], r["itinerary"], r["breaks"])
        for r in aircraft.aircraft_daily_chains(flights).collect()
    }
    assert got == chains
    assert sorted(map(tuple, aircraft.aircraft_rotation_breaks(flights).collect())) == sorted(breaks)


def test_chains_and_breaks_on_odd_tables(spark, data_root):
    flights = DataFolder(spark, f"{data_root}/odd").flights()
    rows = [r.asDict() for r in flights.collect()]
    chains, breaks = _expected(rows)
    got = aircraft.aircraft_daily_chains(flights).collect()
    assert len(got) == len(chains)
    for r in got:
        assert (r["legs"], r["itinerary"], r["breaks"]) == chains[(r["tail_number"], r["year"], r["month"], r["day"])]
    assert sorted(map(tuple, aircraft.aircraft_rotation_breaks(flights).collect())) == sorted(breaks)
    assert sum(c[2] for c in chains.values()) == len(breaks)


def test_random_rotations_match_python(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Made-up legs: few tails and minutes, so buckets hold several legs.
    leg = st.builds(
        lambda tail, sched, fn, o, d, cancelled: _day(tail, sched, fn, o, d, cancelled=cancelled),
        st.sampled_from(["N1", "N2", ""]),
        st.sampled_from([600, 601, 900]),
        st.integers(1, 4),
        st.sampled_from(["AAA", "BBB", "CCC"]),
        st.sampled_from(["AAA", "BBB", "CCC"]),
        st.sampled_from([0, 1, None]),
    )

    @settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(leg, min_size=1, max_size=30))
    def check(rows):
        flights = flights_df(spark, rows)
        chains, breaks = _expected(rows)
        got = {
            (r["tail_number"], r["year"], r["month"], r["day"]): (r["legs"], r["itinerary"], r["breaks"])
            for r in aircraft.aircraft_daily_chains(flights).collect()
        }
        assert got == chains
        assert sorted(map(tuple, aircraft.aircraft_rotation_breaks(flights).collect())) == sorted(breaks)

    check()
