"""Property checks on random small flight tables against plain Python."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contrail.plans import marts
from tests.helpers import airlines_df, flights_df

# Made-up codes and tails for generated test tables.
CODES = ["AA", "BB", "B2", "ZZ", None]
TAILS = ["N1", "n1", " N1", "", "N2", None]
PORTS = ["AAA", "BBB", "CCC", None]

flight = st.fixed_dictionaries(
    {
        "airline": st.sampled_from(CODES),
        "tail_number": st.sampled_from(TAILS),
        "origin_airport": st.sampled_from(PORTS),
        "destination_airport": st.sampled_from(PORTS),
        "day_of_week": st.one_of(st.none(), st.integers(1, 7)),
        "departure_delay": st.one_of(st.none(), st.integers(-30, 1500).map(float)),
        "air_time": st.one_of(st.none(), st.integers(10, 400).map(float)),
        "distance": st.one_of(st.none(), st.integers(50, 3000)),
        "diverted": st.sampled_from([0, 1, None]),
        "cancelled": st.sampled_from([0, 1, None]),
        "cancellation_reason": st.sampled_from(["A", "B", "C", "D", "a", " A", None]),
    }
)

AIRLINES = [("AA", "Alpha"), ("BB", "Beta"), ("B2", "Beta"), ("CC", "Gamma")]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(flight, max_size=40), st.integers(1, 5))
def test_airline_summary_matches_python_and_ignores_partitioning(spark, rows, parts):
    df = flights_df(spark, rows).repartition(parts)
    got = sorted(map(tuple, marts.airline_summary(df, airlines_df(spark, AIRLINES)).collect()), key=repr)
    names = dict(AIRLINES)
    groups = defaultdict(list)
    for r in rows:
        groups[r["airline"]].append(r)
    want = []
    for code, rs in groups.items():
        if code not in names:
            continue

        def mean(col):
            vals = [r[col] for r in rs if r[col] is not None]
            return sum(vals) / len(vals) if vals else None

        want.append(
            (
                names[code],
                sum(1 for r in rs if r["cancelled"] != 1 and r["diverted"] != 1),
                sum(1 for r in rs if r["diverted"] == 1),
                sum(1 for r in rs if r["cancelled"] == 1),
                mean("distance"),
                mean("air_time"),
                *[sum(1 for r in rs if r["cancellation_reason"] == c) for c in "ABCD"],
            )
        )
    want = sorted(want, key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[6:] == w[6:]
        for a, b in zip(g[4:6], w[4:6]):
            assert (a is None and b is None) or abs(a - b) < 1e-9


@SETTINGS
@given(st.lists(flight, max_size=40), st.integers(1, 6))
def test_top_aircraft_is_prefix_of_total_order(spark, rows, k):
    got = [tuple(r) for r in marts.top_aircraft(flights_df(spark, rows), k).collect()]
    counts = Counter(r["tail_number"] for r in rows if r["tail_number"] is not None)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:k]
    assert got == want


@SETTINGS
@given(st.lists(flight, max_size=40))
def test_correlation_is_null_or_bounded(spark, rows):
    for r in marts.airport_delay_profile(flights_df(spark, rows)).collect():
        c = r["corr_delay2day_of_week"]
        assert c is None or -1.0 <= c <= 1.0
        assert r["min_delay"] is None or r["min_delay"] <= r["avg_delay"] <= r["max_delay"]
