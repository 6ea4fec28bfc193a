"""Approximate queries checked against exact answers and their error bounds."""

import duckdb
import pytest

from contrail.plans import estimates
from contrail.sources.tables import DataFolder
from tests.conftest import same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_aircraft_per_route_within_bounds(spark, data_root, scale):
    sf001 = f"{data_root}/{scale}"
    exact = {
        (o, d): (n, a)
        for o, d, n, a in duckdb.sql(
            f"SELECT origin_airport, destination_airport, count(*), count(DISTINCT tail_number) "
            f"FROM '{sf001}/flights.parquet' WHERE origin_airport IS NOT NULL AND "
            f"destination_airport IS NOT NULL AND tail_number IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    got = estimates.approx_distinct_aircraft_per_route(DataFolder(spark, sf001).flights()).collect()
    assert len(got) == len(exact)
    for r in got:
        n, a = exact[(r["origin_airport"], r["destination_airport"])]
        assert r["flights"] == n and r["aircraft"] <= n
        assert r["aircraft"] == a if a <= 10 else abs(r["aircraft"] - a) <= 0.05 * a


def test_distinct_routes_per_airline_within_bounds(spark, data_root):
    path = f"{data_root}/sf0.1"
    exact = {
        r[0]: r[1:]
        for r in duckdb.sql(
            f"SELECT airline, count(*), count(DISTINCT CASE WHEN origin_airport IS NOT NULL AND "
            f"destination_airport IS NOT NULL THEN [origin_airport, destination_airport] END), "
            f"count(DISTINCT tail_number) FROM '{path}/flights.parquet' GROUP BY 1"
        ).fetchall()
    }
    got = estimates.approx_distinct_routes_per_airline(DataFolder(spark, path).flights()).collect()
    assert len(got) == len(exact)
    for r in got:
        n, routes, aircraft = exact[r["airline"]]
        assert r["flights"] == n
        for est, ex in ((r["routes"], routes), (r["aircraft"], aircraft)):
            assert est == ex if ex <= 10 else abs(est - ex) <= 0.05 * ex


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delay_quantiles_rank_error(spark, data_root, scale):
    sf001 = f"{data_root}/{scale}"
    values = {}
    for o, d in duckdb.sql(
        f"SELECT origin_airport, departure_delay FROM '{sf001}/flights.parquet' "
        f"WHERE origin_airport IS NOT NULL AND departure_delay IS NOT NULL"
    ).fetchall():
        values.setdefault(o, []).append(d)
    got = estimates.approx_delay_quantiles_by_airport(DataFolder(spark, sf001).flights()).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[r["origin_airport"]])
        n = len(vs)
        assert r["delays"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = q * n
            assert lo - slack <= target <= hi + slack


def test_top_aircraft_heavy_hitter_bounds(spark, data_root):
    path = f"{data_root}/sf0.1"
    counts = dict(
        duckdb.sql(
            f"SELECT tail_number, count(*) FROM '{path}/flights.parquet' "
            f"WHERE tail_number IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[9]
    got = estimates.approx_top_aircraft(DataFolder(spark, path).flights()).collect()
    assert len(got) == 10
    names = {r["TAIL_NUMBER"] for r in got}
    for r in got:
        assert abs(r["count"] - counts[r["TAIL_NUMBER"]]) <= 0.001 * total
        assert counts[r["TAIL_NUMBER"]] >= kth - 0.002 * total
    for t, c in counts.items():
        if c > kth + 0.002 * total:
            assert t in names


def test_sampled_air_time_close_to_exact_and_reproducible(spark, data_root):
    path = f"{data_root}/sf0.1"
    flights = DataFolder(spark, path).flights()
    got = estimates.sampled_route_air_time(flights).collect()
    for parts in (2, 7):  # the sample is the same however the rows are split
        again = estimates.sampled_route_air_time(flights.repartition(parts)).collect()
        same_rows(again, got)
    assert got
    exact = {
        (o, d): m
        for o, d, m in duckdb.sql(
            f"SELECT origin_airport, destination_airport, avg(air_time) FROM '{path}/flights.parquet' "
            f"WHERE air_time IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    misses = [r for r in got if abs(r["est_avg_air_time"] - exact[(r["origin_airport"], r["destination_airport"])]) > 5 * r["std_error"] + 1e-9]
    assert len(misses) <= max(1, len(got) // 100)
