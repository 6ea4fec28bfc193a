"""Physical plans: pruned scans, no fact shuffle for lookups, no Python in
the query path, partial aggregation before shuffles."""

import re

import pytest

from contrail.plans import aircraft, carriers, delays, marts, traffic
from contrail.sources.tables import DataFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    folder = DataFolder(spark, sf001)
    return folder.flights(), folder.airlines(), folder.airports()


def test_flight_details_broadcasts_dimensions_and_never_shuffles_the_fact(tables):
    flights, airlines, airports = tables
    plan = _plan(marts.flight_details(flights, airlines, airports))
    assert plan.count("BroadcastHashJoin") == 3
    assert "Exchange hashpartitioning" not in plan
    assert "ReadSchema: struct<airline:string,tail_number:string,origin_airport:string,destination_airport:string>" in plan


def test_marts_read_only_the_columns_they_use(tables):
    flights, airlines, _ = tables
    schemas = re.findall(r"ReadSchema: (struct<[^\s]*)", _plan(marts.airline_summary(flights, airlines)))
    fact = [s for s in schemas if s.startswith("struct<airline:string,air_time")]
    assert len(fact) == 1
    for unused in ("year:", "tail_number:", "departure_delay:", "weather_delay:"):
        assert unused not in fact[0]
    routes = _plan(marts.top_routes(flights))
    assert "ReadSchema: struct<tail_number:string,origin_airport:string,destination_airport:string,air_time:double>" in routes
    assert "PushedFilters: [IsNotNull(tail_number)]" in routes


@pytest.mark.parametrize(
    "build",
    [
        lambda f, a, p: marts.top_aircraft(f),
        lambda f, a, p: marts.airport_delay_stats(f),
        lambda f, a, p: marts.airline_summary(f, a),
        lambda f, a, p: traffic.airport_traffic(f, p),
        lambda f, a, p: carriers.airline_network_size(f),
        lambda f, a, p: aircraft.aircraft_rotation_breaks(f),
    ],
)
def test_no_python_and_partial_aggregation(tables, build):
    plan = _plan(build(*tables))
    assert "Python" not in plan and "ArrowEval" not in plan
    below_the_shuffle = plan[plan.rindex("Exchange hashpartitioning") :]
    assert "Aggregate(" in below_the_shuffle


def test_top_k_per_group_limits_before_shuffle(tables):
    flights, _, _ = tables
    plan = _plan(carriers.top_aircraft_per_airline(flights))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_delay_outliers_leave_the_flights_where_they_are(spark, data_root):
    """Also when the planner would not broadcast a table as large as the flights."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200KB")
    try:
        flights = DataFolder(spark, f"{data_root}/sf0.1").flights()
        plan = _plan(delays.departure_delay_outliers(flights))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
