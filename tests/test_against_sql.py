"""Every query with a SQL statement of what it returns, against DuckDB."""

import pytest

from contrail.plans import aircraft, carriers, delays, jobs, marts, planning, quality, traffic
from contrail.sources.tables import DataFolder
from tests.conftest import duck, same_rows

F_ = "flights"
CASES = {
    "flights_per_tail": (marts.flights_per_tail, [F_], marts.FLIGHTS_PER_TAIL_SQL),
    "top_aircraft": (marts.top_aircraft, [F_], marts.TOP_AIRCRAFT_SQL),
    "top_routes": (marts.top_routes, [F_], marts.TOP_ROUTES_SQL),
    "airport_delay_profile": (marts.airport_delay_profile, [F_], marts.AIRPORT_DELAY_PROFILE_SQL),
    "airport_delay_stats": (marts.airport_delay_stats, [F_], marts.AIRPORT_DELAY_STATS_SQL),
    "flight_details": (marts.flight_details, [F_, "airlines", "airports"], marts.FLIGHT_DETAILS_SQL),
    "airline_summary": (marts.airline_summary, [F_, "airlines"], marts.AIRLINE_SUMMARY_SQL),
    "carrier_outcomes_by_code": (
        marts.carrier_outcomes_by_code,
        [F_],
        marts.CARRIER_OUTCOMES_BY_CODE_SQL,
    ),
    "route_traffic": (traffic.route_traffic, [F_], traffic.ROUTE_TRAFFIC_SQL),
    "airport_traffic": (traffic.airport_traffic, [F_, "airports"], traffic.AIRPORT_TRAFFIC_SQL),
    "daily_operations": (traffic.daily_operations, [F_], traffic.DAILY_OPERATIONS_SQL),
    "departure_hour_profile": (
        traffic.departure_hour_profile,
        [F_],
        traffic.DEPARTURE_HOUR_PROFILE_SQL,
    ),
    "weekday_delay_profile": (
        traffic.weekday_delay_profile,
        [F_],
        traffic.WEEKDAY_DELAY_PROFILE_SQL,
    ),
    "top_delayed_routes": (traffic.top_delayed_routes, [F_], traffic.TOP_DELAYED_ROUTES_SQL),
    "busiest_routes_by_month": (
        traffic.busiest_routes_by_month,
        [F_],
        traffic.BUSIEST_ROUTES_BY_MONTH_SQL,
    ),
    "country_pair_flows": (
        traffic.country_pair_flows,
        [F_, "airports"],
        traffic.COUNTRY_PAIR_FLOWS_SQL,
    ),
    "taxi_times_by_airport": (
        traffic.taxi_times_by_airport,
        [F_],
        traffic.TAXI_TIMES_BY_AIRPORT_SQL,
    ),
    "schedule_padding_by_route": (
        traffic.schedule_padding_by_route,
        [F_],
        traffic.SCHEDULE_PADDING_BY_ROUTE_SQL,
    ),
    "monthly_airline_summary": (
        carriers.monthly_airline_summary,
        [F_, "airlines"],
        carriers.MONTHLY_AIRLINE_SUMMARY_SQL,
    ),
    "airline_name_rollup": (
        carriers.airline_name_rollup,
        [F_, "airlines"],
        carriers.AIRLINE_NAME_ROLLUP_SQL,
    ),
    "cancellations_by_reason_month": (
        carriers.cancellations_by_reason_month,
        [F_],
        carriers.CANCELLATIONS_BY_REASON_MONTH_SQL,
    ),
    "delay_weekday_correlation_by_airline": (
        carriers.delay_weekday_correlation_by_airline,
        [F_],
        carriers.DELAY_WEEKDAY_CORRELATION_BY_AIRLINE_SQL,
    ),
    "on_time_by_airline_month": (
        carriers.on_time_by_airline_month,
        [F_],
        carriers.ON_TIME_BY_AIRLINE_MONTH_SQL,
    ),
    "delay_cause_minutes_by_airline": (
        carriers.delay_cause_minutes_by_airline,
        [F_],
        carriers.DELAY_CAUSE_MINUTES_BY_AIRLINE_SQL,
    ),
    "airline_network_size": (
        carriers.airline_network_size,
        [F_],
        carriers.AIRLINE_NETWORK_SIZE_SQL,
    ),
    "top_aircraft_per_airline": (
        carriers.top_aircraft_per_airline,
        [F_],
        carriers.TOP_AIRCRAFT_PER_AIRLINE_SQL,
    ),
    "arrival_delay_regression": (
        carriers.arrival_delay_regression,
        [F_],
        carriers.ARRIVAL_DELAY_REGRESSION_SQL,
    ),
    "airline_hub_concentration": (
        carriers.airline_hub_concentration,
        [F_],
        carriers.AIRLINE_HUB_CONCENTRATION_SQL,
    ),
    "route_competition": (carriers.route_competition, [F_], carriers.ROUTE_COMPETITION_SQL),
    "delay_cause_mix_by_airport": (
        delays.delay_cause_mix_by_airport,
        [F_],
        delays.DELAY_CAUSE_MIX_BY_AIRPORT_SQL,
    ),
    "departure_delay_outliers": (
        delays.departure_delay_outliers,
        [F_],
        delays.DEPARTURE_DELAY_OUTLIERS_SQL,
    ),
    "air_time_from_distance": (
        delays.air_time_from_distance,
        [F_],
        delays.AIR_TIME_FROM_DISTANCE_SQL,
    ),
    "flights_column_profile": (
        quality.flights_column_profile,
        [F_],
        quality.FLIGHTS_COLUMN_PROFILE_SQL,
    ),
    "orphan_codes": (quality.orphan_codes, [F_, "airlines", "airports"], quality.ORPHAN_CODES_SQL),
    "duplicate_reference_codes": (
        quality.duplicate_reference_codes,
        ["airlines", "airports"],
        quality.DUPLICATE_REFERENCE_CODES_SQL,
    ),
    "repeated_flight_rows": (
        quality.repeated_flight_rows,
        [F_],
        quality.REPEATED_FLIGHT_ROWS_SQL,
    ),
    "dedupe_flights": (quality.dedupe_flights, [F_], quality.DEDUPE_FLIGHTS_SQL),
    "calendar_checks": (quality.calendar_checks, [F_], quality.CALENDAR_CHECKS_SQL),
    "flight_time_checks": (quality.flight_time_checks, [F_], quality.FLIGHT_TIME_CHECKS_SQL),
    "cancellation_consistency": (
        quality.cancellation_consistency,
        [F_],
        quality.CANCELLATION_CONSISTENCY_SQL,
    ),
    "route_distance_conflicts": (
        quality.route_distance_conflicts,
        [F_],
        quality.ROUTE_DISTANCE_CONFLICTS_SQL,
    ),
    "route_distance_vs_coordinates": (
        quality.route_distance_vs_coordinates,
        [F_, "airports"],
        quality.ROUTE_DISTANCE_VS_COORDINATES_SQL,
    ),
    "quarantine_flights": (
        lambda f, a, p: quality.split_known_codes(f, a, p)[1],
        [F_, "airlines", "airports"],
        quality.QUARANTINE_FLIGHTS_SQL,
    ),
    "aircraft_utilization": (
        aircraft.aircraft_utilization,
        [F_],
        aircraft.AIRCRAFT_UTILIZATION_SQL,
    ),
    "tail_multi_carrier": (aircraft.tail_multi_carrier, [F_], aircraft.TAIL_MULTI_CARRIER_SQL),
    "delay_propagation_by_airport": (
        aircraft.delay_propagation_by_airport,
        [F_],
        aircraft.DELAY_PROPAGATION_BY_AIRPORT_SQL,
    ),
    "aircraft_rotation_breaks": (
        aircraft.aircraft_rotation_breaks,
        [F_],
        aircraft.AIRCRAFT_ROTATION_BREAKS_SQL,
    ),
    "airport_peak_hour": (planning.airport_peak_hour, [F_], planning.AIRPORT_PEAK_HOUR_SQL),
    "missed_connections": (planning.missed_connections, [F_], planning.MISSED_CONNECTIONS_SQL),
    "maintenance_checks_due": (
        planning.maintenance_checks_due,
        [F_],
        planning.MAINTENANCE_CHECKS_DUE_SQL,
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, scale, name):
    fn, tables, sql = CASES[name]
    folder = DataFolder(spark, f"{data_root}/{scale}")
    readers = {"flights": folder.flights, "airlines": folder.airlines, "airports": folder.airports}
    got = fn(*[readers[t]() for t in tables]).collect()
    same_rows(got, duck(f"{data_root}/{scale}", sql))


def test_mart_jobs_round_trip(spark, sf001):
    for name, sql in [
        ("top_aircraft", marts.TOP_AIRCRAFT_SQL),
        ("top_routes", marts.TOP_ROUTES_SQL),
    ]:
        got = jobs._mart_in_folder(spark, sf001, name).collect()
        same_rows(got, duck(sf001, sql), ordered=True)
