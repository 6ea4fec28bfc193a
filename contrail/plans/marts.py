"""The five flight marts and their full-table companions.

Each function takes typed DataFrames and returns the result DataFrame
without triggering an action or touching session settings. Aggregations
run partial (per task) before their shuffle, so busy airports, the largest
carrier and frequent aircraft only cost one partial row per task; top-k
ranks merge per-task leaders instead of sorting the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.measures import OUTCOME_COLUMNS, outcome_measures
from contrail.functions.stats import pearson
from contrail.operators.joins import lookup
from contrail.operators.ranking import top_k
from contrail.sources.tables import DataFolder



def top_aircraft_order() -> list:
    """Defined order of top_aircraft: most flights first, then tail number."""
    return [F.col("count").desc(), F.col("TAIL_NUMBER").asc()]


def top_routes_order() -> list:
    """Defined order of top_routes: most flights first, then the route codes."""
    return [
        F.col("tail_count").desc(),
        F.col("ORIGIN_AIRPORT").asc_nulls_last(),
        F.col("DESTINATION_AIRPORT").asc_nulls_last(),
    ]


def flights_per_tail(flights: DataFrame) -> DataFrame:
    """Flights per aircraft: every non-NULL tail number, compared exactly."""
    return (
        flights.where(F.col("tail_number").isNotNull())
        .groupBy(F.col("tail_number").alias("TAIL_NUMBER"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_aircraft(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k aircraft with the most flights; ties go to the smaller tail number."""
    return top_k(flights_per_tail(flights), top_aircraft_order(), k)


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k directed routes with the most flights naming an aircraft, with
    the mean air time of those flights. NULL airport codes form a group."""
    routes = (
        flights.where(F.col("tail_number").isNotNull())
        .groupBy(
            F.col("origin_airport").alias("ORIGIN_AIRPORT"),
            F.col("destination_airport").alias("DESTINATION_AIRPORT"),
        )
        .agg(
            F.count(F.lit(1)).alias("tail_count"),
            F.avg("air_time").alias("avg_air_time"),
        )
    )
    return top_k(routes, top_routes_order(), k)


def airport_delay_profile(flights: DataFrame) -> DataFrame:
    """Departure-delay statistics and delay/weekday correlation per origin."""
    return (
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy(F.col("origin_airport").alias("ORIGIN_AIRPORT"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count("departure_delay").alias("delays"),
            F.avg("departure_delay").alias("avg_delay"),
            F.min("departure_delay").alias("min_delay"),
            F.max("departure_delay").alias("max_delay"),
            pearson("departure_delay", "day_of_week").alias("corr_delay2day_of_week"),
        )
    )


def airport_delay_stats(flights: DataFrame, threshold: float = 1000) -> DataFrame:
    """Delay statistics of origins whose largest delay is strictly above
    ``threshold`` minutes; the statistics cover all their flights."""
    return (
        airport_delay_profile(flights)
        .where(F.col("max_delay") > F.lit(threshold))
        .select(
            "ORIGIN_AIRPORT",
            "avg_delay",
            "min_delay",
            "max_delay",
            "corr_delay2day_of_week",
        )
    )


_AIRPORT_ROLE = {
    "ORIGIN": "origin_airport",
    "DESTINATION": "destination_airport",
}


def flight_details(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight with its airline name and both airports' country, name
    and coordinates. Flights whose codes are not all listed are dropped."""
    out = flights.select("airline", "tail_number", "origin_airport", "destination_airport")
    for role, key in _AIRPORT_ROLE.items():
        out = lookup(
            out,
            airports,
            key,
            "iata_code",
            {
                "country": f"{role}_COUNTRY",
                "airport": f"{role}_AIRPORT_NAME",
                "latitude": f"{role}_LATITUDE",
                "longitude": f"{role}_LONGITUDE",
            },
        )
    out = lookup(out, airlines, "airline", "iata_code", {"airline": "AIRLINE_NAME"})
    return out.select(
        "AIRLINE_NAME",
        F.col("tail_number").alias("TAIL_NUMBER"),
        "ORIGIN_COUNTRY",
        "ORIGIN_AIRPORT_NAME",
        "ORIGIN_LATITUDE",
        "ORIGIN_LONGITUDE",
        "DESTINATION_COUNTRY",
        "DESTINATION_AIRPORT_NAME",
        "DESTINATION_LATITUDE",
        "DESTINATION_LONGITUDE",
    )


def carrier_outcomes_by_code(flights: DataFrame) -> DataFrame:
    """Outcome summary per carrier code, NULL and unlisted codes included."""
    return flights.groupBy("airline").agg(
        F.count(F.lit(1)).alias("flights"), *outcome_measures()
    )


def airline_summary(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Outcome summary per listed carrier code, labelled with its name.

    Flights are aggregated by code before the join, so only one row per
    code meets the airlines table.
    """
    by_code = flights.groupBy("airline").agg(*outcome_measures())
    labelled = lookup(by_code, airlines, "airline", "iata_code", {"airline": "AIRLINE_NAME"})
    return labelled.select("AIRLINE_NAME", *OUTCOME_COLUMNS)


TOP_AIRCRAFT_SQL = """
SELECT tail_number AS TAIL_NUMBER, count(*) AS count
FROM flights
WHERE tail_number IS NOT NULL
GROUP BY tail_number
ORDER BY 2 DESC, 1
LIMIT 10
"""

FLIGHTS_PER_TAIL_SQL = """
SELECT tail_number AS TAIL_NUMBER, count(*) AS count
FROM flights
WHERE tail_number IS NOT NULL
GROUP BY tail_number
"""

TOP_ROUTES_SQL = """
SELECT origin_airport AS ORIGIN_AIRPORT, destination_airport AS DESTINATION_AIRPORT,
       count(*) AS tail_count, avg(air_time) AS avg_air_time
FROM flights
WHERE tail_number IS NOT NULL
GROUP BY origin_airport, destination_airport
ORDER BY 3 DESC, 1 NULLS LAST, 2 NULLS LAST
LIMIT 10
"""

AIRPORT_DELAY_PROFILE_SQL = """
SELECT origin_airport AS ORIGIN_AIRPORT,
       count(*) AS flights,
       count(departure_delay) AS delays,
       avg(departure_delay) AS avg_delay,
       min(departure_delay) AS min_delay,
       max(departure_delay) AS max_delay,
       regr_sxy(departure_delay, day_of_week)
         / nullif(sqrt(regr_sxx(departure_delay, day_of_week)
                     * regr_syy(departure_delay, day_of_week)), 0) AS corr_delay2day_of_week
FROM flights
WHERE origin_airport IS NOT NULL
GROUP BY origin_airport
"""

AIRPORT_DELAY_STATS_SQL = """
SELECT origin_airport AS ORIGIN_AIRPORT,
       avg(departure_delay) AS avg_delay,
       min(departure_delay) AS min_delay,
       max(departure_delay) AS max_delay,
       regr_sxy(departure_delay, day_of_week)
         / nullif(sqrt(regr_sxx(departure_delay, day_of_week)
                     * regr_syy(departure_delay, day_of_week)), 0) AS corr_delay2day_of_week
FROM flights
WHERE origin_airport IS NOT NULL
GROUP BY origin_airport
HAVING max(departure_delay) > 1000
"""

FLIGHT_DETAILS_SQL = """
SELECT a.airline AS AIRLINE_NAME, f.tail_number AS TAIL_NUMBER,
       o.country AS ORIGIN_COUNTRY, o.airport AS ORIGIN_AIRPORT_NAME,
       o.latitude AS ORIGIN_LATITUDE, o.longitude AS ORIGIN_LONGITUDE,
       d.country AS DESTINATION_COUNTRY, d.airport AS DESTINATION_AIRPORT_NAME,
       d.latitude AS DESTINATION_LATITUDE, d.longitude AS DESTINATION_LONGITUDE
FROM flights f
JOIN airports o ON f.origin_airport = o.iata_code
JOIN airports d ON f.destination_airport = d.iata_code
JOIN airlines a ON f.airline = a.iata_code
"""

OUTCOME_SQL_COLUMNS = """
       count(*) FILTER (WHERE cancelled IS DISTINCT FROM 1
                          AND diverted IS DISTINCT FROM 1) AS correct_count,
       count(*) FILTER (WHERE diverted = 1) AS diverted_count,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled_count,
       avg(distance) AS avg_distance,
       avg(air_time) AS avg_air_time,
       count(*) FILTER (WHERE cancellation_reason = 'A') AS airline_issue_count,
       count(*) FILTER (WHERE cancellation_reason = 'B') AS weather_issue_count,
       count(*) FILTER (WHERE cancellation_reason = 'C') AS nas_issue_count,
       count(*) FILTER (WHERE cancellation_reason = 'D') AS security_issue_count"""

AIRLINE_SUMMARY_SQL = f"""
SELECT a.airline AS AIRLINE_NAME, correct_count, diverted_count, cancelled_count,
       avg_distance, avg_air_time,
       airline_issue_count, weather_issue_count, nas_issue_count, security_issue_count
FROM (
  SELECT airline AS code, {OUTCOME_SQL_COLUMNS}
  FROM flights
  GROUP BY airline
) g
JOIN airlines a ON g.code = a.iata_code
"""

CARRIER_OUTCOMES_BY_CODE_SQL = f"""
SELECT airline, count(*) AS flights, {OUTCOME_SQL_COLUMNS}
FROM flights
GROUP BY airline
"""


def run_flights_per_tail(spark, data_dir):
    return flights_per_tail(DataFolder(spark, data_dir).flights())


def run_airport_delay_profile(spark, data_dir):
    return airport_delay_profile(DataFolder(spark, data_dir).flights())


def run_carrier_outcomes_by_code(spark, data_dir):
    return carrier_outcomes_by_code(DataFolder(spark, data_dir).flights())
