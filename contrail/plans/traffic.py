"""Traffic by route, airport, date, hour and weekday.

All of these are single-pass grouped aggregations: Spark aggregates each
task's rows first and shuffles only the partial rows, so a hub airport or
busy route adds one partial row per task rather than skewing a reducer.
Queries that look at both ends of a flight turn each row into its two
airport roles with ``stack`` and aggregate once, instead of scanning the
fact twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.measures import is_one
from contrail.operators.joins import lookup
from contrail.operators.ranking import top_k, top_k_per_group
from contrail.sources.tables import DataFolder

_ROUTE = ["origin_airport", "destination_airport"]


def route_traffic(flights: DataFrame) -> DataFrame:
    """Every directed route (NULL codes grouped) with flights, cancellations,
    flights naming an aircraft, and mean air time and distance."""
    return flights.groupBy(*_ROUTE).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(is_one("cancelled")).alias("cancelled"),
        F.count("tail_number").alias("with_tail"),
        F.avg("air_time").alias("avg_air_time"),
        F.avg("distance").alias("avg_distance"),
    )


def _airport_roles(flights: DataFrame, *extra: tuple[str, str]) -> DataFrame:
    """One row per (flight, role): code, is_departure, and per-role values.

    ``extra`` lists (origin-side column, destination-side column) pairs;
    each comes out as ``dep_<n>`` and ``arr_<n>`` holding the value only on
    the matching side.
    """
    parts_o = ["origin_airport", "1", "0"]
    parts_d = ["destination_airport", "0", "1"]
    names = ["code", "departure", "arrival"]
    for i, (o_col, d_col) in enumerate(extra):
        parts_o += [o_col, "CAST(NULL AS DOUBLE)"]
        parts_d += ["CAST(NULL AS DOUBLE)", d_col]
        names += [f"dep_{i}", f"arr_{i}"]
    expr = f"stack(2, {', '.join(parts_o)}, {', '.join(parts_d)}) AS ({', '.join(names)})"
    return flights.select(F.expr(expr)).where(F.col("code").isNotNull())


def airport_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures, arrivals and movements per airport code used in flights,
    with the airport name when listed (the smallest name if listed twice)."""
    moves = (
        _airport_roles(flights)
        .groupBy("code")
        .agg(
            F.sum("departure").cast("long").alias("departures"),
            F.sum("arrival").cast("long").alias("arrivals"),
        )
    )
    names = airports.where(F.col("iata_code").isNotNull()).groupBy("iata_code").agg(
        F.min("airport").alias("airport_name")
    )
    named = lookup(moves, names, "code", "iata_code", {"airport_name": "airport_name"}, "left")
    return named.select(
        "code",
        "airport_name",
        "departures",
        "arrivals",
        (F.col("departures") + F.col("arrivals")).alias("movements"),
    )


def daily_operations(flights: DataFrame) -> DataFrame:
    """Per stored calendar date: flights, cancellations, diversions, mean delays."""
    return (
        flights.where(
            F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
        )
        .groupBy("year", "month", "day")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(is_one("cancelled")).alias("cancelled"),
            F.count_if(is_one("diverted")).alias("diverted"),
            F.avg("departure_delay").alias("avg_departure_delay"),
            F.avg("arrival_delay").alias("avg_arrival_delay"),
        )
    )


def departure_hour_profile(flights: DataFrame, late_minutes: float = 15) -> DataFrame:
    """Per origin and scheduled hour (hhmm div 100): flights, mean departure
    delay and the share of delays above ``late_minutes``."""
    return (
        flights.where(
            F.col("origin_airport").isNotNull() & F.col("scheduled_departure").isNotNull()
        )
        .groupBy(
            "origin_airport",
            F.expr("CAST(scheduled_departure DIV 100 AS INT)").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg("departure_delay").alias("avg_departure_delay"),
            F.try_divide(
                F.count_if(F.col("departure_delay") > late_minutes).cast("double"),
                F.count("departure_delay"),
            ).alias("late_share"),
        )
    )


def weekday_delay_profile(flights: DataFrame) -> DataFrame:
    """Per stored day_of_week: flights, cancellation rate and mean delays."""
    return flights.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("flights"),
        (F.count_if(is_one("cancelled")) / F.count(F.lit(1))).alias("cancel_rate"),
        F.avg("departure_delay").alias("avg_departure_delay"),
        F.avg("arrival_delay").alias("avg_arrival_delay"),
    )


def top_delayed_routes(flights: DataFrame, k: int = 10, min_flights: int = 50) -> DataFrame:
    """The k routes with the highest mean arrival delay among routes with at
    least ``min_flights`` arrived flights."""
    routes = (
        flights.where(
            F.col("origin_airport").isNotNull()
            & F.col("destination_airport").isNotNull()
            & F.col("arrival_delay").isNotNull()
        )
        .groupBy(*_ROUTE)
        .agg(
            F.count(F.lit(1)).alias("arrived"),
            F.avg("arrival_delay").alias("avg_arrival_delay"),
        )
        .where(F.col("arrived") >= min_flights)
    )
    order = [
        F.col("avg_arrival_delay").desc(),
        F.col("origin_airport").asc(),
        F.col("destination_airport").asc(),
    ]
    return top_k(routes, order, k)


def busiest_routes_by_month(flights: DataFrame, k: int = 5) -> DataFrame:
    """The k routes with the most flights in each (year, month)."""
    counts = (
        flights.where(
            F.col("year").isNotNull()
            & F.col("month").isNotNull()
            & F.col("origin_airport").isNotNull()
            & F.col("destination_airport").isNotNull()
        )
        .groupBy("year", "month", *_ROUTE)
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    order = [F.col("flights").desc(), F.col("origin_airport"), F.col("destination_airport")]
    ranked = top_k_per_group(counts, ["year", "month"], order, k, "route_rank")
    return ranked.select("year", "month", "route_rank", *_ROUTE, "flights")


def country_pair_flows(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights and mean distance per (origin country, destination country).

    Flights are first reduced to routes, so the airport lookups join one
    row per route instead of one per flight.
    """
    routes = flights.groupBy(*_ROUTE).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("distance").cast("long")).alias("dist_sum"),
        F.count("distance").alias("dist_n"),
    )
    routes = lookup(routes, airports, "origin_airport", "iata_code", {"country": "origin_country"})
    routes = lookup(
        routes, airports, "destination_airport", "iata_code", {"country": "destination_country"}
    )
    return routes.groupBy("origin_country", "destination_country").agg(
        F.sum("n").cast("long").alias("flights"),
        F.try_divide(F.sum("dist_sum").cast("double"), F.sum("dist_n")).alias("avg_distance"),
    )


def taxi_times_by_airport(flights: DataFrame) -> DataFrame:
    """Mean taxi-out of departures and taxi-in of arrivals per airport code."""
    roles = _airport_roles(flights, ("taxi_out", "taxi_in"))
    return roles.groupBy("code").agg(
        F.count("dep_0").alias("taxi_out_flights"),
        F.avg("dep_0").alias("avg_taxi_out"),
        F.count("arr_0").alias("taxi_in_flights"),
        F.avg("arr_0").alias("avg_taxi_in"),
    )


def schedule_padding_by_route(flights: DataFrame) -> DataFrame:
    """Per route: mean planned minus actual gate-to-gate time, and the share
    of flights finishing early."""
    return (
        flights.where(
            F.col("origin_airport").isNotNull()
            & F.col("destination_airport").isNotNull()
            & F.col("scheduled_time").isNotNull()
            & F.col("elapsed_time").isNotNull()
        )
        .groupBy(*_ROUTE)
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg(F.col("scheduled_time") - F.col("elapsed_time")).alias("avg_padding"),
            (
                F.count_if(F.col("elapsed_time") < F.col("scheduled_time")) / F.count(F.lit(1))
            ).alias("early_share"),
        )
    )


def run_route_traffic(spark, data_dir):
    return route_traffic(DataFolder(spark, data_dir).flights())


def run_airport_traffic(spark, data_dir):
    folder = DataFolder(spark, data_dir)
    return airport_traffic(folder.flights(), folder.airports())


def run_daily_operations(spark, data_dir):
    return daily_operations(DataFolder(spark, data_dir).flights())


def run_departure_hour_profile(spark, data_dir):
    return departure_hour_profile(DataFolder(spark, data_dir).flights())


def run_weekday_delay_profile(spark, data_dir):
    return weekday_delay_profile(DataFolder(spark, data_dir).flights())


def run_top_delayed_routes(spark, data_dir):
    return top_delayed_routes(DataFolder(spark, data_dir).flights())


def run_busiest_routes_by_month(spark, data_dir):
    return busiest_routes_by_month(DataFolder(spark, data_dir).flights())


def run_country_pair_flows(spark, data_dir):
    folder = DataFolder(spark, data_dir)
    return country_pair_flows(folder.flights(), folder.airports())


def run_taxi_times_by_airport(spark, data_dir):
    return taxi_times_by_airport(DataFolder(spark, data_dir).flights())


def run_schedule_padding_by_route(spark, data_dir):
    return schedule_padding_by_route(DataFolder(spark, data_dir).flights())


ROUTE_TRAFFIC_SQL = """
SELECT origin_airport, destination_airport, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       count(tail_number) AS with_tail,
       avg(air_time) AS avg_air_time, avg(distance) AS avg_distance
FROM flights
GROUP BY origin_airport, destination_airport
"""

AIRPORT_TRAFFIC_SQL = """
WITH moves AS (
  SELECT origin_airport AS code, 1 AS dep, 0 AS arr FROM flights WHERE origin_airport IS NOT NULL
  UNION ALL
  SELECT destination_airport, 0, 1 FROM flights WHERE destination_airport IS NOT NULL
), t AS (
  SELECT code, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals FROM moves GROUP BY code
), n AS (
  SELECT iata_code, min(airport) AS airport_name FROM airports GROUP BY iata_code
)
SELECT t.code, n.airport_name, departures, arrivals, departures + arrivals AS movements
FROM t LEFT JOIN n ON t.code = n.iata_code
"""

DAILY_OPERATIONS_SQL = """
SELECT year, month, day, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE diverted = 1) AS diverted,
       avg(departure_delay) AS avg_departure_delay,
       avg(arrival_delay) AS avg_arrival_delay
FROM flights
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY year, month, day
"""

DEPARTURE_HOUR_PROFILE_SQL = """
SELECT origin_airport, CAST(scheduled_departure // 100 AS INTEGER) AS hour,
       count(*) AS flights,
       avg(departure_delay) AS avg_departure_delay,
       (count(*) FILTER (WHERE departure_delay > 15))::DOUBLE
         / nullif(count(departure_delay), 0) AS late_share
FROM flights
WHERE origin_airport IS NOT NULL AND scheduled_departure IS NOT NULL
GROUP BY 1, 2
"""

WEEKDAY_DELAY_PROFILE_SQL = """
SELECT day_of_week, count(*) AS flights,
       (count(*) FILTER (WHERE cancelled = 1))::DOUBLE / count(*) AS cancel_rate,
       avg(departure_delay) AS avg_departure_delay,
       avg(arrival_delay) AS avg_arrival_delay
FROM flights
GROUP BY day_of_week
"""

TOP_DELAYED_ROUTES_SQL = """
SELECT origin_airport, destination_airport, count(*) AS arrived,
       avg(arrival_delay) AS avg_arrival_delay
FROM flights
WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
  AND arrival_delay IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 50
ORDER BY 4 DESC, 1, 2
LIMIT 10
"""

BUSIEST_ROUTES_BY_MONTH_SQL = """
SELECT year, month, route_rank, origin_airport, destination_airport, flights
FROM (
  SELECT year, month, origin_airport, destination_airport, count(*) AS flights,
         CAST(row_number() OVER (PARTITION BY year, month
                                 ORDER BY count(*) DESC, origin_airport, destination_airport)
              AS INTEGER) AS route_rank
  FROM flights
  WHERE year IS NOT NULL AND month IS NOT NULL
    AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
WHERE route_rank <= 5
"""

COUNTRY_PAIR_FLOWS_SQL = """
SELECT o.country AS origin_country, d.country AS destination_country,
       count(*) AS flights, avg(f.distance) AS avg_distance
FROM flights f
JOIN airports o ON f.origin_airport = o.iata_code
JOIN airports d ON f.destination_airport = d.iata_code
GROUP BY 1, 2
"""

TAXI_TIMES_BY_AIRPORT_SQL = """
WITH r AS (
  SELECT origin_airport AS code, taxi_out AS t_out, NULL::DOUBLE AS t_in FROM flights
  WHERE origin_airport IS NOT NULL
  UNION ALL
  SELECT destination_airport, NULL::DOUBLE, taxi_in FROM flights
  WHERE destination_airport IS NOT NULL
)
SELECT code, count(t_out) AS taxi_out_flights, avg(t_out) AS avg_taxi_out,
       count(t_in) AS taxi_in_flights, avg(t_in) AS avg_taxi_in
FROM r GROUP BY code
"""

SCHEDULE_PADDING_BY_ROUTE_SQL = """
SELECT origin_airport, destination_airport, count(*) AS flights,
       avg(scheduled_time - elapsed_time) AS avg_padding,
       (count(*) FILTER (WHERE elapsed_time < scheduled_time))::DOUBLE / count(*) AS early_share
FROM flights
WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
  AND scheduled_time IS NOT NULL AND elapsed_time IS NOT NULL
GROUP BY 1, 2
"""
