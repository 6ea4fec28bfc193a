"""Checks of a flights delivery and of the reference tables, and cleaning.

Checks return a fixed set of rows (one per check) computed in a single
pass: each row is classified with column expressions and one global
aggregation counts every check at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.measures import is_one
from contrail.functions.stats import haversine_miles
from contrail.operators.distinct import distinct_rows, split_copies
from contrail.schemas import DELAY_CAUSES, FLIGHT_COLUMNS, REASON_COLUMNS
from contrail.sources.tables import DataFolder


def _unpivot(one_row: DataFrame, rows: list[tuple[str, list[str]]], names: list[str]) -> DataFrame:
    """Turn a one-row aggregate into rows: (label, *values) per entry."""
    structs = [
        F.struct(F.lit(label).alias(names[0]), *[F.col(c).alias(n) for c, n in zip(cols, names[1:])])
        for label, cols in rows
    ]
    return one_row.select(F.inline(F.array(*structs)))


def flights_column_profile(flights: DataFrame) -> DataFrame:
    """NULL and non-NULL counts for each of the 31 declared flight columns."""
    counts = flights.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn_{c}") for c in FLIGHT_COLUMNS],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i).cast("int").alias("position"),
            (F.col("_rows") - F.col(f"_nn_{c}")).alias("null_count"),
            F.col(f"_nn_{c}").alias("non_null_count"),
        )
        for i, c in enumerate(FLIGHT_COLUMNS, start=1)
    ]
    return counts.select(F.inline(F.array(*structs)))


def orphan_codes(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes used by flights (per role) that the reference tables do not list."""
    used = (
        flights.select(
            F.expr(
                "stack(3, 'airline', airline, 'origin', origin_airport, "
                "'destination', destination_airport) AS (role, code)"
            )
        )
        .where(F.col("code").isNotNull())
        .groupBy("role", "code")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    listed = (
        airlines.select(F.lit("airline").alias("role"), F.col("iata_code").alias("code"))
        .unionByName(airports.select(F.lit("origin").alias("role"), F.col("iata_code").alias("code")))
        .unionByName(
            airports.select(F.lit("destination").alias("role"), F.col("iata_code").alias("code"))
        )
        .where(F.col("code").isNotNull())
        .distinct()
    )
    return used.join(listed, ["role", "code"], "left_anti")


def duplicate_reference_codes(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes listed in more than one row of airlines or airports."""

    def dupes(df: DataFrame, name: str) -> DataFrame:
        rows = df.where(F.col("iata_code").isNotNull()).groupBy(*df.columns).agg(
            F.count(F.lit(1)).alias("n")
        )
        return (
            rows.groupBy("iata_code")
            .agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("table_name"), "iata_code", "copies", "distinct_rows")
        )

    return dupes(airlines, "airlines").unionByName(dupes(airports, "airports"))


_RECORD_COLUMNS = [
    "year",
    "month",
    "day",
    "airline",
    "flight_number",
    "tail_number",
    "origin_airport",
    "destination_airport",
    "scheduled_departure",
]


def repeated_flight_rows(flights: DataFrame) -> DataFrame:
    """Groups of two or more identical flight rows, with their size."""
    rows = flights.select(*FLIGHT_COLUMNS)
    _, others = split_copies(rows)
    return (
        (rows.where(F.lit(False)) if others is None else others)
        .groupBy(*FLIGHT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*_RECORD_COLUMNS, "copies")
    )


def dedupe_flights(flights: DataFrame) -> DataFrame:
    """Each distinct full flight row once (NULL equals NULL, text exact)."""
    return distinct_rows(flights.select(*FLIGHT_COLUMNS))


def _real_date(y: Column, m: Column, d: Column) -> Column:
    """True when (y, m, d) is a proleptic Gregorian date; assumes non-NULL parts."""
    month_ok = y.between(1, 9999) & m.between(1, 12)
    last = F.when(month_ok, F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))))
    return F.coalesce(month_ok & d.between(F.lit(1), last), F.lit(False))


def calendar_checks(flights: DataFrame) -> DataFrame:
    """Flights with a missing date, an impossible date, or a weekday number
    that disagrees with the date."""
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    present = y.isNotNull() & m.isNotNull() & d.isNotNull()
    real = present & _real_date(y, m, d)
    iso_dow = F.when(real, F.weekday(F.make_date(y, m, d)) + 1)
    mismatch = real & (F.col("day_of_week").isNull() | (iso_dow != F.col("day_of_week")))
    agg = flights.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~present).alias("missing"),
        F.count_if(present).alias("present"),
        F.count_if(present & ~real).alias("invalid"),
        F.count_if(real).alias("real"),
        F.count_if(mismatch).alias("mismatch"),
    )
    return _unpivot(
        agg,
        [
            ("missing_date", ["rows", "missing"]),
            ("invalid_date", ["present", "invalid"]),
            ("weekday_mismatch", ["real", "mismatch"]),
        ],
        ["check_name", "checked", "flights"],
    )


def _equation(lhs: Column, rhs: Column, parts: list[str], tolerance: float):
    complete = F.lit(True)
    for c in parts:
        complete = complete & F.col(c).isNotNull()
    return complete, complete & (F.abs(lhs - rhs) > tolerance)


def flight_time_checks(flights: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Flights breaking the arithmetic between durations, delays and causes."""
    c = F.col
    elapsed = _equation(
        c("elapsed_time"),
        c("taxi_out") + c("air_time") + c("taxi_in"),
        ["elapsed_time", "taxi_out", "air_time", "taxi_in"],
        tolerance,
    )
    arrival = _equation(
        c("arrival_delay"),
        c("departure_delay") + c("elapsed_time") - c("scheduled_time"),
        ["arrival_delay", "departure_delay", "elapsed_time", "scheduled_time"],
        tolerance,
    )
    causes = [col for col, _ in DELAY_CAUSES]
    cause = _equation(
        sum((c(x) for x in causes[1:]), c(causes[0])),
        c("arrival_delay"),
        causes + ["arrival_delay"],
        tolerance,
    )
    agg = flights.agg(
        *[
            expr
            for i, (chk, bad) in enumerate([elapsed, arrival, cause])
            for expr in (F.count_if(chk).alias(f"c{i}"), F.count_if(bad).alias(f"v{i}"))
        ]
    )
    return _unpivot(
        agg,
        [
            ("elapsed_sum", ["c0", "v0"]),
            ("arrival_delay_sum", ["c1", "v1"]),
            ("cause_sum", ["c2", "v2"]),
        ],
        ["check_name", "checked", "violations"],
    )


def cancellation_consistency(flights: DataFrame) -> DataFrame:
    """Flights whose cancellation flag, diversion flag and reason disagree or
    use unknown values; one row per issue."""
    reason = F.col("cancellation_reason")
    known = [code for code, _ in REASON_COLUMNS]

    def out_of_range(flag: str) -> Column:
        return F.col(flag).isNotNull() & ~F.col(flag).isin(0, 1)

    issues = [
        ("cancelled_without_reason", is_one("cancelled") & reason.isNull()),
        ("reason_without_cancel", reason.isNotNull() & ~is_one("cancelled")),
        ("unknown_reason", reason.isNotNull() & ~reason.isin(*known)),
        ("both_flags", is_one("cancelled") & is_one("diverted")),
        ("flag_out_of_range", out_of_range("cancelled") | out_of_range("diverted")),
    ]
    agg = flights.agg(*[F.count_if(cond).alias(f"i{i}") for i, (_, cond) in enumerate(issues)])
    return _unpivot(
        agg, [(name, [f"i{i}"]) for i, (name, _) in enumerate(issues)], ["issue", "flights"]
    )


def route_distance_conflicts(flights: DataFrame) -> DataFrame:
    """Routes whose flights record more than one distinct distance."""
    return (
        flights.where(
            F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull()
        )
        .groupBy("origin_airport", "destination_airport")
        .agg(
            F.count_distinct("distance").alias("distinct_distances"),
            F.min("distance").alias("min_distance"),
            F.max("distance").alias("max_distance"),
            F.count(F.lit(1)).alias("flights"),
        )
        .where(F.col("distinct_distances") > 1)
    )


def route_distance_vs_coordinates(
    flights: DataFrame, airports: DataFrame, limit: float = 0.05
) -> DataFrame:
    """Routes whose mean recorded distance differs from the great-circle
    distance between the airports by more than ``limit`` (relative)."""
    coords = (
        airports.where(F.col("iata_code").isNotNull())
        .groupBy("iata_code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first("latitude").alias("lat"),
            F.first("longitude").alias("lon"),
        )
        .where((F.col("n") == 1) & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    )
    routes = (
        flights.where(
            F.col("origin_airport").isNotNull()
            & F.col("destination_airport").isNotNull()
            & F.col("distance").isNotNull()
        )
        .groupBy("origin_airport", "destination_airport")
        .agg(F.avg("distance").alias("recorded"))
    )
    o = coords.select(
        F.col("iata_code").alias("_o"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1")
    )
    d = coords.select(
        F.col("iata_code").alias("_d"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2")
    )
    joined = routes.join(o, routes["origin_airport"] == o["_o"]).join(
        d, routes["destination_airport"] == d["_d"]
    )
    computed = haversine_miles(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    return (
        joined.select("origin_airport", "destination_airport", "recorded", computed.alias("computed"))
        .where(F.abs(F.col("recorded") - F.col("computed")) > limit * F.col("computed"))
    )


def with_unknown_reason(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """``flights`` with ``reason``: the first code that isn't listed, or NULL."""
    carriers = airlines.where(F.col("iata_code").isNotNull()).select(
        F.col("iata_code").alias("_airline_code"), F.lit(True).alias("_airline_ok")
    ).distinct()
    codes = airports.where(F.col("iata_code").isNotNull()).select("iata_code").distinct()
    origins = codes.select(F.col("iata_code").alias("_origin_code"), F.lit(True).alias("_origin_ok"))
    dests = codes.select(F.col("iata_code").alias("_dest_code"), F.lit(True).alias("_dest_ok"))
    tagged = (
        flights.join(carriers, flights["airline"] == carriers["_airline_code"], "left")
        .join(origins, F.col("origin_airport") == origins["_origin_code"], "left")
        .join(dests, F.col("destination_airport") == dests["_dest_code"], "left")
    )
    reason = (
        F.when(F.col("_airline_ok").isNull(), "unknown_airline")
        .when(F.col("_origin_ok").isNull(), "unknown_origin")
        .when(F.col("_dest_ok").isNull(), "unknown_destination")
    )
    return tagged.select(*flights.columns, reason.alias("reason"))


def split_known_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): flights whose carrier and both airports are
    listed, and the rest with the first failing test as ``reason``."""
    tagged = with_unknown_reason(flights.select(*FLIGHT_COLUMNS), airlines, airports)
    accepted = tagged.where(F.col("reason").isNull()).select(*FLIGHT_COLUMNS)
    return accepted, tagged.where(F.col("reason").isNotNull())


def run_flights_column_profile(spark, data_dir):
    return flights_column_profile(DataFolder(spark, data_dir).flights())


def run_orphan_codes(spark, data_dir):
    folder = DataFolder(spark, data_dir)
    return orphan_codes(folder.flights(), folder.airlines(), folder.airports())


def run_duplicate_reference_codes(spark, data_dir):
    folder = DataFolder(spark, data_dir)
    return duplicate_reference_codes(folder.airlines(), folder.airports())


def run_repeated_flight_rows(spark, data_dir):
    return repeated_flight_rows(DataFolder(spark, data_dir).flights())


def run_calendar_checks(spark, data_dir):
    return calendar_checks(DataFolder(spark, data_dir).flights())


def run_flight_time_checks(spark, data_dir):
    return flight_time_checks(DataFolder(spark, data_dir).flights())


def run_cancellation_consistency(spark, data_dir):
    return cancellation_consistency(DataFolder(spark, data_dir).flights())


def run_route_distance_conflicts(spark, data_dir):
    return route_distance_conflicts(DataFolder(spark, data_dir).flights())


def run_route_distance_vs_coordinates(spark, data_dir):
    folder = DataFolder(spark, data_dir)
    return route_distance_vs_coordinates(folder.flights(), folder.airports())


_ALL_FLIGHT_COLUMNS_SQL = ", ".join(FLIGHT_COLUMNS)

FLIGHTS_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS position, count(*) - count({c}) AS null_count, "
    f"count({c}) AS non_null_count FROM flights"
    for i, c in enumerate(FLIGHT_COLUMNS, start=1)
)

ORPHAN_CODES_SQL = """
WITH u AS (
  SELECT 'airline' AS role, airline AS code FROM flights
  UNION ALL SELECT 'origin', origin_airport FROM flights
  UNION ALL SELECT 'destination', destination_airport FROM flights
)
SELECT role, code, count(*) AS flights
FROM u
WHERE code IS NOT NULL
  AND NOT (role = 'airline' AND code IN (SELECT iata_code FROM airlines WHERE iata_code IS NOT NULL))
  AND NOT (role <> 'airline' AND code IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL))
GROUP BY role, code
"""

DUPLICATE_REFERENCE_CODES_SQL = """
SELECT 'airlines' AS table_name, iata_code, count(*) AS copies,
       count(DISTINCT (iata_code, airline)) AS distinct_rows
FROM airlines WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(*) > 1
UNION ALL
SELECT 'airports', iata_code, count(*),
       count(DISTINCT (iata_code, airport, city, state, country, latitude, longitude))
FROM airports WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(*) > 1
"""

REPEATED_FLIGHT_ROWS_SQL = f"""
SELECT year, month, day, airline, flight_number, tail_number, origin_airport,
       destination_airport, scheduled_departure, copies
FROM (SELECT {_ALL_FLIGHT_COLUMNS_SQL}, count(*) AS copies FROM flights
      GROUP BY ALL HAVING count(*) >= 2)
"""

DEDUPE_FLIGHTS_SQL = f"SELECT DISTINCT {_ALL_FLIGHT_COLUMNS_SQL} FROM flights"

CALENDAR_CHECKS_SQL = """
WITH f AS (
  SELECT *, year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AS present,
         try_cast(format('{:04d}-{:02d}-{:02d}', year, month, day) AS DATE) AS dt
  FROM flights
), g AS (
  SELECT *, present AND dt IS NOT NULL AND year BETWEEN 1 AND 9999 AS real FROM f
)
SELECT 'missing_date' AS check_name, count(*) AS checked,
       count(*) FILTER (WHERE NOT present) AS flights FROM g
UNION ALL
SELECT 'invalid_date', count(*) FILTER (WHERE present),
       count(*) FILTER (WHERE present AND NOT real) FROM g
UNION ALL
SELECT 'weekday_mismatch', count(*) FILTER (WHERE real),
       count(*) FILTER (WHERE real AND (day_of_week IS NULL OR isodow(dt) <> day_of_week)) FROM g
"""

FLIGHT_TIME_CHECKS_SQL = """
SELECT 'elapsed_sum' AS check_name,
       count(*) FILTER (WHERE elapsed_time IS NOT NULL AND taxi_out IS NOT NULL
                        AND air_time IS NOT NULL AND taxi_in IS NOT NULL) AS checked,
       count(*) FILTER (WHERE abs(elapsed_time - (taxi_out + air_time + taxi_in)) > 0.5)
         AS violations
FROM flights
UNION ALL
SELECT 'arrival_delay_sum',
       count(*) FILTER (WHERE arrival_delay IS NOT NULL AND departure_delay IS NOT NULL
                        AND elapsed_time IS NOT NULL AND scheduled_time IS NOT NULL),
       count(*) FILTER (WHERE abs(arrival_delay - (departure_delay + elapsed_time
                                                   - scheduled_time)) > 0.5)
FROM flights
UNION ALL
SELECT 'cause_sum',
       count(*) FILTER (WHERE air_system_delay IS NOT NULL AND security_delay IS NOT NULL
                        AND airline_delay IS NOT NULL AND late_aircraft_delay IS NOT NULL
                        AND weather_delay IS NOT NULL AND arrival_delay IS NOT NULL),
       count(*) FILTER (WHERE abs(air_system_delay + security_delay + airline_delay
                                  + late_aircraft_delay + weather_delay - arrival_delay) > 0.5)
FROM flights
"""

CANCELLATION_CONSISTENCY_SQL = """
SELECT 'cancelled_without_reason' AS issue,
       count(*) FILTER (WHERE cancelled = 1 AND cancellation_reason IS NULL) AS flights
FROM flights
UNION ALL
SELECT 'reason_without_cancel',
       count(*) FILTER (WHERE cancellation_reason IS NOT NULL AND cancelled IS DISTINCT FROM 1)
FROM flights
UNION ALL
SELECT 'unknown_reason',
       count(*) FILTER (WHERE cancellation_reason IS NOT NULL
                        AND cancellation_reason NOT IN ('A', 'B', 'C', 'D'))
FROM flights
UNION ALL
SELECT 'both_flags', count(*) FILTER (WHERE cancelled = 1 AND diverted = 1) FROM flights
UNION ALL
SELECT 'flag_out_of_range',
       count(*) FILTER (WHERE cancelled NOT IN (0, 1) OR diverted NOT IN (0, 1))
FROM flights
"""

ROUTE_DISTANCE_CONFLICTS_SQL = """
SELECT origin_airport, destination_airport, count(DISTINCT distance) AS distinct_distances,
       min(distance) AS min_distance, max(distance) AS max_distance, count(*) AS flights
FROM flights
WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT distance) > 1
"""

ROUTE_DISTANCE_VS_COORDINATES_SQL = """
WITH c AS (
  SELECT iata_code, any_value(latitude) AS lat, any_value(longitude) AS lon
  FROM airports WHERE iata_code IS NOT NULL
  GROUP BY iata_code
  HAVING count(*) = 1 AND any_value(latitude) IS NOT NULL AND any_value(longitude) IS NOT NULL
), r AS (
  SELECT origin_airport, destination_airport, avg(distance) AS recorded
  FROM flights
  WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND distance IS NOT NULL
  GROUP BY 1, 2
), j AS (
  SELECT r.*, 2 * 3958.8 * asin(least(1.0, sqrt(
           pow(sin(radians(d.lat - o.lat) / 2), 2)
           + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2)
         ))) AS computed
  FROM r JOIN c o ON r.origin_airport = o.iata_code JOIN c d ON r.destination_airport = d.iata_code
)
SELECT origin_airport, destination_airport, recorded, computed
FROM j WHERE abs(recorded - computed) > 0.05 * computed
"""

QUARANTINE_FLIGHTS_SQL = f"""
SELECT {_ALL_FLIGHT_COLUMNS_SQL},
       CASE WHEN airline IS NULL OR airline NOT IN (SELECT iata_code FROM airlines
                                                    WHERE iata_code IS NOT NULL)
              THEN 'unknown_airline'
            WHEN origin_airport IS NULL OR origin_airport NOT IN (SELECT iata_code FROM airports
                                                                  WHERE iata_code IS NOT NULL)
              THEN 'unknown_origin'
            ELSE 'unknown_destination' END AS reason
FROM flights
WHERE airline IS NULL OR airline NOT IN (SELECT iata_code FROM airlines WHERE iata_code IS NOT NULL)
   OR origin_airport IS NULL
   OR origin_airport NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL)
   OR destination_airport IS NULL
   OR destination_airport NOT IN (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL)
"""
