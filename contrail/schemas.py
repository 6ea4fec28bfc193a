"""Declared schemas of the input tables and the fixed code lists they use."""

from __future__ import annotations

from pyspark.sql import types as T

_INT = T.IntegerType()
_STR = T.StringType()
_DBL = T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Carrier dimension: code and name.
AIRLINES_SCHEMA = _struct([("iata_code", _STR), ("airline", _STR)])

# Airport dimension.
AIRPORTS_SCHEMA = _struct(
    [
        ("iata_code", _STR),
        ("airport", _STR),
        ("city", _STR),
        ("state", _STR),
        ("country", _STR),
        ("latitude", _DBL),
        ("longitude", _DBL),
    ]
)

# Flight fact, one row per scheduled flight, in declared column order.
FLIGHTS_SCHEMA = _struct(
    [
        ("year", _INT),
        ("month", _INT),
        ("day", _INT),
        ("day_of_week", _INT),
        ("airline", _STR),
        ("flight_number", _INT),
        ("tail_number", _STR),
        ("origin_airport", _STR),
        ("destination_airport", _STR),
        ("scheduled_departure", _INT),
        ("departure_time", _DBL),
        ("departure_delay", _DBL),
        ("taxi_out", _DBL),
        ("wheels_off", _DBL),
        ("scheduled_time", _INT),
        ("elapsed_time", _DBL),
        ("air_time", _DBL),
        ("distance", _INT),
        ("wheels_on", _DBL),
        ("taxi_in", _DBL),
        ("scheduled_arrival", _INT),
        ("arrival_time", _DBL),
        ("arrival_delay", _DBL),
        ("diverted", _INT),
        ("cancelled", _INT),
        ("cancellation_reason", _STR),
        ("air_system_delay", _DBL),
        ("security_delay", _DBL),
        ("airline_delay", _DBL),
        ("late_aircraft_delay", _DBL),
        ("weather_delay", _DBL),
    ]
)

FLIGHT_COLUMNS = [f.name for f in FLIGHTS_SCHEMA.fields]

SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "airlines": AIRLINES_SCHEMA,
    "airports": AIRPORTS_SCHEMA,
}

# Cancellation reason codes and the output column counting each.
REASON_COLUMNS = [
    ("A", "airline_issue_count"),  # carrier
    ("B", "weather_issue_count"),  # weather
    ("C", "nas_issue_count"),  # national air system
    ("D", "security_issue_count"),  # security
]

# Arrival-delay cause columns and the short name used in outputs.
DELAY_CAUSES = [
    ("air_system_delay", "air_system"),
    ("security_delay", "security"),
    ("airline_delay", "airline"),
    ("late_aircraft_delay", "late_aircraft"),
    ("weather_delay", "weather"),
]

# Mean Earth radius in miles, for great-circle distances.
EARTH_RADIUS_MILES = 3958.8
