"""Builders for small typed tables used by the tests."""

from pyspark.sql import DataFrame, SparkSession

from contrail.schemas import AIRLINES_SCHEMA, AIRPORTS_SCHEMA, FLIGHTS_SCHEMA


def flights_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in FLIGHTS_SCHEMA.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FLIGHTS_SCHEMA)


def airlines_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, AIRLINES_SCHEMA)


def airports_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, AIRPORTS_SCHEMA)


# Made-up example for the tests, checked by hand: carriers, airports and eleven flights with
# negative and threshold delays, NULL and empty tails, NULL flags, both
# flags, a lower-case reason, an unlisted carrier and an unlisted airport.
GOLDEN_AIRLINES = [
    ("AA", "Alpha Air"),
    ("BB", "Beta Air"),
    ("B2", "Beta Air"),
    ("CC", "Gamma Air"),
]

GOLDEN_AIRPORTS = [
    ("AAA", "Aster Field", "Aster", "AS", "USA", 10.5, -20.25),
    ("BBB", "Birch Intl", "Birch", "BI", "USA", 30.0, -40.5),
    ("CCC", "Cedar Strip", "Cedar", "CE", "CAN", None, None),
    ("DDD", "Dune Regional", "Dune", "DU", "USA", 50.0, -60.0),
]

_GOLDEN_COLUMNS = [
    "day_of_week",
    "airline",
    "tail_number",
    "origin_airport",
    "destination_airport",
    "departure_delay",
    "air_time",
    "distance",
    "diverted",
    "cancelled",
    "cancellation_reason",
]

_GOLDEN_ROWS = [
    (1, "AA", "N1", "AAA", "BBB", -10.0, 100.0, 500, 0, 0, None),
    (2, "AA", "N1", "AAA", "BBB", 1010.0, 120.0, 500, 0, 0, None),
    (3, "AA", None, "AAA", "BBB", 500.0, 200.0, 500, 0, 0, None),
    (4, "AA", "N1", "AAA", "BBB", None, None, 500, 0, 1, "A"),
    (1, "BB", "N2", "BBB", "AAA", 1000.0, 90.0, 500, 0, 0, "B"),
    (2, "BB", "N2", "BBB", "AAA", 0.0, None, 700, 1, 1, "C"),
    (5, "B2", "N3", "CCC", "AAA", 1100.0, None, 300, 1, 0, None),
    (5, "B2", "N3", "CCC", "AAA", 1300.0, None, 300, None, None, "a"),
    (6, "ZZ", "", "DDD", "AAA", 2000.0, 60.0, 200, 0, 0, None),
    (7, "BB", "N2", None, "AAA", 3000.0, 30.0, 300, 0, 1, "D"),
    (7, "AA", "N1", "BBB", "XXX", 5.0, 60.0, 1000, 0, 0, None),
]

GOLDEN_FLIGHTS = [dict(zip(_GOLDEN_COLUMNS, r)) for r in _GOLDEN_ROWS]


def golden(spark: SparkSession):
    return (
        flights_df(spark, GOLDEN_FLIGHTS),
        airlines_df(spark, GOLDEN_AIRLINES),
        airports_df(spark, GOLDEN_AIRPORTS),
    )
