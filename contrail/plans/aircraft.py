"""Aircraft-level views: utilisation, carriers per tail, daily rotations.

Daily rotation queries first drop exact copies with an aggregation that
runs partial in every task, so a row delivered many times never reaches one
reducer as many rows; only then are legs grouped by (tail, date) to be
ordered. The rotation breaks need only the eight columns that identify a
leg's place in the day, so only those are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.measures import not_one
from contrail.operators.distinct import distinct_rows
from contrail.operators.sequence import with_previous
from contrail.schemas import FLIGHT_COLUMNS
from contrail.sources.tables import DataFolder

_DAY = ["tail_number", "year", "month", "day"]
_LEG_ORDER = ["scheduled_departure", "flight_number", "origin_airport", "destination_airport"]


def aircraft_utilization(flights: DataFrame) -> DataFrame:
    """Per tail: flights, operated flights, days flown, air and block minutes, miles."""
    operated = not_one("cancelled")
    full_date = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    return (
        flights.where(F.col("tail_number").isNotNull())
        .groupBy("tail_number")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(operated).alias("operated"),
            F.count_distinct(
                F.when(operated & full_date, F.struct("year", "month", "day"))
            ).alias("days_flown"),
            F.coalesce(F.sum("air_time"), F.lit(0.0)).alias("air_minutes"),
            F.coalesce(F.sum("elapsed_time"), F.lit(0.0)).alias("block_minutes"),
            F.coalesce(
                F.sum(F.when(operated, F.col("distance").cast("long"))), F.lit(0)
            )
            .cast("long")
            .alias("miles"),
        )
    )


def tail_multi_carrier(flights: DataFrame) -> DataFrame:
    """Tails flown under two or more carrier codes, with their main carrier."""
    pairs = (
        flights.where(F.col("tail_number").isNotNull() & F.col("airline").isNotNull())
        .groupBy("tail_number", "airline")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("tail_number")
        .agg(
            F.count(F.lit(1)).alias("carriers"),
            F.sum("n").cast("long").alias("flights"),
            F.min_by("airline", F.struct(-F.col("n"), F.col("airline"))).alias("top_carrier"),
        )
        .where(F.col("carriers") >= 2)
    )


def _operated_legs(flights: DataFrame) -> DataFrame:
    return flights.where(
        F.col("tail_number").isNotNull()
        & F.col("year").isNotNull()
        & F.col("month").isNotNull()
        & F.col("day").isNotNull()
        & F.col("origin_airport").isNotNull()
        & F.col("destination_airport").isNotNull()
        & F.col("scheduled_departure").isNotNull()
        & not_one("cancelled")
    )


def daily_legs(flights: DataFrame) -> DataFrame:
    """Operated legs with a tail, a full date, both airports and a scheduled
    departure; exact copies once."""
    return distinct_rows(_operated_legs(flights).select(*FLIGHT_COLUMNS))


def aircraft_rotation_breaks(flights: DataFrame) -> DataFrame:
    """Consecutive legs of a tail on one day where it departs from an airport
    other than the one it last landed at. Legs equal in all four ordering
    columns are one position in the sequence.

    Predecessors are found per (tail, day) with legs bucketed by scheduled
    minute, so one busy (tail, day) never sits in a single task.
    """
    keyed = _operated_legs(flights).select(*_DAY, *_LEG_ORDER).dropDuplicates()
    ordered = with_previous(
        keyed,
        _DAY,
        "scheduled_departure",
        _LEG_ORDER[1:],
        ["flight_number", "destination_airport", "scheduled_departure"],
    )
    return ordered.where(
        F.col("prev").isNotNull()
        & (F.col("prev.destination_airport") != F.col("origin_airport"))
    ).select(
        *_DAY,
        F.col("prev.flight_number").alias("prev_flight_number"),
        F.col("prev.destination_airport").alias("prev_destination"),
        F.col("prev.scheduled_departure").alias("prev_departure"),
        F.col("flight_number").alias("next_flight_number"),
        F.col("origin_airport").alias("next_origin"),
        F.col("scheduled_departure").alias("next_departure"),
    )


def delay_propagation_by_airport(flights: DataFrame, late_minutes: float = 15) -> DataFrame:
    """How an aircraft's late arrival carries into its next departure, per
    connecting airport.

    Legs are operated, non-diverted flights ordered per (tail, day) as in
    ``aircraft_rotation_breaks``; legs equal in all four ordering columns
    are one position, with their delays averaged. A turn is a consecutive
    pair where the aircraft departs from the airport it landed at, and it
    counts when the inbound arrival delay and the outbound departure delay
    are both known. Per airport: turns, mean inbound and outbound delay,
    the least-squares slope of outbound on inbound delay, and the share of
    inbound arrivals at least ``late_minutes`` late whose next departure is
    also at least that late.
    """
    legs = (
        _operated_legs(flights)
        .where(not_one("diverted"))
        .groupBy(*_DAY, *_LEG_ORDER)
        .agg(
            F.avg("arrival_delay").alias("arrival_delay"),
            F.avg("departure_delay").alias("departure_delay"),
        )
    )
    ordered = with_previous(
        legs,
        _DAY,
        "scheduled_departure",
        _LEG_ORDER[1:],
        ["destination_airport", "arrival_delay"],
    )
    turns = ordered.where(
        (F.col("prev.destination_airport") == F.col("origin_airport"))
        & F.col("prev.arrival_delay").isNotNull()
        & F.col("departure_delay").isNotNull()
    ).select(
        F.col("origin_airport").alias("airport"),
        F.col("prev.arrival_delay").alias("inbound"),
        F.col("departure_delay").alias("outbound"),
    )
    late_in = F.col("inbound") >= late_minutes
    return turns.groupBy("airport").agg(
        F.count(F.lit(1)).alias("turns"),
        F.avg("inbound").alias("avg_inbound_delay"),
        F.avg("outbound").alias("avg_outbound_delay"),
        F.try_divide(F.regr_sxy("outbound", "inbound"), F.regr_sxx("outbound", "inbound")).alias(
            "propagation_slope"
        ),
        F.try_divide(
            F.count_if(late_in & (F.col("outbound") >= late_minutes)).cast("double"),
            F.count_if(late_in),
        ).alias("late_carryover_share"),
    )


def aircraft_daily_chains(flights: DataFrame) -> DataFrame:
    """Per tail and day: legs flown, the ordered airport itinerary (first
    origin, then each destination) and the number of rotation breaks."""
    # Dealt by aircraft and day first: lists gathered before would be sorted and moved again.
    legs = daily_legs(flights).select(*_DAY, *_LEG_ORDER).repartition(*_DAY)
    grouped = legs.groupBy(*_DAY).agg(
        F.count(F.lit(1)).alias("legs"),
        F.array_sort(
            F.collect_list(
                F.struct(
                    *[F.col(c) for c in _LEG_ORDER],
                )
            )
        ).alias("_seq"),
    )
    breaks = F.expr(
        "size(filter(sequence(1, size(_seq) - 1), i -> "
        "_seq[i - 1].destination_airport <> _seq[i].origin_airport "
        "AND NOT (_seq[i - 1] <=> _seq[i])))"
    )
    itinerary = F.concat(
        F.array(F.col("_seq")[0]["origin_airport"]),
        F.transform("_seq", lambda leg: leg["destination_airport"]),
    )
    return grouped.select(
        *_DAY,
        "legs",
        itinerary.alias("itinerary"),
        F.when(F.col("legs") > 1, breaks).otherwise(F.lit(0)).cast("long").alias("breaks"),
    )


def run_aircraft_utilization(spark, data_dir):
    return aircraft_utilization(DataFolder(spark, data_dir).flights())


def run_tail_multi_carrier(spark, data_dir):
    return tail_multi_carrier(DataFolder(spark, data_dir).flights())


def run_aircraft_rotation_breaks(spark, data_dir):
    return aircraft_rotation_breaks(DataFolder(spark, data_dir).flights())


def run_delay_propagation_by_airport(spark, data_dir):
    return delay_propagation_by_airport(DataFolder(spark, data_dir).flights())


def run_aircraft_daily_chains(spark, data_dir):
    return aircraft_daily_chains(DataFolder(spark, data_dir).flights())


AIRCRAFT_UTILIZATION_SQL = """
SELECT tail_number, count(*) AS flights,
       count(*) FILTER (WHERE cancelled IS DISTINCT FROM 1) AS operated,
       count(DISTINCT CASE WHEN cancelled IS DISTINCT FROM 1 AND year IS NOT NULL
                            AND month IS NOT NULL AND day IS NOT NULL
                           THEN (year, month, day) END) AS days_flown,
       coalesce(sum(air_time), 0)::DOUBLE AS air_minutes,
       coalesce(sum(elapsed_time), 0)::DOUBLE AS block_minutes,
       coalesce(sum(distance) FILTER (WHERE cancelled IS DISTINCT FROM 1), 0)::BIGINT AS miles
FROM flights
WHERE tail_number IS NOT NULL
GROUP BY tail_number
"""

TAIL_MULTI_CARRIER_SQL = """
SELECT tail_number, count(*) AS carriers, sum(n)::BIGINT AS flights,
       arg_min(airline, (-n, airline)) AS top_carrier
FROM (SELECT tail_number, airline, count(*) AS n FROM flights
      WHERE tail_number IS NOT NULL AND airline IS NOT NULL GROUP BY 1, 2)
GROUP BY tail_number
HAVING count(*) >= 2
"""

_LEGS_SQL = """
legs AS (
  SELECT DISTINCT tail_number, year, month, day, scheduled_departure, flight_number,
         origin_airport, destination_airport
  FROM flights
  WHERE tail_number IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    AND day IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    AND scheduled_departure IS NOT NULL AND cancelled IS DISTINCT FROM 1
)"""

AIRCRAFT_ROTATION_BREAKS_SQL = f"""
WITH {_LEGS_SQL}, seq AS (
  SELECT *,
    lag(flight_number) OVER w AS prev_flight_number,
    lag(destination_airport) OVER w AS prev_destination,
    lag(scheduled_departure) OVER w AS prev_departure
  FROM legs
  WINDOW w AS (PARTITION BY tail_number, year, month, day
               ORDER BY scheduled_departure, flight_number, origin_airport, destination_airport)
)
SELECT tail_number, year, month, day, prev_flight_number, prev_destination, prev_departure,
       flight_number AS next_flight_number, origin_airport AS next_origin,
       scheduled_departure AS next_departure
FROM seq
WHERE prev_destination IS NOT NULL AND prev_destination <> origin_airport
"""

DELAY_PROPAGATION_BY_AIRPORT_SQL = """
WITH legs AS (
  SELECT tail_number, year, month, day, scheduled_departure, flight_number,
         origin_airport, destination_airport,
         avg(arrival_delay) AS arrival_delay, avg(departure_delay) AS departure_delay
  FROM flights
  WHERE tail_number IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    AND day IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
    AND scheduled_departure IS NOT NULL AND cancelled IS DISTINCT FROM 1
    AND diverted IS DISTINCT FROM 1
  GROUP BY ALL
), seq AS (
  SELECT *,
    lag(destination_airport) OVER w AS prev_destination,
    lag(arrival_delay) OVER w AS inbound
  FROM legs
  WINDOW w AS (PARTITION BY tail_number, year, month, day
               ORDER BY scheduled_departure, flight_number, origin_airport, destination_airport)
), turns AS (
  SELECT origin_airport AS airport, inbound, departure_delay AS outbound FROM seq
  WHERE prev_destination = origin_airport AND inbound IS NOT NULL
    AND departure_delay IS NOT NULL
)
SELECT airport, count(*) AS turns, avg(inbound) AS avg_inbound_delay,
       avg(outbound) AS avg_outbound_delay,
       CASE WHEN regr_sxx(outbound, inbound) > 0
            THEN regr_sxy(outbound, inbound) / regr_sxx(outbound, inbound) END
         AS propagation_slope,
       (count(*) FILTER (WHERE inbound >= 15 AND outbound >= 15))::DOUBLE
         / nullif(count(*) FILTER (WHERE inbound >= 15), 0) AS late_carryover_share
FROM turns GROUP BY airport
"""
