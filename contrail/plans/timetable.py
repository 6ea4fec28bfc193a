"""Where passengers and aircraft are over time: earliest arrivals and stays on the ground."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.measures import not_one
from contrail.operators.distinct import distinct_rows
from contrail.operators.sequence import with_previous
from contrail.plans.network import busiest_origin, route_counts
from contrail.plans.planning import clock_minutes, flight_date
from contrail.schemas import FLIGHT_COLUMNS
from contrail.sources.sinks import remove_scratch, stored
from contrail.sources.tables import DataFolder

_DAY = 1440
_FOUR_WEEKS = 28 * _DAY


def _landing_minutes() -> Column:
    """Planned landing in minutes since the midnight before departure; an arrival
    earlier on the clock than the departure is on the next day."""
    overnight = F.when(F.col("scheduled_arrival") < F.col("scheduled_departure"), _DAY).otherwise(0)
    return clock_minutes("scheduled_arrival") + overnight


def _hhmm(minutes: Column) -> Column:
    clock = F.pmod(minutes, F.lit(_DAY))
    return (F.floor(clock / 60) * 100 + clock % 60).cast("int")


def earliest_arrivals_from_hub(
    flights: DataFrame, source: str | None = None, transfer: int = 30
) -> DataFrame:
    """How early each airport can be reached from ``source`` on every date.

    A journey takes flights of one date as planned, cancelled ones included, with
    at least ``transfer`` minutes between a landing and the next departure; times
    are local clock times. ``source`` defaults to the busiest departure airport.

    Each round adds one flight to the journeys that the last one improved. A round
    knows the earliest landing with so many flights, so the round that finds the
    final time also tells the fewest flights for it. All dates advance together,
    and a hub's flights are split by date.

    Returns ``date``, ``code``, ``arrival_date``, ``arrival_time`` (hhmm) and
    ``flights``; airports out of reach have no row.
    """
    spark = flights.sparkSession
    if source is None:
        source = busiest_origin(route_counts(flights))
    legs, legs_path = stored(
        flights.select(
            flight_date().alias("date"),
            F.col("origin_airport").alias("code"),
            F.col("destination_airport").alias("to"),
            clock_minutes("scheduled_departure").alias("leaves"),
            _landing_minutes().alias("lands"),
        )
        .where("date is not null and to is not null and lands is not null")
        .where(F.col("to") != F.lit(source))
        .groupBy("date", "code", "to", "leaves")
        .agg(F.min("lands").alias("lands")),
        "timetable",
    )

    def landings(taken: DataFrame, n: int) -> DataFrame:
        return taken.groupBy("date", F.col("to").alias("code")).agg(
            F.struct(F.min("lands").alias("lands"), F.lit(n).alias("flights")).alias("best")
        )

    best, path = stored(landings(legs.where(F.col("code") == source), 1), "arrivals")
    n = 1
    while not best.where(F.col("best.flights") == n).isEmpty():
        ready = best.where(F.col("best.flights") == n).select(
            "date", "code", (F.col("best.lands") + transfer).alias("ready")
        )
        n += 1
        further = landings(legs.join(ready, ["date", "code"]).where("leaves >= ready"), n)
        better, better_path = stored(
            best.union(further).groupBy("date", "code").agg(F.min("best").alias("best")), "arrivals"
        )
        remove_scratch(spark, path)
        best, path = better, better_path
    remove_scratch(spark, legs_path)
    lands = F.col("best.lands")
    return best.select(
        "date",
        "code",
        F.date_add("date", F.floor(lands / _DAY).cast("int")).alias("arrival_date"),
        _hhmm(lands).alias("arrival_time"),
        F.col("best.flights").alias("flights"),
    )


def _movements(flights: DataFrame) -> DataFrame:
    """Actual departures and landings of each aircraft, in minutes since 1970."""
    midnight = F.unix_date("date").cast("long") * _DAY
    flown = (
        distinct_rows(flights.select(*FLIGHT_COLUMNS))
        .withColumn("date", flight_date())
        .withColumn("tail", F.upper(F.trim("tail_number")))
        .where(F.col("date").isNotNull() & (F.col("tail") != "") & not_one("cancelled"))
    )
    landed = F.when(not_one("diverted"), midnight + _landing_minutes() + F.col("arrival_delay"))
    left = midnight + clock_minutes("scheduled_departure") + F.col("departure_delay")
    both = flown.select("tail", "origin_airport", "destination_airport", left.alias("left"), landed.alias("landed"))
    return (
        both.select(
            "tail",
            F.expr("stack(2, 0, destination_airport, landed, 1, origin_airport, left) AS (departs, code, at)"),
        )
        .where("code is not null and at is not null")
        .select("tail", "departs", "code", F.floor("at").alias("minute"))
    )


def aircraft_on_ground(flights: DataFrame) -> DataFrame:
    """The number of aircraft that stand at each airport, at every minute it changes.

    An aircraft stands from a landing until its next movement, if that is a
    departure from the same airport. Cancelled flights and exact copies don't
    count, a diverted flight has no landing, and a movement with an unknown delay
    is left out. Within a minute landings come before departures.

    An aircraft's movements are ordered in spans of four weeks, and an airport's
    changes are added up day by day, starting from the total of the days before,
    so that neither a busy aircraft nor a hub has to fit in one task.

    Returns ``code``, ``date``, ``time`` (hhmm) and ``aircraft`` from then on.
    """
    moves = _movements(flights).withColumn("span", F.floor(F.col("minute") / _FOUR_WEEKS))
    ordered = with_previous(
        moves, ["tail"], "span", ["minute", "departs", "code"], ["departs", "code", "minute"]
    )
    stays = ordered.where(
        "departs = 1 and prev.departs = 0 and prev.code = code and prev.minute < minute"
    )
    changes = (
        stays.select("code", F.expr("stack(2, prev.minute, 1, minute, -1) AS (minute, change)"))
        .groupBy("code", "minute")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
        .withColumn("day", F.floor(F.col("minute") / _DAY))
    )
    days = changes.groupBy("code", "day").agg(F.sum("change").alias("change"))
    before = Window.partitionBy("code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("code", "day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    today = Window.partitionBy("code", "day").orderBy("minute")
    return (
        changes.withColumn("since", F.sum("change").over(today))
        .join(carried, ["code", "day"])
        .select(
            "code",
            F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
            _hhmm(F.col("minute")).alias("time"),
            (F.col("carried") + F.col("since")).alias("aircraft"),
        )
    )


def run_earliest_arrivals_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return earliest_arrivals_from_hub(DataFolder(spark, data_dir).flights())


def run_aircraft_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft_on_ground(DataFolder(spark, data_dir).flights())
