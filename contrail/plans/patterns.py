"""Patterns in how the fleet flies: itineraries that recur, and lasting changes of a route's delay."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.sequence import with_previous
from contrail.plans.aircraft import _DAY, _LEG_ORDER, _LEGS_SQL, _operated_legs
from contrail.plans.planning import flight_date
from contrail.sources.sinks import remove_scratch, stored
from contrail.sources.tables import DataFolder


def _recurring(runs: DataFrame, min_days: int) -> DataFrame:
    """Itineraries flown on at least ``min_days`` aircraft-days. Each task combines
    its own days first, so a popular itinerary is counted by many tasks."""
    return (
        runs.select("itinerary", *_DAY)
        .distinct()
        .groupBy("itinerary", "tail_number")
        .agg(F.count(F.lit(1)).alias("days"))
        .groupBy("itinerary")
        .agg(F.sum("days").alias("days"), F.count(F.lit(1)).alias("aircraft"))
        .where(F.col("days") >= min_days)
    )


def recurring_itineraries(flights: DataFrame, min_days: int = 2) -> DataFrame:
    """Airport sequences that aircraft fly on at least ``min_days`` aircraft-days.

    An itinerary is a run of two or more legs of one aircraft on one day, each
    leaving from where the last one landed; runs inside longer ones count too, and
    each once a day. Returns ``itinerary`` (the airports in order), ``days`` and
    ``aircraft`` (how many different ones flew it).

    A run can only recur if the run without its last leg does. So each round
    lengthens just the recurring runs of the round before by one leg, and the work
    follows what is found, not all parts of all days. The longest recurring
    itinerary sets the number of rounds.
    """
    if min_days < 1:
        raise ValueError("min_days must be at least 1")
    spark = flights.sparkSession
    legs = _operated_legs(flights).select(*_DAY, *_LEG_ORDER).distinct()
    order = [c for c in _LEG_ORDER if c != "scheduled_departure"]
    linked = with_previous(legs, _DAY, "scheduled_departure", order, _LEG_ORDER)
    steps, steps_path = stored(
        linked.where(F.col("prev.destination_airport") == F.col("origin_airport")).select(
            *_DAY, "prev", F.struct(*_LEG_ORDER).alias("leg")
        ),
        "steps",
    )
    airports = F.array("prev.origin_airport", "leg.origin_airport", "leg.destination_airport")
    runs = steps.select(*_DAY, "leg", airports.alias("itinerary"))
    found, held = None, None
    while True:
        runs, path = stored(runs, "runs")
        if held is not None:
            remove_scratch(spark, held)
        held = path
        recurring, _ = stored(_recurring(runs, min_days), "itineraries")
        found = recurring if found is None else found.unionByName(recurring)
        if recurring.isEmpty():
            break
        shorter = runs.join(recurring.select("itinerary"), "itinerary").withColumnRenamed("leg", "prev")
        longer = F.concat("itinerary", F.array("leg.destination_airport"))
        runs = steps.join(shorter, [*_DAY, "prev"]).select(*_DAY, "leg", longer.alias("itinerary"))
    remove_scratch(spark, held)
    remove_scratch(spark, steps_path)
    return found


def steady_periods(values: list[float], min_size: int) -> list[int]:
    """The starts of the periods that divide ``values`` at the lowest cost.

    The cost is the sum of distances from each period's median, plus, for every
    period after the first, 2 ln(n) mean distances from the overall median. Equal
    costs go to fewer periods. Periods have at least ``min_size`` values, unless
    all values together have fewer.
    """
    n = len(values)
    if n < 2 * min_size:
        return [0]
    spread = float(np.abs(np.asarray(values) - np.median(values)).sum())
    penalty = 2 * math.log(n) * spread / n
    near = 1e-12 * spread  # costs closer than this differ by rounding only
    best: list[tuple[float, int, int]] = [(math.inf, 0, 0)] * (n + 1)  # cost, periods, last start
    best[0] = (-penalty, 0, 0)
    best[n] = (spread, 1, 0)
    for start in range(n - min_size + 1):
        before, periods, _ = best[start]
        if before == math.inf:
            continue
        # The lower and upper half of the values so far, with the median on top of the lower one.
        low, high, apart = [], [], 0.0
        for end in range(start + 1, n + 1):
            value = values[end - 1]
            if len(low) == len(high):
                moved = heapq.heappushpop(high, value)
                heapq.heappush(low, -moved)
                apart += value - 2 * moved
            else:
                moved = -heapq.heappushpop(low, -value)
                heapq.heappush(high, moved)
                apart += 2 * moved - value
            if end - start >= min_size:
                inside = apart - low[0] if len(low) > len(high) else apart
                cost = before + penalty + inside
                known, fewest, _ = best[end]
                if cost < known - near or (cost <= known + near and periods + 1 < fewest):
                    best[end] = (cost, periods + 1, start)
    starts, end = [], n
    while end > 0:
        end = best[end][2]
        starts.append(end)
    return starts[::-1]


def route_delay_levels(flights: DataFrame, min_days: int = 14) -> DataFrame:
    """Periods in which a route's daily mean arrival delay keeps to one level.

    The delays are averaged per route and date, combined in each task first, so a
    task gets one value per date of a route however many flights it has. There
    `steady_periods` finds the division with the lowest cost. Flights without a
    real date or an arrival delay are left out.

    Returns ``origin_airport``, ``destination_airport``, ``first_date``,
    ``last_date``, ``days`` (with flights) and ``typical_delay`` (their median).
    """
    if min_days < 1:
        raise ValueError("min_days must be at least 1")
    route = ["origin_airport", "destination_airport"]
    daily = (
        flights.select(*route, flight_date().alias("date"), "arrival_delay")
        .where("date is not null and arrival_delay is not null")
        .groupBy(*route, "date")
        .agg(F.avg("arrival_delay").alias("delay"))
    )

    def divide(delays: pd.Series) -> pd.Series:
        return delays.map(lambda values: steady_periods(values.tolist(), min_days))

    series = daily.groupBy(*route).agg(F.array_sort(F.collect_list(F.struct("date", "delay"))).alias("series"))
    starts = F.pandas_udf(divide, "array<int>")("series.delay")
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("series")))
    periods = (
        series.withColumn("starts", starts)
        .select(*route, "series", F.inline(F.arrays_zip(F.col("starts").alias("start"), ends.alias("end"))))
        .select(*route, F.slice("series", F.col("start") + 1, F.col("end") - F.col("start")).alias("part"))
        .select("*", F.array_sort("part.delay").alias("delays"), F.size("part").alias("n"))
    )
    middle = [F.get("delays", F.floor((F.col("n") - i) / 2).cast("int")) for i in (0, 1)]
    return periods.select(
        *route,
        F.get("part", F.lit(0))["date"].alias("first_date"),
        F.element_at("part", -1)["date"].alias("last_date"),
        F.col("n").cast("long").alias("days"),
        ((middle[0] + middle[1]) / 2).alias("typical_delay"),
    )


def run_recurring_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurring_itineraries(DataFolder(spark, data_dir).flights())


def run_route_delay_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delay_levels(DataFolder(spark, data_dir).flights())


RECURRING_ITINERARIES_SQL = f"""
WITH RECURSIVE {_LEGS_SQL.strip()}, seq AS (
  SELECT *, (tail_number, year, month, day) AS aircraft_day,
    row_number() OVER w AS place, lag(destination_airport) OVER w AS landed
  FROM legs
  WINDOW w AS (PARTITION BY tail_number, year, month, day
               ORDER BY scheduled_departure, flight_number, origin_airport, destination_airport)
), runs AS (
  SELECT aircraft_day, tail_number, place, [origin_airport, destination_airport] AS itinerary FROM seq
  UNION ALL
  SELECT r.aircraft_day, r.tail_number, s.place, list_append(r.itinerary, s.destination_airport)
  FROM runs r JOIN seq s
    ON s.aircraft_day = r.aircraft_day AND s.place = r.place + 1 AND s.origin_airport = s.landed
)
SELECT itinerary, count(DISTINCT aircraft_day) AS days, count(DISTINCT tail_number) AS aircraft
FROM runs WHERE len(itinerary) > 2
GROUP BY itinerary
HAVING count(DISTINCT aircraft_day) >= 2
"""
