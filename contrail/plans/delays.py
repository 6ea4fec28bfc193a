"""Delay analyses: cause mix per airport, outlier flights, and the
air-time-from-distance fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.stats import ols_columns
from contrail.schemas import DELAY_CAUSES
from contrail.sources.sinks import stored
from contrail.sources.tables import DataFolder


def delay_cause_mix_by_airport(flights: DataFrame) -> DataFrame:
    """Per origin airport: delay minutes in total and each cause's share."""
    any_cause = F.lit(False)
    for col, _ in DELAY_CAUSES:
        any_cause = any_cause | F.col(col).isNotNull()
    sums = [F.coalesce(F.sum(col), F.lit(0.0)).alias(f"_{name}") for col, name in DELAY_CAUSES]
    agg = (
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy("origin_airport")
        .agg(F.count_if(any_cause).alias("delayed_flights"), *sums)
    )
    total = sum((F.col(f"_{name}") for _, name in DELAY_CAUSES), F.lit(0.0))
    agg = agg.withColumn("total_minutes", total)
    shares = [
        F.try_divide(F.col(f"_{name}"), F.col("total_minutes")).alias(f"{name}_share")
        for _, name in DELAY_CAUSES
    ]
    return agg.select("origin_airport", "delayed_flights", "total_minutes", *shares)


def departure_delay_outliers(flights: DataFrame, z: float = 4.0) -> DataFrame:
    """Flights whose departure delay exceeds their origin's mean by more than
    ``z`` population standard deviations.

    Airport statistics are aggregated first, one small row per airport, and
    stored, so that the join back to the flights is planned with their real
    size and the flights stay where they are.
    """
    stats = (
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy(F.col("origin_airport").alias("_origin"))
        .agg(
            F.avg("departure_delay").alias("airport_mean"),
            F.stddev_pop("departure_delay").alias("airport_std"),
        )
        .where(F.col("airport_std") > 0)
    )
    stats, _ = stored(stats, "airport_delays")
    cand = flights.where(
        F.col("origin_airport").isNotNull() & F.col("departure_delay").isNotNull()
    ).select(
        "year",
        "month",
        "day",
        "airline",
        "flight_number",
        "tail_number",
        "origin_airport",
        "departure_delay",
    )
    joined = cand.join(stats, cand["origin_airport"] == stats["_origin"], "inner")
    return joined.where(
        F.col("departure_delay") > F.col("airport_mean") + F.lit(z) * F.col("airport_std")
    ).select(
        "year",
        "month",
        "day",
        "airline",
        "flight_number",
        "tail_number",
        "origin_airport",
        "departure_delay",
        "airport_mean",
        "airport_std",
        ((F.col("departure_delay") - F.col("airport_mean")) / F.col("airport_std")).alias(
            "score"
        ),
    )


def air_time_from_distance(flights: DataFrame) -> DataFrame:
    """One-row least-squares fit of air time (minutes) on distance (miles)."""
    cols = ols_columns("air_time", "distance")
    return flights.agg(*cols).select(
        "n",
        F.col("slope").alias("minutes_per_mile"),
        F.col("intercept").alias("fixed_minutes"),
        "r2",
    )


def run_delay_cause_mix_by_airport(spark, data_dir):
    return delay_cause_mix_by_airport(DataFolder(spark, data_dir).flights())


def run_departure_delay_outliers(spark, data_dir):
    return departure_delay_outliers(DataFolder(spark, data_dir).flights())


def run_air_time_from_distance(spark, data_dir):
    return air_time_from_distance(DataFolder(spark, data_dir).flights())


DELAY_CAUSE_MIX_BY_AIRPORT_SQL = """
WITH s AS (
  SELECT origin_airport,
         count(*) FILTER (WHERE air_system_delay IS NOT NULL OR security_delay IS NOT NULL
                          OR airline_delay IS NOT NULL OR late_aircraft_delay IS NOT NULL
                          OR weather_delay IS NOT NULL) AS delayed_flights,
         coalesce(sum(air_system_delay), 0)::DOUBLE AS a,
         coalesce(sum(security_delay), 0)::DOUBLE AS s,
         coalesce(sum(airline_delay), 0)::DOUBLE AS c,
         coalesce(sum(late_aircraft_delay), 0)::DOUBLE AS l,
         coalesce(sum(weather_delay), 0)::DOUBLE AS w
  FROM flights WHERE origin_airport IS NOT NULL GROUP BY origin_airport
)
SELECT origin_airport, delayed_flights, a + s + c + l + w AS total_minutes,
       a / nullif(a + s + c + l + w, 0) AS air_system_share,
       s / nullif(a + s + c + l + w, 0) AS security_share,
       c / nullif(a + s + c + l + w, 0) AS airline_share,
       l / nullif(a + s + c + l + w, 0) AS late_aircraft_share,
       w / nullif(a + s + c + l + w, 0) AS weather_share
FROM s
"""

DEPARTURE_DELAY_OUTLIERS_SQL = """
WITH s AS (
  SELECT origin_airport, avg(departure_delay) AS m, stddev_pop(departure_delay) AS sd
  FROM flights WHERE origin_airport IS NOT NULL GROUP BY origin_airport
)
SELECT f.year, f.month, f.day, f.airline, f.flight_number, f.tail_number, f.origin_airport,
       f.departure_delay, s.m AS airport_mean, s.sd AS airport_std,
       (f.departure_delay - s.m) / s.sd AS score
FROM flights f JOIN s ON f.origin_airport = s.origin_airport
WHERE s.sd > 0 AND f.departure_delay > s.m + 4 * s.sd
"""

AIR_TIME_FROM_DISTANCE_SQL = """
SELECT n,
       CASE WHEN sxx > 0 THEN sxy / sxx END AS minutes_per_mile,
       CASE WHEN sxx > 0 THEN avgy - sxy / sxx * avgx END AS fixed_minutes,
       CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM (
  SELECT regr_count(air_time, distance) AS n,
         regr_sxx(air_time, distance) AS sxx, regr_syy(air_time, distance) AS syy,
         regr_sxy(air_time, distance) AS sxy,
         regr_avgx(air_time, distance) AS avgx, regr_avgy(air_time, distance) AS avgy
  FROM flights
)
"""
