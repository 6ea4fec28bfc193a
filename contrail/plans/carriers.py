"""Per-carrier summaries: outcomes by month and by name, punctuality,
delay causes, network size, most-flown aircraft and delay regressions.

Carrier measures are aggregated by code before any lookup of names, so the
join with the airlines table sees one row per code (and month), never the
flights themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.measures import (
    OUTCOME_COLUMNS,
    PARTIAL_COLUMNS,
    is_one,
    outcome_finish,
    outcome_measures,
    outcome_partials,
)
from contrail.functions.stats import ols_columns, pearson
from contrail.operators.joins import lookup
from contrail.operators.ranking import top_k_per_group
from contrail.plans.marts import OUTCOME_SQL_COLUMNS
from contrail.schemas import DELAY_CAUSES
from contrail.sources.tables import DataFolder


def monthly_airline_summary(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """The carrier outcome summary per (code, year, month), labelled by name."""
    grouped = (
        flights.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("airline", "year", "month")
        .agg(*outcome_measures())
    )
    labelled = lookup(grouped, airlines, "airline", "iata_code", {"airline": "AIRLINE_NAME"})
    return labelled.select(
        F.col("airline").alias("AIRLINE_CODE"), "AIRLINE_NAME", "year", "month", *OUTCOME_COLUMNS
    )


def airline_name_rollup(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """The carrier outcome summary merged by carrier name.

    Additive partial measures are computed per code, labelled, and summed
    per name, so means are over all flights of the name.
    """
    by_code = flights.groupBy("airline").agg(*outcome_partials())
    labelled = lookup(by_code, airlines, "airline", "iata_code", {"airline": "AIRLINE_NAME"})
    sums = [
        (F.sum(c) if c == "air_time_sum" else F.sum(c).cast("long")).alias(c)
        for c in PARTIAL_COLUMNS
    ]
    merged = labelled.groupBy("AIRLINE_NAME").agg(
        F.count_distinct("airline").alias("codes"), *sums
    )
    return merged.select("AIRLINE_NAME", "codes", *outcome_finish())


def cancellations_by_reason_month(flights: DataFrame) -> DataFrame:
    """Cancelled flights per (year, month, stored reason) and their share of
    the month's cancellations."""
    counts = (
        flights.where(is_one("cancelled"))
        .groupBy("year", "month", "cancellation_reason")
        .agg(F.count(F.lit(1)).alias("cancelled_flights"))
    )
    month = Window.partitionBy("year", "month")
    return counts.withColumn(
        "share", F.col("cancelled_flights") / F.sum("cancelled_flights").over(month)
    )


def delay_weekday_correlation_by_airline(flights: DataFrame) -> DataFrame:
    """Per carrier: complete (delay, weekday) pairs and their correlation."""
    return (
        flights.where(F.col("airline").isNotNull())
        .groupBy("airline")
        .agg(
            F.regr_count("departure_delay", "day_of_week").alias("pairs"),
            pearson("departure_delay", "day_of_week").alias("corr"),
        )
    )


def on_time_by_airline_month(flights: DataFrame, limit: float = 15) -> DataFrame:
    """Monthly arrivals per carrier code and the share less than ``limit``
    minutes late."""
    return (
        flights.groupBy("airline", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count("arrival_delay").alias("arrived"),
            F.count_if(F.col("arrival_delay") < limit).alias("on_time"),
            F.avg("arrival_delay").alias("avg_arrival_delay"),
        )
        .select(
            "airline",
            "year",
            "month",
            "flights",
            "arrived",
            "on_time",
            F.try_divide(F.col("on_time").cast("double"), F.col("arrived")).alias(
                "on_time_rate"
            ),
            "avg_arrival_delay",
        )
    )


def _any_cause() -> F.Column:
    cond = F.lit(False)
    for col, _ in DELAY_CAUSES:
        cond = cond | F.col(col).isNotNull()
    return cond


def delay_cause_minutes_by_airline(flights: DataFrame) -> DataFrame:
    """Per carrier code: delayed flights and minutes of delay by cause."""
    sums = [
        F.coalesce(F.sum(col), F.lit(0.0)).alias(f"{name}_minutes") for col, name in DELAY_CAUSES
    ]
    out = flights.groupBy("airline").agg(
        F.count_if(_any_cause()).alias("delayed_flights"), *sums
    )
    total = sum((F.col(f"{name}_minutes") for _, name in DELAY_CAUSES), F.lit(0.0))
    return out.withColumn(
        "late_aircraft_share", F.try_divide(F.col("late_aircraft_minutes"), total)
    )


def airline_network_size(flights: DataFrame) -> DataFrame:
    """Per carrier code: flights and distinct routes, airports and aircraft.

    Each flight becomes up to five (kind, value) rows that are de-duplicated
    per carrier in one shuffle; a second, much smaller aggregation counts
    them. The fact is scanned once.
    """
    route = F.when(
        F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull(),
        F.concat(
            F.length("origin_airport").cast("string"),
            F.lit(":"),
            F.col("origin_airport"),
            F.col("destination_airport"),
        ),
    )
    items = F.array(
        F.struct(F.lit("f").alias("kind"), F.lit(None).cast("string").alias("value")),
        F.struct(F.lit("r").alias("kind"), route.alias("value")),
        F.struct(F.lit("a").alias("kind"), F.col("origin_airport").alias("value")),
        F.struct(F.lit("a").alias("kind"), F.col("destination_airport").alias("value")),
        F.struct(F.lit("t").alias("kind"), F.col("tail_number").alias("value")),
    )
    distinct = (
        flights.select("airline", F.inline(items))
        .where((F.col("kind") == "f") | F.col("value").isNotNull())
        .groupBy("airline", "kind", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return distinct.groupBy("airline").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "f", F.col("n"))), F.lit(0))
        .cast("long")
        .alias("flights"),
        F.count_if(F.col("kind") == "r").alias("routes"),
        F.count_if(F.col("kind") == "a").alias("airports"),
        F.count_if(F.col("kind") == "t").alias("aircraft"),
    )


def top_aircraft_per_airline(flights: DataFrame, k: int = 3) -> DataFrame:
    """The k most-flown aircraft of each carrier code."""
    counts = (
        flights.where(F.col("airline").isNotNull() & F.col("tail_number").isNotNull())
        .groupBy("airline", "tail_number")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    order = [F.col("flights").desc(), F.col("tail_number").asc()]
    ranked = top_k_per_group(counts, ["airline"], order, k, "rank_in_airline")
    return ranked.select("airline", "rank_in_airline", "tail_number", "flights")


def arrival_delay_regression(flights: DataFrame) -> DataFrame:
    """Per carrier: least-squares line of arrival delay on departure delay."""
    return (
        flights.where(F.col("airline").isNotNull())
        .groupBy("airline")
        .agg(*ols_columns("arrival_delay", "departure_delay"))
        .where(F.col("n") >= 1)
    )


def _concentration(flights: DataFrame, owner: list[str], member: str, prefix: str) -> DataFrame:
    """Per ``owner``: rows, distinct non-NULL ``member`` values, the leading
    member (most rows; ties to the smallest value) with its share, and the
    Herfindahl-Hirschman index (sum of squared shares) over the members."""
    counts = (
        flights.where(F.col(member).isNotNull())
        .groupBy(*owner, member)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        counts.groupBy(*owner)
        .agg(
            F.sum("n").cast("long").alias("flights"),
            F.count(F.lit(1)).alias(f"{prefix}s"),
            F.min_by(member, F.struct(-F.col("n"), F.col(member))).alias(f"top_{prefix}"),
            F.max("n").alias("_top_n"),
            F.sum(F.col("n").cast("double") * F.col("n")).alias("_sq"),
        )
        .select(
            *owner,
            "flights",
            f"{prefix}s",
            f"top_{prefix}",
            (F.col("_top_n") / F.col("flights")).alias(f"top_{prefix}_share"),
            (F.col("_sq") / (F.col("flights").cast("double") * F.col("flights"))).alias("hhi"),
        )
    )


def airline_hub_concentration(flights: DataFrame) -> DataFrame:
    """Per carrier code (non-NULL): how concentrated its departures are on
    its busiest origin airport, as the top airport's share and the
    Herfindahl-Hirschman index over origin airports."""
    carried = flights.where(F.col("airline").isNotNull())
    return _concentration(carried, ["airline"], "origin_airport", "airport")


def route_competition(flights: DataFrame) -> DataFrame:
    """Per directed route (both codes non-NULL): carriers flying it, the
    leading carrier and its share, and the Herfindahl-Hirschman index of
    carrier shares (1.0 for a monopoly)."""
    routed = flights.where(
        F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull()
    )
    return _concentration(routed, ["origin_airport", "destination_airport"], "airline", "carrier")


def run_airline_hub_concentration(spark, data_dir):
    return airline_hub_concentration(DataFolder(spark, data_dir).flights())


def run_route_competition(spark, data_dir):
    return route_competition(DataFolder(spark, data_dir).flights())


def run_monthly_airline_summary(spark, data_dir):
    folder = DataFolder(spark, data_dir)
    return monthly_airline_summary(folder.flights(), folder.airlines())


def run_airline_name_rollup(spark, data_dir):
    folder = DataFolder(spark, data_dir)
    return airline_name_rollup(folder.flights(), folder.airlines())


def run_cancellations_by_reason_month(spark, data_dir):
    return cancellations_by_reason_month(DataFolder(spark, data_dir).flights())


def run_delay_weekday_correlation_by_airline(spark, data_dir):
    return delay_weekday_correlation_by_airline(DataFolder(spark, data_dir).flights())


def run_on_time_by_airline_month(spark, data_dir):
    return on_time_by_airline_month(DataFolder(spark, data_dir).flights())


def run_delay_cause_minutes_by_airline(spark, data_dir):
    return delay_cause_minutes_by_airline(DataFolder(spark, data_dir).flights())


def run_airline_network_size(spark, data_dir):
    return airline_network_size(DataFolder(spark, data_dir).flights())


def run_top_aircraft_per_airline(spark, data_dir):
    return top_aircraft_per_airline(DataFolder(spark, data_dir).flights())


def run_arrival_delay_regression(spark, data_dir):
    return arrival_delay_regression(DataFolder(spark, data_dir).flights())


MONTHLY_AIRLINE_SUMMARY_SQL = f"""
SELECT f.airline AS AIRLINE_CODE, a.airline AS AIRLINE_NAME, f.year, f.month,
       correct_count, diverted_count, cancelled_count, avg_distance, avg_air_time,
       airline_issue_count, weather_issue_count, nas_issue_count, security_issue_count
FROM (SELECT airline, year, month, {OUTCOME_SQL_COLUMNS}
      FROM flights WHERE year IS NOT NULL AND month IS NOT NULL
      GROUP BY airline, year, month) f
JOIN airlines a ON f.airline = a.iata_code
"""

AIRLINE_NAME_ROLLUP_SQL = f"""
SELECT a.airline AS AIRLINE_NAME, count(DISTINCT f.airline) AS codes, {OUTCOME_SQL_COLUMNS}
FROM flights f JOIN airlines a ON f.airline = a.iata_code
GROUP BY a.airline
"""

CANCELLATIONS_BY_REASON_MONTH_SQL = """
SELECT year, month, cancellation_reason, count(*) AS cancelled_flights,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM flights
WHERE cancelled = 1
GROUP BY year, month, cancellation_reason
"""

DELAY_WEEKDAY_CORRELATION_BY_AIRLINE_SQL = """
SELECT airline, regr_count(departure_delay, day_of_week) AS pairs,
       regr_sxy(departure_delay, day_of_week)
         / nullif(sqrt(regr_sxx(departure_delay, day_of_week)
                     * regr_syy(departure_delay, day_of_week)), 0) AS corr
FROM flights
WHERE airline IS NOT NULL
GROUP BY airline
"""

ON_TIME_BY_AIRLINE_MONTH_SQL = """
SELECT airline, year, month, count(*) AS flights, count(arrival_delay) AS arrived,
       count(*) FILTER (WHERE arrival_delay < 15) AS on_time,
       (count(*) FILTER (WHERE arrival_delay < 15))::DOUBLE
         / nullif(count(arrival_delay), 0) AS on_time_rate,
       avg(arrival_delay) AS avg_arrival_delay
FROM flights
GROUP BY airline, year, month
"""

DELAY_CAUSE_MINUTES_BY_AIRLINE_SQL = """
SELECT airline, delayed_flights, air_system_minutes, security_minutes, airline_minutes,
       late_aircraft_minutes, weather_minutes,
       late_aircraft_minutes / nullif(air_system_minutes + security_minutes + airline_minutes
                                      + late_aircraft_minutes + weather_minutes, 0)
         AS late_aircraft_share
FROM (
  SELECT airline,
         count(*) FILTER (WHERE air_system_delay IS NOT NULL OR security_delay IS NOT NULL
                          OR airline_delay IS NOT NULL OR late_aircraft_delay IS NOT NULL
                          OR weather_delay IS NOT NULL) AS delayed_flights,
         coalesce(sum(air_system_delay), 0)::DOUBLE AS air_system_minutes,
         coalesce(sum(security_delay), 0)::DOUBLE AS security_minutes,
         coalesce(sum(airline_delay), 0)::DOUBLE AS airline_minutes,
         coalesce(sum(late_aircraft_delay), 0)::DOUBLE AS late_aircraft_minutes,
         coalesce(sum(weather_delay), 0)::DOUBLE AS weather_minutes
  FROM flights GROUP BY airline
)
"""

AIRLINE_NETWORK_SIZE_SQL = """
WITH ap AS (
  SELECT airline, origin_airport AS code FROM flights WHERE origin_airport IS NOT NULL
  UNION
  SELECT airline, destination_airport FROM flights WHERE destination_airport IS NOT NULL
), a AS (SELECT airline, count(*) AS airports FROM ap GROUP BY airline),
r AS (
  SELECT airline, count(*) AS flights,
         count(DISTINCT CASE WHEN origin_airport IS NOT NULL AND destination_airport IS NOT NULL
                             THEN [origin_airport, destination_airport] END) AS routes,
         count(DISTINCT tail_number) AS aircraft
  FROM flights GROUP BY airline
)
SELECT r.airline, r.flights, r.routes, coalesce(a.airports, 0) AS airports, r.aircraft
FROM r LEFT JOIN a ON r.airline IS NOT DISTINCT FROM a.airline
"""

TOP_AIRCRAFT_PER_AIRLINE_SQL = """
SELECT airline, rank_in_airline, tail_number, flights
FROM (
  SELECT airline, tail_number, count(*) AS flights,
         CAST(row_number() OVER (PARTITION BY airline ORDER BY count(*) DESC, tail_number)
              AS INTEGER) AS rank_in_airline
  FROM flights
  WHERE airline IS NOT NULL AND tail_number IS NOT NULL
  GROUP BY airline, tail_number
)
WHERE rank_in_airline <= 3
"""

ARRIVAL_DELAY_REGRESSION_SQL = """
SELECT airline, n,
       CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN sxx > 0 THEN avgy - sxy / sxx * avgx END AS intercept,
       CASE WHEN sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM (
  SELECT airline, regr_count(arrival_delay, departure_delay) AS n,
         regr_sxx(arrival_delay, departure_delay) AS sxx,
         regr_syy(arrival_delay, departure_delay) AS syy,
         regr_sxy(arrival_delay, departure_delay) AS sxy,
         regr_avgx(arrival_delay, departure_delay) AS avgx,
         regr_avgy(arrival_delay, departure_delay) AS avgy
  FROM flights WHERE airline IS NOT NULL GROUP BY airline
)
WHERE n >= 1
"""

AIRLINE_HUB_CONCENTRATION_SQL = """
WITH c AS (
  SELECT airline, origin_airport, count(*) AS n FROM flights
  WHERE airline IS NOT NULL AND origin_airport IS NOT NULL GROUP BY 1, 2
)
SELECT airline, sum(n)::BIGINT AS flights, count(*) AS airports,
       arg_min(origin_airport, (-n, origin_airport)) AS top_airport,
       max(n)::DOUBLE / sum(n) AS top_airport_share,
       sum(n::DOUBLE * n) / (sum(n)::DOUBLE * sum(n)) AS hhi
FROM c GROUP BY airline
"""

ROUTE_COMPETITION_SQL = """
WITH c AS (
  SELECT origin_airport, destination_airport, airline, count(*) AS n FROM flights
  WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND airline IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT origin_airport, destination_airport, sum(n)::BIGINT AS flights, count(*) AS carriers,
       arg_min(airline, (-n, airline)) AS top_carrier,
       max(n)::DOUBLE / sum(n) AS top_carrier_share,
       sum(n::DOUBLE * n) / (sum(n)::DOUBLE * sum(n)) AS hhi
FROM c GROUP BY 1, 2
"""
