"""Planning views: airport peaks, missed connections and maintenance checks due.

Each job first drops exact copies of flights, then reduces them to counts per
minute or sums per day before any row meets another one. What is ordered or
joined afterwards is bounded by the clock and the calendar, not by the number
of flights, and hubs are split by day or by hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.measures import is_one
from contrail.operators.distinct import distinct_rows
from contrail.schemas import FLIGHT_COLUMNS
from contrail.sources.tables import DataFolder

_DAY_MINUTES = 1440


def flight_date() -> Column:
    """The flight's date; NULL if year, month and day form no real one."""
    text = F.concat_ws("-", *[F.col(c).cast("string") for c in ("year", "month", "day")])
    known = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    return F.when(known, text.try_cast("date"))


def clock_minutes(c: str) -> Column:
    """Minutes since midnight of an hhmm clock time; 2400 gives 1440."""
    return F.floor(F.col(c) / 100).cast("long") * 60 + F.col(c) % 100


def _distinct_flights(flights: DataFrame) -> DataFrame:
    return distinct_rows(flights.select(*FLIGHT_COLUMNS))


def airport_peak_hour(flights: DataFrame) -> DataFrame:
    """The busiest 60 minutes of every airport by planned departures and arrivals.

    Cancelled flights count, as they were planned. An arrival earlier on the
    clock than its departure falls on the next day. Of equally busy windows the
    earliest is reported. Movements are counted per airport and minute first;
    windows are then looked for day by day, each day with a copy of the first
    hour of the next, so an airport's history never has to fit in one task.
    """
    day = F.date_diff("date", F.lit("1970-01-01").cast("date")).cast("long") * _DAY_MINUTES
    late = F.when(F.col("scheduled_arrival") < F.col("scheduled_departure"), _DAY_MINUTES)
    planned = (
        _distinct_flights(flights)
        .withColumn("date", flight_date())
        .where(F.col("date").isNotNull())
        .select(
            "origin_airport",
            "destination_airport",
            (day + clock_minutes("scheduled_departure")).alias("leaves"),
            (day + clock_minutes("scheduled_arrival") + F.coalesce(late, F.lit(0))).alias("lands"),
        )
    )
    minutes = (
        planned.select(
            F.expr(
                "stack(2, origin_airport, leaves, destination_airport, lands) AS (code, minute)"
            )
        )
        .where(F.col("code").isNotNull() & F.col("minute").isNotNull())
        .groupBy("code", "minute")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    own_day = F.floor(F.col("minute") / _DAY_MINUTES)
    day_before = F.floor((F.col("minute") - 59) / _DAY_MINUTES)
    window = Window.partitionBy("code", "block").orderBy("minute").rangeBetween(0, 59)
    best = (
        minutes.withColumn("block", F.explode(F.array_distinct(F.array(own_day, day_before))))
        .withColumn("movements", F.sum("n").over(window))
        .where(F.col("block") == own_day)
        .groupBy("code")
        .agg(F.max(F.struct("movements", (-F.col("minute")).alias("before"))).alias("best"))
    )
    start = -F.col("best.before")
    clock = F.pmod(start, F.lit(_DAY_MINUTES))
    return best.select(
        "code",
        F.col("best.movements").alias("movements"),
        F.date_add(
            F.lit("1970-01-01").cast("date"), F.floor(start / _DAY_MINUTES).cast("int")
        ).alias("peak_date"),
        (F.floor(clock / 60) * 100 + clock % 60).cast("int").alias("peak_start"),
    )


def missed_connections(flights: DataFrame, transfer: int = 30, wait: int = 180) -> DataFrame:
    """Planned same-carrier connections per connecting airport, and how many break.

    A connection is an arrival followed, ``transfer`` to ``wait`` minutes later
    on the same date, by a departure of the same carrier that doesn't return to
    where the first flight came from. It breaks if either flight is cancelled,
    the first is diverted, or delays leave less than ``transfer`` minutes; an
    unknown delay counts as none.

    Flights alike in all that matters here are counted together, and a pair of
    such groups adds the product of their counts. Departures are matched by the
    hour, so a hub's day is spread over its hours. A flight that can't be part of a
    kept connection has no actual time, which keeps the matched rows narrow.
    """
    if not 0 <= transfer <= wait:
        raise ValueError("transfer must be between 0 and wait")
    legs = _distinct_flights(flights).select(
        "airline",
        F.concat("year", F.lit("-"), "month", F.lit("-"), "day").alias("date"),
        "origin_airport",
        "destination_airport",
        clock_minutes("scheduled_departure").alias("leaves"),
        clock_minutes("scheduled_arrival").alias("lands"),
        F.coalesce("departure_delay", F.lit(0.0)).alias("departure_delay"),
        F.coalesce("arrival_delay", F.lit(0.0)).alias("arrival_delay"),
        is_one("cancelled").alias("cancelled"),
        is_one("diverted").alias("diverted"),
    )
    key = ["airline", "date", "code", "hour"]
    arrived = ~F.col("cancelled") & ~F.col("diverted")
    arrivals = (
        legs.where(F.col("lands") > F.col("leaves"))
        .groupBy(
            *key[:2],
            F.col("destination_airport").alias("code"),
            F.col("origin_airport").alias("came_from"),
            "lands",
            F.when(arrived, F.col("lands") + F.col("arrival_delay")).alias("landed"),
        )
        .agg(F.count(F.lit(1)).alias("n_in"))
        .withColumn(
            "hour",
            F.explode(
                F.sequence(
                    F.floor((F.col("lands") + transfer) / 60), F.floor((F.col("lands") + wait) / 60)
                )
            ),
        )
    )
    departures = (
        legs.groupBy(
            *key[:2],
            F.col("origin_airport").alias("code"),
            F.col("destination_airport").alias("goes_to"),
            "leaves",
            F.when(~F.col("cancelled"), F.col("leaves") + F.col("departure_delay")).alias("left"),
        )
        .agg(F.count(F.lit(1)).alias("n_out"))
        .withColumn("hour", F.floor(F.col("leaves") / 60))
    )
    pairs = F.col("n_in") * F.col("n_out")
    lost = F.col("landed").isNull() | F.col("left").isNull()
    breaks = lost | (F.col("left") - F.col("landed") < transfer)
    return (
        arrivals.join(departures, key)
        .where(
            (F.col("leaves") - F.col("lands")).between(transfer, wait)
            & ~F.col("goes_to").eqNullSafe(F.col("came_from"))
        )
        .groupBy("code")
        .agg(
            F.sum(pairs).alias("connections"),
            F.sum(F.when(breaks, pairs).otherwise(0)).alias("broken"),
        )
        .withColumn("broken_share", F.col("broken") / F.col("connections"))
    )


def maintenance_checks_due(flights: DataFrame, interval: float = 500) -> DataFrame:
    """Dates on which each aircraft completes another ``interval`` flight hours.

    Tails are compared in upper case without outer spaces. One row per aircraft
    and check; several checks may fall due on one date. Air time is summed per
    aircraft and date first, so the running total of an aircraft orders one row
    a day at most.
    """
    if interval <= 0:
        raise ValueError("interval must be positive")
    tail = F.upper(F.trim("tail_number"))
    daily = (
        _distinct_flights(flights)
        .select(tail.alias("tail_number"), flight_date().alias("due_date"), "air_time")
        .where(
            (F.col("tail_number") != "")
            & F.col("due_date").isNotNull()
            & F.col("air_time").isNotNull()
            & ~F.isnan("air_time")
        )
        .groupBy("tail_number", "due_date")
        .agg(F.sum("air_time").alias("minutes"))
    )
    by_date = Window.partitionBy("tail_number").orderBy("due_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    checks = F.greatest(F.floor(F.col("total") / (60 * interval)), F.lit(0))
    totals = (
        daily.withColumn("total", F.sum("minutes").over(so_far))
        .withColumn("checks", F.max(checks).over(so_far))
        .withColumn("checks_before", F.lag("checks", 1, 0).over(by_date))
    )
    return totals.where(F.col("checks") > F.col("checks_before")).select(
        "tail_number",
        F.explode(F.sequence(F.col("checks_before") + 1, F.col("checks"))).alias("check_number"),
        "due_date",
        (F.col("total") / 60).alias("flight_hours"),
    )


def run_airport_peak_hour(spark, data_dir):
    return airport_peak_hour(DataFolder(spark, data_dir).flights())


def run_missed_connections(spark, data_dir):
    return missed_connections(DataFolder(spark, data_dir).flights())


def run_maintenance_checks_due(spark, data_dir):
    return maintenance_checks_due(DataFolder(spark, data_dir).flights())


AIRPORT_PEAK_HOUR_SQL = """
WITH planned AS (
  SELECT *, try_cast(year || '-' || month || '-' || day AS DATE)::TIMESTAMP AS midnight
  FROM (SELECT DISTINCT * FROM flights)
), moves AS (
  SELECT origin_airport AS code,
         midnight + to_minutes(scheduled_departure // 100 * 60 + scheduled_departure % 100) AS moment
  FROM planned
  UNION ALL
  SELECT destination_airport,
         midnight + to_minutes(scheduled_arrival // 100 * 60 + scheduled_arrival % 100
                               + CASE WHEN scheduled_arrival < scheduled_departure
                                      THEN 1440 ELSE 0 END)
  FROM planned
), counted AS (
  SELECT code, moment, count(*) OVER (PARTITION BY code ORDER BY moment
           RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTE FOLLOWING) AS movements
  FROM moves WHERE code IS NOT NULL AND moment IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY movements DESC, moment) AS place
  FROM counted
)
SELECT code, movements, moment::DATE AS peak_date,
       (hour(moment) * 100 + minute(moment))::INTEGER AS peak_start
FROM ranked WHERE place = 1
"""

MISSED_CONNECTIONS_SQL = """
WITH legs AS (
  SELECT *, scheduled_departure // 100 * 60 + scheduled_departure % 100 AS leaves,
         scheduled_arrival // 100 * 60 + scheduled_arrival % 100 AS lands
  FROM (SELECT DISTINCT * FROM flights)
), pairs AS (
  SELECT o.origin_airport AS code,
         i.cancelled IS NOT DISTINCT FROM 1 OR o.cancelled IS NOT DISTINCT FROM 1
           OR i.diverted IS NOT DISTINCT FROM 1
           OR o.leaves - i.lands - coalesce(i.arrival_delay, 0)
              + coalesce(o.departure_delay, 0) < 30 AS breaks
  FROM legs i JOIN legs o
    ON i.airline = o.airline AND i.year = o.year AND i.month = o.month AND i.day = o.day
   AND i.destination_airport = o.origin_airport
   AND o.destination_airport IS DISTINCT FROM i.origin_airport
   AND i.lands > i.leaves AND o.leaves - i.lands BETWEEN 30 AND 180
)
SELECT code, count(*) AS connections, count(*) FILTER (WHERE breaks) AS broken,
       (count(*) FILTER (WHERE breaks))::DOUBLE / count(*) AS broken_share
FROM pairs GROUP BY code
"""

MAINTENANCE_CHECKS_DUE_SQL = """
WITH daily AS (
  SELECT upper(trim(tail_number)) AS tail_number,
         try_cast(year || '-' || month || '-' || day AS DATE) AS due_date,
         sum(air_time) AS minutes
  FROM (SELECT DISTINCT * FROM flights)
  WHERE trim(tail_number) <> '' AND air_time IS NOT NULL AND NOT isnan(air_time)
  GROUP BY 1, 2
), totals AS (
  SELECT tail_number, due_date,
         sum(minutes) OVER (PARTITION BY tail_number ORDER BY due_date) AS total
  FROM daily WHERE due_date IS NOT NULL
), checks AS (
  SELECT tail_number, due_date, total,
         unnest(range(1, floor(total / 30000)::BIGINT + 1)) AS check_number
  FROM totals WHERE total >= 30000
)
SELECT tail_number, check_number, min(due_date) AS due_date,
       arg_min(total, due_date) / 60 AS flight_hours
FROM checks GROUP BY tail_number, check_number
"""
