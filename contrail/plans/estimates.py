"""Approximate answers with bounded error, from mergeable sketches and samples.

Distinct counts come from HLL sketches over 64-bit hashes (exact for small
sets, about 1.6% standard error for large ones), quantiles from Spark's
Greenwald-Khanna based ``percentile_approx``, heavy hitters from the
frequent-items sketch behind ``approx_top_k``. All of them aggregate per
task and merge sketches in the shuffle, so their memory per group is fixed
however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.sketches import approx_distinct, heavy_hitters
from contrail.sources.tables import DataFolder


def approx_distinct_aircraft_per_route(flights: DataFrame) -> DataFrame:
    """Per directed route: exact flights and estimated distinct aircraft."""
    return (
        flights.where(
            F.col("origin_airport").isNotNull()
            & F.col("destination_airport").isNotNull()
            & F.col("tail_number").isNotNull()
        )
        .groupBy("origin_airport", "destination_airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            approx_distinct("tail_number").alias("_aircraft"),
        )
        .select(
            "origin_airport",
            "destination_airport",
            "flights",
            F.least(F.col("_aircraft"), F.col("flights")).alias("aircraft"),
        )
    )


def approx_distinct_routes_per_airline(flights: DataFrame) -> DataFrame:
    """Per carrier code: exact flights, estimated distinct routes and aircraft."""
    return (
        flights.groupBy("airline")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            approx_distinct("origin_airport", "destination_airport").alias("_routes"),
            approx_distinct("tail_number").alias("_aircraft"),
        )
        .select(
            "airline",
            "flights",
            F.least("_routes", "flights").alias("routes"),
            F.least("_aircraft", "flights").alias("aircraft"),
        )
    )


def approx_delay_quantiles_by_airport(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per origin: median, 90th and 99th percentile departure delay, each an
    actual delay whose rank is within ``1 / accuracy`` of the exact rank.

    The default keeps the rank error ten times below 1% while each group's
    summary stays small in every task's partial aggregation.
    """
    q = F.percentile_approx("departure_delay", [0.5, 0.9, 0.99], accuracy)
    return (
        flights.where(
            F.col("origin_airport").isNotNull() & F.col("departure_delay").isNotNull()
        )
        .groupBy("origin_airport")
        .agg(F.count(F.lit(1)).alias("delays"), q.alias("_q"))
        .select(
            "origin_airport",
            "delays",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_aircraft(flights: DataFrame, k: int = 10, tracked: int = 10000) -> DataFrame:
    """The k most-flown aircraft by one pass of a frequent-items sketch.

    Counts are within about ``3.5 / tracked`` of the number of flights with
    a tail; the result has k rows, or fewer if there are fewer tails.
    """
    sketch = flights.where(F.col("tail_number").isNotNull()).agg(
        heavy_hitters("tail_number", k, tracked).alias("_top")
    )
    return sketch.select(F.inline("_top")).select(
        F.col("item").alias("TAIL_NUMBER"), F.col("count").cast("long").alias("count")
    )


def sampled_route_air_time(
    flights: DataFrame, fraction: float = 0.2, seed: int = 7, min_sampled: int = 10
) -> DataFrame:
    """Mean air time per busy route estimated from a uniform sample.

    A hash of a flight's values and ``seed`` decides whether it is kept, with
    probability ``fraction``, so the sample doesn't depend on how the rows are
    stored or split; exact copies are kept or left together. Routes with at least ``min_sampled``
    sampled flights carrying an air time are reported with the sample size,
    the estimated mean and its standard error.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *sorted(flights.columns)), F.lit(1 << 30))
    sample = flights.where(
        F.col("origin_airport").isNotNull()
        & F.col("destination_airport").isNotNull()
        & F.col("air_time").isNotNull()
        & (draw < int(fraction * (1 << 30)))
    )
    return (
        sample.groupBy("origin_airport", "destination_airport")
        .agg(
            F.count(F.lit(1)).alias("sampled_flights"),
            F.avg("air_time").alias("est_avg_air_time"),
            (F.stddev_samp("air_time") / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
        )
        .where(F.col("sampled_flights") >= min_sampled)
    )


def run_approx_distinct_aircraft_per_route(spark, data_dir):
    return approx_distinct_aircraft_per_route(DataFolder(spark, data_dir).flights())


def run_approx_distinct_routes_per_airline(spark, data_dir):
    return approx_distinct_routes_per_airline(DataFolder(spark, data_dir).flights())


def run_approx_delay_quantiles_by_airport(spark, data_dir):
    return approx_delay_quantiles_by_airport(DataFolder(spark, data_dir).flights())


def run_approx_top_aircraft(spark, data_dir):
    return approx_top_aircraft(DataFolder(spark, data_dir).flights())


def run_sampled_route_air_time(spark, data_dir):
    return sampled_route_air_time(DataFolder(spark, data_dir).flights())
