"""From a raw flights delivery to a clean table and the marts built from it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.jobs import MARTS, refresh_marts
from contrail.plans.quality import dedupe_flights, with_unknown_reason
from contrail.plans.recovery import recover_airport_ids, with_recovered_codes
from contrail.schemas import FLIGHT_COLUMNS
from contrail.sources.sinks import check_result_paths, scratch_path, stored, write_overwrite
from contrail.sources.tables import DataFolder, read_airlines, read_airports, read_flights

_ENDS = {"origin_airport": "_origin", "destination_airport": "_destination"}
_ACCOUNT = ("delivered", "repaired", "quarantined", "published")


def judged_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Every different flight once, with recovered airport codes, the codes it came
    with (``_origin``, ``_destination``) and the ``reason`` to hold it back, if any."""
    ids, _ = stored(recover_airport_ids(flights, airports), "airport-ids")
    delivered = dedupe_flights(flights).withColumns({kept: F.col(c) for c, kept in _ENDS.items()})
    return with_unknown_reason(with_recovered_codes(delivered, ids), airlines, airports)


def monthly_account(flights: DataFrame, judged: DataFrame) -> DataFrame:
    """Where the delivered rows of each month went."""
    published = F.col("reason").isNull()
    changed = ~F.col("_origin").eqNullSafe(F.col("origin_airport")) | ~F.col("_destination").eqNullSafe(
        F.col("destination_airport")
    )
    rows = flights.groupBy("year", "month").agg(F.count(F.lit(1)).alias("delivered"))
    kept = judged.groupBy("year", "month").agg(
        F.count_if(published & changed).alias("repaired"),
        F.count_if(~published).alias("quarantined"),
        F.count_if(published).alias("published"),
    )
    totals = (
        rows.unionByName(kept, allowMissingColumns=True)
        .groupBy("year", "month")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _ACCOUNT])
    )
    copies = F.col("delivered") - F.col("quarantined") - F.col("published")
    return totals.select(
        "year", "month", "delivered", copies.alias("copies"), "repaired", "quarantined", "published"
    )


def publish_clean_flights(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    airports_path: str,
    published_path: str,
    quarantine_path: str,
    mart_paths: Mapping[str, str],
) -> DataFrame:
    """Clean a delivery, write it, and rebuild the marts named in ``mart_paths`` from it.

    Exact copies are dropped, and airport ids are replaced by the codes they
    stand for. Flights with a carrier or airport that is still unlisted go to
    ``quarantine_path`` as delivered, with the ``reason``; all others to
    ``published_path``. Every path is checked before anything is written.

    Returns one row per month: ``delivered`` rows, ``copies`` dropped,
    ``repaired`` among the published, ``quarantined`` and ``published``.
    """
    inputs = [flights_path, airlines_path, airports_path]
    check_result_paths([published_path, quarantine_path, *mart_paths.values()], inputs)
    flights = read_flights(spark, flights_path)
    # Stored once, as two tables and the account are made from it.
    judged, _ = stored(
        judged_flights(flights, read_airlines(spark, airlines_path), read_airports(spark, airports_path)),
        "judged-flights",
    )
    write_overwrite(judged.where("reason is null").select(*FLIGHT_COLUMNS), published_path)
    as_delivered = [F.col(_ENDS.get(c, c)).alias(c) for c in FLIGHT_COLUMNS]
    write_overwrite(judged.where("reason is not null").select(*as_delivered, "reason"), quarantine_path)
    tables = {"flights": published_path, "airlines": airlines_path, "airports": airports_path}
    refresh_marts(spark, tables, mart_paths)
    return monthly_account(flights, judged)


def run_publish_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    root = scratch_path(spark, "published")
    return publish_clean_flights(
        spark,
        *(folder.path(t) for t in ("flights", "airlines", "airports")),
        f"{root}/flights",
        f"{root}/quarantine",
        {name: f"{root}/{name}" for name in MARTS},
    )
