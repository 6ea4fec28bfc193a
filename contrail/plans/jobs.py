"""Batch jobs: rebuild marts from input paths into result folders.

A job checks its inputs and paths before it writes anything: every column
the mart reads must exist in at least one stored file, and no result folder may
equal or overlap an input or another result. Each mart is written once
and then read back from its folder, so what a caller sees (row counts,
previews) is what was stored, not a second computation.

Run from the command line or ``spark-submit``::

    python -m contrail.plans.jobs top_aircraft --flights data/flights.parquet \
        --result result/top_aircraft
    python -m contrail.plans.jobs all --flights ... --airlines ... --airports ... \
        --result-root result/
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import marts
from contrail.sources.sinks import check_result_paths, preview, scratch_path, write_overwrite
from contrail.schemas import SCHEMAS
from contrail.sources.tables import (
    DataFolder,
    SchemaError,
    missing_columns,
    read_airlines,
    read_airports,
    read_flights,
    read_table,
)


@dataclass(frozen=True)
class MartSpec:
    """What a mart reads (table -> columns) and how it is built."""

    needs: Mapping[str, tuple[str, ...]]
    build: Callable[..., DataFrame]
    order: Callable[[], list] | None = None
    preview_rows: int = 20


MARTS: dict[str, MartSpec] = {
    "top_aircraft": MartSpec(
        {"flights": ("tail_number",)},
        lambda t: marts.top_aircraft(t["flights"]),
        marts.top_aircraft_order,
    ),
    "top_routes": MartSpec(
        {"flights": ("tail_number", "origin_airport", "destination_airport", "air_time")},
        lambda t: marts.top_routes(t["flights"]),
        marts.top_routes_order,
    ),
    "airport_delay_stats": MartSpec(
        {"flights": ("origin_airport", "departure_delay", "day_of_week")},
        lambda t: marts.airport_delay_stats(t["flights"]),
    ),
    "flight_details": MartSpec(
        {
            "flights": ("airline", "tail_number", "origin_airport", "destination_airport"),
            "airlines": ("iata_code", "airline"),
            "airports": ("iata_code", "country", "airport", "latitude", "longitude"),
        },
        lambda t: marts.flight_details(t["flights"], t["airlines"], t["airports"]),
        preview_rows=100,
    ),
    "airline_summary": MartSpec(
        {
            "flights": (
                "airline",
                "cancelled",
                "diverted",
                "distance",
                "air_time",
                "cancellation_reason",
            ),
            "airlines": ("iata_code", "airline"),
        },
        lambda t: marts.airline_summary(t["flights"], t["airlines"]),
        preview_rows=100,
    ),
}


def _check_columns(spark: SparkSession, names: list[str], inputs: Mapping[str, str]) -> None:
    needed: dict[str, dict[str, None]] = {}
    for name in names:
        for table, cols in MARTS[name].needs.items():
            if table not in inputs:
                raise ValueError(f"mart {name} needs the {table} input path")
            needed.setdefault(table, {}).update(dict.fromkeys(cols))
    for table, cols in needed.items():
        if missing := missing_columns(spark, inputs[table], cols):
            raise SchemaError(f"marts {names}: {table} lacks columns {missing}")


def refresh_marts(
    spark: SparkSession, inputs: Mapping[str, str], results: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Rebuild the named marts (keys of ``results``) from ``inputs``
    (table -> path) into their result folders, replacing earlier content.

    Everything is validated before the first write. Returns each mart as
    read back from its folder.
    """
    unknown = set(results) - set(MARTS)
    if unknown:
        raise ValueError(f"unknown marts: {sorted(unknown)}")
    names = list(results)
    check_result_paths([results[n] for n in names], inputs.values())
    _check_columns(spark, names, inputs)
    tables = {t: read_table(spark, p, SCHEMAS[t]) for t, p in inputs.items()}
    out = {}
    for name in names:
        write_overwrite(MARTS[name].build(tables), results[name])
        out[name] = spark.read.parquet(results[name])
    return out


def refresh_mart(
    spark: SparkSession, name: str, inputs: Mapping[str, str], result_path: str
) -> DataFrame:
    """Rebuild one mart into ``result_path`` and return what was written."""
    return refresh_marts(spark, inputs, {name: result_path})[name]


def refresh_all_marts(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    airports_path: str,
    results: Mapping[str, str],
) -> DataFrame:
    """Rebuild all five marts; one row per mart with the rows its folder holds."""
    missing = set(MARTS) - set(results)
    if missing:
        raise ValueError(f"result paths missing for {sorted(missing)}")
    inputs = {"flights": flights_path, "airlines": airlines_path, "airports": airports_path}
    written = refresh_marts(spark, inputs, {n: results[n] for n in MARTS})
    counts = [(name, written[name].count()) for name in MARTS]
    return spark.createDataFrame(counts, "mart string, rows bigint")


def mart_preview(
    spark: SparkSession, flights_path: str, result_path: str, n: int = 20
) -> DataFrame:
    """Write top_routes to ``result_path``, then preview the first ``n`` rows
    of the folder in the mart's order."""
    written = refresh_mart(spark, "top_routes", {"flights": flights_path}, result_path)
    return preview(written, marts.top_routes_order(), n)


def dedupe_flights_job(spark: SparkSession, flights_path: str, result_path: str) -> DataFrame:
    """Write flights without exact repeated rows; returns the written table."""
    from contrail.plans.quality import dedupe_flights

    check_result_paths([result_path], [flights_path])
    write_overwrite(dedupe_flights(read_flights(spark, flights_path)), result_path)
    return read_flights(spark, result_path)


def quarantine_flights_job(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    airports_path: str,
    accepted_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Write flights with known codes to ``accepted_path`` and the rest, with
    a reason, to ``quarantine_path``. Returns the quarantine as written."""
    from contrail.plans.quality import split_known_codes

    check_result_paths(
        [accepted_path, quarantine_path], [flights_path, airlines_path, airports_path]
    )
    accepted, quarantined = split_known_codes(
        read_flights(spark, flights_path),
        read_airlines(spark, airlines_path),
        read_airports(spark, airports_path),
    )
    write_overwrite(accepted, accepted_path)
    write_overwrite(quarantined, quarantine_path)
    return spark.read.parquet(quarantine_path)


# Runners over a data folder (``<root>/<table>.parquet``) that write their
# results to fresh folders under the shared folder and return them.


def _mart_in_folder(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    inputs = {t: folder.path(t) for t in MARTS[name].needs}
    df = refresh_mart(spark, name, inputs, scratch_path(spark, name))
    order = MARTS[name].order
    return df.orderBy(*order()) if order else df


def run_top_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart_in_folder(spark, data_dir, "top_aircraft")


def run_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart_in_folder(spark, data_dir, "top_routes")


def run_airport_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart_in_folder(spark, data_dir, "airport_delay_stats")


def run_flight_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart_in_folder(spark, data_dir, "flight_details")


def run_airline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart_in_folder(spark, data_dir, "airline_summary")


def run_refresh_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    root = scratch_path(spark, "marts")
    return refresh_all_marts(
        spark,
        folder.path("flights"),
        folder.path("airlines"),
        folder.path("airports"),
        {name: f"{root}/{name}" for name in MARTS},
    )


def run_mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    return mart_preview(spark, folder.path("flights"), scratch_path(spark, "top_routes"))


def run_dedupe_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    return dedupe_flights_job(spark, folder.path("flights"), scratch_path(spark, "dedupe"))


def run_quarantine_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with an unlisted carrier or airport, each with its reason;
    accepted and quarantined rows are written to separate folders."""
    folder = DataFolder(spark, data_dir)
    root = scratch_path(spark, "quarantine")
    return quarantine_flights_job(
        spark,
        folder.path("flights"),
        folder.path("airlines"),
        folder.path("airports"),
        f"{root}/accepted",
        f"{root}/quarantined",
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Rebuild flight marts from Parquet inputs.")
    parser.add_argument("mart", choices=[*MARTS, "all"])
    parser.add_argument("--flights", required=True)
    parser.add_argument("--airlines")
    parser.add_argument("--airports")
    parser.add_argument("--result", help="result folder of a single mart")
    parser.add_argument("--result-root", help="parent folder of all five results")
    parser.add_argument(
        "--preview", type=int, help="rows of the written mart to print (20, or 100 for the wide marts)"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"contrail-{args.mart}").getOrCreate()
    inputs = {"flights": args.flights}
    if args.airlines:
        inputs["airlines"] = args.airlines
    if args.airports:
        inputs["airports"] = args.airports
    if args.mart == "all":
        if not args.result_root:
            parser.error("--result-root is required for all")
        if not args.airlines or not args.airports:
            parser.error("--airlines and --airports are required for all")
        root = args.result_root.rstrip("/")
        report = refresh_all_marts(
            spark,
            args.flights,
            args.airlines,
            args.airports,
            {n: f"{root}/{n}" for n in MARTS},
        )
        report.show(truncate=False)
        return
    if not args.result:
        parser.error("--result is required")
    written = refresh_mart(spark, args.mart, inputs, args.result)
    order = MARTS[args.mart].order
    rows = args.preview if args.preview is not None else MARTS[args.mart].preview_rows
    (written.orderBy(*order()) if order else written).show(rows, truncate=True)


if __name__ == "__main__":
    main()
