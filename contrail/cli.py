"""Run one query over a data folder and write its result as Parquet.

The data folder holds ``flights.parquet``, ``airlines.parquet`` and
``airports.parquet``. Every query of the library is available under its
name::

    python -m contrail.cli --list
    python -m contrail.cli route_traffic --data data/ --output result/route_traffic

Jobs that write their own result folders (the marts, de-duplication,
quarantine, streaming) keep those under ``spark.checkpoint.dir``; the
result they return is also written to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import (
    aircraft,
    carriers,
    delays,
    estimates,
    jobs,
    marts,
    models,
    network,
    planning,
    quality,
    traffic,
)
from contrail.sources import tables
from contrail.sources.sinks import check_result_paths, write_overwrite
from contrail.streaming import jobs as streaming

_MODULES = [jobs, marts, tables, traffic, carriers, delays, estimates, quality, aircraft, planning, network, models, streaming]


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<query>(spark, data_dir)`` function of the library, by query name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_") :]] = fn
    return found


def _summary(name: str, fn: Callable) -> str:
    """First docstring line of the query's DataFrame function, or of its runner."""
    for module in [inspect.getmodule(fn), *_MODULES]:
        target = getattr(module, name, None)
        if callable(target) and inspect.getdoc(target):
            return inspect.getdoc(target).split("\n")[0]
    return (inspect.getdoc(fn) or "").split("\n")[0]


def main(argv: list[str] | None = None) -> None:
    queries = available()
    parser = argparse.ArgumentParser(description="Run a contrail query over a data folder.")
    parser.add_argument("query", nargs="?", choices=sorted(queries))
    parser.add_argument("--data", help="folder holding flights/airlines/airports .parquet")
    parser.add_argument("--output", help="Parquet folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name in sorted(queries):
            print(f"{name:40s} {_summary(name, queries[name])}")
        return
    if not args.data or not args.output:
        parser.error("--data and --output are required")
    check_result_paths([args.output], [args.data])
    spark = SparkSession.builder.appName(f"contrail-{args.query}").getOrCreate()
    write_overwrite(queries[args.query](spark, args.data), args.output)


if __name__ == "__main__":
    main()
