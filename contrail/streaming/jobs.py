"""Streaming and incremental versions of the flight marts.

Flights files landing in a folder are read with Structured Streaming's
file source, which records every file it has taken in the checkpoint, so
a restarted query resumes with exactly the files it has not processed.
Stateful aggregations keep their per-key state in the checkpointed state
store; results are written by ``foreachBatch`` as whole tables (replaced
each batch) or appended through the exactly-once file sink.

Files are read with the declared flights schema (names match without
regard to case); unlike the batch readers, a stream cannot conform each
file's own types, so landed files must store the declared types.

Each job takes a ``checkpoint`` folder that must live on storage shared
by the cluster, and by default runs with ``availableNow`` (process what is
there, then stop); pass ``available_now=False`` to keep it running, in
which case the started ``StreamingQuery`` is returned instead.
"""

from __future__ import annotations

import posixpath
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from contrail.functions.measures import (
    OUTCOME_COLUMNS,
    is_one,
    not_one,
    outcome_finish,
    outcome_measures,
    outcome_merge,
    outcome_partials,
)
from contrail.operators.joins import lookup
from contrail.operators.ranking import top_k
from contrail.plans.marts import airline_summary, flight_details, top_aircraft, top_aircraft_order
from contrail.plans.planning import flight_date
from contrail.schemas import FLIGHTS_SCHEMA
from contrail.sources.sinks import (
    check_result_paths,
    is_folder,
    path_exists,
    scratch_path,
    write_overwrite,
)
from contrail.sources.tables import DataFolder, read_airlines, read_airports


def flights_stream(
    spark: SparkSession, source_dir: str, pattern: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """Flights files under ``source_dir`` whose names match ``pattern``, read
    as a stream with the declared 31-column schema."""
    reader = spark.readStream.schema(FLIGHTS_SCHEMA).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _no_flights(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FLIGHTS_SCHEMA)


def _written(spark: SparkSession, path: str, when_empty: DataFrame) -> DataFrame:
    """The result folder, or ``when_empty`` if no batch has written it yet
    (the stream has not delivered any file)."""
    if not path_exists(spark, path):
        return when_empty
    return spark.read.schema(when_empty.schema).parquet(path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery | None:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def streaming_airline_summary(
    spark: SparkSession,
    source_dir: str,
    airlines_path: str,
    result_path: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Keep the carrier outcome summary current as flights files arrive.

    The per-code aggregation lives in the state store; after every batch
    the full per-code table is labelled with carrier names and replaces the
    result folder.
    """
    check_result_paths([result_path, checkpoint], [source_dir, airlines_path])
    by_code = flights_stream(spark, source_dir, pattern).groupBy("airline").agg(
        *outcome_measures()
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        airlines = read_airlines(batch.sparkSession, airlines_path)
        labelled = lookup(batch, airlines, "airline", "iata_code", {"airline": "AIRLINE_NAME"})
        write_overwrite(labelled.select("AIRLINE_NAME", *OUTCOME_COLUMNS), result_path)

    query = _start(
        by_code.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now
    )
    if query is not None:
        return query
    return _written(
        spark,
        result_path,
        airline_summary(_no_flights(spark), read_airlines(spark, airlines_path)),
    )


def streaming_top_aircraft(
    spark: SparkSession,
    source_dir: str,
    result_path: str,
    checkpoint: str,
    k: int = 10,
    pattern: str = "*.parquet",
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """A continuously updated ranking of the k most-flown aircraft."""
    check_result_paths([result_path, checkpoint], [source_dir])
    counts = (
        flights_stream(spark, source_dir, pattern)
        .where(F.col("tail_number").isNotNull())
        .groupBy(F.col("tail_number").alias("TAIL_NUMBER"))
        .agg(F.count(F.lit(1)).alias("count"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_overwrite(top_k(batch, top_aircraft_order(), k).coalesce(1), result_path)

    query = _start(
        counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now
    )
    if query is not None:
        return query
    result = _written(spark, result_path, top_aircraft(_no_flights(spark), k))
    return result.orderBy(*top_aircraft_order())


def streaming_delay_alerts(
    spark: SparkSession,
    source_dir: str,
    result_path: str,
    alerts_path: str,
    checkpoint: str,
    threshold: float = 1000,
    pattern: str = "*.parquet",
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Alert once per origin airport when a departure delay above
    ``threshold`` is seen.

    ``result_path`` holds, after each batch, every alerted airport with its
    largest delay and number of delays above the threshold. ``alerts_path``
    is an append-only log with one row per airport, written in the batch
    where its first delay above the threshold arrived; a replayed batch
    finds its airports already logged and adds nothing.
    """
    check_result_paths([result_path, alerts_path, checkpoint], [source_dir])
    over = (
        flights_stream(spark, source_dir, pattern)
        .where(F.col("origin_airport").isNotNull() & (F.col("departure_delay") > threshold))
        .groupBy(F.col("origin_airport").alias("ORIGIN_AIRPORT"))
        .agg(
            F.max("departure_delay").alias("max_delay"),
            F.count(F.lit(1)).alias("over_threshold"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        current = batch.cache()
        try:
            fresh = current
            if path_exists(session, alerts_path):
                logged = session.read.schema("ORIGIN_AIRPORT string").parquet(alerts_path)
                fresh = current.join(logged, "ORIGIN_AIRPORT", "left_anti")
            fresh.select(
                "ORIGIN_AIRPORT",
                F.col("max_delay").alias("first_max_delay"),
                F.lit(batch_id).cast("long").alias("batch_id"),
            ).write.mode("append").parquet(alerts_path)
            write_overwrite(current, result_path)
        finally:
            current.unpersist()

    query = _start(
        over.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now
    )
    if query is not None:
        return query
    return _written(spark, result_path, spark.createDataFrame([], over.schema))


def streaming_daily_counts_dedup(
    spark: SparkSession,
    source_dir: str,
    result_path: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Daily flight counts in which exact copies of a row count once, however
    far apart they arrive, and no row is dropped for lateness.

    The de-duplication state holds the date, the cancelled flag and a 128-bit
    digest of every distinct row seen, partitioned across the state store; a
    RocksDB state store keeps it on disk at scale. The digest covers column
    names and values, so rows that differ only in which column is NULL differ.
    """
    check_result_paths([result_path, checkpoint], [source_dir])
    values = [
        # adding zero turns -0.0, which equals 0.0, into it
        (F.col(f.name) + 0.0 if f.dataType == DoubleType() else F.col(f.name)).alias(f.name)
        for f in FLIGHTS_SCHEMA.fields
    ]
    daily = (
        flights_stream(spark, source_dir, pattern)
        .where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())
        .select(
            "year",
            "month",
            "day",
            is_one("cancelled").alias("is_cancelled"),
            F.unhex(F.md5(F.to_json(F.struct(*values)))).alias("digest"),
        )
        .dropDuplicates()
        .groupBy("year", "month", "day")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if("is_cancelled").alias("cancelled"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_overwrite(batch, result_path)

    query = _start(
        daily.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now
    )
    if query is not None:
        return query
    return _written(spark, result_path, spark.createDataFrame([], daily.schema))


def _overdue(flown: DataFrame, limit: int) -> DataFrame:
    """The gaps of more than ``limit`` days between the ``dates`` of each aircraft,
    and from its last one to the latest date of all."""
    latest = flown.agg(F.max(F.array_max("dates"))).first()[0]
    ordered = flown.select("tail_number", F.array_sort("dates").alias("dates"))
    following = F.concat(F.slice("dates", 2, F.size("dates")), F.array(F.lit(None).cast("date")))
    gaps = ordered.select(
        "tail_number",
        F.inline(F.arrays_zip(F.col("dates").alias("last_flight"), following.alias("next_flight"))),
    )
    until = F.coalesce("next_flight", F.lit(latest).cast("date"))
    return gaps.withColumn("days", F.date_diff(until, "last_flight")).where(F.col("days") > limit)


def streaming_overdue_aircraft(
    spark: SparkSession,
    source_dir: str,
    result_path: str,
    checkpoint: str,
    limit: int = 7,
    pattern: str = "*.parquet",
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Alerts for aircraft that haven't flown for more than ``limit`` days.

    The state store keeps the dates on which each aircraft flew, each once, so
    repeated rows, late rows and restarts change nothing. After every batch the
    alerts replace the result folder: an aircraft appears as soon as the latest
    date of the fleet is more than ``limit`` days past its own, with an open
    ``next_flight``. Its next flight closes the gap; a late row that falls into
    a gap shortens, splits or removes it.

    Tail numbers count without outer blanks and in upper case. Cancelled flights,
    and those without a tail number or a real date, are ignored. Returns
    ``tail_number``, ``last_flight``, ``next_flight`` and ``days``.
    """
    check_result_paths([result_path, checkpoint], [source_dir])
    flown = (
        flights_stream(spark, source_dir, pattern)
        .where(not_one("cancelled"))
        .select(F.upper(F.trim("tail_number")).alias("tail_number"), flight_date().alias("date"))
        .where("tail_number <> '' and date is not null")
        .groupBy("tail_number")
        .agg(F.collect_set("date").alias("dates"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_overwrite(_overdue(batch, limit), result_path)
        batch.unpersist()

    query = _start(
        flown.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now
    )
    if query is not None:
        return query
    none = "tail_number string, last_flight date, next_flight date, days int"
    return _written(spark, result_path, spark.createDataFrame([], none))


def streaming_flight_details(
    spark: SparkSession,
    source_dir: str,
    airlines_path: str,
    airports_path: str,
    result_path: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Enrich flights as they arrive and append them to ``result_path``
    through the file sink, whose commit log makes each batch land once."""
    check_result_paths([result_path, checkpoint], [source_dir, airlines_path, airports_path])
    details = flight_details(
        flights_stream(spark, source_dir, pattern),
        read_airlines(spark, airlines_path),
        read_airports(spark, airports_path),
    )
    writer = details.writeStream.format("parquet").outputMode("append").option("path", result_path)
    query = _start(writer, checkpoint, available_now)
    if query is not None:
        return query
    return _written(spark, result_path, spark.createDataFrame([], details.schema))


def incremental_mart_refresh(
    spark: SparkSession,
    source_dir: str,
    airlines_path: str,
    result_path: str,
    state_dir: str,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Refresh airline_summary from only the flights files added since the
    last run.

    Each run is an ``availableNow`` stream: the file source's checkpoint
    (under ``state_dir``) records which files were processed. Every batch adds
    its per-code partial sums to the totals of the batch before and saves them
    in the other of two folders, so a batch that is run again after a stop
    still finds its predecessor and counts nothing twice. After the stream,
    the mart is built from the latest totals and the airlines as they are now,
    whether or not flights were added.
    """
    check_result_paths([result_path, state_dir], [source_dir, airlines_path])
    checkpoint = posixpath.join(state_dir, "checkpoint")
    totals = [posixpath.join(state_dir, f"totals{i}") for i in (0, 1)]
    partials = flights_stream(spark, source_dir, pattern)

    def merge(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("airline").agg(*outcome_partials())
        if batch_id > 0:
            previous = batch.sparkSession.read.parquet(totals[(batch_id - 1) % 2]).drop("batch")
            added = added.unionByName(previous)
        merged = added.groupBy("airline").agg(*outcome_merge())
        merged = merged.withColumn("batch", F.lit(batch_id).cast("long"))
        write_overwrite(merged.coalesce(1), totals[batch_id % 2])

    _start(partials.writeStream.foreachBatch(merge), checkpoint, True)
    airlines = read_airlines(spark, airlines_path)
    saved = [spark.read.parquet(path) for path in totals if path_exists(spark, path)]
    if not saved:
        return airline_summary(_no_flights(spark), airlines)
    latest = max(saved, key=lambda t: t.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0])
    labelled = lookup(latest, airlines, "airline", "iata_code", {"airline": "AIRLINE_NAME"})
    write_overwrite(labelled.select("AIRLINE_NAME", *outcome_finish()), result_path)
    return spark.read.parquet(result_path)


def _flights_source(folder: DataFolder) -> tuple[str, str]:
    """Where a stream finds the folder's flights: the folder of part files, or
    the one file by its exact name."""
    if is_folder(folder.spark, folder.path("flights")):
        return folder.path("flights"), "*.parquet"
    return folder.root, "flights.parquet"


# Runners over a data folder: its flights table is the stream's source; results, progress and state go to fresh folders under
# the shared folder.


def run_streaming_airline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    source, pattern = _flights_source(folder)
    root = scratch_path(spark, "streaming_airline_summary")
    return streaming_airline_summary(
        spark, source, folder.path("airlines"), f"{root}/result", f"{root}/checkpoint",
        pattern=pattern,
    )


def run_streaming_top_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    source, pattern = _flights_source(folder)
    root = scratch_path(spark, "streaming_top_aircraft")
    return streaming_top_aircraft(
        spark, source, f"{root}/result", f"{root}/checkpoint", pattern=pattern
    )


def run_streaming_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    source, pattern = _flights_source(folder)
    root = scratch_path(spark, "streaming_delay_alerts")
    return streaming_delay_alerts(
        spark, source, f"{root}/result", f"{root}/alerts", f"{root}/checkpoint",
        pattern=pattern,
    )


def run_streaming_daily_counts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    source, pattern = _flights_source(folder)
    root = scratch_path(spark, "streaming_daily_counts")
    return streaming_daily_counts_dedup(
        spark, source, f"{root}/result", f"{root}/checkpoint", pattern=pattern
    )


def run_streaming_overdue_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    source, pattern = _flights_source(folder)
    root = scratch_path(spark, "streaming_overdue_aircraft")
    return streaming_overdue_aircraft(
        spark, source, f"{root}/result", f"{root}/checkpoint", pattern=pattern
    )


def run_streaming_flight_details(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    source, pattern = _flights_source(folder)
    root = scratch_path(spark, "streaming_flight_details")
    return streaming_flight_details(
        spark, source, folder.path("airlines"), folder.path("airports"),
        f"{root}/result", f"{root}/checkpoint", pattern=pattern,
    )


def run_incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    source, pattern = _flights_source(folder)
    root = scratch_path(spark, "incremental_airline_summary")
    return incremental_mart_refresh(
        spark, source, folder.path("airlines"), f"{root}/result", f"{root}/state",
        pattern=pattern,
    )


STREAMING_DELAY_ALERTS_SQL = """
SELECT origin_airport AS ORIGIN_AIRPORT, max(departure_delay) AS max_delay,
       count(*) AS over_threshold
FROM flights
WHERE origin_airport IS NOT NULL AND departure_delay > 1000
GROUP BY origin_airport
"""

STREAMING_DAILY_COUNTS_DEDUP_SQL = """
SELECT year, month, day, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = 1) AS cancelled
FROM (SELECT DISTINCT * FROM flights) f
WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
GROUP BY year, month, day
"""

STREAMING_OVERDUE_AIRCRAFT_SQL = """
WITH flown AS (
  SELECT DISTINCT upper(trim(tail_number, ' ')) AS tail_number,
         try_cast(concat_ws('-', year, month, day) AS DATE) AS last_flight
  FROM flights
  WHERE cancelled IS DISTINCT FROM 1 AND trim(tail_number, ' ') <> ''
    AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND try_cast(concat_ws('-', year, month, day) AS DATE) IS NOT NULL
), gaps AS (
  SELECT *, lead(last_flight) OVER (PARTITION BY tail_number ORDER BY last_flight) AS next_flight,
         max(last_flight) OVER () AS latest
  FROM flown
)
SELECT tail_number, last_flight, next_flight,
       (coalesce(next_flight, latest) - last_flight)::INTEGER AS days
FROM gaps
WHERE coalesce(next_flight, latest) - last_flight > 7
"""
