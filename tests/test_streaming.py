"""Streaming and incremental jobs: results after restarts equal batch results."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from contrail.plans import marts, traffic
from contrail.plans.quality import dedupe_flights
from contrail.sources.tables import DataFolder, read_flights
from contrail.streaming import jobs as streaming
from tests.conftest import duck, same_rows
from tests.helpers import flights_df


def _land(df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def _halves(spark, sf0001):
    flights = DataFolder(spark, sf0001).flights()
    return flights.where(F.col("month") <= 6), flights.where(~(F.col("month") <= 6) | F.col("month").isNull())


def _drop_last_commit(checkpoint):
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_airline_summary_stream_resumes(spark, sf0001, tmp_dir):
    first, second = _halves(spark, sf0001)
    land, out, ck = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    airlines = f"{sf0001}/airlines.parquet"
    _land(first, land, 3)
    streaming.streaming_airline_summary(spark, land, airlines, out, ck)
    _land(second, land, 2)
    got = streaming.streaming_airline_summary(spark, land, airlines, out, ck)
    want = marts.airline_summary(read_flights(spark, land), DataFolder(spark, sf0001).airlines())
    same_rows(got.collect(), want.collect())


def test_top_aircraft_stream_after_restart(spark, sf0001, tmp_dir):
    first, second = _halves(spark, sf0001)
    land, out, ck = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    _land(first, land, 2)
    streaming.streaming_top_aircraft(spark, land, out, ck)
    _land(second, land, 2)
    got = streaming.streaming_top_aircraft(spark, land, out, ck)
    want = marts.top_aircraft(read_flights(spark, land))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_delay_alerts_are_logged_once(spark, sf0001, tmp_dir):
    first, second = _halves(spark, sf0001)
    land, out, alerts, ck = (f"{tmp_dir}/{x}" for x in ("in", "out", "alerts", "ck"))
    _land(first, land, 2)
    streaming.streaming_delay_alerts(spark, land, out, alerts, ck, threshold=500)
    _land(second, land, 2)
    _land(second, land, 1)
    got = streaming.streaming_delay_alerts(spark, land, out, alerts, ck, threshold=500)
    flights = read_flights(spark, land)
    want = (
        flights.where("origin_airport IS NOT NULL AND departure_delay > 500")
        .groupBy(F.col("origin_airport").alias("ORIGIN_AIRPORT"))
        .agg(F.max("departure_delay"), F.count(F.lit(1)))
    )
    same_rows(got.collect(), want.collect())
    logged = [r["ORIGIN_AIRPORT"] for r in spark.read.parquet(alerts).collect()]
    assert sorted(logged) == sorted(set(logged)) == sorted(r[0] for r in want.collect())


def test_daily_counts_ignore_late_copies(spark, sf0001, tmp_dir):
    first, second = _halves(spark, sf0001)
    land, out, ck = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    _land(second, land, 2)
    streaming.streaming_daily_counts_dedup(spark, land, out, ck)
    _land(first, land, 2)
    _land(second.sample(fraction=0.3, seed=3), land, 1)  # copies delivered again, late
    got = streaming.streaming_daily_counts_dedup(spark, land, out, ck)
    daily = traffic.daily_operations(dedupe_flights(read_flights(spark, land)))
    same_rows(got.collect(), daily.select("year", "month", "day", "flights", "cancelled").collect())


def test_flight_details_stream_exactly_once(spark, sf0001, tmp_dir):
    first, second = _halves(spark, sf0001)
    land, out, ck = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    ref = DataFolder(spark, sf0001)
    args = (ref.path("airlines"), ref.path("airports"), out, ck)
    _land(first, land, 2)
    streaming.streaming_flight_details(spark, land, *args)
    _drop_last_commit(ck)  # as if the job stopped before recording its last batch
    _land(second, land, 2)
    got = streaming.streaming_flight_details(spark, land, *args)
    want = marts.flight_details(read_flights(spark, land), ref.airlines(), ref.airports())
    same_rows(got.collect(), want.collect())


def test_incremental_refresh_matches_full_rebuild(spark, sf0001, tmp_dir):
    flights = DataFolder(spark, sf0001).flights()
    land, out, state = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/state"
    airlines_path = f"{sf0001}/airlines.parquet"
    airlines = DataFolder(spark, sf0001).airlines()
    thirds = [flights.where(F.col("month") <= 4), flights.where(F.col("month").between(5, 8)),
              flights.where((F.col("month") > 8) | F.col("month").isNull())]
    for i, part in enumerate(thirds):
        _land(part, land, 2)
        got = streaming.incremental_mart_refresh(spark, land, airlines_path, out, state)
        if i == 1:
            _drop_last_commit(f"{state}/checkpoint")  # a run stopped before it committed
            got = streaming.incremental_mart_refresh(spark, land, airlines_path, out, state)
        want = marts.airline_summary(read_flights(spark, land), airlines)
        same_rows(got.collect(), want.collect())


def test_streams_over_an_empty_folder_give_empty_results(spark, sf0001, tmp_dir):
    land = f"{tmp_dir}/in"
    os.makedirs(land)
    airlines = f"{sf0001}/airlines.parquet"
    summary = streaming.streaming_airline_summary(spark, land, airlines, f"{tmp_dir}/a", f"{tmp_dir}/ack")
    assert summary.count() == 0 and summary.columns[0] == "AIRLINE_NAME"
    top = streaming.streaming_top_aircraft(spark, land, f"{tmp_dir}/t", f"{tmp_dir}/tck")
    assert top.count() == 0 and top.columns == ["TAIL_NUMBER", "count"]
    refreshed = streaming.incremental_mart_refresh(spark, land, airlines, f"{tmp_dir}/i", f"{tmp_dir}/ist")
    assert refreshed.count() == 0


def test_streams_over_the_odd_tables_equal_batch_results(spark, data_root, tmp_dir):
    odd = DataFolder(spark, f"{data_root}/odd")
    flights = odd.flights()
    land = f"{tmp_dir}/in"
    parts = [flights.where(F.col("month") <= 4), flights.where(F.col("month") > 4),
             flights.where(F.col("month").isNull())]
    summary_args = (odd.path("airlines"), f"{tmp_dir}/s", f"{tmp_dir}/sck")
    daily_args = (f"{tmp_dir}/d", f"{tmp_dir}/dck")
    for part in parts:
        _land(part, land, 2)
        summary = streaming.streaming_airline_summary(spark, land, *summary_args)
        daily = streaming.streaming_daily_counts_dedup(spark, land, *daily_args)
    landed = read_flights(spark, land)
    same_rows(summary.collect(), marts.airline_summary(landed, odd.airlines()).collect())
    want = traffic.daily_operations(dedupe_flights(landed)).select("year", "month", "day", "flights", "cancelled")
    same_rows(daily.collect(), want.collect())


_RUNNERS = {
    "airline_summary": (
        streaming.run_streaming_airline_summary,
        lambda f: marts.airline_summary(f.flights(), f.airlines()),
    ),
    "top_aircraft": (
        streaming.run_streaming_top_aircraft, lambda f: marts.top_aircraft(f.flights())
    ),
    "delay_alerts": (
        streaming.run_streaming_delay_alerts,
        lambda f: f.flights()
        .where("origin_airport IS NOT NULL AND departure_delay > 1000")
        .groupBy("origin_airport")
        .agg(F.max("departure_delay"), F.count(F.lit(1))),
    ),
    "daily_counts": (
        streaming.run_streaming_daily_counts_dedup,
        lambda f: traffic.daily_operations(dedupe_flights(f.flights())).select(
            "year", "month", "day", "flights", "cancelled"
        ),
    ),
    "flight_details": (
        streaming.run_streaming_flight_details,
        lambda f: marts.flight_details(f.flights(), f.airlines(), f.airports()),
    ),
    "incremental": (
        streaming.run_incremental_mart_refresh,
        lambda f: marts.airline_summary(f.flights(), f.airlines()),
    ),
}


@pytest.mark.parametrize("rows", ["three part files", "no rows"])
@pytest.mark.parametrize("name", sorted(_RUNNERS))
def test_streams_over_a_folder_of_part_files(spark, sf0001, tmp_dir, name, rows):
    ref = DataFolder(spark, sf0001)
    flights = ref.flights() if rows != "no rows" else ref.flights().limit(0)
    flights.repartition(3).write.parquet(f"{tmp_dir}/flights.parquet")
    for table in ("airlines", "airports"):
        os.symlink(ref.path(table), f"{tmp_dir}/{table}.parquet")
    run, batch = _RUNNERS[name]
    got = run(spark, tmp_dir).collect()
    assert bool(got) == (rows != "no rows")
    same_rows(got, batch(DataFolder(spark, tmp_dir)).collect())


def test_incremental_refresh_follows_the_airlines_without_new_flights(spark, sf0001, tmp_dir):
    flights, airlines = f"{tmp_dir}/in", DataFolder(spark, sf0001).airlines()
    _land(DataFolder(spark, sf0001).flights(), flights, 2)
    args = (f"{tmp_dir}/out", f"{tmp_dir}/state")
    few = airlines.orderBy("iata_code").limit(3)
    for number, known in enumerate((few, airlines)):
        path = f"{tmp_dir}/airlines{number}"
        known.write.parquet(path)
        got = streaming.incremental_mart_refresh(spark, flights, path, *args)
        same_rows(got.collect(), marts.airline_summary(read_flights(spark, flights), known).collect())


def test_rows_that_differ_in_which_column_is_null_stay_apart(spark, tmp_dir):
    day = {"year": 2025, "month": 1, "day": 1}
    rows = [day | {"taxi_in": 5.0}, day | {"taxi_out": 5.0}, day | {"taxi_in": 5.0}]
    _land(flights_df(spark, rows), f"{tmp_dir}/in", 1)
    got = streaming.streaming_daily_counts_dedup(
        spark, f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    )
    assert [r["flights"] for r in got.collect()] == [2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overdue_aircraft_match_sql_in_any_order_of_arrival(spark, data_root, tmp_dir, scale):
    folder = f"{data_root}/{scale}"
    flights = DataFolder(spark, folder).flights()
    land, out, ck = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    late = F.pmod(F.col("day"), F.lit(3)) == 0
    _land(flights.where(~late), land, 2)
    streaming.streaming_overdue_aircraft(spark, land, out, ck)
    _drop_last_commit(ck)  # as if the job stopped before recording its last batch
    _land(flights.where(late | late.isNull()), land, 2)
    _land(flights.where(late), land, 1)
    got = streaming.streaming_overdue_aircraft(spark, land, out, ck)
    same_rows(got.collect(), duck(folder, streaming.STREAMING_OVERDUE_AIRCRAFT_SQL))


def test_overdue_alert_is_raised_corrected_and_withdrawn(spark, tmp_dir):
    land, out, ck = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ck"

    def after(*days):
        rows = [dict(year=2025, month=1, day=d, tail_number=t, cancelled=c) for t, d, c in days]
        _land(flights_df(spark, rows), land, 1)
        found = streaming.streaming_overdue_aircraft(spark, land, out, ck).collect()
        return {(r.tail_number, r.last_flight.day, r.next_flight and r.next_flight.day, r.days) for r in found}

    assert after(("N1", 1, 0), ("N2", 8, 0), ("N1", 8, 1)) == set()
    assert after(("N2", 12, 0), (" ", 30, 0), (None, 30, 0)) == {("N1", 1, None, 11)}
    assert after((" n1 ", 20, 0)) == {("N1", 1, 20, 19), ("N2", 12, None, 8)}
    assert after(("N1", 10, 0)) == {("N1", 1, 10, 9), ("N1", 10, 20, 10), ("N2", 12, None, 8)}
    assert after(("N1", 5, 0), ("N1", 13, 0), ("N2", 19, 0)) == set()
