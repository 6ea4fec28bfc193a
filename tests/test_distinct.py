"""Exact copies are dropped without moving whole rows."""

import pytest

from contrail.operators import distinct
from contrail.plans import aircraft, models, planning, publishing, quality, timetable
from contrail.schemas import AIRLINES_SCHEMA, AIRPORTS_SCHEMA, FLIGHTS_SCHEMA
from contrail.sources.tables import read_flights


def _flights(spark, n=40):
    """Made-up flights; every tenth one comes twice."""
    base = {f.name: None for f in FLIGHTS_SCHEMA.fields}
    rows = [
        base
        | dict(year=2025, month=1, day=1 + i % 28, airline="AA", flight_number=i, tail_number=f"N{i % 3}")
        | dict(origin_airport="AAA", destination_airport="BBB", scheduled_departure=600, scheduled_arrival=700)
        | dict(air_time=60.0, departure_delay=0.0, arrival_delay=1.0, cancelled=0, diverted=0)
        for i in range(n)
    ]
    rows += rows[::10]
    return spark.createDataFrame([tuple(r.values()) for r in rows], FLIGHTS_SCHEMA)


@pytest.mark.parametrize("most", [0, 100])
def test_distinct_rows_equal_drop_duplicates(spark, monkeypatch, most):
    monkeypatch.setattr(distinct, "_MOST_SHARED", most)
    nan = float("nan")
    rows = [(1, None, 0.0), (None, 1, 0.0), (1, None, -0.0), (2, 2, nan), (2, 2, nan), (3, 3, None), (4, 4, -0.0)]
    df = spark.createDataFrame(rows, "a int, b int, c double")
    want = sorted(map(str, df.dropDuplicates().collect()))
    got = sorted(map(str, distinct.distinct_rows(df).collect()))
    assert got == want and len(got) == 5


def test_rows_without_copies_are_kept(spark):
    df = spark.range(5)
    assert sorted(r.id for r in distinct.distinct_rows(df).collect()) == [0, 1, 2, 3, 4]
    assert distinct.distinct_rows(df.where("id < 0")).count() == 0


def _whole_flights_dealt(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "hashpartitioning" in line and "weather_delay" in line]


@pytest.mark.parametrize(
    "job",
    [
        quality.dedupe_flights,
        planning.missed_connections,
        planning.airport_peak_hour,
        planning.maintenance_checks_due,
        timetable.aircraft_on_ground,
        aircraft.aircraft_daily_chains,
    ],
)
def test_whole_flights_are_not_shuffled(spark, tmp_dir, job):
    _flights(spark).write.mode("overwrite").parquet(tmp_dir)
    assert not _whole_flights_dealt(job(read_flights(spark, tmp_dir)))


def test_publishing_does_not_shuffle_whole_flights(spark, tmp_dir):
    _flights(spark).write.mode("overwrite").parquet(tmp_dir)
    airlines = spark.createDataFrame([("AA", "Made-up Air")], AIRLINES_SCHEMA)
    places = [(c, c, c, None, "X", 1.0, 2.0) for c in ("AAA", "BBB")]
    airports = spark.createDataFrame(places, AIRPORTS_SCHEMA)
    judged = publishing.judged_flights(read_flights(spark, tmp_dir), airlines, airports)
    assert not _whole_flights_dealt(judged)
    assert judged.where("reason is null").count() == 40


def test_training_keeps_the_parts_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(models, "stored", lambda *_: pytest.fail("flights were packed into fewer parts"))
    many = _flights(spark).repartition(spark.sparkContext.defaultParallelism + 1)
    assert models.train_cancellation_model(many, max_iter=1).stages
