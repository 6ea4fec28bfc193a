import math

from contrail.functions.stats import pearson
from contrail.plans import marts
from contrail.plans.quality import route_distance_vs_coordinates
from tests.conftest import same_rows
from tests.helpers import airlines_df, airports_df, flights_df, golden


def test_top_aircraft_golden(spark):
    flights, _, _ = golden(spark)
    got = marts.top_aircraft(flights).collect()
    assert [tuple(r) for r in got] == [("N1", 4), ("N2", 3), ("N3", 2), ("", 1)]
    assert marts.top_aircraft(flights).columns == ["TAIL_NUMBER", "count"]


def test_top_routes_golden_and_cut_inside_tie(spark):
    flights, _, _ = golden(spark)
    full = [
        ("AAA", "BBB", 3, 110.0),
        ("BBB", "AAA", 2, 90.0),
        ("CCC", "AAA", 2, None),
        ("BBB", "XXX", 1, 60.0),
        ("DDD", "AAA", 1, 60.0),
        (None, "AAA", 1, 30.0),
    ]
    assert [tuple(r) for r in marts.top_routes(flights).collect()] == full
    for k in (2, 5):
        assert [tuple(r) for r in marts.top_routes(flights, k).collect()] == full[:k]


def test_airport_delay_stats_golden(spark):
    flights, _, _ = golden(spark)
    got = marts.airport_delay_stats(flights).collect()
    same_rows(
        got,
        [
            ("AAA", 500.0, -10.0, 1010.0, 0.5),
            ("CCC", 1200.0, 1100.0, 1300.0, None),
            ("DDD", 2000.0, 2000.0, 2000.0, None),
        ],
    )


def test_corr_constant_group_is_null_with_ansi_on_and_off(spark):
    flights, _, _ = golden(spark)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            row = marts.airport_delay_profile(flights).where("ORIGIN_AIRPORT = 'CCC'").first()
            assert row["corr_delay2day_of_week"] is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_flight_details_golden(spark):
    flights, airlines, airports = golden(spark)
    df = marts.flight_details(flights, airlines, airports)
    aaa = ("USA", "Aster Field", 10.5, -20.25)
    bbb = ("USA", "Birch Intl", 30.0, -40.5)
    ccc = ("CAN", "Cedar Strip", None, None)
    want = (
        [("Alpha Air", "N1", *aaa, *bbb)] * 3
        + [("Alpha Air", None, *aaa, *bbb)]
        + [("Beta Air", "N2", *bbb, *aaa)] * 2
        + [("Beta Air", "N3", *ccc, *aaa)] * 2
    )
    same_rows(df.collect(), want)


def test_airline_summary_golden(spark):
    flights, airlines, _ = golden(spark)
    same_rows(
        marts.airline_summary(flights, airlines).collect(),
        [
            ("Alpha Air", 4, 0, 1, 600.0, 120.0, 1, 0, 0, 0),
            ("Beta Air", 1, 1, 2, 500.0, 60.0, 0, 1, 1, 1),
            ("Beta Air", 1, 1, 0, 300.0, None, 0, 0, 0, 0),
        ],
    )


def test_duplicate_dimension_code_multiplies(spark):
    flights, _, airports = golden(spark)
    airlines = airlines_df(
        spark,
        [("AA", "Alpha Air"), ("AA", "Alpha Air"), ("BB", "Beta Air"), ("B2", "Beta Air")],
    )
    assert marts.flight_details(flights, airlines, airports).count() == 12
    assert marts.airline_summary(flights, airlines).count() == 4


def test_nan_delay_passes_threshold(spark):
    df = flights_df(
        spark,
        [
            {"origin_airport": "NAN", "departure_delay": float("nan"), "day_of_week": 1},
            {"origin_airport": "NAN", "departure_delay": 5.0, "day_of_week": 2},
        ],
    )
    row = marts.airport_delay_stats(df).first()
    assert row["ORIGIN_AIRPORT"] == "NAN"
    assert math.isnan(row["max_delay"]) and math.isnan(row["avg_delay"])


def test_empty_flights_give_empty_marts(spark):
    flights = flights_df(spark, [])
    airlines = airlines_df(spark, [("AA", "Alpha Air")])
    for df in (
        marts.top_aircraft(flights),
        marts.top_routes(flights),
        marts.airport_delay_stats(flights),
        marts.airline_summary(flights, airlines),
    ):
        assert df.count() == 0
    assert marts.top_aircraft(flights).schema.simpleString() == "struct<TAIL_NUMBER:string,count:bigint>"


def test_outcome_counts_law(spark, sf001):
    from contrail.sources.tables import DataFolder

    flights = DataFolder(spark, sf001).flights()
    by_code = marts.carrier_outcomes_by_code(flights)
    both = flights.where("cancelled = 1 AND diverted = 1").groupBy("airline").count()
    rows = by_code.join(both, "airline", "left").fillna(0, ["count"]).collect()
    for r in rows:
        assert r["correct_count"] + r["diverted_count"] + r["cancelled_count"] - r["count"] == r["flights"]


def test_top_k_plan_has_no_full_sort(spark, sf001):
    from contrail.sources.tables import DataFolder

    plan = marts.top_aircraft(DataFolder(spark, sf001).flights())._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<tail_number:string>" in plan


def test_nan_delay_makes_the_correlation_nan(spark):
    rows = [(1, 1.0), (2, 3.0), (3, float("nan"))]
    flights = flights_df(
        spark,
        [{"origin_airport": "AAA", "day_of_week": d, "departure_delay": m} for d, m in rows],
    )
    got = flights.agg(pearson("departure_delay", "day_of_week")).first()[0]
    assert math.isnan(got)


def test_route_between_airports_at_one_point_disagrees(spark):
    places = [("AAA", "a", "a", "a", "a", 10.0, 20.0), ("BBB", "b", "b", "b", "b", 10.0, 20.0)]
    flights = flights_df(
        spark, [{"origin_airport": "AAA", "destination_airport": "BBB", "distance": 300}]
    )
    got = route_distance_vs_coordinates(flights, airports_df(spark, places)).collect()
    assert [tuple(r) for r in got] == [("AAA", "BBB", 300.0, 0.0)]
