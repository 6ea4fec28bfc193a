"""Recovery of airport ids, and publishing a cleaned delivery."""

import math
import random

import pytest

from contrail.plans import marts
from contrail.plans.jobs import MARTS
from contrail.plans.publishing import publish_clean_flights
from contrail.plans.recovery import recover_airport_ids, recover_airport_ids_job, run_recover_airport_ids
from tests.conftest import same_rows
from tests.helpers import airlines_df, airports_df, flights_df


def _miles(a, b):
    (p, x), (q, y) = ([math.radians(v) for v in at] for at in (a, b))
    return 3958.8 * math.acos(math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(x - y))


@pytest.fixture(scope="module")
def network():
    """Made-up airports; in month 2 flights name them by ids. M00 has no coordinates."""
    r = random.Random(4)
    places = {f"M{i:02}": (r.uniform(25, 48), r.uniform(-120, -70)) for i in range(40)}
    pairs = {tuple(sorted(r.sample(sorted(places), 2))) for _ in range(220)}
    pairs |= {("M00", "M01"), ("M00", "M02"), ("M00", "M03")}
    rows = []
    for month in (1, 2):
        for i, (a, b) in enumerate(sorted(pairs)):
            names = [c if month == 1 else f"1{c[1:]}77" for c in (a, b)]
            rows.append(
                {
                    "year": 2025, "month": month, "day": 1, "flight_number": i, "airline": "AA",
                    "origin_airport": names[i % 2], "destination_airport": names[1 - i % 2],
                    "distance": round(_miles(places[a], places[b])), "cancelled": 0, "diverted": 0,
                }
            )
    airports = [(c, c, c, None, "USA", *(at if c != "M00" else (None, None))) for c, at in places.items()]
    return rows, airports


def test_ids_are_recovered(spark, network, tmp_dir):
    rows, airports = network
    odd = [
        {"origin_airport": "nowhere", "destination_airport": None, "distance": 5},
        {"origin_airport": "nowhere", "destination_airport": "nowhere", "distance": None},
        {"origin_airport": None, "destination_airport": None},
    ]
    flights_df(spark, rows + odd).write.parquet(f"{tmp_dir}/flights")
    airports_df(spark, airports).write.parquet(f"{tmp_dir}/airports")
    ids = recover_airport_ids_job(spark, f"{tmp_dir}/flights", f"{tmp_dir}/airports", f"{tmp_dir}/repaired")
    found = {r.airport_id: r for r in ids.collect()}
    nowhere = found.pop("nowhere")
    assert (nowhere.iata_code, nowhere.flights, nowhere.fitting) == (None, 2, 0)
    assert len(found) == 40
    for name, r in found.items():
        assert r.iata_code == f"M{name[1:3]}"
        assert r.flights == r.fitting == sum(name in (x["origin_airport"], x["destination_airport"]) for x in rows)
    repaired = spark.read.parquet(f"{tmp_dir}/repaired")
    listed = [x | {c: f"M{x[c][1:3]}" for c in ("origin_airport", "destination_airport")} for x in rows]
    same_rows(repaired.collect(), flights_df(spark, listed + odd).collect())


def test_no_flights_and_no_ids(spark, network):
    rows, airports = network
    places = airports_df(spark, airports)
    assert recover_airport_ids(flights_df(spark, rows[:5]), places).count() == 0
    assert recover_airport_ids(flights_df(spark, []), places).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_most_flights_fit(spark, data_root, size):
    rows = run_recover_airport_ids(spark, f"{data_root}/{size}").collect()
    codes = [r.iata_code for r in rows if r.iata_code]
    assert len(codes) == len(set(codes))
    assert sum(r.fitting for r in rows) >= 0.9 * sum(r.flights for r in rows)


def test_published_delivery(spark, network, tmp_dir):
    rows, airports = network
    rows = rows + rows[:3] + rows[-2:] + [rows[-1] | {"airline": "ZZ"}, rows[0] | {"origin_airport": "gone", "distance": 1}]
    tables = {
        "flights": flights_df(spark, rows),
        "airlines": airlines_df(spark, [("AA", "Alpha Air")]),
        "airports": airports_df(spark, airports),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_dir}/{name}")
    account = publish_clean_flights(
        spark, *(f"{tmp_dir}/{t}" for t in tables), f"{tmp_dir}/clean", f"{tmp_dir}/held", {n: f"{tmp_dir}/marts/{n}" for n in MARTS}
    )
    n = len(network[0]) // 2
    assert sorted(map(tuple, account.collect())) == [
        (2025, 1, n + 4, 3, 0, 1, n),
        (2025, 2, n + 3, 2, n, 1, n),
    ]
    held = {(r.origin_airport, r.reason) for r in spark.read.parquet(f"{tmp_dir}/held").collect()}
    assert held == {("gone", "unknown_origin"), (rows[-2]["origin_airport"], "unknown_airline")}
    clean = spark.read.parquet(f"{tmp_dir}/clean")
    details = spark.read.parquet(f"{tmp_dir}/marts/flight_details")
    assert details.count() == clean.count() == 2 * n
    same_rows(
        spark.read.parquet(f"{tmp_dir}/marts/airline_summary").collect(),
        marts.airline_summary(clean, tables["airlines"]).collect(),
    )
