"""Models: held-out quality, assignment properties and brute-force fits."""

import math
from collections import defaultdict
from datetime import date, timedelta

import duckdb
import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from contrail.plans import models
from contrail.sources.tables import DataFolder


def test_cancellation_model_beats_chance_on_held_out_flights(spark, data_root):
    flights = DataFolder(spark, f"{data_root}/sf0.1").flights()
    train, test = flights.randomSplit([0.8, 0.2], seed=5)
    model = models.train_cancellation_model(train)
    scored = models.score_cancellations(model, test)
    assert scored.count() == test.count()
    bad = scored.where(~F.col("cancel_probability").between(0.0, 1.0)).count()
    assert bad == 0
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="cancel_probability", labelCol="label"
    ).evaluate(scored.withColumn("label", F.col("cancelled").cast("double")))
    assert auc > 0.55, auc  # chance is 0.5; about five standard errors above it


def test_clusters_assign_each_located_airport_to_nearest_centre(spark, sf001):
    airports = DataFolder(spark, sf001).airports()
    k = 6
    rows = models.airport_location_clusters(airports, k=k).collect()
    located = airports.where("latitude IS NOT NULL AND longitude IS NOT NULL").count()
    assert len(rows) == located == len({r["iata_code"] for r in rows})
    centres = {}
    for r in rows:
        assert 0 <= r["region"] < k
        centres[r["region"]] = (r["center_latitude"], r["center_longitude"])

    def xyz(lat, lon):
        la, lo = math.radians(lat), math.radians(lon)
        return np.array([math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)])

    wrong = 0
    for r in rows:
        p = xyz(r["latitude"], r["longitude"])
        nearest = min(centres, key=lambda c: np.linalg.norm(p - xyz(*centres[c])))
        own = np.linalg.norm(p - xyz(*centres[r["region"]]))
        if nearest != r["region"] and own - np.linalg.norm(p - xyz(*centres[nearest])) > 1e-6:
            wrong += 1
    assert wrong <= len(rows) // 100


def test_forecast_matches_least_squares_per_hub(spark, sf001):
    out = models.daily_delay_forecast(DataFolder(spark, sf001).flights(), hubs=3).collect()
    assert len(out) == 3
    hubs = [
        r[0]
        for r in duckdb.sql(
            f"SELECT origin_airport FROM '{sf001}/flights.parquet' WHERE origin_airport IS NOT NULL "
            f"GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3"
        ).fetchall()
    ]
    assert sorted(r["origin_airport"] for r in out) == sorted(hubs)
    daily = defaultdict(dict)
    for o, y, m, d, v in duckdb.sql(
        f"SELECT origin_airport, year, month, day, avg(departure_delay) FROM '{sf001}/flights.parquet' "
        f"WHERE departure_delay IS NOT NULL AND origin_airport IS NOT NULL GROUP BY 1, 2, 3, 4"
    ).fetchall():
        daily[o][date(y, m, d)] = v
    for r in out:
        series = daily[r["origin_airport"]]
        pairs = [(series[t - timedelta(days=1)], series[t]) for t in series if t - timedelta(days=1) in series]
        x, y = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
        slope, intercept = np.polyfit(x, y, 1)
        last = max(series)
        assert r["last_date"] == last and r["forecast_date"] == last + timedelta(days=1)
        assert math.isclose(r["ar_slope"], slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r["forecast_mean_delay"], intercept + slope * series[last], rel_tol=1e-6)


def test_regional_report_adds_up_over_regions(spark, sf001):
    folder = DataFolder(spark, sf001)
    clusters = {r["iata_code"]: r["region"] for r in models.airport_location_clusters(folder.airports()).collect()}
    rows = duckdb.sql(
        f"SELECT origin_airport, departure_delay, cancelled FROM '{sf001}/flights.parquet' "
        f"WHERE origin_airport IS NOT NULL"
    ).fetchall()
    want = defaultdict(lambda: [0, 0.0, 0, 0, 0, set()])
    for o, delay, cancelled in rows:
        if o not in clusters:
            continue
        w = want[clusters[o]]
        w[0] += 1
        w[5].add(o)
        if delay is not None:
            w[1] += delay
            w[2] += 1
            w[3] += delay > 15
        w[4] += cancelled == 1
    got = models.regional_delay_report(folder.flights(), folder.airports()).collect()
    assert {r["region"] for r in got} == set(want)
    for r in got:
        n, total, delays, late, cancelled, airports = want[r["region"]]
        assert r["flights"] == n and r["airports"] == len(airports)
        assert math.isclose(r["avg_departure_delay"], total / delays, rel_tol=1e-9)
        assert math.isclose(r["late_share"], late / delays, rel_tol=1e-9)
        assert math.isclose(r["cancel_rate"], cancelled / n, rel_tol=1e-9)
