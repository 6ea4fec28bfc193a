"""Models over the flights: cancellation risk, airport regions and a
next-day delay forecast.

Training and scoring use Spark ML, whose estimators aggregate over the
partitions (distributed gradient sums, k-means centre updates) instead of
collecting the data; features are built with JVM-side transformers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.measures import is_one
from contrail.operators.ranking import top_k
from contrail.sources.sinks import remove_scratch, stored
from contrail.sources.tables import DataFolder

_CATEGORICAL = ["airline", "origin_airport", "destination_airport", "month", "day_of_week", "hour"]
_RECORD = [
    "year",
    "month",
    "day",
    "airline",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "scheduled_departure",
]


def cancellation_features(flights: DataFrame) -> DataFrame:
    """Model inputs per flight: carrier, airports, month, weekday, scheduled
    hour and distance, with the label ``cancelled`` = 1.0 when cancelled."""
    return flights.select(
        *_RECORD,
        F.col("day_of_week"),
        F.expr("CAST(scheduled_departure DIV 100 AS INT)").alias("hour"),
        F.col("distance").cast("double").alias("distance_miles"),
        F.when(is_one("cancelled"), 1.0).otherwise(0.0).alias("label"),
    )


def _cancellation_pipeline(reg: float, max_iter: int) -> Pipeline:
    # One indexer for all categorical columns: their value counts are found
    # in a single pass over the flights.
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL,
            outputCols=[f"{c}_idx" for c in _CATEGORICAL],
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        )
    ]
    stages.append(
        OneHotEncoder(
            inputCols=[f"{c}_idx" for c in _CATEGORICAL],
            outputCols=[f"{c}_vec" for c in _CATEGORICAL],
            handleInvalid="keep",
        )
    )
    stages.append(
        VectorAssembler(inputCols=["distance_miles"], outputCol="distance_vec", handleInvalid="keep")
    )
    stages.append(StandardScaler(inputCol="distance_vec", outputCol="distance_scaled"))
    stages.append(
        VectorAssembler(
            inputCols=[f"{c}_vec" for c in _CATEGORICAL] + ["distance_scaled"],
            outputCol="features",
        )
    )
    stages.append(
        LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            regParam=reg,
            elasticNetParam=0.0,
            maxIter=max_iter,
        )
    )
    return Pipeline(stages=stages)


def _balanced(df: DataFrame) -> DataFrame:
    """Weight each class by the inverse of its share, so rare cancellations
    carry as much total weight as operated flights."""
    share = df.agg(F.avg("label").alias("p")).first()["p"] or 0.0
    if share <= 0.0 or share >= 1.0:
        return df.withColumn("weight", F.lit(1.0))
    return df.withColumn(
        "weight",
        F.when(F.col("label") == 1.0, F.lit(0.5 / share)).otherwise(F.lit(0.5 / (1.0 - share))),
    )


def train_cancellation_model(
    flights: DataFrame, reg: float = 0.01, max_iter: int = 50
) -> PipelineModel:
    """Fit the class-balanced logistic-regression cancellation model.

    Files too few to keep all cores busy are spread over more tasks; as training
    passes over its input several times, the few columns it needs are then stored.
    Larger tables are read as they are: the stored columns are so small that
    Spark would read many more flights into each task.
    """
    spark = flights.sparkSession
    features = cancellation_features(flights).select(*_CATEGORICAL, "distance_miles", "label")
    cores = spark.sparkContext.defaultParallelism
    spread = features.rdd.getNumPartitions() >= cores
    features = features.fillna(0.0, ["distance_miles"])
    if spread:
        return _cancellation_pipeline(reg, max_iter).fit(_balanced(features))
    data, path = stored(features.repartition(cores), "features")
    model = _cancellation_pipeline(reg, max_iter).fit(_balanced(data))
    remove_scratch(spark, path)
    return model


def score_cancellations(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Every flight with its predicted cancellation probability."""
    data = cancellation_features(flights).fillna(0.0, ["distance_miles"]).withColumn(
        "weight", F.lit(1.0)
    )
    scored = model.transform(data)
    return scored.select(
        *_RECORD,
        F.col("label").cast("int").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


def cancellation_risk_model(
    flights: DataFrame, reg: float = 0.01, max_iter: int = 50
) -> DataFrame:
    """Train on all flights and score every flight."""
    return score_cancellations(train_cancellation_model(flights, reg, max_iter), flights)


def _unit_vector(lat: F.Column, lon: F.Column) -> list[F.Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [
        (F.cos(la) * F.cos(lo)).alias("x"),
        (F.cos(la) * F.sin(lo)).alias("y"),
        F.sin(la).alias("z"),
    ]


def airport_location_clusters(airports: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """Group airports with coordinates into ``k`` regions by k-means on
    points of the unit sphere (so distances follow the Earth's surface).

    Returns each airport with its region and the region centre's latitude
    and longitude; airports without coordinates are left out.
    """
    located = airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = located.select(
        "iata_code", "airport", "latitude", "longitude", *_unit_vector(F.col("latitude"), F.col("longitude"))
    )
    assembled = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="region", maxIter=50).fit(
        assembled
    )
    assigned = model.transform(assembled)
    centres = assigned.groupBy("region").agg(
        F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.avg("z").alias("cz")
    )
    centres = centres.select(
        "region",
        F.degrees(F.atan2(F.col("cz"), F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias(
            "center_latitude"
        ),
        F.degrees(F.atan2(F.col("cy"), F.col("cx"))).alias("center_longitude"),
    )
    return assigned.join(centres, "region").select(
        "iata_code",
        "airport",
        "latitude",
        "longitude",
        F.col("region").cast("int").alias("region"),
        "center_latitude",
        "center_longitude",
    )


def regional_delay_report(
    flights: DataFrame, airports: DataFrame, k: int = 8, seed: int = 11
) -> DataFrame:
    """Departure punctuality per airport region (``airport_location_clusters``).

    Flights are first reduced to one row per origin code, then labelled with
    the origin's region, so the join handles airports, not flights. Per
    region: airports with departures, flights, mean departure delay, share
    of delays above 15 minutes, cancellation rate and the region centre.
    Flights from airports without coordinates or not listed are left out.
    """
    regions = airport_location_clusters(airports, k, seed).select(
        "iata_code", "region", "center_latitude", "center_longitude"
    )
    by_origin = (
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy("origin_airport")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("departure_delay").alias("delay_sum"),
            F.count("departure_delay").alias("delay_n"),
            F.count_if(F.col("departure_delay") > 15).alias("late_n"),
            F.count_if(is_one("cancelled")).alias("cancelled_n"),
        )
    )
    joined = by_origin.join(regions, by_origin["origin_airport"] == regions["iata_code"])
    return joined.groupBy("region", "center_latitude", "center_longitude").agg(
        F.count(F.lit(1)).alias("airports"),
        F.sum("n").cast("long").alias("flights"),
        F.try_divide(F.sum("delay_sum"), F.sum("delay_n")).alias("avg_departure_delay"),
        F.try_divide(F.sum("late_n").cast("double"), F.sum("delay_n")).alias("late_share"),
        (F.sum("cancelled_n") / F.sum("n")).alias("cancel_rate"),
    )


def daily_delay_history(flights: DataFrame) -> DataFrame:
    """Mean departure delay per origin and real calendar date."""
    date = F.try_make_timestamp(
        F.col("year"), F.col("month"), F.col("day"), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")
    return (
        flights.where(F.col("origin_airport").isNotNull() & F.col("departure_delay").isNotNull())
        .select("origin_airport", date.alias("date"), "departure_delay")
        .where(F.col("date").isNotNull())
        .groupBy("origin_airport", "date")
        .agg(F.avg("departure_delay").alias("mean_delay"), F.count(F.lit(1)).alias("flights"))
    )


def daily_delay_forecast(flights: DataFrame, hubs: int = 10) -> DataFrame:
    """Next-day mean departure delay for the ``hubs`` busiest origins.

    Each hub's daily means follow a first-order autoregression fitted by
    least squares on pairs of consecutive days, y(t) = a + b * y(t - 1);
    the forecast applies it to the last observed day. A hub with too little
    history falls back to its mean.
    """
    busiest = top_k(
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy("origin_airport")
        .agg(F.count(F.lit(1)).alias("n")),
        [F.col("n").desc(), F.col("origin_airport")],
        hubs,
    ).select("origin_airport")
    history = daily_delay_history(flights).join(busiest, "origin_airport", "left_semi")
    w = Window.partitionBy("origin_airport").orderBy("date")
    pairs = history.select(
        "origin_airport",
        "date",
        "mean_delay",
        F.lag("mean_delay").over(w).alias("prev"),
        F.lag("date").over(w).alias("prev_date"),
    ).where(F.datediff("date", "prev_date") == 1)
    fit = pairs.groupBy("origin_airport").agg(
        F.regr_slope("mean_delay", "prev").alias("slope"),
        F.regr_intercept("mean_delay", "prev").alias("intercept"),
        F.count(F.lit(1)).alias("pairs"),
    )
    last = history.groupBy("origin_airport").agg(
        F.max("date").alias("last_date"),
        F.max_by("mean_delay", "date").alias("last_mean_delay"),
        F.avg("mean_delay").alias("history_mean"),
        F.count(F.lit(1)).alias("days"),
    )
    out = last.join(fit, "origin_airport", "left")
    forecast = F.coalesce(
        F.col("intercept") + F.col("slope") * F.col("last_mean_delay"), F.col("history_mean")
    )
    return out.select(
        "origin_airport",
        "days",
        "last_date",
        F.date_add("last_date", 1).alias("forecast_date"),
        "last_mean_delay",
        F.col("slope").alias("ar_slope"),
        F.col("intercept").alias("ar_intercept"),
        forecast.alias("forecast_mean_delay"),
    )


def run_cancellation_risk_model(spark, data_dir):
    return cancellation_risk_model(DataFolder(spark, data_dir).flights())


def run_airport_location_clusters(spark, data_dir):
    return airport_location_clusters(DataFolder(spark, data_dir).airports())


def run_regional_delay_report(spark, data_dir):
    folder = DataFolder(spark, data_dir)
    return regional_delay_report(folder.flights(), folder.airports())


def run_daily_delay_forecast(spark, data_dir):
    return daily_delay_forecast(DataFolder(spark, data_dir).flights())
