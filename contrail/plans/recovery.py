"""Airport ids that the airports table doesn't list, and the airports they stand for.

Flights recorded under such ids name no known airport, but they do tell how far
apart two ids are. That is enough: an airport with many routes is the only one
that has another airport at each of these distances, and an id that flies to
airports already found can only be where all these distances meet.

The flights are read once and reduced to route counts; everything after that
works on routes and on pairs of listed airports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.stats import haversine_miles
from contrail.sources.sinks import check_result_paths, scratch_path, stored, write_overwrite
from contrail.sources.tables import DataFolder, read_airports, read_flights

#: Miles by which a recorded distance may differ from that of the airports.
TOLERANCE = 1
#: An id is found by its distances alone if it has this many, so many of them fit
#: its best airport, and no other airport fits more than this share of them.
PROFILE_ROUTES, PROFILE_SHARE, RUNNER_UP_SHARE = 8, 0.9, 0.7


def _route_counts(flights: DataFrame) -> DataFrame:
    return flights.groupBy(
        F.col("origin_airport").alias("a"), F.col("destination_airport").alias("b"), "distance"
    ).agg(F.count(F.lit(1)).alias("n"))


def _both_ways(routes: DataFrame, *columns: str) -> DataFrame:
    turned = routes.select(F.col("b").alias("a"), F.col("a").alias("b"), *columns)
    return routes.select("a", "b", *columns).union(turned)


def airport_distances(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """The whole miles that may be recorded between two listed airports.

    ``routes`` has ``a``, ``b`` and ``distance``. Airports are compared by their
    coordinates, or by the distances recorded between them where one has none.
    One row per ordered pair and mile: ``a``, ``b``, ``miles``, and ``flown``,
    whether flights between the two record just this distance. The table grows
    with the square of the airports, not with the flights.
    """
    places = (
        airports.where("iata_code is not null")
        .groupBy("iata_code")
        .agg(F.min(F.struct("latitude", "longitude")).alias("at"))
    )
    one, two = (places.select(F.col("iata_code").alias(c), F.col("at").alias(f"at_{c}")) for c in "ab")
    pairs = one.join(two, F.col("a") != F.col("b")).withColumn(
        "apart", haversine_miles(F.col("at_a.latitude"), F.col("at_a.longitude"), F.col("at_b.latitude"), F.col("at_b.longitude"))
    )
    measured = pairs.where("apart is not null").select(
        "a", "b", F.explode(F.sequence(F.ceil(F.col("apart") - TOLERANCE), F.floor(F.col("apart") + TOLERANCE))).alias("miles")
    )
    recorded = _both_ways(routes.where("distance is not null"), "distance").distinct()
    unmeasured = (
        pairs.where("apart is null")
        .select("a", "b")
        .join(recorded, ["a", "b"])
        .select("a", "b", F.explode(F.sequence(F.col("distance") - TOLERANCE, F.col("distance") + TOLERANCE)).alias("miles"))
    )
    flown = recorded.select("a", "b", F.col("distance").cast("long").alias("miles"), F.lit(1).alias("flown"))
    return (
        measured.union(unmeasured)
        .distinct()
        .join(flown, ["a", "b", "miles"], "left")
        .select("a", "b", "miles", F.coalesce("flown", F.lit(0)).alias("flown"))
    )


def _best_of_both(found: DataFrame, claim: Column) -> DataFrame:
    """One code for each id and one id for each code, by the largest ``claim``."""
    by_code = Window.partitionBy("code").orderBy(claim.desc(), "id")
    return found.withColumn("place", F.row_number().over(by_code)).where("place = 1").select("id", "code")


def _profiles(links: DataFrame, apart: DataFrame) -> DataFrame:
    """For how many of its routes each airport has a neighbour at the distance an
    id records (``likely``), whatever the route leads to."""
    own = links.select("id", "other", F.col("distance").cast("long").alias("miles"))
    routes = own.groupBy("id").agg(F.count("*").alias("routes"))
    return (
        own.join(apart.select(F.col("a").alias("code"), "miles").distinct(), "miles")
        .groupBy("id", "code")
        .agg(F.count("*").alias("likely"))
        .join(routes, "id")
    )


def _by_profile(profiles: DataFrame) -> DataFrame:
    """Ids that are told by the distances of their routes alone."""
    order = Window.partitionBy("id").orderBy(F.desc("likely"), "code")
    best = (
        profiles.withColumn("second", F.lead("likely", 1, 0).over(order))
        .withColumn("place", F.row_number().over(order))
        .where("place = 1")
        .where(F.col("routes") >= PROFILE_ROUTES)
        .where(F.col("likely") >= PROFILE_SHARE * F.col("routes"))
        .where(F.col("second") <= RUNNER_UP_SHARE * F.col("likely"))
    )
    return _best_of_both(best, F.col("likely"))


def _by_neighbours(
    links: DataFrame, apart: DataFrame, profiles: DataFrame, solved: DataFrame, listed: DataFrame
) -> DataFrame:
    """The best free code of every unsolved id, by its routes to known airports.

    ``guess`` is 0 if no other code fits as well and either two routes agree or
    the id has no more routes to wait for. Other ids with several routes are 1,
    and those with one, which tell nothing about others, 2.
    """
    known = solved.select(F.col("id").alias("other"), F.col("code").alias("b")).union(
        listed.select("code", "code")
    )
    fits = (
        links.join(solved, "id", "left_anti")
        .join(known, "other")
        .select("id", "b", F.col("distance").cast("long").alias("miles"))
        .join(apart, ["b", "miles"])
        .groupBy("id", F.col("a").alias("code"))
        .agg(F.count("*").alias("fit"), F.sum("flown").alias("flown"))
        .join(solved.select("code"), "code", "left_anti")
        .join(profiles, ["id", "code"])
    )
    claim = F.struct("fit", "likely", "flown")
    order = Window.partitionBy("id").orderBy(claim.desc(), "code")
    sure = ~F.col("claim").eqNullSafe(F.col("second")) & ((F.col("fit") > 1) | (F.col("routes") == 1))
    return (
        fits.withColumn("claim", claim)
        .withColumn("second", F.lead("claim").over(order))
        .withColumn("place", F.row_number().over(order))
        .where("place = 1")
        .select("id", "code", "claim", F.when(sure, 0).when(F.col("routes") > 1, 1).otherwise(2).alias("guess"))
    )


def recover_airport_ids(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """The listed airport behind every origin or destination code that isn't listed.

    Each round finds the ids whose routes to airports known so far meet in one
    free airport. When none is sure, the best guesses count: first for ids with
    several routes, then for those with one. Only their kind reaches the driver.

    Returns ``airport_id``, ``iata_code`` (NULL if undecided; no two ids share
    one), ``flights`` naming the id, and ``fitting``: those with both airports
    known and a distance within TOLERANCE miles of theirs.
    """
    routes, _ = stored(_route_counts(flights), "routes")
    listed = airports.where("iata_code is not null").select(F.col("iata_code").alias("code")).distinct()
    apart, _ = stored(airport_distances(routes, airports), "airport-distances")
    ends = _both_ways(routes, "distance", "n").where("a is not null")
    named = ends.join(listed, ends["a"] == listed["code"], "left_anti")
    links, _ = stored(
        named.where("b is not null and a != b and distance is not null")
        .groupBy(F.col("a").alias("id"), F.col("b").alias("other"), "distance")
        .agg(F.sum("n").alias("n")),
        "id-links",
    )
    profiles, _ = stored(_profiles(links, apart), "id-profiles")
    solved, _ = stored(_by_profile(profiles), "solved-ids")
    while True:
        found, _ = stored(_by_neighbours(links, apart, profiles, solved, listed), "found-ids")
        guess = found.agg(F.min("guess")).first()[0]
        if guess is None:
            break
        new = _best_of_both(found.where(F.col("guess") == guess), F.col("claim"))
        solved, _ = stored(solved.union(new), "solved-ids")
    return _with_fit(routes, apart, solved, listed)


def _with_fit(routes: DataFrame, apart: DataFrame, solved: DataFrame, listed: DataFrame) -> DataFrame:
    known = solved.union(listed.select("code", "code"))
    one, two = (known.select(F.col("id").alias(c), F.col("code").alias(f"code_{c}")) for c in "ab")
    fit = apart.select(
        F.col("a").alias("code_a"), F.col("b").alias("code_b"), F.col("miles").alias("distance"), F.lit(True).alias("fits")
    )
    judged = routes.join(one, "a", "left").join(two, "b", "left").join(fit, ["code_a", "code_b", "distance"], "left")
    return (
        judged.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("airport_id"), "n", "fits")
        .where("airport_id is not null")
        .join(listed, F.col("airport_id") == F.col("code"), "left_anti")
        .groupBy("airport_id")
        .agg(F.sum("n").alias("flights"), F.sum(F.when(F.col("fits"), F.col("n")).otherwise(0)).alias("fitting"))
        .join(solved.select(F.col("id").alias("airport_id"), F.col("code").alias("iata_code")), "airport_id", "left")
        .select("airport_id", "iata_code", "flights", "fitting")
    )


def with_recovered_codes(flights: DataFrame, ids: DataFrame) -> DataFrame:
    """``flights`` with recovered airport ids replaced; all else stays as it is."""
    known = ids.where("iata_code is not null")
    for column in ("origin_airport", "destination_airport"):
        codes = known.select(F.col("airport_id").alias("_id"), F.col("iata_code").alias("_code"))
        flights = (
            flights.join(codes, F.col(column) == F.col("_id"), "left")
            .withColumn(column, F.coalesce("_code", column))
            .drop("_id", "_code")
        )
    return flights


def recover_airport_ids_job(
    spark: SparkSession, flights_path: str, airports_path: str, result_path: str
) -> DataFrame:
    """Write all flights with recovered ids replaced to ``result_path``; returns the ids."""
    check_result_paths([result_path], [flights_path, airports_path])
    flights = read_flights(spark, flights_path)
    ids, _ = stored(recover_airport_ids(flights, read_airports(spark, airports_path)), "airport-ids")
    write_overwrite(with_recovered_codes(flights, ids), result_path)
    return ids


def run_recover_airport_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    return recover_airport_ids_job(
        spark, folder.path("flights"), folder.path("airports"), scratch_path(spark, "repaired-flights")
    )
