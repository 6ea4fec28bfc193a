"""The route network: airports as nodes, flown routes as directed edges.

The flights are scanned once per query: they are reduced to one row per
stored (origin, destination) pair with its flight count and shortest
recorded distance, kept in memory, and nodes, edges and the busiest
origin are all read from that small table. The iterative algorithms then
run over routes, not flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators import graph
from contrail.sources.sinks import remove_scratch, stored
from contrail.sources.tables import DataFolder


def route_counts(flights: DataFrame) -> DataFrame:
    """One row per stored (origin, destination) pair, NULL codes included:
    ``weight`` (rows, cancelled ones included) and ``min_distance``."""
    return flights.groupBy(
        F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst")
    ).agg(F.count(F.lit(1)).alias("weight"), F.min("distance").alias("min_distance"))


def route_nodes(routes: DataFrame) -> DataFrame:
    """Distinct non-NULL codes used as origin or destination: (code)."""
    return (
        routes.select(F.explode(F.array("src", "dst")).alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )


def route_edges(routes: DataFrame) -> DataFrame:
    """Directed routes with both codes present: (src, dst, weight)."""
    return routes.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        "src", "dst", "weight"
    )


def busiest_origin(routes: DataFrame) -> str | None:
    """The origin code with the most rows; ties go to the smallest code."""
    row = (
        routes.where(F.col("src").isNotNull())
        .groupBy("src")
        .agg(F.sum("weight").alias("n"))
        .orderBy(F.col("n").desc(), F.col("src"))
        .first()
    )
    return None if row is None else row["src"]


def _with_routes(flights: DataFrame, run):
    routes = route_counts(flights).cache()
    try:
        return run(routes)
    finally:
        routes.unpersist()


def airport_pagerank(flights: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """PageRank of airports over routes weighted by their flights."""
    return _with_routes(
        flights,
        lambda routes: graph.pagerank(
            route_nodes(routes), route_edges(routes), damping=damping, tol=tol
        ),
    )


def route_network_components(flights: DataFrame) -> DataFrame:
    """Connected parts of the undirected route network, labelled by their
    smallest code."""
    return _with_routes(
        flights, lambda routes: graph.connected_components(route_nodes(routes), route_edges(routes))
    )


def hops_from_hub(flights: DataFrame, source: str | None = None) -> DataFrame:
    """Fewest legs from ``source`` (default: the busiest origin) to each
    reachable airport."""

    def run(routes: DataFrame) -> DataFrame:
        start = source if source is not None else busiest_origin(routes)
        if start is None:
            return flights.sparkSession.createDataFrame([], "code string, hops int")
        return graph.bfs_hops(route_edges(routes), start)

    return _with_routes(flights, run)


def shortest_distance_from_hub(flights: DataFrame, source: str | None = None) -> DataFrame:
    """Least total recorded distance from ``source`` (default: the busiest
    origin) to each reachable airport, with the fewest legs at that distance.
    A route's length is the smallest distance recorded on it."""

    def run(routes: DataFrame) -> DataFrame:
        start = source if source is not None else busiest_origin(routes)
        if start is None:
            return flights.sparkSession.createDataFrame([], "code string, miles bigint, legs int")
        edges = routes.where(
            F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("min_distance").isNotNull()
        ).select("src", "dst", F.col("min_distance").cast("long").alias("length"))
        return graph.shortest_paths(edges, start)

    return _with_routes(flights, run)


def airport_communities(flights: DataFrame) -> DataFrame:
    """Airports grouped so that many more flights stay within a group than the
    airports' traffic alone explains: ``code``, ``community`` (its smallest
    code) and ``community_size``."""
    return _with_routes(
        flights, lambda routes: graph.communities(route_nodes(routes), route_edges(routes))
    )


def critical_airports(flights: DataFrame) -> DataFrame:
    """What the closure of each airport does to the airports connected with it.

    Returns ``code``, ``connected`` (other airports it is connected with),
    ``parts`` (into how many separate parts these fall without it) and
    ``cut_off`` (airports outside the largest part).

    All closures are worked out together, as one network whose nodes are pairs
    of a closed and an open airport. Neighbours of the best connected airport of
    a part stay connected through it, so links between two of them only matter
    when it is the one that closes. That leaves little more than a tree for each
    closure; the work grows with the square of the airports, not with flights.
    """

    def run(routes: DataFrame) -> DataFrame:
        parts = graph.connected_components(route_nodes(routes), route_edges(routes))
        links = route_edges(routes).where("src != dst").select("src", "dst")
        links, links_path = stored(links.union(links.select("dst", "src")).distinct(), "links")
        degrees = links.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
        hubs = (
            parts.join(degrees, F.col("code") == F.col("src"))
            .groupBy("component")
            .agg(F.max_by("code", F.struct("degree", "code")).alias("hub"))
        )
        nodes = parts.join(hubs, "component", "left").select("code", "component", "hub")
        near = links.select(F.col("src").alias("near"), F.col("dst").alias("to_hub")).join(
            hubs.select(F.col("hub").alias("to_hub")), "to_hub"
        ).select("near").distinct()
        near_src, near_dst = (near.select(F.col("near").alias(c), F.lit(True).alias(f"{c}_near")) for c in ("src", "dst"))
        known = links.join(near_src, "src", "left").join(near_dst, "dst", "left")
        between = F.coalesce(F.col("src_near") & F.col("dst_near"), F.lit(False))
        owned = known.select("src", "dst", between.alias("between")).join(
            nodes.select(F.col("code").alias("src"), "component", "hub"), "src"
        )
        needed = (F.col("src") == F.col("hub")) | (F.col("dst") == F.col("hub")) | ~F.col("between")
        closed = nodes.select(F.col("code").alias("closed"), "component")
        left = (
            owned.join(closed, "component")
            .where((F.col("closed") != F.col("src")) & (F.col("closed") != F.col("dst")))
            .where(needed | (F.col("closed") == F.col("hub")))
        )
        pairs = nodes.join(closed, "component").where(F.col("closed") != F.col("code"))
        found = graph.connected_components(
            pairs.select(F.struct("closed", "code").alias("code")),
            left.select(*[F.struct("closed", F.col(c).alias("code")).alias(c) for c in ("src", "dst")]),
        )
        sizes = found.groupBy(F.col("code.closed").alias("code"), "component").agg(F.count(F.lit(1)).alias("size"))
        cut = sizes.groupBy("code").agg(
            F.sum("size").alias("connected"),
            F.count(F.lit(1)).alias("parts"),
            (F.sum("size") - F.max("size")).alias("cut_off"),
        )
        result, _ = stored(nodes.select("code").join(cut, "code", "left").fillna(0), "critical")
        remove_scratch(flights.sparkSession, links_path)
        return result

    return _with_routes(flights, run)


def run_airport_pagerank(spark, data_dir):
    return airport_pagerank(DataFolder(spark, data_dir).flights())


def run_route_network_components(spark, data_dir):
    return route_network_components(DataFolder(spark, data_dir).flights())


def run_hops_from_hub(spark, data_dir):
    return hops_from_hub(DataFolder(spark, data_dir).flights())


def run_shortest_distance_from_hub(spark, data_dir):
    return shortest_distance_from_hub(DataFolder(spark, data_dir).flights())


def run_critical_airports(spark, data_dir):
    return critical_airports(DataFolder(spark, data_dir).flights())


def run_airport_communities(spark, data_dir):
    return airport_communities(DataFolder(spark, data_dir).flights())
