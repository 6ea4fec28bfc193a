"""Iterative graph algorithms on edge DataFrames.

Every algorithm keeps its per-node state as a DataFrame and advances it
with joins and grouped aggregations until nothing changes any more. Only a
few scalars per round (a change count, a convergence measure) reach the
driver. Each state is written to a scratch table under the shared folder,
which cuts the lineage and lets the planner choose joins by its real size;
the state before it is then deleted. Values meant for a node are combined
in each task before they are shuffled to it, so a hub costs one row per task.

Node keys are strings compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.sinks import remove_scratch, stored

#: PageRank rounds between two stored states.
CHAIN = 10

# Rows of per-node state or edges per partition; both are small rows, so
# this keeps partitions at a few MiB whatever spark.sql.shuffle.partitions is.
ROWS_PER_PARTITION = 200_000


def _partitions(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_PARTITION))


def _sized(df: DataFrame) -> DataFrame:
    """``df`` cached in as many partitions as its row count needs.

    A cached plan keeps the partitioning it was computed with, so without
    this every round would run one task per shuffle partition of the job
    that built the edges.
    """
    return df.repartition(_partitions(df.count())).cache()


class _Rounds:
    """Stores the state of each round and deletes the one before it."""

    def __init__(self, partitions: int):
        self.partitions = partitions
        self.held: str | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        new, path = stored(df.coalesce(self.partitions), "rounds")
        if self.held is not None:
            remove_scratch(df.sparkSession, self.held)
        self.held = path
        return new

    finish = keep


def _with_self_edges(nodes: DataFrame, edges: DataFrame, **self_values) -> DataFrame:
    """``edges`` plus one loop edge per node, flagged ``is_self``.

    Each round joins the state once with these edges; the loop edge carries
    a node's previous value to its own group, so the state is referenced a
    single time per round and the plan grows linearly with the rounds.
    """
    loops = nodes.select(
        F.col("code").alias("src"),
        F.col("code").alias("dst"),
        F.lit(True).alias("is_self"),
        *[F.lit(v).alias(k) for k, v in self_values.items()],
    )
    return edges.withColumn("is_self", F.lit(False)).unionByName(loops)


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9
) -> DataFrame:
    """PageRank of ``nodes`` (column ``code``) over weighted ``edges``
    (``src``, ``dst``, ``weight``), with dangling mass spread evenly.

    The rounds leave the dangling mass out and the ranks are scaled to add up
    to 1 at the end, which gives the same ranks. They start with a sum of 1, so
    that few rounds go into raising the total. CHAIN rounds run as one job.
    ``tol`` bounds the relative error of each rank: if the last round changed
    no rank by more than a share c, the rounds still to come add at most
    c * largest rank / least possible rank. Each round shrinks the summed change
    by ``damping``; once only rounding is left, it shrinks no further, and the
    ranks are as exact as doubles allow. Returns (code, rank).
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    nodes = nodes.select("code").distinct()
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    probs = edges.join(out, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_weight")).cast("double").alias("p")
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("code", F.lit(None).cast("double").alias("rank"))
    steps = _sized(_with_self_edges(nodes, probs, p=0.0))
    rounds = _Rounds(_partitions(n))
    base = (1.0 - damping) / n
    state = nodes.select("code", F.lit(1.0 / n).alias("rank"))
    moved_before = float("inf")
    while True:
        for _ in range(CHAIN):
            sent = steps.join(state.select(F.col("code").alias("src"), "rank"), "src")
            state = sent.groupBy(F.col("dst").alias("code")).agg(
                (F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank"),
                F.max(F.when(F.col("is_self"), F.col("rank"))).alias("before"),
            )
        state = rounds.keep(state)
        moves = F.abs(F.col("rank") - F.col("before"))
        change, moved, largest, total = state.agg(
            F.max(moves / F.col("rank")), F.sum(moves), F.max("rank"), F.sum("rank")
        ).first()
        if change * largest / base <= tol or moved >= moved_before:
            break
        moved_before = moved
    result = rounds.finish(state.select("code", (F.col("rank") / F.lit(total)).alias("rank")))
    steps.unpersist()
    return result


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node key of its undirected component
    by min-label propagation. Returns (code, component, component_size)."""
    nodes = nodes.select("code").distinct()
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    both = both.where(F.col("src") != F.col("dst")).distinct()
    steps = _sized(_with_self_edges(nodes, both))
    n = nodes.count()
    rounds = _Rounds(_partitions(n))
    labels = nodes.select("code", F.col("code").alias("label"))
    while True:
        spread = steps.join(labels.select(F.col("code").alias("src"), "label"), "src")
        new = rounds.keep(
            spread.groupBy(F.col("dst").alias("code")).agg(
                F.min("label").alias("label"),
                F.max(F.when(F.col("is_self"), F.col("label"))).alias("_old"),
            )
        )
        changed = new.where(F.col("label") != F.col("_old")).count()
        labels = new.drop("_old")
        if changed == 0:
            break
    sizes = labels.groupBy(F.col("label").alias("_comp")).agg(
        F.count(F.lit(1)).alias("component_size")
    )
    result = rounds.finish(
        labels.join(sizes, labels["label"] == sizes["_comp"]).select(
            "code", F.col("label").alias("component"), "component_size"
        )
    )
    steps.unpersist()
    return result


def _best_moves(nodes: DataFrame, links: DataFrame, total: int) -> DataFrame:
    """For every node the group whose modularity gains most if it moves there.

    Adds to ``nodes`` (code, label, degree, loop) the weight ``inside`` of its
    links within its own group, its ``goal`` (NULL if no move gains) and ``gain``.
    """
    sizes = nodes.groupBy(F.col("label").alias("near")).agg(F.sum("degree").alias("size"))
    towards = (
        links.join(nodes.select(F.col("code").alias("dst"), F.col("label").alias("near")), "dst")
        .groupBy(F.col("src").alias("code"), "near")
        .agg(F.sum("weight").alias("weight"))
    )
    stays = F.col("near") == F.col("label")
    others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
    score = F.col("weight") - F.col("degree").cast("double") * others / F.lit(float(total))
    best = F.max(F.struct(score.alias("score"), "near"))
    own = F.max(F.when(stays, F.struct(score.alias("score"), "weight")))
    gain = F.col("best.score") - F.col("own.score")
    return (
        towards.join(nodes, "code")
        .join(sizes, "near")
        .groupBy("code", "label", "degree", "loop")
        .agg(best.alias("best"), own.alias("own"))
        .select(
            "code", "label", "degree", "loop",
            F.col("own.weight").alias("inside"),
            F.when(gain > 0, F.col("best.near")).alias("goal"),
            gain.alias("gain"),
        )
    )


def _modularity(nodes: DataFrame, total: int) -> tuple[int, str | None]:
    """Modularity times ``total`` squared, as an exact whole number, and the node
    whose move gains most."""
    groups = nodes.groupBy("label").agg(
        F.sum(F.col("inside") + F.col("loop")).alias("inside"),
        F.sum("degree").cast("decimal(18,0)").alias("size"),
        F.max(F.when(F.col("goal").isNotNull(), F.struct("gain", "code"))).alias("first"),
    )
    inside, squares, first = groups.agg(
        F.sum("inside"), F.sum(F.col("size") * F.col("size")), F.max("first")
    ).first()
    return inside * total - int(squares), first and first["code"]


def communities(nodes: DataFrame, edges: DataFrame, tol: float = 1e-3) -> DataFrame:
    """Groups of nodes with more weight between them than their totals explain.

    ``nodes`` has a column ``code``; ``edges`` (src, dst, weight) count in both
    directions, those from a node to itself not at all. Every node starts alone.
    In a round, a share of the nodes move to the neighbouring group that gains
    most. Moves made at once can spoil each other, so a round that lowers the
    modularity is undone and repeated with a smaller share; the node that gains
    most always moves. Once a round gains less than a share ``tol``, the groups
    become the nodes of a smaller network, until none of them join. The result is
    never worse than the connected parts of the network. Weights are whole
    numbers and nodes are picked by a hash, so the order of rows has no effect.

    Returns (code, community, community_size), named by the smallest code.
    """
    spark = edges.sparkSession
    made = []

    def keep(df: DataFrame, partitions: int) -> DataFrame:
        table, path = stored(df.coalesce(partitions), "groups")
        made.append(path)
        return table

    apart = edges.where(F.col("src") != F.col("dst")).select("src", "dst", F.col("weight").cast("long"))
    # A link without weight to itself lets every node compare staying with moving.
    alone = nodes.select(F.col("code").alias("src"), F.col("code").alias("dst"), F.lit(0).cast("long").alias("weight"))
    both = apart.unionByName(apart.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    links = both.unionByName(alone).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    links = keep(links, _partitions(links.count()))
    state = links.groupBy(F.col("src").alias("code")).agg(F.sum("weight").alias("degree")).select(
        "code", F.col("code").alias("label"), "degree", F.lit(0).cast("long").alias("loop")
    )
    n, total = state.agg(F.count(F.lit(1)), F.sum("degree")).first()
    parts = _partitions(n)
    members = state.select("code", F.col("code").alias("label"))
    turn = 0
    while total:
        share, value, settled = 0.5, None, None
        while True:
            tried = keep(_best_moves(state, links, total), parts)
            now, first = _modularity(tried, total)
            if value is None or now > value:
                small = value is not None and now - value < tol * abs(now)
                settled, value, mover = tried, now, first
                share = min(0.5, share * 2)
                if mover is None or small:
                    break
            elif share < 1e-9:
                break
            else:
                share /= 4
            turn += 1
            picked = F.pmod(F.xxhash64("code", F.lit(turn)), F.lit(1 << 30)) < int(share * (1 << 30))
            moves = F.col("goal").isNotNull() & (picked | (F.col("code") == mover))
            state = settled.select(
                "code", F.when(moves, F.col("goal")).otherwise(F.col("label")).alias("label"), "degree", "loop"
            )
        joined = settled.select(F.col("code").alias("label"), F.col("label").alias("group"))
        if joined.where("label != group").isEmpty():
            break
        members = keep(members.join(joined, "label").select("code", F.col("group").alias("label")), parts)
        links = keep(_between(links, joined), parts)
        state = settled.groupBy(F.col("label").alias("code")).agg(
            F.sum("degree").alias("degree"), F.sum(F.col("inside") + F.col("loop")).alias("loop")
        ).select("code", F.col("code").alias("label"), "degree", "loop")
    if total and not links.where("src != dst").isEmpty():
        joined = connected_components(links.select(F.col("src").alias("code")), links).select(
            F.col("code").alias("label"), F.col("component").alias("group")
        )
        whole = settled.drop("label").join(joined.withColumnRenamed("label", "code"), "code")
        sizes = whole.groupBy("group").agg(F.sum("degree").cast("decimal(18,0)").alias("size"))
        # Nothing links two parts, so all of the weight lies inside one.
        if total * total - int(sizes.agg(F.sum(F.col("size") * F.col("size"))).first()[0]) > value:
            members = members.join(joined, "label").select("code", F.col("group").alias("label"))
    groups = members.groupBy("label").agg(
        F.min("code").alias("community"), F.count(F.lit(1)).alias("community_size")
    )
    result, _ = stored(members.join(groups, "label").select("code", "community", "community_size"), "communities")
    for path in made:
        remove_scratch(spark, path)
    return result


def _between(links: DataFrame, joined: DataFrame) -> DataFrame:
    """``links`` with nodes replaced by their groups; weight inside a group is left out."""
    src, dst = (joined.select(F.col("label").alias(c), F.col("group").alias(f"{c}_group")) for c in ("src", "dst"))
    weight = F.when(F.col("src_group") != F.col("dst_group"), F.col("weight")).otherwise(0)
    return (
        links.join(src, "src")
        .join(dst, "dst")
        .groupBy(F.col("src_group").alias("src"), F.col("dst_group").alias("dst"))
        .agg(F.sum(weight).alias("weight"))
    )


def _relax(edges: DataFrame, source: str, length: str | None) -> DataFrame:
    """Shortest (length, edge count) from ``source``; unit lengths when
    ``length`` is None. Returns (code, dist, legs)."""
    spark = edges.sparkSession
    if length is None:
        weighted = edges.select("src", "dst", F.lit(1).cast("long").alias("w")).distinct()
    else:
        weighted = edges.groupBy("src", "dst").agg(F.min(length).cast("long").alias("w"))
    nodes = weighted.select(F.col("src").alias("code")).union(
        weighted.select(F.col("dst").alias("code"))
    ).union(spark.createDataFrame([(source,)], "code string")).distinct()
    steps = _sized(_with_self_edges(nodes, weighted, w=0))
    n = nodes.count()
    rounds = _Rounds(_partitions(n))
    best = spark.createDataFrame([(source, 0, 0)], "code string, dist bigint, legs int")
    while True:
        spread = steps.join(best.select(F.col("code").alias("src"), "dist", "legs"), "src")
        cand = spread.select(
            F.col("dst").alias("code"),
            F.struct(
                (F.col("dist") + F.col("w")).alias("dist"),
                (F.col("legs") + F.when(F.col("is_self"), 0).otherwise(1)).alias("legs"),
            ).alias("c"),
            F.when(F.col("is_self"), F.struct("dist", "legs")).alias("o"),
        )
        new = rounds.keep(
            cand.groupBy("code")
            .agg(F.min("c").alias("b"), F.max("o").alias("o"))
            .select(
                "code",
                F.col("b.dist").alias("dist"),
                F.col("b.legs").alias("legs"),
                (F.col("o").isNull() | (F.col("o") != F.col("b"))).alias("_changed"),
            )
        )
        changed = new.where("_changed").count()
        best = new.drop("_changed")
        if changed == 0:
            break
    result = rounds.finish(best)
    steps.unpersist()
    return result


def bfs_hops(edges: DataFrame, source: str) -> DataFrame:
    """Fewest directed edges from ``source`` to each reachable node: (code, hops)."""
    out = _relax(edges, source, None)
    return out.select("code", F.col("legs").alias("hops"))


def shortest_paths(edges: DataFrame, source: str) -> DataFrame:
    """Least total ``length`` from ``source`` along directed edges, and the
    fewest edges among paths of that length: (code, miles, legs).

    Bellman-Ford relaxation of (length, edges) pairs in lexicographic order;
    stops when a round improves nothing. Lengths must be non-negative.
    """
    if edges.where(F.col("length") < 0).limit(1).count() > 0:
        raise ValueError("edge lengths must not be negative")
    out = _relax(edges, source, "length")
    return out.select("code", F.col("dist").alias("miles"), "legs")
