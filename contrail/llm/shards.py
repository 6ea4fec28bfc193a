"""Balanced shards that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from contrail.llm.rows import packed, unpacked, unused

#: Items packed on the driver: per shard, so many bundles of small groups, and
#: no more groups that are large enough to count on their own.
PER_SHARD = 256
#: Rows numbered by one task.
RUN_ROWS = 50_000


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Put each size, largest first, into the bin with the least room that holds it.

    The bins' remaining room is kept in order, so the tightest bin is found by
    binary search. Returns a bin for each size; a new bin opens only when no
    open one has room, and a size over ``capacity`` has a bin of its own.
    """
    room: list[tuple[int, int]] = []
    bins = [0] * len(sizes)
    opened = 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], -1))
        left, own = room.pop(at) if at < len(room) else (max(capacity, sizes[i]), opened)
        opened += own == opened
        insort(room, (left - sizes[i], own))
        bins[i] = own
    return bins


def pack_into(sizes: list[int], n_bins: int) -> list[int]:
    """Best-fit decreasing with the least capacity that needs at most ``n_bins`` bins.

    Sizes at or over an equal share of what is left get a bin each, so one
    large group doesn't raise the capacity of the others.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    bins = [0] * len(sizes)
    left, alone = sum(sizes), 0
    while alone < min(len(order), n_bins - 1) and sizes[order[alone]] * (n_bins - alone) >= left:
        bins[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    rest, n = order[alone:], n_bins - alone
    small = [sizes[i] for i in rest]
    low, high = max([-(-left // n), *small[:1]]), left + 1
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(small, middle), default=0) < n:
            high = middle
        else:
            low = middle + 1
    for i, b in zip(rest, best_fit_decreasing(small, low)):
        bins[i] = alone + b
    return bins


def with_shards(docs: DataFrame, n_shards: int = 16, text_col: str = "text") -> DataFrame:
    """Assign every document to one of ``n_shards`` shards of nearly equal bytes.

    Documents with equal texts are one group and share a shard; a null text
    counts as empty. A document's size is its UTF-8 bytes plus 1. Groups of a
    noticeable size are packed one by one, best fit decreasing; the many small
    ones are first bundled by hash. So the driver packs a fixed number of items
    per shard, whatever the number of documents, and both lookups that carry
    the result back are broadcasts of that bounded size. Shards can only be as
    equal as the largest group allows.

    Returns ``docs`` with ``size`` and ``shard``. An empty table stays empty.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    bundles = n_shards * PER_SHARD
    sized = docs.select(F.xxhash64(text).alias("group"), size.alias("size"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") >= max(1, total // bundles)
    items = (
        sized.groupBy("group")
        .agg(F.sum("size").alias("size"))
        .groupBy(
            F.when(large, F.col("group")).alias("group"),
            F.when(~large, F.pmod("group", F.lit(bundles))).alias("bundle"),
        )
        .agg(F.sum("size").alias("size"))
        .orderBy(F.desc("size"), "group", "bundle")
        .collect()
    )
    shards = pack_into([r["size"] for r in items], n_shards)
    placed = docs.sparkSession.createDataFrame(
        [(r["group"], r["bundle"], s) for r, s in zip(items, shards)],
        "group long, bundle long, shard int",
    )
    alone = placed.where("group is not null").select("group", F.col("shard").alias("own"))
    bundled = placed.where("bundle is not null").select("bundle", F.col("shard").alias("shared"))
    rows = packed(docs, group=F.xxhash64(text), size=size)
    rows = rows.withColumn("bundle", F.pmod("group", F.lit(bundles)))
    rows = rows.join(F.broadcast(alone), "group", "left").join(F.broadcast(bundled), "bundle", "left")
    return unpacked(rows, docs.columns, size=F.col("size"), shard=F.coalesce("own", "shared"))


def with_slots(rows: DataFrame, key_cols: list[str], shard_col: str = "shard") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as ``slot``.

    Shards are cut into runs by a hash of ``key_cols``; runs are numbered in
    parallel and start where the runs before them end, so no task holds a
    whole shard.
    """
    runs = max(1, rows.count() // RUN_ROWS)
    run, base, number = (unused(rows, name) for name in ("run", "base", "number"))
    dealt = rows.withColumn(run, F.pmod(F.xxhash64(*key_cols), F.lit(runs)))
    before = Window.partitionBy(shard_col).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(shard_col, run)
        .agg(F.count("*").alias(number))
        .select(shard_col, run, F.coalesce(F.sum(number).over(before), F.lit(0)).alias(base))
    )
    place = F.row_number().over(Window.partitionBy(shard_col, run).orderBy(*key_cols))
    return (
        dealt.withColumn(number, place)
        .join(starts, [shard_col, run])
        .select(*[F.col(f"`{c}`") for c in rows.columns if c.lower() != "slot"], (F.col(base) + F.col(number) - 1).alias("slot"))
    )


def run_assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, in 16 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    rows = with_shards(docs).select(
        "doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard"
    )
    return with_slots(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
