"""Near-duplicate documents by SimHash fingerprints and ball hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from contrail.llm.components import components
from contrail.llm.rows import packed, unpacked
from contrail.llm.textbatch import BLANK_WORDS_LOWER, by_size, hash_spans, split_words
from contrail.sources.sinks import ensure_checkpoint_dir

BITS = 64
SEED = 42
#: Variants that one collision search holds in memory at a time.
VARIANTS = 1 << 21


def fingerprint(text: Column, shingle_words: int) -> Column:
    """64-bit SimHash of lower-cased word shingles, as a signed long.

    A bit is set if more than half of the shingle hashes have it. Texts of
    fewer words hash as one shingle; texts without words, and null, give 0.
    """

    @arrow_udf("long")
    def of_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [_fingerprints(part, shingle_words) for part in by_size(batch)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())

    return of_texts(text.cast("binary"))


def _fingerprints(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    words = split_words(texts, BLANK_WORDS_LOWER)
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    edges = np.concatenate([[0], np.cumsum(shingles)])
    first = np.arange(edges[-1]) + np.repeat(words.first[:-1] - edges[:-1], shingles)
    last = np.minimum(first + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    hashes = hash_spans(words.joined, words.start[first], words.end[last], SEED)
    out = np.zeros(len(texts), np.uint64)
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        ones = np.zeros(BITS, np.int64)
        for c in range(a, b, 1 << 16):
            part = hashes[c : min(c + (1 << 16), b)].view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
        out[i] = np.packbits(2 * ones > b - a, bitorder="little").view(np.uint64)[0]
    return out.view(np.int64)


def _flips(low: int, high: int, most: int) -> np.ndarray:
    """Masks of up to ``most`` flipped bits among the bits ``low`` to ``high - 1``."""
    masks = [0]
    for k in range(1, most + 1):
        masks += [sum(1 << b for b in bits) for bits in combinations(range(low, high), k)]
    return np.array(masks, np.uint64)


def _collisions(prints: np.ndarray, spent: np.ndarray, top: int, radius: int):
    """Pairs of ``prints`` (indices) that share a variant within ``radius`` flips.

    ``spent`` flips were used above bit ``top``; the rest fall below it. A
    search that would hold too many variants is split by the bits just below
    ``top``, each part taking the variants with one value of those bits.
    """
    balls = [sum(math.comb(top, k) for k in range(r + 1)) for r in range(radius + 1)]
    total = sum(int((spent == s).sum()) * balls[radius - s] for s in range(radius + 1))
    if total > VARIANTS and top > 8:
        bits = np.uint64(top - 4)
        own = (prints >> bits) & np.uint64(15)
        for value in range(16):
            used = spent + np.bitwise_count(own ^ np.uint64(value))
            rows = np.flatnonzero(used <= radius)
            if len(rows) > 1:
                for a, b in _collisions(prints[rows], used[rows], top - 4, radius):
                    yield rows[a], rows[b]
        return
    below = np.uint64((1 << top) - 1)
    variants, owners = [], []
    for s in range(radius + 1):
        rows = np.flatnonzero(spent == s)
        masks = _flips(0, top, radius - s)
        variants.append(((prints[rows] & below)[:, None] ^ masks[None, :]).ravel())
        owners.append(np.repeat(rows, len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant, kind="stable")
    variant, owner = variant[order], owner[order]
    same = np.flatnonzero(variant[1:] == variant[:-1])
    yield owner[same], owner[same + 1]


def _linked(prints: np.ndarray, spent: np.ndarray, top: int, distance: int) -> list[tuple[int, int]]:
    """Verified links between ``prints``, thinned to a spanning forest."""
    parent = list(range(len(prints)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for a, b in _collisions(prints, spent, top, distance // 2):
        close = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        pairs = np.unique(np.minimum(a, b)[close] * len(prints) + np.maximum(a, b)[close])
        for i, j in zip((pairs // len(prints)).tolist(), (pairs % len(prints)).tolist()):
            x, y = root(i), root(j)
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((i, j))
    return links


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between distinct fingerprints (``fp``: long) at most ``distance`` bits apart.

    Two fingerprints meet in the middle: if they differ in at most
    ``distance`` bits, some variant lies within half of that from both. Every
    fingerprint therefore emits all its variants within half the distance, and
    equal variants meet. The variants with equal leading bits travel as one
    row (the leading bits and the fingerprint), which the receiving task
    expands, so the shuffle carries tens of rows per fingerprint instead of
    thousands. The number of leading bits follows the number of fingerprints.

    Fingerprints that share a variant are all within ``distance`` of each
    other, so each task returns a spanning forest of what it found: a large
    group yields one link per member, and every linked pair stays connected.
    Returns (``a``, ``b``).
    """
    if distance % 2 or not 0 < distance < 16:
        raise ValueError("the bit distance must be even, from 2 to 14")
    radius = distance // 2
    ball = sum(math.comb(BITS, k) for k in range(radius + 1))
    lead = max(4, min(24, math.ceil(math.log2(max(1, prints.count()) * ball / VARIANTS)) + 1))
    top = BITS - lead
    flips = _flips(0, lead, radius)
    heads = F.explode(F.array(*[F.lit(int(m)) for m in flips])).alias("flip")
    spread = prints.select("fp", heads).select(
        F.shiftrightunsigned("fp", top).bitwiseXOR(F.col("flip")).alias("head"), "fp"
    )

    def search(group: pa.Table) -> pa.Table:
        fps = group.column("fp").to_numpy().view(np.uint64)
        head = np.uint64(group.column("head")[0].as_py())
        spent = np.bitwise_count((fps >> np.uint64(top)) ^ head).astype(np.int64)
        links = _linked(fps, spent, top, distance) if len(fps) > 1 else []
        ends = np.array(links, np.int64).reshape(-1, 2)
        signed = fps.view(np.int64)
        return pa.table({"a": signed[ends[:, 0]], "b": signed[ends[:, 1]]})

    return spread.groupBy("head").applyInArrow(search, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    distance: int = 4,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``text_key`` (a hash that, with
    the id, finds the row again), ``fp`` (the fingerprint, signed), ``label``
    (a fingerprint that only this group has) and ``component_id``, the least id
    of the group. Null ids are never the least
    unless the whole group has none. Equal texts share a fingerprint and so a
    group; texts without words form one group of fingerprint 0. An empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(f"`{text_col}`")
    rows = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        F.xxhash64(text).alias("text_key"),
        fingerprint(text, shingle_words).alias("fp"),
    ).checkpoint()
    least = rows.groupBy("fp").agg(F.min("doc_id").alias("least")).checkpoint()
    labels = components(near_links(least.select("fp"), distance))
    members = least.join(labels, least["fp"] == labels["node"], "left").select(
        "fp", "least", F.coalesce("label", "fp").alias("label")
    )
    groups = members.groupBy("label").agg(F.min("least").alias("component_id"))
    return rows.join(members.join(groups, "label").select("fp", "label", "component_id"), "fp").select(
        "doc_id", "text_key", "fp", "label", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    distance: int = 4,
) -> DataFrame:
    """Keep one document of each group: the one with the least id.

    Returns rows of ``docs`` with all its columns. Rows that repeat both id
    and text count as one document. In a group without ids, the text with the
    least hash stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    keep = groups.groupBy("label").agg(F.min(order).alias("k"))
    keep = keep.select("k.doc_id", "k.text_key").checkpoint()
    rows = packed(docs, id=F.col(f"`{id_col}`"), key=F.xxhash64(F.col(f"`{text_col}`")))
    same = rows["id"].eqNullSafe(keep["doc_id"]) & (rows["key"] == keep["text_key"])
    kept = rows.join(keep, same, "left_semi")
    once = kept.groupBy("id", "key").agg(F.first("row").alias("row"))
    return unpacked(once, docs.columns)


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and its near-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
