"""Benchmark passages in training documents, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from contrail.llm.rows import packed, unpacked
from contrail.llm.textbatch import by_size, byte_table
from contrail.sources.sinks import ensure_checkpoint_dir

#: ASCII other than letters and digits separates words.
WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True).tobytes()
#: Benchmark text that one pass over the documents searches for, at most.
BLOCK_BYTES = 32 << 20

_MATCHES = "array<struct<item_id: string, item_start: long, doc_start: long, length: long>>"


@dataclass
class Queries:
    """Benchmark items as sequences of word numbers (0 is no benchmark word)."""

    numbers: dict[bytes, int]
    ids: list[str]
    items: list[np.ndarray]
    window: int
    #: For each window size: the windows' hashes in order, and their items and starts.
    hashed: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` word numbers."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def _hashed(items: list[np.ndarray], window: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    by_size: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    for i, item in enumerate(items):
        found = _window_hashes(item, size := min(window, len(item)))
        by_size.setdefault(size, []).append((found, np.full(len(found), i), np.arange(len(found))))
    out = {}
    for size, parts in by_size.items():
        hashes, own, start = map(np.concatenate, zip(*parts))
        order = np.argsort(hashes, kind="stable")
        out[size] = hashes[order], own[order], start[order]
    return out


def benchmark_queries(items: list[tuple[str, bytes | None]], window: int) -> Queries:
    numbers: dict[bytes, int] = {}
    ids, sequences = [], []
    for item_id, text in items:
        words = (text or b"").translate(WORDS).split()
        if words:
            ids.append(item_id)
            sequences.append(
                np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], np.uint32)
            )
    return Queries(numbers, ids, sequences, window, _hashed(sequences, window))


def _suffixes(shard: np.ndarray, depth: int, shortest: int) -> tuple[np.ndarray, list[bytes]]:
    """Suffix array of ``shard``, ordered by the first ``depth`` words.

    Suffixes that meet a word outside the benchmark's vocabulary before
    ``shortest`` words can't match a window and are left out.
    """
    outside = np.flatnonzero(shard == 0)
    run = outside[np.searchsorted(outside, np.arange(len(shard)))] - np.arange(len(shard))
    starts = np.flatnonzero(run >= shortest)
    data, width = shard.astype(">u4").tobytes(), 4 * depth
    keys = [data[4 * p : 4 * p + width] for p in starts.tolist()]
    order = sorted(range(len(keys)), key=keys.__getitem__)
    return starts[order], [keys[i] for i in order]


def _present(shard: np.ndarray, queries: Queries) -> list[tuple[int, int]]:
    """Items and starts of the benchmark windows whose hash occurs in ``shard``."""
    found = []
    for size, (hashes, item, start) in queries.hashed.items():
        own = np.unique(_window_hashes(shard, size))
        first, last = (np.searchsorted(hashes, own, side) for side in ("left", "right"))
        at = [np.arange(i, j) for i, j in zip(first[last > first], last[last > first])]
        if at:
            found += zip(item[np.concatenate(at)].tolist(), start[np.concatenate(at)].tolist())
    return sorted(found)


def search(texts: list[bytes | None], queries: Queries) -> list[tuple[int, list[tuple]]]:
    """For each text: its number of words and the longest matches.

    The texts form a shard of training words with its own suffix array. Every
    benchmark suffix whose first window occurs in the shard, as the windows'
    hashes tell, is looked up by binary search, so the time follows the texts and
    their matches, not the size of the benchmark. The run of training
    suffixes that share its window gives all its places, where the match is
    followed to its end. A match that could start a word earlier is part of a
    longer one and is left to that.
    """
    number = queries.numbers.get
    parts, counts = [], []
    for text in texts:
        words = (text or b"").translate(WORDS).split()
        counts.append(len(words))
        parts.append(np.fromiter(map(number, words, repeat(0)), np.uint32, len(words)))
        parts.append(np.zeros(1, np.uint32))
    shard = np.concatenate(parts)
    first = np.concatenate([[0], np.cumsum(np.array(counts) + 1)])
    shortest = min((len(i) for i in queries.items), default=1)
    places, keys = _suffixes(shard, queries.window, min(shortest, queries.window))
    found: list[list[tuple]] = [[] for _ in texts]
    for number_of, start in _present(shard, queries):
        item_id, item = queries.ids[number_of], queries.items[number_of]
        window = item[start : start + queries.window].astype(">u4").tobytes()
        for at in range(*_range(keys, window)):
            place = int(places[at])
            if start and place and shard[place - 1] == item[start - 1]:
                continue
            rest = min(len(item) - start, len(shard) - place)
            differ = np.flatnonzero(shard[place : place + rest] != item[start : start + rest])
            length = int(differ[0]) if len(differ) else rest
            doc = int(np.searchsorted(first, place, "right")) - 1
            found[doc].append((item_id, start, place - int(first[doc]), length))
    return list(zip(counts, found))


def _range(keys: list[bytes], window: bytes) -> tuple[int, int]:
    """Where the sorted ``keys`` start with ``window``."""
    size = len(window)
    ends = []
    for after in (False, True):
        low, high = 0, len(keys)
        while low < high:
            middle = (low + high) // 2
            head = keys[middle][:size]
            if head < window or after and head == window:
                low = middle + 1
            else:
                high = middle
        ends.append(low)
    return ends[0], ends[1]


_ARROW_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        (
            "matches",
            pa.list_(
                pa.struct(
                    [
                        ("item_id", pa.string()),
                        ("item_start", pa.int64()),
                        ("doc_start", pa.int64()),
                        ("length", pa.int64()),
                    ]
                )
            ),
        ),
    ]
)


def _blocks(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> Iterator[Queries]:
    """The benchmark, dealt by hash into blocks that are safe to broadcast."""
    items = benchmark.select(
        F.col(f"`{id_col}`").cast("string").alias("id"),
        F.col(f"`{text_col}`").cast("binary").alias("text"),
    ).where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + 2 * size // BLOCK_BYTES
    if blocks > 1:
        ensure_checkpoint_dir(benchmark.sparkSession)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield benchmark_queries([(r["id"], bytes(r["text"])) for r in part], window)


def _found(spark: SparkSession, text: Column, queries: Queries) -> Column:
    """The words and matches of each text, for one block of the benchmark."""
    shared = spark.sparkContext.broadcast(queries)

    @arrow_udf(f"struct<n_words: long, matches: {_MATCHES}>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ("item_id", "item_start", "doc_start", "length")
        for batch in batches:
            rows = []
            for texts in by_size(batch):
                for n, found in search(texts, shared.value):
                    rows.append({"n_words": n, "matches": [dict(zip(names, m)) for m in found]})
            yield pa.array(rows, _ARROW_FOUND)

    return find(text.cast("binary"))


def _covered(matches: Column) -> Column:
    """Words of a document inside at least one match."""
    spans = F.transform(
        matches, lambda m: F.struct(m.doc_start.alias("start"), (m.doc_start + m.length).alias("end"))
    )
    nothing = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        F.array_sort(spans),
        nothing,
        lambda done, span: F.struct(
            (done.total + F.greatest(F.lit(0), span.end - F.greatest(done.end, span.start))).alias("total"),
            F.greatest(done.end, span.end).alias("end"),
        ),
        lambda done: done.total,
    )


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Longest verbatim benchmark matches of at least ``window`` words in every document.

    An item of fewer words matches as a whole. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z in lower case. Nothing is
    shuffled: each task builds suffix arrays of its own documents and searches
    them for the benchmark, which is broadcast. A benchmark of more than half
    of BLOCK_BYTES is searched for in several passes, with a checkpoint of the
    documents between them.

    Returns ``docs`` with ``n_words``, ``n_hit`` (words inside matches) and
    ``matches`` (``item_id`` as text, word offsets in item and document,
    length in words). Null texts have no words; null items match nothing.
    """
    rows = packed(docs, matches=F.array().cast(_MATCHES))
    for block, queries in enumerate(_blocks(benchmark, window, item_id_col, item_text_col)):
        if block:
            rows = rows.checkpoint()
        found = _found(docs.sparkSession, F.col("row").getField(text_col), queries)
        rows = rows.select("row", "matches", found.alias("found")).select(
            "row", F.concat("matches", "found.matches").alias("matches"), "found.n_words"
        )
    return unpacked(
        rows,
        docs.columns,
        n_words=F.col("n_words"),
        n_hit=_covered(F.col("matches")),
        matches=F.col("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, matched as above."""
    clean = docs
    for block, queries in enumerate(_blocks(benchmark, window, item_id_col, item_text_col)):
        if block:
            clean = clean.checkpoint()
        found = _found(docs.sparkSession, F.col(f"`{text_col}`"), queries)
        clean = unpacked(packed(clean, found=found).where(F.size("found.matches") == 0), docs.columns)
    return clean


def run_find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the extent of its benchmark text and a digest of the items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return find_benchmark_text(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
