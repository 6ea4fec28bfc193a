"""Removal of long word sequences that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from contrail.llm.rows import unpacked, unused
from contrail.llm.textbatch import BLANK_WORDS, by_size, hash_spans, split_words

#: Words in an anchor, the part of a window that decides which task compares it.
ANCHOR_WORDS = 12
#: An anchor or window with at least a share of 1 / HOT_KEYS of all places is dealt
#: to several tasks. There are at most HOT_KEYS of them.
HOT_KEYS = 10_000
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = "anchor: long, start: int, length: int, again: boolean"
_WINDOW = "anchor: long, place: int, window: long"
_KEPT = "struct<text: binary, n_words: long, n_removed: long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sequences(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` word hashes, built from runs of doubled length."""
    total, done, run, length = None, 0, words, 1
    while True:
        if size & length:
            part = run[: len(words) - size + 1] if total is None else run[done:][: len(total)]
            shift = np.uint64(pow(_BASE, length, 1 << 64))
            total = part.copy() if total is None else total * shift + part
            done += length
        if 2 * length > size:
            return _mixed(total)
        run = run[:-length] * np.uint64(pow(_BASE, length, 1 << 64)) + run[length:]
        length *= 2


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours."""
    length = 1
    while 2 * length <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + length[i] - 1`` of every i in turn."""
    before = np.cumsum(length) - length
    return np.arange(length.sum()) + np.repeat(first - before, length)


def _lists(counts: list[np.ndarray], columns: dict[str, list[np.ndarray]]) -> pa.Array:
    """A list of structs for every text, from the columns of all of them."""
    edges = np.cumsum(np.concatenate([np.zeros(1, np.int64), *counts])).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns.values()], list(columns))
    return pa.ListArray.from_arrays(edges, rows)


def segments(texts: list[bytes | None], size: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of ``size`` words of each text where their anchor changes.

    A window's anchor is the least hash among its runs of ANCHOR_WORDS words, so
    equal windows have equal anchors wherever they stand. Returns the number of
    segments of each text, and of every segment the anchor, the first window's
    place, the number of windows, and whether one of them was seen again among
    these texts.
    """
    words = split_words(texts, BLANK_WORDS)
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    if not counts.any():
        none = np.zeros(0, np.int32)
        return np.zeros(len(texts), np.int64), none.astype(np.int64), none, none, none.astype(bool)
    hashes = hash_spans(words.joined, words.start, words.end)
    at = _ranges(words.first[:-1], counts)
    text = np.repeat(np.arange(len(texts)), counts)
    short = min(ANCHOR_WORDS, size)
    anchors = _least(_sequences(hashes, short), size - short + 1).view(np.int64)[at]
    windows = _sequences(hashes, size)[at]
    ordered = np.sort(windows)
    twice = np.isin(windows, ordered[1:][ordered[1:] == ordered[:-1]])
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])])
    return (
        np.bincount(text[first], minlength=len(texts)),
        anchors[first],
        (at[first] - words.first[text[first]]).astype(np.int32),
        np.diff(np.r_[first, len(at)]).astype(np.int32),
        np.logical_or.reduceat(twice, first),
    )


def _segment_column(text: Column, size: int) -> Column:
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [segments(texts, size) for texts in by_size(batch)] or [segments([], size)]
            counts, *columns = zip(*found)
            yield _lists(counts, dict(zip(("anchor", "start", "length", "again"), columns)))

    return arrow_udf(of_texts, f"array<struct<{_SEGMENT}>>")(text)


def _window_column(text: Column, found: Column, size: int) -> Column:
    """The windows of the given segments of each text, as 64-bit hashes."""

    def of_texts(texts: pa.Array, found: pa.Array) -> pa.Array:
        kinds = {"anchor": np.int64, "place": np.int32, "window": np.int64}
        counts, columns, row = [], {name: [np.zeros(0, kind)] for name, kind in kinds.items()}, 0
        for part in by_size(texts):
            own = found.slice(row, len(part))
            row += len(part)
            anchor, start, length = (
                own.flatten().field(name).to_numpy() for name in ("anchor", "start", "length")
            )
            text = np.repeat(np.arange(len(part)), own.value_lengths().to_numpy())
            words = split_words(part, BLANK_WORDS)
            windows = _sequences(hash_spans(words.joined, words.start, words.end), size)
            place = _ranges(start, length)
            text_of = np.repeat(text, length)
            counts.append(np.bincount(text_of, minlength=len(part)))
            columns["anchor"].append(np.repeat(anchor, length))
            columns["place"].append(place.astype(np.int32))
            columns["window"].append(windows[words.first[text_of] + place].view(np.int64))
        return _lists(counts, columns)

    return arrow_udf(of_texts, f"array<struct<{_WINDOW}>>")(text, found)


def _without_windows(texts: pa.Array, copies: pa.Array, starts: pa.Array, size: int) -> pa.Array:
    out = []
    for text, n, found in zip(texts.to_pylist(), copies.to_pylist(), starts.to_pylist()):
        words = (text or b"").split()
        total = len(words)
        if n and n > 1 and total >= size:
            words = []
        elif found:
            edges = np.zeros(total + 1, np.int64)
            np.add.at(edges, np.array(found), 1)
            np.add.at(edges, np.array(found) + size, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
        out.append((b" ".join(words), total, total - len(words)))
    kept, totals, removed = zip(*out) if out else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
        ["text", "n_words", "n_removed"],
    )


def _with_counts(rows: DataFrame, by: list[str], places: DataFrame, weight: Column) -> DataFrame:
    """``rows`` with ``n``, how many of them share the columns ``by``, and ``hot``.

    A window function combines nothing before its shuffle, so the rows of a
    frequent key would all meet in one task. Such keys are found first, by sums of
    ``weight`` over ``places`` that each task combines for itself. Their rows are
    ``hot`` and spread by all their columns; their ``n`` means nothing.
    """
    sums = places.groupBy(by).agg(F.sum(weight).alias("places"))
    least = sums.agg(F.sum("places") / HOT_KEYS).scalar()
    hot = sums.where((F.col("places") > 1) & (F.col("places") >= least)).select(*by, F.lit(True).alias("hot"))
    lane = F.when(F.col("hot"), F.xxhash64(*rows.columns))
    marked = rows.join(F.broadcast(hot), by, "left").withColumn("lane", lane)
    return marked.withColumn("n", F.count("*").over(Window.partitionBy(*by, "lane")))


def drop_repeated_spans(
    docs: DataFrame, min_words: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word inside a run of ``min_words`` words that also starts elsewhere.

    Elsewhere is any other place of the corpus, the same text included; all
    places lose the words. Windows are judged on the texts as given. Equal
    texts are collapsed first: they repeat each other in full, and only one of
    them is compared with the rest. The windows of a text are cut into segments
    that share an anchor. Only segments whose anchor is found again are looked
    at closer: their windows are compared by a 64-bit hash beside the anchor's.
    A passage that very many texts share is compared by several tasks.

    Returns ``docs`` with ``text_col`` as the remaining words joined by spaces,
    ``n_words`` (before) and ``n_removed``. Words are separated by ASCII
    blanks; null and empty texts have none.
    """
    key, size, copies = (unused(docs, n) for n in ("key", "size", "copies"))
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    keyed = docs.select("*", F.xxhash64(text).alias(key), F.octet_length(text).alias(size))
    same = [key, size]
    groups = keyed.groupBy(same).agg(
        F.count("*").alias(copies), F.min(f"`{id_col}`").alias("least_id")
    )
    rows = keyed.join(groups.withColumnRenamed("least_id", least := unused(docs, "least_id")), same)
    body = text.cast("binary")
    # No equality: as a further join key it would shuffle the texts once more.
    once = rows.where(F.coalesce(F.col(f"`{id_col}`") <= F.col(least), F.col(least).isNull()))
    cut = once.select(
        F.col(key).alias("key"), F.col(size).alias("size"), F.explode(_segment_column(body, min_words)).alias("s")
    ).select("key", "size", "s.*")
    segment = F.struct("anchor", "start", "length", F.coalesce("hot", F.lit(False)).alias("hot"))
    shared = (
        _with_counts(cut, ["anchor"], cut, F.col("length"))
        .where("hot or n > 1 or again")
        .groupBy(F.col("key").alias(key), F.col("size").alias(size))
        .agg(F.collect_set(segment).alias(found := unused(docs, "found")))
    )
    near = once.join(shared, same)

    def windows(rows: DataFrame, segments: Column) -> DataFrame:
        every = F.explode(_window_column(body, segments, min_words)).alias("w")
        return rows.select(F.col(key).alias("key"), F.col(size).alias("size"), every).select("key", "size", "w.*")

    # Only a frequent anchor can have frequent windows.
    hot = F.filter(found, lambda s: s["hot"])
    frequent = windows(near.where(F.size(hot) > 0), hot)
    repeated = (
        _with_counts(windows(near, F.col(found)), ["anchor", "window"], frequent, F.lit(1))
        .where("hot or n > 1")
        .groupBy(F.col("key").alias(key), F.col("size").alias(size))
        .agg(F.collect_set("place").alias(starts := unused(docs, "starts")))
    )

    def kept(texts: pa.Array, copies: pa.Array, starts: pa.Array) -> pa.Array:
        return _without_windows(texts, copies, starts, min_words)

    joined = rows.join(repeated, same, "left")
    left = arrow_udf(kept, _KEPT)(body, F.col(copies), F.col(starts))
    done = joined.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), left.alias("k"))
    results = {
        text_col: F.col("k.text").cast("string"),
        "n_words": F.col("k.n_words"),
        "n_removed": F.col("k.n_removed"),
    }
    return unpacked(done, docs.columns, **results)


def run_drop_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_spans(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
