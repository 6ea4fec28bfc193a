"""Severity of toxic language by cumulative-link ordinal regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from contrail.llm.rows import packed, unpacked
from contrail.llm.textbatch import by_size, byte_table, hash_spans, split_words

WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)
#: A word gives a feature for itself and for its first bytes, which stand for its stem.
STEM_BYTES = (4, 5, 6)
#: Labelled texts to learn from, half of them toxic where there are enough.
MAX_EXAMPLES = 10_000
#: A feature counts if this share of toxic texts has it, and so many times as many as others.
MIN_SHARE, MIN_RATIO = 0.005, 20.0
#: A text is toxic from this chance of any toxic grade on. It is under a half
#: because examples with few known features sit close to the first cut.
TOXIC_CHANCE = 0.15


@dataclass
class SeverityModel:
    """P(grade <= k) = sigmoid(cuts[k] - weights . features)."""

    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    cuts: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For every score, the probability of each grade from 1 on or a higher one."""
        return 1 / (1 + np.exp(np.clip(self.cuts[None, :] - scores[:, None], -50, 50)))


def _features(texts: list[bytes | None]) -> list[np.ndarray]:
    """The distinct feature hashes of each text."""
    words = split_words(texts, WORDS)
    found = [hash_spans(words.joined, words.start, words.end)]
    for size in STEM_BYTES:
        stems = hash_spans(words.joined, words.start, np.minimum(words.end, words.start + size), size)
        found.append(np.where(words.end - words.start > size, stems, found[0]))
    table = np.stack(found, axis=1).view(np.int64)
    return [np.unique(table[a:b]) for a, b in zip(words.first, words.first[1:])]


def _feature_column(text: Column) -> Column:
    def of_texts(texts: pa.Array) -> pa.Array:
        rows = [f for part in by_size(texts) for f in _features(part)]
        return pa.array(rows, pa.list_(pa.int64()))

    return arrow_udf(of_texts, "array<long>")(text.cast("binary"))


def fit_ordinal(
    rows: list[np.ndarray], grades: np.ndarray, n_features: int, steps: int = 400, ridge: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Weights shared by all thresholds, and the ordered cuts between grades.

    ``rows`` hold the feature numbers of each example. Full-batch gradient
    ascent with adaptive steps on the cumulative logit likelihood.
    """
    top = int(grades.max()) if len(grades) else 1
    which = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)
    params = np.concatenate([np.zeros(n_features), [1.0], np.zeros(max(0, top - 1))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, gaps = params[:n_features], params[n_features:]
        cuts = gaps[0] + np.concatenate([[0.0], np.cumsum(np.exp(gaps[1:]))])
        score = np.bincount(which, weights[column], len(rows))
        below = 1 / (1 + np.exp(np.clip(score[:, None] - cuts[None, :], -30, 30)))
        edges = np.hstack([np.zeros((len(rows), 1)), below, np.ones((len(rows), 1))])
        slope = edges * (1 - edges)
        at = np.arange(len(rows))
        chance = np.maximum(edges[at, grades + 1] - edges[at, grades], 1e-12)
        upper, lower = slope[at, grades + 1] / chance, slope[at, grades] / chance
        by_cut = np.bincount(grades, upper, top + 1)[:top] - np.bincount(grades, lower, top + 1)[1:]
        gap_gradient = np.cumsum(by_cut[::-1])[::-1] * np.concatenate([[1.0], np.exp(gaps[1:])])
        gradient = np.concatenate([np.bincount(column, (lower - upper)[which], n_features), gap_gradient])
        gradient = gradient / max(1, len(rows)) - ridge * np.concatenate([weights, 0 * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        params = params + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    gaps = params[n_features:]
    return params[:n_features], gaps[0] + np.concatenate([[0.0], np.cumsum(np.exp(gaps[1:]))])


def train_severity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    toxic_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> SeverityModel:
    """Learn from at most ``max_examples`` labelled texts, chosen by a hash of their id.

    Labels say toxic or not, so only the first threshold is learnt from them.
    Grade 2 stands for toxic texts with more toxic features than the median one:
    it orders toxic texts by how much of such language they have, not by a
    judgement of how grave it is. Features are counted by Spark; all those far
    more frequent in toxic texts are used. As each is in at least MIN_SHARE of a
    bounded number of texts, they fit on the driver. Without toxic labels
    nothing is toxic.
    """
    known = labels.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{toxic_col}`").cast("int").alias("toxic")
    ).where("id is not null and toxic in (0, 1)")
    halves = [
        known.where(F.col("toxic") == t).orderBy(F.xxhash64("id"), "id").limit(max_examples // 2)
        for t in (0, 1)
    ]
    chosen = halves[0].union(halves[1]).groupBy("id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    examples = texts.join(F.broadcast(chosen), "id").select(
        "toxic", _feature_column(F.col("text")).alias("features")
    )
    totals = dict(examples.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    has = F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    share, other = has[0] / F.lit(max(1, toxic)), (has[1] + 0.5) / F.lit(max(1, clean) + 1.0)
    picked = (
        # explode() would have the planner compute the features of all texts before
        # the join, to skip those without any; explode_outer() doesn't.
        examples.select("toxic", F.explode_outer("features").alias("feature"))
        .groupBy("feature")
        .agg(share.alias("share"), (share / other).alias("ratio"), has[0].alias("n"))
        .where(F.col("feature").isNotNull())
        .where((F.col("share") >= MIN_SHARE) & (F.col("ratio") >= MIN_RATIO) & (F.col("n") > 1))
        .select("feature")
        .collect()
    )
    features = np.array(sorted(r["feature"] for r in picked), np.int64)
    if not len(features):
        return SeverityModel(features, np.zeros(0), np.array([50.0, 51.0]))

    def numbers(texts: pa.Array) -> pa.Array:
        own = [np.flatnonzero(np.isin(features, f)) for f in texts.to_numpy(zero_copy_only=False)]
        return pa.array(own, pa.list_(pa.int64()))

    rows = examples.select("toxic", arrow_udf(numbers, "array<long>")("features").alias("f")).collect()
    found = [np.array(r["f"], np.int64) for r in rows]
    is_toxic = np.array([r["toxic"] for r in rows])
    counts = np.array([len(f) for f in found])
    grades = is_toxic * (1 + (counts > np.median(counts[is_toxic == 1])))
    weights, cuts = fit_ordinal(found, grades, len(features))
    return SeverityModel(features, weights, cuts)


def _severity(text: Column, model: SeverityModel) -> Column:
    """Expected grade and chance of any toxic grade, for texts in a column."""

    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = []
            for part in by_size(batch):
                for found in _features(part):
                    own = np.isin(model.features, found, assume_unique=True)
                    scores.append(model.weights[own].sum())
            above = model.above(np.array(scores, float))
            yield pa.StructArray.from_arrays([above.sum(axis=1), above[:, 0]], ["severity", "chance"])

    return arrow_udf(of_texts, "struct<severity: double, chance: double>")(text.cast("binary"))


def with_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``severity`` (expected grade, 0 to 2) and ``toxic`` (the
    chance of a toxic grade is at least TOXIC_CHANCE). Null and empty texts have no features and the
    severity of a text without toxic language."""
    rows = packed(docs, s=_severity(F.col(f"`{text_col}`"), model))
    return unpacked(rows, docs.columns, severity=F.col("s.severity"), toxic=F.col("s.chance") >= TOXIC_CHANCE)


def drop_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't toxic."""
    rows = packed(docs, s=_severity(F.col(f"`{text_col}`"), model))
    return unpacked(rows.where(F.col("s.chance") < TOXIC_CHANCE), docs.columns)


def run_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity and verdict of every document, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return with_severity(docs, train_severity(docs, labels)).select("doc_id", "severity", "toxic")
