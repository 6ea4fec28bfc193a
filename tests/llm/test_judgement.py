"""Quality rules and toxicity."""

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from contrail.llm.text_quality import judge_quality, quality_signals
from contrail.llm.toxicity import drop_toxic, fit_ordinal, train_severity, with_severity
from tests.llm.corpus import documents, frame


def test_signals_equal_plain_counts(spark):
    want = Counter()
    for row in documents():
        text = row[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want[row[1], len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(repeated)] += 1
    names = ("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    signals = quality_signals(frame(spark))
    assert Counter(tuple(r[n] for n in names) for r in signals.collect()) == want
    judged = judge_quality(signals).collect()
    assert len(judged) == len(documents())
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in judged)
    assert not any(r.kept and r.base_failed for r in judged)
    assert judge_quality(quality_signals(frame(spark).limit(0))).count() == 0


def test_limits_follow_the_group(spark):
    """Symbols are normal in one source and junk in the other."""
    rows = [(i, " ".join(f"a{i:03}b{k}{'#' if i % 2 else ''}" for k in range(60)), i % 2) for i in range(400)]
    rows.append((1000, " ".join(f"c{k:04}#" for k in range(60)), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source int")
    docs = docs.withColumn("lang", F.lit("en"))
    kept = {r.doc_id: r.kept for r in judge_quality(quality_signals(docs)).collect()}
    assert not kept.pop(1000) and all(kept.values())


def test_limits_change_little_with_one_text_more(spark):
    """Symbols are normal in sources of any size, even if the language has none elsewhere."""
    sizes = {3: "tiny", 99: "under", 100: "over"}
    rows = [(f"{name}#{i}", name, "#") for size, name in sizes.items() for i in range(size)]
    rows += [(f"plain{i}", "plain", "") for i in range(300)]
    rows += [("odd", "plain", "#"), ("odd small", "few", "#")] + [(f"few{i}", "few", "") for i in range(30)]
    texts = [(i, " ".join(f"{k}w{i[:3]}{mark}" for k in range(60)), source, "en") for i, source, mark in rows]
    docs = spark.createDataFrame(texts, "doc_id string, text string, source string, lang string")
    kept = {r.doc_id: r.kept for r in judge_quality(quality_signals(docs)).collect()}
    assert not kept.pop("odd") and not kept.pop("odd small") and all(kept.values())


def test_ordinal_weights_order_the_grades():
    r = np.random.default_rng(1)
    rows = [np.flatnonzero(r.random(6) < 0.4) for _ in range(600)]
    grades = np.array([min(2, int((f < 3).sum())) for f in rows])
    weights, cuts = fit_ordinal(rows, grades, 6)
    assert weights[:3].min() > 2 * abs(weights[3:]).max() and cuts[0] < cuts[1]
    scores = np.array([weights[f].sum() for f in rows])
    assert ((scores[:, None] > cuts).sum(axis=1) == grades).mean() > 0.97


def test_severity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    train, held = labels.where("doc_id % 3 > 0"), labels.where("doc_id % 3 = 0")
    scored = with_severity(docs, train_severity(docs, train)).select("doc_id", "toxic")
    truth = held.select("doc_id", F.col("toxic").alias("truth"))
    pairs = Counter((r.truth, r.toxic) for r in scored.join(truth, "doc_id").collect())
    assert pairs[1, True] / (pairs[1, True] + pairs[1, False]) > 0.8
    assert pairs[0, True] / (pairs[0, True] + pairs[0, False]) < 0.005


def test_nothing_is_toxic_without_labels(spark):
    docs = frame(spark)
    model = train_severity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert drop_toxic(docs, model).count() == len(documents())
    assert with_severity(docs.limit(0), model).count() == 0
