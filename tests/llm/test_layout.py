"""Shards and packed sequences."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.packing import TOKENIZER, Limits, pack_examples
from contrail.llm.shards import best_fit_decreasing, pack_into, with_shards, with_slots
from tests.llm.corpus import documents, frame


def test_best_fit_takes_the_tightest_bin():
    assert best_fit_decreasing([5, 4, 3, 3, 2, 1], 6) == [0, 1, 2, 2, 1, 0]
    assert best_fit_decreasing([9, 2], 6) == [0, 1]
    assert best_fit_decreasing([], 6) == []
    loads = np.bincount(pack_into([3000, *range(1, 100)], 4), [3000, *range(1, 100)])
    assert loads[0] == 3000 and max(loads[1:]) - min(loads[1:]) <= 3


def test_shards_keep_equal_texts_and_number_every_row(spark):
    rows = with_slots(with_shards(frame(spark), 4), ["doc_id", "text"]).collect()
    assert len(rows) == len(documents())
    homes, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        homes[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        assert r["size"] == len((r.text or "").encode()) + 1
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert with_shards(frame(spark).limit(0)).count() == 0


def test_slots_leave_columns_of_any_name_alone(spark):
    columns = {c: F.lit(f"own {c}") for c in ("run", "base", "count", "number")}
    rows = frame(spark).withColumns(columns)
    slotted = with_slots(with_shards(rows, 4), ["doc_id", "text"])
    assert slotted.columns == [*rows.columns, "size", "shard", "slot"]
    assert slotted.select(*columns).distinct().collect() == [tuple(f"own {c}" for c in columns)]


@pytest.mark.parametrize("limits", [Limits(), Limits(tokens=256, segments=3, loss_tokens=100)])
def test_packed_ids_restore_every_document(spark, limits):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    texts = [r[1] for r in documents()] + ["<|endoftext|> a <|STARTOFTEXT|>", "It's 3.5, é. Å »."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    pieces = pack_examples(docs, path, limits).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        parts = sorted(own[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts[:-1])]).tolist()
        assert sum(p.length for p in parts) <= min(limits.tokens, limits.loss_tokens)
        assert len(parts) <= limits.segments


def test_prompts_bear_no_loss(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    # Made-up questions and answers.
    rows = [(i, "question " * 50, "answer " * (i % 9)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, q string, text string").coalesce(1)
    limits = Limits(tokens=512, segments=8, loss_tokens=20)
    sequences = defaultdict(int)
    for p in pack_examples(docs, path, limits, prompt_col="q").collect():
        sequences[p.sequence_id] += max(0, p.start + p.length - max(p.start, 50))
    assert max(sequences.values()) <= 20


@pytest.mark.parametrize("words", [4, 2, 1])
def test_short_texts_fill_sequences(spark, words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = spark.range(5000).selectExpr("id AS doc_id", f"repeat('the ', {words}) AS text").coalesce(1)
    sequences = defaultdict(list)
    for p in pack_examples(docs, path).collect():
        sequences[p.sequence_id].append(p.length)
    short = [s for s in sequences.values() if sum(s) != 4096]
    assert sum(map(sum, short)) < 4096 and len(short) < len(sequences)
