"""Repeated spans, common lines and benchmark passages against plain Python."""

import re
from collections import Counter

import pytest

from contrail.llm import decontaminate, repeats
from contrail.llm.decontaminate import drop_contaminated, find_benchmark_text
from contrail.llm.lines import drop_common_lines
from contrail.llm.repeats import drop_repeated_spans
from tests.llm.corpus import documents, frame

BLANKS = " \t\n\x0b\x0c\r"


@pytest.mark.parametrize("hot_keys", [repeats.HOT_KEYS, 20, 1])
def test_repeated_spans(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(repeats, "HOT_KEYS", hot_keys)
    texts = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in documents()]
    seen = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    want = Counter()
    for words in texts:
        gone = set()
        for i in range(len(words) - 34):
            if seen[tuple(words[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        want[" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)] += 1
    found = drop_repeated_spans(frame(spark))
    assert Counter((r.text, r.n_words, r.n_removed) for r in found.collect()) == want
    assert drop_repeated_spans(frame(spark).limit(0)).count() == 0


def test_common_lines(spark):
    def key(line):
        return "".join(c.lower() if c < "\x80" else c for c in line.strip(BLANKS))

    texts = [(r[1] or "").split("\n") for r in documents()]
    seen = Counter(k for lines in texts for k in {key(line) for line in lines} if k)
    want = Counter()
    for lines in texts:
        kept = [line for line in lines if seen[key(line)] < 10]
        want["\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = drop_common_lines(frame(spark))
    assert found.columns == [*frame(spark).columns, "n_lines", "n_dropped"]
    assert Counter((r.text, r.n_lines, r.n_dropped) for r in found.collect()) == want
    assert max(n for _, _, n in want) > 0
    assert drop_common_lines(frame(spark).limit(0)).count() == 0


def test_benchmark_text(spark):
    def split(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    texts = [r[1] for r in documents()]
    long = max(texts[:60], key=lambda t: len(split(t)))
    items = [("a", " ".join(split(long)[5:25])), ("b", "same ID"), ("c", None), ("d", "..."), ("e", texts[7])]
    items += [("f", texts[7]), ("g", "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11")]
    want = Counter()
    for text in texts:
        words, hit, found = split(text), set(), set()
        for name, item in items:
            item = split(item)
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words) - size + 1):
                if size and tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(name)
        want[text, len(words), len(hit), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = find_benchmark_text(frame(spark), benchmark).collect()
    assert want == Counter(
        (r.text, r.n_words, r.n_hit, tuple(sorted({m.item_id for m in r.matches}))) for r in got
    )
    longest = {m.length for r in got for m in r.matches if m.item_id == "a"}
    assert 20 in longest
    clean = drop_contaminated(frame(spark), benchmark)
    assert clean.columns == frame(spark).columns
    assert clean.count() == sum(n for k, n in want.items() if not k[2])
    assert drop_contaminated(frame(spark), benchmark.limit(0)).count() == len(texts)


def test_benchmark_in_several_passes(spark, monkeypatch):
    texts = [r[1] for r in documents()]
    items = [(str(i), t) for i, t in enumerate(texts[:12])] + [("short", "same id"), ("null", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def run():
        rows = find_benchmark_text(frame(spark), benchmark).collect()
        clean = drop_contaminated(frame(spark), benchmark).collect()
        found = Counter((r.text, r.n_words, r.n_hit, tuple(sorted(r.matches))) for r in rows)
        return found, Counter(r.text for r in clean)

    once = run()
    size = sum(len((t or "").encode()) for _, t in items)
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
    assert run() == once


def test_different_spans_with_equal_short_hashes_stay(spark):
    """The hashes of these two windows of 35 words agree in their lower 32 bits."""
    start = " ".join(f"word{i}" for i in range(34))
    texts = [f"{start} 5982", f"{start} 17038"]
    rows = drop_repeated_spans(frame(spark, [(i, t, "en", None, "", 1, "") for i, t in enumerate(texts)]))
    assert sorted((r.text, r.n_removed) for r in rows.collect()) == sorted((t, 0) for t in texts)
