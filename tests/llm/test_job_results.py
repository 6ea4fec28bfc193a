"""The result tables of the corpus jobs, digests and column types included, against plain Python."""

import hashlib
import os
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm import decontaminate, html, lines, packing, repeats, shards, simhash, text_quality, toxicity, warc
from tests.llm.corpus import documents
from tests.llm.test_simhash import _fingerprint, _groups

SHORT = "same payload " * 10
LONG = "same payload " * 100


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    return {10 * i - 50: row[1] for i, row in enumerate(documents())}


@pytest.fixture(scope="module")
def folder(spark, texts):
    """The tables as the jobs find them: documents, made-up pages, benchmark items and labels."""
    path = tempfile.mkdtemp(prefix="contrail-jobs-")
    tables = {
        "documents": ([(i, t, "en", f"s{i % 3}") for i, t in texts.items()], "doc_id long, text string, lang string, source string"),
        "pages": (
            [(i, f"http://a.example/{i % 5}", (SHORT, LONG, None, f"<article><p>é {i}</p></article>")[i % 4]) for i in range(40)],
            "page_id long, url string, html string",
        ),
        "benchmark": (
            [(10, " ".join(_words(texts[-50])[2:20])), (9, "same ID"), (8, None), (100, texts[20]), (100, "no id")],
            "item_id long, text string",
        ),
        "labels": ([(i, int(i == -50)) for i in texts], "doc_id long, toxic int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return path


def _result(df, types):
    """Rows as tuples, in order, once the table has the expected columns."""
    assert [f"{name} {kind}" for name, kind in df.dtypes] == types.split(", ")
    return sorted(map(tuple, df.collect()))


def test_near_duplicate_groups(spark, folder, texts):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    label = _groups(prints.values())
    least = {}
    for i in sorted(prints, reverse=True):
        least[label[prints[i]]] = i
    got = _result(simhash.run_near_duplicate_groups(spark, folder), "doc_id bigint, fingerprint string, component_id bigint")
    assert got == sorted((i, f"{p:016x}", least[label[p]]) for i, p in prints.items())


def test_repeated_spans(spark, folder, texts):
    words = {i: _words(t) for i, t in texts.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = []
    for doc, w in words.items():
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(35)}
        want.append((doc, len(w), len(gone), _sha256(" ".join(x for i, x in enumerate(w) if i not in gone))))
    types = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    assert _result(repeats.run_drop_repeated_spans(spark, folder), types) == sorted(want)


def test_common_lines(spark, folder, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    split = {i: (t or "").split("\n") for i, t in texts.items()}
    seen = Counter(k for own in split.values() for k in {key(line) for line in own} if k)
    kept = {i: [line for line in own if seen[key(line)] < 10] for i, own in split.items()}
    want = [(i, len(split[i]), len(split[i]) - len(own), _sha256("\n".join(own))) for i, own in kept.items()]
    types = "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string"
    assert _result(lines.run_drop_common_lines(spark, folder), types) == sorted(want)


def test_benchmark_text(spark, folder, texts):
    def split(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        own = split(item.text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[i : i + size])].add(str(item.item_id))
    sizes = {len(w) for w in windows}
    want = []
    for doc, text in texts.items():
        words, hit, items = split(text), set(), set()
        for i in range(len(words)):
            for size in sizes:
                found = windows.get(tuple(words[i : i + size]), ()) if i + size <= len(words) else ()
                if found:
                    hit.update(range(i, i + size))
                    items.update(found)
        want.append((doc, len(words), len(hit), len(items), _sha256(",".join(sorted(items))), bool(hit)))
    assert max(row[3] for row in want) > 1
    types = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    assert _result(decontaminate.run_find_benchmark_text(spark, folder), types) == sorted(want)


def test_quality(spark, folder, texts):
    df = text_quality.run_judge_quality(spark, folder)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert dict(df.dtypes) == {c: "bigint" for c in ("doc_id", *counts)} | {"base_failed": "boolean", "kept": "boolean"}
    rows = {r.doc_id: r for r in df.collect()}
    assert rows.keys() == texts.keys()
    for doc, text in texts.items():
        words = _words(text)
        assert (rows[doc].n_words, rows[doc].word_chars) == (len(words), sum(map(len, words)))
        assert rows[doc].base_failed == (len(words) < 50 or 2 * rows[doc].n_repeat_words > len(words))
        assert not (rows[doc].kept and rows[doc].base_failed)


def test_archived_pages(spark, folder):
    want = []
    for page in spark.read.parquet(f"{folder}/pages.parquet").collect():
        payload = (page.html or "").encode()
        refers = 37 if page.html == LONG and page.page_id != 37 else None
        kind = "response" if refers is None else "revisit"
        want.append((page.page_id, len(payload), hashlib.sha1(payload).hexdigest(), kind, refers))
    types = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    assert _result(warc.run_archive_pages(spark, folder), types) == sorted(want)


def test_page_text(spark, folder):
    found = _result(html.run_extract_text(spark, folder), "page_id bigint, url string, text string, n_chars bigint")
    text = {0: SHORT.strip(), 1: LONG.strip(), 2: ""}
    want = [(i, f"http://a.example/{i % 5}", text.get(i % 4, f"é {i}")) for i in range(40)]
    assert found == [(*row, len(row[2])) for row in want]


def test_shards(spark, folder, texts):
    df = shards.run_assign_shards(spark, folder)
    types = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    rows = _result(df, types)
    data = {i: (t or "").encode() for i, t in texts.items()}
    assert [r[:4] for r in rows] == [(i, len(data[i]) + 1, zlib.crc32(data[i]), "bytes") for i in sorted(data)]
    slots, homes = defaultdict(list), defaultdict(set)
    for doc, _, _, _, shard, slot, grown in rows:
        slots[shard].append(slot)
        homes[data[doc]].add(shard)
        assert 0 <= shard < 16 and grown is None
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_packed_pieces(spark, folder, texts):
    df = packing.run_pack_documents(spark, folder)
    names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    assert {n: dict(df.dtypes)[n] for n in names} == {n: "bigint" for n in names}
    own, sequences = defaultdict(list), defaultdict(list)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in texts.items()}
    for r in df.collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        own[r.doc_id].append((r.start, r.length, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert own.keys() == texts.keys()
    for parts, total in [(p, p[0][2]) for p in own.values()] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length, *_ in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == total if total else end <= 4096


def test_severity(spark, folder, texts):
    rows = toxicity.run_severity(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.severity >= 0 and r.toxic in (True, False) for r in rows)
