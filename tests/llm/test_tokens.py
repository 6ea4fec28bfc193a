"""Token counts with their cache, and the alignment of two tokenizers."""

import os
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from contrail.llm import alignment
from contrail.llm.token_counts import run_count_tokens, tokenizer_version, with_token_counts
from tests.llm.corpus import documents, frame

#: Made up: special tokens as text, bytes without a piece, a space mark, long words.
ODD = ["<s> a </s><|endoftext|>", "\x00 \x7f", "a▁b", "日本語の文 🙂", "  two  ", "x" * 5000, "<0x41>", "é́"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_equal_the_library_and_are_encoded_once(spark, tmp_dir, name):
    path = _file(name)
    docs = frame(spark, documents() + [(1000 + i, t, None, None, "clash", 1, "clash") for i, t in enumerate(ODD)])
    if name.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        tokenizer = Tokenizer.from_file(path)

        def encode(text):
            return tokenizer.encode(text, add_special_tokens=False).ids

    folder = f"{tmp_dir}/version={tokenizer_version(path)}"
    first = with_token_counts(docs.where("doc_id < 40"), path, tmp_dir)
    seen = {r.text for r in first.collect()}
    assert spark.read.parquet(folder).count() == len(seen)
    # A count that no tokenizer gives shows that later runs read the cache.
    spark.createDataFrame(
        [(bytearray(sha256(b"from the cache").digest()), 99)], "digest binary, n_tokens long"
    ).write.mode("append").parquet(folder)
    more = docs.union(spark.createDataFrame([(5000, "from the cache", "", "", "", 1, "")], docs.schema))
    found = with_token_counts(more, path, tmp_dir)
    assert found.columns == [*docs.columns, "n_bytes", "n_tokens"]
    rows = found.collect()
    assert len(rows) == docs.count() + 1
    for r in rows:
        wanted = 99 if r.doc_id == 5000 else len(encode(r.text or ""))
        assert (r.n_bytes, r.n_tokens) == (len((r.text or "").encode()), wanted)
    assert spark.read.parquet(folder).count() == len({r.text or "" for r in rows})
    assert with_token_counts(docs.limit(0), path, tmp_dir).count() == 0


def test_counted_documents(spark, tmp_dir):
    texts = [(1, "word " * 5000), (2, "word"), (3, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    found = run_count_tokens(spark, tmp_dir)
    assert found.dtypes == [
        ("doc_id", "bigint"),
        ("n_bytes", "bigint"),
        ("n_tokens", "bigint"),
        ("over_limit", "boolean"),
    ]
    assert sorted((r.doc_id, r.n_bytes, r.over_limit) for r in found.collect()) == [
        (1, 25000, True),
        (2, 4, False),
        (3, 0, False),
    ]


def _brute(text, first, second):
    """Groups and links of one text, by comparing the byte ranges of all tokens."""
    a, b = (
        [(i, v.data[i]) for i in v.encode([text])[0]] if text else [] for v in (first, second)
    )
    whole = b" " + (text or "").encode()
    if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return [], [], "", []

    def ranges(tokens):
        at, out = 0, []
        for i, data in tokens:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    a, b = ranges(a), ranges(b)
    links = [(i, j) for i, s, e in a for j, u, v in b if s < v and u < e]
    groups, start = [], 0
    for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
        own = [",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in (a, b)]
        groups.append("|".join(own))
        start = cut
    return a, b, ";".join(groups), links


def test_alignment_equals_brute_force(spark, tmp_dir, monkeypatch):
    texts = [r[1] for r in documents() if len(r[1] or "") < 3000] + [o for o in ODD if len(o) < 999]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    vocabularies = [alignment.load_vocabulary(_file(n)) for n in (alignment.FIRST, alignment.SECOND)]
    expected = {i: _brute(t, *vocabularies) for i, t in enumerate(texts)}
    holders = defaultdict(set)
    for i, (*_, links) in expected.items():
        for pair in links:
            holders[pair].add(i)
    top = defaultdict(int)
    for (a, _), found in holders.items():
        top[a] = max(top[a], len(found))
    wanted = []
    for i, (a, b, groups, links) in expected.items():
        counts = [len(holders[pair]) for pair in links]
        best = sum(n == top[a] for n, (a, _) in zip(counts, links))
        digest = sha256(groups.encode()).hexdigest() if groups else ""
        n_groups = groups.count(";") + 1 if groups else 0
        wanted.append((i, len(a), len(b), n_groups, len(links), best, sum(counts), digest))
    assert sum(w[1] > alignment.RUN_TOKENS for w in wanted) > 20
    for most in (alignment.BROADCAST_PAIRS, 0):
        monkeypatch.setattr(alignment, "BROADCAST_PAIRS", most)
        found = alignment.run_align_tokens(spark, tmp_dir)
        assert [c for c, _ in found.dtypes] == [
            "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
        ]
        assert {kind for _, kind in found.dtypes[:-1]} == {"bigint"}
        assert sorted(map(tuple, found.collect())) == wanted


def test_aligned_rows_keep_their_columns(spark):
    docs = frame(spark).withColumn("pairs", F.lit("clash"))
    paths = [_file(n) for n in (alignment.FIRST, alignment.SECOND)]
    aligned = alignment.align_tokens(docs, *paths)
    assert aligned.columns == [*docs.columns, "n_a", "n_b", "n_groups", "n_links", "groups"]
    long = aligned.where("length(text) > 100000").first()
    assert sum(p.n for p in long.pairs) == long.n_links >= max(long.n_a, long.n_b)
    assert alignment.align_tokens(docs.limit(0), *paths).count() == 0
