import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from contrail.llm.components import components
from contrail.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_links
from tests.llm.corpus import documents, frame


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """Component number of each fingerprint, by comparing all pairs."""
    prints = sorted(set(prints))
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_groups_equal_all_pairs(spark):
    rows = [(r[0], _fingerprint(r[1])) for r in documents()]
    label = _groups([p for _, p in rows])
    least = {}
    for i, p in rows:
        if i is not None:
            least[label[p]] = min(i, least.get(label[p], i))
    got = near_duplicate_groups(frame(spark)).collect()
    want = sorted((str(i), p, str(least.get(label[p]))) for i, p in rows)
    assert sorted((str(r.doc_id), r.fp % (1 << 64), str(r.component_id)) for r in got) == want


def test_links_keep_dense_and_sparse_groups_connected(spark):
    r = random.Random(2)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        p = r.getrandbits(64)
        for _ in range(8):
            prints.add(p)
            for bit in r.sample(range(64), r.randrange(1, 6)):
                p ^= 1 << bit
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 4)
    found = {r.node % (1 << 64): r.label for r in components(links).collect()}
    label = _groups(prints)
    groups = {}
    for p in prints:
        groups.setdefault(label[p], set()).add(found.get(p, f"alone {p}"))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)
    with pytest.raises(ValueError):
        near_links(links.select(F.col("a").alias("fp")), 3)


def test_one_document_of_each_group_stays(spark):
    near = " ".join(f"n{i}" for i in range(400))
    rows = [(None, near), (None, near + " end"), (-1, "one text"), (-1, "quite another matter")]
    rows = documents() + [(i, t, "en", None, "", 1, "") for i, t in rows]
    docs = frame(spark, rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in near_duplicate_groups(docs).collect()}
    label = _groups([_fingerprint(r[1]) for r in rows])
    found = kept.collect()
    assert sorted(label[_fingerprint(r.text)] for r in found) == sorted(set(label.values()))
    assert {r.doc_id for r in found} == groups
    assert drop_near_duplicates(docs.limit(0)).count() == 0
