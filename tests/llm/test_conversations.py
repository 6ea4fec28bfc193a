"""Repair of conversations against all possible edits."""

import random
import re
from hashlib import sha256
from itertools import product

from contrail.llm.conversations import audit_conversations, repair_conversations, repaired_digests

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def _faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        if not bare:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _best(turns):
    """The cheapest edits of a few turns, found by trying all."""
    new = [(), ("user",), ("assistant",), ("user", "assistant")]
    options = []
    for (role, text), fault in zip(turns, _faults(turns)):
        found = [(4, "D", ())]
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            found.append((extra, "K", ((role, text),)))
            found += [(3 + extra, "R", ((r, text),)) for r in ("user", "assistant")]
        options.append(found)
    best = None
    for added in product(new, repeat=len(turns) + 1):
        for chosen in product(*options):
            cost, audit, out = 3 * sum(map(len, added)), "", []
            for i, roles in enumerate(added):
                audit += "I" * len(roles)
                out += [(r, "") for r in roles]
                if i < len(turns):
                    cost += chosen[i][0]
                    audit += chosen[i][1]
                    out += chosen[i][2]
            initials = "".join(r[:1] or "-" for r, _ in out)
            if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, out
    return best


def _conversations():
    # Made-up turns: short texts, many of them blank, repeated or without an end.
    r = random.Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    texts = ["Yes.", "No!\n", "Why?", "and then", " \t", "", "ü", "ok.", "b.", "c?"]
    return {
        i: [(r.choice(roles), r.choice(texts)) for _ in range(r.randrange(1, 4))] for i in range(150)
    }


def test_audits_are_the_cheapest_of_all_edits(spark):
    talks = _conversations()
    rows = [(i, 2 * t, *turn, "clash") for i, turns in talks.items() for t, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    known = spark.createDataFrame([(i,) for i in [*talks, 999]], "conv_id long")
    found = {r.conv_id: r for r in repaired_digests(turns, known).collect()}
    assert found.keys() == talks.keys() | {999}
    empty = found.pop(999)
    assert (empty.cost, empty.audit, empty.repaired_sha256) == (0, "", sha256(b"").hexdigest())
    repaired = {i: [] for i in talks}
    for r in repair_conversations(turns).orderBy("conv_id", "place").collect():
        repaired[r.conv_id].append((r.role, r.text))
    for i, r in found.items():
        cost, audit, out = _best(talks[i])
        faults = _faults(talks[i])
        initials = [role[:1] for role, _ in talks[i]]
        assert (r.cost, r.audit) == (cost, audit), talks[i]
        assert repaired[i] == out
        assert r.repaired_sha256 == sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")
        ]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.gaps == len(talks[i]) - 1


def test_odd_conversations(spark):
    # Made-up turns: nulls, repeated numbers, a very long text and a very long conversation.
    rows = [
        (1, None, "user", "first.", ""),
        (1, 7, "assistant", "last.", ""),
        (1, 3, None, None, ""),
        (2, None, "user", "Hi!", ""),
        (None, 1, "user", "no id.", ""),
        (None, 1, "assistant", "none. " * 100_000, ""),
    ]
    rows += [(3, i, "ua"[i % 2] + "x", f"{i}.", "") for i in range(30_000)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r.conv_id: r for r in audit_conversations(turns).collect()}
    assert (found[1].gaps, found[1].blank, found[1].audit) == (3, 1, "KDK")
    assert (found[2].gaps, found[2].cost, found[2].audit) == (0, 3, "KI")
    assert sorted(found[None].audit) == ["K", "K"] or found[None].cost > 0
    assert found[3].audit == "K" * 30_000 and found[3].cost == found[3].gaps == 0
    assert audit_conversations(turns.limit(0)).count() == 0
    assert repair_conversations(turns).count() > 30_000
