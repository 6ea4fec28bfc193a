"""Repair of the structure of conversations with the cheapest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.sinks import stored

BLANKS = " \t\n\x0b\x0c\r"
#: Costs of the edits; a truncated turn that stays adds TRUNCATED.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Places in an accepted conversation: before it, after a system turn, after a
#: user turn and after an assistant turn. It may end at the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn with this initial may stand, and the place after it.
_KEEP = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
}
#: The place after a turn that was inserted or given the role that fits.
_FITTED = (USER, USER, ASSISTANT, USER)
_GONE = "x"

Node = tuple[tuple[int, str], ...]  # for each place, the cost to go and the next edit


def _cheapest(options: dict[int, tuple[int, str]]) -> Node:
    """Complete the choices at a node with insertions, which lead to another place of it."""
    best = [options.get(place, (1 << 60, "")) for place in range(4)]
    for _ in range(3):
        best = [min(best[p], (best[_FITTED[p]][0] + INSERT, "I")) for p in range(4)]
    return tuple(best)


END = _cheapest({START: (0, ""), ASSISTANT: (0, "")})


def _node(symbol: str, after: Node) -> Node:
    """The node of a turn followed by the turns of ``after``.

    Of equally cheap edits the alphabetically first is taken. Each edit leads
    to one place only, so that is also the first of all equally cheap audits.
    """
    options = {}
    for place in range(4):
        found = [(DELETE + after[place][0], "D")]
        if symbol != _GONE:
            extra = TRUNCATED if symbol.isupper() else 0
            found.append((REROLE + extra + after[_FITTED[place]][0], "R"))
            if place in (keep := _KEEP.get(symbol.lower(), {})):
                found.append((extra + after[keep[place]][0], "K"))
        options[place] = min(found)
    return _cheapest(options)


def _audit(signature: str, nodes: list[Node]) -> str:
    """The cheapest edits, read off the nodes from the first turn to the end."""
    edits, place, left = [], START, len(signature)
    while True:
        edit = nodes[left][place][1]
        if not edit:
            return "".join(edits)
        edits.append(edit)
        if edit == "K":
            place = _KEEP[signature[left - 1].lower()][place]
        elif edit != "D":
            place = _FITTED[place]
        left -= edit != "I"


def audits(signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits for each signature, given from its last turn to its first.

    The signatures form an automaton that shares equal endings. In sorted order
    the endings that two neighbours share are nodes already there, so each node
    is computed once, and only those of one signature are held at a time.
    """
    nodes, before = [END], ""
    for signature in signatures:
        shared = 0
        for x, y in zip(before, signature):
            if x != y:
                break
            shared += 1
        del nodes[shared + 1 :]
        for symbol in signature[shared:]:
            nodes.append(_node(symbol, nodes[-1]))
        yield nodes[-1][START][0], _audit(signature, nodes)
        before = signature


_STATS = "gaps long, blank long, duplicate long, truncated long, illegal long, signature string"


def _stats(rows: pa.Table) -> pa.Table:
    """One row for each conversation of ``rows``, which hold whole ones in order."""
    turn, present = rows["turn"].to_numpy(), rows["turn"].is_valid().to_numpy()
    turn = np.where(present, turn, 0).astype(np.int64)
    initial = rows["initial"].to_numpy().astype("U1")
    talk = rows["talk"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    starts = np.flatnonzero(np.r_[True, talk[1:] != talk[:-1]])
    number = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(talk)]))
    blank, open_end = (rows[c].to_numpy() for c in ("blank", "open_end"))
    order = np.lexsort((np.arange(len(talk)), rows["key"].to_numpy(), number))
    again = np.zeros(len(talk), bool)
    key = rows["key"].to_numpy()[order]
    again[order[1:]] = (key[1:] == key[:-1]) & (number[order][1:] == number[order][:-1])
    again &= ~blank
    open_end = open_end & ~blank & ~again
    inside = np.r_[False, number[1:] == number[:-1]]
    legal = np.isin(np.char.add(np.r_[[""], initial[:-1]], initial), ["su", "ua", "au"])
    new_turn = present & ~(inside & np.r_[False, (turn[1:] == turn[:-1]) & present[:-1]])
    least = np.minimum.reduceat(np.where(present, turn, np.iinfo(np.int64).max), starts)
    most = np.maximum.reduceat(np.where(present, turn, np.iinfo(np.int64).min), starts)
    turns = np.add.reduceat(new_turn.astype(np.int64), starts)
    letters = np.where(np.isin(initial, ["s", "u", "a"]), initial, "o")
    letters = np.where(open_end, np.char.upper(letters), letters)
    written = "".join(np.where(blank | again, _GONE, letters)[::-1].tolist())
    ends = (len(talk) - np.r_[starts, len(talk)]).tolist()
    counted = {
        name: np.add.reduceat(found.astype(np.int64), starts)
        for name, found in (
            ("blank", blank),
            ("duplicate", again),
            ("truncated", open_end),
            ("illegal", inside & ~legal),
        )
    }
    return pa.table(
        {
            "talk": rows["talk"].take(pa.array(starts)),
            "gaps": np.where(turns > 0, most - least + 1 - turns, 0),
            **counted,
            "signature": [written[j:i] for i, j in zip(ends, ends[1:])],
        }
    )


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        talk = batch.column("talk").dictionary_encode(null_encoding="encode").indices.to_numpy()
        changes = np.flatnonzero(talk[1:] != talk[:-1]) + 1
        last = int(changes[-1]) if len(changes) else 0
        if waiting and not last and waiting[-1].column("talk")[-1] != batch.column("talk")[0]:
            yield from _stats(pa.Table.from_batches(waiting)).to_batches()
            waiting = []
        if last:
            waiting.append(batch.slice(0, last))
            yield from _stats(pa.Table.from_batches(waiting)).to_batches()
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield from _stats(pa.Table.from_batches(waiting)).to_batches()


def _turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The columns that matter, and ``key``, which stands for role and text."""
    return turns.select(
        F.col(f"`{id_col}`").alias("talk"),
        F.col(f"`{turn_col}`").cast("long").alias("turn"),
        F.coalesce(F.col(f"`{role_col}`").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
    ).withColumn("key", F.xxhash64("role", "text"))


def audit_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Faults of every conversation, and the cheapest edits that repair it.

    A repaired conversation is empty, or user and assistant turns in pairs,
    after one system turn at most. Roles are told apart by their initials. The
    edits are, per turn, K (keep), R (change the role to user or assistant) and D
    (delete; a must for blank and repeated turns), and I (insert an empty user
    or assistant turn). See REROLE and its neighbours for their costs. Of
    equally cheap audits the alphabetically first is taken.

    Turns are read in order (null turns first; turns of one number by role and
    a hash of the text). A turn's first fault counts: ``blank``, ``duplicate``
    (role and text were there before) or ``truncated`` (no full stop, question
    or exclamation mark at the end). ``illegal`` counts neighbours whose roles
    can't follow each other, ``gaps`` the missing turn numbers. Null roles and
    texts count as empty. Other columns are ignored. ``conversations`` may name
    ids (in ``id_col``) to report even if no turn is left of them.

    Each conversation becomes a signature of one letter a turn. Different
    signatures are sorted from their ends, so that all conversations share the
    work on equal endings. Texts are not shuffled; a task holds the letters and
    hashes of one conversation, never its texts.

    Returns ``id_col``, ``gaps``, ``blank``, ``duplicate``, ``truncated``,
    ``illegal``, ``cost`` and ``audit`` (a letter for each edit).
    """
    rows = _turns(turns, id_col, turn_col, role_col, text_col)
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    codes = rows.select(
        "talk",
        "turn",
        "role",
        "key",
        F.substring("role", 1, 1).alias("initial"),
        (end == "").alias("blank"),
        (~end.isin(".", "!", "?")).alias("open_end"),
    )
    kind = rows.schema["talk"].dataType.simpleString()
    ordered = codes.repartition("talk").sortWithinPartitions("talk", "turn", "role", "key").drop("role")
    stats = ordered.mapInArrow(_by_conversation, f"talk {kind}, {_STATS}")
    if conversations is not None:
        known = conversations.select(F.col(f"`{id_col}`").alias("known")).distinct()
        stats = known.join(stats, known["known"].eqNullSafe(stats["talk"]), "left").select(
            F.col("known").alias("talk"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in stats.columns[1:-1]],
            F.coalesce("signature", F.lit("")).alias("signature"),
        )
    stats, _ = stored(stats, "conversations")

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[str]] = []

        def signatures() -> Iterator[str]:
            for batch in batches:
                waiting.append(batch.column("signature").to_pylist())
                yield from waiting[-1]

        found: list[tuple[int, str]] = []
        for audit in audits(signatures()):
            found.append(audit)
            if len(found) == len(waiting[0]):
                costs, audit_texts = zip(*found)
                yield pa.record_batch(
                    [pa.array(waiting.pop(0)), pa.array(costs, pa.int64()), pa.array(audit_texts)],
                    ["signature", "cost", "audit"],
                )
                found = []

    distinct = stats.select("signature").distinct().orderBy("signature")
    repairs, _ = stored(distinct.mapInArrow(edits, "signature string, cost long, audit string"), "audits")
    return stats.join(repairs, "signature").select(
        F.col("talk").alias(id_col), *stats.columns[1:-1], "cost", "audit"
    )


def _edited(rows: Iterator[dict], audit: str) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of every turn that is left or new."""
    place = START
    for edit in audit:
        role, text = "", ""
        if edit != "I":
            turn = next(rows)
            role, text = turn["role"], turn["text"]
        if edit == "D":
            continue
        if edit == "K":
            place = _KEEP[role[:1]][place]
        else:
            place = _FITTED[place]
            role = "user" if place == USER else "assistant"
        yield edit, role, text


def _with_audits(rows: DataFrame, audits: DataFrame, id_col: str) -> DataFrame:
    """Each conversation's audit, followed by its turns in order."""
    heads = audits.withColumnRenamed(id_col, "talk").withColumn("head", F.lit(True))
    both = heads.unionByName(rows.withColumn("head", F.lit(False)), allowMissingColumns=True)
    return both.repartition("talk").sortWithinPartitions("talk", F.desc("head"), "turn", "role", "key")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[tuple[str, str, str]]]]:
    """Each head with its conversation's edited turns, which are read as they are taken."""

    def read() -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                yield from batch.slice(start, 256).to_pylist()

    rows = read()
    for head in rows:
        # The last edits may be deletions: taking all edited turns reads past them too.
        yield head, _edited(rows, head["audit"])


def repair_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The turns of every conversation after the edits of `audit_conversations`.

    Returns ``id_col``, ``place`` (from 0), ``role``, ``text`` and ``edit``.
    """
    columns = id_col, turn_col, role_col, text_col
    found = audit_conversations(turns, None, *columns).select(f"`{id_col}`", "audit")
    rows = _turns(turns, *columns)
    kind = rows.schema["talk"].dataType.simpleString()

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head, edited in _conversations(batches):
            part = []
            for place, (edit, role, text) in enumerate(edited):
                part.append((head["talk"], place, role, text, edit))
                if len(part) == 256:
                    yield _records(part, head_type)
                    part = []
            if part:
                yield _records(part, head_type)

    head_type = found.limit(0).toArrow().schema.field(0).type
    out = _with_audits(rows, found, id_col).mapInArrow(
        repaired, f"talk {kind}, place long, role string, text string, edit string"
    )
    return out.withColumnRenamed("talk", id_col)


def _records(rows: list[tuple], talk: pa.DataType) -> pa.RecordBatch:
    types = talk, pa.int64(), pa.string(), pa.string(), pa.string()
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
    return pa.record_batch(columns, ["talk", "place", "role", "text", "edit"])


def repaired_digests(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """`audit_conversations` with ``repaired_sha256``, a digest of the repaired
    turns as ``role:text`` lines. Texts are hashed as they stream past, so a
    conversation of any length needs no memory for them."""
    columns = id_col, turn_col, role_col, text_col
    found = audit_conversations(turns, conversations, *columns)
    heads = _with_audits(_turns(turns, *columns), found, id_col)
    names = [c for c in found.columns if c != id_col]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = []
        for head, edited in _conversations(batches):
            digest = hashlib.sha256()
            for place, (_, role, text) in enumerate(edited):
                digest.update(f"{'\n' if place else ''}{role}:{text}".encode())
            part.append({c: head[c] for c in ("talk", *names)} | {"repaired_sha256": digest.hexdigest()})
            if len(part) == 1000:
                yield pa.RecordBatch.from_pylist(part, schema)
                part = []
        if part:
            yield pa.RecordBatch.from_pylist(part, schema)

    stored_types = found.limit(0).toArrow().schema
    schema = pa.schema(
        [
            ("talk", stored_types.field(id_col).type),
            *[(c, stored_types.field(c).type) for c in names],
            ("repaired_sha256", pa.string()),
        ]
    )
    out = ", ".join(f"{c} {found.schema[c].dataType.simpleString()}" for c in names)
    kind = found.schema[id_col].dataType.simpleString()
    result = heads.mapInArrow(digests, f"talk {kind}, {out}, repaired_sha256 string")
    return result.withColumnRenamed("talk", id_col)
