"""Training sequences of fixed length, packed under several limits at once."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from contrail.llm.textbatch import (
    BLANK_WORDS_LOWER,
    SLICE_BYTES,
    by_size,
    hash_spans,
    split_words,
)

TOKENIZER = "word_bpe_49k.json"
#: Id put after every example.
END_ID = 2
#: Pieces that a task chooses from; it packs until half of them are left, or
#: until they no longer fill a sequence.
POOL = 512
#: Words whose ids a worker remembers.
KNOWN_WORDS = 1_000_000

_END = END_ID.to_bytes(4, "little")
_PIECE = (
    "start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)
_PIECE_COLUMNS = [
    (name, pa.binary() if kind == "binary" else pa.int64())
    for name, kind in (column.split() for column in _PIECE.split(", "))
]


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 4096  # as many as there are tokens: no limit of its own unless set
    loss_tokens: int = 4096


@dataclass
class Piece:
    row: int
    start: int
    ids: bytes  # little-endian unsigned 32-bit
    doc_tokens: int
    prompt: int  # leading ids of the example that bear no loss

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    @property
    def loss(self) -> int:
        return max(0, self.start + self.length - max(self.start, self.prompt))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: 4 * length], self.ids[4 * length :]
        return (
            Piece(self.row, self.start, head, self.doc_tokens, self.prompt),
            Piece(self.row, self.start + length, tail, self.doc_tokens, self.prompt),
        )


class WordIds:
    """Ids of whole texts, word by word, for a tokenizer that drops white space.

    No token spans white space, so a text's ids are those of its words in
    turn. Each distinct word of a batch is looked up once, and words seen
    before are remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Words of letters only have one word end each, so they can go in one text."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):
            return self._encode(words)
        data = ids.tobytes()
        cuts = (4 * ends).tolist()
        return [data[i:j] for i, j in zip([0, *cuts], cuts)]

    def _learn(self, words: list[bytes]) -> None:
        """Add new words. A full stop or comma after a letter or digit is a token of its own."""
        stems = {w: w[:-1] for w in words if w[-1:] in (b".", b",") and w[-2:-1].isalnum()}
        single = list({stems.get(w, w) for w in words} | {b".", b","} - self.known.keys())
        texts = [w.decode("utf-8", "replace") for w in single]
        letters = [i for i, t in enumerate(texts) if t.isalpha()]
        others = [i for i, t in enumerate(texts) if not t.isalpha()]
        for k in range(0, len(letters), 1000):
            part = letters[k : k + 1000]
            found = self._encode_letters([texts[i] for i in part])
            self.known.update(zip([single[i] for i in part], found))
        self.known.update(
            zip([single[i] for i in others], self._encode([texts[i] for i in others]))
        )
        self.known.update((w, self.known[s] + self.known[w[-1:]]) for w, s in stems.items())

    def __call__(self, texts: list[bytes | None]) -> list[bytes]:
        # "<|" may open a special token, which is matched before the case is folded.
        special = {i for i, t in enumerate(texts) if t and b"<|" in t}
        words = split_words(
            [None if i in special else t for i, t in enumerate(texts)], BLANK_WORDS_LOWER
        )
        _, index, place = np.unique(
            hash_spans(words.joined, words.start, words.end), return_index=True, return_inverse=True
        )
        joined = words.joined.tobytes()
        spans = zip(words.start[index].tolist(), words.end[index].tolist())
        distinct = [joined[i:j] for i, j in spans]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn([w for w in distinct if w not in self.known])
        ids = [self.known[w] for w in distinct]
        flat = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        lengths = sizes[place]
        after = np.cumsum(lengths)
        shift = (np.cumsum(sizes) - sizes)[place] - (after - lengths)
        out = flat[np.repeat(shift, lengths) + np.arange(len(shift) and after[-1])].tobytes()
        edges = (4 * np.concatenate([[0], after])[words.first]).tolist()
        found = [out[i:j] for i, j in zip(edges, edges[1:])]
        for i in special:
            found[i] = self._encode([texts[i].decode("utf-8", "replace")])[0]
        return found


_tokenizers: dict[str, WordIds] = {}


def _word_ids(path: str) -> WordIds:
    """One tokenizer per worker process and file."""
    if path not in _tokenizers:
        _tokenizers[path] = WordIds(path)
    return _tokenizers[path]


class Packer:
    """Fills one sequence after another from a pool of pieces."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.pool: list[Piece] = []
        self.tokens = self.loss = 0  # of the pool

    def ready(self) -> bool:
        """Whether there is a choice of pieces, and enough to reach a limit."""
        return len(self.pool) >= POOL and (
            self.tokens >= self.limits.tokens
            or self.loss >= self.limits.loss_tokens
            or len(self.pool) >= self.limits.segments
        )

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a piece; yields the sequences that it fills on its own."""
        whole = min(self.limits.tokens, self.limits.loss_tokens)
        while piece.length > whole:
            head, piece = piece.cut(whole)
            yield [head]
        self.pool.append(piece)
        self.tokens += piece.length
        self.loss += piece.loss

    def pack(self, leave: int) -> Iterator[list[Piece]]:
        """Fill sequences until at most ``leave`` pieces wait.

        Unless all are to be packed, it also stops when the waiting pieces are
        too few to reach a limit, so that no sequence stays short.

        The next piece of a sequence is the one that fits whose demand (tokens,
        segments, tokens with loss) has the largest dot product with the room
        left, all as shares of their limits. When none fits, the largest is cut
        to fill the sequence.
        """
        caps = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        demand = np.array([[p.length, 1, p.loss] for p in self.pool], float).reshape(-1, 3) / caps
        waiting = np.ones(len(self.pool), bool)
        while waiting.sum() > leave:
            if leave and demand[waiting].sum(axis=0).max() < 1 - 1e-9:
                break
            room, chosen = np.ones(3), []
            while room.min() > 1e-9 and waiting.any():
                fits = waiting & (demand <= room + 1e-9).all(axis=1)
                score = np.where(fits if fits.any() else waiting, demand @ room, -1.0)
                best = int(np.argmax(score))
                if fits[best]:
                    chosen.append(self.pool[best])
                    waiting[best] = False
                    room = room - demand[best]
                    continue
                length = round(min(room[0] * caps[0], room[2] * caps[2]))
                if length > 0:
                    head, tail = self.pool[best].cut(length)
                    chosen.append(head)
                    self.pool[best] = tail
                    demand[best] = np.array([tail.length, 1, tail.loss]) / caps
                break
            yield chosen
        self.pool = [p for p, w in zip(self.pool, waiting) if w]
        self.tokens = sum(p.length for p in self.pool)
        self.loss = sum(p.loss for p in self.pool)

    def finish(self) -> Iterator[list[Piece]]:
        """Pack the rest. Sequences that stay short are cut into parts whose
        lengths are powers of two, which need no padding."""
        for pieces in self.pack(leave=0):
            total = sum(p.length for p in pieces)
            while total and total != self.limits.tokens:
                size = 1 << (total.bit_length() - 1)
                part, pieces = _split(pieces, size)
                yield part
                total -= size
            if total:
                yield pieces


def _split(pieces: list[Piece], length: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces of the first ``length`` ids, and the rest."""
    part = []
    for i, piece in enumerate(pieces):
        if piece.length >= length:
            head, tail = piece.cut(length)
            return [*part, head], [*([tail] if tail.length else []), *pieces[i + 1 :]]
        part.append(piece)
        length -= piece.length
    return part, []


def pack_examples(
    docs: DataFrame,
    tokenizer: str,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenize every example and pack it into training sequences.

    A sequence is limited in tokens, in segments and in tokens that bear loss.
    An example is its prompt (if ``prompt_col`` is given; its tokens bear no
    loss), its text and END_ID. ``tokenizer`` is the path of a tokenizers file
    that every executor can read, of a kind that drops white space. Examples
    longer than a sequence are cut, others only to fill a sequence.

    Each task packs the documents it reads, from a pool of bounded size, so
    nothing is shuffled and only a task's last sequence can be short; that one
    is cut at powers of two. Sequence ids hold the task's partition in the
    upper half.

    Returns one row per piece: ``doc_id`` as stored, ``start`` (ids of the
    example before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. A null or empty text is END_ID alone.
    """
    text = F.col(f"`{text_col}`").cast("binary").alias("text")
    prompt = F.col(f"`{prompt_col}`") if prompt_col else F.lit(None)
    rows = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), text, prompt.cast("binary").alias("prompt")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = _word_ids(tokenizer), Packer(limits)
        sequence = TaskContext.get().partitionId() << 32
        ready: list[list[Piece]] = []
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            prompts = batch.column("prompt").to_pylist()
            at = 0
            for part in by_size(batch.column("text"), 4 * SLICE_BYTES):
                heads = encode(prompts[at : at + len(part)])
                for row, head, body in zip(ids[at:], heads, encode(part)):
                    whole = head + body + _END
                    piece = Piece(row, 0, whole, len(whole) // 4, len(head) // 4)
                    ready.extend(packer.add(piece))
                    if packer.ready():
                        ready.extend(packer.pack(leave=POOL // 2))
                at += len(part)
                yield _records(ready, sequence, types)
                sequence += len(ready)
                ready = []
        yield _records(list(packer.finish()), sequence, types)

    types = pa.schema(
        [("doc_id", to_arrow_type(rows.schema["doc_id"].dataType)), *_PIECE_COLUMNS]
    )
    return rows.mapInArrow(pack, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_PIECE}")


def _records(sequences: list[list[Piece]], first: int, schema: pa.Schema) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in schema]
    for sequence, pieces in enumerate(sequences, first):
        offset = 0
        for p in pieces:
            crc = zlib.crc32(p.ids)
            values = (p.row, p.start, p.length, p.ids, crc, p.doc_tokens, sequence, offset)
            for column, value in zip(columns, values):
                column.append(value)
            offset += p.length
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
    )


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens, one row per piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).drop("ids")
