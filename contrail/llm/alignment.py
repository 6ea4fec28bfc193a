"""Alignment of the tokens that two tokenizers make of the same text."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from contrail.llm.rows import packed, unpacked
from contrail.llm.textbatch import SLICE_BYTES, by_size, hash_spans
from contrail.sources.sinks import stored

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A document with more tokens of the first kind advances in several places at once.
RUN_TOKENS = 64
#: Linked id pairs that are sent to every executor, at most (about 200 MB there).
BROADCAST_PAIRS = 4_000_000
#: Words whose ids a worker remembers, and their longest size.
KNOWN_WORDS, WORD_BYTES = 100_000, 64
#: New words that are encoded as one text.
JOINED_WORDS = 500
#: Ids of a vocabulary are below this.
_IDS = 1 << 20

_ALIGNED = (
    "struct<n_a: long, n_b: long, n_groups: long, n_links: long, groups: string,"
    " pairs: array<struct<a: int, b: int, n: int>>>"
)


@dataclass
class Vocabulary:
    """A tokenizer with the bytes that each of its ids stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    data: list[bytes]

    def __post_init__(self):
        self.size = np.fromiter(map(len, self.data), np.int64, len(self.data))
        if len(self.data) > _IDS:
            raise ValueError(f"vocabularies of more than {_IDS} ids are not supported")


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones
    stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE of the tokenizers library (.json) or a sentencepiece model.

    Both encode texts as if a space came first, without special tokens; the
    strings of special tokens inside texts are plain text.
    """
    if path.endswith(".model"):
        pieces = SentencePieceProcessor(model_file=path)
        data = [
            bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
        ]
        return Vocabulary(lambda texts: pieces.encode(texts, num_threads=1), data)
    # Spark runs a task on every core; threads of the library's own only cost memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    letters = _byte_letters()
    entries = tokenizer.get_vocab(with_added_tokens=True)
    data = [b""] * (max(entries.values()) + 1)
    for token, i in entries.items():
        data[i] = bytes(letters[c] for c in token) if letters.keys() >= set(token) else token.encode()

    def encode(texts: list[str]) -> list[list[int]]:
        found = tokenizer.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)
        return [e.ids for e in found]

    return Vocabulary(encode, data)


@dataclass
class Tokens:
    """The tokens of several texts in turn, with the byte where each one ends."""

    ids: np.ndarray
    end: np.ndarray
    first: np.ndarray  # text i has the tokens first[i] to first[i + 1]


def _word_starts(blob: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens: at their starts, and
    before a space that follows a letter or sign and isn't the text's last byte.

    No token of either kind goes on behind such a place. Spaces after white
    space belong to what is before them. Of non-ASCII characters only those of
    two bytes from U+00C0 on are looked at, as none of them is white space.
    """
    before, lead = np.r_[0, blob][:-1], np.r_[0, 0, blob][:-2]
    sign = (before > 0x20) & (before < 0x7F) | (before >= 0x80) & (lead >= 0xC3) & (lead < 0xE0)
    starts = (blob == 0x20) & sign
    starts[np.append(first[1:], len(blob))[: len(first)] - 1] = False
    starts[first] = True
    return np.flatnonzero(starts)


class Words:
    """Ids and sizes of the tokens of single words, which start with a space.

    Each distinct word of a slice is encoded once, and short ones are remembered.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[bytes, bytes | None] = {}

    def _encode(self, runs: list[list[bytes]]) -> dict[bytes, bytes | None]:
        """Encode each run of words as one text and deal its ids to the words."""
        texts, found, again = [b"".join(run) for run in runs], {}, []
        encoded = self.vocabulary.encode([t[1:].decode("utf-8", "replace") for t in texts])
        for run, text, own in zip(runs, texts, encoded):
            if b"".join(map(self.vocabulary.data.__getitem__, own)) != text:
                again += [[word] for word in run if len(run) > 1]
                found.update(dict.fromkeys(run))
                continue
            ids = np.array(own, "<i4")
            ends = np.cumsum(np.fromiter(map(len, run), np.int64, len(run)))
            cuts = (4 * np.searchsorted(np.cumsum(self.vocabulary.size[ids]), ends) + 4).tolist()
            data = ids.tobytes()
            found.update((w, data[i:j]) for w, i, j in zip(run, [0, *cuts], cuts))
        return found | self._encode(again) if again else found

    def _runs(self, words: list[bytes]) -> list[list[bytes]]:
        """Words that end in a letter or sign have the same tokens in one text."""
        plain = [w for w in words if 0x20 < w[-1] < 0x7F]
        runs = [[w] for w in words if not 0x20 < w[-1] < 0x7F]
        return runs + [plain[i : i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]

    def __call__(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word, or None if their bytes aren't those of the word."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        found = self._encode(self._runs(new))
        self.known.update((w, ids) for w, ids in found.items() if len(w) <= WORD_BYTES)
        return [found[w] if w in found else self.known[w] for w in words]


def _tokens(
    ids: list[bytes | None], word: np.ndarray, first: np.ndarray, vocabulary: Vocabulary
) -> Tokens:
    """The tokens of texts whose words are ``word`` (numbers into ``ids``)."""
    flat = np.frombuffer(b"".join(i or b"" for i in ids), "<i4").astype(np.int64)
    sizes = np.fromiter((len(i or b"") // 4 for i in ids), np.int64, len(ids))
    lengths = sizes[word]
    after = np.concatenate([[0], np.cumsum(lengths)])
    shift = (np.cumsum(sizes) - sizes)[word] - after[:-1]
    own = flat[np.repeat(shift, lengths) + np.arange(after[-1])]
    return Tokens(own, np.cumsum(vocabulary.size[own]), after[first])


def merge(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between overlapping tokens, and the tokens at which both sides end.

    Every text has a pointer into its ``a`` tokens and one into its ``b``
    tokens, and all texts advance together: a step links the two tokens that
    each text points to, then moves on from the one that ends first, or from
    both if they end at the same byte, which is a cut. Texts that reach their
    end leave the state. A long text is in it several times, once for each run
    of RUN_TOKENS tokens; the links of a token belong to the run it is in.

    Both sides must cover the same bytes. Returns the linked tokens of ``a``
    and ``b`` (with repeats, in no order) and the tokens before the cuts.
    """
    runs = -(-np.diff(a.first) // RUN_TOKENS)
    number = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    at_a = np.repeat(a.first[:-1], runs) + RUN_TOKENS * number
    stop = np.minimum(at_a + RUN_TOKENS, np.repeat(a.first[1:], runs))
    before = np.concatenate([[0], a.end])[at_a]
    at_b = np.searchsorted(b.end, before, side="right")
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(at_a):
        links_a.append(at_a)
        links_b.append(at_b)
        end_a, end_b = a.end[at_a], b.end[at_b]
        both = end_a == end_b
        cuts_a.append(at_a[both])
        cuts_b.append(at_b[both])
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        going = at_a < stop
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
    none = np.zeros(0, np.int64)
    linked = np.concatenate([none, *links_a]), np.concatenate([none, *links_b])
    return *linked, np.sort(np.concatenate([none, *cuts_a])), np.sort(np.concatenate([none, *cuts_b]))


class Aligner:
    """Aligns the tokens of two vocabularies, text by text."""

    def __init__(self, first: str, second: str):
        self.a, self.b = load_vocabulary(first), load_vocabulary(second)
        self.words_a, self.words_b = Words(self.a), Words(self.b)
        self.size = max(len(self.a.data), len(self.b.data))
        self.written = [b"%d%c" % (i, mark) for mark in b",|;" for i in range(self.size)]

    def _encode(self, texts: list[bytes | None]) -> tuple[Tokens, Tokens]:
        """The tokens of both sides; none where one doesn't give the text's own bytes."""
        sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        joined = b"".join(b" " + t for t in texts if t)
        start = _word_starts(np.frombuffer(joined, np.uint8), edges[:-1][sizes > 0])
        end = np.append(start[1:], len(joined))[: len(start)]
        hashes = hash_spans(np.frombuffer(joined, np.uint8), start, end)
        _, index, word = np.unique(hashes, return_index=True, return_inverse=True)
        distinct = [joined[i:j] for i, j in zip(start[index].tolist(), end[index].tolist())]
        ids = self.words_a(distinct), self.words_b(distinct)
        text = np.searchsorted(edges, start, side="right") - 1
        wrong = np.array([x is None or y is None for x, y in zip(*ids)], bool)[word]
        kept = ~np.isin(text, text[wrong])
        first = np.searchsorted(text[kept], np.arange(len(texts) + 1))
        return tuple(_tokens(i, word[kept], first, v) for i, v in zip(ids, (self.a, self.b)))

    def _groups(self, a: Tokens, b: Tokens, cuts_a: np.ndarray, cuts_b: np.ndarray) -> list[bytes]:
        """The groups of each text: ids before ``|`` and after it, ``;`` between groups."""
        ends_a, ends_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
        ends_a[cuts_a] = ends_b[cuts_b] = True
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        order = np.zeros(len(a.ids) + len(b.ids), np.int64)
        done_b = np.concatenate([[0], cuts_b + 1])
        order[np.arange(len(a.ids)) + done_b[group_a]] = a.ids + self.size * ends_a
        order[np.arange(len(b.ids)) + cuts_a[group_b] + 1] = b.ids + 2 * self.size * ends_b
        written = list(map(self.written.__getitem__, order.tolist()))
        first = (a.first + b.first).tolist()
        return [b"".join(written[i:j])[:-1] for i, j in zip(first, first[1:])]

    def __call__(self, texts: list[bytes | None]) -> pa.Array:
        a, b = self._encode(texts)
        links_a, links_b, cuts_a, cuts_b = merge(a, b)
        text = np.searchsorted(a.first, links_a, side="right") - 1
        pairs, n = np.unique((text * _IDS + a.ids[links_a]) * _IDS + b.ids[links_b], return_counts=True)
        rows = pa.StructArray.from_arrays(
            [pa.array(x.astype(np.int32)) for x in (pairs // _IDS % _IDS, pairs % _IDS, n)], ["a", "b", "n"]
        )
        edges = np.searchsorted(pairs // _IDS // _IDS, np.arange(len(texts) + 1)).astype(np.int32)
        columns = {
            "n_a": np.diff(a.first),
            "n_b": np.diff(b.first),
            "n_groups": np.diff(np.searchsorted(cuts_a, a.first)),
            "n_links": np.bincount(text, minlength=len(texts)),
            "groups": pa.array(self._groups(a, b, cuts_a, cuts_b), pa.binary()).cast(pa.string()),
            "pairs": pa.ListArray.from_arrays(edges, rows),
        }
        return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligned(rows: DataFrame, text_col: str, first: str, second: str) -> DataFrame:
    """``rows`` (one struct column ``row``) with the alignment of a text in it.

    Results go back slice by slice, as they are larger than the texts.
    """

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first, second) not in _aligners:
            _aligners[first, second] = Aligner(first, second)
        align = _aligners[first, second]
        for batch in batches:
            row, at = batch.column("row"), 0
            texts = pc.struct_field(row, [row.type.get_field_index(text_col)])
            for part in by_size(texts.cast(pa.binary()), SLICE_BYTES // 8):
                found = align(part)
                yield pa.record_batch([row.slice(at, len(part)), found], ["row", "found"])
                at += len(part)

    schema = T.StructType([rows.schema["row"], T.StructField("found", T.DataType.fromDDL(_ALIGNED))])
    return rows.mapInArrow(of_rows, schema)


def align_tokens(docs: DataFrame, first: str, second: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the alignment of two tokenizers' tokens of each whole text.

    ``first`` and ``second`` are paths of tokenizer files (see
    `load_vocabulary`) that every executor can read. Where tokens of both end at
    the same byte, the text is cut into groups. Adds ``n_a``, ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (overlapping pairs of tokens), ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``) and ``pairs`` (each linked pair of ids and how often
    it occurs). Null and empty texts, and texts whose tokens don't add up to
    them, have no tokens. Existing columns of these names are replaced.
    """
    text = next(c for c in docs.columns if c.lower() == text_col.lower())
    rows = _aligned(packed(docs), text, first, second)
    names = ("n_a", "n_b", "n_groups", "n_links", "groups", "pairs")
    return unpacked(rows, docs.columns, **{name: F.col("found").getField(name) for name in names})


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many texts of ``aligned`` link each pair of ids (``docs``), and the
    highest such number among the pairs of its first id (``top``)."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.count("*").alias("docs"))
    return counts.withColumn("top", F.max("docs").over(Window.partitionBy("a")))


def score_links(aligned: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Per text with links, by its unique ``key``: ``n_best`` (links of a pair
    that no other pair of its first id outnumbers) and ``count_sum`` (the number
    of texts with the pair, added up over all links).

    The counts are sent to all executors if there are at most BROADCAST_PAIRS;
    otherwise the planner joins them by a shuffle.
    """
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    return (
        aligned.select(key, F.inline("pairs"))
        .join(counts, ["a", "b"])
        .groupBy(key)
        .agg(
            F.sum(F.when(F.col("docs") == F.col("top"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("docs")).alias("count_sum"),
        )
    )


def run_align_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the alignment of every document, a digest of its groups, and how
    usual its links are in the whole corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (FIRST, SECOND))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned, _ = stored(
        align_tokens(docs, first, second).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            digest.alias("groups_sha256"),
            "pairs",
        ),
        "alignment",
    )
    counts, _ = stored(pair_counts(aligned), "pair-counts")
    return aligned.drop("pairs").join(score_links(aligned, counts, "row"), "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
