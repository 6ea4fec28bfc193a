"""Vectorised word splitting and XXH64 hashing over batches of whole texts.

Arrow tasks receive texts in batches. These helpers work on the bytes of many
texts at once, so the cost per word is a few array operations instead of a
Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 0x20
#: Texts are handled in slices of about this many bytes; a longer text is one slice.
SLICE_BYTES = 1 << 20

_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
#: Longer byte spans are hashed one by one.
_LONG_SPAN = 512


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """Map every byte to itself (A-Z to a-z if ``lower``), separators to a space."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = SPACE
    return table


BLANKS = b" \t\n\x0b\x0c\r"
BLANK_WORDS = byte_table(BLANKS, lower=False)
BLANK_WORDS_LOWER = byte_table(BLANKS, lower=True)


@dataclass
class Words:
    """The words of several texts: ``joined`` holds each word followed by one space."""

    joined: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]


def split_words(texts: list[bytes | None], table: np.ndarray) -> Words:
    blob = b"\n".join([t or b"" for t in texts]) + b"\n"
    sizes = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    chars = table[np.frombuffer(blob, np.uint8)]
    chars[np.cumsum(sizes) - 1] = SPACE
    blank = chars == SPACE
    closes = blank.copy()
    closes[0] = False
    closes[1:] &= ~blank[:-1]
    joined = chars[~blank | closes]
    end = np.flatnonzero(joined == SPACE)
    start = np.concatenate([[0], end[:-1] + 1]) if len(end) else end
    first = np.searchsorted(np.flatnonzero(closes), np.cumsum(sizes))
    return Words(joined, start, end, np.concatenate([[0], first]))


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def _mix(acc: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotl(acc + lane * _P2, 31) * _P1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """XXH64 of ``data[start:end]`` for every span, as unsigned 64-bit integers."""
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    words8 = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    words4 = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    seed64 = np.uint64(seed)
    size = (end - start).astype(np.int64)
    at = start.astype(np.int64).copy()
    left = size.copy()
    with np.errstate(over="ignore"):
        acc = np.full(len(size), seed64 + _P5, np.uint64)
        rows = np.flatnonzero((size >= 32) & (size <= _LONG_SPAN))
        if len(rows):
            lanes = [
                np.full(len(rows), s, np.uint64)
                for s in (seed64 + _P1 + _P2, seed64 + _P2, seed64, seed64 - _P1)
            ]
            active = np.arange(len(rows))
            while len(active):
                where = at[rows[active]]
                for k in range(4):
                    lanes[k][active] = _mix(lanes[k][active], words8[where + 8 * k])
                at[rows[active]] += 32
                left[rows[active]] -= 32
                active = active[left[rows[active]] >= 32]
            merged = sum(_rotl(v, r) for v, r in zip(lanes, (1, 7, 12, 18)))
            for v in lanes:
                merged = (merged ^ _mix(np.zeros_like(v), v)) * _P1 + _P4
            acc[rows] = merged
        acc += size.astype(np.uint64)
        rows = np.flatnonzero((left >= 8) & (size <= _LONG_SPAN))
        while len(rows):
            lane = _mix(np.zeros(len(rows), np.uint64), words8[at[rows]])
            acc[rows] = _rotl(acc[rows] ^ lane, 27) * _P1 + _P4
            at[rows] += 8
            left[rows] -= 8
            rows = rows[left[rows] >= 8]
        rows = np.flatnonzero((left >= 4) & (size <= _LONG_SPAN))
        acc[rows] = _rotl(acc[rows] ^ (words4[at[rows]].astype(np.uint64) * _P1), 23) * _P2 + _P3
        at[rows] += 4
        left[rows] -= 4
        rows = np.flatnonzero((left > 0) & (size <= _LONG_SPAN))
        while len(rows):
            acc[rows] = _rotl(acc[rows] ^ (data[at[rows]].astype(np.uint64) * _P5), 11) * _P1
            at[rows] += 1
            left[rows] -= 1
            rows = rows[left[rows] > 0]
        acc ^= acc >> np.uint64(33)
        acc *= _P2
        acc ^= acc >> np.uint64(29)
        acc *= _P3
        acc ^= acc >> np.uint64(32)
    for i in np.flatnonzero(size > _LONG_SPAN):
        acc[i] = xxhash.xxh64_intdigest(data[start[i] : end[i]].tobytes(), seed)
    return acc


def by_size(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[list[bytes | None]]:
    """The texts of an Arrow array in runs of about ``most`` bytes, so that only
    one run at a time is copied into Python objects."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(total // most)) + 1
    edges = [0, *cuts.tolist(), len(texts)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield texts.slice(start, end - start).to_pylist()
