"""Words and word shingles of Arrow text columns as 64-bit hashes, without a Python loop over words.

A word is a run of bytes other than space and the control characters tab to
carriage return; the letters A-Z count as a-z.  Equal words have equal hashes
in every task and on every machine.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trackcraft._shipping import ship_by_value

SPACES = (0x20, *range(0x09, 0x0E))
#: Text bytes that one step of a task looks at together; a longer text is taken alone.
STEP_BYTES = 2_000_000

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_S33 = np.uint64(33)


class Words(NamedTuple):
    """Words in text order: the row of each, its byte span in ``data``, its hash; and the first word of each row."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> _S33)) * _M1
    h = (h ^ (h >> _S33)) * _M2
    return h ^ (h >> _S33)


def give_back() -> None:
    """Return memory that this process holds but does not use to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def lean(task: Callable) -> Callable:
    """``task``, an Arrow function of a stage, giving its memory back when it ends: later stages reuse the Python process."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        give_back()

    return run


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and each row's offsets in them; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    sizes, data = texts.buffers()[1:]
    offsets = np.frombuffer(sizes, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def steps(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most`` bytes of text at most, or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def words(texts: pa.Array, marks: bool = False) -> Words:
    """Find and hash the words of a text column; with ``marks``, ASCII punctuation forms words of its own."""
    data, offsets = text_bytes(texts)
    kind = np.ones(256, np.uint8)
    if marks:
        kind[[i for i in range(128) if not chr(i).isalnum()]] = 2
    kind[list(SPACES)] = 0
    inside = kind[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = 0
    after[edges - 1] = 0
    start, end = np.flatnonzero((inside > 0) & (inside != before)), np.flatnonzero((inside > 0) & (inside != after)) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(row, start, end, _hashes(data, start, end), first)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the spans of ``data`` eight bytes at a time."""
    lower = np.arange(256, dtype=np.uint8)
    lower[0x41:0x5B] += 0x20
    held = np.zeros(len(data) + 8, np.uint8)
    held[: len(data)] = lower[data]
    eight = np.ndarray((len(data) + 1,), "<u8", held, 0, (1,))
    tail = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    left = end - start
    h = mix(left.astype(np.uint64) + _M1)
    h = mix(h ^ (eight[start] & tail[np.minimum(left, 8)])) if len(start) else h
    at = 8
    more = np.flatnonzero(left > at)
    while len(more):
        h[more] = mix(h[more] * _M2 ^ (eight[start[more] + at] & tail[np.minimum(left[more] - at, 8)]))
        at += 8
        more = more[left[more] > at]
    return h


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive entries of ``hashes``, whatever row they belong to."""
    count = max(0, len(hashes) - n + 1)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total = total * _M2 + hashes[k : k + count]
    return mix(total)


def shingle_sets(texts: pa.Array, n: int = 5) -> list[np.ndarray]:
    """For each row the sorted distinct hashes of its ``n``-word shingles.

    A row with fewer words has its whole word sequence as its only shingle; a
    row without words, or null, has none.
    """
    found = words(texts)
    each = runs(found.hash, n)
    out = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        out.append(np.unique(each[a : b - n + 1]) if b - a >= n else runs(found.hash[a:b], b - a) if b > a else each[:0])
    return out


ship_by_value(__name__)
