"""Distinct text chunks: cut texts where no token can cross, work on each distinct chunk once, join the results back by position."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackcraft._shipping import ship_by_value
from trackcraft.llm.words import text_bytes

#: Text bytes for which one table of distinct chunks is made.
TABLE_BYTES = 6_000_000


def gathered(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = TABLE_BYTES) -> Iterator[pa.RecordBatch]:
    """Join Arrow batches until their texts reach ``most`` bytes, so that few distinct-chunk tables are needed."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.column(text).nbytes
        if size >= most:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if held and sum(map(len, held)):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def ragged(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``values[first[i] : first[i] + count[i]]`` for every i, end to end."""
    ends = np.cumsum(count)
    at = np.repeat(first - (ends - count), count)
    at += np.arange(len(at))
    return values[at]


def remembered(encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], most: float = np.inf) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """``encode`` for :func:`ids_by_chunk`, called once for each chunk as long as the result is held.

    Once more than ``most`` chunks are known, only those of the latest call
    stay: frequent ones are among them, and memory does not grow with the texts.
    """
    known, ids, first, count = pa.array([], pa.binary()), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_up(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal known, ids, first, count
        at = pc.index_in(chunks, known).fill_null(-1).to_numpy().astype(np.int64)
        missing = np.flatnonzero(at < 0)
        if len(missing):
            new = chunks.take(pa.array(missing))
            new_ids, new_count = encode(new)
            at[missing] = len(known) + np.arange(len(missing))
            first = np.append(first, len(ids) + np.cumsum(new_count) - new_count)
            known, ids, count = pa.concat_arrays([known, new]), np.append(ids, new_ids), np.append(count, new_count)
        found, size = ragged(ids, first[at], count[at]), count[at]
        if len(known) > most:
            known, ids, first, count = chunks, found, np.cumsum(size) - size, size
        return found, size

    return look_up


def ids_by_chunk(texts: pa.Array, cuts: Callable[[np.ndarray], np.ndarray], encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of every text end to end, and each row's offsets in them.

    ``cuts(data)`` marks the bytes at which a chunk may begin;
    ``encode(chunks)`` gives the ids of distinct chunks end to end and how many
    each has.
    """
    data, offsets = text_bytes(texts)
    begins = cuts(data)
    begins[offsets[offsets < len(data)]] = True
    start = np.flatnonzero(begins)
    first = np.searchsorted(start, offsets)
    edges = np.append(start, len(data)).astype(np.int32)
    each = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
    ids, count = encode(each.dictionary)
    number = each.indices.to_numpy()
    found = ragged(ids, (np.cumsum(count) - count)[number], count[number])
    return found, np.concatenate([[0], np.cumsum(count[number])])[first]


ship_by_value(__name__)
