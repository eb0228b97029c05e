"""SentencePiece ids of whole texts, and the texts that ids stand for.

No piece of the model holds a white-space marker after another character, so a
text can be cut before every run of spaces.  Each distinct marked word is
segmented once and its ids are joined back by position.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackcraft._shipping import ship_by_value
from trackcraft.llm.chunks import gathered, ids_by_chunk, ragged, remembered
from trackcraft.llm.words import STEP_BYTES, give_back, lean, steps, text_bytes

MARK = "▁"
#: Marked words whose ids a task remembers, and how many the library gets at once: its results take far more memory than their ids.
KNOWN_WORDS, CALL_WORDS = 400_000, 10_000


def marked_words(data: np.ndarray) -> np.ndarray:
    """Mark every space that follows neither a space nor a marker character."""
    space = data == 0x20
    out = space.copy()
    out[1:] &= ~space[:-1]
    mark = (data[2:] == 0x81) & (data[1:-1] == 0x96) & (data[:-2] == 0xE2)
    out[3:] &= ~mark[:-1]
    return out


def _library(model: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model)


def _separable(library) -> bool:
    """Whether the model segments marked words on their own: it marks a text's beginning, keeps all spaces, and no piece crosses a marker."""
    pieces = map(library.id_to_piece, range(library.vocab_size()))
    return library.decode(library.encode("a  b ")) == "a  b " and library.encode("a") == library.encode("b a")[-len(library.encode("a")) :] and not any(MARK in p.lstrip(MARK) for p in pieces)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id``, ``text``).

    ``ids`` are those that the ``sentencepiece`` library gives for the whole
    text with the file ``model``, between its begin and end ids, as
    little-endian unsigned 32-bit integers.  Null is an empty text.  A model
    whose pieces can cross white space gets whole texts.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(model)
        split = _separable(library)
        cuts = marked_words if split else lambda data: np.zeros(len(data), bool)

        def chunk_ids(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            # The library marks the beginning of what it gets, which stands for the chunk's first space.
            ids, count = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            for at in range(0, len(chunks), CALL_WORDS):
                found = library.encode([x[split:].decode() for x in chunks.slice(at, CALL_WORDS).to_pylist()], num_threads=1)
                count.append(np.fromiter(map(len, found), np.int64, len(found)))
                ids.append(np.fromiter(itertools.chain.from_iterable(found), np.int32, int(count[-1].sum())))
            return np.concatenate(ids), np.concatenate(count)

        ids_of = remembered(chunk_ids, KNOWN_WORDS) if split else chunk_ids  # whole texts are not worth keeping
        for batch in gathered(steps(batches), most=STEP_BYTES):
            texts = batch.column("text").fill_null("")
            if split:
                texts = pc.binary_join_element_wise("", texts, " ")
            ids, at = ids_by_chunk(texts, cuts, ids_of)
            ids = np.insert(ids, np.repeat(at, 2)[1:-1], np.tile([library.bos_id(), library.eos_id()], len(batch))).astype("<u4")
            at = (4 * (at + 2 * np.arange(len(at)))).astype(np.int32)
            give_back()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(at), pa.py_buffer(ids)])], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(lean(encode), "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``text``, the library's decoding of ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(model)
        held = [_piece_bytes(library, i) for i in range(library.vocab_size())]
        size = np.array([len(x) for x in held], np.int64)
        first, joined = np.cumsum(size) - size, np.frombuffer(b"".join(held), np.uint8)
        for batch in steps(batches, "ids", STEP_BYTES // 4):  # their texts take more
            raw, at = text_bytes(batch.column("ids"))
            ids, at = raw.view("<u4").astype(np.int64), at // 4
            ends = np.concatenate([[0], np.cumsum(size[ids])])[at].tolist()
            data, texts = ragged(joined, first[ids], size[ids]).tobytes(), []
            odd = np.add.reduceat(np.append(ids == library.unk_id(), 0), at[:-1]) * (np.diff(at) > 0) if len(batch) else []
            for k, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                try:
                    if odd[k]:
                        raise ValueError("an unknown piece")
                    texts.append(data[a + (data[a : a + 1] == b" ") : b].decode())
                except ValueError:  # also bytes that are no UTF-8
                    texts.append(library.decode(ids[at[k] : at[k + 1]].tolist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(lean(decode), "doc_id long, ids binary, text string")


def _piece_bytes(library, number: int) -> bytes:
    """What a piece adds to a decoded text."""
    if library.is_control(number) or library.is_unknown(number):
        return b""
    piece = library.id_to_piece(number)
    return bytes([int(piece[3:-1], 16)]) if library.is_byte(number) else piece.replace(MARK, " ").encode()


ship_by_value(__name__)
