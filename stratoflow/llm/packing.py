"""Packs documents into training sequences of fixed length with little padding.

Sum-of-squares online packing: of all ways to place a document, in a partly
filled window or in a new one, take that which leaves the smallest sum of
squared counts of windows per fill level.  Balanced counts keep a fitting
window at hand for every length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stratoflow.llm.batches import text_slices
from stratoflow.llm.encoding import WordEncoder

_PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])


class SumOfSquaresPacker:
    """Places pieces of at most ``capacity`` tokens and gives out windows as they fill."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)  # windows at each fill level
        self._windows: list[list[list]] = [[] for _ in range(capacity + 1)]

    def place(self, piece, length: int) -> list | None:
        """Put a piece where it suits best; returns its window if that is now full."""
        counts, room = self._counts, self.capacity - length
        level = 0
        if room:
            # change of the sum of squares if a window at level 1..room takes the piece
            change = 1 - 2 * counts[1 : room + 1]
            change[:-1] += 1 + 2 * counts[1 + length : room + length]
            change[counts[1 : room + 1] == 0] = np.iinfo(np.int64).max
            best = room - 1 - int(np.argmin(change[::-1]))  # the fullest of equals
            if change[best] <= 1 + 2 * counts[length]:
                level = best + 1
        window = self._windows[level].pop() if level else []
        window.append(piece)
        counts[level] -= level > 0
        if level + length == self.capacity:
            return window
        counts[level + length] += 1
        self._windows[level + length].append(window)
        return None

    def rest(self) -> list:
        """The pieces of all windows still open, the fullest windows first."""
        return [piece for level in reversed(self._windows) for window in level for piece in window]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Cut documents into pieces and pack these into sequences of ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty).  Returns one row per
    piece: ``doc_id``, ``start`` and ``length`` in the document's ids,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``
    (little-endian unsigned 32-bit).

    Only documents longer than a sequence are cut, but for the windows still
    open at a task's end: their pieces are joined and cut anew into full
    sequences, and the last tokens into lengths that are powers of two.  So a
    sequence is either full or a power of two long and needs no padding.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(tokenizer, end_id), SumOfSquaresPacker(capacity)
        next_id, rows = TaskContext.get().partitionId() << 36, []

        def close(window: list) -> None:
            nonlocal next_id
            offset = 0
            for doc_id, start, total, ids in window:
                rows.append((doc_id, start, len(ids), total, next_id, offset, ids.tobytes()))
                offset += len(ids)
            next_id += 1

        def given() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(_PIECE)
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECE)], schema=_PIECE)
            rows.clear()
            return batch

        for batch in text_slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text").to_pylist())
            for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:]):
                for start in range(first, last, capacity):
                    piece = ids[start : min(start + capacity, last)]
                    full = packer.place((doc_id, int(start - first), int(last - first), piece.copy()), len(piece))
                    if full:
                        close(full)
            yield given()

        rest = packer.rest()
        left = sum(len(piece[3]) for piece in rest)
        window, room = [], 0
        for doc_id, start, total, ids in rest:
            while len(ids):
                if not room:
                    size = room = capacity if left >= capacity else 1 << left.bit_length() - 1
                taken = ids[:room]
                window.append((doc_id, start, total, taken))
                ids, start, room = ids[room:], start + len(taken), room - len(taken)
                if not room:
                    close(window)
                    window, left = [], left - size
        yield given()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
