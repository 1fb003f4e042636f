"""Helpers for Arrow functions that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterable[pa.RecordBatch], column: str, size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text each, so that long texts don't pile up."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Runs of whole groups, from batches whose rows are sorted by ``keys``.

    A group is never cut: its rows arrive in one batch, though a batch may hold
    many groups.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            changed[1:] |= values[1:] != values[:-1]
            changed[0] |= bool(rest) and rest[-1].column(key)[-1].as_py() != values[0]
        cuts = np.flatnonzero(changed)
        if len(cuts):
            rest.append(batch.slice(0, cuts[-1]))
            if ready := [x for x in rest if x.num_rows]:
                yield pa.concat_batches(ready)
            rest = [batch.slice(cuts[-1])]
        else:
            rest.append(batch)
    if rest:
        yield pa.concat_batches(rest)


def group_bounds(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Where each group begins in a batch sorted by ``keys``, with the number of rows at the end."""
    changed = np.zeros(batch.num_rows, bool)
    changed[:1] = True
    for key in keys:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        changed[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(changed), batch.num_rows)
