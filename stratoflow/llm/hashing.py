"""Hashes of all words of many texts at once, without a Python object for each word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTES = np.random.default_rng(42).integers(0, 2**64, 256, np.uint64)
_UPPER = np.arange(256)
_UPPER[ord("A") : ord("Z") + 1] += 32
_FOLDED = _BYTES[_UPPER]


@dataclass
class Words:
    """The words of texts in order, each a run of bytes that aren't blank."""

    data: np.ndarray  # all texts' bytes, a line break after each
    starts: np.ndarray  # where each word begins
    ends: np.ndarray
    hashes: np.ndarray  # 64 bits, unsigned
    counts: np.ndarray  # words of each text


def words_of(texts: list[str | None], blanks: bytes = b" \t\n\r\x0b\x0c", fold_case: bool = False) -> Words:
    """All words and their hashes; null texts have none.  ``fold_case`` takes A-Z for a-z.

    A word's hash is a polynomial in its bytes.  It comes from running sums over
    the data, which are shared by all words.
    """
    raw = [(text or "").encode() for text in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    blank = np.isin(np.arange(256), np.frombuffer(blanks, np.uint8))[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    power = np.full(len(data) + 1, _BASE, np.uint64)
    power[0] = 1
    inverse = np.full(len(data) + 1, pow(_BASE, -1, 2**64), np.uint64)
    inverse[0] = 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _BYTES)[data] * np.cumprod(power)[:-1], out=total[1:])
    hashes = (total[ends] - total[starts]) * np.cumprod(inverse)[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    bounds = np.cumsum(np.fromiter((len(r) + 1 for r in raw), np.int64, len(raw)))
    return Words(data, starts, ends, hashes, np.diff(np.searchsorted(starts, bounds), prepend=0))
