"""Word n-gram model with interpolated modified Kneser-Ney smoothing, for the perplexity of texts.

Spark counts the n-grams and what follows and precedes each of them.  The counts
are stored as arrays sorted by the n-grams' hashes, in files that each cover a
range of hashes.  Workers map these files into memory, one at a time, and look up
all words of many texts at once, so a task's memory doesn't grow with the model.

The files lie in the session's shared folder, which workers open by its path.  If
it isn't mounted, they copy one file at a time.  All of the model is read for about
``TOKENS`` words of text, so give a cluster's tasks enough memory to raise that
number with the size of the corpus.

Words are known by 48 bits of their hash: among ten million words it is unlikely
that two are taken for one.  An n-gram's hash has 64 bits.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratoflow.llm.batches import text_slices
from stratoflow.llm.hashing import words_of
from stratoflow.session import materialize, run_folder

TOKENS = 2_000_000  # words that a task counts or scores at once
TEXT_PER_FILE = 1 << 24  # bytes of training text for each file of a kind, about
_WORD = ~((1 << 16) - 1)  # the bits of a hash that tell a word
START, END = 0x57A2_7000_0000_0000 & _WORD, 0x0E4D_0000_0000_0000 & _WORD  # stand for where texts begin and end


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words with an end after each text, and how many each text has."""
    found = words_of(texts, fold_case=True)
    return np.insert(found.hashes.view(np.int64) & _WORD, np.cumsum(found.counts), END), found.counts + 1


def _gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """The rows of about ``size`` words of text, without the texts but with their words' hashes and numbers."""
    rows, hashes, counts, held = [], [], [], 0
    for batch in text_slices(batches, "text"):
        found = hashed_words(batch.column("text").to_pylist())
        rows.append(batch.drop_columns(["text"]))
        hashes.append(found[0])
        counts.append(found[1])
        held += len(found[0])
        if held >= size:
            yield pa.Table.from_batches(rows), np.concatenate(hashes), np.concatenate(counts)
            rows, hashes, counts, held = [], [], [], 0
    if rows:
        yield pa.Table.from_batches(rows), np.concatenate(hashes), np.concatenate(counts)


def words_before(hashes: np.ndarray, counts: np.ndarray, steps: int) -> np.ndarray:
    """For each word the hash of that ``steps`` before it, or of the start of its text."""
    starts = np.repeat(np.cumsum(counts) - counts, counts)
    place = np.arange(len(hashes)) - steps
    return np.where(place >= starts, hashes[np.maximum(place, 0)], START)


def _joined(words: list[np.ndarray]) -> np.ndarray:
    """The hash of n-grams from those of their words."""
    turned = [w.view(np.uint64) for w in words]
    return reduce(lambda a, b: ((a << np.uint64(23)) | (a >> np.uint64(41))) ^ b, turned).view(np.int64)


def _packed(columns: list[np.ndarray]) -> bytes:
    """Whole numbers by their bytes: all first ones, then all second ones and so on, which compress well."""
    return b"".join(column.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes() for column in columns)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(-1, 8, size)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def _summed(keys: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, where each is first found, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    return ranked[first], order[first], [np.add.reduceat(v[order], first) for v in values]


@dataclass
class LanguageModel:
    """Where the model's files lie, and the sums that hold for all of it."""

    order: int
    bits: int  # of a hash that tell its file
    files: dict[tuple[str, int], dict[int, str]] = field(default_factory=dict)  # by kind and level, then by shard
    discounts: dict[int, np.ndarray] = field(default_factory=dict)  # by level, for counts of 0, 1, 2 and more
    counts: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))  # words with an adjusted count of 1, 2, 3, 4
    train_tokens: int = 0
    vocabulary: int = 0
    adjusted: int = 0  # sum of the words' adjusted counts

    def look_up(self, kind: str, level: int, keys: np.ndarray) -> list[np.ndarray]:
        """The stored values of each key, 0 for keys that the model lacks."""
        order = np.argsort(keys)
        ranked = keys[order]
        found = [np.zeros(len(keys)) for _ in range({"grams": 1, "words": 2, "contexts": 4}[kind])]
        shards = _shard(ranked, self.bits)
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(shards)) + 1, [len(keys)]])
        for start, end in zip(bounds[:-1], bounds[1:]):
            if (path := self.files.get((kind, level), {}).get(int(shards[start]))) is None:
                continue
            with _mapped(path) as data:
                known, values = _stored(data, len(found))
                place = np.minimum(np.searchsorted(known, ranked[start:end]), len(known) - 1)
                hit = np.flatnonzero(known[place] == ranked[start:end])
                at = order[start + hit]
                for column, (small, large, exact) in zip(found, values):
                    column[at] = small[place[hit]]
                    beyond = np.flatnonzero(column[at] == 255)
                    column[at[beyond]] = exact[np.searchsorted(large, place[hit[beyond]])]
        return found

    def probabilities(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability after those before it, and how often training texts hold it.

        All words that training texts lack count as one.
        """
        adjusted, raw = self.look_up("words", 1, hashes)
        if not self.adjusted:
            return np.ones(len(hashes)), raw
        lesser = self.discounts[1]
        spare = lesser[1:] @ [self.counts[0], self.counts[1], self.vocabulary - self.counts[:2].sum()]
        found = (adjusted - lesser[np.minimum(adjusted, 3).astype(int)] + spare / (self.vocabulary + 1)) / self.adjusted
        words = [hashes]
        for level in range(2, self.order + 1):
            words.insert(0, words_before(hashes, counts, level - 1))
            (seen,) = self.look_up("grams", level, _joined(words))
            total, *followers = self.look_up("contexts", level, _joined(words[:-1]))
            lesser = self.discounts[level]
            higher = seen - lesser[np.minimum(seen, 3).astype(int)] + (lesser[1:] @ followers) * found
            found = np.where(total > 0, higher / np.maximum(total, 1), found)
        return found, raw


def _shard(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def _stored(data: np.ndarray, columns: int):
    """The sorted keys of a file, and for each column its small values, and places and values of those from 255 on."""
    entries, *beyond = data[: 8 * (1 + columns)].view(np.int64).tolist()
    start = 8 * (1 + columns)

    def part(count: int, kind) -> np.ndarray:
        nonlocal start
        start += count * np.dtype(kind).itemsize
        return data[start - count * np.dtype(kind).itemsize : start].view(kind)

    keys = part(entries, np.int64)
    large = [(part(n, np.int64), part(n, np.int64)) for n in beyond]
    return keys, [(part(entries, np.uint8), *pair) for pair in large]


def _write(path: str, keys: np.ndarray, columns: list[np.ndarray]) -> None:
    """The file that ``_stored`` reads."""
    beyond = [np.flatnonzero(c >= 255) for c in columns]
    target, place = _file_system(path)
    if target is None:
        os.makedirs(os.path.dirname(place), exist_ok=True)
    with open(place, "wb") if target is None else target.open_output_stream(place) as file:
        file.write(np.array([len(keys), *map(len, beyond)], np.int64).tobytes() + keys.tobytes())
        for at, column in zip(beyond, columns):
            file.write(at.tobytes() + column[at].tobytes())
        for column in columns:
            file.write(np.minimum(column, 255).astype(np.uint8).tobytes())


class _mapped:
    """A file's bytes, mapped into memory; one that isn't on a mounted path is copied for the time."""

    def __init__(self, path: str):
        self._path, self._copy = path, None

    def __enter__(self) -> np.ndarray:
        source, path = _file_system(self._path)
        if source is not None:
            self._copy = tempfile.NamedTemporaryFile()
            with source.open_input_stream(path) as stream:
                while part := stream.read(1 << 24):
                    self._copy.write(part)
            self._copy.flush()
            path = self._copy.name
        return np.memmap(path, np.uint8, "r")

    def __exit__(self, *_):
        if self._copy is not None:
            self._copy.close()


def _file_system(path: str):
    """The file system of a path and the path there; none for a mounted one."""
    if "://" not in path or path.startswith("file:"):
        return None, "/" + path.removeprefix("file:").lstrip("/")
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def discounts_for(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, by how many n-grams have a count of 1, 2, 3 and 4."""
    if (counts <= 0).any():
        return np.array([0, 0.5, 1, 1.5])  # too few n-grams to tell
    share = counts[0] / (counts[0] + 2 * counts[1])
    found = [k - (k + 1) * share * counts[k] / counts[k - 1] for k in (1, 2, 3)]
    return np.array([0, *np.clip(found, [0.01, 0.01, 0.01], [1, 2, 3])])


_PART = pa.schema([
    ("kind", pa.string()), ("level", pa.int32()), ("shard", pa.int64()), ("size", pa.int64()), ("data", pa.binary()),
    ("path", pa.string()), ("counts", pa.list_(pa.int64())), ("adjusted", pa.int64()), ("raw", pa.int64()),
])
_PART_SQL = "kind string, level int, shard long, size long, data binary, path string, counts array<long>, adjusted long, raw long"


def train_model(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Count all texts of ``docs`` (null: empty) and store the model in the session's shared folder.

    Every row counts, repeated ones too.  Without rows, each word gets the probability 1.
    """
    folder, text = run_folder(docs.sparkSession, "language_model"), docs.select("text")
    size = text.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, (size // TEXT_PER_FILE).bit_length())

    def dealt(kind: str, level: int, keys: np.ndarray, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """A row for each range of ``keys``, which are in order, with the columns' part of it."""
        shards = _shard(keys, bits)
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(shards)) + 1, [len(keys)]])
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield pa.RecordBatch.from_pylist([{
                "kind": kind, "level": level, "shard": int(shards[start]), "size": end - start, "data": _packed([c[start:end] for c in columns]),
            }], _PART)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes, counts in _gathered(batches, TOKENS):
            words = [words_before(hashes, counts, k) for k in range(order - 1, 0, -1)] + [hashes]
            keys, first, (times,) = _summed(_joined(words), [np.ones(len(hashes), np.int64)])
            yield from dealt("grams", order, keys, [*[w[first] for w in words], times, times])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the parts of one range, write its file, and deal out what shorter n-grams need to know."""
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        kind, level, shard = (parts[0].column(name)[0].as_py() for name in ("kind", "level", "shard"))
        columns = list(np.concatenate([_unpacked(d.as_buffer(), n.as_py()) for p in parts for d, n in zip(p.column("data"), p.column("size"))], axis=1))
        del parts
        width = level if kind == "grams" else 1
        keys, first, values = _summed(_joined(columns[:width]), columns[width:])
        path = f"{folder}/{kind}_{level}_{shard}_{uuid.uuid4().hex}"  # of this attempt alone
        _write(path, keys, values[:1] if kind == "grams" and level > 1 else values)
        yield pa.RecordBatch.from_pylist([{
            "kind": "words" if (kind, level) == ("grams", 1) else kind, "level": level, "shard": shard, "size": len(keys), "path": path,
            "counts": [int((values[0] == k).sum()) for k in (1, 2, 3, 4)], "adjusted": int(values[0].sum()), "raw": int(values[1].sum()),
        }], _PART)
        if kind == "grams" and level > 1:
            words, (adjusted, raw) = [c[first] for c in columns[:level]], values
            before, _, sums = _summed(_joined(words[:-1]), [adjusted, *[(adjusted == 1) * 1, (adjusted == 2) * 1, (adjusted > 2) * 1]])
            yield from dealt("contexts", level, before, [before, *sums])
            # a shorter n-gram counts once for each word that comes before it
            after, first, sums = _summed(_joined(words[1:]), [np.ones(len(raw), np.int64), raw])
            yield from dealt("grams", level - 1, after, [*[w[first] for w in words[1:]], *sums])

    parts, files = text.mapInArrow(count, _PART_SQL), []
    for level in range(order, 0, -1):
        # a task for each range of each kind, so that none holds more than one
        place = F.col("shard") * 2 + (F.col("kind") == "grams").cast("int")
        near = parts.where("path is null").repartitionById(2 << bits, place.cast("int"))
        parts = materialize(near.mapInArrow(merge, _PART_SQL), f"{folder}/level_{level}")
        files += parts.where("path is not null").drop("data").collect()
    model, counts = LanguageModel(order, bits), {level: np.zeros(4, np.int64) for level in range(1, order + 1)}
    for f in files:
        model.files.setdefault((f.kind, f.level), {})[f.shard] = f.path
        if f.kind != "contexts":
            counts[f.level] += f.counts
        if f.kind == "words":
            model.train_tokens += f.raw
            model.vocabulary += f["size"]
            model.adjusted += f.adjusted
    model.discounts = {level: discounts_for(found) for level, found in counts.items()}
    model.counts = counts[1]
    return model


def score_texts(docs: DataFrame, model: LanguageModel, keep: list[str | Column]) -> DataFrame:
    """``keep`` columns of every row with the model's view of its ``text`` (null: empty).

    ``n_tokens``    words and the end of the text
    ``n_known``     those that the training texts hold
    ``base_score``  log10 probability by the words' own frequencies, each counted once more
    ``score``       log10 probability by the model
    ``perplexity``  the model's: how many words it hesitates between on average
    """
    kept = docs.select(*keep)
    names = ["n_tokens", "n_known", "base_score", "score", "perplexity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, counts in _gathered(batches, TOKENS):
            found, raw = model.probabilities(hashes, counts)
            starts = np.cumsum(counts) - counts
            base = np.log10((raw + 1) / (model.train_tokens + model.vocabulary + 1))
            total = np.add.reduceat(np.log10(found), starts)
            results = [counts, np.add.reduceat((raw > 0).astype(np.int64), starts), np.add.reduceat(base, starts), total, 10 ** (-total / counts)]
            for name, values in zip(names, results):
                rows = rows.append_column(name, pa.array(values))
            yield from rows.to_batches()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return docs.select(*keep, F.col("text")).mapInArrow(score, f"{schema}, n_tokens long, n_known long, base_score double, score double, perplexity double")
