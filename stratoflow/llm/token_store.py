"""A token store with random access: directly addressable codes in Parquet.

Each id is split into 8-bit chunks.  Level 0 holds the lowest chunk of every
id; a bitmap marks the ids that go on in the next level, and a rank directory
tells where.  Any token is read with one look per level, without decoding its
neighbours.  A row of the store is a segment of whole documents; rows, and the
files they lie in, are in ascending document order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratoflow.llm.batches import text_slices
from stratoflow.llm.encoding import worker_encoder

RANK_BITS = 512  # the directory has one entry for so many bits of a bitmap

_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_SEGMENT = pa.schema([
    ("part", pa.int64()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())), ("levels", pa.list_(_LEVEL)),
])
_SEGMENT_SQL = (
    "part long, part_start long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The chunk levels of unsigned ids; as many levels as the largest id needs."""
    levels, rest = [], ids.astype(np.uint64)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, max(len(more), 1), RANK_BITS), dtype=np.uint32) if len(more) else []
        levels.append({
            "chunks": rest.astype(np.uint8).tobytes(),
            "more": bits.tobytes(),
            "ranks": np.cumsum([0, *counts[:-1]], dtype=np.uint32).tobytes() if len(more) else b"",
        })
        rest = rest[more] >> np.uint64(8)
        if not len(rest):
            return levels


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """The id at a position, read from its own chunks alone."""
    value = shift = 0
    for level in levels:
        value |= level["chunks"][position] << shift
        if not level["more"][position >> 3] >> (position & 7) & 1:
            break
        block = position // RANK_BITS
        before = int.from_bytes(level["more"][block * RANK_BITS // 8 : position // 8 + 1], "little")
        before &= (1 << position - block * RANK_BITS) - 1
        position = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before.bit_count()
        shift += 8
    return value


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment as unsigned 32-bit integers."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little")
        chunks[more.view(bool)] |= ids << np.uint32(8)
        ids = chunks
    return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text (null: empty) and write the store at ``path``.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer`` is the definition that
    ``encoding.tokenizer_spec`` reads.  Documents lie in ascending ``doc_id``
    order, those without an id first, equal ids in the order of their texts'
    hashes.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = worker_encoder(tokenizer, end_id), TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pylist([{
                "part": part, "part_start": start, "n_tokens": len(ids), "doc_ids": batch.column("doc_id").to_pylist(),
                "doc_ends": bounds[1:], "levels": encode_levels(ids),
            }], _SEGMENT)
            start += len(ids)

    order = ["doc_id", F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, _SEGMENT_SQL).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: ``doc_id, start, n_tokens, ids`` (little-endian unsigned 32-bit).

    ``start`` counts the ids of all documents before it.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                ids, ends = decode_levels(segment["levels"]), segment["doc_ends"]
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": pa.array([segment["start"] + s for s in starts], pa.int64()),
                    "n_tokens": pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                    "ids": pa.array([ids[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
                })

    segments = spark.read.parquet(path)
    # one row per task that wrote, so the running total is over a short list
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")
    )
    placed = segments.join(F.broadcast(parts), "part").select(
        (F.col("before") + F.col("part_start")).alias("start"), "doc_ids", "doc_ends", "levels"
    )
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
