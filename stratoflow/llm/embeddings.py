"""Near-duplicate embeddings through randomly rotated binary codes.

A unit vector is rotated at random and kept as the signs of its components,
with a correction factor: how much of the vector the signs carry.  Signs and
factor give an unbiased estimate of the inner product with any other vector and
a bound on its error, so that only pairs that may reach the threshold are
computed exactly.  Bits of the codes also serve as keys of hash tables, in which
pairs at the threshold meet with a set probability and closer ones more surely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratoflow.llm.batches import group_bounds, sorted_groups
from stratoflow.llm.cells import in_cells, smallest_reachable
from stratoflow.operators.components import connected_components
from stratoflow.session import materialize, run_folder

BUCKET_ROWS = 64  # unrelated vectors to expect in a bucket
MISSED = 0.02  # share of the pairs right at the threshold that meet in no table
SIGMAS = 4.0  # half the width of the estimate's confidence interval


def rotations(size: int, count: int, seed: int = 7) -> np.ndarray:
    """``count`` random rotations side by side, as a ``size x (count * size)`` matrix."""
    random = np.random.default_rng(seed)
    return np.hstack([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(count)])


def tables_for(rows: int, threshold: float) -> tuple[int, int]:
    """Bits of a key and number of tables, so that buckets stay small and few links are missed."""
    agree = 1 - math.acos(threshold) / math.pi  # chance that a bit agrees right at the threshold
    bits = max(4, min(30, round(math.log2(max(rows, 1) / BUCKET_ROWS))))
    return bits, math.ceil(math.log(MISSED) / math.log1p(-(agree**bits)))


def encode_vectors(units: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs (true: not negative) of each rotated unit vector, and a correction factor per rotation."""
    size = units.shape[1]
    rotated = units @ rotation
    factors = np.abs(rotated).reshape(len(units), -1, size).sum(axis=2) / math.sqrt(size)
    return rotated >= 0, factors


def table_keys(signs: np.ndarray, key_bits: int, tables: int) -> np.ndarray:
    """The key of each coded vector (rows) in each of the first ``tables`` hash tables."""
    return signs[:, : key_bits * tables].reshape(len(signs), tables, key_bits) @ (1 << np.arange(key_bits, dtype=np.int64))


def estimated_products(signs: np.ndarray, factors: np.ndarray, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimates of all inner products of coded vectors (rows) with rotated ones (columns), and their error bounds."""
    count, size = factors.shape[1], signs.shape[1] // factors.shape[1]
    scaled = np.where(signs, 1.0, -1.0).reshape(len(signs), count, size) / (math.sqrt(size) * factors[:, :, None])
    spread = np.sqrt(np.maximum(1 / factors.astype(np.float64) ** 2 - 1, 0) / max(size - 1, 1))
    bounds = SIGMAS * np.sqrt((spread**2).sum(axis=1)) / count
    return scaled.reshape(signs.shape).astype(np.float32) @ rotated.T / count, bounds


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Vectors are linked if their cosine, in double precision, is at least
    ``threshold``; of the pairs right at it at most about ``MISSED`` are not
    found.  ``n_links`` counts the other rows linked directly, equal vectors
    included.  A vector that is null, zero or holds a null or non-finite
    component has no links, nor has one with vectors of another length.
    ``component_id`` is the smallest ``vec_id`` that links lead to.
    """
    folder = run_folder(vectors.sparkSession, "near_vectors")
    # single precision stays as it is until tasks compute, which halves what is shuffled
    kind = "array<float>" if vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("vector"))
    sound = "exists(vector, x -> x <> 0) and forall(vector, x -> coalesce(not isnan(x) and abs(x) < double('inf'), false))"
    rows = rows.withColumn("vector", F.when(F.expr(sound), F.col("vector")))
    # equal vectors are one from here on, however many there are
    classes = materialize(
        rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))
        .withColumn("size", F.size("vector")),
        f"{folder}/classes",
    )
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()), f"{folder}/numbered")
    key_bits, tables = tables_for(classes.count(), threshold)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                if size not in known:
                    known[size] = rotations(size, math.ceil(key_bits * tables / size))
                units = _units(part.column("vector"), size)
                signs, factors = encode_vectors(units, known[size])
                plain = [[x.tobytes() for x in rows] for rows in (np.packbits(signs, axis=1), factors.astype(np.float32))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("n"), part.column("size"), part.column("vector"), *[pa.array(x, pa.binary()) for x in plain],
                     pa.array(list(table_keys(signs, key_bits, tables)), pa.list_(pa.int64()))],
                    ["node", "n", "size", "vector", "code", "factors", "buckets"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in sorted_groups(batches, ["bucket", "cell"]):
            bounds = group_bounds(batch, ["bucket", "cell"])
            found = []
            for k in np.flatnonzero(np.diff(bounds) > 1):
                group = batch.slice(bounds[k], bounds[k + 1] - bounds[k])
                size, table = group.column("size")[0].as_py(), group.column("table")[0].as_py()
                if size not in known:
                    known[size] = rotations(size, math.ceil(key_bits * tables / size)).astype(np.float32)
                found.append(_links(group, size, (key_bits, table), known[size], threshold))
            if found:
                columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["node", "links", "root"])

    coded = materialize(
        classes.select("node", "n", "size", "vector").mapInArrow(
            encode, f"node long, n long, size int, vector {kind}, code binary, factors binary, buckets array<long>"
        ),
        f"{folder}/codes",
    )
    listed = coded.select("*", F.posexplode("buckets").alias("table", "key")).drop("buckets").withColumn(
        "bucket", (F.col("size") * tables + F.col("table")) * F.lit(1 << 32) + F.col("key")
    )
    alone = ["bucket", "cell", "side", "table", "size", "node", "n", "vector", "code", "factors"]
    cells = in_cells(listed, "bucket", "node").select(alone)
    links = materialize(
        cells.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell").mapInArrow(compare, "node long, links long, root long"),
        f"{folder}/links",
    )
    near = connected_components(links, "node", "root")
    counted = (
        classes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(near, "node", "left")
        .select("vector", "first", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "node").alias("group"))
    )
    firsts = counted.groupBy("group").agg(F.min("first").alias("component_id"))
    result = rows.join(counted.join(firsts, "group").drop("first", "group"), "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _units(column: pa.Array, size: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _links(group: pa.RecordBatch, size: int, earlier: tuple[int, int], rotation: np.ndarray, threshold: float):
    """Per vector of a cell that has links here: its node, their number of rows, and a node to connect it to.

    ``earlier`` tells the bits of a key and the number of tables before this one.
    """

    def raw(name, kind):
        return np.frombuffer(b"".join(group.column(name).to_pylist()), kind).reshape(group.num_rows, -1)

    units = _units(group.column("vector"), size)
    signs = np.unpackbits(raw("code", np.uint8), axis=1, count=rotation.shape[1]).view(bool)
    estimate, error = estimated_products(signs, raw("factors", np.float32), units.astype(np.float32) @ rotation)
    # either vector of a pair may serve as the coded one; both intervals must allow a link
    possible = estimate + error[:, None] >= threshold
    a, b = np.nonzero(np.triu(possible & possible.T, 1))
    side = group.column("side").to_numpy()
    if (side != side[0]).any():
        a, b = a[side[a] != side[b]], b[side[a] != side[b]]
    exact = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
    a, b = a[exact], b[exact]
    keys = table_keys(signs, *earlier)
    new = ~(keys[a] == keys[b]).any(axis=1)  # else an earlier table has this pair
    a, b = a[new], b[new]
    linked = np.zeros((len(units), len(units)), bool)
    linked[a, b] = linked[b, a] = True
    rows = group.column("n").to_numpy()
    members = np.flatnonzero(linked.any(axis=1))
    nodes = group.column("node").to_numpy()
    return nodes[members], (linked[members] @ rows).astype(np.int64), nodes[smallest_reachable(linked)[members]]
