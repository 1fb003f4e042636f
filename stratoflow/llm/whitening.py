"""Whitening of embeddings: projections on their main directions, scaled to unit variance.

The directions come from the centred vectors themselves, not from their
covariance, whose entries would square the rounding errors.  Tasks reduce blocks
of rows to small triangular factors (QR), which are combined in a tree; the last
factor has the same singular values and directions as all rows together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratoflow.llm.bidiagonal import principal_axes
from stratoflow.session import materialize, run_folder

STEPS = 256  # to which a component's unit is rounded
BLOCK = 4_096  # rows that a task factorises at once
FAN_IN = 16  # factors combined by one task

_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _totals(rows: DataFrame, kind: str, of: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sums of the numbers that ``of`` finds for each batch; tasks add up their own before the shuffle."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = of(batch) if total is None else total + of(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.from_numpy_dtype(total.dtype)))], ["part"])

    parts = rows.mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part").alias("place", "value"))
    return np.array([r.total for r in parts.groupBy("place").agg(F.sum("value").alias("total")).orderBy("place").collect()])


def _triangle(fit: DataFrame, centre: Callable[[np.ndarray], np.ndarray], width: int, folder: str) -> np.ndarray:
    """A square factor ``R`` with ``R'R = X'X`` for the centred rows ``X``."""

    def reduce(read: Callable[[pa.RecordBatch], np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            factor = np.zeros((0, width))
            for batch in batches:
                rows = read(batch)
                for start in range(0, len(rows), BLOCK):
                    factor = np.linalg.qr(np.vstack([factor, rows[start : start + BLOCK]]), mode="r")
            if len(factor):
                yield pa.RecordBatch.from_arrays([pa.array([factor.ravel().tolist()], pa.list_(pa.float64()))], ["factor"])
        return run

    level = 0
    factors = materialize(fit.mapInArrow(reduce(lambda b: centre(_matrix(b.column("x"), width))), "factor array<double>"), f"{folder}/factors_0")
    while (count := factors.count()) > FAN_IN:
        level += 1
        joined = factors.repartition(-(-count // FAN_IN)).mapInArrow(reduce(lambda b: _matrix(b.column("factor"), width)), "factor array<double>")
        factors = materialize(joined, f"{folder}/factors_{level}")
    stacked = np.vstack([np.reshape(r.factor, (-1, width)) for r in factors.collect()])
    return np.linalg.qr(np.vstack([stacked, np.zeros((width, width))]), mode="r")


def whiten_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each vector of ``vec_id, embedding`` on the main directions of all distinct vectors; a row per direction.

    Components are rounded down to multiples of 1/256 and kept as whole numbers
    ``x``; each distinct ``x`` counts once in means and variances.

    ``component``       the direction, from 1 in the order of falling variance
    ``n``               how many distinct vectors there are
    ``deviation``       squared distance from their mean, times ``n`` squared; null beyond a long
    ``whitened``        the projection, with mean 0 and variance 1 over the distinct vectors
    ``explained``       the direction's share of the variance
    ``identity_error``  how far the covariance of ``whitened`` is from the identity at most

    Vectors that are null, empty, or hold a null or non-finite component are
    dropped, as are those of another length than most (of equally frequent
    lengths the greatest stays).  Repeated rows stay.  Directions without
    variance have no rows, so a table with one distinct vector gives none.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "whitening")
    sound = "size(vector) > 0 and forall(vector, c -> coalesce(not isnan(c) and abs(c) < double('inf'), false))"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(sound)
    rows = rows.select("vec_id", F.transform("vector", lambda c: F.floor(c * STEPS).cast("long")).alias("x"))
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], _RESULT)
    width = common["width"]
    rows = rows.where(F.size("x") == width)
    fit = materialize(rows.select("x").distinct(), f"{folder}/distinct")

    sums = _totals(fit, "bigint", lambda b: np.append(_matrix(b.column("x"), width).sum(axis=0), b.num_rows))
    n, sums = int(sums[-1]), sums[:-1]
    whole, part = sums // n, (sums % n) / n  # the whole part of the mean goes first, without rounding

    def centre(x: np.ndarray) -> np.ndarray:
        return (x - whole) - part

    squares, axes = principal_axes(_triangle(fit, centre, width, folder), min(components, width))
    explained = squares / (squares.sum() or 1)
    count = int((squares[: axes.shape[1]] > squares[0] * (width * np.finfo(float).eps) ** 2).sum())
    if not count:
        return spark.createDataFrame([], _RESULT)
    to_white = axes[:, :count] / np.sqrt(squares[:count] / n)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        white = centre(_matrix(batch.column("x"), width)) @ to_white
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    found = _totals(fit, "double", moments) / n
    covariance = found[count:].reshape(count, count) - np.outer(found[:count], found[:count])
    error = float(np.abs(covariance - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            if n * float(np.abs(centre(x)).max(initial=0)) * width**0.5 < 2.0**31:
                away = pa.array(((n * x - sums) ** 2).sum(axis=1))
            else:  # too large for sums of longs
                exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
                away = pa.array([v if v < 2**63 else None for v in exact], pa.int64())
            each = pa.array(np.repeat(np.arange(batch.num_rows), count))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(each), n)), away.take(each), pa.array((centre(x) @ to_white).ravel()),
                pa.array(np.tile(explained[:count], batch.num_rows)), pa.array(np.full(len(each), error)),
            ], [column.split()[0] for column in _RESULT.split(", ")])

    return rows.mapInArrow(project, _RESULT)
