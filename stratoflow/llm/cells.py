"""Compares the members of large buckets in bounded cells, and small graphs in memory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratoflow.session import materialize, run_folder

CELL_ROWS = 1_024


def in_cells(rows: DataFrame, key: str, member: str, size: int = CELL_ROWS) -> DataFrame:
    """``rows`` dealt to cells in which all pairs of a bucket meet exactly once.

    Adds ``cell`` and ``side``.  A bucket of up to ``size`` rows is one cell.  A
    larger one is split into parts of about that size, with a cell for each part
    and for each two parts; in the latter, pairs of different ``side`` meet.  So
    no task needs more than about ``2 * size`` rows of a bucket at once, and no
    pair is left out.
    """
    large = rows.groupBy(key).count().where(F.col("count") > size).select(key, F.ceil(F.col("count") / size).alias("parts"))
    # once written, the list has a known size, and while it is short Spark sends it to the rows instead of shuffling them
    large = materialize(large, run_folder(rows.sparkSession, "cells"))
    dealt = rows.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("side", F.pmod(F.xxhash64(member), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int"))))
    cell = F.least("side", "other") * F.col("parts") + F.greatest("side", "other")
    return dealt.withColumn("cell", cell.cast("long")).drop("parts", "other")


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric boolean matrix, the first node that its links lead to."""
    count = len(linked)
    labels = np.arange(count)
    linked = linked | np.eye(count, dtype=bool)
    while True:
        lower = np.where(linked, labels, count).min(axis=1, initial=count)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower
