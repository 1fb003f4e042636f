"""Order-dependent numbering and running values without a single-task window.

A window ordered over a whole table runs in one task.  Instead the rows are
range-partitioned on the ordering columns (balanced by sampling), each
partition is sorted, and each row learns its position inside its partition
from ``monotonically_increasing_id`` (whose low 33 bits count rows within the
partition).  A small per-partition summary - one row per partition - gives the
offset of every partition; it is broadcast back.  The partitioned result is
written once so both passes see the same partition contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratoflow.session import materialize

_LOW_BITS = (1 << 33) - 1


def _ranged(df: DataFrame, order: list[str], partitions: int | None, scratch: str) -> DataFrame:
    ranged = (
        df.repartitionByRange(*([partitions] if partitions else []), *order)  # else their size decides the number
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_mid")
    )
    return materialize(ranged, scratch)


def dense_sequence(df: DataFrame, order: list[str], name: str, scratch: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (ties in any order)."""
    ranged = _ranged(df, order, partitions, scratch)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_part", "_pos", "_offset")
    )


def running_max_before(df: DataFrame, order: str, value: str, name: str, scratch: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over rows strictly earlier in ``order``.

    ``order`` must be unique in ``df`` (aggregate first if it is not).  The
    first row gets NULL.
    """
    ranged = _ranged(df, [order], partitions, scratch)
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    part_max = ranged.groupBy("_part").agg(F.max(value).alias("_pmax"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.withColumn("_carry", F.max("_pmax").over(before)).drop("_pmax")
    return (
        ranged.withColumn("_local", F.max(value).over(within))
        .join(F.broadcast(carried), "_part")
        .withColumn(name, F.greatest(F.col("_local"), F.col("_carry")))
        .drop("_part", "_pos", "_local", "_carry")
    )

