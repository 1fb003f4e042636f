"""Latest-row selection.

``rows_at_group_max`` returns every row that sits at its group's maximum of an
ordering column, ties included.  It ranks the rows once and keeps the first rank:
Spark then trims every group where it is read, so that a group with a large
share of the data sends only its top rows to another task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_at_group_max(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """Rows whose ``order`` equals the maximum of their group; NULL keys and orders drop out."""
    ranked = df.withColumn("_order", order)
    for k in keys:
        ranked = ranked.where(F.col(k).isNotNull())
    ranked = ranked.where(F.col("_order").isNotNull())
    latest = Window.partitionBy(*keys).orderBy(F.desc("_order"))
    return ranked.withColumn("_rank", F.rank().over(latest)).where("_rank = 1").drop("_rank", "_order")


def newest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the payload of the row with the greatest ``order`` tuple.

    Expressed as ``max_by`` over a struct, which Spark aggregates partially on
    each map task before the shuffle, so a key with many versions is combined
    where it is read.
    """
    pick = F.max_by(F.struct(*payload), F.struct(*order)).alias("_pick")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in payload])
