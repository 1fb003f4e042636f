"""Gaps in ordered sequences.

A gap is a pair of consecutive distinct values of ``t`` within a group that lie
more than ``min_gap`` apart.  Groups are cut into spans of ``t``, so that one
with much of the data is spread over many tasks.  Gaps inside a span come from
its own values; those between spans need only the first and last value of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gaps(df: DataFrame, keys: list[str], t: str, min_gap: int, span: int = 86_400) -> DataFrame:
    """Rows ``(*keys, gap_start, gap_end)`` for consecutive values more than ``min_gap`` apart."""
    distinct = df.select(*keys, F.col(t).alias("gap_start"), F.floor(F.col(t) / span).alias("_span")).distinct()
    inside = Window.partitionBy(*keys, "_span").orderBy("gap_start")
    within = distinct.withColumn("gap_end", F.lead("gap_start").over(inside))
    ends = df.groupBy(*keys, F.floor(F.col(t) / span).alias("_span")).agg(F.min(t).alias("_first"), F.max(t).alias("gap_start"))
    between = ends.withColumn("gap_end", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_span")))
    columns = [*keys, "gap_start", "gap_end"]
    return within.select(columns).union(between.select(columns)).where((F.col("gap_end") - F.col("gap_start")) > min_gap)
