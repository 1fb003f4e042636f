"""Time-window aggregates over readings, shared by batch and streaming jobs.

Windows are epoch-aligned and half-open; a sliding window of ``size`` starting
every ``slide`` holds each instant ``size / slide`` times (Spark expands each
row into its windows before the map-side partial aggregate, so the shuffle
carries one partial row per window and task, not one per reading).

Window summaries are kept as mergeable partials (count, min, max, sum) so
that summaries of disjoint inputs - micro-batches of a stream, say - combine
exactly into the summary of their union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_summary(df: DataFrame, keys: list[str], time: str, value: str,
                   size: str, slide: str | None = None) -> DataFrame:
    """Per key and window: ``n``, ``lo``, ``hi`` and ``total`` of ``value``."""
    win = F.window(time, size, slide) if slide else F.window(time, size)
    return (
        df.where(F.col(value).isNotNull() & F.col(time).isNotNull())
        .groupBy(*keys, win.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(value).alias("lo"),
            F.max(value).alias("hi"),
            F.sum(value).alias("total"),
        )
        .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "n", "lo", "hi", "total")
    )


def merge_summaries(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Combine window summaries of disjoint inputs."""
    return partials.groupBy(*keys, "window_start", "window_end").agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.sum("total").alias("total"),
    )


def window_values(df: DataFrame, keys: list[str], time: str, value: str,
                  size: str, slide: str) -> DataFrame:
    """Per key and window, ``seen``: every value with its time.

    A window's list is bounded by the window length times the key's rate.
    """
    return (
        df.where(F.col(value).isNotNull() & F.col(time).isNotNull())
        .groupBy(*keys, F.window(time, size, slide).alias("w"))
        .agg(F.collect_list(F.struct(F.col(time).alias("t"), F.col(value).alias("v"))).alias("seen"))
        .select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "seen")
    )


def merge_values(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Combine the window values of disjoint inputs into ``readings``, ordered by time and then by value."""
    seen = F.array_sort(F.flatten(F.collect_list("seen")))
    return partials.groupBy(*keys, "window_start", "window_end").agg(F.transform(seen, lambda s: s["v"]).alias("readings"))


def as_extrema(summary: DataFrame, keys: list[str], count: str, lo: str, hi: str,
               mean: str | None = None, cast: str | None = None) -> DataFrame:
    """Name a window summary's columns for a report."""
    conv = (lambda c: c.cast(cast)) if cast else (lambda c: c)
    cols: list[Column] = [F.col(k) for k in keys] + [
        F.col("window_start"), F.col("window_end"), F.col("n").cast("long").alias(count),
        conv(F.col("lo")).alias(lo), conv(F.col("hi")).alias(hi),
    ]
    if mean:
        cols.append((F.col("total") / F.col("n")).cast("double").alias(mean))
    return summary.select(*cols)
