"""Mixes sources to target weights by repeating or leaving out whole documents.

Every document of a source is to appear ``target / size`` times on average.  The
whole part of that number is certain; the fraction is settled by pivotal
rounding: two documents trade expected words until one of them is decided, and
the other meets the next.  So each source keeps its expected words throughout,
up to the one document that is left at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratoflow.session import materialize, run_folder

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
GROUP_ROWS = 1_000  # documents that one task settles in a go
FAN_IN = 100  # undecided documents that meet in each step of the reduction


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Words to take of each source: ``source, source_size, target`` from rows ``source, size``.

    Sources by code point, null last, have the weights in turn.  They share all
    words by weight, but none gets more than ``most`` times its size; what is
    over goes to the others by weight.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"), F.count("*").alias("n_docs"))
    rows = rows.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(every) - 1) % len(weights) + 1)
    ).withColumn("most", most * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight.  With the first k
    # at their limit, the others get `level` words for each unit of weight.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limited = F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(whole) - F.coalesce(limited, F.lit(0.0))) / open_weight)
    first = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return rows.withColumn("level", F.first(first, ignorenulls=True).over(whole)).select(
        "source", "source_size", "n_docs",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
    )


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Pivotal rounding of ``chance`` within a group; one row at most stays between 0 and 1.

    Each trade keeps the expected words of the two documents together and the
    chance of each.  Long documents go first, so the one left is short.  The
    draws follow from the rows, so a repeated run agrees.
    """
    rows = rows.sort_values(["words", "unit"], ascending=[False, True], ignore_index=True)
    words, chance = rows["words"].tolist(), rows["chance"].tolist()
    mixed = rows["unit"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    draws = ((mixed >> np.uint64(11)) / float(1 << 53)).tolist()
    held = -1
    for i, x in enumerate(chance):
        if not 0 < x < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b, y = words[held], words[i], chance[held]
        up, down = min((1 - y) * a, x * b), min(y * a, (1 - x) * b)
        if draws[i] * (up + down) < down:  # words move to the held document
            full = (1 - y) * a <= x * b
            y, x = (1.0, x - up / b) if full else (y + up / a, 0.0)
        else:
            empty = y * a <= (1 - x) * b
            y, x = (0.0, x + down / b) if empty else (y - down / a, 1.0)
        chance[held], chance[i] = y, x
        if not 0 < y < 1:
            held = i if 0 < x < 1 else -1
    return rows.assign(chance=chance)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """How often the mix takes each document: ``doc_id, text_hash, size, source_size, target, copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; any may be null (a null
    text has size 0, null is a source of its own).  ``size`` counts words;
    ``copies`` is at most ``most``, rounded up.  Documents without words are not
    taken.  Rows that agree in id, text and source are decided as one and come
    back as one row.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mix_sources")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    units = materialize(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), size.alias("size"))
        .groupBy("doc_id", "source", "text_hash").agg(F.first("size").alias("size"), F.count("*").alias("n")),
        f"{folder}/units",
    )
    sources = materialize(source_targets(units.select("source", (F.col("size") * F.col("n")).alias("size")), weights, most), f"{folder}/sources")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        units.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(0.0))
        .withColumn("unit", F.xxhash64("doc_id", "text_hash", "source"))
        .withColumn("words", (F.col("size") * F.col("n")).cast("double"))
        .withColumn("whole", F.floor("rate").cast("int"))
        .withColumn("chance", F.col("rate") - F.floor("rate"))
        # a source is dealt to as many groups as its rows need
        .withColumn("groups", F.ceil(F.col("n_docs") / GROUP_ROWS))
        .withColumn("cell", F.pmod("unit", "groups"))
    )
    result = ["doc_id", "text_hash", "source", "size", "source_size", "target", "whole", "unit", "words", "groups", "cell", "chance"]
    settled, step = [], 0
    while True:
        shape = rows.select(result).schema
        rows = materialize(
            rows.select(result).withColumn("key", F.coalesce("source", F.lit(""))).groupBy("key", F.col("source").isNull(), "cell")
            .applyInPandas(lambda group: settle(group.drop(columns="key")), shape),
            f"{folder}/step{step}",
        )
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(rows.where(~undecided))
        left = rows.where(undecided)
        if left.agg(F.max("groups")).first()[0] in (None, 1):
            break
        rows = left.withColumn("groups", F.ceil(F.col("groups") / FAN_IN)).withColumn("cell", F.floor(F.col("cell") / FAN_IN))
        step += 1
    # one document of a source may be left: it goes in as often as its chance says
    last = left.withColumn("chance", (F.pmod(F.xxhash64("unit"), F.lit(1 << 30)) / float(1 << 30) < F.col("chance")).cast("double"))
    for part in settled:
        last = last.unionByName(part)
    return last.select(
        "doc_id", "source", "text_hash", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("int")).alias("copies")
    )


def repeat_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """``docs`` as the mix takes them: every row as often as ``mix_sources`` says, maybe never."""
    mixed = mix_sources(docs, weights, most).where("copies > 0").select(
        F.col("doc_id").alias("of_id"), F.col("source").alias("of_source"), F.col("text_hash").alias("of_hash"), "copies"
    )
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.xxhash64("text").alias("row_hash"))
    same = (
        (F.col("row_hash") == F.col("of_hash")) & F.col("row.doc_id").eqNullSafe(F.col("of_id"))
        & F.col("row.source").eqNullSafe(F.col("of_source"))
    )
    return rows.join(mixed, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
