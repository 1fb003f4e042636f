"""Trend, latest-row, window and sequence operators on hand-built inputs."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratoflow.operators.latest import rows_at_group_max
from stratoflow.operators.sequence import dense_sequence, running_max_before
from stratoflow.operators.trend import slope
from stratoflow.operators.windows import merge_values, window_summary, window_values
from stratoflow.session import run_folder


def test_slope_rules(spark):
    df = spark.createDataFrame([("a", 0, 0.0), ("a", 1, 2.0), ("a", 2, None),
                                ("b", 5, 1.0), ("b", 5, 3.0), ("c", 1, None), ("c", 2, None)],
                               "g string, x int, y double")
    got = {r.g: (r.all_x, r.pairwise) for r in df.groupBy("g").agg(
        slope(F.col("y"), F.col("x")).alias("all_x"),
        slope(F.col("y"), F.col("x"), "pairwise").alias("pairwise")).collect()}
    assert abs(got["a"][0] - 0.5) < 1e-12 and abs(got["a"][1] - 2.0) < 1e-12
    assert got["b"] == (None, None)
    assert got["c"][0] is None


def test_rows_at_group_max_keeps_ties(spark):
    df = spark.createDataFrame([("x", "2026-01-10 9:05", 1), ("x", "2026-01-10 23:00", 2),
                                ("x", "2026-01-10 23:00", 3), ("y", None, 4), (None, "2026-01-11 1:00", 5)],
                               "k string, t string, id int")
    by_time = rows_at_group_max(df, ["k"], F.to_timestamp("t", "yyyy-MM-dd H:mm"))
    assert sorted(r.id for r in by_time.collect()) == [2, 3]
    by_text = rows_at_group_max(df, ["k"], F.col("t"))
    assert sorted(r.id for r in by_text.collect()) == [1]


def test_sliding_windows(spark):
    base = 1419408000
    rows = [(15, 66), (16, 65), (16, None), (21, 350), (24, 10), (31, None)]
    df = spark.createDataFrame([("s", base + t, v) for t, v in rows], "station string, e long, v int")
    df = df.withColumn("t", F.timestamp_seconds("e"))
    got = {(r.window_start - dt.datetime(2014, 12, 24, 8, 0)).seconds: (r.n, r.lo, r.hi)
           for r in window_summary(df, ["station"], "t", "v", "10 seconds", "5 seconds").collect()}
    assert got == {10: (2, 65, 66), 15: (4, 10, 350), 20: (2, 10, 350)}
    zero = df.withColumn("v", F.coalesce("v", F.lit(0)))
    got0 = {(r.window_start - dt.datetime(2014, 12, 24, 8, 0)).seconds: (r.n, r.lo, r.hi)
            for r in window_summary(zero, ["station"], "t", "v", "10 seconds", "5 seconds").collect()}
    assert got0 == {10: (3, 0, 66), 15: (5, 0, 350), 20: (2, 10, 350), 25: (1, 0, 0), 30: (1, 0, 0)}
    vals = {(r.window_start - dt.datetime(2014, 12, 24, 8, 0)).seconds: r.readings
            for r in merge_values(window_values(df, ["station"], "t", "v", "10 seconds", "5 seconds"), ["station"]).collect()}
    assert vals[15] == [66, 65, 350, 10]


def test_dense_sequence_matches_row_number(spark):
    # Keys made up for the test, with a hot file holding most rows.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot.csv")).otherwise(
            F.concat(F.lit("f"), (F.col("id") % 13).cast("string"))).alias("file_name"),
        (F.col("id") * 7919 % 100003).alias("record_no"),
    )
    got = dense_sequence(df, ["file_name", "record_no"], "seq", run_folder(spark, "test_seq"), partitions=7)
    want = df.withColumn("seq", F.row_number().over(Window.orderBy("file_name", "record_no")) - 1)
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_max_before_matches_brute_force(spark):
    df = spark.range(0, 3000).select(
        F.col("id").alias("order"), ((F.col("id") * 7919) % 1000).alias("value"))
    got = {r.order: r.m for r in running_max_before(
        df, "order", "value", "m", run_folder(spark, "test_runmax"), partitions=5).collect()}
    vals = [(i * 7919) % 1000 for i in range(3000)]
    best = None
    for i, v in enumerate(vals):
        assert got[i] == best
        best = v if best is None else max(best, v)
