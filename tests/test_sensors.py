"""Sensor jobs: the stream equals the batch result, and late lines match a brute force."""

import pandas as pd

from stratoflow.functions.sensor import event_time
from stratoflow.plans import sensors
from stratoflow.session import read_table
from tests.helpers import normalized


def test_stream_with_restart_equals_batch(spark, small_dir):
    streamed = normalized(sensors.sensor_stream_restart(spark, small_dir).collect())
    once = normalized(sensors.sensor_window_extrema(spark, small_dir).collect())
    batch = sensors.sensor_window_counts(spark, small_dir).collect()
    assert streamed == once
    assert len(streamed) == len(batch)


def test_late_lines_match_brute_force(spark, small_dir):
    lines = read_table(spark, small_dir, "sensor_lines")
    pdf = lines.withColumn("event_time", event_time("value")).toPandas()
    pdf = pdf[pdf.event_time.notna()]
    per = pdf.groupby("received_at").event_time.max().sort_index()
    seen = per.cummax().shift(1)
    mark = (seen - pd.Timedelta(seconds=60)).rename("watermark")
    pdf = pdf.join(mark, on="received_at")
    want = pdf[pdf.event_time < pdf.watermark]
    got = sensors.sensor_late_lines(spark, small_dir).collect()
    assert len(got) == len(want)
    assert sorted(r.value for r in got) == sorted(want.value)


def test_streaming_dedup_drops_resent_copies(spark, small_dir):
    from stratoflow.session import run_folder
    from stratoflow.streaming.sensor_stream import deduplicate_feed, land_lines

    lines = read_table(spark, small_dir, "sensor_lines")
    folder = run_folder(spark, "test_dedup")
    land_lines(lines, f"{folder}/feed", files=4)
    deduplicate_feed(spark, f"{folder}/feed", f"{folder}/table", f"{folder}/checkpoint",
                     horizon="1 day").awaitTermination()
    out = spark.read.parquet(f"{folder}/table")
    distinct = lines.select("station", "value").distinct().count()
    assert out.count() == distinct
    assert out.select("station", "value").distinct().count() == distinct
