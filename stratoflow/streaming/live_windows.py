"""Publishes each station's wind-direction extremes when a window ends, and corrects them later.

The stream's clock is the latest arrival time of any line, so a wrong time inside a
line can't close windows early.  A window ends when the clock reaches its end.  Until
then its summary is kept apart with those of other open windows; these are all that
the stream has to remember.  Then it is published in the results table, in the part
for its hour.  A line that comes later changes the published row.

Each micro-batch is one step of the table.  A batch that is run again after a stop
finds its step complete or starts it afresh, so nothing is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratoflow.session import materialize
from stratoflow.sources.part_table import PART, PartTable, part_names
from stratoflow.streaming.sensor_stream import LINE_SCHEMA, readings

OPEN = "open"  # the part of windows that haven't ended
KEYS = ["station", "window_start", "window_end"]
RESULTS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("first_readings", T.LongType()), T.StructField("first_min", T.IntegerType()), T.StructField("first_max", T.IntegerType()),
    T.StructField("readings", T.LongType()), T.StructField("min_reading", T.IntegerType()), T.StructField("max_reading", T.IntegerType()),
])


def summarize_lines(lines: DataFrame) -> DataFrame:
    """Per station and ten-second window the readings in time for its end, and all of them."""
    in_time = F.when(F.col("received_at") < F.col("w.end"), F.col("reading"))
    return (
        readings(lines).withColumn("w", F.window("event_time", "10 seconds", "5 seconds"))
        .groupBy("station", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
        .agg(
            F.count(in_time).alias("first_readings"), F.min(in_time).alias("first_min"), F.max(in_time).alias("first_max"),
            F.count("*").alias("readings"), F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading"),
        )
    )


def merge_results(results: DataFrame) -> DataFrame:
    """One row per window from the summaries of different lines."""
    counts, lows, highs = ["first_readings", "readings"], ["first_min", "min_reading"], ["first_max", "max_reading"]
    return results.groupBy(*KEYS).agg(
        *[F.sum(c).alias(c) for c in counts], *[F.min(c).alias(c) for c in lows], *[F.max(c).alias(c) for c in highs]
    ).select(RESULTS.names)


def results_table(spark: SparkSession, root: str) -> PartTable:
    return PartTable(spark, root, RESULTS)


def publish_batch(table: PartTable, lines: DataFrame, step: int) -> None:
    """Take in the lines of one micro-batch: publish windows that end, correct those published."""
    if (done := table.last_step()) is not None and done >= step:
        return  # this batch was taken in before a stop
    changes = materialize(summarize_lines(lines), f"{table.root}/batches/{step}_{uuid.uuid4().hex}")
    latest = lines.agg(F.max(F.unix_micros("received_at"))).first()[0]
    clock = max(filter(None, [latest, table.info().get("clock")]), default=0)
    ended = F.unix_micros("window_end") <= clock
    hour = F.floor(F.unix_seconds("window_start") / 3600).cast("string")
    waiting = merge_results(changes.union(table.read([OPEN]))).withColumn(PART, F.when(ended, hour).otherwise(F.lit(OPEN)))
    # only the hours of windows that end or change are read and written again
    touched = [p for p in part_names(waiting) if p != OPEN]
    published = table.read(touched).withColumn(PART, hour)
    both = waiting.where(F.col(PART) != OPEN).union(published)
    merged = merge_results(both).withColumn(PART, hour).union(waiting.where(F.col(PART) == OPEN))
    table.replace(step, merged, [*touched, OPEN], {"clock": clock})


def start_live_results(spark: SparkSession, source: str, table: PartTable, checkpoint: str,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream landed lines into the results ``table``; without ``trigger`` it takes what is there and stops."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(source).writeStream.foreachBatch(lambda lines, step: publish_batch(table, lines, step))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def published_results(table: PartTable, feed_ended: bool = False) -> DataFrame:
    """The results of windows that have ended; with ``feed_ended`` those still open count as ended too."""
    return table.read([p for p in table.parts() if feed_ended or p != OPEN])
