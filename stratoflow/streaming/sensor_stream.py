"""Structured Streaming jobs over the sensor feed.

The feed is read with the file source (landed Parquet files of ``station,
received_at, value``), which replays and restarts from its checkpoint.  The
windowed job keeps no window state inside Spark: every micro-batch writes the
mergeable partial summaries of the windows its lines touch to
``<sink>/partials/batch=<id>``, overwriting only its own folder, so a batch
re-run after a failure replaces its earlier output instead of adding to it.
The sink's windows are the merge of all partials.  Lines count however late
they arrive, and a restarted query resumes after the last committed batch.

``deduplicate_feed`` is the bounded-state variant for the raw feed: re-sent
lines are dropped within a watermark on arrival time, and the state for a line
is released once the watermark passes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratoflow.functions.sensor import event_time, wind_direction
from stratoflow.operators.windows import merge_summaries, window_summary

LINE_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def land_lines(lines: DataFrame, folder: str, files: int | None = None) -> None:
    """Land feed lines as Parquet files split by arrival time; without ``files`` their size decides the number."""
    (
        lines.select("station", "received_at", "value")
        .repartitionByRange(*([files] if files else []), "received_at")
        .write.mode("append")
        .parquet(folder)
    )


def readings(lines: DataFrame) -> DataFrame:
    """Timed wind-direction readings of feed lines; lines without one drop out."""
    return lines.select(
        "station", "received_at",
        event_time(F.col("value")).alias("event_time"),
        wind_direction(F.col("value")).alias("reading"),
    ).where(F.col("event_time").isNotNull() & F.col("reading").isNotNull())


def direction_windows(lines: DataFrame) -> DataFrame:
    """Summary of each station's wind directions in ten-second windows, one every five seconds."""
    return window_summary(readings(lines), ["station"], "event_time", "reading", "10 seconds", "5 seconds")


def _partials_writer(sink: str, summarize: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).write.mode("overwrite").parquet(f"{sink}/partials/batch={batch_id}")
    return write


def start_window_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        summarize: Callable[[DataFrame], DataFrame] = direction_windows,
                        trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that summarises landed lines by window into ``sink``.

    ``summarize`` turns lines into one row per window; rows of the same window
    from several micro-batches must be mergeable.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available, then stop).
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    writer = (
        lines.writeStream.foreachBatch(_partials_writer(sink, summarize))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def read_partials(spark: SparkSession, sink: str) -> DataFrame:
    """What each micro-batch found for each window."""
    return spark.read.parquet(f"{sink}/partials").drop("batch")


def read_windows(spark: SparkSession, sink: str, keys: tuple[str, ...] = ("station",)) -> DataFrame:
    """The sink's windows: all partial summaries merged."""
    return merge_summaries(read_partials(spark, sink), list(keys))


def deduplicate_feed(spark: SparkSession, source: str, table: str, checkpoint: str,
                     horizon: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Stream the feed into ``table`` without re-sent copies of a line.

    Copies are equal ``(station, value)`` pairs arriving within ``horizon`` of
    each other; state is bounded by the arrival-time watermark.
    """
    lines = spark.readStream.schema(LINE_SCHEMA).parquet(source)
    deduped = (
        lines.withWatermark("received_at", horizon)
        .dropDuplicatesWithinWatermark(["station", "value"])
    )
    return (
        deduped.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
