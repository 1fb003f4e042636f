"""Raises an alarm while a station's feed is silent for over a minute, and clears it with the next line.

The stream's clock is the latest arrival time of any station's line.  For every
station the table holds one pending row: its last line and when that becomes an
alarm.  It is one as soon as the clock has passed that time, without any line of the
station itself.  The next line turns the row into a cleared alarm, or, if it came in
time, replaces it.  Pending rows are all that the stream remembers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratoflow.session import materialize
from stratoflow.sources.part_table import PART, PartTable, part_names
from stratoflow.streaming.sensor_stream import LINE_SCHEMA

PENDING = "pending"  # the part with each station's last line; cleared alarms lie in parts by day
AFTER = 60  # seconds without a line
ALARMS = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("silent_since", T.TimestampType()),
    T.StructField("raised_at", T.TimestampType()), T.StructField("cleared_at", T.TimestampType()),
])


def alarm_table(spark: SparkSession, root: str) -> PartTable:
    return PartTable(spark, root, ALARMS)


def silences(lines: DataFrame, pending: DataFrame) -> DataFrame:
    """Cleared alarms among ``lines``, which follow those of ``pending``, and each station's new pending row."""
    # no silence fits into a minute, so its first and last line stand for all others
    minutes = lines.groupBy("station", F.floor(F.unix_seconds("received_at") / AFTER).alias("minute")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    known = pending.select("station", F.lit(None).cast("long").alias("minute"), F.col("silent_since").alias("first"), F.col("silent_since").alias("last"))
    following = F.lead("first").over(Window.partitionBy("station").orderBy("first", "last"))
    after = F.expr(f"INTERVAL {AFTER} SECONDS")
    rows = minutes.union(known).select("station", F.col("last").alias("silent_since"), (F.col("last") + after).alias("raised_at"), following.alias("cleared_at"))
    return rows.where("cleared_at is null or cleared_at > raised_at")


def take_batch(table: PartTable, lines: DataFrame, step: int) -> None:
    """Take in the lines of one micro-batch, none of which arrived before those of earlier ones."""
    if (done := table.last_step()) is not None and done >= step:
        return  # this batch was taken in before a stop
    day = F.when(F.col("cleared_at").isNull(), F.lit(PENDING)).otherwise(F.to_date("silent_since").cast("string"))
    found = materialize(silences(lines, table.read([PENDING])).withColumn(PART, day), f"{table.root}/batches/{step}_{uuid.uuid4().hex}")
    latest = lines.agg(F.max(F.unix_micros("received_at"))).first()[0]
    clock = max(filter(None, [latest, table.info().get("clock")]), default=0)
    touched = [p for p in part_names(found) if p != PENDING]
    earlier = table.read(touched).withColumn(PART, F.to_date("silent_since").cast("string"))
    table.replace(step, found.unionByName(earlier), [*touched, PENDING], {"clock": clock})


def start_alarms(spark: SparkSession, source: str, table: PartTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream landed lines into the alarm ``table``; without ``trigger`` it takes what is there and stops."""
    return (
        spark.readStream.schema(LINE_SCHEMA).parquet(source)
        .writeStream.foreachBatch(lambda lines, step: take_batch(table, lines, step))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def alarms(table: PartTable) -> DataFrame:
    """All alarms so far; those with no ``cleared_at`` are still on."""
    return table.read().where(F.col("cleared_at").isNotNull() | (F.unix_micros("raised_at") < table.info().get("clock", 0)))
