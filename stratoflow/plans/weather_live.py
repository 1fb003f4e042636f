"""Jobs that talk to the weather service or run continuously.

``fetch_active_places`` fetches one document per active place; ``start_snapshot_poll``
re-fetches chosen places on a fixed period and appends their six headline
fields to a table until the returned query is stopped; ``start_ingest_stream``
keeps loading newly landed documents into a warehouse's history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratoflow.operators.flatten import flatten_observations
from stratoflow.plans.warehouse import WeatherWarehouse, missing_rows, new_rows_only
from stratoflow.session import materialize
from stratoflow.sources.fetch import fetch_documents
from stratoflow.sources.landing import ENVELOPE_SCHEMA
from stratoflow.sources.weather_docs import parse_documents, stage, valid_documents

SNAPSHOT_COLUMNS = ["country", "name", "localtime", "temp_c", "temp_f", "humidity"]


def fetch_active_places(places: DataFrame, url_template: str, concurrency: int = 8) -> DataFrame:
    """Fetch the current document of every active place: ``place_id, query, body, error``."""
    return fetch_documents(places.where(F.col("active")), url_template, concurrency)


def snapshot_fields(fetched: DataFrame) -> DataFrame:
    """The six headline fields of fetched documents that are valid."""
    valid = valid_documents(parse_documents(fetched.where(F.col("body").isNotNull())))
    return valid.select(
        "place_id", "fetched_at",
        F.col("location.country").alias("country"), F.col("location.name").alias("name"),
        F.col("location.localtime").alias("localtime"), F.col("current.temp_c").alias("temp_c"),
        F.col("current.temp_f").alias("temp_f"), F.col("current.humidity").alias("humidity"),
    )


def start_snapshot_poll(spark: SparkSession, places: DataFrame, url_template: str,
                        table: str, checkpoint: str, every: str = "60 seconds",
                        concurrency: int = 8) -> StreamingQuery:
    """Every ``every``, fetch the chosen places and append their headline fields to ``table``.

    Each trigger of the query is one poll; the fetches of a poll run as one
    distributed job.  Stop the returned query to end the polling.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def poll(_ticks: DataFrame, poll_id: int) -> None:
        fetched = fetch_documents(places, url_template, concurrency)
        snapshot_fields(fetched).withColumn("poll_id", F.lit(poll_id).cast("long")).write.mode(
            "append"
        ).parquet(table)

    return (
        ticks.writeStream.foreachBatch(poll)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )


def start_ingest_stream(warehouse: WeatherWarehouse, checkpoint: str,
                        every: str = "10 minutes", available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Continuously load newly landed documents into the warehouse history.

    Each micro-batch stages its valid documents stamped with the trigger time,
    removes whole-row duplicates, keeps keys history does not hold yet and
    appends them; rejects go to the rejects table.  Consumed landing files are
    moved to the archive by the file source.  A replayed micro-batch adds
    nothing, because its keys are already in history.
    """
    spark = warehouse.spark
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("cleanSource", "archive").option(
        "sourceArchiveDir", f"{warehouse.root}/archived_files"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    docs = reader.json(warehouse.landing)

    def load(batch: DataFrame, batch_id: int) -> None:
        path = f"{warehouse.loads}/load_id=stream_{batch_id}"
        if warehouse._exists(path):
            # Replayed: append what the interrupted attempt did not.
            rows = missing_rows(spark.read.parquet(path), warehouse.history())
            rows.write.mode("append").partitionBy("country").parquet(warehouse.history_path)
            return
        parsed = parse_documents(batch).withColumn("body", F.when(F.col("reject_reason").isNotNull(), F.col("body")))
        parsed = materialize(parsed, f"{warehouse.root}/parsed/{uuid.uuid4().hex}")  # rejects and rows both read it
        warehouse.write_rejects(parsed, f"stream_{batch_id}")
        stamp = F.date_trunc("second", F.current_timestamp())
        staged = stage(valid_documents(parsed), stamp).distinct()
        # An attempt of its own folder: leftovers of a crashed write are not in the way.
        warehouse.append(new_rows_only(staged, warehouse.history()), f"{path}/attempt={uuid.uuid4().hex}")

    trigger = {"availableNow": True} if available_now else {"processingTime": every}
    return (
        docs.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def ingest_stream_added(warehouse: WeatherWarehouse) -> DataFrame:
    """All rows the ingest stream has added to history."""
    loads = warehouse.spark.read.parquet(warehouse.loads)
    return loads.where(F.col("load_id").startswith("stream_")).drop("load_id", "attempt")


def weather_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed documents into history, stopping half-way and restarting from the checkpoint.

    Documents land in two halves by receive time; the stream runs over the
    first half, stops, and resumes from its checkpoint once the second half
    has landed.  Returns every row the stream added to history.
    """
    from stratoflow.session import read_table, run_folder

    warehouse = WeatherWarehouse(spark, run_folder(spark, "weather_ingest_stream"))
    warehouse.setup(read_table(spark, data_dir, "weather_history"))
    docs = read_table(spark, data_dir, "weather_docs")
    middle = docs.select(F.percentile_approx(F.unix_micros("fetched_at"), 0.5, 10000)).first()[0]
    halves = [docs.where(F.unix_micros("fetched_at") <= middle),
              docs.where(F.unix_micros("fetched_at") > middle)]
    checkpoint = f"{warehouse.root}/checkpoint"
    for half in halves:
        warehouse.land(half)
        start_ingest_stream(warehouse, checkpoint, available_now=True).awaitTermination()
    return flatten_observations(ingest_stream_added(warehouse))
