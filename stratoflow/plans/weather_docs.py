"""Jobs over landed weather documents: validation, staging, loading and archiving.

Each public function takes ``(spark, data_dir)``: it reads ``weather_docs``
(and ``weather_history`` / ``places`` where needed) from ``data_dir``.  Jobs
that write (landing, loading, archiving, exports) work in a fresh warehouse
folder under the session's checkpoint folder, seeded from the given history,
and return their result read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratoflow.operators.flatten import flatten_observations
from stratoflow.plans.warehouse import REJECT_SCHEMA, WeatherWarehouse, new_rows_only, stamp
from stratoflow.session import read_table, run_folder
from stratoflow.sources.landing import as_lines, batch_writers, read_landing
from stratoflow.sources.part_table import PART, PartTable
from stratoflow.sources.schema_drift import undeclared_members
from stratoflow.sources.weather_docs import (
    OBSERVATION_SCHEMA,
    parse_documents,
    rejected_documents,
    stage,
    trimmed_body,
    valid_documents,
)

LOAD_AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0)
STAGING_AS_OF = dt.datetime(2026, 4, 1, 0, 0, 0, 750000)
# Batches that start before this instant count as already loaded in the archive job.
ARCHIVE_BEFORE_BATCH = 202603160000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_docs")


def parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_documents(documents(spark, data_dir))


def staged_rows(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    """One staged observation row per valid document, stamped ``as_of`` (whole seconds)."""
    return stage(valid_documents(parsed_documents(spark, data_dir)), stamp(as_of))


def new_warehouse(spark: SparkSession, data_dir: str, job: str) -> WeatherWarehouse:
    """A fresh warehouse for one run, its history seeded from ``weather_history``."""
    wh = WeatherWarehouse(spark, run_folder(spark, job))
    return wh.setup(read_table(spark, data_dir, "weather_history"))


# ---------------------------------------------------------------- reports


def weather_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six headline fields of every valid document, queried through a SQL view."""
    valid = valid_documents(parsed_documents(spark, data_dir))
    valid.createOrReplaceTempView("weather_snapshot_docs")
    return spark.sql(
        """
        SELECT doc_id, location.country AS country, location.name AS name,
               location.localtime AS localtime, current.temp_c AS temp_c,
               current.temp_f AS temp_f, current.humidity AS humidity
        FROM weather_snapshot_docs
        """
    )


def weather_doc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that cannot be loaded, with the first reason that applies.

    The rejects are written as a table partitioned by ``batch_id`` and
    returned read back.
    """
    out = run_folder(spark, "weather_doc_rejects") + "/rejects"
    rejected_documents(parsed_documents(spark, data_dir)).select(
        "doc_id", "batch_id", F.col("reject_reason").alias("reason"), "body"
    ).repartition(batch_writers(spark), "batch_id").write.partitionBy("batch_id").parquet(out)
    return spark.read.schema(REJECT_SCHEMA).parquet(out).select("doc_id", "batch_id", "reason", "body")


def weather_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid documents as one batch; the staging table holds only this batch."""
    staging = run_folder(spark, "weather_staging") + "/staging"
    staged_rows(spark, data_dir, STAGING_AS_OF).write.parquet(staging)
    return flatten_observations(spark.read.parquet(staging))


def staged_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row distinct staged rows, nested structs compared by value."""
    return flatten_observations(staged_rows(spark, data_dir, LOAD_AS_OF).distinct())


def new_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose (country, last_updated) key history does not hold; repeats kept."""
    staged = staged_rows(spark, data_dir, LOAD_AS_OF)
    return flatten_observations(new_rows_only(staged, read_table(spark, data_dir, "weather_history")))


def ingest_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch: documents, valid, rejected, keys new to history, repeated bodies."""
    parsed = parsed_documents(spark, data_dir).withColumn("_body_hash", F.sha2("body", 256))
    counts = parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    repeats = (
        parsed.groupBy("batch_id", "_body_hash").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("batch_id")
        .agg(F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(0)).alias("repeated_bodies"))
    )
    keys = valid_documents(parsed).select(
        "batch_id", F.col("location.country").alias("country"), "current"
    )
    fresh = (
        new_rows_only(keys, read_table(spark, data_dir, "weather_history"))
        .select("batch_id", "country", F.col("current.last_updated").alias("lu"))
        .distinct()
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("new_keys"))
    )
    return (
        counts.join(repeats, "batch_id")
        .join(fresh, "batch_id", "left")
        .select(
            "batch_id", "documents", "valid", "rejected",
            F.coalesce("new_keys", F.lit(0)).cast("long").alias("new_keys"),
            F.col("repeated_bodies").cast("long").alias("repeated_bodies"),
        )
    )


def places_without_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active places with no valid landed document, and how many failed documents they have."""
    places = read_table(spark, data_dir, "places").where(F.col("active"))
    parsed = parsed_documents(spark, data_dir)
    per_place = parsed.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("failed"),
        F.count_if(F.col("reject_reason").isNull()).alias("_valid"),
    )
    return (
        places.join(per_place, "place_id", "left")
        .where(F.coalesce(F.col("_valid"), F.lit(0)) == 0)
        .select("place_id", "query", "country",
                F.coalesce(F.col("failed"), F.lit(0)).cast("long").alias("failed"))
    )


# ---------------------------------------------------------------- landing and loading


def land_weather_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every document, one folder per batch, and read the landed lines back."""
    wh = WeatherWarehouse(spark, run_folder(spark, "land_weather_docs"))
    wh.land(documents(spark, data_dir))
    return as_lines(read_landing(spark, wh.landing))


def archive_weather_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batches before the cut-off, archive them, and return the archive.

    Afterwards landing holds exactly the later batches.
    """
    wh = new_warehouse(spark, data_dir, "archive_weather_batch")
    wh.land(documents(spark, data_dir))
    wh.load(LOAD_AS_OF, before_batch=ARCHIVE_BEFORE_BATCH)
    return read_landing(spark, wh.archive).select("batch_id", "doc_id", "file_name", "body")


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all documents and load them as one batch; return the rows added to history."""
    wh = new_warehouse(spark, data_dir, "weather_ingest")
    wh.land(documents(spark, data_dir))
    return flatten_observations(wh.load(LOAD_AS_OF))


def weather_ingest_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed batches in batch order, each against history including earlier batches."""
    wh = new_warehouse(spark, data_dir, "weather_ingest_replay")
    wh.land(documents(spark, data_dir))
    return flatten_observations(wh.load_in_batch_order())


def weather_reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents, then those rejected only for lack of a country, taken from their place.

    One row per recovered document; ``is_new`` where history had no observation
    of that country and update time.
    """
    wh = new_warehouse(spark, data_dir, "weather_reject_recovery")
    wh.land(documents(spark, data_dir))
    wh.load(LOAD_AS_OF)
    return wh.recover(read_table(spark, data_dir, "places"), LOAD_AS_OF).select(
        "doc_id", "country", F.col("location.name").alias("name"), F.col("current.last_updated").alias("last_updated"),
        F.col("current.temp_c").alias("temp_c"), "is_new",
    )


def weather_inferred_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed documents with a schema inferred from the data itself.

    Documents are written as JSON lines and read back with Spark's distributed
    schema inference, as a one-off exploration would; malformed lines land in
    ``_corrupt_record``.
    """
    folder = run_folder(spark, "weather_inferred_schema_scan")
    lines = as_lines(documents(spark, data_dir).select("batch_id", "doc_id", "body"))
    lines.select("line").write.text(f"{folder}/lines")
    return spark.read.option("mode", "PERMISSIVE").json(f"{folder}/lines")


def history_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export history as pipe-delimited text by country and read it back re-nested."""
    from stratoflow.sources.delimited import read_delimited_history, write_delimited_history

    folder = run_folder(spark, "history_text_roundtrip") + "/text"
    write_delimited_history(read_table(spark, data_dir, "weather_history"), folder)
    return flatten_observations(read_delimited_history(spark, folder))


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one row per (country, city, last_updated): the most recently loaded one.

    All countries' parts of the history are replaced in one step, so that readers
    see the history as it was or as it is now.
    """
    from stratoflow.operators.latest import newest_per_key

    hist = read_table(spark, data_dir, "weather_history").where(
        F.col("country").isNotNull()
        & F.col("location").isNotNull()
        & F.col("location.name").isNotNull()
        & F.col("current.last_updated").isNotNull()
    ).withColumns({"_name": F.col("location.name"), "_updated": F.col("current.last_updated")})
    compact = newest_per_key(
        hist, ["country", "_name", "_updated"], ["snapshot_time"],
        ["location", "current", "snapshot_time"],
    ).select("location", "current", "snapshot_time", "country")
    table = PartTable(spark, run_folder(spark, "history_compaction"), OBSERVATION_SCHEMA)
    table.replace(0, read_table(spark, data_dir, "weather_history").withColumn(PART, F.coalesce("country", F.lit(""))), [])
    table.replace(1, compact.withColumn(PART, F.col("country")), table.parts())
    return flatten_observations(table.read())


def weather_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of the landed documents that the declared schema lacks or declares otherwise."""
    docs = documents(spark, data_dir).select(trimmed_body("body").alias("body"), F.col("fetched_at").alias("seen"))
    declared = T.StructType([f for f in OBSERVATION_SCHEMA.fields if f.name in ("location", "current")])
    return undeclared_members(docs, declared).withColumnRenamed("first_seen", "first_fetched")
