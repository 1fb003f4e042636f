"""The weather warehouse as named tables, so that SQL users can find and query it.

``land.weatherdata``   landed documents by batch, parsed, with the reason if one cannot load
``land.mystage``       the observations of the load at hand
``expl.weatherdata``   the history, partitioned by ``country``

The landing table is external: dropping it leaves its files.  Declaring tables
that exist keeps their contents.  A reset never deletes rows: it renames the
former tables, which an administrator may drop once nobody needs them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.operators.latest import rows_at_group_max
from stratoflow.plans.warehouse import stamp
from stratoflow.plans.weather_docs import LOAD_AS_OF, documents
from stratoflow.plans.weather_history import country_trend, display_columns, history, with_local_time
from stratoflow.session import materialize, run_folder
from stratoflow.sources.landing import archive_batches, batch_writers, landed_batches
from stratoflow.sources.weather_docs import OBSERVATION_SCHEMA, parse_documents, rejected_documents, stage, valid_documents

LANDING, STAGING, HISTORY = "land.weatherdata", "land.mystage", "expl.weatherdata"

TABLE_COUNTS_SQL = """
SELECT 'land.weatherdata' AS table_name, nullif(location.country, '') AS country, count(*) AS rows
FROM land.weatherdata WHERE reject_reason IS NULL GROUP BY ALL
UNION ALL
SELECT 'land.mystage', nullif(country, ''), count(*) FROM land.mystage GROUP BY ALL
UNION ALL
SELECT 'expl.weatherdata', nullif(country, ''), count(*) FROM expl.weatherdata GROUP BY ALL
"""


def declare_tables(spark: SparkSession, folder: str) -> None:
    """Create the databases and tables that do not exist yet, new ones below ``folder``."""
    observation = {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA.fields}
    columns = ", ".join(observation.values())
    for database in ("land", "expl"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/{database}'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {LANDING} (doc_id BIGINT, {observation['location']}, {observation['current']}, "
        f"reject_reason STRING, body STRING, batch_id BIGINT) USING parquet PARTITIONED BY (batch_id) LOCATION '{folder}/landing'"
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {STAGING} ({columns}) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {HISTORY} ({columns}) USING parquet PARTITIONED BY (country)")


def reset_tables(spark: SparkSession) -> None:
    """Free the three names; the tables that held them go on under a name with a suffix."""
    suffix = uuid.uuid4().hex
    for name in (LANDING, STAGING, HISTORY):
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} RENAME TO {name}_until_{suffix}")


def land(docs: DataFrame) -> None:
    """Parse fetched documents and add them to the landing table, in a partition per batch."""
    spark = docs.sparkSession
    parsed = parse_documents(docs).select(spark.table(LANDING).columns)
    parsed.repartition(batch_writers(spark), "batch_id").write.insertInto(LANDING)


def stage_landed(spark: SparkSession, as_of: dt.datetime) -> None:
    """Add the valid landed documents to the staging table, stamped ``as_of``."""
    stage(valid_documents(spark.table(LANDING)), stamp(as_of)).write.insertInto(STAGING)


def warehouse_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare and fill the three tables, and count their rows by country through their names."""
    folder = run_folder(spark, "warehouse_named_tables")
    reset_tables(spark)
    declare_tables(spark, folder)
    land(documents(spark, data_dir))
    stage_landed(spark, LOAD_AS_OF)
    history(spark, data_dir).select(OBSERVATION_SCHEMA.names).hint("rebalance", "country").write.insertInto(HISTORY)
    return materialize(spark.sql(TABLE_COUNTS_SQL), f"{folder}/counts")


def weather_warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the warehouse afresh from all landed documents and report on each country.

    Rejected documents and the current-weather report are written beside the
    result; loaded batches move from landing to the archive.
    """
    folder = run_folder(spark, "weather_warehouse_rebuild")
    reset_tables(spark)
    declare_tables(spark, folder)
    land(documents(spark, data_dir))
    rejected_documents(spark.table(LANDING)).select("doc_id", "batch_id", "reject_reason", "body").write.parquet(f"{folder}/rejects")
    stage_landed(spark, LOAD_AS_OF)
    # the history is new, so every distinct row is
    spark.table(STAGING).distinct().hint("rebalance", "country").write.insertInto(HISTORY)
    archive_batches(spark, f"{folder}/landing", f"{folder}/archive", landed_batches(spark, f"{folder}/landing"))
    spark.sql(f"MSCK REPAIR TABLE {LANDING} SYNC PARTITIONS")

    loaded = with_local_time(spark.table(HISTORY)).withColumn("country", F.col("location.country"))
    display_columns(rows_at_group_max(loaded, ["country"], F.col("local_ts"))).write.parquet(f"{folder}/current_weather")
    latest = loaded.groupBy("country").agg(F.count("*").alias("observations"), F.max("local_ts").alias("latest_localtime"))
    return materialize(latest.join(country_trend(loaded), "country", "left"), f"{folder}/report")
