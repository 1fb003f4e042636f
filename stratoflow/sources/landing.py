"""The landing area for fetched weather documents.

Each fetched document lands as one JSON-lines record (an envelope holding the
document id, file name, place, receive time and the raw body text), in one
folder per landing batch: ``<landing>/batch_id=<id>/``.  The envelope keeps
the body byte-for-byte, so archives and reloads see exactly what was fetched,
while every document still occupies exactly one line.

A document is known by its batch and document id: landing it again is a no-op,
so re-running a landing step never duplicates or overwrites documents, while a
late document of a landed batch is added.  Batches that have been loaded move to
an archive of the same layout.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("place_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

# Microsecond timestamps in UTC, so a landed receive time reads back unchanged.
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_JSON_IO = {"timestampFormat": _TS_FORMAT, "ignoreNullFields": "false"}


def batch_writers(spark: SparkSession) -> int:
    """Number of tasks writing batch folders.

    A landing batch holds one fetch round (at most one document per place), so
    its size is bounded by the number of places and whole batches can be
    hashed to writer tasks without creating a straggler; several writers keep
    the per-folder file commits in parallel.
    """
    return max(spark.sparkContext.defaultParallelism, 1)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """All landed documents, with ``batch_id`` taken from the batch folder."""
    try:
        return (
            spark.read.schema(ENVELOPE_SCHEMA)
            .options(**_JSON_IO, timeZone="UTC")
            .json(landing)
            .select(*ENVELOPE_SCHEMA.names)
        )
    except AnalysisException:
        return spark.createDataFrame([], ENVELOPE_SCHEMA)


def land_documents(docs: DataFrame, landing: str, archive: str | None = None) -> None:
    """Append documents to the landing area, in one folder per batch.

    Documents already there, or in ``archive``, are left out.  Only the folders
    of the range of incoming batches are read for that.
    """
    spark = docs.sparkSession
    envelope = docs.select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE_SCHEMA.fields])
    first, last = envelope.agg(F.min("batch_id"), F.max("batch_id")).first()
    for area in filter(None, (landing, archive)):
        known = read_landing(spark, area).where(F.col("batch_id").between(first, last)).select("batch_id", "doc_id")
        envelope = envelope.join(known, ["batch_id", "doc_id"], "left_anti")
    (
        envelope.select(*ENVELOPE_SCHEMA.names)
        .repartition(batch_writers(spark), "batch_id")
        .write.mode("append")
        .partitionBy("batch_id")
        .options(**_JSON_IO, timeZone="UTC")
        .json(landing)
    )


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder, in order; none if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


def landed_batches(spark: SparkSession, landing: str) -> list[str]:
    """Names of the batch folders in the landing area, in order; no file is read."""
    return [name for name in folder_names(spark, landing) if name.startswith("batch_id=")]


def archive_batches(spark: SparkSession, landing: str, archive: str, batches: list[str]) -> None:
    """Move batch folders from the landing area to the archive; only names change.

    Each call fills a folder of its own, so late documents of an archived batch
    join it without touching its files, and an interrupted move can go on.
    """
    move_folders(spark, landing, f"{archive}/load=n{uuid.uuid4().hex}", batches)


def move_folders(spark: SparkSession, source: str, target: str, names: list[str]) -> None:
    """Move those of the named folders that exist from ``source`` to the new folder ``target``."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(target).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(target))
    for name in names:
        if files.exists(path(source, name)) and not files.rename(path(source, name), path(target, name)):
            raise OSError(f"{source}/{name} could not be moved to {target}")


def as_lines(landed: DataFrame) -> DataFrame:
    """Each landed document as one text line: line breaks in the body become spaces."""
    return landed.select(
        "batch_id",
        "doc_id",
        F.translate(F.col("body"), "\r\n", "  ").alias("line"),
    )
