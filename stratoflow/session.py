"""Session-level helpers: where jobs write and how tables are opened.

Jobs that must persist intermediate results (landing areas, staging tables,
stream checkpoints) write them under the session's checkpoint folder, the
shared location a cluster names in ``spark.checkpoint.dir``.  Every run takes a
fresh sub-folder so concurrent or repeated runs never collide, and nothing
outside that run folder is ever removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session uses for checkpoints and written tables.

    This is the session's checkpoint folder (``spark.checkpoint.dir``); a
    session without one falls back to a folder inside its SQL warehouse.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stratoflow_checkpoints"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/stratoflow/{job}/{uuid.uuid4().hex}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside a data folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Open the Parquet table ``name`` stored in ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back.

    Used to cut lineage where a result feeds several later steps, and to make a
    job's output independent of tables it later appends to.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
