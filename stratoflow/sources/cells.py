"""The column-family booking store as a long cell table.

A cell is ``(row_key, family, qualifier, version, seq, value)``: ``version``
numbers the load, ``seq`` orders records within a load, and ``value`` holds
the field's bytes.  The newest cell of a ``(row_key, family, qualifier)`` is
the one with the greatest ``(version, seq)``; older versions stay stored.
The table is Parquet partitioned by ``family``, and each family is dealt over the
same buckets by ``row_key``: all versions of a booking's cells lie in one bucket.

Reading the store as a relation is one aggregation keyed by ``row_key``: each
output column is a ``max_by`` of the value restricted to its cell, ordered by
``(version, seq)``.  Read by ``read_cells``, it needs no shuffle, nor do the newest
cells or a join with another store of as many buckets.  From other cells, Spark
combines each key's cells map-side before the single shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared families and the qualifiers of the booking relation, in relation order.
FAMILIES = ("arrest", "charge")
RELATION_COLUMNS = [
    ("name", "arrest", "name"),
    ("bookdate", "arrest", "bookdate"),
    ("dob", "arrest", "dob"),
    ("location", "arrest", "location"),
    ("charge1", "charge", "charge1"),
    ("charge2", "charge", "charge2"),
    ("charge3", "charge", "charge3"),
]
CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "seq", "value"]


def cell_text(value: Column) -> Column:
    """Decode cell bytes as UTF-8, each malformed sequence becoming U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text value."""
    return text.cast("binary")


def relation(cells: DataFrame, columns=RELATION_COLUMNS, converters=None, every_key: bool = True) -> DataFrame:
    """One row per row key with the newest value of each mapped cell, as text.

    ``columns`` lists ``(column, family, qualifier)``; a row without such a cell
    gets NULL.  ``converters`` maps a column name to a ``Column -> Column``
    function applied to its decoded text.  Without ``every_key``, only the mapped
    cells are read, and keys that have none of them are left out.
    """
    if not every_key:
        cells = cells.where(reduce(or_, [(F.col("family") == fam) & (F.col("qualifier") == qual) for _, fam, qual in columns]))
    converters = converters or {}
    order = F.struct("version", "seq")
    aggs = []
    for name, fam, qual in columns:
        here = (F.col("family") == fam) & (F.col("qualifier") == qual)
        aggs.append(F.max_by(F.col("value"), F.when(here, order)).alias(name))
    grouped = cells.groupBy("row_key").agg(*aggs)
    out = [F.col("row_key")]
    for name, _, _ in columns:
        text = cell_text(F.col(name))
        out.append((converters[name](text) if name in converters else text).alias(name))
    return grouped.select(*out)


def latest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell, with its version, seq and value unchanged."""
    newest = F.max_by(F.struct("version", "seq", "value"), F.struct("version", "seq"))
    return (
        cells.groupBy("row_key", "family", "qualifier")
        .agg(newest.alias("_c"))
        .select("row_key", "family", "qualifier", "_c.version", "_c.seq", "_c.value")
    )


def check_families(cells: DataFrame, families=FAMILIES) -> DataFrame:
    """Fail the write when a cell names a family the table does not declare."""
    allowed = F.col("family").isin(list(families))
    return cells.withColumn(
        "family",
        F.when(allowed, F.col("family")).otherwise(
            F.raise_error(F.concat(F.lit("undeclared column family: "), F.col("family")))
        ),
    )


@contextmanager
def _declared(spark: SparkSession, path: str, buckets: int) -> Iterator[str]:
    """A table name for a store's folder while it is opened or written; only tables know of buckets.

    The catalog doesn't list the families, so DataFrames stay good when the name is gone.
    """
    name, setting = f"cells_{uuid.uuid4().hex}", "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        spark.sql(
            f"CREATE TABLE {name} (row_key STRING, family STRING, qualifier STRING, version BIGINT, seq BIGINT, value BINARY) "
            f"USING parquet PARTITIONED BY (family) CLUSTERED BY (row_key) SORTED BY (qualifier) INTO {buckets} BUCKETS "
            "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
        )
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # the files stay
        spark.conf.set(setting, before)


def append_cells(cells: DataFrame, path: str, buckets: int, families=FAMILIES) -> None:
    """Append cells to the store at ``path``, one file for each bucket and family; undeclared families fail the job.

    A store must always be written and read with the same number of buckets.
    """
    with _declared(cells.sparkSession, path, buckets) as name:
        checked = check_families(cells.select(*CELL_COLUMNS), families).repartition(buckets, "row_key")
        checked.select(*[c for c in CELL_COLUMNS if c != "family"], "family").write.insertInto(name)


def read_cells(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """The store's cells, known to Spark to be dealt by ``row_key``."""
    with _declared(spark, path, buckets) as name:
        return spark.table(name).select(*CELL_COLUMNS)
