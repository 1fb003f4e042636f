"""Pipe-delimited text export of observation rows.

Rows are flattened (nested fields in declared order, plus flags marking NULL
structs), written as ``|``-separated text in one folder per ``country`` value
(the NULL country included), and read back against the declared flat schema,
then re-nested.  Quoting keeps ``|`` and quotes inside values; backslashes and
line breaks are written as backslash escapes, so a row is one line and files can
be split.  NULL is the marker backslash-N, which no escaped text equals, and
empty text a quoted empty field.  Doubles are written in their shortest exact form
and timestamps with microseconds, so values read back equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratoflow.operators.flatten import flatten_observations, nest_observations
from stratoflow.sources.weather_docs import CONDITION_FIELDS, CURRENT_FIELDS, LOCATION_FIELDS

_TEXT_OPTIONS = {
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nanValue": "NaN",
    # NULL is written as an unquoted \N, empty text as a quoted empty field.
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _flat_schema() -> T.StructType:
    fields = [T.StructField(f"location_{n}", t) for n, t in LOCATION_FIELDS]
    fields.append(T.StructField("location_null", T.BooleanType()))
    for n, t in CURRENT_FIELDS:
        if n == "condition":
            fields += [T.StructField(f"condition_{c}", ct) for c, ct in CONDITION_FIELDS]
            fields.append(T.StructField("condition_null", T.BooleanType()))
        else:
            fields.append(T.StructField(f"current_{n}", t))
    fields.append(T.StructField("current_null", T.BooleanType()))
    fields.append(T.StructField("snapshot_time", T.TimestampType()))
    fields.append(T.StructField("country", T.StringType()))
    return T.StructType(fields)


FLAT_SCHEMA = _flat_schema()

# Backslash first, so that the escapes of the others stay apart from it.
_ESCAPES = {"\\": "\\\\", "\r": "\\r", "\n": "\\n", "\0": "\\0"}


def _escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    # An escaped backslash waits as a zero character, which escaped text never holds.
    text = F.replace(text, F.lit("\\\\"), F.lit("\0"))
    text = F.replace(F.replace(text, F.lit("\\r"), F.lit("\r")), F.lit("\\n"), F.lit("\n"))
    pieces = F.transform(F.split(text, "\0"), lambda part: F.replace(part, F.lit("\\0"), F.lit("\0")))
    return F.array_join(pieces, "\\")


def _texts(rows: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with ``change`` applied to all text but the folder's country."""
    return rows.withColumns({f.name: change(F.col(f.name)) for f in rows.schema if f.dataType == T.StringType() and f.name != "country"})


def write_delimited_history(rows: DataFrame, path: str) -> None:
    """Write observation rows as pipe-delimited text, one folder per country."""
    (
        _texts(flatten_observations(rows), _escape)
        .hint("rebalance", "country")
        .write.mode("errorifexists")
        .options(**_TEXT_OPTIONS)
        .partitionBy("country")
        .csv(path)
    )


def read_delimited_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a pipe-delimited export back into nested observation rows."""
    flat = (
        spark.read.schema(FLAT_SCHEMA)
        .options(**_TEXT_OPTIONS, mode="FAILFAST")
        .csv(path)
    )
    return nest_observations(_texts(flat, _unescape))
