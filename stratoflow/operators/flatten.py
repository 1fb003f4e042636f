"""Flat views of nested observation rows.

Observation rows nest ``location`` and ``current`` (which nests
``condition``).  Exports and reports use a flat layout: ``location_X``,
``current_X`` and ``condition_X`` columns plus ``*_null`` flags telling a NULL
struct apart from a struct whose fields are all NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratoflow.sources.weather_docs import CONDITION_FIELDS, CURRENT_FIELDS, LOCATION_FIELDS


def flat_columns() -> list[Column]:
    """Column expressions turning an observation row into its flat layout."""
    cols: list[Column] = []
    for name, _ in LOCATION_FIELDS:
        cols.append(F.col("location").getField(name).alias(f"location_{name}"))
    cols.append(F.col("location").isNull().alias("location_null"))
    for name, _ in CURRENT_FIELDS:
        if name == "condition":
            cond = F.col("current").getField("condition")
            for cname, _ in CONDITION_FIELDS:
                cols.append(cond.getField(cname).alias(f"condition_{cname}"))
            cols.append(cond.isNull().alias("condition_null"))
        else:
            cols.append(F.col("current").getField(name).alias(f"current_{name}"))
    cols.append(F.col("current").isNull().alias("current_null"))
    cols.append(F.col("snapshot_time"))
    cols.append(F.col("country"))
    return cols


def flatten_observations(df: DataFrame) -> DataFrame:
    """Flat layout of observation rows (location, current, snapshot_time, country)."""
    return df.select(*flat_columns())


def flat_column_names() -> list[str]:
    """Names of the flat layout, in order."""
    names = [f"location_{n}" for n, _ in LOCATION_FIELDS] + ["location_null"]
    for n, _ in CURRENT_FIELDS:
        if n == "condition":
            names += [f"condition_{c}" for c, _ in CONDITION_FIELDS] + ["condition_null"]
        else:
            names.append(f"current_{n}")
    return names + ["current_null", "snapshot_time", "country"]


def nest_observations(flat: DataFrame) -> DataFrame:
    """Inverse of :func:`flatten_observations`: rebuild the nested structs."""
    loc = F.struct(*[F.col(f"location_{n}").alias(n) for n, _ in LOCATION_FIELDS])
    cond = F.struct(*[F.col(f"condition_{c}").alias(c) for c, _ in CONDITION_FIELDS])
    cur_parts = []
    for n, _ in CURRENT_FIELDS:
        if n == "condition":
            cur_parts.append(F.when(~F.col("condition_null"), cond).alias("condition"))
        else:
            cur_parts.append(F.col(f"current_{n}").alias(n))
    cur = F.struct(*cur_parts)
    return flat.select(
        F.when(~F.col("location_null"), loc).alias("location"),
        F.when(~F.col("current_null"), cur).alias("current"),
        "snapshot_time",
        "country",
    )
