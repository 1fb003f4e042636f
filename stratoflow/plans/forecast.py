"""Temperature forecasts from the weather history.

A forecast adds up a city's usual temperature, how the hour of the day departs
from it, and the city's trend carried forward.  Trends of cities with few or
close observations lean on that of their country.  Everything is learned by
aggregates, whose results have a row per city at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.functions.timefmt import day_offset, parse_local_time
from stratoflow.plans.weather_docs import parsed_documents
from stratoflow.plans.weather_history import history
from stratoflow.sources.weather_docs import valid_documents

FORECAST_FROM = dt.date(2026, 3, 9)
# Squared days of observation at which a trend counts as much as the one it leans on.
CITY_PRIOR, COUNTRY_PRIOR = 20_000.0, 1_000.0


def observed(df: DataFrame, start: dt.date, *columns: str | Column) -> DataFrame:
    """``columns`` with country, city, hour, and days from ``start`` to the observation."""
    at = parse_local_time("current.last_updated")
    return df.withColumn("at", at).where("at is not null").select(
        *columns, F.col("location.country").alias("country"), F.col("location.name").alias("name"), F.hour("at").alias("hour"),
        (day_offset(F.col("at"), start) + (F.hour("at") * 60 + F.minute("at")) / 1440).alias("day"),
    )


def forecast(rows: DataFrame, past: DataFrame) -> DataFrame:
    """``rows`` with ``forecast_c``, learned from the ``temp_c`` of ``past``; both as ``observed`` returns them.

    An unknown city gets its country's usual temperature, an unknown country
    that of all, and 0 if ``past`` is empty.
    """
    city, past = ["country", "name"], past.where("temp_c is not null")
    usual = past.groupBy(*city).agg(F.avg("temp_c").alias("usual"))
    hours = past.join(usual, city).groupBy("hour").agg(F.avg(F.col("temp_c") - F.col("usual")).alias("by_hour"))
    level = past.join(hours, "hour", "left").withColumn("rest", F.col("temp_c") - F.coalesce("by_hour", F.lit(0.0)))
    cities = level.groupBy(*city).agg(
        F.count("*").alias("n"), F.avg("day").alias("mean_day"), F.avg("rest").alias("city_c"),
        F.regr_sxy("rest", "day").alias("sxy"), F.regr_sxx("rest", "day").alias("sxx"),
    )
    mean = F.sum(F.col("city_c") * F.col("n")) / F.sum("n")
    countries = cities.groupBy("country").agg(
        mean.alias("country_c"), (F.sum("sxy") / (F.sum("sxx") + COUNTRY_PRIOR)).alias("country_slope")
    )
    slope = (F.col("sxy") + CITY_PRIOR * F.col("country_slope")) / (F.col("sxx") + CITY_PRIOR)
    total = (
        F.coalesce("city_c", "country_c", cities.agg(mean).scalar(), F.lit(0.0))
        + F.coalesce("by_hour", F.lit(0.0))
        + F.coalesce(slope * (F.col("day") - F.col("mean_day")), F.lit(0.0))
    )
    known = rows.join(hours, "hour", "left").join(cities, city, "left").join(countries, "country", "left")
    return known.select(*[known[c] for c in rows.columns], total.alias("forecast_c"))


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for landed observations from ``FORECAST_FROM`` on, learned from earlier history."""
    past = observed(history(spark, data_dir), FORECAST_FROM, F.col("current.temp_c").alias("temp_c")).where("day < 0")
    docs = valid_documents(parsed_documents(spark, data_dir))
    new = observed(docs, FORECAST_FROM, "doc_id", F.col("current.last_updated").alias("last_updated")).where("day >= 0")
    return forecast(new, past).select("doc_id", "country", "name", "last_updated", "forecast_c")
