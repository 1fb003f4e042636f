"""Reports over the country-partitioned weather history.

Each public function takes ``(spark, data_dir)``, reads the ``weather_history``
table from ``data_dir`` and returns a lazy DataFrame.  The building blocks take
DataFrames and parameters so they can be reused on any history.

Local times are the place's wall clock as sent (``yyyy-MM-dd H:mm``) and are
compared as times, not text, unless a function says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.functions.timefmt import day_offset, daytime, parse_local_time
from stratoflow.operators.flatten import flatten_observations
from stratoflow.operators.latest import rows_at_group_max
from stratoflow.operators.trend import slope
from stratoflow.session import read_table

TREND_AS_OF = dt.date(2026, 4, 1)

# The nineteen display fields of the current-weather report.
DISPLAY_FIELDS = [
    "temp_c", "temp_f", "condition", "wind_mph", "wind_kph", "wind_degree", "wind_dir",
    "pressure_mb", "pressure_in", "precip_mm", "precip_in", "humidity", "cloud",
    "feelslike_c", "feelslike_f",
]


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_history")


def with_local_time(df: DataFrame) -> DataFrame:
    """Add ``local_ts``, the parsed local observation time (NULL when unreadable)."""
    return df.withColumn("local_ts", parse_local_time(F.col("location.localtime")))


def daytime_rows(df: DataFrame, first_hour: int = 6, last_hour: int = 22) -> DataFrame:
    """Rows whose local hour is within the daytime range; unreadable times drop out."""
    return with_local_time(df).where(daytime(F.col("local_ts"), first_hour, last_hour))


def display_columns(df: DataFrame) -> DataFrame:
    """The current-weather display layout."""
    return df.select(
        "country",
        F.col("location.region").alias("region"),
        F.col("location.name").alias("name"),
        F.col("location.localtime").alias("localtime"),
        *[F.col("current").getField(f).alias(f) for f in DISPLAY_FIELDS],
    )


# ---------------------------------------------------------------- reports


def daytime_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows observed between 06:00 and 22:59 local time, flattened."""
    return flatten_observations(daytime_rows(history(spark, data_dir)))


def trend_rows(df: DataFrame, as_of: dt.date = TREND_AS_OF) -> DataFrame:
    """Daytime rows with a country, as ``x`` (day offset from ``as_of``) and ``y`` (temperature)."""
    return (
        daytime_rows(df.where(F.col("country").isNotNull()))
        .select(
            "country",
            F.col("location.name").alias("name"),
            F.col("location.localtime").alias("localtime"),
            day_offset(F.col("local_ts"), as_of).alias("x"),
            F.col("current.temp_c").alias("y"),
        )
    )


def country_trend(df: DataFrame, as_of: dt.date = TREND_AS_OF, nulls: str = "all_x") -> DataFrame:
    """Daytime temperature slope per country in degrees Celsius per day."""
    rows = trend_rows(df, as_of)
    if nulls == "pairwise":
        rows = rows.where(F.col("y").isNotNull())
    return rows.groupBy("country").agg(slope(F.col("y"), F.col("x"), nulls).alias("beta"))


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the least-squares slope of daytime temperature on day offset."""
    return country_trend(history(spark, data_dir))


def temperature_trend_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the slope over daytime rows that have a temperature."""
    return country_trend(history(spark, data_dir), nulls="pairwise")


def city_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the daytime temperature slope and the number of rows behind it."""
    rows = trend_rows(history(spark, data_dir)).where(F.col("name").isNotNull())
    return rows.groupBy("country", "name").agg(
        F.count(F.lit(1)).alias("observations"),
        slope(F.col("y"), F.col("x")).alias("beta"),
    )


def country_temperature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daytime row with its country's mean temperature and mean day offset.

    The means are aggregated per country (partially, map-side) and joined back,
    rather than computed by a window partitioned by country, so a country
    holding much of the data is not funnelled through one task.
    """
    rows = trend_rows(history(spark, data_dir))
    means = rows.groupBy("country").agg(
        F.avg("x").alias("xbar"), F.avg("y").alias("ybar")
    )
    return rows.join(means, "country").select(
        "country", "localtime", F.col("x").cast("int").alias("x"), "y", "xbar", "ybar"
    )


def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation at its country's latest local time, ties included."""
    df = with_local_time(history(spark, data_dir))
    latest = rows_at_group_max(df, ["country"], F.col("local_ts"))
    return display_columns(latest)


def current_weather_string_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-weather report with the latest local time taken by text order."""
    df = history(spark, data_dir)
    latest = rows_at_group_max(df, ["country"], F.col("location.localtime"))
    return display_columns(latest)


def latest_localtime_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest parsed local observation time per country."""
    df = with_local_time(history(spark, data_dir)).where(F.col("country").isNotNull())
    return (
        df.where(F.col("local_ts").isNotNull())
        .groupBy("country")
        .agg(F.max("local_ts").alias("latest_localtime"))
    )


def latest_weather_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each city's latest local time, ties and repeats included."""
    df = with_local_time(history(spark, data_dir)).withColumn("name", F.col("location.name"))
    latest = rows_at_group_max(df, ["country", "name"], F.col("local_ts"))
    return latest.select(
        "country",
        "name",
        F.col("location.localtime").alias("localtime"),
        F.col("current.last_updated").alias("last_updated"),
        F.col("current.temp_c").alias("temp_c"),
        F.col("current.humidity").alias("humidity"),
        F.col("current.condition.text").alias("condition_text"),
    )


def history_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per country partition value, the NULL partition included."""
    return history(spark, data_dir).groupBy("country").agg(F.count(F.lit(1)).alias("rows"))


def daily_country_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and local date: observations, readings and temperature extremes and mean."""
    df = with_local_time(history(spark, data_dir))
    df = df.where(F.col("country").isNotNull() & F.col("local_ts").isNotNull())
    t = F.col("current.temp_c")
    return df.groupBy("country", F.to_date("local_ts").alias("local_date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(t).alias("readings"),
        F.min(t).alias("min_temp_c"),
        F.max(t).alias("max_temp_c"),
        F.avg(t).alias("mean_temp_c"),
    )


def history_rollup_daily_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and local date: observations, and extremes and means of temperature and humidity."""
    df = with_local_time(history(spark, data_dir)).withColumn("name", F.col("location.name"))
    df = df.where("country is not null and name is not null and local_ts is not null")
    measures = [
        f(F.col(f"current.{c}")).alias(f"{label}_{c}")
        for c in ("temp_c", "humidity") for label, f in (("min", F.min), ("max", F.max), ("mean", F.avg))
    ]
    return df.groupBy("country", "name", F.to_date("local_ts").alias("local_date")).agg(
        F.count("*").alias("observations"), *measures
    )


def condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each sky condition text was observed per country."""
    df = history(spark, data_dir).where(F.col("country").isNotNull())
    return df.groupBy("country", F.col("current.condition.text").alias("condition_text")).agg(
        F.count(F.lit(1)).alias("observations")
    )


def history_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """History keys (country, last_updated) held by more than one row."""
    df = history(spark, data_dir).where(
        F.col("country").isNotNull() & F.col("current.last_updated").isNotNull()
    )
    return (
        df.groupBy("country", F.col("current.last_updated").alias("last_updated"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.col("location.name")).alias("cities"),
            F.count_distinct(F.col("snapshot_time")).alias("snapshots"),
        )
        .where(F.col("rows") >= 2)
    )


def weather_observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than an hour without an observation, per city."""
    from stratoflow.operators.gaps import gaps

    df = history(spark, data_dir).select(
        "country",
        F.col("location.name").alias("name"),
        F.col("current.last_updated_epoch").alias("t"),
    ).where(F.col("country").isNotNull() & F.col("name").isNotNull() & F.col("t").isNotNull())
    g = gaps(df, ["country", "name"], "t", min_gap=3600)
    return g.select(
        "country",
        "name",
        F.timestamp_seconds("gap_start").alias("gap_start"),
        F.timestamp_seconds("gap_end").alias("gap_end"),
        ((F.col("gap_end") - F.col("gap_start")) / 3600.0).alias("gap_hours"),
    )


def approx_distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct city names per country, from sketches that are exact for small numbers."""
    df = history(spark, data_dir).where(
        F.col("country").isNotNull() & F.col("location.name").isNotNull()
    )
    return df.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("location.name", 14)).cast("double").alias("cities")
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of temperature per country."""
    df = history(spark, data_dir).where(
        F.col("country").isNotNull() & F.col("current.temp_c").isNotNull()
    )
    t = F.col("current.temp_c")
    q = F.percentile_approx(t, [0.5, 0.9], 10000)
    return df.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "country", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over views named like the input tables, stating what the
# reports above return; the tests compare each report with its statement.

_LOCAL_TS_SQL = (
    "CASE WHEN regexp_full_match(location.localtime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}') "
    "THEN try_strptime(location.localtime, '%Y-%m-%d %H:%M') END"
)

_TREND_ROWS_SQL = f"""
    SELECT country, location.name AS name,
           date_diff('day', DATE '2026-04-01', CAST(lt AS DATE)) AS x, "current".temp_c AS y
    FROM (SELECT *, {_LOCAL_TS_SQL} AS lt FROM weather_history)
    WHERE country IS NOT NULL AND hour(lt) BETWEEN 6 AND 22
"""

COUNTRY_TREND_SQL = f"""
WITH r AS ({_TREND_ROWS_SQL}),
m AS (SELECT country, avg(x) AS xbar, avg(y) AS ybar FROM r GROUP BY country)
SELECT country,
       sum(CASE WHEN y IS NOT NULL THEN (x - xbar) * (y - ybar) END)
         / NULLIF(sum((x - xbar) * (x - xbar)), 0) AS beta
FROM r JOIN m USING (country) GROUP BY country
"""

COUNTRY_TREND_PAIRWISE_SQL = f"""
WITH r AS (SELECT * FROM ({_TREND_ROWS_SQL}) WHERE y IS NOT NULL),
m AS (SELECT country, avg(x) AS xbar, avg(y) AS ybar FROM r GROUP BY country)
SELECT country, sum((x - xbar) * (y - ybar)) / NULLIF(sum((x - xbar) * (x - xbar)), 0) AS beta
FROM r JOIN m USING (country) GROUP BY country
"""

CITY_TREND_SQL = f"""
WITH r AS (SELECT * FROM ({_TREND_ROWS_SQL}) WHERE name IS NOT NULL),
m AS (SELECT country, name, avg(x) AS xbar, avg(y) AS ybar FROM r GROUP BY country, name)
SELECT country, name, CAST(count(*) AS BIGINT) AS observations,
       sum(CASE WHEN y IS NOT NULL THEN (x - xbar) * (y - ybar) END)
         / NULLIF(sum((x - xbar) * (x - xbar)), 0) AS beta
FROM r JOIN m USING (country, name) GROUP BY country, name
"""

PARTITION_COUNTS_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS rows FROM weather_history GROUP BY country
"""

DAILY_COUNTRY_WEATHER_SQL = f"""
SELECT country, CAST(lt AS DATE) AS local_date, CAST(count(*) AS BIGINT) AS observations,
       CAST(count("current".temp_c) AS BIGINT) AS readings, min("current".temp_c) AS min_temp_c,
       max("current".temp_c) AS max_temp_c, avg("current".temp_c) AS mean_temp_c
FROM (SELECT *, {_LOCAL_TS_SQL} AS lt FROM weather_history)
WHERE country IS NOT NULL AND lt IS NOT NULL
GROUP BY country, CAST(lt AS DATE)
"""

ROLLUP_DAILY_CITY_SQL = f"""
SELECT country, location.name AS name, CAST(lt AS DATE) AS local_date, CAST(count(*) AS BIGINT) AS observations,
       min("current".temp_c), max("current".temp_c), avg("current".temp_c),
       min("current".humidity), max("current".humidity), avg("current".humidity)
FROM (SELECT *, {_LOCAL_TS_SQL} AS lt FROM weather_history)
WHERE country IS NOT NULL AND location.name IS NOT NULL AND lt IS NOT NULL
GROUP BY ALL
"""

CONDITION_COUNTS_SQL = """
SELECT country, "current".condition.text AS condition_text, CAST(count(*) AS BIGINT) AS observations
FROM weather_history WHERE country IS NOT NULL GROUP BY ALL
"""

KEY_DUPLICATES_SQL = """
SELECT country, "current".last_updated AS last_updated, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT location.name) AS BIGINT) AS cities,
       CAST(count(DISTINCT snapshot_time) AS BIGINT) AS snapshots
FROM weather_history
WHERE country IS NOT NULL AND "current".last_updated IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

LATEST_LOCALTIME_SQL = f"""
SELECT country, max(lt) AS latest_localtime
FROM (SELECT *, {_LOCAL_TS_SQL} AS lt FROM weather_history)
WHERE country IS NOT NULL AND lt IS NOT NULL GROUP BY country
"""

OBSERVATION_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT country, location.name AS name, "current".last_updated_epoch AS t
  FROM weather_history
  WHERE country IS NOT NULL AND location.name IS NOT NULL AND "current".last_updated_epoch IS NOT NULL),
p AS (SELECT *, lead(t) OVER (PARTITION BY country, name ORDER BY t) AS nxt FROM d)
SELECT country, name, to_timestamp(t) AS gap_start, to_timestamp(nxt) AS gap_end,
       (nxt - t) / 3600.0 AS gap_hours
FROM p WHERE nxt - t > 3600
"""
