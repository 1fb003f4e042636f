"""Wind-sensor feed jobs: readings, sliding-window extremes and feed health.

Each public function takes ``(spark, data_dir)`` and reads ``sensor_lines``
(``station, received_at, value``) from ``data_dir``.  The window reports are
computed by a checkpointed stream over the landed feed, which keeps a summary
of each window per micro-batch and merges these, so late lines still count.

Windows are 10 seconds long and start every 5 seconds of event time, aligned
to the epoch and half-open, unless a job says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratoflow.functions.sensor import (
    air_temperature,
    epoch_seconds,
    event_time,
    hour_start,
    record_type,
    wind_direction,
    wind_speed,
)
from stratoflow.operators.gaps import gaps
from stratoflow.operators.sequence import running_max_before
from stratoflow.operators.windows import as_extrema, merge_values, window_summary, window_values
from stratoflow.session import materialize, read_table, run_folder
from stratoflow.streaming import live_windows, silence
from stratoflow.streaming.sensor_stream import (
    direction_windows,
    land_lines,
    read_partials,
    read_windows,
    readings,
    start_window_stream,
)

SIZE, SLIDE = "10 seconds", "5 seconds"
LATE_AFTER_SECONDS = 60
COMPASS_POINTS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]
# Epoch, tab, record type, then fields such as ",Dm=312D".
GOOD_LINE = r"^[0-9]{1,10}\t[^,=\t]+(?:,[A-Za-z]+=-?[0-9]+(?:\.[0-9]+)?[A-Za-z]*)++\z"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines")


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed wind-direction readings; lines without an epoch or a reading drop out."""
    return readings(lines(spark, data_dir))


def _extrema(summary: DataFrame, keys: list[str]) -> DataFrame:
    return as_extrema(summary, keys, "readings", "min_reading", "max_reading", cast="int")


def sensor_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per station and sliding window."""
    s = _streamed(spark, data_dir, "sensor_window_counts", direction_windows)
    return s.select("station", "window_start", "window_end", F.col("n").alias("readings"))


def sensor_window_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of each station's sliding windows, by event time then value."""

    def collect(feed: DataFrame) -> DataFrame:
        return window_values(readings(feed), ["station"], "event_time", "reading", SIZE, SLIDE)

    return merge_values(read_partials(spark, _run_stream(spark, data_dir, "sensor_window_values", collect)), ["station"])


def sensor_window_extrema_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window extremes where a line with an epoch but no direction reads as 0."""

    def summarize(feed: DataFrame) -> DataFrame:
        reading = F.coalesce(wind_direction(F.col("value")), F.lit(0)).alias("reading")
        timed = feed.select("station", event_time(F.col("value")).alias("event_time"), reading)
        return window_summary(timed, ["station"], "event_time", "reading", SIZE, SLIDE)

    return _extrema(_streamed(spark, data_dir, "sensor_window_extrema_zero_fill", summarize), ["station"])


def sensor_window_extrema_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window extremes over arrival time: 10-second windows starting every second."""

    def summarize(feed: DataFrame) -> DataFrame:
        arrived = feed.select("station", "received_at", wind_direction(F.col("value")).alias("reading"))
        return window_summary(arrived, ["station"], "received_at", "reading", SIZE, "1 second")

    return _extrema(_streamed(spark, data_dir, "sensor_window_extrema_arrival", summarize), ["station"])


def sensor_global_window_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window extremes over all stations merged into one feed."""

    def summarize(feed: DataFrame) -> DataFrame:
        return window_summary(readings(feed), [], "event_time", "reading", SIZE, SLIDE)

    return _extrema(_streamed(spark, data_dir, "sensor_global_window_extrema", summarize, keys=()), [])


def sensor_tumbling_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and whole UTC minute: count, extremes and mean of the readings."""

    def summarize(feed: DataFrame) -> DataFrame:
        return window_summary(readings(feed), ["station"], "event_time", "reading", "1 minute")

    s = _streamed(spark, data_dir, "sensor_tumbling_extrema", summarize)
    out = as_extrema(s, ["station"], "readings", "min_reading", "max_reading", "mean_reading", cast="int")
    return out.withColumnRenamed("window_start", "minute").drop("window_end")


def sensor_wind_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window count, extremes and mean of the mean wind speed (``Sm``)."""

    def summarize(feed: DataFrame) -> DataFrame:
        timed = feed.select(
            "station", event_time(F.col("value")).alias("event_time"), wind_speed(F.col("value")).alias("speed")
        )
        return window_summary(timed, ["station"], "event_time", "speed", SIZE, SLIDE)

    s = _streamed(spark, data_dir, "sensor_wind_speed_windows", summarize)
    return as_extrema(s, ["station"], "speeds", "min_speed", "max_speed", "mean_speed")


def sensor_direction_circular_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wind direction of each sliding window as that of the summed unit vectors, right across north.

    NULL where the directions cancel out.
    """

    def summarize(feed: DataFrame) -> DataFrame:
        angle = F.radians("reading")
        return readings(feed).where("reading <= 360").groupBy("station", F.window("event_time", SIZE, SLIDE).alias("w")).agg(
            F.count("*").alias("n"), F.sum(F.cos(angle)).alias("north"), F.sum(F.sin(angle)).alias("east")
        )

    sink = _run_stream(spark, data_dir, "sensor_direction_circular_mean", summarize)
    sums = read_partials(spark, sink).groupBy("station", "w").agg(*[F.sum(c).alias(c) for c in ("n", "north", "east")])
    degrees = F.round(F.pmod(F.degrees(F.atan2("east", "north")), F.lit(360.0)), 3) % 360
    return sums.select(
        "station", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.col("n").alias("readings"),
        F.when(F.hypot("east", "north") >= 1e-6, degrees).alias("mean_direction"),
    )


def sensor_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, and how strongly, the wind blows from each of 16 compass points at each station."""
    wind = lines(spark, data_dir).select(
        "station", wind_direction("value").alias("direction"), wind_speed("value").alias("speed")
    ).where("direction <= 360 and speed is not null")
    points = F.array(*map(F.lit, COMPASS_POINTS))
    sector = F.floor((F.col("direction") + 11.25) / 22.5).cast("int") % 16
    per_sector = wind.groupBy("station", F.element_at(points, sector + 1).alias("sector")).agg(
        F.count("*").alias("readings"), F.avg("speed").alias("mean_speed"), F.max("speed").alias("max_speed")
    )
    # sixteen rows a station at most
    total = F.sum("readings").over(Window.partitionBy("station"))
    return per_sector.select("station", "sector", "readings", (F.col("readings") / total).alias("share"), "mean_speed", "max_speed")


def sensor_wind_with_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wind line with its station's latest air temperature at or before its event time.

    Lines meet by station and hour; each hour starts from the last temperature
    before it, so a busy station is spread over as many tasks as it has hours.
    """
    timed = lines(spark, data_dir).select(
        "station", "received_at", epoch_seconds("value").alias("epoch"), wind_speed("value").alias("speed"),
        air_temperature("value").alias("air"),
    ).where("epoch is not null").withColumn("hour", F.floor(F.col("epoch") / 3600))
    air = timed.where("air is not null").groupBy("station", "hour", "epoch").agg(F.avg("air").alias("mean_air")).select(
        "station", "hour", "epoch", F.struct("epoch", "mean_air").alias("known")
    )
    hours = timed.select("station", "hour").distinct().unionByName(air.select("station", "hour", "known"), allowMissingColumns=True)
    before = Window.partitionBy("station").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # a row an hour
    carried = hours.groupBy("station", "hour").agg(F.max("known").alias("known")).select(
        "station", "hour", F.max("known").over(before).alias("known")
    )
    wind = timed.where("speed is not null").select("station", "hour", "epoch", "received_at", "speed")
    both = wind.unionByName(air, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy("station", "hour").orderBy(F.asc_nulls_first("epoch")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return both.withColumn("latest", F.max("known").over(so_far)).where("speed is not null").select(
        "station", "received_at", F.timestamp_seconds("epoch").alias("event_time"), "speed",
        F.timestamp_seconds("latest.epoch").alias("air_time"), F.col("latest.mean_air").alias("air_temp_c"),
    )


def sensor_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a table of measurements, one row per field, and set unreadable lines aside.

    A line that was sent again loads once.  Unreadable lines are kept unchanged
    in a table of their own beside the measurements.
    """
    folder = run_folder(spark, "sensor_feed_load")
    stripped = lines(spark, data_dir).withColumn("line", F.btrim("value", F.lit(" \r\n")))
    good = F.coalesce(F.col("line").rlike(GOOD_LINE), F.lit(False))
    stripped.where(~good).select("station", "received_at", "value").write.parquet(f"{folder}/quarantine")
    fields = F.slice(F.split("line", ","), F.lit(2), F.size(F.split("line", ",")))
    loaded = stripped.where(good).select("station", "line").distinct().select(
        "station", event_time("line").alias("event_time"), record_type("line").alias("record_type"),
        F.posexplode(fields).alias("place", "field"),
    )
    part = lambda i: F.regexp_extract("field", r"^([A-Za-z]+)=(-?[0-9.]+)([A-Za-z]*)\z", i)
    return materialize(
        loaded.select(
            "station", "event_time", "record_type", (F.col("place") + 1).alias("position"), part(1).alias("name"),
            part(2).cast("double").alias("value"), part(3).alias("unit"),
        ),
        f"{folder}/measurements",
    )


def sensor_record_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per station, UTC hour and record type."""
    df = lines(spark, data_dir).select(
        "station", epoch_seconds(F.col("value")).alias("epoch"),
        record_type(F.col("value")).alias("record_type"),
    ).where(F.col("epoch").isNotNull())
    return df.groupBy("station", hour_start(F.col("epoch")).alias("hour"), "record_type").agg(
        F.count(F.lit(1)).alias("lines")
    )


def sensor_station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences longer than a minute in each station's feed, by event time."""
    df = lines(spark, data_dir).select("station", epoch_seconds(F.col("value")).alias("t")).where(
        F.col("t").isNotNull()
    )
    g = gaps(df, ["station"], "t", min_gap=60)
    return g.select(
        "station", F.timestamp_seconds("gap_start").alias("gap_start"),
        F.timestamp_seconds("gap_end").alias("gap_end"),
        (F.col("gap_end") - F.col("gap_start")).cast("long").alias("gap_seconds"),
    )


def approx_direction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated hourly median and 90th percentile of wind direction per station."""
    df = sensor_readings(spark, data_dir).withColumn("hour", hour_start(F.unix_seconds("event_time")))
    q = F.percentile_approx("reading", [0.5, 0.9], 10000)
    return df.groupBy("station", "hour").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "station", "hour", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def sensor_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (station, line) once, with its first arrival and number of copies.

    Every micro-batch of the stream writes its own distinct lines, so the stream
    holds no state, and a copy that arrives however late still joins its line in
    the table.
    """

    def distinct(feed: DataFrame) -> DataFrame:
        return feed.groupBy("station", "value").agg(F.min("received_at").alias("first_received"), F.count("*").alias("copies"))

    sink = _run_stream(spark, data_dir, "sensor_stream_dedup", distinct)
    merged = read_partials(spark, sink).groupBy("station", "value").agg(
        F.min("first_received").alias("first_received"), F.sum("copies").alias("copies")
    )
    return materialize(merged, f"{sink}/table")


def sensor_late_lines(spark: SparkSession, data_dir: str,
                      late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Lines whose event time is already behind the feed's watermark when they arrive.

    The watermark at an arrival is the greatest event time among lines that
    arrived strictly earlier (any station), minus ``late_after`` seconds.  It is
    computed per distinct arrival time with a range-partitioned running maximum,
    then joined back to the lines.
    """
    timed = lines(spark, data_dir).withColumn("event_time", event_time(F.col("value"))).where(
        F.col("event_time").isNotNull()
    )
    per_arrival = timed.groupBy("received_at").agg(F.max("event_time").alias("_latest"))
    scratch = run_folder(spark, "sensor_late_lines") + "/arrivals"
    marks = running_max_before(per_arrival, "received_at", "_latest", "_seen", scratch).select(
        "received_at", (F.col("_seen") - F.expr(f"INTERVAL {int(late_after)} SECONDS")).alias("watermark")
    )
    late = timed.join(marks, "received_at").where(F.col("event_time") < F.col("watermark"))
    return late.select(
        "station", "received_at", "value", "event_time", "watermark",
        (F.unix_seconds("watermark") - F.unix_seconds("event_time")).cast("long").alias("delay_seconds"),
    )


# ---------------------------------------------------------------- streaming runs


def _run_stream(spark: SparkSession, data_dir: str, job: str, summarize: Callable[[DataFrame], DataFrame], stops: int = 0) -> str:
    """Land the feed in arrival order and run the windowed stream, restarting ``stops`` times; returns its sink."""
    folder = run_folder(spark, job)
    source, sink, checkpoint = f"{folder}/feed", f"{folder}/sink", f"{folder}/checkpoint"
    _replay(lines(spark, data_dir), source, stops, lambda: start_window_stream(spark, source, sink, checkpoint, summarize))
    return sink


def _replay(feed: DataFrame, source: str, stops: int, start: Callable[[], StreamingQuery]) -> None:
    """Land the feed at ``source`` in parts by arrival time, and run the stream to its end after each part."""
    parts = stops + 1
    edges = [None, None]
    if stops:
        bounds = feed.select(F.percentile_approx(F.unix_micros("received_at"), [i / parts for i in range(1, parts)], 10000)).first()[0]
        edges = [None, *(bounds or [0] * stops), None]
    for after, until in zip(edges, edges[1:]):
        part = feed
        if after is not None:
            part = part.where(F.unix_micros("received_at") > after)
        if until is not None:
            part = part.where(F.unix_micros("received_at") <= until)
        land_lines(part, source)
        start().awaitTermination()


def _streamed(spark: SparkSession, data_dir: str, job: str, summarize: Callable[[DataFrame], DataFrame],
              keys: tuple[str, ...] = ("station",), stops: int = 0) -> DataFrame:
    """Window summaries of the whole feed, merged over the stream's micro-batches."""
    return read_windows(spark, _run_stream(spark, data_dir, job, summarize, stops), keys)


def sensor_window_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, sliding-window extremes of wind direction, from the checkpointed stream."""
    return _extrema(_streamed(spark, data_dir, "sensor_window_extrema", direction_windows), ["station"])


def sensor_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windowed stream stopped after part of the feed and restarted from its checkpoint."""
    return _extrema(_streamed(spark, data_dir, "sensor_stream_restart", direction_windows, stops=1), ["station"])


def sensor_live_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was published of each window when it ended, and what it holds after all late lines.

    The stream stops and restarts twice on the way.
    """
    folder = run_folder(spark, "sensor_live_results")
    source, table = f"{folder}/feed", live_windows.results_table(spark, f"{folder}/results")
    _replay(lines(spark, data_dir), source, 2, lambda: live_windows.start_live_results(spark, source, table, f"{folder}/checkpoint"))
    return live_windows.published_results(table, feed_ended=True)


def sensor_silence_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silence of a station that lasted over a minute, with the time at which its alarm was cleared.

    The stream stops and restarts twice on the way.
    """
    folder = run_folder(spark, "sensor_silence_alarms")
    source, table = f"{folder}/feed", silence.alarm_table(spark, f"{folder}/alarms")
    _replay(lines(spark, data_dir), source, 2, lambda: silence.start_alarms(spark, source, table, f"{folder}/checkpoint"))
    return silence.alarms(table)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over a view named ``sensor_lines``, stating what the jobs
# above return; the tests compare each job with its statement.

_EPOCH_SQL = (
    "CASE WHEN strpos(value, chr(9)) > 0 AND regexp_full_match("
    "trim(regexp_extract(value, '^([^\\t]*)\\t', 1), ' '), '[0-9]{1,10}') "
    "THEN CAST(trim(regexp_extract(value, '^([^\\t]*)\\t', 1), ' ') AS BIGINT) END"
)
_READING_SQL = (
    "CASE WHEN regexp_extract(value, '(?s).*Dm=([0-9]+)', 1) <> '' "
    "THEN try_cast(regexp_extract(value, '(?s).*Dm=([0-9]+)', 1) AS INTEGER) END"
)

READINGS_SQL = f"""
SELECT station, received_at, to_timestamp(epoch) AS event_time, reading FROM (
  SELECT station, received_at, {_EPOCH_SQL} AS epoch, {_READING_SQL} AS reading FROM sensor_lines)
WHERE epoch IS NOT NULL AND reading IS NOT NULL
"""

WIND_ROSE_SQL = """
WITH w AS (
  SELECT station, try_cast(regexp_extract(value, '(?s).*Dm=([0-9]+)', 1) AS INTEGER) AS d,
         try_cast(regexp_extract(value, '(?s).*Sm=([0-9]+(?:\\.[0-9]+)?)', 1) AS DOUBLE) AS s FROM sensor_lines),
g AS (
  SELECT station, ['N','NNE','NE','ENE','E','ESE','SE','SSE','S','SSW','SW','WSW','W','WNW','NW','NNW'][
           CAST(floor((d + 11.25) / 22.5) AS INTEGER) % 16 + 1] AS sector,
         CAST(count(*) AS BIGINT) AS readings, avg(s) AS mean_speed, max(s) AS max_speed
  FROM w WHERE d <= 360 AND s IS NOT NULL GROUP BY ALL)
SELECT station, sector, readings, readings / sum(readings) OVER (PARTITION BY station) AS share, mean_speed, max_speed FROM g
"""

_WINDOWED_SQL = f"""
SELECT station, reading, s AS start_epoch FROM (
  SELECT station, reading, epoch - epoch % 5 AS s FROM ({READINGS_SQL.replace('to_timestamp(epoch) AS event_time', 'epoch')})
  UNION ALL
  SELECT station, reading, epoch - epoch % 5 - 5 AS s FROM ({READINGS_SQL.replace('to_timestamp(epoch) AS event_time', 'epoch')}))
"""

WINDOW_COUNTS_SQL = f"""
SELECT station, to_timestamp(start_epoch) AS window_start, to_timestamp(start_epoch + 10) AS window_end,
       CAST(count(*) AS BIGINT) AS readings
FROM ({_WINDOWED_SQL}) GROUP BY station, start_epoch
"""

GLOBAL_WINDOW_EXTREMA_SQL = f"""
SELECT to_timestamp(start_epoch) AS window_start, to_timestamp(start_epoch + 10) AS window_end,
       CAST(count(*) AS BIGINT) AS readings, min(reading) AS min_reading, max(reading) AS max_reading
FROM ({_WINDOWED_SQL}) GROUP BY start_epoch
"""

TUMBLING_EXTREMA_SQL = f"""
SELECT station, to_timestamp(epoch - epoch % 60) AS minute, CAST(count(*) AS BIGINT) AS readings,
       min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS mean_reading
FROM ({READINGS_SQL.replace('to_timestamp(epoch) AS event_time', 'epoch')})
GROUP BY station, epoch - epoch % 60
"""

RECORD_TYPE_COUNTS_SQL = f"""
SELECT station, to_timestamp(epoch - epoch % 3600) AS hour,
       regexp_extract(value, '(?s)^[^\\t]*\\t([^,]*)', 1) AS record_type, CAST(count(*) AS BIGINT) AS lines
FROM (SELECT *, {_EPOCH_SQL} AS epoch FROM sensor_lines) WHERE epoch IS NOT NULL
GROUP BY ALL
"""

STATION_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT station, {_EPOCH_SQL} AS t FROM sensor_lines),
p AS (SELECT *, lead(t) OVER (PARTITION BY station ORDER BY t) AS nxt FROM d WHERE t IS NOT NULL)
SELECT station, to_timestamp(t) AS gap_start, to_timestamp(nxt) AS gap_end, nxt - t AS gap_seconds
FROM p WHERE nxt - t > 60
"""

STREAM_DEDUP_SQL = """
SELECT station, value, min(received_at) AS first_received, CAST(count(*) AS BIGINT) AS copies
FROM sensor_lines GROUP BY station, value
"""

LIVE_RESULTS_SQL = f"""
WITH w AS (
  SELECT station, received_at, reading, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end
  FROM (SELECT station, received_at, reading, epoch, unnest([epoch - epoch % 5, epoch - epoch % 5 - 5]) AS s
        FROM ({READINGS_SQL.replace('to_timestamp(epoch) AS event_time', 'epoch')})))
SELECT station, window_start, window_end,
       CAST(count(*) FILTER (received_at < window_end) AS BIGINT) AS first_readings,
       min(reading) FILTER (received_at < window_end) AS first_min, max(reading) FILTER (received_at < window_end) AS first_max,
       CAST(count(*) AS BIGINT) AS readings, min(reading) AS min_reading, max(reading) AS max_reading
FROM w GROUP BY station, window_start, window_end
"""

SILENCE_ALARMS_SQL = """
WITH l AS (
  SELECT station, received_at, lead(received_at) OVER (PARTITION BY station ORDER BY received_at) AS next_at FROM sensor_lines)
SELECT station, received_at AS silent_since, received_at + INTERVAL 60 SECOND AS raised_at, next_at AS cleared_at
FROM l WHERE coalesce(next_at, (SELECT max(received_at) FROM sensor_lines)) > received_at + INTERVAL 60 SECOND
"""
