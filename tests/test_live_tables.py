"""Tables that streams correct in place: every micro-batch counts once, and readers see whole steps."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratoflow.session import run_folder
from stratoflow.sources.part_table import PartTable
from stratoflow.streaming import live_windows, silence
from tests.helpers import normalized

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType())])
START = dt.datetime(2026, 3, 2)


def rows_of(spark, *rows):
    return spark.createDataFrame(list(rows), "part string, key string, value long")


def test_parts_are_replaced_together(spark):
    table = PartTable(spark, run_folder(spark, "test_parts"), SCHEMA)
    assert table.read().count() == 0 and table.last_step() is None
    odd = "Côte d'Ivoire / 100% = \"x\""
    table.replace(0, rows_of(spark, ("a", "k", 1), ("a", "l", 2), (odd, "m", 3)), ["a", odd])
    before = table.read()
    table.replace(1, rows_of(spark, ("a", "k", 9)), ["a", odd], {"seen": 7})
    assert normalized(before.collect()) == [("k", 1), ("l", 2), ("m", 3)]  # an open reader keeps what it saw
    assert normalized(table.read().collect()) == [("k", 9)] and table.parts() == ["a"] and table.info() == {"seen": 7}
    with pytest.raises(OSError):
        table.replace(1, rows_of(spark, ("a", "k", 5)), ["a"])
    assert normalized(table.read(["a", "none"]).collect()) == [("k", 9)]


def feed(spark, rows):
    """Lines made up for the test: arrival and event time in seconds after the start, and a reading."""
    base = int(START.replace(tzinfo=dt.timezone.utc).timestamp())
    made = [(s, float(base + a), f"{base + e}\t0R1,Dm={v:03d}D") for s, a, e, v in rows]
    return spark.createDataFrame(made, "station string, at double, value string").select("station", F.timestamp_seconds("at").alias("received_at"), "value")


def test_results_are_published_once_and_corrected(spark):
    table = live_windows.results_table(spark, run_folder(spark, "test_live"))
    live_windows.publish_batch(table, feed(spark, [("a", 1, 1, 10), ("a", 8, 8, 30)]), 0)
    assert live_windows.published_results(table).count() == 1  # only the window that ends at 5 is over
    live_windows.publish_batch(table, feed(spark, [("b", 12, 12, 50)]), 1)
    live_windows.publish_batch(table, feed(spark, [("b", 12, 12, 50)]), 1)  # run again after a stop
    whole = live_windows.published_results(table).where("station = 'a' and minute(window_start) = 0 and second(window_start) = 0")
    assert [tuple(r)[3:] for r in whole.collect()] == [(2, 10, 30, 2, 10, 30)]
    live_windows.publish_batch(table, feed(spark, [("a", 4000, 2, 5)]), 2)  # over an hour late
    assert [tuple(r)[3:] for r in live_windows.published_results(table).where("station = 'a' and second(window_start) = 0").collect()] == [(2, 10, 30, 3, 5, 30)]
    assert table.read([live_windows.OPEN]).count() == 0 and live_windows.published_results(table, True).where("station = 'b'").count() == 2


def test_alarms_come_during_the_silence(spark):
    table = silence.alarm_table(spark, run_folder(spark, "test_alarms"))
    silence.take_batch(table, feed(spark, [("a", 0, 0, 1), ("a", 60, 0, 1), ("b", 60, 0, 1)]), 0)
    assert silence.alarms(table).count() == 0
    silence.take_batch(table, feed(spark, [("b", 120, 0, 1)]), 1)
    assert silence.alarms(table).count() == 0  # exactly a minute is no silence
    silence.take_batch(table, feed(spark, [("b", 121, 0, 1)]), 2)
    assert [(r.station, r.cleared_at) for r in silence.alarms(table).collect()] == [("a", None)]
    silence.take_batch(table, feed(spark, [("a", 150, 0, 1), ("a", 150, 0, 1)]), 3)
    found = silence.alarms(table).select("station", F.unix_seconds("cleared_at")).collect()
    assert list(map(tuple, found)) == [("a", int(START.replace(tzinfo=dt.timezone.utc).timestamp()) + 150)]


@pytest.mark.parametrize("batches", [1, 4])
def test_alarms_do_not_depend_on_batches(spark, batches):
    draw = random.Random(6)
    at = sorted(draw.uniform(0, 3000) for _ in range(120))
    lines = [(draw.choice("abc"), t, 0, 1) for t in at]
    table, size = silence.alarm_table(spark, run_folder(spark, "test_alarms")), -(-len(lines) // batches)
    for step in range(batches):
        silence.take_batch(table, feed(spark, lines[step * size : (step + 1) * size]), step)
    expected = []
    for station in "abc":
        own = [t for s, t, *_ in lines if s == station]
        for a, b in zip(own, [*own[1:], None]):
            if (b or at[-1]) - a > 60:
                expected.append((station, round(a, 3), b and round(b, 3)))
    found = silence.alarms(table).select("station", F.unix_micros("silent_since") / 1e6, F.unix_micros("cleared_at") / 1e6).collect()
    base = START.replace(tzinfo=dt.timezone.utc).timestamp()
    assert sorted((s, round(a - base, 3), b and round(b - base, 3)) for s, a, b in found) == sorted(expected)
