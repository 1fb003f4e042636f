"""Weather reports, named tables and forecasts on small tables made up here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stratoflow.operators.gaps import gaps
from stratoflow.plans import forecast, sensors, weather_docs, weather_history, weather_tables
from stratoflow.session import read_table, run_folder
from stratoflow.sources.weather_docs import OBSERVATION_SCHEMA, parse_documents
from tests.helpers import normalized

HISTORY = [  # country, city, local time, temperature
    ("X", "a", "2026-03-01 9:05", 1.0), ("X", "a", "2026-03-01 10:00", 3.0), ("X", "b", "2026-03-01 10:00", None),
    ("Y", "c", "unknown", 5.0), ("Y", "c", "2026-03-02 5:59", 7.0), (None, None, None, None),
]


def body(country, name, at, temp, **more):
    return json.dumps({"location": {"country": country, "name": name, "localtime": at}, "current": {"last_updated": at, "temp_c": temp}} | more)


def write(spark, history, bodies):
    folder = run_folder(spark, "made_up_weather")
    rows = [
        {"location": c and {"country": c, "name": n, "localtime": t}, "current": c and {"last_updated": t, "temp_c": y},
         "snapshot_time": dt.datetime(2026, 3, 3), "country": c}
        for c, n, t, y in history
    ]
    spark.createDataFrame(rows, OBSERVATION_SCHEMA).write.parquet(f"{folder}/weather_history.parquet")
    docs = [(i, 202603020000 + i % 2, f"{i}.json", i, dt.datetime(2026, 3, 2), b) for i, b in enumerate(bodies)]
    spark.createDataFrame(
        docs, "doc_id long, batch_id long, file_name string, place_id long, fetched_at timestamp, body string"
    ).write.parquet(f"{folder}/weather_docs.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark):
    return write(spark, HISTORY, [
        body("X", "a", "2026-03-01 9:00", 1.0), body("X", "a", "2026-03-01 9:00", 1.0), body("X", "a", "2026-03-02 9:00", 3.0),
        body("Y", "c", "unknown", 5.0), body(" ", "c", "2026-03-02 9:00", 5.0), body("X", "a", "u", 1.0, error={"code": 1}), "<html>",
    ])


def test_current_weather(spark, tables):
    shown = lambda df: {(r.country, r.name, r.localtime, r.temp_c) for r in df.collect()}
    assert shown(weather_history.current_weather(spark, tables)) == {HISTORY[1], HISTORY[2], HISTORY[4]}
    assert shown(weather_history.current_weather_string_order(spark, tables)) == {HISTORY[0], HISTORY[3]}
    assert shown(weather_history.latest_weather_per_city(spark, tables)) == {HISTORY[1], HISTORY[2], HISTORY[4]}
    assert weather_history.daytime_observations(spark, tables).count() == 3
    means = weather_history.country_temperature_means(spark, tables).collect()
    assert [(r.country, r.x, r.xbar, r.ybar) for r in means] == [("X", -31, -31.0, 2.0)] * 3


def test_document_reports(spark, tables):
    rejects = {r.doc_id: r.reason for r in weather_docs.weather_doc_rejects(spark, tables).collect()}
    assert rejects == {4: "missing_key", 5: "error_body", 6: "malformed"}
    assert {(r.doc_id, r.country, r.temp_c) for r in weather_docs.weather_snapshot(spark, tables).collect()} == {
        (0, "X", 1.0), (1, "X", 1.0), (2, "X", 3.0), (3, "Y", 5.0)
    }
    assert weather_docs.weather_staging(spark, tables).count() == 4
    assert weather_docs.staged_distinct_rows(spark, tables).count() == 3


def test_repeated_member_names_are_read(spark):
    good = '{"location": {"country": "X"}, "current": {"last_updated": "u\'s", "last_updated": "v"}, "a": 1, "a": 2}'
    bad = [good + "x", good + good, good[:-1], good.replace('"a": 1', "'a': 1"), good.replace("1", "tru"), good + ',"end":""} {}', f"[{good}]"]
    docs = spark.createDataFrame([(b,) for b in [good, *bad]], "body string")
    rows = parse_documents(docs).collect()
    assert [r.reject_reason for r in rows] == [None, *["malformed"] * len(bad)]


def test_named_tables(spark, tables):
    counts = {(r.table_name, r.country, r.rows) for r in weather_tables.warehouse_named_tables(spark, tables).collect()}
    assert counts == {
        ("land.weatherdata", "X", 3), ("land.weatherdata", "Y", 1), ("land.mystage", "X", 3), ("land.mystage", "Y", 1),
        ("expl.weatherdata", "X", 3), ("expl.weatherdata", "Y", 2), ("expl.weatherdata", None, 1),
    }
    weather_tables.declare_tables(spark, run_folder(spark, "again"))
    assert spark.table("expl.weatherdata").count() == 6
    kinds = {n: spark.catalog.getTable(n).tableType for n in (weather_tables.LANDING, weather_tables.STAGING, weather_tables.HISTORY)}
    assert list(kinds.values()) == ["EXTERNAL", "MANAGED", "MANAGED"]


def test_rebuild_starts_afresh(spark, tables):
    for _ in range(2):
        rows = weather_tables.weather_warehouse_rebuild(spark, tables).collect()
        assert sorted((r.country, r.observations, r.latest_localtime, r.beta) for r in rows) == [
            ("X", 2, dt.datetime(2026, 3, 2, 9), 2.0), ("Y", 1, None, None)
        ]
        assert spark.table(weather_tables.LANDING).count() == 0
    former = [t.name for t in spark.catalog.listTables("expl") if t.name.startswith("weatherdata_until_")]
    assert any(spark.table(f"expl.{name}").count() == 3 for name in former)  # nothing is deleted


def test_forecast_carries_trend_and_hours_forward(spark):
    start, warm = dt.datetime(2026, 1, 5), {6: -4.0, 15: 4.0}
    at = lambda day, hour: (start + dt.timedelta(days=day, hours=hour)).strftime("%Y-%m-%d %H:%M")
    past = [("X", "a", at(d, h), 10 + 0.2 * d + warm[h]) for d in range(63) for h in warm]
    new = [("X", "a", 70, 6), ("X", "a", 80, 15), ("X", "new", 70, 15), ("Z", "new", 70, 15), ("X", "a", 10, 6)]
    folder = write(spark, past, [body(c, n, at(d, h), None) for c, n, d, h in new])
    got = {r.doc_id: r.forecast_c for r in forecast.temperature_forecast(spark, folder).collect()}
    assert set(got) == {0, 1, 2, 3}
    assert abs(got[0] - 20) < 1 and abs(got[1] - 30) < 1
    assert abs(got[2] - got[3]) < 1e-9 and abs(got[2] - 20.2) < 0.5
    empty = write(spark, [], [body("X", "a", at(70, 6), None)])
    assert [r.forecast_c for r in forecast.temperature_forecast(spark, empty).collect()] == [0.0]


def test_gaps_across_spans(spark):
    times = [0, 5, 5, 70, 99, 100, 350, 1000, 1001]
    df = spark.createDataFrame([("a", t) for t in times] + [("b", 7), (None, 1), (None, 90)], "k string, t long")
    found = gaps(df, ["k"], "t", min_gap=60, span=100)
    assert normalized(found.collect()) == normalized(
        [("a", 5, 70), ("a", 100, 350), ("a", 350, 1000), (None, 1, 90)]
    )
    assert found.where(F.col("gap_end").isNull()).count() == 0


def test_batches_and_places_are_reported(spark):
    twice = body("X", "a", "2026-03-01 9:00", 1.0)
    known = body("X", "a", "2026-03-01 10:00", 2.0)
    folder = write(spark, HISTORY, [twice, known, twice, "<html>", body("", "a", "2026-03-01 9:00", 1.0), body("Y", "c", "2026-03-01 9:00", None)])
    report = {tuple(r)[1:] for r in weather_docs.ingest_batch_report(spark, folder).collect()}
    # documents, valid, rejected, new keys, repeated bodies
    assert report == {(3, 2, 1, 1, 2), (3, 2, 1, 1, 0)}
    places = [(0, "a,X", "X", True), (3, "b,X", "X", True), (4, "c", "Y", False), (9, "d", "Y", True)]
    spark.createDataFrame(places, "place_id long, query string, country string, active boolean").write.parquet(f"{folder}/places.parquet")
    assert {tuple(r) for r in weather_docs.places_without_docs(spark, folder).collect()} == {(3, "b,X", "X", 1), (9, "d", "Y", 0)}


def test_staged_rows_carry_one_stamp(spark, tables):
    stamps = weather_docs.weather_staging(spark, tables).select(F.date_format("snapshot_time", "yyyy-MM-dd HH:mm:ss.SSS")).distinct().collect()
    assert [r[0] for r in stamps] == ["2026-04-01 00:00:00.000"]


def test_structure_is_inferred(spark, tables):
    read = weather_docs.weather_inferred_schema_scan(spark, tables)
    current = read.schema["current"].dataType
    assert {f.name: f.dataType.simpleString() for f in current} == {"last_updated": "string", "temp_c": "double"}
    assert read.schema["error"].dataType.simpleString() == "struct<code:bigint>"
    rows = read.select("location.country", "current.temp_c", "_corrupt_record").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [
        ("X", 1.0, None), ("X", 1.0, None), ("X", 3.0, None), ("Y", 5.0, None), (" ", 5.0, None), ("X", 1.0, None), (None, None, "<html>"),
    ]))


def near_rank(values, found, share):
    """Whether ``found`` is one of ``values`` and stands near that share of them."""
    below, upto = sum(v < found for v in values), sum(v <= found for v in values)
    return below < upto and below - 0.01 * len(values) <= share * len(values) <= upto + 0.01 * len(values)


def test_quantiles_stand_where_they_should(spark, odd_dir):
    seen = {}
    for r in read_table(spark, odd_dir, "weather_history").select("country", "current.temp_c").dropna().collect():
        seen.setdefault(r.country, []).append(r.temp_c)
    found = weather_history.approx_temperature_quantiles(spark, odd_dir).collect()
    assert {r.country: r.n for r in found} == {c: len(v) for c, v in seen.items()}
    assert all(near_rank(seen[r.country], r.p50, 0.5) and near_rank(seen[r.country], r.p90, 0.9) for r in found)

    seen = {}
    for r in sensors.sensor_readings(spark, odd_dir).select("station", F.date_trunc("hour", "event_time").alias("hour"), "reading").collect():
        seen.setdefault((r.station, r.hour), []).append(r.reading)
    found = sensors.approx_direction_quantiles(spark, odd_dir).collect()
    assert {(r.station, r.hour): r.n for r in found} == {k: len(v) for k, v in seen.items()}
    assert all(near_rank(seen[r.station, r.hour], r.p50, 0.5) and near_rank(seen[r.station, r.hour], r.p90, 0.9) for r in found)
