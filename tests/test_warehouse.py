"""Landing, loading, archiving and exporting the weather history."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stratoflow.operators.flatten import flatten_observations
from stratoflow.plans import weather_docs
from stratoflow.session import read_table, run_folder
from stratoflow.sources.delimited import read_delimited_history, write_delimited_history
from stratoflow.sources.weather_docs import parse_documents
from tests.helpers import normalized

AS_OF = dt.datetime(2026, 4, 1)


def _doc(doc_id, batch, country, updated, temp, name="A"):
    # Documents made up for the test.
    body = ('{"location": {"country": "%s", "name": "%s", "localtime": "2026-03-02 5:01"}, '
            '"current": {"last_updated": "%s", "temp_c": %s}}') % (country, name, updated, temp)
    return (doc_id, f"{name}.json", 1, dt.datetime(2026, 3, 2), body, batch)


def _docs(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, file_name string, place_id long, fetched_at timestamp, body string, batch_id long")


def test_ingest_adds_distinct_new_rows(spark, small_dir):
    added = weather_docs.weather_ingest(spark, small_dir)
    staged = weather_docs.new_history_rows(spark, small_dir).distinct()
    assert normalized(added.collect()) == normalized(staged.collect())


def test_text_roundtrip_is_exact(spark, odd_dir):
    hist = read_table(spark, odd_dir, "weather_history")
    folder = run_folder(spark, "test_text") + "/text"
    write_delimited_history(hist, folder)
    back = read_delimited_history(spark, folder)
    assert normalized(flatten_observations(back).collect()) == normalized(flatten_observations(hist).collect())


def test_landed_lines_are_single_lines(spark, odd_dir):
    lines = weather_docs.land_weather_docs(spark, odd_dir)
    docs = read_table(spark, odd_dir, "weather_docs")
    assert lines.count() == docs.count()
    assert lines.where(F.col("line").contains("\n") | F.col("line").contains("\r")).count() == 0


def test_recovery_by_its_definition(spark, odd_dir):
    def blank(text):
        return not isinstance(text, str) or not text.strip()

    def read(body):
        try:
            return json.loads(body.strip())
        except ValueError:
            return None

    country = {r.place_id: r.country for r in read_table(spark, odd_dir, "places").collect()}
    held = {(r.country, r.last_updated) for r in read_table(spark, odd_dir, "weather_history").select("country", "current.last_updated").collect()}
    lacking = {}
    for r in read_table(spark, odd_dir, "weather_docs").collect():
        whole = read(r.body)
        if not isinstance(whole, dict) or "error" in whole:
            continue
        place, now = whole.get("location"), whole.get("current")
        if not isinstance(place, dict) or not isinstance(now, dict) or not isinstance(now.get("last_updated"), str):
            continue
        if not blank(place.get("country")):
            held.add((place["country"], now["last_updated"]))
        elif not blank(country.get(r.place_id)):
            lacking[r.doc_id] = (country[r.place_id], place.get("name"), now["last_updated"])
    found = weather_docs.weather_reject_recovery(spark, odd_dir).collect()
    assert {r.doc_id: (r.country, r.name, r.last_updated) for r in found} == lacking and len(found) == len(lacking) > 0
    assert all(r.is_new == ((r.country, r.last_updated) not in held) for r in found)
