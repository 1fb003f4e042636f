"""The cell store: newest cells, relation, import and the report."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stratoflow.plans import bookings
from stratoflow.session import run_folder
from stratoflow.sources.cells import append_cells, latest_cells, relation


def _cells(spark, rows):
    return spark.createDataFrame(
        [(k, f, q, v, s, val if val is None else val.encode("latin-1") if q == "name" and "é" in val else val.encode())
         for k, f, q, v, s, val in rows],
        "row_key string, family string, qualifier string, version long, seq long, value binary",
    )


def test_relation_takes_newest_cells(spark):
    # Bookings made up for the test.
    rows = [
        ("A -- 1", "arrest", "name", 1, 5, "A"), ("A -- 1", "charge", "charge1", 1, 5, "BATTERY"),
        ("A -- 1", "charge", "charge1", 2, 0, "TRESPASS"), ("A -- 1", "arrest", "dob", 1, 5, "1/2/1980"),
        ("B -- 1", "arrest", "name", 1, 7, "Bé"), ("B -- 1", "charge", "charge2", 3, 1, ""),
        ("B -- 1", "charge", "charge2", 3, 0, "OLD"), ("C -- 1", "other", "x", 1, 1, "ignored"),
    ]
    cells = _cells(spark, rows)
    rel = {r.row_key: r for r in relation(cells).collect()}
    assert set(rel) == {"A -- 1", "B -- 1", "C -- 1"}
    assert rel["A -- 1"].charge1 == "TRESPASS" and rel["A -- 1"].charge3 is None
    assert rel["B -- 1"].name == "B�" and rel["B -- 1"].charge2 == ""
    assert rel["C -- 1"].name is None
    newest = {(r.row_key, r.qualifier): r.version for r in latest_cells(cells).collect()}
    assert newest[("A -- 1", "charge1")] == 2


def test_json_records_have_explicit_nulls(spark, small_dir):
    row = bookings.booking_json_records(spark, small_dir).first()
    obj = json.loads(row.json)
    assert list(obj) == ["name", "bookdate", "dob", "charge1", "charge2", "charge3"]


def test_import_is_dense_and_versioned(spark, small_dir):
    new = bookings.booking_import(spark, small_dir)
    seqs = [r.seq for r in new.select("seq").distinct().orderBy("seq").collect()]
    assert seqs == list(range(len(seqs)))
    assert new.groupBy("seq").count().where(F.col("count") != 7).count() == 0
    top = bookings.cells(spark, small_dir).agg(F.max("version")).first()[0]
    assert {r.version for r in new.select("version").distinct().collect()} == {top + 1}


def test_report_matches_brute_force(spark, mid_dir):
    rel = bookings.booking_relation(spark, mid_dir).collect()
    cutoff = dt.datetime(1996, 12, 1, 0, 41)

    def born(t):
        try:
            m, d, y = t.split("/")
            if len(y) != 4 or not (1 <= len(m) <= 2 and 1 <= len(d) <= 2):
                return None
            return dt.datetime(int(y), int(m), int(d))
        except (AttributeError, ValueError):
            return None

    older = younger = theft = contempt = 0
    for r in rel:
        ch = [c for c in (r.charge1, r.charge2, r.charge3) if c is not None]
        b = born(r.dob)
        if any("BATTERY" in c for c in ch) and b is not None:
            older += b < cutoff
            younger += b > cutoff
        theft += any("THEFT" in c for c in ch)
        contempt += any(c == "CONTEMPT OF COURT" for c in ch)
    got = bookings.booking_report(spark, mid_dir).first()
    assert (got.older, got.younger, got.theft, got.contempt) == (older, younger, theft, contempt)
    assert abs(got.ratio - older / younger) < 1e-12


def test_store_is_read_without_a_shuffle(spark, odd_dir):
    folder = run_folder(spark, "it's a store")
    store = bookings.BookingStore(spark, folder).create(buckets=5)
    assert store.relation().count() == 0
    cells = bookings.cells(spark, odd_dir)
    for version in (1, 2, 3):  # several files in each bucket
        append_cells(cells.where(F.col("version") == version), store.cells_path, store.buckets)
    store = bookings.BookingStore(spark, folder)
    for got, want in ((store.relation(), relation(cells)), (latest_cells(store.cells()), latest_cells(cells))):
        assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("cells_")]
    with pytest.raises(Exception, match="undeclared column family"):
        append_cells(_cells(spark, [("A", "other", "x", 1, 1, "")]), store.cells_path, store.buckets)


def test_buckets_grow_with_the_store(spark):
    cells = spark.range(4_500_000).selectExpr(
        "string(id) AS row_key", "'arrest' AS family", "'name' AS qualifier", "1L AS version", "id AS seq", "binary('x') AS value"
    )
    assert bookings.BookingStore(spark, run_folder(spark, "test_buckets")).create(cells).buckets == 9
