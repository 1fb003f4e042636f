"""Booking reports on a small store made up here, with results worked out by hand."""

import datetime as dt
import json

import pytest

from stratoflow.plans import bookings
from stratoflow.session import run_folder

ANN1, ANN2, BO, NO_CHARGE = "DOE, ANN -- 03/01/2026", "DOE, ANN -- 03/05/2026", "ROE, BO -- 3/1/2026", "X -- "
STORE = {
    ANN1: {"name": "DOE, ANN", "bookdate": "03/01/2026", "dob": "1/2/1980", "location": "MAIN", "charge1": "BATTERY", "charge2": "THEFT II", "charge3": ""},
    ANN2: {"name": "DOE, ANN", "bookdate": "03/05/2026", "dob": "1/2/1980", "location": "EAST", "charge1": "BATTERY", "charge2": "BATTERY"},
    BO: {"name": "ROE, BO", "bookdate": "3/1/2026", "dob": "12/31/2000", "location": "MAIN", "charge1": "BATTERY", "charge2": "", "charge3": "CONTEMPT OF COURT"},
    NO_CHARGE: {"name": "X"},
}


@pytest.fixture(scope="module")
def store(spark):
    folder = run_folder(spark, "made_up_store")
    cells = [
        (key, "charge" if q.startswith("charge") else "arrest", q, 2, 0, text.encode())
        for key, fields in STORE.items() for q, text in fields.items()
    ]
    cells.append((BO, "charge", "charge1", 1, 9, b"THEFT I"))  # an older version
    spark.createDataFrame(cells, "row_key string, family string, qualifier string, version long, seq long, value binary").write.parquet(
        f"{folder}/booking_cells.parquet"
    )
    return folder


@pytest.fixture(scope="module")
def exports(spark):
    folder = run_folder(spark, "made_up_exports")
    raws = [
        "BookDate,Defendant,DOB,ChargeCode1,Charge1,ChargeCode2,Charge2,ChargeCode3,Charge3,Location",
        '03/01/2026,"DOE, ANN",1/2/1980,C1,BATTERY,C2,"THEFT ""II""",C3,OTHER,MAIN',
        '03/01/2026,"DOE, ANN",1/2/1980,C4,LATER,,,,,EAST',
        '03/02/2026,"SHORT, ED",1/2/1980,C1',
        ' ,"BLANK, DAY",1/2/1980,C1',
    ]
    spark.createDataFrame([("f.csv", i, r) for i, r in enumerate(raws)], "file_name string, record_no long, raw string").write.parquet(
        f"{folder}/booking_records.parquet"
    )
    return folder


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_cohorts(spark, store):
    assert rows(bookings.booking_report(spark, store)) == {(2, 1, 2.0, 1, 1)}
    assert rows(bookings.battery_ratio_by_location(spark, store)) == {("MAIN", 1, 1, 1.0), ("EAST", 1, 0, None)}
    assert rows(bookings.theft_flag_count(spark, store)) == {(True, 1), (False, 1), (None, 2)}


def test_charges(spark, store):
    assert rows(bookings.charge_counts(spark, store)) == {("BATTERY", 3), ("THEFT II", 1), ("CONTEMPT OF COURT", 1)}
    assert rows(bookings.charge_cooccurrence(spark, store)) == {("BATTERY", "THEFT II", 1), ("BATTERY", "CONTEMPT OF COURT", 1)}
    assert rows(bookings.approx_top_charges(spark, store, share=0.5)) == {("BATTERY", 4.0)}


def test_dates(spark, store):
    first, fifth = dt.date(2026, 3, 1), dt.date(2026, 3, 5)
    assert rows(bookings.bookings_per_day(spark, store)) == {(first, 2), (fifth, 1), (None, 1)}
    assert rows(bookings.repeat_defendants(spark, store)) == {("DOE, ANN", 2, first, fifth)}
    assert rows(bookings.age_at_booking_bands(spark, store)) == {(40, 2), (20, 1), (None, 1)}
    typed = {r.row_key: (r.book_date, r.dob_date) for r in bookings.booking_typed_relation(spark, store).collect()}
    assert typed[BO] == (first, dt.date(2000, 12, 31)) and typed[NO_CHARGE] == (None, None)


def test_records(spark, store):
    found = {r.row_key: json.loads(r.json) for r in bookings.booking_json_records(spark, store).collect()}
    fields = ("name", "bookdate", "dob", "charge1", "charge2", "charge3")
    assert found == {key: {f: STORE[key].get(f) for f in fields} for key in STORE}
    assert {r.row_key for r in bookings.booking_name_search(spark, store, "ANN").collect()} == {ANN1, ANN2}
    changes = bookings.booking_version_changes(spark, store)
    assert rows(changes) == {(BO, "charge", "charge1", 1, 2, "THEFT I", "BATTERY")}


def test_exports(spark, exports):
    parsed = {r.record_no: r.asDict() for r in bookings.booking_csv_parse(spark, exports).collect()}
    assert {"DOE, ANN", "03/01/2026", "1/2/1980", "BATTERY", 'THEFT "II"', "OTHER", "MAIN"} <= set(parsed[1].values())
    assert {r.record_no for r in bookings.booking_rejects(spark, exports).collect()} == {3}
    newest = [r.asDict() for r in bookings.booking_upsert_latest(spark, exports).collect()]
    assert len(newest) == 1 and "LATER" in newest[0].values()
