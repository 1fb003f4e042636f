"""Field extraction on hand-built rows, including malformed ones."""

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from stratoflow.functions.sensor import epoch_seconds, record_type, wind_direction, wind_speed
from stratoflow.functions.timefmt import parse_local_time, parse_mdy, whole_years_between
from stratoflow.plans import bookings
from stratoflow.session import read_table, run_folder
from stratoflow.sources.booking_csv import parse_records, split_record
from stratoflow.sources.weather_docs import parse_documents, trimmed_body, valid_documents


def test_sensor_fields(spark):
    # Sample lines in the station format, plus deliberately broken ones made up for the test.
    lines = [
        "1772409600\t0R1,Dn=301D,Dm=312D,Dx=327D,Sn=2.1M,Sm=3.4M,Sx=5.0M",
        "1772409601\t0R2,Ta=21.4C,Ua=63.0P,Pa=1007.2H",
        "1772409602\t0R1,Dm=1D,Dm=2D\r",
        "1772409603\t0R1,Dm=99999999999D",
        "1772409604\t0R1,Dm=-12D",
        "1772409605\t0R1,dm=12d",
        "1772409606\t0R1,Dm=7D,Dm=",
        " 1772409607 \t0R1,Dm=5D",
        "1772409608000\t0R1,Dm=5D",
        "no epoch here Dm=5D",
        "",
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = df.select(
        epoch_seconds("value").alias("e"), wind_direction("value").alias("d"),
        wind_speed("value").alias("s"), record_type("value").alias("t"),
    ).collect()
    assert [r.e for r in got] == [1772409600, 1772409601, 1772409602, 1772409603, 1772409604,
                                  1772409605, 1772409606, 1772409607, None, None, None]
    assert [r.d for r in got] == [312, None, 2, None, None, None, 7, 5, 5, 5, None]
    assert got[0].s == 3.4 and got[1].s is None
    assert got[0].t == "0R1" and got[1].t == "0R2" and got[9].t is None


def test_local_time_and_dates(spark):
    df = spark.createDataFrame(
        [("2026-01-10 9:05", "1/2/1980"), ("2026-01-10 23:00", "02/30/1980"), ("junk", ""),
         (None, "12/29/1985")],
        "t string, d string",
    )
    got = df.select(parse_local_time("t").alias("t"), parse_mdy("d").alias("d")).collect()
    assert got[0].t == dt.datetime(2026, 1, 10, 9, 5) and got[1].t == dt.datetime(2026, 1, 10, 23, 0)
    assert got[2].t is None and got[3].t is None
    assert [r.d for r in got] == [dt.date(1980, 1, 2), None, None, dt.date(1985, 12, 29)]


def test_whole_years_leap_day(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2030, 2, 28)), (dt.date(2000, 2, 29), dt.date(2030, 2, 27)),
         (dt.date(1990, 6, 1), dt.date(2026, 6, 1)), (dt.date(1990, 6, 2), dt.date(2026, 6, 1))],
        "a date, b date",
    )
    got = [r.y for r in df.select(whole_years_between(F.col("a"), F.col("b")).alias("y")).collect()]
    assert got == [30, 29, 36, 35]


def test_document_validity(spark):
    # Bodies made up for the test: valid, broken and wrongly typed documents.
    ok = '{"location": {"country": "X", "name": "A", "localtime": "2026-03-02 5:01"}, ' \
         '"current": {"last_updated": "2026-03-02 05:00", "humidity": "55", "temp_c": "NaN", "cloud": 3}}'
    bodies = [
        ("ok", ok),
        ("multiline", '\n  {"location":\n{"country": "Y"},\r\n "current": {"last_updated": "b"}}  \n'),
        ("trailing", ok + " x"),
        ("two", ok + ok),
        ("array", "[" + ok + "]"),
        ("empty", ""),
        ("html", "<html>busy</html>"),
        ("truncated", ok[:40]),
        ("error", '{"error": {"code": 1006, "message": "No matching location found."}}'),
        ("error_null", '{"error": null, "location": {"country": "X"}, "current": {"last_updated": "a"}}'),
        ("blank_country", '{"location": {"country": "  "}, "current": {"last_updated": "a"}}'),
        ("number_country", '{"location": {"country": 12}, "current": {"last_updated": "a"}}'),
        ("no_current", '{"location": {"country": "X"}}'),
        ("scalar", "42"),
    ]
    df = spark.createDataFrame(bodies, "case string, body string")
    got = {r.case: r for r in parse_documents(df).collect()}
    assert got["ok"].reject_reason is None
    assert got["ok"].current.humidity is None and got["ok"].current.temp_c is None
    assert got["ok"].current.cloud == 3 and got["ok"].location.localtime == "2026-03-02 5:01"
    assert got["multiline"].reject_reason is None
    for case in ["trailing", "two", "array", "empty", "html", "truncated", "scalar"]:
        assert got[case].reject_reason == "malformed", case
    assert got["error"].reject_reason == "error_body"
    assert got["error_null"].reject_reason == "error_body"
    for case in ["blank_country", "number_country", "no_current"]:
        assert got[case].reject_reason == "missing_key", case


def test_filtered_documents_are_parsed_once(spark, small_dir):
    valid = valid_documents(parse_documents(read_table(spark, small_dir, "weather_docs")))
    plan = valid.select("location", "current")._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("from_json("), plan.count("parseJson(")) == (1, 1)


def test_bodies_are_trimmed_without_a_search(spark):
    blank = "\t\n\v\f\r\x1c\x1f \x85\xa0\u1680\u2000\u200a\u2028\u2029\u202f\u205f\u3000"
    texts = [f"{blank}a{blank}b{blank}", "\u200b a", "\x00 ", blank, "", None]
    df = spark.createDataFrame([(t,) for t in texts], "body string").select(trimmed_body("body").alias("t"))
    assert [r.t for r in df.collect()] == [f"a{blank}b", "\u200b a", "\x00", "", "", None]
    assert "regexp" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_csv_split_edge_cases(spark):
    # Records made up for the test.
    raws = ['a,"b, c",d', '"say ""hi""",x', '"line\nbreak",y', ',,', '', ',b', 'a,"open',
            '"x"', 'ü,"ß ""q""",€']
    df = spark.createDataFrame([(r,) for r in raws], "raw string")
    got = [r.f for r in df.select(split_record(F.col("raw")).alias("f")).collect()]
    want = [next(csv.reader(io.StringIO(r), dialect="excel")) if r else [""] for r in raws]
    want[6] = ["a", '"open']
    assert got == want


def test_csv_matches_python_reader_on_tables(spark, odd_dir):
    records = read_table(spark, odd_dir, "booking_records")
    parsed = parse_records(records).select("raw", "fields").collect()
    for r in parsed:
        expected = next(csv.reader(io.StringIO(r.raw), dialect="excel")) if r.raw else [""]
        assert r.fields == expected, r.raw


def test_csv_fields_keep_their_places(spark):
    folder = run_folder(spark, "made_up_export")
    spark.createDataFrame([("f", 0, "header"), ("f", 1, 'a,"b, c",d,e,f,g,h,i,j,k,more')], "file_name string, record_no long, raw string").write.parquet(
        f"{folder}/booking_records.parquet"
    )
    (row,) = bookings.booking_csv_parse(spark, folder).collect()
    assert row.asDict() == {
        "file_name": "f", "record_no": 1, "n_fields": 11, "BookDate": "a", "Defendant": "b, c", "DOB": "d", "ChargeCode1": "e", "Charge1": "f",
        "ChargeCode2": "g", "Charge2": "h", "ChargeCode3": "i", "Charge3": "j", "Location": "k",
    }
