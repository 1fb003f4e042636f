"""Schema drift, trends by load, charge repair and people, each against plain Python."""

import csv
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratoflow.plans import booking_quality, trend_loads, weather_docs, weather_history
from stratoflow.plans.bookings import BookingStore, cells, records
from stratoflow.session import read_table, run_folder
from stratoflow.sources.booking_csv import parse_records
from stratoflow.sources.schema_drift import members_of
from tests.helpers import normalized


def test_members_of_json_texts():
    assert members_of('{"a": {"b": [1, {"c": null}]}, "a": "x"}') == {
        ("a", "object"), ("a.b", "array"), ("a.b[]", "number"), ("a.b[]", "object"), ("a.b[].c", "null"), ("a", "string")}
    assert members_of('{"a": true}') == {("a", "boolean")}
    for text in ("", "[1]", "{} {}", '{"a": NaN}', "{'a': 1}", '{"a": 1', "null", '{"a":' * 5000):
        assert members_of(text) == set()


def test_schema_drift(spark, odd_dir):
    found = {(r.path, r.json_type): r.documents for r in weather_docs.weather_schema_drift(spark, odd_dir).collect()}
    strings = {"country", "localtime", "name", "region", "tz_id", "last_updated", "wind_dir", "icon", "text"}
    extra, known = Counter(), {f"location.{f.name}" for f in weather_docs.OBSERVATION_SCHEMA["location"].dataType}
    known |= {f"current.{f.name}" for f in weather_docs.OBSERVATION_SCHEMA["current"].dataType}
    known |= {f"current.condition.{name}" for name in ("code", "icon", "text")}
    for r in read_table(spark, odd_dir, "weather_docs").select("body").collect():
        try:
            whole = json.loads(r.body.strip())
        except ValueError:
            continue
        def walk(path, value):
            for name, v in value.items():
                own = f"{path}{name}"
                kind = {dict: "object", str: "string", bool: "boolean", type(None): "null", list: "array"}.get(type(v), "number")
                fits = "object" if own in ("location", "current", "current.condition") else ("string" if name in strings else "number") if own in known else None
                if fits is None or kind not in (fits, "null"):
                    extra[own, kind] += 1
                if kind == "object":
                    walk(own + ".", v)
        if isinstance(whole, dict):
            walk("", whole)
    assert found == extra and extra


def test_trend_after_each_load(spark, small_dir):
    warehouse = weather_docs.new_warehouse(spark, small_dir, "test_trend_loads")
    ledger = trend_loads.TrendSums(warehouse)
    before = trend_loads.trend_sums(warehouse.history(), ["country"]).withColumn("batch_id", F.lit(None).cast("long"))
    ledger.add("before", before)
    ledger.add("before", before)  # done again after a stop
    docs = read_table(spark, small_dir, "weather_docs")
    middle = docs.agg(F.median("batch_id")).first()[0]
    added = 0
    for part in (docs.where(F.col("batch_id") <= middle), docs.where(F.col("batch_id") > middle)):
        warehouse.land(part)
        added += warehouse.load_in_batch_order(before_append=ledger.add_batches).count()
        trends = ledger.trends().collect()
        expected = {r.country: r.beta for r in weather_history.country_trend(warehouse.history()).collect()}
        sizes = {r.country: r["count"] for r in warehouse.history().groupBy("country").count().collect()}
        last = {r.country: r for r in sorted(trends, key=lambda r: r.batch_id)}
        assert last and sum(r.added for r in trends) == added
        for country, r in last.items():
            assert r.observations == sizes[country]
            assert r.beta == pytest.approx(expected.get(country), abs=1e-9)
    assert warehouse.load_in_batch_order(before_append=ledger.add_batches).count() == 0 and ledger.trends().count() == len(trends)


def test_missing_charges_are_found_by_code(spark, odd_dir):
    found = normalized(booking_quality.booking_charge_repair(spark, odd_dir).collect())
    texts, missing = defaultdict(Counter), []
    for r in read_table(spark, odd_dir, "booking_records").where("record_no > 0").collect():
        fields = next(csv.reader([r.raw], strict=True)) if "\n" not in r.raw else next(csv.reader(r.raw.splitlines(keepends=True)))
        if not fields or not fields[0].strip() or len(fields) < 10:
            continue
        for slot, code, text in booking_quality.SLOTS:
            if fields[text].strip(" \t\r\n"):
                texts[fields[code]][fields[text]] += 1
            elif fields[code].strip(" \t\r\n"):
                missing.append((r.file_name, r.record_no, slot, fields[code]))
    usual = {code: min(c, key=lambda t: (-c[t], t)) for code, c in texts.items()}
    assert found == normalized([(*m, usual.get(m[3])) for m in missing]) and missing


def test_repaired_records_read_back(spark):
    # records made up for the test
    rows = [("f", 1, '01/02/2026,"DOE, ""JD""",1/1/1980,7,,8,THEFT,,,"A\nB"'), ("f", 2, "01/02/2026,X,,7,ARSON,,,8, ,L"), ("f", 3, "01/02/2026,short")]
    parsed = parse_records(spark.createDataFrame(rows, "file_name string, record_no long, raw string"))
    slots = booking_quality.charge_slots(parsed)
    missing = slots.where("trim(text) = '' and code <> ''").join(booking_quality.usual_charges(slots), "code")
    again = {r.record_no: r.fields for r in parse_records(booking_quality.repaired_records(parsed, missing)).collect()}
    assert again == {
        1: ["01/02/2026", 'DOE, "JD"', "1/1/1980", "7", "ARSON", "8", "THEFT", "", "", "A\nB"],
        2: ["01/02/2026", "X", "", "7", "ARSON", "", "", "8", "THEFT", "L"],
    }


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or (len(b) - len(a) <= 1 and (a[k:] == b[k + 1 :] or (len(a) == len(b) and a[k + 1 :] == b[k + 1 :])))


def test_people_match_all_pairs(spark, odd_dir):
    found = {r.row_key: (r.person, r.bookings) for r in booking_quality.booking_people(spark, odd_dir).collect()}
    stored = booking_quality.relation(cells(spark, odd_dir)).select("row_key", "name", booking_quality.parse_mdy(F.col("dob")).alias("dob")).collect()
    groups, root = defaultdict(list), {r.row_key: r.row_key for r in stored}

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for r in stored:
        name = " ".join(x for x in (r.name or "").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if x).upper()
        if r.dob and name:
            groups[r.dob].append((r.row_key, name))
    for own in groups.values():
        for i, (a, x) in enumerate(own):
            for b, y in own[:i]:
                if one_edit(x, y):
                    low, high = sorted([top(a), top(b)])
                    root[high] = low
    sizes = Counter(top(k) for k in root)
    assert found == {k: (top(k), sizes[top(k)]) for k in root} and max(sizes.values()) > 1


def test_import_goes_on_after_a_stop(spark, odd_dir, monkeypatch):
    from stratoflow.plans import bookings

    store = BookingStore(spark, run_folder(spark, "test_import")).create(cells(spark, odd_dir))
    before = store.cells().count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(bookings, "append_cells", stop)
        with pytest.raises(RuntimeError):
            store.import_records(records(spark, odd_dir))
    rejects = spark.read.parquet(store.rejects_path).count()
    assert store.import_records(records(spark, odd_dir)).count() == store.cells().count() - before > 0
    assert spark.read.parquet(store.rejects_path).count() == rejects


def test_small_numbers_of_cities_are_exact(spark):
    folder = run_folder(spark, "test_cities")
    rows = spark.range(300 * 99).select(F.concat(F.lit("c"), F.col("id") % 300).alias("country"), F.struct(F.concat(F.lit("city "), "id").alias("name")).alias("location"))
    rows.write.parquet(f"{folder}/weather_history.parquet")
    assert all(abs(r.cities - 99) <= 1 for r in weather_history.approx_distinct_cities(spark, folder).collect())
