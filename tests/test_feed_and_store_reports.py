"""Feed and store reports on small tables made up here, with results worked out by hand or by brute force."""

import datetime as dt

import pandas as pd
import pytest

from stratoflow.functions.sensor import air_temperature, epoch_seconds, wind_speed
from stratoflow.plans import bookings, sensors
from stratoflow.session import read_table, run_folder

START = dt.datetime(2026, 3, 2)


@pytest.fixture
def feed(spark):
    """Writes made-up feed lines as the table the reports read."""

    def write(lines):
        folder = run_folder(spark, "made_up_feed")
        rows = [(station, START, value) for station, value in lines]
        spark.createDataFrame(rows, "station string, received_at timestamp, value string").write.parquet(f"{folder}/sensor_lines.parquet")
        return folder

    return write


def test_circular_mean_crosses_north(spark, feed):
    folder = feed([
        ("a", "100\t0R1,Dm=350D"), ("a", "101\t0R1,Dm=020D"), ("b", "100\t0R1,Dm=90D"), ("b", "104\t0R1,Dm=270D"),
        ("c", "100\t0R1,Dm=361D"), ("d", "100\t0R1,Dm=360D"), ("e", None),
    ])
    rows = sensors.sensor_direction_circular_mean(spark, folder).collect()
    assert {(r.station, r.readings, r.mean_direction) for r in rows} == {("a", 2, 5.0), ("b", 2, None), ("d", 1, 0.0)}
    assert len(rows) == 6  # every instant lies in two windows


def test_wind_meets_latest_air_like_brute_force(spark, small_dir):
    got = sensors.sensor_wind_with_air(spark, small_dir).toPandas()
    pdf = read_table(spark, small_dir, "sensor_lines").select(
        "station", "received_at", epoch_seconds("value").alias("t"), wind_speed("value").alias("speed"), air_temperature("value").alias("air")
    ).where("t is not null").toPandas()
    air = pdf[pdf.air.notna()].groupby(["station", "t"], as_index=False).air.mean().rename(columns={"t": "air_t"})
    wind = pdf[pdf.speed.notna()].drop(columns="air")
    want = pd.merge_asof(wind.sort_values("t"), air.sort_values("air_t"), left_on="t", right_on="air_t", by="station")
    assert len(got) == len(want) > 0
    seconds = lambda c: (c - pd.Timestamp(0)).dt.total_seconds()

    def listed(*columns):
        return sorted(zip(*[c.astype(object).where(c.notna(), -1e9) for c in columns]))

    assert listed(got.station, seconds(got.event_time), got.speed, seconds(got.air_time), got.air_temp_c.round(6)) == listed(
        want.station, want.t, want.speed, want.air_t, want.air.round(6)
    )


def test_air_is_carried_over_silent_hours(spark, feed):
    folder = feed([("a", "10\t0R2,Ta=-1.5C"), ("a", "10\t0R2,Ta=2.5C"), ("a", "20000\t0R1,Sm=3M"), ("a", "9\t0R1,Sm=1M"), ("b", "11\t0R1,Sm=2M")])
    rows = sensors.sensor_wind_with_air(spark, folder).collect()
    assert {(r.station, r.speed, r.air_temp_c) for r in rows} == {("a", 3.0, 0.5), ("a", 1.0, None), ("b", 2.0, None)}


def test_feed_load_keeps_fields_and_sets_the_rest_aside(spark, feed):
    folder = feed([
        ("a", "1772409663\t0R1,Dm=066D,Sm=9.5M"), ("a", " 1772409663\t0R1,Dm=066D,Sm=9.5M\r"), ("b", "5\t0R2,Ta=-1C,Ta=2"),
        ("a", "5\t0R1,Dm="), ("a", ""), ("a", None), ("a", "5\t0R1"), ("a", "12345678901\t0R1,Dm=1D"),
    ])
    rows = sensors.sensor_feed_load(spark, folder).collect()
    assert sorted((r.station, r.record_type, r.position, r.name, r.value, r.unit) for r in rows) == [
        ("a", "0R1", 1, "Dm", 66.0, "D"), ("a", "0R1", 2, "Sm", 9.5, "M"), ("b", "0R2", 1, "Ta", -1.0, "C"), ("b", "0R2", 2, "Ta", 2.0, ""),
    ]


def test_reconcile_tells_new_changed_same_and_missing(spark):
    folder = run_folder(spark, "made_up_bookings")
    record = '03/01/2026,"{}",1/2/1980,C1,THEFT,,,,,MAIN'
    raws = ["header", *[record.format(n) for n in ("NEW, A", "SAME, B", "OTHER, C")]]
    spark.createDataFrame([("f", i, r) for i, r in enumerate(raws)], "file_name string, record_no long, raw string").write.parquet(
        f"{folder}/booking_records.parquet"
    )
    cells = []
    for name, charge in (("SAME, B", "THEFT"), ("OTHER, C", "TRESPASS"), ("GONE, D", "THEFT")):
        fields = {"name": name, "bookdate": "03/01/2026", "dob": "1/2/1980", "location": "MAIN", "charge1": charge, "charge2": ""}
        fields |= {"charge3": ""} if name != "OTHER, C" else {}
        for qualifier, value in fields.items():
            family = "charge" if qualifier.startswith("charge") else "arrest"
            cells += [(f"{name} -- 03/01/2026", family, qualifier, v, 0, x) for v, x in ((1, b"old"), (2, value.encode()))]
    spark.createDataFrame(cells, "row_key string, family string, qualifier string, version long, seq long, value binary").write.parquet(
        f"{folder}/booking_cells.parquet"
    )
    rows = bookings.booking_store_reconcile(spark, folder).collect()
    assert {(r.row_key.split(",")[0], r.status, tuple(r.changed_fields)) for r in rows} == {
        ("NEW", "new", ()), ("SAME", "same", ()), ("OTHER", "changed", ("charge1", "charge3")), ("GONE", "missing", ()),
    }
