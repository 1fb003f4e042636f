"""Booking jobs: CSV import into the versioned cell store and reports over it.

Each public function takes ``(spark, data_dir)`` and reads ``booking_records``
(the raw CSV exports) and/or ``booking_cells`` (the store) from ``data_dir``.
Reports read the store as the seven-column relation of newest cells
(``name, bookdate, dob, location, charge1..charge3``); jobs that write work in
a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stratoflow.functions.timefmt import parse_mdy, whole_years_between, years_before
from stratoflow.operators.latest import newest_per_key
from stratoflow.operators.sequence import dense_sequence
from stratoflow.session import read_table, run_folder
from stratoflow.sources.booking_csv import booking_row_key, field, named_fields, parse_records
from stratoflow.sources.cells import (
    CELL_COLUMNS,
    RELATION_COLUMNS,
    append_cells,
    cell_text,
    latest_cells,
    read_cells,
    relation,
    text_bytes,
)

REPORT_AS_OF = dt.datetime(2026, 12, 1, 0, 41, 0)
COHORT_YEARS = 30
NAME_SEARCH_TEXT = "AN"
LEAST_BUCKETS = 8
CELLS_PER_BUCKET = 500_000  # existing ones; an import may more than double them

# Where each relation column comes from in an export record (field positions).
CELL_SOURCES = [
    ("arrest", "name", 1),
    ("arrest", "bookdate", 0),
    ("arrest", "dob", 2),
    ("arrest", "location", 9),
    ("charge", "charge1", 4),
    ("charge", "charge2", 6),
    ("charge", "charge3", 8),
]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_records")


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_cells")


def booking_relation_of(spark: SparkSession, data_dir: str, converters=None) -> DataFrame:
    return relation(cells(spark, data_dir), converters=converters)


def holding(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The relation of only some columns, for reports to which keys without any of these do not count."""
    mapped = [c for c in RELATION_COLUMNS if c[0] in columns]
    return relation(cells(spark, data_dir), mapped, every_key=False)


def charges(rel: DataFrame) -> list[Column]:
    return [F.col("charge1"), F.col("charge2"), F.col("charge3")]


def any_charge(rel: DataFrame, test) -> Column:
    """True when ``test`` holds for some charge slot; NULL slots never match."""
    cond = F.lit(False)
    for c in charges(rel):
        cond = cond | F.coalesce(test(c), F.lit(False))
    return cond


def cohort_cutoff(as_of: dt.datetime = REPORT_AS_OF, years: int = COHORT_YEARS) -> Column:
    """Birth instants before this are in the older cohort, after it in the younger."""
    return F.lit(years_before(as_of, years)).cast("timestamp_ntz")


def dob_instant(dob: Column) -> Column:
    """Date of birth at midnight, NULL when unreadable."""
    return parse_mdy(dob).cast("timestamp_ntz")


# ---------------------------------------------------------------- CSV side


def booking_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-header export record split into its ten positional fields."""
    return named_fields(parse_records(records(spark, data_dir)))


def booking_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a booking date but fewer than ten fields."""
    parsed = parse_records(records(spark, data_dir))
    return parsed.where(F.col("status") == "rejected").select("file_name", "record_no", "n_fields", "raw")


def accepted_bookings(parsed: DataFrame) -> DataFrame:
    """Accepted records as named relation columns plus their row key and position."""
    acc = parsed.where(F.col("status") == "accepted")
    return acc.select(
        booking_row_key(field(1), field(0)).alias("row_key"),
        *[field(pos).alias(q) for _, q, pos in CELL_SOURCES],
        "file_name",
        "record_no",
    )


def booking_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per row key: the accepted record last in (file, record) order."""
    acc = accepted_bookings(parse_records(records(spark, data_dir)))
    payload = [q for _, q, _ in CELL_SOURCES] + ["file_name", "record_no"]
    out = newest_per_key(acc, ["row_key"], ["file_name", "record_no"], payload)
    return out.select("row_key", *[c for c, _, _ in RELATION_COLUMNS], "file_name", "record_no")


def booking_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exports with the store: which bookings are new, changed, the same or missing from the exports.

    Fields compare byte by byte; ``changed_fields`` lists those that differ.
    """
    names = [c for c, _, _ in RELATION_COLUMNS]
    exported = booking_upsert_latest(spark, data_dir).select("row_key", F.struct(*[text_bytes(F.col(c)).alias(c) for c in names]).alias("new"))
    newest = [
        F.max_by("value", F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.struct("version", "seq"))).alias(c)
        for c, fam, qual in RELATION_COLUMNS
    ]
    stored = cells(spark, data_dir).groupBy("row_key").agg(*newest).select("row_key", F.struct(*names).alias("old"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in names]))
    both = F.col("new").isNotNull() & F.col("old").isNotNull()
    compared = exported.join(stored, "row_key", "full").withColumn(
        "changed_fields", F.when(both, differing).otherwise(F.array().cast("array<string>"))
    )
    status = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "missing").when(F.size("changed_fields") > 0, "changed")
    return compared.select("row_key", status.otherwise("same").alias("status"), "changed_fields")


def import_cells(parsed: DataFrame, version: int, scratch: str) -> DataFrame:
    """Seven cells per accepted record, as load ``version``.

    ``seq`` is the record's 0-based rank among accepted records in
    ``(file_name, record_no)`` order, computed without a single-task window.
    """
    acc = accepted_bookings(parsed)
    numbered = dense_sequence(acc, ["file_name", "record_no"], "seq", scratch)
    entries = F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"), F.col(q).alias("text"))
        for fam, q, _ in CELL_SOURCES
    ])
    return numbered.select(
        "row_key", "seq", F.inline(entries)
    ).select(
        "row_key", "family", "qualifier", F.lit(version).cast("long").alias("version"),
        "seq", text_bytes(F.col("text")).alias("value"),
    )


def next_version(store: DataFrame) -> int:
    """The load number above the highest stored version."""
    top = store.agg(F.max("version")).first()[0]
    return int(top or 0) + 1


class BookingStore:
    """A cell store folder: the cells by family and bucket, plus import rejects."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cells_path = f"{self.root}/cells"
        self.rejects_path = f"{self.root}/rejects"

    def create(self, existing: DataFrame | None = None, buckets: int | None = None) -> "BookingStore":
        """Create the store, optionally holding existing cells.

        One task reads a bucket, so there should be enough ``buckets`` for the
        store to grow; unless given, there is one for every ``CELLS_PER_BUCKET``
        existing cells.  Their number stays with the store.
        """
        if buckets is None:
            buckets = max(LEAST_BUCKETS, -(-(existing.count() if existing is not None else 0) // CELLS_PER_BUCKET))
        self.spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{self.root}/layout")
        if existing is not None:
            append_cells(existing, self.cells_path, buckets)
        return self

    @cached_property
    def buckets(self) -> int:
        """Over how many buckets the cells are dealt."""
        return self.spark.read.parquet(f"{self.root}/layout").first()["buckets"]

    def cells(self) -> DataFrame:
        return read_cells(self.spark, self.cells_path, self.buckets)

    def relation(self, converters=None) -> DataFrame:
        """The store as the seven-column relation of newest cells, read without a shuffle."""
        return relation(self.cells(), converters=converters)

    def import_records(self, raw_records: DataFrame) -> DataFrame:
        """Import CSV export records as a new load; returns the new cells.

        Rejected records go to the rejects output; existing versions are never
        overwritten, a second import simply adds the next version.
        """
        version, parsed = next_version(self.cells()), parse_records(raw_records)
        attempt = f"{self.root}/loads/{uuid.uuid4().hex}"  # an import that stopped leaves nothing in the way of the next
        import_cells(parsed, version, f"{attempt}/sequence").write.parquet(f"{attempt}/cells")
        rejects = parsed.where(F.col("status") == "rejected").select(
            "file_name", "record_no", "n_fields", "raw", F.lit(version).alias("version")
        )
        try:
            written = self.spark.read.parquet(self.rejects_path).where(F.col("version") == version)
            rejects = rejects.join(written, ["file_name", "record_no"], "left_anti")
        except AnalysisException:
            pass  # the first rejects of this store
        rejects.write.mode("append").parquet(self.rejects_path)
        new = self.spark.read.parquet(f"{attempt}/cells").select(*CELL_COLUMNS)
        append_cells(new, self.cells_path, self.buckets)
        return new


def booking_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV exports into a copy of the store as a new load; return its cells."""
    store = BookingStore(spark, run_folder(spark, "booking_import")).create(cells(spark, data_dir))
    return store.import_records(records(spark, data_dir))


def booking_store_after_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's relation of newest cells after importing the CSV exports."""
    store = BookingStore(spark, run_folder(spark, "booking_store_after_import"))
    store.create(cells(spark, data_dir)).import_records(records(spark, data_dir))
    return store.relation()


# ---------------------------------------------------------------- store side


def latest_booking_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every stored cell."""
    return latest_cells(cells(spark, data_dir))


def booking_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as the seven-column text relation of newest cells."""
    return booking_relation_of(spark, data_dir)


def booking_typed_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relation with booking date and date of birth converted to dates."""
    rel = booking_relation_of(spark, data_dir, converters={"bookdate": parse_mdy, "dob": parse_mdy})
    return rel.select(
        "row_key", "name", F.col("bookdate").alias("book_date"), F.col("dob").alias("dob_date"),
        "location", "charge1", "charge2", "charge3",
    )


def booking_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each booking as a JSON object of six fields with explicit nulls and no location."""
    rel = booking_relation_of(spark, data_dir)
    members = ["name", "bookdate", "dob", "charge1", "charge2", "charge3"]
    return rel.select(
        "row_key",
        F.to_json(F.struct(*members), {"ignoreNullFields": "false"}).alias("json"),
    )


def booking_name_search(spark: SparkSession, data_dir: str, text: str = NAME_SEARCH_TEXT) -> DataFrame:
    """Bookings whose defendant name contains ``text`` (literal, case-sensitive)."""
    rel = booking_relation_of(spark, data_dir)
    return rel.where(F.col("name").contains(text))


def theft_flag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of the three-valued ``THEFT`` flag, as the original query projects it."""
    rel = booking_relation_of(spark, data_dir)
    c1, c2, c3 = charges(rel)
    flag = c1.contains("THEFT") | c2.contains("THEFT") | c3.contains("THEFT")
    return rel.groupBy(flag.alias("flag")).agg(F.count(F.lit(1)).alias("rows"))


def booking_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Older and younger BATTERY bookings, their ratio, THEFT and exact CONTEMPT OF COURT.

    All five figures come from one aggregation over one read of the store.
    """
    rel = holding(spark, data_dir, "dob", "charge1", "charge2", "charge3")
    born = dob_instant(F.col("dob"))
    cutoff = cohort_cutoff(as_of)
    battery = any_charge(rel, lambda c: c.contains("BATTERY"))
    agg = rel.agg(
        F.count_if(battery & (born < cutoff)).alias("older"),
        F.count_if(battery & (born > cutoff)).alias("younger"),
        F.count_if(any_charge(rel, lambda c: c.contains("THEFT"))).alias("theft"),
        F.count_if(any_charge(rel, lambda c: c == "CONTEMPT OF COURT")).alias("contempt"),
    )
    return agg.select(
        "older", "younger",
        F.try_divide(F.col("older").cast("double"), F.when(F.col("younger") != 0, F.col("younger"))).alias("ratio"),
        "theft", "contempt",
    )


def battery_ratio_by_location(spark: SparkSession, data_dir: str,
                              as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Per location with a BATTERY booking: older and younger counts and their ratio."""
    rel = holding(spark, data_dir, "dob", "location", "charge1", "charge2", "charge3")
    rel = rel.where(any_charge(rel, lambda c: c.contains("BATTERY")))
    born = dob_instant(F.col("dob"))
    cutoff = cohort_cutoff(as_of)
    agg = rel.groupBy("location").agg(
        F.count_if(born < cutoff).alias("older"),
        F.count_if(born > cutoff).alias("younger"),
    )
    return agg.select(
        "location", "older", "younger",
        F.try_divide(F.col("older").cast("double"), F.when(F.col("younger") != 0, F.col("younger"))).alias("ratio"),
    )


def _charge_set(rel: DataFrame) -> Column:
    """Distinct non-empty charge texts of a booking."""
    return F.array_distinct(F.filter(F.array(*charges(rel)), lambda c: c.isNotNull() & (c != "")))


def charge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings holding each charge text in at least one slot."""
    rel = holding(spark, data_dir, "charge1", "charge2", "charge3")
    return (
        rel.select(F.explode(_charge_set(rel)).alias("charge"))
        .groupBy("charge").agg(F.count(F.lit(1)).alias("bookings"))
    )


def charge_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings holding each unordered pair of different charge texts.

    A booking has at most three charges, so it yields at most three pairs.
    """
    rel = holding(spark, data_dir, "charge1", "charge2", "charge3")
    s = F.array_sort(_charge_set(rel))
    pairs = F.filter(
        F.flatten(F.transform(s, lambda a: F.transform(s, lambda b: F.struct(a.alias("a"), b.alias("b"))))),
        lambda p: p["a"] < p["b"],
    )
    return (
        rel.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("charge_a"), F.col("p.b").alias("charge_b"))
        .agg(F.count(F.lit(1)).alias("bookings"))
    )


def bookings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per booking date; unreadable dates form one NULL group."""
    rel = booking_relation_of(spark, data_dir)
    return rel.groupBy(parse_mdy(F.col("bookdate")).alias("book_date")).agg(
        F.count(F.lit(1)).alias("bookings")
    )


def repeat_defendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defendants with two or more bookings, with first and last booking dates."""
    rel = holding(spark, data_dir, "name", "bookdate").where(F.col("name").isNotNull())
    d = parse_mdy(F.col("bookdate"))
    return (
        rel.groupBy("name")
        .agg(F.count(F.lit(1)).alias("bookings"), F.min(d).alias("first_date"), F.max(d).alias("last_date"))
        .where(F.col("bookings") >= 2)
    )


def age_at_booking_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per ten-year band of age on the booking date; unknown ages form a NULL band."""
    rel = booking_relation_of(spark, data_dir)
    born, booked = parse_mdy(F.col("dob")), parse_mdy(F.col("bookdate"))
    age = whole_years_between(born, booked)
    band = F.when(age >= 0, (F.floor(age / 10) * 10).cast("int"))
    return rel.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("bookings"))


def booking_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose newest value differs from the value of the version before it.

    A row-number filter on a window lets Spark keep only the top two rows per
    cell on each map task before the shuffle.
    """
    w = Window.partitionBy("row_key", "family", "qualifier").orderBy(
        F.col("version").desc(), F.col("seq").desc()
    )
    top2 = cells(spark, data_dir).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    pairs = top2.groupBy("row_key", "family", "qualifier").agg(
        F.max_by(F.struct("version", "value"), F.when(F.col("_rn") == 1, F.lit(1))).alias("new"),
        F.max_by(F.struct("version", "value"), F.when(F.col("_rn") == 2, F.lit(1))).alias("old"),
    )
    return pairs.where(F.col("old").isNotNull() & (F.col("old.value") != F.col("new.value"))).select(
        "row_key", "family", "qualifier",
        F.col("old.version").alias("old_version"), F.col("new.version").alias("new_version"),
        cell_text(F.col("old.value")).alias("old_value"), cell_text(F.col("new.value")).alias("new_value"),
    )


def approx_top_charges(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Charge texts filling at least ``share`` of all non-empty charge slots.

    Slot counts are aggregated per text with map-side combining, so the
    shuffle carries one row per distinct text per task; the counts are exact,
    which meets any estimation bound.
    """
    rel = holding(spark, data_dir, "charge1", "charge2", "charge3")
    slots = rel.select(F.explode(F.array(*charges(rel))).alias("charge")).where(
        F.col("charge").isNotNull() & (F.col("charge") != "")
    )
    per_text = slots.groupBy("charge").agg(F.count(F.lit(1)).cast("double").alias("slots"))
    return per_text.where(F.col("slots") >= share * per_text.agg(F.sum("slots")).scalar())


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statement over a view named ``booking_cells``; the tests compare the
# latest-cell job with it.

LATEST_CELLS_SQL = """
SELECT row_key, family, qualifier, version, seq, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, seq DESC) AS rn
  FROM booking_cells) WHERE rn = 1
"""
