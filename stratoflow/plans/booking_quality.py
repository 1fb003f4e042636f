"""Repairs and groupings of bookings: missing charge texts, and people behind differently written names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.functions.timefmt import parse_mdy
from stratoflow.operators.components import connected_components
from stratoflow.plans.bookings import cells, records
from stratoflow.session import materialize, run_folder
from stratoflow.sources.booking_csv import parse_records
from stratoflow.sources.cells import RELATION_COLUMNS, relation

SLOTS = [(1, 3, 4), (2, 5, 6), (3, 7, 8)]  # each charge slot with the fields of its code and its text


def is_blank(text: Column) -> Column:
    return ~text.rlike(r"[^ \t\r\n]")


def charge_slots(parsed: DataFrame) -> DataFrame:
    """Accepted records with a row per charge slot: ``slot, code, text``."""
    slots = F.array(*[F.struct(F.lit(s).alias("slot"), F.get("fields", F.lit(c)).alias("code"), F.get("fields", F.lit(t)).alias("text")) for s, c, t in SLOTS])
    return parsed.where("status = 'accepted'").select("file_name", "record_no", "fields", F.inline(slots))


def usual_charges(slots: DataFrame) -> DataFrame:
    """``code, charge``: the text found most often beside each code, of equally frequent ones the least."""
    counts = slots.where(~is_blank(F.col("text"))).groupBy("code", "text").count()
    return counts.groupBy("code").agg(F.min(F.struct((-F.col("count")).alias("times"), "text")).getField("text").alias("charge"))


def repaired_records(parsed: DataFrame, missing: DataFrame) -> DataFrame:
    """Accepted records as CSV with the charges of ``missing`` filled in: ``file_name, record_no, raw``."""
    found = missing.where("charge is not null").groupBy("file_name", "record_no").agg(F.map_from_entries(F.collect_set(F.struct("slot", "charge"))).alias("found"))
    by_field = F.create_map(*[F.lit(v) for s, _, t in SLOTS for v in (t, s)])
    filled = F.transform("fields", lambda value, i: F.coalesce(F.try_element_at("found", F.try_element_at(by_field, i)), value))
    quoted = F.transform(filled, lambda value: F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')))
    accepted = parsed.where("status = 'accepted'").select("file_name", "record_no", "fields")
    return accepted.join(found, ["file_name", "record_no"], "left").select("file_name", "record_no", F.array_join(quoted, ",").alias("raw"))


def booking_charge_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges whose text is missing from the exports, with the text that their code usually has.

    The accepted records are written with these texts, ready for import.
    """
    folder, parsed = run_folder(spark, "booking_charge_repair"), parse_records(records(spark, data_dir))
    slots = charge_slots(parsed).drop("fields")
    missing = slots.where(is_blank(F.col("text")) & ~is_blank(F.col("code"))).join(usual_charges(slots), "code", "left")
    missing = materialize(missing.select("file_name", "record_no", "slot", "code", "charge"), f"{folder}/missing")
    repaired_records(parsed, missing).write.parquet(f"{folder}/records")
    return missing


def near_names(people: DataFrame) -> DataFrame:
    """Links ``a, b`` between rows of ``id, dob, name`` with one ``dob`` and names at most one edit apart.

    Names that differ in one letter are equal without it, so they meet under that
    text and place; there all match each other, and one link each joins them.  A name
    that lacks a letter of another meets it under the shorter name.  No two
    names are compared.
    """
    letters = F.sequence(F.lit(1), F.length("name"))
    without = F.transform(letters, lambda i: F.struct(i.alias("place"), F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1)).alias("rest")))
    shorter = people.select("id", "dob", F.inline(without)).select("id", "dob", "place", "rest")
    replaced = shorter.groupBy("dob", "place", "rest").agg(F.min("id").alias("a"))
    replaced = shorter.join(replaced, ["dob", "place", "rest"]).select("a", F.col("id").alias("b"))
    whole = people.select("dob", F.col("name").alias("rest"), F.col("id").alias("a"))
    return replaced.union(shorter.join(whole, ["dob", "rest"]).select("a", F.col("id").alias("b"))).where("a <> b").distinct()


def booking_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored booking with the first row key of its person, and how many bookings that person has.

    Bookings match if their dates of birth are equal and their names at most one
    edit apart; a person is all that matches connect.
    """
    folder = run_folder(spark, "booking_people")
    name = F.upper(F.trim(F.regexp_replace("name", r"[ \t\r\n]+", " ")))
    stored = relation(cells(spark, data_dir), [c for c in RELATION_COLUMNS if c[0] in ("name", "dob")])
    rows = materialize(stored.select("row_key", name.alias("name"), parse_mdy(F.col("dob")).alias("dob")), f"{folder}/names")
    usable = rows.where("dob is not null and name <> ''")
    # bookings with equal names are one from here on; their first key stands for them
    people = materialize(usable.groupBy("dob", "name").agg(F.min("row_key").alias("id")), f"{folder}/people")
    near = connected_components(near_names(people), "a", "b")
    named = people.join(near, F.col("id") == F.col("node"), "left").select("dob", "name", F.coalesce("component", "id").alias("person"))
    found = rows.join(named, ["dob", "name"], "left").select("row_key", F.coalesce("person", "row_key").alias("person"))
    counts = found.groupBy("person").agg(F.count("*").alias("bookings"))
    return found.join(counts, "person").select("row_key", "person", "bookings")
