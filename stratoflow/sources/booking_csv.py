"""Booking CSV exports, one raw record per row.

Each ``raw`` value is one Excel-dialect CSV record: comma separated; a field
that opens with a double quote runs to its closing quote, a doubled quote
inside it standing for one quote, and commas and line breaks inside it are
kept; fields are not trimmed and empty fields are empty text.  Record 0 of
each file is the header.

Splitting is a single regular-expression pass inside the JVM
(``regexp_extract_all``), so records parse where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positional fields of an export record.
FIELDS = [
    "BookDate", "Defendant", "DOB", "ChargeCode1", "Charge1",
    "ChargeCode2", "Charge2", "ChargeCode3", "Charge3", "Location",
]
MIN_FIELDS = len(FIELDS)

# One field, preceded by its separating comma (a comma is prepended to the
# record): either a closed quoted field or a run of non-comma characters.
# Possessive quantifiers keep very long fields from exhausting the regex stack.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
_QUOTED = r'^"(?:[^"]++|"")*+"$'
# A character above U+0020: a first field without one is blank.
_NON_BLANK = r"[^\x00-\x20]"


def split_record(raw: Column) -> Column:
    """ARRAY<STRING> of the record's fields, quotes removed."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), raw), F.lit(_FIELD), 1)
    return F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(_QUOTED),
            F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(t),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Non-header records with ``fields`` (array), ``n_fields`` and ``status``.

    ``status`` is ``skipped`` when the first field is blank (nothing above
    U+0020), ``rejected`` when fewer than ten fields remain, else ``accepted``.
    """
    parsed = records.where(F.col("record_no") != 0).withColumn("fields", split_record(F.col("raw")))
    parsed = parsed.withColumn("n_fields", F.size("fields").cast("int"))
    first = F.get(F.col("fields"), 0)
    status = (
        F.when(~F.coalesce(first.rlike(_NON_BLANK), F.lit(False)), F.lit("skipped"))
        .when(F.col("n_fields") < MIN_FIELDS, F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    return parsed.withColumn("status", status)


def field(i: int) -> Column:
    """Field ``i`` of a parsed record, NULL when the record is shorter."""
    return F.get(F.col("fields"), i)


def named_fields(parsed: DataFrame) -> DataFrame:
    """The ten positional fields as named columns."""
    return parsed.select(
        "file_name", "record_no", "n_fields", *[field(i).alias(n) for i, n in enumerate(FIELDS)]
    )


def booking_row_key(defendant: Column, book_date: Column) -> Column:
    """Row key of a booking: the untrimmed defendant and booking date joined by `` -- ``."""
    return F.concat(defendant, F.lit(" -- "), book_date)
