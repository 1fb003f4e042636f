"""Typed reading of landed weather documents.

A landed document is the raw text the weather service returned.  It is valid
when, ignoring surrounding white space, it is exactly one JSON object whose
``location`` and ``current`` members are objects, ``location.country`` is a
string that is not blank and ``current.last_updated`` is a string.

Values take the declared observation types.  A missing member, or a member
holding another JSON type than declared, becomes NULL; undeclared members are
ignored; text is kept exactly as sent.  Parsing runs entirely inside the JVM:
one strict parse (``try_parse_json`` of the body wrapped in brackets) decides
whether the body is exactly one JSON value, and one typed parse
(``from_json``) extracts the fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared fields of an observation, in the order the history table stores them.
LOCATION_FIELDS = [
    ("country", T.StringType()),
    ("lat", T.DoubleType()),
    ("localtime", T.StringType()),
    ("localtime_epoch", T.LongType()),
    ("lon", T.DoubleType()),
    ("name", T.StringType()),
    ("region", T.StringType()),
    ("tz_id", T.StringType()),
]
CONDITION_FIELDS = [
    ("code", T.IntegerType()),
    ("icon", T.StringType()),
    ("text", T.StringType()),
]
CURRENT_FIELDS = [
    ("cloud", T.IntegerType()),
    ("condition", T.StructType([T.StructField(n, t) for n, t in CONDITION_FIELDS])),
    ("feelslike_c", T.DoubleType()),
    ("feelslike_f", T.DoubleType()),
    ("humidity", T.IntegerType()),
    ("is_day", T.IntegerType()),
    ("last_updated", T.StringType()),
    ("last_updated_epoch", T.LongType()),
    ("precip_in", T.DoubleType()),
    ("precip_mm", T.DoubleType()),
    ("pressure_in", T.DoubleType()),
    ("pressure_mb", T.DoubleType()),
    ("temp_c", T.DoubleType()),
    ("temp_f", T.DoubleType()),
    ("wind_degree", T.IntegerType()),
    ("wind_dir", T.StringType()),
    ("wind_kph", T.DoubleType()),
    ("wind_mph", T.DoubleType()),
]

LOCATION_TYPE = T.StructType([T.StructField(n, t) for n, t in LOCATION_FIELDS])
CURRENT_TYPE = T.StructType([T.StructField(n, t) for n, t in CURRENT_FIELDS])

# Schema of the history table and of staged rows.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("location", LOCATION_TYPE),
    T.StructField("current", CURRENT_TYPE),
    T.StructField("snapshot_time", T.TimestampType()),
    T.StructField("country", T.StringType()),
])


def _with_variant_strings(struct: T.StructType) -> T.StructType:
    """The same struct with every string leaf declared as VARIANT.

    The JSON reader would turn a number into its text when the target is a
    string; reading strings as variants lets us keep only real JSON strings.
    """
    fields = []
    for f in struct.fields:
        if isinstance(f.dataType, T.StructType):
            fields.append(T.StructField(f.name, _with_variant_strings(f.dataType)))
        elif isinstance(f.dataType, T.StringType):
            fields.append(T.StructField(f.name, T.VariantType()))
        else:
            fields.append(T.StructField(f.name, f.dataType))
    return T.StructType(fields)


_PARSE_SCHEMA = T.StructType([
    T.StructField("location", _with_variant_strings(LOCATION_TYPE)),
    T.StructField("current", _with_variant_strings(CURRENT_TYPE)),
    T.StructField("error", T.VariantType()),
])

# A character that is neither a control character nor white space.
_NOT_BLANK = r"[^\x00-\x20\x7f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_BLANKS = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]))

# Strict JSON numbers only: "NaN" or "Infinity" in quotes is a string, not a number.
_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def _json_string(v: Column) -> Column:
    """Text of a variant holding a JSON string; NULL for any other JSON type."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _restore(parsed: Column, declared: T.StructType) -> Column:
    """Rebuild a declared struct from its parsed form, keeping NULL structs NULL."""
    parts = []
    for f in declared.fields:
        child = parsed.getField(f.name)
        if isinstance(f.dataType, T.StructType):
            parts.append(_restore(child, f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            parts.append(_json_string(child).alias(f.name))
        else:
            parts.append(child.alias(f.name))
    return F.when(parsed.isNotNull(), F.struct(*parts))


def trimmed_body(body: str) -> Column:
    """A body without the white space around it."""
    return F.btrim(body, F.lit(_BLANKS))


def not_blank(text: str) -> Column:
    """Whether a text holds more than white space."""
    return F.coalesce(F.col(text).rlike(_NOT_BLANK), F.lit(False))


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``location``, ``current`` and ``reject_reason`` to a DataFrame of bodies.

    ``reject_reason`` is NULL for a valid document, else the first that applies:
    ``malformed`` (not exactly one JSON object), ``error_body`` (the object has
    an ``error`` member) or ``missing_key`` (no usable country or update time).
    """
    docs = docs.drop("location", "current", "reject_reason").withColumn("_text", trimmed_body(body))
    text = F.col("_text")
    # Wrapped in brackets, a strict parse fails on trailing text or a second
    # value glued on, and a second value after a comma becomes element [1].
    strict = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = F.col("_strict").isNotNull() & F.expr("variant_get(_strict, '$[1]') IS NULL")
    # The strict parse refuses repeated member names.  Such a body is one JSON
    # value if a member put behind it is found; that parse allows single quotes.
    behind = F.get_json_object(F.concat(F.lit('{"body":'), text, F.lit(',"end":"'), F.md5(text), F.lit('"}')), "$.end")
    unquoted = F.regexp_replace(text, r'"(?:[^"\\]|\\.)*+"', "")
    single = F.when(F.col("_strict").isNotNull(), single).otherwise(
        F.coalesce((behind == F.md5(text)) & ~unquoted.contains("'"), F.lit(False))
    )
    out = (
        docs.withColumns({"_strict": strict, "_parsed": F.from_json(text, _PARSE_SCHEMA, _JSON_OPTIONS)})
        .withColumns({
            "_strict_ok": single,
            "_location": _restore(F.col("_parsed.location"), LOCATION_TYPE),
            "_current": _restore(F.col("_parsed.current"), CURRENT_TYPE),
        })
    )
    # One strictly valid JSON value is an object exactly when it is braced.
    is_object = (
        F.col("_strict_ok") & text.rlike(r"^[ \t\r\n]*\{") & text.rlike(r"\}[ \t\r\n]*$")
    )
    # Blank means nothing left after trimming white space, Unicode spaces included.
    country_ok = not_blank("_location.country")
    key_ok = (
        F.col("_location").isNotNull()
        & F.col("_current").isNotNull()
        & country_ok
        & F.col("_current.last_updated").isNotNull()
    )
    reason = (
        F.when(~is_object, F.lit("malformed"))
        .when(F.col("_parsed.error").isNotNull(), F.lit("error_body"))
        .when(~key_ok, F.lit("missing_key"))
    )
    # Spark copies what a filter reads into the filter, once per mention, but not what comes out
    # of a generator: so each body is parsed once, however the result is filtered.
    found = F.struct(F.col("_location").alias("location"), F.col("_current").alias("current"), reason.alias("reject_reason"))
    return out.select("*", F.inline(F.array(found))).drop("_text", "_strict", "_strict_ok", "_parsed", "_location", "_current")


def valid_documents(parsed: DataFrame) -> DataFrame:
    """Documents that may be loaded."""
    return parsed.where(F.col("reject_reason").isNull())


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Documents that cannot be loaded, with their reason."""
    return parsed.where(F.col("reject_reason").isNotNull())


def stage(valid: DataFrame, snapshot_time: Column) -> DataFrame:
    """Staged observation rows: declared structs, the receive stamp and the country."""
    return valid.select(
        "location",
        "current",
        snapshot_time.cast("timestamp").alias("snapshot_time"),
        F.col("location.country").alias("country"),
    )
