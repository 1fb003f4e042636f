"""Finds members of JSON documents that a declared schema doesn't cover."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FOUND = "path string, json_type string, documents long, first_seen timestamp"


def declared_types(schema: T.StructType, before: str = "") -> dict[str, str]:
    """The JSON type of each member's path: objects for structs, strings, and numbers for all else."""
    found = {}
    for f in schema.fields:
        kind = "object" if isinstance(f.dataType, T.StructType) else "string" if isinstance(f.dataType, T.StringType) else "number"
        found[before + f.name] = kind
        if kind == "object":
            found |= declared_types(f.dataType, f"{before}{f.name}.")
    return found


class _Members(list):
    """An object's members in order, repeated names included."""


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def members_of(text: str) -> set[tuple[str, str]]:
    """Path and JSON type of every member of a text that is one JSON object; no members of any other text."""
    try:
        whole = json.loads(text, object_pairs_hook=_Members, parse_constant=_refuse, parse_int=float)
    except (ValueError, RecursionError):
        return set()
    found, left = set(), [("", whole)] if isinstance(whole, _Members) else []
    while left:
        path, value = left.pop()
        inner = [(f"{path}.{name}" if path else name, v) for name, v in value] if isinstance(value, _Members) else [(f"{path}[]", v) for v in value]
        for name, v in inner:
            kind = {_Members: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(v), "number")
            found.add((name, kind))
            if kind in ("object", "array"):
                left.append((name, v))
    return found


def undeclared_members(docs: DataFrame, schema: T.StructType) -> DataFrame:
    """``path, json_type, documents, first_seen`` of members that ``schema`` lacks or declares otherwise.

    ``docs`` has ``body``, without white space around it, and ``seen``, a time.
    A member's path joins names by dots; an array's elements have its path and
    ``[]``.  Null fits every declared member.
    """
    declared = declared_types(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], list] = {}
            for body, seen in zip(batch.column("body").to_pylist(), batch.column("seen").cast(pa.int64()).to_pylist()):
                for member in members_of(body or ""):
                    known = declared.get(member[0])
                    if known is None or member[1] not in (known, "null"):
                        entry = found.setdefault(member, [0, seen])
                        entry[0] += 1
                        entry[1] = min(filter(lambda t: t is not None, (entry[1], seen)), default=None)
            if found:
                paths, kinds = zip(*found)
                counts, firsts = zip(*found.values())
                times = pa.array(firsts, pa.int64()).cast(pa.timestamp("us", "UTC"))
                yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(kinds), pa.array(counts), times], ["path", "json_type", "documents", "first_seen"])

    parts = docs.select("body", "seen").mapInArrow(count, _FOUND)
    return parts.groupBy("path", "json_type").agg(F.sum("documents").alias("documents"), F.min("first_seen").alias("first_seen"))
