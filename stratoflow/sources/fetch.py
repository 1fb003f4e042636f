"""Fetching documents from a remote service, spread over Spark tasks.

Each key (a place) becomes one request built from a caller-given URL
template such as ``https://host/v1/current.json?key=SECRET&q={query}``.
Requests run inside tasks (``mapInArrow``), so the number of partitions caps
the concurrency against the service, and each response comes back as a row
``(place_id, query, body, error)``.  Error texts never contain the URL, since
a template may carry credentials.

Responses cannot be replayed: a retried task may see a newer document, so
callers should land what they fetched before loading it.
"""

from __future__ import annotations

import string
import urllib.error
import urllib.parse
import urllib.request

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_SCHEMA = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _fetch_one(url: str, timeout: float) -> tuple[str | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            data = resp.read()
        return data.decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        return None, f"http {e.code}"
    except urllib.error.URLError as e:
        return None, f"unreachable: {type(e.reason).__name__}"
    except Exception as e:
        return None, type(e).__name__


def _fetcher(template: str, timeout: float):
    def fetch(batches):
        import datetime as dt

        for batch in batches:
            bodies, errors, times = [], [], []
            for row in batch.to_pylist():
                pid = row.pop("place_id")
                texts = {name: urllib.parse.quote(text or "", safe=",") for name, text in row.items()}
                body, err = _fetch_one(template.format(place_id=pid, **texts), timeout)
                bodies.append(body)
                errors.append(err)
                times.append(dt.datetime.now(dt.timezone.utc))
            yield pa.RecordBatch.from_arrays(
                [batch.column("place_id"), batch.column("query"),
                 pa.array(times, pa.timestamp("us", tz="UTC")),
                 pa.array(bodies, pa.string()), pa.array(errors, pa.string())],
                names=[f.name for f in FETCH_SCHEMA.fields],
            )
    return fetch


def fetch_documents(places: DataFrame, url_template: str, concurrency: int = 8,
                    timeout: float = 10.0) -> DataFrame:
    """One fetch per place of ``places`` (``place_id``, ``query``) from ``url_template``.

    ``{place_id}``, ``{query}`` and the names of other columns of ``places``, such as
    ``{lat},{lon}``, are replaced per place, texts URL-quoted; at most ``concurrency``
    requests run at once.
    """
    named = {field for _, field, _, _ in string.Formatter().parse(url_template)} - {"place_id", "query"}
    keys = places.select(
        F.col("place_id").cast("long"), F.col("query").cast("string"),
        *[F.col(name).cast("string") for name in places.columns if name in named],
    )
    return keys.repartition(concurrency).mapInArrow(_fetcher(url_template, timeout), FETCH_SCHEMA)
