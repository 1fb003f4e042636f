"""A Parquet table whose parts are replaced as a whole, many at once.

A step writes new files for the parts that it changes and then one small file that
says where each part of the table lies from now on.  Readers therefore see all of
a step or nothing of it, and a step that stopped half-way is simply done again.
Files of former steps stay where they are, for readers that still use them.

``<root>/steps/<number>``  where each part lies after that step, as JSON
``<root>/data/...``        a folder per attempt of a step
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part"
_NULL = "__HIVE_DEFAULT_PARTITION__"


class PartTable:
    """Rows of one schema in parts, each known by a text; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = lambda name: path(f"{self.root}/{name}")
        self._files = path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def last_step(self) -> int | None:
        """The number of the newest step that is complete."""
        if not self._files.exists(self._path("steps")):
            return None
        names = [f.getPath().getName() for f in self._files.listStatus(self._path("steps"))]
        return max((int(name) for name in names if name.isdigit()), default=None)

    def _state(self) -> dict:
        if (step := self.last_step()) is None:
            return {"parts": {}, "info": {}}
        stream = self._files.open(self._path(f"steps/{step}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def info(self) -> dict:
        """What the newest step left for the next one."""
        return self._state()["info"]

    def parts(self) -> list[str]:
        return sorted(self._state()["parts"])

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of all parts, or of those named; no other part's files are opened."""
        known = self._state()["parts"]
        paths = [known[p] for p in (known if parts is None else parts) if p in known]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, step: int, rows: DataFrame, parts: Iterable[str], info: dict | None = None) -> None:
        """Put ``rows`` in place of all that the named parts hold; their column ``part`` tells which is whose.

        A named part without rows is gone afterwards.  ``step`` must be new.
        """
        state, folder = self._state(), f"data/{step}_{uuid.uuid4().hex}"
        rows.select(PART, *self.schema.names).hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self.root}/{folder}")
        for part in parts:
            state["parts"].pop(part, None)
        for found in self._files.listStatus(self._path(folder)):
            name, _, part = found.getPath().getName().partition("=")
            if name == PART and part != _NULL:
                state["parts"][unquote(part)] = found.getPath().toString()
        text = json.dumps({"parts": state["parts"], "info": info if info is not None else state["info"]})
        draft = self._path(f"steps/.{step}_{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not self._files.rename(draft, self._path(f"steps/{step}")):
            raise OSError(f"step {step} of {self.root} exists already")


def part_names(rows: DataFrame) -> list[str]:
    """Which parts have rows in ``rows``."""
    return sorted(r[PART] for r in rows.select(PART).distinct().where(F.col(PART).isNotNull()).collect())
