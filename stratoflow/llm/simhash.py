"""Near-duplicate documents by 64-bit SimHash fingerprints.

An inverted index over the fingerprints' bytes finds candidates.  Fingerprints
that differ in at most ``d`` bits agree in at least ``8 - d`` of their 8 bytes,
so lists of single bytes would do, but they grow long.  The index therefore has
a list for three positions and their bytes at once, for eight choices of three
positions; any five equal bytes fill one of these.  In a list, the equal bytes
of each pair are tallied, pairs below the guaranteed number are dropped, and the
others are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratoflow.llm.batches import group_bounds, sorted_groups, text_slices
from stratoflow.llm.cells import in_cells, smallest_reachable
from stratoflow.operators.components import connected_components
from stratoflow.session import materialize, run_folder

SEED = 42
POSITIONS = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]


def fingerprints_of(texts: list[str | None], shingle: int = 3) -> np.ndarray:
    """SimHash of each text over shingles of words, as unsigned 64-bit integers."""
    from xxhash import xxh64_intdigest

    hashes, counts = [], []
    for text in texts:
        words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
        if len(words) > shingle:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        else:
            shingles = [b" ".join(words)] if words else []
        before = len(hashes)
        hashes.extend(map(xxh64_intdigest, shingles, repeat(SEED)))
        counts.append(len(hashes) - before)
    counts = np.array(counts, np.int64)
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.zeros((len(texts), 64), np.int64)
    if len(bits):
        full = np.flatnonzero(counts)
        votes[full] = np.add.reduceat(bits, np.cumsum(counts)[full] - counts[full], axis=0, dtype=np.int64)
    return np.packbits(2 * votes > counts[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprint_documents(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, text_hash, fingerprint`` (the 64 bits as a signed long) of every text; null counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = pa.array(fingerprints_of(batch.column("text").to_pylist(), shingle).view(np.int64))
            names = ["doc_id", "text_hash", "fingerprint"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), found], names)

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return texts.mapInArrow(hashed, "doc_id long, text_hash long, fingerprint long")


def near_fingerprints(found: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints, enough to connect all within ``max_bits`` of another.

    ``found`` has distinct values in ``fingerprint``.  ``max_bits`` is 3 at most,
    for which the index is complete.
    """
    if max_bits > 3:
        raise ValueError("the index finds pairs of at most 3 differing bits")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sorted_groups(batches, ["list", "cell"]):
            bounds = group_bounds(batch, ["list", "cell"])
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            a, b = [], []
            for k in np.flatnonzero(np.diff(bounds) > 1):
                own = np.unique(values[bounds[k] : bounds[k + 1]])
                differ = own[:, None] ^ own
                equal_bytes = (differ.view(np.uint8).reshape(len(own), len(own), 8) == 0).sum(axis=2, dtype=np.uint8)
                linked = equal_bytes >= 8 - max_bits
                linked &= np.bitwise_count(differ) <= max_bits
                roots = smallest_reachable(linked)
                others = np.flatnonzero(roots != np.arange(len(own)))
                a.append(own[others])
                b.append(own[roots[others]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    def key(number: int, positions: tuple[int, ...]):
        parts = [F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(255) * (1 << 8 * i) for i, p in enumerate(positions)]
        return F.lit(number << 24) + sum(parts[1:], parts[0])

    lists = found.select("fingerprint", F.explode(F.array(*[key(n, p) for n, p in enumerate(POSITIONS)])).alias("list"))
    cells = in_cells(lists, "list", "fingerprint").select("list", "cell", "fingerprint")
    return cells.repartition("list", "cell").sortWithinPartitions("list", "cell").mapInArrow(verify, "a long, b long")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every row, and the group of every fingerprint.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits.  The first result has ``doc_id, text_hash, fingerprint``, the second
    ``fingerprint, group, component_id, component_hash``: the smallest
    ``doc_id`` that links lead to, with its text's hash.  The id is null only if
    no document of the group has one.  Empty texts have fingerprint 0 and are
    linked like others.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    found = materialize(fingerprint_documents(docs, shingle), f"{folder}/fingerprints")
    # copies meet here: from now on a fingerprint is one row
    first = F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")).alias("first")
    distinct = materialize(found.groupBy("fingerprint").agg(first), f"{folder}/distinct")
    near = connected_components(near_fingerprints(distinct, max_bits), "a", "b")
    groups = materialize(
        distinct.join(near, distinct["fingerprint"] == near["node"], "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")),
        f"{folder}/groups",
    )
    firsts = groups.groupBy("group").agg(F.min("first").alias("of"))
    return found, groups.join(firsts, "group").select(
        "fingerprint", "group", F.col("of.doc_id").alias("component_id"), F.col("of.text_hash").alias("component_hash")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group: that with the smallest ``doc_id``.

    Of rows that repeat that id, one stays.  A row without an id stays only if
    no other row of its group has one.
    """
    _, groups = simhash_groups(docs, shingle, max_bits)
    # keys without nulls, so that the join and the removal of repeats share one shuffle of the texts
    keys = ["nameless", "kept_id", "kept_hash"]

    def keyed(id_, hash_):
        return [F.isnull(id_).alias(keys[0]), F.coalesce(id_, F.lit(0)).alias(keys[1]), hash_.alias(keys[2])]

    kept = groups.select(*keyed(F.col("component_id"), F.col("component_hash"))).distinct()
    row = F.struct(*[f"`{c}`" for c in docs.columns]).alias("row")  # named apart from any column of docs
    marked = docs.select(row, *keyed(F.col("doc_id").cast("long"), F.xxhash64("text")))
    return marked.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")
