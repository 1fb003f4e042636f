"""Removes passages that an earlier document, or an earlier part of the same one, holds already.

Texts are cut into lines of one word each, so a passage may begin and end anywhere.
A document is known by the hashes of some of its windows of ``words`` words: those
at the start of a sentence, and by winnowing the smallest of each ``words`` windows
in a row.  So texts share a mark if they share that many words from the start of a
sentence, or twice as many anywhere.  Marks join with an earlier occurrence, which
holds the same words; from there the match is followed word by word in both
directions, and the later run is deleted.

The earlier occurrence is the first in the texts that a task holds at once, and for
that one the first in the corpus.  So a mark that many documents share reaches
another task only a few times, and no document is the source of all its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratoflow.llm.batches import text_slices
from stratoflow.llm.hashing import words_of
from stratoflow.session import materialize, run_folder

LEAST_WORDS = 25  # of a run that counts as repeated
LINE_END = r"(?<=[ \n])(?=[^ \n])"  # lines keep the blanks behind their word; those before the first word are one more
TEXT_AT_ONCE = 12_000_000  # bytes
FILTER_BITS = 1 << 28  # at most, of the filter that tells which documents have matches
_MIX = np.uint64(0x9E3779B97F4A7C15)


def hashed_lines(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' words, how many words each text has, and which words begin a sentence or follow a line break."""
    found = words_of(texts, blanks=b" \n")
    breaks = np.concatenate([[0], np.cumsum(found.data == ord("\n"))])
    stops = np.isin(found.data[found.ends - 1], np.frombuffer(b".!?", np.uint8))
    new = stops[:-1] | (breaks[found.starts[1:]] > breaks[found.ends[:-1]])
    return found.hashes, found.counts, np.flatnonzero(np.concatenate([[True], new])[: len(found.hashes)])


def select_minima(hashes: np.ndarray, words: np.ndarray, least: int) -> np.ndarray:
    """Places of the smallest hash in each window: the fewest lines from each start that hold ``least`` words."""
    total = np.concatenate([[0], np.cumsum(words)])
    starts = np.arange(len(hashes))
    ends = np.searchsorted(total, total[:-1] + least)
    starts, ends = starts[ends <= len(hashes)], ends[ends <= len(hashes)]
    if not len(starts):
        return starts
    # minima over windows of any width, from those over widths of powers of two
    width = ends - starts
    level, best = np.log2(width).astype(np.int64), np.arange(len(hashes))
    chosen = np.zeros(len(starts), np.int64)
    for k in range(int(level.max()) + 1):
        here = level == k
        a, b = best[starts[here]], best[ends[here] - (1 << k)]
        chosen[here] = np.where(hashes[b] < hashes[a], b, a)
        far = best[np.minimum(np.arange(len(hashes)) + (1 << k), len(hashes) - 1)]
        best = np.where(hashes[far] < hashes[best], far, best)
    return np.unique(chosen)


def select_marks(words: np.ndarray, owner: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of ``least`` words that stand for texts: their first words, their hashes, and which are refrains.

    ``words`` are the words' hashes, ``owner`` their texts in ascending order and
    ``starts`` the words that begin a sentence.  A refrain came less than
    ``least`` words before, and first in the same sentence.
    """
    count = max(len(words) - least + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for k in range(least):
        hashes = hashes * _MIX + words[k : k + count]
    hashes = hashes.view(np.int64)
    whole = owner[:count] == owner[least - 1 :][:count]
    # least - 1 windows between two texts are not whole, so no text's marks depend on its neighbours
    edge = np.full(least - 1, np.iinfo(np.int64).max)
    ranks = np.concatenate([edge, np.where(whole, hashes, np.iinfo(np.int64).max), edge])
    chosen = np.zeros(count, bool)
    smallest = select_minima(ranks, np.ones(len(ranks), np.int64), least) - len(edge)
    chosen[smallest[(smallest >= 0) & (smallest < count)]] = True
    chosen[starts[starts < count]] = True
    at = np.flatnonzero(chosen & whole)

    order = np.argsort(hashes[at], kind="stable")
    place = at[order]
    again = np.zeros(len(at), bool)
    again[1:] = (hashes[place[1:]] == hashes[place[:-1]]) & (owner[place[1:]] == owner[place[:-1]])
    first = place[np.maximum.accumulate(np.where(again, 0, np.arange(len(at))))]
    refrain = np.zeros(len(at), bool)
    refrain[order] = again & (np.diff(place, prepend=-least) < least) & (np.searchsorted(starts, first, "right") == np.searchsorted(starts, place, "right"))
    return at, hashes[at], refrain


def first_places(marks: np.ndarray) -> np.ndarray:
    """For each mark the index of the first one equal to it."""
    order = np.argsort(marks, kind="stable")
    ranked = marks[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(marks)]
    found = np.empty(len(marks), np.int64)
    found[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(marks)), 0))]
    return found


def equal_runs(own: np.ndarray, start: int, other: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Runs of at least ``least`` words in which ``own``, the first of which is word ``start``, equal ``other`` ones."""
    equal = np.zeros(len(own) + 2, bool)
    equal[1:-1] = own == other
    edges = np.flatnonzero(equal[1:] != equal[:-1])
    return [(start + int(a), start + int(b)) for a, b in zip(edges[::2], edges[1::2]) if b - a >= least]


def united(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places in as few runs as hold them, in order."""
    found: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if found and first <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((first, end))
    return found


_MARKS = "doc_id long, doc_key long, mark long, low int, high int, from_key long, from_at int"


def matches_of(texts: DataFrame, least: int, refrains: bool) -> DataFrame:
    """``doc_key, from_key, shift, low, high``: marks that two documents share, between the outermost ones."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", TEXT_AT_ONCE):
            if not batch.num_rows:
                continue
            batch = batch.sort_by([("doc_id", "ascending"), ("doc_key", "ascending")])  # nulls come last
            found, before = [], 0
            for part in text_slices([batch], "text"):
                own, sizes, starts = hashed_lines(part.column("text").to_pylist())
                at, marks, refrain = select_marks(own, np.repeat(np.arange(len(sizes)), sizes), starts, least)
                owner = np.searchsorted(np.cumsum(sizes), at, "right")
                found.append((owner + before, at - (np.cumsum(sizes) - sizes)[owner], marks, refrain))
                before += len(sizes)
            owner, at, marks, refrain = map(np.concatenate, zip(*found))
            first = first_places(marks)
            keys = batch.column("doc_key").to_numpy()
            new = np.flatnonzero(first == np.arange(len(first)))
            count = len(new)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(owner[new])), pa.array(keys[owner[new]]), pa.array(marks[new]), pa.array(at[new].astype(np.int32)),
                pa.array(at[new].astype(np.int32)), pa.nulls(count, pa.int64()), pa.nulls(count, pa.int32()),
            ], names)
            # the others match what these texts hold already
            later = np.flatnonzero((first != np.arange(len(first))) & ((keys[owner] != keys[owner[first]]) | ((at > at[first]) & (refrains | ~refrain))))
            source, shift = owner[first[later]], at[later] - at[first[later]]
            order = np.lexsort([at[later], shift, source, owner[later]])
            later, source, shift = later[order], source[order], shift[order]
            same = [owner[later], source, shift]
            edge = np.flatnonzero(np.concatenate([[True], np.any([x[1:] != x[:-1] for x in same], axis=0)])[: len(later)])
            low, high = at[later[edge]], at[later[np.append(edge[1:], len(later)) - 1]] if len(edge) else at[:0]
            own_keys = keys[owner[later[edge]]]
            yield pa.RecordBatch.from_arrays([
                pa.nulls(len(edge), pa.int64()), pa.array(own_keys), pa.array(own_keys ^ (low << 32)), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)),
                pa.array(keys[source[edge]]), pa.array((low - shift[edge]).astype(np.int32)),
            ], names)

    names = [column.split()[0] for column in _MARKS.split(", ")]
    marks = texts.mapInArrow(mark, _MARKS)
    # one shuffle finds the first place of each mark and tells it to all others; rows that know their source pass through
    in_order = Window.partitionBy("mark", F.isnull("from_key")).orderBy(F.asc_nulls_last("doc_id"), "doc_key", "low")
    marks = marks.select(
        "doc_key", "low", "high", F.coalesce("from_key", F.first("doc_key").over(in_order)).alias("from_key"),
        F.coalesce("from_at", F.first("low").over(in_order)).alias("from_at"),
    )
    other = marks.where("doc_key <> from_key or low > from_at")
    return other.groupBy("doc_key", "from_key", (F.col("low") - F.col("from_at")).alias("shift")).agg(F.min("low").alias("low"), F.max("high").alias("high"))


def key_filter(keys: DataFrame) -> tuple[DataFrame, int]:
    """Bits that are set for all of ``key``, as ``word, bits``, and how many bits there are.

    Few other numbers find their bit set while there are fewer than
    ``FILTER_BITS`` / 16 keys.  The table has at most ``FILTER_BITS`` / 32 rows,
    whatever the number of keys, so it may be sent to all workers.
    """
    bits = min(FILTER_BITS, 1 << max(12, (16 * keys.count()).bit_length()))
    places = keys.select(F.pmod("key", F.lit(bits)).alias("place"))
    return places.groupBy(F.shiftright("place", 5).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 31 as int)))").alias("bits")), bits


def repeated_runs(docs: DataFrame, least: int = LEAST_WORDS, refrains: bool = False) -> DataFrame:
    """``doc_key, runs``: for each document with copies of earlier passages, where these lie in its words, in order.

    ``doc_key`` is the hash of ``doc_id`` and ``text``, so rows that agree in both
    are one document.  Earlier means a smaller ``doc_id``; documents without an
    id come last.
    """
    folder = run_folder(docs.sparkSession, "repeated_runs")
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    matches = materialize(matches_of(texts, least, refrains), f"{folder}/matches")
    words, bits = key_filter(matches.select(F.explode(F.array("doc_key", "from_key")).alias("key")))
    words, known = words.toArrow(), np.zeros(bits // 32, np.uint32)
    known[words["word"].to_numpy()] = words["bits"].to_numpy()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("doc_key").to_numpy() % (32 * len(known))
            batch = batch.take(pa.array(np.flatnonzero(known[place >> 5] >> (place & 31).astype(np.uint32) & 1)))
            for part in text_slices([batch], "text"):
                own, sizes, _ = hashed_lines(part.column("text").to_pylist())
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
                hashes = pa.array(own.astype(np.uint32).view(np.int32))  # half of a hash will do to follow a match
                yield pa.RecordBatch.from_arrays([part.column("doc_key"), pa.ListArray.from_arrays(offsets, hashes)], ["doc_key", "hashes"])

    # only documents with matches are hashed again and sent; the same columns for both of a match, so that Spark shuffles them once
    whole = texts.select("doc_key", "text").mapInArrow(cut, "doc_key long, hashes array<int>").dropDuplicates(["doc_key"])
    sources = whole.select(F.col("doc_key").alias("from_key"), F.col("hashes").alias("earlier"))
    around = 2 * least  # beyond its outer marks a match goes on for fewer words, or there are other marks
    start = F.greatest(F.col("shift"), F.col("low") - around, F.lit(0))
    aligned = matches.join(sources.hint("merge"), "from_key").select(
        "doc_key", start.alias("start"), F.slice("earlier", start - F.col("shift") + 1, F.col("high") + around - start).alias("earlier")
    )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found = [], []
            for key, hashes, start, earlier in zip(*(batch.column(c) for c in ("doc_key", "hashes", "start", "earlier"))):
                own, other = hashes.values.to_numpy(), earlier.values.to_numpy()
                size = min(len(own), len(other))
                runs = equal_runs(own[:size], start.as_py(), other[:size], least)
                keys += [key.as_py()] * len(runs)
                found += runs
            firsts, ends = np.array(found, np.int32).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(firsts), pa.array(ends)], ["doc_key", "first", "end"])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [[{"first": a, "end": b} for a, b in united([(r["first"], r["end"]) for r in runs])] for runs in batch.column("runs").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_key"), pa.array(lists, batch.schema.field("runs").type)], ["doc_key", "runs"])

    shared = F.slice("hashes", F.col("start") + 1, F.size("earlier")).alias("hashes")
    runs = aligned.join(whole.hint("merge"), "doc_key").select("doc_key", shared, "start", "earlier").mapInArrow(follow, "doc_key long, first int, end int")
    runs = runs.groupBy("doc_key").agg(F.collect_set(F.struct("first", "end")).alias("runs"))
    return materialize(runs.mapInArrow(unite, "doc_key long, runs array<struct<first: int, end: int>>"), f"{folder}/runs")


def drop_repeated_lines(docs: DataFrame, least: int = LEAST_WORDS, refrains: bool = False) -> DataFrame:
    """``docs`` without the words of later copies; all rows and columns stay.

    A text that repeats others throughout becomes empty.  Every word that goes
    stays in the document that had it first, with the blanks behind it.  Null and
    empty texts stay as they are, and a table without rows stays empty.  Of rows
    that agree in ``doc_id`` and text all keep the same words.  A phrase said over
    and over within one sentence stays, unless ``refrains`` go too.
    """
    runs = repeated_runs(docs, least, refrains).select(F.col("doc_key").alias("run_key"), "runs")
    marked = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    # only texts that may have such runs are sent to meet them
    words, bits = key_filter(runs.select(F.col("run_key").alias("key")))
    marked = marked.withColumn("place", F.pmod("row_key", F.lit(bits)))
    marked = marked.join(F.broadcast(words), F.shiftright("place", 5) == F.col("word"), "left")
    marked = marked.select("row", "row_key", F.expr("coalesce(shiftright(bits, cast(place & 31 as int)) & 1 = 1, false)").alias("known"))
    met = marked.where("known").join(runs.hint("merge"), F.col("row_key") == F.col("run_key"), "left").select("row", "runs")
    marked = met.union(marked.where("not known").select("row", F.lit(None).alias("runs")))
    before = F.substring("row.text", 1, 1).isin(" ", "\n").cast("int")  # blanks before the first word
    # what stays lies between the runs, from the end of one to the start of the next
    starts = F.concat(F.array(F.lit(0)), F.transform("runs", lambda r: r["end"] + before))
    ends = F.concat(F.transform("runs", lambda r: r["first"] + before), F.array(F.lit(1 << 30)))
    between = F.arrays_zip(starts.alias("start"), ends.alias("end"))

    def left(words):
        return F.array_join(F.transform(between, lambda p: F.array_join(F.slice(words, p["start"] + 1, p["end"] - p["start"]), "")), "")

    # within transform the text is cut once, not once for each part that stays
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.transform(F.array(F.split("row.text", LINE_END)), left)[0])
    return marked.select(
        *[text.alias(c) if c.lower() == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    )
