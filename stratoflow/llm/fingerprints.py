"""Document fingerprints: 128-bit SimHash in DataFrame functions alone.

Every word votes on each bit with its hash, weighted by the square of its
length, so that common short words count little.  Similar texts get fingerprints
that differ in few bits.  To find all within a radius of 3 bits, four tables hold
the fingerprints, each led by another block of 32 bits: one block at least is
equal in such a pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratoflow.session import materialize, run_folder

SPACE = r"[\x20\x09-\x0D]+"
LONGEST = 16  # longer words weigh no more
RADIUS = 3
GROUP_ROWS = 4_000  # documents whose neighbours are sought in one group
_PAIR = 0x0000000100000001  # two counters of 32 bits in a long


def votes(halves: list[Column], weight: Column) -> list[Column]:
    """Sums that hold the weight for each bit, two bits to a sum, and the total weight.

    Exact up to a total weight of 2^32: 16 million words of full weight.
    """
    pairs = [F.sum(F.shiftright(half, bit).bitwiseAND(F.lit(_PAIR)) * weight) for half in halves for bit in range(32)]
    return [s.alias(f"vote{i}") for i, s in enumerate(pairs)] + [F.sum(weight).alias("total")]


def majority(half: int) -> Column:
    """64 bits of the fingerprint from the sums of ``votes``: 1 where over half the weight is for it."""

    def bit(place: int) -> Column:
        both = F.col(f"vote{32 * half + place % 32}")
        count = both.bitwiseAND(F.lit(0xFFFFFFFF)) if place < 32 else F.shiftrightunsigned(both, 32)
        return F.shiftleft((2 * count > F.col("total")).cast("long"), place)

    return reduce(Column.bitwiseOR, map(bit, range(64)))


def differing_bits(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """Estimated cosine of two texts' weighted words, from 0 to 1; 1 for equal fingerprints."""
    return F.greatest(F.lit(0.0), F.cos(differing_bits(a, b) * F.lit(3.141592653589793 / 128)))


def digits(high: str, low: str) -> Column:
    """A fingerprint as 32 lower-case hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """All documents in groups of neighbours, each with the text of the next in descending ``doc_id`` order.

    Returns ``part, place, guest, doc_id, text, next_text``: ``place`` is the row's
    number in its group.  After a group's last document comes the first of the
    next group as a guest, and after the very last the first of all.  Null texts
    count as empty; rows without an id come last, equal ids by their texts'
    hashes.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    steps = [i / 32 for i in range(33)]
    count, *bounds = rows.agg(F.count("*"), F.percentile_approx("doc_id", steps, 10_000)).first()
    bounds = bounds[0] or [0] * 33
    # a range of ids between two quantiles is cut evenly into as many parts as its documents need
    cuts = -(-count // (32 * GROUP_ROWS)) or 1
    limits = F.array(*map(F.lit, [int(b) for b in bounds]))
    range_ = F.greatest(F.lit(1), F.least(F.lit(32), F.size(F.filter(limits, lambda b: b <= F.col("doc_id")))))
    low, high = F.element_at(limits, range_), F.element_at(limits, range_ + 1)
    within = F.floor((F.col("doc_id") - low) / (high - low + 1) * cuts)
    part = F.when(F.col("doc_id").isNull(), -1).otherwise(range_ * cuts + F.greatest(F.lit(0), F.least(within, F.lit(cuts - 1))))
    rows = rows.withColumn("part", part.cast("long"))

    firsts = rows.groupBy("part").agg(F.max(F.struct("doc_id", F.xxhash64("text").alias("hash"))).alias("first"))
    around = Window.orderBy(F.desc("part"))  # one row for each group
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("part").over(around), F.last("part").over(whole))
    firsts = materialize(
        firsts.select(before.alias("host"), F.col("first.doc_id").alias("first_id"), F.col("first.hash").alias("first_hash")),
        run_folder(docs.sparkSession, "fingerprints"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("first_hash"))
    guests = rows.join(firsts, same).select("host", F.lit(1), "doc_id", "text")
    order = Window.partitionBy("part").orderBy("guest", F.desc_nulls_last("doc_id"), F.desc(F.xxhash64("text")))
    return rows.select("part", F.lit(0).alias("guest"), "doc_id", "text").union(guests).select(
        "part", F.row_number().over(order).alias("place"), "guest", "doc_id", "text", F.lead("text").over(order).alias("next_text")
    )


def fingerprint_versions(rows: DataFrame, keys: list[str], versions: dict[str, str], kept: list[str]) -> DataFrame:
    """``keys``, ``kept`` and for each version its fingerprint: ``<name>_high`` and ``<name>_low``.

    ``versions`` names text columns.  ``keys`` tell rows apart; ``kept`` are
    columns of numbers that come along.
    """
    texts = F.array(*[F.struct(F.lit(i).alias("version"), F.col(c).alias("text")) for i, c in enumerate(versions.values())])
    words = (
        rows.select(*keys, *kept, F.explode(texts).alias("of")).select(*keys, *kept, "of.version", F.explode(F.split("of.text", SPACE)).alias("word"))
        .select(*keys, *kept, "version", F.xxhash64("word").alias("high"), F.xxhash64("word", F.lit(1)).alias("low"),
                F.pow(F.least(F.length("word"), F.lit(LONGEST)), 2).cast("long").alias("weight"))
    )
    counted = words.groupBy(*keys, "version").agg(
        *votes([F.col("high"), F.col("low")], F.col("weight")), *[F.first(c).alias(c) for c in kept]
    ).select(*keys, *kept, "version", majority(0).alias("high"), majority(1).alias("low"))
    found = [
        F.max(F.when(F.col("version") == i, F.col(half))).alias(f"{name}_{half}") for i, name in enumerate(versions) for half in ("high", "low")
    ]
    return counted.groupBy(*keys).agg(*[F.first(c).alias(c) for c in kept], *found)


def count_within_radius(prints: DataFrame, queries: DataFrame) -> DataFrame:
    """How many rows of ``prints`` lie within ``RADIUS`` bits of each distinct fingerprint of ``queries``.

    Both have ``high`` and ``low``; returns these and ``n_within``.
    """

    def tables(rows: DataFrame, names: list[str]) -> DataFrame:
        high, low = F.col(names[0]), F.col(names[1])
        blocks = [F.shiftrightunsigned(high, 32), high.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(low, 32), low.bitwiseAND(F.lit(0xFFFFFFFF))]
        return rows.select("*", F.posexplode(F.array(*blocks)).alias(f"{names[0]}_table", f"{names[0]}_block"))

    known = tables(prints.groupBy("high", "low").agg(F.count("*").alias("n")), ["high", "low"])
    asked = tables(queries.select(F.col("high").alias("q_high"), F.col("low").alias("q_low")).distinct(), ["q_high", "q_low"])
    a, b = (F.col("high"), F.col("low")), (F.col("q_high"), F.col("q_low"))
    # a pair counts in the first table whose block is equal in both
    differ = [F.shiftrightunsigned(a[0].bitwiseXOR(b[0]), 32), a[0].bitwiseXOR(b[0]).bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(a[1].bitwiseXOR(b[1]), 32)]
    first = F.when(differ[0] == 0, 0).when(differ[1] == 0, 1).when(differ[2] == 0, 2).otherwise(3)
    meet = (F.col("high_table") == F.col("q_high_table")) & (F.col("high_block") == F.col("q_high_block"))
    near = known.join(asked, meet & (differing_bits(a, b) <= RADIUS) & (F.col("high_table") == first))
    return near.groupBy("q_high", "q_low").agg(F.sum("n").alias("n_within")).select(F.col("q_high").alias("high"), F.col("q_low").alias("low"), "n_within")


def fingerprint_documents(docs: DataFrame, every: int = 50) -> DataFrame:
    """Fingerprints of every document, of an edited version, and how near these are.

    The edited version ends in the beginning of the next document, in descending
    ``doc_id`` order, instead of its own last half.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, and
    for ids divisible by ``every`` ``n_within``: the documents, itself included,
    within ``RADIUS`` bits of its fingerprint.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = in_order_with_next(docs).select(
        "part", "place", "guest", "doc_id", F.length("text").cast("long").alias("n_chars"), "text",
        F.when(F.col("guest") == 0, edited).otherwise("").alias("edited"),
    ).withColumn("sha", F.sha2("edited", 256))
    # the digest goes along as four numbers, which aggregate without a sort
    sha = [F.conv(F.substring("sha", 16 * i + 1, 16), 16, -10).cast("long").alias(f"sha{i}") for i in range(4)]
    rows = rows.select("part", "place", "guest", "doc_id", "n_chars", "text", "edited", *sha)
    kept = ["guest", "doc_id", "n_chars", *[f"sha{i}" for i in range(4)]]
    found = fingerprint_versions(rows, ["part", "place"], {"own": "text", "edited": "edited"}, kept)
    order = Window.partitionBy("part").orderBy("place")
    found = found.select("*", F.lead("own_high").over(order).alias("next_high"), F.lead("own_low").over(order).alias("next_low")).where("guest = 0")
    found = materialize(found, run_folder(docs.sparkSession, "fingerprints"))
    own = found.select("doc_id", F.col("own_high").alias("high"), F.col("own_low").alias("low"))
    asked = F.col("doc_id") % every == 0
    within = count_within_radius(own, own.where(asked))
    pair = lambda name: (F.col(f"{name}_high"), F.col(f"{name}_low"))
    return found.join(within, asked & (F.col("own_high") == within["high"]) & (F.col("own_low") == within["low"]), "left").select(
        "doc_id", "n_chars", F.lower(F.concat(*[F.lpad(F.hex(f"sha{i}"), 16, "0") for i in range(4)])).alias("edited_sha256"),
        digits("own_high", "own_low").alias("fingerprint"), digits("edited_high", "edited_low").alias("edited_fingerprint"),
        likeness(pair("own"), pair("edited")).alias("near_edited"), likeness(pair("own"), pair("next")).alias("near_next"), "n_within",
    )
