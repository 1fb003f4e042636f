import collections

import pytest

from stratoflow.llm import mixing, sharding
from pyspark.sql import functions as F


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, cut at the limit and share the rest anew until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = sum(sizes.values()), set(names), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i % 37 + 1), "abcde"[min(i % 9, 4)], 1) for i in range(900)]
    rows += [(1000, None, "a", 1), (1001, "", None, 1), (1002, "x y", None, 1), (None, "x", "b", 1), (5, "again twice", "a", 1), (5, "again twice", "a", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(4)


@pytest.mark.parametrize("group", [1_000, 7])
def test_mix_meets_targets(spark, docs, group, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group)
    monkeypatch.setattr(mixing, "FAN_IN", 5)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.distinct().count()
    sizes = collections.Counter()
    for d in docs.collect():
        sizes[d.source] += len((d.text or "").split())
    expected = plain_targets(sizes)
    taken = collections.Counter()
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        assert 0 <= r.copies <= 3 and (r.size or not r.copies)
        taken[r.source] += r.copies * r.size * (2 if r.doc_id == 5 and r.size == 2 else 1)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 37
    assert sorted(map(str, mixing.mix_sources(docs.repartition(2)).collect())) == sorted(map(str, rows))


def test_mix_of_nothing(docs):
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_targets_of_a_source_without_words(spark):
    rows = mixing.source_targets(spark.createDataFrame([("a", 0), ("b", 10), ("c", 1)], "source string, size long")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(plain_targets({"a": 0, "b": 10, "c": 1}))


def test_slots_are_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    slots = sharding.fill_slots(names, 1009)
    counts = collections.Counter(slots)
    assert set(counts) == set(range(10)) and max(counts.values()) - min(counts.values()) <= 1
    fewer = sharding.fill_slots(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(slots, fewer) if a != 9)
    assert moved < 0.2 * 1009


def test_shards_of_documents(spark, docs):
    placed = sharding.assign_shards(docs.withColumn("shard", F.lit(1)), F.col("doc_id"), ["a", "b", "c"], 101)
    rows = placed.collect()
    assert placed.columns == [*docs.columns, "slot", "shard"] and len(rows) == docs.count()
    slots = sharding.fill_slots(["a", "b", "c"], 101)
    assert all(r.shard == "abc"[slots[r.slot]] for r in rows)
    assert sharding.assign_shards(docs.limit(0), F.col("doc_id"), ["a"], 101).count() == 0
