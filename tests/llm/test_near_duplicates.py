import random

import numpy as np
import pytest
import xxhash

from stratoflow.llm import cells, embeddings, simhash
from stratoflow.operators.components import connected_components


def components(count, links):
    """Smallest node reachable, by plain search."""
    root = list(range(count))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(count)]


def plain_fingerprint(text, size=3):
    table = {ord(a): a.lower() for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", (text or "").translate(table)) if w]
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


TEXTS = [None, "", " \t", "One", "one", "É Two", "é two", "a b c", "a b c d a b c d", "x　y z\x0bw", "long " * 5000 + "tail"]


def test_fingerprints_by_definition():
    assert simhash.fingerprints_of(TEXTS).tolist() == [plain_fingerprint(t) for t in TEXTS]
    assert simhash.fingerprints_of([]).tolist() == []


def test_components(spark):
    draw = random.Random(5)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(300)] + [(i, i + 1) for i in range(500, 599)] + [(0, i) for i in range(600, 900)]
    expected = components(1000, links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {r.node: r.component for r in found} == {i: expected[i] for i in linked} and len(found) == len(linked)


@pytest.mark.parametrize("size", [1_024, 5])
def test_groups_by_brute_force(spark, size, monkeypatch):
    monkeypatch.setattr(cells.in_cells, "__defaults__", (size,))
    draw = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    texts = list(TEXTS)
    for _ in range(12):
        base = draw.choices(words, k=120)
        texts.append(" ".join(base))
        for _ in range(12):
            other = list(base)
            for _ in range(draw.randrange(4)):
                other[draw.randrange(len(other))] = draw.choice(words)
            texts.append(" ".join(other))
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = components(len(texts), links)
    docs = spark.createDataFrame([(i, t, "g") for i, t in enumerate(texts)], "doc_id long, text string, group string").repartition(3)
    found, groups = simhash.simhash_groups(docs)
    rows = found.join(groups, "fingerprint").collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(expected)) and len(rows) == len(texts)
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(enumerate(prints))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_one_row_of_each_group_stays(spark):
    rows = [(None, "only here now"), (None, "only here now"), (None, "said with an id"), (7, "said with an id"), (7, "said with an id"),
            (1, "same id but other words"), (1, "these are quite different")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(str, simhash.drop_near_duplicates(docs).collect()))
    assert kept == sorted(map(str, docs.where("not (doc_id is null and text like 'said%')").distinct().collect()))
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1_024, 9])
def test_vectors_by_brute_force(spark, size, monkeypatch):
    monkeypatch.setattr(cells.in_cells, "__defaults__", (size,))
    random_ = np.random.default_rng(1)
    base = random_.standard_normal((400, 32))
    for i in range(40, 120):  # close to the first ones, by different amounts
        base[i] = base[i % 40] + random_.standard_normal(32) * random_.choice([0.02, 0.2, 0.45])
    base[130:140] = base[130]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(base)]
    odd = [(400, None), (401, [0.0] * 32), (402, [float("nan")] + [1.0] * 31), (403, [None] + [1.0] * 31), (404, []), (405, [1.0, 2.0]), (406, [2.0, 4.0]), (407, [1e300] * 32), (408, [1e-200] * 32)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    sound = np.array([v for _, v in rows] + [[1.0] * 32] * 2)
    ids = [*range(400), 407, 408]
    units = sound / np.linalg.norm(sound, axis=1, keepdims=True)
    links = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(np.triu(units @ units.T >= 0.9, 1)))] + [(405, 406)]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(vectors).collect()}
    assert len(found) == 409
    counted = np.bincount(np.array(links).ravel(), minlength=409)
    total = sum(r.n_links for r in found.values())
    assert 0.95 * counted.sum() <= total <= counted.sum() and all(r.n_links <= counted[i] for i, r in found.items())
    expected = components(409, links)
    assert np.mean([r.component_id == expected[i] for i, r in found.items()]) > 0.97
    assert all(r.kept == (r.component_id == i) for i, r in found.items())
    assert embeddings.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_estimates_are_unbiased_and_bounded():
    random_ = np.random.default_rng(3)
    units = random_.standard_normal((60, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    errors, inside = [], []
    for seed in range(30):
        rotation = embeddings.rotations(64, 2, seed)
        signs, factors = embeddings.encode_vectors(units, rotation)
        estimate, bound = embeddings.estimated_products(signs, factors, units @ rotation)
        apart = ~np.eye(60, dtype=bool)
        errors.append((estimate - units @ units.T)[apart])
        inside.append((np.abs(estimate - units @ units.T) <= bound[:, None])[apart])
    assert abs(np.mean(errors)) < 0.002 and np.mean(inside) > 0.999
