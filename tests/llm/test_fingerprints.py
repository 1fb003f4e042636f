import hashlib
import random

from stratoflow.llm import fingerprints


def test_edited_texts_and_likeness(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "GROUP_ROWS", 3)  # many groups of neighbours
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefghijé", k=draw.randrange(2, 12)))
    texts = {i * i: " ".join(word() for _ in range(draw.choice([1, 60, 300]))) for i in range(300)}
    texts |= {100: None, 121: "", 144: "x" * 50_000, 169: texts[400], 196: texts[400] + " z"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    order = sorted(texts, reverse=True)
    assert set(found) == set(texts)
    for k, doc_id in enumerate(order):
        text, next_id = texts[doc_id] or "", order[(k + 1) % len(order)]
        half = len(text) // 2
        edited = text[: len(text) - half] + (texts[next_id] or "")[:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        differ = (int(row.fingerprint, 16) ^ int(found[next_id].fingerprint, 16)).bit_count()
        assert (row.near_next == 1) == (differ == 0) and 0 <= row.near_next <= 1 and len(row.fingerprint) == 32
        if doc_id % 50 == 0:
            assert row.n_within == sum((int(row.fingerprint, 16) ^ int(r.fingerprint, 16)).bit_count() <= 3 for r in found.values())
        else:
            assert row.n_within is None
    assert found[169].fingerprint == found[400].fingerprint
    long = [r for r in found.values() if 1000 < r.n_chars < 40_000]
    assert sum(r.near_edited > r.near_next for r in long) > 0.98 * len(long)


def test_rows_that_repeat_an_id_or_lack_one(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (5, "same"), (5, "same"), (5, "other")], "doc_id long, text string")
    assert fingerprints.fingerprint_documents(docs).count() == 5
    assert fingerprints.fingerprint_documents(docs.where("doc_id is null")).count() == 2
    assert fingerprints.fingerprint_documents(docs.limit(0)).count() == 0
