import random

import numpy as np

from stratoflow.llm import toxicity
from pyspark.sql import functions as F


def made_up(count, seed):
    """Texts of nonsense words; half hold a few invented insults, some of them misspelt."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(draw.choices(["ba", "ne", "ti", "ro", "su", "lek"], k=draw.randrange(1, 5))) for _ in range(draw.choice([3, 40, 900]))]
        if i % 2:
            for _ in range(2):
                bad = draw.choice(["grumblefax", "zwickmop", "plonkheid"])
                cut = draw.randrange(2, len(bad))
                words[draw.randrange(len(words))] = bad if draw.random() < 0.6 else bad[:cut] + draw.choice("xyz") + bad[cut:]
        rows.append((i, " ".join(words), i % 2))
    return rows


def test_unseen_texts_and_misspellings():
    train, test = made_up(400, 1), made_up(200, 2)
    model = toxicity.fit([t for _, t, _ in train], np.array([y for *_, y in train]))
    scores = model.scorer(max_words=50)([t for _, t, _ in test])
    assert np.mean((scores >= 0.5) == [y for *_, y in test]) > 0.95
    assert np.allclose(np.concatenate([model.scorer()([t]) for _, t, _ in test[:20]]), scores[:20])


def test_scores_of_all_rows(spark):
    rows = made_up(120, 3)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, 1.0), (5, "", 1.0), (5, "., !", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (7, None), (9, 1), (10_000, 1)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model, ["doc_id", F.col("score").alias("old")])
    found = scored.collect()
    assert len(found) == 123 and all(0 <= r.score <= 1 for r in found)
    assert toxicity.score_toxicity(docs.limit(0), model, ["doc_id"]).count() == 0
    none = toxicity.train_toxicity(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, none, ["doc_id"]).collect()} == {0.5}


def test_words_far_into_a_run_without_spaces():
    train = made_up(400, 1)
    model = toxicity.fit([t for _, t, _ in train], np.array([y for *_, y in train]))
    calm = [t.split() for _, t, toxic in made_up(60, 4) if not toxic and len(t) > 200]
    for sign in ("-", "\u00a0", "、"):
        scores = model.scorer()([sign.join(words) for words in calm])
        # an invented insult, as in the texts above
        worse = model.scorer()([sign.join([*words[:30], "grumblefax", *words[30:]]) for words in calm])
        assert np.mean(worse >= 0.5) > 0.9 and np.mean(scores < 0.5) > 0.9


def test_pieces_hold_every_gram():
    for length in range(60, 100):
        word = bytes(random.Random(length).choices(range(97, 123), k=length))
        marked, pieces = b"<" + word + b">", toxicity.pieces_of(word)
        grams = {marked[k : k + n] for n in toxicity.GRAMS for k in range(len(marked) - n + 1)}
        assert length <= 64 or all(any(g in p for p in pieces) for g in grams)
        assert set(toxicity.word_grams(pieces)[0]) == set(toxicity.word_grams([word])[0])


def test_one_text_of_an_id_that_repeats(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: taken.extend(zip(texts, toxic)))
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(2, "other")], "doc_id long, text string")
    toxicity.train_toxicity(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int"))
    assert taken == [("text 9", True), ("other", False)]
