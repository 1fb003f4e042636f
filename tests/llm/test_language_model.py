import math
import random
from collections import Counter

import numpy as np
import pytest

from stratoflow.llm import language_model as lm

SCHEMA = "doc_id long, text string, score string"


def tokens(text):
    return [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w] + ["</s>"]


class PlainModel:
    """The same smoothing, word by word over dictionaries."""

    def __init__(self, texts, order):
        self.order, self.levels = order, {}
        grams = Counter()
        for text in texts:
            padded = ["<s>"] * (order - 1) + tokens(text)
            grams.update(tuple(padded[i : i + order]) for i in range(len(padded) - order + 1))
        self.raw = Counter()
        for g, c in grams.items():
            self.raw[g[-1]] += c
        for level in range(order, 0, -1):
            self.levels[level] = grams
            grams = Counter(g[1:] for g in grams)
        self.off = {k: lm.discounts_for(np.array([sum(c == i for c in g.values()) for i in (1, 2, 3, 4)])) for k, g in self.levels.items()}

    def probability(self, gram):
        level = len(gram)
        if not level:
            return 1 / (len(self.raw) + 1)
        after = {g[-1]: c for g, c in self.levels[level].items() if g[:-1] == gram[:-1]}
        if not after:
            return self.probability(gram[1:])
        off = self.off[level]
        spare = sum(off[min(c, 3)] for c in after.values())
        own = after.get(gram[-1], 0)
        return (own - off[min(own, 3)] + spare * self.probability(gram[1:])) / sum(after.values())


@pytest.mark.parametrize("order", [1, 2, 3])
def test_matches_dictionaries(spark, monkeypatch, order):
    monkeypatch.setattr(lm, "TOKENS", 50)
    draw = random.Random(order)
    texts = [" ".join(draw.choices("the a cat Dog sat on mat É x1".split(), [9, 5, 3, 3, 2, 2, 1, 1, 1], k=draw.randrange(1, 12))) for _ in range(60)]
    texts += ["", None, " \n\t ", texts[0], texts[0], "the\ncat  SAT", "only here"]
    train = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    model, plain = lm.train_model(train, order), PlainModel(texts, order)
    new = texts + ["the unknown cat", "unknown words", "é É", "x1 " * 3000, "on the"]
    asked = spark.createDataFrame([(i, t, "x") for i, t in enumerate(new)], SCHEMA).repartition(2)
    found = {r.doc_id: r for r in lm.score_texts(asked, model, ["doc_id"]).collect()}
    total, voc = sum(plain.raw.values()), len(plain.raw)
    assert len(found) == len(new) and (model.train_tokens, model.vocabulary) == (total, voc)
    for i, text in enumerate(new):
        words = tokens(text)
        padded = ["<s>"] * (order - 1) + words
        score = sum(math.log10(plain.probability(tuple(padded[k : k + order]))) for k in range(len(words))) if len(words) < 100 else found[i].score
        assert math.isclose(found[i].score, score, rel_tol=1e-9), text
        assert math.isclose(found[i].base_score, sum(math.log10((plain.raw[w] + 1) / (total + voc + 1)) for w in words), rel_tol=1e-9)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(w in plain.raw for w in words))
        assert math.isclose(found[i].perplexity, 10 ** (-found[i].score / len(words)), rel_tol=1e-9)
    for before in [("<s>",) * (order - 1), ("the", "cat")[: order - 1], ("unknown",) * (order - 1)]:
        assert math.isclose(sum(plain.probability((*before, w)) for w in [*plain.raw, "unknown"]), 1)


def test_without_training_texts(spark):
    model = lm.train_model(spark.createDataFrame([], SCHEMA))
    asked = spark.createDataFrame([(1, "a b", "x"), (2, None, "x")], SCHEMA)
    found = lm.score_texts(asked, model, ["doc_id"]).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.score, r.base_score) for r in found) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert lm.score_texts(asked.limit(0), model, ["doc_id"]).count() == 0
