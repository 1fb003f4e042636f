import random
import re

import numpy as np
import pytest

from stratoflow.llm import pii

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
            fine = [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                    14 <= len(digits) <= 19 and sum(doubled) % 10 == 0, 10 <= len(digits) <= 15]
            if fine[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_patterns_on_random_signs():
    # made-up strings, dense in the signs that decide a match
    draw = random.Random(4)
    for alphabet in ("a@.b1-_", "0125. ", "41 -", "+1 ()-.5", "ab@1.2+3 -(4)5é\n"):
        for _ in range(3000):
            text = "".join(draw.choices(alphabet, k=draw.randrange(40)))
            assert pii.base_spans(text) == plain_spans(text), text


def test_messages_match_full_sums_on_a_tree():
    random_ = np.random.default_rng(1)
    unary, edges = random_.normal(size=(5, 3)), np.array([[0, 1], [1, 2], [1, 3], [3, 4]])
    tables = random_.normal(size=(4, 3, 3))
    exact = np.zeros((5, 3))
    for state in np.ndindex(3, 3, 3, 3, 3):
        weight = np.exp(sum(unary[i, s] for i, s in enumerate(state)) + sum(t[state[a], state[b]] for t, (a, b) in zip(tables, edges)))
        for i, s in enumerate(state):
            exact[i, s] += weight
    assert pii.pass_messages(unary, edges, tables, rounds=60) == pytest.approx(exact / exact.sum(axis=1, keepdims=True), abs=1e-6)


def test_parts_of_numbers_are_not_added():
    # made-up numbers; the field is sure that all words belong to phone numbers
    def added(text):
        words = pii._words(text, [])
        sure = np.tile(np.eye(pii.LABELS)[4], (len(words["start"]), 1))
        return [text[s["start"] : s["end"]] for s in pii.added_spans(words, sure)]

    assert added("by +1 (826) or 555-0142 now, 0142") == ["555-0142"]
    assert added("at 555 0142 then") == ["555 0142"]


def test_later_mentions_are_found(spark):
    # made-up numbers
    rows = [(i, f"call +1 (310) 555-{i:04d} now, and again by 555-{i:04d} or later") for i in range(1000, 1040)]
    rows += [(1, None), (2, ""), (3, "nothing here"), (None, "a@b.co"), (4, "x" * 30_000), (4, "9" * 30_000), (5, "@" * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = pii.find_personal_data(docs).collect()
    assert len(found) == len(rows)
    texts = {}
    for doc_id, text in rows:
        texts.setdefault(doc_id, []).append([(s, k, e) for s, k, e in plain_spans(text or "")] if len(text or "") < 20_000 else [])
    for r in found:
        assert [(s.start, s.kind, s.end) for s in r.base] in texts[r.doc_id]
        if r.doc_id in (1, 2, 3):
            assert not r.added
    assert np.mean([any(s.kind == 3 for s in r.added) for r in found if (r.doc_id or 0) >= 1000]) > 0.9
    assert pii.find_personal_data(docs.limit(0)).count() == 0
