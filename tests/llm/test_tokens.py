import os
import random

import numpy as np
import pytest

from stratoflow.llm import packing, token_store
from stratoflow.llm.encoding import WordEncoder, tokenizer_spec, worker_encoder
from stratoflow.session import run_folder

# made-up texts: nulls, signs, special token names, scripts whose case folds oddly, repeats
TEXTS = [None, "", " \n\t ", "Well, it's DON'T 12a3 !!'s", "<|EndOfText|> <|endoftext|>a <|startoftext|>y", "ΣΑΣ İx é 　a\x1cb\x85c",
         "word " * 6000, "x" * 9000, "the end.", "the end."]


@pytest.fixture(scope="module")
def spec():
    return tokenizer_spec()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "no id", 5), (3, "same id", 1), (3, "same id", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)


def plain_ids(spec, text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_str(spec).encode(text or "", add_special_tokens=False).ids, end]


def test_words_encode_as_whole_texts(spec):
    encoder = WordEncoder(spec, 1, max_words=5)
    for texts in (TEXTS, TEXTS[::-1], []):
        ids, bounds = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [plain_ids(spec, t, 1) for t in texts]


def test_signs_behind_words_encode_as_in_whole_texts(spec):
    # made-up words whose letters, marks, digits and signs meet in unusual ways
    text = "don't, 's' a's. x' e\u0301, n\u0303o! é!? a², 12. ½; “so”, “,. ß... µ: <|endoftext|>, <|endoftext|>a. a<|b|> Ä. ŉ, и. ... a.b, -a-"
    texts = [text, text.replace("<|", "<"), *text.split()]
    ids, bounds = WordEncoder(spec, 1).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [plain_ids(spec, t, 1) for t in texts]


def test_a_word_is_learned_once_whatever_signs_follow(spec, monkeypatch):
    learned = []
    monkeypatch.setattr(WordEncoder, "_learn", lambda self, words, learn=WordEncoder._learn: (learned.extend(words), learn(self, words)))
    worker_encoder.cache_clear()
    for text in ("river, river. River!", "(river) river"):  # as two tasks of one worker
        worker_encoder(spec, 1).encode([text])
    assert learned.count("river") == 1 and not {"river,", "river.", "river!"} & set(learned)


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 0, 65_535, 65_536, 2**32 - 1], list(range(0, 90_000, 7))])
def test_levels_round_trip_and_give_single_tokens(ids):
    levels = token_store.encode_levels(np.array(ids, np.uint32))
    assert token_store.decode_levels(levels).tolist() == ids
    for position in random.Random(1).sample(range(len(ids)), min(300, len(ids))):
        assert token_store.token_at(levels, position) == ids[position]


def test_store_keeps_order_and_ids(spark, docs, spec):
    path = run_folder(spark, "test_store")
    token_store.write_tokens(docs, path, spec, end_id=1)
    rows = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows[:-1]]]).tolist()
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 3, *range(4, len(TEXTS))]
    found = sorted((r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, np.uint32).tolist()) for r in rows)
    assert found == sorted((d.doc_id is not None, d.doc_id or 0, plain_ids(spec, d.text, 1)) for d in docs.collect())


def test_store_of_no_documents(spark, docs, spec):
    path = run_folder(spark, "test_store")
    token_store.write_tokens(docs.limit(0), path, spec, end_id=1)
    assert token_store.read_tokens(spark, path).count() == 0


def test_sum_of_squares_choice():
    packer, sums = packing.SumOfSquaresPacker(10), []
    for length in random.Random(3).choices(range(1, 11), k=500):
        counts = packer._counts.copy()
        options = []
        for level in range(0, 11 - length):
            if level == 0 or counts[level]:
                after = counts.copy()
                after[level] -= level > 0
                after[level + length] += level + length < 10
                options.append(int((after[1:10] ** 2).sum()))
        full = packer.place(length, length)
        assert int((packer._counts[1:10] ** 2).sum()) == min(options)
        assert full is None or sum(full) == 10
        sums.append(full)
    assert any(sums)


def test_packing_covers_every_token_once(spark, docs, spec):
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), spec, end_id=2, capacity=64).collect()
    texts = {d.doc_id: d for d in docs.where("doc_id is not null").collect()}
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert set(by_doc) == set(texts)
    for doc_id, own in by_doc.items():
        own.sort(key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
        ids = np.frombuffer(b"".join(p.ids for p in own), np.uint32).tolist()
        assert len(ids) == own[0].doc_tokens
        if doc_id != 3:  # two different texts share this id
            assert ids == plain_ids(spec, texts[doc_id].text, 2)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
        total = sum(p.length for p in own)
        assert total == 64 or total & (total - 1) == 0 and total < 64


def test_packing_no_documents(spark, docs, spec):
    assert packing.pack_documents(docs.limit(0), spec, end_id=2).count() == 0
