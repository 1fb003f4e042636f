import random

import numpy as np
import pytest

from stratoflow.llm import lines
from pyspark.sql import functions as F


def test_minima_of_each_window():
    draw = random.Random(1)
    for _ in range(200):
        count, least = draw.randrange(0, 30), draw.randrange(1, 20)
        hashes = np.array([draw.randrange(9) for _ in range(count)], np.int64)
        words = np.array([draw.randrange(0, 8) for _ in range(count)], np.int64)
        expected = set()
        for i in range(count):
            for j in range(i, count + 1):
                if words[i:j].sum() >= least:
                    expected.add(min(hashes[i:j]))
                    assert any(i <= m < j for m in lines.select_minima(hashes, words, least))
                    break
        assert {hashes[m] for m in lines.select_minima(hashes, words, least)} == expected


def test_both_ways_to_cut_agree(spark):
    texts = ["", "a. b\n", "a. \nb", ". . x", "one! two? three.four\n\n\nfive. ", " . ", "é. ñ", "  \n x"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", F.split("text", lines.LINE_END).alias("cut")).collect()
    own, sizes, starts = lines.hashed_lines([r.text for r in rows])
    assert sizes.tolist() == [len(r.text.split()) for r in rows] and len(own) == sum(sizes)
    for r in rows:
        assert "".join(r.cut) == r.text
        assert [x.strip() for x in r.cut if x.strip()] == r.text.split()
        assert all(x.strip() for x in r.cut[1:])
    assert lines.hashed_lines(["a b. c", "d\ne f"])[2].tolist() == [0, 2, 3, 4]


def test_repeats_go_and_the_rest_stays(spark):
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=6))

    def sentences(n):
        return " ".join(" ".join(word() for _ in range(draw.randrange(3, 9))) + "." for _ in range(n))

    passage = sentences(14)
    clean = {i: "\n".join(sentences(draw.randrange(1, 9)) for _ in range(4)) + "\nshort line." for i in range(40)}
    docs = dict(clean)
    for i in range(10, 30):  # as a line of its own, or amid other words
        a, b = sentences(3), sentences(3)
        docs[i] = f"{a}\n{passage}\n{b}" if i % 2 else f"{a} and {passage} so {b}"
    docs[35] = docs[5]
    docs[36] = f"{docs[6]}\n{docs[6]}"
    rows = [(i, t, "x") for i, t in docs.items()] + [(50, None, "x"), (51, "", "x"), (None, docs[7], "x"), (7, docs[7], "y"), (52, "no stop " * 4000, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(5)
    kept = lines.drop_repeated_lines(table)
    found = kept.collect()
    assert kept.columns == table.columns and len(found) == len(rows)
    texts = {r.doc_id: r.text for r in found}
    whole = passage.split(". ", 1)[1]
    assert passage in texts[10] and texts[10] == docs[10]
    assert not any(whole in texts[i] or whole[40:-40] in texts[i] for i in range(11, 30))
    assert texts[35] == "" and texts[None] == "" and texts[36] == "\n".join([""]) and texts[50] is None
    assert all(texts[i] == docs[i] for i in (*range(7), 8, 9, *range(30, 35), *range(37, 40)))
    assert texts[51] == "" and texts[52] == "no stop " * 4000
    left = {line for t in texts.values() for line in (t or "").split()}
    assert {line for t in docs.values() for line in t.split()} <= left | {""}
    assert lines.drop_repeated_lines(table.limit(0)).count() == 0


def words(draw, count):
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(count))


def test_passages_amid_long_sentences(spark):
    draw = random.Random(11)
    passages = [words(draw, 49) for _ in range(30)]
    around = [(words(draw, 40), words(draw, 40)) for _ in range(60)]
    texts = [f"{a} {passages[i % 30]} {b}" for i, (a, b) in enumerate(around)]
    found = dict(lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert [found[i] for i in range(30)] == texts[:30]
    assert [found[i] for i in range(30, 60)] == [f"{a} {b}" for a, b in around[30:]]


def test_passages_whose_lines_stand_apart_in_an_earlier_text(spark):
    draw = random.Random(12)
    passage = [words(draw, 5) + "." for _ in range(20)]
    apart = "\n".join(f"{line}\n{words(draw, 20)}." for line in passage for _ in range(8))
    texts = [apart, "\n".join(passage), "\n".join([words(draw, 9), *passage])]
    found = dict(lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert found == {0: texts[0], 1: texts[1], 2: texts[2].split("\n")[0] + "\n"}


@pytest.mark.parametrize("at_once", [2_000, lines.TEXT_AT_ONCE])
def test_no_long_passage_is_left_twice(spark, monkeypatch, at_once):
    monkeypatch.setattr(lines, "TEXT_AT_ONCE", at_once)
    draw = random.Random(at_once)
    stock = [words(draw, draw.randrange(50, 120)).split() for _ in range(12)]
    texts = []
    for i in range(150):  # parts of passages amid own words, with blanks of any width
        parts = [words(draw, draw.randrange(0, 30)).split()]
        for passage in draw.sample(stock, draw.randrange(0, 4)):
            start = draw.randrange(0, len(passage) - 49)
            parts += [passage[start : draw.randrange(start + 50, len(passage) + 1)], words(draw, draw.randrange(1, 30)).split()]
        text = "".join(w + draw.choice([" ", ". ", "\n", " " * 16]) for part in parts for w in part)
        texts.append(draw.choice(["", " ", "\n"]) + text)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    found = dict(lines.drop_repeated_lines(table).collect())
    seen = set()
    for i, text in enumerate(texts):
        own = text.split()
        kept = found[i].split()
        windows = {tuple(own[k : k + 50]) for k in range(len(own) - 49)}
        assert not any(tuple(kept[k : k + 50]) in seen for k in range(len(kept) - 49))
        seen |= windows
    left = {w for text in found.values() for w in text.split()}
    assert all(set(text.split()) <= left for text in texts)  # no word is gone from the corpus


def test_refrains_go_on_request(spark):
    table = spark.createDataFrame([(1, "no stop " * 400), (2, "fine")], "doc_id long, text string")
    assert dict(lines.drop_repeated_lines(table).collect())[1] == "no stop " * 400
    assert len(dict(lines.drop_repeated_lines(table, refrains=True).collect())[1].split()) <= 50
