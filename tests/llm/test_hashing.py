import random

from stratoflow.llm.hashing import words_of


def test_equal_words_have_equal_hashes():
    draw = random.Random(4)
    texts = [None, "", " ", "\n a", *["".join(draw.choices("abABé \n\t.", k=draw.randrange(0, 60))) for _ in range(3000)]]
    found = words_of(texts)
    split = [(text or "").encode().split() for text in texts]
    assert found.counts.tolist() == [len(words) for words in split]
    words = [word for words in split for word in words]
    assert [found.data[a:b].tobytes() for a, b in zip(found.starts, found.ends)] == words
    assert len(set(zip(words, found.hashes.tolist()))) == len(set(words)) == len(set(found.hashes.tolist()))
    folded = words_of(texts, fold_case=True).hashes.tolist()
    assert len(set(zip((w.lower() for w in words), folded))) == len({w.lower() for w in words}) == len(set(folded))
    assert len(words_of([]).hashes) == 0
