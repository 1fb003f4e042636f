import os
import random
from collections import Counter, defaultdict

import pytest

from stratoflow.llm import alignment

TEXTS = [
    "The cat sat on the mat.", "the cat, the cats!", "naïve café — 東京 ✓", "  two  spaces\n\nand\tlines \n", "<|endoftext|> and <s> </s>",
    "", None, "x", " ", "▁ lower block", "un broken", "é combined", "\U0001f600\U0001f680", "12345 67890123", "a" * 3000, "\x00\x07", "The cat sat on the mat.",
]


def token_bytes(folder):
    """Both tokenizers, by the libraries that their files are made for."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_TOKENIZER))
    ranks = {i: t for t, i in alignment.byte_ranks(os.path.join(folder, alignment.BYTE_TOKENIZER)).items()}

    def encode(text):
        first = [(i, ranks[i]) for i in a.encode(" " + text, add_special_tokens=False).ids]
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        return first, [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]

    return encode


def spans(tokens):
    start, found = 0, []
    for i, raw in tokens:
        found.append((i, start, start + len(raw)))
        start += len(raw)
    return found


def aligned_by_hand(texts):
    """Each text's groups and links, token by token."""
    encode = token_bytes(os.environ["TOKENIZER_DIR"])
    for text in texts:
        first, second = encode(text) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(raw for _, raw in x) != whole for x in (first, second)):
            yield 0, 0, [], []
            continue
        first, second = spans(first), spans(second)
        cuts = sorted({e for *_, e in first} & {e for *_, e in second})
        groups = [",".join(str(i) for i, s, e in first if a <= s and e <= b) + "|" + ",".join(str(i) for i, s, e in second if a <= s and e <= b) for a, b in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in first for j, t, f in second if s < f and t < e]
        yield len(first), len(second), groups, links


@pytest.mark.parametrize("links", [1, alignment.LINKS])
def test_matches_token_by_token(spark, monkeypatch, links):
    monkeypatch.setattr(alignment, "LINKS", links)
    draw = random.Random(2)
    texts = TEXTS + [" ".join(draw.choices("The cat sat onto mats, München 3.14 isn't é été".split(), k=draw.randrange(1, 30))) for _ in range(30)]
    expected = list(aligned_by_hand(texts))
    holders = Counter(pair for *_, links in expected for pair in set(links))
    most = defaultdict(int)
    for (a, _), count in holders.items():
        most[a] = max(most[a], count)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, count string").repartition(3)
    found = {r.doc_id: r for r in alignment.align_documents(table).collect()}
    assert len(found) == len(texts)
    for i, (n_a, n_b, groups, linked) in enumerate(expected):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, len(groups), len(linked), ";".join(groups)), texts[i]
        assert (r.n_best, r.count_sum) == (sum(holders[p] == most[p[0]] for p in linked), sum(holders[p] for p in linked))


def test_tables_without_tokens(spark):
    empty = spark.createDataFrame([(1, None), (1, ""), (None, None)], "doc_id long, text string")
    assert {tuple(r)[1:] for r in alignment.align_documents(empty, digest=True).collect()} == {(0, 0, 0, 0, 0, 0, "")}
    assert alignment.align_documents(empty.limit(0)).count() == 0


def test_one_block_at_a_time_reaches_memory(spark):
    found = alignment.align_documents(spark.createDataFrame([(1, "The cat"), (2, "the mat")], "doc_id long, text string"))
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().optimizedPlan().toString()
