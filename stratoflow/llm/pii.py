"""Personal data in whole texts: patterns, and a skip-chain CRF for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
The field then labels every word with a digit or an at sign.  Besides the words
next to each other, it links words of a document that repeat the same number or
name, however far apart, so that a second mention in another form gets the label
of the first.  Its potentials are counted over the whole corpus, each kind of
factor by itself (piecewise training); loopy message passing labels the words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratoflow.llm.batches import text_slices
from stratoflow.session import materialize, run_folder

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Digits bar a match from starting inside a number, where it could only fail again.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
_NOT_DIGITS = re.compile(r"[^0-9]+")

LABELS = len(KINDS) + 1  # 0: none
ROUNDS = 10  # of message passing
SURE = 0.8  # least probability of a label that adds a span
LEAST_DIGITS = 7  # of a card or phone number that the field adds; fewer tell no number
_SPANS = "array<struct<kind: int, start: int, end: int>>"


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of each match, in order; positions are code points, the end exclusive."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        name = len(text[free:at]) - len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if name and (domain := _DOMAIN.match(text, at + 1)):
            found.append((at - name, 0, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _shape(word: str, digits: str) -> int:
    """A small number for what a word looks like."""
    sound = 1
    if 14 <= len(digits) <= 19:
        sound = _luhn(digits)
    elif word.count(".") == 3 and digits:
        sound = all(p.isdigit() and len(p) < 4 and int(p) <= 255 for p in word.strip(".,;").split("."))
    letters = any(map(str.isalpha, word))
    flags = ("@" in word, "+" in word, "(" in word, "-" in word, "=" in word or '"' in word, letters, sound)
    return min(len(digits), 20) * 640 + min(word.count("."), 4) * 128 + sum(bool(f) << i for i, f in enumerate(flags))


def _key(word: str, digits: str) -> int | None:
    """Equal for words that name the same number or mailbox; null for words too short to tell."""
    if "@" in word:
        name = word.split("@")[0]
    else:
        name = digits[-7:] if len(digits) >= 7 else word.strip(".,;:!?()")
    return crc32(name.lower().encode()) if len(name) >= 5 else None


def _words(text: str, spans: list[tuple[int, int, int]]) -> dict:
    """The words with digits or at signs, each with the label of the pattern match that it belongs to."""
    starts, ends, shapes, keys, labels, near = [], [], [], [], [], 0
    for m in _WORD.finditer(text):
        while near < len(spans) and spans[near][2] <= m.start():
            near += 1
        inside = near < len(spans) and spans[near][0] < m.end()
        digits = _NOT_DIGITS.sub("", m[0])
        starts.append(m.start())
        ends.append(m.end())
        shapes.append(_shape(m[0], digits))
        keys.append(_key(m[0], digits))
        labels.append(spans[near][1] + 1 if inside else 0)
    return {"start": starts, "end": ends, "shape": shapes, "key": keys, "label": labels}


def _edges(docs: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of word numbers, counted over all documents: neighbours in a text, and successive mentions of a key."""
    chain, skip, count = [], [], 0
    for doc in docs:
        last: dict[int, int] = {}
        for i, (start, key) in enumerate(zip(doc["start"], doc["key"])):
            if i and start - doc["end"][i - 1] <= 1:
                chain.append((count + i - 1, count + i))
            if key is not None:
                if key in last:
                    skip.append((last[key], count + i))
                last[key] = count + i
        count += len(doc["start"])
    return np.array(chain, np.int64).reshape(-1, 2), np.array(skip, np.int64).reshape(-1, 2)


def pass_messages(unary: np.ndarray, edges: np.ndarray, pairwise: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Marginals of a pairwise field by loopy sum-product.

    ``unary`` has the log-potentials of each node, ``pairwise`` those of each
    edge's two ends.  Exact after enough rounds if the links form no loop.
    """
    count = len(edges)
    source, target = np.concatenate([edges, edges[:, ::-1]]).T if count else (np.zeros(0, np.int64),) * 2
    tables = np.concatenate([pairwise, pairwise.transpose(0, 2, 1)])
    back = np.concatenate([np.arange(count, 2 * count), np.arange(count)])
    messages = np.zeros((2 * count, unary.shape[1]))

    def beliefs() -> np.ndarray:
        return unary + np.column_stack([np.bincount(target, messages[:, k], len(unary)) for k in range(unary.shape[1])])

    for _ in range(rounds if count else 0):
        known = beliefs()[source] - messages[back]
        new = np.logaddexp.reduce(known[:, :, None] + tables, axis=1)
        messages = 0.3 * messages + 0.7 * (new - new.max(axis=1, keepdims=True))
    belief = beliefs()
    odds = np.exp(belief - belief.max(axis=1, keepdims=True, initial=-np.inf))
    return odds / odds.sum(axis=1, keepdims=True)


def _count_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often labels occur with each shape (factor 0) and with each other, as neighbours (1) and mentions (2).

    A word that no pattern matched counts as nothing, unless its document has
    the same number or name in a match: then its label is open and not counted.
    """
    totals = [np.zeros((21 * 640 + 1, LABELS), np.int64), np.zeros((LABELS, LABELS), np.int64), np.zeros((LABELS, LABELS), np.int64)]
    for batch in batches:
        docs = [d for d in batch.column("words").to_pylist() if d["start"]]
        labels = np.array([x for d in docs for x in d["label"]], np.int64)
        named = [{k for k, x in zip(d["key"], d["label"]) if x} for d in docs]
        clear = np.array([bool(x) or k is None or k not in n for d, n in zip(docs, named) for k, x in zip(d["key"], d["label"])], bool)
        np.add.at(totals[0], (np.array([x for d in docs for x in d["shape"]], np.int64)[clear], labels[clear]), 1)
        for total, edges in zip(totals[1:], _edges(docs)):
            np.add.at(total, tuple(labels[edges[clear[edges].all(axis=1)]].T), 1)
    for factor, total in enumerate(totals):
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([factor] * len(a), pa.int32()), pa.array(a), pa.array(b), pa.array(total[a, b])], ["factor", "a", "b", "n"])


def added_spans(words: dict, chances: np.ndarray) -> list[dict]:
    """Spans of the words that no pattern matched but whose label is sure; words next to each other form one."""
    found: list[dict] = []
    sizes: list[int] = []
    for start, end, shape, label, chance in zip(words["start"], words["end"], words["shape"], words["label"], chances):
        kind = int(chance.argmax())
        if label or not kind or chance[kind] < SURE:
            continue
        if found and found[-1]["kind"] == kind - 1 and start - found[-1]["end"] <= 1:
            found[-1]["end"] = end
            sizes[-1] += shape // 640
        else:
            found.append({"kind": kind - 1, "start": start, "end": end})
            sizes.append(shape // 640)
    return [span for span, digits in zip(found, sizes) if KINDS[span["kind"]] in ("email", "ip") or digits >= LEAST_DIGITS]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, added`` for every row: the spans of the patterns and those the field adds.

    Spans are ``kind`` (a place in ``KINDS``), ``start`` and ``end`` in code
    points, sorted by start, then kind.  A null text counts as empty.  Rows that
    share an id are documents of their own; a table without rows gives none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = pc.if_else(pc.fill_null(pc.match_substring_regex(batch.column("text"), "[0-9@]"), False), batch.column("text"), "")
            base, words = [], []
            for text in texts.to_pylist():
                spans = base_spans(text) if text else []
                base.append([{"kind": k, "start": s, "end": e} for s, k, e in spans])
                words.append(_words(text, spans))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, span), pa.array(words, word)], ["doc_id", "base", "words"])

    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    word = pa.struct([(n, pa.list_(pa.int64() if n == "key" else pa.int32())) for n in ("start", "end", "shape", "key", "label")])
    columns = ", ".join(f"{n}: array<{'long' if n == 'key' else 'int'}>" for n in ("start", "end", "shape", "key", "label"))
    scanned = materialize(
        docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, f"doc_id long, base {_SPANS}, words struct<{columns}>"),
        run_folder(docs.sparkSession, "personal_data"),
    )
    counts = scanned.where("size(base) > 0 or size(words.start) > 0").select("words").mapInArrow(_count_factors, "factor int, a long, b long, n long")
    # a row for each shape and label at most, whatever the corpus
    totals = [np.full((21 * 640 + 1, LABELS), 0.01), np.ones((LABELS, LABELS)), np.ones((LABELS, LABELS))]
    for row in counts.groupBy("factor", "a", "b").agg(F.sum("n").alias("n")).collect():
        totals[row.factor][row.a, row.b] += row.n
    totals[0][:, 0] += 1  # unseen shapes are likely nothing
    shapes = np.log(totals[0] / totals[0].sum(axis=1, keepdims=True))
    pairs = []
    for total in totals[1:]:
        both = (total + total.T if total is totals[2] else total) / total.sum()
        pairs.append(np.log(both / (both.sum(axis=1, keepdims=True) * both.sum(axis=0) / both.sum())))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("words").to_pylist()
            known = np.array([x for d in rows for x in d["label"]], np.int64)
            unary = shapes[np.array([x for d in rows for x in d["shape"]], np.int64)]
            unary = np.where((known[:, None] > 0) & (np.arange(LABELS) != known[:, None]), -30.0, unary)
            chain, skip = _edges(rows)
            tables = np.concatenate([np.broadcast_to(p, (len(e), LABELS, LABELS)) for p, e in zip(pairs, (chain, skip))])
            chances = pass_messages(unary, np.concatenate([chain, skip]), tables) if len(unary) else unary
            added, at = [], 0
            for doc in rows:
                own = chances[at : at + len(doc["start"])]
                at += len(own)
                added.append(added_spans(doc, own))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("base"), pa.array(added, span)], ["doc_id", "base", "added"])

    return scanned.mapInArrow(label, f"doc_id long, base {_SPANS}, added {_SPANS}")
