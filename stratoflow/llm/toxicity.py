"""Toxicity scores from bags of subwords.

A word is the average of the embeddings of its character n-grams, a window is
the average over its words' n-grams, and a linear softmax tells how toxic it is.
Embeddings and softmax are trained together.  Misspelt and unseen words share
n-grams with known ones, and so their vectors.  A text is as toxic as its most
toxic window, however long the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratoflow.llm.batches import text_slices

BUCKETS = 1 << 18  # n-grams share this many embeddings
GRAMS = range(3, 7)  # lengths of n-grams in bytes, word ends included
WINDOW = 8  # words
LONGEST = 64  # bytes of a word; longer runs are cut into pieces
PIECE = 12  # bytes, so that a window of pieces holds about as much text as one of words
EDGE_SIGNS = b".,;:!?\"'()[]{}#$%&*-"
MAX_LABELLED = 1_500  # labelled documents of each class to train on
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of all words in order, and how many each word has (one at least)."""
    marked = [word[1:] if word[:1] == b" " else b"<" + word.strip(EDGE_SIGNS) + b">" for word in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    text = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    owner, ends = np.repeat(np.arange(len(marked)), lengths), np.repeat(np.cumsum(lengths), lengths)
    rolling, at = np.zeros(len(text), np.uint64), np.arange(len(text))
    owners, buckets = [], []
    for size in range(1, GRAMS[-1] + 1):
        shifted = np.zeros_like(text)
        shifted[: max(len(text) - size + 1, 0)] = text[size - 1 :]
        rolling = (rolling * np.uint64(257) + shifted + np.uint64(1)) * _MIX
        inside = at + size <= ends
        if size not in GRAMS:
            inside &= (size == 2) & (lengths[owner] == 2)  # a word of signs alone: its two marks
        owners.append(owner[inside])
        buckets.append((rolling[inside] >> np.uint64(46)).astype(np.int32) % BUCKETS)
    owners, buckets = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owners, kind="stable")
    return buckets[order], np.bincount(owners, minlength=len(marked))


def pieces_of(word: bytes) -> list[bytes]:
    """The word, or if it is too long, pieces that hold all its n-grams, each after a space to tell it from a word.

    Long runs are mostly text without spaces, as in Chinese or Thai, or words joined by other signs.
    """
    inner = word.strip(EDGE_SIGNS)
    if len(inner) <= LONGEST:
        return [word]
    marked, shared = b"<" + inner + b">", GRAMS[-1] - 1
    return [b" " + marked[k : k + PIECE] for k in range(0, len(marked) - shared, PIECE - shared)]


def _numbered(texts: list[str | None], known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the texts' words in order, and where each text ends; a text without words has an empty one."""
    words, ends = [], []
    for text in texts:
        own = (text or "").lower().encode().split() or [b""]
        words += own if max(map(len, own)) <= LONGEST else [piece for word in own for piece in pieces_of(word)]
        ends.append(len(words))
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words)), np.array(ends, np.int64)


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _best_windows(sums: np.ndarray, counts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the window of highest average: that average, its first word and the word after its last."""
    if not len(ends):
        return np.zeros(0), ends, ends
    starts = np.concatenate([[0], ends[:-1]])
    first = np.arange(len(sums))
    last = np.minimum(first + WINDOW, np.repeat(ends, ends - starts))
    # a window near the end reaches back, so that all have the full width if the text has
    first = np.maximum(last - WINDOW, np.repeat(starts, ends - starts))
    total = np.concatenate([[0.0], np.cumsum(sums)])
    width = np.concatenate([[0], np.cumsum(counts)])
    average = (total[last] - total[first]) / (width[last] - width[first])
    best = np.maximum.reduceat(average, starts)
    at = np.flatnonzero(average == np.repeat(best, ends - starts))
    at = at[np.unique(np.searchsorted(ends, at, "right"), return_index=True)[1]]
    return best, first[at], last[at]


@dataclass
class ToxicityModel:
    """What a word adds to the log-odds: ``grams`` per n-gram bucket, and ``bias``."""

    grams: np.ndarray
    bias: float

    def scorer(self, max_words: int = 300_000):
        """A function from texts to scores between 0 and 1 that remembers up to about ``max_words`` words."""
        known, sums, counts = _Numbers(), np.zeros(0), np.zeros(0, np.int64)

        def score(texts: list[str | None]) -> np.ndarray:
            nonlocal known, sums, counts
            if len(known) > max_words:
                known, sums, counts = _Numbers(), np.zeros(0), np.zeros(0, np.int64)
            numbers, ends = _numbered(texts, known)
            if len(known) > len(sums):
                new, added, widths = list(islice(known, len(sums), None)), [sums], [counts]
                for k in range(0, len(new), 10_000):  # n-grams take far more room than words
                    buckets, sizes = word_grams(new[k : k + 10_000])
                    added.append(np.add.reduceat(self.grams[buckets], np.cumsum(sizes) - sizes))
                    widths.append(sizes)
                sums, counts = np.concatenate(added), np.concatenate(widths)
            best, _, _ = _best_windows(sums[numbers], counts[numbers], ends)
            return 1 / (1 + np.exp(-np.clip(best + self.bias, -40, 40)))

        return score


def fit(
    texts: list[str], toxic: np.ndarray, size: int = 8, rounds: int = 12, steps: int = 12, rate: float = 0.02, decay: float = 1e-6,
    smooth: float = 1, seed: int = 1,
) -> ToxicityModel:
    """Train embeddings and softmax on labelled texts.

    Labels belong to whole texts, so training alternates: find each text's most
    toxic window under the present model, then fit the model to these windows.
    N-grams start from how much more often toxic texts hold them.  Without
    examples of both classes every text gets the share of toxic ones.
    """
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(BUCKETS), float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))))
    known = _Numbers()
    # piece by piece, as this runs in the driver
    parts = [_numbered(texts[k : k + 50], known) for k in range(0, len(texts), 50)]
    numbers = np.concatenate([n for n, _ in parts])
    ends = np.cumsum(np.concatenate([np.diff(e, prepend=0) for _, e in parts]))
    words = list(known)
    grams_of = [word_grams(words[k : k + 10_000]) for k in range(0, len(words), 10_000)]
    buckets, sizes = (np.concatenate(x) for x in zip(*grams_of))
    del words, grams_of, parts
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    once = np.unique(numbers * len(ends) + owner)  # each word once per text
    of_word, of_text = (once // len(ends)).astype(np.int32), (once % len(ends)).astype(np.int32)
    del owner, once

    def held(mask: np.ndarray) -> np.ndarray:
        per_word = np.bincount(of_word[mask[of_text]], minlength=len(known))
        total = np.zeros(BUCKETS)
        for k in range(0, len(known), 10_000):
            own = slice(begins[k], begins[k] + sizes[k : k + 10_000].sum())
            total += np.bincount(buckets[own], np.repeat(per_word[k : k + 10_000], sizes[k : k + 10_000]), minlength=BUCKETS)
        return total

    random = np.random.default_rng(seed)
    weights = random.normal(0, 1, (size, 2)) / np.sqrt(size)
    ratio = np.log((held(toxic) / toxic.sum() + smooth / len(toxic)) / (held(~toxic) / (~toxic).sum() + smooth / len(toxic)))
    apart = weights[:, 1] - weights[:, 0]
    table = random.normal(0, 0.01, (BUCKETS, size)) + np.outer(ratio, apart / (apart @ apart))
    bias = np.zeros(2)
    # both classes weigh the same, whatever their numbers
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    for _ in range(rounds):
        sums = np.add.reduceat((table @ (weights[:, 1] - weights[:, 0])).astype(np.float32)[buckets], begins)
        first, last = [], []
        for k in range(0, len(ends), 100):
            start, stops = (ends[k - 1] if k else 0), ends[k : k + 100]
            own = numbers[start : stops[-1]]
            _, a, b = _best_windows(sums[own], sizes[own], stops - start)
            first.append(a + start)
            last.append(b + start)
        first, last = np.concatenate(first), np.concatenate(last)
        chosen = numbers[np.repeat(first - np.cumsum(last - first) + last - first, last - first) + np.arange((last - first).sum())]
        of = np.repeat(np.arange(len(ends)), last - first)
        width = sizes[chosen]
        grams = buckets[np.repeat(begins[chosen] - np.cumsum(width) + width, width) + np.arange(width.sum())]
        of = np.repeat(of, width)
        used, place = np.unique(grams, return_inverse=True)
        count = np.bincount(of, minlength=len(ends))[:, None]
        rows = table[used]
        values = [rows, weights, bias]
        moments = [(np.zeros_like(x), np.zeros_like(x)) for x in values]
        for step in range(1, steps + 1):
            hidden = np.column_stack([np.bincount(of, rows[place, k], len(ends)) for k in range(size)]) / count
            logits = hidden @ weights + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong = (odds / odds.sum(axis=1, keepdims=True) - np.column_stack([~toxic, toxic])) * share[:, None]
            back = wrong @ weights.T / count
            slopes = [
                np.column_stack([np.bincount(place, back[of, k], len(used)) for k in range(size)]) + decay * rows,
                hidden.T @ wrong + decay * weights,
                wrong.sum(axis=0),
            ]
            for value, slope, (m, v) in zip(values, slopes, moments):  # Adam
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        table[used] = rows
    return ToxicityModel(table @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Train on whole texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    At most ``max_labelled`` documents of each class are used, chosen by a hash
    of their id, each with one text.  Null labels and ids don't count; of
    contradicting labels 1 wins.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    chosen = [
        marked.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) for label in (0, 1)
    ]
    few = chosen[0].union(chosen[1])  # 2 * max_labelled rows at most
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(few), "doc_id")
    texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"), F.first("label").alias("label"))  # an id may repeat in docs
    found = texts.toArrow().to_pandas().sort_values("doc_id")
    return fit(found["text"].tolist(), found["label"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, columns: list[Column | str]) -> DataFrame:
    """The given columns of every row and ``score``, from 0 to 1, of its whole ``text``; null counts as empty."""
    grams, bias = model.grams.astype(np.float32), model.bias

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = ToxicityModel(grams, bias).scorer()
        for batch in text_slices(batches, "scored_text"):
            scores = pa.array(score(batch.column("scored_text").to_pylist()), pa.float64())
            kept = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], scores], [*kept, "score"])

    kept = docs.select(*columns)
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return docs.select(*columns, F.col("text").alias("scored_text")).mapInArrow(scored, f"{shape}, score double")
