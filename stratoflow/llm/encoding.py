"""Token ids of whole texts, with each distinct word encoded once.

The tokenizer drops white space and never merges across it, so the ids of a
text are the ids of its words in order.  Nor does it merge signs with letters,
so the signs that end a word are looked up apart from it.  An encoder keeps the
ids of the words it has met.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_TOKENIZER = "word_bpe_49k.json"

# lower-case letters that the tokenizer's normalizer keeps
_LETTERS = string.ascii_lowercase + "".join(c for c in map(chr, range(0xDF, 0x100)) if c.isalpha())
_PLAIN = re.compile(f"[{_LETTERS}]+").fullmatch
_ENDS = pa.array([*_LETTERS, *string.digits], pa.large_string())  # signs behind these are a run of their own


def tokenizer_spec(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """The tokenizer's definition, read where the job starts; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _Words(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Encodes texts with a tokenizer that treats white space only as a separator.

    ``end_id`` closes every text.  At most about ``max_words`` words (and 16
    times as many ids) are remembered; the memory then starts afresh.
    """

    END = " "  # no word is a space

    def __init__(self, spec: str, end_id: int, max_words: int = 1_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps the cores busy
        self._tokenizer = Tokenizer.from_str(spec)
        # the same model for words of letters alone, which need no normalizing or splitting
        self._plain = Tokenizer(self._tokenizer.model)
        self._plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        ])
        self._end_id, self._max_words = end_id, max_words
        vocabulary = self._tokenizer.get_vocab()
        self._closing = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self._closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self._words = _Words({self.END: 0})
        self._ids = np.array([self._end_id], np.uint32)
        self._starts, self._lengths = np.zeros(1, np.int64), np.ones(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words; plain ones together, which costs a third of one by one."""
        is_plain = np.fromiter((_PLAIN(w) is not None for w in words), bool, len(words))
        plain, rest = np.flatnonzero(is_plain), np.flatnonzero(~is_plain)
        lines = [" ".join([words[i] for i in plain[k : k + 100]]) for k in range(0, len(plain), 100)]
        found = self._plain.encode_batch_fast(lines, add_special_tokens=False)
        flat = np.array([i for x in found for i in x.ids], np.uint32)
        lengths = np.zeros(len(words), np.int64)
        lengths[plain] = np.diff(np.flatnonzero(self._closing[flat]) + 1, prepend=0)
        others = [x.ids for x in self._tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)]
        lengths[rest] = np.fromiter(map(len, others), np.int64, len(others))
        starts = np.zeros(len(words), np.int64)
        order = np.concatenate([plain, rest])
        starts[order] = len(self._ids) + np.cumsum(lengths[order]) - lengths[order]
        self._ids = np.concatenate([self._ids, flat, np.array([i for x in others for i in x], np.uint32)])
        self._starts = np.concatenate([self._starts, starts])
        self._lengths = np.concatenate([self._lengths, lengths])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids begin (with the total at the end).

        A null text counts as empty: it has the end id alone.
        """
        if len(self._words) > self._max_words or len(self._ids) > 16 * self._max_words:
            self._forget()
        text = pa.array(texts, pa.large_string()).fill_null("")
        # the tokenizer lower-cases words but not the names of its special tokens
        text = pc.if_else(pc.match_substring(text, "<|"), text, pc.ascii_lower(text))
        words = pc.ascii_split_whitespace(text)
        distinct = words.flatten().dictionary_encode()
        whole, known = distinct.dictionary, len(self._words)
        stems = pc.ascii_rtrim(whole, string.punctuation)
        apart = pc.and_not(pc.is_in(pc.utf8_slice_codeunits(stems, -1), _ENDS), pc.match_substring(whole, "<|"))
        stems = pc.if_else(apart, stems, whole).to_numpy(zero_copy_only=False)
        signs = [word[len(stem) :] for word, stem in zip(whole.to_numpy(zero_copy_only=False), stems)]
        parts = np.empty((len(stems) + 1, 2), np.int64)
        for i, found in enumerate((stems, signs)):
            parts[:-1, i] = np.fromiter(map(self._words.__getitem__, found), np.int64, len(found))
        parts[-1] = self._words[self.END], self._words[""]
        word_ends = np.cumsum(pc.list_value_length(words).to_numpy())
        numbers = parts[np.insert(distinct.indices.to_numpy(), word_ends, len(stems))].ravel()
        if len(self._words) > known:
            self._learn(list(islice(reversed(self._words), len(self._words) - known))[::-1])
        lengths = self._lengths[numbers]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self._ids[np.repeat(self._starts[numbers] - ends + lengths, lengths) + np.arange(total)]
        return ids, np.concatenate([[0], ends[2 * (word_ends + np.arange(len(texts))) + 1]]).astype(np.int64)


@lru_cache(maxsize=1)
def worker_encoder(spec: str, end_id: int) -> WordEncoder:
    """The encoder of this worker process, which the tasks it runs share with all words they met."""
    return WordEncoder(spec, end_id, max_words=500_000)
