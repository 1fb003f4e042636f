"""Aligns two tokenizers' views of the same texts: which tokens of one cover which of the other.

One tokenizer is byte-level BPE, the other made of pieces with byte fallback.
Where tokens of both end at the same byte, the text is cut into groups; tokens of
a group are linked if they share bytes.  How many documents hold a pair of ids
linked tells how usual that link is.

Texts are worked on in blocks.  A block lists each pair of ids once, so only these
lists are counted over the corpus and told their counts, not every link.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratoflow.llm.batches import text_slices
from stratoflow.session import materialize, run_folder

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
LINKS = 1_000_000  # of a block, about
ROW_GROUP = 16 << 20  # bytes
# how byte-level BPE splits a text before it merges bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(path: str) -> dict[bytes, int]:
    """The byte-level BPE vocabulary of a definition file, without its special tokens."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # bytes that don't print are written as the characters from 256 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(plain)]
    values = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids in {path} don't follow the order of merges")
    return {bytes(map(values.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}


class _Tokens:
    """The bytes of a vocabulary's tokens, by id."""

    def __init__(self, tokens: list[bytes]):
        self._sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._starts, self._bytes = np.cumsum(self._sizes) - self._sizes, np.frombuffer(b"".join(tokens), np.uint8)

    def ends(self, ids: np.ndarray, raw: np.ndarray) -> np.ndarray | None:
        """Where each token ends in the text ``raw``, or None if the tokens' bytes aren't that text."""
        sizes = self._sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids) or ends[-1] != len(raw):
            return None
        found = self._bytes[np.repeat(self._starts[ids] - ends + sizes, sizes) + np.arange(len(raw))]
        return ends if np.array_equal(found, raw) else None


class Aligner:
    """Encodes texts both ways and finds groups and links; made once per task."""

    def __init__(self, ranks: dict[bytes, int], pieces: bytes):
        import sentencepiece
        import tiktoken

        self._a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [(i, self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        tokens_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens_a[i] = token
        tokens_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in names]
        self._a_tokens, self._b_tokens = _Tokens(tokens_a), _Tokens(tokens_b)
        # an id in decimal and what follows it: another id of its kind, the other kind, or the next group
        self._names = np.array([f"{i}{sign}".encode() for i in range(max(len(tokens_a), len(tokens_b))) for sign in ",|;"])

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """For each text the number of tokens of both kinds and of groups, the groups, and the linked ids.

        A link is one number: the first id times 2**32 plus the second.
        """
        texts = [text or "" for text in texts]
        for text, b in zip(texts, self._b.encode(texts, num_threads=1)):
            spaced = " " + text
            a, raw = self._a.encode_to_numpy(spaced) if text else [], np.frombuffer(spaced.encode(), np.uint8)
            ids_a, ids_b = np.asarray(a, np.int64), np.array(b, np.int64)
            ends_a, ends_b = self._a_tokens.ends(ids_a, raw), self._b_tokens.ends(ids_b, raw)
            if not text or ends_a is None or ends_b is None:
                yield 0, 0, 0, "", np.zeros(0, np.int64)
                continue
            closes_a, closes_b = np.zeros(len(raw) + 1, bool), np.zeros(len(raw) + 1, bool)
            closes_a[ends_a], closes_b[ends_b] = True, True
            common = closes_a & closes_b
            last_a, last_b = common[ends_a], common[ends_b]  # of their group
            # tokens in the order in which groups list them: a group's first kind, then its second
            before_a, before_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b  # groups before a token's own
            cuts_a, cuts_b = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (last_a, last_b))
            listed = np.empty(len(a) + len(b), np.int64)
            listed[np.arange(len(a)) + cuts_b[before_a]] = 3 * ids_a + last_a
            listed[np.arange(len(b)) + cuts_a[before_b + 1]] = 3 * ids_b + 2 * last_b
            groups = self._names[listed].tobytes().translate(None, b"\0")[:-1].decode()
            # every byte where a token of either kind ends closes one link
            ends = np.flatnonzero(closes_a | closes_b)
            links = (ids_a[np.cumsum(closes_a)[ends - 1]] << 32) | ids_b[np.cumsum(closes_b)[ends - 1]]
            yield len(a), len(b), len(cuts_a) - 1, groups, links


def align_documents(docs: DataFrame, folder: str | None = None, digest: bool = False) -> DataFrame:
    """How the tokens of two tokenizers align in every row of ``doc_id, text``.

    ``folder`` holds both tokenizers' files and defaults to TOKENIZER_DIR.

    ``n_a, n_b``   tokens of the byte-level tokenizer and of the other
    ``n_groups``   parts of the text that no token of either crosses
    ``n_links``    pairs of tokens that share bytes
    ``n_best``     links to an id that most documents link with the first id
    ``count_sum``  over all links, how many documents hold these ids linked
    ``groups``     ids of each group, as in ``1,2|3;4|5,6``; with ``digest`` their SHA-256, to spare disk

    Texts that are null or empty, or that a tokenizer changes, have no tokens:
    zeros and an empty string.  Repeated rows count as documents of their own.
    """
    folder, path = folder or os.environ["TOKENIZER_DIR"], run_folder(docs.sparkSession, "alignment")
    ranks = byte_ranks(os.path.join(folder, BYTE_TOKENIZER))
    with open(os.path.join(folder, PIECE_TOKENIZER), "rb") as file:
        pieces = file.read()
    numbers = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    schema = pa.schema([
        ("block", pa.int64()), *[(name, pa.int64()) for name in numbers], ("groups", pa.string()),
        ("places", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int32())),
    ])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, rows, links, held = Aligner(ranks, pieces), TaskContext.get().partitionId() << 32, [], [], 0

        def packed() -> pa.RecordBatch:
            """The block at hand: a row per text with its pairs' places in the block's list, which the first row holds."""
            pairs, place = np.unique(np.concatenate([own for own, _ in links]), return_inverse=True)
            ends = np.cumsum([0, *(len(own) for own, _ in links)], dtype=np.int32)
            once = np.array([0] + [len(pairs)] * len(rows), np.int32)
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * len(numbers) + [pa.string()])]
            columns += [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (place, np.concatenate([times for _, times in links]))]
            columns += [pa.ListArray.from_arrays(once, pa.array(x, kind)) for x, kind in ((pairs, pa.int64()), (np.bincount(place, minlength=len(pairs)), pa.int32()))]
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), block)), *columns], schema=schema)

        for batch in text_slices(batches, "text"):
            for doc_id, (n_a, n_b, n_groups, groups, linked) in zip(batch.column("doc_id").to_pylist(), aligner.align(batch.column("text").to_pylist())):
                groups = sha256(groups.encode()).hexdigest() if digest and groups else groups
                rows.append((doc_id, n_a, n_b, n_groups, len(linked), groups))
                links.append(np.unique(linked, return_counts=True))
                held += len(linked)
                if held > LINKS:
                    yield packed()
                    block, rows, links, held = block + 1, [], [], 0
        if rows:
            yield packed()

    fields = ", ".join(f"{name} long" for name in numbers)
    aligned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, f"block long, {fields}, groups string, places array<int>, times array<int>, pairs array<long>, holders array<int>"
    )
    # readers take whole row groups of lists into memory
    aligned.write.option("parquet.block.size", ROW_GROUP).parquet(f"{path}/texts")
    texts = docs.sparkSession.read.parquet(f"{path}/texts")
    listed = texts.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "of")).select("block", "place", F.col("of.pairs").alias("pair"), F.col("of.holders").alias("holders"))
    counts = listed.groupBy("pair").agg(F.sum("holders").alias("count"))
    first = F.shiftright("pair", 32).cast("int").alias("first")
    most = counts.groupBy(first).agg(F.max("count").alias("most"))  # a row per id of the vocabulary
    counts = materialize(counts.join(F.broadcast(most), first == F.col("first")).select("pair", "count", (F.col("count") == F.col("most")).alias("best")), f"{path}/counts")
    told = listed.join(counts, "pair").select(F.col("block").alias("told_block"), "place", "count", "best")

    def finish(texts: pa.Table, told: pa.Table) -> pa.Table:
        """The texts of one block with the sums over their links."""
        order = np.argsort(told.column("place").to_numpy())
        places, times = (texts.column(name).combine_chunks() for name in ("places", "times"))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(places).to_numpy())]).astype(np.int64)
        places, times = places.flatten().to_numpy(), times.flatten().to_numpy()
        for name in ("best", "count"):
            values = told.column(name).to_numpy()[order].astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(times * values[places])])[ends]
            texts = texts.append_column("n_best" if name == "best" else "count_sum", pa.array(np.diff(sums).astype(np.int64)))
        return texts.select([*numbers, "n_best", "count_sum", "groups"])

    # a block at a time reaches a task's memory, however many blocks the task has
    return texts.drop("pairs", "holders").groupBy("block").cogroup(told.groupBy("told_block")).applyInArrow(
        finish, f"{fields}, n_best long, count_sum long, groups string"
    )
