"""Prepares a text corpus for training: from raw documents to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before it
kept.  ``run`` writes every stage's result to the shared folder and reads it
back, so that a lost executor costs no more than the present stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.llm import lines, mixing, packing, simhash, toxicity
from stratoflow.llm.encoding import tokenizer_spec
from stratoflow.llm.queries import TOXIC, held_out
from stratoflow.session import materialize, read_table, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, model, [F.col(f"`{c}`").alias(f"doc_{i}") for i, c in enumerate(docs.columns)])
    return scored.where(F.col("score") < TOXIC).select(*[F.col(f"doc_{i}").alias(c) for i, c in enumerate(docs.columns)])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents placed in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_spec(), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``data_dir``; returns the packed pieces."""
    folder, docs = run_folder(spark, "corpus_pipeline"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
