"""The operators at work on whole tables: each query takes ``(spark, data_dir)``.

They read ``documents``, ``embeddings`` and ``labels`` from ``data_dir`` and
return one row per document, vector or piece, with digests in place of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratoflow.llm import alignment, embeddings, fingerprints, language_model, lines, mixing, packing, pii, sharding, simhash, token_store, toxicity, whitening
from stratoflow.llm.encoding import tokenizer_spec
from stratoflow.session import read_table, run_folder

TOXIC = 0.7  # least score of a document that counts as toxic
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def token_store_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back where each lies and a checksum of its ids."""
    path = run_folder(spark, "token_store")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_spec(), end_id=1)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_spec(), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document on one of 64 shards; documents without an id are placed by their text."""
    docs = read_table(spark, data_dir, "documents")
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.xxhash64("text")))
    return sharding.assign_shards(docs, key, SHARDS).select("doc_id", "source", "slot", "shard")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and what its source should reach."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates, itself included."""
    found, groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle=3, max_bits=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.join(groups, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near duplicates and the smallest id that they lead to."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: matches of each kind, a digest of these, and all spans found.

    The counts and the digest cover the patterns' matches alone.
    """
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.array(*map(F.lit, pii.KINDS))

    def listed(spans):
        parts = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"]))
        return F.array_join(parts, ",")

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    both = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed(both).alias("spans"), F.size("added").alias("n_added"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that sees the labels of two thirds of the ids only."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, model, ["doc_id", held_out().alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def held_out(parts: int = 3, part: int = 1):
    """Whether a document is kept from training, to measure the model on: one of ``parts`` by the hash of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == part


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, that of its edited text, and their likeness."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    return lines.drop_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's place along the four directions in which vectors vary most, scaled to unit variance."""
    return whitening.whiten_vectors(read_table(spark, data_dir, "embeddings"), components=4)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's text is to a language model that has read six sevenths of them."""
    docs, unseen = read_table(spark, data_dir, "documents"), held_out(7, 2)
    model = language_model.train_model(docs.where(~unseen), order=2)
    return language_model.score_texts(docs, model, ["doc_id", unseen.alias("held_out")]).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).alias("train_tokens"), "base_score", "score", "perplexity"
    )


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, with a digest of the groups that they form."""
    found = alignment.align_documents(read_table(spark, data_dir, "documents"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
