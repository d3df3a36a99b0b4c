"""End-to-end corpus jobs: each takes (spark, tables_dir) and returns its result.

``tables_dir`` holds the ``documents``, ``labels`` and ``embeddings`` tables.
Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm import (bit_sliced_search, cross_polytope, line_dedup, packing, personal_data, piece_sampling, quality,
                          secrets, simhash, token_alignment, token_counts, toxicity)
from zoneflow.llm.labelled import fold_of, labelled_sample
from zoneflow.llm.tables import read_corpus
from zoneflow.session import shared_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Follows each document in a training sequence.
DOCUMENT_END = 2
CONTEXT_TOKENS = 2048


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component and SimHash fingerprint of every document."""
    found = simhash.near_duplicates(read_corpus(spark, tables_dir, "documents"), "doc_id")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4,096."""
    pieces = packing.pack_examples(read_corpus(spark, tables_dir, "documents"), "doc_id",
                                   packing.document_tokens(tokenizer_path(), DOCUMENT_END))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset", "loss_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one
    context window.  Counts stay in one folder below the shared one, where later
    runs find them."""
    counts = token_counts.count_tokens(read_corpus(spark, tables_dir, "documents"), "doc_id",
                                       tokenizer_path(), f"{shared_dir(spark)}/token-counts")
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with sources as owners."""
    found = secrets.find_secrets(read_corpus(spark, tables_dir, "documents"), "doc_id", "source", "doc_id")

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(kind):
        return F.filter("spans", lambda s: s["kind"] == kind)

    return found.select(
        "doc_id", *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "bare")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document.  A quarter of the labels, those of fold 2,
    is held out of fitting so that the scores can be judged."""
    documents = read_corpus(spark, tables_dir, "documents")
    sample = labelled_sample(documents, read_corpus(spark, tables_dir, "labels"), "doc_id", "toxic", 4, 2,
                             toxicity.MAX_LABELLED)
    score = toxicity.toxicity_score(toxicity.fit_grammar(sample), F.col("text"))
    return documents.select("doc_id", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.REJECT_SCORE).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document.  A third of the labels, those of fold 1, is
    held out of fitting so that the scores can be judged."""
    documents = read_corpus(spark, tables_dir, "documents")
    sample = labelled_sample(documents, read_corpus(spark, tables_dir, "labels"), "doc_id", "quality", 3, 1,
                             quality.MAX_LABELLED)
    score = quality.quality_score(quality.fit_quality(sample), F.col("text"))
    return documents.select("doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.ACCEPT_SCORE).cast("int"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth embedding."""
    found = cross_polytope.nearest_neighbours(read_corpus(spark, tables_dir, "embeddings"), "vec_id", "embedding", 100, 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def best_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest integer inner products for every fiftieth embedding."""
    found = bit_sliced_search.top_inner_products(read_corpus(spark, tables_dir, "embeddings"), "vec_id", "embedding", 50, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sampled segmentation of every document, and whether decoding it
    gives the document back."""
    found = piece_sampling.sample_documents(read_corpus(spark, tables_dir, "documents"), "doc_id", tokenizer_path(PIECE_MODEL))
    return found.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "lossless")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    found = line_dedup.without_repeated_lines(read_corpus(spark, tables_dir, "documents"), "doc_id")
    return found.select("doc_id", "text", "repeats")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in
    every document."""
    found = token_alignment.align_documents(read_corpus(spark, tables_dir, "documents"), "doc_id",
                                            tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL))
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: strict spans by kind and in one digest,
    then all spans."""
    found = personal_data.find_personal_data(read_corpus(spark, tables_dir, "documents"), "doc_id")

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select("doc_id", *(of(kind).alias(f"n_{kind}") for kind in personal_data.STRICT),
                        F.sha2(joined(F.filter("spans", lambda s: s["strict"])), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
