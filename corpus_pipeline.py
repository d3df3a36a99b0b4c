"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps;
the last one returns the pieces of packed sequences.  ``run`` writes each
stage's result below the shared checkpoint folder before the next one reads it,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm import jobs, line_dedup, packing, secrets, simhash, toxicity
from zoneflow.llm.labelled import labelled_sample
from zoneflow.llm.tables import read_corpus
from zoneflow.session import fresh_shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the rejection score."""
    sample = labelled_sample(docs, read_corpus(spark, tables_dir, "labels"), "doc_id", "toxic", 4, 2,
                             toxicity.MAX_LABELLED)
    return docs.filter(toxicity.toxicity_score(toxicity.fit_grammar(sample), F.col("text")) < toxicity.REJECT_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that repeat earlier ones; drop documents that held nothing else."""
    counted = "_".join(["cut", *docs.columns])  # no column of the table
    found = line_dedup.without_repeated_lines(docs, "doc_id", counted=counted)
    kept = found.filter((F.col(counted) == 0) | F.col("text").rlike(line_dedup.NOT_BLANK))
    return with_length(kept, F.col(counted) > 0).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    return simhash.without_near_duplicates(docs, "doc_id")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace live credentials in the texts; every document stays."""
    return with_length(secrets.redact_secrets(docs, "source", "doc_id"), F.lit(True))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_examples(docs, "doc_id", packing.document_tokens(jobs.tokenizer_path(), jobs.DOCUMENT_END))


def with_length(docs: DataFrame, changed) -> DataFrame:
    """``n_chars`` follows texts that a stage may have changed."""
    return docs.withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``tables_dir``."""
    docs, folder = read_corpus(spark, tables_dir, "documents"), fresh_shared_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
