"""Token counts of whole texts, kept in a cache of content digests.

Corpora are counted again and again, and most of their texts are old.  A count
belongs to the digest of a text and that of a tokenizer's file, so a run
encodes each text the cache does not know once and adds its count.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "content string, tokenizer string, n_tokens bigint"


def tokenizer_digest(path: str) -> str:
    """Digest of a tokenizer's file: its version for the cache."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def stored_counts(spark: SparkSession, cache_dir: str, tokenizer: str) -> DataFrame:
    """Counts known for ``tokenizer``, one row per content digest.

    Each run appends a folder of its own; two runs that met the same new text
    at the same time have both stored its count.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache_dir)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return (spark.read.schema(CACHE_SCHEMA).option("recursiveFileLookup", True).parquet(cache_dir)
            .filter(F.col("tokenizer") == tokenizer)
            .groupBy("content", "tokenizer").agg(F.min("n_tokens").alias("n_tokens")))


def count_tokens(documents: DataFrame, key: str, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Token count of every whole text of ``documents``.

    Returns ``key``, n_bytes (UTF-8) and n_tokens, one row per input row;
    repeated and null keys keep their rows, null texts count as empty, other
    columns are ignored and an empty table gives no rows.  Counts are those of
    the tokenizer library without added special tokens.  Texts that differ only
    in how line ends are written (CR LF or LF) share a count if the tokenizer
    drops white space; otherwise the digest is that of the text itself.

    ``cache_dir`` is a folder all machines share; new counts are added to it
    before the result is read, so a repeated run encodes nothing.
    """
    from zoneflow.llm.tokenization import text_encoder

    spark, tokenizer = documents.sparkSession, tokenizer_digest(tokenizer_path)
    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.replace(text, F.lit("\r\n"), F.lit("\n")) if text_encoder(tokenizer_path).by_word else text
    digests = documents.select(F.col(key).alias("key"), F.octet_length(text).cast("bigint").alias("n_bytes"),
                               F.sha2(content, 256).alias("content"))
    known = stored_counts(spark, cache_dir, tokenizer)
    misses = (documents.select(F.sha2(content, 256).alias("content"), text.alias("text"))
              .join(known.select("content"), "content", "left_anti")
              .dropDuplicates(["content"]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            counts = [len(encoder.encode(body.as_py())) // 4 for body in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array([tokenizer] * len(counts), pa.string()),
                 pa.array(counts, pa.int64())], names=["content", "tokenizer", "n_tokens"])

    misses.mapInArrow(encode, CACHE_SCHEMA).write.parquet(f"{cache_dir.rstrip('/')}/{uuid.uuid4().hex}")
    counts = stored_counts(spark, cache_dir, tokenizer).select("content", "n_tokens")
    return digests.join(counts, "content").select(F.col("key").alias(key), "n_bytes", "n_tokens")
