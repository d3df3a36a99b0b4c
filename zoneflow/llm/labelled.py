"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.session import materialize


def fold_of(key: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key as text, modulo ``folds``.  Null keys
    have none."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)).cast("int")


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str, target: str, folds: int,
                    held_out_fold: int, max_rows: int) -> DataFrame:
    """``text`` and ``target`` of at most ``max_rows`` labelled documents
    outside the held-out fold.

    The sample is the rows with the smallest hash of their key, so it does not
    depend on how tables are stored.  Its size bound makes it safe to send the
    chosen keys to every task; texts are not shuffled.
    """
    chosen = (labels.filter(F.col(target).isNotNull() & (fold_of(F.col(key), folds) != held_out_fold))
              .groupBy(key).agg(F.max(target).alias("target"))
              .orderBy(F.xxhash64(key), key).limit(max_rows))
    texts = documents.select(F.col(key), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return materialize(texts.join(F.broadcast(chosen), key).select("text", "target"))
