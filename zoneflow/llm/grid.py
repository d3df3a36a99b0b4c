"""Meetings of a query set with all rows, block by block.

Every query has to meet every row.  Rows and queries are dealt into blocks of
bounded size, and each pair of blocks is one group of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_BLOCK = 65_536
QUERY_BLOCK = 2_048


def usable_vectors(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` (as ``id``) and ``vector`` (doubles) of rows whose key, vector
    and components are neither null nor infinite nor NaN."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).alias("id"), values.alias("vector"))


def nearest_per_query(found: DataFrame, count: int, best_first: Column) -> DataFrame:
    """The ``count`` best rows of each query_id, ranked from 1; ties go to the
    smaller id."""
    from pyspark.sql import Window

    order = Window.partitionBy("query_id").orderBy(best_first, "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def meet(rows: DataFrame, queries: DataFrame, search, schema: str, row_block: int = ROW_BLOCK,
         query_block: int = QUERY_BLOCK) -> DataFrame:
    """Apply ``search(rows, queries)`` (Arrow tables) to every pair of blocks."""
    def blocks(df: DataFrame, size: int) -> int:
        return max(1, -(-df.count() // size))

    n_rows, n_queries = blocks(rows, row_block), blocks(queries, query_block)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<bigint>"))))

    left = dealt(rows, "row_part", n_rows, "query_part", n_queries)
    right = dealt(queries, "query_part", n_queries, "row_part", n_rows)
    return left.groupBy("row_part", "query_part").cogroup(right.groupBy("row_part", "query_part")).applyInArrow(
        search, schema)
