"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns a unit vector; the signed axis nearest to it is its bucket.  Several
rotations give several tables.  A query looks into the buckets of its nearest
axes in each table, and the candidates found are ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.grid import ROW_BLOCK, meet, nearest_per_query, usable_vectors
from zoneflow.session import materialize

TABLES = 8
PROBES = 12
SEED = 11


def hadamard(x: np.ndarray) -> np.ndarray:
    """Orthonormal Hadamard transform of each row; the width is a power of two."""
    width, half = x.shape[1], 1
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), width)
        half *= 2
    return x / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each rotated vector, nearest first.
    Axis k is numbered 2k, its opposite 2k + 1."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    y = np.zeros((len(vectors), width))
    y[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng([SEED, table])
    for _ in range(3):
        y = hadamard(y * signs.choice([-1.0, 1.0], width))
    reach = np.stack([y, -y], axis=2).reshape(len(y), -1)
    return np.argsort(-reach, axis=1, kind="stable")[:, :probes]


def to_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def hashed(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """``rows`` (id, vector and width) once per table and probed axis."""
    def axes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                vectors = to_matrix(part.column("vector"))
                for table in range(tables):
                    found = nearest_axes(vectors, table, probes)
                    for axis in found.T:
                        yield pa.RecordBatch.from_arrays(
                            [*part.columns, pa.array(np.full(len(axis), table)), pa.array(axis.astype(np.int64))],
                            names=[*part.schema.names, "table", "axis"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(axes, f"id {kind}, vector array<double>, width int, table bigint, axis bigint")


def nearest_in_block(count: int):
    """Search of one block: the ``count`` rows of ``left`` nearest to each
    query of ``right``, by exact Euclidean distance."""
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        widths, asked = left.column("width").to_numpy(), right.column("width").to_numpy()
        for width in np.intersect1d(widths, asked).tolist():
            part, queries = (t.filter(pa.array(w == width)).combine_chunks() for t, w in ((left, widths), (right, asked)))
            ids, x = part.column("id").to_numpy(), to_matrix(pa.concat_arrays(part.column("vector").chunks))
            wanted = to_matrix(pa.concat_arrays(queries.column("vector").chunks))
            squares = (x * x).sum(axis=1)
            for q, query in zip(queries.column("id").to_numpy(), wanted):
                rough = squares - 2 * (x @ query)
                if len(ids) > count:  # rounding moves a rough distance by less than the margin
                    edge = np.partition(rough, count - 1)[count - 1]
                    near = np.flatnonzero(rough <= edge + 1e-9 * (1.0 + abs(edge) + query @ query))
                else:
                    near = np.arange(len(ids))
                exact = np.sqrt(((x[near] - query) ** 2).sum(axis=1))
                top = np.lexsort((ids[near], exact))[:count]
                found.append((np.full(len(top), q), ids[near][top], exact[top]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "id", "distance"])

    return search


def nearest_neighbours(embeddings: DataFrame, key: str, vector: str, query_modulus: int, count: int,
                       tables: int = TABLES, probes: int = PROBES, row_block: int = ROW_BLOCK) -> DataFrame:
    """The ``count`` nearest rows found for each query by Euclidean distance.

    Queries are the rows whose ``key`` is divisible by ``query_modulus``; every
    other row is a candidate.  Returns query_id, rank (from 1), id and distance,
    ties to the smaller id.  Equal vectors are hashed once, with as many of
    their ids as a query can need.  Large buckets are searched in parts.  A query
    whose buckets hold fewer than ``count`` rows is compared with all rows, so
    it misses none.  Rows with a null key, a null, empty or zero vector or a
    null or non-finite component take no part.  An empty table gives no rows.
    """
    usable = usable_vectors(embeddings, key, vector).filter(F.exists("vector", lambda x: x != 0)).withColumn(
        "width", F.size("vector"))
    queries = usable.filter(F.pmod("id", F.lit(query_modulus)) == 0)
    copies = Window.partitionBy("vector").orderBy("id")
    rows = usable.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= count + 1).drop("copy")
    index = hashed(rows, tables, 1)
    largest = index.groupBy("table", "axis").count().agg(F.max("count")).first()[0] or 1
    parts = -(-largest // row_block)
    cell = ["table", "axis", "part"]
    index = index.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    probed = hashed(queries, tables, probes).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))
    schema = "query_id bigint, id bigint, distance double"

    def best(found: DataFrame) -> DataFrame:
        others = found.filter("query_id != id").distinct()
        return nearest_per_query(others, count, F.asc("distance"))

    found = materialize(best(index.groupBy(cell).cogroup(probed.groupBy(cell)).applyInArrow(
        nearest_in_block(count + 1), schema)))
    served = found.filter(F.col("rank") == count).select(F.col("query_id").alias("id"))
    short = materialize(queries.join(served, "id", "left_anti"))
    if not short.isEmpty():
        rest = best(meet(usable, short, nearest_in_block(count + 1), schema))
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "id", "distance")
