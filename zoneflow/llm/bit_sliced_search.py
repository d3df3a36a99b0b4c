"""Exact top-k inner products over a bit-sliced index.

Components are scaled to integers and stored as bitmaps, one per component and
binary digit.  A query adds the bitmaps its own digits select, for all rows of a
block at once.  The best rows are then picked from the most significant digit of
the sums downwards, and rows that tie at the boundary are resolved by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.grid import meet, nearest_per_query, usable_vectors

SCALE = 256
# Rows whose bitmaps are added up together; a multiple of 64.
STRIP_ROWS = 16_384


def matrix(table: pa.Table, name: str) -> np.ndarray:
    """Rows of a list column as a matrix; all lists have one length."""
    column = table.column(name).combine_chunks()
    values = (pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy()
    return values.reshape(table.num_rows, -1) if table.num_rows else values.reshape(0, 0)


def add_up(bitmaps: np.ndarray) -> tuple[np.ndarray | None, np.ndarray]:
    """Sum of stacked bitmaps of equal weight: the sum's own digit and the
    carries, which weigh twice as much.  Full adders take three at a time."""
    carries = [bitmaps[:0]]
    while len(bitmaps) > 1:
        third = len(bitmaps) // 3
        if not third:
            carries.append(bitmaps[:1] & bitmaps[1:2])
            bitmaps = bitmaps[:1] ^ bitmaps[1:2]
            break
        a, b, c = (bitmaps[k * third:(k + 1) * third] for k in range(3))
        either = a ^ b
        carries.append(a & b | either & c)
        bitmaps = np.concatenate([either ^ c, bitmaps[3 * third:]])
    return (bitmaps[0] if len(bitmaps) else None), np.concatenate(carries)


class BitSlicedIndex:
    """Bitmaps of every digit of a block of integer vectors.

    ``slices`` has one row per component and digit, and the complements of the
    same for components a query weighs negatively.  Rows are cut into strips
    whose bitmaps fit a processor's cache.
    """

    def __init__(self, vectors: np.ndarray):
        low = int(vectors.min(initial=0))
        digits = max(1, (int(vectors.max(initial=0)) - low).bit_length())
        self.rows = len(vectors)
        self.strips = []
        for first in range(0, self.rows, STRIP_ROWS):
            shifted = vectors[first:first + STRIP_ROWS].T - low
            slices = np.stack([np.packbits((shifted >> b & 1).astype(bool), axis=1) for b in range(digits)], axis=1)
            wide = np.zeros((*slices.shape[:2], -(-slices.shape[2] // 8) * 8), dtype=np.uint8)
            wide[:, :, :slices.shape[2]] = slices
            wide = wide.view(np.uint64)
            self.strips.append((np.stack([wide, ~wide]), slices.shape[2]))

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps, by rising digit, of each row's inner product with ``query``
        plus a constant of the query that makes every sum positive."""
        size, sign = np.abs(query), (query < 0).astype(int)
        chosen = [np.flatnonzero(size >> digit & 1) for digit in range(int(size.max(initial=0)).bit_length())]
        parts = []
        for slices, width in self.strips:
            digits: list[list[np.ndarray]] = []
            carry, level = slices[0, :0], 0
            while level < len(chosen) or len(carry):
                here = carry
                if level < len(chosen):
                    here = np.concatenate([carry, slices[sign[chosen[level]], chosen[level]]])
                total, carry = add_up(here)
                for b, bitmap in enumerate(total if total is not None else ()):
                    while len(digits) <= level + b:
                        digits.append([])
                    digits[level + b].append(bitmap)
                level += 1
            digit = 0
            while digit < len(digits):
                if digits[digit]:
                    total, carries = add_up(np.stack(digits[digit]))
                    digits[digit] = [total]
                    if len(carries) and digit + 1 == len(digits):
                        digits.append([])
                    if len(carries):
                        digits[digit + 1].extend(carries)
                digit += 1
            empty = np.zeros(slices.shape[-1], dtype=np.uint64)
            parts.append([(d[0] if d else empty).view(np.uint8)[:width] for d in digits])
        longest = max(map(len, parts), default=0)
        return [np.concatenate([p[d] if d < len(p) else np.zeros(len(p[0]), dtype=np.uint8) for p in parts])
                for d in range(longest)]

    def best(self, query: np.ndarray, count: int) -> np.ndarray:
        """The rows with the ``count`` largest inner products, and all rows
        that tie with the last of them.

        Digits are read from the most significant down.  As long as enough rows
        have a one, only those stay open; otherwise they are among the best and
        the rest stays open for the places left.
        """
        slices = self.sums(query) if self.rows > count else []
        if not slices:
            return np.arange(self.rows)
        sure, tied = np.zeros_like(slices[0]), np.packbits(np.ones(self.rows, dtype=bool))
        for bitmap in reversed(slices):
            ones = tied & bitmap
            if int(np.bitwise_count(sure | ones).sum()) >= count:
                tied = ones
            else:
                sure, tied = sure | ones, tied & ~bitmap
        return np.flatnonzero(np.unpackbits(sure | tied, count=self.rows))


def top_inner_products(embeddings: DataFrame, key: str, vector: str, query_modulus: int, count: int,
                       scale: int = SCALE) -> DataFrame:
    """The ``count`` rows with the largest inner product for each query.

    Components are floor(scale * x); scores are their exact integer inner
    products, which must fit 64 bits.  Queries are the rows whose ``key`` is
    divisible by ``query_modulus``; every other row is a candidate.  Returns
    query_id, rank (from 1), id and score, ties to the smaller id.  Rows with a
    null key, a null vector or a null or non-finite component take no part, nor
    do candidates of another length than the query.  An empty table gives no
    rows.
    """
    rows = usable_vectors(embeddings, key, vector).select(
        "id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"), F.size("vector").alias("width"))
    queries = rows.filter(F.pmod("id", F.lit(query_modulus)) == 0)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        widths, query_widths = left.column("width").to_numpy(), right.column("width").to_numpy()
        for width in np.intersect1d(widths, query_widths).tolist():
            part, asked = left.filter(pa.array(widths == width)), right.filter(pa.array(query_widths == width))
            vectors, ids = matrix(part, "vector"), part.column("id").to_numpy()
            index = BitSlicedIndex(vectors) if width else None
            for q, query in zip(asked.column("id").to_numpy(), matrix(asked, "vector")):
                picked = index.best(query, count + 1) if width else np.arange(len(ids))
                picked = picked[ids[picked] != q]
                scores = vectors[picked] @ query if width else np.zeros(len(picked), dtype=np.int64)
                top = np.lexsort((ids[picked], -scores))[:count]
                found.append(np.stack([np.full(len(top), q), ids[picked][top], scores[top]]))
        columns = np.concatenate(found, axis=1) if found else np.empty((3, 0), dtype=np.int64)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    found = meet(rows, queries, search, "query_id bigint, id bigint, score bigint")
    return nearest_per_query(found, count, F.desc("score")).select("query_id", "rank", "id", "score")
