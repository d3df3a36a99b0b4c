"""Connected components of link tables that never leave the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.session import materialize

# Rows of fixed size that are sent to every task; beyond, joins shuffle.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, to be sent to every task if there are few enough."""
    return F.broadcast(rows) if rows.limit(max_rows + 1).count() <= max_rows else rows


def local_roots(size: int, left: np.ndarray, right: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """Smallest index each of ``size`` nodes reaches over the given links,
    starting from earlier ``roots``."""
    roots = np.arange(size) if roots is None else roots
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(jumped := roots[roots], roots):
            roots = jumped


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node named in ``links`` (columns ``a`` and ``b`` of
    one orderable type): rows (node, root), root the smallest node reachable.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest one, then its smaller neighbours are.  Links
    turn into stars in a number of rounds that grows with the logarithm of the
    longest chain.  Each round is written to the shared checkpoint folder, so
    lost executors cost one round at most.  Nulls link nothing.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    pairs, before = materialize(pairs), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.filter("a > b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p"))
            .select("p.a", "p.b").filter("a > b").distinct())
        pairs = materialize(smaller)


def meeting_cells(members: DataFrame, group: list[str], member: str, block_rows: int) -> DataFrame:
    """``members`` dealt into cells (column ``cell``) so that any two members
    of a group meet in one, and no cell holds much more than twice
    ``block_rows``.  Large groups are cut into parts by a hash of ``member``;
    each pair of parts is a cell."""
    large = (members.groupBy(group).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > block_rows)
             .select(*group, F.ceil(F.col("rows") / block_rows).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    return (members.join(large, group, "left").withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("cell", F.xxhash64(*group, F.least("part", "other"), F.greatest("part", "other")))
            .drop("parts", "part", "other"))
