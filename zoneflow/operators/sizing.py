"""Size-checked broadcasting."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every task instead of
# shuffling the fact side.  Beyond it the join falls back to a shuffle join
# (sort-merge, split by AQE when a key is skewed).
BROADCAST_MAX_ROWS = 2_000_000
# ... and up to this many bytes, measured as the rows' JSON text (an upper
# bound on their in-memory size for the numeric and short-text columns here).
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# What is known about each DataFrame in use.  A DataFrame lists its files when
# it is made, so what was found out about it holds as long as it lives; a table
# that is read again is looked at again.
_FACTS: WeakKeyDictionary[DataFrame, dict[str, object]] = WeakKeyDictionary()


def table_fact(df: DataFrame, name: str, compute):
    """``compute(df)`` -- a small fact about a catalogue, such as its widest
    polygon -- computed once for each DataFrame object."""
    facts = _FACTS.setdefault(df, {})
    if name not in facts:
        facts[name] = compute(df)
    return facts[name]


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows and
    at most ``max_bytes`` of data.

    One pass over at most ``max_rows + 1`` rows of an already projected
    dimension table measures both, so the check costs far less than the
    shuffle it avoids.
    """
    rows, size = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df
