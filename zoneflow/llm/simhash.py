"""SimHash near-duplicate detection with bit-sliced distances.

Fingerprints that differ in few bits agree in at least one of several bands.
Those that share a band are compared with their bit planes stored vertically:
one bitwise operation updates the distances of many pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.graph import broadcast_if_small, connected_components, local_roots, meeting_cells
from zoneflow.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Members of a band's group that are compared with each other in one piece.
BLOCK_ROWS = 16_384
# Planes between two looks at which pairs are still within the radius.
PLANES_PER_LOOK = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """64-bit SimHash of a whole text as a signed number.

    Words are runs without ASCII white space, A-Z lower-cased.  A bit is set if
    over half of the shingles' XXH64 hashes set it; repeated shingles count each
    time.  A text of fewer words is one shingle, one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_digest, b" ".join
    runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else (words,)
    hashes = np.frombuffer(b"".join([digest(join(run), seed) for run in runs]), np.uint8).reshape(-1, 8)
    counts = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[first:first + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, key: str, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> DataFrame:
    """``key`` and ``fingerprint`` (bigint) of every row of ``documents``."""
    rows = documents.select(F.col(key).alias("key"), F.col("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words, seed) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(values, pa.int64())],
                                             names=["key", "fingerprint"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(each, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Plane b holds bit b of every value, eight values to a byte."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T, axis=1, bitorder="little")


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Whether each byte-aligned pair of two sets of planes differs in at most
    ``radius`` bits: 1 in the returned bitmap if it does.

    Counters are bit-sliced too.  They start so far below overflow that they
    overflow beyond the radius; a full adder takes two planes at a time and
    saves its carry for the higher digits.  Bytes whose eight pairs have all
    overflowed leave the comparison.
    """
    width = left.shape[1]
    digits = max(1, radius.bit_length())
    start = (1 << digits) - 1 - radius
    live = np.arange(width)
    over = np.zeros(width, dtype=np.uint8)
    count = [np.full(width, 255 if start >> d & 1 else 0, dtype=np.uint8) for d in range(digits)]
    near = np.zeros(width, dtype=np.uint8)
    for plane in range(0, 64, 2):
        x, y = left[plane] ^ right[plane], left[plane + 1] ^ right[plane + 1]
        either = count[0] ^ x
        carry = (count[0] & x) | (either & y)
        count[0] = either ^ y
        for d in range(1, digits):
            count[d], carry = count[d] ^ carry, count[d] & carry
        over |= carry
        if (plane + 2) % PLANES_PER_LOOK == 0 and plane < 62:
            open_bytes = np.flatnonzero(over != 255)
            if not len(open_bytes):
                return near
            if len(open_bytes) < 0.5 * len(live):
                live, over = live[open_bytes], over[open_bytes]
                left, right = left[:, open_bytes], right[:, open_bytes]
                count = [c[open_bytes] for c in count]
    near[live] = ~over
    return near


def group_links(values: np.ndarray, groups: np.ndarray, radius: int) -> np.ndarray:
    """Roots of the links between values of the same group (``groups`` sorted).

    Groups are laid out by size, largest first.  Values ``shift`` places apart
    are then compared for all groups that are large enough at once.
    """
    _, first, sizes = np.unique(groups, return_index=True, return_counts=True)
    order = np.argsort(-sizes, kind="stable")
    rows = np.concatenate([np.arange(first[g], first[g] + sizes[g]) for g in order]) if len(order) else order
    ends, sizes = np.cumsum(sizes[order]), sizes[order]
    values, roots = values[rows], np.arange(len(rows))
    padded = np.concatenate([values, np.zeros(16, dtype=values.dtype)])
    aligned = [bit_planes(padded[s:s + len(values) + 8]) for s in range(8)]
    for shift in range(1, int(sizes[0]) if len(sizes) else 0):
        pairs = int(ends[np.searchsorted(-sizes, -shift, side="left") - 1]) - shift
        width, skip = (pairs + 7) // 8, shift // 8
        near = near_pairs(aligned[0][:, :width], aligned[shift % 8][:, skip:skip + width], radius)
        if near.any():
            hits = np.flatnonzero(np.unpackbits(near, bitorder="little")[:pairs])
            roots = local_roots(len(rows), hits, hits + shift, roots)
    out = np.empty_like(roots)
    out[rows] = rows[roots]
    return out


def fingerprint_links(classes: DataFrame, radius: int = MAX_DISTANCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values of
    ``classes`` that differ in at most ``radius`` bits, directly or by chains.

    Fingerprints are cut into ``radius + 1`` bands, one of which two linked
    ones share.  Large groups of a band are cut into parts, and each pair of
    parts is compared on its own, so no task holds a whole group.
    """
    bands = radius + 1
    edges = [64 * k // bands for k in range(bands + 1)]
    keyed = classes.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(k).alias("band"),
                 F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low).alias("bits"))
        for k, (low, high) in enumerate(zip(edges, edges[1:]))))).alias("b")).select("fingerprint", "b.band", "b.bits")
    cells = meeting_cells(keyed, ["band", "bits"], "fingerprint", block_rows).select("fingerprint", "cell")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((2, 0), dtype=np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            roots = group_links(rows[0].view(np.uint64), rows[1], radius)
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            return pa.RecordBatch.from_arrays([pa.array(rows[0][linked]), pa.array(rows[0][roots[linked]])],
                                              names=["a", "b"])

        for batch in batches:
            kept = np.concatenate([kept, [batch.column(c).to_numpy() for c in ("fingerprint", "cell")]], axis=1)
            if kept.shape[1] > 4 * block_rows:
                cut = int(np.searchsorted(kept[1], kept[1, -1]))
                if cut:
                    yield links(kept[:, :cut])
                    kept = kept[:, cut:]
        if kept.shape[1]:
            yield links(kept)

    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(compare, "a bigint, b bigint").filter("a != b"))


def near_duplicates(documents: DataFrame, key: str, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Near-duplicate component of every row of ``documents``.

    Returns ``key``, ``fingerprint`` (bigint) and ``component``, the smallest
    key reachable over fingerprints at most ``max_distance`` bits apart, itself
    included.  Copies share a fingerprint and are compared once.  Rows with a
    null key are linked too but name no component unless all of it is null;
    repeated keys keep their rows.  Null and empty texts have fingerprint zero.
    An empty table gives no rows.
    """
    marked = materialize(fingerprints(documents, key, shingle_words))
    classes = marked.groupBy("fingerprint").agg(F.min(key).alias("least_key"))
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), max_distance))
    classes = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_key", F.coalesce("root", "fingerprint").alias("root"))
    components = classes.groupBy("root").agg(F.min("least_key").alias("component"))
    named = classes.join(components, "root").select("fingerprint", "component")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component")


def without_near_duplicates(documents: DataFrame, key: str, shingle_words: int = SHINGLE_WORDS,
                            max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``documents`` with one row of each near-duplicate component: the one
    with the smallest ``key``.  Of rows that share a key, the first by text
    stays.  Rows without a key cannot be named as duplicates, so all stay."""
    found = materialize(near_duplicates(documents, key, shingle_words, max_distance))
    stays = found.filter(F.col(key) == F.col("component")).select(key).distinct()
    repeated = materialize(found.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key))
    kept = documents.join(broadcast_if_small(stays), key, "left_semi").select(documents.columns)
    unnamed = documents.filter(F.col(key).isNull())
    if repeated.isEmpty():
        return kept.unionByName(unnamed)
    again = kept.join(repeated, key, "left_semi").select(F.struct("*").alias("row")).withColumn(
        "place", F.row_number().over(Window.partitionBy(f"row.{key}").orderBy("row.text")))
    return (kept.join(repeated, key, "left_anti").select(documents.columns)
            .unionByName(again.filter("place = 1").select("row.*")).unionByName(unnamed))
