"""Prefix trie of conversations, to see what shared beginnings would save.

Conversations that begin with the same turns can be trained or served with
those turns processed once.  Sorted by their turns, conversations with a common
beginning are neighbours, and the number of turns that two neighbours share
says where their branches part.  Joining neighbours in descending order of
that number builds the trie from its leaves up: every join of two components is
a branching node.

Blocks of sorted conversations build their forests on their own.  Only nodes
that reach over the edge of a block are then merged, by the digest of their
turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.graph import broadcast_if_small
from zoneflow.session import materialize

# A turn in a path: 16 bytes of its digest, then its text's size in 4 bytes.
DIGEST_BYTES = 16
TURN_BYTES = DIGEST_BYTES + 4
# Turns whose forest is built at once; bounds a task's memory.
BLOCK_TURNS = 500_000


class Sequence(NamedTuple):
    """One distinct sequence of turns and the conversations that consist of it."""

    path: bytes
    low: object
    convs: int
    ends: str


def turn_paths(turns: DataFrame, key: str, order: str, keys: DataFrame | None) -> DataFrame:
    """Columns key and path, one row per conversation: its turns in order, each
    as digest and size.  Texts are hashed before anything is shuffled."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256),
                         1, 2 * DIGEST_BYTES)
    size = F.lpad(F.hex(F.octet_length(text).cast("bigint")), 8, "0")
    rows = turns.select(F.col(key).alias("key"), F.struct(
        F.col(order).isNotNull().alias("numbered"), F.col(order).alias("order"), role.alias("role"),
        F.concat(digest, size).alias("turn")).alias("turn"))
    if keys is not None:
        rows = rows.unionByName(keys.select(F.col(key).alias("key")), allowMissingColumns=True)
    path = F.array_join(F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["turn"]), "")
    return rows.filter("key is not null").groupBy("key").agg(F.unhex(path).alias("path"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common from their start."""
    end = min(len(a), len(b))
    at = 0
    while at < end and a[at:at + TURN_BYTES] == b[at:at + TURN_BYTES]:
        at += TURN_BYTES
    return at // TURN_BYTES


def distinct_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
    """Collapse sorted rows of equal path, holding one row at a time."""
    path = low = keys = None
    convs = 0
    for batch in batches:
        for next_path, key in zip(batch["path"].to_pylist(), batch["key"].to_pylist()):
            if next_path == path:
                convs += 1
                keys.update(f",{key}".encode())
                continue
            if convs:
                yield Sequence(path, low, convs, keys.hexdigest())
            path, low, convs, keys = next_path, key, 1, hashlib.sha256(str(key).encode())
    if convs:
        yield Sequence(path, low, convs, keys.hexdigest())


def blocks(sequences: Iterable[Sequence], before: int, after: int, max_turns: int) -> Iterator[tuple[list[Sequence], int, int]]:
    """Cut sorted sequences into blocks of about ``max_turns`` turns, each with
    the number of turns it shares with the sequence before and after it."""
    block, turns = [], 0
    for sequence in sequences:
        if turns >= max_turns:
            shared = shared_turns(block[-1].path, sequence.path)
            yield block, before, shared
            block, turns, before = [], 0, shared
        block.append(sequence)
        turns += len(sequence.path) // TURN_BYTES + 1
    if block:
        yield block, before, after


def spine(path: bytes, depth: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``depth`` turns of a path."""
    state = hashlib.sha256()
    found = [state.digest()]
    for d in range(depth):
        state.update(path[d * TURN_BYTES:(d + 1) * TURN_BYTES])
        found.append(state.digest())
    return found


class Forest:
    """Trie nodes of one block of sorted, distinct sequences.

    A *component* is a run of neighbouring sequences, known by its first one.
    A *chain* is a stretch of nodes, one below the other, with the same
    members: its top has depth ``top``, its lowest node depth ``bottom``.

    ``before`` and ``after`` are the turns shared with the neighbouring blocks
    (-1 at either end of the table).  Nodes down to that depth at the block's
    edge are *open*: the block gives its share of their counts, and counts
    a node as new only if it does not begin in an earlier block.
    """

    def __init__(self, block: list[Sequence], before: int, after: int):
        self.block, self.before, self.after = block, before, after
        self.length = [len(s.path) // TURN_BYTES for s in block]
        sizes = np.frombuffer(b"".join(s.path for s in block), np.uint8).reshape(-1, TURN_BYTES)[:, DIGEST_BYTES:]
        self.offset = np.concatenate(([0], np.cumsum(self.length, dtype=np.int64)))
        self.bytes = np.concatenate(([0], np.cumsum(np.ascontiguousarray(sizes).view(">u4").ravel(), dtype=np.int64)))
        self.chains: list[tuple] = []
        self.lows: list[object] = []
        self.parents: list[int] = []
        self._join()
        self.below = self._saved_below()

    def _saved(self, first, top, bottom, convs):
        """Bytes that the nodes of a chain save: each node's bytes count once
        per conversation, less once where the node is new."""
        at = self.offset[first]
        upper = self.bytes[at + np.maximum(top, 1) - 1]
        known = np.where(first == 0, np.clip(self.before, 0, bottom), 0)
        new_from = self.bytes[at + np.maximum(np.maximum(top, 1) - 1, known)]
        end = self.bytes[at + bottom]
        return convs * (end - upper) - (end - new_from)

    def _saved_below(self) -> np.ndarray:
        """What the nodes below each chain save.  Chains end before those above."""
        first, _, top, bottom, convs, *_ = np.array(self.chains, np.int64).T
        below = [0] * len(top)
        for chain, own in enumerate(self._saved(first, top, bottom, convs).tolist()):
            if self.parents[chain] >= 0:
                below[self.parents[chain]] += below[chain] + own
        return np.array(below, np.int64)

    def _join(self) -> None:
        """Union-find over the edges between neighbours, deepest edge first."""
        count = len(self.block)
        shared = [self.before, *(shared_turns(a.path, b.path) for a, b in zip(self.block, self.block[1:])), self.after]
        root, last, depth = list(range(count)), list(range(count)), list(self.length)
        convs, low = [s.convs for s in self.block], [s.low for s in self.block]
        leaves = [int(shared[k + 1] < self.length[k]) for k in range(count)]
        children: list[list[int]] = [[] for _ in range(count)]

        def find(k: int) -> int:
            while root[k] != k:
                root[k] = root[root[k]]
                k = root[k]
            return k

        def close(k: int, top: int) -> int:
            """End component ``k``'s chain at depth ``top``."""
            chain = len(self.chains)
            for child in children[k]:
                self.parents[child] = chain
            self.chains.append((k, last[k], top, depth[k], convs[k], leaves[k], len(children[k])))
            self.lows.append(low[k])
            self.parents.append(-1)
            return chain

        for edge in sorted(range(1, count), key=lambda k: -shared[k]):
            at, left, right = shared[edge], find(edge - 1), find(edge)
            if depth[left] > at:
                children[left] = [close(left, at + 1)]
                depth[left] = at
            children[left].append(close(right, at + 1))
            children[right] = []
            root[right], last[left] = left, last[right]
            convs[left] += convs[right]
            leaves[left] += leaves[right]
            low[left] = min(low[left], low[right])
        close(0, 0)

    def nodes(self, key_type: pa.DataType) -> pa.RecordBatch:
        """One row per node: every chain unrolled to its depths."""
        first, last, top, bottom, convs, leaves, children = np.array(self.chains, np.int64).T
        chain = np.repeat(np.arange(len(top)), bottom - top + 1)
        depth = np.arange(len(chain)) - np.repeat(np.cumsum(bottom - top + 1) - bottom - 1, bottom - top + 1)
        at_top, at_bottom = depth == top[chain], depth == bottom[chain]
        parent = np.where(at_top, np.array(self.parents)[chain], chain)
        continued = (first[chain] == 0) & (depth + 1 <= self.before)
        saved = self.below[chain] + self._saved(first[chain], depth, bottom[chain], convs[chain])
        ends = np.full(len(chain), None, object)
        ended = np.flatnonzero(at_bottom & (bottom == np.array(self.length)[first])[chain])
        ends[ended] = [self.block[k].ends for k in first[chain[ended]]]

        low = np.empty(len(top), object)
        low[:] = self.lows
        names = pa.array(self._open_names(first[chain], last[chain], depth), pa.binary())
        above = pa.array(self._open_names(first[parent], last[parent], depth - 1), pa.binary())
        inside = above.is_null().to_numpy(zero_copy_only=False) & (depth > 0)
        parent_low = np.where(inside, low[parent], None)
        return pa.RecordBatch.from_arrays([
            names, above, pa.array(low[chain], key_type),
            pa.array(parent_low, key_type), pa.array(depth), pa.array(convs[chain]),
            pa.array(np.where(at_bottom, children[chain], 1) - continued), pa.array(leaves[chain]),
            pa.array(saved), pa.array(ends, pa.string())],
            ["node", "above", "low", "parent_low", "depth", "n_convs", "n_children", "n_leaves", "saved", "ends"])

    def _open_names(self, first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Digest of each node's turns if it is open, else null."""
        names = np.full(len(depth), None, object)
        for edge, shared, path in ((last == len(self.block) - 1, self.after, self.block[-1].path),
                                   (first == 0, self.before, self.block[0].path)):
            rows = np.flatnonzero(edge & (depth >= 0) & (depth <= shared))
            digests = np.empty(shared + 1, object)
            if len(rows):
                digests[:] = spine(path, shared)
                names[rows] = digests[depth[rows]]
        return names


def partition_edges(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """Turns that each partition's first and last path share with the path
    before and after it.  Two paths per partition pass through the driver."""

    def ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = batch["path"][0].as_py() if first is None else first
                last = batch["path"][-1].as_py()
        if first is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "first": [first], "last": [last]})

    found = sorted(ordered.select("path").mapInArrow(ends, "part int, first binary, last binary").collect())
    shared = [-1, *(shared_turns(bytes(a["last"]), bytes(b["first"])) for a, b in zip(found, found[1:])), -1]
    return {row["part"]: (shared[k], shared[k + 1]) for k, row in enumerate(found)}


def prefix_trie(turns: DataFrame, key: str, order: str, keys: DataFrame | None = None,
                block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Trie of all beginnings of the conversations in ``turns`` (columns ``key``,
    ``order``, role and text; one row per turn).

    A node at depth d stands for one sequence of first d turns; the root has
    depth 0.  Its members are the conversations that begin so.  Returns per node
    ``conv`` (smallest member), ``depth``, ``parent_conv`` (the parent's
    ``conv``, null at the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in its subtree), ``saved`` (text bytes that
    need not be processed again if its subtree is processed once per node) and
    ``ends_sha256`` (digest of the comma-joined keys, ascending, of members that
    end here).

    Turns without a number come first; equal numbers are ordered by role, then
    by digest, and repeated rows are turns of their own.  A null role or text
    counts as empty.  Rows without a key belong to no conversation.  ``keys``
    names conversations that count even without turns.  No conversations, no
    nodes.  A conversation is one row of 20 bytes per turn.
    """
    ordered = materialize(turn_paths(turns, key, order, keys).repartitionByRange("path")
                          .sortWithinPartitions("path", "key"))
    edges = partition_edges(ordered)

    def forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        head = next(batches, None)
        if head is None:
            return
        key_type = head.schema.field("key").type
        before, after = edges.get(TaskContext.get().partitionId(), (-1, -1))

        def all_batches():
            yield head
            yield from batches

        for block in blocks(distinct_sequences(all_batches()), before, after, block_turns):
            yield Forest(*block).nodes(key_type)

    key_name = ordered.schema["key"].dataType.simpleString()
    found = materialize(ordered.mapInArrow(forests, (
        f"node binary, above binary, low {key_name}, parent_low {key_name}, depth bigint, n_convs bigint, "
        "n_children bigint, n_leaves bigint, saved bigint, ends string")))
    merged = found.filter("node is not null").groupBy("node", "above", "depth").agg(
        F.min("low").alias("low"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")),
        F.max("ends").alias("ends"))
    merged = materialize(merged)
    nodes = found.filter("node is null").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("node").alias("above"), F.col("low").alias("open_parent"))
    return nodes.join(broadcast_if_small(parents), "above", "left").select(
        F.col("low").alias("conv"), "depth", F.coalesce("parent_low", "open_parent").alias("parent_conv"),
        "n_convs", "n_children", "n_leaves", "saved",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
