"""The prefix trie against one built turn by turn.  All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from zoneflow.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, path string"


def plain_trie(sequences):
    """Nodes of the trie of ``sequences`` (key to list of (role, text))."""
    members = defaultdict(list)
    for key, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
    ends = {n: ",".join(str(k) for k in sorted(m) if len(sequences[k]) == len(n)) for n, m in members.items()}
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


def found_trie(turns, keys=None, **options):
    rows = prefix_trie(turns, "conv_id", "turn", keys, **options).collect()
    return sorted((r.conv, r.depth, -1 if r.parent_conv is None else r.parent_conv, r.n_convs, r.n_children, r.n_leaves,
                   r.saved, r.ends_sha256) for r in rows)


@pytest.mark.parametrize("block_turns", [1, 7, 500_000])
def test_trie_equals_brute_force_for_any_block_size(spark, block_turns):
    rng, sequences = random.Random(block_turns), {}
    for key in range(400):
        head = list(sequences[rng.randrange(key)]) if key and rng.random() < 0.8 else []
        head = head[:rng.randrange(len(head) + 1)] if rng.random() < 0.8 else head
        sequences[key] = head + [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "née", "long text"]))
                                 for _ in range(rng.choice([0, 0, 1, 2, 5]))]
    rows = [(k, t, *turn, "x", None) for k, turns in sequences.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    keys = spark.createDataFrame([(k,) for k in sequences], "conv_id bigint")
    assert found_trie(spark.createDataFrame(rows, SCHEMA), keys, block_turns=block_turns) == plain_trie(sequences)


def test_odd_turns(spark):
    """Null roles, texts and numbers, repeated turns, a missing key and a very
    long conversation that another one continues."""
    long = [("user", f"turn {k % 7}") for k in range(5_000)]
    rows = [(1, None, None, "first", None, None), (1, 0, "user", None, None, None), (1, 0, "user", None, None, None),
            (2, 5, "", "first", None, None), (None, 0, "user", "nobody's", None, None),
            *((3, t, *turn, None, None) for t, turn in enumerate(long)),
            *((4, t, *turn, None, None) for t, turn in enumerate([*long, ("user", "x" * 100_000)]))]
    expected = plain_trie({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")], 3: long,
                           4: [*long, ("user", "x" * 100_000)]})
    assert found_trie(spark.createDataFrame(rows, SCHEMA)) == expected


def test_no_conversations_and_only_turnless_ones(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert found_trie(none) == []
    assert found_trie(none, spark.createDataFrame([(3,), (2,)], "conv_id bigint")) == plain_trie({2: [], 3: []})
