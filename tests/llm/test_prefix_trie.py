"""The prefix trie against a plain version. All conversations are made up for the test."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from soundstage.llm.prefix_trie import Skeleton, prefix_trie, shared_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, node int"


def plain_trie(turns, ids=()):
    """Every node as a row, from dictionaries of all beginnings."""
    order = defaultdict(list, {i: [] for i in ids})
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            order[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple((role, text) for _, role, text in sorted(rows)) for c, rows in order.items()}
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, those in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(those) - 1) * (len(path[-1][1]) if path else 0)
            leaves[path[:depth]] += path not in children
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children.get(p, 0), leaves[p], saved[p],
         sha256(",".join(str(c) for c in sorted(m) if len(paths[c]) == len(p)).encode()).hexdigest())
        for p, m in members.items()
    }


def made_up_turns():
    """Conversations that share many beginnings: copies, prefixes of others, a popular start and a long one."""
    rng, rows = np.random.default_rng(5), []
    for conv_id in range(400):
        length = int(rng.integers(0, 6))
        path = [0, 1, 2] if conv_id % 3 == 0 else [int(rng.integers(0, 3)) for _ in range(length)]
        rows += [(conv_id, t, "user" if t % 2 == 0 else "assistant", f"saying {x} é😀") for t, x in enumerate(path)]
    for conv_id in (900, 901):
        rows += [(conv_id, t, "user", f"line {t}") for t in range(300 + conv_id)]
    rows += [(1000, None, None, None), (1000, 1, "user", ""), (1001, 0, "", None), (None, 1, "user", "lost")]
    rows += [(1002, 1, "user", "twice")] * 2
    return [(*r, "clash", 1) for r in rows]


@pytest.mark.parametrize(("shards", "waiting"), [(1, 100_000), (7, 100_000), (60, 2)])
def test_equals_the_plain_trie(spark, shards, waiting):
    turns, ids = made_up_turns(), [2, 5000, 5001]
    known = spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(turns, SCHEMA), known, shards, waiting).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain_trie(turns, ids)


def test_without_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    only_root = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(3,)], "conv_id bigint")).collect()
    assert [tuple(r)[:7] for r in only_root] == [(3, 0, None, 1, 0, 1, 0)]


def test_skeleton_covers_what_ranges_share():
    a, b, c = (bytes([i]) * 16 for i in (1, 2, 3))
    assert [shared_turns(a + b + c, x) for x in (b"", a, a + b, a + c, b, a + b + c + a)] == [0, 1, 2, 1, 0, 3]
    skeleton = Skeleton([(a + b, 5), (a + c, 1)])
    assert skeleton.parents == [None, 0, 1, 1]
    assert [skeleton.shard(*x) for x in ((a, 9), (a + b, 4), (a + b, 5), (a + b + a, 0), (b, 0))] == [0, 0, 1, 1, 2]
    assert skeleton.nodes(1, a + b + a) == [0, 1, 2] and skeleton.nodes(2, b) == [0]
