import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from hourcast.llm import conversation_trie
from hourcast.llm.conversation_trie import RangeMinimum, in_turn_order, opening_trie


def brute_force(conversations):
    """Rows of the trie from ``conv_id, [(role, text)...]``, node by node."""
    members = defaultdict(list)
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, len(turns)))
    rows, children, leaves, saved = [], defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(c for c, size in own if size == len(node)))
        rows.append((min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own), children[node], leaves[node], saved[node],
                     sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_range_minimum():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 64, 100):
        values = rng.integers(0, 5, n)
        table, at, least = RangeMinimum(values), rng.integers(0, n, 50), rng.integers(0, 6, 50)
        for i, low, right, left in zip(at, least, table.reach_right(at, least), table.reach_left(at, least)):
            assert (values[i:right] >= low).all() and (right == n or values[right] < low)
            assert (values[left:i] >= low).all() and (left == 0 or values[left - 1] < low)
        last = np.maximum(at, rng.integers(0, n, 50))
        assert table.between(at, last).tolist() == [values[a:b + 1].min() for a, b in zip(at, last)]


def test_equals_brute_force(spark, monkeypatch):
    """Made-up conversations of few different turns, so that many share an opening or everything."""
    rng = random.Random(6)
    conversations = [(i, [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "yes", "no " * 9])) for _ in range(rng.randint(1, 5))]) for i in range(150)]
    conversations += [(i, [("user", "hello")] * 3) for i in range(200, 330)]
    rows = [(c, k if k else None, r or None, t or None, 1) for c, turns in conversations for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    paths = in_turn_order(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int"))
    for size in (20_000, 7):
        monkeypatch.setattr(conversation_trie, "STRETCH_ROWS", size)
        assert sorted((tuple(r) for r in opening_trie(paths).collect()), key=str) == brute_force(conversations)
    without = paths.union(spark.createDataFrame([(-3,), (900,)], "conv_id long").select("conv_id", F.lit(None)))
    assert sorted((tuple(r) for r in opening_trie(without).collect()), key=str) == brute_force([*conversations, (-3, []), (900, [])])
    assert [tuple(r)[:7] for r in opening_trie(without.where("conv_id = 900")).collect()] == [(900, 0, None, 1, 0, 1, 0)]
    assert opening_trie(paths.limit(0)).count() == 0
