"""The trie of conversation openings: how many conversations share each beginning.

Conversations are sorted by their turns, so those that begin alike stand side by side, and a node of
the trie is an interval of rows. In each stretch of sorted rows, the numbers of turns that neighbours
share (their longest common prefixes) go into a sparse table of range minima. Every candidate, a
prefix that two neighbours share or a whole conversation, then finds the left and right ends of its
interval by binary search in that table, independently of all others.

What a node reports is a sum over its rows, so an opening that is spread over many stretches is put
together from partial sums, and no task needs to see all its conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.heavy_keys import join_counted
from hourcast.llm.storage import stored

KEY_BYTES = 16
#: Rows that are sorted into one stretch and handled at once.
STRETCH_ROWS = 20_000

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_key(role, text) -> Column:
    """KEY_BYTES bytes that name a turn by its role and text; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.substring(F.unhex(F.sha2(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8"), 256)), 1, KEY_BYTES)


class RangeMinimum:
    """Minima over ranges of ``values``, from the minima of all runs of 1, 2, 4... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            half = 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def reach_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each start, the first place from there on whose value is below ``least``, or the end."""
        at = start.copy()
        for step, level in reversed(list(enumerate(self.levels))):
            within = np.flatnonzero(at < len(level))
            at[within[level[at[within]] >= least[within]]] += 2 ** step
        return at

    def reach_left(self, stop: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each stop, where the longest run before it begins that has no value below ``least``."""
        at = stop.copy()
        for step, level in reversed(list(enumerate(self.levels))):
            within = np.flatnonzero(at >= 2 ** step)
            at[within[level[at[within] - 2 ** step] >= least[within]]] -= 2 ** step
        return at

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from each first place to each last, both included."""
        step = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(step):
            own = step == k
            out[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] - 2 ** int(k) + 1])
        return out


def shared_turns(paths: list[bytes]) -> np.ndarray:
    """The number of leading turns that each two neighbours share."""
    keys = np.frombuffer(b"".join(paths), f"S{KEY_BYTES}")
    sizes = np.array([len(p) // KEY_BYTES for p in paths], np.int64)
    starts, shared = np.cumsum(sizes) - sizes, np.zeros(max(0, len(paths) - 1), np.int64)
    pairs, depth = np.arange(len(shared)), 0
    while len(pairs):
        pairs = pairs[np.minimum(sizes[pairs], sizes[pairs + 1]) > depth]
        pairs = pairs[keys[starts[pairs] + depth] == keys[starts[pairs + 1] + depth]]
        depth += 1
        shared[pairs] = depth
    return shared


def intervals(shared: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first, last, depth`` of every interval of rows that are all those with some common prefix,
    the depth being that of the longest such prefix."""
    table, rows = RangeMinimum(shared), np.arange(len(sizes))
    at, depth = np.concatenate([rows, rows[:-1]]), np.concatenate([sizes, shared])
    first, last = table.reach_left(at, depth), table.reach_right(at, depth)
    order = np.lexsort((-depth, last, first))
    first, last, depth = first[order], last[order], depth[order]
    new = np.append(True, (np.diff(first) != 0) | (np.diff(last) != 0))
    return first[new], last[new], depth[new]


def _stretch(before: bytes | None, rows: list[tuple[int, bytes, np.ndarray]], after: bytes | None) -> tuple[list[tuple], list[tuple]]:
    """What some sorted rows ``conv_id, path, bytes of each turn`` add to the nodes they belong to,
    and the conversations that end in a node. ``before`` and ``after`` are the paths next to them."""
    ids, paths, texts = np.array([r[0] for r in rows]), [r[1] for r in rows], [r[2] for r in rows]
    sizes = np.array([len(t) for t in texts], np.int64)
    shared = shared_turns(paths)
    # Turns shared with the row before, across the edge of the stretch too; -1 if there is none.
    back = np.concatenate([shared_turns([before, paths[0]]) if before is not None else [-1], shared])
    ahead = np.append(back[1:], shared_turns([paths[-1], after]) if after is not None else -1)
    leaves = np.append(0, np.cumsum(ahead < sizes))
    upto = [np.append(0, np.cumsum(t)) for t in texts]
    saved = np.append(0, np.cumsum([u[max(0, b)] for u, b in zip(upto, back.tolist())]))

    first, last, depth = intervals(shared, sizes)
    outside = np.concatenate([[-1], shared, [-1]])
    above = np.maximum(outside[first], outside[last + 1])
    # A row opens a new child of the deepest prefix that it shares with the row before.
    place = {(f, t): i for i, (f, t) in enumerate(zip(first.tolist(), last.tolist()))}
    table, opened = RangeMinimum(shared), np.zeros(len(first), np.int64)
    opens = np.flatnonzero(sizes[1:] > shared)
    for pair in zip(table.reach_left(opens, shared[opens]).tolist(), table.reach_right(opens, shared[opens]).tolist()):
        opened[place[pair]] += 1

    nodes = []
    least = RangeMinimum(ids).between(first, last)
    for f, t, top, deep, conv, more in zip(first.tolist(), last.tolist(), above.tolist(), depth.tolist(), least.tolist(), opened.tolist()):
        name = hashlib.blake2b(paths[f][:max(0, top) * KEY_BYTES], digest_size=KEY_BYTES)
        parent = name.digest() if top >= 0 else None
        for d in range(top + 1, deep + 1):
            name.update(paths[f][(d - 1) * KEY_BYTES:d * KEY_BYTES] if d else b"")
            own, base = name.digest(), upto[f][max(0, d - 1)]
            gain = saved[t + 1] - saved[f + 1] - (t - f) * base + max(0, upto[f][max(0, back[f])] - base)
            children = (more if d == deep else 0) + int(sizes[f] > d >= back[f])
            nodes.append((own, parent, d, conv, t - f + 1, children, int(leaves[t + 1] - leaves[f]), int(gain)))
            parent = own
    ends, low = [], 0
    for high in [*(np.flatnonzero((shared < sizes[1:]) | (shared < sizes[:-1])) + 1).tolist(), len(rows)]:
        ends.append((hashlib.blake2b(paths[low], digest_size=KEY_BYTES).digest(), int(ids[low]), ",".join(map(str, ids[low:high].tolist()))))
        low = high
    return nodes, ends


def opening_trie(conversations: DataFrame) -> DataFrame:
    """A row per node of the trie of openings, with NODE_COLUMNS.

    ``conversations`` has ``conv_id`` and ``turns``, a list of ``key`` (see :func:`turn_key`) and
    ``size``. A node stands for the first ``depth`` turns of its members, the ``n_convs``
    conversations that begin with them, and is named by the least ``conv_id`` among them. ``saved_tokens``
    is what need not be computed again in the node's subtree if each opening is computed once: the size
    of each node's last turn times its members but one. ``ends_sha256`` is the digest of the ids, in
    ascending order and joined by commas, of the members that end there.

    Conversations without turns, or a null list, are members of the root alone. Repeated rows count as
    often as they occur. Other columns are ignored. Without conversations there is no node."""
    spark = conversations.sparkSession
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), ""))
    rows = conversations.select("conv_id", F.coalesce(path, F.lit(b"")).alias("path"),
                                F.coalesce(F.transform("turns", lambda t: t["size"].cast("long")), F.array().cast("array<long>")).alias("sizes"))
    # Ordering by id as well spreads equal conversations over several ranges.
    ranges = stored(rows.repartitionByRange("path", "conv_id").withColumn("part", F.spark_partition_id()), "sorted-conversations")
    edges = ranges.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("part").collect()  # a row per range
    around = {e.part: (bytes(edges[i - 1].last) if i else None, bytes(edges[i + 1].first) if i + 1 < len(edges) else None) for i, e in enumerate(edges)}
    shared = spark.sparkContext.broadcast(around)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame(before, rows, after) -> pd.DataFrame:
            nodes, ends = _stretch(before, rows, after)
            return pd.DataFrame([(*n, None, None) for n in nodes] + [(e[0], *[None] * 7, *e[1:]) for e in ends], columns=columns).astype(dict.fromkeys(columns[2:9], "Int64"))

        part, before, held = None, None, []
        for batch in batches:
            for own, conv, path, sizes in batch[["part", "conv_id", "path", "sizes"]].itertuples(index=False, name=None):
                if held and (own != part or len(held) >= STRETCH_ROWS):
                    yield frame(before, held, path if own == part else shared.value[part][1])
                    before, held = held[-1][1], []
                if own != part:
                    part, before = own, shared.value[own][0]
                held.append((conv, path, sizes))
        if held:
            yield frame(before, held, shared.value[part][1])

    columns = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "first_end", "ends"]
    found = stored(ranges.repartition("part").sortWithinPartitions("part", "path", "conv_id").mapInPandas(
        measure, "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, first_end long, ends string"), "trie-parts")
    nodes = stored(found.where("depth is not null").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in columns[4:8])), "trie-nodes")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            out = []
            for own, ids in batch[["node", "ends"]].itertuples(index=False, name=None):
                if own == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        out.append((node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(out, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    # A digest has to see its ids in order, so they pass through one task, in pieces.
    ends = (found.where("ends is not null").select("node", "first_end", "ends").repartition("node").sortWithinPartitions("node", "first_end")
            .mapInPandas(digest, "node binary, ends_sha256 string"))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n"))
    whole = (join_counted(nodes.where("parent is not null"), parents, ["parent"]).drop("n")
             .unionByName(nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))))
    return whole.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))).select(NODE_COLUMNS)


def in_turn_order(rows: DataFrame) -> DataFrame:
    """Rows ``conv_id, turn, role, text`` as conversations for :func:`opening_trie`: a null ``turn``
    comes first, and turns of equal number are ordered by role and text keys."""
    turn = F.struct("turn", turn_key(F.col("role"), F.col("text")).alias("key"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
