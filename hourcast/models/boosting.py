"""Regression trees grown on binned rows, for boosting.

Rows are binned once and kept as arrays, a part for each task. A tree grows level by level: each
part sums what is left to explain by node, input and bin, and the splits are picked from the total of
these sums alone. Of two sibling nodes only the smaller one is summed; the other one's sums are their parent's less those. The error on the evaluation rows comes with a tree's first sums.

If each part has a core of its own, the tasks of a barrier stage keep their parts in memory for many
trees. By way of the shared folder each adds up the sums of a few inputs over all parts, finds the best
splits by these, and learns those of the others. Otherwise each level is a job, and the driver picks the splits.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark import BarrierTaskContext, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import ensure_checkpoint_dir, shared_dir

#: Rows that a task handles at a time, about.
PART_ROWS = 1_000_000
#: Stored states of the rows between two checkpoints, which cut their lineage.
CHECKPOINT_STATES = 20
#: Seconds that a task waits for the sums of another one.
PATIENCE_S = 900
NODE = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double, "
        "leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>")


@dataclass
class Bins:
    """Where each input is cut: thresholds, or the number of categories."""

    cuts: list[np.ndarray | int]

    @property
    def sizes(self) -> list[int]:
        return [c if isinstance(c, int) else len(c) + 1 for c in self.cuts]

    def of(self, values: np.ndarray) -> np.ndarray:
        """Bins of the values, both by input and row."""
        return np.stack([v if isinstance(c, int) else np.searchsorted(c, v) for c, v in zip(self.cuts, values)]).astype(np.uint16)


def find_bins(parts, categories: dict[int, int], n_inputs: int, max_bins: int) -> Bins:
    """Bins over the training rows of an RDD of ``(part, inputs by row, rest, known)``.
    An input of few values gets a bin for each, others bins of about equally many rows. Each part sends
    up to 10,001 evenly spaced ranks of its sorted values."""
    def ranks(part):
        values, known = part[1], part[3]
        own = np.sort(values[:, known], axis=1)
        at = np.unique(np.linspace(0, max(own.shape[1] - 1, 0), 10_001).astype(int)) if own.shape[1] else np.zeros(0, int)
        return own.shape[1], [None if i in categories else np.unique(own[i, at], return_counts=True) for i in range(n_inputs)], max(len(at), 1)

    found, cuts = parts.map(ranks).collect(), []
    for i in range(n_inputs):
        if i in categories:
            cuts.append(categories[i])
            continue
        values, where = np.unique(np.concatenate([f[1][i][0] for f in found]), return_inverse=True)
        if len(values) > max_bins:
            share = np.bincount(where, np.concatenate([f[1][i][1] * f[0] / f[2] for f in found])).cumsum()
            values = np.unique(values[np.searchsorted(share, np.linspace(0, share[-1] * (1 - 1e-12), max_bins)).clip(0, len(values) - 1)])
        cuts.append((values[1:] + values[:-1]) / 2)
    return Bins(cuts)


@dataclass
class Tree:
    """Nodes as arrays, the root first. A right child follows its left sibling; a leaf is its own child."""

    feature: np.ndarray
    child: np.ndarray
    left: np.ndarray  # the bins that go left, as bits
    value: np.ndarray
    count: np.ndarray
    gain: np.ndarray
    depth: int = 0

    @classmethod
    def leaves(cls, value, count, width: int, first: int = 0) -> Tree:
        n = len(value)
        return cls(np.zeros(n, np.int64), np.arange(first, first + n), np.full((n, -(-width // 8)), 255, np.uint8), np.asarray(value, float),
                   np.asarray(count, float), np.full(n, -1.0))

    def extend(self, more: Tree) -> None:
        for name in ("feature", "child", "left", "value", "count", "gain"):
            setattr(self, name, np.concatenate([getattr(self, name), getattr(more, name)]))
        self.depth += 1

    def node_of(self, bins: np.ndarray, row: np.ndarray | None = None) -> np.ndarray:
        """The node where each row ends, or each of the given ones."""
        n = bins.shape[1]
        row = np.arange(n) if row is None else row
        node, flat, start, width = np.zeros(len(row), np.int64), bins.ravel(), self.feature * n, self.left.shape[1] * 8
        below = (self.child[:, None] + (np.unpackbits(self.left, axis=1) == 0)).ravel()  # by node and bin
        for _ in range(self.depth):
            node = below.take(node * width + flat.take(start.take(node) + row))
        return node

    def nodes(self, number: int, bins: Bins):
        """The nodes in MLlib's format. Impurities are not kept."""
        for i, child in enumerate(self.child.tolist()):
            split, gain, children = (-1, [], -1), -1.0, (-1, -1)
            if child != i:
                feature, left = int(self.feature[i]), np.unpackbits(self.left[i])
                cut = bins.cuts[feature]
                split = (feature, np.flatnonzero(left[:cut]).astype(float).tolist(), cut) if isinstance(cut, int) else (feature, [float(cut[left.argmin() - 1])], -1)
                gain, children = float(self.gain[i] / self.count[i]), (child, child + 1)
            count = float(self.count[i])
            yield number, (i, float(self.value[i]), 0.0, [count, count * float(self.value[i]), 0.0], int(count), gain, *children, split)


def left_over(bins: np.ndarray, rest: np.ndarray, trees) -> np.ndarray:
    """What the weighted trees leave of ``rest``."""
    for tree, weight in trees:
        rest = rest - weight * tree.value.take(tree.node_of(bins))
    return rest


def _binned(part, bins: Bins):
    number, values, rest, known = part
    return number, bins.of(values), rest, known


def _settled(part, trees):
    number, bins, rest, known = part
    return number, bins, left_over(bins, rest, trees), known


def _sampled(number: int, n: int, seed: int, share: float) -> np.ndarray:
    return np.random.default_rng((seed, number)).random(n) < share


def _by_bin(bins: np.ndarray, rest: np.ndarray, slot: np.ndarray, used: np.ndarray, n_slots: int, sizes: list[int]) -> list[np.ndarray]:
    """Rows and sums of ``rest`` by slot and bin, for each input in turn. ``slot`` has those of the ``used`` rows."""
    own, found = rest.take(used), []
    for values, size in zip(bins, sizes):
        at = slot * size + values.take(used)
        found += [np.bincount(at, minlength=n_slots * size).astype(float), np.bincount(at, own, n_slots * size)]
    return found


def _sums(parts, trees, tree: Tree, slots: np.ndarray, sizes: list[int], seed: int, share: float):
    """For each part: the squared error and number of the evaluation rows, then rows and sums by node, input and bin."""
    for number, bins, rest, known in parts:
        rest = left_over(bins, rest, trees)
        slot = slots.take(tree.node_of(bins))
        used = np.flatnonzero(known & (slot >= 0) & _sampled(number, len(rest), seed, share))
        unseen = rest[~known]
        yield np.concatenate([[unseen @ unseen, len(unseen)], *_by_bin(bins, rest, slot[used], used, int(slots.max()) + 1, sizes)])


def _read_sums(found: np.ndarray, inputs, n_slots: int, sizes: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """``(rows, sums)`` by slot and bin for each of the inputs, which stand in ``found`` one after the other."""
    by_input, at = {}, 0
    for i in inputs:
        length = sizes[i] * n_slots
        by_input[i] = tuple(found[at + k * length:at + (k + 1) * length].reshape(-1, sizes[i]) for k in (0, 1))
        at += 2 * length
    return by_input


def _error(squares: float, n: float) -> float:
    return math.sqrt(squares / n) if n else math.nan


def boost(rows, learners: list[TreeLearner], weights: list[float], stop) -> tuple[list[Tree], list[float]]:
    """A tree of each learner, fitted to what those before it leave, and the evaluation error after each.
    No more are grown once ``stop(errors)`` is true."""
    trees, errors = [], []
    for learner, weight in zip(learners, weights):
        tree, before = learner.grow(rows)
        if trees:
            errors.append(before)
            if stop(errors):
                return trees, errors
        trees.append(tree)
        rows.add(tree, weight)
    return trees, [*errors, rows.error()]


class Meeting:
    """Passes arrays between all tasks of a barrier stage, by way of files in a shared folder.
    A file is deleted by its writer once all have read it."""

    def __init__(self, context: BarrierTaskContext, address: str):
        self.own, self.n, self.step, self.written = context.partitionId(), len(context.getTaskInfos()), 0, None
        self.files, path = FileSystem.from_uri(address)
        self.folder = f"{path}/{context.allGather(uuid.uuid4().hex)[0]}"  # another one if the stage runs again
        self.files.create_dir(self.folder)

    def write(self, path: str, values: np.ndarray) -> None:
        with self.files.open_output_stream(f"{path}.part") as out:
            out.write(np.ascontiguousarray(values).data)
        self.files.move(f"{path}.part", path)  # others see whole files only

    def read(self, path: str, spans=None) -> np.ndarray:
        """The numbers in the file, or those in the given spans of it."""
        until = time.monotonic() + PATIENCE_S
        while True:
            try:
                with self.files.open_input_file(path) as found:
                    parts = [np.frombuffer(found.read_at((end - start) * 8, start * 8)) for start, end in spans or [(0, found.size() // 8)]]
                    return np.concatenate(parts)
            except FileNotFoundError:
                if time.monotonic() > until:
                    raise
                time.sleep(0.0002)

    def each(self, values: np.ndarray, spans=None):
        """The ``values`` of each task in turn, or the given spans of them."""
        path = f"{self.folder}/{self.step}-"
        self.write(f"{path}{self.own}", values)
        for i in range(self.n):
            yield self.read(f"{path}{i}", spans)
        if self.written:  # in the step before, which all tasks have left by now
            self.files.delete_file(self.written)
        self.written, self.step = f"{path}{self.own}", self.step + 1


class TaskRows:
    """A task's parts of the rows while the tasks of a barrier stage grow trees together."""

    def __init__(self, parts, bins: Bins, meeting: Meeting):
        nothing = -1, np.zeros((len(bins.cuts), 0), np.uint16), np.zeros(0), np.zeros(0, bool)
        numbers, values, rest, known = zip(*(parts or [nothing]))
        self.values, self.rest, self.known = np.concatenate(values, axis=1), np.concatenate(rest), np.concatenate(known)
        self.lengths = [(number, len(own)) for number, own in zip(numbers, rest) if len(own)]
        self.bins, self.meeting = bins, meeting
        ends = np.cumsum(bins.sizes)
        owners = (ends - np.array(bins.sizes) / 2) * meeting.n // ends[-1]
        self.inputs = np.flatnonzero(owners == meeting.own).tolist()  # about as many bins for each task

    def _start(self, seed: int, share: float) -> None:
        used = self.known & np.concatenate([np.zeros(0, bool), *(_sampled(number, n, seed, share) for number, n in self.lengths)])
        self.rows, self.others = {0: np.flatnonzero(used)}, np.flatnonzero(~used)

    def _follow(self, tree: Tree) -> None:
        """Sends the rows of nodes that have been split to their children."""
        split = [i for i in self.rows if tree.child[i] != i]
        right = np.unpackbits(tree.left[split], axis=1) == 0
        for i, goes_right in zip(split, right):
            rows, child = self.rows.pop(i), int(tree.child[i])
            at = goes_right.take(self.values[tree.feature[i]].take(rows))
            self.rows[child], self.rows[child + 1] = rows[~at], rows[at]

    def sums(self, tree: Tree, slots: np.ndarray, seed: int, share: float):
        """As of ``BinnedRows``, for a tree that has only grown since the last call, or a new one. Has the first
        input, for the nodes' totals, and the task's own ones; the error comes with a new tree only."""
        unseen = np.zeros(0)
        if not tree.depth:
            self._start(seed, share)
            unseen = self.rest[~self.known]
        self._follow(tree)
        nodes, sizes = np.flatnonzero(slots >= 0), self.bins.sizes
        nodes = nodes[slots[nodes].argsort()]
        rows = [self.rows[i] for i in nodes.tolist()]
        found = _by_bin(self.values, self.rest, np.repeat(np.arange(len(nodes)), [len(r) for r in rows]), np.concatenate(rows), len(nodes), sizes)
        starts = 2 + 2 * len(nodes) * np.cumsum([0, *sizes])
        inputs = sorted({0, *self.inputs})
        spans = [(0, 2), *((int(starts[i]), int(starts[i + 1])) for i in inputs)]
        total = sum(self.meeting.each(np.concatenate([[unseen @ unseen, len(unseen)], *found]), spans))
        return _read_sums(total[2:], inputs, len(nodes), sizes), _error(*total[:2])

    def best(self, splits: np.ndarray) -> np.ndarray:
        """Of each node the best split that a task has found: the highest score, then the first input."""
        best = None
        for found in self.meeting.each(splits):
            found = found.reshape(splits.shape)
            if best is None:
                best = found.copy()
            better = (found[:, 0] > best[:, 0]) | (found[:, 0] == best[:, 0]) & (found[:, 1] < best[:, 1])
            best[better] = found[better]
        return best

    def error(self) -> float:
        unseen = self.rest[~self.known]
        return _error(*sum(self.meeting.each(np.array([unseen @ unseen, len(unseen)]))))

    def add(self, tree: Tree, weight: float) -> None:
        self._follow(tree)
        for node, rows in self.rows.items():
            self.rest[rows] -= weight * tree.value[node]
        self.rest[self.others] -= weight * tree.value.take(tree.node_of(self.values, self.others))


def _boosted(parts, bins: Bins, address: str, block: int, learners, weights, stop):
    """Trees and errors, from the first task. What the trees leave is stored for the next block."""
    meeting = Meeting(BarrierTaskContext.get(), address)
    rows, folder = TaskRows(list(parts), bins, meeting), meeting.folder.rpartition("/")[0]
    if block:
        rows.rest = meeting.read(f"{folder}/rest-{block - 1}-{meeting.own}")
    found = boost(rows, learners, weights, stop)
    meeting.write(f"{folder}/rest-{block}-{meeting.own}", rows.rest)
    if not meeting.own:
        yield found


class BinnedRows:
    """Training and evaluation rows with what the trees so far leave to explain."""

    def __init__(self, train: DataFrame, evaluation: DataFrame | None, categories: dict[int, int], n_inputs: int, max_bins: int, block: int):
        """The frames have the inputs as the vector ``features`` and the label as ``rest``. After each
        ``block`` trees the rows are stored with their new rests."""
        def columns(df, known):
            return df.select(vector_to_array("features").alias("x"), "rest", F.lit(known).alias("known"))

        spark, rows = train.sparkSession, columns(train, True)
        if evaluation is not None:
            rows = rows.unionByName(columns(evaluation, False))

        def packed(batches):
            parts = [(np.stack(b["x"].to_numpy()), b["rest"].to_numpy(), b["known"].to_numpy()) for b in batches if len(b)]
            if parts:
                values, rest, known = (np.concatenate(p) for p in zip(*parts))
                order = np.lexsort((known, rest, *values.T))  # the same rows give the same samples
                yield pd.DataFrame({"x": [values[order].T.tobytes()], "rest": [rest[order].tobytes()], "known": [known[order].tobytes()]})

        def arrays(number, found):
            for r in found:
                yield number, np.frombuffer(r["x"]).reshape(n_inputs, -1), np.frombuffer(r["rest"]), np.frombuffer(r["known"], bool)

        ensure_checkpoint_dir(spark)
        self._shared = shared_dir(spark)
        self.n_parts = max(spark.sparkContext.defaultParallelism, math.ceil(train.count() / PART_ROWS))
        parts = (rows.repartition(self.n_parts, "x", "rest").mapInPandas(packed, "x binary, rest binary, known binary").rdd
                 .mapPartitionsWithIndex(arrays))
        if parts.getNumPartitions() > self.n_parts:
            parts = parts.coalesce(self.n_parts)
        parts = parts.persist(StorageLevel.MEMORY_AND_DISK)
        self.bins, self.inputs = find_bins(parts, categories, n_inputs, max_bins), range(n_inputs)
        self._rows = parts.map(partial(_binned, bins=self.bins)).persist(StorageLevel.MEMORY_AND_DISK)
        self._rows.checkpoint()  # else each pass sends the whole plan of the features to its tasks
        self._rows.count()
        parts.unpersist()
        self._before, self._trees, self._block, self._states = None, [], block, 0
        self._together, self._blocks = self._meeting_place(), 0
        if self._together:
            self._rows.unpersist()  # tasks read them once for many trees

    def _meeting_place(self) -> str | None:
        """A new folder for the tasks of a barrier stage; none if they can't all run at once or Arrow can't open the shared folder."""
        spark, slots = self._rows.ctx, self._rows.ctx.defaultParallelism
        conf = spark.getConf()
        if self.n_parts > slots or conf.get("spark.default.parallelism") or conf.get("spark.dynamicAllocation.enabled", "false") == "true":
            return None
        address = f"{self._shared}/hourcast/boosting-{uuid.uuid4().hex}"
        try:
            files, path = FileSystem.from_uri(address)
            files.create_dir(path)
        except (ArrowException, OSError):
            return None
        return address

    def boost(self, learners: list[TreeLearner], weights: list[float], stop) -> tuple[list[Tree], list[float]]:
        """See ``boost``."""
        if not self._together:
            return boost(self, learners, weights, stop)
        grow = partial(_boosted, bins=self.bins, address=self._together, block=self._blocks, learners=learners, weights=weights, stop=stop)
        self._blocks += 1
        return self._rows.barrier().mapPartitions(grow).collect()[0]

    def sums(self, tree: Tree, slots: np.ndarray, seed: int, share: float) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], float]:
        """By input ``(rows, sums)`` by slot and bin over a share of the training rows, and the error on
        the evaluation rows. ``slots`` has the slot of each node, -1 for none."""
        found = self._rows.mapPartitions(partial(_sums, trees=self._trees, tree=tree, slots=slots, sizes=self.bins.sizes, seed=seed, share=share))
        found = found.treeReduce(np.add, 1 if self.n_parts <= 32 else 2)
        if self._before is not None:
            self._before.unpersist()
            self._before = None
        return _read_sums(found[2:], self.inputs, int(slots.max()) + 1, self.bins.sizes), _error(*found[:2])

    def best(self, splits: np.ndarray) -> np.ndarray:
        """The splits themselves: all inputs were tried."""
        return splits

    def error(self) -> float:
        """Root mean squared error on the evaluation rows."""
        return self.sums(Tree.leaves([0.0], [0], max(self.bins.sizes)), np.zeros(1, np.int64), 0, 0.0)[1]

    def add(self, tree: Tree, weight: float) -> None:
        self._trees = [*self._trees, (tree, weight)]
        if len(self._trees) >= self._block:
            self._before, self._states = self._rows, self._states + 1
            self._rows = self._rows.map(partial(_settled, trees=self._trees)).persist(StorageLevel.MEMORY_AND_DISK)
            if self._states % CHECKPOINT_STATES == 0:
                self._rows.checkpoint()
            self._trees = []

    def close(self) -> None:
        for rows in (self._rows, self._before):
            if rows is not None:
                rows.unpersist()
        if self._together:
            files, path = FileSystem.from_uri(self._together)
            files.delete_dir(path)  # made above


@dataclass(frozen=True)
class TreeLearner:
    """Grows one tree on a share of the rows, each node split by one of a share of the inputs."""

    max_depth: int
    min_rows: int
    feature_share: float
    row_share: float
    seed: int
    max_bins: int

    def grow(self, rows: BinnedRows) -> tuple[Tree, float]:
        """The tree, and the evaluation error of the trees before it."""
        found, error = rows.sums(Tree.leaves([0.0], [0], self.max_bins), np.zeros(1, np.int64), self.seed, self.row_share)
        counts, totals = found[0][0].sum(1), found[0][1].sum(1)
        tree = Tree.leaves(totals / np.maximum(counts, 1), counts, self.max_bins)
        level, random = np.zeros(1, np.int64), np.random.default_rng(self.seed)
        while True:
            split, feature, left, gain, halves = self._splits(found, rows, random)
            if not len(split):
                return tree, error
            parents, first = level[split], len(tree.value)
            tree.feature[parents], tree.left[parents], tree.gain[parents] = feature, left, gain
            tree.child[parents] = first + 2 * np.arange(len(split))
            counts, totals = (h.reshape(-1) for h in halves)
            tree.extend(Tree.leaves(totals / counts, counts, self.max_bins, first))
            if tree.depth == self.max_depth:
                return tree, error
            level = np.arange(first, first + len(counts))
            small = 2 * np.arange(len(split)) + (counts[1::2] < counts[::2])
            slots = np.full(len(tree.value), -1)
            slots[level[small]] = np.arange(len(split))
            summed, _ = rows.sums(tree, slots, self.seed, self.row_share)
            above, found = found, {}
            for i, own in summed.items():
                pair = tuple(np.empty((len(level), own[0].shape[1])) for _ in own)
                for both, part, parent in zip(pair, own, above[i]):
                    both[small], both[small ^ 1] = part, parent[split] - part
                found[i] = pair

    def _splits(self, found, rows, random):
        """Nodes worth a split: their positions, inputs, bins that go left as bits, gains, and the children's ``(rows, sums)``."""
        count, total = found[0][0].sum(1), found[0][1].sum(1)
        n, cuts, every = len(count), rows.bins.cuts, np.arange(len(count))
        plain = total ** 2 / np.maximum(count, 1)
        chosen = random.random((n, len(cuts))).argsort(1).argsort(1) < math.ceil(self.feature_share * len(cuts) - 1e-9)
        splits = np.zeros((n, 6 + -(-self.max_bins // 64)))  # score, input, the halves' rows and sums, bins that go left
        splits[:, 0], left = -np.inf, np.zeros((n, (splits.shape[1] - 6) * 64), bool)
        for i in rows.inputs:
            counts, sums = found[i]
            size = counts.shape[1]
            if size < 2:
                continue
            order = None
            if isinstance(cuts[i], int):  # categories by their mean
                order = np.where(counts > 0, sums / np.maximum(counts, 1), np.inf).argsort(1, kind="stable")
                counts, sums = np.take_along_axis(counts, order, 1), np.take_along_axis(sums, order, 1)
            below, part = counts.cumsum(1)[:, :-1], sums.cumsum(1)[:, :-1]
            above = count[:, None] - below
            score = np.where((below >= self.min_rows) & (above >= self.min_rows),
                             part ** 2 / np.maximum(below, 1) + (total[:, None] - part) ** 2 / np.maximum(above, 1), -np.inf)
            at = score.argmax(1)
            better = np.flatnonzero(chosen[:, i] & (score[every, at] > splits[:, 0]))
            at = at[better]
            own, own_sum = below[better, at], part[better, at]
            splits[better, :6] = np.stack([score[better, at], np.full(len(better), i), own, count[better] - own, own_sum, total[better] - own_sum], 1)
            first = np.arange(size) <= at[:, None]
            if order is not None:
                np.put_along_axis(first, order[better], first.copy(), 1)
            left[better] = False
            left[better, :size] = first
        splits[:, 6:] = np.packbits(left, axis=1).view(float)
        splits = rows.best(splits)
        gain = splits[:, 0] - plain
        split = np.flatnonzero(gain > 1e-9 * (1e-3 + plain))
        splits = splits[split]
        left = np.ascontiguousarray(splits[:, 6:]).view(np.uint8)[:, :-(-self.max_bins // 8)]
        return split, splits[:, 1].astype(int), left, gain[split], splits[:, 2:6].reshape(-1, 2, 2).swapaxes(0, 1)


def mllib_model(spark: SparkSession, trees: list[Tree], weights: list[float], bins: Bins, name: str, prediction: str) -> GBTRegressionModel:
    """The weighted trees as a model of MLlib, by way of its file format."""
    def described(kind: str, uid: str, params: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.regression.{kind}", "timestamp": 0, "sparkVersion": spark.version, "uid": uid,
                           "paramMap": params, "defaultParamMap": {"impurity": "variance"}, **more})

    path = f"{shared_dir(spark)}/hourcast/trees-{uuid.uuid4().hex}"
    sc, params = spark.sparkContext, {"featuresCol": "features", "predictionCol": prediction}
    text = described("GBTRegressionModel", name, params, numFeatures=len(bins.cuts), numTrees=len(trees))
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path + "/metadata")
    each = [(i, described("DecisionTreeRegressionModel", f"dtr_{i}", {}), float(w)) for i, w in enumerate(weights)]
    spark.createDataFrame(each, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(path + "/treesMetadata")
    nodes = sc.parallelize(list(enumerate(trees)), min(len(trees), sc.defaultParallelism)).flatMap(lambda t: t[1].nodes(t[0], bins))
    spark.createDataFrame(nodes, NODE).write.parquet(path + "/data")
    model = GBTRegressionModel.load(path)
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)  # written above
    return model
