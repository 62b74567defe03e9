import random
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from hourcast.models.boosting import BinnedRows, Bins, Meeting, TaskRows, TreeLearner, mllib_model

CATEGORIES = 5


def plain_tree(rows, depth, least):
    """Leaf means by row of a tree that tries every split."""
    mean = sum(y for _, y in rows) / len(rows)
    by_mean = sorted(range(CATEGORIES), key=lambda c: (lambda own: sum(own) / len(own) if own else 1e9)([y for x, y in rows if x[0] == c]))
    sides = [lambda x, cut=cut: x[0] in by_mean[:cut] for cut in range(1, CATEGORIES)]
    sides += [lambda x, i=i, cut=cut: x[i] <= cut for i in (1, 2) for cut in sorted({x[i] for x, _ in rows})]
    best, halves = len(rows) * mean ** 2 + 1e-6, None
    for left in sides if depth else []:
        pair = [[r for r in rows if left(r[0]) == side] for side in (True, False)]
        if min(map(len, pair)) >= least and (score := sum(sum(y for _, y in p) ** 2 / len(p) for p in pair)) > best:
            best, halves = score, pair
    return {r: mean for r in rows} if halves is None else plain_tree(halves[0], depth - 1, least) | plain_tree(halves[1], depth - 1, least)


def test_a_tree_has_the_best_splits_after_one_pass_a_level(spark, monkeypatch):
    rng = random.Random(4)
    rows = [((rng.randrange(CATEGORIES), rng.randrange(12), rng.random()), rng.random()) for _ in range(400)]
    rows = [(x, y + 3 * (x[0] in (1, 4)) + x[1] * (x[2] > 0.4)) for x, y in rows]
    frame = spark.createDataFrame([(Vectors.dense(x), y) for x, y in rows], ["features", "rest"])
    binned, passes, sums = BinnedRows(frame, frame, {0: CATEGORIES}, 3, 500, 2), [], BinnedRows.sums
    monkeypatch.setattr(BinnedRows, "sums", lambda self, *a: passes.append(1) or sums(self, *a))
    learner = TreeLearner(max_depth=3, min_rows=9, feature_share=1.0, row_share=1.0, seed=1, max_bins=max(binned.bins.sizes))
    tree, before = learner.grow(binned)
    assert len(passes) == 3 and before == pytest.approx((sum(y * y for _, y in rows) / len(rows)) ** 0.5)
    binned.add(tree, 1.0)
    want = plain_tree(rows, 3, 9)
    assert binned.error() == pytest.approx((sum((y - want[x, y]) ** 2 for x, y in rows) / len(rows)) ** 0.5)
    model = mllib_model(spark, [tree], [1.0], binned.bins, "GBTRegressor_test", "found")
    for r in model.transform(frame).collect():
        assert r.found == pytest.approx(want[(int(r.features[0]), int(r.features[1]), r.features[2]), r.rest])
    binned.close()


def test_many_trees_take_one_job(spark):
    rng = random.Random(5)
    rows = [(Vectors.dense(rng.randrange(CATEGORIES), rng.random()), 4.0 * rng.random()) for _ in range(600)]
    frame = spark.createDataFrame(rows, ["features", "rest"])
    learners = [TreeLearner(max_depth=3, min_rows=5, feature_share=1.0, row_share=0.8, seed=i, max_bins=500) for i in range(6)]

    def grown(each_level: bool):
        binned, group = BinnedRows(frame, frame, {0: CATEGORIES}, 2, 500, 2), f"levels-{each_level}"
        if each_level:
            meeting_place = binned._together
            binned._together = None
        spark.sparkContext.setJobGroup(group, "trees")
        found = [binned.boost(learners[i:i + 3], [0.5] * 3, lambda errors: False) for i in (0, 3)]
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        if each_level:
            binned._together = meeting_place
        binned.close()
        return [t.value.tolist() for trees, _ in found for t in trees], [e for _, errors in found for e in errors], jobs

    (trees, errors, jobs), (plain, plain_errors, _) = grown(False), grown(True)
    assert jobs == 2 and len(trees) == 6
    assert all(a == pytest.approx(b) for a, b in zip(trees, plain, strict=True)) and errors == pytest.approx(plain_errors)


def test_each_task_searches_its_own_inputs(scratch):
    rng = np.random.default_rng(6)
    bins = Bins([7, np.arange(9.0), np.arange(20.0), np.arange(4.0), np.arange(15.0)])
    values = np.stack([rng.integers(0, size, 3000) for size in bins.sizes]).astype(np.uint16)
    rest, known = values[2] * (values[0] % 3) + rng.random(3000), rng.random(3000) < 0.9
    learner = TreeLearner(max_depth=5, min_rows=5, feature_share=0.8, row_share=1.0, seed=3, max_bins=21)

    def grown(tasks: int):
        def task(i: int):
            context = SimpleNamespace(partitionId=lambda: i, getTaskInfos=lambda: [None] * tasks, allGather=lambda _: [f"of-{tasks}"] * tasks)
            own = slice(i * 3000 // tasks, (i + 1) * 3000 // tasks)
            rows = TaskRows([(i, values[:, own], rest[own], known[own])], bins, Meeting(context, f"file://{scratch}"))
            tree, _ = learner.grow(rows)
            rows.add(tree, 0.5)
            return rows.inputs, tree, rows.error()

        with ThreadPoolExecutor(tasks) as pool:
            return list(pool.map(task, range(tasks)))

    (inputs, alone, error), = grown(1)
    together = grown(3)
    assert inputs == sorted(i for own, *_ in together for i in own) == [0, 1, 2, 3, 4]
    assert all(len(own) < 5 for own, *_ in together) and len(alone.value) > 20
    for _, tree, other in together:
        assert tree.child.tolist() == alone.child.tolist() and tree.value == pytest.approx(alone.value) and other == pytest.approx(error)
