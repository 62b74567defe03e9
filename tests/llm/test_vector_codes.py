import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from hourcast.llm import vector_codes
from hourcast.llm.vector_codes import BallTree, Codebook, compress, embedding_codes


def brute_force(rows):
    """Codes, errors and codebooks by comparing every part with every entry, in Python integers."""
    kept = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    ids, size = sorted(kept), len(next(iter(kept.values()))) // 4
    points = np.array([[kept[i][p * size:(p + 1) * size] for i in ids] for p in range(4)])
    books = points[:, :256].copy()
    codes = lambda: [((points[p][:, None] - books[p][None]) ** 2).sum(2) for p in range(4)]
    for _ in range(4):
        for p, squares in enumerate(codes()):
            own = squares.argmin(1)
            for e in set(own.tolist()):
                books[p][e] = points[p][own == e].sum(0) // (own == e).sum()
    found = codes()
    return ({i: ("".join(f"{int(s[k].argmin()):02x}" for s in found), int(sum(s[k].min() for s in found))) for k, i in enumerate(ids)}, books)


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1, 1]) * rng.random() ** 3 for _ in range(12)]) for i in range(900)]
    rows[100:400] = [(i, rows[i % 7][1]) for i in range(100, 400)]  # ties and repeated vectors
    rows[5:9] = [(5, None), (6, [None] * 12), (7, [float("nan")] * 12), (8, [float("inf")] * 12)]
    expected, books = brute_force(rows)
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 200)
    frame = spark.createDataFrame([(i, v, None, "x") for i, v in rows], "vec_id long, embedding array<double>, code int, sums string").repartition(5)
    coded, found = compress(frame)
    assert coded.columns == ["vec_id", "sums", "code", "error"]
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected and (found == books).all()
    few, _ = compress(frame.where("vec_id < 5"))
    assert all(r.error == 0 for r in few.collect()) and few.count() == 5
    assert compress(frame.where("vec_id = 5"))[0].count() == 0


def test_large_components_stay_exact():
    points = np.array([[2**27, 5], [2**27 + 1, 5], [-2**27, 0]])
    codes, sums, counts = BallTree.build(points).assign(Codebook(points))
    assert codes.tolist() == [0, 1, 2] and (sums == points).all() and counts.tolist() == [1, 1, 1]


def test_balls_owned_by_one_entry_are_not_searched(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.integers(-10**4, 10**4, (8, 4))
    points = np.repeat(centres, 200, 0) + rng.integers(-20, 20, (1600, 4))
    seen = []
    plain = Codebook.distances
    book, tree = Codebook(centres), BallTree.build(points)
    monkeypatch.setattr(Codebook, "distances", lambda self, p, e: seen.append(len(p)) or plain(self, p, e))
    codes, _, counts = tree.assign(book)
    assert (codes == np.repeat(np.arange(8), 200)).all() and counts.tolist() == [200] * 8 and not seen


def test_whole_table(spark, data_root):
    for folder in ("sf0.01", "odd"):
        table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet")
        rows = table.collect()
        expected, books = brute_force([(r.vec_id, r.embedding) for r in rows])
        found = embedding_codes(spark, f"{data_root}/{folder}").collect()
        labels = {r.vec_id: r.label for r in rows}
        total = {}
        for i, (_, error) in expected.items():
            total[labels[i]] = total.get(labels[i], 0) + error
        digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
        assert sorted(tuple(r) for r in found) == [(i, *expected[i], total[labels[i]], digest) for i in sorted(expected)]
