import math

import numpy as np

from hourcast.llm import multiprobe
from hourcast.llm.multiprobe import nearest_embeddings, nearest_vectors


def brute_force(rows, asked):
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for q in asked:
        distance = np.sqrt(((points - points[ids == q][0])**2).sum(1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:10]
        out[q] = [(int(ids[i]), distance[i]) for i in order]
    return out


def test_recall(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()]
    truth = brute_force(rows, [i for i, _ in rows if i % 100 == 0])
    found = {}
    for r in nearest_embeddings(spark, f"{data_root}/sf0.1").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found.keys() == truth.keys() and all(len(v) == 10 for v in found.values())
    assert sum(len({i for i, _ in truth[q]} & set(found[q])) for q in truth) / (10 * len(truth)) > 0.92


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(multiprobe, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(1)
    good = [(i, [float(x) for x in rng.normal(size=4)]) for i in range(20)] + [(i, [1.0, 2.0, 0.0, 0.5]) for i in range(20, 60)]
    bad = [(100, None), (101, [0.0] * 4), (102, [1.0, None, 1.0, 1.0]), (103, [math.nan] * 4), (104, [math.inf, 1.0, 1.0, 1.0]), (105, []), (106, [1.0])]
    frame = spark.createDataFrame([(*r, 1) for r in good + bad + good[:1]], "vec_id long, embedding array<double>, bucket int")
    rows = sorted(nearest_vectors(frame.where("vec_id in (0, 25, 100, 101, 106)"), frame).collect())
    truth = brute_force(good, [0, 25])
    assert [(r.query_id, r.rank, r.vec_id) for r in rows if r.query_id == 25] == [(25, k + 1, i) for k, (i, _) in enumerate(truth[25])]
    assert {r.query_id for r in rows} == {0, 25} and all(r.score == dict(truth[r.query_id]).get(r.vec_id, r.score) for r in rows)
    few = frame.where("vec_id < 5")
    assert nearest_vectors(few, few).count() == 20 and nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0
