import random

import numpy as np

from hourcast.llm import rare_features
from hourcast.llm.rare_features import ENTROPIES, WINDOW, add_fingerprint, entropy_ranks, fingerprints, likeness, window_entropies


def test_entropy_classes_equal_a_plain_count():
    data = np.frombuffer(random.Random(5).randbytes(700) + b"a" * 900 + b"abc" * 300, np.uint8)
    got = window_entropies(data)
    assert len(got) == len(data) - WINDOW + 1
    for i in range(0, len(got), 37):
        _, c = np.unique(data[i:i + WINDOW], return_counts=True)
        assert abs(got[i] - (c * np.log2(c)).sum() / (WINDOW * np.log2(WINDOW)) * (ENTROPIES - 1)) <= 1.1


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 9))) for _ in range(words)).encode()


def test_likeness():
    ranks = np.arange(ENTROPIES)
    a, b = prose(1, 3000), prose(2, 3000)
    half = a[:len(a) // 2] + b[:len(a) // 2]
    inner = b[:3000] + a[4000:9000] + b[3000:5000]
    fa, fb, fh, fi, again, empty, short = fingerprints([a, b, half, inner, a, b"", b"ok"], ranks)
    assert fa == again == fingerprints([b"x" * 10, a], ranks)[1]
    assert likeness(fa, again) == 1 and likeness(fa, fb) < 0.1
    assert 0.35 < likeness(fa, fh) < 0.75 and likeness(fa, fi) > 0.15
    assert likeness(empty, empty) == 1 and likeness(empty, fa) == 0 and short and likeness(short, fa) < 0.1


def test_columns(spark):
    texts = [None, "", "short", "a" * 200_000, prose(3, 200).decode(), prose(3, 200).decode()]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    rows = {r.doc_id: r.fingerprint for r in add_fingerprint(docs, entropy_ranks(docs)).collect()}
    assert rows[0] == rows[1] == "" and rows[4] == rows[5] != "" and rows[3]
    assert sorted(entropy_ranks(docs.limit(0))) == list(range(ENTROPIES)) and rare_features.CHUNK_BYTES
