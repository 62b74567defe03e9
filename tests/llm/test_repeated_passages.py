import random
import re
from collections import Counter

from hourcast.llm.repeated_passages import WINDOW_WORDS, deduplicated_documents, remove_repeats


def brute_force(texts):
    """Kept text, words and removed words of each text, from all windows of all texts."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    runs = Counter(tuple(w[i:i + WINDOW_WORDS]) for w in words for i in range(len(w) - WINDOW_WORDS + 1))
    out = []
    for w in words:
        gone = {k for i in range(len(w) - WINDOW_WORDS + 1) if runs[tuple(w[i:i + WINDOW_WORDS])] > 1 for k in range(i, i + WINDOW_WORDS)}
        out.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(4)
    text = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyzäß") * rng.randint(1, 3) for _ in range(n)]
    passages = [text(n) for n in (34, 35, 36, 50, 51, 90, 200)]
    docs = [None, "", " \n\t", "one", "a " * 34, "b " * 35, "c " * 36, "d " * 300, "e f " * 60, " x " * 40]
    for _ in range(60):
        words = text(rng.randint(0, 120))
        for passage in rng.sample(passages, rng.randint(0, 3)):
            low = rng.randint(0, len(passage) - 20)
            at = rng.randint(0, len(words))
            words[at:at] = passage[low:rng.randint(low + 20, len(passage))] if rng.random() < 0.5 else passage
        docs.append(rng.choice([" ", "\n", "\t  "]).join(words))
    docs += [docs[20], docs[20]]
    rows = [(i if i else None, t, "kept", 7, 1) for i, t in enumerate(docs)] + [(30, docs[30], "kept", 7, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, a string, n_words int, `odd.name` int")
    found = remove_repeats(frame)
    assert found.columns == ["doc_id", "text", "a", "odd.name", "kept_text", "n_words", "n_removed"]
    result = [(r.doc_id, r.kept_text, r.n_words, r.n_removed) for r in found.collect()]
    assert Counter(result) == Counter((r[0], *b) for r, b in zip(rows, brute_force([r[1] for r in rows])))
    assert remove_repeats(frame.limit(0)).count() == 0


def test_whole_table(spark, data_root):
    from hashlib import sha256
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id").collect()
    rows = deduplicated_documents(spark, f"{data_root}/sf0.001").orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(d.doc_id, n, k, sha256(t.encode()).hexdigest()) for d, (t, n, k) in zip(docs, brute_force([d.text for d in docs]))]
    assert any(r.n_removed for r in rows) and not all(r.n_removed for r in rows)
