import contextlib
import io
import random
import re

from hourcast.llm import minhash_forest
from hourcast.llm.minhash_forest import SIMILAR, components, document_classes, near_equal_texts, one_of_each, shingles


def word_runs(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    """Links of each row, by comparing all pairs."""
    runs = [word_runs(t or "") for _, t in docs]
    near = [{j for j, b in enumerate(runs) if j != i and a and len(a & b) >= SIMILAR * len(a | b)} for i, a in enumerate(runs)]
    names = list(range(len(docs)))
    for _ in docs:
        names = [min([names[i], *(names[j] for j in near[i])]) for i in range(len(docs))]
    return [len(n) for n in near], names


def made_up_docs(seed=1):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(3))
    texts = [None, "", " \n", "one", "one", "One", "one two", "z " * 20_000]
    for size in (6, 30, 200):
        for _ in range(4):
            text = [word() for _ in range(size)]
            for _ in range(9):
                changed = list(text)
                for _ in range(rng.randint(0, max(1, size // 40))):
                    changed[rng.randrange(size)] = word()
                texts.append(" ".join(changed))
    return [(i, t) for i, t in enumerate(texts)]


def test_shingles():
    assert len(shingles("a b c d e f a b c d e")) == len(word_runs("a b c d e f a b c d e"))
    assert set(shingles("x a b c d e")) & set(shingles("A  b\nc d e y")) and len(shingles("")) == 0


def test_links_equal_brute_force(spark, monkeypatch):
    docs = made_up_docs()
    links, names = brute_force(docs)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_links int")
    for block in (256, 4):
        monkeypatch.setattr(minhash_forest, "BLOCK_TEXTS", block)
        from pyspark.sql import functions as F
        found = {r.doc_id: r for r in frame.select("doc_id", F.xxhash64("text").alias("text_key")).join(near_equal_texts(frame), "text_key").collect()}
        assert [found[i].n_links if i in found else 0 for i, _ in docs if i > 2] == links[3:]
        groups = {}
        for i, _ in docs:
            groups.setdefault(found[i].class_key if i in found else ("own", i), set()).add(names[i])
        assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(names))
    kept = one_of_each(frame)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(names))
    assert one_of_each(frame.limit(0)).count() == 0


def test_kept_rows_are_whole_and_the_first_of_their_class(spark):
    """Made-up rows with repeated and missing ids."""
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(None, "a", long), (7, "b", long), (3, "c", long + " end"), (3, "c", long + " end"), (None, "d", "alone"), (None, "d", "alone"),
            (1, "e", None), (1, "e", None), (2, "f", "\t \n"), (5, "g", "\u00e9")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[i] for i in (2, 4, 6, 7, 8, 9)]))


def test_classes_come_to_the_texts(spark):
    """Classes too many to broadcast don't make the texts move again."""
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(40)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            one_of_each(docs).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", out.getvalue())
    assert moved and not any(re.search(r"\b(text|row)#", columns) for columns in moved)


def test_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "u long, v long")
    assert {(r.node, r.root) for r in components(edges).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_whole_table(spark, data_root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id").collect()]
    links, names = brute_force(docs)
    rows = document_classes(spark, f"{data_root}/sf0.001").orderBy("doc_id").collect()
    assert [(r.class_id, r.n_links) for r in rows] == [(docs[n][0], k) for n, k in zip(names, links)]


def test_large_group_hides_no_pair(spark):
    """A pair at the least similarity that only meets at the last depth, beside many pairs that are easy to find."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    first, last = minhash_forest.DEPTHS[0], minhash_forest.DEPTHS[-1]
    while True:
        base = [word() for _ in range(94)]
        pair = [" ".join([*base, *(word() for _ in range(11))]) for _ in range(2)]
        a, b = (word_runs(t) for t in pair)
        equal = (minhash_forest.signature(shingles(pair[0])) == minhash_forest.signature(shingles(pair[1]))).reshape(-1, first)
        if len(a & b) >= SIMILAR * len(a | b) and not equal.all(1).any() and equal[:, :last].all(1).any():
            break
    common = [word() for _ in range(400)]
    group = [" ".join([*common, word()]) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(pair + group)), "doc_id long, text string")
    assert sorted(r.n_links for r in near_equal_texts(docs).collect()) == [1, 1] + [59] * 60
