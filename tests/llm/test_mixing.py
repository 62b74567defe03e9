from collections import defaultdict

from hourcast.llm.mixing import mix_sources, repeated, source_budgets


def plain_budgets(sources, budget, epochs, weights):
    """Shares are handed out again and again until no child is over its limit."""
    def divide(rows, budget, level):
        if level == 3:
            return {rows[0][:3]: budget}
        children = defaultdict(list)
        for r in rows:
            children[r[level]].append(r)
        most = {c: epochs * sum(r[3] for r in own) for c, own in children.items()}
        weigh = {c: weights.get(level, {}).get(c, 1.0) if level in weights else (most[c] / epochs) ** 0.7 for c in children}
        given, open_ = {}, set(children)
        while open_:
            rate = (budget - sum(given.values())) / sum(weigh[c] for c in open_)
            full = {c for c in open_ if most[c] <= rate * weigh[c]}
            given |= {c: most[c] if full else rate * weigh[c] for c in full or open_}
            open_ -= full or open_
        return {k: v for c, own in children.items() for k, v in divide(own, given[c], level + 1).items()}
    return divide(sources, min(budget, epochs * sum(r[3] for r in sources)), 0)


def test_budgets_equal_plain_division(spark):
    rows = [("a", "x", "1", 10.0), ("a", "x", "2", 500.0), ("a", "y", "1", 70.0), ("b", "x", "3", 5.0), ("b", "z", "1", 900.0), ("c", "x", "1", 3.0)]
    frame = spark.createDataFrame(rows, "_domain string, _language string, _source string, tokens double")
    for budget in (50, 1488, 2500, 10**6):
        for weights in ({}, {0: {"a": 5.0, "c": 3.0}, 2: {}}):
            got = {tuple(r[:3]): r.budget for r in source_budgets(frame, budget, 2, weights, 0.7).select("_domain", "_language", "_source", "budget").collect()}
            expected = plain_budgets(rows, budget, 2, weights)
            assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-6 for k in got)


def test_prefixes_meet_budgets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    weights = {0: {}, 1: {"en": 1, "de": 2, "fr": 1, "es": 1}, 2: {}}
    rows = mix_sources(docs, 2_000_000, weights).select("_domain", "_language", "_source", "_tokens", "_copies").collect()
    taken, largest = defaultdict(float), defaultdict(float)
    for r in rows:
        taken[r[:3]] += r._tokens * r._copies
        largest[r[:3]] = max(largest[r[:3]], r._tokens)
    sizes = defaultdict(float)
    for r in rows:
        sizes[r[:3]] += r._tokens
    expected = plain_budgets([(*k, v) for k, v in sizes.items()], 2_000_000, 4, weights)
    assert len(rows) == docs.count() and all(abs(taken[k] - expected[k]) <= largest[k] / 2 + 1e-3 for k in expected)


def test_odd_rows(spark):
    rows = [(1, None, "en", "s"), (2, "", None, None), (3, "a b c", None, "s"), (3, "a b c", None, "s"), (None, "word " * 30_000, "en", None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, lang string, source string, rows int")
    assert sorted(r._copies for r in mix_sources(docs, exponent=1).collect()) == [0, 0, 1, 1, 1]
    assert repeated(mix_sources(docs, exponent=1), docs.columns).count() == 3
    assert mix_sources(docs.limit(0)).count() == 0 and {r._copies for r in mix_sources(docs, 0).collect()} == {0}
