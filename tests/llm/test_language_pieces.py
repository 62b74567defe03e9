import math

from fractions import Fraction

import numpy as np
import pandas as pd

from hourcast.llm import language_pieces
from hourcast.llm.language_pieces import PieceModel, WORD_START, document_languages, expected_pieces, fit, identify_language, read_vocabulary


def segmentations(word):
    if not word:
        yield []
    for i in range(1, len(word) + 1):
        for rest in segmentations(word[i:]):
            yield [word[:i], *rest]


def test_sums_equal_all_segmentations():
    p = {WORD_START: .1, WORD_START + "a": .2, "a": .3, "b": .1, "ab": .2, "ba": .05}
    model = PieceModel(["x"], list(p), np.array(list(p.values())))
    ways = [(math.prod(p[s] for s in cut), cut) for cut in segmentations(WORD_START + "abab") if all(s in p for s in cut)]
    total = sum(w for w, _ in ways)
    assert math.isclose(model.word_scores(["abab"])[0, 0], math.log(total))
    expected = expected_pieces(WORD_START + "abab", p, 2)
    for piece in p:
        assert math.isclose(expected.get(piece, 0), sum(w * cut.count(piece) for w, cut in ways) / total, abs_tol=1e-6)


def test_long_words_and_long_pieces_count_whole():
    assert max(map(len, read_vocabulary())) > 12
    p = {WORD_START: .1, "a": .01, "b": .02, "ab": .003, "abababababab": .0004}
    word = "ab" * 300
    exact = [Fraction(1)] + [Fraction(0)] * 601
    for stop in range(1, 602):
        exact[stop] = sum(exact[stop - len(k)] * Fraction(v) for k, v in p.items() if (WORD_START + word)[:stop].endswith(k))
    model = PieceModel(["x"], list(p), np.array(list(p.values())))
    total = math.log(exact[-1].numerator) - math.log(exact[-1].denominator)
    assert math.isclose(model.word_scores([word])[0, 0], total, rel_tol=1e-12)
    pieces = expected_pieces(WORD_START + word, p, 12)
    assert math.isclose(sum(len(k) * v for k, v in pieces.items()), 601, rel_tol=1e-9)


def test_cache_keeps_its_bound_and_its_scores(monkeypatch):
    monkeypatch.setattr(language_pieces, "CACHED_WORDS", 40)
    p = {WORD_START: .1, "a": .01, "b": .02, "c": .03, "ab": .003}
    model = PieceModel(["x"], list(p), np.array(list(p.values())))
    cache, asked, plain = language_pieces.WordScores(model), [], model.word_scores
    model.word_scores = lambda words: asked.extend(words) or plain(words)
    for i in range(60):
        words = ["ab", f"{i:b}".replace("0", "a").replace("1", "b"), "c" * i]
        assert np.allclose(cache.of([words, []]), [plain(words).sum(0), [0.0]])
        assert len(cache.place) + len(cache.older[0]) <= 40 + 3 + 3
    assert asked.count("ab") == 1


def test_texts_are_taken_in_bounded_portions(monkeypatch):
    monkeypatch.setattr(language_pieces, "CHARACTERS_AT_ONCE", 100)
    texts = pd.Series(["x" * n for n in (30, 60, 0, 20, 500, 99, 1)] + [None])
    portions = list(language_pieces._in_portions(texts))
    assert pd.concat(portions).equals(texts) and all(p.str.len().sum() < 200 or len(p) == 1 for p in portions)


def test_held_out_accuracy(spark, data_root):
    pred = document_languages(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = pred.join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_odd_rows(spark):
    # Made-up sentences.
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("the", None), ("12 34", "en"), ("", "de"), ("z" * 20_000, None), ("² ½", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "text string, lang string, score double")
    got = identify_language(docs, fit(docs)).collect()
    assert [r.lang_pred for r in got[:6]] == ["en", "de", "und", "en", "und", "und"] and got[7].lang_pred == "und" and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in identify_language(docs, fit(docs.limit(0))).collect()} == {"und"}
