"""Language identification with word pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The likelihood
of a word is the sum, over all ways to cut it into pieces, of the product of their
probabilities; a forward pass computes it. A text's language is the one under which its words
are likeliest. The piece probabilities are fitted by expectation maximisation on labelled texts.
"""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.storage import stored

PIECE_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
#: Forward sums are scaled anew after so many letters, so that they stay above the smallest float.
SCALED_LETTERS = 10
UNKNOWN = 1e-9
FITTED_TEXTS_PER_LANGUAGE = 300
FITTING_ROUNDS = 2
UNDETERMINED = "und"
#: Words whose scores a task keeps, about 200 bytes each, and characters of text that it looks at together.
CACHED_WORDS = 300_000
CHARACTERS_AT_ONCE = 1_000_000

_WORDS = re.compile(r"[^\W\d_]+")


def read_vocabulary(tokenizer_dir: str | None = None) -> list[str]:
    """Lower-case pieces of letters of the public vocabulary."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE))
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.removeprefix(WORD_START).isalpha())


def words_of(text: str) -> list[str]:
    """The text's runs of letters, in lower case."""
    found = _WORDS.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    # Fractions, superscripts and the like also count as word characters, but are no letters.
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


class WordScores:
    """Scores of the words seen lately, at most CACHED_WORDS besides those asked for at once.

    There are two halves. Once the newer one is full, it takes the place of the older one, from which
    words that still occur are taken over."""

    def __init__(self, model: "PieceModel"):
        self.model, self.older = model, ({}, None)
        self._clear()

    def _clear(self) -> None:
        self.place, self.scores = {}, np.empty((0, len(self.model.languages)))

    def of(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Each text's scores, summed over its words."""
        if len(self.place) > CACHED_WORDS // 2:
            self.older = self.place, self.scores
            self._clear()
        place, scores = self.older
        new = {w for words in texts for w in words if w not in self.place}
        known = [w for w in new if w in place]
        unknown = list(new.difference(known))
        self.place.update(zip(known + unknown, range(len(self.place), len(self.place) + len(new))))
        self.scores = np.concatenate([self.scores, *([scores[[place[w] for w in known]]] if known else []), self.model.word_scores(unknown)])
        return [self.scores[[self.place[w] for w in words]].sum(0) for words in texts]


class PieceModel:
    """Piece probabilities by language: ``probability[i]`` holds those of ``pieces[i]``."""

    def __init__(self, languages: list[str], pieces: list[str], probability: np.ndarray):
        self.languages = languages
        self.place = {p: i for i, p in enumerate(pieces)}
        self.longest = max(map(len, pieces), default=1)
        # Two more rows: what is no piece has no probability, but a lone letter has a little.
        self.probability = np.vstack([probability.reshape(len(pieces), len(languages)), np.zeros(len(languages)), np.full(len(languages), UNKNOWN)])

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each word's log likelihood under each language."""
        scores, by_length = np.zeros((len(words), len(self.languages))), defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word) + 1].append(i)
        find, nothing = self.place.get, len(self.place)
        for length, owners in by_length.items():
            marked = [WORD_START + words[i] for i in owners]
            forward = np.zeros((length + 1, len(marked), len(self.languages)))
            forward[0] = 1
            for stop in range(1, length + 1):
                first = max(0, stop - self.longest)
                for start in range(first, stop):
                    missing = nothing + (start == stop - 1)
                    found = [find(w[start:stop], missing) for w in marked]
                    forward[stop] += forward[start] * self.probability[found]
                if stop % SCALED_LETTERS == 0:
                    scores[owners] += np.log(forward[stop])
                    forward[first:stop + 1] /= forward[stop].copy()
            scores[owners] += np.log(forward[length])
        return scores


def expected_pieces(word: str, probability: dict[str, float], longest: int) -> dict[str, float]:
    """How often each piece occurs in the word on average over its segmentations.

    Sums over segmentations are kept as logarithms, so the word may be of any length."""
    n = len(word)
    edges = [(i, j, p) for j in range(1, n + 1) for i in range(max(0, j - longest), j) if (p := probability.get(word[i:j], UNKNOWN if j == i + 1 else 0.0))]

    def added(a: float, b: float) -> float:
        high, low = max(a, b), min(a, b)
        return high + math.log1p(math.exp(low - high)) if low > -math.inf else high

    forward, backward = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
    for i, j, p in edges:
        forward[j] = added(forward[j], forward[i] + math.log(p))
    for i, j, p in sorted(edges, key=lambda e: -e[0]):
        backward[i] = added(backward[i], backward[j] + math.log(p))
    found: dict[str, float] = defaultdict(float)
    for i, j, p in edges:
        found[word[i:j]] += p * math.exp(forward[i] + backward[j] - forward[n])
    return found


def _in_portions(texts: pd.Series) -> Iterator[pd.Series]:
    """The texts in order, so many at once that they stay below CHARACTERS_AT_ONCE, or one alone."""
    portion = texts.str.len().fillna(0).cumsum() // CHARACTERS_AT_ONCE
    return (part for _, part in texts.groupby(portion))


def _labelled_words(docs: DataFrame, per_language: int) -> DataFrame:
    """``lang, word, n`` of about ``per_language`` whole texts of each language."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    if not sizes:
        return labelled.select("lang", F.col("text").alias("word"), F.lit(1).alias("n")).limit(0)
    size = F.create_map(*(F.lit(x) for item in sizes.items() for x in item))[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("text"), size) < per_language)
    return (sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
            .where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n")))


def fit(docs: DataFrame, tokenizer_dir: str | None = None, per_language: int = FITTED_TEXTS_PER_LANGUAGE,
        rounds: int = FITTING_ROUNDS) -> PieceModel:
    """Piece probabilities by language from columns ``text`` and ``lang``.

    About ``per_language`` texts of each language are used, chosen by a hash of the text. Rows
    without text or language are left out; without any labelled row the model knows no language."""
    words = stored(_labelled_words(docs, per_language), "labelled-words")
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    vocabulary = read_vocabulary(tokenizer_dir)
    longest = max(map(len, vocabulary))
    model = {lang: dict.fromkeys(vocabulary, 1 / len(vocabulary)) for lang in languages}
    for _ in range(rounds if languages else 0):
        current = docs.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[tuple[str, str], float] = defaultdict(float)
            for batch in batches:
                for lang, word, n in batch[["lang", "word", "n"]].itertuples(index=False):
                    for piece, share in expected_pieces(WORD_START + word, current.value[lang], longest).items():
                        sums[lang, piece] += n * share
            yield pd.DataFrame([(*k, v) for k, v in sums.items()], columns=["lang", "piece", "n"])

        # At most one row for each piece of the vocabulary and each letter, by language.
        sums = words.mapInPandas(expect, "lang string, piece string, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        for lang, own in sums.groupby("lang"):
            counts = dict(zip(own["piece"], own["n"]))
            total = sum(counts.get(p, 0.0) + 0.1 for p in vocabulary)
            model[lang] = {p: (counts.get(p, 0.0) + 0.1) / total for p in vocabulary}
    return PieceModel(languages, vocabulary, np.array([[model[lang][p] for lang in languages] for p in vocabulary]))


def identify_language(docs: DataFrame, model: PieceModel, out: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with columns ``out`` and ``score``: the likeliest language of the whole text and
    its probability if all languages are equally common.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the
    model knows no language. Ties go to the first language by name. Existing columns of these
    names are replaced; all others and repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang:string,score:double>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, cache = shared.value, WordScores(shared.value)
        for batch in batches:
            found = []
            for texts in _in_portions(batch):
                words = [words_of(t) if t and model.languages else [] for t in texts]
                for own, total in zip(words, cache.of(words)):
                    if own:
                        top = int(total.argmax())
                        found.append((model.languages[top], float(1 / np.exp(total - total[top]).sum())))
                    else:
                        found.append((UNDETERMINED, 0.0))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return (docs.withColumn("_found", identify.asNondeterministic()(F.col("text")))
            .withColumns({out: F.col("_found.lang"), score: F.col("_found.score")}).drop("_found"))


def held_out() -> Column:
    """Whether a document is kept from fitting: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
