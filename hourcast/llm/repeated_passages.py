"""Removal of passages that repeat across a corpus, by seeding and extending.

A passage counts as repeated if it is at least WINDOW_WORDS words long and stands somewhere else
too, in the same document or another. Every window of that length is anchored at its seed: the run
of SEED_WORDS words with the least hash in it. Equal windows have equal seeds at the same place, so
only documents that share a seed are looked at again.

A shared seed is extended both ways, as far as the windows reach that are anchored at it. Where the
whole extension stands elsewhere, all its windows are repeated; copies of a passage agree this way
except near their ends. The remaining extensions, one of each kind, are compared window by window.
The union of all repeated windows is what the maximal repeats cover. Members of a group are counted
and never paired, so a passage may stand in any number of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.heavy_keys import join_counted
from hourcast.llm.storage import stored

WINDOW_WORDS = 35
SEED_WORDS = 16
#: Text bytes hashed at once.
CHUNK_BYTES = 4_000_000
#: Rows that a task gathers before it passes them on.
ROWS_AT_ONCE = 20_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word. Words are parted by blanks, tabs and line ends, and compared as they are."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    hashes, low = np.empty(len(starts), np.uint64), 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + CHUNK_BYTES)))
        first, sizes = starts[low:high], stops[low:high] - starts[low:high]
        places = np.cumsum(sizes) - sizes
        within = np.arange(sizes.sum()) - np.repeat(places, sizes)
        letters = data[within + np.repeat(first, sizes)].astype(np.uint64)
        hashes[low:high] = np.add.reduceat(_mixed((within.astype(np.uint64) << np.uint64(8) | letters) + _ODD), places)
        low = high
    return _mixed(hashes)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, from the two longest runs of 2, 4, 8... words that cover it."""
    runs, covered = words, 1
    while 2 * covered <= size:
        runs = _mixed(runs[:-covered] * _ODD + runs[covered:])
        covered *= 2
    return _mixed(runs[:len(words) - size + 1] * _ODD + runs[size - covered:]) if size > covered else runs


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of SEED_WORDS words, and for each window the place of the least in it."""
    hashes = run_hashes(words, SEED_WORDS)
    width, covered = WINDOW_WORDS - SEED_WORDS + 1, 1
    best = np.arange(len(hashes))

    def lesser(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(hashes[a] <= hashes[b], a, b)

    while 2 * covered <= width:
        best = lesser(best[:-covered], best[covered:])
        covered *= 2
    return hashes, lesser(best[:len(words) - WINDOW_WORDS + 1], best[width - covered:])


def extensions(text: str, wanted: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """``start, seed, extension, windows`` for each place of a wanted seed: the first window
    anchored there, hashes of the seed and of all words its windows reach, and one of each window."""
    words = word_hashes(text)
    hashes, anchors = seeds(words)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    stops = np.append(starts[1:], len(anchors))
    chosen = np.isin(hashes[anchors[starts]].view(np.int64), wanted)
    starts, stops = starts[chosen], stops[chosen]
    windows, blocks = run_hashes(words, WINDOW_WORDS).view(np.int64), run_hashes(words, 32)
    # Two runs of 32 words cover an extension, which has 54 words at most.
    whole = _mixed(_mixed(blocks[starts] * _ODD + blocks[stops + WINDOW_WORDS - 33]) + (stops - starts).astype(np.uint64)).view(np.int64)
    for start, stop, seed, extension in zip(starts.tolist(), stops.tolist(), hashes[anchors[starts]].view(np.int64).tolist(), whole.tolist()):
        yield start, seed, extension, windows[start:stop]


def without_repeats(text: str | None, starts: list[int] | None, windows: list[int] | None) -> tuple[str, int, int]:
    """The words that no repeated window covers, joined by blanks; the number of words; the number
    removed. Bit ``i`` of ``windows[k]`` says whether the window at ``starts[k] + i`` is repeated."""
    words = _WORD.findall(text or "")
    if starts is None or not len(starts):
        return " ".join(words), len(words), 0
    bits = (np.asarray(windows)[:, None] >> np.arange(WINDOW_WORDS - SEED_WORDS + 1)) & 1
    found = (np.asarray(starts)[:, None] + np.arange(bits.shape[1]))[bits == 1]
    change = np.zeros(len(words) + WINDOW_WORDS + 1, np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + WINDOW_WORDS, -1)
    covered = np.cumsum(change)[:len(words)] > 0
    return " ".join(w for w, c in zip(words, covered.tolist()) if not c), len(words), int(covered.sum())


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    out = []
    for row in rows:
        out.append(row)
        if len(out) >= ROWS_AT_ONCE:
            yield pd.DataFrame(out, columns=columns)
            out = []
    yield pd.DataFrame(out, columns=columns)


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``a, b, starts, windows`` for each text with repeated windows, from rows ``a, b, text`` that
    two numbers name. The lists are as :func:`without_repeats` takes them."""
    def seeds_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for batch in batches:
                for a, b, text in batch[["a", "b", "text"]].itertuples(index=False, name=None):
                    words = word_hashes(text)
                    if len(words) >= WINDOW_WORDS:
                        hashes, anchors = seeds(words)
                        found, n = np.unique(hashes[np.unique(anchors)].view(np.int64), return_counts=True)
                        yield from ((a, b, s, k) for s, k in zip(found.tolist(), n.tolist()))
        return _frames(rows(), ["a", "b", "seed", "k"])

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for batch in batches:
                for a, b, text, wanted in batch[["a", "b", "text", "seeds"]].itertuples(index=False, name=None):
                    yield from ((a, b, *e) for e in extensions(text, wanted))
        return _frames(rows(), ["a", "b", "start", "seed", "extension", "windows"])

    texts = texts.where(F.col("text").isNotNull())
    places = stored(texts.mapInPandas(seeds_of, "a long, b long, seed long, k int"), "seeds")
    shared = stored(places.groupBy("seed").agg(F.sum("k").alias("k"), F.count("*").alias("n")).where("k > 1"), "shared-seeds")
    wanted = join_counted(places.select("a", "b", "seed"), shared.select("seed", "n"), ["seed"], "left_semi")
    extended = stored(texts.join(wanted.groupBy("a", "b").agg(F.collect_set("seed").alias("seeds")), ["a", "b"])
                      .mapInPandas(extend, "a long, b long, start int, seed long, extension long, windows array<long>"), "extensions")

    key = ["seed", "extension"]
    kinds = stored(extended.groupBy(key).agg(F.count("*").alias("n"), F.first(F.struct("a", "b", "start", "windows")).alias("one")), "extension-kinds")
    everywhere = join_counted(extended.select(*key, "a", "b", "start", F.expr("shiftleft(1, size(windows)) - 1").alias("windows")),
                              kinds.where("n > 1").select(*key, "n"), key, "left_semi").drop(*key)

    windows = stored(kinds.select("seed", "n", "one.a", "one.b", "one.start", F.posexplode("one.windows").alias("i", "window")), "windows")
    repeated = stored(windows.groupBy("seed", "window").agg(F.sum("n").alias("places"), F.count("*").alias("n")).where("places > 1 and n > 1"), "repeated-windows")
    partly = (join_counted(windows.where("n = 1").drop("n"), repeated.select("seed", "window", "n"), ["seed", "window"], "left_semi")
              .groupBy("a", "b", "start").agg(F.bit_or(F.expr("shiftleft(1, i)")).alias("windows")))
    found = everywhere.unionByName(partly)
    return found.groupBy("a", "b").agg(F.collect_list(F.struct("start", "windows")).alias("found")).select(
        "a", "b", F.col("found.start").alias("starts"), F.col("found.windows").alias("windows"))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``: the words outside all repeated
    passages, joined by blanks, how many words there were, and how many were removed.

    A null text has no words. Of rows with equal texts, repeated rows included, none is kept as the
    original: their passages of WINDOW_WORDS words and more go from all of them. Other columns and all
    rows stay; existing columns of the new names are replaced."""
    rest = [c for c in docs.columns if c not in ("kept_text", "n_words", "n_removed")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("row"), F.col(f"`{text}`").alias("text"))
    # Two hashes name a row; equal rows share a name and a result.
    rows = rows.withColumns({"a": F.xxhash64(F.lit(1), *(F.col(f"row.`{c}`") for c, t in docs.dtypes if c in rest and c != text and "map<" not in t)),
                             "b": F.xxhash64("text")})

    @F.pandas_udf("struct<kept_text:string,n_words:long,n_removed:long>")
    def remove(texts: pd.Series, starts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_repeats(*row) for row in zip(texts, starts, windows)], columns=["kept_text", "n_words", "n_removed"])

    joined = rows.join(repeated_windows(rows.select("a", "b", "text")), ["a", "b"], "left")
    return joined.withColumn("result", remove(F.col("text"), "starts", "windows")).select("row.*", "result.*")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words, number removed as repeated, and digest of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
