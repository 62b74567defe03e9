"""Document fingerprints from improbable features.

Every window of WINDOW bytes has a Shannon entropy. Counted over all documents, some entropies
are common and others rare; a window is a feature if its entropy is rarer than that of all
windows near it. Which windows are chosen depends on nearby bytes only, so texts that share a
passage share its features. Features go into a chain of Bloom filters, a new one after every
FILTER_FEATURES. Two fingerprints are as alike as their filters overlap beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 64
RADIUS = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
ENTROPIES = 1024
#: Bytes handled at once; longer texts are handled whole.
CHUNK_BYTES = 500_000
LANE = 256

_SCALE = 1024
_CLOGC = np.round(np.arange(WINDOW + 1) * np.log2(np.maximum(1, np.arange(WINDOW + 1))) * _SCALE).astype(np.int64)
_STEP = np.diff(_CLOGC)
_MIX = np.random.default_rng(7).integers(1, 2**63, WINDOW // 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Entropy class of each window, from 0 (highest entropy) to ENTROPIES - 1 (one byte repeated).

    The windows slide along many stretches of the data side by side; whole numbers keep equal
    windows equal wherever they stand."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    lanes = -(-n // LANE)
    padded = np.zeros(lanes * LANE + WINDOW, np.uint8)
    padded[:len(data)] = data
    columns = np.ascontiguousarray(np.lib.stride_tricks.as_strided(padded, (LANE + WINDOW - 1, lanes), (1, LANE)))
    counts, lane = np.zeros(lanes * 256, np.int16), np.arange(lanes) * 256
    total, out = np.zeros(lanes, np.int64), np.empty((LANE, lanes), np.int64)
    for i in range(LANE + WINDOW - 1):
        at = lane + columns[i]
        count = counts[at]
        total += _STEP[count]
        counts[at] = count + 1
        if i >= WINDOW - 1:
            first = i - WINDOW + 1
            out[first] = total
            at = lane + columns[first]
            count = counts[at] - 1
            total -= _STEP[count]
            counts[at] = count
    return out.T.reshape(-1)[:n] * (ENTROPIES - 1) // _CLOGC[-1]


def _chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for t in texts:
        chunk.append(t)
        size += len(t)
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in a row, where each starts, and which windows lie within one text."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    inside = np.zeros(len(data) + 1, np.int64)
    long = sizes >= WINDOW
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, (starts + sizes)[long] - WINDOW + 1, -1)
    return data, starts, np.cumsum(inside)[:max(0, len(data) - WINDOW + 1)] > 0


def entropy_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of each entropy class over all windows of all texts, the rarest first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ENTROPIES, np.int64)
        for batch in batches:
            for texts in _chunks((t or "").encode() for t in batch[text]):
                data, _, inside = _joined(texts)
                total += np.bincount(window_entropies(data)[inside], minlength=ENTROPIES)
        yield pd.DataFrame({"entropy": np.arange(ENTROPIES), "n": total})

    counts = docs.select(text).mapInPandas(count, "entropy int, n long").groupBy("entropy").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(ENTROPIES, np.int64)  # one row per entropy class
    total[counts["entropy"]] = counts["n"]
    ranks = np.empty(ENTROPIES, np.int64)
    ranks[np.argsort(total, kind="stable")] = np.arange(ENTROPIES)
    return ranks


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width - 1`` after it, for a power of two."""
    step = 1
    while step < width:
        values = np.minimum(values, np.concatenate([values[step:], np.full(min(step, len(values)), values.max(initial=0))]))
        step *= 2
    return values


def _hashes(windows: np.ndarray) -> np.ndarray:
    mixed = (windows.view(np.uint64) * _MIX).sum(1, dtype=np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX[0]
    return mixed ^ (mixed >> np.uint64(29))


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[str]:
    """The texts' filters, one after the other in base 64; empty for an empty text."""
    data, starts, inside = _joined(texts)
    outside = np.iinfo(np.int64).max
    nearby = np.zeros(len(inside), np.int64)
    for i in range(8):  # tells apart windows of equal entropy
        nearby = nearby * 31 + data[i:i + len(inside)]
    key = np.where(inside, (ranks[window_entropies(data)] << 32) + (nearby * 2654435761 & 0xFFFFFFFF), outside)
    margin = np.full(RADIUS, outside)
    around = _least(np.concatenate([margin, key, margin]), RADIUS)
    chosen = np.flatnonzero(inside & (key < around[:len(key)]) & (key <= around[RADIUS + 1:RADIUS + 1 + len(key)]))
    hashes = _hashes(data[chosen[:, None] + np.arange(WINDOW)]) if len(chosen) else np.zeros(0, np.uint64)
    owner = np.searchsorted(starts, chosen, "right") - 1
    short = [i for i, t in enumerate(texts) if 0 < len(t) < WINDOW]
    if short:  # a text shorter than a window is one feature
        whole = np.frombuffer(b"".join(texts[i].ljust(WINDOW, b"\0") for i in short), np.uint8).reshape(-1, WINDOW)
        hashes, owner = np.concatenate([hashes, _hashes(whole)]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    features = np.bincount(owner, minlength=len(texts))
    filters = -(-features // FILTER_FEATURES)
    first_filter, first_feature = np.cumsum(filters) - filters, np.cumsum(features) - features
    place = first_filter[owner] + (np.arange(len(owner)) - first_feature[owner]) // FILTER_FEATURES
    bits = np.zeros((filters.sum(), FILTER_BITS), bool)
    for i in range(BITS_PER_FEATURE):
        bits[place, (hashes >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:a + n].tobytes()).decode() for a, n in zip(first_filter, filters)]


def likeness(left: str, right: str) -> float:
    """Overlap of two fingerprints from 0 (chance) to 1 (equal); an empty one is like none but itself."""
    if left == right or not left or not right:
        return float(left == right)
    a, b = (np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BITS // 64) for x in (left, right))
    size_a, size_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    best_a, best_b = np.zeros(len(a)), np.zeros(len(b))
    for i, own in enumerate(a):
        most, chance = np.minimum(size_a[i], size_b), size_a[i] * size_b / FILTER_BITS
        chance = chance + 2 * np.sqrt(chance)
        common = np.bitwise_count(own & b).sum(1, dtype=np.int64)
        overlap = np.where(most > chance, (common - chance) / np.maximum(most - chance, 1e-9), 0).clip(0, 1)
        best_a[i] = overlap.max()
        best_b = np.maximum(best_b, overlap)
    return float((np.average(best_a, weights=size_a) + np.average(best_b, weights=size_b)) / 2)


def add_fingerprint(docs: DataFrame, ranks: np.ndarray, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` in ``out``. Null counts as an empty text,
    equal texts get equal fingerprints, and an existing column ``out`` is replaced."""
    @F.pandas_udf("string")
    def make(texts: pd.Series) -> pd.Series:
        return pd.Series([f for chunk in _chunks((t or "").encode() for t in texts) for f in fingerprints(chunk, ranks)], dtype=object)

    return docs.withColumn(out, make.asNondeterministic()(F.col(text)))


def fingerprint_likeness(left: str, right: str) -> Column:
    """Likeness of two fingerprint columns."""
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x or "", y or "") for x, y in zip(a, b, strict=True)], dtype=float)

    return compare(F.col(left), F.col(right))
