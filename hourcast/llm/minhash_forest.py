"""Join of near-equal texts by the Jaccard similarity of their word shingles.

Each text has a short signature of least hashes for each tree of a forest. Two texts meet in a
tree if their signatures begin alike, which is likelier the more alike they are. The join starts
with long beginnings, which few pairs share, and shortens them until a pair at the least similarity
meets almost surely, whatever else the corpus holds. Every pair that meets is checked on all its shingles.

Groups that meet are handled in blocks of bounded size. A block returns a row per text, with its
number of links and one link into the tree that spans the block's linked texts, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.storage import stored

SHINGLE_WORDS = 5
SIMILAR = 0.8
TREES = 12
#: Lengths of signature beginnings, all used, in this order. The last finds a pair at SIMILAR with probability 0.9998.
DEPTHS = (5, 3)
BLOCK_TEXTS = 256
#: Pairs whose signatures agree less are further below SIMILAR than five standard deviations.
LEAST_AGREEMENT = SIMILAR - 5 * (SIMILAR * (1 - SIMILAR) / (TREES * DEPTHS[0])) ** 0.5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SEEDS = np.random.default_rng(3).integers(1, 2**63, TREES * DEPTHS[0], dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Powers for texts of up to so many bytes are kept for the next text.
KEPT_BYTES = 1 << 18
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each."""
    if size <= len(_powers[0]):
        return _powers
    found = []
    for base in (_BASE, _INVERSE):
        steps = np.full(max(size, min(2 * size, KEPT_BYTES)), base)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    if size <= KEPT_BYTES:
        _powers[:] = found
    return found


def shingles(text: str) -> np.ndarray:
    """Hashes of the text's runs of five words, without repeats. Words are parted by blanks and
    compared in lower case; a text of fewer words is one shingle, a text without words has none."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    inside = np.concatenate([[False], data > 32, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers_up_to(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data.astype(np.uint64) * powers[:len(data)], dtype=np.uint64)])
    words = _mixed((sums[stops] - sums[starts]) * inverses[starts])
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        total = total * _BASE + words[i:i + n]
    return np.unique(_mixed(total))


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each seed, the upper half of the least hash."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[i:i + 4096] * _SEEDS[:, None]).min(1))
    return (least >> np.uint64(32)).astype("<u4")


def signatures_of(texts: DataFrame) -> DataFrame:
    """``text_key, copies, shingles, signature`` for each of the different ``texts`` (``text_key, copies,
    text``) that has words.

    Shingles keep 32 bits of their hash, which leaves similarities exact to about a millionth."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, copies, h.astype("<u4").tobytes(), signature(h).tobytes())
                    for key, copies, text in batch.itertuples(index=False, name=None) if len(h := shingles(text))]
            yield pd.DataFrame(rows, columns=["text_key", "copies", "shingles", "signature"])

    return texts.select("text_key", "copies", "text").mapInPandas(sign, "text_key long, copies long, shingles binary, signature binary")


def signed_texts(docs: DataFrame) -> DataFrame:
    """A row per different text with words: ``text_key, copies, shingles, signature``."""
    return signatures_of(docs.where(F.col("text").isNotNull()).groupBy(F.xxhash64("text").alias("text_key"))
                         .agg(F.count("*").alias("copies"), F.first("text").alias("text")))


def _meeting(texts: DataFrame, depth: int, done: DataFrame | None) -> DataFrame:
    """Groups of texts that meet at ``depth``: ``text_key, tree, bucket, n, same``.

    Of groups with the same members, in several trees or handled before, only one is kept."""
    width = 4 * DEPTHS[0]
    buckets = F.array(*(F.struct(F.lit(t).alias("tree"), F.xxhash64(F.lit(t), F.substring("signature", 1 + t * width, 4 * depth)).alias("bucket"))
                        for t in range(TREES)))
    members = texts.select("text_key", F.inline(buckets))
    groups = (members.groupBy("tree", "bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("text_key")).alias("same")).where("n > 1")
              .groupBy("n", "same").agg(F.min(F.struct("tree", "bucket")).alias("first")))
    if done is not None:
        groups = groups.join(done.select("n", "same").distinct(), ["n", "same"], "left_anti")
    return members.join(groups.select("n", "same", "first.*"), ["tree", "bucket"])


def _check_block(rows: list[tuple], tree: int, depth: int, deeper: int | None, same_part: bool) -> Iterator[tuple]:
    """``text_key, root, links`` of each text that has a link in the block.

    A pair counts in the first tree where it meets, and only if it didn't meet at a greater depth."""
    keys, copies, parts, sets, signatures = zip(*rows)
    size = len(rows)
    signs = np.array([np.frombuffer(s, "<u4") for s in signatures]).reshape(size, TREES, -1)
    sets, parts, copies = [np.frombuffer(s, "<u4") for s in sets], np.array(parts), np.array(copies)
    local = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = np.split(local, np.cumsum([len(s) for s in sets])[:-1])
    held = np.zeros(local.max() + 1, bool)
    root, links = list(range(size)), np.zeros(size, np.int64)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in range(size - 1):
        equal = signs[i + 1:] == signs[i]
        meets = equal[:, :, :depth].all(2)
        wanted = meets[:, tree] & ~meets[:, :tree].any(1) & (equal.mean((1, 2)) >= LEAST_AGREEMENT)
        if deeper:
            wanted &= ~equal[:, :, :deeper].all(2).any(1)
        if not same_part:
            wanted &= parts[i + 1:] != parts[i]
        if not wanted.any():
            continue
        held[sets[i]] = True
        for j in np.flatnonzero(wanted) + i + 1:
            common = np.count_nonzero(held[sets[j]])
            similarity = common / (len(sets[i]) + len(sets[j]) - common)
            if similarity >= SIMILAR:
                links[i] += copies[j]
                links[j] += copies[i]
                a, b = sorted((top(i), top(j)))
                root[b] = a
        held[sets[i]] = False
    for i in np.flatnonzero(links):
        yield keys[i], keys[top(i)], int(links[i])


def _links(texts: DataFrame, meeting: DataFrame, depth: int, deeper: int | None) -> DataFrame:
    """Checks all groups in blocks; a large group is cut into parts, and each two parts share a block."""
    parts = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    own = F.pmod(F.xxhash64("text_key", F.lit(1)), parts).cast("int")
    cut = (meeting.withColumns({"parts": parts, "part": own})
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("text_key", "tree", "bucket", "part", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")))
    block = ["bucket", "tree", "a", "b"]
    columns = [*block, "text_key", "copies", "part", "shingles", "signature"]
    # A block with two parts gets no pair within one part, for those have a block of their own.
    rows = cut.join(texts, "text_key").select(columns).repartition(*block).sortWithinPartitions(*block, "text_key")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        members = (row for batch in batches for row in batch[columns].itertuples(index=False, name=None))
        out = []
        for (_, tree, a, b), group in groupby(members, key=lambda row: row[:4]):
            group = [row[4:] for row in group]
            if len(group) > 1:
                out += _check_block(group, tree, depth, deeper, a == b)
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=["text_key", "root", "links"])
                out = []
        yield pd.DataFrame(out, columns=["text_key", "root", "links"])

    return rows.mapInPandas(check, "text_key long, root long, links long")


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for edges ``u, v``: each linked node with the least node it can reach.

    Links are moved to ever smaller nodes until every node is linked to its root alone."""
    edges = stored(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = stored(small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now


def near_equal_texts(docs: DataFrame) -> DataFrame:
    """``text_key, class_key, n_links`` of each text with a copy or a near-equal text.

    ``text_key`` is ``xxhash64(text)``, ``class_key`` the same for all texts that links connect, and
    ``n_links`` the number of other documents, copies included, at SIMILAR or above."""
    return linked_texts(signed_texts(docs))


def linked_texts(signed: DataFrame) -> DataFrame:
    """What ``near_equal_texts`` returns, from the texts' signatures."""
    texts = stored(signed, "signed-texts", "text_key")
    rounds, done, deeper = [], None, None
    for depth in DEPTHS:
        meeting = stored(_meeting(texts, depth, done), "meeting-texts")
        rounds.append(stored(_links(texts, meeting, depth, deeper), "text-links"))
        done, deeper = (meeting if done is None else done.union(meeting)), depth
    links = reduce(DataFrame.union, rounds)
    roots = components(links.select(F.col("text_key").alias("u"), F.col("root").alias("v")))
    counts = links.select("text_key", "links").union(texts.where("copies > 1").select("text_key", F.col("copies") - 1))
    return (counts.groupBy("text_key").agg(F.sum("links").alias("n_links"))
            .join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
            .select("text_key", F.coalesce("root", "text_key").alias("class_key"), "n_links"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near-equal texts: that of least ``doc_id``, nulls last.

    Rows without words are like no other and all stay. Columns stay as they are.

    Texts are moved once, when copies are brought together. What is left is stored by text, so that
    the classes, which are keys only, come to the texts and not the other way round."""
    has_words = F.coalesce(F.col("text").rlike(r"[^\x00-\x20]"), F.lit(False))
    place = F.struct(F.col("doc_id").isNull(), "doc_id")
    different = stored(docs.where(has_words).groupBy(F.xxhash64("text").alias("text_key"))
                       .agg(F.count("*").alias("copies"), F.min_by(F.struct(*docs.columns), place).alias("row")), "different-texts", "text_key")
    linked = linked_texts(signatures_of(different.select("text_key", "copies", "row.text")))
    classes = stored(linked.select("text_key", "class_key"), "text-classes")
    places = different.select("text_key", F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "text_key").alias("place"))
    first = classes.join(places, "text_key").groupBy("class_key").agg(F.min("place").alias("place")).select("place.text_key")
    dropped = classes.join(first, "text_key", "left_anti")
    return docs.where(~has_words).unionByName(different.join(dropped, "text_key", "left_anti").select("row.*"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class, named by its least ``doc_id``, and number of near-equal documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    found = stored(keys.join(near_equal_texts(docs), "text_key", "left").select("doc_id", "class_key", "n_links"), "document-classes")
    names = found.where("class_key is not null").groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    linked = found.join(names, "class_key").select("doc_id", "class_id", "n_links")
    # Most documents are like no other; a join would bring them all to one task.
    return linked.union(found.where("class_key is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).alias("n_links")))
