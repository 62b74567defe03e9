"""Compression of vectors to a few bytes by product quantisation, with metric trees.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in
its codebook. Codebooks are fitted in rounds: assign every part to its nearest entry, then move
each entry to the mean of its parts. All arithmetic is on whole numbers, so the result depends
neither on the order of rows nor on how they are spread.

The parts of a block of vectors lie in a tree of balls, built once from the middle out: anchors
take the points nearest to them, then anchors are joined pair by pair up to the root and split
further down to the leaves. Each ball keeps the sum and number of its points. In every round the
entries that can be nearest to some point of a ball are handed down to its children and become
fewer; once one is left, it owns the whole ball, and the ball's sum is added without looking at
its points.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourcast.llm.heavy_keys import join_counted
from hourcast.llm.storage import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are kept as whole multiples of one in SCALE.
SCALE = 1024
BLOCK_ROWS = 4096
LEAF_POINTS = 24


class BallTree:
    """Balls over the rows of ``points``, which are kept in tree order.

    Ball ``i`` holds points ``first[i]`` to ``last[i]``, and its children are ``left[i]`` and
    ``right[i]`` (-1 in a leaf). ``order`` gives the points' places in the input."""

    FIELDS = ("order", "points", "first", "last", "left", "right", "sums", "radius")

    def __init__(self, **fields: np.ndarray):
        for name in self.FIELDS:
            setattr(self, name, fields[name])

    @classmethod
    def build(cls, points: np.ndarray) -> "BallTree":
        order, balls = [], []  # balls: first, last, left, right

        def leaf(members: np.ndarray) -> int:
            order.extend(members.tolist())
            balls.append((len(order) - len(members), len(order), -1, -1))
            return len(balls) - 1

        def grow(members: np.ndarray) -> int:
            owner, anchors = _anchors(points[members]) if len(members) > LEAF_POINTS else (None, members[:1])
            if len(anchors) == 1:
                return leaf(members)
            groups = [members[owner == a] for a in range(len(anchors))]

            def lay(joined) -> int:
                if isinstance(joined, int):
                    return grow(groups[joined])
                left, right = lay(joined[0]), lay(joined[1])
                balls.append((balls[left][0], balls[right][1], left, right))
                return len(balls) - 1

            return lay(_joined_anchors(points[members][anchors], [points[g] for g in groups]))

        grow(np.arange(len(points)))
        first, last, left, right = np.array(balls, np.int64).T
        ordered = points[order]
        running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(ordered, 0)])
        sums = running[last] - running[first]
        middle = sums / (last - first)[:, None]
        radius = np.array([np.sqrt(((ordered[a:b] - m) ** 2).sum(1).max()) for a, b, m in zip(first, last, middle)])
        return cls(order=np.array(order), points=ordered, first=first, last=last, left=left, right=right, sums=sums, radius=radius)

    def assign(self, book: "Codebook") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of each point in input order, and each entry's sum and number of points."""
        codes = np.empty(len(self.points), np.int64)
        sums, counts = np.zeros_like(book.entries), np.zeros(len(book.entries), np.int64)
        middles = self.sums / (self.last - self.first)[:, None]
        todo = [(len(self.first) - 1, book.different)]
        while todo:
            ball, entries = todo.pop()
            first, last = self.first[ball], self.last[ball]
            entries = book.possible(entries, middles[ball], self.radius[ball])
            if len(entries) == 1:
                codes[first:last] = entries[0]
                sums[entries[0]] += self.sums[ball]
                counts[entries[0]] += last - first
            elif self.left[ball] >= 0:
                todo += [(self.left[ball], entries), (self.right[ball], entries)]
            else:
                own = entries[book.distances(self.points[first:last], entries).argmin(1)]
                codes[first:last] = own
                np.add.at(sums, own, self.points[first:last])
                np.add.at(counts, own, 1)
        placed = np.empty_like(codes)
        placed[self.order] = codes
        return placed, sums, counts

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self.FIELDS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "BallTree":
        return cls(**np.load(io.BytesIO(data)))


def _anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """About as many anchors as the square root of the points, and each point's anchor.

    The next anchor is the point farthest from its own. It takes the points that are nearer to it;
    those less than half as far from their anchor as the anchors are apart need no look."""
    anchors, owner = [0], np.zeros(len(points), np.int64)
    distance = np.sqrt(((points - points[0]) ** 2).sum(1))
    while len(anchors) ** 2 < len(points) and distance.max() > 0:
        new = int(distance.argmax())
        apart = np.sqrt(((points[anchors] - points[new]) ** 2).sum(1))
        near = np.flatnonzero(2 * distance >= apart[owner])
        to_new = np.sqrt(((points[near] - points[new]) ** 2).sum(1))
        taken = near[to_new < distance[near]]
        owner[taken], distance[taken] = len(anchors), to_new[to_new < distance[near]]
        anchors.append(new)
    return owner, np.array(anchors)


def _joined_anchors(anchors: np.ndarray, groups: list[np.ndarray]):
    """The anchors' numbers nested in pairs, joined so that each new ball is as small as can be."""
    middles = anchors.astype(float)
    radius = np.array([np.sqrt(((g - a) ** 2).sum(1).max()) for a, g in zip(anchors, groups)])
    joined: list = list(range(len(anchors)))
    apart = np.sqrt(((middles[:, None] - middles[None]) ** 2).sum(2))
    # A ball around two others reaches from the far side of one to the far side of the other.
    size = np.maximum((apart + radius[:, None] + radius[None]) / 2, np.maximum(radius[:, None], radius[None]))
    np.fill_diagonal(size, np.inf)
    for _ in range(len(anchors) - 1):
        a, b = divmod(int(size.argmin()), len(anchors))
        reach = size[a, b]
        toward = 0.0 if apart[a, b] == 0 else min(1.0, max(0.0, (reach - radius[a]) / apart[a, b]))
        joined[a] = (joined[a], joined[b])
        middles[a], radius[a] = middles[a] + toward * (middles[b] - middles[a]), reach
        size[b], size[:, b] = np.inf, np.inf
        apart[a] = apart[:, a] = np.sqrt(((middles - middles[a]) ** 2).sum(1))
        alive = np.isfinite(size[a])
        size[a, alive] = size[alive, a] = np.maximum((apart[a, alive] + radius[a] + radius[alive]) / 2, np.maximum(radius[a], radius[alive]))
    return joined[a] if len(anchors) > 1 else 0


class Codebook:
    """The entries of one part, as whole numbers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # Of equal entries only the first is ever used.
        self.different = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        self.apart = np.sqrt(((entries[:, None] - entries[None]) ** 2).sum(2))

    def distances(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Squared distances less each point's own square: whole numbers, exact in the float type chosen."""
        chosen = self.entries[entries]
        largest = max(1, int(np.abs(points).max(initial=0)), int(np.abs(chosen).max(initial=0)))
        exact = float if 4 * largest ** 2 * points.shape[1] < 2**53 else np.longdouble
        chosen = chosen.astype(exact)
        return (chosen ** 2).sum(1) - 2 * points.astype(exact) @ chosen.T

    def possible(self, entries: np.ndarray, middle: np.ndarray, radius: float) -> np.ndarray:
        """The entries that may be nearest to a point within ``radius`` of ``middle``."""
        if len(entries) == 1:
            return entries
        squares = ((self.entries[entries] - middle) ** 2).sum(1)
        best = int(squares.argmin())
        slack = 1e-9 * (1 + squares + radius ** 2)
        return entries[squares - squares[best] <= 2 * radius * self.apart[entries[best], entries] + slack]


def _blocks(vectors: DataFrame, vector: str) -> DataFrame:
    """A row per block of vectors: one tree for each part, and all other columns as lists."""
    others = [f for f in vectors.schema if f.name != vector]
    schema = T.StructType([T.StructField("_trees", T.ArrayType(T.BinaryType())),
                           *(T.StructField(f.name, T.ArrayType(f.dataType)) for f in others)])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(low, BLOCK_ROWS)
                column = batch.column(vector)
                points = column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                trees = [BallTree.build(p).to_bytes() for p in np.split(points, PARTS, axis=1)]
                lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), pa.concat_arrays([batch.column(f.name)])) for f in others]
                yield pa.RecordBatch.from_arrays([pa.array([trees], pa.list_(pa.binary())), *lists], names=schema.names)

    return vectors.mapInArrow(plant, schema)


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean of its parts, rounded down."""
    shared = blocks.sparkSession.sparkContext.broadcast(books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Codebook(b) for b in shared.value]
        sums, counts = np.zeros_like(shared.value), np.zeros(shared.value.shape[:2], np.int64)
        for batch in batches:
            for trees in batch.column("_trees").to_pylist():
                for part, tree in enumerate(trees):
                    _, s, n = BallTree.from_bytes(tree).assign(own[part])
                    sums[part] += s
                    counts[part] += n
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": counts[part, entry],
                                          "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    sums = blocks.select("_trees").mapInArrow(add_up, "part int, entry int, n long, sums array<long>")
    total = (sums.select("part", "entry", "n", F.posexplode("sums").alias("place", "sum"))
             .groupBy("part", "entry", "place").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).toPandas())  # as many rows as the codebooks have components
    moved = books.copy()
    moved[total["part"], total["entry"], total["place"]] = total["sum"] // total["n"]
    return moved


def compress(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The vectors' rows with ``code`` and ``error`` in place of the vector, and the codebooks
    (part, entry, place).

    ``code`` holds two hexadecimal digits for each part, and ``error`` is the squared distance from the
    vector to the entries it names, in units of 1 / SCALE. Codebooks start with the vectors of the
    least ids, as many as there are if they are fewer than ENTRIES. Rows whose vector is null or empty
    or holds a null or a non-finite component are dropped. The others must be equally long, and
    divisible by PARTS. Repeated rows are coded alike and count as often as they occur. Existing
    columns ``code`` and ``error`` are replaced. An empty table gives no rows and no codebooks."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = vectors.where(finite & (F.size(vector) > 0)).drop("code", "error").withColumn(vector, whole)
    start = rows.select(vec_id, vector).orderBy(vec_id, vector).limit(ENTRIES).collect()  # the first codebook
    others = [f for f in rows.schema if f.name != vector]
    schema = T.StructType([*others, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    if not start:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((PARTS, 0, 0), np.int64)
    books = np.stack(np.split(np.array([r[vector] for r in start], np.int64), PARTS, axis=1))
    blocks = stored(_blocks(rows, vector), "vector-trees")
    for _ in range(ROUNDS):
        books = _moved(blocks, books)
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Codebook(b) for b in shared.value]
        for batch in batches:
            for i in range(batch.num_rows):
                codes, error = [], 0
                for part, data in enumerate(batch.column("_trees")[i].as_py()):
                    tree = BallTree.from_bytes(data)
                    codes.append(tree.assign(own[part])[0])
                    points = np.empty_like(tree.points)
                    points[tree.order] = tree.points
                    error = error + ((points - own[part].entries[codes[-1]]) ** 2).sum(1)
                text = [bytes(c).hex() for c in np.stack(codes, 1).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name)[i].values for f in others), pa.array(text), pa.array(error)], names=schema.names)

    return blocks.mapInArrow(encode, schema), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, the error summed over its label, and a digest of the codebooks."""
    coded, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # Null labels belong together, so the key is a text that is never null.
    coded = stored(coded.withColumn("label", F.coalesce(F.col("label").cast("string"), F.lit("none"))), "vector-codes")
    labels = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label-errors")
    return join_counted(coded, labels, ["label"]).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
