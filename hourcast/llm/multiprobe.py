"""Nearest neighbours by p-stable hashing with several probes.

Each table projects the vectors on a few random directions and cuts every direction into cells,
so near vectors tend to share a bucket. A query visits its own bucket and those beside it, in
the order in which they are likely to hold its neighbours: the nearer the query lies to the
borders in between, the likelier. What all tables offer is ranked by exact distance.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.storage import stored

TABLES = 6
DIRECTIONS = 4
PROBES = 70
#: Cells are this many times as wide as the sample's typical distance per direction.
CELL = 0.75
SAMPLED = 2000
BLOCK_ROWS = 4000
NEAREST = 10


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector is neither null nor zero and has only finite parts."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def _cell_width(vectors: DataFrame) -> float:
    """From the typical distance in a sample of about SAMPLED vectors, chosen by a hash of their id."""
    n = vectors.count()
    rows = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n))) < SAMPLED).select("vector").limit(2 * SAMPLED).collect()
    rows = [r[0] for r in rows if len(r[0]) == len(rows[0][0])]
    if len(rows) < 2:
        return 1.0
    sample = np.array(rows)
    return max(1e-9, CELL * float(np.median(np.linalg.norm(sample[1:] - sample[:-1], axis=1))))


def _directions(table: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([table, size])
    return rng.normal(size=(size, DIRECTIONS)), rng.random(DIRECTIONS)


def _buckets(vectors: DataFrame, width: float, probes: int) -> DataFrame:
    """Rows of ``vectors`` for each table and each of the ``probes`` likeliest buckets."""
    steps = np.array(list(itertools.product((0, -1, 1), repeat=DIRECTIONS)))

    @F.pandas_udf("array<string>")
    def find(column: pd.Series) -> pd.Series:
        out = []
        for vector in column:
            names = []
            for table in range(TABLES):
                across, offset = _directions(table, len(vector))
                at = vector @ across / width + offset
                cell = np.floor(at).astype(np.int64)
                if probes == 1:
                    names.append(f"{len(vector)}:{table}:{','.join(map(str, cell))}")
                    continue
                within = at - cell
                border = np.where(steps == 0, 0, np.where(steps < 0, within, 1 - within))
                for step in steps[np.argsort((border**2).sum(1), kind="stable")[:probes]]:
                    names.append(f"{len(vector)}:{table}:{','.join(map(str, cell + step))}")
            out.append(names)
        return pd.Series(out)

    return vectors.select("vec_id", "vector", F.explode(find("vector")).alias("bucket"))


def _ranked_in_blocks(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """``query_id, vec_id, score``: the nearest vectors in each bucket that a query visits.

    Both sides of a bucket are cut into blocks, so a task holds a bounded number of rows however
    many share the bucket."""
    sizes = (vectors.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("vector_parts"))
             .join(queries.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("query_parts")), "bucket"))
    sizes = stored(sizes, "bucket-sizes")

    def cut(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.join(sizes, "bucket").select(
            "bucket", "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), f"{own}_parts").cast("int").alias(f"{own}_part"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(f"{other}_part"))

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            held = held.sort_values("vec_id")
            ids, points = held["vec_id"].to_numpy(), np.stack(held["vector"])
            squares = (points**2).sum(1)
            for query, vector in zip(asked["vec_id"], asked["vector"], strict=True):
                # A quick distance picks twice as many as needed, ties by id; the exact one ranks them.
                rough = np.round(squares - 2 * (points @ vector), 10)
                few = np.argsort(rough, kind="stable")[:2 * NEAREST + 1]
                few = few[ids[few] != query]
                exact = np.sqrt(((points[few] - vector)**2).sum(1))
                best = np.lexsort((ids[few], exact))[:NEAREST]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[few][best], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    block = ["bucket", "query_part", "vector_part"]
    return (cut(queries, "query", "vector").groupBy(*block).cogroup(cut(vectors, "vector", "query").groupBy(*block))
            .applyInPandas(rank, "query_id long, vec_id long, score double"))


def _best(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEAREST))


def nearest_vectors(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its nearest other vectors by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null or zero or hold a part
    that is null or not finite take no part, and vectors of different lengths never meet. Ties go
    to the smaller ``vec_id``. A query that finds fewer than NEAREST in its buckets is compared
    with all vectors. Repeated rows count once."""
    vectors = stored(usable(vectors), "usable-vectors")
    queries = stored(usable(queries), "query-vectors")
    width = _cell_width(vectors)
    near = stored(_best(_ranked_in_blocks(_buckets(queries, width, PROBES), _buckets(vectors, width, 1))), "near-vectors")
    enough = near.where(F.col("rank") == NEAREST).select(F.col("query_id").alias("vec_id"))
    everything = F.size("vector").cast("string")
    short = stored(queries.join(enough, "vec_id", "left_anti").withColumn("bucket", everything), "short-queries")
    rest = _best(_ranked_in_blocks(short, vectors.withColumn("bucket", everything)))
    return (near.join(enough.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(rest)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors)
