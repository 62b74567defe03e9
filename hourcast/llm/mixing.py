"""Mixing sources to target weights.

Documents hang in a tree of domains, languages and sources. A token budget is divided from the
root down: the children of a node share its budget by weight, but none gets more than its
documents can give in ``most_epochs`` passes. What one child cannot take goes to its siblings,
and only what the whole family cannot take is left for the families above. Each source then
gives whole passes over its documents, and from one more pass a prefix in seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.storage import stored

LEVELS = ("_domain", "_language", "_source")
TOKEN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"
#: Documents whose order within a source is found by one sort.
ROWS_PER_SLICE = 2000


def _domain() -> Column:
    """Short texts such as posts, articles, and long texts such as books."""
    size = F.length("text")
    return F.when(size >= 10_000, "long").when(size >= 1_000, "article").otherwise("short")


def _weight(level: int, weights: Mapping[str, float] | None, exponent: float) -> Column:
    """The named weight of a node (1 if it has none), or its size to a power that favours small nodes."""
    if weights is None:
        return F.pow("tokens", F.lit(exponent))
    if not weights:
        return F.lit(1.0)
    named = F.create_map(*(F.lit(x) for item in weights.items() for x in (item[0], float(item[1]))))
    return F.coalesce(named[F.col(LEVELS[level])], F.lit(1.0))


def source_budgets(sources: DataFrame, budget: float, most_epochs: float, weights: Mapping[int, Mapping[str, float]], exponent: float) -> DataFrame:
    """``sources`` (the levels, ``tokens`` and more) with column ``budget``."""
    tree = sources.withColumn("budget", F.least(F.lit(float(budget)), most_epochs * F.sum("tokens").over(Window.partitionBy())))
    for level in range(len(LEVELS)):
        above, own = list(LEVELS[:level]), list(LEVELS[:level + 1])
        nodes = tree.groupBy(*own).agg(F.sum("tokens").alias("tokens"), F.first("budget").alias("budget"))
        nodes = nodes.withColumn("weight", _weight(level, weights.get(level), exponent)).withColumn("most", most_epochs * F.col("tokens"))
        # Children that are full soonest come first. One is full if its equal share of what is left exceeds it.
        order = Window.partitionBy(*above).orderBy(F.col("most") / F.col("weight"), *own)
        taken = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("share", (F.col("budget") - taken) / left).withColumn("full", F.col("most") <= F.col("share") * F.col("weight"))
        rate = F.max(F.when(~F.col("full"), F.col("share"))).over(Window.partitionBy(*above))
        nodes = nodes.withColumn("rate", rate).select(*own, F.when(F.col("full"), F.col("most")).otherwise(F.col("rate") * F.col("weight")).alias("budget"))
        tree = tree.drop("budget").join(nodes, own)
    return tree


def mix_sources(docs: DataFrame, budget_tokens: float | None = None, weights: Mapping[int, Mapping[str, float]] | None = None,
                exponent: float = 0.7, most_epochs: float = 4, seed: int = 1) -> DataFrame:
    """``docs`` with column ``_copies``: how often a document is taken, 0 if not at all.

    ``budget_tokens`` defaults to the tokens there are. ``weights`` names node weights by level
    (0 domain, 1 language, 2 source); other levels weigh nodes by their tokens to the power
    ``exponent``. A null language or source is a node of its own; a text without tokens is never
    taken. A document on the border of a prefix is taken if at least half of it lies within.
    All columns and repeated rows stay."""
    leveled = docs.withColumns({
        "_domain": F.coalesce(_domain(), F.lit("short")), "_language": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit("")),
        "_tokens": F.coalesce(F.regexp_count("text", F.lit(TOKEN)), F.lit(0)).cast("double"),
        # The order of the last pass: a hash, as a share from 0 to 1.
        "_place": F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**52)) / float(2**52)})
    narrow = stored(leveled.select(*LEVELS, "_tokens", "_place"), "document-sizes")
    sources = stored(narrow.groupBy(*LEVELS).agg(F.sum("_tokens").alias("tokens"), F.count("*").alias("rows")).where("tokens > 0"), "source-sizes")
    total = sources.agg(F.sum("tokens")).first()[0] or 0.0
    budgets = source_budgets(sources, total if budget_tokens is None else budget_tokens, most_epochs, weights or {}, exponent)
    budgets = stored(budgets.select(*LEVELS, F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("passes"),
                                    (F.col("budget") - F.floor(F.col("budget") / F.col("tokens") + 1e-9) * F.col("tokens")).alias("rest"),
                                    F.ceil(F.col("rows") / ROWS_PER_SLICE).alias("slices")), "source-budgets")
    # Each source is cut into slices of the order. Only the slice in which the rest ends is sorted by document.
    sliced = narrow.where("_tokens > 0").join(budgets, list(LEVELS)).withColumn("slice", F.floor(F.col("_place") * F.col("slices")))
    slices = sliced.groupBy(*LEVELS, "slice", "rest").agg(F.sum("_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("slice")) - F.col("tokens")
    last = slices.withColumn("before", before).where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("tokens")))
    within = sliced.join(last.select(*LEVELS, "slice", "before"), [*LEVELS, "slice"])
    middle = F.col("before") + F.sum("_tokens").over(Window.partitionBy(*LEVELS).orderBy("_place").rangeBetween(Window.unboundedPreceding, 0)) - F.col("_tokens") / 2
    cuts = (within.withColumn("inside", middle <= F.col("rest")).groupBy(*LEVELS, "slice", "slices")
            .agg(F.max(F.when(F.col("inside"), F.col("_place"))).alias("cut"))
            .select(*LEVELS, F.coalesce("cut", F.col("slice") / F.col("slices") - 1e-17).alias("cut")))
    plan = stored(budgets.join(cuts, list(LEVELS), "left").select(*LEVELS, "passes", F.coalesce("cut", F.lit(-1.0)).alias("cut")), "source-cuts")
    copies = F.when(F.col("_tokens") > 0, F.col("passes") + (F.col("_place") <= F.col("cut")).cast("int"))
    return leveled.join(plan, list(LEVELS), "left").withColumn("_copies", F.coalesce(copies, F.lit(0)).cast("int"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its place in the tree, its tokens and how often the mix takes it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    return mix_sources(docs).select("doc_id", F.col("_domain").alias("domain"), "lang", "source",
                                    F.col("_tokens").cast("long").alias("n_tokens"), F.col("_copies").alias("copies"))


def repeated(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """A row for each time that a document is taken."""
    return mixed.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(columns)
