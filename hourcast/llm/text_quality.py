"""Text quality by a factorisation machine.

The model sees hashed words, the text's structure and its length, and learns a weight for each
feature and for each pair of features. The pairs' weights are products of short factor vectors,
so that their sum takes linear time: half the difference between the square of a sum and the
sum of squares.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.language_pieces import held_out
from hourcast.llm.storage import stored

HASHED_WORDS = 2048
FACTORS = 4
ROUNDS = 60
FITTED_TEXTS = 4000
GOOD = 0.7


def _structure() -> list[Column]:
    """Shares and sizes that describe how a text is built, each about 0 to 1."""
    text, length = F.col("_text"), F.greatest(F.length("_text"), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    words = F.greatest(F.size("_words"), F.lit(1))
    return [share(r"\p{Lu}"), share(r"[^\p{L}\p{N}\s]") * 2, share(r"\p{N}"), share(r"\n") * 10,
            F.regexp_count(text, F.lit(r"(?<!\S)(\S+)\s(?=\1(?!\S))")) / words, F.size(F.array_distinct("_words")) / words, F.least(length / words / 20, F.lit(1.0)), F.log10(length) / 5]


def add_features(docs: DataFrame) -> DataFrame:
    """``docs`` with the model's input in column ``_features``; a null text counts as empty."""
    split = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_words", F.split(F.lower("_text"), r"\s+"))
    with_structure = split.withColumns({f"_s{i}": c for i, c in enumerate(_structure())})
    stages = [HashingTF(inputCol="_words", outputCol="_hashed", numFeatures=HASHED_WORDS), Normalizer(inputCol="_hashed", outputCol="_unit"),
              VectorAssembler(inputCols=["_unit", *(f"_s{i}" for i in range(len(_structure())))], outputCol="_features")]
    return PipelineModel(stages).transform(with_structure).select(*docs.columns, "_features")


def fit(docs: DataFrame, most: int = FITTED_TEXTS) -> FMClassificationModel | None:
    """The model of columns ``text`` and ``quality`` (1 good, 0 bad).

    Rows without text or label are left out. Of more than ``most`` rows about as many are used,
    chosen by a hash of the text. Without rows of both labels there is nothing to learn: None."""
    labelled = docs.where(F.col("text").isNotNull() & F.col("quality").isin(0, 1)).select("text", F.col("quality").cast("double"))
    sizes = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return None
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(sum(sizes.values()))) < most)
    rows = stored(add_features(sample).select("quality", "_features"), "quality-features")
    return FMClassifier(labelCol="quality", featuresCol="_features", factorSize=FACTORS, maxIter=ROUNDS, stepSize=0.1, regParam=1e-3,
                        seed=11, solver="adamW").fit(rows.cache())


def score_quality(docs: DataFrame, model: FMClassificationModel | None, out: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 in column ``out``, 0.5 everywhere without a model.

    Whole texts are scored, null and empty ones too. An existing column ``out`` is replaced."""
    if model is None:
        return docs.withColumn(out, F.lit(0.5))
    scored = model.setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("").transform(add_features(docs))
    return scored.withColumn(out, vector_to_array("_probability")[1]).drop("_features", "_probability")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    model = fit(docs.where(~held_out()).join(labels, "doc_id"))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                             (F.col("score") >= GOOD).cast("int").alias("predicted"))
