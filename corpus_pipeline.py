"""The training corpus in five stages, from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written and read again
as the next stage's documents. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import byte_pairs, language_pieces, minhash_forest, mixing, personal_data
from hourcast.llm.storage import in_small_batches, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a word and sets ``lang`` to the language found in the text.

    If no document says its language, there is nothing to learn and ``lang`` stays as it is."""
    in_small_batches(spark)
    model = language_pieces.fit(docs.where(~language_pieces.held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_pieces.identify_language(docs, model, "_language", "_score").where(F.col("_language") != language_pieces.UNDETERMINED)
    return found.withColumn("lang", F.col("_language")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-equal texts."""
    in_small_batches(spark)
    return minhash_forest.one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks personal data and words that reveal it, and counts the characters anew."""
    in_small_batches(spark)
    masked = personal_data.mask_personal_data(personal_data.find_personal_data(docs, "_found"), "_found")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents as often as the weights of their domain, language and source ask for."""
    return mixing.repeated(mixing.mix_sources(docs), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of texts."""
    in_small_batches(spark)
    encoded = byte_pairs.encode_texts(docs).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
