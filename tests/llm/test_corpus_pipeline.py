import corpus_pipeline
from hourcast.llm import byte_pairs


def test_stages(spark, data_root):
    docs = source = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, f"{data_root}/odd"), "stage")
        assert docs.columns == source.columns
        counts.append(docs.count())
    assert source.count() * 0.7 < counts[1] < counts[0] <= source.count() and counts[2] == counts[1]
    tokens = corpus_pipeline.encode_tokens(spark, docs, "")
    back = byte_pairs.decode_tokens(tokens).selectExpr("doc_id", "decode(decoded, 'UTF-8') as text")
    assert back.exceptAll(docs.select("doc_id", "text")).count() == 0


def test_empty_and_unlabelled(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0
    plain = docs.where("text is not null").limit(20).selectExpr("doc_id", "text", "cast(null as string) as lang", "source", "n_chars")
    assert corpus_pipeline.keep_known_languages(spark, plain, "").count() <= 20
