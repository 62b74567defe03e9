from hourcast.llm.text_quality import document_quality, fit, score_quality


def test_held_out_accuracy(spark, data_root):
    rows = (document_quality(spark, f"{data_root}/sf0.1").where("held_out")
            .join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").collect())
    assert len(rows) > 800 and sum(r.predicted == r.quality for r in rows) / len(rows) > 0.98


def test_odd_rows(spark):
    # Made-up texts; the bad ones shout.
    rows = [("quiet words about a garden", 1), ("WIN WIN WIN NOW", 0), (None, 1), ("", None), ("a calm and plain text", 1),
            ("BUY BUY CHEAP", 0), ("x" * 100_000, None), ("BUY BUY CHEAP", 0)]
    docs = spark.createDataFrame([(*r, "kept", 9) for r in rows], "text string, quality int, _words string, score int")
    scored = score_quality(docs.drop("_words"), fit(docs.drop("_words")))
    got = scored.collect()
    assert scored.columns == ["text", "quality", "score"] and len(got) == 8 and all(0 <= r.score <= 1 for r in got)
    by_text = {r.text: r.score for r in got}
    assert by_text["quiet words about a garden"] > by_text["BUY BUY CHEAP"]
    assert {r.score for r in score_quality(docs, fit(docs.limit(0))).collect()} == {0.5}
