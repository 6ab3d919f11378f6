"""The stages from raw documents to a training mix, on small made-up rows."""

import corpus_pipeline


def test_texts_without_labels_keep_their_place(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "слово", None), (3, "12 !", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    assert {row.doc_id for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_the_mix_keeps_repeated_rows_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b", "x")] * 2 + [(1, "c d", "x")] * 3, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == ["doc_id", "text", "source", "copies"]
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted([(None, "a b", "x", 1)] * 2 + [(1, "c d", "x", 1)] * 3, key=str)
