"""Stages of the corpus pipeline on small built rows."""

from __future__ import annotations

import corpus_pipeline


def test_different_texts_stay_under_null_and_equal_ids(spark):
    texts = [" ".join(f"{word}{i}" for i in range(30)) for word in ("red", "blue", "green", "grey", "pink")]
    near = texts[4] + " more"
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (9, near), (8, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    wanted = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, wanted))
