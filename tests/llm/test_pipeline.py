"""Stages of the corpus pipeline on small tables; all texts are made up for these tests."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus import prose


def test_shared_passage_of_55_words_is_cut(spark):
    passage = prose(5, 55)
    docs = spark.createDataFrame([(i, f"{prose(10 + i, 90)} {passage} {prose(20 + i, 90)}") for i in range(2)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.repeated_passages(spark, docs, "").collect()
    assert len(kept) == 2 and not any(passage in r["text"] for r in kept)


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(1, prose(1, 150))] * 2 + [(2, prose(2, 150)), (2, prose(3, 150)), (None, prose(4, 150)), (None, prose(5, 150)),
                                       (None, prose(2, 150))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(map(tuple, docs.collect()), key=str) == sorted(set(rows[:-1]), key=str)


def test_leaks_drop_only_the_row_that_holds_them(spark, tmp_path):
    item = prose(9, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(key, prose(seed, 90) + leak) for key in (1, None) for seed, leak in ((1, ""), (2, f" {item}"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows[::2], key=str)


def test_extra_columns_keep_their_values(spark, tmp_path):
    item = prose(9, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, prose(i, 90), i, "a", i, "k", "s") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy int, row_key string, owner int, key string, spans string")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(map(tuple, docs.collect())) == rows
