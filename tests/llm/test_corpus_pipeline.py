"""Stages of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def test_documents_stay_when_no_language_is_labelled(spark):
    rows = [(1, "some words", None, 10), (2, None, None, 0), (3, " 12 ?", None, 5), (4, "的", None, 1)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 4}


def test_documents_without_a_key_take_part_in_deduplication(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(None, one), (None, one + " more"), (None, two), (7, three), (5, three), (None, three), (5, three)]
    docs = spark.createDataFrame([(key, text, "en", len(text)) for key, text in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"][0]) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(5, "c"), (None, "a"), (None, "b")]


def test_texts_that_share_a_key_stay(spark):
    a, b = (" ".join(f"{name}{i}" for i in range(40)) for name in "ab")
    docs = spark.createDataFrame([(3, a, "en", 0), (5, a, "en", 0), (5, b, "en", 0), (5, b, "en", 0)], SCHEMA)
    kept = sorted((r["doc_id"], r["text"][0]) for r in corpus_pipeline.one_of_each(spark, docs, "").collect())
    assert kept == [(3, "a"), (5, "b")]


def test_quality_keeps_paragraphs(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(40)) for name in "ab")
    text = f"{first}\n\nHome | News | About | Contact\n  \n{second}\n"
    docs = spark.createDataFrame([(1, text, "en", 0), (1, text, "en", 0), (2, None, None, None), (3, "", "en", 0)], SCHEMA)
    rows = corpus_pipeline.good_quality(spark, docs, "").collect()
    expected = f"{first}\n\n  \n{second}\n"
    assert [(r["doc_id"], r["text"], r["n_chars"]) for r in rows] == [(1, expected, len(expected))] * 2


def test_benchmark_texts_go_and_tokens_are_whole(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    item = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")).where("length(text) > 60").first()["text"]
    docs = spark.createDataFrame([(1, f"before {item} after", "en", 0), (2, "clean", None, 0), (2, "clean", None, 0), (3, None, None, None)], SCHEMA)
    clean = corpus_pipeline.without_benchmark(spark, docs, data_dir)
    assert sorted(r["doc_id"] for r in clean.collect()) == [2, 2, 3]
    rows = corpus_pipeline.encoded(spark, clean, data_dir).collect()
    assert all(r["lossless"] for r in rows) and sorted(r["n_tokens"] for r in rows)[0] == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, data_root, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), os.path.join(data_root, "sf0.001")).count() == 0
