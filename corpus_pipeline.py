"""Turn raw documents into a clean, encoded training corpus, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and works on all rows that the one
before kept.  Each result is written as Parquet and read again, so a lost
executor never costs more than the stage it was working on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_features.llm.byte_bpe import encode_texts
from catalog_features.llm.decontaminate import without_items
from catalog_features.llm.language_id import UNDETERMINED, identify_languages, language_samples
from catalog_features.llm.ngram_join import near_duplicates
from catalog_features.llm.quality_rules import judge_documents
from catalog_features.llm.storage import written
from catalog_features.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a language; fill in a missing ``lang``.

    Without any labelled text to learn from, every document with a letter stays.
    """
    samples = language_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, samples)
    return (found.where(F.col("lang_pred") != UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines of the others."""
    judged = judge_documents(docs).where("kept")
    return (judged.withColumn("text", F.col("clean_text"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near copies.

    A row is known by its ``doc_id`` and its text together, so different texts under one
    ``doc_id`` are different documents, and only equal rows count as one.  Rows without
    a ``doc_id`` come after all others.
    """
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("print")))
    kept = (near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
            .where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_key")).distinct())
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_items(docs, read_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, and drop nothing: ``lossless`` tells that they decode to the text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, ranks, verify=True).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
