"""Jobs over the tables of a data folder: ``job(spark, data_dir) -> DataFrame``.

Tokenizer files come from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_features.llm import (
    byte_bpe,
    context_trees,
    decontaminate,
    language_id,
    license_scan,
    main_text,
    ngram_join,
    quality_rules,
    sharding,
    token_counts,
    whitening,
)
from catalog_features.sources.tables import read_table


def _fold(folds: int):
    """The fold of a document, from its key alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; equal digests prove that nothing is lost."""
    return byte_bpe.token_digests(read_table(spark, data_dir, "documents"),
                                  _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels.

    ``held_out`` marks the documents whose labels were not used.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    samples = language_id.language_samples(docs.where(~F.coalesce(held_out, F.lit(False))))
    return language_id.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), samples).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_bits").alias("bits_per_letter"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return license_scan.find_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, which must stay out of training."""
    return decontaminate.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return ngram_join.near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop(
        "text", "clean_text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts that keep equal texts together."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens per document, to plan context lengths and budgets."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                     _tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    return context_trees.score_texts(read_table(spark, data_dir, "documents"), _fold(5) == 1)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings on their 32 strongest components, each with variance 1 and uncorrelated."""
    return whitening.component_rows(read_table(spark, data_dir, "embeddings"))
