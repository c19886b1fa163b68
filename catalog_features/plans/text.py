"""Title text jobs: tokens, vocabulary, word vectors, synonyms, title vectors.

``word_vectors`` fits skip-gram vectors once per input and saves the fit;
``title_synonyms``, ``title_vectors`` and ``word_embedding_report`` reuse
that saved fit, so all of them describe the same vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import text
from ..sources import sinks, tables


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.title_tokens(tables.products(spark, data_dir).select("asin", "title"))


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """asin, filled title and its lower-cased space-split tokens."""
    return _tokens(spark, data_dir)


TITLE_TOKENS_SQL = """
SELECT asin, coalesce(nullif(title, ''), 'unknown') AS title,
       string_split(lower(coalesce(nullif(title, ''), 'unknown')), ' ') AS tokens
FROM product_meta
"""


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens occurring at least 100 times, with their occurrence counts."""
    return text.vocabulary(_tokens(spark, data_dir))


TITLE_VOCABULARY_SQL = """
WITH t AS (
  SELECT unnest(string_split(lower(coalesce(nullif(title, ''), 'unknown')), ' ')) AS token
  FROM product_meta)
SELECT token, count(*)::BIGINT AS occurrences FROM t GROUP BY token HAVING count(*) >= 100
"""


def _fit(spark: SparkSession, data_dir: str):
    tokens = _tokens(spark, data_dir)
    return tokens, text.fit_word_vectors(tokens.select("tokens"))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (once) and save the 16-dimensional vector of every vocabulary word."""
    _, model = _fit(spark, data_dir)
    return sinks.save_result(text.word_vectors(spark, model), "word_vectors", source=data_dir)


def title_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """probe_id, rank, word, similarity: ten nearest words per probe."""
    _, model = _fit(spark, data_dir)
    vectors = text.word_vectors(spark, model)
    return text.nearest_words(vectors, tables.probes(spark, data_dir))


def title_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """asin and the mean word vector of its title tokens."""
    tokens, model = _fit(spark, data_dir)
    return text.embed_titles(tokens, model)


def profile_words(products: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe word: product rows, vocabulary size and ordered nearest words, for any
    ``products(asin, title)`` and ``probes(probe_id, word)``."""
    tokens = text.title_tokens(products.select("asin", "title"))
    vectors = text.word_vectors(products.sparkSession, text.fit_word_vectors(tokens.select("tokens")))
    near = text.nearest_words(vectors, probes)
    # At most ten rows per probe are collected into its list.
    lists = near.groupBy("probe_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "word", "similarity"))).alias("ranked"))
    count_total = tokens.count()
    size_vocabulary = vectors.count()
    return (probes.join(lists, "probe_id", "left")
            .select(
                "probe_id", "word",
                F.lit(count_total).cast("long").alias("count_total"),
                F.lit(size_vocabulary).cast("long").alias("size_vocabulary"),
                F.coalesce(
                    F.transform("ranked", lambda r: F.struct(r["word"].alias("word"),
                                                             r["similarity"].alias("similarity"))),
                    F.array().cast("array<struct<word:string,similarity:double>>"),
                ).alias("synonyms")))


def word_embedding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the nearest words of the stored probes among the stored titles."""
    report = profile_words(tables.products(spark, data_dir), tables.probes(spark, data_dir))
    return sinks.save_result(report, "word_embedding_report", source=data_dir)
