"""Title tokens, vocabulary, word vectors and nearest-word search.

Word vectors come from ``pyspark.ml.feature.Word2Vec`` (skip-gram).  Its
model lives on the driver and is broadcast to executors, so the vocabulary
size - bounded by ``min_count`` - is the scale limit of this module, not
the number of titles.
"""

from __future__ import annotations

import hashlib
import math
import posixpath

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions.columns import impute_text, tokenize
from ..session import file_versions, path_exists, plan_fingerprint, result_root

VECTOR_SIZE = 16
MIN_COUNT = 100
WINDOW = 5
MAX_ITER = 1
STEP_SIZE = 0.025
SEED = 42
PARTITIONS = 4
TOP_K = 10
# Probe vectors are broadcast in chunks of at most this many rows.
MAX_BROADCAST_PROBES = 10000


def title_tokens(products: DataFrame) -> DataFrame:
    """asin, imputed title and its tokens for every catalogue row."""
    titles = products.select("asin", impute_text("title").alias("title"))
    return titles.withColumn("tokens", tokenize("title"))


def vocabulary(tokens: DataFrame, min_count: int = MIN_COUNT, col: str = "tokens") -> DataFrame:
    """token and occurrences for tokens occurring at least ``min_count`` times."""
    return (tokens.select(F.explode(col).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") >= min_count))


def training_partitions(input_bytes: int) -> int:
    """One more training partition for every gigabyte of input, from PARTITIONS on."""
    return PARTITIONS + input_bytes // (1 << 30)


def word2vec(seed: int = SEED, size: int = VECTOR_SIZE, min_count: int = MIN_COUNT,
             partitions: int = PARTITIONS, input_col: str = "tokens",
             output_col: str = "title_vector") -> Word2Vec:
    """The skip-gram estimator: window 5, one pass, step size 0.025."""
    return Word2Vec(vectorSize=size, minCount=min_count, windowSize=WINDOW, maxIter=MAX_ITER,
                    stepSize=STEP_SIZE, seed=seed, numPartitions=partitions,
                    inputCol=input_col, outputCol=output_col)


def _model_path(spark: SparkSession, tokens: DataFrame, estimator: Word2Vec) -> str:
    params = sorted((p.name, str(v)) for p, v in estimator.extractParamMap().items())
    ident = repr((file_versions(spark, tokens.inputFiles()), plan_fingerprint(tokens), params)).encode()
    return posixpath.join(result_root(spark), "models",
                          "word2vec-" + hashlib.sha1(ident).hexdigest()[:16])


def fit_word_vectors(tokens: DataFrame, estimator: Word2Vec | None = None,
                     reuse: bool = True) -> Word2VecModel | None:
    """Fit (or load a saved fit of) word vectors; None for an empty vocabulary.

    Fits are saved under the result folder keyed by the input files (path,
    length and modification time), the
    plan that builds the tokens and the parameters, so the vectors, the
    synonyms and the title vectors of one input all come from the same fit.
    """
    spark = tokens.sparkSession
    if estimator is None:
        sizes = [length for _, length, _ in file_versions(spark, tokens.inputFiles())]
        estimator = word2vec(partitions=training_partitions(sum(sizes)))
    path = _model_path(spark, tokens, estimator)
    if reuse and path_exists(spark, posixpath.join(path, "data", "_SUCCESS")):
        return Word2VecModel.load(path)
    col = estimator.getInputCol()
    if vocabulary(tokens, estimator.getMinCount(), col).limit(1).count() == 0:
        return None
    # NULL token lists would fail the fit; a NULL list has no words.
    clean = tokens.select(F.coalesce(F.col(col), F.array().cast("array<string>")).alias(col))
    model = estimator.fit(clean)
    model.write().overwrite().save(path)
    return model


VECTOR_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                              T.StructField("vector", T.ArrayType(T.DoubleType()))])


def word_vectors(spark: SparkSession, model: Word2VecModel | None) -> DataFrame:
    """word and vector (array<double>) for every vocabulary word."""
    if model is None:
        return spark.createDataFrame([], VECTOR_SCHEMA)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def embed_titles(tokens: DataFrame, model: Word2VecModel | None,
                 size: int = VECTOR_SIZE) -> DataFrame:
    """asin and title_vector: the sum of known word vectors over the
    number of tokens (unknown tokens count in the divisor)."""
    if model is None:
        return tokens.select("asin", F.array_repeat(F.lit(0.0), size).alias("title_vector"))
    scored = model.setInputCol("tokens").setOutputCol("title_vec").transform(tokens)
    return scored.select("asin", vector_to_array("title_vec").alias("title_vector"))


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def nearest_words(vectors: DataFrame, probes: DataFrame, k: int = TOP_K,
                  buckets: int = 16) -> DataFrame:
    """probe_id, rank, word, similarity: the ``k`` vocabulary words closest
    to each probe by cosine similarity, the probe itself excluded; ties go to
    the smaller word.  Probes outside the vocabulary give no rows.

    Every vocabulary word is compared with every probe vector, which is
    broadcast in chunks of bounded size.  The top-k is taken in two stages
    (per probe and hash bucket of words, then per probe) so no single task
    has to sort the whole vocabulary for one probe.
    """
    norm = F.sqrt(_dot(F.col("vector"), F.col("vector")))
    vocab = vectors.select("word", "vector", norm.alias("norm"))
    probe_vecs = (probes.join(vocab.withColumnRenamed("word", "probe_word"),
                              probes["word"] == F.col("probe_word"))
                  .select("probe_id", "probe_word",
                          F.col("vector").alias("probe_vector"),
                          F.col("norm").alias("probe_norm")))
    n_probes = probe_vecs.count()
    chunks = max(1, math.ceil(n_probes / MAX_BROADCAST_PROBES))
    parts = []
    place = F.row_number().over(Window.orderBy("probe_id", "probe_word"))
    for chunk in range(chunks):
        part = probe_vecs if chunks == 1 else probe_vecs.withColumn("place", place).where(
            F.pmod("place", F.lit(chunks)) == chunk).drop("place")
        parts.append(vocab.join(F.broadcast(part), vocab["word"] != part["probe_word"]))
    pairs = parts[0]
    for p in parts[1:]:
        pairs = pairs.unionByName(p)
    denom = F.col("norm") * F.col("probe_norm")
    sims = pairs.select(
        "probe_id", "word",
        F.when(denom > 0, _dot(F.col("vector"), F.col("probe_vector")) / denom)
        .otherwise(F.lit(0.0)).alias("similarity"),
        F.pmod(F.xxhash64("word"), F.lit(buckets)).alias("bucket"))
    order = [F.desc("similarity"), F.asc("word")]
    local = sims.withColumn(
        "r", F.row_number().over(Window.partitionBy("probe_id", "bucket").orderBy(*order))
    ).where(F.col("r") <= k)
    ranked = local.withColumn(
        "rank", F.row_number().over(Window.partitionBy("probe_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "probe_id", F.col("rank").cast("int").alias("rank"), "word",
        F.least(F.greatest(F.col("similarity"), F.lit(-1.0)), F.lit(1.0)).alias("similarity"))
