"""Word vectors and nearest-word search."""

from __future__ import annotations

import posixpath

import numpy as np
from pyspark.sql import functions as F

from catalog_features.operators import text
from catalog_features.sources import tables


def test_nearest_words_equal_brute_force(spark, data_root):
    # Fixed vectors: the embeddings table, one "word" per vector id.
    emb = tables.read_table(spark, posixpath.join(data_root, "sf0.01"), "embeddings")
    vectors = emb.select(F.col("vec_id").cast("string").alias("word"),
                         F.col("embedding").cast("array<double>").alias("vector"))
    local = {r["word"]: np.array(r["vector"]) for r in vectors.collect()}
    probe_words = sorted(local)[:7]
    probes = spark.createDataFrame([(i, w) for i, w in enumerate(probe_words)] + [(99, "absent")],
                                   "probe_id int, word string")
    got = {}
    for r in text.nearest_words(vectors, probes, k=10).collect():
        got.setdefault(r["probe_id"], []).append((r["rank"], r["word"], r["similarity"]))
    assert 99 not in got
    for pid, word in enumerate(probe_words):
        p = local[word]
        sims = [(-(p @ v) / (np.linalg.norm(p) * np.linalg.norm(v)), w)
                for w, v in local.items() if w != word]
        expected = [w for _, w in sorted(sims)[:10]]
        ranked = sorted(got[pid])
        assert [w for _, w, _ in ranked] == expected
        assert [r for r, _, _ in ranked] == list(range(1, 11))
        assert all(-1.0 <= s <= 1.0 for _, _, s in ranked)


def test_word_vectors_cover_the_vocabulary(spark, scratch_dir):
    # Made-up titles for the test.
    titles = ["red steel pan", "red steel pot", "blue steel pan", "red pan", "steel pan red"] * 3
    products = spark.createDataFrame([(f"P{i}", t) for i, t in enumerate(titles)],
                                     "asin string, title string")
    tokens = text.title_tokens(products)
    model = text.fit_word_vectors(tokens.select("tokens"),
                                  text.word2vec(min_count=5, partitions=1), reuse=False)
    vectors = {r["word"]: r["vector"] for r in text.word_vectors(spark, model).collect()}
    vocab = {r["token"] for r in text.vocabulary(tokens, min_count=5).collect()}
    assert set(vectors) == vocab
    assert all(len(v) == 16 and all(np.isfinite(v)) for v in vectors.values())
    # Title vectors: known-word sum over the number of tokens.
    embedded = {r["asin"]: r["title_vector"] for r in text.embed_titles(tokens, model).collect()}
    expected = (np.array(vectors["red"]) + np.array(vectors["steel"]) + np.array(vectors["pan"])) / 3
    assert np.allclose(embedded["P0"], expected, rtol=1e-6, atol=1e-9)


def test_empty_vocabulary_gives_no_vectors(spark):
    # A made-up title whose words are all too rare for the vocabulary.
    products = spark.createDataFrame([("P1", "one off title")], "asin string, title string")
    tokens = text.title_tokens(products)
    assert text.fit_word_vectors(tokens.select("tokens"), reuse=False) is None
    assert text.word_vectors(spark, None).count() == 0
    zero = text.embed_titles(tokens, None).first()["title_vector"]
    assert zero == [0.0] * 16
