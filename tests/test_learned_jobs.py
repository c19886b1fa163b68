"""Job-level checks of learned values against brute force over the same
saved fit: vectors, nearest words, title vectors, the embedding report and
category projections."""

from __future__ import annotations

import posixpath

import numpy as np
import pytest

from catalog_features.plans import encoding, text


@pytest.fixture(scope="module")
def data_dir(data_root):
    return posixpath.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def vectors(spark, data_dir):
    return {r["word"]: np.array(r["vector"]) for r in text.word_vectors(spark, data_dir).collect()}


def test_vectors_cover_the_vocabulary(spark, data_dir, vectors):
    vocab = {r["token"] for r in text.title_vocabulary(spark, data_dir).collect()}
    assert set(vectors) == vocab
    assert all(v.shape == (16,) and np.isfinite(v).all() for v in vectors.values())


def brute_force(vectors, word, k=10):
    p = vectors[word]
    sims = sorted((-(p @ v) / (np.linalg.norm(p) * np.linalg.norm(v)), w)
                  for w, v in vectors.items() if w != word)
    return [(w, -s) for s, w in sims[:k]]


def test_synonyms_equal_brute_force_over_the_saved_vectors(spark, data_dir, vectors):
    got = {}
    for r in text.title_synonyms(spark, data_dir).orderBy("probe_id", "rank").collect():
        got.setdefault(r["probe_id"], []).append((r["word"], r["similarity"]))
    probes = {r["probe_id"]: r["word"] for r in
              spark.read.parquet(posixpath.join(data_dir, "probe_words.parquet")).collect()}
    for pid, word in probes.items():
        if word not in vectors:
            assert pid not in got
            continue
        expected = brute_force(vectors, word)
        assert [w for w, _ in got[pid]] == [w for w, _ in expected]
        assert np.allclose([s for _, s in got[pid]], [s for _, s in expected], atol=1e-9)


def test_report_lists_the_synonyms(spark, data_dir, vectors):
    rows = text.word_embedding_report(spark, data_dir).collect()
    synonyms = {}
    for r in text.title_synonyms(spark, data_dir).orderBy("probe_id", "rank").collect():
        synonyms.setdefault(r["probe_id"], []).append(r["word"])
    for r in rows:
        assert r["size_vocabulary"] == len(vectors)
        assert [s["word"] for s in r["synonyms"]] == synonyms.get(r["probe_id"], [])


def test_title_vectors_average_known_words(spark, data_dir, vectors):
    tokens = {r["asin"]: r["tokens"] for r in text.title_tokens(spark, data_dir).collect()}
    for r in text.title_vectors(spark, data_dir).limit(200).collect():
        words = tokens[r["asin"]]
        expected = sum((vectors[w] for w in words if w in vectors), np.zeros(16)) / len(words)
        assert np.allclose(r["title_vector"], expected, rtol=1e-9, atol=1e-12)


def test_projections_depend_only_on_the_category(spark, data_dir):
    by_category = {}
    for r in encoding.category_pca_vectors(spark, data_dir).collect():
        by_category.setdefault(r["category"], set()).add(tuple(np.round(r["category_pca"], 12)))
    assert all(len(v) == 1 for v in by_category.values())
    assert by_category[None] == {tuple([0.0] * 15)}


def test_variance_shares_equal_those_of_the_share_covariance(spark, data_dir):
    found = encoding.category_pca_variance(spark, data_dir).orderBy("component").collect()
    rows = [r["rows"] for r in encoding.category_index(spark, data_dir).collect() if r["category"] is not None]
    shares = np.array(rows) / encoding.category_one_hot(spark, data_dir).count()
    values = np.sort(np.linalg.eigvalsh(np.diag(shares) - np.outer(shares, shares)))[::-1]
    assert [r["component"] for r in found] == list(range(1, 16))
    assert np.allclose([r["explained_variance"] for r in found], values[:15] / values.sum(), atol=1e-12)
