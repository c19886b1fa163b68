"""The word, category and model reports give the same for DataFrames from Parquet and from JSON."""

from __future__ import annotations

import posixpath

import pytest

from catalog_features.functions.columns import primary_category
from catalog_features.plans import encoding, models, text
from catalog_features.sources import tables

from .conftest import rows_of


@pytest.fixture
def from_json(spark, data_root, scratch_dir):
    """Reads a stored table after a detour through JSON files."""
    def read(name: str):
        path = posixpath.join(scratch_dir, name)
        tables.read_table(spark, posixpath.join(data_root, "sf0.01"), name).write.json(path)
        return tables.read_json_table(spark, path, name)
    return read


def test_category_and_word_reports(spark, data_root, from_json):
    data_dir = posixpath.join(data_root, "sf0.01")
    products = from_json(tables.PRODUCTS)
    categories = products.select(primary_category("categories").alias("category"))
    assert rows_of(encoding.encode_categories(categories).collect()) == rows_of(encoding.category_encoding_report(spark, data_dir).collect())
    found, stored = (rows_of(r.drop("synonyms").collect()) for r in (
        text.profile_words(products, from_json(tables.PROBES)), text.word_embedding_report(spark, data_dir)))
    assert found == stored


def test_model_reports(spark, data_root, from_json):
    data_dir = posixpath.join(data_root, "sf0.01")
    examples = from_json(tables.EXAMPLES)
    assert models.evaluate_rating_model(examples).first()[0] == pytest.approx(models.rating_model_report(spark, data_dir).first()[0], rel=0.02)
    tuned, stored = models.tune_depth(examples).first(), models.depth_tuning_report(spark, data_dir).first()
    assert tuned.asDict().keys() == stored.asDict().keys() and tuned["test_rmse"] == pytest.approx(stored["test_rmse"], rel=0.05)
