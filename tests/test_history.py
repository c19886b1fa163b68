"""Version histories across slices, against a plain loop."""

from __future__ import annotations

import datetime
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from catalog_features.operators.feed import version_history

FIRST_DAY = datetime.datetime(2024, 1, 1)


@pytest.mark.parametrize("slice_rows", [1, 4, 1000])
def test_versions_span_slices(spark, slice_rows):
    rng = random.Random(slice_rows)
    # Made-up records; long runs of one title fill whole slices.
    rows = [(asin, i, rng.choice("xyyyyyyyy")) for asin in ("a", "b") for i in range(60)]
    table = spark.createDataFrame(
        [(asin, i, FIRST_DAY + datetime.timedelta(days=i // 2), title, title, n // slice_rows)
         for n, (asin, i, title) in enumerate(rows)],
        "asin string, line_id long, received_at timestamp, title string, content string, slice int")
    records = table.select(
        "*", F.lit(1.0).alias("price"), F.lit(None).cast("string").alias("brand"),
        F.lit(None).cast("array<array<string>>").alias("categories"), F.lit(None).cast("map<string,int>").alias("salesRank"),
        F.lit(None).cast("map<string,array<string>>").alias("related"))
    found = [(r["asin"], r["version"], r["title"], r["records"], r["valid_from"], r["valid_to"])
             for r in version_history(records).orderBy("asin", "version").collect()]
    expected = []
    for asin in ("a", "b"):
        runs = [list(run) for _, run in groupby((r for r in rows if r[0] == asin), key=lambda r: r[2])]
        starts = [FIRST_DAY + datetime.timedelta(days=run[0][1] // 2) for run in runs] + [None]
        expected += [(asin, k + 1, run[0][2], len(run), starts[k], starts[k + 1]) for k, run in enumerate(runs)]
    assert found == expected
