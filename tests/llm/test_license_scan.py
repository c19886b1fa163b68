"""Licence texts with changed words against a plain count of shared shingles.  The documents are made up for the tests."""

from __future__ import annotations

import random
import re

from catalog_features.llm.license_scan import MIN_CONTAINED, SHINGLE_WORDS, SHORT_SHINGLE_WORDS, find_licenses
from catalog_features.llm.license_texts import LICENSE_TEXTS


def shingles(text: str, width: int) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def contained(text: str, notice: str) -> float:
    width = SHINGLE_WORDS if len(re.findall(r"[^\W_]+", notice)) >= SHINGLE_WORDS else SHORT_SHINGLE_WORDS
    own = shingles(notice, width)
    return len(own & shingles(text, width)) / len(own)


def test_every_licence_text_is_found_with_changed_words(spark):
    rng, rows = random.Random(4), []
    for name, texts in LICENSE_TEXTS.items():
        for text in texts:
            for share in (0, 0.02, 0.04, 0.08, 0.3):
                words = text.split()
                for i in rng.sample(range(len(words)), round(share * len(words))):
                    words[i] = f"changed{i}"
                around = [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(40))) for _ in range(2)]
                rows.append((len(rows), f"{around[0]} # {' '.join(words)} ; {around[1]}", name))
    docs = spark.createDataFrame(rows, "doc_id int, text string, license string").repartition(4)
    found: dict[int, dict[str, float]] = {}
    for row in find_licenses(docs).collect():
        found.setdefault(row["doc_id"], {})[row["license"]] = row["contained"]
    for doc_id, text, name in rows:
        shares = {other: max(contained(text, notice) for notice in texts) for other, texts in LICENSE_TEXTS.items()}
        expected = {other for other, share in shares.items() if share >= MIN_CONTAINED}
        mine = found.get(doc_id, {})
        # What is found is right; of several that share their words, the best is left.
        assert mine.keys() <= expected and bool(mine) == bool(expected), (name, text)
        assert all(share >= MIN_CONTAINED for share in mine.values())
        if shares[name] == 1:
            assert name in mine, (name, mine, text)


def test_usual_notices(spark):
    rows = [(1, "Licensed under the MIT License."), (2, "// SPDX-License-Identifier: MIT"), (3, "SPDX-License-Identifier: Apache-2.0"),
            (4, "All rights reserved."), (5, None), (6, ""), (7, "the MIT campus has a license office"),
            (8, f"All rights reserved. {LICENSE_TEXTS['BSD-3-Clause'][0]}"), (8, "other text under this key: all rights reserved")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {
        (1, "MIT"), (2, "MIT"), (3, "Apache-2.0"), (4, "NONE"), (8, "NONE"), (8, "BSD-3-Clause")}


def test_own_texts_and_none(spark):
    docs = spark.createDataFrame([(1, "do with it what you like, friend")], "doc_id int, text string")
    assert [r["license"] for r in find_licenses(docs, {"own": ["Do with it what you like"]}).collect()] == ["own"]
    assert find_licenses(docs, {}).count() == find_licenses(docs, {"own": ["two words"]}).count() == 0
