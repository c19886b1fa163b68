"""Near words, forms and roots against a comparison of all pairs.  The words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from catalog_features.llm import spelling

SCHEMA = "text string, word string, n string"


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def brute_force(counts: Counter) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= spelling.MIN_CHARS and n >= spelling.MIN_OCCURRENCES}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f and words[f] >= spelling.TIMES * words[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def variants(spark, texts: list[str | None]) -> list[tuple]:
    rows = spark.createDataFrame([(text, "x", "y") for text in texts], SCHEMA).repartition(3)
    return [tuple(row) for row in spelling.group_variants(rows).collect()]


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_equal_brute_force(spark, seed, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_CHARS", 1000)  # so one long text is cut
    rng, counts = random.Random(seed), Counter()
    for _ in range(60):  # few letters and long runs of one letter, so that an edit can stand in several places
        word = "".join(rng.choice("aabÿ") for _ in range(rng.randint(6, 12)))
        for n in (2000, 150, 12, 2, 1):
            counts[word] += n
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + "a" + word[at:], word[:at] + "É" + word[at + 1:]])
    texts = [" ".join([word] * n) for word, n in counts.items()] + [None, "", "short 12345678 ...", "Aa"]
    found = variants(spark, texts)
    assert len(found) == len(set(found)) and set(found) == brute_force(counts)


def test_letters_and_case(spark):
    found = variants(spark, ["Überweg überWEG Überweg", "naïvely-naïvely", "a1bcdefgh a1bcdefgh", "zusammen", "zusammen"])
    assert {(row[0], row[3]) for row in found} == {("Überweg", 2), ("naïvely", 2), ("bcdefgh", 2), ("zusammen", 2)}


def test_no_words(spark):
    assert variants(spark, []) == variants(spark, [None, "", "once only"]) == []
