"""Phrase counts against a plain greedy parse.  All texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from catalog_features.llm import language_id


def greedy_phrases(text: list[int], sample: list[int]) -> int:
    """Phrases of a text: each is the longest that occurs in the sample, or a letter that
    the sample lacks and the longest after it."""
    joined = ",".join(map(str, ["", *sample, ""]))
    count, at = 0, 0
    while at < len(text):
        start = at if text[at] in sample else at + 1
        end = start
        while end < len(text) and "," + ",".join(map(str, text[start:end + 1])) + "," in joined:
            end += 1
        count, at = count + 1, end
    return count


@pytest.mark.parametrize("letters", [2, 5, 40])
def test_phrases_equal_a_plain_parse(letters):
    rng = random.Random(letters)

    def text(n: int) -> str:
        return "".join(chr(ord("a") + rng.randrange(26)) if rng.random() < 0.02 else " " if rng.random() < 0.1
                       else chr(0x3B1 + rng.randrange(min(letters, 17))) for _ in range(n))

    samples = {"one": "α" + text(300), "two": "α" + text(200)}
    parser = language_id.CrossParser(samples)
    texts = ["α" + text(n) for n in (0, 20, 200, language_id.PIECE - 60)]
    counts = parser.phrases(texts)[0] / parser.bits
    for k, name in enumerate(parser.languages):
        sample = parser.symbol[language_id._letters(samples[name])].tolist()
        expected = [greedy_phrases(parser.symbol[language_id._letters(t)].tolist(), sample) for t in texts]
        assert np.round(counts[:, k]).tolist() == expected


def test_memory_does_not_grow_with_the_alphabet():
    rng = random.Random(1)
    sample = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(72_000))
    table = language_id.CrossParser({"zh": sample}).tables[0]
    assert table.cells.nbytes + table.row.nbytes + table.start.nbytes < 20_000_000
