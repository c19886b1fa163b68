"""Language identification by cross-parsing entropy.

A text is cut greedily into the longest phrases that occur in a sample of one
language.  Text of that language needs few long phrases, other text needs many
short ones.  A suffix automaton of each sample finds every longest match in
one step per character.  The language with the fewest phrases, weighted by the
bits a pointer into its sample takes, wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catalog_features.llm.byte_bpe import slices
from catalog_features.llm.storage import held

UNDETERMINED = "und"
#: The labelled sample per language: so many different texts, so many characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 48, 1500
#: Texts are parsed in pieces of so many letters, many pieces at once.
PIECE = 512
#: Places tried for a state's transitions before the search begins further on.
ROOM = 16
#: Symbol 0 fills up short pieces, 1 stands for anything between words, 2 for unseen letters.
FILL, GAP, UNSEEN = 0, 1, 2


def _letters(text: str) -> np.ndarray:
    """Lower-cased code points, with 0 for each run of characters that aren't letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.where(_is_letter()[np.minimum(points, 0x10FFFF)], points, 0)
    if not len(points):
        return points
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] > 0) | (points[:-1] > 0)
    return points[keep]


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every part of a sequence."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        state = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = state
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] != length[p] + 1:  # q also ends longer parts: split it
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = split = len(step) - 1
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = split
                    p = link[p]
                q = split
            link[state] = q
        last = state
    return step


class Transitions:
    """The transitions of an automaton, laid into one another without clashes.

    With symbol c, state s looks at ``cells[row[s] + c]``: the high half names the state
    that this transition is of, the low half the next state.  Memory grows with the
    transitions, however many symbols there are.
    """

    def __init__(self, steps: list[dict[int, int]], width: int):
        self.row = np.zeros(len(steps), np.int64)
        cells: dict[int, int] = {}
        # No row reaches below 0.  States with the most symbols come first; where they find
        # no room for long, the search moves on.
        begin = free = width
        for state in sorted(range(len(steps)), key=lambda s: -len(steps[s])):
            step = steps[state]
            least = min(step, default=0)
            if len(step) > 1:
                place = begin
                while any(place + c - least in cells for c in step):
                    place += 1
                if place - begin > ROOM:
                    begin = place
            else:
                while free in cells:
                    free += 1
                place = free
            self.row[state] = place - least
            for c, to in step.items():
                cells[place - least + c] = (state << 32) | to
        self.cells = np.full(max(cells, default=0) + 2 * width, -1)
        self.cells[list(cells)] = list(cells.values())
        # Where a match ends, a new phrase begins with this letter.
        self.start = np.zeros(width, np.int64)
        self.start[list(steps[0])] = list(steps[0].values())


class CrossParser:
    """Counts phrases of texts against a sample of each language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = {name: _letters(samples[name]) for name in self.languages}
        alphabet = np.unique(np.concatenate([*letters.values(), np.zeros(1, np.uint32)]))
        self.symbol = np.full(0x110000, UNSEEN, np.int32)
        self.symbol[alphabet] = np.arange(len(alphabet)) + UNSEEN
        self.symbol[0] = GAP
        self.width = len(alphabet) + UNSEEN
        self.tables = [Transitions(suffix_automaton(self.symbol[letters[name]].tolist()), self.width) for name in self.languages]
        self.bits = np.array([math.log2(max(2, len(letters[name]))) for name in self.languages])

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Weighted phrases per language (columns) and letters of each text."""
        letters = [_letters(text) for text in texts]
        sizes = np.array([len(x) for x in letters])
        pieces = -(-sizes // PIECE)
        total = int(pieces.sum())
        grid = np.zeros((total, PIECE), np.int32)
        first = np.cumsum(pieces) - pieces
        for x, at in zip(letters, first.tolist(), strict=True):
            grid.reshape(-1)[at * PIECE:at * PIECE + len(x)] = self.symbol[x]
        columns = np.ascontiguousarray(grid.T)
        owner, filled = np.repeat(np.arange(len(texts)), pieces), (grid == FILL).sum(axis=1)
        counts = np.empty((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            at, ended = np.zeros(total, np.int64), np.ones(total, np.int32)
            for column in columns:
                found = table.cells[table.row[at] + column]
                goes_on = found >> 32 == at
                at = np.where(goes_on, found & 0xFFFFFFFF, table.start[column])
                ended += ~goes_on
            # What fills up a piece is no phrase.
            counts[:, k] = np.bincount(owner, ended - filled, len(texts)) * self.bits[k]
        return counts, np.array([int((x > 0).sum()) for x in letters])

    def predict(self, texts: list[str]) -> tuple[list[str], list[float], list[float]]:
        """Language, score and bits per letter of each text."""
        counts, letters = self.phrases(texts)
        order = np.argsort(counts, axis=1, kind="stable")
        best = np.take_along_axis(counts, order[:, :1], 1)[:, 0]
        second = np.take_along_axis(counts, order[:, 1:2], 1)[:, 0] if counts.shape[1] > 1 else np.full(len(best), np.inf)
        known = letters > 0
        score = np.where(known, 1 - best / np.maximum(second, 1), 0.0)
        bits = np.where(known, best / np.maximum(letters, 1), 0.0)
        return ([self.languages[k] if ok else UNDETERMINED for k, ok in zip(order[:, 0], known, strict=True)],
                np.clip(score, 0, 1).tolist(), bits.tolist())


def language_samples(labelled: DataFrame) -> dict[str, str]:
    """A bounded sample of text per language from ``labelled(text, lang)``.

    At most SAMPLE_TEXTS different texts per language, those with the smallest
    fingerprints, so repeated rows and hot sources weigh nothing.
    """
    rows = (labelled.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .withColumn("print", F.xxhash64("text")))
    picked = rows.select("lang", "print", F.pmod("print", F.lit(16)).alias("part")).distinct()
    # The smallest of each part first, so the last step sees few rows of a language.
    for keys in (["lang", "part"], ["lang"]):
        first = Window.partitionBy(*keys).orderBy("print")
        picked = picked.withColumn("place", F.row_number().over(first)).where(F.col("place") <= SAMPLE_TEXTS)
    prints = sorted({row["print"] for row in picked.select("print").collect()})
    if not prints:
        return {}
    texts = (rows.where(F.col("print").isin(prints))
             .groupBy("lang", "print").agg(F.min(F.substring("text", 1, SAMPLE_CHARS)).alias("text")).collect())
    samples: dict[str, list[tuple[int, str]]] = {}
    for row in texts:
        samples.setdefault(row["lang"], []).append((row["print"], row["text"]))
    return {lang: "\n".join(text for _, text in sorted(parts)[:SAMPLE_TEXTS]) for lang, parts in samples.items()}


def identify_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_bits`` for the column ``text``.

    ``lang_pred`` is a language of ``samples``, or ``und`` for a null text, a
    text without letters or no samples at all (score 0).  ``lang_score`` is the
    share of phrases saved against the second-best language: 0 for a tie (the
    first name wins), near 1 for a clear case.  ``lang_bits`` is the code length
    per letter.  All other columns stay; columns of the new names are replaced.
    One pass over whole texts, without a shuffle.
    """
    new = ("lang_pred", "lang_score", "lang_bits")
    kept = docs.drop(*new)
    if not samples:
        return kept.select("*", F.lit(UNDETERMINED).alias(new[0]), F.lit(0.0).alias(new[1]), F.lit(0.0).alias(new[2]))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(samples.items())))

    @F.arrow_udf("lang_pred string, lang_score double, lang_bits double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = held(shared.value, lambda: CrossParser(dict(shared.value)))
        for column in batches:
            found = [parser.predict(texts) for texts in slices(column)]
            columns = [[x for part in found for x in part[k]] for k in range(3)]
            yield pa.StructArray.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.float64())],
                names=list(new))

    # Only the texts go to Python.  A filter on the result stays above a
    # generator, so no text is parsed again for it.
    return (kept.select("*", identify("text").alias("_language"))
            .select(*kept.columns, F.inline(F.array("_language"))))
