"""Find texts of a benchmark inside documents.

Windows of an item's size slide over each document.  A window and an item with
close SimHash fingerprints are compared by their shingles, weighted and plain.  Fingerprints
are cut into one block more than the bits they may differ in, so every
fingerprint within the radius agrees in at least one block and is found.
Windows without a single shingle of any item can't match and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from catalog_features.llm.words import SHINGLE_WORDS, runs_of_words, text_parts, word_hashes

MIN_SIMILARITY = 0.75
#: Bits in which fingerprints of similar texts may differ.  At the least
#: similarity 11 of 64 differ on average, 20 or more in about 1 of 500 cases.
RADIUS = 20
#: Items searched in one pass over the documents, which bounds the broadcast.
ITEMS_PER_PASS = 50_000
#: Windows fingerprinted at once.
WINDOWS = 4096

_BITS = np.arange(64, dtype=np.uint64)
_CUTS = np.linspace(0, 64, RADIUS + 2).astype(int)
_BLOCKS = np.array([((1 << int(b - a)) - 1) << int(a) for a, b in zip(_CUTS[:-1], _CUTS[1:], strict=True)], np.uint64)


def _fingerprints(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` shingles from each start."""
    signs = (((shingles[:, None] >> _BITS) & np.uint64(1)).astype(np.float32) * 2 - 1) * weights[:, None].astype(np.float32)
    total = np.concatenate([np.zeros((1, 64), np.float32), np.cumsum(signs, axis=0, dtype=np.float64)])
    ones = total[np.minimum(starts + length, len(shingles))] - total[starts] > 0
    return np.packbits(ones, axis=1, bitorder="little").view(np.uint64)[:, 0]


class Benchmark:
    """The items of a benchmark, ready to be searched for."""

    def __init__(self, ids: list, texts: list[str | None]):
        words, bounds = word_hashes(pa.array(texts, pa.string()))
        self.ids, self.sizes, self.sets = [], [], []
        runs = []
        for item, a, b in zip(ids, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b > a:  # an item without words is in no document
                self.ids.append(item)
                self.sizes.append(b - a)
                runs.append(runs_of_words(words[a:b], min(SHINGLE_WORDS, b - a)))
                self.sets.append(np.unique(runs[-1]))
        self.widths = sorted({min(SHINGLE_WORDS, n) for n in self.sizes})
        every = np.concatenate([*self.sets, np.empty(0, np.uint64)])
        owners = np.repeat(np.arange(len(self.sets)), [len(s) for s in self.sets])
        order = np.argsort(every, kind="stable")
        self.owners = owners[order]
        self.shingles, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        # Items with the same words count once, so repeated items keep their weight.
        texts: dict[bytes, int] = {}
        kinds = np.array([texts.setdefault(r.tobytes(), len(texts)) for r in runs], np.int64)
        pairs = np.unique(np.repeat(np.arange(len(self.shingles)), self.count) * max(1, len(texts)) + kinds[self.owners])
        self.sharing = np.bincount(pairs // max(1, len(texts)), minlength=len(self.shingles))
        # Most shingles fail this small table at once.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.shingles >> np.uint64(44)] = True
        # By weighted and by equal shingles.
        self.prints = [np.array([_fingerprints(r, weigh(r), np.zeros(1, np.int64), len(r))[0] for r in runs], np.uint64)
                       for weigh in (self.weights, np.ones_like)]

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        """1 for each shingle, shared among the different item texts that have it."""
        if not len(self.shingles):
            return np.ones(len(shingles))
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, 1 / self.sharing[at], 1.0)

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Jaccard similarity of an item and the shingles of a window, weighted or plain,
        whichever is higher: text shared with other items never hides a near copy."""
        own, window = self.sets[item], np.unique(window)
        shared = np.intersect1d(own, window, assume_unique=True)
        both = self.weights(shared).sum()
        return float(max(both / (self.weights(own).sum() + self.weights(window).sum() - both),
                         len(shared) / (len(own) + len(window) - len(shared))))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """Matches as (row, item, similarity, first word), the best window of each."""
        done = 0
        for part in text_parts(texts):
            for row, *match in self._search_part(part):
                yield done + row, *match
            done += len(part)

    def _search_part(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        words, bounds = word_hashes(texts)
        for width in self.widths:  # none without items
            runs = runs_of_words(words, width)
            hits = np.flatnonzero(self.maybe[runs >> np.uint64(44)])
            hits = hits[np.isin(runs[hits], self.shingles)]
            rows = np.searchsorted(bounds, hits, side="right") - 1
            inside = hits + width <= bounds[rows + 1]
            hits, rows = hits[inside], rows[inside]
            for row, own in zip(np.unique(rows).tolist(), np.split(hits, np.flatnonzero(np.diff(rows)) + 1), strict=False):
                text_runs = runs[bounds[row]:bounds[row + 1] - width + 1]
                yield from self._search_row(row, text_runs, own - bounds[row], width)

    def _search_row(self, row: int, runs: np.ndarray, hits: np.ndarray, width: int) -> Iterator[tuple[int, int, float, int]]:
        places = np.searchsorted(self.shingles, runs[hits])
        pairs = [(int(item), int(hit)) for hit, p in zip(hits, places, strict=True)
                 for item in self.owners[self.first[p]:self.first[p] + self.count[p]]
                 if min(SHINGLE_WORDS, self.sizes[item]) == width]
        by_item: dict[int, list[int]] = {}
        for item, hit in pairs:
            by_item.setdefault(item, []).append(hit)
        for item, own in by_item.items():
            length = self.sizes[item] - width + 1
            starts = np.unique(np.clip(np.add.outer(own, np.arange(1 - length, 1)), 0, max(0, len(runs) - length)))
            best = max((self._best_window(item, runs, starts[i:i + WINDOWS], length)
                        for i in range(0, len(starts), WINDOWS)), default=(0.0, 0))
            if best[0] >= MIN_SIMILARITY:
                yield row, item, best[0], -best[1]

    def _best_window(self, item: int, runs: np.ndarray, starts: np.ndarray, length: int) -> tuple[float, int]:
        part = runs[starts[0]:starts[-1] + length]
        near = np.zeros(len(starts), bool)
        for weights, prints in zip((self.weights(part), np.ones(len(part))), self.prints, strict=True):
            differ = _fingerprints(part, weights, starts - starts[0], length) ^ prints[item]
            near |= ((differ[:, None] & _BLOCKS) == 0).any(axis=1) & (np.bitwise_count(differ) <= RADIUS)
        return max(((self.similarity(item, runs[s:s + length]), -int(s)) for s in starts[near]), default=(0.0, 0))


def _parts(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The items in parts of ITEMS_PER_PASS; one empty part for an empty table."""
    items = ((row["item_id"], row["text"]) for row in benchmark.select("item_id", "text").toLocalIterator())
    part = list(islice(items, ITEMS_PER_PASS))
    while True:
        following = list(islice(items, ITEMS_PER_PASS))
        yield Benchmark([i for i, _ in part], [text for _, text in part])
        if not following:
            return
        part = following


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words`` of each item found in a document.

    A match is a run of as many words as the item has whose five-word shingles are
    similar by at least 3/4, plain or weighted by their rarity among the items.  Items
    of fewer than five words match whole.  Null and empty texts match nothing;
    repeated documents each get their rows; documents without a match have none.
    One pass over the documents for every ITEMS_PER_PASS items, without a shuffle.
    """
    kinds = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word long, n_words long"
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)

    def matches(part: Benchmark) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(part)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bench = shared.value
            for batch in batches:
                for row, item, similarity, first in bench.search(batch.column("text")):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(row, 1), pa.array([bench.ids[item]], item_type), pa.array([similarity]),
                         pa.array([first], pa.int64()), pa.array([bench.sizes[item]], pa.int64())],
                        ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        return docs.select("doc_id", "text").mapInArrow(find, schema)

    return reduce(DataFrame.unionByName, map(matches, _parts(benchmark)))


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no item of the benchmark, by the rule of
    ``find_items``.  All columns stay."""
    for part in _parts(benchmark):
        docs = _without_part(docs, part)
    return docs


def _without_part(docs: DataFrame, part: Benchmark) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(part)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(len(batch), bool)
            keep[[match[0] for match in shared.value.search(batch.column("text"))]] = False
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)
