"""Group spelling variants: words one edit apart, led to a far more frequent form.

Words are near if one inserted, deleted or replaced character turns one into the
other.  The edit falls into one piece of PIECE characters, and all around that piece
is equal, so words are sorted by what surrounds each of their pieces.  The sorted
list is scanned with an edit matrix of three columns per word: neighbours share the
rows of their common prefix, and a range of the list is skipped as soon as the
prefix that it shares costs more than one edit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_features.llm.byte_bpe import SLICE_CHARS, slices
from catalog_features.llm.storage import written

LETTER = "[A-Za-zÀ-ÿ]"
#: Words have so many characters and occurrences at least.
MIN_CHARS, MIN_OCCURRENCES = 7, 2
#: A word's form occurs at least so many times as often as the word.
TIMES = 10
#: Longest piece that an edit is looked for in; the longer of two words has one character more there.
PIECE = 3
#: Different words that a task counts before it passes them on, and list entries scanned at once.
GATHERED, CHUNK, QUERIES = 1_000_000, 200_000, 20_000


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: words of at least MIN_CHARS letters in all of ``docs(text)``, A-Z in
    lower case, that occur MIN_OCCURRENCES times or more."""
    word = re.compile(f"{LETTER}{{{MIN_CHARS},}}")
    gap = re.compile(f"(?!{LETTER})")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for texts in slices(batch.column("text")):
                text, start = "\n".join(texts).encode().lower().decode(), 0
                while start < len(text):  # a very long text goes in parts, cut between words
                    end = gap.search(text, min(len(text), start + SLICE_CHARS)).end()
                    counts.update(word.findall(text, start, end))
                    start = end + 1
                if len(counts) > GATHERED:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    return (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= MIN_OCCURRENCES))


def _pieces(words: DataFrame) -> DataFrame:
    """Each word once per piece, with a fingerprint of all around it.

    A word takes part as the shorter or equal word of a pair (``longer`` false) and as
    the longer one; both divide the length of the shorter word.  ``last`` marks the
    final piece.
    """
    sized = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("more")).withColumn(
        "size", F.length("word") - F.col("more")).where(F.col("size") >= MIN_CHARS)
    count = F.ceil(F.col("size") / PIECE).cast("int")
    cut = sized.withColumn("count", count).withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
    start = F.floor(F.col("piece") * F.col("size") / F.col("count")).cast("int")
    stop = F.floor((F.col("piece") + 1) * F.col("size") / F.col("count")).cast("int") + F.col("more")
    cut = cut.withColumns({"start": start, "stop": stop})
    around = F.xxhash64("size", "piece", F.substring("word", F.lit(1), F.col("start")),
                        F.substring("word", F.col("stop") + 1, F.length("word")))
    return cut.select(around.alias("around"), F.substring("word", F.col("start") + 1, F.col("stop") - F.col("start")).alias("part"),
                      (F.col("more") == 1).alias("longer"), (F.col("piece") == F.col("count") - 1).alias("last"), "word", "n")


def common_prefixes(groups: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Characters that each entry shares with the one before; -1 where a group begins."""
    shared = np.full(len(chars), -1)
    shared[1:] = np.where(groups[1:] == groups[:-1], np.cumprod(chars[1:] == chars[:-1], axis=1).sum(axis=1), -1)
    return shared


def scan(shared: np.ndarray, chars: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, entry) of one group whose strings are exactly one edit apart.

    ``chars`` holds a sorted list of short strings, one character per column and 0
    behind the end; ``shared`` comes from ``common_prefixes``.  Every query walks the
    list range by range: a range is all entries with one prefix, and its row of the
    edit matrix, kept around the diagonal only, is worked out once for all of them.
    """
    n, width = chars.shape
    size = np.count_nonzero(chars, axis=1)
    starts = [np.append(np.flatnonzero(shared < depth), n) for depth in range(width + 1)]
    group = np.searchsorted(starts[0], query, side="right") - 1
    low, high = starts[0][group], starts[0][group + 1]
    row = np.tile(np.array([2, 0, 1], np.int8), (len(query), 1))
    padded = np.zeros((n, width + 3), chars.dtype)
    padded[:, 1:width + 1] = chars
    found = []
    for depth in range(width + 1):
        # The entry that ends with this prefix comes first.
        ended = size[low] == depth
        column = size[query] - depth + 1
        hit = ended & (column >= 0) & (column <= 2)
        hit[hit] = row[hit, column[hit]] == 1
        found.append((query[hit], low[hit]))
        low = low + ended
        open_ = low < high
        query, low, high, row = query[open_], low[open_], high[open_], row[open_]
        if depth == width or not len(query):
            break
        # On to the ranges that share one character more.
        first, last = np.searchsorted(starts[depth + 1], low), np.searchsorted(starts[depth + 1], high)
        many = last - first
        owner = np.repeat(np.arange(len(low)), many)
        child = np.arange(len(owner)) + np.repeat(first - np.cumsum(many) + many, many)
        low, high = starts[depth + 1][child], starts[depth + 1][child + 1]
        query, above, letter = query[owner], row[owner], chars[low, depth]
        row = np.empty_like(above)
        for k in range(3):
            best = above[:, k] + (padded[query, depth + k] != letter)
            if k < 2:
                best = np.minimum(best, above[:, k + 1] + 1)
            if k > 0:
                best = np.minimum(best, row[:, k - 1] + 1)
            row[:, k] = best
        near = row.min(axis=1) <= 1
        query, low, high, row = query[near], low[near], high[near], row[near]
    queries, entries = zip(*found, strict=True)
    return np.concatenate(queries), np.concatenate(entries)


def _near_in(rows: pa.Table) -> pa.RecordBatch:
    """``word, near, form_n, form`` of the near pairs among whole groups of ``rows``: how many
    near words each word has here, and the most frequent of them."""
    words, n = rows.column("word").combine_chunks(), rows.column("n").to_numpy()
    longer, last = (rows.column(c).to_numpy() for c in ("longer", "last"))
    chars = np.array(rows.column("part").to_pylist(), f"<U{PIECE + 1}").view(np.uint32).reshape(len(rows), PIECE + 1)
    shared = common_prefixes(rows.column("around").to_numpy(), chars)
    alone = (shared < 0) & (np.append(shared[1:], -1) < 0)
    queries = np.flatnonzero(~alone)
    parts = [scan(shared, chars, queries[i:i + QUERIES]) for i in range(0, len(queries), QUERIES)]
    query, entry = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (queries, queries)
    # Two longer words meet again elsewhere as equals.  An added letter that could stand in
    # several pieces counts in the last of these only.
    short, long = np.where(longer[query], entry, query), np.where(longer[query], query, entry)
    begins = ((chars[short] == chars[long]) | (chars[short] == 0)).all(axis=1)
    once = ~(longer[query] & longer[entry]) & ~((longer[query] != longer[entry]) & begins & ~last[query])
    query, entry = query[once], entry[once]
    rank = np.empty(len(rows), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(rows))
    order = np.lexsort((rank[entry], -n[entry], query))
    query, first, near = np.unique(query[order], return_index=True, return_counts=True)
    best = entry[order][first]
    return pa.RecordBatch.from_arrays([words.take(pa.array(query)), pa.array(near, pa.int64()), pa.array(n[best]), words.take(pa.array(best))],
                                      ["word", "near", "form_n", "form"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables of about CHUNK, never cut inside a group."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= CHUNK:
            rows = pa.Table.from_batches(waiting)
            around = rows.column("around").to_numpy()
            cut = int(np.searchsorted(around, around[-1]))
            if cut:
                yield rows.slice(0, cut)
            waiting, size = rows.slice(cut).to_batches(), len(rows) - cut
    if size:
        yield pa.Table.from_batches(waiting)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, best_n, best`` of ``words(word, n)``, whose words differ and have
    MIN_CHARS characters or more: the number of near words and the most frequent of
    them, the first in code-point order if several are.

    What surrounds a piece is told by 64-bit fingerprints.  A group holds words that
    agree in all but PIECE characters, so it is bounded by the letters in use, not by the
    number of texts.
    """
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_near_in, _whole_groups(batches))

    found = (_pieces(words).repartition("around").sortWithinPartitions("around", "part")
             .mapInArrow(near, "word string, near long, form_n long, form string"))
    every = found.select("word", F.lit(None).cast("long").alias("n"), "near", (-F.col("form_n")).alias("less"), "form").unionByName(
        words.select("word", "n", F.lit(0).alias("near"), F.lit(None).cast("long").alias("less"), F.lit(None).cast("string").alias("form")))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct("less", "form")))
    return (every.groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", (-F.col("best.less")).alias("best_n"), F.col("best.form").alias("best")))


def group_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word in ``docs(text)``.

    ``form`` is the near word that occurs most often, if it is TIMES as frequent as the
    word itself, else null; ``root`` follows forms to the last one and is the word itself
    if it has no form.  Words need MIN_CHARS letters and MIN_OCCURRENCES occurrences.
    Null and empty texts have no words, repeated rows count each time, other columns are
    ignored, and no words give no rows.
    """
    words = written(near_words(written(count_words(docs), "words")), "near-words")
    has_form = F.col("best_n") >= TIMES * F.col("n")
    roots = words.where(has_form).select("word", F.col("best").alias("root"))
    # Each form is TIMES as frequent, which bounds the steps; every round doubles those taken.
    most, steps = words.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0], 1
    while TIMES ** steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        steps *= 2
    return words.join(roots, "word", "left").select(
        "word", F.when(has_form, F.col("best")).alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.when(has_form, F.col("best_n")).alias("form_n"))
