"""Language-model scores by context-tree weighting.

A byte is eight binary decisions.  Each decision has an estimator (Krichevsky-
Trofimov) in the context of the last 0, 1, ... DEPTH bytes, and the estimates of
all depths are mixed by how well each depth has predicted the training text.
The result is a probability for every byte, hence a code length for every text.

Every context that comes often enough in the training text is a node of the tree,
so the tree grows with the text.  A byte in a rarer context counts in the longest
node that fits.  The tree is never in one place: runs of DEPTH + 1 bytes (a context
and the byte after it) are dealt out by the end of the context, each part is a
subtree, and only the nodes of up to TOP bytes are weighed on the driver.

Texts are gathered into slices of some megabytes.  A slice sends each of its different
runs once, in packed pieces of many runs a row, to the subtrees that they belong to, and
gets a score for each run back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from catalog_features.llm.byte_bpe import slices
from catalog_features.llm.storage import written
from catalog_features.llm.words import text_parts, word_hashes
from catalog_features.operators.joins import join_lookup

#: Longest context in bytes.
DEPTH = 7
#: A context is a node if it comes so many times in the training text.
MIN_OCCURRENCES = 16
#: Contexts up to this length are weighed on the driver; there are at most 256**TOP of the longest.
TOP = 2
#: Bytes of text in a slice; a longer text is a slice of its own.
SLICE_BYTES = 8 << 20
#: Bytes of text worked on at once, few enough for a processor's cache.
CACHED = 1 << 17
#: Times that a slice is gone over, each time for the runs of other buckets.
ROUNDS = 8
#: Runs in one packed row, and runs weighed at once (more if one subtree has more).
PIECE, CHUNK = 2048, 100_000
#: Runs that a task gathers before it adds them up and passes on those of complete subtrees.
GATHERED = 500_000
#: Bytes of text for each bucket of subtrees, and the fewest and most buckets.
BUCKET_BYTES, BUCKETS = 4 << 20, (64, 1 << 16)
#: Words counted in a broadcast table: those at least one in so many tokens.
FREQUENT_WORDS = 1_000_000
#: An odd factor that spreads the bits of a number.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: The fingerprint of the token that ends each text, and the row that counts texts.
END, TEXT = np.uint64(1), 0


def normalised(text: str) -> tuple[bytes, int]:
    """Words in lower case with single spaces and a final newline, and their number
    with the end counted."""
    words = text.encode().lower().split()
    return b" ".join(words) + b"\n", len(words) + 1


def _runs(data: bytes, places: np.ndarray | slice) -> np.ndarray:
    """The run that begins at each place: the first DEPTH bytes, the last one highest, and the
    byte after them lowest."""
    # Eight neighbouring bytes read as one number, the last one highest; it then moves to the end.
    found = np.ndarray((len(data) - DEPTH,), "<u8", data, strides=(1,))[places]
    runs = found << np.uint64(8)
    runs |= found >> np.uint64(56)
    return runs


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each run of all parts once, in order, and its counts added up."""
    runs, n = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(runs)
    runs = runs[order]
    first = _firsts(runs)
    return runs[first], np.add.reduceat(n[order], first)


def packed(values: np.ndarray) -> bytes:
    """An array in few bytes: first bytes of all values together, then the second ones, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind)[:, 0]


def _subtree(runs: np.ndarray) -> np.ndarray:
    return runs >> np.uint64(8 * (DEPTH - TOP))


def _buckets_of(subtrees: np.ndarray, buckets: int) -> np.ndarray:
    return ((subtrees * MIX >> np.uint64(32)).astype(np.uint32) % np.uint32(buckets)).astype(np.uint16)


def _buckets(runs: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each of the sorted runs.  All runs of a subtree share one."""
    subtrees = _subtree(runs)
    first = _firsts(subtrees)
    return np.repeat(_buckets_of(subtrees[first], buckets), np.diff(np.append(first, len(runs))))


def slice_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``slice, held_out, n_bytes, rows``: about SLICE_BYTES of normalised texts in each row.

    ``rows`` is an Arrow table of ``doc_id, n_tokens, text``.  The texts of a slice are all
    held out or all not.
    """
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def row_of(held_out: bool, rows: list[tuple]) -> pa.RecordBatch:
        ids, doc_ids, counts, texts = zip(*rows, strict=True)
        table = pa.table({"doc_id": pa.array(doc_ids, id_type), "n_tokens": pa.array(counts, pa.int64()), "text": pa.array(texts, pa.large_binary())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table)
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[0]], pa.int64()), pa.array([held_out]), pa.array([sum(map(len, texts))], pa.int64()), pa.array([sink.getvalue().to_pybytes()])],
            ["slice", "held_out", "n_bytes", "rows"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = {False: [], True: []}, {False: 0, True: 0}
        for batch in batches:
            for row, doc_id, kind, text in zip(*batch.columns, strict=True):
                clean, n = normalised(text.as_py() or "")
                kind = kind.as_py()
                if rows[kind] and size[kind] + len(clean) > SLICE_BYTES:
                    yield row_of(kind, rows[kind])
                    rows[kind], size[kind] = [], 0
                rows[kind].append((row.as_py(), doc_id.as_py(), n, clean))
                size[kind] += len(clean)
        for kind, rest in rows.items():
            if rest:
                yield row_of(kind, rest)

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text").mapInArrow(
        gather, "slice long, held_out boolean, n_bytes long, rows binary")


def _rows_in(data: bytes) -> tuple[pa.Table, list[list[bytes]]]:
    """The rows of a slice, and their texts in parts small enough for a processor's cache."""
    table = pa.ipc.open_stream(data).read_all()
    texts = table.column("text").to_pylist()
    part = np.cumsum([len(text) for text in texts]) // CACHED
    cuts = [*_firsts(part).tolist(), len(texts)]
    return table, [texts[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _rounds(parts: list[list[bytes]], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The run of each byte of a slice and the number of its text, in rounds of some buckets
    each, in the order of the buckets.

    Only the runs of one round are held at once, an eighth of the memory that all take.
    """
    def turns(runs: np.ndarray) -> np.ndarray:
        return (_buckets_of(_subtree(runs), buckets).astype(np.uint32) * np.uint32(ROUNDS) // np.uint32(buckets)).astype(np.uint8)

    read, texts = [], 0
    for part in parts:
        data = b"".join([b"\n" * DEPTH + text for text in part])  # newlines stand before each text
        begins = np.cumsum([0, *(DEPTH + len(text) for text in part)])
        turn = np.concatenate([turns(_runs(data, slice(a, a + CACHED))) for a in range(0, len(data) - DEPTH, CACHED)])
        turn[np.add.outer(begins[1:-1] - DEPTH, np.arange(DEPTH)).ravel()] = ROUNDS  # across two texts
        read.append((data, begins, turn, np.arange(texts, texts + len(part), dtype=np.uint64)))
        texts += len(part)
    for k in range(ROUNDS):
        runs, owners = [], []
        for data, begins, turn, numbers in read:
            places = np.flatnonzero(turn == k)
            runs.append(_runs(data, places))
            owners.append(np.repeat(numbers, np.diff(np.searchsorted(places, begins))))
        if any(map(len, runs)):
            yield np.concatenate(runs), np.concatenate(owners)


def _different(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different runs in order, and how often each comes."""
    runs = np.sort(runs)
    first = _firsts(runs)
    return runs[first], np.diff(np.append(first, len(runs)))


def count_runs(texts: DataFrame, buckets: int, counted: bool = True) -> DataFrame:
    """``slice, part, bucket, subtree, size, runs, n``: the different runs of each slice, packed,
    and how often each comes in it (0 if the slice is held out; null unless ``counted``).  Parts
    are in the order of bucket and run; ``subtree`` is that of the first run."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_id, held_out, rows in zip(*batch.columns, strict=True):
                done = 0
                for every, _ in _rounds(_rows_in(rows.as_py())[1], buckets):
                    found = pieces(slice_id.as_py(), held_out.as_py(), done, every)
                    done += len(found)
                    yield found

    def pieces(slice_id: int, held_out: bool, done: int, every: np.ndarray) -> pa.RecordBatch:
        runs, n = _different(every)
        bucket = _buckets(runs, buckets)
        order = np.argsort(bucket, kind="stable")
        runs, bucket = runs[order], bucket[order]
        n = (n[order] * (not held_out)).astype(np.int32) if counted else None
        rows = [(a, min(a + PIECE, b)) for first in [_firsts(bucket)]
                for start, b in zip(first.tolist(), [*first[1:].tolist(), len(runs)], strict=True) for a in range(start, b, PIECE)]
        return pa.RecordBatch.from_arrays(
            [pa.array([slice_id] * len(rows), pa.int64()), pa.array(range(done, done + len(rows)), pa.int32()),
             pa.array([int(bucket[a]) for a, _ in rows], pa.int32()), pa.array([int(_subtree(runs[a])) for a, _ in rows], pa.int32()),
             pa.array([b - a for a, b in rows], pa.int32()),
             pa.array([packed(runs[a:b]) for a, b in rows]),
             pa.array([packed(n[a:b]) if counted else None for a, b in rows], pa.binary())],
            ["slice", "part", "bucket", "subtree", "size", "runs", "n"])

    return texts.select("slice", "held_out", "rows").mapInArrow(count, "slice long, part int, bucket int, subtree int, size int, runs binary, n binary")


def add_up(pieces: DataFrame) -> DataFrame:
    """``bucket, size, runs, n`` over all slices, each row with whole subtrees.

    The pieces of a bucket come in the order of their subtrees, so a task holds only the
    subtrees that further pieces may add to.
    """
    def rows_of(bucket: int, runs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        first = _firsts(_subtree(runs))
        cuts = [*first[_firsts(first // CHUNK)].tolist(), len(runs)]
        rows = list(zip(cuts[:-1], cuts[1:], strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array([bucket] * len(rows), pa.int32()), pa.array([b - a for a, b in rows], pa.int32()),
             pa.array([packed(runs[a:b]) for a, b in rows]), pa.array([packed(n[a:b]) for a, b in rows])],
            ["bucket", "size", "runs", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, size, most = None, [], 0, GATHERED
        for batch in batches:
            for bucket, subtree, k, runs, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if bucket != current:
                    if parts:
                        yield rows_of(current, *_summed(parts))
                    current, parts, size, most = bucket, [], 0, GATHERED
                elif size > most:
                    every, times = _summed(parts)
                    done = int(np.searchsorted(_subtree(every), np.uint64(subtree)))
                    if done:
                        yield rows_of(current, every[:done], times[:done])
                    parts, size = [(every[done:], times[done:])], len(every) - done
                    most = max(GATHERED, 2 * size)
                parts.append((unpacked(runs, k, np.uint64), unpacked(n, k, np.int32).astype(np.int64)))
                size += k
        if parts:
            yield rows_of(current, *_summed(parts))

    return (pieces.select("bucket", "subtree", "size", "runs", "n").repartition("bucket").sortWithinPartitions("bucket", "subtree")
            .mapInArrow(add, "bucket int, size int, runs binary, n binary"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving x up by 7."""
    shift = np.ones_like(x)
    for k in range(7):
        shift *= x + k
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


#: Logarithms of gamma at n + 1/2 and n + 1 for small n.
_SMALL = np.arange(1 << 16, dtype=np.float64)
_AT_HALF, _AT_ONE = _log_gamma(_SMALL + 0.5), _log_gamma(_SMALL + 1)


def _log_gamma_after(n: np.ndarray, more: float, small: np.ndarray) -> np.ndarray:
    found = small[np.minimum(n, len(small) - 1).astype(np.int64)]
    large = n >= len(small)
    if large.any():
        found[large] = _log_gamma(n[large] + more)
    return found


def _log_evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a KT estimator gives to a sequence with these counts."""
    return (_log_gamma_after(zeros, 0.5, _AT_HALF) + _log_gamma_after(ones, 0.5, _AT_HALF)
            - _log_gamma_after(zeros + ones, 1.0, _AT_ONE) - np.log(np.pi))


class Level(NamedTuple):
    """Cells (a context of one length and the byte after it) with their counts.

    ``known`` are the places of cells whose context is a node, ``ended`` counts bytes
    whose longest node this is, and ``up`` is the place of the cell one byte shorter.
    """
    cells: np.ndarray
    known: np.ndarray
    full: np.ndarray
    ended: np.ndarray
    up: np.ndarray

    def decision(self, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the known cells: where each decision of this bit begins, and the bits."""
        cells = self.cells[self.known]
        return _firsts(cells >> np.uint64(8 - bit)), (cells >> np.uint64(7 - bit)) & np.uint64(1) > 0


def make_levels(cells: np.ndarray, full: np.ndarray, ended: np.ndarray, depths: range) -> tuple[list[Level], tuple[np.ndarray, ...]]:
    """The levels of ``depths``, longest contexts first, and ``cells, full, ended`` one byte
    above them.  Cells of one context are neighbours, in the order of their bytes."""
    levels = []
    for depth in depths:
        first = _firsts(cells >> np.uint64(8))
        often = (np.add.reduceat(full, first) >= MIN_OCCURRENCES) | (depth == 0)
        known = np.repeat(often, np.diff(np.append(first, len(cells))))
        shorter, up = np.unique((cells >> np.uint64(16) << np.uint64(8)) | (cells & np.uint64(255)), return_inverse=True)
        levels.append(Level(cells, np.flatnonzero(known), full, ended, up))
        cells, full, ended = shorter, np.bincount(up, full), np.bincount(up, np.where(known, 0, full))
    return levels, (cells, full, ended)


def weigh_up(levels: list[Level], below: np.ndarray | None) -> tuple[list[list[tuple[np.ndarray, ...]]], np.ndarray]:
    """Evidence of each node alone against that of its subtree, from the longest contexts up.

    ``below`` has the log evidence of longer contexts by cell and bit, None if there
    are none.  Returns the share, the estimate of the node alone and that of the bytes
    that end there, for each level, bit and decision; and ``below`` of the level above.
    """
    weighed = []
    for level in levels:
        full, ended = level.full[level.known], level.ended[level.known]
        above, parts = np.zeros((level.up.max(initial=-1) + 1, 8)), []
        for bit in range(8):
            first, one = level.decision(bit)
            ones, total = np.add.reduceat(full * one, first), np.add.reduceat(full, first)
            alone, own = (ones + 0.5) / (total + 1), _log_evidence(total - ones, ones)
            if below is None:
                parts.append((np.ones(len(own)), alone, alone))
            else:
                ones, total = np.add.reduceat(ended * one, first), np.add.reduceat(ended, first)
                split = _log_evidence(total - ones, ones) + np.add.reduceat(below[level.known, bit], first)
                both = np.logaddexp(own, split) - np.log(2)
                parts.append((np.exp(own - np.log(2) - both), alone, (ones + 0.5) / (total + 1)))
                own = both
            above[:, bit] = np.bincount(level.up[level.known[first]], own, len(above))
        weighed.append(parts)
        below = above
    return weighed, below


def mix_down(levels: list[Level], weighed: list, above: np.ndarray, weight: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
    """The mixture along the path to each cell, from the shortest contexts down.

    ``above`` (what shorter contexts add to the probability of a one), ``weight`` (what
    is left for longer ones) and ``score`` (log10 probability of the byte) are those of
    the cells above the levels; returns those of the longest level.
    """
    for level, parts in zip(levels[::-1], weighed[::-1], strict=True):
        above, weight, score = above[level.up], weight[level.up], score[level.up]
        score[level.known] = 0
        for bit, (share, alone, rest) in enumerate(parts):
            first, one = level.decision(bit)
            sizes = np.diff(np.append(first, len(level.known)))
            left = weight[level.known[first], bit]
            sums = above[level.known[first], bit] + left * share * alone
            left = left * (1 - share)
            ones = np.repeat(np.clip(sums + left * rest, 1e-12, 1 - 1e-12), sizes)
            score[level.known] += np.log10(np.where(one, ones, 1 - ones))
            above[level.known, bit], weight[level.known, bit] = np.repeat(sums, sizes), np.repeat(left, sizes)
    return above, weight, score


def _unpacked_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Bucket, runs and counts of each row of ``add_up``."""
    for batch in batches:
        for bucket, size, runs, n in zip(*batch.columns, strict=True):
            yield bucket.as_py(), unpacked(runs.as_py(), size.as_py(), np.uint64), unpacked(n.as_py(), size.as_py(), np.int64)


def score_runs(counts: DataFrame) -> DataFrame:
    """``bucket, size, runs, scores``: log10 probability of the last byte of each run
    after the others, by a tree of all runs in ``counts`` (the result of ``add_up``)."""
    lower, upper = range(DEPTH, TOP, -1), range(TOP, -1, -1)
    counts = counts.select("bucket", "size", "runs", "n")
    bits = [f"bit{bit}" for bit in range(8)]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cells, n in _unpacked_rows(batches):
            levels, (top, full, ended) = make_levels(cells, n, n, lower)
            below = weigh_up(levels, None)[1]
            yield pa.RecordBatch.from_arrays([pa.array(top.view(np.int64)), *map(pa.array, (full, ended, *below.T))],
                                             ["cell", "full", "ended", *bits])

    sums = counts.mapInArrow(weigh, "cell long, full double, ended double, " + ", ".join(f"{bit} double" for bit in bits))
    table = sums.groupBy("cell").agg(*(F.sum(c).alias(c) for c in ("full", "ended", *bits))).toArrow()
    cells, full, ended, *below = (column.to_numpy() for column in table.columns)
    cells = cells.view(np.uint64)
    order = np.argsort(cells)
    cells, full, ended, below = cells[order], full[order], ended[order], np.column_stack(below)[order]
    levels, (root, _, _) = make_levels(cells, full, ended, upper)
    weighed = weigh_up(levels, below)[0]
    mixed = mix_down(levels, weighed, np.zeros((len(root), 8)), np.ones((len(root), 8)), np.zeros(len(root)))
    shared = counts.sparkSession.sparkContext.broadcast((cells, *mixed))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, *mixed = shared.value
        for bucket, cells, n in _unpacked_rows(batches):
            levels, (top, _, _) = make_levels(cells, n, n, lower)
            at = np.searchsorted(known, top)
            scores = mix_down(levels, weigh_up(levels, None)[0], *(part[at] for part in mixed))[2].astype(np.float32)
            # Twelve binary digits are exact enough for sums, and take half the room.
            scores = ((scores.view(np.uint32) + np.uint32(1 << 10)) & np.uint32(0xFFFFF800)).view(np.float32)
            rows = [slice(a, a + PIECE) for a in range(0, len(cells), PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket] * len(rows), pa.int32()), pa.array([len(cells[row]) for row in rows], pa.int32()),
                 pa.array([packed(cells[row]) for row in rows]), pa.array([packed(scores[row]) for row in rows])],
                ["bucket", "size", "runs", "scores"])

    return counts.mapInArrow(score, "bucket int, size int, runs binary, scores binary")


def scores_of_slices(pieces: DataFrame, scores: DataFrame) -> DataFrame:
    """``slice, part, size, scores``: the scores of the runs in each of ``pieces``, in their order.

    A task holds the scores of one bucket, and the pieces of all slices pass by.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, table, known = None, [], None
        for batch in batches:
            found = []
            for bucket, slice_id, part, size, runs, logs in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if bucket != current:
                    current, table, known = bucket, [], None
                runs = unpacked(runs, size, np.uint64)
                if slice_id is None:
                    table.append((runs, unpacked(logs, size, np.float32)))
                    continue
                if known is None:
                    cells, values = map(np.concatenate, zip(*table, strict=True))
                    order = np.argsort(cells)
                    known, table = (cells[order], values[order]), []
                found.append((slice_id, part, size, packed(known[1][np.searchsorted(known[0], runs)])))
            columns = list(zip(*found, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True)],
                ["slice", "part", "size", "scores"])

    columns = ["bucket", "slice", "part", "size", "runs", "scores"]
    both = scores.withColumns({"slice": F.lit(None).cast("long"), "part": F.lit(None).cast("int")}).select(columns).unionByName(
        pieces.withColumn("scores", F.lit(None).cast("binary")).select(columns))
    return (both.repartition("bucket").sortWithinPartitions("bucket", F.asc_nulls_first("slice"))
            .mapInArrow(look_up, "slice long, part int, size int, scores binary"))


def count_words(training: DataFrame) -> DataFrame:
    """``word, n``: how often each token comes in ``training(text)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (part for batch in batches for part in text_parts(batch.column("text"))):
            words, counts = np.unique(word_hashes(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(words, END).view(np.int64)), pa.array(np.append(counts, len(texts)), pa.int64())],
                ["word", "n"])

    return training.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _fingerprint(text: bytes) -> int:
    return int.from_bytes(blake2b(text, digest_size=8).digest(), "little", signed=True)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score whole texts of ``docs(doc_id, text)`` by a model of those not ``held_out``.

    Returns ``doc_id, held_out, n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens, base_score`` (log10 probability under smoothed
    word counts), ``score`` (under the context tree) and ``bits_per_byte``.  A null
    or empty text is one end token.  Repeated rows each get a row and count each
    time in training.  Without training text every byte costs eight bits.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = written(slice_texts(docs, held_out), "texts")
    size = texts.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    buckets = min(max(BUCKETS[0], size // BUCKET_BYTES), BUCKETS[1])
    # Cheap to make from the slices, so the pieces are made twice rather than stored.
    run_counts = written(add_up(count_runs(texts, buckets)), "run-counts")
    run_scores = scores_of_slices(count_runs(texts, buckets, counted=False), score_runs(run_counts))
    counts = written(count_words(rows.where(~F.col("held_out"))), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, times = (column.to_numpy() for column in counts.where(F.col("n") * FREQUENT_WORDS >= total).toArrow().columns)
    order = np.argsort(words.view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast((words.view(np.uint64)[order], times[order]))

    def score(texts: pa.Table, parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        scores = np.concatenate([unpacked(data, size, np.float32) for data, size in
                                 zip(parts.column("scores").to_pylist(), parts.column("size").to_pylist(), strict=True)])
        table, clean = _rows_in(texts.column("rows")[0].as_py())
        found, logs = map(np.concatenate, zip(*(
            _known_words(part, *shared.value)[:2] for part in text_parts(table.column("text").combine_chunks())), strict=True))
        return pa.table({
            "doc_id": table.column("doc_id"), "held_out": pa.array([texts.column("held_out")[0].as_py()] * len(table)),
            "n_tokens": table.column("n_tokens"), "n_bytes": pa.array([len(text) for part in clean for text in part], pa.int64()),
            "print": pa.array([_fingerprint(text) for part in clean for text in part], pa.int64()),
            "score": _text_scores(clean, scores, buckets), "found": found, "logs": logs})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    scored = written(texts.groupBy("slice").cogroup(run_scores.groupBy("slice")).applyInArrow(
        score, f"doc_id {doc_id}, held_out boolean, n_tokens long, n_bytes long, print long, score double, found long, logs double"), "scores")
    rare = written(_rare_words(rows, counts, shared), "rare")
    smoothing = float(np.log10(total + 0.5 * (distinct + 1)))
    return join_lookup(scored, rare, ["print"], "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("found") + F.coalesce("more_found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * smoothing).alias("base_score"),
        "score", (-F.col("score") / F.col("n_bytes") * float(np.log2(10))).alias("bits_per_byte"))


def _order(values: np.ndarray) -> np.ndarray:
    """The order of numbers whose high bits differ.  Sorting numbers is much faster than
    sorting places, so each takes its place along in its low bits."""
    low = np.uint64((1 << len(values).bit_length()) - 1)
    order = (np.sort(values & ~low | np.arange(len(values), dtype=np.uint64)) & low).view(np.int64)
    return order[np.argsort(values[order], kind="stable")]


def _text_scores(parts: list[list[bytes]], scores: np.ndarray, buckets: int) -> np.ndarray:
    """Per text of a slice, the sum of the scores of its runs.  ``scores`` has one for each
    different run of the slice, in the order of ``count_runs``."""
    texts, at = sum(map(len, parts)), 0
    sums = np.zeros(texts)
    # The high bits of a mixed run and the number of its text make one number.  In order,
    # these have the same groups as the mixed runs.
    low = np.uint64((1 << texts.bit_length()) - 1)
    for every, owners in _rounds(parts, buckets):
        runs = _different(every)[0]
        known = np.empty(len(runs), np.float32)
        known[np.argsort(_buckets(runs, buckets), kind="stable")] = scores[at:at + len(runs)]
        at += len(runs)
        mixed = runs * MIX
        order = _order(mixed)
        mixed = mixed[order]
        if ((mixed[1:] ^ mixed[:-1]) <= low).any():  # different runs agree in their high bits
            sums += np.bincount(owners.view(np.int64), known[np.searchsorted(runs, every)], texts)
            continue
        every *= MIX
        every &= ~low
        every |= owners
        every.sort()
        first = np.flatnonzero(np.append(True, (every[1:] ^ every[:-1]) > low))
        every &= low
        sums += np.bincount(every.view(np.int64), np.repeat(known[order], np.diff(np.append(first, len(every)))), texts)
    return sums


def _known_words(texts: pa.Array, known: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: tokens found in the table, and the sum of log10(count + 0.5) over all
    tokens, 0 for those not found; then the fingerprints of these and their texts."""
    words, bounds = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    words, owner = np.append(words, np.full(len(texts), END)), np.append(owner, np.arange(len(texts)))
    if not len(known):
        hit, n = np.zeros(len(words), bool), np.zeros(len(words))
    else:
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        hit = known[at] == words
        n = np.where(hit, counts[at], 0)
    found = np.bincount(owner, hit, len(texts)).astype(np.int64)
    return found, np.bincount(owner, np.log10(n + 0.5), len(texts)), words[~hit], owner[~hit]


def rare_words(texts: pa.Array, known: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``print, word, k``: how often tokens outside the table come in each text, and a row TEXT for it.

    Copies of a text come once.  A batch of long texts has very many tokens, so they are
    counted in parts of about a megabyte.
    """
    done: set[int] = set()
    for part in slices(texts):
        new = {key: text for key, text in ((_fingerprint(normalised(text)[0]), text) for text in part) if key not in done}
        if not new:
            continue
        done.update(new)
        prints = np.fromiter(new, np.int64, len(new))
        words, owner = _known_words(pa.array(list(new.values()), pa.string()), known, counts)[2:]
        order = np.lexsort((words, owner))
        words, owner = words[order], owner[order]
        first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1]))) if len(words) else order
        times = np.diff(np.append(first, len(words)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(prints[owner[first]], prints)), pa.array(np.append(words[first].view(np.int64), np.full(len(prints), TEXT))),
             pa.array(np.append(times, np.ones(len(prints), np.int64)))], ["print", "word", "k"])


def _rare_words(rows: DataFrame, counts: DataFrame, shared) -> DataFrame:
    """``print, more_found, more_logs``: what tokens outside the broadcast table add.

    Copies of a text come once per batch; the row TEXT counts how often.
    """
    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from rare_words(batch.column("text"), *shared.value)

    words = rows.select("text").mapInArrow(rare, "print long, word long, k long")
    is_text = F.col("word") == TEXT
    # The texts are read once: their own rows pass through the join, each by a key of its own.
    keyed = words.withColumn("key", F.when(is_text, F.col("print")).otherwise(F.col("word")))
    joined = keyed.join(counts.select(F.col("word").alias("key"), "n"), "key", "left").where(is_text | F.col("n").isNotNull())
    # log10(0 + 0.5) has been counted for every one of these tokens.
    more = F.col("k") * (F.log10(F.col("n") + 0.5) - float(np.log10(0.5)))
    sums = joined.groupBy("print").agg(
        F.sum(F.when(~is_text, F.col("k"))).alias("k"), F.sum(F.when(~is_text, more)).alias("logs"), F.count_if(is_text).alias("texts"))
    return sums.where("k > 0").select("print", (F.col("k") / F.col("texts")).cast("long").alias("more_found"),
                                      (F.col("logs") / F.col("texts")).alias("more_logs"))
