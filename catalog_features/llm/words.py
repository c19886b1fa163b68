"""Word and shingle fingerprints over whole Arrow columns of text.

Words are runs of bytes other than space and the controls 9 to 13; A-Z count
as a-z.  Every word gets a 64-bit fingerprint, and so does every run of
``width`` words (a shingle).  Different strings share a fingerprint with a
probability of about 2**-64 per pair, which the operators here treat as never.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bytes worked on at once; longer texts are cut between words.
BLOCK_BYTES = 1 << 20
#: Bytes of the texts whose fingerprints are held at once; a longer text goes alone.
PART_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_VALUE = _mix(_LOWER.astype(np.uint64) + np.uint64(1))
_UP, _DOWN = _powers(_BASE, BLOCK_BYTES + 1), _powers(_INVERSE, BLOCK_BYTES + 1)


def _block_words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and start offsets of the words in one block of bytes.

    ``cuts`` are offsets at which a new text begins, so no word spans them.
    """
    inside = ~_SPACE[data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after)
    up, down = _UP, _DOWN
    if len(data) > BLOCK_BYTES:  # one word longer than a block
        up, down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    total = _VALUE[data]
    total *= up[:len(data)]
    np.cumsum(total, out=total)
    sums = total[ends]
    rest = starts > 0
    sums[rest] -= total[starts[rest] - 1]
    return _mix(sums * down[starts]), starts


def text_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """A text column in parts of about PART_BYTES, to bound what a worker holds at once."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PART_BYTES, side="right"))
        yield texts.slice(start, max(1, stop - start))
        start = max(start + 1, stop)
    pa.default_memory_pool().release_unused()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words of a text column: (fingerprints, bounds).

    The words of text i are ``fingerprints[bounds[i]:bounds[i + 1]]``; a null
    or empty text has none.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    base, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    offsets = offsets - base
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, base)
    begins = np.unique(offsets[:-1])
    found, at, start = [], [], 0
    while start < size:
        stop = min(size, start + BLOCK_BYTES)
        if stop < size:
            stop = _cut_between_words(data, begins, start, stop)
        cuts = begins[np.searchsorted(begins, start):np.searchsorted(begins, stop)] - start
        words, places = _block_words(data[start:stop], cuts)
        found.append(words)
        at.append(places + start)
        start = stop
    return np.concatenate(found), np.searchsorted(np.concatenate(at), offsets)


def _cut_between_words(data: np.ndarray, begins: np.ndarray, start: int, stop: int) -> int:
    """The last offset up to ``stop`` that no word spans, or else the next one."""
    i = int(np.searchsorted(begins, stop, side="right")) - 1
    spaces = np.flatnonzero(_SPACE[data[max(start, stop - 4096):stop]])
    cut = max(int(begins[i]), max(start, stop - 4096) + int(spaces[-1]) + 1 if len(spaces) else start)
    while cut <= start:  # a word longer than 4096 bytes, up to its end
        spaces = np.flatnonzero(_SPACE[data[stop:stop + BLOCK_BYTES]])
        text_end = int(begins[i + 1]) if i + 1 < len(begins) else len(data)
        stop = min(stop + (int(spaces[0]) if len(spaces) else BLOCK_BYTES), text_end)
        if len(spaces) or stop == text_end:
            cut = stop
    return cut


def runs_of_words(words: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of each ``width`` consecutive words of one or more texts."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, width):
        total *= _BASE
        total += words[k:k + n]
    total += np.uint64(width)
    return _mix(total)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of fewer than ``width`` words has one shingle, its whole sequence;
    a text without words has none.
    """
    for part in text_parts(texts):
        words, bounds = word_hashes(part)
        runs = runs_of_words(words, width)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            else:
                yield runs_of_words(words[a:b], b - a) if b > a else runs[:0].copy()
