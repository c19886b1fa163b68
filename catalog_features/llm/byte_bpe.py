"""Byte-level BPE: token ids, token offsets and exact decoding.

The vocabulary comes as a rank file (one ``base64(token bytes) rank`` per
line).  It is turned into a ``tokenizers`` BPE model whose entries are written
with one character per byte, so any text can be encoded and any id sequence
decodes back to the exact bytes, even where a token holds part of a character.

No token spans two matches of the split pattern, so each different word is
merged once and its ids are remembered; common words cost a lookup.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import chain
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from catalog_features.llm.storage import held, schema_with

#: How texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once, which bounds a worker's memory; a longer text goes alone.
SLICE_CHARS = 1 << 20
#: Characters of remembered chunks per worker before the memory starts afresh.
REMEMBERED_CHARS = 1 << 21
#: New chunks given to the tokenizer at once; its answers take far more memory than the ids.
ENCODED_AT_ONCE = 5000

#: A space that white space or the end of the text follows.
_LOOSE_SPACE = re.compile(r" (?!\S)").search


def byte_chars() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also the token ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class ChunkMemory(dict):
    """What a tokenizer makes of each chunk of text, kept within a bound.

    A text is cut before every space that a visible character follows.  No
    match of the split pattern spans such a cut, so chunks encode alone.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.encode = encode
        self.matches = regex.compile(pattern).findall
        self.chars = 0

    def _cut(self, text: str) -> list[str]:
        if "\0" in text or _LOOSE_SPACE(text):
            return self.matches(text)
        return text.replace(" ", "\0 ").split("\0")

    def chunks(self, texts: list[str]) -> list[list[str]]:
        """The chunks of each text, every one of them remembered."""
        found = [self._cut(text) for text in texts]
        distinct = set(chain.from_iterable(found))
        new = distinct.difference(self)
        self.chars += sum(map(len, new))
        if self.chars > REMEMBERED_CHARS:
            self.clear()
            new, self.chars = distinct, sum(map(len, distinct))
        new = list(new)
        for i in range(0, len(new), ENCODED_AT_ONCE):
            part = new[i:i + ENCODED_AT_ONCE]
            self.update(zip(part, self.encode(part), strict=True))
        return found


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        ranks = read_ranks(rank_lines)
        chars = byte_chars()
        name = {token: "".join(chars[b] for b in token) for token in ranks}
        # A pair of tokens merges when together they are a token; the rank of
        # the result decides which pair goes first.
        merges = [(name[token[:i]], name[token[i:]])
                  for token in sorted(ranks, key=ranks.get)
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        model = BPE(vocab={name[token]: rank for token, rank in ranks.items()}, merges=merges, ignore_merges=True)
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = Sequence([
            Split(Regex(pattern), "isolated"), ByteLevel(add_prefix_space=False, use_regex=False)])
        shared = list(range(max(ranks.values()) + 1))  # one object per id, however often it comes
        self.memory = ChunkMemory(lambda new: [
            tuple(map(shared.__getitem__, e.ids)) for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)], pattern)
        byte_of = {c: b for b, c in enumerate(chars)}
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for entry, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.token_bytes[i] = bytes(byte_of[c] for c in entry)
        self.token_digits = [str(i) for i in range(len(self.token_bytes))]

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text."""
        for found in self.memory.chunks(texts):
            yield list(chain.from_iterable(map(self.memory.__getitem__, found)))

    def encode_with_offsets(self, texts: list[str]) -> list[tuple[list[int], list[tuple[int, int]]]]:
        """Token ids and the characters [start, end) that each token touches.

        Tokens that share a split character all name that character.
        """
        return [(e.ids, e.offsets) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def decode_bytes(self, ids: list[int]) -> bytes:
        """The exact bytes behind a sequence of ids."""
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text behind ids; characters cut at either end show as U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


def _coder(rank_lines: bytes) -> ByteBpe:
    return held(rank_lines, lambda: ByteBpe(rank_lines))


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about SLICE_CHARS characters; null counts as empty."""
    part, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if part and size + len(text) > SLICE_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def encode_texts(docs: DataFrame, rank_file: str, offsets: bool = False, verify: bool = False) -> DataFrame:
    """``docs`` with ``token_ids array<int>`` and, if asked for, ``token_offsets``
    (first character and end of each token) for the column ``text``.  With
    ``verify``, ``lossless`` tells whether the ids decode to exactly the text.

    A null or empty text has no tokens.  Special strings are ordinary text.
    All other columns stay; a column that already has one of the new names is
    replaced.  One pass over the rows, without a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    new = {"token_ids": pa.list_(pa.int32())}
    if offsets:
        new["token_offsets"] = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    if verify:
        new["lossless"] = pa.bool_()
    kept = docs.drop(*new)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                if offsets:
                    ids, spans = zip(*coder.encode_with_offsets(texts), strict=True)
                    columns = [ids, [[{"start": a, "end": b} for a, b in x] for x in spans]]
                else:
                    columns = [list(coder.encode(texts))]
                if verify:
                    columns.append([coder.decode_bytes(ids) == text.encode()
                                    for ids, text in zip(columns[0], texts, strict=True)])
                rows = batch.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(c, t) for c, t in zip(columns, new.values(), strict=True))],
                    [*rows.schema.names, *new])

    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    types = {"token_ids": T.ArrayType(T.IntegerType()), "token_offsets": T.ArrayType(span), "lossless": T.BooleanType()}
    return kept.mapInArrow(encode, schema_with(kept, **{name: types[name] for name in new}))


def decode_ids(tokens: DataFrame, rank_file: str) -> DataFrame:
    """``tokens`` with ``decoded binary``: the exact bytes behind ``token_ids``.

    Null ids decode to nothing.  All other columns stay.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    kept = tokens.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            decoded = [coder.decode_bytes(ids.as_py() or []) for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return kept.mapInArrow(decode, schema_with(kept, decoded=T.BinaryType()))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``n_tokens``, the SHA-256 of the ids
    (decimal, joined by commas) and the SHA-256 of the bytes they decode to.

    Comparing ``decoded_sha256`` with the digest of the text proves a lossless
    round trip without storing the ids.  Null and empty texts have no tokens.
    Repeated rows each get a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for texts in slices(batch.column("text")):
                for ids in coder.encode(texts):
                    counts.append(len(ids))
                    id_digests.append(sha256(",".join(map(coder.token_digits.__getitem__, ids)).encode()).hexdigest())
                    text_digests.append(sha256(coder.decode_bytes(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
                 pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {doc_id}, n_tokens long, ids_sha256 string, decoded_sha256 string")
