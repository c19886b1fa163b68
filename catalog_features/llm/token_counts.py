"""Token counts of texts without encoding every word.

A byte-level tokenizer first cuts a text into pre-tokens and then merges the
bytes of each one.  Most pre-tokens of natural text are themselves entries of
the vocabulary.  Which entries the merges really turn into a single token is
proved once per tokenizer, by encoding each entry alone; such pre-tokens count
as one without any merging, and only the rest go through the merges.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalog_features.llm.byte_bpe import ChunkMemory, byte_chars, slices


class TokenCounter:
    """Counts the tokens of texts as ``Tokenizer.encode`` would."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.char_of_byte = "".join(byte_chars())
        self.single = self._proved_single()
        self.costs = ChunkMemory(self._costs)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _merged(self, pre_tokens: list[str]) -> list[int]:
        """Tokens of each pre-token, by the model alone: a whole tokenizer also keeps track
        of where every byte came from, which takes longer than the merges."""
        return [len(self.merge(text.encode().decode("latin-1").translate(self.char_of_byte))) for text in pre_tokens]

    def _proved_single(self) -> frozenset[str]:
        """Vocabulary entries that are whole text and encode alone as one token."""
        byte_of = {c: b for b, c in enumerate(byte_chars())}
        texts = []
        for entry in self.tokenizer.get_vocab(with_added_tokens=False):
            try:
                texts.append(bytes(byte_of[c] for c in entry).decode())
            except (KeyError, UnicodeDecodeError):
                continue  # special strings and parts of characters are never pre-tokens
        return frozenset(text for text, n in zip(texts, self._merged(texts), strict=True) if n == 1)

    def _costs(self, chunks: list[str]) -> list[int]:
        """Tokens of each chunk: one per proved pre-token, merges for the rest."""
        cut = [self.costs.matches(chunk) for chunk in chunks]
        rest = list(set(chain.from_iterable(cut)).difference(self.single))
        merged = dict(zip(rest, self._merged(rest), strict=True))
        return [sum(merged.get(pre_token, 1) for pre_token in found) for found in cut]

    def count(self, texts: list[str]) -> Iterator[int]:
        for text, found in zip(texts, self.costs.chunks(texts), strict=True):
            if any(token in text for token in self.added):
                yield len(self.tokenizer.encode(text, add_special_tokens=False).ids)
            else:
                yield sum(map(self.costs.__getitem__, found))


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    Counts equal those of the tokenizer file (a byte-level BPE) without begin,
    end or other added tokens; the file's special strings inside a text count
    as one token each, as the library does by default.  A null or empty text
    has 0 bytes and 0 tokens.  Repeated rows each get a row; other columns are
    ignored.  One pass over the texts, without a shuffle.
    """
    # The broadcast has the size of the vocabulary file.
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = [n for texts in slices(batch.column("text")) for n in counter.count(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"doc_id {doc_id}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
