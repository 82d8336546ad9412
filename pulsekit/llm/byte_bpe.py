"""Byte-level BPE: texts to token ids and back, with a local file of merge ranks.

Ids are stored packed, four little-endian bytes each, as training shards hold
them.  Texts are encoded as a whole: very long ones are cut only where the
split pattern ends a match anyway, so the ids are those of the uncut text.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits a text into the stretches that are merged separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are cut once they are this long, at the next safe place.
PART = 200_000
#: White space of this length is encoded by itself, since the split pattern's lookahead can't cope with very long runs.
LONG_SPACE = 20_000
#: Rows handled at a time, so that few texts are held beside those that Spark passed on.
ROWS = 256


class ByteBPE:
    """The tokenizer of a rank file: one base64 token and its rank per line."""

    def __init__(self, file: str, part: int = PART, long_space: int = LONG_SPACE):
        import regex
        import tiktoken

        with open(file, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.part = part
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        # a run of white space ends one match, except for its last character where a word follows
        self.spaces = regex.compile(rf"(?<!\s)\s{{{long_space},}}(?=\s\S|\Z)")
        # no match goes on from a word or symbol into white space
        self.cut = regex.compile(r"(?<=\S)(?=\s)")

    def _parts(self, text: str, start: int, end: int) -> Iterator[str]:
        while end - start > self.part:
            found = self.cut.search(text, start + self.part, end)
            if found is None:
                break
            yield text[start:found.start()]
            start = found.start()
        yield text[start:end]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; strings of special tokens count as ordinary text."""
        if not text:
            return np.zeros(0, "<u4")
        if len(text) <= self.part:
            return np.array(self.words.encode_ordinary(text), "<u4")
        ids, at = [], 0
        for run in self.spaces.finditer(text):
            ids += map(self.words.encode_ordinary, self._parts(text, at, run.start()))
            ids.append(self.whole.encode_ordinary(run.group()))
            at = run.end()
        ids += map(self.words.encode_ordinary, self._parts(text, at, len(text)))
        return np.concatenate([np.array(i, "<u4") for i in ids])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids, also where they don't form valid text."""
        return self.words.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def tokenizer(file: str) -> ByteBPE:
    """The tokenizer of a rank file, read once per process."""
    return ByteBPE(file)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))


def _rank_file(file: str | None) -> str:
    return file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id and ids (packed token ids) of every row of ``docs`` (doc_id, text).

    A null or empty text has no ids; its packed ids are empty, not null.
    Repeated rows stay repeated.  ``ranks`` is a rank file that every executor
    can open, by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR
    names.
    """
    file = _rank_file(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ids = [tokenizer(file).encode(t.as_py()).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


def decoded(tokens: DataFrame, ranks: str | None = None) -> DataFrame:
    """The columns of ``tokens`` (doc_id, ids, as ``encoded`` returns them) and data, the bytes that the ids stand for.

    The bytes are not turned into text, since ids that were cut or generated
    need not end at a character.  Null ids give no bytes.
    """
    file = _rank_file(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            data = [tokenizer(file).decode(np.frombuffer(i.as_py() or b"", "<u4")) for i in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(data, pa.binary())],
                                             ["doc_id", "ids", "data"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, data binary")


def run_byte_bpe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of what they decode to."""
    tokens = decoded(encoded(spark.read.parquet(f"{base_dir}/documents.parquet")))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
