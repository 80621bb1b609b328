"""Pack tokenised documents into fixed-length training sequences.

Harmonic packing: a piece of between C/(k+1) and C/k tokens belongs to class k,
whose sequences of C tokens take exactly k pieces. Every task fills its own
sequences, so nothing is shuffled. Documents may be cut, so a document gives up
pieces of exactly C/k tokens until what is left nearly fills a class's slot.
Pieces of unfinished sequences are joined at the end of a task, and its last
tokens go to sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

CAPACITY = 2048
SLACK = 1 / 128  # share of a slot that may stay empty
END = 1  # token after each document
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern of `tiktoken` fails on about a million blanks in a row; `tokenizers` is slower, but has no such limit.
BLANKS = re.compile(r"\s{100000}")
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
NAMES = [x.split()[0] for x in SCHEMA.split(", ")]


@lru_cache(maxsize=2)
def encoder(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks; its end-of-text mark is one token."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


@lru_cache(maxsize=2)
def patient_encoder(ranks_file: str) -> Tokenizer:
    """The same tokenizer from the JSON file beside the ranks."""
    return Tokenizer.from_file(f"{os.path.splitext(ranks_file)[0]}.json")


def token_ids(ranks_file: str, text: str | None) -> np.ndarray:
    """The ids of a text, END last; only END for an empty or null text."""
    text = text or ""
    if len(text) >= 100_000 and BLANKS.search(text):
        ids = patient_encoder(ranks_file).encode(text, add_special_tokens=False).ids
    else:
        ids = encoder(ranks_file).encode(text, allowed_special="all", disallowed_special=())
    ids.append(END)
    return np.array(ids, "<u4")


class Packer:
    """One task's open sequences. Methods return finished rows in the order of SCHEMA."""

    def __init__(self, first_sequence: int):
        self.next = first_sequence
        self.open: dict[int, list] = {}

    def _close(self, pieces: list) -> list[tuple]:
        rows, offset = [], 0
        for doc_id, start, ids, total in pieces:
            rows.append((doc_id, start, len(ids), crc32(ids.tobytes()), total, self.next, offset))
            offset += len(ids)
        self.next += 1
        return rows

    def add(self, doc_id: int | None, ids: np.ndarray) -> list[tuple]:
        rows, start, total = [], 0, len(ids)
        while start < total:
            left = total - start
            slots = max(1, CAPACITY // left)
            if left > CAPACITY or CAPACITY // slots - left > SLACK * (CAPACITY // slots):
                slots += left < CAPACITY
                left = CAPACITY // slots
            pieces = self.open.setdefault(slots, [])
            pieces.append((doc_id, start, ids[start:start + left].copy(), total))
            start += left
            if len(pieces) == slots:
                rows += self._close(self.open.pop(slots))
        return rows

    def finish(self) -> list[tuple]:
        rows, pieces, room = [], [], CAPACITY
        waiting = [piece for slots in sorted(self.open) for piece in self.open[slots]]
        rest = sum(len(ids) for _, _, ids, _ in waiting)
        room = min(CAPACITY, 1 << rest.bit_length() - 1) if rest else 0
        for doc_id, start, ids, total in waiting:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                pieces.append((doc_id, start, part, total))
                start, room, rest = start + len(part), room - len(part), rest - len(part)
                if not room:
                    rows += self._close(pieces)
                    pieces, room = [], min(CAPACITY, 1 << rest.bit_length() - 1) if rest else 0
        self.open = {}
        return rows


def pack(docs: DataFrame, ranks_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence, gapless from 0.

    Null and empty texts give the end token alone. Rows that repeat an identifier
    are packed as documents of their own. Sequences of fewer than CAPACITY tokens
    are to be padded to it, unless their length is a power of two.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 33)
        schema = pa.schema([(n, pa.int64()) for n in NAMES])
        to_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                rows = []
                for doc_id, body in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    rows += packer.add(doc_id, token_ids(ranks_file, body))
                if rows:
                    yield to_batch(rows)
        if rows := packer.finish():
            yield to_batch(rows)

    return docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text")).mapInArrow(run, SCHEMA)


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 byte-pair tokens."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks_file)
