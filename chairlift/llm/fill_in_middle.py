"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into units, a run of letters A to Z or any other character, at two
places chosen by a hash of its identifier. To find them without scanning texts
that share much content over and over, a rolling hash cuts texts into chunks whose
borders depend on nearby bytes only. A chunk is summed up once per task: its units
and characters, and whether letters touch its borders. Later chunks with the same
bytes take the summary from a cache. Runs of letters that cross a border count once.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairlift.llm.text import text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN = 10  # percent of the texts that stay as they are
SUFFIX_FIRST = 20  # percent of the others that start with their suffix
CHUNK_BITS = 9  # chunks have about 2**9 bytes
CACHE_BYTES = 32 << 20

UNIT = re.compile(rb"[A-Za-z]+|[^A-Za-z\x80-\xBF]")  # by the first byte of each character
INNER = bytes(range(0x80, 0xC0))  # bytes inside a character
_GEAR = np.random.default_rng(12).integers(0, 2**63, 256, dtype=np.uint64)
_MARK = re.compile(b"|".join(m.encode() for m in (PREFIX, SUFFIX, MIDDLE)))
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions after the bytes at which a hash of the last 16 bytes starts with zeros."""
    rolling = _GEAR[data]
    for width in (1, 2, 4, 8):
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint64(width))
    return np.flatnonzero(rolling >> np.uint64(63 - CHUNK_BITS) & np.uint64((1 << CHUNK_BITS) - 1) == 0) + 1


class Summaries:
    """Units, characters and letters at the borders of chunks, remembered by content."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, int, bool, bool]] = {}
        self.held = 0

    def of(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        found = self.known.get(chunk)
        if found is None:
            found = (len(UNIT.findall(chunk)), len(chunk.translate(None, INNER)), chunk[:1].isalpha(), chunk[-1:].isalpha())
            self.held += len(chunk) + 200
            if self.held > CACHE_BYTES:
                self.known, self.held = {}, len(chunk) + 200
            self.known[chunk] = found
        return found


class Outline:
    """Where the units of one text lie, from the summaries of its chunks."""

    def __init__(self, text: bytes, ends: list[int], summaries: Summaries):
        self.text, self.starts, self.units, self.chars, self.joined = text, [], [0], [0], []
        start, letter = 0, False
        for end in [*ends, len(text)]:
            if end > start:
                units, chars, first, last = summaries.of(text[start:end])
                self.joined.append(first and letter)
                self.starts.append(start)
                self.units.append(self.units[-1] + units - self.joined[-1])
                self.chars.append(self.chars[-1] + chars)
                start, letter = end, last

    def cut(self, unit: int) -> tuple[int, int]:
        """(bytes, characters) before a unit; the whole text for the number of units."""
        if unit >= self.units[-1]:
            return len(self.text), self.chars[-1]
        k = bisect_right(self.units, unit) - 1
        start = self.starts[k]
        stop = self.starts[k + 1] if k + 1 < len(self.starts) else len(self.text)
        at = next(islice(UNIT.finditer(self.text, start, stop), unit - self.units[k] + self.joined[k], None)).start()
        return at, self.chars[k] + len(self.text[start:at].translate(None, INNER))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the identifier and the seed."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k:k + 4]) for k in range(0, 16, 4)]


def rearrange(doc_id: int | None, text: bytes, ends: list[int], summaries: Summaries, seed: int) -> tuple:
    """A row of SCHEMA for one text, with the output as bytes."""
    outline = Outline(text, ends, summaries)
    n = outline.units[-1]
    one, two, plain, order = draws(doc_id, seed)
    if not text or plain % 100 >= 100 - PLAIN or _MARK.search(text):
        return doc_id, n, "plain", None, None, text
    (first, before), (second, upto) = (outline.cut(k) for k in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = PREFIX.encode() + text[:first], MIDDLE.encode() + text[first:second], SUFFIX.encode() + text[second:]
    if order % 100 < SUFFIX_FIRST:
        return doc_id, n, "spm", before, upto - before, suffix + prefix + middle
    return doc_id, n, "psm", before, upto - before, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of `docs`.

    `n` counts the text's units. Form "psm" is prefix, suffix, middle, "spm" is suffix,
    prefix, middle, each part behind its mark; "plain" is the text itself, without
    lengths. Null and empty texts, and texts that hold a mark, stay plain. The cuts
    depend on the identifier alone, so rows that repeat one are cut at the same
    shares; a null identifier counts as an empty one.
    """
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    names = [x.split()[0] for x in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = Summaries()
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch["text"]):
                ends, body, rows = chunk_ends(data), data.tobytes(), []
                for doc_id, start, stop in zip(batch["doc_id"].slice(first, last - first).to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                    # The first 15 hashes also depend on the text before this one.
                    own = ends[np.searchsorted(ends, start + 16):np.searchsorted(ends, stop)] - start
                    rows.append(rearrange(doc_id, body[start:stop], own.tolist(), summaries, seed))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].cast(pa.string())], names=names)

    return docs.select(docs[key].cast("long").alias("doc_id"), docs[text].alias("text")).mapInArrow(run, SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text that fill_in_middle turned into `output`."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def rearranged_documents(spark, sf_dir: str) -> DataFrame:
    """All documents with their middle last, as digests of the new text and of the text rebuilt from it."""
    out = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
