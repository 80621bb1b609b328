"""Words of a text, as Spark expressions and as arrays of word hashes.

A word is a run of characters other than space and the ASCII controls 9 to 13.
None of these bytes occurs inside a multi-byte UTF-8 character, so the byte-wise
functions here and the regular expression agree on every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairlift.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D  # odd, so that it has an inverse modulo 2**64
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_powers: dict[int, np.ndarray] = {}


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a text without any."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def cut(df: DataFrame) -> DataFrame:
    """The same rows, written as a table in the shared folder instead of being computed again."""
    folder = new_work_dir(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a small table's rows over tasks before costly work on each row."""
    return df.repartition(partitions(df.sparkSession), *keys)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base & (2**64 - 1), np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def text_blocks(column: pa.Array, most_bytes: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch of texts into blocks of whole texts of about `most_bytes`.

    Yields (first row, row after the last, the texts' bytes, offsets of the texts
    in them). Null texts count as empty. A longer text is a block of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, last, body[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def hashed_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(64-bit hash of each word, byte position where each starts, offsets of the texts in the words)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~SPACE[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    starts = np.flatnonzero(solid & (fresh[:-1] | np.r_[True, ~solid[:-1]]))
    stops = np.flatnonzero(solid & (fresh[1:] | np.r_[~solid[1:], True])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODES)[data] * _power(_BASE, len(data)), out=sums[1:])
    values = (sums[stops] - sums[starts]) * _power(pow(_BASE, -1, 2**64), len(data))[starts]
    return mix(values ^ ((stops - starts).astype(np.uint64) * _MIX)), starts, np.searchsorted(starts, offsets)


def runs_of_words(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of `length` words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if length <= 8:
        out = np.zeros(n, np.uint64)
        for i in range(length):
            out = out * np.uint64(_BASE) + hashes[i:i + n]
        return mix(out)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _power(pow(_BASE, -1, 2**64), n))


def prefix_prints(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each text's whole word sequence."""
    undo = _power(pow(_BASE, -1, 2**64), len(hashes) + 1)[offsets[:-1]]
    out = []
    for values in (hashes, mix(hashes ^ _MIX)):
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(hashes)), out=sums[1:])
        out.append(mix((sums[offsets[1:]] - sums[offsets[:-1]]) * undo))
    return out[0], out[1]


def codes_before(data: np.ndarray) -> np.ndarray:
    """For each byte, a hash of the bytes before it back to the last white space."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=sums[1:])
    start = np.zeros(len(data), np.int64)
    start[1:] = np.where(SPACE[data[:-1]], np.arange(1, len(data)), 0)
    start = np.maximum.accumulate(start)
    return (sums[:-1] - sums[start]) * _power(pow(_BASE, -1, 2**64), len(data))[start]
