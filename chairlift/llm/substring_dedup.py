"""Remove passages that occur more than once anywhere in a corpus.

A window is a number of consecutive words. Suffix automata find the windows that
repeat, but one over a whole corpus would fit nowhere. So the corpus is cut into
shards that share no repeat, by anchors: in each window the eight-word run with the
smallest hash. Equal windows have equal anchors, and only about one run in fifteen
is an anchor. Anchors that occur once cannot belong to a repeat; the others go to
every task as a Bloom filter of a fixed size. A full filter lets more passages pass,
but changes no result. The passages around an anchor, each distinct one once, form a
shard; its automaton tells how far back from each word the text occurs elsewhere.
Anchors with very many distinct passages are split further, by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairlift.llm.text import cut, hashed_words, mix, prefix_prints, runs_of_words, text_blocks

WINDOW = 35
ANCHOR = 8
FILTER = 1 << 22  # 64-bit words
SHARD = 20_000  # distinct passages that one automaton may hold


def sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """np.minimum or np.maximum over every `width` neighbours."""
    size, out = 1, x
    while 2 * size <= width:
        out = best(out[:-size], out[size:])
        size *= 2
    return best(out[:len(x) - width + 1], out[width - size:]) if size < width else out


def lowest_runs(hashes: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all anchor-length runs, and each window's smallest; 0 for windows that leave their text."""
    runs = runs_of_words(hashes, ANCHOR)
    if len(hashes) < window:
        return runs, np.zeros(0, np.uint64)
    lowest = sliding(np.minimum, runs, window - ANCHOR + 1)
    room = np.repeat(offsets[1:], np.diff(offsets))[:len(lowest)] - np.arange(len(lowest))
    return runs, np.where(room >= window, lowest, np.uint64(0))


def anchors(hashes: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchors in order of place, offsets of the texts in them)."""
    runs, lowest = lowest_runs(hashes, offsets, window)
    if not len(lowest):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    pad = np.zeros(window - ANCHOR, np.uint64)
    places = np.flatnonzero((sliding(np.maximum, np.concatenate([pad, lowest, pad]), window - ANCHOR + 1) == runs) & (runs > 0))
    # Of one word repeated on and on, two anchors tell as much as all.
    found, text = runs[places], np.searchsorted(offsets, places, "right")
    again = np.zeros(len(places), bool)
    again[2:] = (found[2:] == found[1:-1]) & (found[2:] == found[:-2]) & (text[2:] == text[:-2])
    return found[~again], np.searchsorted(places[~again], offsets)


def _outline(window: int):
    """key -> key, hashes of the whole word sequence, number of words, anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, ends in text_blocks(batch["text"]):
                hashes, _, offsets = hashed_words(data, ends)
                found, of = anchors(hashes, offsets, window)
                one, two = prefix_prints(hashes, offsets)
                yield pa.RecordBatch.from_arrays([
                    batch["key"].slice(first, last - first), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                    pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(of, pa.int32()), pa.array(found.view(np.int64)))],
                    names=["key", "print1", "print2", "n_words", "anchors"])
    return run


def _bits(anchors: np.ndarray) -> np.ndarray:
    """An anchor's two bits in its word of the filter."""
    one = np.uint64(1)
    return one << (anchors >> np.uint64(40) & np.uint64(63)) | one << (anchors >> np.uint64(50) & np.uint64(63))


def anchor_filter(anchors: DataFrame) -> np.ndarray:
    """Bloom filter of the column ``anchor``; its words are put together before they reach the driver."""
    bit = lambda shift: f"shiftleft(1L, cast(shiftrightunsigned(anchor, {shift}) & 63 as int))"
    words = anchors.groupBy(F.pmod("anchor", F.lit(FILTER)).alias("at")).agg(F.expr(f"bit_or({bit(40)} | {bit(50)})").alias("bits")).toArrow()
    out = np.zeros(FILTER, np.uint64)
    out[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def _passages(window: int, shared):
    """key, text -> stretches of windows that have the same anchor, if it passes the filter, with their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits_of = shared.value
        for batch in batches:
            for first, last, data, ends in text_blocks(batch["text"]):
                hashes, starts, offsets = hashed_words(data, ends)
                _, lowest = lowest_runs(hashes, offsets, window)
                bits = _bits(lowest)
                places = np.flatnonzero((bits_of[lowest % np.uint64(FILTER)] & bits == bits) & (lowest > 0))
                new = np.r_[True, (np.diff(places) > 1) | (lowest[places[1:]] != lowest[places[:-1]])][:len(places)]
                begin, end = places[new], places[np.r_[new[1:], True][:len(places)]] + window
                text = np.searchsorted(offsets, begin, "right") - 1
                edges, body = np.append(starts, len(data)), data.tobytes()
                words = [b" ".join(body[i:j].split()) for i, j in zip(edges[begin].tolist(), edges[end].tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch["key"].slice(first, last - first).take(pa.array(text)), pa.array(lowest[begin].view(np.int64)),
                    pa.array(begin - offsets[text], pa.int32()), pa.array(words, pa.string())], names=["key", "anchor", "start", "words"])
    return run


def repeated_windows(passages: list[tuple[list, int]], window: int) -> list[list[int]]:
    """For each passage, a list of words and how often it occurs, the starts of its windows that occur twice or more.

    A suffix automaton of all passages; each state stands for the substrings that end at the same places.
    """
    follow, link, length, count = [{}], [-1], [0], [0]

    def split(state: int, word, whole: int) -> int:
        """A state for the shorter substrings of `whole`, those that continue `state` by a word."""
        follow.append(dict(follow[whole]))
        link.append(link[whole])
        length.append(length[state] + 1)
        count.append(0)
        part = link[whole] = len(link) - 1
        while state >= 0 and follow[state].get(word) == whole:
            follow[state][word] = part
            state = link[state]
        return part

    ends = []
    for words, n in passages:
        last, own = 0, []
        for word in words:
            known = follow[last].get(word)
            if known is None:
                follow.append({})
                link.append(0)
                length.append(length[last] + 1)
                count.append(0)
                new, state = len(link) - 1, last
                while state >= 0 and word not in follow[state]:
                    follow[state][word] = new
                    state = link[state]
                if state >= 0:
                    known = follow[state][word]
                    link[new] = known if length[known] == length[state] + 1 else split(state, word, known)
                last = new
            else:
                last = known if length[known] == length[last] + 1 else split(last, word, known)
            count[last] += n
            own.append(last)
        ends.append(own)
    for state in sorted(range(1, len(link)), key=length.__getitem__, reverse=True):
        count[link[state]] += count[state]
    # The longest substring of each state that occurs twice; links lead to shorter ones.
    matched = [0] * len(link)
    for state in sorted(range(1, len(link)), key=length.__getitem__):
        matched[state] = length[state] if count[state] > 1 else matched[link[state]]
    return [[i for i, state in enumerate(own[window - 1:]) if matched[state] >= window] for own in ends]


def _match(window: int):
    """Distinct passages in order of their anchors -> those with repeated windows, and where these start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("anchor", "print", "words", "n"))))
        held = []
        for _, shard in groupby(rows, itemgetter(0)):
            shard = list(shard)
            passages = [(words.split(" "), n) for _, _, words, n in shard]
            if all(n > 1 for _, n in passages):
                found = [list(range(len(words) - window + 1)) for words, _ in passages]
            else:
                found = repeated_windows(passages, window)
            held += [(anchor, name, starts) for (anchor, name, _, _), starts in zip(shard, found) if starts]
            if len(held) > 10_000:
                yield _starts(held)
                held = []
        yield _starts(held)
    return run


def _starts(rows: list[tuple]) -> pa.RecordBatch:
    anchors, prints, starts = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), pa.array(prints, pa.int64()), pa.array(starts, pa.list_(pa.int32()))],
                                      names=["anchor", "print", "starts"])


def repeats(passages: DataFrame, window: int, shard: int = SHARD) -> DataFrame:
    """``anchor, print, starts``: where windows start that occur twice or more, for each distinct passage with any.

    `passages` has ``anchor, print, words, n``: distinct passages, a hash of each, and how often it occurs.
    """
    large = cut(passages.groupBy("anchor").agg(F.count("*").alias("size")).where(F.col("size") > shard).select("anchor"))
    found = passages.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _match(window), "anchor long, print long, starts array<int>")
    words = F.split("words", " ")
    windows = passages.join(large, "anchor", "left_semi").select("anchor", "print", "n", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size(words) - window + 1), lambda i: F.array_join(F.slice(words, i, window), " "))).alias("start", "window"))
    again = windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    return found.unionByName(windows.join(again, "window", "left_semi").groupBy("anchor", "print").agg(
        F.collect_list("start").alias("starts")))


def _remove(window: int):
    """Texts with the starts of their repeated windows -> number of words, of removed ones, and the words left."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                counts, removed, texts = [], [], []
                for text, whole, places in zip(part["text"], part["whole"].to_pylist(), part["places"]):
                    words = (text.as_py() or "").encode().split()
                    counts.append(len(words))
                    if whole:
                        words = []
                    elif places.is_valid and len(places):
                        edges = np.zeros(len(words) + 1, np.int64)
                        starts = places.values.to_numpy()
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, starts + window, -1)
                        words = list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))
                    removed.append(counts[-1] - len(words))
                    texts.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])
    return run


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row: its text without repeated passages.

    A word goes if any window over it has a word sequence that also starts
    elsewhere, in the same text or another. The words left are joined by single
    spaces. Null and empty texts, and texts shorter than a window, lose nothing.
    Rows are told apart by a 64-bit hash of identifier and text; repeated rows are
    copies of each other, so they lose all windows.
    """
    docs = docs.select(docs[key].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    outline = cut(docs.select("key", "text").mapInArrow(
        _outline(window), "key long, print1 long, print2 long, n_words long, anchors array<long>").where(F.col("n_words") >= window))
    same = ["print1", "print2", "n_words"]
    copies = outline.groupBy(*same).agg(F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    outline = outline.join(copies, same, "left").withColumn("whole", F.col("copies").isNotNull())
    # Of copies, one row speaks for all.
    found = outline.where("not whole or key = first").select(F.explode("anchors").alias("anchor"))
    found = anchor_filter(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    passages = docs.select("key", "text").mapInArrow(
        _passages(window, docs.sparkSession.sparkContext.broadcast(found)), "key long, anchor long, start int, words string")
    passages = passages.withColumn("print", F.xxhash64("words"))
    distinct = cut(passages.groupBy("anchor", "print", "words").agg(F.count("*").alias("n")))
    places = passages.select("key", "anchor", "print", "start").join(repeats(distinct, window), ["anchor", "print"])
    places = places.groupBy("key").agg(F.flatten(F.collect_list(F.transform("starts", lambda x: x + F.col("start")))).alias("places"))
    whole = outline.where("whole").select("key", "whole").distinct()
    verdicts = cut(places.join(whole, "key", "full").select(
        "key", F.coalesce("whole", F.lit(False)).alias("whole"), F.when(F.col("whole").isNull(), F.col("places")).alias("places")))
    return docs.join(verdicts, "key", "left").select("doc_id", "text", "whole", "places").mapInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark, sf_dir: str) -> DataFrame:
    """What is left of each document once passages of 35 words that occur twice are gone."""
    out = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
