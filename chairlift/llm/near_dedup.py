"""Near duplicates with SuperMinHash signatures.

Every text becomes its set of shingles, runs of a few words. SuperMinHash gives each
shingle a random permutation of the signature's slots; a shingle's value in a
slot is its rank there plus a random fraction. Values of one shingle thus exclude
each other, which lowers the variance, and ranks beyond the largest minimum need
not be drawn. Bands of equal slots bring similar texts together: any two texts of a band are
compared, unless other links have joined them already. To leave few such pairs, turns of hubs come
first. Each turn compares a hub with those of its band that are in
other components, unless theirs is the larger one. The first hub is the text that meets most others; the next turn draws a few
at random. A large group thus takes a fixed number of comparisons a text and band. Then bands of a few
texts are compared in pairs. In larger ones, the texts outside the largest component are
compared with all others, in blocks of bounded size. Only links confirmed on the full shingle sets count. Texts with equal sets are represented by
one of them throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairlift.llm.components import components
from chairlift.llm.text import cut, hashed_words, mix, runs_of_words, text_blocks

SLOTS = 120
MISSED = 1e-4  # share of the pairs just at the threshold that may share no band
TURNS = 2
HUBS = 4  # texts of each band that a later turn compares with the others
FEW = 32  # texts of a band that a join compares in pairs; larger bands are compared in blocks
BLOCK = 1 << 18  # shingles on either side of a block
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """A text's distinct shingles in order; the whole text as one if it is shorter."""
    return np.unique(runs_of_words(hashes, min(length, len(hashes)))) if len(hashes) else hashes


def signature(elements: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash of distinct 64-bit elements; values are ranks plus 26-bit fractions."""
    lowest = np.full(slots, 2**32 - 1, np.uint64)
    state, places, rows = elements, None, np.arange(len(elements))
    for rank in range(slots):
        state = mix(state + _STEP)
        pick = (rank + (state & np.uint64(0xFFFF)) % np.uint64(slots - rank)).astype(np.int64)
        if rank == 0:
            slot = first = pick
        else:
            if places is None:  # each element's permutation so far: slot 0 was swapped with its first pick
                places = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
                places[rows, first], places[:, 0] = 0, first
            slot = places[rows, pick].astype(np.int64)
            places[rows, pick] = places[:, rank]
            places[:, rank] = slot
        np.minimum.at(lowest, slot, (np.uint64(rank) << np.uint64(26)) | (state >> np.uint64(38)))
        if int(lowest.max()) >> 26 <= rank:
            break
    return lowest.astype(np.uint32)


def rows_per_band(threshold: int) -> int:
    """The most slots a band can have so that no more than MISSED of the pairs at the threshold share no band."""
    missed = {rows: (1 - (threshold / 100) ** rows) ** (SLOTS // rows) for rows in range(1, SLOTS + 1) if SLOTS % rows == 0}
    return max((rows for rows in missed if missed[rows] <= MISSED), default=1)


def band_keys(values: np.ndarray, size: int, threshold: int) -> np.ndarray:
    """Keys under which a text is looked up: per band of slots, and per class of set size.

    Sets as similar as the threshold differ in size by at most that ratio, so they
    are in the same class or in neighbouring ones, and each text takes part in two.
    """
    rows = rows_per_band(threshold)
    bands = values.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64) * _STEP
    for i in range(rows):
        keys = mix(keys ^ bands[:, i]) * _STEP
    size_class = int(np.floor(np.log(size) / np.log(100 / threshold)))
    return np.concatenate([mix(keys + np.uint64(size_class)), mix(keys + np.uint64(size_class + 1))])


def _sketch(length: int, threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, ends in text_blocks(batch["text"]):
                hashes, _, offsets = hashed_words(data, ends, fold_case=True)
                rows = []
                for i in range(last - first):
                    own = shingles(hashes[offsets[i]:offsets[i + 1]], length)
                    if len(own):
                        values = signature(own)
                        rows.append((len(own), int(own.sum().view(np.int64)), int(mix(own ^ _STEP).sum().view(np.int64)),
                                     band_keys(values, len(own), threshold).view(np.int64), values.tobytes()))
                    else:
                        rows.append((0, 0, 0, None, None))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first)] + [pa.array(c, t) for c, t in zip(
                        zip(*rows), [pa.int64()] * 3 + [pa.list_(pa.int64()), pa.binary()])],
                    names=["doc_id", "n_shingles", "set1", "set2", "bands", "slots"])
    return run


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, ends in text_blocks(batch["text"]):
                hashes, _, offsets = hashed_words(data, ends, fold_case=True)
                sets = [shingles(hashes[offsets[i]:offsets[i + 1]], length) for i in range(last - first)]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, last - first), sets], names=["id", "elements"])
    return run


def _alike(threshold: int):
    """Pairs whose signatures leave it possible that they reach the threshold: five standard deviations of slack."""
    share = threshold / 100
    least = int(SLOTS * (share - 5 * (share * (1 - share) / SLOTS) ** 0.5))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, SLOTS) for c in ("slots_a", "slots_b"))
                yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= least))
    return run


def _reaches(threshold: int) -> Column:
    """Whether 100 * common shingles >= `threshold` * all shingles of both ends."""
    # Compared row by row: a batch of pairs with both full sets would take much memory outside Spark's.
    a, b = F.col("elements_a"), F.col("elements_b")
    size = lambda x: F.size(x).cast("long")
    return size(F.array_intersect(a, b)) * (100 + threshold) >= (size(a) + size(b)) * threshold


def _attach(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """`pairs` with `column` of `table` for both ends."""
    for end in "ab":
        pairs = pairs.join(table.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def _full_sets(docs: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """``id, elements``: the full shingle sets of the texts with these identifiers. Only the sets are shuffled, not the texts."""
    sets = docs.join(ids, "doc_id", "left_semi").mapInArrow(_sets(length), "id long, elements array<long>")
    return sets.where("size(elements) > 0").dropDuplicates(["id"])  # a repeated identifier may also have a text without words


def _with_sets(pairs: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """`pairs` with the full shingle sets of both ends."""
    # Spark knows the size of a written table and broadcasts it only if it is small.
    ends = cut(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    return _attach(pairs, _full_sets(docs, ends, length), "elements").select("a", "b", "elements_a", "elements_b")


def _links(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, length: int, threshold: int) -> tuple[DataFrame, DataFrame]:
    """(pairs whose signatures are alike, those that reach the threshold on their full sets)."""
    tried = cut(_attach(pairs, sketches, "slots").mapInArrow(_alike(threshold), "a long, b long"))
    return tried, cut(_with_sets(tried, docs, length).where(_reaches(threshold)).select("a", "b"))


def _across(threshold: int):
    """Components that links join within a block: each text that asks, with all others that are in another component."""
    def run(block: pa.Table) -> pa.Table:
        labels, places = np.unique(block["label"].to_numpy(), return_inverse=True)
        asks, asked = (np.flatnonzero(block[c].to_numpy()) for c in ("asks", "asked"))
        joined = []
        if len(asks) and len(asked):
            sets = block["elements"].combine_chunks()
            sizes = sets.value_lengths().to_numpy().astype(np.int64)
            codes = np.split(np.unique(sets.flatten().to_numpy(), return_inverse=True)[1], np.cumsum(sizes)[:-1])
            theirs, starts = np.concatenate([codes[i] for i in asked]), np.cumsum(sizes[asked]) - sizes[asked]
            top, own = np.arange(len(labels)), np.zeros(sizes.sum(), np.int32)
            for i in asks:
                apart = top[places[asked]] != top[places[i]]
                if apart.any():
                    own[codes[i]] = 1
                    common = np.add.reduceat(own[theirs], starts)
                    own[codes[i]] = 0
                    alike = apart & (100 * common >= threshold * (sizes[i] + sizes[asked] - common))
                    for other in np.unique(top[places[asked[alike]]]):
                        joined.append((labels[top[places[i]]], labels[other]))
                        top[top == other] = top[places[i]]
        a, b = np.array(joined, np.int64).reshape(-1, 2).T
        return pa.table({"label_a": a, "label_b": b})
    return run


def _links_across(labelled: DataFrame, docs: DataFrame, length: int, threshold: int) -> DataFrame:
    """``label_a, label_b``: components joined by links between texts that share a band.

    The texts outside a band's largest component ask, all of them are asked. Both sides are dealt
    into parts of about BLOCK shingles; every two parts meet in a group of their own.
    """
    bands = labelled.groupBy("band").agg(F.max(F.struct("size", "label")).alias("largest"), F.min("label").alias("low"),
                                         F.max("label").alias("high")).where("low < high")
    texts = labelled.join(bands, "band").select("band", "id", "label", "n_shingles", (F.col("label") != F.col("largest.label")).alias("asks"))
    parts = lambda n: F.ceil(F.sum(n) / BLOCK)
    texts = cut(texts.join(texts.groupBy("band").agg(parts(F.when(F.col("asks"), F.col("n_shingles"))).alias("rows"),
                                                     parts("n_shingles").alias("columns")), "band"))
    texts = texts.join(_full_sets(docs, texts.select(F.col("id").alias("doc_id")).distinct(), length), "id").withColumns(
        {"row": F.pmod(F.xxhash64("id"), "rows"), "column": F.pmod(F.xxhash64("id", F.lit(1)), "columns")})
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    asked = texts.withColumn("i", every("rows")).select(
        "band", "i", F.col("column").alias("j"), "label", "elements", (F.col("asks") & (F.col("i") == F.col("row"))).alias("asks"), F.lit(True).alias("asked"))
    asking = texts.where("asks and columns > 1").withColumn("j", every("columns")).where("j <> column").select(
        "band", F.col("row").alias("i"), "j", "label", "elements", "asks", F.lit(False).alias("asked"))
    return asked.unionByName(asking).groupBy("band", "i", "j").applyInArrow(_across(threshold), "label_a long, label_b long").distinct()


def _join_up(labelled: DataFrame, links: DataFrame) -> DataFrame:
    """`labelled` after the components that `links` connects have become one."""
    merged = components(links)
    return cut(labelled.join(merged, F.col("label") == F.col("node"), "left").select(
        "band", "id", "n", "n_shingles", "met", F.coalesce("component", "label").alias("label")))


def _pair(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 5, threshold: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of `docs`.

    Shingles are runs of `length` words, A to Z in lower case; a shorter text is one
    shingle. Texts are linked if 100 * common shingles >= `threshold` * all their shingles.
    A component is named after its smallest identifier, whose row is kept. Null
    texts and texts without words have no shingles and no links. Repeated rows
    share their component. Rows with a null identifier are kept; they have no
    component.
    """
    docs = docs.select(docs[key].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    rows = cut(docs.mapInArrow(_sketch(length, threshold), "doc_id long, n_shingles long, set1 long, set2 long, bands array<long>, slots binary"))
    same = ["n_shingles", "set1", "set2"]
    classes = cut(rows.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id")))
    sketches = rows.join(classes, rows.doc_id == classes.id, "left_semi").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id")
    members = sketches.select("id", "n_shingles", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = members.join(sizes, "band")
    met = shared.groupBy("id").agg(F.sum("n").alias("met"))
    shared = cut(shared.select("band", "id", "n", "n_shingles").join(met, "id"))
    tried = docs.sparkSession.createDataFrame([], "a long, b long")
    labelled = shared.withColumns({"label": F.col("id"), "size": F.lit(1).cast("long")})
    for turn in range(TURNS):
        orders = [F.col("met")] if turn == 0 else [F.xxhash64("id", "band", F.lit(turn * HUBS + k)) for k in range(HUBS)]
        # Small bands are compared in full in the second turn and need no more hubs.
        wide = labelled.where(F.col("n") > FEW) if turn else labelled
        hubs = wide.groupBy("band").agg(F.array(*(F.max(F.struct(order.alias("order"), "id", "label", "size")) for order in orders)).alias("hubs"),
                                            F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        pairs = (wide.join(hubs.select("band", F.explode("hubs").alias("hub")), "band")
                 .where("label <> hub.label and size <= hub.size").select(*_pair("id", "hub.id")))
        if turn == 1:
            few = labelled.where(F.col("n") <= FEW).select("band", "id", "label")
            others = few.select("band", F.col("id").alias("other"), F.col("label").alias("other_label"))
            pairs = pairs.unionByName(few.join(others, "band").where("id < other and label <> other_label").select(*_pair("id", "other")))
        pairs = pairs.distinct()
        new, found = _links(pairs.join(tried, ["a", "b"], "left_anti"), sketches, docs, length, threshold)
        tried = tried.unionByName(new)
        if not found.isEmpty():
            labelled = _join_up(labelled, _attach(found, labelled.select("id", "label").distinct(), "label").select("label_a", "label_b").distinct())
            # Sizes are told apart above that of a single text, which is in at most this many bands.
            single = 2 * SLOTS // rows_per_band(threshold)
            large = labelled.groupBy("label").agg(F.count("*").alias("size")).where(F.col("size") > single)
            labelled = cut(labelled.join(large, "label", "left").withColumn("size", F.coalesce("size", F.lit(single).cast("long"))))
    links = cut(_links_across(labelled.where(F.col("n") > FEW), docs, length, threshold))
    if not links.isEmpty():
        labelled = _join_up(labelled, links)
    joined = labelled.select("id", F.col("label").alias("component")).distinct()
    named = classes.join(joined, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    out = rows.select("doc_id", *same).join(named, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (``doc_id, text``) that near_duplicates keeps, with the same columns."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Components of documents that share 85 in 100 three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), length=3, threshold=85)
