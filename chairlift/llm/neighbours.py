"""Nearest vectors by counting collisions in sorted projections.

Vectors are dealt over shards. A shard projects its vectors on random directions and
sorts each projection. Around a query's own projections lie windows that grow with a
search radius; a vector's collisions are the windows that hold it. Vectors within
the radius rarely have fewer than LEAST collisions, so those with at least that many
are compared on the original vectors. The radius grows until as many neighbours as
sought lie within it, or until the windows hold the whole shard. Each growth only
counts what is new in the windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairlift.llm.text import partitions

PROJECTIONS = 64
LEAST = 37  # a vector at the search radius has 43.7 collisions on average, with a deviation of 3.7
GROWTH = 1.2
SAMPLE = 16  # vectors of a shard that set its first radius
MOST_ROWS = 1 << 18  # vectors in a shard
FOUND = "query_id long, vec_id long, score double"


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    gap = vectors.astype(np.float64) - query
    return np.sqrt(np.einsum("ij,ij->i", gap, gap))


class Shard:
    """Vectors of equal length with their sorted projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int):
        self.ids, self.vectors, self.count = ids, vectors, count
        self.directions = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], PROJECTIONS))
        projected = (vectors @ self.directions).T
        self.order = np.argsort(projected, axis=1, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(projected, self.order, axis=1)
        some = range(0, len(ids), max(1, len(ids) // SAMPLE))
        nth = min(count, len(ids) - 1)
        usual = np.median([np.partition(distances(vectors, vectors[k].astype(np.float64)), nth)[nth] for k in some])
        # Among copies the usual distance is 0; windows then start just above the rounding of projections.
        self.radius = max(float(usual), 1e-3 * float(np.ptp(self.values)) + 1e-9 * float(abs(self.values).max()))

    def nearest(self, own: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(identifiers, distances) of the nearest vectors found, without those that carry the query's identifier."""
        n, centre = len(self.ids), query @ self.directions
        low = high = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre)])
        hits, fresh = np.zeros(n, np.uint8), self.ids != own
        ids, scores, radius = self.ids[:0], np.zeros(0), self.radius
        while True:
            now_low = np.array([np.searchsorted(v, c - radius) for v, c in zip(self.values, centre)])
            now_high = np.array([np.searchsorted(v, c + radius, "right") for v, c in zip(self.values, centre)])
            for order, a, b, c, d in zip(self.order, now_low.tolist(), low.tolist(), high.tolist(), now_high.tolist()):
                hits[order[a:b]] += 1
                hits[order[c:d]] += 1
            low, high = now_low, now_high
            met = np.flatnonzero((hits >= LEAST) & fresh)
            fresh[met] = False
            ids, scores = closest(np.concatenate([ids, self.ids[met]]), np.concatenate([scores, distances(self.vectors[met], query)]), self.count)
            full = len(ids) == self.count
            if full and scores[-1] <= radius or not low.any() and (high == n).all():
                return ids, scores
            # The farthest neighbour so far is as far as the search has to reach.
            radius = min(GROWTH * radius, scores[-1]) if full else GROWTH * radius


def closest(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` nearest identifiers, nearest first, ties to the smaller one; each once."""
    if len(ids) > 4 * count:
        near = scores <= np.partition(scores, 2 * count)[2 * count]
        if len(np.unique(ids[near])) >= count:
            ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, scores))
    ids, scores = ids[order], scores[order]
    first = np.sort(np.unique(ids, return_index=True)[1])[:count]
    return ids[first], scores[first]


def _search(count: int):
    """Rows in order of shard, length and role, vectors before queries -> each query's nearest vectors in the shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, vectors, shard = None, [], [], None
        for batch in batches:
            keys = list(zip(*(batch[c].to_pylist() for c in ("shard", "length", "asks"))))
            edges = [0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), len(keys)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                *here, asks = keys[first]
                part = batch.slice(first, last - first)
                own, rows = part["vec_id"].to_numpy(), part["vector"].flatten().to_numpy().reshape(last - first, -1)
                if here != place:
                    place, ids, vectors, shard = here, [], [], None
                if not asks:
                    ids.append(own)
                    vectors.append(rows)
                    continue
                if shard is None:
                    if not ids:
                        continue
                    shard = Shard(np.concatenate(ids), np.concatenate(vectors), count)
                    ids, vectors = [True], []
                found = [(q, *shard.nearest(q, v)) for q, v in zip(own.tolist(), rows.astype(np.float64))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(own, [len(f[1]) for f in found])), pa.array(np.concatenate([f[1] for f in found])),
                    pa.array(np.concatenate([f[2] for f in found]))], names=["query_id", "vec_id", "score"])
    return run


def usable(vectors: DataFrame, vector: str, key: str) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector has only finite components, not all of them zero."""
    return vectors.select(vectors[key].cast("long").alias("vec_id"), vectors[vector].alias("vector")).where(
        "vec_id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and abs(x) < double('Infinity'))")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 10, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``query_id, rank, vec_id, score``: the `count` vectors with the smallest Euclidean distance to each query.

    Nearest first, ties to the smaller identifier; fewer rows if there are fewer
    vectors. A query never finds its own identifier. Rows without an identifier and
    vectors that are null, empty, zero or hold null or non-finite components take no
    part; vectors of different lengths never meet. Of queries that repeat an identifier, the
    one with the smallest vector is asked. Repeated identifiers are found once.

    Every shard answers every query, and its answers are merged. Vectors are
    shuffled once, queries once per shard; the number of shards grows with the root
    of the number of vectors, so that neither dominates.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, vector, key)
    n = rows.count()
    shards = max(-(-int(n ** 0.5) // 16), -(-n // MOST_ROWS), 1)
    asked = usable(queries, vector, key).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "vec_id", "vector")
    dealt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).cast("int")
    both = rows.select(dealt.alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector").unionByName(asked).withColumn("length", F.size("vector"))
    found = (both.repartition(max(shards, partitions(spark)), "shard").sortWithinPartitions("shard", "length", "asks", "vec_id")
             .mapInArrow(_search(count), FOUND).groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
