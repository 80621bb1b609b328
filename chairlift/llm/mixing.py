"""Mix overlapping sources to target weights.

Documents are totalled by membership pattern (the set of sources that hold
them). A minimum-cost flow routes each pattern's words to the sources' quotas,
where each further repetition of a text costs more than the one before. Within a
pattern, all documents are repeated equally often and a seeded order decides
which ones are taken once more.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairlift.llm.text import cut, word_count

REPEATS = 3
SLICES = 4096  # parts of a pattern's seeded order that are totalled on their own


def share_out(sizes: dict, weights: dict, repeats: int = REPEATS) -> dict:
    """Words per source: all words shared by weight, none above `repeats` times its size."""
    total, targets = float(sum(sizes.values())), {}
    open_ = dict(weights)
    while open_:
        rest = total - sum(targets.values())
        whole = sum(open_.values())
        full = [s for s in open_ if rest * open_[s] / whole > repeats * sizes[s]]
        if not full:
            return targets | {s: rest * w / whole for s, w in open_.items()}
        for s in full:
            targets[s] = float(repeats * sizes[s])
            del open_[s]
    return targets


def route(capacity: dict, members: dict, quota: dict, repeats: int = REPEATS) -> dict:
    """Words to take from each pattern: a maximum flow to the quotas at the lowest cost of repetition.

    The k-th use of a word costs the same everywhere and more than the (k-1)-th,
    so cheapest paths first means: route all that single use allows, then open
    each pattern's next repetition and go on from the flow so far.
    """
    flow = {(p, s): 0 for p in capacity for s in members[p]}
    used, left = dict.fromkeys(capacity, 0), dict(quota)
    holders: dict = {}
    for p, s in flow:
        holders.setdefault(s, []).append(p)
    for use in range(1, repeats + 1):
        while True:
            # From patterns with words left, through sources (and back along flow), to a source with quota left.
            came, queue, end = {}, deque(), None
            for p in capacity:
                if used[p] < use * capacity[p]:
                    came["pattern", p] = None
                    queue.append(("pattern", p))
            while queue and end is None:
                node = kind, name = queue.popleft()
                nexts = ([("source", s) for s in members[name]] if kind == "pattern" else
                         [("pattern", p) for p in holders[name] if flow[p, name] > 0])
                for x in nexts:
                    if x not in came:
                        came[x] = node
                        queue.append(x)
                        if x[0] == "source" and left[x[1]] > 0:
                            end = x
                            break
            if end is None:
                break
            path = [end]
            while came[path[-1]] is not None:
                path.append(came[path[-1]])
            path.reverse()
            amount = min([left[end[1]], use * capacity[path[0][1]] - used[path[0][1]]] +
                         [flow[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "source"])
            for a, b in zip(path, path[1:]):
                if a[0] == "pattern":
                    flow[a[1], b[1]] += amount
                else:
                    flow[b[1], a[1]] -= amount
            used[path[0][1]] += amount
            left[end[1]] -= amount
    return used


def take_words(sized: DataFrame, quota: dict, seed: int = 0, repeats: int = REPEATS) -> DataFrame:
    """`sized` (``doc_id, size, sources``) with ``taken``: words to take, repetitions counted.

    Sources without a quota take nothing. The last document taken of a pattern
    may be taken in part, so that quotas are met to the word. The patterns come to
    the driver; there are as many as combinations of sources, whatever the number
    of documents.
    """
    order = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40))
    rows = cut(sized.withColumns({"pattern": F.to_json(F.array_sort(F.array_distinct("sources"))), "order": order})
               .withColumn("slice", (F.col("order") / ((1 << 40) // SLICES)).cast("int")))
    slices = cut(rows.groupBy("pattern", "slice").agg(F.sum("size").alias("words"), F.first("sources").alias("sources")))
    patterns = slices.groupBy("pattern").agg(F.sum("words").alias("words"), F.first("sources").alias("sources")).collect()
    patterns.sort(key=lambda r: r.pattern)
    capacity = {r.pattern: r.words for r in patterns}
    used = route(capacity, {r.pattern: [s for s in dict.fromkeys(r.sources) if s in quota] for r in patterns}, quota, repeats)
    plan = pd.DataFrame({"pattern": list(used), "every": [u // max(1, capacity[p]) for p, u in used.items()],
                         "rest": [u % max(1, capacity[p]) for p, u in used.items()]})
    plan = sized.sparkSession.createDataFrame(plan, "pattern string, every long, rest long")
    before = Window.partitionBy("pattern").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("pattern", "slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("pattern", "slice").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("passed", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(slices, ["pattern", "slice"]).join(F.broadcast(plan), "pattern"))
    once_more = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("start") - F.col("passed")))
    return rows.withColumn("taken", F.col("every") * F.col("size") + once_more).select(*sized.columns, "taken")


def mix_by_weight(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of `docs` (``doc_id, text, source``).

    The sources, by code point with null last, weigh 1, 2, 3, 1, 2, 3 and so on.
    Together they take as many words as there are; no document is taken more
    than three times. Empty and null texts have size 0 and are never taken.
    """
    sized = cut(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sizes = {r.source: r.size for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_out(sizes, {s: 1 + i % 3 for i, s in enumerate(sources)})
    taken = take_words(sized.withColumn("sources", F.array("source")), {s: round(t) for s, t in targets.items()}, seed)
    known = pd.DataFrame({"name": sources, "source_size": [sizes[s] for s in sources], "target": [targets[s] for s in sources]},
                         dtype=object)
    known = docs.sparkSession.createDataFrame(known, "name string, source_size long, target double")
    return taken.join(F.broadcast(known), taken.source.eqNullSafe(known.name)).select(
        "doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """`docs` mixed by weight: each row as often as its words are taken, to the nearest whole number."""
    times = (mix_by_weight(docs, seed=seed).groupBy(F.col("doc_id").alias("_taken_id"))
             .agg(F.max(F.round(F.try_divide("taken", "size"))).cast("int").alias("_times")).where("_times > 0"))
    return (docs.join(times, docs["doc_id"].eqNullSafe(times["_taken_id"]))
            .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns))


def source_mixture(spark, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mixture of all sources takes."""
    return mix_by_weight(spark.read.parquet(f"{sf_dir}/documents.parquet"))
