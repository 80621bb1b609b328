"""Exact running totals and quantiles without a single-task window.

A running total over a whole table ordered by a value is a window with no
partition key, which Spark evaluates in one task. Here the ordered values are
first cut into ranges by approximate quantiles, each range is totalled, the
range totals are turned into offsets (a tiny window over at most
`buckets` rows per group), and the running total inside each range is a
window partitioned by (group, range). The result is exact; the sketch only
decides how the work is split.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chairlift.session import shared_root

SKETCH_ACCURACY = 10_000


def running_totals(df: DataFrame, value_col: str, weight_cols: list[str],
                   partition_cols: list[str] | tuple = (), descending: bool = False,
                   tiebreak_cols: list[str] | tuple = (), buckets: int | None = None,
                   prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of weight_cols, ordered by value_col within each group.

    df must be numeric in value_col. Rows equal in (group, value, tiebreaks)
    should be pre-aggregated; otherwise their relative order is arbitrary.
    `buckets` (value ranges per group) defaults to the session's number of
    shuffle partitions, at least two. The rows are checkpointed, since bounds,
    range totals and the result each read them; nothing passes through the driver.
    The number of groups must be small, as their bounds are broadcast.
    """
    spark = df.sparkSession
    shared_root(spark)
    groups = list(partition_cols) or ["_all"]
    key = -F.col(value_col) if descending else F.col(value_col)
    data = df.withColumns({"_k": key.cast("double"), "_all": F.lit(0)}).checkpoint()

    buckets = max(2, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    fractions = [i / buckets for i in range(1, buckets)]
    sketch = F.coalesce(F.percentile_approx("_k", fractions, SKETCH_ACCURACY), F.array().cast("array<double>")).alias("_bounds")
    # Every step-th bound finds the stretch of bounds to look through.
    step = math.isqrt(buckets - 1) + 1
    # Stored, so that totals and result are sure to use the same bounds.
    bounds = data.groupBy(*groups).agg(sketch).checkpoint()
    bucketed = data.join(F.broadcast(bounds), groups)
    bucketed = bucketed.withColumn("_coarse", F.filter("_bounds", lambda b, i: (i + 1) % step == 0))
    skipped = F.size(F.filter("_coarse", lambda b: b < F.col("_k"))) * step
    bucketed = (bucketed.withColumn("_skipped", skipped)
                .withColumn("_b", F.col("_skipped") + F.size(F.filter(
                    F.slice("_bounds", F.col("_skipped") + 1, step), lambda b: b < F.col("_k"))))
                .drop("_bounds", "_coarse", "_skipped"))

    within = (Window.partitionBy(*groups, "_b").orderBy("_k", *tiebreak_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = bucketed.groupBy(*groups, "_b").agg(*[F.sum(w).alias(f"_t_{w}") for w in weight_cols])
    earlier = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_b", *[F.coalesce(F.sum(f"_t_{w}").over(earlier), F.lit(0)).alias(f"_o_{w}") for w in weight_cols])
    out = bucketed.join(offsets, groups + ["_b"])
    out = out.withColumns({f"{prefix}{w}": F.col(f"_o_{w}") + F.sum(w).over(within) for w in weight_cols})
    return out.drop("_k", "_b", "_all", *[f"_o_{w}" for w in weight_cols])


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, value) rows for the given numeric columns, values as double."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "feature", "value")


def exact_quantiles(values: DataFrame, probabilities: list[float],
                    group_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Exact quantiles per group, interpolated linearly at p * (n - 1).

    values holds one row per observation; NULL values are ignored. Returns
    one row per (group, p) with columns group, p and q. Distinct values are
    counted first, so repeated values cost one row each.
    """
    counts = (values.where(F.col(value_col).isNotNull())
              .groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("w")))
    ranked = running_totals(counts, value_col, ["w"], partition_cols=[group_col])

    sizes = counts.groupBy(group_col).agg(F.sum("w").alias("n"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    targets = (sizes.select(group_col, "n", F.explode(probs).alias("p"))
               .withColumn("pos", F.col("p") * (F.col("n") - 1))
               .withColumn("lo", F.floor("pos"))
               .withColumn("frac", F.col("pos") - F.col("lo"))
               .withColumn("hi", F.least(F.col("lo") + 1, F.col("n") - 1)))

    first_rank = F.col("cum_w") - F.col("w")

    def holds(rank: Column) -> Column:
        return (first_rank <= rank) & (rank < F.col("cum_w"))

    hits = ranked.join(F.broadcast(targets), group_col).where(holds(F.col("lo")) | holds(F.col("hi")))
    picked = hits.groupBy(group_col, "p", "frac").agg(
        F.max(F.when(holds(F.col("lo")), F.col(value_col))).alias("v_lo"),
        F.max(F.when(holds(F.col("hi")), F.col(value_col))).alias("v_hi"))
    q = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")
    return picked.select(group_col, "p", q.alias("q"))


def wide_quantiles(df: DataFrame, columns: list[str], probabilities: dict[str, float]) -> DataFrame:
    """One row per column with one exact quantile column per named probability."""
    result = exact_quantiles(long_values(df, columns), list(probabilities.values()))
    pivoted = result.groupBy("feature").agg(*[
        F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name)
        for name, p in probabilities.items()])
    return _all_features(df, columns).join(pivoted, "feature", "left")


def _all_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """A small table listing the columns in order, with their position."""
    spark = df.sparkSession
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, _pos int")


def sorted_report(df: DataFrame, *cols) -> DataFrame:
    """Sort a small report result in one task.

    A global orderBy samples its input to pick range boundaries, which runs
    the whole upstream plan an extra time; a report of a few dozen rows is
    instead moved to one partition and sorted there.
    """
    return df.repartition(1).sortWithinPartitions(*cols)


def stack_rows(row_df: DataFrame, entries: list[dict[str, Column]]) -> DataFrame:
    """Turn one wide row into several rows; each entry maps output names to expressions."""
    structs = [F.struct(*[expr.alias(name) for name, expr in entry.items()]) for entry in entries]
    return row_df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
