"""Why a churn model scores customers as it does: Shapley values of its features.

The worth of a set of known features is the model's expected log-odds of churn when a
split on an unknown feature sends a row both ways, in proportion to the weight of
the training rows there. A leaf then counts in full if the row meets all its
conditions on known features, times the shares of the branches on unknown ones. A
feature's average over all orders in which features become known is an integral
over the chance that another feature is already known; it is a polynomial, so a
few nodes give it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairlift.operators.boosting import Trees
from chairlift.operators.model import ChurnModel, prepared
from chairlift.operators.quality import CATEGORICAL

ROWS = 10_000  # explained at a time


@dataclass
class Leaf:
    """A leaf holds the rows with low < value <= high in each of its columns."""
    columns: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray  # of the rows' weight that the branches on a column keep
    value: float


_quadrature = cache(np.polynomial.legendre.leggauss)


def leaves(trees: Trees) -> list[Leaf]:
    found = []
    for root in trees.roots:
        waiting = [(root, {})]
        while waiting:
            node, path = waiting.pop()
            if trees.left[node] == node:
                bounds = np.array(list(path.values())).reshape(-1, 3)
                found.append(Leaf(np.array(list(path), int), *bounds.T, float(trees.value[node])))
                continue
            column, edge = int(trees.feature[node]), trees.edge[node]
            low, high, share = path.get(column, (-np.inf, np.inf, 1.0))
            for child, bounds in ((trees.left[node], (low, min(high, edge))), (trees.right[node], (max(low, edge), high))):
                part = trees.cover[child] / trees.cover[node] if trees.cover[node] else 0.5
                waiting.append((child, path | {column: (*bounds, share * part)}))
    return found


def expected_margin(trees: Trees, paths: list[Leaf]) -> float:
    """Log-odds of renewal when no feature is known."""
    return trees.base + sum(leaf.value * float(np.prod(leaf.share)) for leaf in paths)


def contributions(paths: list[Leaf], rows: np.ndarray) -> np.ndarray:
    """Shapley value of every column for every row, towards the log-odds of renewal."""
    out = np.zeros(rows.shape[::-1])
    columns = np.ascontiguousarray(rows.T)
    below: dict[tuple[int, float], np.ndarray] = {}  # leaves share most of their bounds

    def upto(column: int, edge: float) -> np.ndarray:
        if (column, edge) not in below:
            below[column, edge] = columns[column] <= edge
        return below[column, edge]

    for leaf in paths:
        m = len(leaf.columns)
        if not m:
            continue
        # Rows that meet the same conditions have the same contributions.
        number = np.min_scalar_type((1 << m) - 1)
        kind = np.zeros(len(rows), number)
        for i, (column, low, high) in enumerate(zip(leaf.columns.tolist(), leaf.low.tolist(), leaf.high.tolist())):
            kind |= (upto(column, high) > upto(column, low)).astype(number) << number.type(i)
        kind = kind.astype(np.intp)
        kinds = np.flatnonzero(np.bincount(kind, minlength=1 << m))
        met = (kinds[:, None] >> np.arange(m) & 1).astype(float)
        nodes, weights = _quadrature(m // 2 + 1)
        known = (nodes + 1) / 2
        each = leaf.share[:, None] * (1 - known) + met[:, :, None] * known
        others = np.ones_like(each)
        for i in range(1, m):  # the product of those before, then of those after
            others[:, i] = others[:, i - 1] * each[:, i - 1]
        after = np.ones_like(each[:, 0])
        for i in range(m - 2, -1, -1):
            after *= each[:, i + 1]
            others[:, i] *= after
        values = np.zeros((m, 1 << m))
        values[:, kinds] = (leaf.value * (met - leaf.share) * (others @ (weights / 2))).T
        for column, value in zip(leaf.columns, values):
            out[column] += value.take(kind)
    return out.T


def numeric_inputs(model: ChurnModel) -> list[str]:
    """The features behind the first columns of the model's matrix; indicators of the state follow them."""
    inputs = [c.removeprefix("_prep_") for c in model.preparation.stages[-1].getInputCols()]
    return [c for c in inputs if c != "state_vec"]


def churn_drivers(model: ChurnModel, features: DataFrame, names: list[str]) -> DataFrame:
    """How much each feature in `names` moves the log-odds of churn over all rows.

    ``importance`` is the mean absolute contribution, ``mean_contribution`` the signed
    mean; ``baseline`` plus all mean contributions is ``mean_log_odds``. Features that the
    model does not use get 0.
    """
    paths = leaves(model.trees)
    base = -expected_margin(model.trees, paths)
    shared = features.sparkSession.sparkContext.broadcast((paths, names, numeric_inputs(model)))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        paths, names, numeric = shared.value
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                rows = np.stack(batch["features"].iloc[first:first + ROWS].to_numpy())
                of = np.array(numeric + [CATEGORICAL] * (rows.shape[1] - len(numeric)))
                moved = pd.DataFrame(-contributions(paths, rows).T).groupby(of).sum().reindex(names, fill_value=0.0)
                yield pd.DataFrame({"feature": names, "n": len(rows), "size": moved.abs().sum(axis=1), "moved": moved.sum(axis=1)})

    sums = (prepared(model.preparation, features).select("features").mapInPandas(explain, "feature string, n long, size double, moved double")
            .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("size").alias("size"), F.sum("moved").alias("moved")))
    # One row per feature is left, so these windows are small.
    every = Window.partitionBy()
    mean = F.col("moved") / F.col("n")
    return sums.select("feature", (F.col("size") / F.col("n")).alias("importance"), mean.alias("mean_contribution"), F.lit(base).alias("baseline"),
                       (F.lit(base) + F.sum(mean).over(every)).alias("mean_log_odds")).withColumn(
        "importance_rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))
