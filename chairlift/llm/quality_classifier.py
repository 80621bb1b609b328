"""A quality classifier co-trained on two views of each document.

One classifier sees the text's content (how often characters and runs of three
bytes occur, and how evenly), the
other the page's metadata (source, language, length, layout of lines). Each round, both score all documents without a label, and each one's confident verdicts become
training rows for the other unless that one leans the other way. At the end both views' scores are calibrated on
labelled documents kept out of training, and added up.

The models are small and fitted on the driver from at most MOST_LABELLED labelled
documents and MOST_PSEUDO new ones per round, view and verdict. Everything else
covers all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairlift.llm.text import SPACE, cut, text_blocks

MOST_LABELLED = 20_000
MOST_PSEUDO = 1_000
ROUNDS = 3
SURE = 0.98
CHARACTERS, RUNS, PLACE = 160, 128, 32  # buckets for bytes, for runs of three, and for source and language
PRIOR_BYTES = 100  # added to each text's length, so that short texts stay near the average
VIEWS = ("content", "metadata")


def _bucket(names: list[str | None], seed: int) -> np.ndarray:
    """A small stable number for each name."""
    known = {n: (sum((i + seed) * b for i, b in enumerate((n or "").encode(), 1)) + (n is None)) % PLACE for n in set(names)}
    return np.array([known[n] for n in names])


def describe(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The two views of a batch of ``text, source, lang``: one row of numbers per document each."""
    content = np.zeros((len(batch), CHARACTERS + RUNS + 1), np.float32)
    layout = np.zeros((len(batch), 4), np.float32)
    for first, last, data, ends in text_blocks(batch["text"]):
        codes = data.astype(np.uint32)
        codes[2:] += (codes[1:-1] * 577 + data[:-2].astype(np.uint32) * 7919)
        codes = ((codes * np.uint32(2654435761)) >> np.uint32(22)).astype(np.int64)
        characters = np.where(data < 128, data, 128 + data % 32).astype(np.int64)
        for i in range(last - first):
            body = data[ends[i]:ends[i + 1]]
            n = max(1, len(body))
            runs = np.bincount(codes[ends[i]:ends[i + 1]], minlength=1024) / (n + PRIOR_BYTES)
            content[first + i, :CHARACTERS] = np.bincount(characters[ends[i]:ends[i + 1]], minlength=CHARACTERS) / (n + PRIOR_BYTES)
            content[first + i, CHARACTERS:-1] = runs.reshape(RUNS, -1).sum(axis=1)
            content[first + i, -1] = (runs ** 2).sum()  # high if a few runs make up the text
            lines, gaps = int((body == 10).sum()), int(SPACE[body].sum())
            layout[first + i] = np.log(n) / 10, np.log(n / (1 + lines)) / 10, np.log(n / (1 + gaps)) / 3, lines == 0
    np.sqrt(content, out=content)
    place = np.zeros((len(batch), 2 * PLACE), np.float32)
    rows = np.arange(len(batch))
    place[rows, _bucket(batch["source"].to_pylist(), 3)] = 1
    place[rows, PLACE + _bucket(batch["lang"].to_pylist(), 11)] = 1
    return content, np.hstack([layout, place])


def fit(rows: np.ndarray, good: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, intercept last, by Newton's method."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)]).astype(np.float64)
    weights = np.zeros(rows.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, rows.T @ (good - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def score(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return rows @ weights[:-1] + weights[-1]


@dataclass
class Model:
    """Weights of both views, and what their scores weigh in the sum."""
    content: np.ndarray
    metadata: np.ndarray
    calibration: dict[str, np.ndarray]  # view: slope and intercept
    prior: float

    def probabilities(self, content: np.ndarray, metadata: np.ndarray) -> list[np.ndarray]:
        """Of being good: by content, by metadata, and by both taken as independent witnesses."""
        odds = [score(score(x, w)[:, None], self.calibration[v])
                for x, w, v in ((content, self.content, "content"), (metadata, self.metadata, "metadata"))]
        return [1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (*odds, odds[0] + odds[1] - self.prior)]


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 1000):
            part = batch.slice(first, 1000)
            yield pa.RecordBatch.from_arrays([part["doc_id"]] + [pa.array(list(x), pa.list_(pa.float32())) for x in describe(part)],
                                             names=["doc_id", *VIEWS])


def _matrix(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _scores(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = model.probabilities(_matrix(batch["content"]), _matrix(batch["metadata"]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found)], names=["doc_id", "by_content", "by_metadata", "score"])
    return run


SCORES = "doc_id long, by_content double, by_metadata double, score double"


def _train(data: dict[str, tuple[np.ndarray, np.ndarray]], held: tuple, prior: float) -> Model:
    """Fit each view on its rows; calibrate on the labelled documents held out."""
    weights = {v: fit(*data[v]) for v in VIEWS}
    content, metadata, good = held
    calibration = {v: fit(score(x, weights[v])[:, None], good, 1.0) for v, x in zip(VIEWS, (content, metadata))}
    return Model(weights["content"], weights["metadata"], calibration, prior)


def train(docs: DataFrame, labels: DataFrame) -> tuple[Model | None, DataFrame]:
    """(the model, the documents' views). No model without both good and bad labelled documents."""
    views = cut(docs.select("doc_id", "text", "source", "lang").mapInArrow(
        _views, "doc_id long, content array<float>, metadata array<float>"))
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)  # a bounded table
    known = views.join(F.broadcast(sample), "doc_id").orderBy("doc_id").toArrow()
    good = known["good"].to_numpy().astype(float)
    if len(set(good)) < 2 or min((good == 0).sum(), (good == 1).sum()) < 10:
        return None, views
    content, metadata = _matrix(known["content"]), _matrix(known["metadata"])
    held = np.arange(len(good)) % 4 == 0
    data = {"content": (content[~held], good[~held]), "metadata": (metadata[~held], good[~held])}
    check = content[held], metadata[held], good[held]
    prior = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    model = _train(data, check, prior)
    taught = {v: [data[v]] for v in VIEWS}
    for turn in range(ROUNDS):
        # Scores are joined with the labels rather than the views, whose rows are forty times as wide.
        scored = cut(views.mapInArrow(_scores(model), SCORES).join(labels, "doc_id", "left_anti"))
        for teacher, pupil in (VIEWS, VIEWS[::-1]):
            for verdict in (0, 1):
                sure, doubt = F.col(f"by_{teacher}"), F.col(f"by_{pupil}")
                agreed = (sure >= SURE) & (doubt > 0.5) if verdict else (sure <= 1 - SURE) & (doubt < 0.5)
                chosen = scored.where(agreed).select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(turn)), "doc_id").limit(MOST_PSEUDO)
                rows = views.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select(pupil).toArrow()
                if len(rows):
                    taught[pupil].append((_matrix(rows[pupil]), np.full(len(rows), float(verdict))))
        model = _train({v: tuple(np.concatenate(x) for x in zip(*taught[v])) for v in VIEWS}, check, prior)
    return model, views


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id, by_content, by_metadata, score, kept`` for every row of `docs` (``doc_id, text, source, lang``).

    `labels` has ``doc_id, quality`` (1 good, 0 bad). Null texts are scored as
    empty, null sources and languages as values of their own, repeated rows
    alike. With fewer than ten good or bad labelled documents there is no verdict:
    scores are null and everything is kept.
    """
    model, views = train(docs, labels)
    if model is None:
        return views.select("doc_id", *[F.lit(None).cast("double").alias(c) for c in ("by_content", "by_metadata", "score")],
                            F.lit(True).alias("kept"))
    return views.mapInArrow(_scores(model), SCORES).withColumn("kept", F.col("score") >= least)


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of `docs` that the classifier does not reject, with the same columns."""
    model, _ = train(docs, labels)
    if model is None:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                yield part.filter(pa.array(model.probabilities(*describe(part))[2] >= least))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    read = lambda name: spark.read.parquet(f"{sf_dir}/{name}.parquet")
    return quality_scores(read("documents"), read("labels"))
