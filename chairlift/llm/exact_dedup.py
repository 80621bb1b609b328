"""Exact duplicates by sorting the texts themselves.

Spark samples splitters, range-partitions the rows by how their texts start and
sorts each range by whole texts, on disk if need be. Equal texts are then
neighbours, and each group of neighbours keeps the row with the largest (or smallest) identifier. A text that
holds more than a thousandth of all rows is first dealt into pieces by
identifier, so its copies spread over many ranges; the pieces' winners, a few
rows for each such text, are compared once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chairlift.llm.text import cut

PIECES = 64


def mark_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: str = "largest") -> DataFrame:
    """One row per input row: ``row`` (its other columns), ``text``, ``keep_id``, ``group_size``, ``kept``.

    Null texts count as empty. Of rows with equal texts exactly one is kept: the
    one with the largest identifier (``keep="smallest"``: the smallest; null ones
    last). Rows repeated with one identifier are copies of each other like any
    others. An empty table gives an empty result.
    """
    order = {"largest": F.desc_nulls_last, "smallest": F.asc_nulls_last}[keep]
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c != text] or [F.lit(None)]).alias("row"),
        docs[key].alias("id"), docs[text].isNull().alias("was_null"),
        F.coalesce(docs[text], F.lit("")).alias("text")).withColumn("print", F.xxhash64("text"))
    # Fewer than a thousand texts can each hold over a thousandth of the rows: a bounded broadcast.
    common = rows.groupBy("print").agg(F.count("*").alias("n")).where(F.col("n") > docs.count() / 1000.0)
    common = common.select("print", (F.col("n") > 1).alias("common"))
    rows = rows.join(F.broadcast(common), "print", "left").withColumn(
        "piece", F.when(F.col("common"), F.pmod(F.xxhash64("id"), F.lit(PIECES)) + 1).otherwise(0))
    # Splitters hold the start of a text and its hash: the driver never sees whole texts.
    rows = rows.withColumn("head", F.substring("text", 1, 32))
    same = Window.partitionBy("head", "print", "piece", "text")
    rows = (rows.repartitionByRange("head", "print", "piece")
            .withColumn("rank", F.row_number().over(same.orderBy(order("id"))))
            .withColumn("keep_id", F.first("id").over(same.orderBy(order("id"))))
            .withColumn("group_size", F.count("*").over(same)))
    return rows.select("row", "text", "was_null", "id", "piece", "rank", "keep_id", "group_size",
                       F.sha2(F.col("text"), 256).alias("text_sha256"))


def settle(marked: DataFrame, keep: str = "largest") -> DataFrame:
    """Compare the winners of the pieces of common texts and carry the result to all their rows."""
    best = F.max if keep == "largest" else F.min
    known = F.col("keep_id").isNotNull() if keep == "largest" else F.col("keep_id").isNull()
    winners = (marked.where((F.col("piece") > 0) & (F.col("rank") == 1)).groupBy("text_sha256")
               .agg(best(F.struct(known.alias("known"), "keep_id", "piece")).alias("best"),
                    F.sum("group_size").alias("total")))
    out = marked.join(F.broadcast(winners), "text_sha256", "left")
    first = (F.col("rank") == 1) & (F.col("best").isNull() | (F.col("best.piece") == F.col("piece")))
    return out.withColumns({
        "kept": first,
        "keep_id": F.when(F.col("best").isNull(), F.col("keep_id")).otherwise(F.col("best.keep_id")),
        "group_size": F.coalesce("total", "group_size")})


def duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: str = "largest") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of `docs`, dropped ones too."""
    marked = cut(mark_copies(docs.select(docs[key].alias("doc_id"), docs[text].alias("text")), keep=keep)
                 .drop("row", "text", "was_null"))
    return settle(marked, keep).select(F.col("id").alias("doc_id"), "keep_id",
                                       F.col("group_size").cast("long").alias("group_size"), "kept", "text_sha256")


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", keep: str = "largest") -> DataFrame:
    """The rows of `docs` without exact copies, with the same columns."""
    kept = settle(cut(mark_copies(docs, text, key, keep).where("rank = 1")), keep).where("kept")
    original = F.when(~F.col("was_null"), F.col("text"))
    return kept.select(*[original.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def exact_duplicates(spark, sf_dir: str) -> DataFrame:
    """Groups of identical texts over all documents; the largest doc_id of each stays."""
    return duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
