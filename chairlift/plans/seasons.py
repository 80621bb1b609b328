"""Season by season: who held a pass, what was known of each customer, and what changed.

A season is named after the year it opens in and ends on 1 May of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairlift.operators import features as feat
from chairlift.operators import quality, upsert
from chairlift.operators.ordering import running_totals
from chairlift.operators.staging import guest_values, stage_resorts, transaction_values, visit_values
from chairlift.plans.warehouse import read_raw_tables
from chairlift.session import new_work_dir
from chairlift.sources import raw as raw_src

END_MONTH = 5


def passes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The latest delivery of each pass: customer, season, outcome and when that became known."""
    raw = raw_src.read_raw_dir(spark, raw_dir, raw_src.SEASON_RENEWALS)
    latest = F.max(F.struct("loaded_at", "outcome_at", "renewed")).alias("latest")
    return raw.groupBy("customer_key", "season").agg(latest).select(
        "customer_key", "season", "latest.renewed", "latest.outcome_at")


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many of the customers who first held a pass in a season hold one in each later season."""
    held = passes(spark, raw_dir).withColumn("cohort", F.min("season").over(Window.partitionBy("customer_key")))
    counts = held.groupBy("cohort", "season").agg(
        F.count("*").alias("holders"), F.count_if("renewed").alias("renewed"),
        F.count_if(~F.col("renewed")).alias("lost"), F.count_if(F.col("renewed").isNull()).alias("pending"))
    size = F.max(F.when(F.col("season") == F.col("cohort"), F.col("holders"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "season", size.alias("cohort_size"), "holders",
                         (F.col("holders") / size).alias("retained_share"), "renewed", "lost", "pending")


def _known_at_end_of(seasons: list[int]) -> Column:
    """The seasons that a row landed before the end of."""
    first = F.year("loaded_at") - (F.month("loaded_at") < END_MONTH).cast("int")
    return F.filter(F.array(*[F.lit(s) for s in seasons]).cast("array<int>"), lambda s: s >= first)


def _as_it_stood(raw: DataFrame, seasons: list[int], key: str, order: list[str], values) -> DataFrame:
    """Silver rows from the latest version of each key at the end of each season.

    Season and customer together become the customer key, so all seasons go
    through the feature jobs at once.
    """
    latest = (raw.withColumn("season", F.explode(_known_at_end_of(seasons)))
              .groupBy("season", key).agg(F.max(F.struct(*order)).alias("latest")).select("season", key, "latest.*")
              .where("customer_key is not null"))
    return latest.select("season", *values(latest)).withColumn(
        "customer_key", F.struct("season", "customer_key")).drop("season")


def season_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Features of every pass holder as known at the end of the season, with the renewal that followed.

    Rows that landed later, or without a landing time, do not count. Holders
    without a visit to a known resort by then, or without demographics, drop out.
    """
    raw = read_raw_tables(spark, raw_dir)
    outcomes = passes(spark, raw_dir)
    seasons = sorted(r[0] for r in outcomes.select("season").distinct().collect())
    outcomes = outcomes.select(F.struct("season", "customer_key").alias("customer_key"), "renewed", "outcome_at")
    guests = _as_it_stood(raw[raw_src.GUEST_DEMOGRAPHICS], seasons, "customer_key", upsert.GUEST_ORDER, guest_values)
    visits = _as_it_stood(raw[raw_src.GUEST_VISITATION], seasons, "visit_key", upsert.VISIT_ORDER, visit_values)
    bought = _as_it_stood(raw[raw_src.GUEST_TRANSACTIONS], seasons, "purchase_key", upsert.TRANSACTION_ORDER, transaction_values)
    holders = guests.join(outcomes, "customer_key", "left_semi")
    features = feat.customer_features_from_silver(holders, visits, stage_resorts(raw[raw_src.RESORT_DIMENSIONS]), bought)
    return features.join(outcomes, "customer_key").select(
        "customer_key.season", "customer_key.customer_key", F.col("renewed").alias(quality.LABEL), "outcome_at",
        *feat.CUSTOMER_FEATURE_COLUMNS[2:])


def _beside_previous(counts: DataFrame, seasons: list[int], *keys: str) -> DataFrame:
    """Sums of `n` per season and keys: `now`, and `before` in the previous season that has rows."""
    pairs = [(s, p, of) for p, s in zip(seasons, seasons[1:]) for of in (p, s)]
    pairs = counts.sparkSession.createDataFrame(pairs, "in_season int, previous_season int, season int")
    now = F.col("season") == F.col("in_season")
    return counts.join(F.broadcast(pairs), "season").groupBy(F.col("in_season").alias("season"), "previous_season", *keys).agg(
        F.sum(F.when(now, F.col("n")).otherwise(0)).alias("now"), F.sum(F.when(now, 0).otherwise(F.col("n"))).alias("before"))


def feature_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How far the distribution of each feature moved since the season before.

    The distance is the largest gap between the cumulative shares of a numeric
    feature, and half the summed differences of the shares of home states.
    """
    folder = new_work_dir(spark, "season-features")
    season_features(spark, raw_dir).write.parquet(folder)
    rows = spark.read.parquet(folder)
    seasons = sorted(r[0] for r in rows.select("season").distinct().collect())
    numeric = quality.numeric_columns(rows, exclude=("season", quality.KEY))
    values = rows.select("season", *[F.col(c).cast("double").alias(c) for c in numeric]).unpivot(
        ["season"], numeric, "feature", "value").groupBy("season", "feature", "value").agg(F.count("*").alias("n"))
    states = rows.groupBy("season", F.lit(quality.CATEGORICAL).alias("feature"), F.col(quality.CATEGORICAL).alias("value")).agg(
        F.count("*").alias("n"))

    known = F.col("value").isNotNull().alias("known")
    sizes = _beside_previous(values.select("season", "feature", known, "n").unionByName(
        states.select("season", "feature", known, "n")), seasons, "feature", "known")
    of_known = {c: F.sum(F.when(F.col("known"), F.col(c)).otherwise(0)).alias(f"known_{c}") for c in ("now", "before")}
    sizes = sizes.groupBy("season", "previous_season", "feature").agg(
        F.sum("now").alias("all_now"), F.sum("before").alias("all_before"), *of_known.values())

    def gap(now: str, before: str) -> Column:
        return F.abs(F.try_divide(now, "known_now") - F.try_divide(before, "known_before"))

    one_each = F.broadcast(sizes.select("season", "feature", "known_now", "known_before"))
    moved = running_totals(_beside_previous(values.where(known), seasons, "feature", "value"), "value", ["now", "before"],
                           partition_cols=["season", "feature"])
    moved = moved.join(one_each, ["season", "feature"]).groupBy("season", "feature").agg(
        F.max(gap("cum_now", "cum_before")).alias("distance"))
    shifted = _beside_previous(states.where(known), seasons, "feature", "value").join(one_each, ["season", "feature"]).groupBy(
        "season", "feature").agg((F.sum(gap("now", "before")) / 2).alias("distance"))
    change = F.col("known_before") / F.col("all_before") - F.col("known_now") / F.col("all_now")
    return sizes.join(moved.unionByName(shifted), ["season", "feature"], "left").select(
        "season", "feature", "previous_season", "distance", change.alias("null_change"))
