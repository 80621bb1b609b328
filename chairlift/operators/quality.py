"""Data-quality reports over silver and gold tables.

Each function returns a small report DataFrame. Work over the feature table is
fused into as few passes as possible: all NULL counts in one aggregate, all
correlations, zero counts and outlier counts in one wide aggregate, quartiles
through one distributed ranking. Only per-column scalars (fences, totals)
ever reach the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chairlift.functions.columns import percent, round_half_up
from chairlift.operators.ordering import sorted_report, stack_rows, union_all, wide_quantiles

log = logging.getLogger(__name__)

KEY = "customer_key"
LABEL = "renewal_in_subsequent_season"
CATEGORICAL = "guest_state"

# Audit limits. Every comparison is strict unless noted.
NULL_WARN_SHARE = 0.05       # a column is flagged when more than 5% is NULL
LABEL_NULL_LIMIT_PCT = 10.0  # the label may be at most 10% NULL
IMBALANCE_MIN_PCT = 2.0      # the smallest class must hold at least 2%
RARE_CATEGORY_PCT = 1.0      # a category under 1% of rows is rare
IQR_MULTIPLIER = 1.5         # outlier fences at 1.5 IQR beyond the quartiles
LEAKAGE_LIMIT = 0.9          # an absolute label correlation above 0.9 leaks
APPROX_ACCURACY = 10_000     # sketch accuracy: rank error at most n / 10000


class DataAuditError(Exception):
    """Raised when data is unsafe for model training."""


def numeric_columns(df: DataFrame, exclude=(KEY, LABEL)) -> list[str]:
    """Numeric columns by type, in table order, without key and label."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def null_profile(features: DataFrame, label: str = LABEL, strict: bool = False) -> DataFrame:
    """Share of NULLs in every column, in one pass over the table.

    In strict mode a label more than 10% NULL raises DataAuditError.
    """
    cols = features.columns
    wide = features.agg(F.count(F.lit(1)).alias("_n"),
                        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_z{i}") for i, c in enumerate(cols)])
    rows = stack_rows(wide, [{"_pos": F.lit(i), "column_name": F.lit(c), "nulls": F.col(f"_z{i}"),
                              "n": F.col("_n")} for i, c in enumerate(cols)])
    null_pct = percent("nulls", "n")
    share = F.try_divide(F.col("nulls").cast("double"), F.col("n").cast("double"))
    profile = (rows.select(
        "_pos", "column_name", null_pct.alias("null_pct"),
        F.when(share > F.lit(NULL_WARN_SHARE), F.lit("High")).otherwise(F.lit("OK")).alias("status"),
        ((F.col("column_name") == F.lit(label)) & F.coalesce(null_pct > F.lit(LABEL_NULL_LIMIT_PCT), F.lit(False)))
        .alias("label_fail"))
        .transform(lambda df: sorted_report(df, "_pos")).drop("_pos"))
    return _gate(profile, "label_fail", strict, f"label {label} is more than 10% NULL")


def _gate(report: DataFrame, flag: str, strict: bool, message: str) -> DataFrame:
    """In strict mode, raise when any report row has the flag set."""
    if strict and report.where(F.col(flag)).limit(1).count() > 0:
        raise DataAuditError(message)
    return report


def preview(features: DataFrame, n: int = 100, key: str = KEY) -> DataFrame:
    """The first n rows by key (then by the other columns): a stable sample.

    A top-n (each task keeps its best n, then one merge), not a sort of the
    whole table.
    """
    rest = [c for c in features.columns if c != key]
    return features.orderBy(*[F.asc_nulls_last(c) for c in [key] + rest]).limit(n)


def frequency_table(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows per distinct value (NULL its own value) and the table's row count."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    total = df.count()
    return counts, total


def target_distribution(features: DataFrame, label: str = LABEL, strict: bool = False) -> DataFrame:
    """Class counts and shares of the label; flags a class under 2% of rows.

    In strict mode an imbalanced label raises DataAuditError.
    """
    counts, total = frequency_table(features, label)
    with_pct = counts.withColumn("pct", percent("count", F.lit(total)))
    smallest = with_pct.agg(F.min("pct")).first()[0]
    imbalanced = smallest is None or smallest < IMBALANCE_MIN_PCT
    if strict and imbalanced:
        raise DataAuditError(f"extreme imbalance of {label}: smallest class {smallest}%")
    return sorted_report(with_pct.withColumn("imbalanced", F.lit(bool(imbalanced))), F.asc_nulls_last(label))


def join_coverage(features: DataFrame) -> DataFrame:
    """Rows, rows without demographics (NULL age) and rows without purchases.

    Purchases are zero-filled in the feature table, so the last count is
    always 0; it is kept as a guard against a change in that rule.
    """
    return features.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("age").isNull()).alias("missing_demographics"),
        F.count_if(F.col("total_rentals").isNull()).alias("missing_purchases"),
    )


def category_health(features: DataFrame, column: str = CATEGORICAL) -> DataFrame:
    """Frequency of each category value with rare values (under 1%) flagged."""
    counts, total = frequency_table(features, column)
    pct = percent("count", F.lit(total))
    report = counts.select(column, "count", pct.alias("pct"), (pct < F.lit(RARE_CATEGORY_PCT)).alias("rare")).orderBy(
        F.desc("count"), F.asc_nulls_last(column))
    rare = report.where(F.col("rare")).count()
    if rare:
        log.warning("%s has %d rare values (under %s%% of rows)", column, rare, RARE_CATEGORY_PCT)
    return report


def churn_by_category(features: DataFrame, visits: DataFrame, resorts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customers and churn for every home state, resort visited and product bought.

    A labelled row counts once for each distinct value of its customer. `association` is the
    correlation ratio of churn on an attribute: 0 if churn is the same for all its values, 1 if
    they determine it. Above LEAKAGE_LIMIT the attribute gives the label away.
    """
    labelled = features.where(F.col(LABEL).isNotNull())
    tally = [F.count(F.lit(1)).alias("customers"), F.count_if(~F.col(LABEL)).alias("churners")]
    own = labelled.groupBy(F.lit(CATEGORICAL).alias("attribute"), F.col(CATEGORICAL).alias("value")).agg(*tally)
    seen = visits.join(resorts, "resort_key").select(KEY, F.lit("resort").alias("attribute"), F.col("resort").alias("value"))
    bought = transactions.select(KEY, F.lit("product").alias("attribute"), F.col("purchase_product").alias("value"))
    # Distinct values first, so that a customer with many purchases is a few rows in the join.
    shared = seen.unionByName(bought).distinct().join(labelled.groupBy(KEY).agg(*tally), KEY)
    counts = own.unionByName(shared.groupBy("attribute", "value").agg(*(F.sum(c).alias(c) for c in ("customers", "churners"))))
    share = F.col("churners") / F.col("customers")
    mean = F.sum("churners") / F.sum("customers")
    spread = F.greatest(F.sum(F.col("churners") * share) / F.sum("customers") - mean * mean, F.lit(0.0))
    whole = counts.groupBy("attribute").agg(F.coalesce(F.sqrt(F.try_divide(spread, mean * (1 - mean))), F.lit(0.0)).alias("association"))
    return counts.join(whole, "attribute").select(
        "attribute", "value", "customers", "churners", share.alias("churn_share"), "association",
        (F.col("association") > LEAKAGE_LIMIT).alias("leaks"))


def top_categories(features: DataFrame, column: str = CATEGORICAL, k: int = 10) -> DataFrame:
    """The k most frequent values; ties by value in binary order, NULL last."""
    counts, total = frequency_table(features, column)
    top = counts.orderBy(F.desc("count"), F.asc_nulls_last(column)).limit(k)
    order = Window.orderBy(F.desc("count"), F.asc_nulls_last(column))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), column, "count",
                      percent("count", F.lit(total)).alias("pct"))


def quartiles(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact first and third quartiles of each numeric column."""
    columns = columns or numeric_columns(features)
    result = wide_quantiles(features, columns, {"q1": 0.25, "q3": 0.75})
    return sorted_report(result, "_pos").select("feature", "q1", "q3")


def quartiles_approx(features: DataFrame, columns: list[str] | None = None,
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quartiles from mergeable sketches, one pass for all columns."""
    columns = columns or numeric_columns(features)
    wide = features.agg(*[
        F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy).alias(f"_q{i}")
        for i, c in enumerate(columns)])
    return stack_rows(wide, [{"feature": F.lit(c), "q1": F.col(f"_q{i}")[0], "q3": F.col(f"_q{i}")[1]}
                             for i, c in enumerate(columns)])


@dataclass(frozen=True)
class Fence:
    lower: float | None
    upper: float | None


def iqr_fences(quartile_table: DataFrame, multiplier: float = IQR_MULTIPLIER) -> dict[str, Fence]:
    """Outlier fences per column; one small row per column reaches the driver."""
    fences = {}
    for row in quartile_table.select("feature", "q1", "q3").collect():
        if row["q1"] is None or row["q3"] is None:
            fences[row["feature"]] = Fence(None, None)
            continue
        iqr = row["q3"] - row["q1"]
        fences[row["feature"]] = Fence(row["q1"] - multiplier * iqr, row["q3"] + multiplier * iqr)
    return fences


def _correlation(x: str, label: str):
    """Pearson correlation over rows where both sides are known; undefined gives 0."""
    xv = F.col(x).cast("double")
    yv = F.col(label).cast("double")
    both = xv.isNotNull() & yv.isNotNull()
    xs, ys = F.when(both, xv), F.when(both, yv)
    corr = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    return F.coalesce(F.when(~F.isnan(corr), corr), F.lit(0.0))


def label_correlations(features: DataFrame, columns: list[str] | None = None,
                       label: str = LABEL) -> DataFrame:
    """Correlation of each numeric column with the label, rounded to 4 places."""
    columns = columns or numeric_columns(features)
    wide = features.agg(*[_correlation(c, label).alias(f"_c{i}") for i, c in enumerate(columns)])
    return stack_rows(wide, [{"feature": F.lit(c), "corr_with_target": round_half_up(F.col(f"_c{i}"), 4)}
                             for i, c in enumerate(columns)])


def numeric_feature_stats(features: DataFrame, quartile_table: DataFrame,
                          columns: list[str] | None = None, label: str = LABEL,
                          multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Correlation with the label, share of IQR outliers and share of zeros.

    Shares are over all rows, NULL rows included. The fences come from
    quartile_table (exact or approximate quartiles); everything else is one
    wide aggregate over the table.
    """
    columns = columns or numeric_columns(features)
    fences = iqr_fences(quartile_table, multiplier)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        fence = fences.get(c, Fence(None, None))
        if fence.lower is None:
            outside = F.lit(0).cast("long")
        else:
            outside = F.count_if((v < F.lit(fence.lower)) | (v > F.lit(fence.upper)))
        aggs += [_correlation(c, label).alias(f"_c{i}"), outside.alias(f"_o{i}"),
                 F.count_if(v == F.lit(0.0)).alias(f"_z{i}")]
    wide = features.agg(*aggs)
    return stack_rows(wide, [{
        "feature": F.lit(c),
        "corr_with_target": round_half_up(F.col(f"_c{i}"), 4),
        "outlier_pct": percent(F.col(f"_o{i}"), F.col("_n")),
        "zero_pct": percent(F.col(f"_z{i}"), F.col("_n")),
    } for i, c in enumerate(columns)])


def leakage_check(correlations: DataFrame, limit: float = LEAKAGE_LIMIT, strict: bool = False) -> DataFrame:
    """Flag features whose rounded absolute label correlation exceeds the limit.

    In strict mode any leaking feature raises DataAuditError.
    """
    abs_corr = F.abs(F.col("corr_with_target"))
    report = correlations.select("feature", "corr_with_target", abs_corr.alias("abs_corr"),
                                 (abs_corr > F.lit(limit)).alias("leaks"))
    return _gate(report, "leaks", strict, "possible label leakage")


def key_health(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """NULL keys, distinct keys and surplus rows of one table."""
    stats = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col(key).isNull()).alias("null_keys"),
                   F.count_distinct(F.col(key)).alias("distinct_keys"))
    duplicates = F.col("rows") - F.col("null_keys") - F.col("distinct_keys")
    return stats.select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
                        "rows", "null_keys", "distinct_keys", duplicates.alias("duplicates"),
                        (duplicates == 0).alias("passed"))


def primary_key_check(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """key_health for each (table name, DataFrame, key column)."""
    return union_all([key_health(df, name, key) for name, df, key in tables])


# The declared assertions on the warehouse tables: not-NULL columns and unique
# columns per table.
DECLARED_TESTS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "silver_resorts": (("resort_key", "resort"), ("resort_key",)),
    "silver_guests": (("customer_key", "age"), ("customer_key",)),
    "silver_visits": (("visit_key",), ("visit_key",)),
    "silver_transactions": (("purchase_key",), ("purchase_key",)),
    "gold_trips": (("customer_key", "min_trip_length", "max_trip_length", "avg_trip_length",
                    "total_days_on_mountain"), ("customer_key",)),
    "gold_purchases": (("customer_key", "total_rentals", "total_lessons"), ("customer_key",)),
    "gold_features": (("customer_key",), ("customer_key",)),
}


def declared_tests(tables: dict[str, DataFrame],
                   spec: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] | None = None) -> DataFrame:
    """Run not-NULL and unique assertions; failures are NULL rows or repeated values.

    A unique test counts distinct non-NULL values seen more than once.
    """
    spec = DECLARED_TESTS if spec is None else spec
    parts = []
    for model, (not_null, unique) in spec.items():
        if model not in tables:
            continue
        df = tables[model]
        if not_null:
            wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(not_null)])
            parts.append(stack_rows(wide, [{
                "model": F.lit(model), "column_name": F.lit(c), "test": F.lit("not_null"),
                "failures": F.col(f"_n{i}")} for i, c in enumerate(not_null)]))
        for c in unique:
            repeated = (df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_k"))
                        .where(F.col("_k") > 1).agg(F.count(F.lit(1)).alias("failures")))
            parts.append(repeated.select(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                                         F.lit("unique").alias("test"), "failures"))
    return union_all(parts).withColumn("passed", F.col("failures") == 0)


def referential_coverage(guests: DataFrame, visits: DataFrame, resorts: DataFrame,
                         transactions: DataFrame) -> DataFrame:
    """Rows the feature joins drop or cannot attach, one pass per table.

    Each table is left-joined to the distinct keys of the table it refers to
    and the misses are counted in one aggregate; no row is collected.
    """
    guest_keys = guests.select("customer_key").distinct().withColumn("_guest", F.lit(True))
    resort_keys = resorts.select("resort_key").distinct().withColumn("_resort", F.lit(True))
    visit_keys = visits.select("visit_key").distinct().withColumn("_visit", F.lit(True))
    visit_pairs = (visits.select("visit_key", "customer_key").distinct()
                   .withColumn("_pair", F.lit(True)))
    visit_customers = visits.select("customer_key").distinct().withColumn("_visited", F.lit(True))

    v = (visits.join(guest_keys, "customer_key", "left").join(resort_keys, "resort_key", "left")
         .agg(F.count(F.lit(1)).alias("n"),
              F.count_if(F.col("_guest").isNull()).alias("unknown_customer"),
              F.count_if(F.col("_resort").isNull()).alias("unknown_resort")))
    t = (transactions.join(visit_keys, "visit_key", "left")
         .join(visit_pairs, ["visit_key", "customer_key"], "left")
         .agg(F.count(F.lit(1)).alias("n"),
              F.count_if(F.col("visit_key").isNull()).alias("null_visit"),
              F.count_if(F.col("visit_key").isNotNull() & F.col("_visit").isNull()).alias("unknown_visit"),
              F.count_if(F.col("_visit").isNotNull() & F.col("_pair").isNull()).alias("mismatch")))
    g = (guests.join(visit_customers, "customer_key", "left")
         .agg(F.count(F.lit(1)).alias("n"),
              F.count_if(F.col("_visited").isNull()).alias("without_visit")))

    def rows(df: DataFrame, checks: dict[str, str]) -> DataFrame:
        share = F.try_divide(F.col("rows").cast("double"), F.col("n").cast("double"))
        return stack_rows(df, [{"check": F.lit(name), "rows": F.col(c), "n": F.col("n")}
                               for name, c in checks.items()]).select("check", "rows", share.alias("share"))

    return union_all([
        rows(v, {"visit_unknown_customer": "unknown_customer", "visit_unknown_resort": "unknown_resort"}),
        rows(t, {"purchase_null_visit": "null_visit", "purchase_unknown_visit": "unknown_visit",
                 "purchase_customer_mismatch": "mismatch"}),
        rows(g, {"guest_without_visit": "without_visit"}),
    ])


AUDIT_CHECKS = ("schema", "primary_key", "label_nulls", "class_balance", "rare_categories", "leakage")

AUDIT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("limit", T.DoubleType()),
    T.StructField("passed", T.BooleanType()),
])


def data_audit(features: DataFrame, key: str = KEY, label: str = LABEL,
               categorical: str = CATEGORICAL, strict: bool = False) -> DataFrame:
    """Gate the feature table before training.

    Checks, in order: key and label present; no surplus non-NULL keys; at most
    10% NULL labels; smallest class (NULL a class) at least 2%; rare
    categories (reported, never failing); no label leakage. The input should
    be materialised already: every check reads it. In strict mode the first
    failed check raises DataAuditError.
    """
    results: list[tuple[str, float | None, float, bool]] = []

    def record(check: str, value, limit: float, passed: bool) -> None:
        results.append((check, None if value is None else float(value), float(limit), bool(passed)))
        if strict and not passed:
            raise DataAuditError(f"audit check {check} failed: value {value}, limit {limit}")

    missing = [c for c in (key, label) if c not in features.columns]
    record("schema", len(missing), 0, not missing)

    if key in features.columns:
        surplus = features.agg(F.count(key) - F.count_distinct(key)).first()[0]
        record("primary_key", surplus, 0, surplus == 0)
    else:
        record("primary_key", None, 0, False)

    if label in features.columns:
        dist = target_distribution(features, label).collect()
        total = sum(r["count"] for r in dist)
        null_count = sum(r["count"] for r in dist if r[label] is None)
        label_null_pct = features.sparkSession.range(1).select(
            percent(F.lit(null_count), F.lit(total))).first()[0]
        record("label_nulls", label_null_pct, LABEL_NULL_LIMIT_PCT,
               label_null_pct is not None and label_null_pct <= LABEL_NULL_LIMIT_PCT)
        smallest = min((r["pct"] for r in dist if r["pct"] is not None), default=None)
        record("class_balance", smallest, IMBALANCE_MIN_PCT,
               smallest is not None and smallest >= IMBALANCE_MIN_PCT)
    else:
        record("label_nulls", None, LABEL_NULL_LIMIT_PCT, False)
        record("class_balance", None, IMBALANCE_MIN_PCT, False)

    if categorical in features.columns:
        rare = category_health(features, categorical).where(F.col("rare")).count()
        record("rare_categories", rare, 0, True)
    else:
        record("rare_categories", None, 0, True)

    if label in features.columns:
        corr = label_correlations(features, numeric_columns(features, (key, label)), label)
        largest = corr.agg(F.max(F.abs("corr_with_target"))).first()[0]
        record("leakage", largest, LEAKAGE_LIMIT, largest is None or largest <= LEAKAGE_LIMIT)
    else:
        record("leakage", None, LEAKAGE_LIMIT, False)

    return features.sparkSession.createDataFrame(results, AUDIT_SCHEMA)
