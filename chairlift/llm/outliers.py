"""Quality rules with robust multivariate outliers.

Each text gets counts of words, symbols, repeated lines and repeated passages.
Plain rules reject texts that are too short or mostly repetition. Of the rest, a
minimum-covariance-determinant estimate per language and source finds the centre
and spread that most texts share, and texts far from it are rejected.

The estimate starts from medians, then repeats concentration steps: keep the
three quarters of the texts nearest to the centre, estimate centre and covariance
from them, measure again. Covariances are shrunk towards a smallest spread worth
noticing, so small groups and statistics that are nearly always zero stay usable.
All of it is DataFrame aggregation; only one row per group meets each text's row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairlift.llm.text import cut, words

WINDOW = 5
HALF = 0.75  # share of the texts that the estimate rests on
STEPS = 4
TAIL = 1e-5  # share of regular texts that may be rejected
# Statistic: its smallest spread worth noticing.
SPREADS = {"word_length": 0.08, "symbols": 0.06, "repeated_lines": 0.1, "repeated_words": 0.1}
PRIOR = 20  # texts that the smallest spreads weigh in a group's covariance
STATS = list(SPREADS)


def _places(windows: Column) -> Column:
    """The windows' hashes with their places, in order of hash; null if no two are equal."""
    places = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), places)


def text_counts(docs: DataFrame) -> DataFrame:
    """`docs` with ``text`` replaced by ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({
        "words": words(text), "lines": lines,
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")}).drop("text")
    out = out.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "hashes": F.transform("words", lambda w: F.xxhash64(w))}).drop("words", "lines")
    out = out.withColumn("windows", F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("n_words").cast("int") - WINDOW + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))).drop("hashes")
    out = out.withColumn("places", _places(F.col("windows"))).drop("windows")
    # Sorted by hash, equal windows are neighbours.
    twice = F.filter(F.transform("places", lambda x, i: F.when(
        (x["h"] == F.get("places", i - 1)["h"]) | (x["h"] == F.get("places", i + 1)["h"]), x["i"])),
        lambda i: i.isNotNull())
    out = out.withColumn("repeats", F.sort_array(twice)).drop("places")
    covered = F.transform("repeats", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("repeats", i + 1) - p, F.lit(WINDOW))))
    return out.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")).drop("repeats")


def chi2_cdf(x: float, dims: int) -> float:
    """Chi-square distribution function for an even number of dimensions."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dims // 2))


def chi2_quantile(p: float, dims: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi2_cdf(middle, dims) < p else (low, middle)
    return high


def _same_group(a: DataFrame, b: DataFrame) -> DataFrame:
    """Each text's row with its group's row; null languages and sources are groups too."""
    b = b.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    return a.join(b, a.lang.eqNullSafe(b["_lang"]) & a.source.eqNullSafe(b["_source"]), "left").drop("_lang", "_source")


def _moments(rows: DataFrame, scale: float) -> DataFrame:
    """Centre and shrunk covariance of each group, as the lower Cholesky factor l<i><j>."""
    pairs = [(i, j) for i in range(len(STATS)) for j in range(i + 1)]
    out = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.avg(s).alias(f"m{i}") for i, s in enumerate(STATS)],
        *[F.covar_pop(STATS[i], STATS[j]).alias(f"c{i}{j}") for i, j in pairs])
    weight = F.col("n") / (F.col("n") + PRIOR)
    out = out.withColumns({f"c{i}{j}": F.col(f"c{i}{j}") * weight * scale + (SPREADS[STATS[i]] ** 2 if i == j else 0.0)
                           for i, j in pairs})
    for i, j in pairs:
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    return out.select("lang", "source", *[f"m{i}" for i in range(len(STATS))], *[f"l{i}{j}" for i, j in pairs])


def _distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """`rows` with the squared Mahalanobis ``distance`` to their group's centre."""
    out = _same_group(rows, groups)
    for i, s in enumerate(STATS):
        rest = F.col(s) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    return out.select(*rows.columns, sum((F.col(f"z{i}") ** 2 for i in range(len(STATS))), F.lit(0.0)).alias("distance"))


def _nearest(rows: DataFrame) -> DataFrame:
    """The nearest three quarters of each group."""
    # Distances in steps of two percent: few values, so the exact percentile needs little memory.
    rows = rows.withColumn("level", F.round(F.log(F.col("distance") + 1e-6) * 50).cast("int"))
    limit = rows.groupBy("lang", "source").agg(F.percentile("level", F.lit(HALF)).alias("limit"))
    return _same_group(rows, limit).where(F.col("level") <= F.ceil("limit")).drop("level", "limit")


def group_estimates(rows: DataFrame) -> DataFrame:
    """Robust centre and spread of ``lang, source`` groups from columns named as in SPREADS."""
    dims = len(STATS)
    share = HALF / chi2_cdf(chi2_quantile(HALF, dims), dims + 2)  # the nearest texts spread less than all do
    steps = {s: F.round(F.col(s) * 200).cast("int") for s in STATS}
    middle = rows.groupBy("lang", "source").agg(
        *[(F.percentile(c, F.lit(0.5)) / 200).alias(f"m{i}") for i, c in enumerate(steps.values())])
    start = middle.withColumns({f"l{i}{j}": F.lit(SPREADS[STATS[i]] if i == j else 0.0)
                                for i in range(dims) for j in range(i + 1)})
    groups = cut(start)
    for _ in range(STEPS):
        groups = cut(_moments(_nearest(_distance(rows, groups)), share))
    regular = _distance(rows, groups).where(F.col("distance") <= chi2_quantile(0.975, dims))
    return cut(_moments(regular, 1.0))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Counts, the plain rules' verdict and the outlier verdict for every row of `docs`.

    Expects ``doc_id, text, lang, source``. A null text counts as empty and fails
    the plain rules, as does any text of under ten words. Null languages and
    sources form groups of their own. Repeated rows are judged alike.
    """
    rows = text_counts(docs.select("doc_id", "lang", "source", "text"))
    n = F.greatest("n_words", F.lit(1))
    rows = cut(rows.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "word_length": F.log((F.col("word_chars") + 50) / (n + 10)),  # short texts are drawn to five letters
        "symbols": F.sqrt(F.col("n_symbols") / (n + 10)),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / (n / 10 + 10)),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / (n + 10))}))
    tested = rows.where(~F.col("base_failed"))
    judged = _distance(rows, group_estimates(tested))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= chi2_quantile(1 - TAIL, len(STATS)))).alias("kept"),
        "distance")


def document_quality_rules(spark, sf_dir: str) -> DataFrame:
    """Rule counts and verdicts for all documents."""
    return quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
