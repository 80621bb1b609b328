import numpy as np
import pandas as pd
import pytest

from chairlift.operators.ordering import exact_quantiles, running_totals


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    groups = rng.integers(0, 3, 3000)
    vals = np.round(rng.normal(0, 10, 3000), 1)
    vals[::97] = np.nan
    pdf = pd.DataFrame({"g": groups.astype("int64"), "v": vals, "w": rng.integers(1, 5, 3000).astype("int64")})
    return pdf, spark.createDataFrame(pdf)


@pytest.mark.parametrize("buckets", [1, 13])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_a_sort(values, buckets, descending):
    pdf, df = values
    distinct = pdf.dropna().groupby(["g", "v"], as_index=False)["w"].sum()
    got = running_totals(df.dropna().groupBy("g", "v").sum("w").withColumnRenamed("sum(w)", "w"),
                         "v", ["w"], partition_cols=["g"], descending=descending, buckets=buckets).toPandas()
    want = distinct.sort_values(["g", "v"], ascending=[True, not descending])
    want["cum_w"] = want.groupby("g")["w"].cumsum()
    merged = got.merge(want, on=["g", "v"], suffixes=("", "_want"))
    assert len(merged) == len(want) == len(got)
    assert (merged["cum_w"] == merged["cum_w_want"]).all()


def test_exact_quantiles_match_numpy(values):
    pdf, df = values
    got = {(r.feature, r.p): r.q for r in exact_quantiles(
        df.selectExpr("cast(g as string) as feature", "v as value"), [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    for g, part in pdf.dropna().groupby("g"):
        for p in (0.0, 0.25, 0.5, 0.75, 1.0):
            assert got[(str(g), p)] == pytest.approx(np.percentile(part["v"], p * 100), abs=1e-9)
