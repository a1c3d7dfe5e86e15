"""Order statistics and forecasts checked against brute-force NumPy and pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from basinstar.operators import forecast, ranking
from basinstar.plans import costs, reports
from basinstar.plans.workload import Workload


def test_exact_percentiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    # A made-up table where one group holds most rows, plus a one-row group and repeated values.
    hot = [("hot", float(v)) for v in rng.integers(0, 50, 3000)]
    cold = [("cold", float(v)) for v in rng.normal(10, 3, 101)]
    single = [("one", 4.0)]
    df = spark.createDataFrame(hot + cold + single + [("cold", None)], "g string, v double")
    got = {r["g"]: r for r in ranking.exact_percentiles(df, ["g"], "v", {"p05": 0.05, "p50": 0.5, "p95": 0.95}).collect()}
    for g, rows in (("hot", hot), ("cold", cold), ("one", single)):
        vals = np.array([v for _, v in rows])
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert math.isclose(got[g][name], float(np.percentile(vals, q * 100)), rel_tol=1e-12, abs_tol=1e-12)


def test_exact_percentiles_sort_only_values_near_the_quantile(spark):
    # Made-up values, nearly all distinct: one large group without a name, one with a value that most rows share.
    df = spark.range(200_000).select(
        F.when(F.col("id") % 4 == 0, F.lit("shared")).alias("g"),
        F.when(F.col("id") % 20 == 0, F.lit(7.0)).otherwise(F.xxhash64("id") / 1e15).alias("v"),
    ).checkpoint()
    quantiles = {"p10": 0.1, "p50": 0.5, "p99": 0.99, "top": 1.0}
    got = {r["g"]: r for r in ranking.exact_percentiles(df, ["g"], "v", quantiles).collect()}
    values = df.toPandas()
    for g, rows in ((None, values[values["g"].isna()]), ("shared", values[values["g"] == "shared"])):
        for name, q in quantiles.items():
            assert math.isclose(got[g][name], float(np.percentile(rows["v"], q * 100)), rel_tol=1e-12)
    rows = df.select(F.struct("g").alias("_group"), F.col("v").alias("_value"))
    ranges = ranking._search_ranges(rows, quantiles)
    assert ranges.where("_low IS NULL").count() == 0
    near = rows.join(ranges, "_group").where("_value BETWEEN _low AND _high AND _value != 7").count()
    assert near < 0.01 * df.count()


def test_a_large_group_stays_in_its_tasks_when_its_figures_are_added(spark):
    rows = spark.range(0, 40_000, 1, 8).select(F.lit("large").alias("g"), "id")
    figures = spark.createDataFrame([("large", 1), ("none", 2)], "g string, figure int").checkpoint()
    joined = ranking.with_group_figures(rows, figures, "g").groupBy(F.spark_partition_id()).count().collect()
    assert sorted(r["count"] for r in joined) == [5_000] * 8


def test_exact_percentiles_of_nothing(spark):
    df = spark.createDataFrame([("a", None)], "g string, v double")
    assert ranking.exact_percentiles(df, ["g"], "v", {"p50": 0.5}).collect() == []


def test_dense_rank_matches_pandas(spark):
    rng = np.random.default_rng(3)
    vals = [float(v) for v in rng.integers(0, 40, 500)] + [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    got = {r["id"]: r["rank"] for r in ranking.dense_rank_desc(df, "v").collect()}
    want = pd.Series(vals, dtype="float64").rank(method="dense", ascending=False)
    for i, w in enumerate(want):
        assert (got[i] is None) if math.isnan(w) else got[i] == int(w)


def test_profile_costs_matches_numpy(spark, small):
    w = Workload(spark, small)
    prof = {r["product_type"]: r for r in costs.profile_costs(spark, small).collect()}
    rows = costs.approx_opex_percentiles(spark, small).collect()
    joined = w.costs.join(w.monthly_volumes, ["uwi", "date_key", "product_type"]).select(
        "product_type", (F.col("opex_total") / F.col("volume_boe")).alias("x"), "opex_total", "volume_boe"
    ).toPandas()
    groups = {p: g for p, g in joined.groupby("product_type")}
    groups["ALL"] = joined
    for p, g in groups.items():
        x = g["x"].to_numpy()
        assert prof[p]["rows"] == len(x)
        for name, q in (("p05", 5), ("p50", 50), ("p95", 95)):
            assert math.isclose(prof[p][name], float(np.percentile(x, q)), rel_tol=1e-9)
        assert math.isclose(prof[p]["weighted"], g["opex_total"].sum() / g["volume_boe"].sum(), rel_tol=1e-9)
        assert prof[p]["outside_2_60"] == int(((x < 2) | (x > 60)).sum())
    for r in rows:
        x = np.sort(groups[r["product_type"]]["x"].to_numpy())
        n = len(x)
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            # With ties, v covers the ranks from count(x < v) + 1 to count(x <= v); one of them must be near q * n.
            lo, hi = int((x < r[name]).sum()) + 1, int((x <= r[name]).sum())
            assert lo <= (q + 0.01) * n + 1 and hi >= (q - 0.01) * n


def test_trend_forecast_matches_least_squares(spark, small):
    out = reports.forecast_production_trend(spark, small).where(F.col("region") == "Nord").orderBy("horizon").collect()
    w = Workload(spark, small)
    from basinstar.operators.measures import monthly_series, star_rows

    series = monthly_series(star_rows(w.fact_production, w.dim_well), ["region"]).where(F.col("region") == "Nord").toPandas()
    first = w.dim_date.agg(F.min("date_key")).first()[0]
    last = w.dim_date.agg(F.max("date_key")).first()[0]

    def idx(k):
        return (k // 100) * 12 + k % 100

    x = np.array([idx(k) - idx(first) for k in series["date_key"]], dtype=float)
    y = series["production_boe"].to_numpy()
    b, a = np.polyfit(x, y, 1)
    n = len(x)
    s = math.sqrt(((y - (a + b * x)) ** 2).sum() / (n - 2))
    t = forecast.student_t_quantile(0.975, n - 2)
    for r in out:
        x0 = idx(last) - idx(first) + r["horizon"]
        f = a + b * x0
        half = t * s * math.sqrt(1 + 1 / n + (x0 - x.mean()) ** 2 / ((x - x.mean()) ** 2).sum())
        assert math.isclose(r["forecast"], f, rel_tol=1e-7)
        assert math.isclose(r["upper"] - r["lower"], 2 * half, rel_tol=1e-6)


def test_student_t_quantiles():
    for df, q in ((1, 12.706204736), (2, 4.302652730), (10, 2.228138852), (30, 2.042272456)):
        assert math.isclose(forecast.student_t_quantile(0.975, df), q, rel_tol=1e-8)


def test_holt_continues_a_line():
    alpha, beta, level, trend, sigma2 = forecast.holt_fit(np.arange(1.0, 25.0) * 3.0 + 5.0)
    assert math.isclose(level + trend, 3.0 * 25 + 5.0, rel_tol=1e-9)
    assert sigma2 < 1e-12


def test_smoothing_forecast_rows(spark, small):
    out = reports.forecast_production_smoothing(spark, small).collect()
    regions = {r["series_key"] for r in out}
    assert len(out) == 6 * len(regions)
    assert all(r["lower"] <= r["forecast"] <= r["upper"] for r in out if r["lower"] is not None and not math.isnan(r["lower"]))


def test_approx_producing_wells_within_five_percent(spark, small):
    w = Workload(spark, small)
    from basinstar.operators.measures import approx_producing_wells, star_rows

    rows = star_rows(w.fact_production, w.dim_well)
    exact = rows.groupBy(F.col("date_key").alias("dk"), F.col("region").alias("rg")).agg(
        F.count_distinct("uwi").alias("n"), F.count(F.lit(1)).alias("r")
    )
    est = approx_producing_wells(rows)
    cond = est["date_key"].eqNullSafe(exact["dk"]) & est["region"].eqNullSafe(exact["rg"])
    got = est.join(exact, cond, "full").collect()
    assert got
    for r in got:
        assert r["rows"] == r["r"]
        assert abs(r["producing_wells"] - r["n"]) <= 0.05 * r["n"]
