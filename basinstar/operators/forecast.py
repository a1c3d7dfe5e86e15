"""Six-month production forecasts per series.

Two methods. The linear trend is ordinary least squares on the monthly
series, computed with Spark's regression aggregates, with a Student-t
prediction band. Exponential smoothing is Holt's additive-trend method with
the analytic prediction variance of Hyndman, Koehler, Ord and Snyder
(*Forecasting with Exponential Smoothing*, 2008); each series is fitted in
its own pandas task with ``applyInPandas``, and a series is at most one row
per month, so no task holds more than one short series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basinstar.functions.calendar import key_to_month_index, month_index_to_date, month_key
from basinstar.functions.scalars import scalar_columns, scalar_value
from basinstar.operators.measures import monthly_series

HORIZON = 6
LEVEL = 0.95


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def _betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1.0 - x)
    front = math.exp(ln)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_cdf(t: float, df: float) -> float:
    tail = 0.5 * _betainc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t >= 0 else tail


def student_t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the exact distribution function."""
    lo, hi = -1e4, 1e4
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if student_t_cdf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def t_quantile(df: Column, p: float) -> Column:
    """The ``p`` quantile of Student's t per row; null without a degree of freedom."""

    @F.pandas_udf(T.DoubleType())
    def quantile(values: pd.Series) -> pd.Series:
        known = {v: student_t_quantile(p, float(v)) for v in values.dropna().unique() if v >= 1}
        return values.map(known).astype("float64")

    return quantile(df)


def _calendar_bounds(calendar: DataFrame) -> list:
    """Month indexes of the calendar's first and last months, as values."""
    return scalar_columns(calendar.agg(
        key_to_month_index(F.min("date_key")).alias("_first_idx"),
        key_to_month_index(F.max("date_key")).alias("_last_idx"),
    ))


def linear_trend_forecast(
    rows: DataFrame, calendar: DataFrame, by: Sequence[str], horizon: int = HORIZON, level: float = LEVEL, ignore_last: int = 0
) -> DataFrame:
    """Least-squares line through each group's monthly production, extended ``horizon`` months.

    ``x`` counts months from the calendar's first month. The calendar's ``ignore_last``
    latest months are not fitted; forecasts are for the months after the fitted ones.
    The band holds a month's production with probability ``level``: it is
    ``t * s * sqrt(1 + 1/n + (x0 - mean x)^2 / Sxx)`` with ``n - 2`` degrees of freedom.
    """
    bounds = _calendar_bounds(calendar)
    series = monthly_series(rows, by).select("*", *bounds).withColumn("_last_idx", F.col("_last_idx") - ignore_last).withColumn(
        "x", (key_to_month_index("date_key") - F.col("_first_idx")).cast("double")
    )
    y, x = F.when(key_to_month_index("date_key") <= F.col("_last_idx"), F.col("production_boe")), F.col("x")
    fit = series.groupBy(*by).agg(
        F.count(y).alias("n"),
        F.regr_slope(y, x).alias("b"),
        F.regr_intercept(y, x).alias("a"),
        F.regr_avgx(y, x).alias("mx"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.first("_first_idx").alias("_first_idx"),
        F.first("_last_idx").alias("_last_idx"),
    )
    sse = F.greatest(F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx")), F.lit(0.0))
    fit = fit.withColumn("s", F.when(F.col("n") >= 3, F.sqrt(sse / (F.col("n") - 2)))).withColumn(
        "t", F.when(F.col("n") >= 3, t_quantile((F.col("n") - 2).cast("double"), 0.5 + level / 2))
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    x0 = (F.col("_last_idx") + F.col("horizon") - F.col("_first_idx")).cast("double")
    forecast = F.when(F.col("n") >= 2, F.col("a") + F.col("b") * x0)
    half = F.col("t") * F.col("s") * F.sqrt(
        F.lit(1.0) + F.lit(1.0) / F.col("n") + F.try_divide((x0 - F.col("mx")) * (x0 - F.col("mx")), F.col("sxx"))
    )
    return steps.select(
        *by,
        F.col("horizon").cast("int").alias("horizon"),
        month_key(month_index_to_date(F.col("_last_idx") + F.col("horizon"))).alias("date_key"),
        forecast.alias("forecast"),
        (forecast - half).alias("lower"),
        (forecast + half).alias("upper"),
    )


def backtest_trend_forecast(rows: DataFrame, calendar: DataFrame, by: str, months: int = HORIZON, level: float = 0.8) -> DataFrame:
    """The trend forecast of the calendar's last ``months`` months, made without them, beside what was produced.

    Every value of ``by`` has a row per month; what can't be known is null.
    """
    forecast = linear_trend_forecast(rows, calendar, [by], months, level, ignore_last=months).withColumnRenamed(by, "series")
    produced = monthly_series(rows, [by]).select(F.col(by).alias("series"), "date_key", F.col("production_boe").alias("actual"))
    last = scalar_value(calendar.agg(key_to_month_index(F.max("date_key"))))
    tested = rows.select(F.col(by).alias("series")).distinct().select("series", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("horizon"))
    tested = tested.withColumn("date_key", month_key(month_index_to_date(last - months + F.col("horizon"))))

    def attach(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
        same = left["series"].eqNullSafe(right["series"]) & (left["date_key"] == right["date_key"])
        return left.join(right, same, "left").select(*[left[c] for c in left.columns], *[right[c] for c in columns])

    compared = attach(attach(tested, forecast, ["forecast", "lower", "upper"]), produced, ["actual"])
    return compared.select(
        F.col("series").alias(by), "horizon", "date_key", "forecast", "lower", "upper", "actual",
        (F.col("forecast") - F.col("actual")).alias("error"),
        F.when(F.col("actual").isNotNull() & F.col("lower").isNotNull(), F.col("actual").between(F.col("lower"), F.col("upper"))).alias("inside"),
    )


def holt_fit(y: np.ndarray) -> tuple[float, float, float, float, float]:
    """Grid-searched Holt smoothing: ``alpha, beta, level, trend, sigma2`` of one-step errors.

    All (alpha, beta) pairs of the grid run together as NumPy vectors, so a
    series costs one pass over its points.
    """
    n = len(y)
    if n == 1:
        return 1.0, 0.0, float(y[0]), 0.0, float("nan")
    grid = np.linspace(0.05, 0.95, 19)
    alpha, beta = (a.ravel() for a in np.meshgrid(grid, grid, indexing="ij"))
    level = np.full(alpha.shape, float(y[0]))
    trend = np.full(alpha.shape, float(y[1] - y[0]))
    sse = np.zeros(alpha.shape)
    for t in range(1, n):
        pred = level + trend
        err = y[t] - pred
        sse += err * err
        level = pred + alpha * err
        trend = trend + alpha * beta * err
    i = int(np.argmin(sse))
    sigma2 = float(sse[i]) / (n - 2) if n > 2 else float("nan")
    return float(alpha[i]), float(beta[i]), float(level[i]), float(trend[i]), sigma2


def _holt_group(key_cols: list[str], horizon: int, z: float):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_idx")
        first, last = int(pdf["_idx"].iloc[0]), int(pdf["_last_idx"].iloc[0])
        full = np.zeros(max(last, int(pdf["_idx"].max())) - first + 1)
        full[(pdf["_idx"].to_numpy() - first).astype(int)] = pdf["production_boe"].to_numpy()
        alpha, beta, level, trend, sigma2 = holt_fit(full)
        rows = []
        for h in range(1, horizon + 1):
            f = level + h * trend
            var = sigma2 * (1 + (h - 1) * (alpha ** 2 + alpha * beta * h + beta ** 2 * h * (2 * h - 1) / 6.0))
            half = z * math.sqrt(var) if not math.isnan(var) else float("nan")
            idx = last + h
            rows.append({
                **{k: pdf[k].iloc[0] for k in key_cols},
                "horizon": h,
                "date_key": (idx // 12) * 100 + idx % 12 + 1,
                "forecast": f,
                "lower": f - half,
                "upper": f + half,
                "alpha": alpha,
                "beta": beta,
                "points": len(full),
            })
        return pd.DataFrame(rows)

    return fit


def smoothing_forecast(rows: DataFrame, calendar: DataFrame, by: str, horizon: int = HORIZON) -> DataFrame:
    """Holt's additive-trend forecast per value of ``by`` (a well, operator or region column).

    Each series runs from its first month with data to the calendar's last
    month; months without rows count as zero production.
    """
    bounds = _calendar_bounds(calendar)
    series = monthly_series(rows, [by]).select("*", *bounds).select(
        F.col(by).alias("series_key"),
        key_to_month_index("date_key").alias("_idx"),
        "production_boe",
        "_last_idx",
    )
    schema = (
        "series_key string, horizon int, date_key int, forecast double, lower double, upper double, "
        "alpha double, beta double, points int"
    )
    z = 1.959963984540054
    out = series.groupBy("series_key").applyInPandas(_holt_group(["series_key"], horizon, z), schema)
    return out.select(F.lit(by).alias("series_by"), "*")
