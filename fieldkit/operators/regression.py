"""Ordinary least squares with an intercept, fitted from distributed sums.

Spark computes the sufficient statistics in three aggregate passes over the
design rows (means; centred cross products; residual sum of squares), so the
fit scales with the row count while only a (k+1) x (k+1) matrix reaches the
driver. The Student t and F distributions come from Commons Math.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.operators.moments import sum_of_products

CONST = "const"


# ---------------------------------------------------------------- distributions


def _commons_math():
    """The Commons Math library that ships with Spark."""
    return SparkSession.active().sparkContext._jvm.org.apache.commons.math3


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    return float(_commons_math().special.Beta.regularizedBeta(float(x), float(a), float(b)))


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom."""
    if math.isnan(t):
        return float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(q: float, df: float) -> float:
    """The ``q`` quantile of Student t."""
    return float(_commons_math().distribution.TDistribution(float(df), 1e-13).inverseCumulativeProbability(float(q)))


def f_upper_p(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if math.isnan(f):
        return float("nan")
    if f <= 0.0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


# ---------------------------------------------------------------- fitting


@dataclass
class OlsFit:
    terms: list[str]
    coef: np.ndarray
    std_err: np.ndarray
    n: int
    k: int
    sse: float
    sst: float
    feature_means: np.ndarray = field(repr=False)

    @property
    def df_resid(self) -> int:
        return self.n - self.k - 1

    def predict(self, features: list[Column]) -> Column:
        """Prediction expression (intercept + features . slopes), evaluated by Spark."""
        expr = F.lit(float(self.coef[0]))
        for c, b in zip(features, self.coef[1:]):
            expr = expr + c.cast("double") * F.lit(float(b))
        return expr


def complete_rows(df: DataFrame, features: dict[str, Column], target: Column) -> DataFrame:
    """Design rows (x0..x{k-1}, y) with every feature and the target present."""
    cols = [expr.cast("double").alias(f"x{i}") for i, expr in enumerate(features.values())]
    rows = df.select(*cols, target.cast("double").alias("y"))
    return rows.dropna(how="any")


@dataclass(frozen=True)
class CrossProducts:
    """Row count, means and centred cross products of the features x0..x{k-1} and y."""

    n: int
    means: np.ndarray
    mean_y: float
    sxx: np.ndarray
    sxy: np.ndarray
    sst: float

    def of(self, kept: list[int]) -> "CrossProducts":
        """The same rows with only the features ``kept``."""
        return CrossProducts(self.n, self.means[kept], self.mean_y, self.sxx[np.ix_(kept, kept)], self.sxy[kept], self.sst)


def cross_products(rows: DataFrame, k: int) -> CrossProducts:
    """Two passes: the means, then all products about them as one sum of matrices."""
    xs, y = [F.col(f"x{i}") for i in range(k)], F.col("y")
    first = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(xs)], F.avg(y).alias("my")).first()
    n = int(first["n"])
    if n - k - 1 < 1:
        raise ValueError(f"least squares needs more rows than terms: {n} rows for {k + 1} terms")
    means = np.array([*(first[f"m{i}"] for i in range(k)), first["my"]], dtype=float)
    sums = sum_of_products(rows.select(F.array(*xs, y)), lambda values: values - means)
    return CrossProducts(n, means[:k], float(means[k]), sums[:k, :k], sums[:k, k], float(sums[k, k]))


def solve_ols(sums: CrossProducts, names: list[str], rows: DataFrame | None = None) -> OlsFit:
    """The fit that belongs to ``sums``. With ``rows``, a third pass sums their squared residuals;
    without, the sum follows from the cross products, which is exact up to rounding.

    Raises ValueError when the design lacks full column rank.
    """
    k, n, means = len(names), sums.n, sums.means
    scale = np.sqrt(np.diag(sums.sxx))
    if k and (np.any(scale == 0) or np.linalg.matrix_rank(sums.sxx / np.outer(scale, scale), tol=1e-10) < k):
        raise ValueError("the design matrix lacks full column rank (a feature is constant or collinear)")
    inv = np.linalg.inv(sums.sxx) if k else np.zeros((0, 0))
    slopes = inv @ sums.sxy if k else np.zeros(0)
    intercept = sums.mean_y - float(means @ slopes) if k else sums.mean_y
    if rows is None:
        sse = max(sums.sst - float(slopes @ sums.sxy), 0.0)
    else:
        pred = F.lit(intercept)
        for i in range(k):
            pred = pred + F.col(f"x{i}") * F.lit(float(slopes[i]))
        sse = float(rows.agg(F.sum((F.col("y") - pred) * (F.col("y") - pred)).alias("sse")).first()["sse"])
    s2 = sse / (n - k - 1)
    var_slopes = s2 * np.diag(inv) if k else np.zeros(0)
    var_int = s2 * (1.0 / n + float(means @ inv @ means)) if k else s2 / n
    return OlsFit(
        terms=[CONST, *names],
        coef=np.concatenate([[intercept], slopes]),
        std_err=np.sqrt(np.concatenate([[var_int], var_slopes])),
        n=n,
        k=k,
        sse=sse,
        sst=sums.sst,
        feature_means=means,
    )


def fit_ols(rows: DataFrame, names: list[str]) -> OlsFit:
    """Least squares of y on x0..x{k-1} plus an intercept.

    Raises ValueError when the design lacks full column rank or leaves no
    residual degrees of freedom.
    """
    return solve_ols(cross_products(rows, len(names)), names, rows)


def summary_frame(spark: SparkSession, fit: OlsFit) -> DataFrame:
    """One row of fit statistics: n, k, df_resid, R², adjusted R², F and its p, LL, AIC, BIC."""
    n, k, d = fit.n, fit.k, fit.df_resid
    r2 = 1.0 - fit.sse / fit.sst if fit.sst > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / d
    f_stat = (r2 / k) / ((1.0 - r2) / d) if k and r2 < 1.0 else float("nan")
    ll = -n / 2.0 * (math.log(2.0 * math.pi * fit.sse / n) + 1.0) if fit.sse > 0 else float("inf")
    row = (n, k, d, r2, adj, f_stat, f_upper_p(f_stat, k, d) if k else float("nan"), ll, 2.0 * (k + 1) - 2.0 * ll, (k + 1) * math.log(n) - 2.0 * ll)
    schema = (
        "n bigint, k int, df_resid bigint, r2 double, adj_r2 double, f_stat double, f_pvalue double, "
        "log_likelihood double, aic double, bic double"
    )
    return spark.createDataFrame([tuple(float(v) if isinstance(v, (float, np.floating)) else v for v in row)], schema)


def coefficient_rows(fit: OlsFit, level: float = 0.95) -> list[tuple]:
    d = fit.df_resid
    q = t_quantile(0.5 + level / 2.0, d)
    out = []
    for term, b, se in zip(fit.terms, fit.coef, fit.std_err):
        t = float(b / se) if se > 0 else float("nan")
        out.append((term, float(b), float(se), t, t_two_sided_p(t, d), float(b - q * se), float(b + q * se)))
    return out


def coefficient_frame(spark: SparkSession, fit: OlsFit, level: float = 0.95) -> DataFrame:
    """Per term: coefficient, standard error, t, two-sided p and the confidence interval."""
    schema = "term string, coef double, std_err double, t double, p_value double, ci_low double, ci_high double"
    return spark.createDataFrame(coefficient_rows(fit, level), schema)


def holdout_r2(test_rows: DataFrame, fit: OlsFit) -> Column | float:
    """1 - SSE/SST on held-out rows, SST taken about their own mean."""
    xs = [F.col(f"x{i}") for i in range(fit.k)]
    pred = fit.predict(xs)
    row = test_rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("y") - pred) * (F.col("y") - pred)).alias("sse"),
        F.var_pop("y").alias("var"),
    ).first()
    n = int(row["n"])
    if n == 0 or not row["var"]:
        return float("nan")
    return 1.0 - float(row["sse"]) / (float(row["var"]) * n)
