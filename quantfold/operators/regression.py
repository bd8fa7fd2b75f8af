"""Least-squares fits per symbol.

``ols_two_lags`` fits y on (lag_1, lag_2) with an intercept from window
aggregates over the symbol (population covariances, which Spark computes
with a stable streaming update) and solves the 2 x 2 system in closed
form with column expressions.  The rows are already partitioned by symbol
from the lag windows, so the fit adds no exchange and no join.

``least_squares`` handles k features without intercept by QR factors: the
triangle of a block of rows says all that a fit needs of them, and triangles
stacked on each other have a triangle again.  Tasks reduce their rows to one
(k + 1) x (k + 1) triangle per symbol before anything moves, as a sum would be
combined.  Unlike the Gram matrix, the triangle is not squared, so nearly
equal prices keep all the digits that tell their lags apart.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfold.operators.grouping import map_groups
from quantfold.operators.series import KEY, whole_symbol

# Tasks run in Python workers that may not have this package installed, so
# this module's functions travel with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative size below which an eigenvalue of the normal matrix counts as zero.
RANK_TOLERANCE = 1e-10


def _pinv_2x2_solve(a: Column, b: Column, c: Column, u: Column, v: Column):
    """Minimum-norm solution of [[a, b], [b, c]] x = [u, v] for a PSD matrix."""
    half_tr = (a + c) / 2
    gap = F.sqrt(((a - c) / 2) ** 2 + b * b)
    l1 = half_tr + gap
    l2 = half_tr - gap
    # Leading eigenvector (e1, e2), normalized.
    e1 = F.when(b != 0, l1 - c).when(a >= c, F.lit(1.0)).otherwise(F.lit(0.0))
    e2 = F.when(b != 0, b).when(a >= c, F.lit(0.0)).otherwise(F.lit(1.0))
    norm = F.sqrt(e1 * e1 + e2 * e2)
    e1, e2 = e1 / norm, e2 / norm
    det = a * c - b * b
    full_rank = l2 > F.lit(RANK_TOLERANCE) * l1
    rank_one = (l1 > 0) & ~full_rank
    proj = (e1 * u + e2 * v) / l1
    x1 = (F.when(full_rank, (c * u - b * v) / det)
          .when(rank_one, proj * e1).otherwise(F.lit(0.0)))
    x2 = (F.when(full_rank, (a * v - b * u) / det)
          .when(rank_one, proj * e2).otherwise(F.lit(0.0)))
    return x1, x2


def ols_two_lags(df: DataFrame, target: str, x1: str = "lag_1", x2: str = "lag_2",
                 out: str = "prediction", at: tuple[str, str] | None = None) -> DataFrame:
    """In-sample fitted values of ``target`` ~ 1 + x1 + x2, per symbol.

    ``at`` names two other columns to predict from.  Rows with a NULL in the
    target or a lag take no part in the fit.

    Slopes are of minimum norm when the fit is not unique; the intercept
    is not penalized (it is the mean residual).
    """
    g = whole_symbol()
    y = F.col(target).cast("double")
    a = F.var_pop(x1).over(g)
    c = F.var_pop(x2).over(g)
    b = F.covar_pop(x1, x2).over(g)
    u = F.covar_pop(F.col(x1), y).over(g)
    v = F.covar_pop(F.col(x2), y).over(g)
    tmp = df.select("*", a.alias("_a"), b.alias("_b"), c.alias("_c"),
                    u.alias("_u"), v.alias("_v"),
                    F.avg(x1).over(g).alias("_m1"), F.avg(x2).over(g).alias("_m2"),
                    F.avg(y).over(g).alias("_my"))
    s1, s2 = _pinv_2x2_solve(F.col("_a"), F.col("_b"), F.col("_c"), F.col("_u"), F.col("_v"))
    tmp = tmp.withColumn("_s1", s1).withColumn("_s2", s2)
    at1, at2 = at or (x1, x2)
    pred = (F.col("_my") + F.col("_s1") * (F.col(at1) - F.col("_m1"))
            + F.col("_s2") * (F.col(at2) - F.col("_m2")))
    return tmp.withColumn(out, pred).drop("_a", "_b", "_c", "_u", "_v", "_m1", "_m2", "_my",
                                          "_s1", "_s2")


def triangle(rows: np.ndarray) -> np.ndarray:
    """R of the rows' QR factors: as many columns, no more rows than columns."""
    return np.linalg.qr(rows, mode="r")


def qr_triangles(df: DataFrame, features: list[str], target: str, key: str = KEY) -> DataFrame:
    """(key, n, triangle): per batch and group, the row count and R of (features, target)."""
    columns = [*features, target]
    schema = T.StructType([df.schema[key], T.StructField("n", T.LongType()),
                           T.StructField("triangle", T.ArrayType(T.DoubleType()))])

    def reduce(batches):
        for pdf in batches:
            groups = pdf.groupby(key, sort=False, dropna=False)
            yield pd.DataFrame([(name, len(rows), triangle(rows[columns].to_numpy(float)).ravel())
                                for name, rows in groups], columns=schema.fieldNames())

    return df.select(key, *columns).mapInPandas(reduce, schema)


def least_squares(df: DataFrame, features: list[str], target: str, key: str = KEY,
                  min_rows: int | None = None) -> DataFrame:
    """Coefficients without intercept per group, with the residual RMSE.

    Output: key, rows, coef_1..coef_k, residual_rmse.  Where the fit is not
    unique, to double precision, the coefficients have minimum norm.  Groups
    with fewer than ``min_rows`` rows (default k) are absent.
    """
    k = len(features)
    min_rows = k if min_rows is None else min_rows
    schema = T.StructType(
        [df.schema[key], T.StructField("rows", T.LongType())]
        + [T.StructField(f"coef_{i + 1}", T.DoubleType()) for i in range(k)]
        + [T.StructField("residual_rmse", T.DoubleType())])

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        n = int(parts["n"].sum())
        if n < min_rows:
            return pd.DataFrame(columns=schema.fieldNames())
        r = triangle(np.concatenate(list(parts["triangle"])).reshape(-1, k + 1))
        coefficients = np.linalg.lstsq(r[:, :k], r[:, k], rcond=np.finfo(float).eps * max(n, k))[0]
        rmse = np.linalg.norm(r[:, :k] @ coefficients - r[:, k]) / np.sqrt(n)
        return pd.DataFrame([[parts[key].iloc[0], n, *coefficients, rmse]], columns=schema.fieldNames())

    return map_groups(qr_triangles(df, features, target, key), key, solve, schema)
