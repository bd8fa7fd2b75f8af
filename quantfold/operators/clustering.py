"""Two-cluster k-means of each symbol's days by their two previous returns.

The best two-cluster partition of points in the plane is cut by a line.  For
one direction, sorting the points by their projection gives every split across
it; how much another direction nearby could gain is bounded by the angle
between them.  Directions are therefore halved only where the bound still
beats the best split found, which ends with the optimum.  One grouped task per
symbol sees that symbol's days, whose count is bounded by its trading calendar.

Clusters are numbered by centroid order: cluster 1 has the larger mean
lag_1, then the larger mean lag_2.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfold.operators.grouping import map_groups
from quantfold.operators.series import KEY, TIME

# The grouped task runs in Python workers that may not have this package
# installed, so this module's functions travel with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE = 1e-10  # of the variance between the clusters


def _splits(p: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per direction: the points from the furthest on, and the summed projections of the first k of them."""
    along = np.stack([np.cos(angles), np.sin(angles)], axis=1) @ p.T
    order = np.argsort(-along, axis=1, kind="stable")
    return order, np.cumsum(np.take_along_axis(along, order, axis=1), axis=1)[:, :-1]


def two_means(p: np.ndarray) -> np.ndarray:
    """Labels 0/1 of the two-cluster partition with minimal within-cluster cost.

    With the mean at the origin, a cluster of k of n points lowers the cost by
    n / (k (n - k)) times the squared length of its sum.  No cluster of k points
    has a longer projection than the k furthest, and between two directions that
    length grows by at most the cosine of half their angle.
    """
    n = len(p)
    centred = p - p.mean(axis=0)
    k = np.arange(1, n)
    weight = n / (k * (n - k))
    best, labels = -1.0, np.zeros(n, dtype=int)

    def look(angles):
        nonlocal best, labels
        order, tops = _splits(centred, angles)
        sums = np.cumsum(centred[order], axis=1)[:, :-1]
        gains = weight * (sums ** 2).sum(axis=2)
        at, size = np.unravel_index(int(gains.argmax()), gains.shape)
        if gains[at, size] > best:
            best = gains[at, size]
            labels = np.zeros(n, dtype=int)
            labels[order[at, :size + 1]] = 1
        return tops

    angles = np.linspace(0, np.pi, 33)
    tops = look(angles)
    left, right, low, high = tops[:-1], tops[1:], angles[:-1], angles[1:]
    while True:
        reach = np.maximum(left, right) / np.cos((high - low) / 2)[:, None]
        open_ = (weight * reach ** 2).max(axis=1) > best * (1 + TOLERANCE)
        left, right, low, high = left[open_], right[open_], low[open_], high[open_]
        if not len(low):
            break
        middle = (low + high) / 2
        tops = np.concatenate([look(middle[at:at + 64]) for at in range(0, len(middle), 64)])
        left, right = np.concatenate([left, tops]), np.concatenate([tops, right])
        low, high = np.concatenate([low, middle]), np.concatenate([middle, high])
    m0, m1 = p[labels == 0].mean(0), p[labels == 1].mean(0)
    return 1 - labels if (m0[0], m0[1]) > (m1[0], m1[1]) else labels


def _assign(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(TIME, ignore_index=True)  # equal splits are told apart by position
    p = pdf[["lag_1", "lag_2"]].to_numpy(dtype=float)
    if len(np.unique(p, axis=0)) < 2:
        return pdf.iloc[:0]
    return pdf.assign(cluster=two_means(p).astype("int32"))


def cluster_days(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``cluster`` of each day; symbols with one distinct point have none."""
    schema = T.StructType([*rows.schema.fields, T.StructField("cluster", T.IntegerType())])
    return map_groups(rows, KEY, _assign, schema)


def cluster_summary(assigned: DataFrame) -> DataFrame:
    """Centroid, size and the total within-cluster cost per symbol and cluster."""
    per = assigned.groupBy(KEY, "cluster").agg(
        F.avg("lag_1").alias("centroid_lag_1"), F.avg("lag_2").alias("centroid_lag_2"),
        F.count(F.lit(1)).alias("size"),
        ((F.var_pop("lag_1") + F.var_pop("lag_2")) * F.count(F.lit(1))).alias("_ss"))
    return per.select(KEY, F.col("cluster").cast("int"), "centroid_lag_1", "centroid_lag_2",
                      F.col("size").cast("long"),
                      F.sum("_ss").over(Window.partitionBy(KEY)).alias("cost"))
