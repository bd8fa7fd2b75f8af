"""Gaussian naive Bayes as grouped statistics and column expressions.

A symbol's model is a short list of classes, each with its share, means and
variances; a row is scored against that list where it lies.  Nothing leaves
the JVM and nothing is iterated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.operators.series import KEY

SMOOTHING = 1e-9  # of the largest feature variance, added to every variance
TIE = 1e-6        # scores this close tie


def fit(rows: DataFrame, features: list[str], label: str = "direction") -> DataFrame:
    """Per symbol: ``classes``, an array of (label, prior, means, variances) by rising label.

    Variances are population variances.  Where no feature varies, or all are
    NULL, the variances are NULL and only the shares of the classes count.
    """
    whole = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("total"),
        F.greatest(*[F.var_pop(f) for f in features], F.lit(0.0)).alias("widest"))
    classes = rows.groupBy(KEY, label).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(f) for f in features]).alias("means"),
        F.array(*[F.var_pop(f) for f in features]).alias("variances"))
    model = F.struct(
        F.col(label).alias("label"), F.log(F.col("n") / F.col("total")).alias("prior"), "means",
        F.when(F.col("widest") > 0, F.transform("variances", lambda v: v + SMOOTHING * F.col("widest")))
        .alias("variances"))
    return classes.join(whole, KEY).groupBy(KEY).agg(F.sort_array(F.collect_list(model)).alias("classes"))


def predict(rows: DataFrame, models: DataFrame, features: list[str], out: str = "position") -> DataFrame:
    """``rows`` with the most likely class of their symbol's model; the lowest of those that tie."""
    values = F.array(*[F.col(f).cast("double") for f in features])

    def score(c):
        parts = F.zip_with(F.zip_with(values, c["means"], lambda x, m: (x - m) * (x - m)), c["variances"],
                           lambda gap, v: F.log(2 * math.pi * v) + gap / v)
        return c["prior"] - F.coalesce(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)) / 2

    scored = rows.join(models, KEY).withColumn(
        "_scores", F.transform("classes", lambda c: F.struct(score(c).alias("score"), c["label"].alias("label"))))
    best = F.array_max(F.transform("_scores", lambda s: s["score"]))
    first = F.get(F.filter("_scores", lambda s: s["score"] >= F.col("_best") - TIE), F.lit(0))["label"]
    return scored.withColumn("_best", best).withColumn(out, first).drop("classes", "_scores", "_best")
