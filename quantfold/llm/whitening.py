"""Whitening of embeddings: leading principal components with unit variance.

Sums and the centred covariance are gathered by Spark, one small table per
task.  The covariance of the dimensions is then reduced to a tridiagonal
matrix by Householder reflections; counting sign changes of its Sturm
sequence encloses each leading eigenvalue by bisection, and inverse iteration
gives the vectors, kept orthogonal within clusters of close eigenvalues.
Every row is projected on the components where it lies.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.session import staged

from .text import map_texts
from .vectors import matrix

EPS = np.finfo(float).eps


def tridiagonal(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of T, and Q, with ``table`` = Q T Q'."""
    a, q = table.astype(float), np.eye(len(table))
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: float) -> int:
    """How many eigenvalues of a tridiagonal matrix lie below ``x``."""
    least = EPS ** 2 * (1 + np.abs(diagonal).max())
    count, pivot = 0, 1.0
    for entry, squared in zip(diagonal, np.append(0.0, beside ** 2), strict=True):
        pivot = entry - x - squared / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot < 0
    return count


def eigenvalue(diagonal: np.ndarray, beside: np.ndarray, rank: int) -> float:
    """The ``rank``-th largest eigenvalue (from 0), to the last bit that bisection can tell."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = float((diagonal - reach).min()), float((diagonal + reach).max())
    while low < (middle := (low + high) / 2) < high:
        if len(diagonal) - count_below(diagonal, beside, middle) > rank:
            low = middle
        else:
            high = middle
    return low


def leading_components(table: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues, falling, and their unit vectors as columns.

    Directions without variance, to double precision, are left out.  The
    largest entry of each vector is positive.
    """
    diagonal, beside, q = tridiagonal(table)
    whole = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm = np.abs(whole).sum(axis=1).max(initial=0.0)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    draw = np.random.default_rng(0)
    for rank in range(min(most, len(table))):
        value = eigenvalue(diagonal, beside, rank)
        if value <= 8 * len(table) * EPS * norm:
            break
        # Close eigenvalues share a space of vectors; each must stay out of the earlier ones' way.
        cluster = [v for v, e in zip(vectors, values, strict=True) if e - value < 1e-3 * norm]
        shifted = whole - (value + 64 * EPS * norm) * np.eye(len(whole))
        vector = draw.normal(size=len(whole))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                for other in cluster:
                    vector -= (vector @ other) * other
        values.append(value)
        vectors.append(vector / np.linalg.norm(vector))
    if not values:
        return np.zeros(0), np.zeros((len(table), 0))
    found = q @ np.stack(vectors, axis=1)
    return np.array(values), found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(len(values))])


class Moments(NamedTuple):
    n: int
    sums: np.ndarray        # exact, by dimension
    covariance: np.ndarray

    def off_mean(self, x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exactly."""
        return self.n * x - self.sums


def moments(vectors: DataFrame, length: int, n: int) -> Moments:
    """Sums first, then the covariance of centred vectors, each from one scan.

    A task sends one number per pair of dimensions, however many rows it has.
    """

    def add_up(batches):
        sums = np.zeros(length, np.int64)
        for batch in batches:
            sums += matrix(batch["vector"], length).sum(axis=0)
        yield {"at": np.arange(length), "x": sums}

    def collected(run, kind: str, size: int) -> np.ndarray:
        out = np.zeros(size, np.int64 if kind == "bigint" else float)
        parts = map_texts(vectors.select("vector"), run, f"at int, x {kind}")
        for row in parts.groupBy("at").agg(F.sum("x").alias("x")).collect():
            out[row["at"]] = row["x"]
        return out

    known = Moments(n, collected(add_up, "bigint", length), np.zeros((length, length)))
    upper = np.triu_indices(length)

    def spread(batches):
        table = np.zeros((length, length))
        for batch in batches:
            centred = known.off_mean(matrix(batch["vector"], length)) / n
            table += centred.T @ centred
        yield {"at": np.arange(len(upper[0])), "x": table[upper]}

    table = known.covariance
    table[upper] = collected(spread, "double", len(upper[0])) / max(1, n)
    return known._replace(covariance=np.triu(table) + np.triu(table, 1).T)


def squared_length(gaps: np.ndarray) -> list[int | None]:
    """Sums of squares by row, exactly; None where a long cannot hold one."""
    if (gaps.astype(float) ** 2).sum(axis=1).max(initial=0) < 2.0 ** 62:
        return (gaps * gaps).sum(axis=1).tolist()
    sums = [sum(int(x) ** 2 for x in row) for row in gaps]
    return [x if x < 2 ** 63 else None for x in sums]


def whiten(vectors: DataFrame, length: int, n: int, components: int = 8) -> DataFrame:
    """Each vector on the leading components of all of them, scaled to unit variance.

    ``vectors`` holds ``vec_id`` and ``vector``, ``n`` rows of integers of one
    ``length``.  Returns a row per vector and component: ``vec_id, component,
    n, deviation, whitened, explained, identity_error``.  ``deviation`` is the
    squared distance from the mean times n squared (NULL beyond a long),
    ``explained`` the component's share of all variance, ``identity_error`` how
    far the covariance of the result is from the identity.  Repeated rows count
    as often as they occur.  There are fewer components where fewer directions
    have any variance: none for a single vector, equal vectors or an empty table.
    """
    known = moments(vectors, length, n)
    values, axes = leading_components(known.covariance, components)
    scaled = axes / np.sqrt(values)

    def project(batches):
        for batch in batches:
            gaps = known.off_mean(matrix(batch["vector"], length))
            yield {"vec_id": batch["vec_id"], "deviation": squared_length(gaps),
                   "whitened": (gaps / n @ scaled).tolist()}

    found = staged(vectors.sparkSession, map_texts(
        vectors, project, "vec_id bigint, deviation bigint, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    spread = found.agg(F.count(F.lit(1)), *[
        F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max((abs((x or 0.0) - (i == j)) for x, (i, j) in zip(spread[1:], pairs, strict=True)), default=0.0)
    shares = F.array(*[F.lit(float(e / known.covariance.trace())) for e in values]).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
