"""Integer vectors from an embedding column, shared by search and whitening."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, scale: int, offset: int = 0) -> tuple[DataFrame, int, int]:
    """``vec_id, vector`` with the entries floor(scale * x) + offset, their length and count.

    Embeddings that are NULL or hold a NULL or an entry that is not finite are
    left out, and so are those of another length than most: products and
    means are defined between equally long vectors only.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.filter(finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale) + offset).alias("vector"))
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    most = max(((row["count"], row["length"]) for row in lengths.collect()), default=(0, 0))
    return vectors.filter(F.size("vector") == most[1]), most[1], most[0]


def matrix(column: pa.ListArray, length: int) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def to_bytes(array: np.ndarray) -> bytes:
    """An integer array with its shape, in the narrowest type that holds it."""
    low, high = array.min(initial=0), array.max(initial=0)
    array = array.astype(next(kind for kind in ("<i2", "<i4", "<i8")
                              if np.iinfo(kind).min <= low and high <= np.iinfo(kind).max))
    out = io.BytesIO()
    np.save(out, array, allow_pickle=False)
    return out.getvalue()


def from_bytes(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data), allow_pickle=False)
