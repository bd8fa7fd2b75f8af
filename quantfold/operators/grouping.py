"""Grouped pandas work spread over a fixed number of tasks.

``groupBy().applyInPandas`` reuses an upstream partitioning by the key
when there is one, and AQE then coalesces such a small shuffle into one
or two tasks: right for cheap work, wrong for CPU-bound model fits on
tiny inputs.  ``map_groups`` hashes the key into an explicit number of
partitions (a repartition AQE keeps as asked), sorts each partition by the
key and hands one group at a time to ``fn`` from ``mapInPandas``.  Only the
current group and one Arrow batch are held in memory.
"""

from __future__ import annotations

import ctypes
import glob
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_parallelism(spark) -> int:
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def single_threaded_blas() -> None:
    """Limit OpenBLAS to one thread per task, so parallel tasks do not oversubscribe cores."""
    try:
        import numpy
        base = os.path.dirname(os.path.dirname(numpy.__file__))
        for lib in glob.glob(os.path.join(base, "scipy_openblas*", "lib", "*.so*")) + \
                glob.glob(os.path.join(base, "numpy.libs", "*openblas*.so*")):
            handle = ctypes.CDLL(lib)
            for name in ("scipy_openblas_set_num_threads64_", "openblas_set_num_threads64_",
                         "openblas_set_num_threads"):
                if hasattr(handle, name):
                    getattr(handle, name)(1)
                    return
    except OSError:
        return


def whole_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The groups of ``key`` in rows sorted by it, put together across batches."""
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf[key].iloc[-1]
        tail = pdf[key].isna() if pd.isna(last) else pdf[key] == last
        carry = pdf[tail]
        # NULL keys form a group of their own, as in a Spark grouping.
        for _, group in pdf[~tail].groupby(key, sort=False, dropna=False):
            yield group.reset_index(drop=True)
    if carry is not None and len(carry):
        yield carry.reset_index(drop=True)


def map_groups(df: DataFrame, key: str, fn: Callable[..., pd.DataFrame],
               schema: T.StructType, parts: int | None = None,
               tasks_per_core: int = 1, together: int | None = None) -> DataFrame:
    """Apply ``fn`` to every group of ``key``; ``fn`` returns rows of ``schema``.

    ``tasks_per_core`` above 1 cuts the work into smaller tasks, which pays
    when each group is a long fit (seconds or more): a core that drew
    several heavy groups no longer holds up the stage.  With ``together``,
    ``fn`` gets lists of up to that many groups, for fits that share their steps.
    """
    parts = parts or tasks_per_core * fit_parallelism(df.sparkSession)
    spread = df.repartition(parts, F.xxhash64(F.col(key))).sortWithinPartitions(key)
    names = schema.fieldNames()

    def run(batches):
        single_threaded_blas()
        groups = whole_groups(batches, key)
        while some := list(islice(groups, together or 1)):
            out = fn(some if together else some[0])
            if len(out):
                yield out[names]

    return spread.mapInPandas(run, schema)
