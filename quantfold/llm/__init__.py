"""Preparing text corpora for training: cleaning, deduplicating, filtering, mixing, tokenizing.

Every operator takes and returns DataFrames; ``jobs`` applies each of them to
the tables below a folder.  Task code is shipped to the executors by value,
so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
