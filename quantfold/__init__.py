"""quantfold: price-panel studies as Spark DataFrame jobs.

Raw daily bars land in a feed; the library cleans them into one price
table keyed by (symbol, ts), derives returns, moving averages, lags and
bins with window functions, turns them into trading positions with rules,
regressions, clustering and classifiers, and scores those positions
against buy-and-hold.  Every study runs for all symbols at once: the
symbol is a partition key, never a driver-side loop.

Subpackages:

* ``sources``   -- readers and writers for feeds, wide tables and files
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs that read tables from a folder
* ``streaming`` -- incremental and Structured Streaming maintenance jobs
"""

__version__ = "0.1.0"
