"""Where studies get their daily closes from: the landed feed or a stored table.

A study is written over a DataFrame of closes; ``over_prices`` makes it a job.
``job(spark, folder)`` cleans the feed below the folder first, and
``job(spark, table="prices")`` reads what ``store_prices`` has written, so a
night's studies clean the feed once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quantfold.operators import cleaning
from quantfold.session import staged
from quantfold.sources import price_table
from quantfold.sources.tables import read_bar_feed


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The clean price table, computed from the feed (not written)."""
    return cleaning.clean_bars(read_bar_feed(spark, folder))


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """(symbol, ts, close) of the clean price table."""
    return cleaning.clean_closes(read_bar_feed(spark, folder)).select(*price_table.PRICE_COLUMNS)


def store_prices(spark: SparkSession, folder: str, table: str, buckets: int | None = None) -> DataFrame:
    """Clean the feed once and store its closes for all studies."""
    price_table.write_prices(clean_prices(spark, folder), table, buckets)
    return price_table.read_prices(spark, table)


def over_prices(study: Callable[..., DataFrame] | None = None, *, branches: bool = False):
    """A job ``(spark, folder=None, ..., table=None)`` from a study over closes.

    ``branches`` marks studies that read their closes more than once: closes
    cleaned from the feed are then written down first, stored ones are not.
    """
    if study is None:
        return lambda f: over_prices(f, branches=branches)

    @wraps(study)
    def job(spark: SparkSession, folder: str | None = None, *args, table: str | None = None, **options) -> DataFrame:
        if table:
            prices = price_table.read_prices(spark, table)
        else:
            prices = clean_prices(spark, folder)
            if branches:
                prices = staged(spark, prices, "clean_prices")
        return study(prices, *args, **options)

    return job
