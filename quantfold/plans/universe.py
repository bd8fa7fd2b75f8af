"""Universe jobs: trailing histories, missing tickers, retry lists, folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quantfold.operators import universe
from quantfold.plans.prices import clean_bars
from quantfold.session import job_folder
from quantfold.sources import bars_store, text
from quantfold.sources.tables import read_fetch_log, read_listings, read_universe_lists

AS_OF = dt.date(2024, 12, 31)
HISTORY_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "adj_close"]


def ingest_universe(spark: SparkSession, folder: str, list_name: str = "core_large",
                    as_of: dt.date = AS_OF, years: int = 10,
                    out: str | None = None) -> DataFrame:
    """Trailing history of every ticker in a universe list, one folder per symbol."""
    out = out or job_folder(spark, "ingest_universe")
    members = universe.universe(read_universe_lists(spark, folder), list_name)
    hist = universe.universe_history(clean_bars(spark, folder), members, as_of, years)
    bars_store.write_bars(hist, out)
    return bars_store.read_bars(spark, out).select(*HISTORY_COLUMNS)


def missing_symbols(spark: SparkSession, folder: str, list_name: str = "core_large",
                    as_of: dt.date = AS_OF, years: int = 10) -> DataFrame:
    members = universe.universe(read_universe_lists(spark, folder), list_name)
    return universe.missing_symbols(members, clean_bars(spark, folder),
                                    read_listings(spark, folder), as_of, years)


def retry_list(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per run, the tickers to fetch again; writes one text file per failing run."""
    out = out or job_folder(spark, "retry_list")
    failures = universe.failed_fetches(read_fetch_log(spark, folder))
    text.write_retry_lists(failures, out)
    return failures


def write_symbol_folders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the clean bars one folder per symbol and return what reads back."""
    out = out or job_folder(spark, "symbol_folders")
    bars_store.write_bars(clean_bars(spark, folder).select(*HISTORY_COLUMNS), out)
    return bars_store.read_bars(spark, out).select(*HISTORY_COLUMNS)


def replace_symbols(bars: DataFrame, out: str) -> None:
    """Rewrite only the folders of the symbols present in ``bars``."""
    bars_store.write_bars(bars.select(*HISTORY_COLUMNS), out, replace_symbols_only=True)
