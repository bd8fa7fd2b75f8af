"""The job run after each fetch.

1. merge the landed feed into the stored bar state (the same idempotent
   merge the streaming job applies, so a rerun changes nothing);
2. rebuild the wide close table CSV from the clean closes;
3. rerun the universe screen and publish the leaderboard CSV and its
   top-50 strategy counts;
4. publish the per-run retry lists;
5. name the tickers of the users' lists that have no price in the last ten
   years, and whether they are listed at all.

Every output lands below ``out``; the leaderboard is returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quantfold.operators import classifiers, universe
from quantfold.plans.classify import publish_board, random_results
from quantfold.plans.files import store_close_table
from quantfold.plans.universe import AS_OF
from quantfold.session import job_folder, staged
from quantfold.sources import text
from quantfold.sources.tables import read_bar_feed, read_fetch_log, read_listings, read_universe_lists
from quantfold.streaming import bar_table


def nightly_refresh(spark: SparkSession, folder: str, out: str | None = None,
                    top_n: int = 50, as_of: dt.date = AS_OF) -> DataFrame:
    out = out or job_folder(spark, "nightly_refresh")
    bar_table.apply_batch(read_bar_feed(spark, folder), f"{out}/bars")
    # Read by every step below: the stored batches are merged once.
    prices = staged(spark, bar_table.read_bars(spark, f"{out}/bars").select("symbol", "ts", "close"), "nightly_prices")
    store_close_table(prices, f"{out}/close_table")
    stored = publish_board(classifiers.best_strategy(random_results(prices)), out, top_n)
    text.write_retry_lists(universe.failed_fetches(read_fetch_log(spark, folder)),
                           f"{out}/retry_lists")
    members = universe.universe(read_universe_lists(spark, folder))
    universe.missing_symbols(members, prices, read_listings(spark, folder), as_of).write.mode(
        "overwrite").parquet(f"{out}/missing_symbols")
    return stored
