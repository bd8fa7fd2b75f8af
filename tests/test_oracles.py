"""Every job with reference SQL must return exactly the oracle's rows."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duckdb_frame
from quantfold.plans import bars, eod, oracles, studies, universe

JOBS = {
    "clean_daily_bars": (bars.clean_daily_bars, ["symbol", "ts"]),
    "quarantine_bad_bars": (bars.quarantine_bad_bars, ["symbol", "ts", "fetched_at", "source_file"]),
    "duplicate_bar_report": (bars.duplicate_bar_report, ["symbol", "ts"]),
    "price_profile": (bars.price_profile, ["symbol"]),
    "latest_closes": (bars.latest_closes, ["symbol", "ts"]),
    "sma_backtest": (bars.sma_backtest, ["symbol"]),
    "sma_crossover_signals": (bars.sma_crossover_signals, ["symbol", "ts"]),
    "crossover_trades": (bars.crossover_trades, ["symbol", "ts"]),
    "sma_leaderboard": (bars.sma_leaderboard, ["symbol"]),
    "rounded_backtest_report": (bars.rounded_backtest_report, ["symbol"]),
    "sma_grid_search": (bars.sma_grid_search, ["symbol", "fast", "slow"]),
    "top_sma_parameters": (bars.top_sma_parameters, ["symbol", "rank"]),
    "return_lag_features": (studies.return_lag_features, ["symbol", "ts"]),
    "return_zscores": (studies.return_zscores, ["symbol", "ts"]),
    "price_lag_features": (studies.price_lag_features, ["symbol", "ts"]),
    "return_histogram": (studies.return_histogram, ["symbol", "bin"]),
    "ols_predictions": (studies.ols_predictions, ["symbol", "ts"]),
    "ols_backtest": (studies.ols_backtest, ["symbol"]),
    "frequency_backtest": (studies.frequency_backtest, ["symbol"]),
    "direction_crosstab": (studies.direction_crosstab, ["symbol", "bin_1", "bin_2"]),
    "strategy_comparison": (studies.strategy_comparison, ["symbol", "strategy"]),
    "strategy_equity_curves": (studies.strategy_equity_curves, ["symbol", "strategy", "ts"]),
    "read_wide_eod": (eod.read_wide_eod, ["symbol", "ts"]),
    "common_calendar": (eod.common_calendar, ["symbol", "ts"]),
    "eod_sma_backtest": (eod.eod_sma_backtest, ["symbol"]),
    "eod_sma_grid_search": (eod.eod_sma_grid_search, ["symbol", "fast", "slow"]),
    "eod_ols_backtest": (eod.eod_ols_backtest, ["symbol"]),
    "ingest_universe": (universe.ingest_universe, ["symbol", "ts"]),
    "missing_symbols": (universe.missing_symbols, ["symbol"]),
    "retry_list": (universe.retry_list, ["run_id", "symbol"]),
    "write_symbol_folders": (universe.write_symbol_folders, ["symbol", "ts"]),
}

# Jobs whose result at the smallest table sizes is dominated by warm-up
# rows are still compared; these tolerances cover float summation order.
TOL = {"ols_predictions": 1e-7}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_oracle(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    job, key = JOBS[name]
    sql = oracles.all_oracles()[name]
    expected = duckdb_frame(sql, path)
    got = job(spark, path)
    assert_same_rows(got, expected, key, tol=TOL.get(name, 1e-9))
