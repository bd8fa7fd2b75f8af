"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each constant states what one job returns, independently of the Spark
plan: the tests run it in DuckDB with the tables registered as views
under their own names and compare the rows.  Shared steps are common
table expressions composed below.
"""

from __future__ import annotations

# Ticker tags: surrounding space, tab, line feed, carriage return, form feed
# and vertical tab removed, then upper case.
_NORM = "upper(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)))"


def norm(c: str) -> str:
    return _NORM.format(c=c)


_VALID = "close IS NOT NULL AND NOT isnan(close) AND close > 0"

CLEAN_BARS_CTE = f"""
feed AS (
  SELECT {norm('symbol')} AS sym, symbol AS tag, bar_date AS ts, open, high, low, close,
         volume, adj_close, run_id, source_file, fetched_at
  FROM bar_feed),
valid AS (SELECT * FROM feed WHERE {_VALID}),
latest AS (SELECT sym, ts, max(fetched_at) AS latest_at FROM valid GROUP BY sym, ts),
top_rows AS (
  SELECT DISTINCT v.* FROM valid v
  JOIN latest l ON v.sym = l.sym AND v.ts = l.ts AND v.fetched_at = l.latest_at),
unique_days AS (SELECT sym, ts FROM top_rows GROUP BY sym, ts HAVING count(*) = 1),
bars AS (
  SELECT t.sym AS symbol, t.ts,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         close, volume,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         run_id, fetched_at
  FROM top_rows t JOIN unique_days u ON t.sym = u.sym AND t.ts = u.ts),
prices AS (SELECT symbol, ts, close FROM bars)"""

CLEAN_DAILY_BARS_SQL = f"WITH {CLEAN_BARS_CTE}\nSELECT * FROM bars"

QUARANTINE_SQL = f"""WITH {CLEAN_BARS_CTE},
ambiguous AS (
  SELECT l.sym, l.ts, l.latest_at FROM latest l
  WHERE NOT EXISTS (SELECT 1 FROM unique_days u WHERE u.sym = l.sym AND u.ts = l.ts))
SELECT sym AS symbol, ts, fetched_at, source_file, close,
       CASE WHEN close IS NULL OR isnan(close) THEN 'close_missing'
            ELSE 'close_nonpositive' END AS reason
FROM feed WHERE close IS NULL OR isnan(close) OR close <= 0
UNION ALL
SELECT v.sym, v.ts, v.fetched_at, v.source_file, v.close, 'ambiguous'
FROM valid v JOIN ambiguous a ON v.sym = a.sym AND v.ts = a.ts AND v.fetched_at = a.latest_at"""

DUPLICATE_REPORT_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT sym AS symbol, ts, count(*)::BIGINT AS copies,
       (count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END))::BIGINT
         AS distinct_closes,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       (count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END)) > 1 AS revised
FROM feed GROUP BY sym, ts HAVING count(*) > 1"""

PRICE_PROFILE_SQL = f"""WITH {CLEAN_BARS_CTE},
landed AS (
  SELECT sym AS symbol, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE close IS NOT NULL AND NOT isnan(close))::BIGINT AS close_rows,
         count(DISTINCT ts)::BIGINT AS days, min(ts) AS first_date, max(ts) AS last_date
  FROM feed GROUP BY sym),
clean AS (SELECT symbol, count(*) AS n FROM bars GROUP BY symbol)
SELECT l.*, coalesce(c.n, 0)::BIGINT AS clean_days FROM landed l LEFT JOIN clean c USING (symbol)"""

LATEST_CLOSES_SQL = f"""WITH {CLEAN_BARS_CTE},
r AS (SELECT symbol, ts, close,
             row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)::INT AS recency
      FROM prices)
SELECT * FROM r WHERE recency <= 5"""


def _crossover_cte(source: str, fast: int = 42, slow: int = 252) -> str:
    """Crossover rows over a (symbol, ts, close) relation named ``source``."""
    return f"""
s0 AS (
  SELECT symbol, ts, close,
         row_number() OVER w AS rn,
         ln(close / lag(close) OVER w) AS returns,
         sum(round(close * 10000)::BIGINT) OVER (w ROWS BETWEEN {fast - 1} PRECEDING AND CURRENT ROW) AS fsum,
         sum(round(close * 10000)::BIGINT) OVER (w ROWS BETWEEN {slow - 1} PRECEDING AND CURRENT ROW) AS ssum
  FROM {source} WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
s1 AS (
  SELECT *, CASE WHEN rn >= {fast} THEN fsum / {fast * 10000}.0 END AS sma_fast,
         CASE WHEN rn >= {slow} THEN ssum / {slow * 10000}.0 END AS sma_slow,
         CASE WHEN rn >= {max(fast, slow)} THEN
           CASE WHEN fsum::HUGEINT * {slow} > ssum::HUGEINT * {fast} THEN 1 ELSE -1 END END::INT
           AS position
  FROM s0),
sig AS (
  SELECT *, lag(position) OVER (PARTITION BY symbol ORDER BY ts) * returns AS strategy_return,
         rn > {slow} AS scored
  FROM s1)"""


def _backtest_select(source_cte: str) -> str:
    return f"""WITH {source_cte}
SELECT symbol, count(*)::BIGINT AS scored_rows, exp(sum(returns)) AS market,
       exp(sum(strategy_return)) AS strategy,
       stddev_samp(returns) * sqrt(252) AS market_volatility,
       stddev_samp(strategy_return) * sqrt(252) AS strategy_volatility,
       exp(sum(strategy_return)) - exp(sum(returns)) AS outperformance
FROM sig WHERE scored GROUP BY symbol"""


SMA_BACKTEST_SQL = _backtest_select(CLEAN_BARS_CTE + "," + _crossover_cte("prices"))

SMA_CROSSOVER_SIGNALS_SQL = f"""WITH {CLEAN_BARS_CTE},{_crossover_cte('prices')}
SELECT symbol, ts, close, returns, sma_fast, sma_slow, position, strategy_return,
       CASE WHEN scored THEN exp(sum(CASE WHEN scored THEN returns END)
            OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING)) END AS market_curve,
       CASE WHEN scored THEN exp(sum(CASE WHEN scored THEN strategy_return END)
            OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING)) END AS strategy_curve
FROM sig"""

CROSSOVER_TRADES_SQL = f"""WITH {CLEAN_BARS_CTE},{_crossover_cte('prices')},
p AS (SELECT symbol, ts, close, position,
             lag(position) OVER (PARTITION BY symbol ORDER BY ts) AS previous_position
      FROM sig WHERE position IS NOT NULL)
SELECT symbol, ts, close, position, previous_position::INT AS previous_position
FROM p WHERE previous_position IS DISTINCT FROM position"""

SMA_LEADERBOARD_SQL = f"""WITH {CLEAN_BARS_CTE},{_crossover_cte('prices')},
bt AS (SELECT symbol, exp(sum(returns)) AS market, exp(sum(strategy_return)) AS strategy
       FROM sig WHERE scored GROUP BY symbol)
SELECT row_number() OVER (ORDER BY strategy - market DESC, symbol)::BIGINT AS rank,
       symbol, market, strategy, strategy - market AS outperformance
FROM bt"""

ROUNDED_BACKTEST_SQL = f"""WITH bt AS ({SMA_BACKTEST_SQL})
SELECT symbol, scored_rows, round_even(market, 4) AS market, round_even(strategy, 4) AS strategy,
       round_even(market_volatility, 4) AS market_volatility,
       round_even(strategy_volatility, 4) AS strategy_volatility,
       round_even(outperformance, 4) AS outperformance
FROM bt"""


def _grid_cte(source: str) -> str:
    """Every (fast, slow) pair, evaluated pair by pair over ``source``."""
    return f"""
pairs AS (SELECT f.fast, s.slow FROM range(20, 61, 4) f(fast), range(180, 281, 10) s(slow)),
base AS (
  SELECT symbol, ts, row_number() OVER w AS rn, ln(close / lag(close) OVER w) AS r,
         sum(round(close * 10000)::BIGINT) OVER (w ROWS UNBOUNDED PRECEDING) AS cs
  FROM {source} WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
expanded AS (
  SELECT b.symbol, b.ts, b.rn, b.r, p.fast, p.slow,
         b.cs - coalesce(lag(b.cs, p.fast::BIGINT) OVER v, 0) AS fsum,
         b.cs - coalesce(lag(b.cs, p.slow::BIGINT) OVER v, 0) AS ssum
  FROM base b, pairs p WINDOW v AS (PARTITION BY b.symbol, p.fast, p.slow ORDER BY b.ts)),
positioned AS (
  SELECT *, CASE WHEN rn >= slow THEN CASE WHEN fsum::HUGEINT * slow > ssum::HUGEINT * fast
            THEN 1 ELSE -1 END END AS position FROM expanded),
scored AS (
  SELECT symbol, fast, slow, r,
         lag(position) OVER (PARTITION BY symbol, fast, slow ORDER BY ts) * r AS sr, rn
  FROM positioned),
grid AS (
  SELECT symbol, fast::INT AS fast, slow::INT AS slow, exp(sum(r)) AS market,
         exp(sum(sr)) AS strategy, exp(sum(sr)) - exp(sum(r)) AS outperformance
  FROM scored WHERE rn > slow GROUP BY symbol, fast, slow)"""


SMA_GRID_SEARCH_SQL = f"WITH {CLEAN_BARS_CTE},{_grid_cte('prices')}\nSELECT * FROM grid"

TOP_SMA_PARAMETERS_SQL = f"""WITH {CLEAN_BARS_CTE},{_grid_cte('prices')},
ranked AS (SELECT symbol, row_number() OVER (PARTITION BY symbol
                  ORDER BY round(outperformance, 12) DESC, fast, slow)::INT AS rank,
                  fast, slow, outperformance FROM grid)
SELECT * FROM ranked WHERE rank <= 7"""


def _features_cte(source: str, lags: int = 5) -> str:
    lag_cols = ", ".join(f"lag(returns, {k}) OVER w AS lag_{k}" for k in range(1, lags + 1))
    not_null = " AND ".join(f"lag_{k} IS NOT NULL" for k in range(1, lags + 1))
    return f"""
ret AS (
  SELECT symbol, ts, close, ln(close / lag(close) OVER (PARTITION BY symbol ORDER BY ts)) AS returns
  FROM {source}),
lagged AS (
  SELECT symbol, ts, returns, sign(returns)::INT AS direction, {lag_cols}
  FROM ret WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
kept AS (SELECT * FROM lagged WHERE returns IS NOT NULL AND {not_null})"""


def _bins(lags: int, mu: str = "mu", sd: str = "sd") -> str:
    out = []
    for k in range(1, lags + 1):
        x = f"lag_{k}"
        out.append(f"(({x} >= {mu} - {sd})::INT + ({x} >= {mu})::INT + ({x} >= {mu} + {sd})::INT)"
                   f" AS lag_{k}_bin")
    return ", ".join(out)


RETURN_LAG_FEATURES_SQL = f"""WITH {CLEAN_BARS_CTE},{_features_cte('prices')},
m AS (SELECT *, avg(returns) OVER (PARTITION BY symbol) AS mu,
             stddev_samp(returns) OVER (PARTITION BY symbol) AS sd FROM kept)
SELECT symbol, ts, returns, direction, lag_1, lag_2, lag_3, lag_4, lag_5, {_bins(5)}
FROM m"""


def _z(c: str) -> str:
    sd = f"stddev_samp({c}) OVER (PARTITION BY symbol)"
    return (f"CASE WHEN {sd} > 0 THEN ({c} - avg({c}) OVER (PARTITION BY symbol)) / {sd} END"
            f" AS z_{c}")


RETURN_ZSCORES_SQL = f"""WITH {CLEAN_BARS_CTE},{_features_cte('prices')}
SELECT symbol, ts, {', '.join(_z(c) for c in ['returns', 'lag_1', 'lag_2', 'lag_3', 'lag_4', 'lag_5'])}
FROM kept"""


def _price_lags(source: str) -> str:
    cols = ", ".join(f"lag(close, {k}) OVER w AS price_lag_{k}" for k in range(1, 6))
    cond = " AND ".join(f"price_lag_{k} IS NOT NULL" for k in range(1, 6))
    return f"""
pl AS (SELECT symbol, ts, close, {cols} FROM {source}
       WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
price_lags AS (SELECT * FROM pl WHERE close IS NOT NULL AND {cond})"""


PRICE_LAG_FEATURES_SQL = f"WITH {CLEAN_BARS_CTE},{_price_lags('prices')}\nSELECT * FROM price_lags"

RETURN_HISTOGRAM_SQL = f"""WITH {CLEAN_BARS_CTE},{_features_cte('prices')},
r AS (SELECT symbol, returns FROM ret WHERE returns IS NOT NULL),
st AS (SELECT symbol,
              CASE WHEN min(returns) = max(returns) THEN min(returns) - 0.5 ELSE min(returns) END AS lo,
              CASE WHEN min(returns) = max(returns) THEN max(returns) + 0.5 ELSE max(returns) END AS hi
       FROM r GROUP BY symbol),
b AS (SELECT r.symbol, greatest(0, least(34, floor((returns - lo) / ((hi - lo) / 35))))::INT AS bin
      FROM r JOIN st USING (symbol)),
c AS (SELECT symbol, bin, count(*) AS n FROM b GROUP BY symbol, bin),
g AS (SELECT symbol, lo, hi, i::INT AS bin FROM st, range(0, 35) t(i))
SELECT g.symbol, g.bin, lo + g.bin * (hi - lo) / 35 AS lower,
       CASE WHEN g.bin = 34 THEN hi ELSE lo + (g.bin + 1) * (hi - lo) / 35 END AS upper,
       coalesce(n, 0)::BIGINT AS count
FROM g LEFT JOIN c ON g.symbol = c.symbol AND g.bin = c.bin"""


def _ols_cte(source: str) -> str:
    """Two-lag least squares with intercept, full-rank closed form, plus positions."""
    stats = ", ".join([
        "var_pop(lag_1) OVER g AS a", "covar_pop(lag_1, lag_2) OVER g AS b",
        "var_pop(lag_2) OVER g AS c",
        "covar_pop(lag_1, returns) OVER g AS u1", "covar_pop(lag_2, returns) OVER g AS v1",
        "covar_pop(lag_1, direction) OVER g AS u2", "covar_pop(lag_2, direction) OVER g AS v2",
        "avg(lag_1) OVER g AS m1", "avg(lag_2) OVER g AS m2",
        "avg(returns) OVER g AS my1", "avg(direction) OVER g AS my2",
        "count(*) OVER g AS n"])
    return f"""{_features_cte(source, 2)},
st AS (SELECT *, {stats} FROM kept WINDOW g AS (PARTITION BY symbol)),
fit AS (
  SELECT *, my1 + ((c * u1 - b * v1) / (a * c - b * b)) * (lag_1 - m1)
             + ((a * v1 - b * u1) / (a * c - b * b)) * (lag_2 - m2) AS pred_returns,
         my2 + ((c * u2 - b * v2) / (a * c - b * b)) * (lag_1 - m1)
             + ((a * v2 - b * u2) / (a * c - b * b)) * (lag_2 - m2) AS pred_direction
  FROM st WHERE n >= 3),
ols AS (
  SELECT symbol, ts, returns, direction, lag_1, lag_2, pred_returns, pred_direction,
         CASE WHEN pred_returns > 0 THEN 1 ELSE -1 END AS pos_ols_1,
         CASE WHEN pred_direction > 0 THEN 1 ELSE -1 END AS pos_ols_2
  FROM fit)"""


OLS_PREDICTIONS_SQL = f"WITH {CLEAN_BARS_CTE},{_ols_cte('prices')}\nSELECT * FROM ols"


def _ols_backtest(source_ctes: str, source: str) -> str:
    return f"""WITH {source_ctes},{_ols_cte(source)},
t AS (SELECT *,
        (pos_ols_1 IS DISTINCT FROM lag(pos_ols_1) OVER w)::INT AS t1,
        (pos_ols_2 IS DISTINCT FROM lag(pos_ols_2) OVER w)::INT AS t2
      FROM ols WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, count(*)::BIGINT AS rows, exp(sum(returns)) AS market,
       exp(sum(pos_ols_1 * returns)) AS gross_1, exp(sum(pos_ols_2 * returns)) AS gross_2,
       count(*) FILTER (WHERE pos_ols_1 = 1)::BIGINT AS long_days_1,
       count(*) FILTER (WHERE pos_ols_2 = 1)::BIGINT AS long_days_2,
       sum(t1)::BIGINT AS trades_1, sum(t2)::BIGINT AS trades_2,
       count(*) FILTER (WHERE direction = pos_ols_1)::BIGINT AS hits_1,
       count(*) FILTER (WHERE direction = pos_ols_2)::BIGINT AS hits_2
FROM t GROUP BY symbol"""


OLS_BACKTEST_SQL = _ols_backtest(CLEAN_BARS_CTE, "prices")


def _freq_cte(source: str) -> str:
    return f"""{_features_cte(source, 2)},
fq AS (
  SELECT *, (lag_1 >= 0)::INT AS bin_1, (lag_2 >= 0)::INT AS bin_2,
         CASE WHEN (lag_1 >= 0)::INT + (lag_2 >= 0)::INT = 2 THEN -1 ELSE 1 END AS position
  FROM kept)"""


FREQUENCY_BACKTEST_SQL = f"""WITH {CLEAN_BARS_CTE},{_freq_cte('prices')},
t AS (SELECT *, (position IS DISTINCT FROM lag(position) OVER
                 (PARTITION BY symbol ORDER BY ts))::INT AS tr FROM fq)
SELECT symbol, count(*)::BIGINT AS rows, exp(sum(returns)) AS market,
       exp(sum(position * returns)) AS strategy,
       count(*) FILTER (WHERE direction = position)::BIGINT AS hits,
       (count(*) - count(*) FILTER (WHERE direction = position))::BIGINT AS misses,
       sum(tr)::BIGINT AS trades
FROM t GROUP BY symbol"""

DIRECTION_CROSSTAB_SQL = f"""WITH {CLEAN_BARS_CTE},{_freq_cte('prices')},
c AS (SELECT symbol, bin_1, bin_2,
             count(*) FILTER (WHERE direction = -1)::BIGINT AS down,
             count(*) FILTER (WHERE direction = 0)::BIGINT AS flat,
             count(*) FILTER (WHERE direction = 1)::BIGINT AS up
      FROM fq GROUP BY symbol, bin_1, bin_2)
SELECT *, down = greatest(down, flat, up) AS modal_down, flat = greatest(down, flat, up) AS modal_flat,
       up = greatest(down, flat, up) AS modal_up
FROM c"""

STRATEGY_COMPARISON_SQL = f"""WITH sma AS ({SMA_BACKTEST_SQL}), ols AS ({OLS_BACKTEST_SQL}),
freq AS ({FREQUENCY_BACKTEST_SQL})
SELECT symbol, 'sma_42_252' AS strategy, strategy AS gross, market, strategy - market AS outperformance FROM sma
UNION ALL SELECT symbol, 'ols_returns', gross_1, market, gross_1 - market FROM ols
UNION ALL SELECT symbol, 'ols_direction', gross_2, market, gross_2 - market FROM ols
UNION ALL SELECT symbol, 'frequency', strategy, market, strategy - market FROM freq"""

STRATEGY_EQUITY_CURVES_SQL = f"""WITH {CLEAN_BARS_CTE},{_crossover_cte('prices')},{_ols_cte('prices')},
fq AS (SELECT *, CASE WHEN (lag_1 >= 0)::INT + (lag_2 >= 0)::INT = 2 THEN -1 ELSE 1 END AS position
       FROM kept),
rows_ AS (
  SELECT symbol, 'sma_42_252' AS strategy, ts, returns, strategy_return AS sr FROM sig WHERE scored
  UNION ALL SELECT symbol, 'ols_returns', ts, returns, pos_ols_1 * returns FROM ols
  UNION ALL SELECT symbol, 'ols_direction', ts, returns, pos_ols_2 * returns FROM ols
  UNION ALL SELECT symbol, 'frequency', ts, returns, position * returns FROM fq)
SELECT symbol, strategy, ts,
       exp(sum(sr) OVER (PARTITION BY symbol, strategy ORDER BY ts ROWS UNBOUNDED PRECEDING)) AS curve,
       exp(sum(returns) OVER (PARTITION BY symbol, strategy ORDER BY ts ROWS UNBOUNDED PRECEDING))
         AS market_curve
FROM rows_"""

EOD_LONG_CTE = """
eod_rows AS (
  SELECT symbol, ts::DATE AS ts, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM asset_eod UNPIVOT INCLUDE NULLS (close FOR symbol IN (COLUMNS(* EXCLUDE (ts))))),
eod_series AS (SELECT * FROM eod_rows WHERE close IS NOT NULL)"""

READ_WIDE_EOD_SQL = f"WITH {EOD_LONG_CTE}\nSELECT * FROM eod_rows"

COMMON_CALENDAR_SQL = f"""WITH {EOD_LONG_CTE},
n AS (SELECT count(DISTINCT symbol) AS k FROM eod_rows),
days AS (SELECT ts FROM eod_series GROUP BY ts HAVING count(*) = (SELECT k FROM n))
SELECT e.* FROM eod_series e JOIN days USING (ts)"""

EOD_SMA_BACKTEST_SQL = _backtest_select(EOD_LONG_CTE + "," + _crossover_cte("eod_series"))

EOD_SMA_GRID_SEARCH_SQL = f"WITH {EOD_LONG_CTE},{_grid_cte('eod_series')}\nSELECT * FROM grid"

EOD_OLS_BACKTEST_SQL = _ols_backtest(
    EOD_LONG_CTE + """,
n AS (SELECT count(DISTINCT symbol) AS k FROM eod_rows),
days AS (SELECT ts FROM eod_series GROUP BY ts HAVING count(*) = (SELECT k FROM n)),
aligned AS (SELECT e.* FROM eod_series e JOIN days USING (ts))""", "aligned")

_UNIVERSE = f"""
members AS (SELECT DISTINCT {norm('symbol')} AS symbol FROM universe_lists
            WHERE list_name = 'core_large'),
window_bars AS (SELECT * FROM bars WHERE ts BETWEEN DATE '2014-12-31' AND DATE '2024-12-31')"""

INGEST_UNIVERSE_SQL = f"""WITH {CLEAN_BARS_CTE},{_UNIVERSE}
SELECT symbol, ts, open, high, low, close, volume, adj_close
FROM window_bars WHERE symbol IN (SELECT symbol FROM members)"""

MISSING_SYMBOLS_SQL = f"""WITH {CLEAN_BARS_CTE},{_UNIVERSE}
SELECT m.symbol, m.symbol IN (SELECT {norm('symbol')} FROM listings) AS listed
FROM members m WHERE m.symbol NOT IN (SELECT symbol FROM window_bars)"""

RETRY_LIST_SQL = f"""WITH a AS (
  SELECT run_id, {norm('requested_symbol')} AS symbol, attempt_id, started_at, status,
         row_number() OVER (PARTITION BY run_id, {norm('requested_symbol')}
                            ORDER BY started_at DESC, attempt_id DESC) AS k
  FROM fetch_log)
SELECT run_id, symbol, max(CASE WHEN k = 1 THEN status END) AS last_status,
       count(*)::BIGINT AS attempts
FROM a GROUP BY run_id, symbol
HAVING count(*) FILTER (WHERE status = 'ok') = 0"""

BAR_HISTORY_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT symbol, ts, open, high, low, close, volume, adj_close FROM bars"""

CLEAN_CLOSES_SQL = f"WITH {CLEAN_BARS_CTE}\nSELECT symbol, ts, close FROM prices"


def all_oracles() -> dict[str, str]:
    """Job name -> DuckDB SQL stating its result."""
    return {
        "clean_daily_bars": CLEAN_DAILY_BARS_SQL,
        "quarantine_bad_bars": QUARANTINE_SQL,
        "duplicate_bar_report": DUPLICATE_REPORT_SQL,
        "price_profile": PRICE_PROFILE_SQL,
        "latest_closes": LATEST_CLOSES_SQL,
        "sma_backtest": SMA_BACKTEST_SQL,
        "sma_crossover_signals": SMA_CROSSOVER_SIGNALS_SQL,
        "crossover_trades": CROSSOVER_TRADES_SQL,
        "sma_leaderboard": SMA_LEADERBOARD_SQL,
        "rounded_backtest_report": ROUNDED_BACKTEST_SQL,
        "sma_grid_search": SMA_GRID_SEARCH_SQL,
        "top_sma_parameters": TOP_SMA_PARAMETERS_SQL,
        "return_lag_features": RETURN_LAG_FEATURES_SQL,
        "return_zscores": RETURN_ZSCORES_SQL,
        "price_lag_features": PRICE_LAG_FEATURES_SQL,
        "return_histogram": RETURN_HISTOGRAM_SQL,
        "ols_predictions": OLS_PREDICTIONS_SQL,
        "ols_backtest": OLS_BACKTEST_SQL,
        "frequency_backtest": FREQUENCY_BACKTEST_SQL,
        "direction_crosstab": DIRECTION_CROSSTAB_SQL,
        "strategy_comparison": STRATEGY_COMPARISON_SQL,
        "strategy_equity_curves": STRATEGY_EQUITY_CURVES_SQL,
        "read_wide_eod": READ_WIDE_EOD_SQL,
        "common_calendar": COMMON_CALENDAR_SQL,
        "eod_sma_backtest": EOD_SMA_BACKTEST_SQL,
        "eod_sma_grid_search": EOD_SMA_GRID_SEARCH_SQL,
        "eod_ols_backtest": EOD_OLS_BACKTEST_SQL,
        "ingest_universe": INGEST_UNIVERSE_SQL,
        "missing_symbols": MISSING_SYMBOLS_SQL,
        "retry_list": RETRY_LIST_SQL,
        "write_symbol_folders": BAR_HISTORY_SQL,
        "read_symbol_files": CLEAN_CLOSES_SQL,
        "read_close_table_csv": CLEAN_CLOSES_SQL,
    }
