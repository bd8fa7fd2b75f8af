"""Per-symbol series: prices, log returns, direction, lags and bins.

Every window here uses the same specification, partitioned by symbol and
ordered by ts, so a chain of them plans as one exchange and one sort.  A
symbol's history is bounded by its trading calendar (about 252 rows a
year), which keeps each window partition small however many symbols the
table holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantfold.functions.columns import digitize, direction, log_return

KEY = "symbol"
TIME = "ts"


def by_symbol(key: str = KEY, time: str = TIME):
    """The window every series operator shares."""
    return Window.partitionBy(key).orderBy(time)


def whole_symbol(key: str = KEY):
    return Window.partitionBy(key)


def series(df: DataFrame, price: str = "close") -> DataFrame:
    """(symbol, ts, close) with missing closes dropped, so later lags bridge gaps."""
    return df.where(F.col(price).isNotNull() & ~F.isnan(price)).select(
        KEY, TIME, F.col(price).alias("close"))


def with_returns(df: DataFrame) -> DataFrame:
    """Adds ``returns`` = ln(close / previous row's close) and ``direction``."""
    w = by_symbol()
    return (df.withColumn("returns", log_return("close", F.lag("close").over(w)))
            .withColumn("direction", direction("returns")))


def lag_columns(source: str, lags: int, prefix: str) -> list[Column]:
    w = by_symbol()
    return [F.lag(source, k).over(w).alias(f"{prefix}{k}") for k in range(1, lags + 1)]


def with_return_lags(df: DataFrame, lags: int) -> DataFrame:
    """Adds lag_1 .. lag_k of returns."""
    return df.select("*", *lag_columns("returns", lags, "lag_"))


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Removes warm-up rows: any row with a missing value in ``cols``."""
    return df.dropna(subset=cols)


def lagged_returns(prices: DataFrame, lags: int) -> DataFrame:
    """Returns, direction and ``lags`` return lags, warm-up rows removed."""
    lag_names = [f"lag_{k}" for k in range(1, lags + 1)]
    df = with_return_lags(with_returns(series(prices)), lags)
    return drop_incomplete(df, ["returns", *lag_names])


def binary_bins(df: DataFrame, lags: int) -> DataFrame:
    """bin_k = 1 when lag_k >= 0, else 0 (one edge at zero)."""
    return df.select("*", *[digitize(f"lag_{k}", [0.0]).alias(f"bin_{k}")
                            for k in range(1, lags + 1)])


def moment_edges(df: DataFrame, fit_rows: Column | None = None) -> DataFrame:
    """Adds ``mu`` and ``sigma`` of returns per symbol (over ``fit_rows`` if given)."""
    g = whole_symbol()
    r = F.col("returns") if fit_rows is None else F.when(fit_rows, F.col("returns"))
    return (df.withColumn("mu", F.avg(r).over(g))
            .withColumn("sigma", F.stddev_samp(r).over(g)))


def moment_bins(df: DataFrame, lags: int = 5, fit_rows: Column | None = None) -> DataFrame:
    """lag_k_bin in 0..3: edges mu - sigma, mu, mu + sigma of the symbol's returns.

    The edges come from the symbol's returns column and are shared by all
    lags.  With ``fit_rows`` only those rows shape the edges, so a holdout's
    test prices cannot leak into its features.
    """
    return edge_bins(moment_edges(df, fit_rows), lags)


def edge_bins(df: DataFrame, lags: int = 5) -> DataFrame:
    """lag_k_bin in 0..3 by each row's ``mu`` and ``sigma``, which are dropped."""
    edges = [F.col("mu") - F.col("sigma"), F.col("mu"), F.col("mu") + F.col("sigma")]
    return df.select("*", *[digitize(f"lag_{k}", edges).alias(f"lag_{k}_bin")
                            for k in range(1, lags + 1)]).drop("mu", "sigma")


def return_lag_features(prices: DataFrame, lags: int = 5) -> DataFrame:
    """The classifier feature table: returns, direction, lags and moment bins."""
    df = moment_bins(lagged_returns(prices, lags), lags)
    cols = [KEY, TIME, "returns", "direction"]
    cols += [f"lag_{k}" for k in range(1, lags + 1)]
    cols += [f"lag_{k}_bin" for k in range(1, lags + 1)]
    return df.select(*cols)


def zscores(df: DataFrame, cols: list[str], prefix: str = "z_") -> DataFrame:
    """(x - mean) / sample standard deviation per symbol; NULL for zero deviation."""
    g = whole_symbol()
    out = []
    for c in cols:
        sd = F.stddev_samp(c).over(g)
        out.append(F.when(sd > 0, (F.col(c) - F.avg(c).over(g)) / sd).alias(prefix + c))
    return df.select(KEY, TIME, *out)


def price_lags(df: DataFrame, lags: int = 5) -> DataFrame:
    """Each close with its previous ``lags`` closes, taken before gaps are dropped.

    A NULL close stays in place, so it spoils its own row and the next
    ``lags`` rows instead of being bridged.
    """
    lag_names = [f"price_lag_{k}" for k in range(1, lags + 1)]
    out = df.select(KEY, TIME, "close", *lag_columns("close", lags, "price_lag_"))
    return drop_incomplete(out, ["close", *lag_names])


def latest_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` rows of every symbol with recency 1 for the latest."""
    w = Window.partitionBy(KEY).orderBy(F.col(TIME).desc())
    return (df.withColumn("recency", F.row_number().over(w))
            .where(F.col("recency") <= n))


def first_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of every symbol, ``nth`` counting from 1."""
    return df.withColumn("nth", F.row_number().over(by_symbol())).where(F.col("nth") <= n)
