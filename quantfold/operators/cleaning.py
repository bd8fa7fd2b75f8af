"""From the raw bar feed to one validated, latest-revision bar per day.

The feed repeats rows, re-sends recent days, revises closes and carries
many intraday snapshots of the benchmark.  Cleaning keeps, per
(symbol, ts), the valid row with the latest ``fetched_at``; a day whose
latest valid rows disagree is dropped as ambiguous and quarantined.

The clean table is one aggregation keyed by (symbol, ts).  The aggregate
keeps a row with the latest fetch time, and the largest and the smallest
digest of all rows with that time, which differ if those rows do.  So it
combines map-side before the shuffle: a hot symbol with hundreds of snapshots
a day is reduced to one partial row per day and partition before any exchange,
and that row holds only the columns asked for.  ``day_summary`` extends it with
the landing counts of the duplicate report, so a job that publishes the
clean table, the report and the quarantine scans the feed twice, not four
times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantfold.functions.columns import is_valid_close, nan_to_null, normalize_symbol
from quantfold.session import staged

# Columns of a clean bar that come from its landed row (besides fetched_at).
_BAR = ["open", "high", "low", "close", "volume", "adj_close", "run_id"]
# Feed columns that make two landed rows of a day different (besides fetched_at).
_CONTENT = [*_BAR, "source_file"]
# Prices whose NaN means a missing value.
_PRICES = {"open", "high", "low", "adj_close"}


def normalized_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with the raw tag kept as ``tag``, ``symbol`` normalized and ``ts``."""
    return (feed.withColumnRenamed("symbol", "tag")
            .withColumn("symbol", normalize_symbol("tag"))
            .withColumn("ts", F.col("bar_date")))


def _digest() -> Column:
    """64 bits that tell landed rows of a day apart; NULL differs from every value."""
    return F.xxhash64(*_CONTENT, *[F.col(c).isNull() for c in _CONTENT])


def _latest_structs(valid: Column, columns: list[str]):
    """Aggregates of the valid rows at the latest fetch time: one with ``columns``, and the smallest digest."""
    stamp = F.unix_micros("fetched_at")
    hi = F.struct(stamp.alias("at"), _digest().alias("digest"), *columns)
    lo = F.struct((-stamp).alias("at"), _digest().alias("digest"))
    return (F.max(F.when(valid, hi)).alias("hi"), F.min(F.when(valid, lo)).alias("lo"))


def _is_ambiguous() -> Column:
    return F.col("hi").isNotNull() & (F.col("hi.digest") != F.col("lo.digest"))


def _latest_valid(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Per (symbol, ts): ``columns`` of the latest valid row and whether that latest is ambiguous."""
    rows = normalized_feed(feed).where(is_valid_close("close"))
    return (rows.groupBy("symbol", "ts").agg(*_latest_structs(F.lit(True), columns))
            .withColumn("ambiguous", _is_ambiguous()))


def _clean_columns(latest: DataFrame, columns: list[str]) -> DataFrame:
    return latest.where(F.col("hi").isNotNull() & ~F.col("ambiguous")).select(
        "symbol", "ts",
        *[(nan_to_null(f"hi.{c}") if c in _PRICES else F.col(f"hi.{c}")).alias(c) for c in columns],
        F.timestamp_micros(F.col("hi.at")).alias("fetched_at"))


def clean_closes(feed: DataFrame) -> DataFrame:
    """``symbol, ts, close`` of ``clean_bars``; no other column is moved or sorted."""
    return _clean_columns(_latest_valid(feed, ["close"]), ["close"]).drop("fetched_at")


def clean_bars(feed: DataFrame) -> DataFrame:
    """One validated, latest-revision bar per (symbol, ts).

    A row is valid when its close is present, not NaN and positive.  Exact
    repeats count once; different valid rows sharing the latest fetch time
    drop the day.  NaN prices become NULL; high and low are kept as landed.
    """
    return _clean_columns(_latest_valid(feed, _BAR), _BAR)


def _quarantine(feed: DataFrame, ambiguous_days: DataFrame) -> DataFrame:
    rows = normalized_feed(feed)
    close = F.col("close")
    bad = (rows.where(~is_valid_close("close"))
           .withColumn("reason", F.when(close.isNull() | F.isnan(close), "close_missing")
                       .otherwise("close_nonpositive")))
    # Ambiguous days are rare: written first, their size is known when the join
    # is planned, and the feed is not shuffled for them.
    days = staged(feed.sparkSession, ambiguous_days.select(
        "symbol", "ts", F.timestamp_micros(F.col("hi.at")).alias("latest_at")), "ambiguous_days")
    tied = (rows.where(is_valid_close("close"))
            .join(days, ["symbol", "ts"])
            .where(F.col("fetched_at") == F.col("latest_at"))
            .withColumn("reason", F.lit("ambiguous")))
    cols = ["symbol", "ts", "fetched_at", "source_file", "close", "reason"]
    return bad.select(*cols).unionByName(tied.select(*cols))


def quarantine_bars(feed: DataFrame) -> DataFrame:
    """Every landed row that validation rejects, with the reason.

    ``close_missing`` (NULL or NaN close), ``close_nonpositive`` (0 or less)
    and ``ambiguous`` (a valid row at the latest fetch time of a day whose
    latest valid rows differ).  Superseded valid rows are not rejected.
    Repeated feed rows give repeated output rows.
    """
    return _quarantine(feed, _latest_valid(feed, []).where("ambiguous"))


def _duplicate_columns(report: DataFrame) -> DataFrame:
    return report.where(F.col("copies") > 1).select(
        "symbol", "ts", F.col("copies").cast("long").alias("copies"),
        F.col("distinct_closes").cast("long").alias("distinct_closes"),
        "first_fetched", "last_fetched",
        (F.col("distinct_closes") > 1).alias("revised"))


def _landings() -> list[Column]:
    """Aggregates of a day's landed rows; NULL is a close of its own and NaN equals NaN."""
    close = F.col("close")
    # A digest of one number is as distinct as the number, and has no NaN.
    closes = F.size(F.collect_set(F.when(close.isNotNull(), F.xxhash64(close))))
    return [F.count(F.lit(1)).alias("copies"),
            (closes + F.max(close.isNull().cast("int"))).alias("distinct_closes"),
            F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched")]


def duplicate_bars(feed: DataFrame) -> DataFrame:
    """Every (symbol, ts) that landed more than once, valid or not.

    ``distinct_closes`` counts NULL as a value and NaN as equal to NaN;
    ``revised`` tells real revisions of the close from plain re-sends.
    """
    return _duplicate_columns(normalized_feed(feed).groupBy("symbol", "ts").agg(*_landings()))


def day_summary(feed: DataFrame) -> DataFrame:
    """Everything cleaning needs per (symbol, ts), from one scan and one shuffle of the feed.

    Landing counts and fetch times for the duplicate report, and the
    latest valid row for the clean table and the ambiguous days.  Its output
    has one row per day and symbol, so the publishing job writes it once and
    derives all of its tables from it instead of rescanning the feed for each.
    """
    days = normalized_feed(feed).groupBy("symbol", "ts").agg(
        *_landings(), *_latest_structs(is_valid_close("close"), _BAR))
    # The digests have served their purpose and would take more room than the bars.
    return (days.withColumn("ambiguous", _is_ambiguous())
            .withColumn("hi", F.col("hi").dropFields("digest")).drop("lo"))


def clean_from_summary(days: DataFrame) -> DataFrame:
    """The clean table of ``day_summary`` rows (same rows as ``clean_bars``)."""
    return _clean_columns(days, _BAR)


def duplicates_from_summary(days: DataFrame) -> DataFrame:
    """The duplicate report of ``day_summary`` rows (same rows as ``duplicate_bars``)."""
    return _duplicate_columns(days)


def quarantine_from_summary(feed: DataFrame, days: DataFrame) -> DataFrame:
    """The quarantine of ``feed`` given its ``day_summary`` (same rows as ``quarantine_bars``)."""
    return _quarantine(feed, days.where("ambiguous"))


def price_profile(feed: DataFrame) -> DataFrame:
    """Landed rows, usable closes, distinct days and span per symbol, and clean days.

    One scan: each day is folded to its counts and latest valid rows first.
    """
    close = F.col("close")
    per_day = (normalized_feed(feed).groupBy("symbol", "ts")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count(F.when(close.isNotNull() & ~F.isnan(close), 1)).alias("usable"),
                    *_latest_structs(is_valid_close("close"), [])))
    clean = F.col("hi").isNotNull() & ~_is_ambiguous()
    return (per_day.groupBy("symbol")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.sum("usable").cast("long").alias("close_rows"),
                 F.count(F.lit(1)).cast("long").alias("days"),
                 F.min("ts").alias("first_date"),
                 F.max("ts").alias("last_date"),
                 F.count(F.when(clean, 1)).alias("clean_days")))
