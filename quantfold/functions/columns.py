"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a ticker tag: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# Closes carry at most four decimals (cents, or 1/100 cent for penny stocks);
# scaling by this factor makes them exact integers for tie-free comparisons.
PRICE_SCALE = 10_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_symbol(c="symbol") -> Column:
    """Ticker tag with surrounding white space removed, in upper case."""
    return F.upper(F.btrim(_col(c), F.lit(WHITESPACE)))


def nan_to_null(c) -> Column:
    """NULL for NaN, the value otherwise."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_valid_close(c="close") -> Column:
    """A close is usable when it is present, not NaN and positive.

    The explicit NaN test matters: in Spark ``NaN > 0`` is true.
    """
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def fixed_point(c="close", scale: int = PRICE_SCALE) -> Column:
    """Price as an exact integer number of 1/scale units.

    A price with more decimals than the scale holds is an error, as rounding
    it would move averages and positions without a word.
    """
    units = _col(c) * F.lit(scale)
    whole = F.round(units)
    return F.when(F.abs(units - whole) > 1e-3, F.raise_error(F.concat(
        F.lit(f"price finer than 1/{scale}: "), _col(c).cast("string"))).cast("long")).otherwise(
        whole.cast("long"))


def log_return(price, previous) -> Column:
    """ln(price / previous), NULL unless both prices are positive."""
    price, previous = _col(price), _col(previous)
    ok = is_valid_close(price) & is_valid_close(previous)
    return F.when(ok, F.log(price / previous))


def direction(c="returns") -> Column:
    """Sign of a return as -1, 0 or +1 (a flat day is its own class)."""
    return F.signum(_col(c)).cast("int")


def digitize(c, edges) -> Column:
    """Number of edges that are at most the value (bins closed on the left).

    ``edges`` is a list of Columns or numbers; equal edges are allowed.
    NULL when the value or any edge is NULL.
    """
    c = _col(c)
    total = None
    for edge in edges:
        edge = edge if isinstance(edge, Column) else F.lit(float(edge))
        term = (c >= edge).cast("int")
        total = term if total is None else total + term
    return total


def sign_position(score, cut=0.0) -> Column:
    """+1 when the score is strictly above the cut, -1 otherwise; NULL if unknown."""
    score = _col(score)
    return F.when(score > F.lit(cut), 1).when(score <= F.lit(cut), -1).cast("int")


def half_even(c, scale: int = 4) -> Column:
    """Round half to even at ``scale`` decimals, judged on the exact value."""
    c = _col(c)
    factor = F.lit(float(10 ** scale))
    units = c * factor
    # What the product lost to rounding, exactly: the value is split in two halves
    # whose products with the factor need no rounding.
    split = c * F.lit(134217729.0)
    high = split - (split - c)
    lost = (high * factor - units) + (c - high) * factor
    floor = F.floor(units).cast("double")
    rest = units - floor
    up = (rest > 0.5) | ((rest == 0.5) & ((lost > 0) | ((lost == 0) & (F.pmod(floor, F.lit(2.0)) == 1))))
    # Beyond 2^50 units a double has no digits left to round.
    return F.when(F.isnan(c) | (F.abs(units) >= 2.0 ** 50), c).otherwise(
        (floor + up.cast("double")) / factor)
