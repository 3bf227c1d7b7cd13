"""Column expressions shared by the operators.

All helpers return ``Column`` objects built from ``pyspark.sql.functions`` so
they stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# White space trimmed around date texts: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: ColumnOrName) -> Column:
    """Text with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def readable_date(c: ColumnOrName) -> Column:
    """The date a text means: after trimming, ``yyyy-mm-dd`` optionally
    followed by one space and a valid ``hh:mm:ss``.  NULL when the text is
    missing, malformed or not a real calendar day (``2023-02-30``); never
    raises under ANSI mode.

    Spark's strict datetime parser checks the fields, and fixed lengths (10,
    or 19 with a time) pin their widths, so no regular expression runs per
    row."""
    t = trimmed(c)
    n = F.length(t)
    day = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    timed = (n == 19) & (F.substring(t, 11, 1) == F.lit(" ")) & F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when((n == 10) | timed, day)


def month_label(date_col: ColumnOrName) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text (NULL for NULL)."""
    return F.date_format(_col(date_col), "yyyy-MM")


def is_finite(c: ColumnOrName) -> Column:
    """True when a double is neither NULL nor NaN (infinities count as values)."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def finite(c: ColumnOrName) -> Column:
    """The value with NaN mapped to NULL, so aggregates skip both."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def round_half_even(c: ColumnOrName, decimals: int) -> Column:
    """Round half to even on the scaled double: ``rint(x * 10^d) / 10^d``.

    This matches NumPy and pandas rounding (1.015 -> 1.01), which Spark's
    ``round``/``bround`` do not, since they round the decimal expansion."""
    scale = float(10**decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clamp(c: ColumnOrName, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]`` keeping NULL and NaN as they are.

    ``greatest``/``least`` skip NULLs and order NaN last, so both are guarded."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def keyed_uniform(seed: int, name: str, *cols: ColumnOrName) -> Column:
    """A reproducible uniform draw in (0, 1) keyed by a seed, a draw name and
    row values.

    The draw depends only on its inputs, never on partitioning or task order,
    so reruns on any cluster layout give the same rows, and identical rows get
    identical draws.  It takes 52 bits of a 64-bit xxHash."""
    h = F.xxhash64(F.lit(seed), F.lit(name), *[_col(c) for c in cols])
    bits = F.shiftright(h, 12).bitwiseAND(F.lit((1 << 52) - 1))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 52))


MONEY_TYPE = "decimal(38,10)"


def money(c: ColumnOrName) -> Column:
    """An amount below 1e18 as an exact decimal (NULL for NULL, NaN and ``large_money``).

    Doubles convert through their shortest decimal text, so an amount
    written with up to 10 decimals converts exactly; sums of such decimals are
    exact and independent of row order and partitioning, unlike double sums."""
    x = finite(_col(c))
    return F.when(F.abs(x) < 1e18, x).try_cast(MONEY_TYPE)


def large_money(c: ColumnOrName) -> Column:
    """An amount of 1e18 or more, or infinite, which only a double holds; else NULL."""
    x = finite(_col(c))
    return F.when(F.abs(x) >= 1e18, x)


def total_money(exact: Column, large: Column) -> Column:
    """The total of a sum of ``money`` and one of ``large_money``, as a double (NULL if both are)."""
    exact = exact.cast("double")
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large)


def money_sum(c: ColumnOrName) -> Column:
    """Aggregate: sum of all amounts that are neither NULL nor NaN, exact and
    rounded once unless some are very large (NULL when there are none)."""
    return total_money(F.sum(money(c)), F.sum(large_money(c)))
