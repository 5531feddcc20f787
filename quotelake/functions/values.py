"""Scalar column expressions for bar values, dates and display text.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five fields of a daily bar, in the order bars are written.
PRICE_FIELDS = ("open", "high", "low", "close")
BAR_FIELDS = ("open", "high", "low", "close", "volume")

_INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: str | Column) -> Column:
    """The value when it is a finite double, else NULL (NaN and +/-infinity)."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; infinities and other values stay."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def zero_if_missing(c: str | Column) -> Column:
    """NULL, NaN and +/-infinity become 0.0; finite values stay."""
    return F.coalesce(finite_or_null(c), F.lit(0.0))


def change(close: str | Column = "close", open_: str | Column = "open") -> Column:
    """Same-day close minus open in price units (not a percentage)."""
    return _col(close) - _col(open_)


def decade_of(year: str | Column) -> Column:
    """First year of the decade: 1985 gives 1980, 1990 gives 1990."""
    return (F.floor(_col(year) / 10) * 10).cast("int")


def months_before(day: str | Column, months: int) -> Column:
    """The same calendar day ``months`` months earlier; February 29 maps to
    February 28 when the earlier year has none."""
    return F.add_months(_col(day), -months)


def _half_away_two_decimals(x: Column) -> Column:
    # Round the shortest decimal text that reads back as the same double
    # (Spark's double-to-string cast), half away from zero, to two places.
    return F.round(x.cast("string").try_cast("decimal(38,20)"), 2).cast("decimal(38,2)")


def format_two_decimals(x: str | Column) -> Column:
    """Two-decimal text, a leading '-' for negatives, no separators; NULL stays NULL.
    Values too large for the decimal route (1e18 and up) are printed directly."""
    x = _col(x)
    text = F.coalesce(_half_away_two_decimals(x).cast("string"), F.format_string("%.2f", x))
    return F.when(x.isNotNull(), text)


def format_money(x: str | Column) -> Column:
    """'$' and two decimals, as the quote table shows a close; NULL stays NULL."""
    x = _col(x)
    return F.when(x.isNotNull(), F.concat(F.lit("$"), format_two_decimals(x)))


def ticker_label(ticker: str | Column, company: str | Column) -> Column:
    """'Company (TICKER)', or the bare ticker when the company is unknown."""
    t, c = _col(ticker), _col(company)
    return F.coalesce(F.concat(c, F.lit(" ("), t, F.lit(")")), t)


def sector_label(sector: str | Column) -> Column:
    """'Sector: name', or empty text when the sector is unknown."""
    return F.coalesce(F.concat(F.lit("Sector: "), _col(sector)), F.lit(""))


def wide_column_ticker(column_name: str) -> str:
    """The ticker behind a wide download column such as ``lgf9d_b__open``.

    The column names the ticker in lower case with '.' written as '_', then
    '__' and the field; tickers hold no '_', so upper-casing and reading '_'
    as '.' gives the symbol back (``LGF9D.B``).
    """
    head = column_name.rsplit("__", 1)[0]
    return head.upper().replace("_", ".")
