"""Row filters on bars: years, dates, tickers and the trailing year.

On the decade-partitioned layer the year and date filters also add the
matching ``decade`` bound, and on the year-partitioned curated table the
``year`` bound, because Spark cannot derive a partition filter on either
from a predicate on ``date``.  On plain bars the date
predicate is pushed into the Parquet scan through the deduplication
aggregate (``date`` is a grouping key).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.values import months_before
from quotelake.operators.ranking import latest_date


def _decade_bound(df: DataFrame, first_year, last_year) -> DataFrame:
    if "decade" not in df.columns:
        return df
    if first_year is not None:
        df = df.where(F.col("decade") >= (int(first_year) // 10) * 10)
    if last_year is not None:
        df = df.where(F.col("decade") <= (int(last_year) // 10) * 10)
    return df


def _year_bound(df: DataFrame, first_year, last_year) -> DataFrame:
    # A stored ``year`` column (the curated table's partition key) gets the
    # bound explicitly so its folders can be pruned.
    if "year" not in df.columns:
        return df
    if first_year is not None:
        df = df.where(F.col("year") >= int(first_year))
    if last_year is not None:
        df = df.where(F.col("year") <= int(last_year))
    return df


def filter_years(bars: DataFrame, first_year: int | None, last_year: int | None) -> DataFrame:
    """Bars whose calendar year lies in ``[first_year, last_year]``; either
    bound may be None for an open end."""
    year = F.col("year") if "year" in bars.columns else F.year("date")
    out = _decade_bound(bars, first_year, last_year)
    # The same range in dates, which the scan can apply.
    if first_year is not None:
        out = out.where((year >= first_year) & (F.col("date") >= F.lit(dt.date(first_year, 1, 1))))
    if last_year is not None:
        out = out.where((year <= last_year) & (F.col("date") <= F.lit(dt.date(last_year, 12, 31))))
    return out


def _as_date(d):
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def filter_dates(bars: DataFrame, start, end) -> DataFrame:
    """Bars with ``start <= date <= end`` (inclusive at both ends)."""
    start, end = _as_date(start), _as_date(end)
    out = _year_bound(_decade_bound(bars, start.year, end.year), start.year, end.year)
    return out.where(F.col("date").between(F.lit(start), F.lit(end)))


def filter_ticker(bars: DataFrame, tickers: str | list[str]) -> DataFrame:
    """Bars of the given symbol(s), compared exactly and case-sensitively."""
    if isinstance(tickers, str):
        return bars.where(F.col("ticker") == tickers)
    return bars.where(F.col("ticker").isin(list(tickers)))


def filter_trailing_year(bars: DataFrame, as_of=None) -> DataFrame:
    """Bars strictly after the same calendar day twelve months before
    ``as_of`` (default: the latest date in ``bars``); no upper bound."""
    bound = F.lit(_as_date(as_of)) if as_of is not None else latest_date(bars).scalar()
    return bars.where(F.col("date") > months_before(bound, 12))


def decades_for_years(df: DataFrame, first_year: int | None, last_year: int | None) -> DataFrame:
    """Whole decades touched by a year range (rows outside the years kept)."""
    return _decade_bound(df, first_year, last_year)


__all__ = [
    "decades_for_years",
    "filter_dates",
    "filter_ticker",
    "filter_trailing_year",
    "filter_years",
]
