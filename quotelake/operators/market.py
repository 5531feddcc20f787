"""Dashboard queries over the curated table: rankings, sectors, overview,
history, quote table and per-day reports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.values import (
    BAR_FIELDS,
    format_money,
    format_two_decimals,
    sector_label,
    ticker_label,
)
from quotelake.operators.clustering import clustered
from quotelake.operators.curated import METRIC_COLUMNS
from quotelake.operators.dimension import attach_details
from quotelake.operators.metrics import with_change
from quotelake.operators.ranking import latest_snapshot, rank_by_change
from quotelake.settings import OVERVIEW_CAP, RANK_LIMIT

PERFORMER_COLUMNS = (
    "rank", "ticker", "date", *BAR_FIELDS, "year", "month", "day", *METRIC_COLUMNS, "change",
)


def rank_performers(day_rows: DataFrame, k: int = RANK_LIMIT, descending: bool = True) -> DataFrame:
    """Rank curated rows of one day by change (NULL changes last, ties to the
    smaller ticker) and keep ranks 1..k, in rank order."""
    return rank_by_change(day_rows, k, descending=descending).select(*PERFORMER_COLUMNS).orderBy("rank")


def top_performers(gold: DataFrame, k: int = RANK_LIMIT) -> DataFrame:
    """The k bars with the largest change on the latest date (a top row can be
    a loss); NULL changes rank last, ties go to the smaller ticker."""
    return rank_performers(latest_snapshot(gold), k, descending=True)


def bottom_performers(gold: DataFrame, k: int = RANK_LIMIT) -> DataFrame:
    """The k bars with the smallest change on the latest date."""
    return rank_performers(latest_snapshot(gold), k, descending=False)


def performers_by_day(bars: DataFrame, k: int = RANK_LIMIT, descending: bool = True) -> DataFrame:
    """For every date, the k bars with the largest (or smallest) change."""
    ranked = rank_by_change(with_change(bars), k, descending=descending)
    return ranked.select("date", "rank", "ticker", "change")


def sector_performance(gold: DataFrame) -> DataFrame:
    """Unweighted mean close per sector on the latest date (not a return).
    Bars without a sector are left out; NULL closes are skipped."""
    snap = latest_snapshot(gold).where(F.col("sector").isNotNull())
    return snap.groupBy("sector").agg(F.avg("close").alias("close"))


def sector_performance_by_day(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Mean close and bar count per (date, sector) over the whole history."""
    with_sector = attach_details(bars.select("ticker", "date", "close"), listings, ("sector",))
    return (
        with_sector.where(F.col("sector").isNotNull())
        .groupBy("date", "sector")
        .agg(F.avg("close").alias("close"), F.count(F.lit(1)).alias("tickers"))
    )


def market_overview(
    gold: DataFrame,
    start: dt.date | str = "2020-01-01",
    end: dt.date | str = "2025-02-23",
    cap: int = OVERVIEW_CAP,
) -> DataFrame:
    """The first ``cap`` curated bars of an inclusive date window, ordered by
    date then ticker, each with its change.  A global top-k: every task keeps
    at most ``cap`` rows before the final merge."""
    window = gold.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    cols = ("ticker", "date", *BAR_FIELDS, "year", "month", "day", *METRIC_COLUMNS, "change")
    return window.orderBy("date", "ticker").limit(cap).select(*cols)


def last_date_within_cap(rows: DataFrame, cap: int = OVERVIEW_CAP) -> Column:
    """The last date the first ``cap`` rows in date order can reach, as a
    scalar: the greatest date with fewer than ``cap`` rows before it.

    Counting rows per date leaves one row per day, so the running total runs
    over the calendar, not the data.  Cutting rows after this date bounds what
    a top-``cap`` sort has to gather to ``cap`` plus one day's rows.
    """
    per_day = rows.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select("date", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return before.where(F.col("_before") < cap).agg(F.max("date")).scalar()


def stock_history(
    gold: DataFrame,
    tickers: list[str] | None = None,
    start_year: int = 1990,
    end_year: int = 2029,
) -> DataFrame:
    """Curated history of the given tickers (all when None) for an inclusive
    year range, with NULL shown as 0 in the bar fields and metrics."""
    rows = gold.where(F.col("year").between(start_year, end_year))
    if tickers is not None:
        rows = rows.where(F.col("ticker").isin(list(tickers)))
    return rows.select(
        "ticker",
        "date",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in BAR_FIELDS],
        "year",
        "month",
        "day",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in METRIC_COLUMNS],
    )


def price_responses(gold: DataFrame) -> DataFrame:
    """The records behind every price request of the dashboard, one row for each.

    ``response`` is the request's path: ``/top-performers``, ``/bottom-performers``,
    ``/sectors`` or ``/stock/`` and a ticker.  ``position`` is the record's place in it:
    by rank, sector or date.  Columns that a response doesn't have are NULL.
    """
    stock = clustered(stock_history(gold), "ticker").withColumns(
        {
            "response": F.concat(F.lit("/stock/"), F.col("ticker")),
            "position": F.row_number().over(Window.partitionBy("ticker").orderBy("date")),
        }
    )
    # One row for each sector is numbered in one task.
    sectors = sector_performance(gold).withColumns(
        {"response": F.lit("/sectors"), "position": F.row_number().over(Window.orderBy("sector"))}
    )
    parts = [stock, sectors]
    for path, ranked in (("/top-performers", top_performers(gold)), ("/bottom-performers", bottom_performers(gold))):
        parts.append(ranked.withColumnRenamed("rank", "position").withColumn("response", F.lit(path)))
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return union.select("response", "position", *PERFORMER_COLUMNS[1:], "sector")


def quote_text(bars: DataFrame) -> DataFrame:
    """Close as '$' and two decimals, change as two decimals (no percent sign)."""
    return bars.select(
        "ticker",
        "date",
        format_money("close").alias("close_text"),
        format_two_decimals(F.col("close") - F.col("open")).alias("change_text"),
    )


def latest_quotes_table(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """The quote table: every bar on the latest date with its display labels and
    formatted close and change."""
    snap = attach_details(latest_snapshot(bars), listings, ("company_name", "sector"))
    return snap.select(
        "ticker",
        "date",
        ticker_label("ticker", "company_name").alias("label"),
        sector_label("sector").alias("sector_label"),
        format_money("close").alias("close_text"),
        format_two_decimals(F.col("close") - F.col("open")).alias("change_text"),
    )
