"""The ticker dimension: restated listings, lookups, coverage and orphans.

The dimension is kept by hand and may hold a ticker two or three times
(restatements with a later ``updated_at``).  Every lookup first reduces it to
the latest row per exact ticker text, so a join never multiplies bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.values import sector_label, ticker_label

DETAIL_FIELDS = ("company_name", "sector", "industry")


def latest_listings(listings: DataFrame, fields=DETAIL_FIELDS) -> DataFrame:
    """One row per exact ticker text with the given detail ``fields`` of its
    listing with the latest ``updated_at``.

    Rows sharing ``(ticker, updated_at)`` are copies, so the pick is
    deterministic."""
    details = F.max_by(F.struct(*fields), "updated_at")
    return listings.groupBy("ticker").agg(details.alias("_d")).select(
        "ticker", *[F.col(f"_d.{c}").alias(c) for c in fields]
    )


def ticker_universe(listings: DataFrame) -> DataFrame:
    """Distinct symbols of the dimension, exactly as stored."""
    return listings.select("ticker").distinct()


def attach_details(bars: DataFrame, listings: DataFrame, fields=DETAIL_FIELDS) -> DataFrame:
    """Left-join each bar to its ticker's latest listing; bars without a listing
    keep NULL details and no bar is duplicated."""
    dim = latest_listings(listings, fields)
    return bars.join(dim, "ticker", "left")


def ticker_labels(tickers: DataFrame, listings: DataFrame) -> DataFrame:
    """Display labels for a set of tickers: 'Company (TICKER)' or the bare
    symbol, and 'Sector: name' or empty text."""
    with_details = attach_details(tickers.select("ticker"), listings, ("company_name", "sector"))
    return with_details.select(
        "ticker",
        ticker_label("ticker", "company_name").alias("label"),
        sector_label("sector").alias("sector_label"),
    )


def universe_coverage(universe: DataFrame, delivered_tickers: DataFrame) -> DataFrame:
    """For each requested ticker, whether any delivery carries it."""
    found = delivered_tickers.select("ticker").distinct().withColumn("found", F.lit(True))
    return universe.select("ticker").distinct().join(found, "ticker", "left").select(
        "ticker", F.coalesce(F.col("found"), F.lit(False)).alias("found")
    )


def orphan_bars(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Tickers with deliveries but no listing, with their number of distinct
    bar dates.  Dates are counted first, so a ticker with very many deliveries
    reaches the join as one row."""
    dates = feed.select("ticker", "date").distinct().groupBy("ticker").agg(F.count("date").alias("bars"))
    return dates.join(ticker_universe(listings), "ticker", "left_anti")


def listing_restatements(listings: DataFrame) -> DataFrame:
    """Tickers held more than once, with the time span of their rows and
    whether the latest row's sector differs from the earliest row's."""
    grouped = listings.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.min_by("sector", "updated_at").alias("_first_sector"),
        F.max_by("sector", "updated_at").alias("_last_sector"),
    )
    return grouped.where(F.col("rows") >= 2).select(
        "ticker",
        "rows",
        "first_updated_at",
        "last_updated_at",
        (~F.col("_first_sector").eqNullSafe(F.col("_last_sector"))).alias("sector_changed"),
    )
