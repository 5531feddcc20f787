"""Streaming jobs over the delivery feed, run until all available input is
processed, returning the maintained table as read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.values import BAR_FIELDS
from quotelake.plans.feed import DAILY_BARS_CTE
from quotelake.settings import scratch_path
from quotelake.sources.tables import stream_path
from quotelake.streaming import candles, landing, quotes


# Jobs taking (spark, tables_dir), as the command line lists them.
JOBS = (
    "stream_feed_to_bronze",
    "stream_latest_quotes",
    "stream_intraday_candles",
)


def stream_feed_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the deliveries into a fresh landing folder; one row per
    (ticker, date) holding the latest delivery."""
    root = scratch_path(spark, "stream-bronze")
    landing.stream_to_landing(spark, stream_path(tables_dir, "bar_feed"), root, root + "_checkpoint")
    return landing.read_stream_landing(spark, root).select("ticker", "date", *BAR_FIELDS)


def stream_latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the deliveries into a fresh latest-quote table; one row per ticker."""
    table = scratch_path(spark, "latest-quotes")
    quotes.stream_latest_quotes(spark, stream_path(tables_dir, "bar_feed"), table, table + "_checkpoint")
    return quotes.read_quotes(spark, table)


def stream_intraday_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the live snapshots into a fresh table of half-hour candles."""
    table = scratch_path(spark, "candles")
    candles.stream_candles(spark, stream_path(tables_dir, "bar_feed"), table, table + "_checkpoint")
    return candles.read_candles(spark, table)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their own
# names).  Tests run each statement and compare its rows with the job's.
# ---------------------------------------------------------------------------

# After the whole stream: the latest delivery of every (ticker, date).
STREAMED_LANDING_SQL = f"WITH {DAILY_BARS_CTE} SELECT ticker, date, open, high, low, close, volume FROM bars"

# After the whole stream: each ticker's newest day and newest delivery of it.
LATEST_QUOTES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC, fetched_at DESC) AS rn FROM bar_feed)
SELECT ticker, date,
       CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close,
       CASE WHEN isfinite(volume) THEN volume END AS volume, fetched_at
FROM ranked WHERE rn = 1
"""

# After the whole stream: half-hour candles with the volume traded in each.
INTRADAY_CANDLES_SQL = """
WITH candles AS (
  SELECT ticker, date, time_bucket(INTERVAL 30 MINUTE, fetched_at) AS start,
         arg_min(close, fetched_at) AS open, max(close) AS high, min(close) AS low, arg_max(close, fetched_at) AS close,
         max(volume) AS total
  FROM bar_feed WHERE source = 'live' AND isfinite(close) AND isfinite(volume) GROUP BY ALL)
SELECT ticker, date, start, open, high, low, close,
       max(total) OVER w - coalesce(max(total) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS volume
FROM candles WINDOW w AS (PARTITION BY ticker, date ORDER BY start)
"""
