"""Jobs over the vendor delivery feed: daily bars, their views and filters,
and bar-level quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.values import BAR_FIELDS
from quotelake.operators import bars as B
from quotelake.operators import filters
from quotelake.operators.market import quote_text
from quotelake.operators.metrics import with_calendar, with_change
from quotelake.operators.positions import with_positions
from quotelake.operators.ranking import latest_date as latest_date_of
from quotelake.operators.ranking import latest_snapshot as latest_snapshot_of
from quotelake.operators.reshape import union_deliveries, wide_to_long
from quotelake.sources.tables import read_bar_feed, read_feed_wide

BAR_COLUMNS = ("ticker", "date", *BAR_FIELDS)


# Jobs taking (spark, tables_dir), as the command line lists them.
JOBS = (
    "daily_bars",
    "latest_date",
    "distinct_tickers",
    "sort_history",
    "union_feeds",
    "wide_download_to_long",
    "calendar_columns",
    "format_quotes",
    "ticker_history_span",
    "daily_change",
    "filter_years",
    "filter_dates",
    "filter_ticker",
    "filter_trailing_year",
    "zero_fill",
    "nan_to_null",
    "latest_snapshot",
    "invalid_bars",
    "revised_bars",
    "prelisting_null_bars",
    "intraday_snapshot_summary",
)


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.daily_bars(read_bar_feed(spark, tables_dir))


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bar per ticker and day, the latest delivery winning, with its
    receipt time, source and number of deliveries."""
    return B.daily_bars_with_provenance(read_bar_feed(spark, tables_dir))


def latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest trading day of any delivery (one row; NULL when empty)."""
    return latest_date_of(read_bar_feed(spark, tables_dir))


def distinct_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct symbols with deliveries, numbered in code-point order."""
    tickers = read_bar_feed(spark, tables_dir).select("ticker").distinct()
    positioned = with_positions(tickers, F.substring("ticker", 1, 2), [F.col("ticker")], "position")
    return positioned.select(F.col("position").cast("int").alias("position"), "ticker").orderBy("position")


def sort_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars ordered by date then ticker, with their 1-based position."""
    bars = _bars(spark, tables_dir)
    positioned = with_positions(bars, F.col("date"), [F.col("ticker")], "row_no")
    return positioned.select("row_no", *BAR_COLUMNS).orderBy("row_no")


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long deliveries stacked with the reshaped wide download, duplicates kept."""
    feed = read_bar_feed(spark, tables_dir)
    return union_deliveries(feed, wide_to_long(read_feed_wide(spark, tables_dir))).select(*feed.columns)


def wide_download_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide multi-ticker download as one row per date and ticker."""
    return wide_to_long(read_feed_wide(spark, tables_dir))


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts and zero-padded folder keys of every (ticker, date)."""
    keys = B.distinct_bar_keys(read_bar_feed(spark, tables_dir))
    return with_calendar(keys, keys=True).select(
        "ticker", "date", "year", "month", "day", "decade", "year_key", "month_key", "day_key"
    )


def format_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close and change of each daily bar as quote-table text."""
    return quote_text(_bars(spark, tables_dir))


def ticker_history_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last bar date, bar count and priced-bar count per ticker."""
    return B.ticker_history_span(_bars(spark, tables_dir))


def daily_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close minus open of every daily bar, in price units."""
    return with_change(_bars(spark, tables_dir)).select("ticker", "date", "open", "close", "change")


def filter_years(spark: SparkSession, tables_dir: str, first_year: int = 2020, last_year: int = 2025) -> DataFrame:
    """Daily bars of an inclusive range of calendar years, with the year."""
    bars = filters.filter_years(_bars(spark, tables_dir), first_year, last_year)
    return bars.select(*BAR_COLUMNS, F.year("date").alias("year"))


def filter_dates(spark: SparkSession, tables_dir: str, start: str = "2020-01-01", end: str = "2025-02-23") -> DataFrame:
    """Daily bars of an inclusive date range."""
    return filters.filter_dates(_bars(spark, tables_dir), start, end).select(*BAR_COLUMNS)


def filter_ticker(spark: SparkSession, tables_dir: str, ticker: str = "DCQ9F") -> DataFrame:
    """Daily bars of one symbol, matched exactly."""
    return filters.filter_ticker(_bars(spark, tables_dir), ticker).select(*BAR_COLUMNS)


def filter_trailing_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars strictly after one year before the latest trading day."""
    return filters.filter_trailing_year(_bars(spark, tables_dir)).select(*BAR_COLUMNS)


def zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars as delivered with missing, NaN and infinite values shown as 0."""
    raw = B.latest_deliveries(read_bar_feed(spark, tables_dir), clean=False)
    return B.zero_filled(raw).select(*BAR_COLUMNS)


def nan_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars as delivered with NaN read as NULL (infinities kept)."""
    raw = B.latest_deliveries(read_bar_feed(spark, tables_dir), clean=False)
    return B.nan_as_null(raw).select(*BAR_COLUMNS)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars dated on the latest trading day of any ticker."""
    return latest_snapshot_of(_bars(spark, tables_dir)).select(*BAR_COLUMNS)


def invalid_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars (as delivered) that cannot be real prices, with the reason."""
    return B.invalid_bars(B.latest_deliveries(read_bar_feed(spark, tables_dir), clean=False))


def revised_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose values changed between deliveries."""
    return B.revised_bars(read_bar_feed(spark, tables_dir))


def prelisting_null_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading runs of all-null bars sent for days before a listing."""
    return B.prelisting_null_bars(read_bar_feed(spark, tables_dir))


def intraday_snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and day, the intraday snapshots' count, span and closing values."""
    return B.intraday_snapshot_summary(read_bar_feed(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their own
# names).  Tests run each statement and compare its rows with the job's.
# ---------------------------------------------------------------------------

# The latest delivery of every (ticker, date), values as delivered.
LATEST_DELIVERY_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) AS rn
    FROM bar_feed) WHERE rn = 1)"""

# Daily bars: the latest delivery with NaN and infinities read as NULL.
DAILY_BARS_CTE = LATEST_DELIVERY_CTE + """,
bars AS (
  SELECT ticker, date,
         CASE WHEN isfinite(open) THEN open END AS open,
         CASE WHEN isfinite(high) THEN high END AS high,
         CASE WHEN isfinite(low) THEN low END AS low,
         CASE WHEN isfinite(close) THEN close END AS close,
         CASE WHEN isfinite(volume) THEN volume END AS volume,
         fetched_at, source
  FROM latest)"""

DAILY_BARS_SQL = f"""
WITH {DAILY_BARS_CTE},
counts AS (SELECT ticker, date, count(DISTINCT fetched_at) AS deliveries FROM bar_feed GROUP BY ticker, date)
SELECT b.ticker, b.date, open, high, low, close, volume, fetched_at, source, deliveries
FROM bars b JOIN counts c ON b.ticker = c.ticker AND b.date = c.date
"""

LATEST_DATE_SQL = "SELECT max(date) AS date FROM bar_feed"

DISTINCT_TICKERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ticker) AS INTEGER) AS position, ticker
FROM (SELECT DISTINCT ticker FROM bar_feed)
"""

SORT_HISTORY_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT row_number() OVER (ORDER BY date, ticker) AS row_no, ticker, date, open, high, low, close, volume
FROM bars
"""

# The wide download unpivoted to one row per date and ticker column group.
WIDE_LONG_CTE = """
cells AS (
  FROM feed_wide UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (date))))),
wide_long AS (
  SELECT date,
         upper(replace(regexp_extract(col, '^(.*)__[a-z]+$', 1), '_', '.')) AS ticker,
         max(CASE WHEN col LIKE '%\\_\\_open' ESCAPE '\\' AND NOT isnan(val) THEN val END) AS open,
         max(CASE WHEN col LIKE '%\\_\\_high' ESCAPE '\\' AND NOT isnan(val) THEN val END) AS high,
         max(CASE WHEN col LIKE '%\\_\\_low' ESCAPE '\\' AND NOT isnan(val) THEN val END) AS low,
         max(CASE WHEN col LIKE '%\\_\\_close' ESCAPE '\\' AND NOT isnan(val) THEN val END) AS close,
         max(CASE WHEN col LIKE '%\\_\\_volume' ESCAPE '\\' AND NOT isnan(val) THEN val END) AS volume
  FROM cells GROUP BY 1, 2)"""

WIDE_TO_LONG_SQL = f"WITH {WIDE_LONG_CTE} SELECT date, ticker, open, high, low, close, volume FROM wide_long"

UNION_FEEDS_SQL = f"""
WITH {WIDE_LONG_CTE}
SELECT ticker, date, open, high, low, close, volume, fetched_at, source FROM bar_feed
UNION ALL
SELECT ticker, date, open, high, low, close, volume, NULL, NULL FROM wide_long
"""

CALENDAR_COLUMNS_SQL = """
SELECT ticker, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade,
       strftime(date, '%Y') AS year_key, strftime(date, '%m') AS month_key, strftime(date, '%d') AS day_key
FROM (SELECT DISTINCT ticker, date FROM bar_feed)
"""

FORMAT_QUOTES_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT ticker, date,
       CASE WHEN close IS NOT NULL THEN '$' || printf('%.2f', round(CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 20)), 2)) END AS close_text,
       CASE WHEN close - open IS NOT NULL THEN printf('%.2f', round(CAST(CAST(close - open AS VARCHAR) AS DECIMAL(38, 20)), 2)) END AS change_text
FROM bars
"""

TICKER_HISTORY_SPAN_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bars, count(close) AS priced_bars
FROM bars GROUP BY ticker
"""

DAILY_CHANGE_SQL = f"WITH {DAILY_BARS_CTE} SELECT ticker, date, open, close, close - open AS change FROM bars"

FILTER_YEARS_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT ticker, date, open, high, low, close, volume, CAST(year(date) AS INTEGER) AS year
FROM bars WHERE year(date) BETWEEN 2020 AND 2025
"""

FILTER_DATES_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT ticker, date, open, high, low, close, volume
FROM bars WHERE date BETWEEN DATE '2020-01-01' AND DATE '2025-02-23'
"""

FILTER_TICKER_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT ticker, date, open, high, low, close, volume FROM bars WHERE ticker = 'DCQ9F'
"""

FILTER_TRAILING_YEAR_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT ticker, date, open, high, low, close, volume FROM bars
WHERE date > (SELECT max(date) FROM bars) - INTERVAL 12 MONTH
"""

ZERO_FILL_SQL = f"""
WITH {LATEST_DELIVERY_CTE}
SELECT ticker, date,
       CASE WHEN isfinite(open) THEN open ELSE 0.0 END AS open,
       CASE WHEN isfinite(high) THEN high ELSE 0.0 END AS high,
       CASE WHEN isfinite(low) THEN low ELSE 0.0 END AS low,
       CASE WHEN isfinite(close) THEN close ELSE 0.0 END AS close,
       CASE WHEN isfinite(volume) THEN volume ELSE 0.0 END AS volume
FROM latest
"""

NAN_TO_NULL_SQL = f"""
WITH {LATEST_DELIVERY_CTE}
SELECT ticker, date,
       CASE WHEN NOT isnan(open) THEN open END AS open,
       CASE WHEN NOT isnan(high) THEN high END AS high,
       CASE WHEN NOT isnan(low) THEN low END AS low,
       CASE WHEN NOT isnan(close) THEN close END AS close,
       CASE WHEN NOT isnan(volume) THEN volume END AS volume
FROM latest
"""

LATEST_SNAPSHOT_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT ticker, date, open, high, low, close, volume FROM bars WHERE date = (SELECT max(date) FROM bars)
"""

INVALID_BARS_SQL = f"""
WITH {LATEST_DELIVERY_CTE},
checked AS (
  SELECT ticker, date,
    CASE
      WHEN coalesce(NOT isfinite(open), false) OR coalesce(NOT isfinite(high), false)
        OR coalesce(NOT isfinite(low), false) OR coalesce(NOT isfinite(close), false)
        OR coalesce(NOT isfinite(volume), false) THEN 'not_finite'
      WHEN coalesce(high < low, false) THEN 'high_below_low'
      WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false)
        OR coalesce(low <= 0, false) OR coalesce(close <= 0, false) THEN 'nonpositive_price'
    END AS reason
  FROM latest)
SELECT ticker, date, reason FROM checked WHERE reason IS NOT NULL
"""

REVISED_BARS_SQL = """
WITH deliveries AS (SELECT DISTINCT * FROM bar_feed),
versions AS (
  SELECT ticker, date, count(*) AS versions FROM (
    SELECT DISTINCT ticker, date, open, high, low, close, volume FROM deliveries) GROUP BY ticker, date),
ends AS (
  SELECT ticker, date,
         first(close ORDER BY fetched_at) AS first_close,
         last(close ORDER BY fetched_at) AS final_close
  FROM deliveries GROUP BY ticker, date)
SELECT v.ticker, v.date, versions, first_close, final_close
FROM versions v JOIN ends e ON v.ticker = e.ticker AND v.date = e.date
WHERE versions >= 2
"""

PRELISTING_NULL_BARS_SQL = f"""
WITH {LATEST_DELIVERY_CTE},
flagged AS (
  SELECT ticker, date,
         (coalesce(CASE WHEN NOT isnan(open) THEN open END, CASE WHEN NOT isnan(high) THEN high END,
                   CASE WHEN NOT isnan(low) THEN low END, CASE WHEN NOT isnan(close) THEN close END,
                   CASE WHEN NOT isnan(volume) THEN volume END) IS NULL) AS empty
  FROM latest),
firsts AS (SELECT ticker, min(date) FILTER (WHERE NOT empty) AS first_priced_date FROM flagged GROUP BY ticker)
SELECT f.ticker, count(*) AS null_bars, any_value(first_priced_date) AS first_priced_date
FROM flagged f JOIN firsts USING (ticker)
WHERE empty AND (first_priced_date IS NULL OR date < first_priced_date)
GROUP BY f.ticker
"""

INTRADAY_SNAPSHOT_SUMMARY_SQL = """
WITH live AS (SELECT DISTINCT * FROM bar_feed WHERE source = 'live')
SELECT ticker, date, count(DISTINCT fetched_at) AS snapshots, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       CASE WHEN isfinite(last(close ORDER BY fetched_at)) THEN last(close ORDER BY fetched_at) END AS last_close,
       CASE WHEN isfinite(last(volume ORDER BY fetched_at)) THEN last(volume ORDER BY fetched_at) END AS last_volume
FROM live GROUP BY ticker, date
"""
