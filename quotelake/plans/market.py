"""Dashboard jobs over the curated table built from the vendor feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.values import months_before
from quotelake.operators import approx, market, series
from quotelake.operators.bars import daily_bars
from quotelake.operators.curated import curated_bars, curated_bars_since
from quotelake.operators.dimension import DETAIL_FIELDS
from quotelake.operators.ranking import latest_date
from quotelake.plans.catalog import LATEST_LISTING_CTE
from quotelake.plans.feed import DAILY_BARS_CTE
from quotelake.settings import OVERVIEW_CAP
from quotelake.sources.tables import read_bar_feed, read_listings


# Jobs taking (spark, tables_dir), as the command line lists them.
JOBS = (
    "top_performers",
    "bottom_performers",
    "market_overview",
    "sector_performance",
    "stock_history",
    "price_series",
    "volume_series",
    "volatility_series",
    "moving_avg_series",
    "top_performers_by_day",
    "bottom_performers_by_day",
    "sector_performance_by_day",
    "latest_quotes_table",
    "approx_distinct_tickers_by_day",
    "approx_close_quartiles_by_sector",
)


def gold_rows(spark: SparkSession, tables_dir: str, fields=DETAIL_FIELDS) -> DataFrame:
    """The curated table (Gold) computed from ``bar_feed`` and ``listings``,
    with the chosen detail ``fields``."""
    bars = daily_bars(read_bar_feed(spark, tables_dir))
    return curated_bars(bars, read_listings(spark, tables_dir), fields)


def gold_rows_since(spark: SparkSession, tables_dir: str, start, end=None, fields=()) -> DataFrame:
    """Gold rows dated from ``start`` through ``end`` (each a function of the
    daily bars giving a date column; ``end`` optional), with metrics computed
    from only the bars their frames read; no detail columns unless ``fields``
    names them."""
    bars = daily_bars(read_bar_feed(spark, tables_dir))
    last = end(bars) if end is not None else None
    return curated_bars_since(bars, read_listings(spark, tables_dir), start(bars), last, fields)


def _latest(bars: DataFrame):
    return latest_date(bars).scalar()


def top_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest close-minus-open changes on the latest trading day."""
    return market.rank_performers(gold_rows_since(spark, tables_dir, _latest), descending=True)


def bottom_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten smallest close-minus-open changes on the latest trading day."""
    return market.rank_performers(gold_rows_since(spark, tables_dir, _latest), descending=False)


def market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 10,000 curated bars of 2020-01-01..2025-02-23 by date and ticker."""
    start, end = dt.date(2020, 1, 1), dt.date(2025, 2, 23)

    def last_needed(bars: DataFrame):
        in_window = bars.where(F.col("date").between(F.lit(start), F.lit(end)))
        return market.last_date_within_cap(in_window, OVERVIEW_CAP)

    gold = gold_rows_since(spark, tables_dir, lambda bars: F.lit(start), last_needed)
    return market.market_overview(gold, start, end, OVERVIEW_CAP)


def sector_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean close per sector on the latest trading day."""
    return market.sector_performance(gold_rows(spark, tables_dir, ("sector",)))


def stock_history(spark: SparkSession, tables_dir: str, tickers: list[str] | None = None) -> DataFrame:
    """Curated history from 1990 through the 2020s, missing values as zero."""
    gold = gold_rows_since(
        spark, tables_dir, lambda bars: F.lit(dt.date(1990, 1, 1)), lambda bars: F.lit(dt.date(2029, 12, 31))
    )
    return market.stock_history(gold, tickers)


def price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close and both moving averages over the five years to the latest day."""
    bars = daily_bars(read_bar_feed(spark, tables_dir))
    as_of = _latest(bars)
    gold = curated_bars_since(bars, read_listings(spark, tables_dir), months_before(as_of, 60), fields=())
    return series.price_series(gold, years=5, as_of=as_of)


def volume_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-year volume with direction and the 20-bar trailing average."""
    return series.volume_series(gold_rows(spark, tables_dir, ()))


def volatility_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bar moving average and deviation of every bar, by date then ticker."""
    return series.volatility_series(daily_bars(read_bar_feed(spark, tables_dir)))


def moving_avg_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both moving averages of every bar, by ticker then date."""
    return series.moving_avg_series(daily_bars(read_bar_feed(spark, tables_dir)))


def top_performers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest changes of every trading day."""
    return market.performers_by_day(daily_bars(read_bar_feed(spark, tables_dir)), descending=True)


def bottom_performers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten smallest changes of every trading day."""
    return market.performers_by_day(daily_bars(read_bar_feed(spark, tables_dir)), descending=False)


def sector_performance_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean close and bar count per sector for every trading day."""
    return market.sector_performance_by_day(
        daily_bars(read_bar_feed(spark, tables_dir)), read_listings(spark, tables_dir)
    )


def latest_quotes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard quote table for the latest trading day."""
    return market.latest_quotes_table(daily_bars(read_bar_feed(spark, tables_dir)), read_listings(spark, tables_dir))


def approx_distinct_tickers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based count of distinct tickers with a bar, per trading day."""
    return approx.approx_distinct_tickers_by_day(read_bar_feed(spark, tables_dir))


def approx_close_quartiles_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate close quartiles per sector over the whole history."""
    return approx.approx_close_quartiles_by_sector(
        daily_bars(read_bar_feed(spark, tables_dir)), read_listings(spark, tables_dir)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their own
# names).  Tests run each statement and compare its rows with the job's.
# ---------------------------------------------------------------------------

# The curated table: daily bars, calendar, rolling metrics, change, details.
GOLD_CTE = f"""{DAILY_BARS_CTE}, {LATEST_LISTING_CTE},
gold AS (
  SELECT b.ticker, b.date, open, high, low, close, volume,
         CAST(year(b.date) AS INTEGER) AS year, CAST(month(b.date) AS INTEGER) AS month,
         CAST(day(b.date) AS INTEGER) AS day,
         avg(close) OVER w20 AS moving_avg_20, stddev_samp(close) OVER w20 AS volatility_20,
         avg(close) OVER w50 AS moving_avg_50, stddev_samp(close) OVER w50 AS volatility_50,
         close - open AS change, company_name, sector, industry
  FROM bars b LEFT JOIN dim d ON b.ticker = d.ticker
  WINDOW w20 AS (PARTITION BY b.ticker ORDER BY b.date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY b.ticker ORDER BY b.date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))"""

_PERFORMER_FIELDS = (
    "ticker, date, open, high, low, close, volume, year, month, day, "
    "moving_avg_20, volatility_20, moving_avg_50, volatility_50, change"
)

MARKET_OVERVIEW_SQL = f"""
WITH {GOLD_CTE}
SELECT {_PERFORMER_FIELDS} FROM gold
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2025-02-23'
ORDER BY date, ticker LIMIT 10000
"""

TOP_PERFORMERS_SQL = f"""
WITH {GOLD_CTE}
SELECT CAST(row_number() OVER (ORDER BY change DESC NULLS LAST, ticker) AS INTEGER) AS rank, {_PERFORMER_FIELDS}
FROM gold WHERE date = (SELECT max(date) FROM gold)
ORDER BY rank LIMIT 10
"""

BOTTOM_PERFORMERS_SQL = f"""
WITH {GOLD_CTE}
SELECT CAST(row_number() OVER (ORDER BY change ASC NULLS LAST, ticker) AS INTEGER) AS rank, {_PERFORMER_FIELDS}
FROM gold WHERE date = (SELECT max(date) FROM gold)
ORDER BY rank LIMIT 10
"""

SECTOR_PERFORMANCE_SQL = f"""
WITH {GOLD_CTE}
SELECT sector, avg(close) AS close FROM gold
WHERE date = (SELECT max(date) FROM gold) AND sector IS NOT NULL
GROUP BY sector
"""

STOCK_HISTORY_SQL = f"""
WITH {GOLD_CTE}
SELECT ticker, date, coalesce(open, 0.0) AS open, coalesce(high, 0.0) AS high, coalesce(low, 0.0) AS low,
       coalesce(close, 0.0) AS close, coalesce(volume, 0.0) AS volume, year, month, day,
       coalesce(moving_avg_20, 0.0) AS moving_avg_20, coalesce(volatility_20, 0.0) AS volatility_20,
       coalesce(moving_avg_50, 0.0) AS moving_avg_50, coalesce(volatility_50, 0.0) AS volatility_50
FROM gold WHERE year BETWEEN 1990 AND 2029
"""

PRICE_SERIES_SQL = f"""
WITH {GOLD_CTE}
SELECT ticker, date, close, moving_avg_20, moving_avg_50 FROM gold
WHERE date BETWEEN (SELECT max(date) FROM gold) - INTERVAL 60 MONTH AND (SELECT max(date) FROM gold)
"""

VOLUME_SERIES_SQL = f"""
WITH {GOLD_CTE},
kept AS (
  SELECT ticker, date, coalesce(volume, 0.0) AS volume FROM gold
  WHERE date > (SELECT max(date) FROM gold) - INTERVAL 12 MONTH)
SELECT ticker, date, volume,
       CASE WHEN row_number() OVER w = 1 THEN 'first'
            WHEN volume > lag(volume) OVER w THEN 'up' ELSE 'not_up' END AS direction,
       CASE WHEN row_number() OVER w > 20
            THEN sum(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) / 20 END AS avg_volume_20
FROM kept
WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

VOLATILITY_SERIES_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT ticker, date,
       avg(close) OVER w AS moving_avg_20, stddev_samp(close) OVER w AS volatility_20
FROM bars
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
ORDER BY date, ticker
"""

MOVING_AVG_SERIES_SQL = f"""
WITH {DAILY_BARS_CTE}
SELECT ticker, date,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS moving_avg_20,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS moving_avg_50
FROM bars ORDER BY ticker, date
"""

TOP_PERFORMERS_BY_DAY_SQL = f"""
WITH {DAILY_BARS_CTE},
ranked AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY close - open DESC NULLS LAST, ticker) AS INTEGER) AS rank,
         ticker, close - open AS change FROM bars)
SELECT * FROM ranked WHERE rank <= 10
"""

BOTTOM_PERFORMERS_BY_DAY_SQL = f"""
WITH {DAILY_BARS_CTE},
ranked AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY close - open ASC NULLS LAST, ticker) AS INTEGER) AS rank,
         ticker, close - open AS change FROM bars)
SELECT * FROM ranked WHERE rank <= 10
"""

SECTOR_PERFORMANCE_BY_DAY_SQL = f"""
WITH {DAILY_BARS_CTE}, {LATEST_LISTING_CTE}
SELECT date, sector, avg(close) AS close, count(*) AS tickers
FROM bars JOIN dim USING (ticker) WHERE sector IS NOT NULL
GROUP BY date, sector
"""

LATEST_QUOTES_TABLE_SQL = f"""
WITH {DAILY_BARS_CTE}, {LATEST_LISTING_CTE}
SELECT ticker, date,
       CASE WHEN company_name IS NOT NULL THEN company_name || ' (' || ticker || ')' ELSE ticker END AS label,
       CASE WHEN sector IS NOT NULL THEN 'Sector: ' || sector ELSE '' END AS sector_label,
       CASE WHEN close IS NOT NULL THEN '$' || printf('%.2f', round(CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 20)), 2)) END AS close_text,
       CASE WHEN close - open IS NOT NULL THEN printf('%.2f', round(CAST(CAST(close - open AS VARCHAR) AS DECIMAL(38, 20)), 2)) END AS change_text
FROM bars LEFT JOIN dim USING (ticker)
WHERE date = (SELECT max(date) FROM bars)
"""
