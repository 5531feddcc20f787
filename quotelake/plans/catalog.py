"""Jobs over the ticker dimension: universe, catalog, labels, lookups,
coverage, orphans, restatements and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.values import BAR_FIELDS
from quotelake.operators import dimension as D
from quotelake.operators.bars import daily_bars_by_ticker
from quotelake.operators.reshape import wide_groups
from quotelake.operators.search import search_tickers as search
from quotelake.operators.series import earliest_dates
from quotelake.plans.feed import DAILY_BARS_CTE
from quotelake.sources.tables import (
    read_bar_feed,
    read_feed_wide,
    read_listings,
    read_ticker_searches,
)


# Jobs taking (spark, tables_dir), as the command line lists them.
JOBS = (
    "ticker_universe",
    "ticker_catalog",
    "ticker_labels",
    "ticker_details",
    "with_sector",
    "orphan_bars",
    "listing_restatements",
    "universe_coverage",
    "earliest_date",
    "search_tickers",
)


def ticker_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbols to ingest: distinct tickers of the dimension, as stored."""
    return D.ticker_universe(read_listings(spark, tables_dir))


def ticker_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed ticker once, with its latest company name, sector and industry."""
    return D.latest_listings(read_listings(spark, tables_dir))


def ticker_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels for every ticker with deliveries."""
    tickers = read_bar_feed(spark, tables_dir).select("ticker").distinct()
    return D.ticker_labels(tickers, read_listings(spark, tables_dir))


def ticker_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily bar with its ticker's company name, sector and industry."""
    bars = daily_bars_by_ticker(read_bar_feed(spark, tables_dir))
    return D.attach_details(bars, read_listings(spark, tables_dir)).select(
        "ticker", "date", *BAR_FIELDS, *D.DETAIL_FIELDS
    )


def with_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily bar's close with its ticker's sector, for grouping by sector."""
    bars = daily_bars_by_ticker(read_bar_feed(spark, tables_dir)).select("ticker", "date", "close")
    return D.attach_details(bars, read_listings(spark, tables_dir), ("sector",)).select(
        "ticker", "date", "close", "sector"
    )


def orphan_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers with deliveries but no listing, with their number of bar dates."""
    return D.orphan_bars(read_bar_feed(spark, tables_dir), read_listings(spark, tables_dir))


def listing_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers listed more than once and whether the restatement changed the sector."""
    return D.listing_restatements(read_listings(spark, tables_dir))


def universe_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each listed ticker was delivered by the long or the wide feed.
    A wide column group counts as delivered even when all its values are
    missing, so its tickers come from the download's column names."""
    wide_tickers = sorted(wide_groups(read_feed_wide(spark, tables_dir).columns))
    delivered = read_bar_feed(spark, tables_dir).select("ticker").unionByName(
        spark.createDataFrame([(t,) for t in wide_tickers], "ticker STRING")
    )
    return D.universe_coverage(read_listings(spark, tables_dir), delivered)


def earliest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed ticker's first bar date, or five years before the latest
    trading day when it has no bars."""
    return earliest_dates(read_listings(spark, tables_dir), read_bar_feed(spark, tables_dir))


def search_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every typed search text, the first ten listed symbols containing it."""
    return search(read_ticker_searches(spark, tables_dir), D.ticker_universe(read_listings(spark, tables_dir)))




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their own
# names).  Tests run each statement and compare its rows with the job's.
# ---------------------------------------------------------------------------

# The latest listing row of every exact ticker text.
LATEST_LISTING_CTE = """
dim AS (
  SELECT ticker, company_name, sector, industry FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC) AS rn FROM listings)
  WHERE rn = 1)"""

TICKER_UNIVERSE_SQL = "SELECT DISTINCT ticker FROM listings"

TICKER_CATALOG_SQL = f"WITH {LATEST_LISTING_CTE} SELECT ticker, company_name, sector, industry FROM dim"

TICKER_LABELS_SQL = f"""
WITH {LATEST_LISTING_CTE}
SELECT t.ticker,
       CASE WHEN company_name IS NOT NULL THEN company_name || ' (' || t.ticker || ')' ELSE t.ticker END AS label,
       CASE WHEN sector IS NOT NULL THEN 'Sector: ' || sector ELSE '' END AS sector_label
FROM (SELECT DISTINCT ticker FROM bar_feed) t LEFT JOIN dim USING (ticker)
"""

ORPHAN_BARS_SQL = """
SELECT ticker, count(DISTINCT date) AS bars FROM bar_feed
WHERE ticker NOT IN (SELECT ticker FROM listings)
GROUP BY ticker
"""

LISTING_RESTATEMENTS_SQL = """
SELECT ticker, count(*) AS rows, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
       (first(sector ORDER BY updated_at) IS DISTINCT FROM last(sector ORDER BY updated_at)) AS sector_changed
FROM listings GROUP BY ticker HAVING count(*) >= 2
"""

UNIVERSE_COVERAGE_SQL = """
WITH wide_tickers AS (
  SELECT DISTINCT upper(replace(regexp_extract(col, '^(.*)__[a-z]+$', 1), '_', '.')) AS ticker
  FROM (FROM feed_wide UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (date)))))),
delivered AS (SELECT ticker FROM bar_feed UNION SELECT ticker FROM wide_tickers)
SELECT u.ticker, u.ticker IN (SELECT ticker FROM delivered) AS found
FROM (SELECT DISTINCT ticker FROM listings) u
"""

EARLIEST_DATE_SQL = """
WITH firsts AS (SELECT ticker, min(date) AS first FROM bar_feed GROUP BY ticker)
SELECT u.ticker,
       coalesce(first, CAST((SELECT max(date) FROM bar_feed) - INTERVAL 60 MONTH AS DATE)) AS earliest,
       first IS NOT NULL AS has_bars
FROM (SELECT DISTINCT ticker FROM listings) u LEFT JOIN firsts USING (ticker)
"""

TICKER_DETAILS_SQL = f"""
WITH {DAILY_BARS_CTE}, {LATEST_LISTING_CTE}
SELECT ticker, date, open, high, low, close, volume, company_name, sector, industry
FROM bars LEFT JOIN dim USING (ticker)
"""

WITH_SECTOR_SQL = f"""
WITH {DAILY_BARS_CTE}, {LATEST_LISTING_CTE}
SELECT ticker, date, close, sector FROM bars LEFT JOIN dim USING (ticker)
"""

# Full Unicode upper-casing expands these letters; the rest map one to one.
_EXPANDING_UPPER = (("ß", "SS"), ("ﬀ", "FF"), ("ﬁ", "FI"), ("ﬂ", "FL"), ("ﬃ", "FFI"), ("ﬄ", "FFL"), ("ﬅ", "ST"), ("ﬆ", "ST"))
_UPPER_TEXT = "s.text"
for _letter, _upper in _EXPANDING_UPPER:
    _UPPER_TEXT = f"replace({_UPPER_TEXT}, '{_letter}', '{_upper}')"

SEARCH_TICKERS_SQL = f"""
WITH symbols AS (SELECT DISTINCT ticker FROM listings),
matches AS (
  SELECT s.search_id, t.ticker,
         row_number() OVER (PARTITION BY s.search_id ORDER BY t.ticker) AS rank
  FROM ticker_searches s JOIN symbols t
    ON contains(upper(t.ticker), upper({_UPPER_TEXT}))
  WHERE s.text IS NOT NULL AND NOT regexp_matches(s.text, '^[\\s\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}\\x{{0b}}]*$'))
SELECT search_id, CAST(rank AS INTEGER) AS rank, ticker FROM matches WHERE rank <= 10
"""
