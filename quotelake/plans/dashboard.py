"""Dashboard questions answered from a stored serving table (Gold)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import market, series, trading
from quotelake.operators.clustering import clustered
from quotelake.operators.filters import filter_dates, filter_ticker
from quotelake.plans.market import (
    BOTTOM_PERFORMERS_SQL,
    GOLD_CTE,
    SECTOR_PERFORMANCE_SQL,
    STOCK_HISTORY_SQL,
    TOP_PERFORMERS_SQL,
)
from quotelake.plans.publish import publish_gold

CHART_START = dt.date(2020, 1, 1)
CHART_END = dt.date(2025, 2, 23)

# Jobs taking (spark, tables_dir), as the command line lists them.
JOBS = (
    "dashboard_charts",
    "dashboard_responses",
    "moving_avg_crossovers",
    "simulate_trades",
    "portfolio_growth",
    "company_comparison",
)


def chart_rows(
    gold: DataFrame,
    tickers: list[str] | None = None,
    start: dt.date = CHART_START,
    end: dt.date = CHART_END,
    as_of: dt.date | None = None,
) -> DataFrame:
    """The lines and bars of the price and volume charts, one row for each point.

    ``gold`` is the serving table, for example ``read_gold(spark, path)``.  Prices
    cover ``start`` to ``end``, volumes the year up to ``as_of`` (default ``end``);
    only the year folders in question are read.
    """
    if tickers is not None:
        gold = filter_ticker(gold, tickers)
    lines = ["close", "moving_avg_20", "moving_avg_50"]
    prices = filter_dates(gold, start, end).unpivot(["ticker", "date"], lines, "series", "value")
    points = F.array(
        F.struct(F.lit("volume").alias("series"), F.col("volume").alias("value"), "direction"),
        F.struct(
            F.lit("avg_volume_20").alias("series"),
            F.col("avg_volume_20").alias("value"),
            F.lit(None).cast("string").alias("direction"),
        ),
    )
    as_of = as_of or end
    recent = clustered(filter_dates(gold, dt.date(as_of.year - 1, 1, 1), as_of), "ticker")
    volumes = series.volume_series(recent, as_of=as_of).select("ticker", "date", F.inline(points))
    volumes = volumes.where(F.col("value").isNotNull())  # the first bars have no average yet
    columns = ("ticker", "series", "date", "value", "direction")
    return prices.withColumn("direction", F.lit(None).cast("string")).select(*columns).union(volumes.select(*columns))


def dashboard_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the serving table and draw both charts of every ticker from it."""
    return chart_rows(publish_gold(spark, tables_dir))


def moving_avg_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the serving table and list where the moving averages of a ticker cross."""
    return series.crossovers(publish_gold(spark, tables_dir))


def dashboard_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the serving table and answer every price request of the dashboard from it."""
    return market.price_responses(publish_gold(spark, tables_dir))


def simulate_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the serving table and trade every ticker on its moving-average crossings."""
    return trading.trades(publish_gold(spark, tables_dir))


def portfolio_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the serving table and follow each sector's portfolio, held or traded on signals."""
    return trading.portfolio_growth(publish_gold(spark, tables_dir))


def company_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the serving table and compare all companies over its last five years."""
    return trading.company_comparison(publish_gold(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their own
# names).  Tests run each statement and compare its rows with the job's.
# ---------------------------------------------------------------------------

DASHBOARD_CHARTS_SQL = f"""
WITH {GOLD_CTE},
prices AS (SELECT * FROM gold WHERE date BETWEEN DATE '2020-01-01' AND DATE '2025-02-23'),
year_rows AS (
  SELECT ticker, date, coalesce(volume, 0.0) AS volume FROM gold
  WHERE date > DATE '2024-02-23' AND date <= DATE '2025-02-23'),
volumes AS (
  SELECT *, row_number() OVER w AS n, lag(volume) OVER w AS before,
         sum(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) / 20 AS average
  FROM year_rows WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, 'close' AS series, date, close AS value, CAST(NULL AS VARCHAR) AS direction FROM prices
UNION ALL SELECT ticker, 'moving_avg_20', date, moving_avg_20, NULL FROM prices
UNION ALL SELECT ticker, 'moving_avg_50', date, moving_avg_50, NULL FROM prices
UNION ALL SELECT ticker, 'volume', date, volume,
       CASE WHEN n = 1 THEN 'first' WHEN volume > before THEN 'up' ELSE 'not_up' END FROM volumes
UNION ALL SELECT ticker, 'avg_volume_20', date, average, NULL FROM volumes WHERE n > 20
"""

# Crossing days of the moving averages, and the statement that lists them.
CROSSINGS_CTE = """
numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM gold),
sides AS (
  SELECT *, CASE WHEN moving_avg_20 > moving_avg_50 THEN 'up' ELSE 'down' END AS direction FROM numbered
  WHERE n >= 50 AND abs(moving_avg_20 - moving_avg_50) > 1e-9 * greatest(abs(moving_avg_20), abs(moving_avg_50))),
steps AS (SELECT *, lag(direction) OVER (PARTITION BY ticker ORDER BY date) AS before FROM sides),
crossings AS (SELECT * FROM steps WHERE direction <> before)"""

MOVING_AVG_CROSSOVERS_SQL = f"""
WITH {GOLD_CTE}, {CROSSINGS_CTE}
SELECT ticker, date, direction, close, moving_avg_20, moving_avg_50 FROM crossings
"""

DASHBOARD_RESPONSES_SQL = f"""
SELECT response, CAST(position AS INTEGER) AS position, ticker, date, open, high, low, close, volume, year, month, day,
       moving_avg_20, volatility_20, moving_avg_50, volatility_50, change, sector
FROM (
  SELECT '/top-performers' AS response, rank AS position, * EXCLUDE (rank) FROM ({TOP_PERFORMERS_SQL})
  UNION ALL BY NAME
  SELECT '/bottom-performers' AS response, rank AS position, * EXCLUDE (rank) FROM ({BOTTOM_PERFORMERS_SQL})
  UNION ALL BY NAME
  SELECT '/sectors' AS response, row_number() OVER (ORDER BY sector) AS position, * FROM ({SECTOR_PERFORMANCE_SQL})
  UNION ALL BY NAME
  SELECT '/stock/' || ticker AS response, row_number() OVER (PARTITION BY ticker ORDER BY date) AS position, *
  FROM ({STOCK_HISTORY_SQL}))
"""

# The first bar with an open above 0 after each crossing fills its order.
SIMULATE_TRADES_SQL = f"""
WITH {GOLD_CTE}, {CROSSINGS_CTE},
orders AS (
  SELECT c.ticker, c.date AS signal, c.direction, min(g.date) AS filled
  FROM crossings c LEFT JOIN gold g ON g.ticker = c.ticker AND g.date > c.date AND g.open > 0
  GROUP BY ALL),
paired AS (SELECT *, lead(filled) OVER (PARTITION BY ticker ORDER BY signal) AS sold FROM orders)
SELECT p.ticker, filled AS buy_date, b.open AS buy_price, sold AS sell_date, s.open AS sell_price, s.open / b.open - 1 AS gain
FROM paired p JOIN gold b ON b.ticker = p.ticker AND b.date = filled
LEFT JOIN gold s ON s.ticker = p.ticker AND s.date = sold
WHERE direction = 'up' AND filled IS DISTINCT FROM sold
"""

PORTFOLIO_GROWTH_SQL = f"""
WITH {GOLD_CTE}, {CROSSINGS_CTE},
periods AS (SELECT ticker, direction, date AS after, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS until FROM crossings),
moves AS (
  SELECT ticker, date, sector, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r FROM gold WHERE close > 0),
owned AS (
  SELECT m.*, p.ticker IS NOT NULL AS held FROM moves m LEFT JOIN periods p
    ON p.ticker = m.ticker AND direction = 'up' AND m.date > after AND (until IS NULL OR m.date <= until)
  WHERE r IS NOT NULL AND sector IS NOT NULL),
daily AS (
  SELECT sector, 'hold' AS strategy, date, count(*) AS holdings, avg(r) AS r FROM owned GROUP BY ALL
  UNION ALL
  SELECT sector, 'signals', date, count(*) FILTER (WHERE held), coalesce(avg(r) FILTER (WHERE held), 0) FROM owned GROUP BY ALL),
grown AS (SELECT *, product(1 + r) OVER (PARTITION BY sector, strategy ORDER BY date) AS value FROM daily)
SELECT sector, strategy, date, holdings, value,
       greatest(1.0, max(value) OVER (PARTITION BY sector, strategy ORDER BY date)) AS peak
FROM grown
"""

COMPANY_COMPARISON_SQL = f"""
WITH {GOLD_CTE},
used AS (
  SELECT * FROM gold WHERE close > 0 AND date BETWEEN (SELECT max(date) FROM gold) - INTERVAL 60 MONTH AND (SELECT max(date) FROM gold)),
moves AS (
  SELECT ticker, date, close, sector, close / lag(close) OVER w - 1 AS r, close / max(close) OVER w - 1 AS drawdown
  FROM used WINDOW w AS (PARTITION BY ticker ORDER BY date)),
market AS (SELECT date, avg(r) AS m FROM moves WHERE r IS NOT NULL GROUP BY date),
companies AS (
  SELECT ticker, max(sector) AS sector, min(v.date) AS first_date, max(v.date) AS last_date,
         arg_max(close, v.date) / arg_min(close, v.date) - 1 AS total_return, stddev_samp(r) AS return_volatility,
         min(drawdown) AS max_drawdown,
         CASE WHEN var_samp(m) FILTER (WHERE r IS NOT NULL) > 0
              THEN covar_samp(r, m) / var_samp(m) FILTER (WHERE r IS NOT NULL) END AS beta
  FROM moves v LEFT JOIN market k ON v.date = k.date GROUP BY ticker HAVING count(*) > 1)
SELECT *, CASE WHEN sector IS NOT NULL THEN
  CAST(row_number() OVER (PARTITION BY sector ORDER BY total_return DESC, ticker) AS INTEGER) END AS sector_rank
FROM companies
"""
