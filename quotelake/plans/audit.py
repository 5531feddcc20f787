"""Audit jobs: what to request again from the vendor, and whether the landing layer is up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.audit import history_gaps, landing_differences
from quotelake.operators.bars import daily_bars
from quotelake.operators.dimension import ticker_universe
from quotelake.operators.landed import landed_bars
from quotelake.plans.enrich import BOUND_LINES_CTE
from quotelake.plans.feed import DAILY_BARS_CTE
from quotelake.sources.tables import read_bar_feed, read_bronze_lines, read_listings

# Jobs taking (spark, tables_dir), as the command line lists them.
JOBS = ("refetch_ranges", "reconcile_landing")


def refetch_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The holes in every listed ticker's history, as ranges to request again."""
    feed = read_bar_feed(spark, tables_dir)
    listed = daily_bars(feed).join(ticker_universe(read_listings(spark, tables_dir)), "ticker", "left_semi")
    return history_gaps(listed, feed)


def reconcile_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that the landing layer lacks, has without a delivery, or holds with other values."""
    return landing_differences(landed_bars(read_bronze_lines(spark, tables_dir)), daily_bars(read_bar_feed(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their own
# names).  Tests run each statement and compare its rows with the job's.
# ---------------------------------------------------------------------------

# Every market day of every ticker is looked at; the job itself avoids that product.
REFETCH_RANGES_SQL = f"""
WITH {DAILY_BARS_CTE},
days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM bar_feed)),
priced AS (SELECT ticker, date FROM bars WHERE close IS NOT NULL AND ticker IN (SELECT ticker FROM listings)),
spans AS (SELECT ticker, min(date) AS first_day, max(date) AS last_day FROM priced GROUP BY ticker),
holes AS (
  SELECT s.ticker, d.date, d.n - row_number() OVER (PARTITION BY s.ticker ORDER BY d.date) AS island
  FROM spans s JOIN days d ON d.date BETWEEN first_day AND last_day
  ANTI JOIN priced p ON p.ticker = s.ticker AND p.date = d.date)
SELECT ticker, min(date) AS start_date, CAST(max(date) + 1 AS DATE) AS end_date, count(*) AS days
FROM holes GROUP BY ticker, island
"""

RECONCILE_LANDING_SQL = f"""
WITH {BOUND_LINES_CTE}, {DAILY_BARS_CTE},
landed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY path DESC, line_no DESC) AS rn
    FROM classified WHERE reason IS NULL) WHERE rn = 1),
sides AS (
  SELECT coalesce(l.ticker, b.ticker) AS ticker, coalesce(l.date, b.date) AS date,
         l.ticker IS NULL AS not_landed, b.ticker IS NULL AS not_delivered,
         concat_ws(',', CASE WHEN l.open IS DISTINCT FROM b.open THEN 'open' END,
                        CASE WHEN l.high IS DISTINCT FROM b.high THEN 'high' END,
                        CASE WHEN l.low IS DISTINCT FROM b.low THEN 'low' END,
                        CASE WHEN l.close IS DISTINCT FROM b.close THEN 'close' END,
                        CASE WHEN l.volume IS DISTINCT FROM b.volume THEN 'volume' END) AS changed
  FROM landed l FULL JOIN (SELECT * FROM bars WHERE date IN (SELECT date FROM landed)) b
    ON l.ticker = b.ticker AND l.date = b.date)
SELECT ticker, date,
       CASE WHEN not_landed THEN 'not_landed' WHEN not_delivered THEN 'not_delivered' ELSE 'changed' END AS issue,
       CASE WHEN NOT not_landed AND NOT not_delivered THEN changed END AS fields
FROM sides WHERE not_landed OR not_delivered OR changed <> ''
"""
