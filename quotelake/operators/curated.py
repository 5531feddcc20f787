"""The curated serving table (Gold) and the Silver enrichment.

Silver is the cleaned daily bars plus calendar columns and the four rolling
metrics, partitioned by decade.  Gold adds the daily change and the ticker's
company details, keyed by ``(ticker, date)``.  Metrics are always computed on
a ticker's full history; a date filter applied before the window would
change the values of the first rows it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.values import BAR_FIELDS
from quotelake.operators.dimension import DETAIL_FIELDS, attach_details
from quotelake.operators.metrics import with_calendar, with_change, with_rolling_metrics
from quotelake.settings import LONG_FRAME

METRIC_COLUMNS = ("moving_avg_20", "volatility_20", "moving_avg_50", "volatility_50")
SILVER_COLUMNS = ("ticker", "date", *BAR_FIELDS, "year", "month", "day", *METRIC_COLUMNS, "decade")
CURATED_BAR_COLUMNS = ("ticker", "date", *BAR_FIELDS, "year", "month", "day", *METRIC_COLUMNS, "change")
GOLD_COLUMNS = (*CURATED_BAR_COLUMNS, *DETAIL_FIELDS)


def enriched_bars(bars: DataFrame) -> DataFrame:
    """Silver rows from cleaned daily bars (one per ticker and date)."""
    return with_rolling_metrics(with_calendar(bars)).select(*SILVER_COLUMNS)


def curated_bars(bars: DataFrame, listings: DataFrame, fields=DETAIL_FIELDS) -> DataFrame:
    """Gold rows: every daily bar with calendar columns, rolling metrics, daily
    change and the latest listing's details (NULL when unlisted).

    ``fields`` picks the detail columns to attach; jobs that need none skip
    the dimension altogether."""
    enriched = with_change(enriched_bars(bars))
    if not fields:
        return enriched.select(*CURATED_BAR_COLUMNS)
    return attach_details(enriched, listings, tuple(fields)).select(*CURATED_BAR_COLUMNS, *fields)


def bars_with_lookback(bars: DataFrame, start: Column, lookback: int = LONG_FRAME - 1) -> DataFrame:
    """Bars dated on or after ``start`` plus each ticker's ``lookback`` latest
    bars before it: exactly the rows the rolling frames of the kept bars read.

    ``row_number() <= lookback`` lets Spark cut each ticker's earlier history
    to ``lookback`` rows inside every task before the shuffle.
    """
    recent = bars.where(F.col("date") >= start)
    newest_first = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    earlier = (
        bars.where(F.col("date") < start)
        .withColumn("_back", F.row_number().over(newest_first))
        .where(F.col("_back") <= lookback)
        .drop("_back")
    )
    return recent.unionByName(earlier)


def curated_bars_since(
    bars: DataFrame, listings: DataFrame, start: Column, end: Column | None = None, fields=DETAIL_FIELDS
) -> DataFrame:
    """Gold rows dated in ``[start, end]`` (``end`` optional), equal to those of
    :func:`curated_bars`, computed from the rows their frames need only.

    Frames look backward only, so bars after ``end`` are dropped before the
    window; bars before ``start`` are cut to each ticker's lookback.
    """
    if end is not None:
        bars = bars.where(F.col("date") <= end)
    return curated_bars(bars_with_lookback(bars, start), listings, fields).where(F.col("date") >= start)
