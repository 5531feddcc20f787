"""Chart series: price and moving averages, trailing-year volume, and the
per-ticker metric series used by exploration notebooks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.values import months_before
from quotelake.operators.clustering import clustered
from quotelake.operators.filters import filter_dates
from quotelake.operators.metrics import with_rolling_metrics
from quotelake.operators.ranking import latest_date
from quotelake.settings import LONG_FRAME, SHORT_FRAME, VOLUME_FRAME


def price_series(
    gold: DataFrame,
    years: int = 5,
    moving_avg_20: bool = True,
    moving_avg_50: bool = True,
    as_of: Column | None = None,
) -> DataFrame:
    """Close and the chosen moving averages of every ticker over the ``years``
    years up to ``as_of`` (default: the latest date in ``gold``), both ends
    included; NULL gaps stay NULL.  Metrics come from the full history, so
    early rows of the window use earlier bars."""
    as_of = latest_date(gold).scalar() if as_of is None else as_of
    in_window = F.col("date").between(months_before(as_of, 12 * years), as_of)
    chosen = [c for c, on in (("moving_avg_20", moving_avg_20), ("moving_avg_50", moving_avg_50)) if on]
    return gold.where(in_window).select("ticker", "date", "close", *chosen)


def volume_series(gold: DataFrame, frame: int = VOLUME_FRAME, as_of: dt.date | None = None) -> DataFrame:
    """Trailing-year volume per ticker with its direction against the previous
    bar and the mean of the ``frame`` previous volumes.

    The year filter runs *before* the window: the first kept bar of a ticker is
    its ``first`` bar and the average is NULL on the first ``frame`` kept bars.
    NULL volume reads as 0.  The year ends on ``as_of`` (default: the latest date).
    """
    if as_of is not None:
        gold = filter_dates(gold, dt.date(as_of.year - 1, 1, 1), as_of)
    rows = gold.select("ticker", "date", F.coalesce("volume", F.lit(0.0)).alias("volume"))
    last = latest_date(rows).scalar() if as_of is None else F.lit(as_of)
    kept = rows.where(F.col("date") > months_before(last, 12))
    w = Window.partitionBy("ticker").orderBy("date")
    position = F.row_number().over(w)
    previous = F.lag("volume").over(w)
    trailing = F.sum("volume").over(w.rowsBetween(-frame, -1)) / frame
    return kept.select(
        "ticker",
        "date",
        "volume",
        F.when(position == 1, F.lit("first"))
        .when(F.col("volume") > previous, F.lit("up"))
        .otherwise(F.lit("not_up"))
        .alias("direction"),
        F.when(position > frame, trailing).alias(f"avg_volume_{frame}"),
    )


def with_crossings(gold: DataFrame) -> DataFrame:
    """``gold`` with ``crossing``: ``up`` or ``down`` on days on which a ticker's 20-bar
    moving average crossed its 50-bar one, else NULL.

    Judged from a ticker's 50th bar on.  Averages within one part in a billion
    count as equal; such days, and days without an average, are passed over.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    short, long = F.col("moving_avg_20"), F.col("moving_avg_50")
    apart = F.abs(short - long) > 1e-9 * F.greatest(F.abs(short), F.abs(long))
    side = F.when((F.row_number().over(w) >= LONG_FRAME) & apart, F.when(short > long, "up").otherwise("down"))
    before = F.last("_side", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    crossed = F.when(F.col("_side") != F.col("_before"), F.col("_side"))
    return clustered(gold, "ticker").withColumn("_side", side).withColumn("_before", before).withColumn("crossing", crossed).drop("_side", "_before")


def crossovers(gold: DataFrame) -> DataFrame:
    """Days on which a ticker's 20-bar moving average crossed its 50-bar one."""
    found = with_crossings(gold.select("ticker", "date", "close", "moving_avg_20", "moving_avg_50"))
    return found.where(F.col("crossing").isNotNull()).select(
        "ticker", "date", F.col("crossing").alias("direction"), "close", "moving_avg_20", "moving_avg_50"
    )


def volatility_series(bars: DataFrame) -> DataFrame:
    """Ticker, date, 20-bar moving average and deviation, by date then ticker."""
    ws = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(SHORT_FRAME - 1), 0)
    out = bars.select(
        "ticker",
        "date",
        F.avg("close").over(ws).alias("moving_avg_20"),
        F.stddev_samp("close").over(ws).alias("volatility_20"),
    )
    return out.orderBy("date", "ticker")


def moving_avg_series(bars: DataFrame) -> DataFrame:
    """Ticker, date and both moving averages, by ticker then date."""
    out = with_rolling_metrics(bars).select("ticker", "date", "moving_avg_20", "moving_avg_50")
    return out.orderBy("ticker", "date")


def earliest_dates(listings: DataFrame, feed: DataFrame, years_back: int = 5) -> DataFrame:
    """Each listed ticker's earliest bar date, or ``years_back`` years before
    the latest date of any bar when it has none (``has_bars`` tells which)."""
    firsts = feed.groupBy("ticker").agg(F.min("date").alias("first"))
    as_of = latest_date(feed).scalar()
    universe = listings.select("ticker").distinct()
    joined = universe.join(firsts, "ticker", "left")
    return joined.select(
        "ticker",
        F.coalesce("first", months_before(as_of, 12 * years_back)).alias("earliest"),
        F.col("first").isNotNull().alias("has_bars"),
    )
