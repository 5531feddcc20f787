"""Calendar columns, daily change and rolling price metrics.

Rolling metrics count *rows* (bars), not calendar days: ``moving_avg_N`` is
the mean of the non-null closes among a bar and the N-1 bars before it, and
``volatility_N`` their sample standard deviation (NULL below two values).
Both frame sizes share one partitioning by ticker and one sort by date, so
the four metrics cost a single shuffle and a single window pass.  A ticker
has at most one bar per trading day, so a window partition is bounded by the
length of the calendar, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.values import change, decade_of
from quotelake.settings import LONG_FRAME, SHORT_FRAME


def with_calendar(bars: DataFrame, keys: bool = False) -> DataFrame:
    """Add ``year, month, day, decade`` from ``date``; with ``keys`` also the
    zero-padded folder keys ``year_key, month_key, day_key``."""
    cols = {
        "year": F.year("date"),
        "month": F.month("date"),
        "day": F.dayofmonth("date"),
    }
    out = bars.withColumns(cols).withColumn("decade", decade_of("year"))
    if keys:
        out = out.withColumns(
            {
                "year_key": F.date_format("date", "yyyy"),
                "month_key": F.date_format("date", "MM"),
                "day_key": F.date_format("date", "dd"),
            }
        )
    return out


def with_change(bars: DataFrame) -> DataFrame:
    """Add ``change`` = close - open (NULL if either is NULL)."""
    return bars.withColumn("change", change())


def rolling_window(frame: int, partition: str = "ticker", order: str = "date"):
    return Window.partitionBy(partition).orderBy(order).rowsBetween(-(frame - 1), Window.currentRow)


def with_rolling_metrics(
    bars: DataFrame, short: int = SHORT_FRAME, long: int = LONG_FRAME, value: str = "close"
) -> DataFrame:
    """Add ``moving_avg_{short}``, ``volatility_{short}``, ``moving_avg_{long}``
    and ``volatility_{long}`` per ticker in date order.

    Bars with a NULL close still take their place in the frame; NaN and
    infinities must already read as NULL.
    """
    ws, wl = rolling_window(short), rolling_window(long)
    return bars.withColumns(
        {
            f"moving_avg_{short}": F.avg(value).over(ws),
            f"volatility_{short}": F.stddev_samp(value).over(ws),
            f"moving_avg_{long}": F.avg(value).over(wl),
            f"volatility_{long}": F.stddev_samp(value).over(wl),
        }
    )
