"""Audits of the stored history: holes in it, and differences from the vendor's deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.values import BAR_FIELDS


def history_gaps(bars: DataFrame, market_days: DataFrame) -> DataFrame:
    """The date ranges between a ticker's first and last close in which it has none:
    ``ticker``, ``start_date``, ``end_date`` (the calendar day after the last missing
    one, as vendors exclude a range's end) and ``days``, the market days missing.

    Market days are numbered once, which leaves one row a day.  A jump in the numbers
    from one priced bar to the next is a range, so no product of tickers and days is
    ever made, and a window holds the bars of one ticker.
    """
    by_date = Window.orderBy("date")
    calendar = market_days.select("date").distinct().select(
        "date",
        F.row_number().over(by_date).alias("_number"),
        F.lead("date").over(by_date).alias("_next_day"),
        F.lag("date").over(by_date).alias("_day_before"),
    )
    priced = bars.where(F.col("close").isNotNull()).select("ticker", "date").join(calendar, "date")
    by_ticker = Window.partitionBy("ticker").orderBy("date")
    steps = priced.select(
        "ticker",
        F.lag("_next_day").over(by_ticker).alias("start_date"),
        F.date_add("_day_before", 1).alias("end_date"),
        (F.col("_number") - F.lag("_number").over(by_ticker) - 1).cast("long").alias("days"),
    )
    return steps.where(F.col("days") > 0)


def landing_differences(landed: DataFrame, delivered: DataFrame) -> DataFrame:
    """Bars that differ between the landing layer and the vendor: ``ticker``, ``date``,
    ``issue`` (``not_landed``, ``not_delivered`` or ``changed``) and, for changed bars,
    the differing ``fields`` joined by commas.

    Only dates with a landed bar are compared.  Both sides hold one bar per
    ``(ticker, date)``; a value that is missing on both sides agrees.
    """
    ours = landed.select("ticker", "date", F.struct(*BAR_FIELDS).alias("_landed"))
    dates = landed.select("date").distinct()
    theirs = delivered.join(dates, "date", "left_semi").select("ticker", "date", F.struct(*BAR_FIELDS).alias("_delivered"))
    changed = F.concat_ws(",", *[F.when(~F.col(f"_landed.{c}").eqNullSafe(F.col(f"_delivered.{c}")), F.lit(c)) for c in BAR_FIELDS])
    issue = (
        F.when(F.col("_landed").isNull(), "not_landed")
        .when(F.col("_delivered").isNull(), "not_delivered")
        .when(changed != "", "changed")
    )
    return (
        ours.join(theirs, ["ticker", "date"], "full_outer")
        .select("ticker", "date", issue.alias("issue"), F.when(issue == "changed", changed).alias("fields"))
        .where(F.col("issue").isNotNull())
    )
