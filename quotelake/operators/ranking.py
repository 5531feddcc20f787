"""Latest trading day, snapshots on it, and per-day performer rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.settings import RANK_LIMIT


def latest_date(bars: DataFrame) -> DataFrame:
    """One row holding the greatest ``date`` (NULL on empty input)."""
    return bars.agg(F.max("date").alias("date"))


def latest_snapshot(bars: DataFrame) -> DataFrame:
    """Bars dated on the global latest date; tickers whose last bar is earlier
    drop out.  The latest date is a scalar subquery, evaluated once and applied
    as a map-side filter; on a table partitioned by ``year`` the matching year
    bound lets Spark skip the other year folders."""
    as_of = latest_date(bars).scalar()
    rows = bars.where(F.col("date") == as_of)
    if "year" in bars.columns:
        rows = rows.where(F.col("year") == F.year(as_of))
    return rows


def rank_by_change(
    bars: DataFrame,
    k: int = RANK_LIMIT,
    descending: bool = True,
    by: str = "date",
    value: str = "change",
) -> DataFrame:
    """Rank each ``by`` group's rows by ``value`` (NULLs last, ties by ticker)
    and keep ranks 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most k rows per group and a large group is
    never gathered whole.
    """
    key = F.nanvl(F.col(value), F.lit(None).cast("double"))  # NaN ranks with NULL, last
    order = key.desc_nulls_last() if descending else key.asc_nulls_last()
    w = Window.partitionBy(by).orderBy(order, F.col("ticker").asc())
    return bars.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
