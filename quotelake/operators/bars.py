"""Daily bars from vendor deliveries, and bar-level data-quality reports.

A vendor may deliver the same ``(ticker, date)`` bar many times: the history
download, a next-morning provisional bar, late corrections and, for the
index fund, intraday snapshots.  The *daily bar* is the delivery with the
latest ``fetched_at``; deliveries sharing ``(ticker, date, fetched_at)`` are
identical copies, so the choice does not depend on row order or repeats.

Deduplication is a hash aggregation with ``max_by`` over numeric payloads only,
on deliveries clustered by ``(ticker, date)`` first.  Most keys have a single
delivery, so combining them before the shuffle would save little and hold every
key of an input split in one task's memory.  A ticker with a large share of the
deliveries (the index fund's snapshots) is spread over its many dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.values import BAR_FIELDS, PRICE_FIELDS, finite_or_null, nan_to_null
from quotelake.operators.clustering import clustered as clustered_by
from quotelake.operators.clustering import frequent_values, task_parts

BAR_COLUMNS = ("ticker", "date", *BAR_FIELDS)


def clean_values(bars: DataFrame, fields=BAR_FIELDS) -> DataFrame:
    """NaN and +/-infinity read as NULL in the given bar fields."""
    return bars.withColumns({c: finite_or_null(c) for c in fields})


def latest_deliveries(feed: DataFrame, clean: bool = True, clustered: bool = False) -> DataFrame:
    """One row per ``(ticker, date)``: the five bar fields of the delivery with
    the latest ``fetched_at``, plus that ``fetched_at``.

    With ``clean`` (the default) NaN and infinities read as NULL; without it
    values stay as delivered.  A feed that is ``clustered`` by date already stays so.
    """
    picked = [F.max_by(c, "fetched_at").alias(c) for c in BAR_FIELDS]
    feed = feed if clustered else clustered_by(feed, "ticker", "date")
    bars = feed.groupBy("ticker", "date").agg(*picked, F.max("fetched_at").alias("fetched_at"))
    return clean_values(bars) if clean else bars


def daily_bars(feed: DataFrame) -> DataFrame:
    """Daily bars with their cleaned values (the common input of the market
    queries): ``ticker, date, open, high, low, close, volume``."""
    return latest_deliveries(feed).select(*BAR_COLUMNS)


def daily_bars_by_ticker(feed: DataFrame) -> DataFrame:
    """The same daily bars, clustered by ticker and sorted by date within it.

    Rolling metrics and joins on the ticker then need no other shuffle or sort.
    A ticker with more deliveries than fit a task (the index fund's snapshots) is
    reduced to its daily bars first, spread over its dates.
    """
    parts, frequent = task_parts(feed), frequent_values(feed, "ticker")
    if frequent:
        often = F.coalesce(F.col("ticker").isin(frequent), F.lit(False))
        columns = ("ticker", "date", *BAR_FIELDS, "fetched_at")
        reduced = latest_deliveries(feed.where(often), clean=False)
        feed = feed.where(~often).select(*columns).unionByName(reduced.select(*columns))
    pick = F.max_by(F.struct(*BAR_FIELDS), "fetched_at")
    bars = clustered_by(feed, "ticker", parts=parts).groupBy("ticker", "date").agg(pick.alias("_bar"))
    return clean_values(bars.select("ticker", "date", *[F.col(f"_bar.{c}").alias(c) for c in BAR_FIELDS]))


def daily_bars_with_provenance(feed: DataFrame) -> DataFrame:
    """Daily bars with the winning delivery's ``fetched_at`` and ``source`` and
    the number of distinct deliveries of the key.

    Counting distinct deliveries needs one row per delivery, so combining
    before the shuffle saves nothing here; the feed is clustered once on
    ``(ticker, date)`` and both aggregation stages run without another shuffle.
    """
    payload = F.struct(*BAR_FIELDS, "source")
    bars = clustered_by(feed, "ticker", "date").groupBy("ticker", "date").agg(
        F.max_by(payload, "fetched_at").alias("_bar"),
        F.max("fetched_at").alias("fetched_at"),
        F.count_distinct("fetched_at").alias("deliveries"),
    )
    return bars.select(
        "ticker",
        "date",
        *[finite_or_null(F.col(f"_bar.{c}")).alias(c) for c in BAR_FIELDS],
        "fetched_at",
        F.col("_bar.source").alias("source"),
        "deliveries",
    )


def distinct_bar_keys(feed: DataFrame) -> DataFrame:
    """Distinct ``(ticker, date)`` pairs that have any delivery."""
    return feed.select("ticker", "date").distinct()


def ticker_history_span(bars: DataFrame) -> DataFrame:
    """Per ticker: first and last bar date, number of daily bars and of bars
    with a close."""
    return bars.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count("close").alias("priced_bars"),
    )


def invalid_bars(raw_bars: DataFrame) -> DataFrame:
    """Bars whose values cannot be real prices, with the first failed check.

    ``raw_bars`` holds values as delivered (NaN and infinities kept).  Checks in
    order: ``not_finite`` (any field NaN or infinite), ``high_below_low`` and
    ``nonpositive_price`` (a non-null price at or below zero).  NULL fields
    fail no check.
    """
    def not_finite(c):
        return F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf")))

    any_not_finite = F.greatest(*[F.coalesce(not_finite(c), F.lit(False)) for c in BAR_FIELDS])
    any_nonpositive = F.greatest(*[F.coalesce(F.col(c) <= 0, F.lit(False)) for c in PRICE_FIELDS])
    reason = (
        F.when(any_not_finite, F.lit("not_finite"))
        .when(F.coalesce(F.col("high") < F.col("low"), F.lit(False)), F.lit("high_below_low"))
        .when(any_nonpositive, F.lit("nonpositive_price"))
    )
    return (
        raw_bars.select("ticker", "date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def revised_bars(feed: DataFrame) -> DataFrame:
    """Keys whose bar changed between deliveries.

    A version is the tuple of the five bar fields (NULL equals NULL and NaN
    equals NaN, as Spark's grouping does).  Reports keys with at least two
    versions, with the close of the earliest and of the latest delivery as
    delivered.  Like the delivery count, the distinct count runs on the feed
    clustered once by ``(ticker, date)``.
    """
    version = F.struct(*[F.col(c) for c in BAR_FIELDS])
    return (
        clustered_by(feed, "ticker", "date")
        .groupBy("ticker", "date")
        .agg(
            F.count_distinct(version).alias("versions"),
            F.min_by("close", "fetched_at").alias("first_close"),
            F.max_by("close", "fetched_at").alias("final_close"),
        )
        .where(F.col("versions") >= 2)
    )


def prelisting_null_bars(feed: DataFrame) -> DataFrame:
    """Each ticker's leading run of all-null bars (days before a listing).

    A daily bar is empty when its five fields are all NULL once NaN reads as
    NULL.  The run is the empty bars dated before the ticker's first non-empty
    bar (all of them when it has none).  Empty bars are rare, so they are
    joined to a one-row-per-ticker summary rather than windowed per ticker.
    """
    bars = latest_deliveries(feed, clean=False).select(
        "ticker", "date", *[nan_to_null(c).alias(c) for c in BAR_FIELDS]
    )
    empty = F.coalesce(*[F.col(c) for c in BAR_FIELDS]).isNull()
    first_priced = bars.groupBy("ticker").agg(
        F.min(F.when(~empty, F.col("date"))).alias("first_priced_date")
    )
    empties = bars.where(empty).select("ticker", "date")
    return (
        empties.join(first_priced, "ticker")
        .where(F.col("first_priced_date").isNull() | (F.col("date") < F.col("first_priced_date")))
        .groupBy("ticker", "first_priced_date")
        .agg(F.count(F.lit(1)).alias("null_bars"))
        .select("ticker", "null_bars", "first_priced_date")
    )


def intraday_snapshot_summary(feed: DataFrame) -> DataFrame:
    """Per ``(ticker, date)`` of the intraday ``live`` snapshots: how many,
    first and last receipt time, and the closing snapshot's close and volume."""
    live = feed.where(F.col("source") == "live").repartition("ticker", "date")
    return live.groupBy("ticker", "date").agg(
        F.count_distinct("fetched_at").alias("snapshots"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        finite_or_null(F.max_by("close", "fetched_at")).alias("last_close"),
        finite_or_null(F.max_by("volume", "fetched_at")).alias("last_volume"),
    )


def zero_filled(bars: DataFrame, fields=BAR_FIELDS) -> DataFrame:
    """NULL, NaN and infinities shown as 0 in the given fields."""
    return bars.withColumns({c: F.coalesce(finite_or_null(c), F.lit(0.0)) for c in fields})


def nan_as_null(bars: DataFrame, fields=BAR_FIELDS) -> DataFrame:
    """NaN becomes NULL in the given fields; infinities stay."""
    return bars.withColumns({c: nan_to_null(c) for c in fields})
