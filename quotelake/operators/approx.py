"""Approximate aggregates with stated error bounds, built on Spark's
mergeable sketches so every task pre-aggregates before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.dimension import attach_details


def approx_distinct_tickers_by_day(feed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct tickers with a delivery per date.

    An HLL sketch per date (``lg_config_k`` = 14 gives about 0.8% relative
    standard error).  The sketch keeps exact coupons until it fills, so small
    days are counted exactly; repeats and extra deliveries do not move it.
    """
    sketches = feed.groupBy("date").agg(F.hll_sketch_agg("ticker", lg_config_k).alias("_s"))
    return sketches.select("date", F.hll_sketch_estimate("_s").cast("double").alias("tickers_estimate"))


def approx_close_quartiles_by_sector(
    bars: DataFrame, listings: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles of closing prices per sector over the whole
    history (rank error about 1/``accuracy`` of n), with the exact count n.
    Bars without a listing or sector are left out."""
    with_sector = attach_details(bars.select("ticker", "close"), listings, ("sector",))
    quartiles = F.percentile_approx("close", [0.25, 0.5, 0.75], accuracy)
    grouped = (
        with_sector.where(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(F.count("close").alias("n"), quartiles.alias("_q"))
    )
    return grouped.select(
        "sector",
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("q2"),
        F.col("_q")[2].alias("q3"),
    )
