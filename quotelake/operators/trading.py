"""Trades and portfolios that follow the moving-average signals, and company comparisons.

All of them read the curated table.  Windows run per ticker or per sector in date
order and hold at most one row a trading day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.values import months_before
from quotelake.operators.clustering import clustered
from quotelake.operators.ranking import latest_date
from quotelake.operators.series import with_crossings

_SIGNAL_COLUMNS = ("ticker", "date", "open", "close", "sector", "moving_avg_20", "moving_avg_50")


def trades(gold: DataFrame) -> DataFrame:
    """Every trade that the signals lead to: ``ticker``, ``buy_date``, ``buy_price``,
    ``sell_date``, ``sell_price`` and ``gain``.

    An upward crossing orders a buy, the next downward one the sale.  A signal is
    known after its day's close, so its order fills at the open of the ticker's next
    bar that has one above 0.  Orders that would fill together make no trade; an open
    position has no sale.
    """
    latest_first = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    opening = F.when(F.col("open") > 0, F.struct(F.col("date"), F.col("open").alias("price")))
    signals = (
        with_crossings(gold.select(*_SIGNAL_COLUMNS))
        .withColumn("fill", F.last(opening, ignorenulls=True).over(latest_first))
        .where(F.col("crossing").isNotNull())
    )
    # Crossings alternate, so the one after an upward crossing orders its sale.
    sale = F.lead("fill").over(Window.partitionBy("ticker").orderBy("date"))
    orders = signals.select("ticker", "crossing", F.col("fill").alias("buy"), sale.alias("sale"))
    filled = (F.col("crossing") == "up") & F.col("buy").isNotNull() & ~F.col("buy.date").eqNullSafe(F.col("sale.date"))
    return orders.where(filled).select(
        "ticker",
        F.col("buy.date").alias("buy_date"),
        F.col("buy.price").alias("buy_price"),
        F.col("sale.date").alias("sell_date"),
        F.col("sale.price").alias("sell_price"),
        (F.col("sale.price") / F.col("buy.price") - 1).alias("gain"),
    )


def _daily_return(by_ticker) -> Column:
    return F.col("close") / F.lag("close").over(by_ticker) - 1


def portfolio_growth(gold: DataFrame) -> DataFrame:
    """The value of one equally weighted portfolio per sector and strategy on every
    date: ``holdings``, ``value`` (1 at the start) and ``peak``, its greatest value so far.

    ``hold`` always owns all tickers of the sector.  ``signals`` owns a ticker after an
    upward crossing, up to and including the day of the next downward one.  Bars
    without a close above 0 are left out of returns.
    """
    by_ticker = Window.partitionBy("ticker").orderBy("date")
    last_signal = F.last("crossing", ignorenulls=True).over(by_ticker.rowsBetween(Window.unboundedPreceding, -1))
    returns = (
        with_crossings(gold.select(*_SIGNAL_COLUMNS))
        .withColumn("owned", F.coalesce(last_signal == "up", F.lit(False)))
        .where(F.col("close") > 0)
        .withColumn("return", _daily_return(by_ticker))
        .where(F.col("return").isNotNull() & F.col("sector").isNotNull())
    )
    owned = F.when(F.col("owned"), F.col("return"))
    daily = returns.groupBy("sector", "date").agg(
        F.struct(F.lit("hold").alias("strategy"), F.count("return").alias("holdings"), F.avg("return").alias("return")).alias("hold"),
        F.struct(
            F.lit("signals").alias("strategy"), F.count(owned).alias("holdings"), F.coalesce(F.avg(owned), F.lit(0.0)).alias("return")
        ).alias("signals"),
    )
    both = daily.select("sector", "date", F.inline(F.array("hold", "signals")))
    so_far = Window.partitionBy("sector", "strategy").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    grown = both.withColumn("value", F.product(F.col("return") + 1).over(so_far))
    peak = F.greatest(F.lit(1.0), F.max("value").over(so_far))
    return grown.select("sector", "strategy", "date", "holdings", "value", peak.alias("peak"))


def company_comparison(gold: DataFrame, years: int = 5) -> DataFrame:
    """Return, risk and market dependence of every ticker over the ``years`` up to the
    latest date, with its rank by return within its sector.

    Uses bars with a close above 0; a ticker needs two of them.  The market's return
    is the mean of all tickers' returns of a date.
    """
    as_of = latest_date(gold).scalar()
    rows = gold.where(F.col("date").between(months_before(as_of, 12 * years), as_of) & (F.col("close") > 0))
    by_ticker = Window.partitionBy("ticker").orderBy("date")
    top = F.max("close").over(by_ticker.rowsBetween(Window.unboundedPreceding, 0))
    bars = clustered(rows, "ticker").select(
        "ticker", "date", "close", "sector", _daily_return(by_ticker).alias("return"), (F.col("close") / top - 1).alias("drawdown")
    )
    market = bars.where(F.col("return").isNotNull()).groupBy("date").agg(F.avg("return").alias("market"))
    # The market moves only together with a ticker that has a return that day.
    market_then = F.when(F.col("return").isNotNull(), F.col("market"))
    spread = F.var_samp(market_then)
    first, last = F.min_by("close", "date"), F.max_by("close", "date")
    companies = bars.join(market, "date", "left").groupBy("ticker").agg(
        F.max("sector").alias("sector"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (last / first - 1).alias("total_return"),
        F.stddev_samp("return").alias("return_volatility"),
        F.min("drawdown").alias("max_drawdown"),
        F.when(spread > 0, F.covar_samp("return", market_then) / spread).alias("beta"),
    )
    ranked = Window.partitionBy("sector").orderBy(F.desc("total_return"), "ticker")
    return companies.where(F.col("first_date") < F.col("last_date")).withColumn(
        "sector_rank", F.when(F.col("sector").isNotNull(), F.row_number().over(ranked))
    )
