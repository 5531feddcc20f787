"""Jobs whose result is an ordered list return their rows in that order
(the reference-SQL comparisons ignore order)."""

from __future__ import annotations

from quotelake.plans import feed, market
from tests.support import tables_dir


def _keys(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def test_sort_history_by_date_then_ticker(spark):
    rows = _keys(feed.sort_history(spark, tables_dir("sf0.001")), "row_no", "date", "ticker")
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)


def test_distinct_tickers_numbered_in_code_point_order(spark):
    rows = _keys(feed.distinct_tickers(spark, tables_dir("odd")), "position", "ticker")
    assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
    assert [t for _, t in rows] == sorted((t for _, t in rows), key=lambda t: t.encode("utf-8"))


def test_series_orders(spark):
    folder = tables_dir("sf0.001")
    by_date = _keys(market.volatility_series(spark, folder), "date", "ticker")
    assert by_date == sorted(by_date)
    by_ticker = _keys(market.moving_avg_series(spark, folder), "ticker", "date")
    assert by_ticker == sorted(by_ticker)


def test_overview_and_rankings_in_order(spark):
    folder = tables_dir("sf0.01")
    overview = _keys(market.market_overview(spark, folder), "date", "ticker")
    assert len(overview) == 10_000 and overview == sorted(overview)
    for job in (market.top_performers, market.bottom_performers):
        assert [r for (r,) in _keys(job(spark, folder), "rank")] == list(range(1, 11))


def test_results_ignore_shuffle_partition_count(spark):
    folder = tables_dir("sf0.001")
    jobs = (feed.sort_history, market.top_performers_by_day, feed.distinct_tickers)
    before = [sorted(map(tuple, job(spark, folder).collect()), key=str) for job in jobs]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = [sorted(map(tuple, job(spark, folder).collect()), key=str) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after
