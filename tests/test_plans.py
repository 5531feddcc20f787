"""Physical plan shapes that matter at scale: map-side combining, partial
top-k before the shuffle, one shuffle for the four metrics, filters pushed
to the scan, no Python in the hot path."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

import pytest

from quotelake.operators import clustering
from quotelake.operators.bars import daily_bars_by_ticker
from quotelake.operators.curated import enriched_bars
from quotelake.plans import catalog, dashboard, feed, market
from quotelake.sources.tables import read_bar_feed
from quotelake.streaming.landing import merged_days
from tests.support import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_combines_before_the_shuffle(spark):
    plan = _plan(feed.daily_change(spark, tables_dir("sf0.001")))
    assert "partial_max_by" in plan and "HashAggregate" in plan and "SortAggregate" not in plan


def test_dedupe_keeps_no_keys_in_the_scan(spark):
    plan = _plan(feed.daily_change(spark, tables_dir("sf0.001")))
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning(ticker")


def test_per_day_rankings_limit_before_the_shuffle(spark):
    plan = _plan(market.top_performers_by_day(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_four_metrics_share_one_window_shuffle(spark):
    plan = _plan(market.moving_avg_series(spark, tables_dir("sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, \d+\)", plan)) == 1


def test_date_filter_reaches_the_scan(spark):
    plan = _plan(feed.filter_dates(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan


def test_dimension_join_is_broadcast_after_a_size_check(spark):
    plan = _plan(catalog.ticker_details(spark, tables_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_no_python_functions_in_market_plans(spark):
    folder = tables_dir("sf0.001")
    for job in (market.top_performers, market.stock_history, market.volume_series, catalog.search_tickers):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _shuffles(df) -> int:
    return len(re.findall(r"Exchange hashpartitioning", _plan(df)))


def test_new_days_of_a_stream_are_shuffled_once(spark, scratch):
    merged = merged_days(spark, read_bar_feed(spark, tables_dir("sf0.001")), scratch + "/none")
    assert _shuffles(merged) == 1


@pytest.mark.parametrize(
    "job",
    [
        dashboard.dashboard_responses,
        feed.prelisting_null_bars,
        dashboard.company_comparison,
        catalog.ticker_details,
        dashboard.moving_avg_crossovers,
    ],
)
def test_partitions_grow_in_number_not_in_size(spark, monkeypatch, job):
    monkeypatch.setattr(clustering, "TASK_ROWS", 100)
    counts = re.findall(r"Exchange hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", _plan(job(spark, tables_dir("sf0.001"))))
    assert counts and min(map(int, counts)) > 4


def test_no_task_gets_all_deliveries_of_a_frequent_ticker(spark, monkeypatch):
    feed = spark.range(1000).selectExpr(
        "IF(id % 100 < 90, 'FUND', 'A') ticker", "date_add(DATE'2024-01-01', CAST(id % 10 AS INT)) date",
        "CAST(id AS DOUBLE) open", "2D high", "1D low", "IF(id > 985, double('NaN'), 1D) close", "1D volume",
        "timestamp_seconds(id) fetched_at",
    )
    whole = sorted(map(str, daily_bars_by_ticker(feed).collect()))
    monkeypatch.setattr(clustering, "TASK_ROWS", 200)
    bars = daily_bars_by_ticker(feed)
    assert len(whole) == 20 and sorted(map(str, bars.collect())) == whole
    # The fund's 900 deliveries are spread over its days; only its bars are gathered by ticker.
    assert re.search(r"Exchange hashpartitioning\(ticker#\d+, date#\d+, \d+\)", _plan(bars))


def test_volume_chart_partitions_grow_in_number(spark, monkeypatch):
    gold = spark.range(2000).selectExpr(
        "CAST(id % 50 AS STRING) ticker", "date_add(DATE'2025-01-01', CAST(id / 50 AS INT)) date", "1D close",
        "1D moving_avg_20", "1D moving_avg_50", "1D volume", "2025 year",
    )
    monkeypatch.setattr(clustering, "TASK_ROWS", 100)
    assert re.search(r"Exchange hashpartitioning\(ticker#\d+, 20\)", _plan(dashboard.chart_rows(gold, end=dt.date(2025, 3, 1))))


def test_curated_rows_need_one_shuffle_of_the_deliveries(spark):
    bars = daily_bars_by_ticker(read_bar_feed(spark, tables_dir("sf0.001")))
    assert _shuffles(enriched_bars(bars)) == 1
