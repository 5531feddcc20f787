"""Streaming jobs: micro-batches of any size, restarts from the checkpoint,
and results equal to the batch computation."""

from __future__ import annotations

import os

from quotelake.operators.bars import daily_bars
from quotelake.sources.tables import read_bar_feed
from quotelake.streaming import candles, landing, quotes
from quotelake.streaming.quotes import latest_quote_per_ticker
from tests.support import tables_dir


def _split_feed(spark, scratch, parts):
    """Write the smallest feed as ``parts`` Parquet files, rows spread by a hash
    of ticker and receipt time, so batches hold parts of days."""
    feed = read_bar_feed(spark, tables_dir("sf0.001"))
    folder = os.path.join(scratch, "feed-parts")
    feed.repartition(parts, "ticker", "fetched_at").write.parquet(folder)
    files = sorted(name for name in os.listdir(folder) if name.endswith(".parquet"))
    return feed, [(folder, name) for name in files]


def _release(files, target):
    """Make files appear in the stream's source folder."""
    os.makedirs(target, exist_ok=True)
    for folder, name in files:
        os.rename(os.path.join(folder, name), os.path.join(target, name))


def test_stream_landing_survives_restarts(spark, scratch):
    feed, files = _split_feed(spark, scratch, 4)
    assert len(files) >= 3
    source, root, checkpoint = (os.path.join(scratch, n) for n in ("source", "landing", "checkpoint"))
    _release(files[:2], source)
    landing.stream_to_landing(spark, source, root, checkpoint, max_files_per_trigger=1)
    _release(files[2:], source)
    landing.stream_to_landing(spark, source, root, checkpoint, max_files_per_trigger=1)
    landing.stream_to_landing(spark, source, root, checkpoint)
    got = landing.read_stream_landing(spark, root).select("ticker", "date", "open", "high", "low", "close", "volume")
    want = daily_bars(feed)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replayed_batch_changes_nothing(spark, scratch):
    feed = read_bar_feed(spark, tables_dir("sf0.001"))
    root = os.path.join(scratch, "landing")
    merged = landing.merged_days(spark, feed, root)
    landing.write_merged_days(merged, root)
    before = sorted(map(tuple, landing.read_stream_landing(spark, root).collect()), key=str)
    replay = landing.merged_days(spark, feed, root)
    landing.write_merged_days(spark.createDataFrame(replay.collect(), replay.schema), root)
    after = sorted(map(tuple, landing.read_stream_landing(spark, root).collect()), key=str)
    assert before == after


def test_stream_latest_quotes_equals_batch(spark, scratch):
    feed, files = _split_feed(spark, scratch, 3)
    source, table, checkpoint = (os.path.join(scratch, n) for n in ("source", "quotes", "checkpoint"))
    _release(files[:1], source)
    quotes.stream_latest_quotes(spark, source, table, checkpoint, max_files_per_trigger=1)
    _release(files[1:], source)
    quotes.stream_latest_quotes(spark, source, table, checkpoint, max_files_per_trigger=1)
    got = quotes.read_quotes(spark, table)
    want = latest_quote_per_ticker(feed)
    assert got.count() == want.count() == feed.select("ticker").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_candles_survive_restarts_and_late_snapshots(spark, scratch):
    feed, files = _split_feed(spark, scratch, 4)
    source, table, checkpoint = (os.path.join(scratch, n) for n in ("source", "candles", "checkpoint"))
    _release(files[:2], source)
    candles.stream_candles(spark, source, table, checkpoint, max_files_per_trigger=1)
    _release(files[2:], source)
    candles.stream_candles(spark, source, table, checkpoint, max_files_per_trigger=1)
    got = candles.read_candles(spark, table)
    want = candles.with_volumes(candles.live_candles(feed))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    days = got.groupBy("ticker", "date").agg({"volume": "sum"}).collect()
    totals = feed.where("source = 'live' and not isnan(close) and not isnan(volume) and volume < double('inf') and close < double('inf')")
    greatest = {(r[0], r[1]): r[2] for r in totals.groupBy("ticker", "date").agg({"volume": "max"}).collect()}
    assert {(r[0], r[1]): r[2] for r in days} == greatest
