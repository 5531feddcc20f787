"""Layers keep what was delivered: exact tickers, exact times, untouched days.

All bars are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from quotelake.plans import streams
from quotelake.sources.tables import BAR_FEED_SCHEMA, read_bar_feed
from quotelake.streaming.landing import read_stream_landing, stream_to_landing
from tests.support import assert_same_rows, tables_dir

DAY = dt.date(2025, 2, 24)


def deliveries(spark, *rows):
    """Rows of (ticker, close, microseconds after the hour)."""
    at = dt.datetime(2025, 2, 25, 6, tzinfo=dt.timezone.utc)
    full = [(t, DAY, 1.0, 2.0, 0.5, c, 10.0, at + dt.timedelta(microseconds=us), "correction") for t, c, us in rows]
    return spark.createDataFrame(full, BAR_FEED_SCHEMA)


def test_streams_read_a_table_stored_as_a_folder(spark, scratch):
    folder = tables_dir("sf0.001")
    read_bar_feed(spark, folder).repartition(4).write.parquet(scratch + "/bar_feed.parquet")
    assert_same_rows(streams.stream_latest_quotes(spark, scratch), streams.LATEST_QUOTES_SQL, folder)
