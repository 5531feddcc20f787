"""Round trips and overwrite scopes of the landing layer, Silver, Gold, the
history CSV and the JSON export, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from quotelake.operators.curated import curated_bars
from quotelake.operators.bars import daily_bars
from quotelake.sources.tables import read_bar_feed, read_listings
from tests.support import tables_dir

BARS = "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE"
FEED = BARS + ", fetched_at TIMESTAMP, source STRING"
LISTINGS = "ticker STRING, company_name STRING, sector STRING, industry STRING, updated_at TIMESTAMP"
LINES = "path STRING, line_no INT, line STRING"
D1, D2 = dt.date(2024, 3, 4), dt.date(2024, 3, 5)


def bar(ticker, day, close):
    return (ticker, day, close, close, close, close, 100.0)


# Landed lines, made up for the test: both layouts, a reordered header, and
# malformed lines of every kind.
_LINES = [
    ("year=2024/month=03/day=04/a.csv", 1, "Date,Open,High,Low,Close,Volume,Ticker,Year,Month,Day"),
    ("year=2024/month=03/day=04/a.csv", 2, "2024-03-04,1.0,2.0,0.5,1.5,100.0,AAA,2024,03,04"),
    ("year=2024/month=03/day=04/a.csv", 3, "2024-03-04,x,nan,0.5,inf,,BBB,2024,03,04\r"),
    ("year=2024/month=03/day=04/a.csv", 4, "2024-03-04,1.0,2.0"),
    ("year=2024/month=03/day=05/b.csv", 1, "Date,Close,High,Low,Open,Volume,Ticker"),
    ("year=2024/month=03/day=05/b.csv", 2, "2024-03-05,9.0,9.5,8.5,8.75,10.0,AAA"),
    ("year=2024/month=03/day=05/b.csv", 3, "2024-02-30,9.0,9.5,8.5,8.75,10.0,CCC"),
    ("year=2024/month=03/day=05/b.csv", 4, "2024-03-05 00:00:00,9.0,9.5,8.5,8.75,10.0,CCC"),
    ("year=2024/month=03/day=05/b.csv", 5, "2024-03-05,9.0,9.5,8.5,8.75,10.0,"),
    ("year=2024/month=03/day=05/c.csv", 1, "Date,Open,High,Low,Close,Volume,Ticker"),
    ("year=2024/month=03/day=05/c.csv", 2, "2024-03-05,7.0,7.5,6.5,7.25,11.0,AAA"),
]


def _listings(spark):
    return spark.createDataFrame([("A", "Alpha", "Tech", "Chips", dt.datetime(2020, 1, 1))], LISTINGS)


def test_curated_rows_ignore_input_order_and_partitioning(spark):
    folder = tables_dir("sf0.001")
    feed, listings = read_bar_feed(spark, folder), read_listings(spark, folder)
    base = curated_bars(daily_bars(feed), listings)
    shuffled = curated_bars(daily_bars(feed.repartition(7).sortWithinPartitions(F.rand(3))), listings)
    assert sorted(map(tuple, base.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)
