"""Hand-built cases for the operators: small rows built here, including odd
ones (NULL, NaN, infinities, repeated keys, restated listings)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quotelake.functions.values import format_money, format_two_decimals, zero_if_missing
from quotelake.operators import bars as B
from quotelake.operators import dimension as D
from quotelake.operators import market as M
from quotelake.operators import series as S
from quotelake.operators.curated import curated_bars, curated_bars_since
from quotelake.operators.filters import filter_dates, filter_trailing_year, filter_years
from quotelake.operators.metrics import with_rolling_metrics
from quotelake.operators.positions import with_positions
from quotelake.operators.search import search_tickers

BARS = "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE"
FEED = BARS + ", fetched_at TIMESTAMP, source STRING"
LISTINGS = "ticker STRING, company_name STRING, sector STRING, industry STRING, updated_at TIMESTAMP"
NAN, INF = float("nan"), float("inf")
D0 = dt.date(1999, 12, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def bars_of(spark, rows):
    return spark.createDataFrame(rows, BARS)


def close_series(spark, closes, ticker="A"):
    return bars_of(spark, [(ticker, day(i), None, None, None, c, None) for i, c in enumerate(closes)])


def test_price_windows_on_a_rising_series(spark):
    closes = [float(i) for i in range(1, 61)]
    rows = with_rolling_metrics(close_series(spark, closes)).orderBy("date").collect()
    expected = {
        1: (1.0, None, 1.0, None),
        2: (1.5, 0.707107, 1.5, 0.707107),
        20: (10.5, 5.916080, 10.5, 5.916080),
        21: (11.5, 5.916080, 11.0, 6.204837),
        50: (40.5, 5.916080, 25.5, 14.577380),
        60: (50.5, 5.916080, 35.5, 14.577380),
    }
    for n, want in expected.items():
        r = rows[n - 1]
        got = (r.moving_avg_20, r.volatility_20, r.moving_avg_50, r.volatility_50)
        for g, w in zip(got, want):
            assert (g is None and w is None) or math.isclose(g, w, abs_tol=1e-6), (n, got, want)


def test_null_closes_take_frame_places(spark):
    closes = [None, 10.0, 12.0, None, 17.0]
    rows = with_rolling_metrics(close_series(spark, closes), short=3, long=50).orderBy("date").collect()
    means = [r.moving_avg_3 for r in rows]
    devs = [r.volatility_3 for r in rows]
    assert means[0] is None and means[1:] == [10.0, 11.0, 11.0, 14.5]
    assert devs[0] is None and devs[1] is None
    assert [round(x, 6) for x in devs[2:]] == [1.414214, 1.414214, 3.535534]


def test_metrics_share_one_shuffle(spark):
    plan = with_rolling_metrics(close_series(spark, [1.0, 2.0]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_volume_average_excludes_current_row_and_first_twenty(spark):
    rows = [("A", day(i), 1.0, 1.0, 1.0, 1.0, float(100 * (i + 1)), 1, "", "", "") for i in range(22)]
    schema = (
        "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
        "change INT, company_name STRING, sector STRING, industry STRING"
    )
    gold = spark.createDataFrame(rows, schema)
    out = S.volume_series(gold).orderBy("date").collect()
    averages = [r.avg_volume_20 for r in out]
    assert averages[:20] == [None] * 20
    assert averages[20:] == [1050.0, 1150.0]


def test_volume_direction(spark):
    gold = spark.createDataFrame(
        [("A", day(i), v) for i, v in enumerate([5.0, 7.0, 7.0, 3.0])], "ticker STRING, date DATE, volume DOUBLE"
    )
    out = S.volume_series(gold).orderBy("date").collect()
    assert [r.direction for r in out] == ["first", "up", "not_up", "not_up"]


def test_trailing_year_bound_on_leap_day(spark):
    bars = bars_of(spark, [("A", d, 1.0, 1.0, 1.0, 1.0, 1.0) for d in
                           (dt.date(2023, 2, 28), dt.date(2023, 3, 1), dt.date(2024, 2, 29))])
    kept = {r.date for r in filter_trailing_year(bars).collect()}
    assert kept == {dt.date(2023, 3, 1), dt.date(2024, 2, 29)}


def _gold_day(spark, changes):
    rows = []
    for t, c in changes:
        rows.append((t, dt.date(2024, 1, 2), 1.0, 1.0, 1.0, None if c is None else 1.0 + c, 1.0, 2024, 1, 2,
                     None, None, None, None, c))
    schema = (BARS + ", year INT, month INT, day INT, moving_avg_20 DOUBLE, volatility_20 DOUBLE, "
              "moving_avg_50 DOUBLE, volatility_50 DOUBLE, change DOUBLE")
    return spark.createDataFrame(rows, schema)


def test_rankings_put_null_and_nan_last_and_break_ties_by_ticker(spark):
    gold = _gold_day(spark, [("A", 3.0), ("B", 3.0), ("C", -1.0), ("D", None), ("E", NAN)])
    top = [r.ticker for r in M.top_performers(gold, k=4).orderBy("rank").collect()]
    bottom = [r.ticker for r in M.bottom_performers(gold, k=4).orderBy("rank").collect()]
    assert top == ["A", "B", "C", "D"]
    assert bottom == ["C", "A", "B", "D"]


def test_change_ranks_in_price_units(spark):
    gold = _gold_day(spark, [("A", 5.0), ("B", 1.0)])
    assert [r.ticker for r in M.top_performers(gold).orderBy("rank").collect()] == ["A", "B"]


def test_latest_snapshot_drops_tickers_without_a_bar_that_day(spark):
    bars = bars_of(spark, [("A", day(1), 1.0, 1.0, 1.0, 1.0, 1.0), ("B", day(0), 1.0, 1.0, 1.0, 1.0, 1.0)])
    listings = spark.createDataFrame([], LISTINGS)
    gold = curated_bars(bars, listings)
    assert [r.ticker for r in M.top_performers(gold).collect()] == ["A"]


def test_sector_mean_skips_null_close_and_unlisted(spark):
    bars = bars_of(spark, [
        ("T1", day(0), 1.0, 1.0, 1.0, 10.0, 1.0), ("T2", day(0), 1.0, 1.0, 1.0, 30.0, 1.0),
        ("T3", day(0), 1.0, 1.0, 1.0, None, 1.0), ("E1", day(0), 1.0, 1.0, 1.0, 5.0, 1.0),
        ("X", day(0), 1.0, 1.0, 1.0, 99.0, 1.0),
    ])
    ts = dt.datetime(2020, 1, 1)
    listings = spark.createDataFrame([
        ("T1", "a", "Tech", None, ts), ("T2", "b", "Tech", None, ts), ("T3", "c", "Tech", None, ts),
        ("E1", "d", "Energy", None, ts),
    ], LISTINGS)
    out = {r.sector: r.close for r in M.sector_performance(curated_bars(bars, listings)).collect()}
    assert out == {"Energy": 5.0, "Tech": 20.0}


def test_details_take_the_latest_listing_and_never_multiply_bars(spark):
    bars = bars_of(spark, [("A", day(0), 1.0, 1.0, 1.0, 1.0, 1.0), ("B", day(0), 1.0, 1.0, 1.0, 1.0, 1.0)])
    listings = spark.createDataFrame([
        ("A", "Old name", "Energy", "Oil", dt.datetime(2020, 1, 1)),
        ("A", "New name", "Utilities", "Power", dt.datetime(2021, 1, 1)),
    ], LISTINGS)
    out = {r.ticker: (r.company_name, r.sector) for r in D.attach_details(bars, listings).collect()}
    assert out == {"A": ("New name", "Utilities"), "B": (None, None)}


def test_listing_restatement_compares_null_sectors(spark):
    listings = spark.createDataFrame([
        ("A", "x", None, None, dt.datetime(2020, 1, 1)), ("A", "y", None, None, dt.datetime(2021, 1, 1)),
        ("B", "x", "Tech", None, dt.datetime(2020, 1, 1)), ("B", "y", None, None, dt.datetime(2021, 1, 1)),
        ("C", "x", "Tech", None, dt.datetime(2020, 1, 1)),
    ], LISTINGS)
    out = {r.ticker: (r.rows, r.sector_changed) for r in D.listing_restatements(listings).collect()}
    assert out == {"A": (2, False), "B": (2, True)}


def test_daily_bars_latest_delivery_wins_regardless_of_order_and_repeats(spark):
    t1, t2 = dt.datetime(2024, 1, 2, 8), dt.datetime(2024, 1, 9, 8)
    rows = [
        ("A", day(0), 1.0, 2.0, 0.5, 1.5, 100.0, t1, "backfill"),
        ("A", day(0), 1.0, 2.0, 0.5, NAN, 100.0, t2, "correction"),
        ("A", day(0), 1.0, 2.0, 0.5, NAN, 100.0, t2, "correction"),
        ("B", day(0), INF, None, None, None, None, t1, "increment"),
    ]
    feed = spark.createDataFrame(rows, FEED)
    shuffled = spark.createDataFrame(list(reversed(rows)) * 2, FEED).repartition(3)
    for f in (feed, shuffled):
        out = {r.ticker: r for r in B.daily_bars_with_provenance(f).collect()}
        assert out["A"].close is None and out["A"].source == "correction" and out["A"].deliveries == 2
        assert out["B"].open is None and out["B"].deliveries == 1


def test_zero_fill_and_nan_to_null(spark):
    df = spark.createDataFrame([(INF,), (-INF,), (NAN,), (None,), (1.5,)], "x DOUBLE")
    assert [r.z for r in df.select(zero_if_missing("x").alias("z")).collect()] == [0.0, 0.0, 0.0, 0.0, 1.5]
    nulls = B.nan_as_null(df, ("x",)).collect()
    assert [r.x for r in nulls][2:] == [None, None, 1.5] and math.isinf(nulls[0].x)


def test_quote_text_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-0.125,), (1234567.891,), (None,), (2.0,), (1e20,)], "x DOUBLE")
    out = df.select(format_money("x").alias("m"), format_two_decimals("x").alias("t")).collect()
    assert [r.m for r in out] == ["$1.01", "$-0.13", "$1234567.89", None, "$2.00", "$100000000000000000000.00"]
    assert [r.t for r in out] == ["1.01", "-0.13", "1234567.89", None, "2.00", "100000000000000000000.00"]


def test_year_and_date_filters(spark):
    bars = bars_of(spark, [("A", d, 1.0, 1.0, 1.0, 1.0, 1.0) for d in
                           (dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2019, 12, 31))])
    assert filter_dates(bars, "2024-01-01", "2024-01-03").count() == 3
    assert filter_years(bars, 2020, None).count() == 3
    assert filter_years(bars, None, 2019).count() == 1


def test_search_matches_substrings_ignoring_case(spark):
    symbols = spark.createDataFrame([("AAB",), ("BAA",), ("B.X",), ("STRASSE",)], "ticker STRING")
    searches = spark.createDataFrame(
        [(1, "aa"), (2, "."), (3, " "), (4, " aa"), (5, None), (6, "ß"), (7, "%")], "search_id BIGINT, text STRING"
    )
    out = {}
    for r in search_tickers(searches, symbols).collect():
        out.setdefault(r.search_id, []).append((r.rank, r.ticker))
    assert sorted(out[1]) == [(1, "AAB"), (2, "BAA")]
    assert out[2] == [(1, "B.X")]
    assert out[6] == [(1, "STRASSE")]
    assert not {3, 4, 5, 7} & set(out)


def test_search_keeps_first_ten_by_code_point(spark):
    symbols = spark.createDataFrame([(f"X{i:02d}",) for i in range(15)] + [("x99",)], "ticker STRING")
    searches = spark.createDataFrame([(1, "x")], "search_id BIGINT, text STRING")
    out = [r.ticker for r in search_tickers(searches, symbols).orderBy("rank").collect()]
    assert out == [f"X{i:02d}" for i in range(10)]


def test_positions_follow_the_total_order(spark):
    df = spark.createDataFrame([(d, t) for d in range(5) for t in "cab"], "d INT, t STRING")
    got = with_positions(df, F.col("d"), [F.col("t")], "pos").orderBy("pos").collect()
    assert [(r.d, r.t, r.pos) for r in got] == [
        (d, t, i + 1) for i, (d, t) in enumerate((d, t) for d in range(5) for t in "abc")
    ]


@pytest.mark.parametrize("start_offset", [0, 10, 55, 70])
def test_lookback_limited_metrics_equal_full_history(spark, start_offset):
    closes = [float((i * 37) % 23) if i % 7 else None for i in range(80)]
    bars = close_series(spark, closes).unionByName(close_series(spark, closes[::-1], "B"))
    listings = spark.createDataFrame([], LISTINGS)
    start = F.lit(day(start_offset))
    full = curated_bars(bars, listings).where(F.col("date") >= start)
    since = curated_bars_since(bars, listings, start)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, since.collect()))


@pytest.mark.parametrize("cap,last", [(1, 0), (2, 1), (3, 1), (4, 1), (5, 2), (50, 2)])
def test_overview_cap_cut_keeps_every_row_the_cap_can_reach(spark, cap, last):
    rows = bars_of(spark, [(t, day(d), 1.0, 1.0, 1.0, 1.0, 1.0) for d, ts in ((0, "A"), (1, "ABC"), (2, "AB")) for t in ts])
    cut = rows.select(M.last_date_within_cap(rows, cap).alias("d")).first().d
    assert cut == day(last)
    gold = rows.withColumns({c: F.lit(None).cast("double") for c in
                             ("moving_avg_20", "volatility_20", "moving_avg_50", "volatility_50", "change")})
    gold = gold.withColumns({"year": F.year("date"), "month": F.month("date"), "day": F.dayofmonth("date")})
    full = M.market_overview(gold, day(0), day(9), cap).collect()
    trimmed = M.market_overview(gold.where(F.col("date") <= cut), day(0), day(9), cap).collect()
    assert full == trimmed
