"""Jobs without exact SQL, checked against brute-force Python over the same
tables: the ticker search with full Unicode case mapping, and the two
sketch-based estimates within their stated error."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quotelake.operators.approx import approx_distinct_tickers_by_day
from quotelake.plans import catalog, market
from tests.support import tables_dir


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_search_equals_brute_force(spark):
    folder = tables_dir("odd")
    symbols = sorted({r["ticker"] for r in _table(folder, "listings")}, key=lambda t: t.encode("utf-8"))
    want = {}
    for s in _table(folder, "ticker_searches"):
        text = s["text"]
        if text is None or text.strip() == "":
            continue
        hits = [t for t in symbols if text.upper() in t.upper()][:10]
        for rank, t in enumerate(hits, 1):
            want[(s["search_id"], rank)] = t
    got = {(r.search_id, r.rank): r.ticker for r in catalog.search_tickers(spark, folder).collect()}
    assert got == want


def _daily_bars(folder):
    latest = {}
    for r in _table(folder, "bar_feed"):
        key = (r["ticker"], r["date"])
        if key not in latest or r["fetched_at"] > latest[key]["fetched_at"]:
            latest[key] = r
    return latest


def test_distinct_tickers_per_day_within_bound(spark):
    folder = tables_dir("sf0.01")
    exact = defaultdict(set)
    for r in _table(folder, "bar_feed"):
        exact[r["date"]].add(r["ticker"])
    got = {r.date: r.tickers_estimate for r in market.approx_distinct_tickers_by_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, tickers in exact.items():
        n = len(tickers)
        if n <= 100:
            assert got[d] == n
        else:
            assert abs(got[d] - n) <= 0.05 * n


def test_close_quartiles_within_rank_error(spark):
    folder = tables_dir("odd")
    sectors = {}
    for r in sorted(_table(folder, "listings"), key=lambda r: r["updated_at"]):
        sectors[r["ticker"]] = r["sector"]
    closes = defaultdict(list)
    for (ticker, _), bar in _daily_bars(folder).items():
        c = bar["close"]
        sector = sectors.get(ticker)
        if sector is not None and c is not None and math.isfinite(c):
            closes[sector].append(c)
    got = {r.sector: r for r in market.approx_close_quartiles_by_sector(spark, folder).collect()}
    assert set(got) == set(closes)
    for sector, values in closes.items():
        values.sort()
        n = len(values)
        assert got[sector].n == n
        for p, q in ((0.25, got[sector].q1), (0.5, got[sector].q2), (0.75, got[sector].q3)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (sector, p, q)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (sector, p)


def test_distinct_tickers_estimate_stays_within_bound_on_large_days(spark):
    sizes = {0: 50, 1: 5_000, 2: 60_000}
    parts = [
        spark.range(n * 2).select(
            F.date_add(F.lit("2024-01-01").cast("date"), F.lit(d)).alias("date"),
            F.concat(F.lit("T"), (F.col("id") % n).cast("string")).alias("ticker"),
        )
        for d, n in sizes.items()
    ]
    feed = parts[0].unionByName(parts[1]).unionByName(parts[2])
    got = {(r.date.day - 1): r.tickers_estimate for r in approx_distinct_tickers_by_day(feed).collect()}
    assert got[0] == 50
    for d in (1, 2):
        assert abs(got[d] - sizes[d]) <= 0.05 * sizes[d]
