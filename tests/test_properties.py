"""Randomized feeds (NULL, NaN, infinities, repeated and revised deliveries)
checked against a brute-force Python computation of daily bars and rolling
metrics."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelake.operators.bars import daily_bars
from quotelake.operators.metrics import with_rolling_metrics

FEED = (
    "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
    "fetched_at TIMESTAMP, source STRING"
)
BASE = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 6, 1)

values = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.just(float("inf")),
    st.just(float("-inf")),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
)
deliveries = st.lists(
    st.tuples(st.sampled_from(["A", "B", "b", "C.X"]), st.integers(0, 30), st.integers(0, 5),
              st.tuples(values, values, values, values, values)),
    min_size=1,
    max_size=80,
)


def _clean(v):
    return None if v is None or math.isnan(v) or math.isinf(v) else v


def _expected_bars(rows):
    picked = {}
    for ticker, day, fetch, vals in rows:
        key = (ticker, day)
        if key not in picked or fetch > picked[key][0]:
            picked[key] = (fetch, vals)
    return {key: tuple(_clean(v) for v in vals) for key, (_, vals) in picked.items()}


def _expected_metrics(bars, frame):
    out = {}
    by_ticker = {}
    for (ticker, day), vals in bars.items():
        by_ticker.setdefault(ticker, []).append((day, vals[3]))
    for ticker, series in by_ticker.items():
        series.sort()
        for i, (day, _) in enumerate(series):
            closes = [c for _, c in series[max(0, i - frame + 1): i + 1] if c is not None]
            mean = statistics.fmean(closes) if closes else None
            dev = statistics.stdev(closes) if len(closes) >= 2 else None
            out[(ticker, day)] = (mean, dev)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=deliveries)
def test_daily_bars_and_metrics_match_brute_force(spark, rows):
    # Deliveries sharing (ticker, date, fetched_at) are identical copies.
    canonical = {}
    for ticker, day, fetch, vals in rows:
        canonical.setdefault((ticker, day, fetch), vals)
    rows = [(t, d, f, canonical[(t, d, f)]) for t, d, f, _ in rows]
    feed = spark.createDataFrame(
        [(t, BASE + dt.timedelta(days=d), *vals, T0 + dt.timedelta(hours=f), "backfill") for t, d, f, vals in rows],
        FEED,
    )
    want_bars = _expected_bars(rows)
    got = {(r.ticker, (r.date - BASE).days): r for r in with_rolling_metrics(daily_bars(feed), 3, 5).collect()}
    assert set(got) == set(want_bars)
    short, long = _expected_metrics(want_bars, 3), _expected_metrics(want_bars, 5)
    for key, vals in want_bars.items():
        r = got[key]
        assert all(_close(a, b) for a, b in zip((r.open, r.high, r.low, r.close, r.volume), vals)), key
        assert _close(r.moving_avg_3, short[key][0]) and _close(r.volatility_3, short[key][1]), key
        assert _close(r.moving_avg_5, long[key][0]) and _close(r.volatility_5, long[key][1]), key
