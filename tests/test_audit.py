"""Holes in the history and differences between landed and delivered bars, on made-up bars and whole tables."""

from __future__ import annotations

import datetime as dt

import pytest

from quotelake.operators.audit import history_gaps, landing_differences
from quotelake.plans import audit
from tests.support import assert_same_rows, tables_dir

BARS = "ticker string, date date, open double, high double, low double, close double, volume double"


def day(n):
    return dt.date(2024, 5, n)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rows_equal_the_reference_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(audit.refetch_ranges(spark, folder), audit.REFETCH_RANGES_SQL, folder)
    assert_same_rows(audit.reconcile_landing(spark, folder), audit.RECONCILE_LANDING_SQL, folder)


def test_gaps_span_weekends_and_end_after_their_last_day(spark):
    # Market days: 2, 3, 6, 7, 8 and 9 May.  B misses 3 to 7, C has bars without a close, D a single one.
    rows = [("A", day(n), 1.0) for n in (2, 3, 6, 7, 8, 9)] + [("B", day(n), 1.0) for n in (2, 8, 9)]
    rows += [("C", day(2), None), ("C", day(3), 1.0), ("C", day(6), None), ("C", day(7), 1.0), ("C", day(9), 2.0), ("D", day(3), 1.0), ("E", day(3), None)]
    bars = spark.createDataFrame(rows, "ticker string, date date, close double")
    found = history_gaps(bars, bars)
    assert {tuple(r) for r in found.collect()} == {
        ("B", day(3), day(8), 3), ("C", day(6), day(7), 1), ("C", day(8), day(9), 1),
    }
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_each_kind_of_difference_is_named(spark):
    same, other = (1.0, 2.0, 0.5, None, 10.0), (1.0, 2.5, 0.5, 1.5, 10.0)
    landed = spark.createDataFrame([("A", day(2), *same), ("B", day(2), *same), ("C", day(2), *same)], BARS)
    delivered = spark.createDataFrame(
        [("A", day(2), *same), ("B", day(2), *other), ("D", day(2), *same), ("A", day(3), *same)], BARS
    )
    assert {tuple(r) for r in landing_differences(landed, delivered).collect()} == {
        ("B", day(2), "changed", "high,close"), ("C", day(2), "not_delivered", None), ("D", day(2), "not_landed", None),
    }
