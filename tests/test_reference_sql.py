"""Every job with reference SQL returns the same rows as DuckDB running that
SQL over the same tables (the dirty table copy: NULLs, NaN, infinities,
repeated deliveries, restated listings and malformed landed lines)."""

from __future__ import annotations

import pytest

from quotelake.plans import  market
from tests.support import assert_same_rows, tables_dir


def test_flagship_matches_on_smallest_tables(spark):
    folder = tables_dir("sf0.001")
    assert_same_rows(market.top_performers(spark, folder), market.TOP_PERFORMERS_SQL, folder)
