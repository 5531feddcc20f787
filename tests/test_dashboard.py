"""Charts and crossings from the stored serving table."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from quotelake.plans import dashboard
from tests.support import assert_same_rows, tables_dir


CASES = [
    (dashboard.dashboard_charts, dashboard.DASHBOARD_CHARTS_SQL),
    (dashboard.dashboard_responses, dashboard.DASHBOARD_RESPONSES_SQL),
    (dashboard.moving_avg_crossovers, dashboard.MOVING_AVG_CROSSOVERS_SQL),
    (dashboard.simulate_trades, dashboard.SIMULATE_TRADES_SQL),
    (dashboard.portfolio_growth, dashboard.PORTFOLIO_GROWTH_SQL),
    (dashboard.company_comparison, dashboard.COMPANY_COMPARISON_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_rows_equal_the_reference_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)
