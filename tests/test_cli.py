"""The command line runs a job and prints or writes its whole result."""

from __future__ import annotations

import os

from quotelake.__main__ import jobs, main
from tests.support import tables_dir


def test_job_result_is_written_whole(spark, scratch, capsys):
    folder = tables_dir("sf0.001")
    out = os.path.join(scratch, "span")
    main(["ticker_history_span", folder, "--output", out])
    written = spark.read.parquet(out)
    assert written.count() == jobs()["ticker_history_span"](spark, folder).count()
    main(["latest_date", folder])
    assert "date" in capsys.readouterr().out
