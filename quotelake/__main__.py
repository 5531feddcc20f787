"""Run one job from the command line.

    spark-submit --py-files quotelake.zip quotelake/__main__.py top_performers s3://bucket/tables \\
        --output s3://bucket/reports/top_performers

or, with PySpark installed locally, ``python -m quotelake <job> <tables_dir>``.
Without ``--output`` the first rows are printed; with it the whole result is
written as Parquet (``--format`` picks another file format).  Jobs that land
or publish data write under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans import audit, catalog, dashboard, enrich, feed, ingest, market, publish, streams


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that takes ``(spark, tables_dir)``, by name."""
    modules = (feed, catalog, market, dashboard, audit, ingest, enrich, publish, streams)
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="quotelake", description="Run one quotelake job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding bar_feed.parquet, listings.parquet, ...")
    parser.add_argument("--output", help="write the whole result here instead of printing rows")
    parser.add_argument("--format", default="parquet", help="file format of --output (default parquet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quotelake-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
