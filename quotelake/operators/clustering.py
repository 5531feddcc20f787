"""Clustering rows by key into parts that fit a task, however many rows there are.

A session has a fixed number of shuffle partitions.  Left to it, each partition
grows with the table until sorting or aggregating it outgrows a task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a partition on average, beyond which more partitions are used.
TASK_ROWS = 1_000_000


def _session_parts(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_parts(rows: DataFrame) -> int:
    """The session's shuffle partition count, or more where its partitions would hold over
    ``TASK_ROWS`` rows.  Counts the rows, which is cheap for a stored table."""
    return max(_session_parts(rows), -(-rows.count() // TASK_ROWS))


def frequent_values(rows: DataFrame, key: str) -> list:
    """Values of ``key`` that alone have over ``TASK_ROWS`` rows.

    Clustering by ``key`` puts all rows of such a value into one task.  Each stands for over
    ``TASK_ROWS`` rows, so the list stays short."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return sorted(row[0] for row in counts.where(F.col("_rows") > TASK_ROWS).collect())


def clustered(rows: DataFrame, *keys: str, parts: int | None = None) -> DataFrame:
    """``rows`` hash-clustered by ``keys`` into ``parts``, by default as many as the rows need."""
    parts = parts or task_parts(rows)
    if parts == _session_parts(rows):
        return rows.repartition(*keys)  # without a number, so that small partitions are merged
    return rows.repartition(parts, *keys)


def range_sorted(rows: DataFrame, *keys: str, parts: int | None = None) -> DataFrame:
    """``rows`` sorted by ``keys`` across ``parts`` ranges, by default as many as the rows need."""
    parts = parts or task_parts(rows)
    if parts == _session_parts(rows):
        return rows.orderBy(*keys)
    return rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
