"""Global row positions without gathering the data in one task.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single task.  Here rows are split into ordered *buckets* (for example the
date, or a ticker prefix) whose order agrees with the sort order: positions
are numbered inside each bucket in parallel, and each bucket's offset is the
running total of the bucket sizes before it.  Only the per-bucket counts (one
row per bucket) pass through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, bucket: Column, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order
    ``(bucket, *order)``.  ``bucket`` must be a prefix of that order."""
    keyed = df.withColumn("_bucket", bucket)
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, "_bucket")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_bucket", "_local", "_offset")
    )
