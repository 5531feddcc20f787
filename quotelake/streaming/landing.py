"""Keep the day-partitioned landing layer current from the delivery stream.

Deliveries arrive in micro-batches of any size, in any order; a batch may
hold only part of a day.  Each batch is merged by ``(ticker, date)`` with the
rows already landed for the days it touches (the latest ``fetched_at``
wins), and those day folders are replaced with the merged rows.  Landed
files carry the winning delivery's receipt time in a trailing ``FetchedAt``
column, so later batches can compare against it; readers that bind fields
by header name ignore it.

Progress lives in the stream checkpoint.  A batch that is replayed after a
stop merges the same deliveries again, which changes nothing, so no
delivery is lost or applied twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.values import BAR_FIELDS
from quotelake.operators.bars import clean_values, latest_deliveries
from quotelake.operators.clustering import task_parts
from quotelake.sources.landing import EXACT_CSV, day_clustered
from quotelake.sources.tables import BAR_FEED_SCHEMA, is_missing
from quotelake.streaming.staging import Staging

STREAM_LANDING_SCHEMA = (
    "Date DATE, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume DOUBLE, Ticker STRING, "
    "FetchedAt TIMESTAMP"
)
# Receipt times keep their microseconds, by which near deliveries are told apart.
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Bars landed without a receipt time rank below every streamed delivery.
_UNTIMED = "1970-01-01 00:00:00 UTC"
_MERGED_COLUMNS = ("ticker", "date", *BAR_FIELDS, "fetched_at")
_MERGED_SCHEMA = (
    "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
    "fetched_at TIMESTAMP"
)


def _day_keys() -> dict:
    return {
        "year": F.date_format("date", "yyyy"),
        "month": F.date_format("date", "MM"),
        "day": F.date_format("date", "dd"),
    }


def _read_landed(spark: SparkSession, root: str, with_keys: bool) -> DataFrame:
    keys = ["year", "month", "day"] if with_keys else []
    try:
        raw = spark.read.schema(STREAM_LANDING_SCHEMA).options(**EXACT_CSV, **_TIMES).csv(root)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        empty = _MERGED_SCHEMA + (", year INT, month INT, day INT" if with_keys else "")
        return spark.createDataFrame([], empty)
    return raw.select(
        F.col("Ticker").alias("ticker"), F.col("Date").alias("date"),
        *[F.col(c.capitalize()).alias(c) for c in BAR_FIELDS], F.col("FetchedAt").alias("fetched_at"),
        *[F.col(k).cast("int").alias(k) for k in keys],
    )


def read_stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landed rows: ``ticker, date``, the five fields and ``fetched_at``."""
    return _read_landed(spark, root, with_keys=False)


def landed_days(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """The landed rows of the days that the batch touches.

    These days (at most one per trading day) filter the day folders, so no other
    folder of the layer is read.
    """
    days = [d.year * 10000 + d.month * 100 + d.day for d, in batch.select("date").distinct().collect() if d]
    folder = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    return _read_landed(spark, root, with_keys=True).where(folder.isin(days))


def merged_days(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """The batch's deliveries merged with the landed rows of its days, clustered by
    day; per ``(ticker, date)`` the latest ``fetched_at`` wins."""
    landed = landed_days(spark, batch, root)
    received = F.coalesce("fetched_at", F.lit(_UNTIMED).cast("timestamp"))
    incoming = clean_values(batch).select(*_MERGED_COLUMNS)
    merged = landed.withColumn("fetched_at", received).select(*_MERGED_COLUMNS).unionByName(incoming)
    return latest_deliveries(day_clustered(merged, task_parts(batch)), clean=False, clustered=True)


def write_merged_days(merged: DataFrame, root: str, clustered: bool = False) -> None:
    """Replace the day folders present in ``merged`` (dynamic overwrite), without another
    shuffle if it is ``clustered`` by day."""
    merged = merged if clustered else day_clustered(merged)
    rows = merged.withColumns(_day_keys()).select(
        F.col("date").alias("Date"), *[F.col(c).alias(c.capitalize()) for c in BAR_FIELDS],
        F.col("ticker").alias("Ticker"), F.col("fetched_at").alias("FetchedAt"), "year", "month", "day",
    )
    (
        rows.sortWithinPartitions("year", "month", "day", "Ticker")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**EXACT_CSV, **_TIMES)
        .partitionBy("year", "month", "day").csv(root)
    )


def stream_to_landing(
    spark: SparkSession,
    source_path: str,
    landing_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the stream from ``source_path`` (Parquet deliveries) until all
    available input is processed, merging every micro-batch into
    ``landing_root``.  ``source_path`` is a folder or a pattern.
    Rerunning resumes from ``checkpoint``."""
    reader = spark.readStream.schema(BAR_FEED_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)

    staging = Staging(spark, f"{checkpoint.rstrip('/')}/staging")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        # New days replace nothing that the merge reads, so they need no staged copy.
        if staging.holds(batch_id) or not landed_days(spark, batch, landing_root).isEmpty():
            rows = staging.rows(batch_id, lambda: merged_days(spark, batch, landing_root), _MERGED_SCHEMA)
            write_merged_days(rows, landing_root)
        else:
            write_merged_days(merged_days(spark, batch, landing_root), landing_root, clustered=True)
        batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
