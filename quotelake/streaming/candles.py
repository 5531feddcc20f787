"""Intraday price candles from the stream of live snapshots.

A streaming aggregation keeps one small state per candle: its first and last price
with their times, the extremes, and the day's greatest volume total seen in it.  Each
micro-batch emits the candles it changed; they replace their rows in a table that is
partitioned by date, so only the touched dates are rewritten.  Snapshots may arrive in
any order and at any time, and a restart resumes from the checkpoint's state.

A snapshot carries the day's volume so far.  A candle's own volume depends on the
candle before it, which may still change, so it is derived when the table is read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions.values import finite_or_null
from quotelake.sources.tables import BAR_FEED_SCHEMA, is_missing
from quotelake.streaming.staging import Staging

MINUTES = 30
CANDLE_KEYS = ("ticker", "date", "start")
_CANDLE_SCHEMA = (
    "ticker STRING, start TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, total DOUBLE, date DATE"
)
_DAY = 24 * 60 * 60 * 1_000_000


def candle_start(received: Column, minutes: int = MINUTES) -> Column:
    """The time rounded down to a multiple of ``minutes`` since midnight UTC."""
    micros, length = F.unix_micros(received), minutes * 60_000_000
    since_midnight = F.pmod(micros, F.lit(_DAY))
    return F.timestamp_micros(micros - F.pmod(since_midnight, F.lit(length)))


def live_candles(deliveries: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """One row per ticker, date and candle, with the day's greatest volume ``total`` in
    it.  Snapshots without a finite close and volume are left out and repeats change
    nothing.  Works on batch and streaming input alike."""
    usable = finite_or_null("close").isNotNull() & finite_or_null("volume").isNotNull()
    live = deliveries.where((F.col("source") == "live") & usable)
    return live.groupBy("ticker", "date", candle_start(F.col("fetched_at"), minutes).alias("start")).agg(
        F.min_by("close", "fetched_at").alias("open"),
        F.max("close").alias("high"),
        F.min("close").alias("low"),
        F.max_by("close", "fetched_at").alias("close"),
        F.max("volume").alias("total"),
    )


def with_volumes(candles: DataFrame) -> DataFrame:
    """Candles with their own ``volume``: the day's greatest total up to their end, less
    that up to the end of the candle before.  A day's volumes add up to its total."""
    of_day = Window.partitionBy("ticker", "date").orderBy("start")
    so_far = F.max("total").over(of_day.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("total").over(of_day.rowsBetween(Window.unboundedPreceding, -1))
    volume = so_far - F.coalesce(before, F.lit(0.0))
    return candles.select(*CANDLE_KEYS, "open", "high", "low", "close", volume.alias("volume"))


def _stored_candles(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_CANDLE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], _CANDLE_SCHEMA)


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    """The maintained candles with their volumes."""
    return with_volumes(_stored_candles(spark, path))


def stream_candles(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint: str,
    minutes: int = MINUTES,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the stream from ``source_path`` (a folder or a pattern of Parquet deliveries)
    until all available input is processed, keeping the candles at ``table_path``.
    A rerun resumes from ``checkpoint``; give it the same ``minutes``."""
    reader = spark.readStream.schema(BAR_FEED_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = live_candles(reader.parquet(source_path), minutes)
    staging = Staging(spark, f"{checkpoint.rstrip('/')}/staging")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The batch holds the streaming aggregation, which must run once only.
        batch.persist()

        def build() -> DataFrame:
            touched = _stored_candles(spark, table_path).join(batch.select("date").distinct(), "date", "left_semi")
            kept = touched.join(batch.select(*CANDLE_KEYS), list(CANDLE_KEYS), "left_anti")
            return kept.unionByName(batch)

        rows = staging.rows(batch_id, build, _CANDLE_SCHEMA)
        writer = rows.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("date").parquet(table_path)
        batch.unpersist()

    query = (
        updates.writeStream.outputMode("update").foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
