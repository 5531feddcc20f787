"""Each ticker's latest known bar, maintained from the delivery stream.

A streaming aggregation keyed by ticker keeps, as state, the delivery with
the greatest ``(date, fetched_at)``; its size is one row per ticker.  Each
micro-batch emits the tickers it changed (update mode) and they replace
their rows in a Parquet table, through a staged copy so the table is never
overwritten while it is read.  Arrival order and batch sizes do not change
the result, and a restart resumes from the checkpoint's state.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.values import BAR_FIELDS, finite_or_null
from quotelake.sources.tables import BAR_FEED_SCHEMA, is_missing
from quotelake.streaming.staging import Staging

QUOTE_SCHEMA = (
    "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, "
    "fetched_at TIMESTAMP"
)
QUOTE_COLUMNS = ("ticker", "date", *BAR_FIELDS, "fetched_at")


def latest_quote_per_ticker(deliveries: DataFrame) -> DataFrame:
    """Per ticker, the delivery with the greatest date and, within it, the
    latest receipt; NaN and infinities read as NULL.  Works on batch and
    streaming input alike."""
    pick = F.max_by(F.struct("date", *BAR_FIELDS, "fetched_at"), F.struct("date", "fetched_at"))
    return deliveries.groupBy("ticker").agg(pick.alias("_q")).select(
        "ticker", F.col("_q.date").alias("date"),
        *[finite_or_null(F.col(f"_q.{c}")).alias(c) for c in BAR_FIELDS],
        F.col("_q.fetched_at").alias("fetched_at"),
    )


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(QUOTE_SCHEMA).parquet(path).select(*QUOTE_COLUMNS)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], QUOTE_SCHEMA)


def stream_latest_quotes(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the quote stream from ``source_path`` until all available input is
    processed, keeping ``table_path`` at one row per ticker.  ``source_path``
    is a folder or a pattern."""
    reader = spark.readStream.schema(BAR_FEED_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = latest_quote_per_ticker(reader.parquet(source_path))

    staging = Staging(spark, f"{checkpoint.rstrip('/')}/staging")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # A ticker's state only moves forward, so the later of both rows is the new one.
        def build() -> DataFrame:
            return latest_quote_per_ticker(read_quotes(spark, table_path).unionByName(batch.select(*QUOTE_COLUMNS)))

        staging.rows(batch_id, build, QUOTE_SCHEMA).write.mode("overwrite").parquet(table_path)

    query = (
        updates.writeStream.outputMode("update").foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
