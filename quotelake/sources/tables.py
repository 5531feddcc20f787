"""Readers for the source tables, by folder and table name.

A *tables folder* holds one Parquet dataset per table (``bar_feed.parquet``,
``listings.parquet`` ...).  The readers pin the expected schema so a changed
upstream type fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

BAR_FEED_SCHEMA = (
    "ticker STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume DOUBLE, fetched_at TIMESTAMP, source STRING"
)
LISTINGS_SCHEMA = (
    "ticker STRING, company_name STRING, sector STRING, industry STRING, updated_at TIMESTAMP"
)
BRONZE_LINES_SCHEMA = "path STRING, line_no INT, line STRING"
TICKER_SEARCHES_SCHEMA = "search_id BIGINT, searched_at TIMESTAMP, text STRING"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A pattern that matches the table alone, for a stream over it.

    A file stream takes folders and patterns but no single file; a pattern
    reads the table whether it is stored as a file or as a folder of parts.
    """
    return table_path(tables_dir, name)[:-1] + "[t]"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing exists at its path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_bar_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor bar deliveries, one row per delivery of one (ticker, date) bar."""
    return read_table(spark, tables_dir, "bar_feed", BAR_FEED_SCHEMA)


def read_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticker dimension, possibly with restated rows per ticker."""
    return read_table(spark, tables_dir, "listings", LISTINGS_SCHEMA)


def read_feed_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A wide multi-ticker vendor download (``date`` plus ``<tkr>__<field>``)."""
    return read_table(spark, tables_dir, "feed_wide")


def read_bronze_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of landed CSV files: ``path``, ``line_no`` and ``line``."""
    return read_table(spark, tables_dir, "bronze_lines", BRONZE_LINES_SCHEMA)


def read_ticker_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts typed into the dashboard's ticker search box."""
    return read_table(spark, tables_dir, "ticker_searches", TICKER_SEARCHES_SCHEMA)


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Read a relational table (for example the ticker dimension kept in a
    database) through Spark's JDBC source.  Connection settings come from the
    caller; none are stored here."""
    return spark.read.jdbc(url, table, properties=properties or {})
