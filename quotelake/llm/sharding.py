"""Training shards that all carry the corpus's source mixture.

Rows are shuffled by a seeded hash and ranked within their source.  Sorting
everything by *fractional* rank (rank divided by the source's row count)
interleaves the sources in proportion, so any contiguous cut of that order
holds every source at its share of the corpus.

No step needs a whole source, or the whole corpus, in one task: ranks are
row numbers within hash buckets plus the sizes of the buckets before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.common import free_names, read_documents

# Ranking buckets per shuffle partition.
BUCKETS_PER_PARTITION = 4


def interleave_shards(
    documents: DataFrame, shards: int = 8, stratum: str = "source", key: str = "doc_id", seed: int = 20
) -> DataFrame:
    """``documents`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (the row's
    place in its shard, from 0 without gaps).

    Shard sizes differ by at most one row and each source's count per shard by
    a few rows.  Rows without a source form a stratum of their own.  Repeated
    rows are placed one by one; equal rows are interchangeable.  An empty table
    gives an empty result, and with fewer rows than shards some shards stay
    empty.  Existing ``shard`` and ``slot`` columns are replaced.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("shard", "slot")]
    base = documents.select(*columns)
    group, mix, tie, bucket, rank, total, part, place, start, n = free_names(
        base, "group", "mix", "tie", "bucket", "rank", "total", "part", "place", "start", "n"
    )
    buckets = BUCKETS_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    shuffled = (
        base.withColumn(group, F.coalesce(F.concat(F.lit("="), F.col(f"`{stratum}`").cast("string")), F.lit("")))
        .withColumn(mix, F.xxhash64(F.lit(seed), F.col(f"`{key}`")))
        .withColumn(tie, F.xxhash64(*columns))
        .withColumn(bucket, F.pmod(F.col(mix), F.lit(buckets)).cast("int"))
    )
    # Rank within the source: rows of earlier buckets, then the row number in its own.
    earlier = Window.partitionBy(group).orderBy(bucket)
    offsets = (
        shuffled.groupBy(group, bucket)
        .agg(F.count(F.lit(1)).alias(n))
        .select(
            group,
            bucket,
            (F.sum(n).over(earlier) - F.col(n)).alias(start),
            F.sum(n).over(Window.partitionBy(group)).alias(total),
        )
    )
    in_bucket = Window.partitionBy(group, bucket).orderBy(mix, tie)
    ranked = (
        shuffled.withColumn(rank, F.row_number().over(in_bucket))
        .join(offsets, [group, bucket])
        .withColumn(place, (F.col(start) + F.col(rank) - 0.5) / F.col(total))
        .withColumn(part, F.floor(F.col(place) * buckets).cast("int"))
        .drop(start, total, rank, bucket)
    )
    # Position in the whole order, found the same way over ranges of the fraction.
    ranges = (
        ranked.groupBy(part)
        .agg(F.count(F.lit(1)).alias(n))
        .select(
            part,
            (F.sum(n).over(Window.orderBy(part)) - F.col(n)).alias(start),
            F.sum(n).over(Window.partitionBy()).alias(total),
        )
    )
    in_range = Window.partitionBy(part).orderBy(place, group, mix, tie)
    position = F.col(start) + F.col(rank) - 1
    return (
        ranked.withColumn(rank, F.row_number().over(in_range))
        .join(ranges, part)
        .withColumn(place, position)
        .withColumn("shard", F.expr(f"cast((`{place}` * {shards}) div `{total}` as int)"))
        .withColumn("slot", F.expr(f"`{place}` - (shard * `{total}` + {shards - 1}) div {shards}"))
        .select(*columns, "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own ``shard=N`` folder, rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every document to one of eight shards with the corpus's source mixture."""
    documents = read_documents(spark, tables_dir)
    text = F.coalesce("text", F.lit(""))
    measured = documents.select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return interleave_shards(measured, shards=8).select(
        "doc_id",
        "source",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
