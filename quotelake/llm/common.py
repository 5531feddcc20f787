"""What the corpus operators share: reading, stored intermediate tables and names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.settings import scratch_path
from quotelake.sources.tables import read_table

# Text that travels to a Python worker in one Arrow batch.
BATCH_BYTES = "4m"
BATCH_ROWS = 1000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor instead of
    from a long lineage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small, so texts and what is made of them fit a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Names for helper columns that clash with none of ``df``'s columns."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def packed(documents: DataFrame, *own: str) -> tuple[DataFrame, str]:
    """The columns ``own`` beside one struct of all others, and that struct's name.

    An operator can then add columns of any name without touching the table's.
    """
    name, = free_names(documents, "original")
    rest = [F.col(f"`{c}`") for c in documents.columns if c not in own]
    return documents.select(*own, F.struct(*rest, F.lit(0).alias(name)).alias(name)), name


def unpacked(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Back to the table's own columns; ``n_chars`` follows a changed text."""
    inside = df.schema[name].dataType.names

    def column(c: str) -> Column:
        if c == "n_chars" and "text" in columns:
            return F.length("text").cast("long").alias(c)
        return F.col(f"{name}.`{c}`") if c in inside else F.col(f"`{c}`")

    return df.select(*(column(c) for c in columns))


# Hash slots of the bounded filter below; as many short rows are broadcast at most.
SLOTS = 1 << 18


def split_rows(df: DataFrame, ids: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may be among ``ids``, and those where it surely isn't.

    Decided by hash slots, whose number is fixed, without a shuffle of ``df``.
    With very many ids all rows land in the first part.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    used = F.broadcast(ids.select(slot.alias("slot")).distinct())
    return df.join(used, slot == used["slot"], "left_semi"), df.join(used, slot == used["slot"], "left_anti")


def rows_of(df: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """``df`` joined with ``ids`` on ``key``; most other rows go before the shuffle."""
    return split_rows(df, ids, key)[0].join(ids, key)
