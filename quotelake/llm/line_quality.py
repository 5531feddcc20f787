"""Quality rules from how often a host repeats its lines.

Menus, footers and notices appear on many documents of one host.  Lines are
normalised and hashed, the distinct documents holding each are counted per
host, lines above the limit are removed, and documents with too
little else in them are rejected.

Copies of one text must not pass for boilerplate (removing copies is the
near-duplicate operator's task).  Beside each line, a document is therefore known
by its longest other line, and documents known by the same one count as one text.
A line is boilerplate only if these texts mostly differ in their next longest line
too, as near copies do not.  Documents that share two long lines and differ only in
shorter ones are taken for near copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import free_names, packed, read_documents, split_rows, stored, unpacked

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

# A line is boilerplate above this many different texts of a host, or above
# this share of the host's documents if that is more.
MIN_TEXTS = 10
HOST_SHARE = 0.001
# A document is depleted when fewer words than this remain.
MIN_WORDS = 10


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def _lines(text: Column) -> Column:
    """Lines with a word: text, normalised hash and word count."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def describe(line: Column) -> Column:
        words = F.array_remove(F.split(F.lower(line), f"{SPACE}+"), "")
        return F.struct(F.xxhash64(F.concat_ws(" ", words)).alias("hash"), F.size(words).alias("words"))

    return F.transform(lines, describe)


def boilerplate_lines(
    documents: DataFrame, host: str = "source", min_texts: int = MIN_TEXTS, host_share: float = HOST_SHARE
) -> DataFrame:
    """``host``, ``hash``: the lines that too many different texts of a host share."""
    by_length = F.sort_array(F.array_distinct(F.transform(_lines(F.col("text")), lambda x: F.struct(x.words, x.hash))), asc=False)
    rows = documents.select(F.col(f"`{host}`").cast("string").alias("host"), F.transform(by_length, lambda x: x.hash).alias("lines"))
    sizes = rows.groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    first, second, third = (F.get("lines", F.lit(k)) for k in range(3))
    place = F.col("place")
    per_text = (
        rows.select("host", F.slice("lines", 1, 3).alias("lines"), F.posexplode("lines").alias("place", "hash"))
        .select(
            "host",
            "hash",
            F.when(place == 0, second).otherwise(first).alias("known_by"),
            F.when(place <= 1, third).otherwise(second).alias("next"),
        )
        .groupBy("host", "hash", "known_by")
        .agg(F.min("next").alias("next"))
    )
    # A text without a further line is known by its only other one.
    per_line = (
        per_text.groupBy("host", "hash", F.coalesce("next", "known_by").alias("next"))
        .agg(F.count(F.lit(1)).alias("known"))
        .groupBy("host", "hash")
        .agg(F.sum("known").alias("known"), F.count(F.lit(1)).alias("texts"))
        .filter((F.col("texts") > min_texts) & (2 * F.col("texts") > F.col("known")))
    )
    limit = F.greatest(F.lit(float(min_texts)), host_share * F.col("host_documents"))
    return (
        per_line.alias("l")
        .join(sizes.alias("s"), F.col("l.host").eqNullSafe(F.col("s.host")))
        .filter(F.col("texts") > limit)
        .select("l.host", "hash")
    )


def screen_lines(
    documents: DataFrame,
    host: str = "source",
    min_texts: int = MIN_TEXTS,
    host_share: float = HOST_SHARE,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """``documents`` with ``removed_lines`` (hashes of its boilerplate lines, null
    if none), ``removed_words`` and ``depleted``.

    Null and empty texts have no lines and are never depleted.  Documents
    without a host are judged together.  Repeated rows get equal results.
    """
    row, size = free_names(documents, "row_key", "size")
    # Counted before the join below, so that callers who drop the text never move it.
    keyed = documents.withColumn(row, F.xxhash64("doc_id", "text")).withColumn(size, F.size(words_of(F.col("text"))))
    frequent = boilerplate_lines(documents, host, min_texts, host_share)
    lines = keyed.select(
        F.col(row).alias("row"), F.col(f"`{host}`").cast("string").alias("host"), F.explode(_lines(F.col("text"))).alias("line")
    ).select("row", "host", "line.hash", "line.words")
    # A line that is repeated within a document goes at every place; repeated rows
    # of the table double both sums, so their ratio stays right.
    found = (
        lines.alias("l")
        .join(frequent.alias("f"), F.col("l.host").eqNullSafe(F.col("f.host")) & (F.col("l.hash") == F.col("f.hash")))
        .groupBy("l.row")
        .agg(F.collect_set("l.hash").alias("removed_lines"), F.sum("l.words").alias("removed_words"))
    )
    copies = keyed.groupBy(F.col(row).alias("row")).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    found = found.join(copies, "row", "left").select(
        F.col("row").alias(row),
        "removed_lines",
        F.expr("cast(removed_words / coalesce(copies, 1) as long)").alias("removed_words"),
    )
    own = [c for c in documents.columns if c.lower() not in ("removed_lines", "removed_words", "depleted")]
    return (
        keyed.select(*(F.col(f"`{c}`") for c in own), row, size)
        .join(found, row, "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)).cast("long"))
        .withColumn("depleted", (F.col("removed_words") > 0) & (F.col(size) - F.col("removed_words") < min_words))
        .drop(row, size)
    )


def without_lines(text: Column, hashes: Column) -> Column:
    """``text`` without the lines whose normalised hash is in ``hashes`` (null: all stay)."""

    def stays(line: Column) -> Column:
        words = F.array_remove(F.split(F.lower(line), f"{SPACE}+"), "")
        return (F.size(words) == 0) | ~F.array_contains(hashes, F.xxhash64(F.concat_ws(" ", words)))

    return F.when(hashes.isNull(), text).otherwise(F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))


def text_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with word, symbol and repetition counts and ``base_failed``.

    ``n_repeat_words`` counts the words inside any five-word window that the
    text holds at least twice.  Null texts count as empty.
    """
    words, windows, lines = free_names(documents, "words", "windows", "lines")
    text = F.coalesce("text", F.lit(""))
    counted = documents.withColumn(words, words_of(F.col("text"))).withColumn(
        lines, F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    )
    hashed = F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
        lambda i: F.xxhash64(*(F.element_at(words, (i + k).cast("int")) for k in range(WINDOW))),
    )
    counted = counted.withColumn(windows, F.when(F.size(words) >= WINDOW, hashed))
    repeated = F.size(F.array_distinct(windows)) < F.size(windows)
    return (
        counted.withColumn("n_words", F.size(words).cast("long"))
        .withColumn("word_chars", F.length(F.concat_ws("", words)).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
        .withColumn("n_repeat_words", F.when(repeated, _covered_words(F.col(windows))).otherwise(F.lit(0)).cast("long"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .drop(words, windows, lines)
    )


def _covered_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(pairs: Column) -> Column:
        def twice(x: Column, j: Column) -> Column:
            before = F.get(pairs, j - 1).h == x.h
            after = F.get(pairs, j + 1).h == x.h
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

        return F.array_sort(F.transform(F.filter(pairs, twice), lambda x: x.i))

    # The sorted pairs are bound once by a one-element array, not recomputed per use.
    positions = F.get(F.transform(F.array(ordered), starts), F.lit(0))
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(
        positions,
        begin,
        lambda a, p: F.struct((p + WINDOW).alias("end"), (a.n + p + WINDOW - F.greatest(p, a.end)).alias("n")),
        lambda a: a.n,
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and decide whether the quality rules keep it."""
    documents = read_documents(spark, tables_dir)
    measured = screen_lines(text_measures(documents.select("doc_id", "source", "text")))
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        "removed_words",
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass the rules, without their boilerplate lines."""
    own, original = packed(documents, "doc_id", "text", "source")
    keyed = own.withColumn("id", F.xxhash64("doc_id", "text"))
    screened = screen_lines(text_measures(keyed.select("id", "doc_id", "text", "source")))
    passed = ~F.col("base_failed") & ~F.col("depleted")
    verdicts = stored(screened.select("id", passed.alias("passed"), "removed_lines"), "line-verdicts")
    # Most documents pass unchanged; only the others meet their verdict in a shuffle.
    changes = verdicts.filter(~F.col("passed") | F.col("removed_lines").isNotNull()).dropDuplicates(["id"])
    touched, untouched = split_rows(keyed, changes)
    kept = touched.join(changes, "id", "left").filter(F.coalesce("passed", F.lit(True)))
    changed = kept.withColumn("text", without_lines(F.col("text"), F.col("removed_lines")))
    return unpacked(changed.select(*own.columns).unionByName(untouched.select(*own.columns)), original, documents.columns)
