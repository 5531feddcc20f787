"""Removing long passages that occur more than once in the corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else goes, whether the other place is in another document or the same one.

A string of that length is known by its *anchor*: the stretch of ``GRAM`` bytes
inside it with the smallest hash.  Equal strings have equal anchors, so only
strings whose anchor occurs twice can repeat; that leaves a small part of the
corpus.  There, neighbouring starts with one anchor are handled in blocks of up
to 32: a block that occurs twice as a whole is settled at once, and only blocks
that share their middle with a different block are compared start by start.

All comparisons are counts of hashes, so no group of equal passages has to fit
in one task.  Equal texts take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import bound_batches, packed, read_documents, rows_of, split_rows, stored, unpacked

LENGTH = 200
GRAM = 64
BLOCK = 32
# Starts handled at a time within a long text (their places fit in 20 bits).
SEGMENT = 1 << 19

_BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of strings that continue one another, from the hashes of both."""
    out = a * _FACTOR
    out ^= out >> np.uint64(32)
    out += b
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out


def string_hashes(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """For each size, the hash of the string of that many bytes at every start."""
    out: list[np.ndarray | None] = [None] * len(sizes)
    covered = [0] * len(sizes)
    power, width = _BYTES[data], 1
    while True:
        for k, size in enumerate(sizes):
            if size & width:
                count = max(0, len(data) - covered[k] - width + 1)
                part = power[covered[k] : covered[k] + count]
                out[k] = part if out[k] is None else _join(out[k][: len(part)], part)
                covered[k] += width
        if 2 * width > max(sizes):
            return [x[: max(0, len(data) - size + 1)] for x, size in zip(out, sizes)]
        power = _join(power[:-width], power[width:]) if len(power) > width else power[:0]
        width *= 2


def segments(text: str, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """The text's bytes in overlapping parts that hold every string of ``length`` bytes once."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    for at in range(0, len(data) - length + 1, SEGMENT):
        yield at, data[at : at + SEGMENT + length - 1]


def anchors(grams: np.ndarray, window: int) -> np.ndarray:
    """For each start, the place of the smallest hash among the ``window`` grams from there on."""
    place = np.uint64((1 << 20) - 1)
    best = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= window:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if width < window:
        best = np.minimum(best[: len(best) - (window - width)], best[window - width :])
    return (best & place).astype(np.int64)


def text_anchors(text: str, length: int) -> np.ndarray:
    """Hashes of all anchors in the text, one for each place."""
    found = [np.empty(0, dtype=np.uint64)]
    for at, data in segments(text, length):
        grams, = string_hashes(data, GRAM)
        places = anchors(grams, length - GRAM + 1)
        found.append(grams[places[np.flatnonzero(np.diff(places, prepend=-1))]])
    return np.concatenate(found)


def text_blocks(text: str, length: int, repeated: np.ndarray) -> dict[str, np.ndarray]:
    """Blocks of starts whose anchor is among ``repeated``: first start, number of
    starts, hash of the whole block, and hash of what all its strings share."""
    parts = []
    middle = length - BLOCK + 1
    for at, data in segments(text, length):
        grams, whole, shared = string_hashes(data, GRAM, length, middle)
        places = anchors(grams, length - GRAM + 1)
        starts = np.arange(len(places))
        code = places * 16 + (places - starts) // BLOCK
        first = np.flatnonzero(np.diff(code, prepend=-1))
        last = np.append(first[1:], len(code)) - 1
        keep = np.isin(grams[places[first]], repeated)
        first, last = first[keep], last[keep]
        top = places[first] - (places[first] - first) // BLOCK * BLOCK  # where the shared middle begins
        size = last - first + 1
        parts.append((first + at, size, _join(_join(whole[first], whole[last]), size.astype(np.uint64)), shared[top]))
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.empty(0, dtype=np.int64)] * 4
    return dict(zip(("first", "size", "block", "middle"), columns))


def cut_bytes(text: str, starts: np.ndarray, masks: np.ndarray, length: int) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of the text's bytes, and the removed runs as (begin, end)."""
    data = text.encode("utf-8", "replace")
    bits = (masks[:, None] >> np.arange(BLOCK)) & 1 > 0
    repeated = np.unique((starts[:, None] + np.arange(BLOCK))[bits])
    if not len(repeated):
        return data, []
    breaks = np.flatnonzero(np.diff(repeated) > length)
    begins = repeated[np.append(0, breaks + 1)]
    ends = repeated[np.append(breaks, len(repeated) - 1)] + length
    left, at = [], 0
    for begin, end in zip(begins.tolist(), ends.tolist()):
        left.append(data[at:begin])
        at = end
    return b"".join([*left, data[at:]]), list(zip(begins.tolist(), ends.tolist()))


def repeated_starts(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id``, ``starts``, ``masks`` for distinct texts ``id``, ``text``.

    Bit ``k`` of a mask says that the string at its start plus ``k`` repeats.
    """

    @F.pandas_udf("array<long>")
    def find_anchors(values: pd.Series) -> pd.Series:
        return pd.Series([text_anchors(t, length).view(np.int64) for t in values], dtype=object)

    found = stored(texts.select("id", find_anchors("text").alias("anchors")), "anchors")
    places = found.select("id", F.explode("anchors").alias("anchor"))
    repeated = places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    # A text that holds an anchor many times meets it once.
    held = found.select("id", F.explode(F.array_distinct("anchors")).alias("anchor"))
    known = held.join(repeated, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))

    @F.pandas_udf("first array<long>, size array<long>, block array<long>, middle array<long>")
    def find_blocks(values: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows = [text_blocks(t, length, np.asarray(k, dtype=np.int64).view(np.uint64)) for t, k in zip(values, known)]
        return pd.DataFrame({c: pd.Series([r[c].view(np.int64) for r in rows], dtype=object) for c in rows[0]})

    blocks = rows_of(texts, known).select("id", find_blocks("text", "anchors").alias("b"))
    blocks = blocks.select("id", F.explode(F.arrays_zip("b.first", "b.size", "b.block", "b.middle")).alias("b"))
    blocks = stored(blocks.select("id", "b.first", "b.size", "b.block", "b.middle"), "blocks")

    kinds = stored(
        blocks.groupBy("block").agg(
            F.count(F.lit(1)).alias("n"), F.min("middle").alias("middle"), F.min(F.struct("id", "first", "size")).alias("at")
        ),
        "block-kinds",
    )
    # Different blocks with one middle: compare one of each kind start by start.
    mixed = kinds.groupBy("middle").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("middle")
    wanted = kinds.join(mixed, "middle").groupBy("at.id").agg(F.collect_list(F.struct("at.first", "at.size", "block")).alias("b"))

    @F.pandas_udf("array<array<long>>")
    def find_strings(values: pd.Series, first: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([_strings_at(t, length, f, s) for t, f, s in zip(values, first, size)], dtype=object)

    strings = rows_of(texts, wanted).select("b", find_strings("text", "b.first", "b.size").alias("strings"))
    strings = strings.select(F.explode(F.arrays_zip(F.col("b.block").alias("block"), "strings")).alias("x"))
    strings = strings.select(F.col("x.block").alias("block"), F.posexplode("x.strings").alias("bit", "string"))
    strings = stored(strings, "strings")
    twice = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("string")
    single = strings.join(twice, "string").groupBy("block").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"))

    masks = kinds.join(single, "block", "left").select(
        "block", F.when(F.col("n") > 1, F.expr("shiftleft(1L, cast(at.size as int)) - 1")).otherwise(F.col("mask")).alias("mask")
    )
    return (
        blocks.join(masks.filter("mask is not null"), "block")
        .groupBy("id")
        .agg(F.collect_list(F.struct("first", "mask")).alias("found"))
        .select("id", F.col("found.first").alias("starts"), F.col("found.mask").alias("masks"))
    )


def _strings_at(text: str, length: int, first: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Hashes of the strings that begin at each of the blocks' starts."""
    first, size = np.asarray(first), np.asarray(size)
    out: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * len(first)
    for at, data in segments(text, length):
        whole, = string_hashes(data, length)
        for k in np.flatnonzero((first >= at) & (first < at + SEGMENT)):
            out[k] = whole[first[k] - at : first[k] - at + size[k]].view(np.int64)
    return out


def remove_repeated(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with ``n_bytes``, ``removed`` (runs of removed bytes) and ``left``,
    the UTF-8 bytes that remain.

    Null and empty texts, and texts shorter than ``length`` bytes, lose nothing.
    Every copy of a text of that length or more is removed whole.  Existing
    columns of these names are replaced.
    """
    bound_batches(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    # Texts are told apart by a 64-bit hash and their size.
    own, original = packed(documents)
    keyed = own.select(original, F.coalesce(F.col(f"{original}.text"), F.lit("")).alias("text"))
    keyed = keyed.withColumn("id", F.xxhash64("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    long = documents.select(F.xxhash64(text).alias("id"), F.octet_length(text).alias("bytes"), text.alias("text")).filter(
        F.col("bytes") >= length
    )
    copies = stored(long.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1"), "copies")
    several, single = split_rows(long, copies)
    once = stored(several.groupBy("id").agg(F.first("text").alias("text")), "copied-texts")
    found = repeated_starts(single.select("id", "text").unionByName(once), length)
    changed = stored(found.join(copies, "id", "full"), "repeats")

    @F.pandas_udf("left binary, removed array<struct<begin:long,end:long>>")
    def cut(values: pd.Series, starts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for value, at, mask in zip(values, starts, masks):
            empty = np.empty(0, dtype=np.int64)
            data, runs = cut_bytes(value, empty if at is None else at, empty if mask is None else mask, length)
            rows.append((data, [{"begin": b, "end": e} for b, e in runs]))
        return pd.DataFrame(rows, columns=["left", "removed"])

    # Computed once even where a filter on its result follows.
    cut = cut.asNondeterministic()
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    touched, untouched = split_rows(keyed, changed)
    result = (
        touched.join(changed, "id", "left")
        .withColumn("cut", cut("text", "starts", "masks"))
        .withColumn("left", F.when(whole, F.lit(b"")).otherwise(F.col("cut.left")))
        .withColumn(
            "removed",
            F.when(whole, F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.col("n_bytes").alias("end")))).otherwise(
                F.col("cut.removed")
            ),
        )
    )
    same = untouched.withColumn("left", F.col("text").cast("binary")).withColumn(
        "removed", F.array().cast(result.schema["removed"].dataType)
    )
    added = ("n_bytes", "removed", "left")
    columns = [*(F.col(f"{original}.`{c}`") for c in documents.columns if c not in added), *added]
    return result.select(*columns).union(same.select(*columns))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages of 200 bytes takes from every document."""
    found = remove_repeated(read_documents(spark, tables_dir).select("doc_id", "text"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["begin"])
    return found.select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("left", 256).alias("kept_sha256"),
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated passages; documents left without a word go."""
    own, original = packed(documents, "text")
    found = remove_repeated(own)
    # A cut can split a character; its remaining bytes become replacement characters.
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.make_valid_utf8(F.col("left").cast("string")))
    kept = found.withColumn("text", text).filter((F.size("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return unpacked(kept, original, documents.columns)
