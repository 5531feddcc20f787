"""Token ids in directly addressable codes: any token is read without decoding its block.

Each id is split into chunks of eight bits.  The lowest chunks of all ids form the
first level; a bitmap marks the ids that have more, and only these go on to the next
level.  A rank directory beside each bitmap counts the marks before every 512th id, so
the place of an id's next chunk is found from one count and the few bits after it.
Small ids, which are the frequent ones, take one byte and one bit.

A corpus is stored as a Parquet table of *segments*.  Each holds the levels of some
whole documents in ascending ``doc_id`` order, and where those documents end.  Segments
of one task follow each other; a second, small table says where each task's ids start
in the whole corpus.  Both are written by Spark, so lost tasks are simply run again.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.common import bound_batches, read_documents
from quotelake.llm.word_pieces import vocabulary_path
from quotelake.settings import scratch_path

CHUNK_BITS = 8
RANK_STEP = 512
# Ids after which a segment ends with the document it is in.
SEGMENT_TOKENS = 1 << 18
# Words whose ids a worker remembers.
KEPT_WORDS = 800_000

_LEVELS = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))
_SEGMENT = pa.schema(
    [("task", pa.int32()), ("start", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
     ("ends", pa.list_(pa.int64())), ("levels", _LEVELS)]
)
_SEGMENT_COLUMNS = (
    "task int, start long, tokens long, doc_ids array<long>, ends array<long>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


@dataclass
class Level:
    """One chunk of every id that reaches this level, and which ids go on."""

    chunks: np.ndarray  # uint8, one for each id
    more: np.ndarray  # uint8, one bit for each id, empty on the last level
    ranks: np.ndarray  # uint32, marks before every RANK_STEP-th id


def encode_levels(ids: np.ndarray) -> list[Level]:
    """The levels of non-negative ids; no ids give one empty level."""
    left, out = np.asarray(ids, dtype=np.uint64), []
    while True:
        rest = left >> np.uint64(CHUNK_BITS)
        goes_on = rest > 0
        last = not goes_on.any()
        more = np.empty(0, np.uint8) if last else np.packbits(goes_on, bitorder="little")
        counts = np.add.reduceat(goes_on, np.arange(0, len(left), RANK_STEP), dtype=np.uint32) if not last else np.empty(0, np.uint32)
        out.append(Level((left & np.uint64(2**CHUNK_BITS - 1)).astype(np.uint8), more, np.cumsum(counts, dtype=np.uint32) - counts))
        if last:
            return out
        left = rest[goes_on]


def decode_levels(levels: list[Level]) -> np.ndarray:
    """All ids, from the last level up."""
    values = levels[-1].chunks.astype(np.uint64)
    for level in reversed(levels[:-1]):
        goes_on = np.unpackbits(level.more, count=len(level.chunks), bitorder="little").astype(bool)
        here = level.chunks.astype(np.uint64)
        here[goes_on] |= values << np.uint64(CHUNK_BITS)
        values = here
    return values.astype(np.int64)


def token_at(levels: list[Level], place: int) -> int:
    """The id at ``place``, from one byte, one count and at most 64 bitmap bytes of each level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= int(level.chunks[place]) << (CHUNK_BITS * depth)
        if not len(level.more) or not level.more[place >> 3] >> (place & 7) & 1:
            break
        block = place // RANK_STEP
        before = int.from_bytes(level.more[block * RANK_STEP // 8 : (place >> 3) + 1].tobytes(), "little")
        place = int(level.ranks[block]) + (before & ((1 << (place - block * RANK_STEP)) - 1)).bit_count()
    return value


def _stored_levels(levels: list[Level]) -> list[dict[str, bytes]]:
    return [{"chunks": x.chunks.tobytes(), "more": x.more.tobytes(), "ranks": x.ranks.astype("<u4").tobytes()} for x in levels]


def _loaded_levels(rows) -> list[Level]:
    return [
        Level(np.frombuffer(r["chunks"], np.uint8), np.frombuffer(r["more"], np.uint8), np.frombuffer(r["ranks"], "<u4"))
        for r in rows
    ]


class TextEncoder:
    """Whole texts to ids with a ``tokenizers`` file; a Python worker keeps one for all its tasks.

    Where a vocabulary drops white space, words have the same ids wherever they
    stand.  They are then encoded once and remembered.
    """

    _of_worker: dict[int, TextEncoder] = {}
    _ENDS = ".,;:!?"
    # Python splits words at these characters, the library doesn't.
    _CONTROL = "\x1c\x1d\x1e\x1f"

    def __init__(self, content: str):
        # One thread for each task, as Spark counts its cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(content)
        mark = spec["model"].get("end_of_word_suffix")
        self.special = [t["content"].lower() for t in spec["added_tokens"]]
        self.by_word = bool(mark) and not any(re.search(r"\s", s) for s in self.special)
        if self.by_word:
            self.is_end = np.zeros(self.library.get_vocab_size(), dtype=bool)
            self.is_end[[i for token, i in self.library.get_vocab().items() if token.endswith(mark)]] = True
        self.known: dict[str, bytes] = {}

    @classmethod
    def of_worker(cls, content: str) -> TextEncoder:
        key = zlib.crc32(content.encode())
        if key not in cls._of_worker:
            cls._of_worker[key] = cls(content)
        return cls._of_worker[key]

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new ``words``, which are encoded together."""
        known = self.known
        split, plain, other = [], set(), set()
        for word in words:
            core = word.rstrip(self._ENDS)
            if core.isalpha() and (core.isascii() or core.lower().isalpha()):
                # A run of letters and the signs after it are encoded apart.
                if core != word:
                    split.append((word, core, word[len(core) :]))
                if core not in known:
                    plain.add(core)
            else:
                other.add(word)
        plain = list(plain)
        for at in range(0, len(plain), 1000):
            some = plain[at : at + 1000]
            ids = np.array(self.library.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (np.flatnonzero(self.is_end[ids]) + 1) * 4
            if len(ends) == len(some):
                packed, stops = ids.tobytes(), ends.tolist()
                known.update(zip(some, [packed[a:b] for a, b in zip([0, *stops], stops)]))
            else:  # letters that the library's own tables take apart
                known.update(zip(some, self._whole(some)))
        other.update(signs for _, _, signs in split if signs not in known)
        known.update(zip(other, self._whole(list(other))))
        known.update((word, known[core] + known[signs]) for word, core, signs in split)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        texts = [t or "" for t in texts]
        if not self.by_word:
            return self._whole(texts)
        words: list[list[str] | None] = []
        for text in texts:
            lower = text.lower()
            if any(c in text for c in self._CONTROL) or any(s in lower for s in self.special):
                words.append(None)
            else:
                words.append((lower if text.isascii() else text).split())
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        self._learn(set().union(*filter(None, words)).difference(self.known))
        ids = self.known.__getitem__
        return [self._whole([t])[0] if w is None else b"".join(map(ids, w)) for t, w in zip(texts, words)]


def write_tokens(documents: DataFrame, path: str, vocabulary: str, end_id: int = 1) -> None:
    """Encode every whole text and write the ids, in ascending ``doc_id`` order, to ``path``.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file.  ``end_id`` follows
    each document.  Null and empty texts have only that id.  Rows with a null
    ``doc_id`` come first; rows that share one are stored one by one, in an order
    that their texts decide.  Other columns are ignored, and an empty table gives an
    empty file.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of_worker(shared.value)
        task, start = TaskContext.get().partitionId(), 0
        doc_ids, ends, held, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            levels = encode_levels(np.frombuffer(b"".join(held), dtype="<u4"))
            row = {"task": task, "start": start, "tokens": size, "doc_ids": doc_ids, "ends": ends, "levels": _stored_levels(levels)}
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENT)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                held += (ids, end)
                size += len(ids) // 4 + 1
                doc_ids.append(doc_id)
                ends.append(size)
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    start += size
                    doc_ids, ends, held, size = [], [], [], 0
        if size:
            yield segment()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    # The tie spreads rows that share an id over several tasks.
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(pack, _SEGMENT_COLUMNS).write.parquet(f"{path}/segments")
    sizes = spark.read.schema(_SEGMENT_COLUMNS).parquet(f"{path}/segments").groupBy("task").agg(F.sum("tokens").alias("tokens"))
    # One row for each writing task.
    before = F.sum("tokens").over(Window.orderBy("task")) - F.col("tokens")
    sizes.select("task", before.alias("before"), "tokens").coalesce(1).write.parquet(f"{path}/tasks")


def _task_starts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("task int, before long, tokens long").parquet(f"{path}/tasks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                packed = decode_levels(_loaded_levels(row["levels"])).astype("<u4").tobytes()
                ends = row["ends"]
                begins = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["start"] + a for a in begins], pa.int64()),
                        pa.array([b - a for a, b in zip(begins, ends)], pa.int64()),
                        pa.array([packed[4 * a : 4 * b] for a, b in zip(begins, ends)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    segments = spark.read.schema(_SEGMENT_COLUMNS).parquet(f"{path}/segments").join(_task_starts(spark, path), "task")
    placed = segments.select((F.col("before") + F.col("start")).alias("start"), "doc_ids", "ends", "levels")
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def tokens_at(places: DataFrame, path: str) -> DataFrame:
    """``place``, ``token``: the ids at given places of the whole corpus.

    ``places`` has a column ``place``, counted from 0.  Only the segments that hold
    one are looked into, and none is decoded.  Places beyond the end give no row.
    """
    spark = places.sparkSession

    @F.udf("long")
    def look_up(levels, place):
        return token_at(_loaded_levels(levels), place)

    tasks = _task_starts(spark, path)
    inside = (F.col("place") >= F.col("before")) & (F.col("place") < F.col("before") + tasks["tokens"])
    local = places.select("place").distinct().join(tasks, inside).select("place", "task", (F.col("place") - F.col("before")).alias("local"))
    segments = spark.read.schema(_SEGMENT_COLUMNS).parquet(f"{path}/segments").select("task", "start", "tokens", "levels")
    held = (F.col("local") >= F.col("start")) & (F.col("local") < F.col("start") + F.col("tokens"))
    return segments.join(local, "task").filter(held).select("place", look_up("levels", F.col("local") - F.col("start")).alias("token"))


def read_vocabulary_text(spark: SparkSession, path: str) -> str:
    """A ``tokenizers`` JSON file, read through Spark where its path names a store."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def document_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole corpus as token codes and describe each document as read back."""
    path = scratch_path(spark, "token-codes")
    write_tokens(read_documents(spark, tables_dir), path, read_vocabulary_text(spark, vocabulary_path()))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
