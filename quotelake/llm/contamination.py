"""Benchmark passages in training documents, found with a suffix automaton.

The normalised words of all benchmark items form one generalised suffix
automaton.  Each document's words are streamed through it once; the automaton
tracks the longest stretch of words, ending at the current word, that some
item contains.  Stretches of at least ``window`` words (or a whole item, if it
is shorter) are hits.  Documents with enough hit words lose those spans.

The automaton is built from at most ``WORDS_PER_PASS`` item words and sent to
every task.  A larger benchmark is matched in several passes over the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import bound_batches, free_names, packed, read_documents, stored, unpacked
from quotelake.sources.tables import read_table

WINDOW = 13
# A document is contaminated when at least one word in this many is hit.
WORDS_PER_HIT = 20
WORDS_PER_PASS = 200_000

# ASCII letters in lower case; every other ASCII character but digits becomes a space.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_RUN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

MATCH = "n_words long, first array<int>, last array<int>, items array<string>, rest string"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and any non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # For each state: the ancestor that holds its suffix of ``window`` words.
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        self.anchor = [0] * len(self.next)
        for s in by_length:
            if self.length[s] >= window:
                up = self.link[s]
                self.anchor[s] = self.anchor[up] if self.length[up] >= window else s
        self.items: dict[int, set[str]] = {}
        self.whole: dict[int, dict[int, set[str]]] = {}  # short items by state and length
        for name, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                while self.length[self.link[state]] >= i:
                    state = self.link[state]
                if i >= window:
                    self.items.setdefault(self.anchor[state], set()).add(name)
            if 0 < len(words) < window:
                self.whole.setdefault(state, {}).setdefault(len(words), set()).add(name)
        # Whether a state or one of its ancestors is the end of a short item.
        self.ends = [False] * len(self.next)
        for s in by_length:
            self.ends[s] = s in self.whole or self.ends[self.link[s]]

    def _add(self, length: int, link: int, arcs: dict[bytes, int]) -> int:
        self.next.append(arcs)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state reached by ``word``, cut so that it holds nothing longer than needed."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word)
        return new

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit spans (first and last word, merged) and the items found."""
        arcs, link, length, ends, window = self.next, self.link, self.length, self.ends, self.window
        root = arcs[0]
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        seen: set[int] = set()
        state = matched = 0
        for i, word in enumerate(words):
            to = arcs[state].get(word)
            if to is None:
                if word not in root:
                    state = matched = 0
                    continue
                while word not in arcs[state]:
                    state = link[state]
                matched = length[state]
                to = arcs[state][word]
            state = to
            matched += 1
            hit = 0
            if matched >= window:
                hit = matched
                if (a := self.anchor[state]) not in seen:
                    seen.add(a)
                    found |= self.items[a]
            if ends[state]:
                s = state
                while s > 0:
                    for size, names in self.whole.get(s, {}).items():
                        if size <= matched:
                            found |= names
                            hit = max(hit, size)
                    s = link[s]
            if hit:
                first = i - hit + 1
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append((first, i))
        return spans, found


def item_blocks(benchmark: DataFrame, limit: int, window: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items as (id, words), in blocks of at most ``limit`` words.

    An item longer than a block is cut into pieces that overlap by all but one
    word of a window, so no window is lost.
    """
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(row["text"])
        step = max(limit, 2 * window)
        for at in range(0, max(1, len(words) - window + 1), step - window + 1):
            piece = words[at : at + step]
            if size + len(piece) > limit and block:
                yield block
                block, size = [], 0
            if piece:
                block.append((row["item_id"] or "", piece))
                size += len(piece)
    if block:
        yield block


def match_benchmark(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, words_per_pass: int = WORDS_PER_PASS
) -> DataFrame:
    """``documents`` with ``n_words``, ``hit_spans`` (first and last word of each
    span), ``hit_items`` (ids of the items found, sorted) and ``text_without_hits``
    (null where nothing is hit).

    Null and empty texts have no words and no hits; items without words match
    nothing; items without an id are listed as an empty string; items that
    share an id count as one.  Existing columns of these names are replaced.
    """
    bound_batches(documents.sparkSession)
    found, = free_names(documents, "found")
    blocks = item_blocks(benchmark, words_per_pass, window)
    nothing = F.struct(*(F.array().cast(t).alias(c) for c, t in (("first", "array<int>"), ("last", "array<int>"), ("items", "array<string>"))))
    out = _one_pass(documents.withColumn(found, nothing), next(blocks, []), window, found)
    for block in blocks:
        out = _one_pass(stored(out, "benchmark-matches"), block, window, found)
    spans = F.arrays_zip(F.col(f"{found}.first"), F.col(f"{found}.last"))
    return (
        out.withColumn("n_words", F.col(f"{found}.n_words"))
        .withColumn("hit_spans", spans)
        .withColumn("hit_items", F.col(f"{found}.items"))
        .withColumn("text_without_hits", F.col(f"{found}.rest"))
        .drop(found)
    )


def _one_pass(documents: DataFrame, items: list[tuple[str, list[bytes]]], window: int, found: str) -> DataFrame:
    """Add the hits of one block of items to those in the column ``found``."""
    shared = documents.sparkSession.sparkContext.broadcast(ItemAutomaton(items, window))

    @F.pandas_udf(MATCH)
    def match(texts: pd.Series, first: pd.Series, last: pd.Series, earlier: pd.Series) -> pd.DataFrame:
        rows = []
        for text, begins, ends, known in zip(texts, first, last, earlier):
            words = words_of(text)
            spans, items = shared.value.match(words)
            if len(begins):
                spans = merged([*spans, *zip(map(int, begins), map(int, ends))])
            rest = cut_words(text, spans) if spans else None
            rows.append((len(words), [s[0] for s in spans], [s[1] for s in spans], sorted(items.union(known)), rest))
        return pd.DataFrame(rows, columns=["n_words", "first", "last", "items", "rest"])

    # Computed once even where a filter on its result follows.
    match = match.asNondeterministic()
    return documents.withColumn(found, match("text", f"{found}.first", f"{found}.last", f"{found}.items"))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def hit_words() -> Column:
    """Number of words inside ``hit_spans``."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def contaminated() -> Column:
    """Whether hit words reach the coverage limit of the document."""
    return (hit_words() > 0) & (WORDS_PER_HIT * hit_words() >= F.col("n_words"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the characters from each span's first to its last word."""
    places = [m.span() for m in _RUN.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : places[first][0]])
        at = places[last][1]
    return "".join([*kept, text[at:]])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items every document repeats, and how much of it they cover."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    matched = match_benchmark(documents, read_table(spark, tables_dir, "benchmark"))
    return matched.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "hit_spans",
        "hit_items",
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with the benchmark passages of contaminated documents cut out.

    Documents below the coverage limit stay as they are; documents that held
    nothing but benchmark passages go.
    """
    own, original = packed(documents, "text")
    matched = match_benchmark(own, benchmark).filter(~contaminated() | (hit_words() < F.col("n_words")))
    text = F.when(contaminated(), F.col("text_without_hits")).otherwise(F.col("text"))
    return unpacked(matched.withColumn("text", text), original, documents.columns)
