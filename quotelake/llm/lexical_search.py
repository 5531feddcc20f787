"""Ranked lexical search that evaluates many queries at once and shares their work.

A document's score for a query is a sum over the query's terms.  Queries have terms
in common, so the same partial sums would be added up again and again.  The terms that
queries share are therefore mined first: the pair found in most queries becomes a new
*node* that stands for both, then pairs of nodes are taken in turn, until no pair is
shared.  The nodes form a graph in which every shared set of terms is built once from
two smaller ones, and every query is the sum of the few nodes that are left of it.

Each batch of documents is then evaluated along that graph: one column of partial
scores for each term and each shared set, and one addition for each arc.  All scores
are 64-bit integers, so the order of additions never changes a result.

The corpus is read once to count terms; what it holds of the queries' terms is stored
and scored afterwards.  Only the best documents of each task are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.common import bound_batches, read_documents, stored
from quotelake.sources.tables import read_table

BEST = 10
# Terms, repeats included, after which a further pass evaluates the next queries.
TERMS_PER_PASS = 20_000
# Nodes of a query that each of its nodes is paired with when shared sets are mined.
REACH = 64
# Documents scored together; one column of partial scores has as many rows.
BATCH = 512

# Letters in lower case, digits and non-ASCII bytes; everything else ends a term.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32 for c in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """The text's terms in order: runs of ASCII letters and digits and any other characters."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


@dataclass
class SharingGraph:
    """How to add up the scores of all queries.

    ``sums`` lists the shared sets in order, each as the two nodes it consists of.
    Nodes 0 to ``terms`` - 1 are the terms themselves.  ``queries`` holds the nodes of
    each query; a term that a query repeats occurs there as often.
    """

    terms: int
    sums: list[tuple[int, int]]
    queries: list[list[int]]

    def evaluate(self, impacts: np.ndarray) -> np.ndarray:
        """Scores, one row for each query, from one row of impacts for each term."""
        partial = np.empty((self.terms + len(self.sums), impacts.shape[1]), dtype=np.int64)
        partial[: self.terms] = impacts
        for k, (a, b) in enumerate(self.sums, self.terms):
            np.add(partial[a], partial[b], out=partial[k])
        return np.stack([partial[nodes].sum(axis=0) for nodes in self.queries])


def share_terms(queries: list[list[int]], terms: int) -> SharingGraph:
    """Mine the term sets that queries share, from the most common pair down."""
    left = [Counter(q) for q in queries]
    sums: list[tuple[int, int]] = []
    while True:
        pairs: Counter[tuple[int, int]] = Counter()
        holders: dict[int, list[int]] = {}
        for k, nodes in enumerate(left):
            for node in nodes:
                holders.setdefault(node, []).append(k)
        for nodes in left:
            # The most common nodes come first, so a long query still meets what it shares.
            order = sorted((-len(holders[x]), x) for x in nodes if len(holders[x]) > 1)
            names = [x for _, x in order]
            pairs.update((min(a, b), max(a, b)) for i, a in enumerate(names) for b in names[i + 1 : i + 1 + REACH])
        common = sorted((-n, pair) for pair, n in pairs.items() if n > 1)
        if not common:
            return SharingGraph(terms, sums, [sorted(nodes.elements()) for nodes in left])
        used: set[int] = set()
        for _, (a, b) in common:
            # A node takes part once a round, so that the counts stay true.
            if a in used or b in used:
                continue
            used |= {a, b}
            new = terms + len(sums)
            sums.append((a, b))
            for k in set(holders[a]).intersection(holders[b]):
                times = min(left[k][a], left[k][b])
                left[k] = left[k] - Counter({a: times, b: times}) + Counter({new: times})


def _count_terms(documents: DataFrame, index: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all its terms) and what it holds of the indexed terms:
    ``terms`` (their numbers) and ``times``."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("n long, terms array<int>, times array<int>")
    def count(texts: pd.Series) -> pd.DataFrame:
        known, sizes, terms, times = shared.value, [], [], []
        for text in texts:
            words = terms_of(text)
            held = np.array([k for k in map(known.get, words) if k is not None], dtype=np.int32)
            which, often = np.unique(held, return_counts=True)
            sizes.append(len(words))
            terms.append(which)
            times.append(often.astype(np.int32))
        return pd.DataFrame({"n": sizes, "terms": pd.Series(terms, dtype=object), "times": pd.Series(times, dtype=object)})

    return documents.select("doc_id", count("text").alias("x")).select("doc_id", "x.*")


def _best(counted: DataFrame, graph: SharingGraph, weights: np.ndarray, total: int, length: int, best: int) -> DataFrame:
    """``query`` (its number), ``doc_id``, ``score``: each task's best documents."""
    shared = counted.sparkSession.sparkContext.broadcast((graph, weights))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graph, weights = shared.value
        count = len(graph.queries)
        top_scores = np.zeros((count, 0), dtype=np.int64)
        top_ids = np.zeros((count, 0), dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at : at + BATCH]
                rows = np.repeat(np.arange(len(part)), part["terms"].map(len))
                terms = np.concatenate(part["terms"].to_list())
                times = np.concatenate(part["times"].to_list()).astype(np.int64)
                # Python's integers, as the product may leave 64 bits.
                norms = np.array([25 + 75 * n * total // length for n in part["n"].tolist()], dtype=np.int64)
                impacts = np.zeros((graph.terms, len(part)), dtype=np.int64)
                impacts[terms, rows] = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * norms[rows]))
                top_scores = np.concatenate([top_scores, graph.evaluate(impacts)], axis=1)
                top_ids = np.concatenate([top_ids, np.broadcast_to(part["doc_id"].to_numpy(np.int64), (count, len(part)))], axis=1)
                order = np.lexsort((top_ids, -top_scores))[:, :best]
                top_scores = np.take_along_axis(top_scores, order, axis=1)
                top_ids = np.take_along_axis(top_ids, order, axis=1)
        query, place = np.nonzero(top_scores)
        yield pd.DataFrame({"query": query, "doc_id": top_ids[query, place], "score": top_scores[query, place]})

    return counted.mapInPandas(score, "query long, doc_id long, score long")


def _search(documents: DataFrame, queries: list[list[bytes]], best: int) -> DataFrame:
    """``query``, ``rank``, ``doc_id``, ``score`` of one pass."""
    index = {term: k for k, term in enumerate(sorted({t for q in queries for t in q}))}
    counted = stored(_count_terms(documents, index), "query-terms")
    total, length = counted.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    held = np.zeros(len(index), dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect():
        held[term] = n
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * held + 1))).astype(np.int64)
    graph = share_terms([[index[t] for t in q] for q in queries], len(index))
    found = _best(counted.filter("doc_id is not null and size(terms) > 0"), graph, weights, total, length, best)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)


def search(documents: DataFrame, items: DataFrame, best: int = BEST, terms_per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """The ``best`` documents for each row of ``items`` (``item_id``, ``text``):
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Rare terms weigh more, and repeats of a term in a document count less and less,
    sooner in long documents.  Equal scores go by ``doc_id``.  Documents without any
    of an item's terms are no result, so items and texts that are null, empty or
    without terms have none.  Equal rows of ``items`` count once; different texts
    under one ``item_id`` are ranked separately.  Documents that share a ``doc_id``
    are ranked one by one, and those without one only count in the statistics.

    Items are taken in passes of at most ``terms_per_pass`` terms, or one item.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    names = items.select(F.lit(0).cast("long").alias("query"), "item_id").schema
    results, block, size = [], [], 0

    def finish() -> None:
        found = _search(texts, [terms for _, terms in block], best)
        numbered = spark.createDataFrame([(k, name) for k, (name, _) in enumerate(block)], names)
        result = found.join(numbered, "query").select("item_id", "rank", "doc_id", "score")
        results.append(stored(result, "search-results"))

    for name, text in items.select("item_id", "text").distinct().toLocalIterator():
        terms = terms_of(text)
        if block and size + len(terms) > terms_per_pass:
            finish()
            block, size = [], 0
        if terms:
            block.append((name, terms))
            size += len(terms)
    if block:
        finish()
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, results)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return search(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
