"""Ranked search against a direct evaluation of every item and document.  All small texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quotelake.llm import lexical_search
from tests.support import tables_dir


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def direct(documents, items, best=10):
    held = [(doc_id, terms_of(text)) for doc_id, text in documents]
    total, length = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    having = Counter(t for _, terms in held for t in set(terms))
    out = []
    for name, text in set(items):
        scores = []
        query = terms_of(text)
        for doc_id, terms in held:
            counts, score = Counter(terms), 0
            for t in query:
                if counts[t]:
                    weight = math.floor(1000 * math.log((2 * total + 2) / (2 * having[t] + 1)))
                    m = 100 - 75 + (75 * len(terms) * total) // length
                    score += weight * ((1000000000 * counts[t]) // (1000 * counts[t] + 8 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(name, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return Counter(out)


WORDS = ["the", "Sea", "old", "house", "été", "字", "x1", "of", "rain", "road", "a_b", "don't"]


def text(rng, size):
    return " ".join(rng.choice(WORDS[: rng.randint(2, len(WORDS))]) for _ in range(size))


@pytest.mark.parametrize("per_pass", [lexical_search.TERMS_PER_PASS, 12])
def test_results_equal_a_direct_evaluation(spark, per_pass):
    rng = random.Random(4)
    documents = [(i, text(rng, rng.randint(0, 60))) for i in range(300)]
    documents += [(900, None), (901, ""), (902, "?!"), (5, documents[5][1]), (None, "the sea"), (903, "sea " * 5000)]
    items = [(k, text(rng, rng.randint(1, 12))) for k in range(15)]
    items += [(20, None), (21, "..."), (22, "nowhere"), (None, "old old house"), (3, items[3][1]), (4, "another text of item four")]
    found = lexical_search.search(
        spark.createDataFrame([(a, b, 0) for a, b in documents], "doc_id long, text string, score int"),
        spark.createDataFrame(items, "item_id long, text string"),
        terms_per_pass=per_pass,
    )
    assert Counter(map(tuple, found.collect())) == direct(documents, items)


def test_empty_tables_give_no_results(spark):
    documents = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert lexical_search.search(documents.limit(0), items).count() == 0
    assert lexical_search.search(documents, items.limit(0)).count() == 0
    assert [r["doc_id"] for r in lexical_search.search(documents, items).collect()] == [1]


def test_shared_terms_are_added_once():
    rng = random.Random(1)
    shared = rng.sample(range(40), 8)
    queries = [shared + [rng.randrange(40) for _ in range(5)] for _ in range(30)] + [[3, 3, 3], [3, 3, 5], list(range(40))]
    graph = lexical_search.share_terms(queries, 40)
    impacts = np.random.default_rng(2).integers(0, 1000, (40, 7))
    assert (graph.evaluate(impacts) == np.stack([impacts[q].sum(axis=0) for q in queries])).all()
    additions = len(graph.sums) + sum(len(q) - 1 for q in graph.queries)
    assert additions < 0.6 * sum(len(q) - 1 for q in queries)


def test_benchmark_items_over_the_odd_tables(spark):
    folder = tables_dir("odd")
    rows = {t: [tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))}
    found = lexical_search.benchmark_search(spark, folder)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == direct(rows["documents"], rows["benchmark"])
