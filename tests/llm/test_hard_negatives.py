"""Hard negatives against a comparison of all pairs, on random and odd vectors made for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import hard_negatives
from tests.support import tables_dir


def direct(rows, is_anchor, positives=5, negatives=3):
    whole = [
        (i, [math.floor(256 * float(x)) for x in v], label)
        for i, v, label in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    width = max((len(v) for _, v, _ in whole), default=0)
    matrix = np.array([v + [0] * (width - len(v)) for _, v, _ in whole], dtype=np.int64)
    out = set()
    for k, (a, _, label) in enumerate(whole):
        if not is_anchor(a):
            continue
        scores = (matrix @ matrix[k]).tolist()
        order = sorted((-s, i, other) for s, (i, _, other) in zip(scores, whole) if i != a)
        for p_score, p, _ in [x for x in order if x[2] == label][:positives]:
            inside = [x for x in order if x[2] != label and -50 * p_score <= -100 * x[0] <= -95 * p_score]
            out |= {(a, p, rank, i, -p_score, -s) for rank, (s, i, _) in enumerate(inside[:negatives], 1)}
    return out


def vectors(seed, count, width, labels):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(labels, width))
    out = []
    for i in range(count):
        label = int(rng.integers(labels))
        v = rng.normal(size=width) + centres[label] * rng.choice([0, 0.5, 2])
        out.append((i, [float(x) for x in v / np.linalg.norm(v)], label))
    return out


@pytest.mark.parametrize("per_pass", [hard_negatives.ANCHORS_PER_PASS, 7])
def test_results_equal_a_comparison_of_all_pairs(spark, per_pass):
    rows = vectors(3, 400, 20, 4)
    rows += [(1000 + i, rows[5][1], i % 2) for i in range(30)]  # copies of one vector
    rows += [(2000, None, 1), (2010, [], 1), (2020, [None, 1.0], 1), (2030, [float("nan")] * 20, 1), (2040, [0.5, 0.5], 2), (2050, [0.0] * 20, 2)]
    rows += [(2060, rows[1][1], None), (None, rows[1][1], 1), (2070, rows[2][1], 99), (2080, [float("inf")] * 20, 0), (2090, [-x for x in rows[3][1]], 98), (2091, rows[3][1], 98)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, rank int")
    as_stored = [(r["vec_id"], r["embedding"], r["label"]) for r in table.collect()]
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, anchors_per_pass=per_pass).collect()
    want = direct(as_stored, lambda i: i % 10 == 0)
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_empty_tables_and_tables_without_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    for rows in (table.limit(0), table):
        assert hard_negatives.mine_hard_negatives(rows, F.col("vec_id") == 2).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(True)).count() == 0


def test_the_index_returns_every_pair_above_a_threshold():
    rows = np.floor(256 * np.array([v for _, v, _ in vectors(9, 300, 33, 3)]))
    anchors, scores = rows[:40], rows[:40] @ rows.T
    for share in (-1.0, 0.0, 0.1, 0.4, 0.9, 1.5):
        thresholds = share * (anchors**2).sum(axis=1)
        a, r, found = hard_negatives.ThresholdIndex(anchors, thresholds).pairs(rows)
        assert set(zip(a, r, found)) == {(i, j, scores[i, j]) for i, j in zip(*np.nonzero(scores >= thresholds[:, None]))}


def test_every_vector_of_the_odd_tables(spark):
    table = spark.read.parquet(tables_dir("odd") + "/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in table.collect()]
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 50 == 0).collect()
    assert {tuple(r) for r in found} == direct(rows, lambda i: i % 50 == 0)
