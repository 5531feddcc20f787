"""Hard negatives for contrastive training, found by threshold joins.

An *anchor* is a vector to train on.  Its positives are its nearest rows of the same
label; its hard negatives are rows of other labels that are nearly as near.  Both are
found by joins that return every pair scoring at least a threshold, and only those:

* A row's leading dimensions stay out of the index as long as their norm, times the
  largest norm an anchor has there, can't come near a threshold.
* Partial scores are accumulated over the indexed dimensions.  Pairs whose partial score
  plus the product of the remaining norms is below the threshold are dropped, and only
  the others are completed with the dimensions outside.
* Thresholds start high and are lowered for the anchors whose windows aren't full yet,
  until they are, or until nothing below can belong to them.

Anchors are taken in blocks of bounded size against all rows.  Each task returns only
its best few rows for each window, so a very common vector costs no more than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.common import bound_batches, stored

POSITIVES = 5
NEGATIVES = 3
# Negatives score between these hundredths of their positive's score.
LOWEST, HIGHEST = 50, 95
SCALE = 256
# Anchors that are compared with all rows in one pass.
ANCHORS_PER_PASS = 4096
# Dimensions that enter the index together.
GROUP = 4
# What dimensions outside the index may add to a score at most, relative to the threshold.
LEFT_OUT = 0.25
# Thresholds for positives, relative to an anchor's score with itself, from high to low.
# After the last one every row is compared.
POSITIVE_STEPS = (0.5, 0.25, 0.1)
# Thresholds for negatives, relative to the positive's score, before the lowest one allowed.
NEGATIVE_STEPS = (0.85, 0.7)


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` for every component; null if any of them is null or not finite."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class ThresholdIndex:
    """Finds the rows that score at least a threshold with each of some anchors."""

    def __init__(self, anchors: np.ndarray, thresholds: np.ndarray):
        # Dimensions that matter least to the anchors come first and are left out first.
        self.order = np.argsort((anchors**2).sum(axis=0), kind="stable")
        self.anchors, self.thresholds = anchors[:, self.order], thresholds
        self.edges = [*range(0, anchors.shape[1], GROUP), anchors.shape[1]]
        self.norms = self._leading_norms(self.anchors)
        with np.errstate(divide="ignore", invalid="ignore"):
            reach = np.where(thresholds[:, None] > 0, self.norms / (LEFT_OUT * thresholds[:, None]), np.inf)
        # The largest norm of any anchor before each edge, in units of what may be left out.
        self.reach = reach.max(axis=0)

    def _leading_norms(self, rows: np.ndarray) -> np.ndarray:
        """Norms of all dimensions before each edge, a little widened against rounding."""
        squares = np.concatenate([np.zeros((len(rows), 1)), np.cumsum(rows**2, axis=1)], axis=1)
        return np.sqrt(squares[:, self.edges]) * (1 + 1e-9)

    def pairs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of every pair that scores at least the anchor's threshold."""
        rows = rows[:, self.order]
        norms = self._leading_norms(rows)
        # Groups of each row outside the index; the first edge leaves nothing out.
        outside = (norms[:, 1:-1] * self.reach[1:-1] < 1).sum(axis=1)
        out = []
        for left in np.unique(outside):
            members = np.flatnonzero(outside == left)
            cut = self.edges[left]
            partial = self.anchors[:, cut:] @ rows[members, cut:].T
            # The product of the norms left bounds what the dimensions outside can add.
            needed = self.thresholds - self.norms[:, left] * norms[members, left].max()
            a, r = np.nonzero(partial >= needed[:, None])
            scores = partial[a, r]
            if cut:
                scores += np.einsum("ij,ij->i", self.anchors[a, :cut], rows[members[r], :cut])
                enough = scores >= self.thresholds[a]
                a, r, scores = a[enough], r[enough], scores[enough]
            out.append((a, members[r], scores.astype(np.int64)))
        return tuple(np.concatenate(parts) for parts in zip(*out))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; missing dimensions count as 0."""
    out = np.zeros((len(vectors), width))
    sizes = vectors.map(len).to_numpy()
    if (sizes == width).all():
        out[:] = np.concatenate(vectors.to_list()).reshape(-1, width)
    else:
        for k, vector in enumerate(vectors):
            out[k, : len(vector)] = vector[:width]
    return out


def _first_of_each(found: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The rows with the highest scores of each window, ties by id."""
    ordered = found.iloc[np.lexsort((found["id"], -found["score"], found["window"]))]
    return ordered[ordered.groupby("window").cumcount() < keep]


def _threshold_join(rows: DataFrame, anchors: np.ndarray, thresholds: np.ndarray, keep: int, select: Callable) -> DataFrame:
    """``window``, ``id``, ``score``: the best ``keep`` rows of each window.

    ``select`` names the windows of pairs that reach the anchor's threshold: it takes
    the anchors, the rows' ids and labels, and the scores of such pairs, and returns
    arrays of windows and of the pairs' places.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, thresholds))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, thresholds = shared.value
        index = ThresholdIndex(anchors, thresholds)
        best = pd.DataFrame({c: np.empty(0, dtype=np.int64) for c in ("window", "id", "score")})
        for batch in batches:
            if len(batch):
                a, r, scores = index.pairs(_matrix(batch["vector"], anchors.shape[1]))
                ids, labels = batch["vec_id"].to_numpy()[r], batch["label"].to_numpy()[r]
                window, pair = select(a, ids, labels, scores)
                new = pd.DataFrame({"window": window, "id": ids[pair], "score": scores[pair]})
                best = _first_of_each(pd.concat([best, new]), keep)
        yield best

    found = rows.select("vec_id", "label", "vector").mapInPandas(join, "window long, id long, score long")
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def _positives(rows: DataFrame, names: np.ndarray, labels: np.ndarray, anchors: np.ndarray, keep: int) -> list[tuple[int, int, int]]:
    """Anchor (its place), id and score of the nearest rows of each anchor's label."""
    itself = (anchors**2).sum(axis=1)
    waiting, out = np.arange(len(anchors)), []
    for step in (*POSITIVE_STEPS, None):
        thresholds = itself[waiting] * step if step else np.full(len(waiting), -np.inf)
        own, tags = names[waiting], labels[waiting]

        def same_label(a, ids, labels, scores, own=own, tags=tags):
            pair = np.flatnonzero((labels == tags[a]) & (ids != own[a]))
            return a[pair], pair

        found = _threshold_join(rows, anchors[waiting], thresholds, keep, same_label).collect()
        counts = np.bincount([r["window"] for r in found], minlength=len(waiting))
        full = (counts == keep) | (step is None)
        out += [(int(waiting[r["window"]]), r["id"], r["score"]) for r in found if full[r["window"]]]
        waiting = waiting[~full]
        if not len(waiting):
            break
    return out


def _negatives(
    rows: DataFrame, names: np.ndarray, labels: np.ndarray, anchors: np.ndarray, positives: list[tuple[int, int, int]],
    keep: int, lowest: int, highest: int,
) -> list[DataFrame]:
    """The result rows of each positive's window, in one table for each threshold."""
    # Below a score of 0 the window's upper end is under its lower one.
    waiting, out = [p for p in positives if p[2] >= 0], []
    for step in (*NEGATIVE_STEPS, lowest / 100):
        if not waiting:
            break
        of, scores_of = np.array([p[0] for p in waiting]), np.array([p[2] for p in waiting], dtype=np.int64)
        used, place = np.unique(of, return_inverse=True)
        thresholds = np.full(len(used), np.inf)
        np.minimum.at(thresholds, place, np.floor(scores_of * max(step, lowest / 100)))
        # The windows of each anchor, in as many columns as the most that one has.
        order = np.argsort(place, kind="stable")
        column = np.arange(len(order)) - np.searchsorted(place[order], place[order])
        windows = np.full((len(used), column.max() + 1), -1)
        windows[place[order], column] = order
        tags = labels[used]

        def other_label(a, ids, labels, scores, windows=windows, tags=tags, scores_of=scores_of):
            other = np.flatnonzero(labels != tags[a])
            found = []
            for k in range(windows.shape[1]):
                window = windows[a[other], k]
                near = scores_of[window]
                inside = (window >= 0) & (lowest * near <= 100 * scores[other]) & (100 * scores[other] <= highest * near)
                found.append((window[inside], other[inside]))
            return tuple(np.concatenate(x) for x in zip(*found))

        found = stored(_threshold_join(rows, anchors[used], thresholds, keep, other_label), "near-negatives")
        last = step <= lowest / 100
        counts = {} if last else {r["window"]: r["count"] for r in found.groupBy("window").count().collect()}
        # A window that isn't full may hold lower scores than this threshold.
        full = [last or counts.get(k, 0) == keep for k in range(len(waiting))]
        done = [(k, int(names[a]), p, s) for k, (a, p, s) in enumerate(waiting) if full[k]]
        if done:
            known = rows.sparkSession.createDataFrame(done, "window long, anchor_id long, positive_id long, positive_score long")
            out.append(
                found.join(known, "window").select(
                    "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
                )
            )
        waiting = [w for w, ok in zip(waiting, full) if not ok]
    return out


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    anchors_per_pass: int = ANCHORS_PER_PASS,
) -> DataFrame:
    """For each anchor and each of its nearest ``positives`` rows of the same label, the
    first ``negatives`` rows of other labels that score between ``lowest`` and
    ``highest`` hundredths of the positive's score: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``; ``is_anchor``
    chooses anchors by its columns.  Scores are inner products of the components in
    whole 256ths, exact while they stay below 2^53; higher ones come first, ties by
    ``vec_id``.  Rows with a null in ``vec_id``, ``label`` or the vector, or with a
    component that isn't finite, take no part.  Dimensions that a shorter vector lacks
    count as 0.  Rows that share an anchor's ``vec_id`` are never its positives; other
    repeated rows count one by one.  Positives below a score of 0 have no negatives.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        whole_numbers(F.col("embedding")).alias("vector"), is_anchor.alias("is_anchor"),
    )
    rows = stored(rows.filter("vec_id is not null and label is not null and vector is not null"), "whole-vectors")
    parts = []
    chosen = rows.filter("is_anchor").select("vec_id", "label", "vector").toLocalIterator()
    while block := list(islice(chosen, anchors_per_pass)):
        names, labels = (np.array([r[k] for r in block], dtype=np.int64) for k in (0, 1))
        width = max(1, max(len(r["vector"]) for r in block))
        anchors = _matrix(pd.Series([r["vector"] for r in block]), width)
        near = _positives(rows, names, labels, anchors, positives)
        parts += _negatives(rows, names, labels, anchors, near, negatives, lowest, highest)
    if not parts:
        columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], columns)
    return reduce(DataFrame.unionByName, parts)
