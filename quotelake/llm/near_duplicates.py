"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles.  In each of many independent trees a
document walks down a path of *selected minwise tokens*: similar sets choose the
same token at each step with a probability equal to their similarity.  Documents
that meet in a small node are compared exhaustively.  A node that stays large is
branched by further tokens and each member is compared with the node's hub, the
member that shares its nodes with most others; in a large group of copies that is
the text closest to all of them.  Enough trees bring the recall at the threshold
close to one, and every link is confirmed on the full sets.

One hub does not reach every member of a group without a clean original.  Large nodes
whose members are still apart are therefore taken up again, some trees at a time: each
member outside its node's largest component meets other members, drawn anew in every
round, until a round adds no link.  A round's comparisons stay a fixed multiple of the
nodes' members, and they join most of what belongs together.  Members still apart then
meet all others of their nodes, so no link within a node is lost.

Documents with equal sets are joined beforehand and take part once, so groups of
copies of any size cost one node.  Linked documents form components, found by
passing on the smallest id along links.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import bound_batches, packed, read_documents, rows_of, stored, unpacked

SIMILARITY = 0.8
TREES = 32
# Minwise tokens on a path where its nodes are looked at.
DEPTHS = (5, 8, 12)
# Independent minwise choices that the trees draw their steps from.
CHOICES = 100
# Members up to which a node is compared exhaustively.
SMALL_NODE = 12
# Large nodes with members still apart: trees of a round, and comparisons of a round in
# each node for every member that it has.
TREES_PER_ROUND = 8
COMPARISONS = 4
# Members of a large node that one task compares.
SLICE = 2000
# Parts in which members meet the full set of their hub.
HUB_PARTS = 32

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(0, 2**31, CHOICES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ADDENDS = _RNG.integers(0, 2**32, CHOICES, dtype=np.uint32)
_STEPS = np.stack([_RNG.permutation(CHOICES)[: DEPTHS[-1]] for _ in range(TREES)])
_MIX = _RNG.integers(0, 2**62, (TREES, DEPTHS[-1]), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``size`` words.

    Fewer words count as one shingle; no words give an empty set.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], dtype=np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    last = len(words) - size + 1
    out = codes[:last].copy()
    for k in range(1, size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        out += codes[k : k + last]
    return np.unique(out)


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The set's smallest hash under each of the independent choices."""
    low = (shingles >> np.uint64(32)).astype(np.uint32) ^ shingles.astype(np.uint32)
    best = np.full(CHOICES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(best, (low[at : at + 4096, None] * _FACTORS + _ADDENDS).min(axis=0), out=best)
    return best


def paths_of(signatures: np.ndarray) -> np.ndarray:
    """Keys of the nodes passed: one row per document, tree by tree, shallow to deep."""
    steps = (signatures[:, _STEPS].astype(np.uint64) + np.uint64(1)) * _MIX
    keys = np.cumsum(steps ^ (steps >> np.uint64(31)), axis=2, dtype=np.uint64)[:, :, [d - 1 for d in DEPTHS]]
    keys *= np.uint64(0xD6E8FEB86659FD93)
    return (keys ^ (keys >> np.uint64(32))).reshape(len(signatures), -1).view(np.int64)


def _describe(texts: Column, size: int) -> Column:
    @F.pandas_udf("n long, same binary, paths array<long>, sketch array<byte>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, size) for t in texts]
        chosen = np.stack([minwise(s) for s in sets])
        paths = paths_of(chosen)
        return pd.DataFrame(
            {
                "n": [len(s) for s in sets],
                "same": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "paths": [p if len(s) else None for s, p in zip(sets, paths)],
                "sketch": list(chosen.astype(np.uint8).view(np.int8)),
            }
        )

    return describe(texts)


def _pairs(members: DataFrame) -> DataFrame:
    """All pairs of ids within each bounded array ``ids``."""
    ids = F.array_sort("ids")
    others = F.transform(ids, lambda x, i: F.struct(x.alias("a"), F.slice(ids, i + 2, SMALL_NODE).alias("rest")))
    return (
        members.select(F.explode(others).alias("x"))
        .select(F.col("x.a").alias("a"), F.explode("x.rest").alias("b"))
        .filter("a < b")
    )


def _candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs ``a < b`` that met in a small node or share a large one with its hub,
    and the members of the large nodes nearest the root: ``tree``, ``node``, ``id``, ``met``."""
    levels = [f"node{k}" for k in range(len(DEPTHS))]
    tree = F.posexplode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    rows = texts.select("id", "paths", tree.alias("t", "tree")).select(
        "id", "tree", *(F.get("paths", F.col("t") * len(DEPTHS) + k).alias(c) for k, c in enumerate(levels))
    )
    found = []
    for k, node in enumerate(levels):
        sizes = rows.groupBy(node).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        shared = stored(rows.join(sizes, node), "shared-nodes")
        small = shared.filter(F.col("size") <= SMALL_NODE).groupBy(node).agg(F.collect_set("id").alias("ids"))
        found.append(_pairs(small))
        rows = shared.filter(F.col("size") > SMALL_NODE)
        if k == 0:
            # How often a document meets others estimates its similarity to all of them.
            rows = stored(rows.join(rows.groupBy("id").agg(F.sum("size").alias("met")), "id"), "large-nodes")
            large = rows.select("tree", F.col(node).alias("node"), "id", "met")
        rows = rows.drop("size")
        hubs = rows.groupBy(node).agg(F.max(F.struct("met", "id")).id.alias("hub"))
        found.append(
            rows.select(node, "id")
            .join(hubs, node)
            .filter("id <> hub")
            .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        )
    return reduce(DataFrame.unionByName, found).distinct(), large


def _plausible(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs without those whose sketches differ so much that a link is out of the question.

    The share of equal minwise choices estimates the similarity with a standard
    error of 0.05 at most; pairs more than five errors short are dropped.
    """
    sketches = texts.select("id", "sketch")
    both = pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
    equal = F.size(F.filter(F.zip_with("sketch_a", "sketch_b", lambda x, y: x == y), lambda same: same))
    error = (similarity * (1 - similarity) / CHOICES) ** 0.5
    return both.filter(equal >= CHOICES * (similarity - 5 * error)).select("a", "b")


def _full_sets(texts: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id``, ``set``: the full shingle sets of the given documents."""

    @F.pandas_udf("array<long>")
    def full_set(values: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, size).view(np.int64) for t in values], dtype=object)

    return stored(rows_of(texts, ids.distinct()).select("id", full_set("text").alias("set")), "shingle-sets")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    sets = _full_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")), size)
    both = pairs.join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b").join(
        sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a"
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.filter(common * 100 >= union * round(similarity * 100)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``id``, ``component``: the smallest id reachable, for every id in the links ``a``, ``b``.

    Each round takes the smallest label among neighbours, then the label's own
    label, so long chains shorten by half or more.
    """
    edges = stored(links.union(links.select("b", "a")).toDF("id", "other").distinct(), "links")
    labels = stored(
        edges.groupBy("id").agg(F.min("other").alias("other")).select("id", F.least("id", "other").alias("component")),
        "components",
    )
    while True:
        near = (
            edges.join(labels.select(F.col("id").alias("other"), "component"), "other")
            .select("id", "component")
            .union(labels)
            .groupBy("id")
            .agg(F.min("component").alias("label"))
        )
        parents = labels.select(F.col("id").alias("label"), F.col("component").alias("parent"))
        closer = near.join(parents, "label", "left").select(
            "id", F.least("label", F.coalesce("parent", "label")).alias("component")
        )
        update = stored(closer, "components")
        settled = update.exceptAll(labels).isEmpty()
        labels = update
        if settled:
            return labels


def _mixed_nodes(large: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the large nodes that hold several components, with their ``component``,
    and their node's ``largest`` one, ``size``, members ``apart`` from it and ``hub``."""
    placed = large.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = placed.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("met", "id")).alias("nearest"))
    nodes = parts.groupBy("node").agg(
        F.max(F.struct("n", "component")).component.alias("largest"), F.sum("n").alias("size"),
        (F.sum("n") - F.max("n")).alias("apart"), F.max("nearest").id.alias("hub"),
    )
    return placed.join(nodes.filter("apart > 0"), "node")


def _links_between(members: DataFrame, sets: DataFrame, turn: int | None, similarity: float) -> DataFrame:
    """``a``, ``b``: components with a link between members that meet in this round.

    Every member outside its node's largest component meets members drawn by a hash:
    so many that a node has ``COMPARISONS`` for each of its members.  Without a ``turn``
    it meets all members of its node.  Members of a node
    are much alike, so each full set is first reduced to its difference from the hub's.
    Two such differences give the exact similarity, right where the members meet.
    """
    # One hub may lead many large nodes; its set is copied to a few parts of their members.
    members = members.withColumn("part", F.pmod(F.xxhash64("id", "node"), F.lit(HUB_PARTS)))
    hubs = members.select("hub", "part").distinct().join(sets.toDF("hub", "hub_set"), "hub")
    reduced = members.join(sets, "id").join(hubs, ["hub", "part"]).select(
        "node", "id", "component", "largest", "size", "apart", F.size("set").alias("n"),
        F.concat(F.array_except("set", "hub_set"), F.array_except("hub_set", "set")).alias("unlike"),
    )
    reduced = stored(reduced, "set-differences")
    drawn = reduced
    if turn is not None:
        draw = F.pmod(F.xxhash64("id", "node", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)
        drawn = reduced.filter(draw * F.col("apart") < COMPARISONS)
    slices = F.ceil(F.col("size") / SLICE).cast("int")
    apart = reduced.filter("component <> largest").withColumn("slice", F.pmod(F.xxhash64("id"), slices).cast("int"))
    # Each slice of a very large node meets the same members, in a task of its own.
    met = drawn.select(
        "node", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"),
        F.col("component").alias("its"), F.col("n").alias("its_n"), F.col("unlike").alias("its_unlike"),
    )
    total = F.col("n") + F.col("its_n")

    def similar(different: Column) -> Column:
        # Twice the intersection and twice the union.
        return (total - different) * 100 >= (total + different) * round(similarity * 100)

    different = F.size("unlike") + F.size("its_unlike") - 2 * F.size(F.array_intersect("unlike", "its_unlike"))
    # Two sets differ by no less than their distances from the hub do; that is cheap to tell.
    possible = similar(F.abs(F.size("unlike") - F.size("its_unlike")))
    apart_from_it = F.col("component") != F.col("its")
    found = apart.join(met, ["node", "slice"]).filter(apart_from_it & possible & similar(different))
    return found.select(F.col("component").alias("a"), F.col("its").alias("b")).distinct()


def _merged(labels: DataFrame, between: DataFrame) -> DataFrame:
    """``labels`` after joining the components that the links ``between`` connect."""
    merged = components(between)
    moved = labels.join(merged.toDF("component", "now"), "component", "left").select("id", F.coalesce("now", "component").alias("component"))
    # Documents that had no link until now have a component of their own name.
    return stored(moved.unionByName(merged.join(labels, "id", "left_anti")), "components")


def _joined_in_large_nodes(labels: DataFrame, large: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """``labels`` (``id``, ``component``) after comparing what is still apart in large nodes."""
    large = stored(_mixed_nodes(large, labels).select("tree", "node", "id", "met"), "mixed-nodes")
    if large.isEmpty():
        return labels
    sets = _full_sets(texts, large.select("id"), size)
    for turn in count():
        trees = [(turn * TREES_PER_ROUND + k) % TREES for k in range(TREES_PER_ROUND)]
        members = _mixed_nodes(large.filter(F.col("tree").isin(trees)), labels)
        between = stored(_links_between(members, sets, turn, similarity), "late-links")
        if between.isEmpty():
            break
        labels = _merged(labels, between)
    # All that is left is compared; components without a link by now have none in any node.
    between = stored(_links_between(_mixed_nodes(large, labels), sets, None, similarity), "last-links")
    return labels if between.isEmpty() else _merged(labels, between)


def find_near_duplicates(documents: DataFrame, shingle: int = 5, similarity: float = SIMILARITY) -> DataFrame:
    """For every document, ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that a chain of links reaches.

    Two documents are linked if their sets of ``shingle``-word shingles have at
    least this Jaccard similarity.  Null texts and texts without words are linked
    with nothing.  Rows that share a ``doc_id`` count as one document.
    """
    bound_batches(documents.sparkSession)
    described = documents.select("doc_id", _describe(F.col("text"), shingle).alias("x")).select("doc_id", "x.*")
    described = stored(described, "minwise-paths")
    groups = stored(
        described.filter("same is not null").groupBy("same").agg(F.min("doc_id").alias("id")), "equal-sets"
    )
    first = groups.select("id", F.col("same").alias("own"))
    # One row for each distinct set: that of its first document.
    chosen = described.join(first, (F.col("doc_id") == F.col("id")) & (F.col("same") == F.col("own"))).select("id", "paths", "sketch")
    met, large = _candidates(chosen)
    pairs = stored(_plausible(met, chosen, similarity), "near-pairs")
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    linked = components(_confirmed(pairs, texts, shingle, similarity))
    linked = _joined_in_large_nodes(linked, large, texts, shingle, similarity)
    labels = groups.join(linked, "id", "left").select("same", F.coalesce("component", "id").alias("component_id"))
    result = described.select("doc_id", F.col("n").alias("n_shingles"), "same").join(labels, "same", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all near-duplicate documents by pairs of words; the first of each group is kept."""
    found = find_near_duplicates(read_documents(spark, tables_dir), shingle=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without all but the first of every group of near duplicates."""
    own, original = packed(documents, "doc_id", "text")
    extra = find_near_duplicates(own).filter(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = own.join(extra.select("doc_id").distinct(), "doc_id", "left_anti")
    return unpacked(kept, original, documents.columns)
