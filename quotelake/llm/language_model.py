"""Scoring documents with a log-bilinear language model.

Every frequent word of the corpus has vectors of its own: one for each of the two
places before a token, and one as the token to predict.  The vectors of the two words
before a token add up and are multiplied with the vector of each word that may
follow.  Only words too rare for this share a vector, by their last two bytes; such
a word then gets its share of the training tokens with that ending.

The model learns from the whole training corpus by noise-contrastive estimation.
Every task trains on its own texts, and the vectors are averaged after each round.
The chances of a token add up to one: the sum over all words that may follow is the
product of two matrices of exponentials, computed once for all pairs of words before it.

The vocabulary grows with the cube root of the training tokens, up to the frequent words
that travel to every task; documents' other words are joined with the full table of counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import bound_batches, packed, read_documents, stored

# The end of a document is a token like any other; no word is empty.
END = b""
# Words with vectors of their own, for each cube root of the training tokens.
WORDS_PER_ROOT = 16
# Of these, the most frequent also have vectors of their own as words before a token.
CONTEXT_WORDS = 1500
ENDINGS = 255
FREQUENT_WORDS = 100_000
# Distinct words that a task holds before it passes on their counts.
HELD_WORDS = 400_000
# Each round trains on its share of the documents; smaller corpora than this are read repeatedly.
ROUNDS = 4
FEW_TOKENS = 4_000_000
MOST_REPEATS = 10

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def tokens_of(text: str | None) -> list[bytes]:
    """Words between white space, ASCII letters in lower case, then the end."""
    return [*(text or "").encode("utf-8", "replace").translate(_LOWER).split(), END]


class Vocabulary:
    """Numbers for words: each frequent word its own, then one for each ending, then one for all others."""

    def __init__(self, words: list[bytes], endings: list[bytes], context_words: int = CONTEXT_WORDS):
        self.words = {w: i for i, w in enumerate([END, *(w for w in words if w != END)])}
        self.endings = {e: i for i, e in enumerate(endings, len(self.words))}
        self.rest = len(self.words) + len(self.endings)
        self.size = self.rest + 1
        # As words before a token, less frequent ones are known by their ending too.
        known = min(context_words, len(self.words))
        by_ending = [self.endings.get(w[-2:], self.rest) for w in list(self.words)[known:]]
        shared = np.array([*by_ending, *range(len(self.words), self.size)], dtype=np.int64)
        self.context = np.concatenate([np.arange(known), shared - len(self.words) + known])
        self.contexts = known + len(self.endings) + 1

    def of(self, tokens: Iterable[bytes]) -> np.ndarray:
        own, ending, rest = self.words.get, self.endings.get, self.rest
        return np.array([c if (c := own(w)) is not None else ending(w[-2:], rest) for w in tokens], dtype=np.int64)

    def places(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The contexts two and one before each token; texts begin after two ends."""
        before = np.concatenate([[0, 0], self.context[found]])
        return before[:-2], before[1:-1]


class LogBilinearModel:
    """Predicts a token from the two before it.

    ``vectors`` has a row for each context two places before, one place before, and for
    each token to predict.  The last component is 1 in a sum of two contexts, and the
    token's own weight.
    """

    def __init__(self, contexts: int, frequencies: np.ndarray, width: int = 16, seed: int = 3):
        self.contexts = contexts
        self.frequencies = (frequencies + 0.5) / (frequencies + 0.5).sum()
        rows = 2 * contexts + len(frequencies)
        self.vectors = np.random.default_rng(seed).normal(0, 0.1, (rows, width + 1)).astype(np.float32)
        self.vectors[: 2 * contexts, -1] = 0.5
        self.vectors[2 * contexts :, -1] = np.log(self.frequencies)

    def train(
        self, first: np.ndarray, second: np.ndarray, found: np.ndarray, squares: np.ndarray,
        rng: np.random.Generator, rate: float, batch: int = 1024, noise: int = 64,
    ) -> None:
        """Noise-contrastive estimation: tell each token from ``noise`` draws of the overall frequencies.

        The tokens of a batch share their draws.  ``squares`` holds each row's squared
        gradients so far, which shorten its steps.
        """
        begin = 2 * self.contexts
        drawn = np.cumsum(self.frequencies)
        offset = np.log(noise * self.frequencies).astype(np.float32)
        order = rng.permutation(len(found))
        for at in range(0, len(order), batch):
            part = order[at : at + batch]
            a, b, w = first[part], second[part] + self.contexts, found[part]
            other = np.minimum(np.searchsorted(drawn, rng.random(noise)), len(drawn) - 1)
            hidden = self.vectors[a] + self.vectors[b]
            true, false = self.vectors[begin + w], self.vectors[begin + other]
            missed = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, true) - offset[w]))[:, None]
            fooled = 1 / (1 + np.exp(offset[other] - hidden @ false.T))
            back = missed * true - fooled @ false
            back[:, -1] = 0
            rows = np.concatenate([a, b, begin + w, begin + other])
            steps = np.concatenate([back, back, missed * hidden, -(fooled.T @ hidden)])
            rows, place = np.unique(rows, return_inverse=True)
            cells = (place[:, None] * steps.shape[1] + np.arange(steps.shape[1])).ravel()
            steps = np.bincount(cells, steps.ravel()).reshape(len(rows), -1).astype(np.float32)
            squares[rows] += (steps * steps).mean(axis=1)
            self.vectors[rows] += rate * steps / np.sqrt(squares[rows])[:, None]

    def log_sums(self, block: int = 4096) -> np.ndarray:
        """For each pair of contexts, the logarithm of the sum over all tokens that may follow."""
        n = self.contexts
        first, second, target = self.vectors[:n], self.vectors[n : 2 * n], self.vectors[2 * n :]
        most = [np.full(n, -np.inf, np.float32) for _ in range(2)]
        blocks = [target[i : i + block].T for i in range(0, len(target), block)]
        for t in blocks:
            most = [np.maximum(m, (side @ t).max(axis=1)) for m, side in zip(most, (first, second))]
        sums = np.zeros((n, n))
        for t in blocks:
            sums += np.exp(first @ t - most[0][:, None]) @ np.exp(second @ t - most[1][:, None]).T
        return (np.log(np.maximum(sums, 1e-300)) + most[0][:, None] + most[1][None]).astype(np.float32)

    def log_chances(self, first: np.ndarray, second: np.ndarray, found: np.ndarray, log_sums: np.ndarray) -> np.ndarray:
        """The logarithm of each token's chance after its contexts."""
        hidden = self.vectors[first] + self.vectors[second + self.contexts]
        return np.einsum("ij,ij->i", hidden, self.vectors[found + 2 * self.contexts]) - log_sums[first, second]


def count_words(documents: DataFrame, training: Column) -> DataFrame:
    """``word``, ``n_train`` and ``n_all`` over whole texts, the end token included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = (Counter(), Counter())

        def rows() -> pd.DataFrame:
            other, train = held
            words = list(train.keys() | other.keys())
            learned = [train[w] for w in words]
            return pd.DataFrame({"word": words, "n_train": learned, "n_all": [n + other[w] for n, w in zip(learned, words)]})

        for batch in batches:
            for text, learn in zip(batch["text"], batch["learn"]):
                held[bool(learn)].update(tokens_of(text))
                if len(held[0]) + len(held[1]) > HELD_WORDS:
                    yield rows()
                    held = (Counter(), Counter())
        yield rows()

    texts = documents.select("text", F.coalesce(training, F.lit(False)).alias("learn"))
    counted = texts.mapInPandas(count, "word binary, n_train long, n_all long")
    return counted.groupBy("word").agg(F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all"))


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> dict[bytes, int]:
    """The training counts of the most frequent words, at most ``most`` of them.

    Words are taken by steps of frequency, so that none needs to be sorted.
    """
    step = F.floor(8 * F.log2("n_all"))
    sizes = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("step")).collect()
    total, last = 0, None
    for r in sizes:
        total += r["n"]
        if total > most:
            break
        last = r["step"]
    if last is None:
        return {}
    table = counts.filter(step >= last).select("word", "n_train").toArrow()
    return dict(zip(table["word"].to_pylist(), table["n_train"].to_pylist()))


def choose_vocabulary(counts: DataFrame, frequent: dict[bytes, int]) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary, and for each of its numbers the training tokens and the distinct words."""
    # There are at most 65,793 endings of up to two bytes.
    totals = (
        counts.filter("n_train > 0")
        .groupBy(F.substring("word", -2, 2).alias("ending"))
        .agg(F.sum("n_train").alias("n"), F.count(F.lit(1)).alias("v"))
        .collect()
    )
    left = {bytes(r["ending"]): np.array([r["n"], r["v"]]) for r in totals}
    size = math.ceil(WORDS_PER_ROOT * sum(int(x[0]) for x in left.values()) ** (1 / 3))
    ends = left.pop(END, np.zeros(2))
    words = sorted((w for w, n in frequent.items() if n and w != END), key=lambda w: (-frequent[w], w))[:size]
    for w in words:
        left[w[-2:]] -= [frequent[w], 1]
    endings = sorted((e for e in left if left[e][1]), key=lambda e: (-left[e][0], e))
    vocabulary = Vocabulary(words, endings[:ENDINGS])
    sizes = np.zeros((2, vocabulary.size), dtype=np.int64)
    sizes[:, 0] = ends
    sizes[:, 1 : len(words) + 1] = [frequent[w] for w in words], [1] * len(words)
    for e in endings:
        sizes[:, vocabulary.endings.get(e, vocabulary.rest)] += left[e]
    return vocabulary, sizes


def train_model(texts: DataFrame, vocabulary: Vocabulary, frequencies: np.ndarray, rate: float = 0.1) -> LogBilinearModel:
    """A model that has learned from every token of ``texts``.

    Each round starts all tasks from the same vectors and averages theirs, weighted
    by how often a task has met the word.
    """
    model = LogBilinearModel(vocabulary.contexts, frequencies)
    total = int(frequencies.sum())
    if not total:
        return model
    repeats = min(MOST_REPEATS, math.ceil(FEW_TOKENS / total))
    names = [f"v{i}" for i in range(model.vectors.shape[1])]
    schema = ", ".join(["row int", "n long", *(f"{c} float" for c in names)])
    for turn in range(ROUNDS):

        def learn(batches: Iterator[pd.DataFrame], turn: int = turn, start: np.ndarray = model.vectors) -> Iterator[pd.DataFrame]:
            own = LogBilinearModel(vocabulary.contexts, frequencies)
            own.vectors = start.copy()
            squares = np.full(len(start), 1.0, dtype=np.float32)
            met = np.zeros(len(start), dtype=np.int64)
            rng = np.random.default_rng([turn, TaskContext.get().partitionId()])
            for batch in batches:
                parts = [vocabulary.of(tokens_of(text)) for text in batch["text"]]
                if not parts:
                    continue
                places = [vocabulary.places(p) for p in parts]
                first, second = (np.concatenate([p[k] for p in places]) for k in range(2))
                found = np.concatenate(parts)
                for _ in range(repeats):
                    own.train(first, second, found, squares, rng, rate)
                rows = np.concatenate([first, second + own.contexts, found + 2 * own.contexts])
                met += np.bincount(rows, minlength=len(met))
            rows = np.flatnonzero(met)
            out = pd.DataFrame(own.vectors[rows], columns=names)
            out.insert(0, "n", met[rows])
            out.insert(0, "row", rows.astype(np.int32))
            yield out

        share = texts.select("text", F.monotonically_increasing_id().alias("i")).filter(F.col("i") % ROUNDS == turn)
        mean = [(F.sum(F.col(c).cast("double") * F.col("n")) / F.sum("n")).alias(c) for c in names]
        table = share.select("text").mapInPandas(learn, schema).groupBy("row").agg(*mean).toPandas()
        vectors = model.vectors.copy()
        vectors[table["row"].to_numpy()] = table[names].to_numpy(dtype=np.float32)
        model.vectors = vectors
    return model


class Scorer:
    """What every task needs to score documents, except the counts of rare words."""

    def __init__(self, vocabulary: Vocabulary, model: LogBilinearModel, sizes: np.ndarray, frequent: dict[bytes, int]):
        self.vocabulary, self.model, self.frequent = vocabulary, model, frequent
        self.log_sums = model.log_sums()
        # A word's share is its count plus one in the tokens of its number, where others share that
        # number also in its distinct words and one unseen word.
        own = np.arange(vocabulary.size) < len(vocabulary.words)
        self.share = np.log10(sizes[0] + 1 + np.where(own, 0, sizes[1]))

    def score(self, text: str | None) -> tuple[int, int, float, float, list[bytes], list[int]]:
        """Tokens, known frequent tokens, the sum of log10(count + 1) over frequent
        tokens, the log10 chance of the vocabulary's numbers, and the rare words with counts."""
        tokens = tokens_of(text)
        found = self.vocabulary.of(tokens)
        chances = self.model.log_chances(*self.vocabulary.places(found), found, self.log_sums)
        chance = float(chances.sum(dtype=float) / math.log(10) - self.share[found].sum())
        counts = [self.frequent.get(w, -1) for w in tokens]
        known = np.array(counts)
        rare = Counter(w for w, n in zip(tokens, counts) if n < 0)
        return len(tokens), int((known > 0).sum()), float(np.log10(np.maximum(known, 0) + 1).sum()), chance, list(rare), list(rare.values())


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """``documents`` with the log10 probability of each text, learned from ``training`` rows.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one word frequencies alone) and ``score``.  Both scores
    treat all words unseen in training alike, as words with a count of 0.  Null
    and empty texts hold just the end token.  With nothing to learn from, all
    tokens are unseen.  Existing columns of these names are replaced.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    counts = stored(count_words(documents, training), "word-counts")
    frequent = frequent_words(counts)
    vocabulary, sizes = choose_vocabulary(counts, frequent)
    model = train_model(documents.filter(training), vocabulary, sizes[0])
    shared = spark.sparkContext.broadcast(Scorer(vocabulary, model, sizes, frequent))
    train_tokens, distinct = (int(x) for x in sizes.sum(axis=1))

    kind = "n_tokens long, n_known long, logs double, classes double, rare array<binary>, times array<long>"

    @F.pandas_udf(kind)
    def score(texts: pd.Series) -> pd.DataFrame:
        names = ["n_tokens", "n_known", "logs", "classes", "rare", "times"]
        return pd.DataFrame([shared.value.score(t) for t in texts], columns=names)

    own, original = packed(documents)
    text = F.col(f"{original}.text") if "text" in documents.columns else F.lit(None).cast("string")
    parts = stored(
        own.withColumn("found", score(text)).select(F.monotonically_increasing_id().alias("row"), original, "found.*"),
        "document-scores",
    )
    rare = parts.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select(
        "row", F.col("x.rare").alias("word"), F.col("x.times").alias("times")
    )
    sums = (
        rare.join(counts.filter("n_train > 0").select("word", "n_train"), "word")
        .groupBy("row")
        .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n_train") + 1)).alias("rare_logs"))
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    everything = math.log10(train_tokens + distinct + 1)
    added = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_known") + F.coalesce("rare_known", F.lit(0)),
        "train_tokens": F.lit(train_tokens).cast("long"),
        "base_score": logs - F.col("n_tokens") * everything,
        "score": logs + F.col("classes"),
    }
    kept = [F.col(f"{original}.`{c}`") for c in documents.columns if c not in added]
    return parts.join(sums, "row", "left").select(*kept, *(v.alias(k) for k, v in added.items()))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fold in seven is never learned from."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
