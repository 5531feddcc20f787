"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's bytes.
Each filter's highest response in the window (max pooling) feeds a softmax over
the languages.  The network is trained in numpy on a bounded sample of labelled
documents; prediction runs over every window of every text, in batches.

A filter's response to a window position is a sum of one weight per byte, so
convolution is table look-up; weights of neighbouring bytes are added up
beforehand into one table over byte pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.common import bound_batches, free_names, read_documents

WIDTHS = (2, 3, 4)
FILTERS = 8
LENGTH = 256
# The labelled sample: documents of each language, and passages of each, one window long.
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_PASSAGES = 4
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
# Letters in lower case and non-ASCII bytes; anything else is a gap between words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def windows_of(text: str) -> np.ndarray:
    """The text's bytes in rows of ``LENGTH``, runs of gaps shortened to one space."""
    words = b" ".join(text.encode("utf-8", "replace").translate(_FOLD).split())
    rows = max(1, -(-len(words) // LENGTH))
    return np.frombuffer(words.ljust(rows * LENGTH), dtype=np.uint8).reshape(rows, LENGTH)


class ByteNetwork:
    """Multi-width byte filters, max pooling and softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def tables(self) -> list[list[np.ndarray]]:
        """For each width, the weights of its byte pairs and, if odd, of its last byte."""
        out = []
        for width, weights in zip(WIDTHS, self.filters):
            pairs = [(weights[j][:, None] + weights[j + 1][None]).reshape(-1, FILTERS) for j in range(0, width - 1, 2)]
            out.append(pairs + [weights[-1]] * (width % 2))
        return out

    @staticmethod
    def _responses(windows: np.ndarray, tables: list[list[np.ndarray]]) -> Iterator[np.ndarray]:
        """For each width, every filter's response at every position."""
        x = windows.astype(np.intp)
        pairs = x[:, :-1] * 256 + x[:, 1:]
        for width, parts in zip(WIDTHS, tables):
            last = LENGTH - width + 1
            total = np.take(parts[0], pairs[:, :last], axis=0)
            for j, table in enumerate(parts[1:], 1):
                total += np.take(table, (pairs if len(table) > 256 else x)[:, 2 * j : 2 * j + last], axis=0)
            yield total

    def _head(self, pooled: np.ndarray) -> np.ndarray:
        """Log-probabilities of the languages from the pooled responses."""
        hidden = np.tanh(pooled)
        scores = hidden @ self.out[:-1] + self.out[-1]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def log_probabilities(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        return self._head(np.concatenate([r.max(axis=1) for r in self._responses(windows, tables)], axis=1))

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 4, batch: int = 128, rate: float = 0.01):
        """Adam on the cross-entropy; gradients pass through the pooled maxima only."""
        rng = np.random.default_rng(1)
        params = [*self.filters, self.out]
        first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                x = windows[rows]
                peaks, pooled = [], []
                for response in self._responses(x, self.tables()):
                    peak = response.argmax(axis=1)
                    peaks.append(peak)
                    pooled.append(np.take_along_axis(response, peak[:, None], axis=1)[:, 0])
                pooled = np.concatenate(pooled, axis=1)
                hidden = np.tanh(pooled)
                error = np.exp(self._head(pooled))
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.out[:-1].T) * (1 - hidden**2)
                grads = []
                for k, (width, peak) in enumerate(zip(WIDTHS, peaks)):
                    grad = np.zeros_like(self.filters[k])
                    part = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(width):
                        byte = np.take_along_axis(x, peak + j, axis=1)
                        np.add.at(grad[j], (byte, np.arange(FILTERS)[None]), part)
                    grads.append(grad)
                grads.append(np.concatenate([hidden.T @ error, error.sum(axis=0, keepdims=True)]))
                step += 1
                for p, g, m, v in zip(params, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def predict(self, texts: Iterable[str | None], batch: int = 256) -> list[tuple[str, float]]:
        """Each text's language and its probability, from the mean over all its windows."""
        tables = self.tables()
        judged = [bool(self.languages and t and _LETTER.search(t)) for t in texts]
        cut = [windows_of(t) for t, ok in zip(texts, judged) if ok]
        if not cut:
            return [(UNKNOWN, 0.0)] * len(judged)
        windows = np.concatenate(cut)
        scores = np.concatenate([self.log_probabilities(windows[at : at + batch], tables) for at in range(0, len(windows), batch)])
        sizes = np.array([len(w) for w in cut])
        means = np.add.reduceat(scores.astype(float), np.cumsum(sizes) - sizes) / sizes[:, None]
        chances = np.exp(means - means.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        best = iter(zip(chances.argmax(axis=1), chances.max(axis=1)))
        return [(self.languages[(found := next(best))[0]], min(1.0, float(found[1]))) if ok else (UNKNOWN, 0.0) for ok in judged]


def train_network(
    labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, passages: int = SAMPLE_PASSAGES
) -> ByteNetwork:
    """Fit a network to rows of ``text`` and ``lang``.

    Uses at most ``per_language`` rows of each language and ``passages`` from anywhere
    in each text, both chosen by hash; short texts are used whole.  Rows without a language or
    text are ignored; without any labelled row every prediction is ``und``.
    """
    part = labelled.filter("lang is not null and length(text) > 0")
    draw = F.pmod(F.xxhash64(*part.columns), F.lit(1_000_000)) / 1_000_000
    # Thinned to about twice the sample before any shuffle, so that no task gets a whole
    # language.  The sizes are one row for each language.
    sizes = F.broadcast(part.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")))
    places = F.length("text") - LENGTH + 1
    drawn = [F.substring("text", (F.pmod(F.xxhash64("text", F.lit(k)), places) + 1).cast("int"), F.lit(LENGTH)) for k in range(passages)]
    text = F.when(F.length("text") <= passages * LENGTH, F.col("text")).otherwise(F.concat_ws(" ", *drawn))
    thinned = (
        part.select("lang", text.alias("text"), draw.alias("draw"))
        .join(sizes, "lang")
        .filter(F.col("draw") * F.col("rows") < 2 * per_language)
    )
    order = Window.partitionBy("lang").orderBy("draw", "text")
    rows = thinned.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language).collect()
    rows = sorted((r["lang"], r["text"]) for r in rows if _LETTER.search(r["text"]))
    languages = sorted({lang for lang, _ in rows})
    network = ByteNetwork(languages)
    if rows:
        cut = [windows_of(text) for _, text in rows]
        labels = np.repeat([languages.index(lang) for lang, _ in rows], [len(w) for w in cut])
        network.train(np.concatenate(cut), labels)
    return network


def identify(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), judged from ``text`` alone.

    Null texts and texts without a letter get ``und`` and 0.  Existing columns
    of these names are replaced.
    """
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(network)
    found, = free_names(documents, "found")

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.predict(texts), columns=["lang", "score"])

    return (
        documents.withColumn(found, predict("text"))
        .withColumn("lang_pred", F.col(f"{found}.lang"))
        .withColumn("score", F.col(f"{found}.score"))
        .drop(found)
    )


def fold_of(key: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; one fold in five is never learned from."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = fold_of("doc_id", 5) == 0
    network = train_network(documents.filter(~held_out))
    return identify(documents.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
