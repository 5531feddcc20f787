"""Byte-pair encoding with an automaton over tokens.

A BPE vocabulary lists merges in order.  Compiled, they form a deterministic
automaton whose states are the tokens last read and whose arcs are the tokens
that may follow.  It starts with the single symbols, each allowed after any
other.  A merge of ``a`` and ``b`` adds one gadget: the arc from ``a`` to ``b``
is cut, and the new token ``ab`` is entered from where ``a`` could be entered
and left as ``b`` could be left.  The one path through the automaton that
spells a word is its encoding.

A table of all arcs would hold the square of the vocabulary.  Arcs are
therefore derived from the gadgets when a word first needs them, and kept.

Only the vocabulary files' own conventions are supported that
``read_vocabulary`` names: lower-cased text, white space dropped, byte-level
symbols and a marked last symbol of each word.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import bound_batches, free_names, read_documents

WORD_END = "</w>"
# What a worker remembers: encodings of words, and arcs of the automaton.
KEPT_WORDS = 100_000
KEPT_ARCS = 300_000

_SPACE = regex.compile(r"\p{White_Space}+")
# Splits that str.split() makes and the vocabulary's own rule does not.
_CONTROL = regex.compile(r"[\x1C-\x1F]")
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where it is printable, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class TokenAutomaton:
    """The compiled merges: which token may follow which."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        self.ids = vocabulary
        self.labels = {i: token for token, i in [*vocabulary.items(), *special.items()]}
        self.special = special
        # Tokens that end a word, by their text, and for every beginning of any token the others
        # that it starts with, as lengths and ids, the longest first.
        self.ends = {token.removesuffix(WORD_END): i for token, i in vocabulary.items() if token.endswith(WORD_END)}
        self.starts: dict[str, tuple[tuple[int, int], ...]] = {"": ()}
        self.longest = 0
        for token in vocabulary:
            text = token.removesuffix(WORD_END)
            self.longest = max(self.longest, len(text))
            for end in range(1, len(text) + 1):
                start = text[:end]
                if start not in self.starts:
                    whole = vocabulary.get(start)
                    shorter = self.starts[start[:-1]]
                    self.starts[start] = shorter if whole is None else ((end, whole), *shorter)
        self.gadgets: dict[int, tuple[int, int, int]] = {}  # token: when it was made, of what
        self.cuts: dict[tuple[int, int], int] = {}  # arc: when it was cut
        for when, (a, b) in enumerate(merges):
            left, right = vocabulary[a], vocabulary[b]
            self.cuts[left, right] = when
            self.gadgets[vocabulary[a + b]] = (when, left, right)
        self.arcs: dict[tuple[int, int], bool] = {}
        self._encoder: Encoder | None = None

    def encoder(self) -> Encoder:
        if self._encoder is None:
            self._encoder = Encoder(self)
        return self._encoder

    def follows(self, state: int, token: int) -> bool:
        """Whether the finished automaton has an arc ``token`` from ``state``."""
        known = self.arcs.get((state, token))
        if known is None:
            if len(self.arcs) >= KEPT_ARCS:
                self.arcs.clear()
            known = self.arcs[state, token] = self._arc(state, token, len(self.cuts))
        return known

    def _arc(self, state: int, token: int, now: int) -> bool:
        """The same after the first ``now`` merges, traced back through the gadgets."""
        never = (-1, -1, -1)
        while self.cuts.get((state, token), now) >= now:
            made, _, right = self.gadgets.get(state, never)
            entered, left, _ = self.gadgets.get(token, never)
            if made == entered == -1:
                return True
            if made > entered:
                state, now = right, made  # left as its right part was before this merge
            else:
                token, now = left, entered + 1  # entered as its left part is after the cut
        return False

    def encode(self, word: str) -> list[int]:
        """Token ids of one word given in byte symbols, its end not yet marked.

        Longer tokens are tried first.  At most one path leads to any place in
        the word, so a place without a way on is closed for good.
        """
        size, longest, follows = len(word), self.longest, self.follows
        path: list[int] = []
        places: list[int] = []  # where the tokens of the path begin
        ways: list[Iterator[tuple[int, int]]] = []  # by place on the path: tokens not yet tried
        closed: set[int] = set()
        at = 0
        while at < size:
            if len(ways) == len(places):
                rest = word[at : at + longest]
                token = self.ends.get(rest) if at + longest >= size else None
                if token is not None and (not path or follows(path[-1], token)):
                    path.append(token)
                    return path
                ways.append(iter(self._starting(rest)))
            for length, token in ways[-1]:
                end = at + length
                if end < size and end not in closed and (not path or follows(path[-1], token)):
                    path.append(token)
                    places.append(at)
                    at = end
                    break
            else:
                closed.add(at)
                ways.pop()
                path.pop()
                at = places.pop()
        return path

    def _starting(self, text: str) -> tuple[tuple[int, int], ...]:
        """Tokens within a word that ``text`` starts with, found by halving: every beginning
        of a known beginning is known too."""
        starts = self.starts
        low, high, found = 0, len(text), ()
        while low < high:
            middle = (low + high + 1) // 2
            known = starts.get(text[:middle])
            if known is None:
                high = middle - 1
            else:
                low, found = middle, known
        return found

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs taken, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


def read_vocabulary(spark: SparkSession, path: str) -> TokenAutomaton:
    """Compile a ``tokenizers`` JSON file, read through Spark from any store it knows."""
    if "://" in path:
        content = spark.read.text(path, wholetext=True).first()[0]
    else:
        with open(path, encoding="utf-8") as file:
            content = file.read()
    spec = json.loads(content)
    model = spec["model"]
    if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
        raise ValueError(f"{path} is not a BPE vocabulary with marked word ends")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return TokenAutomaton(model["vocab"], merges, {t["content"]: t["id"] for t in spec["added_tokens"]})


class Encoder:
    """Encodes whole texts and remembers words; a Python worker keeps one for all its tasks."""

    def __init__(self, automaton: TokenAutomaton):
        self.automaton = automaton
        self.symbols = byte_symbols()
        # Token ids as packed 32-bit integers: of words, and of the pieces of rarer ones.
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.special = regex.compile("(" + "|".join(map(regex.escape, automaton.special)) + ")") if automaton.special else None

    def encode(self, text: str | None) -> np.ndarray:
        out: list[bytes] = []
        parts = self.special.split(text or "") if self.special else [text or ""]
        known = self.words.get
        for k, part in enumerate(parts):
            if k % 2:
                out.append(np.int32(self.automaton.special[part]).tobytes())
            else:
                out += [known(word) or self._remember(word) for word in self._words(part)]
        return np.frombuffer(b"".join(out), dtype=np.int32)

    @staticmethod
    def _words(text: str) -> list[str]:
        # A capital sigma becomes a plain one wherever it stands.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return [w for w in _SPACE.split(text) if w] if _CONTROL.search(text) else text.split()

    def _remember(self, word: str) -> bytes:
        found = []
        for piece in _PIECE.findall(word):
            ids = self.pieces.get(piece)
            if ids is None:
                if len(self.pieces) >= KEPT_WORDS:
                    self.pieces.clear()
                plain = piece.isascii() and piece.isprintable()  # each byte stands for itself
                symbols = piece if plain else "".join(map(self.symbols.__getitem__, piece.encode()))
                ids = self.pieces[piece] = array("i", self.automaton.encode(symbols)).tobytes()
            found.append(ids)
        if len(self.words) >= KEPT_WORDS:
            self.words.clear()
        ids = self.words[word] = b"".join(found)
        return ids


def encode_texts(documents: DataFrame, automaton: TokenAutomaton) -> DataFrame:
    """``documents`` with ``token_ids`` and ``decoded``, the labels of those ids.

    Null and empty texts have no tokens.  Every row is encoded by itself, so
    repeated rows and any other columns pass through unchanged; existing
    ``token_ids`` and ``decoded`` columns are replaced.
    """
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(automaton)
    tokens, = free_names(documents, "tokens")

    @F.pandas_udf("ids array<int>, text string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = shared.value.encoder()
        for texts in batches:
            ids = [encoder.encode(text) for text in texts]
            decoded = [shared.value.decode(x.tolist()) for x in ids]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "text": pd.Series(decoded, dtype=object)})

    return (
        documents.withColumn(tokens, encode("text"))
        .withColumn("token_ids", F.col(f"{tokens}.ids"))
        .withColumn("decoded", F.col(f"{tokens}.text"))
        .drop(tokens)
    )


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    automaton = read_vocabulary(spark, vocabulary_path())
    return encode_texts(read_documents(spark, tables_dir).select("doc_id", "text"), automaton).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
