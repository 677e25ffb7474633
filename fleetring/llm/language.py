"""Language identification by unigrams of pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A
word's probability in a language is the sum over all ways to cut it into pieces,
which a forward pass over its letters computes for many words at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetring.llm.tables import without
from fleetring.llm.training import labelled_sample

# The model learns from this many documents of each language at most.
TRAINING_DOCS = 400
UNKNOWN = "und"

START = "▁"  # marks the start of a word, as in the vocabulary
MAX_LETTERS = 24  # longer runs of letters are scored in parts of this length
PASSES = 3
FLOOR = 1e-7  # probability of a single letter that a language never showed
CACHED_WORDS = 400_000
BLOCK_WORDS = 20_000

_WORDS = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    """The runs of letters of a text, in lower case, long ones in parts."""
    found = _WORDS.findall((text or "").lower())
    found = [w for w in found if w.isalpha() or any(map(str.isalpha, w))]  # signs such as ½ and Ⅷ are no letters
    if found and max(map(len, found)) > MAX_LETTERS:
        found = [w[i : i + MAX_LETTERS] for w in found for i in range(0, len(w), MAX_LETTERS)]
    return found


@dataclass
class Pieces:
    """A fixed vocabulary as a tree of letters: sorted steps from node to node."""

    steps: np.ndarray  # node << 21 | letter
    to: np.ndarray
    piece: np.ndarray  # of each node; 0 where no piece ends
    count: int

    @classmethod
    def of(cls, pieces: list[str]) -> Pieces:
        numbers = {p: i for i, p in enumerate(dict.fromkeys(pieces), 1)}
        nodes = {p: i for i, p in enumerate(dict.fromkeys(["", *(p[:i] for p in numbers for i in range(1, len(p) + 1))]))}
        steps = np.array([nodes[p[:-1]] << 21 | ord(p[-1]) for p in nodes if p], "i8")
        order = np.argsort(steps)
        return cls(steps[order], np.arange(1, len(nodes))[order], np.array([numbers.get(p, 0) for p in nodes]), len(numbers) + 1)

    def places(self, some: list[str]) -> tuple[np.ndarray, ...]:
        """All places of pieces in the words: word, start, end and piece.

        A single letter that is no piece counts as piece 0.
        """
        letters = np.frombuffer("".join(f"{START}{w}" for w in some).encode("utf-32-le"), "u4").astype("i8")
        sizes = np.array([len(w) + 1 for w in some], "i8")
        word = np.repeat(np.arange(len(some)), sizes)
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        at, node, found, length = np.arange(len(letters)), np.zeros(len(letters), "i8"), [], 0
        while len(at):
            step = node << 21 | letters[at + length]
            near = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            here = self.steps[near] == step
            length += 1
            node = np.where(here, self.to[near], 0)
            piece = self.piece[node]
            ends = (piece > 0) | (length == 1)
            found.append((at[ends], np.full(ends.sum(), length), piece[ends]))
            on = here & (at + length < first[at] + sizes[word[at]])
            at, node = at[on], node[on]
        at, length, piece = (np.concatenate(x) for x in zip(*found))
        return word[at], at - first[at], at - first[at] + length, piece


def vocabulary(model_file: str) -> Pieces:
    """The pieces of a public SentencePiece vocabulary that words in lower case can hold."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model_file)
    texts = (pieces.id_to_piece(i) for i in range(pieces.get_piece_size()))
    return Pieces.of([p for p in texts if p == p.lower() and _WORDS.fullmatch(p.removeprefix(START) or "a")])


@dataclass
class LanguageModel:
    """Piece probabilities by language; small enough to send to every task."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray  # piece, language
    known: dict[str, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "scores": None}

    def forward(self, count: int, edges: tuple[np.ndarray, ...]) -> np.ndarray:
        """For each word, position and language, the chance of the letters so far."""
        word, start, end, piece = edges
        alpha = np.zeros((count, MAX_LETTERS + 2, len(self.languages)))
        alpha[:, 0] = 1
        order = np.argsort(end, kind="stable")
        bounds = np.searchsorted(end[order], np.arange(1, MAX_LETTERS + 3))
        for at in range(1, MAX_LETTERS + 2):
            e = order[bounds[at - 1] : bounds[at]]
            paths = alpha[word[e], start[e]] * self.chances[piece[e]]
            for k in range(len(self.languages)):
                alpha[:, at, k] = np.bincount(word[e], paths[:, k], count)
        return alpha

    def word_scores(self, some: list[str]) -> np.ndarray:
        """The log probability of each word in each language."""
        out = np.empty((len(some), len(self.languages)), "f4")
        for at in range(0, len(some), BLOCK_WORDS):
            part = some[at : at + BLOCK_WORDS]
            alpha = self.forward(len(part), self.pieces.places(part))
            out[at : at + len(part)] = np.log(np.maximum(alpha[np.arange(len(part)), [len(w) + 1 for w in part]], 1e-300))
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its share of the probability."""
        split = [words(t) for t in texts]
        if self.scores is None or len(self.known) > CACHED_WORDS:
            self.known, self.scores = {}, np.empty((0, len(self.languages)), "f4")
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scores = np.concatenate([self.scores, self.word_scores(new)])
        out = []
        for found in split:
            if not found or not self.languages:
                out.append((UNKNOWN, 0.0))
                continue
            ids = np.fromiter(map(self.known.__getitem__, found), "i4", len(found))
            total = self.scores[ids].sum(0, "f8")
            best = int(total.argmax())
            out.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def train(docs: DataFrame, vocabulary_file: str, per_language: int = TRAINING_DOCS) -> LanguageModel:
    """Learn piece probabilities from documents with a language that are not held out.

    ``docs`` has ``doc_id, text, lang``.  The words of at most ``per_language``
    documents of each language are counted by the tasks.  The probabilities are
    then fitted by expectation-maximisation over all segmentations.
    """
    pieces = vocabulary(vocabulary_file)
    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(label, w) for label, text in zip(*(c.to_pylist() for c in batch.columns)) for w in words(text)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*found)], names=["label", "word"])

    rows = sorted(tuple(r) for r in sample.mapInArrow(split, "label string, word string").groupBy("label", "word").count().toLocalIterator())
    languages = sorted({r[0] for r in rows})
    some = sorted({r[1] for r in rows})
    at = {w: i for i, w in enumerate(some)}, {x: i for i, x in enumerate(languages)}
    counts = np.zeros((len(some), len(languages)))
    for label, word, n in rows:
        counts[at[0][word], at[1][label]] = n
    model = LanguageModel(languages, pieces, np.full((pieces.count, len(languages)), 1 / pieces.count))
    parts = [(some[i : i + BLOCK_WORDS], counts[i : i + BLOCK_WORDS]) for i in range(0, len(some), BLOCK_WORDS)]
    for _ in range(PASSES):
        expected = sum((_expected_pieces(model, *part) for part in parts), np.zeros_like(model.chances))
        model.chances = np.maximum((expected + 1e-3) / (expected + 1e-3).sum(0), FLOOR)
    return model


def _expected_pieces(model: LanguageModel, some: list[str], counts: np.ndarray) -> np.ndarray:
    """How often each piece is used in each language, over all segmentations."""
    edges = word, start, end, piece = model.pieces.places(some)
    alpha = model.forward(len(some), edges)
    last = np.array([len(w) + 1 for w in some])
    beta = np.zeros_like(alpha)
    beta[np.arange(len(some)), last] = 1
    order = np.argsort(start, kind="stable")
    bounds = np.searchsorted(start[order], np.arange(MAX_LETTERS + 3))
    for at in range(MAX_LETTERS + 1, -1, -1):
        e = order[bounds[at] : bounds[at + 1]]
        paths = beta[word[e], end[e]] * model.chances[piece[e]]
        for k in range(len(model.languages)):
            beta[:, at, k] += np.bincount(word[e], paths[:, k], len(some))
    share = counts / np.maximum(alpha[np.arange(len(some)), last], 1e-300)
    used = alpha[word, start] * model.chances[piece] * beta[word, end] * share[word]
    return np.stack([np.bincount(piece, used[:, k], len(model.chances)) for k in range(len(model.languages))], 1)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, one of the model's languages, and its ``score``, 0 to 1.

    Null, empty and letterless texts are ``und`` with a score of 0.  Columns
    named like the new ones are replaced.
    """
    docs = without(docs, "lang_pred", "score")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(text_col), []
            for at in range(0, len(texts), 200):
                found += sent.value.predict(texts[at : at + 200].to_pylist())
            new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predicted, T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
