"""A quality classifier on random-indexing word vectors.

Each token has a fixed sparse random index vector; its word vector sums those of
its neighbours in the training texts.  A document is the mean of its tokens'
vectors, scored by a two-layer network whose output is calibrated with a
temperature on documents that the network did not learn from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetring.llm.tables import without
from fleetring.llm.training import labelled_sample

# The classifier learns from this many documents of each label at most.
TRAINING_DOCS = 1500
THRESHOLD = 0.7

DIMENSIONS = 64
NONZERO = 6  # entries of an index vector
VOCABULARY = 50_000
MIN_COUNT = 3
NEIGHBOURS = 2
HIDDEN = 32
EPOCHS = 60

_TOKENS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
OTHER, CAPITALS, REPEAT = "<other>", "<capitals>", "<repeat>"


def tokens(text: str | None) -> list[str]:
    """Words, numbers and runs of signs; words in capitals also give a mark,
    as does a token equal to the last or the last but one."""
    found = _TOKENS.findall(text or "")
    repeats = sum(map(str.__eq__, found, found[1:])) + sum(map(str.__eq__, found, found[2:]))
    return found + [CAPITALS] * sum(map(str.isupper, found)) + [REPEAT] * repeats


@dataclass
class QualityModel:
    """A trained classifier; small enough to send to every task."""

    ids: dict[str, int]
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def pooled(self, text: str | None) -> np.ndarray:
        """The mean word vector of a text; of one without tokens, zero."""
        found = tokens(text)
        if not found:
            return np.zeros(DIMENSIONS, "f4")
        ids = np.fromiter(map(self.ids.get, found, [0] * len(found)), "i4", len(found))
        total = np.zeros(DIMENSIONS)
        for i in range(0, len(ids), 1 << 12):
            total += self.vectors[ids[i : i + (1 << 12)]].sum(0)
        return (total / len(ids)).astype("f4")

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is of good quality."""
        pooled = np.array([self.pooled(t) for t in texts], "f4").reshape(-1, DIMENSIONS)
        return _sigmoid(_forward(self.layers, pooled)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _index_vectors(vocabulary: list[str]) -> np.ndarray:
    out = np.zeros((len(vocabulary), DIMENSIONS), "f4")
    hashes = np.array([xxhash.xxh3_64_intdigest(t.encode()) for t in vocabulary], "u8")
    for k in range(NONZERO):
        drawn = hashes >> np.uint64(8 * k)
        place, sign = drawn % DIMENSIONS, (drawn >> np.uint64(7)) & np.uint64(1)
        out[np.arange(len(out)), place.astype("i4")] += 1 - 2 * sign.astype("f4")
    return out


def _add_rows(to: np.ndarray, at: np.ndarray, rows: np.ndarray, which: np.ndarray, step: int = 100_000) -> None:
    """Add ``rows[which]`` to ``to[at]``, summed by target first."""
    order = np.argsort(at, kind="stable")
    for i in range(0, len(order), step):
        some = order[i : i + step]
        starts = np.flatnonzero(np.r_[True, np.diff(at[some]) > 0])
        to[at[some][starts]] += np.add.reduceat(rows[which[some]], starts)


def word_vectors(texts: list[list[str]]) -> tuple[dict[str, int], np.ndarray]:
    """Token ids and unit word vectors from tokenised texts; id 0 is any other token."""
    counts = Counter()
    for text in texts:
        counts.update(text)
    common = sorted((t for t, n in counts.items() if n >= MIN_COUNT), key=lambda t: (-counts[t], t))[: VOCABULARY - 1]
    ids = {t: i for i, t in enumerate([OTHER, *common])}
    index = _index_vectors(list(ids))
    vectors = index.copy()  # a token is also its own neighbour
    gap = [OTHER] * NEIGHBOURS
    own = np.array([ids.get(t, 0) for text in texts for t in [*text, *gap]], "i4")
    for k in range(1, NEIGHBOURS + 1):
        _add_rows(vectors, own[:-k], index, own[k:])
        _add_rows(vectors, own[k:], index, own[:-k])
    vectors -= vectors.mean(0)
    return ids, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean, scale, w1, b1, w2, b2 = layers
    hidden = np.maximum(0, (x - mean) / scale @ w1 + b1)
    return hidden, (hidden @ w2 + b2)[:, 0]


def _network(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Train the two layers with Adam on the logistic loss."""
    random = np.random.default_rng(1)
    layers = [x.mean(0), x.std(0) + 1e-3, random.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, (HIDDEN, 1)), np.zeros(1)]
    moments, step = [[np.zeros_like(p), np.zeros_like(p)] for p in layers[2:]], 0
    for _ in range(EPOCHS):
        order = random.permutation(len(x))
        for at in range(0, len(x), 64):
            some = order[at : at + 64]
            hidden, logit = _forward(layers, x[some])
            error = ((_sigmoid(logit) - y[some]) / len(some))[:, None]
            back = error @ layers[4].T * (hidden > 0)
            scaled = (x[some] - layers[0]) / layers[1]
            gradients = [scaled.T @ back, back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for p, g, m in zip(layers[2:], gradients, moments):
                g = g + 1e-4 * p
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g * g
                p -= 0.003 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return layers


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits that fits held-back labels best."""
    tried = np.geomspace(0.25, 8, 61)
    loss = [np.mean(np.logaddexp(0, -np.where(y > 0, 1, -1) * logits / t)) for t in tried]
    return float(tried[int(np.argmin(loss))])


def train(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_DOCS) -> QualityModel:
    """Learn from documents with a label of 0 or 1 that are not held out.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, quality``.  At
    most ``per_label`` documents of each label are read to Spark's driver.
    Without any labelled document the model scores every text 0.5.
    """
    labels = labels.where(labels["quality"].isin(0, 1)).select("doc_id", labels["quality"].alias("label"))
    rows = sorted((r["label"], r["text"] or "") for r in labelled_sample(docs, labels, per_label).toLocalIterator())
    order = np.random.default_rng(0).permutation(len(rows))
    y = np.array([rows[i][0] for i in order], "f8")
    texts = [tokens(rows[i][1]) for i in order]
    ids, vectors = word_vectors(texts)
    model = QualityModel(ids, vectors.astype("f4"), [], 1.0)
    x = np.array([model.pooled(rows[i][1]) for i in order], "f8").reshape(-1, DIMENSIONS)
    if not len(x):
        model.layers = [np.zeros(DIMENSIONS), np.ones(DIMENSIONS), np.zeros((DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 1)), np.zeros(1)]
        return model
    fit = max(1, len(x) * 4 // 5)
    model.layers = _network(x[:fit], y[:fit])
    if fit < len(x):
        model.temperature = _temperature(_forward(model.layers, x[fit:])[1], y[fit:])
    return model


def score(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each text's probability of good quality, 0 to 1.

    Null counts as an empty text.  A column named like the new one is replaced.
    """
    docs = without(docs, score_col)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = sent.value.scores([t.as_py() for t in batch.column(text_col)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.float64())], names=[*batch.schema.names, score_col])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))
