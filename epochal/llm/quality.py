"""A quality classifier: logistic regression over hashed word n-grams.

Every word gives four features: the word and its pair with the next word, and the same two for
word shapes (runs of capitals, small letters, digits and signs; a word that repeats the one
before it has a shape of its own), so that rare words still say something. Features are hashed
into a table of fixed size. A text's score is the logistic function of the mean weight of its
features: a sparse dot product.

Weights are learned by follow-the-regularised-leader updates, which keep one adaptive rate per
feature. Training reads at most ``sample`` labelled texts, chosen by a hash of their number, in
one task whose memory that bound limits; scoring reads every text where it lies, without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochal.llm.memory import releasing
from epochal.llm.words import Words, mix64, text_chunks

TABLE_BITS = 18
SAMPLE = 12_000
EPOCHS = 4
#: So many runs of one kind tell a word's shape.
SHAPE_RUNS = 16
#: Feature values are shares of the text's features, times this.
SCALE = 64.0
RATE, SMOOTH, L1, L2 = 0.1, 1.0, 1e-4, 1e-4

_SHAPE = np.arange(2, 258, dtype=np.uint64)
for _group in (range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1)):
    _SHAPE[list(_group)] = _group[0] + 2
_SHAPE[128:] = ord("a") + 2
_REPEAT = np.uint64(1)


def _shapes(words: Words) -> np.ndarray:
    """A hash of the first character kinds of each word, runs of one kind counted once."""
    kind = _SHAPE[words.data]
    new = np.ones(len(kind), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[words.start] = True
    place = np.concatenate(([0], np.cumsum(new)))
    start, end = place[words.start], place[words.end]
    kinds = kind[new]
    value = np.zeros(len(start), np.uint64)
    live = np.arange(len(start))
    for _ in range(SHAPE_RUNS):
        value[live] = mix64(value[live] * np.uint64(31) + kinds[start[live]])
        start[live] += 1
        live = live[start[live] < end[live]]
    return value


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, four to a word, and each text's bounds in them."""
    word = words.hashes(lower=False)
    shape = _shapes(words)
    same = np.zeros(len(word), bool)
    same[1:] = (word[1:] == word[:-1]) & (words.row[1:] == words.row[:-1])
    shape[same] = _REPEAT
    out = np.empty((len(word), 4), np.uint64)
    for k, value in enumerate((word, shape)):
        following = np.zeros(len(value), np.uint64)
        following[:-1] = np.where(words.row[1:] == words.row[:-1], value[1:], 0)
        out[:, 2 * k] = mix64(value + np.uint64(2 * k + 1))
        out[:, 2 * k + 1] = mix64(mix64(value + np.uint64(2 * k + 2)) + following)
    return (out >> np.uint64(64 - TABLE_BITS)).astype(np.int32).ravel(), words.bounds * 4


def fit_weights(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Follow the regularised leader over texts given as (feature numbers, values).

    Returns the weight table with the constant term as its last entry.
    """
    size = (1 << TABLE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def leader(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((SMOOTH + np.sqrt(n[at])) / RATE + L2)

    shuffle = np.random.default_rng(7)
    for _ in range(epochs):
        for i in shuffle.permutation(len(texts)):
            at, x = texts[i]
            w = leader(at)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
            g = (p - labels[i]) * x
            rate = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / RATE
            z[at] += g - rate * w
            n[at] += g * g
    return leader(np.arange(size)).astype(np.float32)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        labels.append(batch.column("label").to_numpy(zero_copy_only=False))
        for words in text_chunks(batch.column("text")):
            found, bounds = features(words)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                at, count = np.unique(found[a:b], return_counts=True)
                at = np.append(at, 1 << TABLE_BITS).astype(np.int32)
                texts.append((at, np.append(count * (SCALE / max(b - a, 1)), 1).astype(np.float32)))
    if texts:
        weights = fit_weights(texts, np.concatenate(labels))
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Learn weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    At most ``sample`` labelled texts are read, a fixed choice by hash of doc_id; rows without a
    label or number are left out. Without any labelled text all weights are 0 (every score 0.5).
    """
    known = labels.filter("label is not null and doc_id is not null").select("doc_id", F.col("label").cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    rows = texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text").select("text", "label")
    found = rows.mapInArrow(releasing(_train), "weights binary").first()
    return np.frombuffer(found[0], np.float32) if found else np.zeros((1 << TABLE_BITS) + 1, np.float32)


def _scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    out = np.empty(len(column))
    for words in text_chunks(column):
        found, bounds = features(words)
        total = np.concatenate(([0.0], np.cumsum(weights[found], dtype=np.float64)))
        mean = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
        out[words.first_row : words.first_row + words.n_rows] = 1 / (1 + np.exp(-np.clip(mean * SCALE + weights[-1], -35, 35)))
    return out


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row; null text counts as empty."""

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_scores(batch.column("text"), weights))], ["doc_id", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(score), "doc_id long, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores ``threshold`` or more."""

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), weights) >= threshold))

    return docs.mapInArrow(releasing(keep), docs.schema)
