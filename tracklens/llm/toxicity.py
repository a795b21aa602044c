"""Toxic spans from a linear-chain conditional random field.

The field has two states, clean and toxic, over the words of a text. Its emission
weights belong to words and to word beginnings, so it also recognises inflected forms it
has not seen. Documents carry only a document label, so the training labels of words are
derived first: a word counts as toxic when one of its features occurs in many places in
labelled toxic documents and hardly ever in clean ones. The field is then fitted to those labelled words
with its exact likelihood gradient. Scoring runs the forward-backward algorithm on whole
texts in sequences of ``SEQUENCE`` words, all sequences of ``SCORED_BYTES`` of text side by side.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import documents, fold, labelled_sample, map_texts
from tracklens.llm.tokens import PUNCTUATION, HashIndex, mix, split_words, text_bytes
from tracklens.sources.tables import read_table

SEQUENCE = 64
PREFIXES = (4, 5, 6)
#: Labelled rows of each class that the model learns from, at most.
TRAINING_ROWS = 3000
#: A feature marks a word as toxic if it follows this many different words in toxic documents ...
MIN_CONTEXTS = 8
#: ... and is this many times as frequent there as in clean ones.
MIN_LIFT = 25.0
#: Documents split into words at once, and sequences whose gradient is computed at once, while fitting.
FIT_TEXTS = 500
FIT_SEQUENCES = 8192
#: Text bytes scored at once; their word features and probabilities take some 25 times the space.
SCORED_BYTES = 1 << 20


class Field(NamedTuple):
    """Feature weights of the toxic state, its bias, and the 2 x 2 transition weights."""

    features: HashIndex
    weights: np.ndarray
    bias: float
    transitions: np.ndarray


def word_features(texts: pa.Array):
    """The words of the texts and a (features, words) array of feature hashes."""
    words = split_words(texts, PUNCTUATION, PREFIXES)
    return words._replace(prefixes=[]), np.stack([words.hashes, *words.prefixes])


def _sample_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's first word number, and the feature hashes of all words, split in small parts to save memory."""
    sizes, parts = [np.zeros(1, np.int64)], [np.zeros((1 + len(PREFIXES), 0), np.uint64)]
    for start in range(0, len(texts), FIT_TEXTS):
        words, features = word_features(pa.concat_arrays([texts.slice(start, FIT_TEXTS)]))
        sizes.append(np.diff(words.first))
        parts.append(features)
    return np.cumsum(np.concatenate(sizes)), np.concatenate(parts, axis=1)


def _sequences(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of every sequence, one row each, and which of them exist; none spans two texts."""
    counts = np.diff(first)
    pieces = -(-counts // SEQUENCE)
    text = np.repeat(np.arange(len(counts)), pieces)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = (first[text] + piece * SEQUENCE)[:, None] + np.arange(SEQUENCE)
    real = at < first[text + 1][:, None]
    return np.where(real, at, 0), real


def marginals(emission: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Toxic probability of each word, and the expected transition counts, by forward-backward.

    ``emission`` holds the toxic state's log score (the clean state's is 0); words that
    ``real`` leaves out follow the others of their row and carry no evidence.
    """
    rows, length = emission.shape
    gain = np.exp(np.clip(np.where(real, emission, 0.0), -50, 50)).T
    step = np.exp(transitions)
    forward = np.empty((length, 2, rows))
    state = np.stack([np.ones(rows), gain[0]])
    forward[0] = state / state.sum(0)
    for t in range(1, length):
        state = step.T @ forward[t - 1]
        state[1] *= gain[t]
        forward[t] = state / state.sum(0)
    toxic, moves = np.empty((length, rows)), np.zeros((2, 2))
    backward = np.ones((2, rows))
    for t in range(length - 1, -1, -1):
        both = forward[t] * backward
        toxic[t] = both[1] / both.sum(0)
        if t:
            backward[1] *= gain[t]
            pairs = forward[t - 1][:, None] * step[:, :, None] * backward
            moves += (pairs / pairs.sum((0, 1))) @ real[:, t].astype(float)
            backward = step @ backward
            backward /= backward.sum(0)
    return toxic.T, moves


def learn_word_labels(features: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Feature hashes that mark a word as toxic, from documents' words and labels.

    Occurrences count once for each preceding word, so copies of a document add nothing.
    """
    if not features.size:
        return np.zeros(0, np.uint64)
    before = np.roll(features[0], 1)
    before[np.minimum(first[:-1], len(before) - 1)] = 0
    label = np.repeat(toxic, np.diff(first)) == 1
    marks = []
    for own in features:
        seen, counts = [], []
        for side in (label, ~label):
            _, at = np.unique(mix(own[side] + mix(before[side])), return_index=True)
            found, times = np.unique(own[side][at], return_counts=True)
            seen.append(found)
            counts.append(times)
        clean = HashIndex(seen[1]).find(seen[0])
        good = np.where(clean >= 0, np.append(counts[1], 0)[clean], 0)
        lift = (counts[0] / max(1, counts[0].sum())) / ((good + 0.5) / max(1, counts[1].sum()))
        marks.append(seen[0][(counts[0] >= MIN_CONTEXTS) & (lift >= MIN_LIFT)])
    return np.unique(np.concatenate(marks))


def fit(sample: pa.Table, steps: int = 80, rate: float = 0.3) -> Field:
    """Fit the field to documents (``text, label``); without toxic ones it finds nothing toxic."""
    first, features = _sample_features(sample.column("text").combine_chunks())
    toxic = sample.column("label").to_numpy().astype(np.int64)
    marks = HashIndex(learn_word_labels(features, first, toxic))
    # Words of clean documents are clean, whatever they look like.
    labels = np.zeros(features.shape[1], bool)
    for own in features:
        labels |= marks.find(own) >= 0
    labels &= np.repeat(toxic, np.diff(first)) == 1
    at, real = _sequences(first)
    marked = (labels[at] & real).any(1)
    clean = np.flatnonzero(~marked)
    clean = clean[np.random.default_rng(7).permutation(len(clean))[: 2 * marked.sum() + 1000]]
    rows = np.concatenate([np.flatnonzero(marked), clean])
    at, real = at[rows], real[rows]
    target = labels[at] & real
    index = HashIndex(np.unique(features[:, at[target]]))
    slot = np.stack([index.find(own[at].ravel()).reshape(at.shape).astype(np.int32) for own in features])
    slot[slot < 0] = len(index.keys)  # features no toxic word has share one weight, kept at 0
    del features, at
    observed = np.zeros((2, 2))
    pair = real[:, 1:]
    np.add.at(observed, (target[:, :-1][pair].astype(int), target[:, 1:][pair].astype(int)), 1)
    n_features, scale = len(index.keys), 1.0 / max(1, target.sum())
    theta = np.zeros(n_features + 1 + 4)
    theta[n_features] = -3.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, steps + 1):
        weights = np.append(theta[:n_features], 0.0)
        per_feature, surplus, moves = np.zeros(n_features + 1), 0.0, np.zeros((2, 2))
        for start in range(0, len(real), FIT_SEQUENCES):
            part = slice(start, start + FIT_SEQUENCES)
            emission = sum(weights[own] for own in slot[:, part]) + theta[n_features]
            expected, moved = marginals(emission, real[part], theta[-4:].reshape(2, 2))
            error = np.where(real[part], target[part] - expected, 0.0)
            per_feature += sum(np.bincount(own.ravel(), error.ravel(), n_features + 1) for own in slot[:, part])
            surplus += error.sum()
            moves += moved
        gradient = np.concatenate([per_feature[:n_features], [surplus], (observed - moves).ravel()]) * scale - 1e-4 * theta
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta += rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return Field(index, theta[:n_features], float(theta[n_features]), theta[-4:].reshape(2, 2))


def tag(texts: pa.Array, field: Field):
    """The words of the texts and each word's probability of being toxic."""
    words, features = word_features(texts)
    at, real = _sequences(words.first)
    slot = field.features.find(features.ravel()).reshape(features.shape)
    score = (np.append(field.weights, 0.0)[slot]).sum(0) + field.bias
    out = np.zeros(len(words.hashes))
    if len(score):
        toxic, _ = marginals(score[at], real, field.transitions)
        out[at[real]] = toxic[real]
    return words, out


def _spans(texts: pa.Array, words, toxic: np.ndarray) -> list[list[dict]]:
    """Runs of toxic words as code-point offsets, for each text."""
    data, offsets = text_bytes(texts)
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    hit = np.flatnonzero(toxic >= 0.5)
    text = np.searchsorted(words.first, hit, "right") - 1
    for i in np.unique(text):
        own = hit[text == i]
        points = np.cumsum((data[offsets[i] : offsets[i + 1]] & 0xC0) != 0x80)
        for run in np.split(own, np.flatnonzero(np.diff(own) > 1) + 1):
            start, end = words.starts[run[0]] - offsets[i], words.ends[run[-1]] - offsets[i]
            out[i].append({"start": int(points[start]) - 1, "end": int(points[end - 1])})
    return out


def toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Toxicity score and offending spans of every document.

    ``labels`` holds ``doc_id, toxic``; rows with a null in either are left out, and the
    model learns from at most ``training_rows`` documents of each class. One row per
    document: ``doc_id, score`` (the highest probability of any of its words) and
    ``spans``, the code-point offsets of toxic runs. Null, empty and wordless texts score
    0, and so does everything when no toxic document is labelled.
    """
    sample = labelled_sample(docs, labels, "toxic", training_rows).select("text", "label").toArrow()
    field = fit(sample)

    def columns(batch: pa.RecordBatch) -> list:
        texts = batch.column("text")
        words, toxic = tag(texts, field)
        score = np.zeros(len(texts))
        filled = np.flatnonzero(np.diff(words.first))
        if len(filled):
            score[filled] = np.maximum.reduceat(toxic, words.first[filled])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [batch.column("doc_id"), pa.array(score), pa.array(_spans(texts, words, toxic), kind)]

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, score double, spans array<struct<start:int,end:int>>"
    return map_texts(docs.select("doc_id", "text"), columns, schema, SCORED_BYTES)


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, with a third of the labels held out of training."""
    labels = read_table(spark, tables, "labels")
    scored = toxicity(documents(spark, tables), labels.where(fold("doc_id", 3) != 1))
    return scored.select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "spans",
    )
