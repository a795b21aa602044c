"""Document quality from a factorisation machine.

A text's features are the shares of its hashed words and one-hot bands of structure
statistics: length, letter case, digits, symbols, repeated words. The machine weighs each
feature and, through ``RANK`` latent numbers per feature, every pair of them. The sum over
pairs is half of (square of the sum - sum of the squares), so scoring takes time linear in
the number of features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import documents, fold, labelled_sample, map_texts
from tracklens.llm.tokens import split_words, text_bytes
from tracklens.sources.tables import read_table

WORD_BUCKETS = 1024
BANDS = 8
RANK = 8
#: Labelled rows of each class that the model learns from, at most.
TRAINING_ROWS = 3000


class Machine(NamedTuple):
    edges: np.ndarray
    bias: float
    linear: np.ndarray
    latent: np.ndarray


def structure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Structure statistics, and the shares of hashed words, one row per text."""
    data, offsets = text_bytes(texts)
    words = split_words(texts)
    n_bytes, n_words = np.maximum(1, np.diff(offsets)), np.diff(words.first)
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digit, blank = (data >= 48) & (data <= 57), (data <= 32)
    symbol = ~(upper | lower | digit | blank) & (data < 128)
    kinds = [upper, digit, blank, symbol, data == 10, data >= 128]
    shares = [np.diff(np.concatenate([[0], np.cumsum(kind)])[offsets]) / n_bytes for kind in kinds]
    text = np.repeat(np.arange(len(texts)), n_words)
    same = np.concatenate([[False], (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])])[: len(text)]
    repeated = np.bincount(text[same], minlength=len(texts)) / np.maximum(1, n_words)
    order = np.lexsort([words.hashes, text])
    new = np.ones(len(text), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct = np.bincount(text[order][new], minlength=len(texts)) / np.maximum(1, n_words)
    statistics = [np.log1p(n_words), n_bytes / np.maximum(1, n_words), *shares, repeated, distinct]
    bucket = (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    counts = np.bincount(text * WORD_BUCKETS + bucket, minlength=len(texts) * WORD_BUCKETS)
    counts = counts.reshape(len(texts), WORD_BUCKETS) / np.sqrt(np.maximum(1, n_words))[:, None]
    return np.stack(statistics, axis=1), counts.astype(np.float32) / 4


def _features(texts: pa.Array, edges: np.ndarray) -> np.ndarray:
    statistics, counts = structure(texts)
    bands = (statistics[:, :, None] > edges).sum(2)
    return np.hstack([np.eye(BANDS, dtype=np.float32)[bands].reshape(len(texts), -1), counts])


def margin(x: np.ndarray, machine: Machine) -> np.ndarray:
    """Log-odds of quality for feature rows."""
    pairs = ((x @ machine.latent) ** 2 - (x**2) @ (machine.latent**2)).sum(1) / 2
    return machine.bias + x @ machine.linear + pairs


def fit(sample: pa.Table, good_share: float, steps: int = 250, rate: float = 0.02) -> Machine:
    """Fit to documents (``text, label``); ``good_share`` is the share of label 1 outside the sample."""
    texts = sample.column("text").combine_chunks()
    label = sample.column("label").to_numpy().astype(np.float32)
    if not len(label) or label.min() == label.max():  # nothing to tell apart
        width = 10 * BANDS + WORD_BUCKETS
        certain = 5.0 * (2 * label[0] - 1) if len(label) else 0.0
        return Machine(np.zeros((10, BANDS - 1)), certain, np.zeros(width, np.float32), np.zeros((width, RANK), np.float32))
    edges = np.quantile(structure(texts)[0], np.arange(1, BANDS) / BANDS, axis=0).T
    x = _features(texts, edges)
    weight = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean())).astype(np.float32) / len(label)
    latent = np.random.default_rng(11).normal(0, 0.05, (x.shape[1], RANK)).astype(np.float32)
    theta = np.hstack([np.zeros((x.shape[1], 1), np.float32), latent])
    bias, mean, square = 0.0, np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, steps + 1):
        machine = Machine(edges, bias, theta[:, 0], theta[:, 1:])
        error = weight * (label - 1 / (1 + np.exp(-np.clip(margin(x, machine), -30, 30))))
        sums = x @ machine.latent
        pairs = x.T @ (error[:, None] * sums) - ((x**2).T @ error)[:, None] * machine.latent
        gradient = np.hstack([(x.T @ error)[:, None], pairs]) - 2e-5 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        bias += float(error.sum())
    prior = np.log(np.clip(good_share, 0.01, 0.99) / (1 - np.clip(good_share, 0.01, 0.99)))
    return Machine(edges, bias + float(prior), theta[:, 0], theta[:, 1:])


def quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, score``: the probability that a document is of good quality, for every row.

    ``labels`` holds ``doc_id, quality`` (1 is good); rows with a null in either are left
    out, and the model learns from at most ``training_rows`` documents of each class. Null
    texts score as empty ones. Without labels every document scores 0.5, and with labels of
    one class only, near that class.
    """
    sample = labelled_sample(docs, labels, "quality", training_rows).select("text", "label").toArrow()
    machine = fit(sample, labels.agg(F.avg("quality")).first()[0] or 0.5)

    def columns(batch: pa.RecordBatch) -> list:
        odds = margin(_features(batch.column("text"), machine.edges), machine).astype(np.float64)
        return [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), columns, f"doc_id {kind}, score double")


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of the whole ``documents`` table, with a fifth of the labels held out of training."""
    scored = quality(documents(spark, tables), read_table(spark, tables, "labels").where(fold("doc_id", 5) != 0))
    return scored.select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
