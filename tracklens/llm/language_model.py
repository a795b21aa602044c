"""Scores of texts under a log-bilinear neural language model of the whole vocabulary.

A word is predicted by its class and then within its class. Each of the ``CLASSES`` most
frequent words is a class, all rarer ones form one more, and the text's end another. The
class follows from the word before: its context vector, taken through a matrix, meets every
class vector in a dot product. Among the rarer words, each one used ``LEAST_USES`` times or
more has two vectors of its own. One meets the vector of the last frequent word before it
and says how likely this word is there. The other meets the vector of the class after it.
Frequent words with similar vectors share one in these products (``GROUPS``), so that every
sum can be normalised exactly.

Training is noise-contrastive estimation in numpy. Its loss depends on the corpus only
through how often classes and words follow one another, so Spark counts these pairs over all
training text, and the estimation uses every one of them, with exact expectations instead of
sampled noise. The classes are fitted on the driver. The words' losses do not depend on each
other, so Spark fits them in parallel, however many there are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import documents, fold, map_texts, stored
from tracklens.llm.tokens import HashIndex, split_words

CLASSES = 1022
DIMENSIONS = 48
#: The counts of at most so many words travel to every task; those of other words are joined.
COMMON_WORDS = 1 << 19
#: Words with fewer uses in training text have no vectors of their own.
LEAST_USES = 5
GROUPS = 16
#: Text bytes scored at once; the words' gains take most of a task's memory.
SCORED_BYTES = 2 << 20
WORD_DIMENSIONS = 8
#: Uses of each context that the classes' overall shares stand for, beside the counted ones.
PRIOR_USES = 30
_U = np.uint64


class Vocabulary(NamedTuple):
    """The common words by falling count; the first ``classes`` of them are classes of their own."""

    words: HashIndex
    counts: np.ndarray
    classes: int


class ClassModel(NamedTuple):
    """The fitted classes: log10 P(class | class before), and their groups as words before and after another."""

    table: np.ndarray
    before: np.ndarray
    after: np.ndarray
    #: The vector of each group; the last entry of each is 1.
    before_vectors: np.ndarray
    after_vectors: np.ndarray


class Model(NamedTuple):
    """All that scoring needs. ``words (word, before, after)`` has the log10 gains of rarer words by group."""

    vocabulary: Vocabulary
    classes: ClassModel
    counts: DataFrame
    words: DataFrame
    #: log10 of the sum that normalises the rarer words after each group.
    normaliser: np.ndarray
    tokens: int
    distinct: int
    ends: int

    @property
    def rare_floor(self) -> float:
        """log10 of all uses of rarer words, each word and one unknown word counted once more."""
        vocabulary = self.vocabulary
        in_classes = int(vocabulary.counts[: vocabulary.classes].sum()) + self.ends
        return float(np.log10(self.tokens - in_classes + self.distinct - vocabulary.classes - (self.ends > 0) + 1))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, count`` over all texts, words as hashes; each task sums its own batches first."""

    def columns(batch: pa.RecordBatch) -> list:
        found, times = np.unique(split_words(batch.column("text")).hashes, return_counts=True)
        return [pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))]

    return map_texts(docs.select("text"), columns, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def common_words(counts: DataFrame, classes: int) -> Vocabulary:
    """Every word from the lowest count on that leaves at most ``COMMON_WORDS``."""
    sizes = counts.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    order = np.argsort(-sizes.column("count").to_numpy())
    fits = np.cumsum(sizes.column("words").to_numpy()[order]) <= COMMON_WORDS
    least = int(sizes.column("count").to_numpy()[order][fits].min()) if fits.any() else 2**62
    top = counts.where(F.col("count") >= least).toArrow()
    words, uses = top.column("word").to_numpy(), top.column("count").to_numpy()
    order = np.lexsort([words, -uses])
    return Vocabulary(HashIndex(words[order].view(_U)), uses[order], min(classes, len(uses)))


def classify(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class before and class of every token, ends included, and its text; then words' hashes and common numbers."""
    words = split_words(texts)
    rare, end = vocabulary.classes, vocabulary.classes + 1
    found = vocabulary.words.find(words.hashes)
    counts = np.diff(words.first)
    own = np.full(len(found) + len(texts), end)
    text = np.repeat(np.arange(len(texts)), counts + 1)
    place = np.arange(len(found)) + np.repeat(np.arange(len(texts)), counts)
    own[place] = np.where((found < 0) | (found >= rare), rare, found)
    before = np.concatenate([[end], own[:-1]])[: len(own)]  # a text begins as if after another's end
    return before, own, text, words.hashes, found


def pair_counts(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class follows each other one; at most (classes + 2)^2 numbers reach the driver."""
    size = vocabulary.classes + 2

    def columns(batch: pa.RecordBatch) -> list:
        before, own, *_ = classify(batch.column("text"), vocabulary)
        found, times = np.unique(before * size + own, return_counts=True)
        return [pa.array(found.astype(np.int64)), pa.array(times.astype(np.int64))]

    rows = map_texts(docs.select("text"), columns, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(size * size, np.float32)
    counts[rows.column("pair").to_numpy()] = rows.column("count").to_numpy()
    return counts.reshape(size, size)


def fit_classes(
    pairs: np.ndarray, dimensions: int = DIMENSIONS, noise: int = 8, steps: int = 150, rate: float = 0.05
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit by noise-contrastive estimation; returns context vectors after the matrix, class vectors and biases."""
    size, random = len(pairs), np.random.default_rng(3)
    share = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * size)
    log_noise = np.log(noise * share).astype(np.float32)
    context = random.normal(0, 0.1, (size, dimensions)).astype(np.float32)
    matrix = np.eye(dimensions, dtype=np.float32)
    target = random.normal(0, 0.1, (size, dimensions)).astype(np.float32)
    bias = np.log(share).astype(np.float32)
    pairs = pairs + np.float32(PRIOR_USES) * share.astype(np.float32)
    # Rare contexts weigh less than their count suggests in nothing but step size.
    weight = pairs.sum(1, keepdims=True)
    total = np.maximum(weight, 1.0)
    expected_noise = weight / total * np.exp(log_noise)[None]
    observed = pairs / total
    scale = np.sqrt(total / total.max())
    parameters = [context, matrix, target, bias]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        context, matrix, target, bias = parameters
        predicted = context @ matrix
        real = 1 / (1 + np.exp(np.clip(log_noise - predicted @ target.T - bias, -30, 30)))
        error = scale * (observed * (1 - real) - expected_noise * real)
        through = error @ target
        gradients = [through @ matrix.T, context.T @ through, error.T @ predicted, error.sum(0)]
        for i, gradient in enumerate(gradients):
            means[i] = 0.9 * means[i] + 0.1 * gradient
            squares[i] = 0.99 * squares[i] + 0.01 * gradient**2
            move = (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
            parameters[i] = parameters[i] + rate * (1 - step / (steps + 1)) * move
    context, matrix, target, bias = parameters
    return context @ matrix, target, bias


def _log_shares(context: np.ndarray, target: np.ndarray, bias: np.ndarray) -> np.ndarray:
    logits = context @ target.T + bias
    logits -= logits.max(1, keepdims=True)
    return ((logits - np.log(np.exp(logits).sum(1, keepdims=True))) / np.log(10)).astype(np.float32)


def train(pairs: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """log10 P(class | class before) of the fitted classes, rows before."""
    return _log_shares(*fit_classes(pairs, dimensions))


def split_vectors(vectors: np.ndarray, weight: np.ndarray, parts: int) -> np.ndarray:
    """The part of each vector; each cut goes across the widest direction, where it leaves the least spread."""
    out = np.zeros(len(vectors), np.int64)
    if parts < 2 or len(vectors) < 2:
        return out
    centred = vectors - np.average(vectors, 0, weight)
    along = centred @ np.linalg.svd(centred * np.sqrt(weight)[:, None], full_matrices=False)[2][0]
    order = np.argsort(along, kind="stable")
    mass, moment = np.cumsum(weight[order]), np.cumsum((weight * along)[order])
    low, high = mass[:-1], mass[-1] - mass[:-1]
    cut = 1 + int(np.argmax(low * high * (moment[:-1] / low - (moment[-1] - moment[:-1]) / high) ** 2))
    for side, first in ((order[:cut], 0), (order[cut:], parts // 2)):
        out[side] = first + split_vectors(vectors[side], weight[side], parts // 2)
    return out


def _group_vectors(vectors: np.ndarray, weight: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The groups' mean vectors along their ``WORD_DIMENSIONS`` widest directions, scaled alike, and a 1."""
    mass = np.bincount(group, weight, GROUPS)
    means = np.zeros((GROUPS, vectors.shape[1]))
    np.add.at(means, group, vectors * weight[:, None])
    means = np.where(mass[:, None] > 0, means / np.maximum(mass, 1e-30)[:, None] - np.average(vectors, 0, weight), 0)
    wide = np.linalg.svd(means, full_matrices=False)[0][:, :WORD_DIMENSIONS] * np.sqrt(GROUPS)
    return np.hstack([wide * (mass > 0)[:, None], np.ones((GROUPS, 1))])


def class_model(pairs: np.ndarray, dimensions: int = DIMENSIONS) -> ClassModel:
    """Fit the classes and group them; the class of rarer words is a group of its own, the last."""
    context, target, bias = fit_classes(pairs, dimensions)
    rare = len(pairs) - 2
    others = np.arange(len(pairs)) != rare
    groups, vectors = [], []
    for each, uses in ((context, pairs.sum(1)), (target, pairs.sum(0))):
        weight = uses.astype(np.float64) + 0.5
        group = np.full(len(pairs), GROUPS - 1)
        group[others] = np.minimum(split_vectors(each[others].astype(np.float64), weight[others], GROUPS), GROUPS - 2)
        groups.append(group)
        vectors.append(_group_vectors(each.astype(np.float64), weight, group))
    return ClassModel(_log_shares(context, target, bias), *groups, *vectors)


def neighbour_groups(own: np.ndarray, rare: int, classes: ClassModel) -> tuple[np.ndarray, np.ndarray]:
    """For each rarer word among the tokens' classes, the groups of the last frequent word before and of the next class."""
    at = np.flatnonzero(own == rare)
    last = np.maximum.accumulate(np.where(own == rare, -1, np.arange(len(own))))[at]
    before = np.where(last < 0, rare + 1, own[last])  # the first text begins as if after an end
    return classes.before[before], classes.after[own[at + 1]]  # every text has an end after its words


def neighbour_counts(docs: DataFrame, vocabulary: Vocabulary, classes: ClassModel) -> DataFrame:
    """``word, n0, n1, ...``: how often each rarer word follows each group, then how often it precedes each."""
    rare = vocabulary.classes
    # Words that are not common have at most the uses of the least common one.
    uses = np.append(vocabulary.counts, vocabulary.counts[-1:] if len(vocabulary.counts) else LEAST_USES)

    def columns(batch: pa.RecordBatch) -> list:
        _, own, _, hashes, found = classify(batch.column("text"), vocabulary)
        before, after = neighbour_groups(own, rare, classes)
        of_rare = (found < 0) | (found >= rare)
        enough = uses[found[of_rare]] >= LEAST_USES
        words, which = np.unique(hashes[of_rare][enough], return_inverse=True)
        size = len(words) * GROUPS
        sides = [np.bincount(which * GROUPS + side[enough], minlength=size).reshape(-1, GROUPS) for side in (before, after)]
        return [pa.array(words.view(np.int64)), *[pa.array(n.astype(np.int32)) for side in sides for n in side.T]]

    names = [f"n{i}" for i in range(2 * GROUPS)]
    rows = map_texts(docs.select("text"), columns, ", ".join(["word bigint", *[f"{n} int" for n in names]]))
    counts = rows.groupBy("word").agg(*[F.sum(n).alias(n) for n in names])
    return counts.where(sum(F.col(n) for n in names[:GROUPS]) >= LEAST_USES)


def fit_words(observed: np.ndarray, expected: np.ndarray, vectors: np.ndarray, noise: int = 8, steps: int = 8) -> np.ndarray:
    """Fit one vector per row by noise-contrastive estimation; returns its products with the groups' ``vectors``.

    A product is the log of how much more often a word is seen beside a group than ``expected``.
    Each row is a small convex problem, solved by Newton's method.
    """
    own = np.zeros((len(observed), vectors.shape[1]))
    pull = np.eye(vectors.shape[1])  # keeps the vectors of words with few uses short
    for _ in range(steps):
        real = 1 / (1 + noise * np.exp(-np.clip(own @ vectors.T, -30, 30)))
        slope = (noise * expected * real - observed * (1 - real)) @ vectors + own
        curve = np.einsum("ng,gd,ge->nde", (observed + noise * expected) * real * (1 - real), vectors, vectors, optimize=True)
        own -= np.clip(np.linalg.solve(curve + pull, slope[..., None])[..., 0], -2, 2)
    return np.clip(own @ vectors.T, -30, 30)


def word_gains(counts: DataFrame, classes: ClassModel) -> DataFrame:
    """``word, before, after``: log10 gains of each word after and before every group; ``after`` is normalised."""
    rare = len(classes.table) - 2
    names = counts.columns[1:]
    totals = np.array(counts.agg(*[F.coalesce(F.sum(n), F.lit(0)) for n in names[:GROUPS]]).first(), np.float64)
    share_before = totals / max(totals.sum(), 1)
    share_after = np.bincount(classes.after, 10.0 ** classes.table[rare], GROUPS)

    def fit(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 4096):
                batch = whole.slice(start, 4096)
                seen = np.stack([batch.column(n).to_numpy() for n in names], axis=1).astype(np.float64)
                uses = seen[:, :GROUPS].sum(1, keepdims=True)
                before = fit_words(seen[:, :GROUPS], uses * share_before, classes.before_vectors)
                after = fit_words(seen[:, GROUPS:], uses * share_after, classes.after_vectors)
                after -= np.log(np.exp(after) @ share_after)[:, None]
                offsets = pa.array(np.arange(len(seen) + 1) * GROUPS, pa.int32())
                gains = [pa.ListArray.from_arrays(offsets, pa.array((g / np.log(10)).astype(np.float32).ravel())) for g in (before, after)]
                yield pa.RecordBatch.from_arrays([batch.column("word"), *gains], ["word", "before", "after"])

    return counts.mapInArrow(fit, "word bigint, before array<float>, after array<float>")


def learn(training: DataFrame, classes: int = CLASSES, dimensions: int = DIMENSIONS) -> Model:
    """Fit the model to all texts of ``training``; without any, every word is unknown."""
    counts = stored(word_counts(training), "word_counts")
    ends = training.count()
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    vocabulary = common_words(counts, classes)
    fitted = class_model(pair_counts(training, vocabulary), dimensions)
    words = stored(word_gains(stored(neighbour_counts(training, vocabulary, fitted), "neighbour_counts"), fitted), "word_gains")
    model = Model(vocabulary, fitted, counts, words, np.zeros(GROUPS), tokens + ends, distinct + (ends > 0), ends)
    # Words without vectors have no gain, so the sum differs from 1 only by the others' gains.
    more = [F.sum((F.col("count") + 1) * (F.pow(F.lit(10.0), F.col("before")[g]) - 1)) for g in range(GROUPS)]
    more = words.join(counts, "word").agg(*[F.coalesce(m, F.lit(0.0)) for m in more]).first()
    return model._replace(normaliser=np.log10(1 + np.array(more) / 10**model.rare_floor))


def _common_gains(model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The gains of the common words in their order, after and before each group; a last row of zeros is for the others."""
    counts, size = model.vocabulary.counts, len(model.vocabulary.counts)
    gains = np.zeros((2, size + 1, GROUPS), np.float32)
    if size:
        common = model.counts.where(F.col("count") >= int(counts[-1])).select("word")
        rows = model.words.join(common, "word", "left_semi").toArrow()
        place = model.vocabulary.words.find(rows.column("word").to_numpy().view(_U))
        for side, name in enumerate(("before", "after")):
            gains[side, place] = rows.column(name).combine_chunks().flatten().to_numpy().reshape(-1, GROUPS)
    return gains[0], gains[1]


def score_texts(docs: DataFrame, training: DataFrame, classes: int = CLASSES, dimensions: int = DIMENSIONS) -> DataFrame:
    """Log10 probabilities of every text, under single-word counts and under the neural model.

    Words are white-space separated and lower-cased; each text ends with an end token. One
    row per document: ``doc_id, n_tokens, n_known`` (tokens that training text has),
    ``train_tokens, base_score`` (with counts smoothed by one) and ``score``. Null and empty
    texts consist of an end. Without training text every word is unknown, and both scores
    come from the smoothing alone. Rows that repeat are scored alike, each on its own.
    """
    model = learn(training, classes, dimensions)
    vocabulary, fitted, ends, rare_floor = model.vocabulary, model.classes, model.ends, model.rare_floor
    table, normaliser = fitted.table, model.normaliser
    common_gain = np.append(np.log10(vocabulary.counts + 1), 0.0)  # the last is for words that are not common
    before_gain, after_gain = _common_gains(model)
    floor = np.log10(model.tokens + model.distinct + 1)

    def common_part(batch: pa.RecordBatch) -> list:
        """Everything that common words decide, and each text's other words with their neighbours' groups."""
        texts = batch.column("text")
        before, own, text, hashes, found = classify(texts, vocabulary)
        word_text = text[own != vocabulary.classes + 1]
        total = lambda values, of: np.bincount(of, values, len(texts))
        n_tokens, n_other = np.bincount(text, minlength=len(texts)), np.bincount(word_text[found < 0], minlength=len(texts))
        gain = common_gain[found]
        rare = (found < 0) | (found >= vocabulary.classes)
        groups = neighbour_groups(own, vocabulary.classes, fitted)
        beside = before_gain[found[rare], groups[0]] - normaliser[groups[0]] + after_gain[found[rare], groups[1]]
        other = found[rare] < 0
        others = [hashes[found < 0].view(np.int64), *[g[other].astype(np.int32) for g in groups]]
        offsets = pa.array(np.concatenate([[0], np.cumsum(n_other)]), pa.int32())
        return [
            batch.column("doc_id"),
            batch.column("row"),
            pa.array(n_tokens.astype(np.int64)),
            pa.array((n_tokens - n_other - (0 if ends else 1)).astype(np.int64)),
            pa.array(total(gain, word_text) + np.log10(ends + 1) - n_tokens * floor),
            pa.array(total(table[before, own], text) + total(gain[rare] - rare_floor + beside, word_text[rare])),
            pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(o) for o in others], ["word", "b", "a"])),
        ]

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, row bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
        "others array<struct<word:bigint,b:int,a:int>>"
    )
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = stored(map_texts(rows, common_part, schema, SCORED_BYTES), "common_scores")
    beside = F.coalesce(F.get("before", "b") + F.get("after", "a"), F.lit(0.0))
    others = (
        rows.select("row", F.inline("others"))
        .join(model.counts, "word")
        .join(model.words, "word", "left")
        .groupBy("row")
        .agg(F.count("*").alias("known"), F.sum(F.log10(F.col("count") + 1)).alias("gain"), F.sum(beside).alias("beside"))
    )
    gain = F.coalesce("gain", F.lit(0.0))
    return rows.join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + gain).alias("base_score"),
        (F.col("score") + gain + F.coalesce("beside", F.lit(0.0))).alias("score"),
    )


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table, with a seventh held out of training."""
    docs = documents(spark, tables)
    held_out = fold("doc_id", 7) == 2
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
