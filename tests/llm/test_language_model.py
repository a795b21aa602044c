"""The language model against a word-by-word computation from its parameters."""

import math
import random
import re

import numpy as np
import pytest

from tracklens.llm import language_model as L
from tracklens.llm.tokens import hash_word

CLASSES = 12


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in two made-up languages, so that words depend on their neighbours, and odd rows."""
    chance = random.Random(8)
    weights = [1 / (i + 1) for i in range(60)]
    texts = [" ".join(chance.choices([f"{kind}{i}" for i in range(60)], weights, k=70)) for kind in "ab" * 40]
    texts += [None, "", " \n", "A0 a1\ta2", "unseen words here", "a59 b59 a59", texts[0]]
    return spark.createDataFrame(list(enumerate(texts)) + [(None, "a1 no id")], "doc_id long, text string").repartition(3)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _signed(word):
    return int(np.uint64(hash_word(word)).view(np.int64))


def _scores(docs, training):
    return {r.doc_id: r for r in L.score_texts(docs, training, CLASSES, 8).collect()}


def test_scores_follow_from_counts_and_vectors(docs):
    training = docs.where("doc_id % 3 != 0")
    model, got = L.learn(training, CLASSES, 8), _scores(docs, training)
    counts = {r.word: r["count"] for r in model.counts.collect()}
    gains = {r.word: r for r in model.words.collect()}
    assert len(gains) > 40
    numbers = {int(h.view(np.int64)): i for h, i in zip(model.vocabulary.words.keys, model.vocabulary.words.order)}
    rare, end, table = CLASSES, CLASSES + 1, model.classes.table
    floor = math.log10(model.tokens + model.distinct + 1)
    for doc_id, text in [(r.doc_id, r.text) for r in docs.collect()]:
        words = [_signed(w) for w in _words(text)]
        classes = [min(numbers.get(w, rare), rare) for w in words] + [end]
        before, frequent, base, score = end, end, 0.0, 0.0
        for i, own in enumerate(classes):
            score += table[before, own]
            base += math.log10((model.ends if own == end else counts.get(words[i], 0)) + 1) - floor
            if own == rare:
                g, n = model.classes.before[frequent], model.classes.after[classes[i + 1]]
                score += math.log10(counts.get(words[i], 0) + 1) - model.rare_floor - model.normaliser[g]
                if words[i] in gains:
                    score += gains[words[i]].before[g] + gains[words[i]].after[n]
            else:
                frequent = own
            before = own
        assert got[doc_id].n_tokens == len(classes)
        assert got[doc_id].n_known == 1 + sum(w in counts for w in words)
        assert got[doc_id].base_score == pytest.approx(base)
        assert got[doc_id].score == pytest.approx(score, abs=1e-3)


def test_probabilities_sum_to_one(docs):
    model = L.learn(docs, CLASSES, 8)
    gains = {r.word: r for r in model.words.collect()}
    frequent = set(model.vocabulary.words.keys[model.vocabulary.words.order < CLASSES].view(np.int64).tolist())
    rarer = [r for r in model.counts.collect() if r.word not in frequent]
    for g in range(L.GROUPS):
        mass = 1 + sum((r["count"] + 1) * 10 ** (gains[r.word].before[g] if r.word in gains else 0.0) for r in rarer)
        assert math.log10(mass) == pytest.approx(model.rare_floor + model.normaliser[g])
    for word in gains.values():
        following = model.classes.table[CLASSES] + np.array(word.after)[model.classes.after]
        assert (10.0**following).sum() == pytest.approx(1, abs=1e-4)


def test_words_beyond_the_broadcast_score_alike(docs, monkeypatch):
    whole = _scores(docs, docs)
    monkeypatch.setattr(L, "COMMON_WORDS", 40)
    joined = _scores(docs, docs)
    assert all(joined[i].score == pytest.approx(whole[i].score, abs=1e-3) for i in whole)
    assert all(joined[i].n_known == whole[i].n_known for i in whole)


def test_neighbours_tell_unseen_texts_apart(docs):
    """Held-out texts are likelier under the model than under single-word counts."""
    got = _scores(docs.where("doc_id < 80 and doc_id % 4 = 0"), docs.where("doc_id < 80 and doc_id % 4 != 0"))
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values()) + 10 * len(got)


def test_fitted_products_approach_observed_ratios():
    vectors = np.hstack([np.eye(4), np.ones((4, 1))])
    expected = np.full((1, 4), 1e5)
    products = L.fit_words(expected * [[2.0, 1.0, 0.5, 1.0]], expected, vectors)
    assert np.exp(products) == pytest.approx(np.array([[2.0, 1.0, 0.5, 1.0]]), rel=1e-2)
    assert L.fit_words(np.zeros((0, 4)), np.zeros((0, 4)), vectors).shape == (0, 4)
    assert len(L.split_vectors(np.zeros((3, 2)), np.ones(3), 4)) == 3
