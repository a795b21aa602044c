"""Spelling variants against a comparison of all words with one another, on made-up texts."""

import collections
import random
import re

import pytest

from tracklens.llm.frames import stored
from tracklens.llm.spelling import near_words, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced code point turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts, min_length=6, min_count=5, min_ratio=5):
    counts = collections.Counter()
    for text in texts:
        counts.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    close = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(close[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= min_ratio * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, n, len(close[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items())


def found(spark, texts, **options):
    rows = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    result = spelling_variants(rows, **options)
    return sorted(tuple(r) for r in result.select("word", "n", "n_near", "form", "form_n", "root").collect())


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(11)
    words = ["".join(chance.choices("abcdeéÿ×", k=chance.randrange(5, 10))) for _ in range(60)]
    for word in list(words):
        for _ in range(6):  # variants of variants too
            i = chance.randrange(len(word) + 1)
            word = chance.choice([word[:i] + word[i + 1 :], word[:i] + "b" + word[i:], word[:i] + "a" + word[i + 1 :]])
            words.append(word)
    texts = []
    for i, word in enumerate(words):
        texts += [f"{word.capitalize()}, {word}!"] * int(3 * 3 ** chance.randrange(5))
    return [*texts, None, "", " 12 ", "é Ωmega straße", "repeated " * 500]


def test_variants_equal_brute_force(spark, texts):
    expected = brute_force(texts)
    assert len({r[5] for r in expected}) < len(expected)  # some words do have a form
    assert found(spark, texts) == expected


def test_short_words_and_empty_tables(spark, texts):
    assert found(spark, texts[:300], min_length=2, min_count=1, min_ratio=2) == brute_force(texts[:300], 2, 1, 2)
    assert found(spark, []) == []


def test_signatures_are_never_broadcast(spark, capsys):
    """A stored word list is small, but its signatures are many times larger."""
    near_words(stored(spark.createDataFrame([("letters", 9), ("lettres", 5)], "word string, n bigint"), "few_words")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
