"""Removal of repeated passages against brute force."""

import collections
import hashlib
import random

import numpy as np
import pytest

from tracklens.llm import repeated_passages


def _texts():
    """Random prose; shared lines between different neighbours; texts that are null, empty, short or repetitive."""
    chance = random.Random(11)
    words = [f"w{i}é" if i % 9 == 0 else f"w{i}" for i in range(300)]
    texts = [" ".join(chance.choices(words, k=90)) for _ in range(20)]
    for size in (150, 199, 200, 230, 420):  # shorter than a passage, just as long, and longer
        line = " ".join(chance.choices(words, k=200))[:size]
        texts += [f"{chance.random()} {line} {chance.random()} {chance.choice(texts)[:300]}" for _ in range(12)]
    texts += [None, "", "short", "a" * 700, "ab " * 400, "\0" * 300, texts[0], texts[1] + texts[1]]
    return texts


def _expected(rows):
    data = [((text or "").encode(), doc_id) for doc_id, text in rows]
    seen = collections.Counter(d[i : i + 200] for d, _ in data for i in range(len(d) - 199))
    want = collections.Counter()
    for d, doc_id in data:
        gone = {j for i in range(len(d) - 199) if seen[d[i : i + 200]] > 1 for j in range(i, i + 200)}
        kept = bytes(x for i, x in enumerate(d) if i not in gone)
        spans = sum(j - 1 not in gone for j in gone)
        want[doc_id, len(d), len(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    return want


@pytest.mark.parametrize("crowded", [repeated_passages.CROWDED, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    rows = list(enumerate(_texts()))
    rows += [rows[2], (None, "no id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = repeated_passages.remove_repeats(docs).collect()
    assert collections.Counter(tuple(r) for r in got) == _expected(rows)


def test_suffixes_are_in_byte_order():
    chance = random.Random(2)
    for size in (1, 5, 60, 400):
        text = bytes([*chance.choices(b"ab\0", k=size), repeated_passages.END])
        order = repeated_passages.suffix_order(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_run_ends_give_all_long_matches():
    chance = random.Random(3)
    end = bytes([repeated_passages.END])
    for _ in range(30):
        stretches = [bytes(chance.choices(b"abc", k=chance.randrange(1, 60))) for _ in range(12)]
        text = np.frombuffer(end + end.join(stretches) + end, np.uint8)
        places = [(at, i, s[i : i + 4]) for at, s in enumerate(stretches) for i in range(len(s) - 3)]
        seen = collections.Counter(p for *_, p in places)
        offset = np.cumsum([1, *(len(s) + 1 for s in stretches)])
        want = {int(offset[at]) + j for at, i, p in places if seen[p] > 1 for j in range(i, i + 4)}
        index = repeated_passages.run_index(text)
        assert index.length.sum() == len(text)
        start, size = repeated_passages.long_matches(text, index, 4)
        assert {int(j) for a, n in zip(start, size) for j in range(a, a + n)} == want
