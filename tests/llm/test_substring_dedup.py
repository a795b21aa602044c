"""Removal of passages that stand earlier, against a search of all windows, on made-up texts."""

import random
import re

import pytest

from tracklens.llm import substring_dedup
from tracklens.llm.substring_dedup import drop_earlier_passages

SCHEMA = "doc_id long, text string, count int, first string"


def brute_force(rows, length):
    """``doc_id, n_words, n_removed, kept_text`` of documents with distinct ids."""
    seen, expected = set(), []
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        expected.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return expected


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["W1", "é", "straße"]
    passage = chance.choices(words, k=60)
    texts = []
    for _ in range(150):  # every text holds a stretch of one passage between words of its own
        a = chance.randrange(40)
        texts.append(chance.choices(words, k=chance.randrange(30)) + passage[a : a + chance.randrange(5, 60)] + chance.choices(words, k=9))
    texts += [t[:30] + ["changed"] + t[30:] for t in texts[:20]] + texts[5:9]
    texts += [["ab"] * 300, ["x", "y"] * 90 + ["z"] + ["x", "y"] * 40, chance.choices(words, k=6000) * 2, passage[:20], passage[:19]]
    joined = [" ".join(t) for t in texts] + [None, "", " \t\n", "\x0b".join(passage)]
    chance.shuffle(joined)
    return [(3 * i - 50, t) for i, t in enumerate(joined)]


def found(spark, rows, length, parts=5):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(parts)
    return sorted((tuple(r) for r in drop_earlier_passages(docs, length).collect()), key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize("length", [1, 3, 20])
def test_kept_text_equals_brute_force(spark, rows, length):
    assert found(spark, rows, length) == brute_force(rows, length)


def test_cut_blocks_and_crowded_anchors(spark, rows, monkeypatch):
    """Blocks that end early, and anchors in many blocks, change only the way to the result."""
    find_blocks = substring_dedup._find_blocks
    monkeypatch.setattr(substring_dedup, "CROWDED", 1)
    monkeypatch.setattr(substring_dedup, "_find_blocks", lambda length: _in_small_steps(find_blocks(length)))
    assert found(spark, rows, 20, 3) == brute_force(rows, 20)


def _in_small_steps(columns):
    def run(batch):
        substring_dedup.STEP = 37  # in the worker that runs this
        return columns(batch)

    return run


def test_repeated_rows_and_missing_ids(spark, rows):
    text = " ".join(f"w{i}" for i in range(30))
    result = found(spark, [(1, text), (1, text), (None, text), (None, None)], 20)
    assert result == [(1, 30, 0, text), (1, 30, 0, text), (None, 0, 0, ""), (None, 30, 30, "")]
    assert found(spark, [], 20) == []
