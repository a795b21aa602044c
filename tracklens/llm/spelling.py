"""Group spelling variants: words one edit apart, joined on partition-and-enumerate signatures.

A word's letters form a multiset, which is a binary vector with one place for each letter
and occurrence. One inserted, deleted or replaced letter changes at most two places. With
the places dealt into ``PARTS`` parts, two such words therefore agree in all but two parts,
so they share a signature for some choice of the other parts. The change also leaves either
the front or the back half of a word alone, and that half is part of the signature. Words
that share a signature are joined and verified.

All joins ask for a merge of both sides. A stored word list is small on disk, but a word has
up to 24 signatures, so broadcasting them could fill the driver's memory.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklens.llm.frames import map_texts, stored
from tracklens.session import prepare

MIN_LENGTH = 6
MIN_COUNT = 5
#: A word is a variant of a near one that is at least this many times as frequent.
MIN_RATIO = 5
PARTS = 4
#: Characters of a text searched at once.
PIECE = 1 << 20
LETTERS = "A-Za-zÀ-ÿ"
_RUN = re.compile(f"[{LETTERS}]+")
_OTHER = re.compile(f"[^{LETTERS}]")


def letter_runs(text: str) -> Iterator[list[str]]:
    """The maximal runs of letters in a text, piece by piece; no run is cut."""
    start = 0
    while start < len(text):
        cut = _OTHER.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        yield _RUN.findall(text, start, end)
        start = end


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of letters occurs in whole texts, after lower-casing A-Z."""

    def columns(batch: pa.RecordBatch) -> list:
        found: Counter[str] = Counter()
        for text in batch.column("text"):
            lowered = (text.as_py() or "").encode().lower().decode()  # bytes.lower changes ASCII alone
            for runs in letter_runs(lowered):
                found.update(runs)
        return [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]

    return map_texts(docs.select("text"), columns, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str) -> Iterator[tuple[str, int]]:
    """Half of the word, marked front or back, with a hash of the letters in all parts but two.

    Words of length 2k to 2k + 2 share halves of length k, so words whose lengths differ by
    one always have a half length in common.
    """
    parts = [0] * PARTS
    for letter in word:
        parts[ord(letter) % PARTS] += pow(ord(letter) + 2, 9, (1 << 57) - 13)
    half = len(word) // 2
    halves = {half, half - 1 + len(word) % 2} - {0}
    for i, kept in enumerate(itertools.combinations(parts, PARTS - 2)):
        letters = hash((i, *kept))  # hashes of numbers are the same in every process
        for k in halves:
            yield "^" + word[:k], letters
            yield word[-k:] + "$", letters


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words (word, n)`` that differ by one code point, each once: ``a, n_a, b, n_b`` with a before b."""
    prepare(words.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                rows = [(*s, w, n) for w, n in zip(part["word"].to_pylist(), part["n"].to_pylist()) for s in signatures(w)]
                kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["half", "letters", "word", "n"])

    signed = words.select("word", "n").mapInArrow(sign, "half string, letters bigint, word string, n bigint")
    a = signed.withColumnsRenamed({"word": "a", "n": "n_a"})
    b = signed.withColumnsRenamed({"word": "b", "n": "n_b"})
    return a.join(b.hint("merge"), ["half", "letters"]).where("a < b and levenshtein(a, b, 1) = 1").select("a", "n_a", "b", "n_b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``forms (word, form)`` ends; each pass doubles the steps taken."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling_roots")
        if steps.where("next is not null").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("next")


def spelling_variants(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO
) -> DataFrame:
    """Every frequent word of the documents with the word it is probably a variant of.

    Words are runs of Latin letters in whole texts, of at least ``min_length`` (two or more)
    code points and ``min_count`` occurrences, counted after lower-casing A-Z. One row per word:
    ``word, n, n_near`` (words one inserted, deleted or replaced code point away), ``form``
    (the most frequent of these, of equals the first in code-point order, if at least
    ``min_ratio`` times as frequent as the word, else null), ``form_n``, and ``root``, the
    end of the chain of forms (the word itself if it has none). Null texts have no words;
    repeated rows count each time.
    """
    words = stored(word_counts(docs).where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("n_b").alias("n"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("word"), F.col("n_a").alias("n"), F.col("a").alias("near")))))
    best = both.select("col.*").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("n"), "near")).alias("best"))
    near = words.join(best.hint("merge"), "word", "left").select("*", (-F.col("best.col1")).alias("best_n"))
    follows = F.col("best_n") >= min_ratio * F.col("n")
    found = near.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, F.col("best.near")).alias("form"),
        F.when(follows, F.col("best_n")).alias("form_n"),
    )
    found = stored(found, "spelling_forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
