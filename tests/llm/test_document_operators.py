"""Document operators against brute force, on small made-up texts with odd rows among them."""

import collections
import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracklens.llm import (
    decontamination,
    exact_dedup,
    language_model,
    mixing,
    near_dedup,
    personal_data,
    quality,
    repeated_passages,
    secrets,
    toxicity,
)
from tracklens.llm.tokens import SLICE_BYTES, slices

SCHEMA = "doc_id long, text string, lang string, source string, label string, count int"


def _texts():
    """Random prose, near and exact copies, and texts that are null, blank, short, long or repetitive."""
    chance = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    prose = [chance.choices(words, k=80) for _ in range(25)]
    near = []
    for words_of in prose[:8]:
        copy = list(words_of)
        copy[chance.randrange(80)] = "changed"
        near.append(copy)
    texts = [" ".join(t) for t in prose + near + prose[:4]]
    texts += [None, "", " \n\t", "One two", "one  TWO", "é ü", "a" * 700, "ab " * 400, " ".join(chance.choices(words, k=9000))]
    # Made-up addresses and numbers.
    return texts + ["mail x.y@mail.example.com or +1 (555) 010-4477 from 10.0.0.1", "pay 4111 1111 1111 1111 not 4111111111111112"]


@pytest.fixture(scope="module")
def rows():
    rows = [(i, t, "en" if i % 3 else "de", "s", None, 1) for i, t in enumerate(_texts())]
    return [*rows, rows[3], (None, "no id", None, None, None, None)]  # a repeated row and one without an id


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _words(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def test_exact_duplicates_even_when_fingerprints_clash(docs, rows):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    want = collections.Counter(
        (doc_id, min(g)[2], len(g), hashlib.sha256(key.encode()).hexdigest()) for key, g in groups.items() for *_, doc_id in g
    )
    for modulus in (exact_dedup.MODULUS, 5):
        got = exact_dedup.exact_duplicates(docs, modulus).collect()
        assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        assert sum(r.kept for r in got) == len(groups)


def test_fingerprints_compose():
    data = bytes(range(256)) * 20
    whole = exact_dedup.chunk_fingerprint(data)
    for cut in (0, 1, 777, len(data)):
        left, right = data[:cut], data[cut:]
        parts = [exact_dedup.chunk_fingerprint(p) for p in (left, right)]
        assert exact_dedup.combine(*parts, len(right)) == whole


def test_near_duplicates(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = _words(text)
        sets[doc_id] = {words[i : i + 4] for i in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets if i is not None}
    for a in root:
        for b in root:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    got = near_dedup.near_duplicates(docs, shingle_words=4).collect()
    assert len(got) == len(rows)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root.get(r.doc_id)) for r in got)


def test_near_duplicates_compare_large_buckets_in_small_groups(spark, monkeypatch):
    chance = random.Random(6)
    # Made-up letters from one template: alike enough to share buckets, too different to be linked.
    letters = [[f"t{i}" for i in range(60)] + [f"own{chance.random()}" for _ in range(20)] for _ in range(300)]
    letters.append([*letters[0][:-1], "changed"])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(letters)], "doc_id long, text string")
    link_blocks = near_dedup._link_blocks

    def bounded(similarity):
        link = link_blocks(similarity)

        def checked(rows):
            assert sum(map(len, rows["shingles"])) / 8 <= 4000
            return link(rows)

        return checked

    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
    monkeypatch.setattr(near_dedup, "_link_blocks", bounded)
    got = near_dedup.near_duplicates(docs, shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 300 for i in range(301)}


def test_contamination(spark, docs, rows):
    texts = _texts()
    items = [(1, " ".join(texts[2].split()[5:30])), (1, texts[2][:40]), (2, "one two"), (3, None), (None, "?!"), (4, "never seen")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: tuple(re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower()))
    windows = {(str(i), w[j : j + 10]) for i, t in items for w in [split(t)] if w for j in range(max(1, len(w) - 9))}
    got = {r.doc_id: r for r in decontamination.contamination(docs, benchmark).collect()}
    for doc_id, text, *_ in rows:
        words, hit, found = split(text), set(), set()
        for item, window in windows:
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(item)
        assert (got[doc_id].n_words, got[doc_id].n_hit, got[doc_id].n_items) == (len(words), len(hit), len(found))


def test_personal_data_and_bootstrapping(spark, docs):
    # Made-up numbers: the last one has no prefix, only the words before it.
    calls = [(1000 + i, f"call me at +1 555 010 {1000 + i} now") for i in range(9)] + [(2000, "call me at 555 010 7777 now")]
    more = spark.createDataFrame(calls, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.personal_data(docs.select("doc_id", "text").union(more)).collect()}
    assert got[2000].spans == "phone:11:23" and got[2000].n_phone == 0
    assert got[len(_texts()) - 2].spans == "email:5:25,phone:29:46,ip:52:60"
    assert got[len(_texts()) - 1].spans == "card:4:23" and got[25 + 12].spans == ""


def test_personal_data_in_patterns_with_few_seeds(spark):
    # Made-up numbers and addresses.
    texts = [f"please ring me at +1 555 010 {1000 + i} now" for i in range(5)]
    texts += [f"please pay by card 4111 1111 1111 {n}" for n in (1004, 1012, 1020, 1038, 1046, 1053)]
    texts += [f"you may write to +1 555 010 {2000 + i} now" for i in range(5)]
    texts += [f"you may write to x{i}@mail.example.com now" for i in range(5)]
    n_seeds = len(texts)
    texts += [f"please ring me at 555 010 {3000 + i} now" for i in range(40)]
    texts += ["you may write to 555 010 4000 now"]  # seeds of two kinds follow these words
    texts += ["please ring me at 555 010 5000 now", "please pay by card 555 010 5000 now"]  # two patterns disagree
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.personal_data(docs).collect()}
    assert all(spans[i] for i in range(n_seeds))
    assert [spans[i] for i in range(n_seeds, len(texts))] == ["phone:18:30"] * 40 + [""] * 3


def test_learned_scores(spark, docs):
    chance = random.Random(8)
    word = lambda: "".join(chance.choices("abcdefgh", k=4))
    rows = []
    for i in range(400):  # made-up prose; a third holds an insult, a quarter is table junk
        words = [word() for _ in range(40)]
        if i % 3 == 0:
            words[chance.randrange(40)] = chance.choice(["zounder", "zounded"])
        rows.append((i, (" | " if i % 4 == 0 else " ").join(words), int(i % 3 == 0), int(i % 4 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    train = table.where("doc_id < 300").select("doc_id", "toxic", "quality")
    for scored, label in ((toxicity.toxicity(table, train), "toxic"), (quality.quality(table, train), "quality")):
        held_out = scored.join(table, "doc_id").where("doc_id >= 300")
        assert held_out.where((F.col("score") >= 0.5) == (F.col(label) == 1)).count() >= 97
    assert toxicity.toxicity(docs, train).where("score between 0 and 1").count() == docs.count()


def test_toxicity_of_a_large_batch_is_scored_in_little_memory(spark, docs, monkeypatch):
    scoring = {}

    def keep(docs, fn, schema, slice_bytes=SLICE_BYTES):
        scoring.update(fn=fn, size=slice_bytes)

    monkeypatch.setattr(toxicity, "map_texts", keep)
    toxicity.toxicity(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    text = " ".join(f"w{i}" for i in range(400))
    batch = pa.record_batch({"doc_id": range(4000), "text": [text] * 4000})
    tracemalloc.start()
    scored = sum(len(scoring["fn"](part)[1]) for part in slices(batch, size=scoring["size"]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored == 4000
    assert most < 8 * batch.nbytes


def test_language_model_counts_and_normalisation(docs, rows):
    counts = collections.Counter(w for _, t, *_ in rows for w in (*_words(t), None))
    got = language_model.score_texts(docs, docs, classes=50, dimensions=8).collect()
    sizes = {doc_id: len(_words(t)) + 1 for doc_id, t, *_ in rows}
    assert len(got) == len(rows)
    assert all(r.n_tokens == r.n_known == sizes[r.doc_id] and r.train_tokens == sum(counts.values()) for r in got)
    table = 10.0 ** language_model.train(language_model.np.ones((6, 6), "f4"), dimensions=4)
    assert abs(table.sum(1) - 1).max() < 1e-4


def test_mixing_reaches_targets(docs):
    labelled = docs.select("doc_id", F.col("lang").alias("domain"))
    mixed = mixing.mix_to_targets(docs, labelled, {"en": 0.5, "de": 0.5})
    parts = mixed.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[i]) for i in (0, 1)]).first()
    assert abs(parts[0] / (parts[0] + parts[1]) - 0.5) < 1e-3
    assert mixed.where("rate < 0 or copies < 1").isEmpty() and mixed.count() == docs.count()


def test_empty_tables(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, text string, source string, toxic int, quality int, domain string, start int, label int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        exact_dedup.exact_duplicates(none),
        near_dedup.near_duplicates(none),
        decontamination.contamination(none, items),
        repeated_passages.remove_repeats(none),
        toxicity.toxicity(none, labels),
        quality.quality(none, labels),
        mixing.mix_to_targets(none, labels, {"en": 1.0}),
        language_model.score_texts(none, none),
        personal_data.personal_data(none),
        secrets.scan_secrets(none, labels),
    ]
    assert [r.count() for r in results] == [0] * 10
