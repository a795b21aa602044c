"""Turn a documents table into a training mix, one written stage after another.

A stage first works out its decisions as a small table of row keys, and then reads the
documents once more to apply them. So no text is moved while the documents are scored, and
none at all where the rejected keys are few enough to be broadcast. A row's key is a hash
of its id and text: rows without an id, and different texts under one id, are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.decontamination import contamination
from tracklens.llm.exact_dedup import exact_duplicates
from tracklens.llm.frames import documents, stored
from tracklens.llm.mixing import mix_to_targets
from tracklens.llm.near_dedup import near_duplicates
from tracklens.llm.toxicity import toxicity
from tracklens.sources.tables import read_table

#: Documents from this toxicity score on are rejected.
MAX_TOXICITY = 0.7
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _texts(docs: DataFrame) -> DataFrame:
    """The documents with their row key as id."""
    return docs.select(_key().alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not in ``rejected (doc_id)``."""
    keys = stored(rejected.select(F.col("doc_id").alias("_key")).distinct(), "rejected")
    return docs.withColumn("_key", _key()).join(keys, "_key", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents with a toxic score; null and empty texts stay."""
    labels = read_table(spark, sf_dir, "labels")
    keys = docs.select("doc_id", _key().alias("_key"))
    labelled = keys.join(labels.select("doc_id", "toxic"), "doc_id").select(F.col("_key").alias("doc_id"), "toxic")
    return _without(docs, toxicity(_texts(docs), labelled).where(F.col("score") >= MAX_TOXICITY))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest original of equal texts; empty texts are equal, and of repeated rows one stays."""
    groups = stored(exact_duplicates(_texts(docs)).where("not kept").select("doc_id", "keep_id"), "exact_copies")
    kept = _without(docs, groups.where("doc_id != keep_id"))
    repeated = groups.where("doc_id = keep_id").select(F.col("doc_id").alias("_key")).distinct()
    if repeated.isEmpty():
        return kept
    once = kept.withColumn("_key", _key()).join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return _without(kept, repeated.withColumnRenamed("_key", "doc_id")).unionByName(once.select(docs.columns))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; texts without words have no copies."""
    return _without(docs, near_duplicates(_texts(docs)).where("not kept"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    return _without(docs, contamination(_texts(docs), read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with their ``rate`` and number of ``copies``, which replace columns of
    these names; those that get none are left out."""
    labelled = docs.select(_key().alias("doc_id"), F.col("lang").alias("domain"))
    rates = mix_to_targets(_texts(docs), labelled, LANGUAGE_SHARES).where("copies > 0")
    rates = rates.select(F.col("doc_id").alias("_key"), "rate", "copies").dropDuplicates(["_key"])
    return docs.drop("rate", "copies").withColumn("_key", _key()).join(rates, "_key").drop("_key")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark text", remove_benchmark_text),
    ("language mix", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; each reads what the one before has written."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
