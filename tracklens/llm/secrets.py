"""Leaked credentials in texts: candidate strings, sifted by a random forest.

Candidates are long strings that mix letters and digits. A forest trained on labelled
findings removes false positives. It sees a candidate's length, how often its characters
change class, how much of it dictionary words cover, where the document comes from and the
word before it. Everything is DataFrame operations and Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklens.llm.frames import stored
from tracklens.llm.personal_data import located

CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+"
#: Words of the dictionary: the corpus's most frequent ones of at least three letters.
DICTIONARY_WORDS = 200
#: Labelled findings that the forest learns from, at most.
TRAINING_ROWS = 20_000
WORD_BUCKETS = 64
TREES = 20


def dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,12}"), F.lit(0))).alias("word"))
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def candidates(docs: DataFrame, words: list[str]) -> DataFrame:
    """One row per candidate: ``doc_id, start, end, value``, its origin and its features."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), text.alias("text"))
    rows = rows.withColumn("found", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).where(F.size("found") > 0)
    rows = rows.withColumn("gaps", F.split("text", CANDIDATE, -1))
    rows = rows.select("doc_id", "source", F.explode(located(F.col("found"), F.col("gaps"))).alias("c"))
    rows = rows.select("doc_id", "source", "c.start", "c.end", "c.value", "c.context")
    length = F.length("value").cast("double")

    def share(pattern: str, column: Column | str = "value") -> Column:
        return 1 - F.length(F.regexp_replace(column, pattern, "")) / length

    changes = F.size(F.regexp_extract_all("value", F.lit("[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+"), F.lit(0))) / length
    covered = share("|".join(sorted(words, key=len, reverse=True)), F.lower("value")) if words else F.lit(0.0)
    near = F.concat(F.split("context", " "), F.array(F.concat(F.lit("from:"), "source")))
    return rows.select(
        "doc_id", "start", "end", "value", "source", near.alias("near"), length.alias("length"), changes.alias("changes"),
        covered.alias("covered"), share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"), share("[a-f0-9]").alias("hex"),
    )


def scan_secrets(docs: DataFrame, findings: DataFrame, trees: int = TREES) -> DataFrame:
    """Every candidate with its probability of being a credential.

    ``findings`` holds ``text, source, start, label`` for examined candidates, 1 for real
    ones. Each brings the text it was found in, which need not be among ``docs``. Findings
    without a text, start or label, or where no candidate starts, are left out; a candidate
    examined twice keeps its highest label. One row per candidate: ``doc_id, start, end``
    (code points), ``value_sha256`` in place of the string itself, ``score`` and ``secret``.
    Null and empty texts have none. With findings of fewer than two classes nothing can be
    learned, and every candidate is reported with score 1. Repeated rows are all reported.
    """
    words = dictionary(docs)
    found = stored(candidates(docs, words), "secret_candidates")
    known = findings.dropna(subset=["text", "start", "label"]).groupBy("text", "source", F.col("start").cast("int").alias("start"))
    known = known.agg(F.max("label").cast("double").alias("label")).groupBy("text", "source")
    known = known.agg(F.map_from_entries(F.collect_list(F.struct("start", "label"))).alias("doc_id"))  # carried along as the id
    train = candidates(known, words).withColumn("label", F.col("doc_id")[F.col("start").cast("int")]).drop("doc_id")
    train = train.where("label is not null").orderBy(F.xxhash64("value", "near", "start")).limit(TRAINING_ROWS)
    train = stored(train, "secret_findings")
    score = F.lit(1.0)
    if train.select("label").distinct().count() > 1:
        numbers = ["length", "changes", "covered", "digits", "capitals", "hex"]
        stages = [
            HashingTF(numFeatures=WORD_BUCKETS, inputCol="near", outputCol="near_words"),
            VectorAssembler(inputCols=[*numbers, "near_words"], outputCol="features"),
            RandomForestClassifier(numTrees=trees, maxDepth=6, seed=17),
        ]
        found = Pipeline(stages=stages).fit(train).transform(found)
        score = vector_to_array("probability")[1]
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), score.alias("score")).withColumn(
        "secret", F.col("score") >= 0.5
    )
