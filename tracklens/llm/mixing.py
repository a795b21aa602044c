"""Mix documents to target token shares of domains, by soft membership.

A classifier learns the domains from a labelled table and gives every document a
probability of belonging to each. Document rates, the expected number of times a document
enters the mix, are then fitted by projected-gradient least squares: they stay nonnegative,
and the tokens that the mix is expected to hold of each domain approach the targets. Each
step needs one number per domain from the whole table, which Spark aggregates. Everything
runs as DataFrame operations and Spark ML stages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklens.llm.frames import documents, stored

FEATURES = 1 << 12
#: Labelled rows of each domain that the classifier learns from, at most.
TRAINING_ROWS = 1000
MAX_STEPS = 60
#: Steps between two written states, so that no plan holds them all.
STEPS_PER_STATE = 10
#: Largest accepted distance from a domain's target, as a share of all tokens.
TOLERANCE = 1e-4


def _words(text: Column) -> Column:
    words = F.split(F.trim(F.lower(F.coalesce(text, F.lit("")))), r"[\x20\x09-\x0D]+")
    return F.filter(words, lambda word: word != "")


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list, training_rows: int) -> DataFrame:
    """``doc_id, tokens, posterior``: the domains' probabilities in the order of ``domains``."""
    words = docs.select("doc_id", _words(F.col("text")).alias("words"))
    if len(domains) < 2:
        only = F.array(*[F.lit(1.0) for _ in domains])
        return words.select("doc_id", F.size("words").cast("double").alias("tokens"), only.alias("posterior"))
    number = reduce(lambda done, d: done.when(F.col("domain") == d[1], d[0]), enumerate(domains), F.when(F.lit(False), 0))
    rank = F.row_number().over(Window.partitionBy("domain").orderBy(F.xxhash64("doc_id"), "doc_id"))
    sample = labelled.where("doc_id is not null and domain is not null").withColumn("rank", rank)
    sample = sample.where(F.col("rank") <= training_rows).select("doc_id", number.cast("double").alias("label"))
    hashing = HashingTF(numFeatures=FEATURES, inputCol="words", outputCol="counts")
    scaling = Normalizer(inputCol="counts", outputCol="features")
    picked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", _words(F.col("text")).alias("words"))
    train = scaling.transform(hashing.transform(picked)).select("label", "features")
    train = stored(train, "domain_sample")
    model = LogisticRegression(maxIter=30, regParam=1e-3, family="multinomial").fit(train)
    scored = model.transform(scaling.transform(hashing.transform(words)))
    return scored.select(
        "doc_id", F.size("words").cast("double").alias("tokens"), vector_to_array("probability").alias("posterior")
    )


def mix_to_targets(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Rates that bring the expected tokens of each domain to its share in ``targets``.

    ``labelled`` holds ``doc_id, domain``. The mix is the smallest that holds all text of every
    domain with a target, so short domains are repeated and long ones are not cut. One row
    per document: ``doc_id, tokens, posterior`` (in alphabetic order of the domains),
    ``rate`` and ``copies``, the rate rounded up or down by the document's hash so that sums
    are kept on average; no document with a rate of a half or more is left out. Rows with a null in ``labelled`` are left out; a domain without a
    target gets none, and one that no row is labelled with cannot be reached, so the other
    targets share its part. Null and empty texts have no tokens and follow their posterior.
    An empty table, or one without labels, keeps every rate at 1.
    """
    domains = sorted(r.domain for r in labelled.where("doc_id is not null and domain is not null").select("domain").distinct().collect())
    weight = {d: max(0.0, float(targets.get(d, 0.0))) for d in domains}
    if not sum(weight.values()):
        domains = []
    state = stored(domain_posteriors(docs, labelled, domains, training_rows).withColumn("rate", F.lit(1.0)), "posteriors")

    def totals(rate: Column) -> list[float]:
        return [v or 0.0 for v in state.agg(*[F.sum(rate * F.col("tokens") * F.col("posterior")[i]) for i in range(len(domains))]).first()]

    rate = F.col("rate")
    if domains:
        size = totals(F.lit(1.0))
        total = max(s / weight[d] for s, d in zip(size, domains) if weight[d])
        target = [total * weight[d] for d in domains]
        for step in range(1, MAX_STEPS + 1):
            gap = [now - want for now, want in zip(totals(rate), target)]
            if max(map(abs, gap)) <= TOLERANCE * total * sum(weight.values()):
                break
            # Each domain's gradient is scaled by its own size, so that one step nearly closes the gap.
            slope = [g / max(s, 1.0) for g, s in zip(gap, size)]
            rate = F.greatest(F.lit(0.0), rate - sum(F.col("posterior")[i] * g for i, g in enumerate(slope)))
            if step % STEPS_PER_STATE == 0:
                state = stored(state.withColumn("rate", rate), "rates")
                rate = F.col("rate")
    chance = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(F.col("rate") + chance).cast("int")
    copies = F.when(F.col("rate") >= 0.5, F.greatest(F.lit(1), copies)).otherwise(copies)
    return state.withColumn("rate", rate).withColumn("copies", copies)


def language_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix the whole ``documents`` table to two fifths English and equal shares of the other languages."""
    docs = documents(spark, tables)
    labelled = docs.select("doc_id", F.col("lang").alias("domain"))
    return mix_to_targets(docs, labelled, {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2})
