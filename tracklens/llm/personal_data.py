"""Personal data in texts: fixed formats, and identifiers found by bootstrapping from them.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual formats are
the seeds. The words before seeds form lexical patterns, and other number-like strings that
follow the same words are instances. Spark scores the graph between patterns and instances
until the scores settle. A pattern's seeds speak for their kind and against all others, and
so do the other patterns that its instances follow; an instance is as good as its patterns
on average. Instances with a high score are reported as identifiers of that kind, although
their format alone would not give them away. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklens.llm.frames import documents, stored

#: Formats by kind. Possessive quantifiers match what greedy ones would, without backtracking.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: Number-like strings that may be identifiers.
CANDIDATE = r"(?<![A-Za-z0-9.+@-])[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+(?![A-Za-z0-9@])"
#: Distinct seeds that a pattern needs, and the least score of an instance that is reported.
MIN_SEEDS = 5
CONFIDENCE = 0.8
#: Share of a pattern's score that its instances decide. Each round shrinks the changes at least by this factor.
SPREAD = 0.5
#: Scores have settled when a round changes none by more than this.
SETTLED = 0.001
#: Matches of one text that are gathered at once.
GROUP = 256

_FOUND = "array<struct<start:int,end:int,value:string,context:string>>"


def located(matches: Column, gaps: Column) -> Column:
    """Offsets in code points of every match, from the texts between the matches, and the two words before it."""
    def step(done: Column, i: Column) -> Column:
        start = done["at"] + F.length(F.get(gaps, i))
        end = start + F.length(F.get(matches, i))
        before = F.substring(F.get(gaps, i), -120, 120)
        words = F.regexp_extract(F.lower(before), r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1)
        found = F.struct(
            start.alias("start"), end.alias("end"), F.get(matches, i).alias("value"),
            F.regexp_replace(words, r"[\x20\x09-\x0D]+", " ").alias("context"),
        )
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    size = F.size(matches)
    none = F.array().cast(_FOUND)

    def group(done: Column, first: Column) -> Column:
        # Adding to an array copies it, so matches are gathered in short arrays first.
        start = F.struct(done["at"].alias("at"), none.alias("found"))
        part = F.aggregate(F.sequence(first, F.least(first + GROUP, size) - 1), start, step)
        return F.struct(part["at"].alias("at"), F.concat(done["found"], F.array(part["found"])).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_FOUND}>").alias("found"))
    firsts = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(GROUP))
    return F.when(size > 0, F.aggregate(firsts, start, group, lambda done: F.flatten(done["found"]))).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double, less 9 above 9."""
    reverse = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(reverse, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _of_kind(number: int, kind: str) -> Column:
    """The valid matches in column ``kind``, marked with the kind's number."""
    fields = lambda m: [m[name].alias(name) for name in ("start", "end", "value", "context")]
    marked = lambda m: F.struct(*fields(m), F.lit(number).alias("kind"))
    return F.transform(F.filter(kind, lambda m: _valid(kind, m["value"])), marked)


def _count(number: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("bigint")


def _joined(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind as listed, separated by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _find(docs: DataFrame) -> DataFrame:
    """Base spans (``base``) and number-like candidates outside them (``others``) of every text."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    patterns = {**PATTERNS, "other": CANDIDATE}
    needs = {"email": "@", "phone": "+"}
    columns = []
    for kind, pattern in patterns.items():
        possible = F.instr("text", needs[kind]) > 0 if kind in needs else F.col("text").rlike("[0-9]")
        found = F.when(possible, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        columns.append(F.coalesce(found, F.array().cast("array<string>")).alias(f"m_{kind}"))
    rows = rows.select("doc_id", "text", *columns)
    gaps = [F.when(F.size(f"m_{k}") > 0, F.split("text", p, -1)).alias(f"g_{k}") for k, p in patterns.items()]
    rows = rows.select("doc_id", "text", *[f"m_{k}" for k in patterns], *gaps)
    rows = rows.select("doc_id", *[located(F.col(f"m_{k}"), F.col(f"g_{k}")).alias(k) for k in patterns])
    base = [_of_kind(i, kind) for i, kind in enumerate(KINDS)]
    rows = rows.select("doc_id", F.concat(*base).alias("base"), "other")
    overlaps = lambda m: F.exists("base", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    return rows.select("doc_id", "base", F.filter("other", lambda m: ~overlaps(m)).alias("others"))


def confident_instances(found: DataFrame) -> DataFrame:
    """``context, value, kind`` of candidates that the patterns they follow mark as identifiers."""
    seeds = found.select(F.explode("base").alias("s")).select("s.context", "s.value", "s.kind")
    others = found.select(F.explode("others").alias("s")).select("s.context", "s.value")
    seeds, others = (x.where("context != ''").distinct() for x in (seeds, others))
    shares = [(F.count_if(F.col("kind") == i) / (F.count("*") + 1)).alias(f"own_{kind}") for i, kind in enumerate(KINDS)]
    support = seeds.groupBy("context").agg(F.count("*").alias("seeds"), *shares).where(F.col("seeds") >= MIN_SEEDS)
    support = stored(support.drop("seeds"), "patterns")
    edges = stored(others.join(support.select("context"), "context", "left_semi"), "instances")
    patterns, change = support.select("*", *[F.col(f"own_{kind}").alias(kind) for kind in KINDS]), 1.0
    while True:
        means = [F.avg(kind).alias(f"mean_{kind}") for kind in KINDS]
        instances = stored(edges.join(patterns, "context").groupBy("value").agg(*means), "instance_scores")
        if change <= SETTLED:
            break
        follow = edges.join(instances, "value").groupBy("context").agg(*[F.avg(f"mean_{kind}").alias(f"from_{kind}") for kind in KINDS])
        score = lambda kind: (1 - SPREAD) * F.col(f"own_{kind}") + SPREAD * F.col(f"from_{kind}")
        moved = F.greatest(*[F.abs(score(kind) - F.col(kind)) for kind in KINDS]).alias("moved")
        scored = patterns.join(follow, "context")
        patterns = stored(scored.select("context", *[f"own_{kind}" for kind in KINDS], *[score(k).alias(k) for k in KINDS], moved), "pattern_scores")
        change = patterns.agg(F.max("moved")).first()[0] or 0.0
        patterns = patterns.drop("moved")
    best = F.array_max(F.array(*[F.struct(F.col(f"mean_{kind}").alias("score"), F.lit(i).alias("kind")) for i, kind in enumerate(KINDS)]))
    sure = instances.select("value", best.alias("best")).where(F.col("best.score") >= CONFIDENCE)
    return edges.join(sure, "value").select("context", "value", F.col("best.kind").alias("kind"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    One row per document: ``doc_id``; ``n_email, n_ip, n_card, n_phone``, the spans in fixed
    formats; ``base_sha256``, the SHA-256 of those as ``kind:start:end`` joined by commas;
    and ``spans``, the same text for all spans, bootstrapped ones included. Offsets count
    code points, ends are exclusive. Null and empty texts have no spans. Rows that share a
    doc_id are reported one by one.
    """
    found = stored(_find(docs).withColumn("row", F.monotonically_increasing_id()), "personal_data")
    added = (
        found.select("row", F.explode("others").alias("s"))
        .select("row", "s.start", "s.end", "s.context", "s.value")
        .join(confident_instances(found), ["context", "value"])
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("added"))
    )
    base = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    counts = [_count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    added_or_none = F.coalesce("added", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    return found.join(added, "row", "left").select(
        "doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.concat(base, added_or_none)).alias("spans")
    )


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of the whole ``documents`` table."""
    return personal_data(documents(spark, tables))
