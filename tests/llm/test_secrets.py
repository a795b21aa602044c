"""The secret scan and the offsets it shares with the search for personal data."""

import hashlib
import re

from pyspark.sql import functions as F

from tracklens.llm.personal_data import located
from tracklens.llm.secrets import scan_secrets


def _token(i):
    return hashlib.sha1(str(i).encode()).hexdigest()


def test_forest_learns_from_findings_with_their_own_text(spark):
    # Made-up credentials and checksums.
    secret, harmless = 'set token = "{}" here', "é the checksum is {} for it"
    findings = [(secret.format(_token(i)), "s", 13, 1) for i in range(80)]
    findings += [(harmless.format(_token(i)), "s", 18, 0) for i in range(80, 160)]
    findings += [findings[0], (None, "s", 1, 1), (findings[1][0], None, None, 0), (findings[2][0], "s", 3, 0)]
    findings = spark.createDataFrame(findings, "text string, source string, start int, label int")
    texts = [secret.format(_token(i)) for i in range(200, 240)] + [harmless.format(_token(i)) for i in range(240, 280)]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(90, None, None), (91, "", "s"), (None, texts[0], None)]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"), findings).collect()
    assert {(r.doc_id, r.start, r.end - r.start, r.secret) for r in got} == {
        (i, 13 if i is None or i < 40 else 18, 40, i is None or i < 40) for i in [None, *range(80)]
    }


def test_offsets_of_many_matches(spark):
    text = "é ".join(f"no {i} of " for i in range(700))
    for value in (text, "none", "7"):
        row = spark.createDataFrame([(value,)], "text string").select(
            F.regexp_extract_all("text", F.lit("[0-9]+"), F.lit(0)).alias("found"), F.split("text", "[0-9]+", -1).alias("gaps")
        )
        got = row.select(located(F.col("found"), F.col("gaps")).alias("at")).first()["at"]
        assert [(r.start, r.end, r.value) for r in got] == [(*m.span(), m[0]) for m in re.finditer("[0-9]+", value)]
