"""The pipeline against its stages done by hand, on a small made-up table with odd rows."""

import random

from pyspark.sql import functions as F


def test_stages_leave_what_should_stay(spark, tmp_path):
    import corpus_pipeline

    chance = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    prose = [" ".join(chance.choices(words, k=60)) for _ in range(90)]
    rows = [(i, t, ("en", "de", "es", "fr")[i % 4]) for i, t in enumerate(prose)]
    toxic = [(200 + i, " ".join(chance.choices(words, k=20) + ["badword"] + chance.choices(words, k=9)), "en") for i in range(30)]
    near = prose[1].split()
    near[30] = "changed"
    passage = " ".join(f"b{i}" for i in range(15))
    gone = {
        300: prose[0].replace(" ", "  ", 1),  # longer than the original, so that goes instead
        301: " ".join(near),
        302: f"{prose[5]} {passage} {prose[6]}",
    }
    odd = [(None, "a text without an id", "en"), (7, "another text under one id", "de"), (None, None, None)]
    rows += toxic + [(i, t, "en") for i, t in gone.items()] + odd + [rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.withColumns({"source": F.lit("s"), "copies": F.lit("clash"), "label": F.lit(1)})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 0) for i in range(90)] + [(r[0], 1) for r in toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    final = corpus_pipeline.run(spark, str(tmp_path))
    texts = [r.text for r in final.collect()]
    assert len(texts) == len(set(texts)) and set(final.columns) == {*docs.columns, "rate", "copies"}
    one_of = {prose[1], gone[301]}
    clean = {*prose[2:], gone[300], "a text without an id", "another text under one id"}
    assert set(texts) - {None} - one_of == clean
    assert len(one_of & set(texts)) == 1
    parts = {r.lang: r.n for r in final.groupBy("lang").agg(F.sum("copies").alias("n")).collect()}
    assert parts["en"] > 1.3 * parts["de"]
