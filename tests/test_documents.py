import json

import pytest

from tests.oracle import duck
from tracklens.plans import sql as S


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_write_is_idempotent_and_resumable(spark, sf001, tmp_path):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tracklens.sources import documents as store
    from tracklens.sources.tables import read_table

    docs = read_table(spark, sf001, "feature_docs")
    target = str(tmp_path / "store")
    n = docs.select("_id.oid").distinct().count()
    original = {r["_id"]["oid"]: r.asDict(recursive=True) for r in docs.collect()}
    for fmt in ("parquet", "json"):
        t = f"{target}-{fmt}"
        # A stopped write: an attempt folder holding some rows but no commit marker.
        stopped = os.path.join(store.batch_folder(t, "b1"), "attempt=stopped")
        os.makedirs(stopped)
        pq.write_table(pa.table({"file_name": ["/x/corpus/000/partial.wav"]}), os.path.join(stopped, "part-0.parquet"))
        first = store.write_documents(docs, t, "b1", fmt)
        assert store.read_documents(spark, t, fmt).count() == n
        again = store.write_documents(docs, t, "b1", fmt)
        assert again == first
        back = store.read_documents(spark, t, fmt)
        assert back.count() == n
        for r in back.collect():
            assert r.asDict(recursive=True) == original[r["_id"]["oid"]]
        assert os.path.exists(os.path.join(stopped, "part-0.parquet"))


def test_feature_vector_uses_flattened_prefix(spark):
    from tracklens import schemas
    from tracklens.operators import documents as D

    mfcc = [[float(r * 3 + c) for c in range(3)] for r in range(20)]
    rows = [
        ({"oid": "a"}, "/x/corpus/000/a.wav", mfcc, [[0.5, 0.1]], [[0.25, 0.2]], "{}"),
        ({"oid": "b"}, "/x/corpus/000/b.wav", None, [[0.5]], [[0.25]], "{}"),
        ({"oid": "c"}, "/x/corpus/000/c.wav", [[1.0] * 19], [[0.5]], [[0.25]], "{}"),
        ({"oid": "d"}, "/x/corpus/000/d.wav", mfcc, [[float("nan")]], [[0.25]], "{}"),
        ({"oid": "e"}, "/x/corpus/000/e.wav", mfcc, [[]], [[0.25]], "{}"),
    ]
    df = spark.createDataFrame(rows, schemas.FEATURE_DOCS)
    got = {r.oid: r.features for r in D.feature_vectors(df).collect()}
    assert set(got) == {"a"}
    assert got["a"] == [float(i) for i in range(20)] + [0.5, 0.25]


def test_sql_pieces_are_strings():
    assert "fv" in S.FEATURE_VECTORS_CTE


def test_filter_by_ids_list_and_table(spark, sf001):
    from tracklens.operators import documents as D
    from tracklens.functions.vectors import array_to_columns
    from tracklens.sources.tables import read_table

    docs = D.with_oid(read_table(spark, sf001, "feature_docs"))
    some = [r.oid for r in docs.select("oid").limit(3).collect()]
    assert D.filter_by_ids(docs, some).count() == 3
    table = spark.createDataFrame([(o,) for o in some + some], "wanted string")
    assert D.filter_by_ids(docs, table).count() == 3
    cols = array_to_columns(D.feature_vectors(read_table(spark, sf001, "feature_docs")), "features", 20, "mfcc")
    row = cols.first()
    assert [row[f"mfcc_{i}"] for i in range(20)] == row.features[:20]
