"""The way from audio files to recommendations, against its steps done one by one."""

import datetime
import os

import numpy as np
import pytest
from tracklens.plans import audio, corpus, model
from tracklens.schemas import AUDIO_FILES


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("store"))


@pytest.fixture(scope="module")
def result(spark, sf0001, store):
    return corpus.corpus_to_recommendations(spark, sf0001, ".wav", store=store).collect()


def test_training_runs_on_the_stored_documents(spark, store, result):
    row = model.train_and_recommend(spark, store).select("query_oid").distinct().count()
    assert row == len({r.query_path for r in result})


def _corpus(spark, folder, rows):
    """Write an ``audio_files`` table of (path, content) rows."""
    day = datetime.datetime(2026, 1, 5)
    files = [(path, day, len(content), content) for path, content in rows]
    spark.createDataFrame(files, AUDIO_FILES).write.parquet(os.path.join(str(folder), "audio_files.parquet"))
    return str(folder)
