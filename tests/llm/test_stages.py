"""Every stage of the corpus pipeline on documents with clashing columns, repeated ids and odd texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm import severity, stages
from stockflow.llm.tables import TEXTS_PER_BATCH

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, taken string, id string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    return [" ".join(draw.choices([f"w{k}" for k in range(500)], k=60)) for _ in range(40)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    """Made-up labels: none is toxic."""
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, 1, 0) for k in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    return root


@pytest.mark.parametrize("stage, gone", [
    (stages.drop_toxic, set()), (stages.drop_exact_copies, {3, 200}), (stages.drop_near_copies, {103, 104}), (stages.mix, set()),
])
def test_stages_keep_clean_documents_and_columns(spark, folder, texts, stage, gone):
    rows = [*enumerate(texts), (103, texts[3]), (104, texts[4] + " end"), (200, None), (201, ""), (7, texts[7])]
    docs = spark.createDataFrame([(k, t, "en", "a", len(t or ""), "x", "y", "z") for k, t in rows], DOCS)
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.select("doc_id").collect()} == {k for k, _ in rows} - gone
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_packing_places_every_document(spark, folder, texts):
    docs = spark.createDataFrame([(k, t, "en", "a", len(t), "x", "y", "z") for k, t in enumerate(texts)], DOCS)
    assert {r.doc_id for r in stages.pack(spark, docs, folder).collect()} == set(range(len(texts)))


def test_toxicity_judges_few_texts_at_once(spark, folder, monkeypatch):
    """A stand-in for the model rejects whatever comes in too large a batch."""
    def judge(batches):
        for batch in batches:
            yield batch.assign(rejected=len(batch) > TEXTS_PER_BATCH)

    monkeypatch.setattr(severity, "toxicity", lambda docs, labels: docs.select("doc_id").mapInPandas(
        judge, "doc_id long, rejected boolean"))
    docs = spark.range(3 * TEXTS_PER_BATCH).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text")).coalesce(1)
    assert stages.drop_toxic(spark, docs, folder).count() == 3 * TEXTS_PER_BATCH


def test_scoring_takes_little_memory_beside_the_texts(texts):
    many = [text.encode() for text in texts] * 250
    weights = np.ones(severity.FEATURES)
    severity.scores(weights, many[:1])
    tracemalloc.start()
    severity.scores(weights, many)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000
