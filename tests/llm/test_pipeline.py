"""Each stage of the corpus pipeline on rows with odd texts and own columns
whose names the operators use too."""

import os

import pytest

import corpus_pipeline
from tests.conftest import data_folder

NAMES = ("ratio", "fp", "_fp", "_row", "n_words", "hit_words", "hit_items", "spans", "candidates", "others", "part.s")
SCHEMA = "lang string, doc_id long, n_chars int, text string, " + ", ".join(f"`{n}` string" for n in NAMES)
# The password is made up for the test.
SECRET = "the password = hunter2hunter2 was here"


@pytest.fixture(scope="module")
def rows(spark):
    item = spark.read.parquet(os.path.join(data_folder("sf0.001"), "benchmark.parquet")).first().text
    texts = ["plain words of no interest", None, "", SECRET, item, "same text of two rows", "same text of two rows", "x " * 20_000]
    return [("en", i, len(t or ""), t, *[f"{n}{i}" for n in NAMES]) for i, t in enumerate(texts)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_own_columns(spark, rows, name, stage):
    docs, folder = spark.createDataFrame(rows, SCHEMA), data_folder("sf0.001")
    if name == "toxicity":
        # It learns from labelled documents, so it needs those too.
        labelled = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("lang", "doc_id", "text")
        docs = labelled.unionByName(docs.withColumn("doc_id", -docs["doc_id"] - 1), allowMissingColumns=True).select(
            [f"`{c}`" for c in docs.columns])
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns + ["token_ids"] * (name == "encoding")
    if name == "toxicity":
        assert found.where("doc_id >= 0").count() < labelled.count()
        found = found.where("doc_id < 0").withColumn("doc_id", -found["doc_id"] - 1)
    got = {r.doc_id: tuple(r)[:len(docs.columns)] for r in found.collect()}
    gone = {"near_duplicates": {2, 6}, "decontamination": {4}}.get(name, set())
    assert got.keys() == set(range(len(rows))) - gone
    for i, row in got.items():
        if name == "secrets" and i == 3:
            assert "hunter2" not in row[3] and row[2] == len(row[3]) and row[4:] == rows[i][4:]
        else:
            assert row == rows[i]
    assert stage(spark, docs.limit(0), folder).count() == 0
