"""Filtering stages of the corpus pipeline on made-up documents with odd rows and clashing columns."""

import pytest

import corpus_pipeline

WORDS = " ".join(f"plain{i}" for i in range(60))
ITEM = " ".join(f"question{i}" for i in range(20))
ROWS = [
    (1, WORDS, 7, "a", "b", "c"),
    (1, WORDS, 7, "a", "b", "c"),  # a repeated row
    (2, WORDS + " more", 7, "a", "b", "c"),
    (None, WORDS, 8, "a", "b", "c"),
    (None, "without an id", 8, "a", "b", "c"),
    (5, None, 9, None, None, None),
    (6, "", 9, None, None, None),
    (7, f"before {ITEM} after", None, "a", "b", "c"),
]
SCHEMA = "doc_id bigint, text string, n int, _key string, key string, row string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_one_document_of_each_group_stays(spark, folder):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert kept.schema == docs.schema
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, docs.where("doc_id in (5, 6, 7) or text = 'without an id'").union(docs.limit(1)).collect()))


def test_documents_with_benchmark_items_go(spark, folder):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = corpus_pipeline.drop_leaks(spark, docs, folder)
    assert kept.schema == docs.schema
    assert sorted(map(repr, kept.collect())) == sorted(repr(r) for r in docs.collect() if r.doc_id != 7)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_copies, corpus_pipeline.drop_leaks])
def test_no_documents_give_none(spark, folder, stage):
    docs = spark.createDataFrame([], SCHEMA)
    kept = stage(spark, docs, folder)
    assert kept.schema == docs.schema and kept.count() == 0
