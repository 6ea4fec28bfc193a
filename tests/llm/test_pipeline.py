"""The whole pipeline over made-up documents with awkward rows, and over none."""

import pytest

import corpus_pipeline
from contrail.sources.sinks import scratch_path
from tests.llm.corpus import frame


@pytest.fixture
def folder(spark, tmp_dir):
    # Made-up benchmark items and labels, some of them without content.
    items = [("b1", " ".join(f"exam{i}" for i in range(12))), ("b2", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(
        f"{tmp_dir}/benchmark.parquet"
    )
    labels = [(i, int(i == 3)) for i in range(20)] + [(None, 1), (1, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_dir}/labels.parquet"
    )
    return tmp_dir


def test_stages_keep_the_columns_and_take_what_was_kept(spark, folder):
    docs = frame(spark)
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns, name
        assert 0 < docs.count() <= kept, name
        kept = docs.count()
    texts = {r.text for r in docs.collect()}
    assert not any("Shared Line" in (t or "") for t in texts)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.where("start = 0").count() == kept


def test_no_documents_give_no_sequences(spark, folder):
    frame(spark).limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
