import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def planted(spark, data_dir):
    """The documents, with a copy of a clean document, a benchmark passage and a made-up credential planted among them."""
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    good = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1 and toxic = 0")
    model = docs.join(good, "doc_id").where("length(text) between 800 and 3000").select(docs.columns).orderBy("doc_id").first()
    item = spark.read.parquet(f"{root}/benchmark.parquet").where("length(text) > 300").orderBy("item_id").first()
    half = len(model.text) // 2
    texts = {
        900_001: model.text, 900_002: f"{model.text[:half]} {item.text} {item.text}",
        900_003: f"{model.text[half:]}\nAPI_KEY = \"q7Xz2LmP9vRt4WsK8nBd3FgH\"\n{model.text[half:]}",
    }
    rows = [model.asDict() | {"doc_id": i, "text": t, "n_chars": len(t)} for i, t in texts.items()]
    return root, docs.union(spark.createDataFrame(rows, docs.schema).select(docs.columns))


def test_each_stage_removes_or_masks_what_was_planted(spark, planted):
    root, before = planted
    columns, found = before.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.kept(stage(spark, before, root), name)
        assert name == "tokens" or after.columns == columns
        assert 0 < after.count() <= before.count()
        found[name] = {r.doc_id: r for r in after.where(F.col("doc_id") > 900_000).collect()}
        before = after
    assert found["quality"].keys() == {900_001, 900_002, 900_003}
    assert found["near_duplicates"].keys() == {900_002, 900_003}
    assert found["decontamination"].keys() == {900_003}
    assert "q7Xz2" not in found["secrets"][900_003].text and "API_KEY" in found["secrets"][900_003].text
    assert found["tokens"][900_003].n_tokens > 100


def test_stages_take_no_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    none = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, root).count() == 0
