"""The corpus pipeline, stage by stage."""

import corpus_pipeline
from tests.conftest import sf_dir


def test_stages_keep_columns_and_act(spark, tmp_path):
    base = sf_dir("0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    counts = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.count())
        if number < 4:
            assert docs.columns == corpus_pipeline.COLUMNS
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.7 * counts[0]
    assert counts[4] == counts[5] and {"shard", "slot"} <= set(docs.columns)
    mixed = spark.read.parquet(str(tmp_path / "3")).select("doc_id", "text")
    assert mixed.exceptAll(docs.select("doc_id", "text")).isEmpty()
