"""The corpus pipeline's stages."""

import pyarrow as pa
import pytest

import corpus_pipeline


@pytest.mark.parametrize("before, most", [("10000", 500), ("0", 500), ("100", 100)])
def test_stages_hand_few_texts_to_python_at_once(spark, before, most):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    usual = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    spark.conf.set(corpus_pipeline.BATCH_ROWS, before)
    try:
        docs = spark.range(0, 2000, 1, 1).selectExpr("id AS doc_id", "concat('text ', id) AS text")
        kept = corpus_pipeline.drop_shared_lines(spark, docs, "")
        found = [r["n"] for r in kept.coalesce(1).mapInArrow(sizes, "n long").collect()]
    finally:
        spark.conf.set(corpus_pipeline.BATCH_ROWS, usual)
    assert sum(found) == 2000 and max(found) == most
