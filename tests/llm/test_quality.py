import numpy as np
import pytest

from panelkit.llm.quality import classified


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    found = classified(docs, labels).drop("text").join(labels, "doc_id").where("held_out").toPandas()
    right = found["predicted"] == found["quality"]
    assert min(right[found["quality"] == k].mean() for k in (0, 1)) > 0.93
    good, bad = (found["score"][found["quality"] == k].to_numpy() for k in (1, 0))
    assert np.mean(good[:, None] > bad) > 0.98


@pytest.mark.parametrize("labels", [[], [(1, 1), (3, None)], [(1, 0)]])
def test_odd_rows_have_scores(spark, labels):
    docs = spark.createDataFrame([(1, "Some text."), (2, ""), (3, None), (None, " x"), (1, "Some text.")], "doc_id long, text string")
    docs = docs.selectExpr("*", "'kept' as score")
    rows = classified(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(rows) == 5 and all(0 <= r["score"] <= 1 and r["predicted"] in (0, 1) for r in rows)
    assert classified(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int")).collect() == []
