import pytest

from shoprisk.llm import selection


@pytest.mark.parametrize("most", [selection.BROADCAST_BYTES, 0])
def test_rows_go_by_id_and_rows_without_id_stay(spark, monkeypatch, most):
    monkeypatch.setattr(selection, "BROADCAST_BYTES", most)
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "doc_id long, text string")
    ids = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (5, "w")], "doc_id long, text string")
    assert sorted(r.text for r in selection.without_documents(docs, ids).collect()) == ["c", "d"]
